"""Reports on support tickets. A ticket is a *case*; each agent entry on it is a *detail*."""
