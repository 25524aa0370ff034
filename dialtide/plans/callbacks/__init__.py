"""Reports on callbacks: outbound calls that the contact centre places at a caller's request."""
