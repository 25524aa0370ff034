"""Data quality checks for source data issues that silently affect report results."""
