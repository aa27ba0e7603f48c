"""Data quality checks for completeness and cross-source consistency."""
