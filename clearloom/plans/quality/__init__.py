"""Data quality checks for the data products."""
