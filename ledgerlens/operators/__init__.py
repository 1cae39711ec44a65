"""Data quality checks and reports implemented as DataFrame transformations."""
