"""Data quality checks for the source tables, the report and its nightly refresh runs."""
