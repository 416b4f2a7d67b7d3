"""Data quality checks for the inputs and the published tables."""
