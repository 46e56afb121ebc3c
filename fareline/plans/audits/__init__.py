"""Data quality checks and audits for the trip tables."""
