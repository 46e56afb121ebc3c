"""Data quality checks: declarative column tests, schema contracts and source freshness."""
