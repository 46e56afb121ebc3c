"""Ingestion: monthly CSV and Parquet files, lookup tables, a paginated API, JSON documents and databases."""
