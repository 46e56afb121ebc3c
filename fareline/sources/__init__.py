"""Readers for files, paginated APIs and databases."""
