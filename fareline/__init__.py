"""Taxi trip ingestion, modelling, quality checks, streaming and retrieval on Apache Spark."""

__version__ = "0.1.0"
