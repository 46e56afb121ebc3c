"""Parquet tables in Spark's catalog, and the strategies for loading them."""

from fareline.warehouse.catalog import Warehouse
from fareline.warehouse.partitions import DatePartition
from fareline.warehouse.table import Table

__all__ = ["DatePartition", "Table", "Warehouse"]
