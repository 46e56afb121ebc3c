"""A catalog namespace that holds tables and views."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.functions.names import quote_identifier, sql_string
from fareline.storage import qualify_path, scratch_folder
from fareline.warehouse.partitions import DatePartition
from fareline.warehouse.table import Table


class Warehouse:
    """A namespace in the session's catalog, created at ``location`` if it does not exist."""

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.namespace = namespace
        location_clause = (
            f"LOCATION {sql_string(qualify_path(spark, location))}" if location else ""
        )
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} {location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse in the shared folder. Its files last until the application ends."""
        return cls(
            spark, f"scratch_{uuid.uuid4().hex}", scratch_folder(spark, "warehouse")
        )

    def table(
        self,
        name: str,
        partition_by: DatePartition | str | None = None,
        sort_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a managed table, which may not exist yet."""
        return Table(self.spark, self.namespace, name, partition_by, tuple(sort_by))

    def full_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view in this warehouse."""
        return self.table(name).full_name

    def store(
        self, name: str, df: DataFrame, partition_by: DatePartition | str | None = None
    ) -> DataFrame:
        """Create or replace a table from ``df`` and read it back."""
        return self.table(name, partition_by).replace(df).read()

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view, which stores no rows and is visible to every user of the catalog."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.spark.table(self.full_name(name))

    def expose(
        self,
        name: str,
        path: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        **options: str,
    ) -> DataFrame:
        """Register an external table over existing files, replacing any external table of the same name."""
        full_name = self.full_name(name)
        catalog = self.spark.catalog
        if catalog.tableExists(full_name):
            if catalog.getTable(full_name).tableType != "EXTERNAL":
                raise ValueError(f"{full_name} exists and is not an external table")
            # Dropping an external table removes only its metadata, not its data files.
            self.spark.sql(f"DROP TABLE {full_name}")
        return catalog.createTable(
            full_name, qualify_path(self.spark, path), file_format, schema, **options
        )
