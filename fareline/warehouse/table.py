"""Read and write operations on managed tables. Assumes a single writer per table at a time."""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline import storage
from fareline.functions.names import column, quote_identifier, sql_string
from fareline.functions.times import DateTimeLike, timestamp_ntz_literal
from fareline.operators.frames import rebalance_for_write
from fareline.warehouse.partitions import (
    DatePartition,
    PartitionValue,
    build_partition_clause,
    build_partition_filter,
    parse_partition_folder,
)

log = logging.getLogger(__name__)

_PROPERTY_PREFIX = "fareline."
_BUILD_INCOMPLETE = "half_built"
_PENDING_COPY = "pending_copy"
_TARGET_CLEARED = "room_made"
_READY = "ready"
_STAGING_SUFFIX = "__successor"


@dataclass(frozen=True)
class Table:
    """A managed Parquet table, optionally partitioned by a derived date or an existing column."""

    spark: SparkSession
    namespace: str
    name: str
    partition_by: DatePartition | str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def full_name(self) -> str:
        """The quoted, qualified table name for use in SQL."""
        return f"{quote_identifier(self.namespace)}.{quote_identifier(self.name)}"

    @property
    def dates(self) -> DatePartition | None:
        """The date partitioning, or None if the table is not partitioned by a derived date."""
        return (
            self.partition_by if isinstance(self.partition_by, DatePartition) else None
        )

    @property
    def partition_column(self) -> str | None:
        """The name of the partition column, if there is one."""
        return self.dates.name if self.dates else self.partition_by

    def exists(self) -> bool:
        """Return whether the table can be read, either directly or from a completed staging table."""
        return self._in_catalog() or self._successor._is_ready()

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column."""
        return self.spark.table(self._holder().full_name)

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default), dropping any derived date column."""
        df = self.scan()
        if partitions is not None:
            df = df.filter(
                build_partition_filter(df.schema[self.partition_column], partitions)
            )
        return df.drop(self.dates.name) if self.dates else df

    def read_between(
        self, time_column: str, start: DateTimeLike, end: DateTimeLike
    ) -> DataFrame:
        """Read the rows with ``start <= time_column <= end``, pruning partitions where possible."""
        df = self.scan().filter(
            column(time_column).between(
                timestamp_ntz_literal(start), timestamp_ntz_literal(end)
            )
        )
        if not self.dates:
            return df
        if self.dates.time_column == time_column:
            df = df.filter(
                column(self.dates.name).between(
                    *map(self.dates.containing, (start, end))
                )
            )
        return df.drop(self.dates.name)

    def has_files(self) -> bool:
        """Return whether the table has partitions or data files. Only queries the catalog or lists one folder."""
        return bool(
            self.partitions() if self.partition_by else self.scan().inputFiles()
        )

    def partitions(self) -> set[PartitionValue]:
        """Return the partitions registered in the catalog."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._holder().full_name}"
        ).collect()
        return {parse_partition_folder(row[0]) for row in partition_rows}

    def partitions_of(self, df: DataFrame) -> set[PartitionValue]:
        """Return the distinct partition values of the rows in ``df``."""
        values_df = (
            self._with_partition(df).select(column(self.partition_column)).distinct()
        )
        return {
            row[0]
            for row in values_df.select(
                column(self.partition_column).cast("string")
            ).collect()
        }

    def ensure(self, template_df: DataFrame) -> Table:
        """Prepare for a write: recover the table if it exists, or create it with the schema of ``template_df``."""
        return self.recover() if self.exists() else self._create(template_df)

    def add_new_columns(self, df: DataFrame) -> list[str]:
        """Add the columns of ``df`` that the table lacks. No files are rewritten; existing rows read them as null."""
        self.ensure(df)
        new_columns = self._unknown_columns(df)
        if new_columns:
            columns_ddl = (
                df.select(*map(column, new_columns)).schema.toNullable().toDDL()
            )
            self.spark.sql(f"ALTER TABLE {self.full_name} ADD COLUMNS ({columns_ddl})")
            log.info("added %s to %s", ", ".join(new_columns), self.name)
        return new_columns

    def replace(self, df: DataFrame, clustered: bool = False) -> Table:
        """Create or replace the table, including its schema and properties. For ``clustered`` see :meth:`append`.

        The new rows are written to the staging table ``<name>__successor``, which is swapped in once complete.
        After a failure or interruption at any point, :meth:`read` returns either all old rows or all new rows.
        """
        if not self.exists():
            self.ensure(df).set_notes({_BUILD_INCOMPLETE: "true"})
            self._insert(self._arranged(df, clustered), overwrite=True).set_notes(
                {_BUILD_INCOMPLETE: ""}
            )
            return self
        staging_table = self.recover()._successor._drop()._create(df)
        staging_table._arranged(df, clustered).write.insertInto(staging_table.full_name)
        staging_table.set_notes({_READY: "true"})
        return self._hand_over()

    def is_half_built(self) -> bool:
        """Return whether the :meth:`replace` that created the table did not finish."""
        return _BUILD_INCOMPLETE in self.notes()

    def append(self, df: DataFrame, clustered: bool = False) -> Table:
        """Append rows by column name, filling missing columns with null. An interruption may leave a partial write.

        Rows are first rebalanced by partition to avoid a small file per task and partition; a skewed partition
        is split across tasks. Pass ``clustered`` to skip that shuffle if each task holds few partitions.
        """
        return self.ensure(df)._insert(self._arranged(df, clustered), overwrite=False)

    def append_whole(
        self,
        df: DataFrame,
        clustered: bool = False,
        notes: Mapping[str, str] | None = None,
    ) -> Table:
        """Like :meth:`append`, but an interrupted write adds either no rows or, after :meth:`recover`, all of them.

        The rows are written to a staging folder, and the files are then moved into the table. The ``notes`` are
        saved as table properties in the same statement that commits the append.
        """
        return self.ensure(df)._through_copy(
            self._arranged(df, clustered), {}, notes or {}
        )

    def overwrite(self, df: DataFrame, clustered: bool = False) -> Table:
        """Overwrite the partitions present in ``df``, or the whole table if it is unpartitioned."""
        return self.ensure(df)._insert(self._arranged(df, clustered), overwrite=True)

    def empty_partitions(self, partitions: Collection[PartitionValue]) -> None:
        """Drop the given partitions, or truncate the table if it is unpartitioned."""
        if not self.partition_by:
            self.spark.sql(f"TRUNCATE TABLE {self.full_name}")
        elif partitions:
            clauses = ", ".join(
                build_partition_clause(self.partition_column, partition)
                for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {self.full_name} DROP IF EXISTS {clauses}")

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue] = (),
        notes: Mapping[str, str] | None = None,
    ) -> Table:
        """Overwrite the table with rows derived from it, without losing data if interrupted.

        The rows are written once, to a staging folder, and the staged files then replace the old ones.
        ``partitions`` lists the partitions that were read; any of them without new rows ends up empty. The
        ``notes`` are saved as table properties in the same statement that commits the rewrite.
        """
        prepared_df = self.ensure(df)._arranged(df, clustered=False)
        return self._through_copy(
            prepared_df, {"replaced": list(partitions)}, notes or {}
        )

    def recover(self) -> Table:
        """Complete any interrupted :meth:`replace`, :meth:`rewrite` or :meth:`append_whole`."""
        if self._successor._is_ready():
            self._hand_over()
            log.warning("finished an interrupted replace of %s", self.name)
        staging_name = self._stored_notes().get(_PENDING_COPY)
        if staging_name:
            staging_dir = f"{self._pending_folder()}/{staging_name}"
            self._apply_copy(staging_dir)
            log.warning(
                "finished an interrupted write to %s; %s is no longer needed",
                self.name,
                staging_dir,
            )
        return self

    def notes(self) -> dict[str, str]:
        """Return the load metadata stored in the table properties, or an empty dict if the table does not exist."""
        return {
            key: value for key, value in self._stored_notes().items() if key != _READY
        }

    def set_notes(self, notes: Mapping[str, str]) -> None:
        """Set several table properties in one statement. An empty string clears a property.

        Do not store paths or table names: Spark redacts any value that contains a word like "url" or "token".
        """
        self.spark.sql(
            f"ALTER TABLE {self.full_name} SET {_build_properties_clause(notes)}"
        )

    def _stored_notes(self) -> dict[str, str]:
        if not self._in_catalog():
            return {}
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in self.spark.sql(
                f"SHOW TBLPROPERTIES {self.full_name}"
            ).collect()
            if key.startswith(_PROPERTY_PREFIX) and value
        }

    def _in_catalog(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    @property
    def _successor(self) -> Table:
        return Table(
            self.spark,
            self.namespace,
            self.name + _STAGING_SUFFIX,
            self.partition_by,
            self.sort_by,
        )

    def _is_ready(self) -> bool:
        return _READY in self._stored_notes()

    def _holder(self) -> Table:
        """Return the table to read from: this one, or its staging table in the middle of a swap."""
        return (
            self
            if self._in_catalog() or not self._successor._is_ready()
            else self._successor
        )

    def _hand_over(self) -> Table:
        self._drop()
        self.spark.sql(
            f"ALTER TABLE {self._successor.full_name} RENAME TO {self.full_name}"
        )
        # On rename, the in-memory catalog loses track of partitions whose paths contain escaped characters.
        if (
            self.partition_by
            and self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            self.spark.sql(f"REPAIR TABLE {self.full_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.full_name)
        return self

    def _drop(self) -> Table:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")
        return self

    def _create(self, template_df: DataFrame) -> Table:
        columns_ddl = self._with_partition(template_df).schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({quote_identifier(self.partition_column)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({columns_ddl}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause}"
        )
        return self

    def _through_copy(
        self,
        prepared_df: DataFrame,
        plan: Mapping[str, object],
        notes: Mapping[str, str],
    ) -> Table:
        """Stage the rows, commit by setting a table property, clear the data ``plan`` replaces, and move the files in.

        An interruption before the commit leaves the table unchanged. The steps after it are idempotent.
        """
        with storage.working_folder(
            self.spark, "copy", self._pending_folder()
        ) as staging_dir:
            prepared_df.write.parquet(
                f"{staging_dir}/rows", partitionBy=self.partition_column
            )
            folders = storage.glob_paths(self.spark, f"{staging_dir}/rows/*=*")
            partitions = [
                parse_partition_folder(storage.base_name(folder)) for folder in folders
            ]
            storage.write_text(
                self.spark,
                f"{staging_dir}/plan.json",
                json.dumps({**plan, "filled": partitions}),
            )
            self.set_notes({**notes, _PENDING_COPY: storage.base_name(staging_dir)})
            self._apply_copy(staging_dir)
        return self

    def _apply_copy(self, staging_dir: str) -> None:
        plan = json.loads(storage.read_text(self.spark, f"{staging_dir}/plan.json"))
        # Clear the target only once: doing so again on a retry would delete files that were already moved in.
        if "replaced" in plan and _TARGET_CLEARED not in self.notes():
            existing_partitions = self.partitions() if self.partition_by else set()
            self.empty_partitions(
                existing_partitions & {*plan["replaced"], *plan["filled"]}
            )
            self.set_notes({_TARGET_CLEARED: "true"})
        self._move_in(f"{staging_dir}/rows", plan["filled"])
        self.set_notes({_PENDING_COPY: "", _TARGET_CLEARED: ""})

    def _move_in(self, source_dir: str, partitions: Collection[PartitionValue]) -> None:
        storage.move_data_files(self.spark, source_dir, self._details()["location"])
        if partitions:
            clauses = " ".join(
                build_partition_clause(self.partition_column, partition)
                for partition in partitions
            )
            self.spark.sql(f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {clauses}")
        self.spark.catalog.refreshTable(self.full_name)

    def _insert(self, prepared_df: DataFrame, overwrite: bool) -> Table:
        prepared_df.write.insertInto(self.full_name, overwrite)
        # A streaming query writes through its own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.full_name)
        return self

    def _details(self) -> dict:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name} AS JSON").first()[
                0
            ]
        )

    def _pending_folder(self) -> str:
        namespace_uri = self.spark.catalog.getDatabase(
            quote_identifier(self.namespace)
        ).locationUri
        return f"{unquote(namespace_uri)}/_pending"

    def _arranged(self, df: DataFrame, clustered: bool) -> DataFrame:
        unknown_columns = self._unknown_columns(df)
        if unknown_columns:
            raise ValueError(f"{self.name} has no column {', '.join(unknown_columns)}")
        return self._laid_out(
            self._with_partition(df).to(self.scan().schema), clustered
        )

    def _laid_out(self, df: DataFrame, clustered: bool) -> DataFrame:
        if self.partition_by and not clustered:
            df = rebalance_for_write(df, column(self.partition_column))
        if not self.sort_by:
            return df
        return df.sortWithinPartitions(
            *filter(None, (self.partition_column, *self.sort_by))
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.dates.name, self.dates.value()) if self.dates else df

    def _unknown_columns(self, df: DataFrame) -> list[str]:
        existing_columns = {name.lower() for name in self.scan().columns}
        return [name for name in df.columns if name.lower() not in existing_columns]


def _build_properties_clause(notes: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{sql_string(_PROPERTY_PREFIX + key)} = {sql_string(value)}"
        for key, value in notes.items()
    )
    return f"TBLPROPERTIES ({pairs})"
