"""Idempotent streaming sinks. Redelivering a micro-batch leaves the stored data unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fareline.operators.frames import cached
from fareline.sources.jdbc import Database
from fareline.storage import materialize, working_folder
from fareline.warehouse import DatePartition, Table, Warehouse
from fareline.warehouse.merges import delete_insert

BY_WINDOW_DATE = DatePartition("window_date", "window_start")
BY_PICKUP_DATE = DatePartition("pickup_date", "pickup_datetime")

_LAST_DELIVERY_PROPERTY = "last_delivery"
# Some databases cannot compare the unbounded text type that Spark uses by default.
_DELIVERY_COLUMN_OPTIONS = {"createTableColumnTypes": "delivery VARCHAR(64)"}


class Sink(Protocol):
    """An output table that micro-batches are written to."""

    def prepare(self, template_df: DataFrame) -> None:
        """Create the table with the schema of ``template_df`` if it does not exist."""

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        """Write a micro-batch."""

    def read(self) -> DataFrame:
        """Return all stored rows."""


def build_delivery_properties(delivery_id: str) -> dict[str, str]:
    """Return the table properties to commit along with a delivery's rows."""
    return {_LAST_DELIVERY_PROPERTY: delivery_id}


def is_delivery_committed(table: Table, delivery_id: str) -> bool:
    """Check whether a delivery is already committed. Only the latest can be replayed, so only its ID is tracked."""
    return table.recover().notes().get(_LAST_DELIVERY_PROPERTY) == delivery_id


@dataclass(frozen=True)
class AppendSink:
    """Appends each micro-batch exactly once."""

    warehouse: Warehouse
    name: str
    partition_by: DatePartition | None = None

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name, self.partition_by)

    def prepare(self, template_df: DataFrame) -> None:
        self.table.ensure(template_df)

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        if not is_delivery_committed(self.table, delivery_id):
            # Messages in a batch are already clustered by time, so there is no need to repartition before writing.
            self.table.append_whole(
                batch_df, clustered=True, notes=build_delivery_properties(delivery_id)
            )

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class UpsertSink:
    """Upserts batches that have one row per key, rewriting only the affected date partitions.

    A table with one row per hour stays small enough to leave unpartitioned.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    partition_by: DatePartition | None = BY_WINDOW_DATE

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name, self.partition_by)

    def prepare(self, template_df: DataFrame) -> None:
        self.table.ensure(template_df)

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        with cached(batch_df):
            delete_insert(self.table, batch_df, self.keys)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class SnapshotSink:
    """Overwrites the table with each batch, for streams in complete output mode."""

    warehouse: Warehouse
    name: str

    @property
    def table(self) -> Table:
        return self.warehouse.table(self.name)

    def prepare(self, template_df: DataFrame) -> None:
        self.table.ensure(template_df)

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        self.table.overwrite(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()


@dataclass(frozen=True)
class DatabaseSink:
    """Upserts into a database table by ``keys``, or appends if no keys are given.

    Executors write the batch to a staging table. A single transaction then deletes the target rows with matching
    keys, which are indexed, and inserts the staged rows. In append mode, a delivery ID column serves as the key.
    """

    database: Database
    name: str
    keys: Sequence[str] = ()

    def prepare(self, template_df: DataFrame) -> None:
        self.database.ensure(
            self.name,
            self._labelled(template_df, "").schema,
            self.keys or ["delivery"],
            **self._options,
        )

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        staging_table = f"{self.name}_incoming"
        with cached(self._labelled(batch_df, delivery_id)) as staging_df:
            self.database.replace(staging_df, staging_table, **self._options)
        delete_conditions = (
            self._with_keys_of(staging_table)
            if self.keys
            else [f"\"delivery\" = '{delivery_id}'"]
        )
        delete_statements = (
            f"DELETE FROM {self.name} WHERE {condition}"
            for condition in delete_conditions
        )
        self.database.execute(
            *delete_statements, f"INSERT INTO {self.name} SELECT * FROM {staging_table}"
        )

    def read(self) -> DataFrame:
        return self.database.read(self.name).drop("delivery")

    @property
    def _options(self) -> dict[str, str]:
        return {} if self.keys else _DELIVERY_COLUMN_OPTIONS

    def _with_keys_of(self, staging_table: str) -> list[str]:
        """Build SQL conditions for target rows whose key is in the staging table: one for non-null keys, one for nulls.

        Null-safe matching makes databases compare every pair of rows, so it is limited to the few rows with null keys.
        """
        key_pairs = [
            (f'{self.name}."{key}"', f'{staging_table}."{key}"') for key in self.keys
        ]
        keys_equal = " AND ".join(f"{tgt} = {src}" for tgt, src in key_pairs)
        null_safe_equal = " AND ".join(
            f"({tgt} = {src} OR {tgt} IS NULL AND {src} IS NULL)"
            for tgt, src in key_pairs
        )
        has_null_key = " OR ".join(f"{tgt} IS NULL" for tgt, _ in key_pairs)
        return [
            f"EXISTS (SELECT 1 FROM {staging_table} WHERE {keys_equal})",
            f"({has_null_key}) AND EXISTS (SELECT 1 FROM {staging_table} WHERE {null_safe_equal})",
        ]

    def _labelled(self, df: DataFrame, delivery_id: str) -> DataFrame:
        return df if self.keys else df.withColumn("delivery", lit(delivery_id))


@dataclass(frozen=True)
class DatabaseMergeSink:
    """Merges each batch with the matching rows of a database table whose primary key is ``keys``.

    ``meets`` is the SQL match condition between a ``{stored}`` and an ``{incoming}`` row, and ``merge`` combines
    the two sets of rows. A single transaction replaces the matched rows with the result and records the delivery ID,
    because merging a replayed batch would double-count it. Rows with a null in any key column are dropped.
    """

    database: Database
    name: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    meets: str

    def prepare(self, template_df: DataFrame) -> None:
        self.database.ensure(self.name, template_df.schema, self.keys, primary=True)
        self.database.ensure(
            f"{self.name}_delivery",
            StructType.fromDDL("delivery STRING"),
            [],
            **_DELIVERY_COLUMN_OPTIONS,
        )

    def write(self, batch_df: DataFrame, delivery_id: str) -> None:
        staging_table = f"{self.name}_incoming"
        delivery_table = f"{self.name}_delivery"
        if (
            self.database.value(f'SELECT "delivery" FROM {delivery_table}')
            == delivery_id
        ):
            return
        match_condition = self.meets.format(stored=self.name, incoming=staging_table)
        matched_rows_sql = f"FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {match_condition})"

        def load_staging_table(df: DataFrame) -> None:
            self.database.replace(df, staging_table)
            self.database.index(staging_table, self.keys)

        with working_folder(self.database.spark, "batch") as temp_dir:
            incoming_df = materialize(
                self.merge(batch_df.dropna(subset=list(self.keys))), "new", temp_dir
            )
            load_staging_table(incoming_df)
            if self.database.value(f"SELECT 1 {matched_rows_sql}"):
                combined_df = incoming_df.unionByName(
                    self.database.query(f"SELECT * {matched_rows_sql}")
                )
                load_staging_table(
                    materialize(self.merge(combined_df), "merged", temp_dir)
                )
        self.database.execute(
            f"DELETE {matched_rows_sql}",
            f"INSERT INTO {self.name} SELECT * FROM {staging_table}",
            f"DELETE FROM {delivery_table}",
            f"INSERT INTO {delivery_table} VALUES ('{delivery_id}')",
        )

    def read(self) -> DataFrame:
        return self.database.read(self.name)


def create_summing_sink(database: Database, name: str, keys: Sequence[str]) -> Sink:
    """Create a database sink that adds each batch's measures to the totals stored under the same primary key."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measures = (
            F.sum(measure).alias(measure)
            for measure in df.columns
            if measure not in keys
        )
        return df.groupBy(*keys).agg(*measures).select(df.columns)

    match_condition = " AND ".join(
        f'{{stored}}."{key}" = {{incoming}}."{key}"' for key in keys
    )
    return DatabaseMergeSink(database, name, keys, sum_by_key, match_condition)


# The storage backend for a streaming job's output tables.
Destination = Warehouse | Database


def create_append_sink(
    destination: Destination, name: str, partition_by: DatePartition | None = None
) -> Sink:
    """Create an append sink. ``partition_by`` applies only to warehouse destinations."""
    if isinstance(destination, Database):
        return DatabaseSink(destination, name)
    return AppendSink(destination, name, partition_by)


def create_upsert_sink(
    destination: Destination,
    name: str,
    keys: Sequence[str],
    partition_by: DatePartition | None = BY_WINDOW_DATE,
) -> Sink:
    """Create an upsert sink. ``partition_by`` applies only to warehouse destinations."""
    if isinstance(destination, Database):
        return DatabaseSink(destination, name, keys)
    return UpsertSink(destination, name, keys, partition_by)
