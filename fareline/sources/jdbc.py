"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from fareline.functions.names import column
from fareline.functions.numbers import finite
from fareline.operators.frames import create_literal_df


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are passed to JDBC, for example the user and password.

    Tasks write in parallel over at most ``connections`` connections, in batches of ``batch_size`` rows.
    Table names are used as given; column names are quoted as in standard SQL.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 10_000
    connections: int = 8

    @classmethod
    def in_process(cls, spark: SparkSession, name: str) -> Database:
        """Return an in-memory Derby database. It is only visible to this JVM, so use it in local mode only."""
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def write(
        self, df: DataFrame, table: str, mode: str = "overwrite", **options: str
    ) -> None:
        """Overwrite or append to a table. NaN and infinity, which most databases reject, are written as null."""
        float_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, DoubleType | FloatType)
        ]
        sanitized_df = df.withColumns(
            {name: finite(column(name)) for name in float_columns}
        )
        writer = sanitized_df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections, **options
        )
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def replace(
        self, df: DataFrame, table: str, max_attempts: int = 3, **options: str
    ) -> int:
        """Overwrite a table with ``df`` and return the verified row count.

        Each task commits independently. If an executor is lost just after a commit, the retried task inserts
        duplicates, so the write is repeated when the row count does not match.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self.write(df, table, **options)
            if self.count(table) == expected_count:
                return expected_count
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows that were sent"
        )

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, in parallel if ``split_by`` names an integer partition column."""
        reader = self._reader().option("dbtable", table)
        if split_by:
            low, high = self.query(
                f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table}'
            ).first()
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=low,
                    upperBound=high,
                    numPartitions=self.connections,
                )
        return reader.load()

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().option("query", sql).load()

    def count(self, table: str) -> int:
        """Return a table's row count, computed by the database."""
        return int(self.value(f"SELECT COUNT(*) FROM {table}"))

    def value(self, sql: str) -> str | None:
        """Return a query's first value as a string, or None if there is none. Does not run a Spark job."""
        with self._transaction() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            return result_set.getString(1) if result_set.next() else None

    def ensure(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str],
        primary: bool = False,
        **options: str,
    ) -> None:
        """Create a table if it does not exist. If ``key`` is not indexed, add a ``primary`` key or a plain index."""
        fields = [
            StructField(field.name, field.dataType, not (primary and field.name in key))
            for field in schema
        ]
        self.write(
            create_literal_df(self.spark, [], StructType(fields).toDDL()),
            table,
            "ignore",
            **options,
        )
        self.index(table, key, primary)

    def index(self, table: str, key: Sequence[str], primary: bool = False) -> None:
        """Index a table on ``key``, unless those columns are already indexed. A primary key does not allow nulls."""
        if not set(key) <= self.indexed_columns(table):
            columns = ", ".join(f'"{name}"' for name in key)
            index_ddl = f"CREATE INDEX {table.rpartition('.')[2]}_by_key ON {table}"
            self.execute(
                f"{f'ALTER TABLE {table} ADD PRIMARY KEY' if primary else index_ddl} ({columns})"
            )

    def indexed_columns(self, table: str) -> set[str]:
        """Return the columns in a table's primary key and indexes."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            table = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            schema, _, name = (
                table.lower() if metadata.storesLowerCaseIdentifiers() else table
            ).rpartition(".")
            index_info = metadata.getIndexInfo(None, schema or None, name, False, True)
            columns = set()
            while index_info.next():
                columns.add(index_info.getString("COLUMN_NAME"))
            return columns

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, preferTimestampNTZ=True, **self.properties
        )

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
