"""Helpers shared by the tests."""

from __future__ import annotations

import gzip
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline import storage
from fareline.operators.frames import create_literal_df
from fareline.sources.datasets import TABLE_COLUMNS, table_path
from fareline.warehouse import Table

Query = Callable[[SparkSession, str], DataFrame]


def get_data_folder(scale: str) -> str:
    """Return the folder of generated tables for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 string into a wall-clock datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's declared schema. Keys not in the schema are ignored."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_COLUMNS[table_name]))
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_COLUMNS[table_name]),
    )


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file, compressed if its name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
    return str(path)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Iterable,
    value_type: str,
) -> list:
    """Apply a column function to the values and return the results in input order."""
    df = create_literal_df(
        spark, enumerate(values), f"place INT, value {value_type}"
    ).repartition(2)
    return [
        result
        for _, result in sorted(df.select("place", column_fn(col("value"))).collect())
    ]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return in_order(df.select(*columns).collect() if columns else df.collect())


def collect_values(df: DataFrame, column: str) -> list:
    """Collect one column as a sorted list, with nulls last."""
    return [value for (value,) in collect_rows(df, column)]


def in_order(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples."""
    return sorted(
        (tuple(row) for row in rows),
        key=lambda row: [_sort_key(value) for value in row],
    )


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(table_path(data_dir, name))
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_duckdb_query` as sorted tuples."""
    return in_order(_to_tuples(run_duckdb_query(sql, data_dir)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding differences."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_same, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_query(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def parametrize_queries(*cases: tuple[Query, str]):
    """Parametrize a test by ``query`` and the ``sql`` that defines its expected result."""
    return pytest.mark.parametrize(
        ("query", "sql"), cases, ids=[query.__name__ for query, _ in cases]
    )


class Stopped(Exception):
    """Simulates a crash of the process running a job."""


@contextmanager
def stopping_after(changes: int) -> Iterator[None]:
    """Raise :class:`Stopped` right after ``changes`` writes to the rows, files or metadata of any tables."""
    remaining_writes = changes

    def inject_crash(write_fn: Callable) -> Callable:
        def wrapper(*args: object, **kwargs: object) -> object:
            nonlocal remaining_writes
            result = write_fn(*args, **kwargs)
            remaining_writes -= 1
            if remaining_writes <= 0:
                raise Stopped
            return result

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("_insert", "empty_partitions", "set_notes"):
            patch.setattr(Table, name, inject_crash(getattr(Table, name)))
        patch.setattr(storage, "move", inject_crash(storage.move))
        yield


def crash_after_each_write(
    setup: Callable[[], object], job: Callable[[object], object]
) -> Iterator[object]:
    """Crash ``job`` after its first table write, then after its second, and so on, each time with fresh
    state from ``setup``. Yield each state after rerunning the job on it."""
    for write_count in range(1, 100):
        state = setup()
        try:
            with stopping_after(write_count):
                job(state)
        except Exception as error:
            # Streaming queries wrap the failure in their own exception type.
            if Stopped.__name__ not in f"{error!r} {error}":
                raise
        else:
            assert write_count > 1, "the job changed no table"
            return
        job(state)
        yield state


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*table.to_pydict().values(), strict=True)


def _sort_key(value: object) -> tuple:
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, round(value, 6))
    return (2, 0) if value is None else (0, value)


def _same(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs
