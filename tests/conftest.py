"""Fixtures shared by all tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from fareline.concurrency import run_concurrently
from fareline.session import build_session
from fareline.sources.jdbc import Database
from fareline.warehouse import Warehouse
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import Query, assert_matches_sql, get_data_folder

# The tests run many queries on few rows, so code compilation and small-file creation dominate their runtime.
_SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session that retries failed tasks once. Its time zone observes DST, which must not affect results."""
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.catalogImplementation": "in-memory",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4, 2]", conf | _SMALL_DATA_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture
def database(spark: SparkSession) -> Database:
    """A new, empty in-process database."""
    return Database.in_process(spark, uuid.uuid4().hex)


@pytest.fixture(scope="session")
def generated_dir() -> str:
    """Path to the generated tables."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small tables of edge-case rows."""
    return write_tables(str(tmp_path_factory.mktemp("odd")), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to empty tables."""
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the generated, edge-case and empty data folders."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def compare_on_all_folders(
    spark: SparkSession, generated_dir: str, odd_dir: str, empty_dir: str
) -> Callable[[Query, str], None]:
    """Compare a query with its reference SQL on all three data folders concurrently, each in its own session."""
    sessions = {
        folder: spark.newSession() for folder in (generated_dir, odd_dir, empty_dir)
    }

    def compare_on_folder(folder: str, query: Query, sql: str) -> None:
        try:
            assert_matches_sql(query(sessions[folder], folder), sql, folder)
        except Exception as error:
            error.add_note(f"on the tables in {folder}")
            raise

    def compare(query: Query, sql: str) -> None:
        run_concurrently(
            spark,
            *(partial(compare_on_folder, folder, query, sql) for folder in sessions),
        )

    return compare


@pytest.fixture
def setting(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session config values and restore them when the test ends."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
