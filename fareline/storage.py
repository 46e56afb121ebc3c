"""Temporary storage shared by all executors, and file system utilities.

All operations use the Hadoop FileSystem API, so a path may refer to any storage system that Spark can read.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory configured for intermediate results. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary directory in shared storage. It is deleted when the application exits."""
    folder = _create_folder(spark, shared_folder(spark), label)
    file_system, path = _resolve_filesystem(spark, folder)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def working_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a temporary directory and delete it if the block succeeds. On failure it is kept for recovery."""
    folder = _create_folder(spark, parent or shared_folder(spark), label)
    yield folder
    file_system, path = _resolve_filesystem(spark, folder)
    file_system.delete(path, True)


def materialize(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    The result survives executor loss, has no lineage, and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark, label)}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern, sorted by path."""
    file_system, path = _resolve_filesystem(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a fully qualified path. The catalog would resolve a relative path against its own directory."""
    file_system, path = _resolve_filesystem(spark, location)
    return file_system.makeQualified(path).toString()


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


def read_text(spark: SparkSession, file: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, path = _resolve_filesystem(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small text file."""
    file_system, path = _resolve_filesystem(spark, file)
    stream = file_system.create(path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from ``source`` to ``target``, preserving partition directories. Rerun if interrupted.

    Nothing in ``target`` is overwritten, because Spark gives every output file a unique name.
    """
    existing_partitions = {
        base_name(path) for path in glob_paths(spark, f"{escape_glob(target)}/*=*")
    }
    file_system, target_path = _resolve_filesystem(spark, target)
    file_system.mkdirs(target_path)
    for path in glob_paths(spark, f"{escape_glob(source)}/[^_.]*"):
        name = base_name(path)
        if name in existing_partitions:
            move_data_files(spark, path, f"{target}/{name}")
        else:
            move(spark, path, f"{target}/{name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The parent of ``target`` must already exist."""
    file_system, path = _resolve_filesystem(spark, source)
    if not file_system.rename(path, _hadoop_path(spark, target)):
        raise OSError(f"cannot move {source} to {target}")


def touch_files_in_order(spark: SparkSession, files: Sequence[str]) -> None:
    """Touch files so their modification times strictly increase. A file stream source reads them in that order."""
    for file in files:
        time.sleep(0.002)
        file_system, path = _resolve_filesystem(spark, file)
        file_system.setTimes(path, time.time_ns() // 1_000_000, -1)
    mtimes = [
        file_system.getFileStatus(_hadoop_path(spark, file)).getModificationTime()
        for file in files
    ]
    if mtimes != sorted(set(mtimes)):
        raise OSError(
            f"the store of {files[0]} does not keep the times that files are given"
        )


def _create_folder(spark: SparkSession, parent: str, label: str) -> str:
    file_system, path = _resolve_filesystem(
        spark, f"{parent}/fareline-{label}-{uuid.uuid4().hex}"
    )
    if not file_system.mkdirs(path):
        raise OSError(f"cannot create a folder in {parent}")
    return file_system.makeQualified(path).toString()


def _resolve_filesystem(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
