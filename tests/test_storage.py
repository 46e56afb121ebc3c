"""Tests for scratch storage and concurrent Spark actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from fareline import storage
from fareline.concurrency import run_concurrently


def mock_session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = storage.materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    assert storage.shared_folder(
        mock_session_without_shared_folder("local[2]")
    ).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(mock_session_without_shared_folder("yarn"))


def test_working_folder_is_deleted_only_on_success_and_parent_is_kept(spark, tmp_path):
    with storage.working_folder(spark, "done", str(tmp_path)) as success_dir:
        storage.write_text(spark, f"{success_dir}/note", "é")
        assert storage.read_text(spark, f"{success_dir}/note") == "é"
    assert storage.read_text(spark, f"{success_dir}/note") is None

    with pytest.raises(KeyError), storage.working_folder(
        spark, "failed", str(tmp_path)
    ) as failure_dir:
        raise KeyError
    assert list(tmp_path.iterdir()) == [Path(urlparse(failure_dir).path)]


def test_run_concurrently_preserves_order_and_waits_for_all_actions_on_failure(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    completed_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_counts.append(spark.range(3).count()),
        )
    assert completed_counts == [3]
