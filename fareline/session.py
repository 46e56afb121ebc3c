"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods larger than this, so have Spark fall back from whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    lasting_catalog: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. Jobs work with any session; the default settings do not affect results.

    If ``lasting_catalog`` is set, tables are registered in the Hive metastore and persist across runs.
    """
    builder = SparkSession.builder.appName("fareline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if lasting_catalog:
        builder = builder.enableHiveSupport()
    return (builder.master(master) if master else builder).getOrCreate()
