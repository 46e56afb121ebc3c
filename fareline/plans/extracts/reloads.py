"""Merge extraction runs into a keyed table in chronological order."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    struct,
    timestamp_diff,
)

from fareline import storage
from fareline.functions.times import timestamp_ntz_literal
from fareline.operators.dedup import keep_first
from fareline.warehouse import Table

Merge = Callable[[Table, DataFrame, Sequence[str]], Table]


def apply_runs(
    table: Table, extracts: DataFrame, keys: Sequence[str], merge_fn: Merge
) -> Table:
    """Merge each ``extracted_at`` run into the table, oldest first, using ``upsert`` or ``delete_insert``.

    The input is first written out partitioned by run, so each merge reads only one partition. Rows with a null
    ``extracted_at`` are treated as the oldest run.
    """
    spark = table.spark
    run_micros = timestamp_diff(
        "MICROSECOND", timestamp_ntz_literal("0001-01-01"), col("extracted_at")
    )
    with storage.working_folder(spark, "runs") as folder:
        extracts.withColumn("_run", coalesce(run_micros, lit(-1))).write.parquet(
            f"{folder}/rows", partitionBy="_run"
        )
        run_paths = storage.glob_paths(
            spark, f"{storage.escape_glob(folder)}/rows/_run=*"
        )
        for run_path in sorted(
            run_paths, key=lambda path: int(path.rpartition("=")[2])
        ):
            merge_fn(
                table,
                spark.read.schema(extracts.schema).parquet(
                    storage.escape_glob(run_path)
                ),
                keys,
            )
    return table.ensure(extracts)


def count_changes_by_run(extracts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the trips that an upsert would insert, update or leave unchanged for each ``extracted_at``."""
    values = struct(
        *(name for name in extracts.columns if name not in (*keys, "extracted_at"))
    )
    previous_values = lag(values).over(
        Window.partitionBy(*keys).orderBy("extracted_at")
    )
    # Deduplicating by trip and run bounds each window partition's size by the number of runs.
    compared_df = keep_first(extracts, [*keys, "extracted_at"]).select(
        "extracted_at", (values == previous_values).alias("same")
    )
    return compared_df.groupBy("extracted_at").agg(
        count_if(col("same").isNull()).alias("new_trips"),
        count_if(~col("same")).alias("changed_trips"),
        count_if("same").alias("unchanged_trips"),
    )
