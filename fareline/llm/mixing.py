"""Interleave sources to target weights with Pfair scheduling (Baruah et al., 1996), using built-in Spark functions.

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots of one block each. For
a source of weight w, block j (zero-based) is released at slot floor(j / w) and is due before slot ceil((j + 1) / w).
Each slot takes the released block with the earliest deadline. No deadline is ever missed, so after any t slots each
source's block count differs from w * t by less than one. Sorting by deadline alone would let a high-weight source
get ahead of its target.

Weights are integer numbers of parts, so the schedule repeats with a period equal to the total number of parts. One
period is computed for the distinct weights; slots for every source and document are then derived from it in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fareline.functions.arrays import let
from fareline.functions.names import column
from fareline.llm.steps import materialize, shuffle_partitions
from fareline.operators.frames import create_literal_df
from fareline.operators.joins import join_lookup

MAX_PARTS = 100_000
DERIVED_PARTS = 1000
DERIVED_RATIO = 128
_SOURCE_BATCH_SIZE = 1 << 16
_WEIGHT_SCALE = 10**12
_RUN_SCHEMA = "STRUCT<team: INT, served: LONG, place: LONG, length: LONG>"


def mix_sources(
    docs: DataFrame,
    parts: Mapping[str | None, int] | None = None,
    exponent: float = 0.5,
    block_size: int = 4,
    size: Column | None = None,
    tolerance: float = 0.02,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    interleaved: bool = False,
) -> DataFrame:
    """Assign each document a slot and position in a weighted mix of the sources.

    ``parts`` sets the target weights, such as ``{"web": 7, "code": 3}``. If omitted, a source's weight is proportional
    to its size raised to ``exponent``, which balances large and small sources. Derived weights are rounded to
    thousandths or, with very many sources, to multiples of the minimum weight or of 1/128 of the maximum. A block
    holds ``block_size`` documents; if ``size`` is given, such as a token count, it holds that many units instead, and
    a document belongs to the block in which it starts.

    Adds the source's ``weight``; the document's ``position`` in its source, ``block``, and that block's ``release``,
    ``deadline`` and ``slot``; and ``in_mix``. Order by slot and position to read the mix. The mix ends, and
    ``in_mix`` becomes false, once exhausted sources account for more than ``tolerance`` of the weight; until then
    their slots stay empty. This check uses derived weights before rounding, and caps the derived weight of a source
    with under a thousandth of all units at its share of them, so that a tiny source does not end the mix early.

    All input rows are returned. Null is treated as a regular source, and a null size counts as 0. A source without
    parts has weight 0, has no slot and is not in the mix. Rows with duplicate or null ids get consecutive positions
    in arbitrary order. Document text is not inspected, and empty input gives an empty result.

    With ``interleaved``, only the rows in the mix are returned, globally sorted in mix order across partitions.
    """
    if block_size < 1:
        raise ValueError("a block holds at least one unit")
    shuffle_key = xxhash64(column(id_column), lit(seed))
    keyed_df = docs.select(
        struct("*").alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct(column(source_column).cast("string").alias("name")).alias("source"),
        (lit(1) if size is None else greatest(size, lit(0)))
        .cast("long")
        .alias("units"),
        shuffle_key.alias("draw"),
        shiftright(shuffle_key, 64 - (4 * shuffle_partitions(docs)).bit_length()).alias(
            "stretch"
        ),
    )
    offsets_df = materialize(_compute_bucket_offsets(keyed_df, "source"), "stretches")
    sources_df = offsets_df.groupBy("source").agg(F.sum("units").alias("units"))
    weights_df = materialize(_with_parts(sources_df, parts, exponent), "parts")
    schedule_df = materialize(_build_period_schedule(weights_df), "turns")

    mix_df = _with_position(
        keyed_df, offsets_df, "source", ["draw", col("row")[id_column], "units"]
    )
    mix_df = mix_df.withColumn(
        "block", _integer_divide(col("position"), lit(block_size))
    )
    mix_df = _with_slot(mix_df, schedule_df)
    end_slot = _find_end_slot(
        sources_df, weights_df, schedule_df, block_size, tolerance
    )
    if interleaved:
        mix_df = _order_by_slot(mix_df, end_slot)

    block = col("block")
    source_parts = col("parts")
    period = col("period")
    new_columns = {
        "weight": coalesce(source_parts / period, lit(0.0)),
        "position": col("position"),
        "block": block,
        "release": _release_slot(block, source_parts, period),
        "deadline": _deadline_slot(block, source_parts, period),
        "slot": col("slot"),
        "in_mix": coalesce(col("slot") < end_slot, lit(False)),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in new_columns
    ]
    return mix_df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in new_columns.items()),
    )


def _order_by_slot(df: DataFrame, end_slot: int) -> DataFrame:
    """Return the rows before ``end_slot`` in mix order.

    Slots are evenly filled, so this avoids the sampling pass that a global sort needs.
    """
    num_partitions = shuffle_partitions(df)
    partition_id = _integer_divide(
        col("slot"), lit(end_slot // num_partitions + 1)
    ).cast("int")
    return (
        df.filter(col("slot") < end_slot)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("slot", "position")
    )


def _compute_bucket_offsets(df: DataFrame, group_key: str) -> DataFrame:
    """Sum ``units`` per bucket (``stretch``) and compute each bucket's offset (``before``) within its group."""
    buckets_df = df.groupBy(group_key, "stretch").agg(F.sum("units").alias("units"))
    return buckets_df.withColumn(
        "before", _exclusive_running_total([group_key], ["stretch"])
    )


def _with_position(
    df: DataFrame, offsets_df: DataFrame, group_key: str, sort_keys: list
) -> DataFrame:
    """Add ``position``, the total units before each row in its group. A group's buckets are processed in parallel."""
    joined_df = join_lookup(
        df, offsets_df.drop("units"), [group_key, "stretch"], "inner"
    )
    return joined_df.withColumn(
        "position",
        col("before") + _exclusive_running_total([group_key, "stretch"], sort_keys),
    )


def _exclusive_running_total(group_keys: list[str], sort_keys: list) -> Column:
    window = (
        Window.partitionBy(*group_keys)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("units").over(window) - col("units")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _release_slot(block: Column, parts: Column, period: Column) -> Column:
    return _integer_divide(block * period, parts)


def _deadline_slot(block: Column, parts: Column, period: Column) -> Column:
    return _integer_divide((block + 1) * period + parts - 1, parts)


def _with_parts(
    sources_df: DataFrame, parts: Mapping[str | None, int] | None, exponent: float
) -> DataFrame:
    """Return the weighted sources with their ``parts``. A configured source with no rows is exhausted immediately.

    An exhausted source contributes ``stake`` / ``whole`` towards the tolerance that ends the mix.
    """
    if parts is None:
        raw_weight = F.pow(greatest("units", lit(1)), exponent)
        part_size = least(
            F.sum(raw_weight) / DERIVED_PARTS,
            greatest(F.min(raw_weight), F.max(raw_weight) / DERIVED_RATIO),
        )
        totals = struct(
            part_size.alias("one_part"),
            F.sum(raw_weight).alias("pull"),
            F.sum("units").alias("units"),
        )
        sources_df = sources_df.withColumn("total", sources_df.agg(totals).scalar())
        weight = raw_weight / col("total.pull")
        size_fraction = try_divide("units", "total.units")
        capped_weight = when(
            size_fraction < 1 / DERIVED_PARTS, least(weight, size_fraction)
        ).otherwise(weight)
        return sources_df.select(
            "source",
            greatest(
                F.round(raw_weight / col("total.one_part")).cast("long"), lit(1)
            ).alias("parts"),
            # Scale to integers so that sums do not depend on the order of addition.
            F.round(capped_weight * _WEIGHT_SCALE).cast("long").alias("stake"),
            lit(_WEIGHT_SCALE).alias("whole"),
        )
    if not all(
        isinstance(share, int) and share >= 0 for share in parts.values()
    ) or not any(parts.values()):
        raise ValueError("parts must be whole numbers, none negative and not all 0")
    gcd = math.gcd(*parts.values())
    if sum(parts.values()) > MAX_PARTS * gcd:
        raise ValueError(f"round the weights to at most {MAX_PARTS} parts in all")
    weight_rows = [
        ({"name": name}, share // gcd) for name, share in parts.items() if share
    ]
    weights_df = create_literal_df(
        sources_df.sparkSession, weight_rows, "source STRUCT<name: STRING>, parts LONG"
    )
    return weights_df.withColumns(
        {"stake": col("parts"), "whole": lit(sum(parts.values()) // gcd)}
    )


def _build_period_schedule(weights_df: DataFrame) -> DataFrame:
    """Return one row per slot in the period, with its ``source``, ``parts``, ``turn`` and ``place``.

    ``turn`` is the source's block index within the period, and ``place`` is the slot's offset within the period.
    Sources with equal parts have equal deadlines, so they are scheduled as one group and served round-robin.
    """
    groups_df = weights_df.groupBy("parts").agg(F.count("*").alias("members"))
    last_step = col("length") - 1
    batches_df = _schedule_runs(groups_df).withColumn(
        "first", explode(sequence(lit(0), last_step, lit(_SOURCE_BATCH_SIZE)))
    )
    steps = sequence("first", least(col("first") + _SOURCE_BATCH_SIZE - 1, last_step))
    slots_df = batches_df.repartition(
        shuffle_partitions(weights_df), "first"
    ).withColumn("step", explode(steps))
    blocks_served = col("served") + col("step")
    schedule_df = slots_df.select(
        "period",
        "parts",
        (col("place") + col("step")).alias("place"),
        (blocks_served % col("members")).alias("position"),
        _integer_divide(blocks_served, col("members")).alias("turn"),
    )

    # Safe to broadcast: each group has a distinct parts value, so there are at most MAX_PARTS groups.
    members_df = weights_df.join(broadcast(groups_df), "parts")
    bucket = pmod(xxhash64("source"), ceil(col("members") / _SOURCE_BATCH_SIZE))
    members_df = members_df.select(
        "source", "parts", bucket.alias("stretch"), lit(1).alias("units")
    )
    members_df = _with_position(
        members_df, _compute_bucket_offsets(members_df, "parts"), "parts", ["source"]
    )
    return schedule_df.join(members_df, ["parts", "position"]).select(
        "source", "parts", "period", "turn", "place"
    )


def _schedule_runs(groups_df: DataFrame) -> DataFrame:
    """Schedule one period by earliest deadline first, as runs of consecutive slots assigned to a single group.

    Each run has a start slot (``place``), a ``length``, and the number of blocks already ``served`` for its group.
    It ends once every member has been served its block or another group's block is released, so the number of runs
    does not grow with group size.
    """
    summary_df = groups_df.agg(
        sort_array(collect_list(struct("parts", "members")), asc=False).alias("teams"),
        F.sum(col("parts") * col("members")).alias("period"),
        (2 * F.sum("parts")).alias("events"),
    )
    period = col("period")

    def add_run(state: Column, _: Column) -> Column:
        def build_candidate(group: Column, group_index: Column) -> Column:
            block = _integer_divide(state["served"][group_index], group["members"])
            deadline, release = (
                slot_fn(block, group["parts"], period)
                for slot_fn in (_deadline_slot, _release_slot)
            )
            return struct(
                deadline.alias("deadline"),
                group_index.alias("team"),
                release.alias("release"),
            )

        def select_run(candidates: Column) -> Column:
            def build_run(group_index: Column) -> Column:
                served = state["served"][group_index]
                group_size = col("teams")[group_index]["members"]
                next_release = array_min(
                    F.filter(
                        candidates["release"], lambda release: release > state["place"]
                    )
                )
                length = least(
                    group_size - served % group_size, next_release - state["place"]
                )
                return struct(group_index, served, state["place"], length).cast(
                    _RUN_SCHEMA
                )

            return let(
                array_min(
                    F.filter(candidates, lambda x: x["release"] <= state["place"])
                )["team"],
                build_run,
            )

        def apply_run(run: Column) -> Column:
            def update_served(count: Column, group_index: Column) -> Column:
                return count + when(
                    group_index == run["team"], run["length"]
                ).otherwise(0)

            served = transform(state["served"], update_served)
            runs = array_append(state["runs"], run)
            return struct(
                served.alias("served"),
                (run["place"] + run["length"]).alias("place"),
                runs.alias("runs"),
            )

        return when(
            state["place"] < period,
            let(let(transform("teams", build_candidate), select_run), apply_run),
        ).otherwise(state)

    initial_state = struct(array_repeat(lit(0), F.size("teams")), lit(0), array())
    initial_state = initial_state.cast(
        f"STRUCT<served: ARRAY<LONG>, place: LONG, runs: ARRAY<{_RUN_SCHEMA}>>"
    )
    runs = aggregate(sequence(lit(1), least(period, "events")), initial_state, add_run)[
        "runs"
    ]
    runs = summary_df.select("teams", "period", inline(runs)).withColumn(
        "team", col("teams")[col("team")]
    )
    return runs.select("period", "team.*", "served", "place", "length")


def _with_slot(df: DataFrame, schedule_df: DataFrame) -> DataFrame:
    """Add ``parts``, ``period`` and ``slot`` to rows that have a ``source`` and a ``block``."""
    df = join_lookup(
        df,
        schedule_df.filter(col("turn") == 0).select("source", "parts", "period"),
        "source",
    )
    df = df.withColumn("turn", col("block") % col("parts"))
    df = join_lookup(
        df, schedule_df.select("source", "turn", "place"), ["source", "turn"]
    )
    return df.withColumn(
        "slot",
        _integer_divide(col("block"), col("parts")) * col("period") + col("place"),
    )


def _find_end_slot(
    sources_df: DataFrame,
    weights_df: DataFrame,
    schedule_df: DataFrame,
    block_size: int,
    tolerance: float,
) -> int:
    """Return the first slot at which exhausted sources account for more than ``tolerance`` of the weight."""
    weights_df = weights_df.drop("parts").join(sources_df, "source", "left")
    first_missing_block = ceil(coalesce("units", lit(0)) / block_size)
    exhausted_df = _with_slot(
        weights_df.withColumn("block", first_missing_block), schedule_df
    )
    bucket = _integer_divide(col("slot"), lit(_SOURCE_BATCH_SIZE))
    exhausted_df = materialize(
        exhausted_df.select(
            "whole", "slot", bucket.alias("stretch"), col("stake").alias("units")
        ),
        "misses",
    )
    exhausted_df = _with_position(
        exhausted_df, _compute_bucket_offsets(exhausted_df, "whole"), "whole", ["slot"]
    )
    exhausted_fraction = (col("position") + col("units")) / col("whole")
    end_slot = coalesce(
        F.min(when(exhausted_fraction > tolerance, col("slot"))),
        F.max("slot") + 1,
        lit(0),
    )
    return exhausted_df.agg(end_slot).first()[0]
