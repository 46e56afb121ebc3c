"""Tests for source mixing, using a sequential earliest-deadline-first (EDF) schedule as the reference."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, when

from fareline.llm import queries
from fareline.llm.mixing import mix_sources
from fareline.operators.frames import create_literal_df
from tests.llm.corpus import read_table_rows, add_extra_columns
from tests.support import get_physical_plan, collect_rows


def make_corpus(spark, source_counts):
    sources = [source for source, count in source_counts.items() for _ in range(count)]
    return create_literal_df(spark, enumerate(sources), "doc_id LONG, source STRING")


def schedule_earliest_deadline_first(weights, n_slots):
    period = sum(weights.values())
    block_counts = Counter()
    for slot in range(n_slots):
        released = [
            source
            for source in weights
            if block_counts[source] * period // weights[source] <= slot
        ]
        next_source = min(
            released,
            key=lambda s: (
                -(-(block_counts[s] + 1) * period // weights[s]),
                -weights[s],
                s,
            ),
        )
        yield slot, next_source, block_counts[next_source]
        block_counts[next_source] += 1


def compute_max_lag(rows):
    weights = {
        row.source: Fraction(row.weight).limit_denominator(10**6) for row in rows
    }
    block_counts, max_lag = Counter(), 0
    for slot, source in sorted({(row.slot, row.source) for row in rows if row.in_mix}):
        block_counts[source] += 1
        max_lag = max(
            max_lag,
            *(
                abs(block_counts[name] - weight * (slot + 1))
                for name, weight in weights.items()
            ),
        )
    return max_lag


def test_high_weight_source_stays_within_one_block_of_its_share(spark):
    weights = {"web": 13, "code": 3, "a": 1, "b": 1, "c": 1, "d": 1, "e": 3}
    docs_df = make_corpus(
        spark, {"web": 400, "code": 60, "a": 20, "b": 21, "c": 30, "d": 40, "e": 90}
    )
    rows = mix_sources(docs_df, weights, block_size=2).collect()
    mixed_rows = [row for row in rows if row.in_mix]
    assert len(rows) == 661 and compute_max_lag(rows) < 1
    assert all(
        row.release <= row.slot < row.deadline and row.block == row.position // 2
        for row in rows
    )
    schedule = list(schedule_earliest_deadline_first(weights, 300))
    first_unfilled_slot = next(
        slot
        for slot, source, block in schedule
        if (source, block) in (("code", 30), ("a", 10))
    )
    assert (
        sorted({(row.slot, row.source, row.block) for row in mixed_rows})
        == schedule[:first_unfilled_slot]
    )
    assert sorted(row.position for row in rows if row.source == "web") == list(
        range(400)
    )


def test_large_equal_weight_group_is_preempted_by_earlier_deadlines(spark):
    weights = (
        {"web": 37, "code": 11}
        | {f"mid{n:02}": 3 for n in range(12)}
        | {f"tail{n:02}": 1 for n in range(70)}
    )
    mix_df = mix_sources(
        make_corpus(spark, {source: 2 * weight for source, weight in weights.items()}),
        weights,
        block_size=1,
    )
    assert collect_rows(mix_df, "slot", "source", "block") == list(
        schedule_earliest_deadline_first(weights, 2 * sum(weights.values()))
    )


def test_high_cardinality_sources_keep_their_weights_and_fill_each_slot_once(spark):
    docs_df = spark.range(210_000).selectExpr(
        "id AS doc_id", "if(id < 10000, 'hot', string(id)) AS source"
    )
    first_period = (
        mix_sources(docs_df, block_size=1)
        .where("slot < 200100")
        .select("slot", "source")
        .toPandas()
    )
    assert sorted(first_period.slot) == list(range(200_100))
    hot_slots = sorted(first_period.slot[first_period.source == "hot"])
    assert [slot // 2001 for slot in hot_slots] == list(range(100))


def test_order_does_not_depend_on_partitioning(spark, setting):
    docs_df = make_corpus(spark, {"hot": 300, "cold": 40})
    baseline = collect_rows(mix_sources(docs_df))
    setting("spark.sql.shuffle.partitions", "17")
    assert collect_rows(mix_sources(docs_df.repartition(5))) == baseline


@pytest.mark.parametrize(("tolerance", "n_rows"), [(0.02, 172), (1.0, 340)])
def test_interleaved_mix_is_sorted_without_range_partitioning(spark, tolerance, n_rows):
    docs_df = make_corpus(spark, {"hot": 300, "cold": 40})
    weights = {"hot": 3, "cold": 1}
    mix_df = mix_sources(docs_df, weights, tolerance=tolerance, interleaved=True)
    expected = (
        mix_sources(docs_df, weights, tolerance=tolerance)
        .where("in_mix")
        .orderBy("slot", "position")
        .collect()
    )
    assert mix_df.collect() == expected and len(expected) == n_rows
    assert "rangepartitioning" not in get_physical_plan(mix_df)


def test_preserves_edge_case_rows(spark):
    rows = [(1, None, None), (1, None, ""), (None, None, "x" * 300_000)]
    rows += [(2, "web", "ab"), (2, "web", "ab"), (3, "spam", "c")]
    docs_df = add_extra_columns(
        create_literal_df(spark, rows, "doc_id LONG, source STRING, text STRING"),
        "SLOT",
        "row",
        "units",
    )
    mix_df = mix_sources(docs_df, {"web": 2, None: 2, "spam": 0}, block_size=1)
    assert collect_rows(
        mix_df, "doc_id", "source", "text", "row", "units"
    ) == collect_rows(docs_df.drop("SLOT"))
    assert collect_rows(mix_df, "slot", "source", "weight", "in_mix") == [
        *((slot, "web" if slot % 2 else None, 0.5, True) for slot in range(5)),
        (None, "spam", 0.0, False),
    ]


def test_blocks_can_be_sized_in_tokens_and_negligible_source_does_not_truncate_mix(
    spark,
):
    docs_df = make_corpus(spark, {"long": 100, "short": 1000, "stray": 1})
    token_count = when(col("source") == "long", 50).when(col("source") == "short", 5)
    mix_df = mix_sources(
        docs_df, {"long": 66, "short": 33, "stray": 1}, block_size=100, size=token_count
    )
    assert collect_rows(mix_df.where("in_mix").groupBy("source").count())[:2] == [
        ("long", 100),
        ("short", 500),
    ]


@pytest.mark.parametrize("n_strays", [25, 300])
def test_single_document_sources_have_little_effect_on_mix_size(spark, n_strays):
    def count_mixed_docs(n_singletons):
        source_expr = "CASE WHEN id >= 100000 THEN string(id) WHEN id % 3 = 0 THEN 'hot' ELSE string(id % 19) END AS source"
        return (
            mix_sources(
                spark.range(100_000 + n_singletons).selectExpr(
                    "id AS doc_id", source_expr
                )
            )
            .where("in_mix")
            .count()
        )

    assert count_mixed_docs(n_strays) == pytest.approx(count_mixed_docs(0), rel=0.02)


def test_small_source_with_significant_weight_truncates_mix(spark):
    mix_df = mix_sources(make_corpus(spark, {"large": 10_000, "small": 100}))
    assert mix_df.where("in_mix").count() == pytest.approx(1100, rel=0.05)


def test_empty_input_returns_no_rows_and_invalid_weights_are_rejected(spark):
    assert mix_sources(make_corpus(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(make_corpus(spark, {}), {"web": 0.5})


def test_generated_documents_are_mixed_without_python_udfs(spark, generated_dir):
    mix_df = queries.source_mix(spark, generated_dir)
    rows = mix_df.collect()
    assert (
        len(rows) == len(read_table_rows(generated_dir)) and compute_max_lag(rows) < 1
    )
    assert not any(
        keyword in get_physical_plan(mix_df)
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )
