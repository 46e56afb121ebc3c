"""Tests for streaming jobs across batches, restarts and crashes. Messages are synthetic, some intentionally malformed."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from fareline.streaming import expected_sql, jobs, relays
from fareline.streaming.messages import YELLOW_RIDE
from fareline.streaming.ride_log import RideLog
from fareline.streaming.sinks import SnapshotSink
from fareline.streaming.topics import FolderTopic, StartPosition, open_topic
from fareline.warehouse import Warehouse
from tests.odd_tables import (
    make_green_payload,
    make_edge_case_tables,
    make_trip,
    make_yellow_payload,
)
from tests.support import (
    crash_after_each_write,
    assert_matches_sql,
    parse_time,
    collect_rows,
    make_table_df,
    collect_values,
)

NOON = parse_time("2025-11-01 12:00")


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_yellow_payloads(*seconds):
    return [make_yellow_payload(str(seconds_after_noon(second))) for second in seconds]


def make_green_payloads(*seconds):
    return [make_green_payload(str(seconds_after_noon(second))) for second in seconds]


def split_into_batches(topic_name, num_batches):
    messages = sorted(
        make_edge_case_tables()[topic_name], key=lambda message: message["msg_offset"]
    )
    bounds = [0, *range(3, 3 * num_batches, 3), len(messages)]
    return [
        [message["payload"] for message in messages[start:end]]
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]


@pytest.mark.parametrize(
    ("job", "topic_name", "sql"),
    [
        (jobs.ride_events, "ride_messages", expected_sql.RIDE_EVENTS),
        (jobs.zone_revenue, "ride_messages", expected_sql.HOURLY_ZONE_REVENUE),
        (jobs.long_trips, "green_messages", expected_sql.LONG_TRIP_COUNT),
        (jobs.zone_sessions, "green_messages", expected_sql.ZONE_SESSIONS),
    ],
    ids=["events", "revenue", "long trips", "sessions"],
)
def test_restart_between_batches_does_not_change_results(
    warehouse, feed, odd_dir, job, topic_name, sql
):
    consumer = feed.new_consumer()
    for batch in split_into_batches(topic_name, 4):
        feed.send(batch)
        running_job = job(warehouse, consumer)
        result_df = running_job.wait()
        assert sum(
            progress.numInputRows for progress in running_job.query.recentProgress
        ) == len(batch)
    assert_matches_sql(result_df, sql, odd_dir)


def test_final_windows_are_append_only_and_independent_of_batching(
    warehouse, feed, odd_dir
):
    consumer, published_rows = feed.new_consumer(), []
    for batch in split_into_batches("ride_messages", 4):
        feed.send(batch)
        previous_rows = published_rows
        published_rows = collect_rows(jobs.final_windows(warehouse, consumer).wait())
        assert set(previous_rows) <= set(published_rows)

    tables = jobs.final_window_tables(warehouse)
    for _ in range(2):
        tables.close_remaining()
    assert_matches_sql(tables.published.read(), expected_sql.ON_TIME_WINDOWS, odd_dir)


@pytest.mark.parametrize(
    ("job", "batches", "counts"),
    [
        (
            jobs.hourly_tips,
            (make_green_payloads(0, 3600), make_green_payloads(1)),
            [1, 2],
        ),
        (
            jobs.zone_sessions,
            (make_green_payloads(43_000, 43_500), make_green_payloads(43_250)),
            [3],
        ),
        (
            jobs.final_windows,
            (make_yellow_payloads(1, 12), make_yellow_payloads(2, 13, 26, 3)),
            [2, 2],
        ),
    ],
    ids=["keyed", "sessions", "final windows"],
)
def test_trips_are_counted_exactly_once_after_mid_batch_crash(
    spark, tmp_path_factory, feed, job, batches, counts
):
    def prepare_second_batch():
        feed.topic = FolderTopic(spark, str(tmp_path_factory.mktemp("topic")))
        job_args = Warehouse.scratch(spark), feed.new_consumer()
        feed.send(batches[0])
        job(*job_args).wait()
        feed.send(batches[1])
        return job_args

    for job_args in crash_after_each_write(
        prepare_second_batch, lambda job_args: job(*job_args).wait()
    ):
        assert collect_values(job(*job_args).wait(), "num_trips") == counts


def test_windows_past_allowed_lateness_are_evicted_from_state(warehouse, feed):
    consumer = feed.new_consumer()
    for batch in (
        make_yellow_payloads(0, 3600 + 604),
        make_yellow_payloads(1, 3600 + 605),
        make_yellow_payloads(2),
    ):
        feed.send(batch)
        running_job = jobs.recent_counts(warehouse, consumer)
        counts_df = running_job.wait()
    assert collect_rows(counts_df, "window_start", "num_trips") == [
        (NOON, 2),
        (seconds_after_noon(3600), 2),
    ]
    assert running_job.query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("job", "files_in_order"),
    [
        (jobs.zone_revenue, False),
        (jobs.recent_counts, False),
        (jobs.recent_counts, True),
    ],
    ids=["any order", "order unknown", "order promised"],
)
def test_backlog_is_split_into_micro_batches(
    spark, warehouse, feed, job, files_in_order
):
    feed.topic = FolderTopic(
        spark, feed.topic.path, batch_bytes_per_core=1, files_in_order=files_in_order
    )
    for second in (0, 1):
        feed.send(make_yellow_payloads(second))
    running_job = job(warehouse, feed.new_consumer())
    assert collect_values(running_job.wait(), "num_trips") == [2]
    assert [
        progress.numInputRows
        for progress in running_job.query.recentProgress
        if progress.numInputRows
    ] == [1, 1]


def test_backlog_is_read_in_offset_order_with_incremental_state_eviction(
    spark, warehouse, feed
):
    feed.topic = FolderTopic(spark, feed.topic.path, batch_bytes_per_core=1)
    for feed.next_offset, seconds in ((10, (7201, 1)), (0, (0, 7200))):
        feed.send(make_yellow_payloads(*seconds))
    running_job = jobs.recent_counts(warehouse, feed.new_consumer())
    assert collect_rows(running_job.wait(), "window_start", "num_trips") == [
        (NOON, 1),
        (seconds_after_noon(7200), 2),
    ]
    assert [
        progress.stateOperators[0].numRowsTotal
        for progress in running_job.query.recentProgress
    ][:4] == [1, 2, 1, 1]


def test_stopping_ordered_polling_job_stops_its_sort_query(spark, warehouse, feed):
    existing_query_ids = {query.id for query in spark.streams.active}
    running_job = jobs.recent_counts(
        warehouse, feed.new_consumer(every="100 milliseconds")
    )
    (sort_query,) = (
        query
        for query in spark.streams.active
        if query.id not in {*existing_query_ids, running_job.query.id}
    )
    try:
        for sent_count in (1, 2):
            feed.send(make_yellow_payloads(sent_count))
            sort_query.processAllAvailable()
            running_job.query.processAllAvailable()
            assert collect_values(running_job.output.read(), "num_trips") == [
                sent_count
            ]
    finally:
        running_job.query.stop()
    assert sort_query.awaitTermination(30)


def test_backfill_loads_only_missing_offsets_despite_crashes(spark, feed):
    stopped_consumer = feed.new_consumer()
    resumed_consumer = feed.new_consumer(StartPosition("latest"))
    streamed_log = RideLog(Warehouse.scratch(spark))
    for payloads, consumer in (
        ([*make_yellow_payloads(0), "cut"], stopped_consumer),
        ([None, *make_yellow_payloads(1, 2)], resumed_consumer),
        (make_yellow_payloads(3), resumed_consumer),
    ):
        feed.send(payloads)
        streamed_log.start(consumer).awaitTermination()

    def copy_log():
        log_copy = RideLog(Warehouse.scratch(spark))
        log_copy.rides.table.replace(streamed_log.rides.read())
        log_copy.undecodable.table.replace(streamed_log.undecodable.read())
        return log_copy

    def backfill(log):
        return log.backfill(
            feed.topic, stopped_consumer.progress, resumed_consumer.progress
        )

    for log in crash_after_each_write(copy_log, backfill):
        loaded_rows = collect_rows(log.read(), "msg_offset", "loaded_by")
        assert loaded_rows == [
            (0, "stream"),
            (3, "backfill"),
            (4, "backfill"),
            (5, "stream"),
        ]
        assert collect_values(log.undecodable.read(), "msg_offset") == [1, 2]
    assert backfill(log) == 0


def test_job_limits_state_partitions_without_changing_session_config(
    spark, warehouse, feed, setting
):
    setting("spark.sql.shuffle.partitions", "500")
    feed.send(make_yellow_payloads(0))
    consumer = feed.new_consumer()
    running_job = jobs.zone_revenue(warehouse, consumer)
    assert collect_values(running_job.wait(), "num_trips") == [1]
    assert (
        running_job.query.lastProgress.stateOperators[0].numShufflePartitions
        == consumer.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_polling_consumer_updates_table_as_messages_arrive(warehouse, feed):
    running_job = jobs.timed_rides(
        warehouse, feed.new_consumer(every="100 milliseconds")
    )
    try:
        for sent_count in (1, 2):
            feed.send(make_yellow_payloads(sent_count))
            running_job.query.processAllAvailable()
            assert running_job.output.read().count() == sent_count
    finally:
        running_job.query.stop()


def test_strict_consumer_fails_on_first_invalid_message(warehouse, feed):
    duplicate_key_payload = make_yellow_payloads(1)[0].replace(
        "{", '{"PULocationID": 1, '
    )
    feed.next_offset = 10
    feed.send([*make_yellow_payloads(3), "an older file with higher offsets"])
    feed.next_offset, feed.topic = 0, replace(feed.topic, batch_bytes_per_core=200)
    feed.send(
        [
            *make_yellow_payloads(0),
            duplicate_key_payload,
            '{"PULocationID": 1}',
            *make_yellow_payloads(2),
            None,
        ]
    )
    running_job = jobs.quarantine(warehouse, feed.new_consumer(), stop_at_fault=True)
    with pytest.raises(StreamingQueryException, match="offset 2"):
        running_job.wait()
    assert collect_rows(running_job.output.read(), "msg_offset", "reason") == [
        (2, "missing_key")
    ]
    assert warehouse.table("sound_rides").read().count() == 2


def test_start_position_applies_only_to_first_run(warehouse, feed):
    def consume_totals(name, consumer):
        totals_sink = SnapshotSink(warehouse, name)
        relays.count_messages(consumer, totals_sink).awaitTermination()
        return tuple(totals_sink.read().first())

    feed.send(["a"], logged_at="2025-11-01 13:59:59")
    feed.send(["b"], logged_at="2025-11-01 14:00")
    latest_consumer = feed.new_consumer(StartPosition("latest"))
    assert consume_totals("latest", latest_consumer) == (0, None, None)

    feed.send(["c"], logged_at="2025-11-01 13:00")
    assert consume_totals("latest", latest_consumer) == (1, 2, 2)
    assert consume_totals(
        "timed", feed.new_consumer(StartPosition("timestamp", "2025-11-01 14:00"))
    ) == (2, 1, 2)
    assert consume_totals("earliest", feed.new_consumer()) == (3, 0, 2)


@pytest.mark.parametrize(
    "arguments", [("soon",), ("timestamp",), ("latest", "2025-11-01")]
)
def test_start_position_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError, match="start"):
        StartPosition(*arguments)


def test_publish_returns_sent_count_and_quarantines_invalid_trips(
    spark, warehouse, feed
):
    trips_df = make_table_df(
        spark,
        "yellow_tripdata",
        [make_trip("2025-11-01"), make_trip("2025-11-01"), make_trip(None)],
    )
    for _ in range(2):
        assert (
            relays.publish_trips(
                trips_df, YELLOW_RIDE, feed.topic, warehouse.table("unsent")
            )
            == 2
        )
    assert len(set(collect_values(feed.topic.read(), "msg_offset"))) == 4
    assert collect_values(warehouse.table("unsent").read(), "tpep_pickup_datetime") == [
        None,
        None,
    ]


def test_kafka_topic_builds_reader_options_and_maps_to_message_schema(spark):
    topic = open_topic(spark, "kafka://a:9092,b:9092/rides")
    base_options = {"kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "rides"}
    assert topic.reader_options(StartPosition("latest")) == {
        **base_options,
        "startingOffsets": "latest",
    }
    assert (
        topic.reader_options(StartPosition("timestamp", "1970-01-01 00:00:01"))[
            "startingTimestamp"
        ]
        == "1000"
    )

    records_df = spark.sql(
        "SELECT 7L AS offset, TIMESTAMP '2025-11-01 12:00:00Z' AS timestamp, binary('é') AS value"
    )
    assert collect_rows(topic.as_messages(records_df)) == [(7, NOON, "é")]
    assert (
        topic.in_order()
        .as_messages(records_df.selectExpr("*", "0 AS partition"))
        .first()
        .msg_offset
        == 7
    )
    with pytest.raises(Exception, match="several partitions"):
        topic.in_order().as_messages(
            records_df.selectExpr("*", "1 AS partition")
        ).collect()
