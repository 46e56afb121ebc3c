"""Queries that run the streaming jobs until a data directory's topics are drained, writing to a scratch warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from fareline.operators.frames import repartition_for_parallelism
from fareline.sources.datasets import read_table, table_path
from fareline.sources.jdbc import Database
from fareline.storage import scratch_folder
from fareline.streaming import jobs, relays, reports
from fareline.streaming.consumers import Consumer
from fareline.streaming.messages import FORMATS, GREEN_RIDE, YELLOW_RIDE
from fareline.streaming.topics import FolderTopic
from fareline.warehouse import Warehouse

CANDIDATE_DELAYS = (0, 5, 10, 60, 600, 3600, 21_600)


def publish_yellow_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow trips, and read the messages back with their decoded values."""
    decoded_df = YELLOW_RIDE.decode(
        _publish_to_topic(spark, data_dir, "yellow").read(), location_type="BIGINT"
    )
    return decoded_df.select(
        "payload",
        "pulocationid",
        "dolocationid",
        *YELLOW_RIDE.amounts,
        *YELLOW_RIDE.times,
    )


def publish_green_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the green trips, and read the messages back with their decoded values."""
    decoded_df = GREEN_RIDE.decode(
        _publish_to_topic(spark, data_dir, "green").read(), location_type="BIGINT"
    )
    return decoded_df.select("payload", *(key.lower() for key in GREEN_RIDE.keys))


def stream_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events table: every yellow message that is a JSON object, with its pickup time as a timestamp."""
    return _run_until_drained(jobs.ride_events, _yellow_topic(spark, data_dir))


def stream_validate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow messages quarantined for being malformed or having missing or extra keys."""
    return _run_until_drained(jobs.quarantine, _yellow_topic(spark, data_dir))


def stream_long_trip_count(
    spark: SparkSession, data_dir: str, above_miles: float = 5
) -> DataFrame:
    """Count all green rides and those longer than ``above_miles``."""
    return _run_until_drained(
        jobs.long_trips, _green_topic(spark, data_dir), above_miles=above_miles
    )


def stream_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow trip counts and revenue per hour and pickup zone, including late rides."""
    return _run_until_drained(jobs.zone_revenue, _yellow_topic(spark, data_dir))


def stream_sliding_demand(
    spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Aggregate yellow trip counts and revenue per pickup zone over sliding windows."""
    return _run_until_drained(
        jobs.sliding_demand, _yellow_topic(spark, data_dir), size=size, slide=slide
    )


def stream_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yellow pickups per hour and zone, evicting a window's state once the watermark is ten minutes past it."""
    return _run_until_drained(jobs.recent_counts, _yellow_topic(spark, data_dir))


def stream_five_minute_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green pickups per five-minute window and zone."""
    return _run_until_drained(jobs.zone_counts, _green_topic(spark, data_dir))


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum green trip tips per hour."""
    return _run_until_drained(jobs.hourly_tips, _green_topic(spark, data_dir)).drop(
        "num_trips"
    )


def stream_replay_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored green trips through a topic and aggregate trip counts and tips per hour."""
    return _run_until_drained(
        jobs.hourly_tips, _publish_to_topic(spark, data_dir, "green")
    )


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group green pickups into session windows per zone."""
    return _run_until_drained(jobs.zone_sessions, _green_topic(spark, data_dir))


def stream_green_results_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write green sessions, five-minute counts and hourly tips to a database, and read them back.

    ``database`` is required on a cluster, because the default is an in-process database.
    """
    database = database or Database.in_process(spark, uuid.uuid4().hex)
    return jobs.green_results(
        database, _create_consumer(_green_topic(spark, data_dir))
    ).wait()


def stream_drop_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yellow trip counts and revenue per ten-second window and zone, dropping late rides."""
    job = jobs.final_window_tables(Warehouse.scratch(spark))
    job.start(_create_consumer(_yellow_topic(spark, data_dir))).awaitTermination()
    job.close_remaining()
    return job.published.read()


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two independent consumers of the yellow topic and return the row, trip and revenue totals each stored."""
    warehouse = Warehouse.scratch(spark)
    topic = _yellow_topic(spark, data_dir)
    events_job, hourly_job = (
        job(warehouse, _create_consumer(topic))
        for job in (jobs.timed_rides, jobs.zone_revenue)
    )

    def summarize_output(consumer_name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(consumer_name).alias("consumer"),
            count("*").alias("stored_rows"),
            coalesce(F.sum("num_trips"), lit(0)).alias("num_trips"),
            F.sum("total_revenue").alias("total_revenue"),
        )

    per_ride_df = events_job.wait().selectExpr(
        "1 AS num_trips", "total_amount AS total_revenue"
    )
    return summarize_output("events", per_ride_df).unionByName(
        summarize_output("hourly", hourly_job.wait())
    )


def summarize_revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the streamed hourly zone revenue into active zones, trips and revenue per hour."""
    return reports.summarize_windows(stream_hourly_zone_revenue(spark, data_dir))


def busiest_zone_windows(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` zone windows by trip count from the streamed five-minute counts."""
    return reports.top_k_by_trip_count(
        stream_five_minute_zone_counts(spark, data_dir), k, "window_rank"
    )


def longest_sessions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` streamed sessions by trip count."""
    return reports.top_k_by_trip_count(
        stream_zone_sessions(spark, data_dir), k, "session_rank"
    )


def top_tip_hours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` hours by total tips from the streamed hourly tips."""
    return reports.get_top_tip_hours(stream_hourly_tips(spark, data_dir), k)


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's busiest hour from the streamed sliding windows, breaking ties by earliest start."""
    return reports.get_peak_window_per_zone(stream_sliding_demand(spark, data_dir))


def late_rides_by_delay(
    spark: SparkSession, data_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the yellow rides that would be late under each candidate delay, to help choose a watermark."""
    messages_df = repartition_for_parallelism(
        _yellow_topic(spark, data_dir).read(), "msg_offset"
    )
    return reports.count_late_rides(YELLOW_RIDE.events(messages_df), delays)


def _yellow_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "ride_messages"))


def _green_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "green_messages"))


def _publish_to_topic(spark: SparkSession, data_dir: str, service: str) -> FolderTopic:
    trips_df = read_table(spark, data_dir, f"{service}_tripdata")
    topic = FolderTopic(spark, scratch_folder(spark, "topic"))
    relays.publish_trips(
        trips_df,
        FORMATS[service],
        topic,
        Warehouse.scratch(spark).table("unsent_trips"),
    )
    return topic


def _create_consumer(topic: FolderTopic) -> Consumer:
    return Consumer(topic, scratch_folder(topic.spark, "progress"))


def _run_until_drained(
    job: jobs.Job, topic: FolderTopic, **job_kwargs: object
) -> DataFrame:
    return job(
        Warehouse.scratch(topic.spark), _create_consumer(topic), **job_kwargs
    ).wait()
