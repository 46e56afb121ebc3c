"""Streaming job definitions. Each job writes to warehouse tables, and most can also write to a relational database."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareline.sources.jdbc import Database
from fareline.streaming import relays, sessions, windows
from fareline.streaming.consumers import Consumer
from fareline.streaming.final_windows import FinalWindows
from fareline.streaming.green_results import GreenResults
from fareline.streaming.ride_log import RideLog
from fareline.streaming.sinks import (
    BY_PICKUP_DATE,
    BY_WINDOW_DATE,
    Destination,
    AppendSink,
    Sink,
    SnapshotSink,
    create_upsert_sink,
    create_append_sink,
)
from fareline.warehouse import Warehouse


@dataclass(frozen=True)
class RunningJob:
    """A running streaming query and its output sink."""

    query: StreamingQuery
    output: Sink

    def wait(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.output.read()


Job = Callable[[Warehouse, Consumer], RunningJob]


def ride_events(destination: Destination, consumer: Consumer) -> RunningJob:
    """Store every yellow ride, routing undecodable messages to a dead-letter table."""
    events_sink = create_append_sink(destination, "ride_events", BY_PICKUP_DATE)
    dead_letter_sink = create_append_sink(destination, "undecodable_messages")
    return RunningJob(
        relays.pass_through(consumer, events_sink, dead_letter_sink), events_sink
    )


def ride_log(warehouse: Warehouse, consumer: Consumer) -> RunningJob:
    """Store every yellow ride with its offset, so that messages missed during an outage can be backfilled."""
    sink = RideLog(warehouse)
    return RunningJob(sink.start(consumer), sink)


def timed_rides(destination: Destination, consumer: Consumer) -> RunningJob:
    """Store the yellow rides that have a pickup time."""
    sink = create_append_sink(destination, "timed_rides", BY_PICKUP_DATE)
    return RunningJob(relays.store_events(consumer, sink), sink)


def quarantine(
    destination: Destination, consumer: Consumer, stop_at_fault: bool = False
) -> RunningJob:
    """Store yellow messages with exactly the expected keys. The rest go to the quarantine table, the job's output."""
    valid_sink = create_append_sink(destination, "sound_rides", BY_PICKUP_DATE)
    quarantine_sink = create_append_sink(destination, "quarantined_messages")
    return RunningJob(
        relays.validate_rides(consumer, valid_sink, quarantine_sink, stop_at_fault),
        quarantine_sink,
    )


def long_trips(
    warehouse: Warehouse, consumer: Consumer, above_miles: float = 5
) -> RunningJob:
    """Count all green rides and those longer than ``above_miles``."""
    sink = SnapshotSink(warehouse, "long_trip_counts")
    return RunningJob(relays.count_long_trips(consumer, sink, above_miles), sink)


def zone_revenue(
    destination: Destination, consumer: Consumer, size: str = "1 hour"
) -> RunningJob:
    """Aggregate yellow trip counts and revenue per tumbling window and zone."""
    sink = create_upsert_sink(destination, "zone_revenue", windows.ZONE_WINDOW_KEY)
    return RunningJob(windows.zone_revenue(consumer, sink, size), sink)


def sliding_demand(
    destination: Destination,
    consumer: Consumer,
    size: str = "1 hour",
    slide: str = "15 minutes",
) -> RunningJob:
    """Aggregate yellow trip counts and revenue per sliding window and zone."""
    sink = create_upsert_sink(destination, "sliding_demand", windows.ZONE_WINDOW_KEY)
    return RunningJob(windows.sliding_demand(consumer, sink, size, slide), sink)


def recent_counts(destination: Destination, consumer: Consumer) -> RunningJob:
    """Count yellow pickups per hour and zone, with ten minutes of allowed lateness."""
    sink = create_upsert_sink(
        destination, "recent_zone_counts", windows.ZONE_WINDOW_KEY
    )
    return RunningJob(windows.recent_zone_counts(consumer, sink), sink)


def zone_counts(destination: Destination, consumer: Consumer) -> RunningJob:
    """Count green pickups per five-minute window and zone."""
    sink = create_upsert_sink(destination, "zone_counts", windows.ZONE_WINDOW_KEY)
    return RunningJob(windows.zone_counts(consumer, sink), sink)


def hourly_tips(destination: Destination, consumer: Consumer) -> RunningJob:
    """Aggregate green trip counts and tips per hour."""
    sink = create_upsert_sink(
        destination, "hourly_tips", windows.WINDOW_KEY, partition_by=None
    )
    return RunningJob(windows.tip_totals(consumer, sink), sink)


def zone_sessions(destination: Destination, consumer: Consumer) -> RunningJob:
    """Group green pickups into session windows per zone."""
    sink = sessions.session_sink(destination, "zone_sessions")
    return RunningJob(sessions.zone_sessions(consumer, sink), sink)


def green_results(database: Database, consumer: Consumer) -> RunningJob:
    """Write the green topic's sessions, five-minute counts and hourly tips to database tables with primary keys."""
    sink = GreenResults(database)
    return RunningJob(sink.start(consumer), sink)


def final_windows(warehouse: Warehouse, consumer: Consumer) -> RunningJob:
    """Aggregate yellow trips and revenue per ten-second window and zone, publishing each window once when it closes."""
    job = final_window_tables(warehouse)
    return RunningJob(job.start(consumer), job.published)


def final_window_tables(warehouse: Warehouse) -> FinalWindows:
    """Return the tables used by :func:`final_windows`, so that open windows can be closed after the input ends."""
    return FinalWindows(
        AppendSink(warehouse, "final_windows", BY_WINDOW_DATE),
        warehouse.table("open_windows"),
    )


# Jobs that can write to either a database or a warehouse.
DATABASE_JOBS: dict[str, Callable[[Destination, Consumer], RunningJob]] = {
    "ride-events": ride_events,
    "timed-rides": timed_rides,
    "quarantine": quarantine,
    "zone-revenue": zone_revenue,
    "sliding-demand": sliding_demand,
    "recent-counts": recent_counts,
    "zone-counts": zone_counts,
    "hourly-tips": hourly_tips,
    "zone-sessions": zone_sessions,
}

JOBS: dict[str, Job] = {
    **DATABASE_JOBS,
    "long-trips": long_trips,
    "ride-log": ride_log,
    "final-windows": final_windows,
}
