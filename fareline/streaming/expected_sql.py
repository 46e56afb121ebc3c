"""DuckDB batch queries for the expected output of each streaming job once its topic is fully consumed."""

from fareline.plans.ingest.expected_sql import json_field_sql


def _decoded_messages_sql(topic: str, **fields: str) -> str:
    columns = ", ".join(
        f"{json_field_sql('message', key, sql_type)} AS {key.lower()}"
        for key, sql_type in fields.items()
    )
    return f"""
    SELECT msg_offset, logged_at, {columns}
    FROM (SELECT *, TRY_CAST(payload AS JSON) AS message FROM {topic}) WHERE json_type(message) = 'OBJECT'"""


def _window_start_sql(window_duration: str) -> str:
    return f"time_bucket(INTERVAL '{window_duration}', event_time) AS window_start"


_SHARED_FIELDS = {
    "PULocationID": "INT",
    "DOLocationID": "INT",
    "trip_distance": "DOUBLE",
    "total_amount": "DOUBLE",
}

YELLOW_RIDES = f"""
SELECT *, CASE WHEN tpep_pickup_datetime BETWEEN -62135596800000 AND 253402300799999
    THEN epoch_ms(tpep_pickup_datetime) END AS event_time
FROM ({_decoded_messages_sql("ride_messages", **_SHARED_FIELDS, tpep_pickup_datetime="BIGINT")})"""

_GREEN_RIDES = f"""
SELECT *, CASE WHEN strftime(TRY_CAST(lpep_pickup_datetime AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = lpep_pickup_datetime
    THEN TRY_CAST(lpep_pickup_datetime AS TIMESTAMP) END AS event_time
FROM ({_decoded_messages_sql("green_messages", **_SHARED_FIELDS, lpep_pickup_datetime="VARCHAR", tip_amount="DOUBLE")})"""

YELLOW_EVENTS = f"FROM ({YELLOW_RIDES}) WHERE event_time IS NOT NULL"
_GREEN_EVENTS = f"FROM ({_GREEN_RIDES}) WHERE event_time IS NOT NULL"
_REVENUE = "pulocationid, count(*) AS num_trips, fsum(total_amount) AS total_revenue"

RIDE_EVENTS = f"""
SELECT pulocationid, dolocationid, trip_distance, total_amount, event_time AS pickup_datetime FROM ({YELLOW_RIDES})"""

QUARANTINED_MESSAGES = """
SELECT msg_offset,
    CASE WHEN json_type(message) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN NOT list_has_all(json_keys(message), declared) THEN 'missing_key'
        WHEN NOT list_has_all(declared, json_keys(message)) THEN 'extra_key' END AS reason,
    payload
FROM (SELECT *, TRY_CAST(payload AS JSON) AS message,
    ['PULocationID', 'DOLocationID', 'trip_distance', 'total_amount', 'tpep_pickup_datetime'] AS declared
    FROM ride_messages)
WHERE reason IS NOT NULL"""

LONG_TRIP_COUNT = f"""
SELECT count(*) AS total_trips, count(*) FILTER (trip_distance > 5) AS long_trips FROM ({_GREEN_RIDES})"""

HOURLY_ZONE_REVENUE = (
    f"SELECT {_window_start_sql('1 hour')}, {_REVENUE} {YELLOW_EVENTS} GROUP BY ALL"
)

SLIDING_DEMAND = f"""
SELECT window_start, window_start + INTERVAL '1 hour' AS window_end, {_REVENUE}, favg(total_amount) AS avg_revenue
FROM (SELECT *, time_bucket(INTERVAL '15 minutes', event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    {YELLOW_EVENTS})
GROUP BY 1, 2, 3"""

ON_TIME_WINDOWS = f"""
SELECT window_start, {_REVENUE} FROM (
    SELECT *, {_window_start_sql("10 seconds")},
        max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    {YELLOW_EVENTS})
WHERE newest_before IS NULL OR window_start + INTERVAL '10 seconds' > newest_before - INTERVAL '5 seconds'
GROUP BY ALL"""

FIVE_MINUTE_ZONE_COUNTS = f"""
SELECT {_window_start_sql("5 minutes")}, pulocationid, count(*) AS num_trips {_GREEN_EVENTS} GROUP BY ALL"""

HOURLY_TIPS = f"SELECT {_window_start_sql('1 hour')}, fsum(tip_amount) AS total_tip {_GREEN_EVENTS} GROUP BY ALL"

REPLAYED_HOURLY_TIPS = """
SELECT date_trunc('hour', lpep_pickup_datetime) AS window_start, count(*) AS num_trips,
    fsum(tip_amount) FILTER (isfinite(tip_amount)) AS total_tip
FROM green_tripdata WHERE COLUMNS('datetime$|locationid$') IS NOT NULL GROUP BY 1"""

ZONE_SESSIONS = f"""
WITH gaps AS (
    SELECT pulocationid, event_time,
        event_time - lag(event_time) OVER (PARTITION BY pulocationid ORDER BY event_time) > INTERVAL '5 minutes' AS idle
    {_GREEN_EVENTS})
SELECT min(event_time) AS window_start, max(event_time) + INTERVAL '5 minutes' AS window_end, pulocationid,
    count(*) AS num_trips
FROM (SELECT *, count(*) FILTER (idle) OVER (PARTITION BY pulocationid ORDER BY event_time) AS session_no FROM gaps)
GROUP BY pulocationid, session_no"""

GREEN_RESULTS = f"""
SELECT 'pu_session_trips' AS table_name, * FROM ({ZONE_SESSIONS}) WHERE pulocationid IS NOT NULL
UNION ALL BY NAME
SELECT 'pu_trips_5min' AS table_name, * FROM ({FIVE_MINUTE_ZONE_COUNTS}) WHERE pulocationid IS NOT NULL
UNION ALL BY NAME SELECT 'hourly_tips' AS table_name, * FROM ({HOURLY_TIPS})"""

CONSUMER_TOTALS = f"""
SELECT 'events' AS consumer, count(*) AS stored_rows, count(*) AS num_trips, fsum(total_amount) AS total_revenue
{YELLOW_EVENTS}
UNION ALL SELECT 'hourly', count(*), ifnull(sum(num_trips), 0)::BIGINT, fsum(total_revenue)
FROM ({HOURLY_ZONE_REVENUE})"""

HOURLY_SUMMARY = f"""
SELECT {_window_start_sql("1 hour")}, count(DISTINCT [pulocationid]) AS locations, count(*) AS total_trips,
    round(fsum(total_amount), 2) AS revenue
{YELLOW_EVENTS} GROUP BY 1"""


def _top_three_sql(query: str, order_by: str, rank_col: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order_by})::INT AS {rank_col}, * FROM ({query}) QUALIFY {rank_col} <= 3"


BUSIEST_ZONE_WINDOWS = _top_three_sql(
    FIVE_MINUTE_ZONE_COUNTS, "num_trips DESC, window_start, pulocationid", "window_rank"
)
LONGEST_SESSIONS = _top_three_sql(
    ZONE_SESSIONS, "num_trips DESC, window_start, pulocationid", "session_rank"
)
TOP_TIP_HOURS = _top_three_sql(
    f"SELECT window_start, round(total_tip, 2) AS total_tip FROM ({HOURLY_TIPS})",
    "total_tip DESC, window_start",
    "hour_rank",
)

ZONE_PEAK_HOURS = f"""
SELECT DISTINCT ON (pulocationid) pulocationid, window_start, window_end, num_trips FROM ({SLIDING_DEMAND})
ORDER BY num_trips DESC, window_start"""

LATE_RIDES_BY_DELAY = f"""
WITH lags AS (SELECT max(event_time) OVER (ORDER BY msg_offset) - event_time AS lag {YELLOW_EVENTS})
SELECT delay_seconds, (SELECT count(*) FROM lags WHERE lag > to_seconds(delay_seconds)) AS late_rides,
    (SELECT count(*) FROM lags) AS total_rides
FROM unnest([0, 5, 10, 60, 600, 3600, 21600]) delays(delay_seconds)"""
