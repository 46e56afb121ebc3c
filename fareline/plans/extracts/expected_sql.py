"""Expected results of the recurring extract jobs, in DuckDB SQL."""

_PARTITION_BY_TRIP_KEY = "PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount"

UPSERTED_EXTRACTS = f"""
FROM trip_extracts landed QUALIFY row_number() OVER ({_PARTITION_BY_TRIP_KEY} ORDER BY extracted_at DESC, landed) = 1"""

LATEST_EXTRACTS = f"FROM trip_extracts QUALIFY extracted_at = max(extracted_at) OVER ({_PARTITION_BY_TRIP_KEY})"

CHANGES_BY_RUN = f"""
WITH trips AS (
    SELECT extracted_at, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
        row(*COLUMNS(* EXCLUDE (extracted_at))) AS trip
    FROM trip_extracts landed QUALIFY row_number() OVER ({_PARTITION_BY_TRIP_KEY}, extracted_at ORDER BY landed) = 1)
SELECT extracted_at, count(*) FILTER (run_no = 1) AS new_trips,
    count(*) FILTER (run_no > 1 AND trip IS DISTINCT FROM earlier) AS changed_trips,
    count(*) FILTER (run_no > 1 AND trip IS NOT DISTINCT FROM earlier) AS unchanged_trips
FROM (SELECT *, row_number() OVER runs AS run_no, lag(trip) OVER runs AS earlier
    FROM trips WINDOW runs AS ({_PARTITION_BY_TRIP_KEY} ORDER BY extracted_at))
GROUP BY 1"""

STAGED_INTERVAL = f"""
SELECT pickup_datetime, dropoff_datetime, taxi_type, vendor_id, ratecode_id, store_and_fwd_flag,
    pu_location_id AS pickup_location_id, do_location_id AS dropoff_location_id, passenger_count, trip_distance,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type,
    (SELECT payment_type_name FROM payment_lookup WHERE payment_type_id = payment_type) AS payment_type_name,
    congestion_surcharge, extracted_at
FROM ({UPSERTED_EXTRACTS}) WHERE strftime(pickup_datetime, '%Y-%m') IN ('2022-01', '2022-02')"""


def daily_report_sql(staged_sql: str) -> str:
    """Build the daily report query over the staged trips selected by ``staged_sql``."""
    return f"""
    SELECT pickup_datetime::DATE AS trip_date, taxi_type, ifnull(payment_type_name, 'unknown') AS payment_type_name,
        count(*) AS trip_count, fsum(total_amount) AS total_revenue, fsum(tip_amount) AS total_tips,
        favg(trip_distance) AS avg_trip_distance
    FROM ({staged_sql}) GROUP BY ALL"""


DAILY_REPORT = daily_report_sql(STAGED_INTERVAL)

INTERVAL_CHECKS = f"""
WITH staged AS ({STAGED_INTERVAL}), report AS ({DAILY_REPORT})
SELECT *, violations = 0 AS passed FROM (VALUES
    ('payment_lookup', 'payment_type_id', 'not_null', (SELECT count(*) - count(payment_type_id) FROM payment_lookup)),
    ('payment_lookup', 'payment_type_name', 'not_null',
        (SELECT count(*) - count(payment_type_name) FROM payment_lookup)),
    ('payment_lookup', 'payment_type_id', 'unique',
        (SELECT count(*) FROM (SELECT 1 FROM payment_lookup GROUP BY payment_type_id HAVING count(*) > 1))),
    ('staged_trips', 'pickup_datetime', 'not_null', (SELECT count(*) - count(pickup_datetime) FROM staged)),
    ('staged_trips', 'taxi_type', 'not_null', (SELECT count(*) - count(taxi_type) FROM staged)),
    ('staged_trips', 'trip_distance', 'non_negative', (SELECT count(*) FROM staged WHERE trip_distance < 0)),
    ('staged_trips', 'pickup_datetime', 'custom', (SELECT count(*) - count(pickup_datetime) FROM staged)),
    ('trips_report', 'trip_count', 'non_negative', (SELECT count(*) FROM report WHERE trip_count < 0))
) checks(table_name, column_name, check_name, violations)"""

REPLACED_INTERVALS = """
FROM trip_extracts WHERE CASE
    WHEN pickup_datetime >= '2022-01-05' AND pickup_datetime < '2022-01-08' THEN false
    WHEN pickup_datetime >= '2022-02-10 12:00:00' AND pickup_datetime < '2022-02-20 06:00:00'
        THEN extracted_at = (SELECT max(extracted_at) FROM trip_extracts)
    ELSE extracted_at = (SELECT min(extracted_at) FROM trip_extracts) END"""
