"""DuckDB SQL for the expected results of the star schema queries."""

_MONEY = "fare_amount extra mta_tax tip_amount tolls_amount ehail_fee improvement_surcharge total_amount".split()


def _decimal_cast_sql(name: str) -> str:
    return f"TRY_CAST({name}::VARCHAR AS DECIMAL(18, 3)) AS {name}"


def _staged_service_sql(service: str, source: str, prefix: str, rate_code: str) -> str:
    """Return the staging SQL for one service, with ``copy_no`` ranking the duplicates of each trip."""
    return f"""
    SELECT vendorid AS vendor_id, {rate_code} AS rate_code_id,
        pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
        {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
        store_and_fwd_flag, passenger_count, {_decimal_cast_sql("trip_distance")}, trip_type,
        {", ".join(map(_decimal_cast_sql, _MONEY))}, payment_type, '{service}' AS service_type,
        row_number() OVER (
            PARTITION BY vendorid, {prefix}_pickup_datetime, pulocationid
            ORDER BY {prefix}_dropoff_datetime, raw.total_amount DESC, raw) AS copy_no
    FROM ({source}) raw WHERE vendorid IS NOT NULL"""


def _ranked_trips_sql(file_filter: str = "true") -> str:
    rate_code = r"""CASE WHEN regexp_full_match(trim(ratecodeid, ' '), '[0-9]{1,9}(\.0)?')
        THEN trim(ratecodeid, ' ')::DOUBLE::INT END"""
    yellow = f"SELECT *, 1 AS trip_type, 0 AS ehail_fee FROM yellow_tripdata WHERE {file_filter}"
    green = f"SELECT * FROM green_tripdata WHERE {file_filter}"
    return f"{_staged_service_sql('Yellow', yellow, 'tpep', 'ratecodeid')} UNION ALL {_staged_service_sql('Green', green, 'lpep', rate_code)}"


STAGED_TRIPS = f"SELECT * EXCLUDE (copy_no) FROM ({_ranked_trips_sql()})"
UNIQUE_TRIPS = f"{STAGED_TRIPS} WHERE copy_no = 1"

STAGED_GREEN = f"SELECT * EXCLUDE (service_type) FROM ({STAGED_TRIPS}) WHERE service_type = 'Green'"

STAGED_YELLOW = f"""
SELECT * EXCLUDE (service_type, trip_type, ehail_fee) FROM ({STAGED_TRIPS}) WHERE service_type = 'Yellow'"""

STAGED_FOR_HIRE = """
SELECT dispatching_base_num, affiliated_base_number, pickup_datetime, dropoff_datetime,
    pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id, sr_flag
FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL"""

DEV_MONTH_TRIPS = f"SELECT * FROM ({STAGED_TRIPS}) WHERE strftime(pickup_datetime, '%Y-%m') = '2019-01'"

ENRICHED_TRIPS = f"""
SELECT md5(concat('=' || service_type, chr(31), '=' || vendor_id, chr(31), '=' || epoch_us(pickup_datetime), chr(31),
        '=' || pickup_location_id)) AS trip_id,
    vendor_id, service_type, trip.* EXCLUDE (vendor_id, service_type, payment_type),
    ifnull(trip.payment_type, 0) AS payment_type,
    ifnull((SELECT payment_type_name FROM payment_lookup WHERE payment_type_id = ifnull(trip.payment_type, 0)),
        'Unknown') AS payment_type_description
FROM ({UNIQUE_TRIPS}) trip"""

TRIP_FACT = f"""
SELECT trip_id, vendor_id, service_type, rate_code_id,
    pickup_location_id, origin.borough AS pickup_borough, origin.zone_name AS pickup_zone,
    dropoff_location_id, destination.borough AS dropoff_borough, destination.zone_name AS dropoff_zone,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
    date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes,
    {", ".join(_MONEY)}, payment_type, payment_type_description
FROM ({ENRICHED_TRIPS})
LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id"""

INCREMENTAL_FACT = f"""
WITH first_run AS (SELECT * EXCLUDE (copy_no) FROM ({_ranked_trips_sql("file_month < '2020-01-01'")}) WHERE copy_no = 1),
newest AS (SELECT max(pickup_datetime) AS mark FROM first_run),
second_run AS (SELECT trip.* FROM ({UNIQUE_TRIPS}) trip, newest WHERE mark IS NULL OR pickup_datetime > mark),
stored AS (SELECT first_run.* FROM first_run, newest WHERE mark IS NOT NULL UNION ALL FROM second_run)
SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, zone_name AS pickup_zone,
    dropoff_datetime, total_amount
FROM stored LEFT JOIN taxi_zones ON locationid = pickup_location_id"""

TRIPS_RECOVERED_BY_REFRESH = f"""
SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) FILTER (NOT refreshed) AS trips_before, count(*) FILTER (refreshed) AS trips_after,
    trips_after - trips_before AS trips_recovered
FROM (SELECT service_type, pickup_datetime, false AS refreshed FROM ({INCREMENTAL_FACT})
    UNION ALL SELECT service_type, pickup_datetime, true FROM ({UNIQUE_TRIPS}))
GROUP BY 1, 2"""

VENDORS = f"""
SELECT DISTINCT vendor_id,
    MAP {{1: 'Creative Mobile Technologies', 2: 'VeriFone Inc.', 4: 'Unknown/Other'}}[vendor_id] AS vendor_name
FROM ({UNIQUE_TRIPS})"""

MONTHLY_ZONE_REVENUE = f"""
SELECT ifnull(pickup_zone, 'Unknown Zone') AS pickup_zone, date_trunc('month', pickup_datetime)::DATE AS revenue_month,
    service_type, sum(fare_amount) AS revenue_monthly_fare,
    {", ".join(f"sum({name}) AS revenue_monthly_{name}" for name in _MONEY[1:])},
    count(*) AS total_monthly_trips,
    {", ".join(f"avg({name}) AS avg_monthly_{name}" for name in ("passenger_count", "trip_distance"))}
FROM ({TRIP_FACT}) GROUP BY 1, 2, 3"""

BEST_GREEN_ZONE = f"""
SELECT ifnull(pickup_zone, 'Unknown Zone') AS pickup_zone, sum(total_amount) AS total_revenue
FROM ({TRIP_FACT}) WHERE service_type = 'Green' AND year(pickup_datetime) = 2020
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

GREEN_TRIPS_IN_MONTH = """
SELECT nullif(count(*), 0) AS total_trips FROM (
    SELECT DISTINCT vendorid, lpep_pickup_datetime, pulocationid FROM green_tripdata
    WHERE vendorid IS NOT NULL AND strftime(lpep_pickup_datetime, '%Y-%m') = '2019-10')"""

MODEL_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, count(*) AS row_count FROM ({query})"
    for name, query in {
        "stg_yellow_tripdata": STAGED_YELLOW,
        "stg_green_tripdata": STAGED_GREEN,
        "stg_fhv_tripdata": STAGED_FOR_HIRE,
        "int_trips_unioned": STAGED_TRIPS,
        "int_trips": UNIQUE_TRIPS,
        "fct_trips": TRIP_FACT,
        "dim_zones": "FROM taxi_zones",
        "dim_vendors": VENDORS,
        "fct_monthly_zone_revenue": MONTHLY_ZONE_REVENUE,
    }.items()
)
