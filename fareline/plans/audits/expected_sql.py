"""Expected results of the data quality checks and audits, in DuckDB SQL."""

from fareline.plans.ingest.expected_sql import validated_lines_sql
from fareline.plans.star import expected_sql as star
from fareline.plans.star.expected_sql import STAGED_TRIPS, TRIP_FACT

_TRIP_KEY = "service_type, vendor_id, pickup_datetime, pickup_location_id"
_MART_KEY = "pickup_zone, revenue_month, service_type"
_LOCATIONS = ("pickup_location_id", "dropoff_location_id")

# Each check is a tuple of (check name, column, SQL after WHERE that selects the violations).
_SERVICE_TYPE_CHECK = (
    "accepted_values",
    "service_type",
    "service_type NOT IN ('Green', 'Yellow')",
)


def _not_null_checks(columns: str) -> list[tuple[str, str, str]]:
    return [("not_null", column, f"{column} IS NULL") for column in columns.split(", ")]


def _primary_key_checks(columns: str) -> list[tuple[str, str, str]]:
    check_name = "unique_combination" if "," in columns else "unique"
    return [
        (check_name, columns, f"true GROUP BY {columns} HAVING count(*) > 1"),
        *_not_null_checks(columns),
    ]


def _check_results_sql(models: dict[str, tuple[str, list]]) -> str:
    ctes = ", ".join(
        f"{table}_rows AS MATERIALIZED ({model_sql})"
        for table, (model_sql, _) in models.items()
    )
    return f"WITH {ctes} " + " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name,
            count(*) AS violations, count(*) = 0 AS passed FROM (SELECT 1 FROM {table}_rows WHERE {condition})"""
        for table, (_, checks) in models.items()
        for check, column, condition in checks
    )


_TRIP_CHECKS = [
    *_primary_key_checks("trip_id"),
    *_not_null_checks("vendor_id, service_type, pickup_datetime, total_amount"),
    _SERVICE_TYPE_CHECK,
]
_FACT_CHECKS = _TRIP_CHECKS + [
    (
        "relationships",
        column,
        f"{column} NOT IN (SELECT locationid FROM taxi_zones) AND {column} NOTNULL",
    )
    for column in _LOCATIONS
]
_MART_CHECKS = [
    *_primary_key_checks(_MART_KEY),
    *_not_null_checks("revenue_monthly_total_amount, total_monthly_trips"),
    _SERVICE_TYPE_CHECK,
]

FACT_TEST_RESULTS = f"""
SELECT check_name AS test_name, column_name, violations, passed
FROM ({_check_results_sql({"fct_trips": (TRIP_FACT, _FACT_CHECKS)})})"""

MODEL_TEST_RESULTS = _check_results_sql(
    {
        "payment_lookup": (
            "FROM payment_lookup",
            _primary_key_checks("payment_type_id"),
        ),
        "stg_green_tripdata": (
            star.STAGED_GREEN,
            _not_null_checks("vendor_id, pickup_datetime"),
        ),
        "stg_yellow_tripdata": (
            star.STAGED_YELLOW,
            _not_null_checks("vendor_id, pickup_datetime"),
        ),
        "int_trips": (star.ENRICHED_TRIPS, _TRIP_CHECKS),
        "dim_zones": (
            "SELECT locationid AS location_id FROM taxi_zones",
            _primary_key_checks("location_id"),
        ),
        "dim_vendors": (star.VENDORS, _primary_key_checks("vendor_id")),
        "fct_trips": (TRIP_FACT, _FACT_CHECKS),
        "fct_monthly_zone_revenue": (star.MONTHLY_ZONE_REVENUE, _MART_CHECKS),
    }
)

FAILING_TRIP_ROWS = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, '{column}' AS column_name,
        {"NULL" if check == "not_null" else column}::DOUBLE AS bad_value,
        taxi_type, extracted_at, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
    FROM trip_extracts WHERE {column} {condition}"""
    for check, column, condition in [
        ("not_null", "pickup_datetime", "IS NULL"),
        ("not_null", "total_amount", "IS NULL"),
        ("non_negative", "trip_distance", "< 0"),
        ("non_negative", "fare_amount", "< 0"),
        ("positive", "passenger_count", "<= 0"),
    ]
)

DUPLICATE_TRIP_KEYS = f"SELECT {_TRIP_KEY}, count(*) AS n_rows FROM ({STAGED_TRIPS}) GROUP BY ALL HAVING n_rows > 1"

DUPLICATE_ROW_IDS = """
SELECT md5(concat(vendorid, date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime),
        pulocationid, dolocationid)) AS unique_row_id,
    count(*) AS n_rows,
    count(DISTINCT (vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid)) AS n_variants,
    count(DISTINCT file_month) AS n_files
FROM yellow_tripdata GROUP BY 1 HAVING n_rows > 1"""

UNACCEPTED_PAYMENT_TYPES = f"""
SELECT payment_type, count(*) AS n_rows FROM ({TRIP_FACT}) WHERE payment_type NOT BETWEEN 1 AND 5 GROUP BY 1"""

ZONE_ORPHANS = f"WITH fact AS MATERIALIZED ({TRIP_FACT}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS missing_location_id, {_TRIP_KEY}
    FROM fact ANTI JOIN taxi_zones ON locationid = {column} WHERE {column} IS NOT NULL"""
    for column in _LOCATIONS
)

SOURCE_FRESHNESS = """
SELECT *, epoch(TIMESTAMP '2025-12-02 12:00:00' - newest_pickup) / 3600 AS age_hours,
    CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END AS status
FROM (VALUES
    ('yellow_tripdata', (SELECT max(tpep_pickup_datetime) FROM yellow_tripdata)),
    ('green_tripdata', (SELECT max(lpep_pickup_datetime) FROM green_tripdata)),
    ('fhv_tripdata', (SELECT max(pickup_datetime) FROM fhv_tripdata))) sources(source_name, newest_pickup)"""

PICKUPS_BY_FILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_name, file_month, count(*) FILTER (months < 0) AS earlier_rows,
        count(*) FILTER (months = 0) AS own_month_rows, count(*) FILTER (months > 0) AS later_rows,
        count(*) - count(months) AS undated_rows
    FROM (SELECT file_month, date_diff('month', file_month, {prefix}pickup_datetime) AS months FROM {table})
    GROUP BY file_month"""
    for table, prefix in (
        ("yellow_tripdata", "tpep_"),
        ("green_tripdata", "lpep_"),
        ("fhv_tripdata", ""),
    )
)

REJECTED_CSV_LINES = " UNION ALL ".join(
    f"""SELECT file_name, line_no, reason, column_name, line_text
    FROM ({validated_lines_sql(service, strict=True)}) WHERE reason IS NOT NULL"""
    for service in ("yellow", "green")
)
