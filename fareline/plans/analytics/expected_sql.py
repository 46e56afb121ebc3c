"""Expected results of the exact analytical queries, in DuckDB SQL."""

SHORT_TRIP_COUNT = """
SELECT count(*) FILTER (trip_distance <= 1 AND strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11') AS trip_count
FROM green_tripdata"""

LONGEST_TRIP_DAY = """
SELECT min(lpep_pickup_datetime)::DATE AS pickup_day, trip_distance FROM green_tripdata
WHERE trip_distance = (SELECT max(trip_distance) FROM green_tripdata WHERE trip_distance < 100)
GROUP BY trip_distance"""

TOP_ZONE_ON_DAY = """
SELECT zone_name, round(fsum(total_amount), 2) AS total_amount
FROM green_tripdata JOIN taxi_zones ON locationid = pulocationid WHERE lpep_pickup_datetime::DATE = '2025-11-18'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

LARGEST_TIP_DROPOFF = """
SELECT zone_name AS dropoff_zone, tip_amount AS largest_tip
FROM green_tripdata JOIN taxi_zones ON locationid = dolocationid
WHERE NOT isnan(tip_amount) AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone_name = 'Fenlow North')
ORDER BY 2 DESC, 1 LIMIT 1"""

ZERO_FARE_COUNT = (
    "SELECT count(*) FILTER (fare_amount = 0) AS no_fare_count FROM yellow_tripdata"
)

TRIPS_ON_DAY = "SELECT count(*) FILTER (tpep_pickup_datetime::DATE = '2025-11-15') AS trip_count FROM yellow_tripdata"

LONGEST_TRIP_HOURS = """
SELECT sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS max_hours
FROM (SELECT max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)) AS seconds FROM yellow_tripdata)"""

FIRST_TRIPS = """
SELECT row_number() OVER (ORDER BY trip)::INT AS row_no, * FROM (
    SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, total_amount
    FROM yellow_tripdata WHERE file_month = '2025-11-01') trip
QUALIFY row_no <= 1000"""
