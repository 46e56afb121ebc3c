"""DuckDB reference queries that compute the expected results of the ingestion jobs."""

_YELLOW_FIELDS = """vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance ratecodeid
    store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount tolls_amount
    improvement_surcharge total_amount congestion_surcharge""".split()
_GREEN_FIELDS = """vendorid lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag ratecodeid pulocationid
    dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount ehail_fee
    improvement_surcharge total_amount payment_type trip_type congestion_surcharge""".split()

_DECIMAL = r"-?([0-9]+\.?[0-9]*|\.[0-9]+)"
_TIME = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

SPLIT_LINES = """
SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda field:
    nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
FROM trip_csv_lines WHERE regexp_matches(line_text, '\\S')"""


def _field_types(service: str, strict: bool) -> dict[str, str]:
    def get_sql_type(name: str) -> str:
        if name.endswith("datetime"):
            return "TIMESTAMP"
        if name.endswith(("id", "flag")) or (name == "trip_type" and not strict):
            return "VARCHAR"
        if name.endswith(("type", "count")):
            return "BIGINT" if name == "passenger_count" and not strict else "INT"
        return "DOUBLE" if strict else "DECIMAL(18, 3)"

    return {
        name: get_sql_type(name)
        for name in (_YELLOW_FIELDS if service == "yellow" else _GREEN_FIELDS)
    }


def validated_lines_sql(service: str, strict: bool) -> str:
    """Build SQL that parses a service's CSV lines into typed columns, with ``reason`` and ``column_name`` for rejected lines."""
    field_types = _field_types(service, strict)
    patterns = {
        "TIMESTAMP": _TIME,
        "INT": "-?[0-9]+",
        "BIGINT": "-?[0-9]+",
        "VARCHAR": "(?s).*",
    }
    cast_exprs = ", ".join(
        f"CASE WHEN regexp_full_match(fields[{index}], '{patterns.get(sql_type, _DECIMAL)}') "
        f"THEN TRY_CAST(fields[{index}] AS {sql_type}) END AS {name}"
        for index, (name, sql_type) in enumerate(field_types.items(), 1)
    )
    invalid_column_cases = " ".join(
        f"WHEN fields[{index}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for index, name in enumerate(field_types, 1)
    )
    return f"""
    SELECT *, CASE {invalid_column_cases} END AS unfit,
        CASE WHEN len(fields) < {len(field_types)} THEN 'too_few_fields'
            WHEN len(fields) > {len(field_types)} AND {strict} THEN 'too_many_fields'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason,
        CASE WHEN reason = 'bad_value' THEN unfit END AS column_name
    FROM (SELECT *, {cast_exprs} FROM ({SPLIT_LINES})
        WHERE line_no != 1 AND starts_with(file_name, '{service}_tripdata_'))"""


def loaded_trips_sql(service: str, strict: bool, file_filter: str = "true") -> str:
    """Build SQL for a service's table after loading the files matching ``file_filter`` in file name order."""
    columns = list(_field_types(service, strict))
    decimal_template = (
        r"regexp_replace({}::VARCHAR::DECIMAL(38, 18)::VARCHAR, '\.?0+$', '')"
    )
    amounts = [
        decimal_template.format(name) for name in ("fare_amount", "trip_distance")
    ]
    row_hash = f"md5(concat({', '.join([*columns[:3], 'pulocationid', 'dolocationid', *(amounts if strict else [])])}))"
    return f"""
    SELECT {row_hash if strict else f"unhex({row_hash})"} AS unique_row_id, file_name AS filename, {", ".join(columns)}
    FROM ({validated_lines_sql(service, strict)}) WHERE reason IS NULL AND {file_filter}
    QUALIFY file_name = min(file_name) OVER (PARTITION BY unique_row_id)"""


ROWS_BY_FILE_PREFIX = f"""
WITH loaded AS (
    SELECT filename FROM ({loaded_trips_sql("yellow", strict=False)})
    UNION ALL SELECT filename FROM ({loaded_trips_sql("green", strict=False)}))
SELECT file_prefix, (SELECT count(*) FROM loaded WHERE starts_with(filename, file_prefix)) AS total_rows
FROM (VALUES ('yellow_tripdata_2020-'), ('green_tripdata_2020-'), ('yellow_tripdata_2021-03')) prefixes(file_prefix)"""

CSV_COLUMN_PROFILES = f"""
WITH split AS ({SPLIT_LINES}),
headers AS (SELECT file_name, line_text AS header, fields AS names FROM split WHERE line_no = 1),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS cell, 1 AS present
    FROM split JOIN headers USING (file_name) WHERE line_text != header AND len(fields) = len(names))
SELECT file_name, column_no::INT AS column_no, ifnull(any_value(name), '') AS column_name,
    CASE WHEN count(cell) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '{_DECIMAL}')) THEN 'double'
        WHEN bool_and(regexp_full_match(cell, '{_TIME}')) AND count(TRY_CAST(cell AS TIMESTAMP)) = count(cell)
            THEN 'timestamp'
        ELSE 'string' END AS inferred_type,
    count(present) - count(cell) AS null_count, count(present) AS data_lines
FROM (SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS name FROM headers)
LEFT JOIN cells USING (file_name, column_no)
GROUP BY file_name, column_no"""

INFERRED_CSV_SCHEMAS = f"SELECT * EXCLUDE (data_lines) FROM ({CSV_COLUMN_PROFILES})"

CSV_FILE_SIZES = """
SELECT file_name, count(*) AS line_count, (sum(strlen(line_text)) + count(*))::BIGINT AS byte_count
FROM trip_csv_lines GROUP BY 1"""

TRIPS_WITH_DROPOFF_DATE = """
SELECT * EXCLUDE (file_month), tpep_dropoff_datetime::DATE AS dropoff_date FROM yellow_tripdata"""

VENDORS_IN_DROPOFF_RANGE = """
SELECT vendorid FROM yellow_tripdata
WHERE tpep_dropoff_datetime >= TIMESTAMP '2024-03-01' AND tpep_dropoff_datetime <= TIMESTAMP '2024-03-15' GROUP BY 1"""

PICKUP_ZONE_COUNTS = """
SELECT unnest(['external', 'stored']) AS table_kind, count(*) AS row_count, count(pulocationid) AS located_rows,
    count(DISTINCT pulocationid) AS distinct_pickup_zones
FROM yellow_tripdata"""

LABELLED_GREEN_TRIPS = """
SELECT 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
    strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, vendorid, passenger_count, store_and_fwd_flag, total_amount
FROM green_tripdata"""


def json_field_sql(json_expr: str, key: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field, yielding null if the key is missing or has the wrong JSON type."""
    json_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(sql_type, "'BIGINT', 'UBIGINT'")
    value = f"TRY_CAST({json_expr} ->> '$.{key}' AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '$.{key}') IN ({json_types}) THEN {value} END"


def _utc_time_sql(key: str) -> str:
    text = json_field_sql("ride", key, "VARCHAR")
    has_timezone = f"regexp_full_match({text}, '[0-9-]{{10}}T[0-9:.]+(Z|[+-][0-9:]+)')"
    return f"CASE WHEN {has_timezone} THEN make_timestamp(epoch_us(TRY_CAST({text} AS TIMESTAMPTZ))) END"


PAGED_RIDES = f"""
WITH arrays AS (
    SELECT feed_id, page_no, json_extract(TRY_CAST(body AS JSON), '$[*]') AS rides FROM ride_pages WHERE page_no >= 1),
taken AS (FROM arrays WHERE len(rides) > 0 QUALIFY page_no = row_number() OVER (PARTITION BY feed_id ORDER BY page_no))
SELECT feed_id, page_no, record_no::INT AS record_no,
    {_utc_time_sql("Trip_Pickup_DateTime")} AS trip_pickup_date_time,
    {_utc_time_sql("Trip_Dropoff_DateTime")} AS trip_dropoff_date_time,
    {json_field_sql("ride", "Payment_Type", "VARCHAR")} AS payment_type,
    {json_field_sql("ride", "Passenger_Count", "BIGINT")} AS passenger_count,
    {json_field_sql("ride", "Trip_Distance", "DOUBLE")} AS trip_distance,
    {json_field_sql("ride", "Fare_Amt", "DOUBLE")} AS fare_amt,
    {json_field_sql("ride", "Tip_Amt", "DOUBLE")} AS tip_amt,
    {json_field_sql("ride", "Total_Amt", "DOUBLE")} AS total_amt
FROM (SELECT feed_id, page_no, generate_subscripts(rides, 1) AS record_no, unnest(rides) AS ride FROM taken)"""

FEED_ENDINGS = f"""
WITH ends AS (
    SELECT feed_id, ifnull(max(taken.page_no), 0) + 1 AS end_page
    FROM (SELECT DISTINCT feed_id FROM ride_pages) LEFT JOIN ({PAGED_RIDES}) taken USING (feed_id) GROUP BY 1)
SELECT ends.*, CASE WHEN page_no IS NULL THEN 'missing'
    WHEN json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN 'empty' ELSE 'broken' END AS ending
FROM ends LEFT JOIN ride_pages ON ride_pages.feed_id = ends.feed_id AND page_no = end_page"""

PAYMENT_LABELS = (
    f"SELECT payment_type, count(*) AS ride_count FROM ({PAGED_RIDES}) GROUP BY 1"
)

RIDE_DATE_SPAN = f"""
SELECT min(trip_pickup_date_time::DATE) AS start_date, max(trip_pickup_date_time::DATE) AS end_date
FROM ({PAGED_RIDES})"""

CREDIT_SHARE = f"""
SELECT ((20000 * count(*) FILTER (payment_type = 'Credit') + count(*)) // nullif(2 * count(*), 0)) / 100
    AS credit_card_pct
FROM ({PAGED_RIDES})"""

TIP_TOTAL = f"SELECT round(sum(tip_amt::DECIMAL(28, 9)), 2)::DOUBLE AS total_tips FROM ({PAGED_RIDES})"

_PRODUCTS = """
FROM (SELECT document_id, generate_subscripts(products, 1)::INT AS product_no, unnest(products) AS product
    FROM (SELECT document_id, json_extract(TRY_CAST(body AS JSON), '$.products[*]') AS products FROM product_documents))
WHERE json_type(product) = 'OBJECT'"""


def _product_text_sql(key: str) -> str:
    return f"CASE WHEN json_exists(product, '$.{key}') THEN product ->> '$.{key}' ELSE 'N/A' END AS {key}"


PRODUCT_FIELDS = f"SELECT document_id, product_no, {_product_text_sql('brand')}, {_product_text_sql('price')} {_PRODUCTS}"

BRANDS_BY_PRICE = f"""
WITH totals AS (
    SELECT brand, sum((price * 1e6)::HUGEINT) AS millionths, count(price) AS prices
    FROM (SELECT {_product_text_sql("brand")}, {json_field_sql("product", "price", "DOUBLE")} AS price {_PRODUCTS}) GROUP BY 1),
means AS (
    SELECT brand, sign(millionths) * ((abs(millionths) + 5000 * prices) // (10000 * prices)) / 100 AS avg_price
    FROM totals)
SELECT row_number() OVER (ORDER BY avg_price DESC, brand)::INT AS price_rank, * FROM means"""
