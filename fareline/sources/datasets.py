"""Input tables for the predefined queries: one Parquet file or directory per table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareline.warehouse import Warehouse

MESSAGE_COLUMNS = "msg_offset BIGINT, logged_at TIMESTAMP_NTZ, payload STRING"

TABLE_COLUMNS = {
    "yellow_tripdata": """
        vendorid BIGINT, tpep_pickup_datetime TIMESTAMP_NTZ, tpep_dropoff_datetime TIMESTAMP_NTZ,
        passenger_count INT, trip_distance DOUBLE, ratecodeid INT, store_and_fwd_flag STRING,
        pulocationid BIGINT, dolocationid BIGINT, payment_type BIGINT, fare_amount DOUBLE, extra DOUBLE,
        mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE,
        total_amount DOUBLE, congestion_surcharge DOUBLE, file_month DATE""",
    "green_tripdata": """
        vendorid BIGINT, lpep_pickup_datetime TIMESTAMP_NTZ, lpep_dropoff_datetime TIMESTAMP_NTZ,
        store_and_fwd_flag STRING, ratecodeid STRING, pulocationid BIGINT, dolocationid BIGINT,
        passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE,
        tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE,
        total_amount DOUBLE, payment_type BIGINT, trip_type INT, congestion_surcharge DOUBLE, file_month DATE""",
    "fhv_tripdata": """
        dispatching_base_num STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ,
        pulocationid BIGINT, dolocationid BIGINT, sr_flag INT, affiliated_base_number STRING, file_month DATE""",
    "trip_extracts": """
        taxi_type STRING, extracted_at TIMESTAMP_NTZ, vendor_id BIGINT, pickup_datetime TIMESTAMP_NTZ,
        dropoff_datetime TIMESTAMP_NTZ, passenger_count INT, trip_distance DOUBLE, ratecode_id INT,
        store_and_fwd_flag STRING, pu_location_id BIGINT, do_location_id BIGINT, payment_type BIGINT,
        fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE,
        improvement_surcharge DOUBLE, total_amount DOUBLE, congestion_surcharge DOUBLE""",
    "trip_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "ride_messages": MESSAGE_COLUMNS,
    "green_messages": MESSAGE_COLUMNS,
    "ride_pages": "feed_id BIGINT, page_no BIGINT, body STRING",
    "product_documents": "document_id BIGINT, body STRING",
    "taxi_zones": "locationid BIGINT, borough STRING, zone_name STRING, service_zone STRING",
    "payment_lookup": "payment_type_id BIGINT, payment_type_name STRING",
    "documents": "doc_id BIGINT, text STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "question_vectors": "question_id BIGINT, embedding ARRAY<FLOAT>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_COLUMNS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def expose_table(warehouse: Warehouse, data_dir: str, table_name: str) -> DataFrame:
    """Register a table from the data directory as an external warehouse table with the same name."""
    return warehouse.expose(
        table_name,
        table_path(data_dir, table_name),
        schema=StructType.fromDDL(TABLE_COLUMNS[table_name]),
    )
