"""Extract products from a catalogue's JSON responses and rank brands by average price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    map_contains_key,
    posexplode,
    when,
)

from fareline.functions.names import quote_identifier
from fareline.functions.numbers import rounded_sum
from fareline.operators import json_records
from fareline.operators.frames import repartition_for_parallelism
from fareline.operators.ranking import number_rows
from fareline.sources.json_files import scan_json
from fareline.warehouse import Warehouse

DEFAULT_FIELDS = ("brand", "price")
ABSENT = "N/A"


def project_fields(
    documents: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, default: str = ABSENT
) -> DataFrame:
    """Return one row per product with the selected fields as strings.

    Numbers keep their source formatting and nested values become compact JSON. Missing keys are filled with
    ``default``, while explicit nulls are preserved.
    """
    products = _explode_products(
        documents, json_records.mark_numbers(col("body")), "MAP<STRING, STRING>"
    )

    def extract_field(name: str) -> Column:
        value = json_records.unmark_numbers(col("product")[name])
        return (
            when(map_contains_key("product", name), value)
            .otherwise(default)
            .alias(name)
        )

    return products.select("document_id", "product_no", *map(extract_field, fields))


def project_products_as_json(
    documents: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, default: str = ABSENT
) -> DataFrame:
    """Return one JSON object per product with only the selected fields, preserving their JSON types."""
    fields_ddl = ", ".join(f"{quote_identifier(name)} VARIANT" for name in fields)
    values = (
        coalesce(col("product")[name], lit(default).cast("variant")).alias(name)
        for name in fields
    )
    products = _explode_products(documents, col("body"), f"STRUCT<{fields_ddl}>")
    return products.select(json_records.json_object(*values).alias("json"))


def read_prices(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read brands and prices from JSON Lines or multiline JSON array files. Non-numeric prices become null."""
    return scan_json(spark, path, "brand STRING, price DOUBLE", multi_line)


def rank_brands(prices: DataFrame) -> DataFrame:
    """Rank brands by descending average price, rounded to two decimal places."""
    avg_price = rounded_sum(col("price"), 2, divisor=count("price"))
    brands = prices.groupBy("brand").agg(avg_price.alias("avg_price"))
    ranked_df = number_rows(
        brands, [desc_nulls_last("avg_price"), asc_nulls_last("brand")], "price_rank"
    )
    return ranked_df.withColumn("price_rank", col("price_rank").cast("int"))


def load_brand_prices(
    warehouse: Warehouse,
    documents: DataFrame,
    json_folder: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Write the projected products to a new ``json_folder``, then store the brand ranking computed from those files."""
    if not set(DEFAULT_FIELDS) <= set(fields):
        raise ValueError(f"the ranking needs the fields {', '.join(DEFAULT_FIELDS)}")
    project_products_as_json(documents, fields).write.text(json_folder)
    return warehouse.store(
        "brand_prices", rank_brands(read_prices(warehouse.spark, json_folder))
    )


def _explode_products(
    documents: DataFrame, body: Column, product_schema: str
) -> DataFrame:
    """Explode each products array into one row per object. Elements may have mixed types, so they are extracted as strings first."""
    parsed_df = json_records.with_json_objects(
        repartition_for_parallelism(documents, "document_id"),
        "objects",
        body,
        field="products",
    )
    elements = parsed_df.select(
        "document_id", posexplode("objects").alias("position", "element")
    )
    products = json_records.with_parsed_json(
        elements, "product", col("element"), product_schema
    )
    return products.filter("product IS NOT NULL").selectExpr(
        "document_id", "position + 1 AS product_no", "product"
    )
