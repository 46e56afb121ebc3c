"""Strict parsing of JSON string columns."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
    zip_with,
)

from fareline.functions.names import quote_identifier
from fareline.operators.frames import with_column_evaluated_once

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomly generated per process, so input cannot be crafted to contain it. It never appears in the output.
SENTINEL = f"m{secrets.token_hex(8)}"

_QUOTE_BEFORE_BRACE = r'"(?=\{|\\u007[bB])'
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def with_parsed_json(
    df: DataFrame, name: str, text: Column, json_type: str
) -> DataFrame:
    """Parse ``text`` as ``json_type`` into column ``name``, giving null unless it is exactly one value of that type.

    Keys must match exactly and extra keys are ignored. A missing or mistyped field becomes null without
    affecting the other fields.
    """
    # Spark stops parsing after the first value, so wrap the text in a larger document to detect trailing content.
    raw_json = col(name)
    document = concat(lit(f'{{"{SENTINEL}":['), raw_json, lit("]}"))
    parsed = from_json(document, f"STRUCT<{SENTINEL} ARRAY<{json_type}>>", STRICT_JSON)[
        SENTINEL
    ]
    # The input could close the wrapper array itself, and Spark skips malformed strings in fields of another type.
    # Counting the elements of an array catches both cases.
    is_single_value = json_array_length(concat(lit("["), raw_json, lit(",0]"))) == 2
    parsed_df = with_column_evaluated_once(
        df.withColumn(name, text), SENTINEL, when(is_single_value, parsed)
    )
    return parsed_df.withColumn(name, when(size(SENTINEL) == 1, get(SENTINEL, 0))).drop(
        SENTINEL
    )


def with_json_objects(
    df: DataFrame, name: str, text: Column, field: str | None = None
) -> DataFrame:
    """Parse a JSON array, top-level or under ``field``, into an array of JSON object strings; non-objects become null."""

    def parse_array(
        source_df: DataFrame, output_column: str, json_text: Column
    ) -> DataFrame:
        if field is None:
            return with_parsed_json(
                source_df, output_column, json_text, "ARRAY<STRING>"
            )
        parsed = with_parsed_json(
            source_df,
            output_column,
            json_text,
            f"STRUCT<{quote_identifier(field)} ARRAY<STRING>>",
        )
        return parsed.withColumn(output_column, col(output_column)[field])

    # Once parsed as text, the string "{}" is indistinguishable from an object. The few inputs with such strings are
    # parsed again with a space prepended to those strings. The second result is only used to detect element types.
    padded = when(
        col(name).rlike(_QUOTE_BEFORE_BRACE),
        regexp_replace(name, _QUOTE_BEFORE_BRACE, '" '),
    )
    parsed_df = parse_array(
        parse_array(df.withColumn(name, text), "_kinds", padded), name, col(name)
    )
    objects = zip_with(
        name,
        coalesce("_kinds", name),
        lambda value, kind: when(kind.startswith("{"), value),
    )
    return parsed_df.withColumn(name, objects).drop("_kinds")


def mark_numbers(text: Column) -> Column:
    """Convert JSON numbers to sentinel-prefixed strings, because parsing would rewrite ``7.50`` as ``7.5``."""
    prefix_pattern = rf'\G((?:[^"\d-]++|{_JSON_STRING})*+)'
    return regexp_replace(
        text, rf"{prefix_pattern}({_JSON_NUMBER})(?!\s*:)", f'$1"{SENTINEL}$2"'
    )


def unmark_numbers(value: Column) -> Column:
    """Restore the original number literals in a value parsed as a string after :func:`mark_numbers`."""
    return when(
        value.contains(SENTINEL),
        regexp_replace(value, f'"{SENTINEL}([^"]*)"|{SENTINEL}', "$1"),
    ).otherwise(value)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_object(*fields: Column) -> Column:
    """Serialize named columns as a JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
