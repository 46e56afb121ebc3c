"""Staging models that standardize the column names and types of raw trips.

A raw table may have been loaded with an inferred schema, so its columns are first cast to the declared types,
which is a no-op where they already match. The models are SQL expressions, so that one definition serves as both
a DataFrame transformation and a catalog view.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fareline.functions.times import DateTimeLike, as_datetime
from fareline.sources.datasets import TABLE_COLUMNS
from fareline.warehouse import Warehouse

DEV_SAMPLE = ("2019-01-01", "2019-02-01")
MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

Period = tuple[DateTimeLike, DateTimeLike]


def get_target_period(target: str, dev_sample: Period = DEV_SAMPLE) -> Period | None:
    """Return the pickup time range for a build target: ``dev_sample`` for ``dev``, otherwise None (no filter)."""
    return dev_sample if target == "dev" else None


def amount_sql(name: str) -> str:
    """Return SQL that casts a double to DECIMAL(18, 3), rounding half up; null if non-finite or too large."""
    # Spark casts a double to decimal via a string, which is slow. Most amounts are exact thousandths, so these
    # are cast via an interval: the only cast that turns a scaled integer into a decimal without any arithmetic.
    thousandths = f"rint({name} * 1000)"
    return f"""CASE WHEN abs({name}) < 1e6 AND {thousandths} / 1000 = {name}
        THEN CAST(CAST({thousandths} AS INT) * INTERVAL '0.001' SECOND AS DECIMAL(18, 3))
        ELSE try_cast({name} AS DECIMAL(18, 3)) END"""


def code_sql(name: str) -> str:
    """Return SQL that parses a string as an integer code, allowing padding and a trailing ``.0``; null if invalid."""
    return rf"try_cast(nullif(regexp_extract({name}, r'^ *([0-9]{{1,9}})(\.0)? *\z'), '') AS INT)"


@dataclass(frozen=True)
class StagingModel:
    """Maps staged columns to raw columns, with optional conversions. Rows where ``required`` is null are dropped.

    A value that cannot be cast becomes null, or fails the job in ``strict`` mode.
    """

    raw_table: str
    required: str
    columns: Mapping[str, str]
    conversions: Mapping[str, Callable[[str], str]] = field(default_factory=dict)

    @property
    def view_name(self) -> str:
        """The name of the staging view."""
        return f"stg_{self.raw_table}"

    def kept_rows(
        self, raw_df: DataFrame, period: Period | None = None, strict: bool = False
    ) -> DataFrame:
        """Return the raw rows that pass the staging filter, with the mapped columns in declared order and types."""
        return raw_df.selectExpr(*self._typed_list(strict)).filter(
            self._condition(period)
        )

    def apply(
        self, raw_df: DataFrame, period: Period | None = None, strict: bool = False
    ) -> DataFrame:
        """Stage raw rows, optionally filtered to pickups within ``period``."""
        return self.kept_rows(raw_df, period, strict).selectExpr(
            *self._staged_list(strict)
        )

    def publish(
        self, warehouse: Warehouse, period: Period | None = None, strict: bool = False
    ) -> DataFrame:
        """Publish the model as a view over its raw table in the warehouse."""
        cast_query = f"SELECT {', '.join(self._typed_list(strict))} FROM {warehouse.full_name(self.raw_table)}"
        query = f"SELECT {', '.join(self._staged_list(strict))} FROM ({cast_query}) WHERE {self._condition(period)}"
        return warehouse.publish_view(self.view_name, query)

    def _condition(self, period: Period | None) -> str:
        condition = f"{self.required} IS NOT NULL"
        if period is None:
            return condition
        start, end = (f"TIMESTAMP_NTZ '{as_datetime(bound)}'" for bound in period)
        pickup_column = self.columns["pickup_datetime"]
        return f"{condition} AND {pickup_column} >= {start} AND {pickup_column} < {end}"

    def _typed_list(self, strict: bool) -> list[str]:
        schema = StructType.fromDDL(TABLE_COLUMNS[self.raw_table])
        cast = "CAST" if strict else "try_cast"
        mapped_columns = (
            column for column in schema if column.name in self.columns.values()
        )
        return [
            f"{cast}({column.name} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in mapped_columns
        ]

    def _staged_list(self, strict: bool) -> list[str]:
        def column_sql(name: str, raw_name: str) -> str:
            if name not in self.conversions:
                return raw_name
            converted = self.conversions[name](raw_name)
            error_sql = (
                f"raise_error(concat('{raw_name} does not fit its type: ', {raw_name}))"
            )
            return (
                f"coalesce({converted}, CASE WHEN {raw_name} IS NOT NULL THEN {error_sql} END)"
                if strict
                else converted
            )

        return [
            f"{column_sql(name, raw_name)} AS {name}"
            for name, raw_name in self.columns.items()
        ]


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _cab_column_mapping(
    time_prefix: str, lacks: tuple[str, ...] = ()
) -> dict[str, str]:
    columns = {
        "vendor_id": "vendorid",
        "rate_code_id": "ratecodeid",
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "pickup_datetime": f"{time_prefix}_pickup_datetime",
        "dropoff_datetime": f"{time_prefix}_dropoff_datetime",
        **_identity_mapping(
            "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type"
        ),
        **_identity_mapping(*MONEY_COLUMNS, "payment_type"),
    }
    return {name: raw_name for name, raw_name in columns.items() if name not in lacks}


_AMOUNT_CONVERSIONS = dict.fromkeys(("trip_distance", *MONEY_COLUMNS), amount_sql)

YELLOW = StagingModel(
    "yellow_tripdata",
    "vendorid",
    _cab_column_mapping("tpep", lacks=("trip_type", "ehail_fee")),
    _AMOUNT_CONVERSIONS,
)
GREEN = StagingModel(
    "green_tripdata",
    "vendorid",
    _cab_column_mapping("lpep"),
    {**_AMOUNT_CONVERSIONS, "rate_code_id": code_sql},
)
FOR_HIRE = StagingModel(
    "fhv_tripdata",
    "dispatching_base_num",
    {
        **_identity_mapping(
            "dispatching_base_num",
            "affiliated_base_number",
            "pickup_datetime",
            "dropoff_datetime",
        ),
        "pickup_location_id": "pulocationid",
        "dropoff_location_id": "dolocationid",
        "sr_flag": "sr_flag",
    },
)
MODELS = (YELLOW, GREEN, FOR_HIRE)
