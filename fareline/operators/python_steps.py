"""User-defined Python transformations over DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fareline.operators.frames import register_module_by_value

register_module_by_value(__name__)

Step = Callable[[pa.Table], pa.Table]


def python_transform(df: DataFrame, step: Step, schema: StructType | str) -> DataFrame:
    """Apply ``step`` to each batch of ``df`` on the executors.

    Batches are Arrow tables, so nulls, large integers and timezone-naive timestamps pass through unchanged. The step
    may return any number of rows. The job fails unless they have exactly the columns and types of ``schema``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    expected_schema = to_arrow_schema(schema)

    def apply_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _conform_to_schema(
                step(pa.Table.from_batches([batch])), expected_schema
            ).to_batches()

    return df.mapInArrow(apply_step, schema)


def pandas_step(step: Callable[[pd.DataFrame], pd.DataFrame]) -> Step:
    """Wrap a pandas function as an Arrow step. Columns are Arrow-backed, so null integers are not converted to NaN."""

    def apply_step(batch: pa.Table) -> pa.Table:
        return pa.Table.from_pandas(
            step(batch.to_pandas(types_mapper=pd.ArrowDtype)), preserve_index=False
        )

    return apply_step


def _conform_to_schema(output: pa.Table, expected_schema: pa.Schema) -> pa.Table:
    if _schema_signature(output.schema) != _schema_signature(expected_schema):
        raise TypeError(
            f"the step returned {_schema_signature(output.schema)} but declared {_schema_signature(expected_schema)}"
        )
    return output.select(expected_schema.names).cast(expected_schema)


def _schema_signature(schema: pa.Schema) -> list[str]:
    """Return field names and types, ignoring order. Arrow's large types hold the same values as the regular ones."""
    return sorted(f"{field.name}: {_type_name(field.type)}" for field in schema)


def _type_name(data_type: pa.DataType) -> str:
    return str(data_type).replace("large_", "").replace("list<item:", "list<element:")
