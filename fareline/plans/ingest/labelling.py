"""A PyArrow transform for green trips that also serves as an example step for ``python_transform``."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc

from fareline.operators.frames import register_module_by_value

register_module_by_value(__name__)

LABELLED_TRIP_COLUMNS = """
    taxi_type STRING, pickup_datetime TIMESTAMP_NTZ, dropoff_datetime TIMESTAMP_NTZ, pickup_month STRING,
    vendorid BIGINT, passenger_count INT, store_and_fwd_flag STRING, total_amount DOUBLE"""


def label_green_trips(trips: pa.Table) -> pa.Table:
    """Project green trips to ``LABELLED_TRIP_COLUMNS``, adding the taxi type, standard timestamps and pickup month."""
    pickup = trips["lpep_pickup_datetime"]
    derived_columns = {
        "taxi_type": pa.repeat("green", len(trips)),
        "pickup_datetime": pickup,
        "dropoff_datetime": trips["lpep_dropoff_datetime"],
        "pickup_month": pc.utf8_slice_codeunits(
            pickup.cast(pa.date32()).cast(pa.string()), 0, len("yyyy-MM")
        ),
    }
    passthrough_columns = (
        "vendorid",
        "passenger_count",
        "store_and_fwd_flag",
        "total_amount",
    )
    return pa.table(
        {**derived_columns, **{name: trips[name] for name in passthrough_columns}}
    )
