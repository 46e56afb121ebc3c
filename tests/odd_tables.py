"""Small edge-case tables: nulls, NaN, ties, boundary values, DST transitions and malformed text.

All data is synthetic, and the invalid CSV lines and JSON payloads are intentionally malformed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq

from fareline.sources.datasets import TABLE_COLUMNS, table_path
from tests.support import make_arrow_table, parse_time

NAN, INF = math.nan, math.inf
EDGE_CASE_AMOUNTS = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    -7.5,
    0.0005,
    1.0005,
    -2.0015,
    12.34,
    999999.9995,
    1e15,
)
# In New York local time, the first timestamp does not exist and the second is ambiguous.
DST_TRANSITION_TIMES = ("2024-03-10 02:30:00", "2025-11-02 01:30:00")

YELLOW_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,store_and_fwd_flag,"
    "PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,"
    "total_amount,congestion_surcharge"
)
GREEN_HEADER = (
    "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,store_and_fwd_flag,RatecodeID,PULocationID,DOLocationID,"
    "passenger_count,trip_distance,fare_amount,extra,mta_tax,tip_amount,tolls_amount,ehail_fee,improvement_surcharge,"
    "total_amount,payment_type,trip_type,congestion_surcharge"
)

_DEFAULT_TRIP = {
    "vendorid": 1,
    "passenger_count": 1,
    "trip_distance": 2.5,
    "ratecodeid": 1,
    "store_and_fwd_flag": "N",
    "pulocationid": 58,
    "dolocationid": 2,
    "payment_type": 1,
    "trip_type": 2,
    "fare_amount": 10.0,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 2.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "total_amount": 13.3,
    "congestion_surcharge": 2.5,
}


def write_tables(data_dir: str, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    for name in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), table_path(data_dir, name)
        )
    return data_dir


def make_trip(
    pickup: str | None,
    minutes: float | None = 10,
    month: str | None = None,
    **overrides: object,
) -> dict:
    """Build a row for the yellow, for-hire and extract tables. The file month defaults to the pickup month."""
    start = pickup and parse_time(pickup)
    end = (
        None
        if minutes is None
        else (start or parse_time("2019-01-15")) + timedelta(minutes=minutes)
    )
    row = {
        **_DEFAULT_TRIP,
        "file_month": date.fromisoformat(f"{month or (pickup or '2019-01')[:7]}-01"),
        **overrides,
    }
    for prefix in ("tpep_", "lpep_", ""):
        row |= {f"{prefix}pickup_datetime": start, f"{prefix}dropoff_datetime": end}
    aliases = {"vendor_id": "vendorid", "ratecode_id": "ratecodeid"}
    aliases |= {"pu_location_id": "pulocationid", "do_location_id": "dolocationid"}
    return row | {alias: row[raw_name] for alias, raw_name in aliases.items()}


def as_green(row: Mapping) -> dict:
    """Convert a trip to the green table's schema, where the rate code is a string."""
    return {
        **row,
        "ratecodeid": None if row["ratecodeid"] is None else str(row["ratecodeid"]),
    }


def make_csv_line(header: str = YELLOW_HEADER, **overrides: str) -> str:
    """Build a CSV line for the given header from valid defaults and field overrides."""
    defaults = {name: str(value) for name, value in _DEFAULT_TRIP.items()}
    fields = {
        **defaults,
        "pickup": "2021-01-05 08:00:00",
        "dropoff": "2021-01-05 08:10:00",
        **overrides,
    }
    names = (
        name[5:].removesuffix("_datetime") if "_datetime" in name else name
        for name in header.lower().split(",")
    )
    return ",".join(fields.get(name, "") for name in names)


def to_epoch_millis(time: str) -> int:
    """Convert a UTC timestamp to epoch milliseconds, the format used in yellow ride messages."""
    return round(parse_time(time).replace(tzinfo=UTC).timestamp() * 1000)


def make_yellow_payload(
    time: str, zone: object = 117, total: object = 10.0, **overrides: object
) -> str:
    """Build the JSON payload of a yellow ride message."""
    ride = {
        "PULocationID": zone,
        "DOLocationID": 2,
        "trip_distance": 1.5,
        "total_amount": total,
    }
    return json.dumps(
        {**ride, "tpep_pickup_datetime": to_epoch_millis(time), **overrides}
    )


def make_green_payload(time: str, zone: object = 58, **overrides: object) -> str:
    """Build the JSON payload of a green ride message."""
    times = dict.fromkeys(
        ("lpep_pickup_datetime", "lpep_dropoff_datetime"), time.replace(" ", "T")
    )
    ride = {
        "PULocationID": zone,
        "DOLocationID": 2,
        "passenger_count": 1,
        "trip_distance": 1.5,
    }
    return json.dumps(
        {**times, **ride, "tip_amount": 1.25, "total_amount": 10.0, **overrides}
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows for every table, keyed by table name."""
    trips = _make_trips()
    rng = np.random.default_rng(7)
    rate_codes = (
        "01",
        " 1 ",
        "1.0",
        "1.5",
        "R1",
        "",
        " ",
        "1\n",
        "٣",
        "123456789",
        "1234567890",
        "-1",
        "1.00",
    )
    rate_code_trips = [
        make_trip(f"2019-01-03 00:00:{second:02d}", ratecodeid=code)
        for second, code in enumerate(rate_codes)
    ]
    bases = ("B00001", "b00001", " B00001 ", "", None)
    return {
        "yellow_tripdata": trips,
        "green_tripdata": [*map(as_green, trips[1:]), *rate_code_trips],
        "fhv_tripdata": [
            {**row, "dispatching_base_num": bases[i % 5]}
            for i, row in enumerate(trips[:25])
        ],
        "trip_extracts": _make_extracts(),
        "trip_csv_lines": _make_csv_lines(),
        "ride_messages": _make_messages(_make_yellow_payloads()),
        "green_messages": _make_messages(_make_green_payloads()),
        "ride_pages": _make_pages(),
        "product_documents": [
            {"document_id": i, "body": body}
            for i, body in enumerate(_make_product_bodies())
        ],
        "taxi_zones": _make_zones(),
        "payment_lookup": [
            {"payment_type_id": code, "payment_type_name": name}
            for code, name in enumerate(
                ("flex", "card", ' a, "b" ', "", "null", "unknown", "card")
            )
        ],
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(_TEXTS)],
        "benchmark": [
            {"item_id": i, "text": text} for i, text in enumerate(_QUESTIONS)
        ],
        "embeddings": [
            {"vec_id": 100 - i, "embedding": vector}
            for i, vector in enumerate(_make_vectors(rng, 40))
        ],
        "question_vectors": [
            {"question_id": i, "embedding": vector}
            for i, vector in enumerate(_make_vectors(rng, 4))
        ],
    }


def _make_trips() -> list[dict]:
    shared_pickup = "2019-10-05 09:00:00"
    duplicate_trips = [
        make_trip(shared_pickup, None),
        make_trip(shared_pickup, 5, total_amount=-13.3),
        make_trip(shared_pickup, 5, total_amount=None),
        make_trip(shared_pickup, 5, passenger_count=None),
        make_trip(shared_pickup, 5, passenger_count=2),
        make_trip(shared_pickup, 5, passenger_count=2),
        make_trip(shared_pickup, 9, month="2020-01", total_amount=99.0),
        make_trip(shared_pickup, 5, vendorid=None),
        make_trip(shared_pickup, 5, pulocationid=None),
        make_trip(shared_pickup, 4, pulocationid=None, dolocationid=None),
        make_trip(shared_pickup, 5, pulocationid=1, dolocationid=23),
        make_trip(shared_pickup, 5, pulocationid=12, dolocationid=3),
    ]
    boundary_times = (
        *DST_TRANSITION_TIMES,
        "2018-12-31 23:59:59.999999",
        "2019-01-01",
        "2019-01-31 23:59:59",
        "2019-02-01",
        "2020-01-01",
        "2024-02-29 23:50:00",
        "2024-03-14 23:50:00",
        "2024-03-14 23:50:01",
        "2025-11-15",
        "2025-11-16",
        "2025-11-18 23:59:59",
        "2025-11-29 23:59:59",
        "2025-11-30",
        "2025-12-01 12:00:00",
    )
    amount_trips = [
        make_trip(
            f"{day} 07:{minute:02d}:00",
            pulocationid=minute % 7,
            **dict.fromkeys(columns, amount),
        )
        for day, columns in (
            (
                "2019-01-10",
                ("trip_distance", "fare_amount", "extra", "total_amount", "ehail_fee"),
            ),
            ("2025-11-19", ("trip_distance", "fare_amount")),
        )
        for minute, amount in enumerate(EDGE_CASE_AMOUNTS)
    ]
    return [
        *duplicate_trips,
        *amount_trips,
        *(
            make_trip(time, vendorid=i % 7 + 1, payment_type=(None, 0, 3, 5, 7)[i % 5])
            for i, time in enumerate(boundary_times)
        ),
        make_trip(None),
        make_trip(None, None, vendorid=4),
        make_trip(None, 3, month="2020-01", vendorid=2),
        make_trip("1969-12-31 23:59:59.500000", 0.02, month="2019-02"),
        make_trip("2019-10-20", file_month=date(2019, 10, 15)),
        make_trip("2019-10-21", month="0001-01"),
        make_trip("2019-12-31 20:00:00", -90, store_and_fwd_flag=" "),
        make_trip("2019-12-31 20:00:00", month="2020-01", vendorid=2),
        make_trip(
            "2020-02-02 00:00:59",
            1 / 30,
            pulocationid=999,
            dolocationid=0,
            tip_amount=NAN,
            store_and_fwd_flag="",
        ),
        make_trip(
            "2020-02-03",
            60 * 90.005,
            vendorid=2**40,
            ratecodeid=None,
            dolocationid=3,
            trip_distance=99.99,
        ),
        make_trip("2024-03-05", vendorid=None, trip_distance=100.0),
        make_trip("2025-11-18 10:00:00", pulocationid=4, tip_amount=None),
        make_trip("2025-11-18 11:00:00", pulocationid=5, total_amount=None),
    ]


def _make_extracts() -> list[dict]:
    times = (
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2022-01-05",
        "2022-01-07 23:59:59",
        "2022-01-08",
        None,
    )
    times += (
        "2022-02-10 11:59:59",
        "2022-02-10 12:00:00",
        "2022-02-15",
        "2022-02-20 06:00:00",
        "2022-03-01",
    )
    first_run = [
        make_trip(time, payment_type=(None, 5, 7, 2)[i % 4])
        for i, time in enumerate(times)
    ]
    first_run += [
        make_trip("2022-01-20", fare_amount=fare, trip_distance=-1.0)
        for fare in (None, NAN, 0.0, -3.0)
    ]
    second_run = [
        {**row, "tip_amount": None, "taxi_type": "green"} for row in first_run[1::2]
    ]
    second_run += [
        make_trip("2022-01-20", fare_amount=-0.0, passenger_count=0),
        make_trip(None, None, total_amount=None),
    ]
    third_run = [
        make_trip("2022-02-15", vendorid=vendor, ratecodeid=code)
        for vendor in (None, 2)
        for code in (99, 5, 5)
    ]
    third_run += [
        make_trip("2022-02-20 05:59:59", pulocationid=None),
        make_trip("2022-01-20", fare_amount=NAN, extra=1.0),
    ]
    runs = {
        "2022-05-01 06:00:00.000001": first_run,
        "2022-05-02": second_run,
        "2022-05-03": third_run,
    }
    return [
        {"taxi_type": "yellow", **row, "extracted_at": parse_time(run_time)}
        for run_time, rows in runs.items()
        for row in rows
    ]


def _make_csv_lines() -> list[dict]:
    def make_data_lines(header: str) -> list[str]:
        overrides = [
            {},
            {},
            {"fare_amount": "10.00", "trip_distance": "2.50"},
            {"fare_amount": ".50"},
            {"fare_amount": "10000000", "trip_distance": "0.0005"},
            {"fare_amount": "0.00000001"},
            {"fare_amount": "-0", "trip_distance": "7."},
            {
                "pickup": DST_TRANSITION_TIMES[0],
                "vendorid": '"2"',
                "store_and_fwd_flag": '"a, ""b"""',
            },
            {"pickup": "", "vendorid": " 2 ", "fare_amount": '""'},
            {"dropoff": "", "pulocationid": "1", "dolocationid": "23"},
            {"passenger_count": "3000000000", "vendorid": "3"},
            {"extra": "1" + "0" * 15, "vendorid": "4"},
            *(
                {"pickup": time}
                for time in (
                    "2021-02-29 08:00:00",
                    "2021-01-05T08:00:00",
                    "2021-01-05 24:00:00",
                )
            ),
            *(
                {"tip_amount": text, "total_amount": "x"}
                for text in ("NaN", "1e3", " 1", "1.2.3", "-", "7d")
            ),
            {"payment_type": "1.0"},
        ]
        line = make_csv_line(header)
        malformed = [
            "",
            "   ",
            header,
            line + ",9",
            line + ',"',
            line[:30],
            line.rpartition(",")[0],
            "junk," * 30_000,
        ]
        return [
            *(make_csv_line(header, **override) for override in overrides),
            *malformed,
        ]

    files = {
        "fhv_tripdata_2021-01_000.csv": [
            "Base,Count,Note",
            "B1,1,",
            "B2,2,2021-01-01 00:00:00",
        ],
        "fhv_tripdata_2021-02_000.csv": [
            'count,"base",Extra.Column',
            "1.5,7,x",
            "1,2",
            ",,",
        ],
        "fhv_tripdata_2021-03_000.csv": ["base,BASE", "1,2"],
        "fhv_tripdata_2021-04_000.csv": ["base,", "1,2"],
        "fhv_tripdata_2021-05_000.csv": ["  ", "1,2"],
        "fhv_tripdata_2021-06_000.csv": ["only_here"],
        "notes.csv": ["a,b", "1234567890123456789,-3"],
    }
    for service, header in (("yellow", YELLOW_HEADER), ("green", GREEN_HEADER)):
        collision = make_csv_line(
            header,
            pickup="",
            dropoff="2021-01-05 08:00:00",
            pulocationid="12",
            dolocationid="3",
        )
        files |= {
            f"{service}_tripdata_2020-12_000.csv": [
                header,
                make_csv_line(header, vendorid="3"),
                make_csv_line(header),
            ],
            f"{service}_tripdata_2021-01_000.csv": [header, *make_data_lines(header)],
            f"{service}_tripdata_2021-03_000.csv": [
                header.lower(),
                *make_data_lines(header)[::2],
                collision,
            ],
            f"{service}_tripdata_2021-03_001 (50%) [a].csv": [
                None,
                make_csv_line(header, vendorid="5"),
            ],
            f"{service}_tripdata_2021-07_000.csv": [
                header + ",airport_fee",
                make_csv_line(header, vendorid="6") + ",1",
            ],
            f"{service}_tripdata_2021-07_001.csv": [header],
        }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


_NON_OBJECT_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"trip_distance": 9}]',
    "{'a': 1}",
    '{"a": 1} x',
    "{}{}",
)


def _make_yellow_payloads() -> list[str | None]:
    valid_payload = make_yellow_payload("2025-11-01 14:00:07")
    seconds = (9.999, 16, 4, 10, 24.999, 19, 25, 19.5, 3600, 3599, 4205, 1)
    return [
        *(
            make_yellow_payload(
                str(parse_time("2025-11-01 14:00") + timedelta(seconds=s)),
                zone=int(s) % 2,
            )
            for s in seconds
        ),
        *_NON_OBJECT_PAYLOADS,
        "{}",
        valid_payload,
        valid_payload,
        valid_payload[:-9],
        f" \n{valid_payload}\n",
        valid_payload.replace("PULocationID", "pulocationid"),
        valid_payload.replace("117", "117.0"),
        *(
            make_yellow_payload("2025-11-01 16:00", zone=zone, total=None)
            for zone in (None, "117", 2**31, [1], {"a": 1})
        ),
        *(
            make_yellow_payload("2025-11-01 16:30", total=total)
            for total in ("12.5", "NaN", "", True, -4, 1e-7)
        ),
        *(
            make_yellow_payload("2025-11-01", tpep_pickup_datetime=time)
            for time in (None, "1761955200000", 1.5, 2**62)
        ),
        make_yellow_payload("1969-12-31 23:59:59.999"),
        make_yellow_payload(DST_TRANSITION_TIMES[0], note="x" * 10_000),
        make_yellow_payload(DST_TRANSITION_TIMES[1]),
    ]


def _make_green_payloads() -> list[str | None]:
    times = (
        "10:00:00",
        "10:05:00",
        "10:10:01",
        "10:04:59",
        "10:20:01",
        "10:15:01",
        "23:58:00",
        "10:30:00",
    )
    invalid_times = (
        "2025-10-15 10:00:00",
        "2025-02-30T10:00:00",
        "2025-10-15T10:00",
        "2025-10-15T10:00:00Z",
        None,
        5,
    )
    return [
        *(
            make_green_payload(f"2025-10-15 {time}", zone)
            for time in times
            for zone in (58, None)
        ),
        *(
            make_green_payload(time, trip_distance=5, tip_amount=None)
            for time in (*DST_TRANSITION_TIMES, "2025-10-16 00:02:00")
        ),
        *(
            make_green_payload(
                "2009-01-01 00:00:00", 1, trip_distance=miles, tip_amount=-1
            )
            for miles in (5.001, "9", None)
        ),
        *(
            make_green_payload(
                "2025-10-15 10:00:00", lpep_pickup_datetime=time, trip_distance=6
            )
            for time in invalid_times
        ),
        *_NON_OBJECT_PAYLOADS,
        "{}",
    ]


def _make_messages(payloads: list[str | None]) -> list[dict]:
    """Build message rows with non-contiguous offsets, stored in reverse arrival order."""
    start = datetime(2025, 11, 1, 13)
    rows = [
        {
            "msg_offset": 10 * i,
            "logged_at": start + timedelta(minutes=10 * i - 45 * (i % 5 == 4)),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]
    return rows[::-1]


def _make_pages() -> list[dict]:
    def make_ride(
        time: object = "2009-06-02T10:00:00Z",
        label: object = "Credit",
        tip: object = 1.005,
        **overrides: object,
    ):
        times = {
            "Trip_Pickup_DateTime": time,
            "Trip_Dropoff_DateTime": "2009-06-02T10:30:00.250+02:00",
        }
        return {
            **times,
            "Payment_Type": label,
            "Passenger_Count": 2,
            "Fare_Amt": 7,
            "Tip_Amt": tip,
            **overrides,
        }

    valid_page = json.dumps([make_ride(), make_ride()])
    mixed_records = [
        *map(
            make_ride,
            (
                "2009-05-31T20:10:00-04:00",
                "2009-07-01T01:50:00+02:00",
                "2009-06-31T00:00:00Z",
                "n/a",
                None,
                7,
            ),
        ),
        make_ride("2009-01-01T00:00:00"),
        *(
            make_ride(label=label, tip=tip)
            for label, tip in (
                ("CREDIT", -2),
                ("Credit ", "3"),
                (1, None),
                ('{"é', 0.1),
            )
        ),
        make_ride(Passenger_Count=1.5, Fare_Amt={"a": [1]}, trip_distance=1.0),
        *({}, None, 5, "{}", [make_ride()]),
    ]
    feeds = {
        1: {
            0: valid_page,
            1: json.dumps(mixed_records, indent=2),
            2: valid_page,
            3: "[]",
            4: valid_page,
        },
        2: {1: valid_page, 3: valid_page},
        3: {1: valid_page, 2: valid_page[:-5], 3: valid_page},
        4: {2: valid_page},
        5: {1: json.dumps(make_ride())},
        6: {1: valid_page, 2: None},
        7: {1: valid_page + "]"},
    }
    return [
        {"feed_id": feed_id, "page_no": page_no, "body": body}
        for feed_id, pages in feeds.items()
        for page_no, body in pages.items()
    ]


def _make_product_bodies() -> list[str | None]:
    products = [
        *(
            {"brand": brand, "price": 1.005}
            for brand in ("Acme", "acme", "Acme ", "Ácme", "", None, "N/A", '{"7"}')
        ),
        *(
            {"brand": "Mixed", "price": price}
            for price in (1, 2.01, "9", None, True, [1, "2"], {"a": 1.5})
        ),
        {"price": 4},
        {"Brand": "Acme"},
        {"brand": "Unpriced"},
        *(None, 3, "{}", [{"brand": "Nested"}]),
    ]
    valid_body = json.dumps({"total": 1, "products": products})
    edge_cases = (
        None,
        "",
        "[]",
        "{}",
        '{"products": {}}',
        '{"products": []}',
        '{"Products": [{}]}',
        valid_body[:-9],
    )
    return [
        valid_body,
        json.dumps({"products": products[::-1]}, indent=1, ensure_ascii=False),
        *edge_cases,
    ]


def _make_zones() -> list[dict]:
    names = {
        58: "Fenlow North",
        1: "fenlow north",
        2: ' Díaz, "Quay" ',
        3: None,
        4: "Twin",
        5: "Twin",
        6: "",
    }
    names |= {7: "Unknown Zone", 8: "Two\nlines\\"}
    return [
        {
            "locationid": zone,
            "borough": name and name.upper(),
            "zone_name": name,
            "service_zone": "null",
        }
        for zone, name in names.items()
    ]


def _make_vectors(rng: np.random.Generator, count: int) -> list[list | None]:
    valid = rng.normal(size=(count, 64)).astype(np.float32).tolist()
    invalid = [
        None,
        [],
        [0.0] * 64,
        [1.0] * 63,
        [NAN] + [1.0] * 63,
        [INF] + [1.0] * 63,
        [None] + [1.0] * 63,
    ]
    return [*valid, *valid[:2], [value * 2.0**100 for value in valid[2]], *invalid]


_TEXTS = (
    "The night fare starts at eight. Tolls are added to the fare at the end of a trip.",
    "Green cabs may not pick up riders at the airport. Yellow cabs wait in a line there.",
    "Green cabs may not pick up riders at the airport. Yellow cabs wait in a line there.",
    "Lost property is kept for ninety days.\nAsk at the depot.",
    "出租车在机场排队。",
    "7",
    None,
    "",
    " ?! ",
)
_QUESTIONS = (
    "How long is lost property kept?",
    "出租车在哪里排队",
    "zzz qqq",
    None,
    "?",
)
