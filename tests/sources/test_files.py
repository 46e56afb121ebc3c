"""Tests for reading Parquet and JSON files."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fareline.sources.json_files import scan_json
from fareline.sources.parquet_files import scan_parquet_by_name
from tests.support import collect_rows, write_lines


def test_scan_parquet_handles_schema_drift(spark, tmp_path):
    pq.write_table(pa.table({"vendor": [1], "riders": [2]}), tmp_path / "1.parquet")
    pq.write_table(
        pa.table({"Riders": [2.5], "VENDOR": [2], "fee": [0.75]}),
        tmp_path / "[2].parquet",
    )
    trips_df = scan_parquet_by_name(spark, f"{tmp_path}/*.parquet")
    assert trips_df.dtypes == [
        ("vendor", "bigint"),
        ("riders", "double"),
        ("fee", "double"),
    ]
    assert collect_rows(trips_df) == [(1, 2.0, None), (2, 2.5, 0.75)]
    with pytest.raises(FileNotFoundError):
        scan_parquet_by_name(spark, f"{tmp_path}/*.orc")


def test_scan_parquet_merges_schemas_within_folder(spark, tmp_path):
    (tmp_path / "month").mkdir()
    for part, columns in enumerate(
        ({"a": [1]}, {"a": [2], "b": ["x"]}, {"a": [2.5]}, {"c": [True]})
    ):
        pq.write_table(pa.table(columns), tmp_path / "month" / f"part-{part}.parquet")
    rows = collect_rows(scan_parquet_by_name(spark, f"{tmp_path}/*"), "a", "b", "c")
    assert rows == [
        (1, None, None),
        (2, "x", None),
        (2.5, None, None),
        (None, None, True),
    ]


def test_scan_json_reads_json_lines_and_multiline_arrays(spark, tmp_path):
    json_lines_path = write_lines(
        tmp_path / "lines.json", '{"price": 1}', '[{"price": 2.5}, {"price": null}]'
    )
    multiline_path = write_lines(
        tmp_path / "array.json", "[", '  {"price": 1},', '  {"price": 2.5}, {}', "]"
    )
    assert collect_rows(scan_json(spark, json_lines_path)) == [(1.0,), (2.5,), (None,)]
    assert collect_rows(scan_json(spark, multiline_path, multi_line=True)) == [
        (1.0,),
        (2.5,),
        (None,),
    ]


def test_scan_json_reads_folder_mixing_json_lines_and_multiline_files(spark, tmp_path):
    # The first line is intentionally truncated.
    write_lines(
        tmp_path / "lines [50%].json",
        '{"price": 9, "bra',
        '{"price": 1}',
        '{"price": 2}',
    )
    write_lines(tmp_path / "array.json", "", '[{"price": 3}', ', {"price": 4}]')
    write_lines(tmp_path / "object.json", "{", '  "price": 5', "}")
    write_lines(tmp_path / "empty.json")
    assert collect_rows(scan_json(spark, str(tmp_path), "price INT").dropna()) == [
        (price,) for price in range(1, 6)
    ]
