"""Sources and sinks: CSV reports, the daily sales export, JSON snapshots, JDBC ranges, tuning results."""

import datetime as dt
import uuid
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import types as T

from yardlens.sources.csv_io import read_csv_report, read_daily_sales_csv, write_csv_report
from yardlens.sources.json_snapshot import read_json_snapshot, snapshot_path, utc_date, write_json_snapshot
from yardlens.sources.tuning_results import RESULTS, read_tuning_results, write_tuning_results

REPORT = T.StructType(
    [
        T.StructField("Rank", T.IntegerType()),
        T.StructField("TransactionLists", T.ArrayType(T.StringType())),
        T.StructField("Count", T.LongType()),
    ]
)


def test_csv_report_round_trip_keeps_awkward_names(spark, tmp_path):
    # Part names made up for the test: commas, quotes, padding, non-ASCII and an empty list.
    rows = [
        (1, ["BUMPER, FRONT", 'HOOD "OEM"'], 5),
        (2, [" padded ", "DOOR – LEFT", "SEAT 90°"], 3),
        (3, [], 1),
        (4, None, None),
    ]
    df = spark.createDataFrame(rows, REPORT)
    path = write_csv_report(df, str(tmp_path / "report"))
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(path).glob("*.csv")))
    assert text.splitlines()[0] == "Rank,TransactionLists,Count"
    back = read_csv_report(spark, path, REPORT)
    assert sorted(back.collect(), key=lambda r: r["Rank"]) == sorted(df.collect(), key=lambda r: r["Rank"])


def test_csv_report_keeps_line_breaks_backslashes_and_empty_text(spark, tmp_path):
    # Part names made up for the test.
    names = ["TWO\nLINES", "\r\n", "", None, "C:\\new", "\\N", "\\", "\\\n\\n", 'ends with "\\"', '"', " "]
    df = spark.createDataFrame(list(enumerate(names)), "id int, PartName string")
    path = write_csv_report(df.coalesce(1), str(tmp_path / "report"))
    assert sum(len(p.read_text().splitlines()) for p in Path(path).glob("*.csv")) == len(names) + 1
    assert dict(map(tuple, read_csv_report(spark, path, df.schema).collect())) == dict(enumerate(names))


def test_csv_report_refuses_to_replace_a_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, ["A"], 1)], REPORT)
    path = write_csv_report(df, str(tmp_path / "report"))
    with pytest.raises(Exception):
        write_csv_report(df, path)


def write_export(path: Path, lines):
    path.mkdir()
    (path / "export.csv").write_text("﻿TotalPartsSold,TotalPrice,Date\n" + "".join(x + "\n" for x in lines), encoding="utf-8")


def test_daily_sales_export_with_byte_order_mark(spark, tmp_path):
    write_export(tmp_path / "ok", ["5,500.00,3/7/2022", "3,300.50,12/31/2021"])
    got = read_daily_sales_csv(spark, str(tmp_path / "ok"))
    assert got.columns == ["TotalPartsSold", "TotalPrice", "Date"]
    assert sorted(tuple(r) for r in got.collect()) == [
        (3, Decimal("300.50"), dt.date(2021, 12, 31)),
        (5, Decimal("500.00"), dt.date(2022, 3, 7)),
    ]


def test_daily_sales_export_with_a_bad_date_fails(spark, tmp_path):
    # The second date is deliberately malformed for the test.
    write_export(tmp_path / "bad", ["5,500.00,3/7/2022", "3,300.50,2021-12-31"])
    with pytest.raises(Exception):
        read_daily_sales_csv(spark, str(tmp_path / "bad")).collect()


def test_json_snapshot_name_rerun_and_null_fields(spark, tmp_path):
    root = str(tmp_path / "snapshots")
    schema = T.StructType([T.StructField("col1", T.LongType()), T.StructField("col2", T.LongType())])
    older = write_json_snapshot(spark.createDataFrame([(9, 9)], schema), root, "TestFile", run_date="2024-09-01")
    first = write_json_snapshot(spark.createDataFrame([(1, 3), (2, None)], schema), root, "TestFile")
    assert first == snapshot_path(root, "TestFile") and first.endswith(f"TestFile_{utc_date()}")
    text = "".join(p.read_text() for p in Path(first).glob("*.json"))
    assert '"col2":null' in text
    again = write_json_snapshot(spark.createDataFrame([(1, 3), (2, 4)], schema), root, "TestFile")
    assert again == first
    assert sorted(tuple(r) for r in read_json_snapshot(spark, first, schema).collect()) == [(1, 3), (2, 4)]
    assert [tuple(r) for r in read_json_snapshot(spark, older, schema).collect()] == [(9, 9)]
    assert snapshot_path(root, "binary_vehicle_presence", "2024-09-02", separator="").endswith("binary_vehicle_presence2024-09-02")


def test_tuning_results_round_trip(spark, tmp_path):
    rows = [("lasso", "TotalPrice", 0.1, 2, -0.25, 0.01), ("forest", "TotalPartsSold", 0.5, 4, -0.3, 0.0)]
    df = spark.createDataFrame(rows, RESULTS)
    path = write_tuning_results(df, str(tmp_path / "results"))
    assert (Path(path) / "model=lasso" / "target=TotalPrice" / "quantile=0.1" / "multiplier=2").is_dir()
    back = read_tuning_results(spark, path)
    assert back.schema == RESULTS
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_vehicle_export_turns_unreadable_dates_and_years_into_nulls(spark, tmp_path):
    from yardlens.operators.stays import vehicle_stays
    from yardlens.sources.csv_io import read_vehicles_csv

    (tmp_path / "v").mkdir()
    # Vehicle rows made up for the test; row 3 carries deliberately unreadable values.
    (tmp_path / "v" / "vehicles.csv").write_text(
        "VehicleRno,Year,Make,Model,Color,YardDtTm,CrushDtTm\n"
        "1,2005,Make,ModelA,Red,2024-01-01 08:00:00,2024-01-10 09:30:00\n"
        "2,n/a,Make,ModelB,Blue,1/5/2024,\n"
        "3,2010,Make,ModelC,Gray,not a date,someday\n",
        encoding="utf-8",
    )
    v = read_vehicles_csv(spark, str(tmp_path / "v"))
    rows = {r["VehicleRno"]: r for r in v.collect()}
    assert rows[1]["YardDtTm"] == dt.datetime(2024, 1, 1, 8, 0) and rows[1]["Year"] == 2005
    assert rows[2]["Year"] is None and rows[2]["YardDtTm"] == dt.datetime(2024, 1, 5) and rows[2]["CrushDtTm"] is None
    assert rows[3]["YardDtTm"] is None and rows[3]["CrushDtTm"] is None
    stays = {r["VehicleRno"]: r for r in vehicle_stays(v).collect()}
    assert 3 not in stays
    assert stays[2]["YardRemovalDate"] == dt.date(2024, 1, 14)


def test_vehicle_export_keeps_texts_and_drops_impossible_days(spark, tmp_path):
    from yardlens.sources.csv_io import read_vehicle_days_csv

    # Texts and days are made up, some of them deliberately malformed.
    records = [
        '1,2001,"a, ""b"" \\ \\n","line\nbreak\r\n","",2022-01-05,2022-02-30',
        '2,,," GT\u00a0",red,unknown,2022-01-31',
        '3,0,"\\","""",,2022-1-5,20220105',
    ]
    header = "VehicleRno,Year,Make,Model,Color,YardEnterDate,YardRemovalDate"
    (tmp_path / "v.csv").write_bytes("\n".join([header, *records, ""]).encode())
    found = sorted(tuple(r) for r in read_vehicle_days_csv(spark, str(tmp_path / "v.csv")).collect())
    assert found == [
        (1, 2001, 'a, "b" \\ \\n', "line\nbreak\r\n", "", dt.date(2022, 1, 5), None),
        (2, None, None, " GT\u00a0", "red", None, dt.date(2022, 1, 31)),
        (3, 0, "\\", '"', None, None, None),
    ]
