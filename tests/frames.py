"""Small DataFrames built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from yardlens.sources.schemas import PARTS, SALE_LINES, VEHICLES

NAMED_LINES = T.StructType(
    [
        T.StructField("TransactionID", T.LongType()),
        T.StructField("LineItemID", T.LongType()),
        T.StructField("Seq", T.IntegerType()),
        T.StructField("PartName", T.StringType()),
        T.StructField("Qty", T.IntegerType()),
        T.StructField("UnitPrice", T.DecimalType(18, 2)),
        T.StructField("ExtPrice", T.DecimalType(18, 2)),
        T.StructField("CreDtTm", T.TimestampNTZType()),
    ]
)

STAYS = T.StructType(
    [
        T.StructField("VehicleRno", T.LongType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Model", T.StringType()),
        T.StructField("YardEnterDate", T.DateType()),
        T.StructField("YardRemovalDate", T.DateType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("TotalPartsSold", T.LongType()),
        T.StructField("TotalPrice", T.DecimalType(18, 2)),
    ]
)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def basket_fixture(spark):
    """Four receipts: repeated names, a zero quantity, a one-line receipt."""
    rows = [
        (1, 1, "B", 1, 10), (1, 2, "A", 2, 4), (1, 3, "B", 3, 20),
        (2, 1, "A", 1, 6), (2, 2, "B", 2, 12),
        (3, 1, "C", 1, 7),
        (4, 1, "A", 0, 5), (4, 2, "D", 1, 8),
    ]
    data = [
        (t, t * 100 + s, s, name, q, Decimal(p), Decimal(p) * q, ts("2024-01-02 10:00:00"))
        for t, s, name, q, p in rows
    ]
    return spark.createDataFrame(data, NAMED_LINES)


def stays(spark, rows):
    """rows: (model, year, enter, removal) with ISO dates or None."""
    data = [
        (i, year, model, d(e) if e else None, d(r) if r else None) for i, (model, year, e, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, STAYS)


def sales(spark, rows):
    """rows: (date, parts sold, price)."""
    return spark.createDataFrame(
        [(d(day), n, Decimal(p) if p is not None else None) for day, n, p in rows], SALES
    )


def vehicles(spark, rows):
    """rows: (entry time, removal time) as ISO text or None."""
    data = [
        (i + 1, 2010, "Make", "Model", "Red", ts(e) if e else None, ts(r) if r else None)
        for i, (e, r) in enumerate(rows)
    ]
    return spark.createDataFrame(data, VEHICLES)


def sale_lines(spark, rows):
    """rows: (line key, receipt key, part key, seq, qty, unit price, time)."""
    data = [
        (k, h, p, s, 1, q, Decimal(u) if u is not None else None, None, ts(t)) for k, h, p, s, q, u, t in rows
    ]
    return spark.createDataFrame(data, SALE_LINES)


def parts(spark, rows):
    return spark.createDataFrame(rows, PARTS)
