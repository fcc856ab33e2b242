"""Dated JSON snapshots of any table.

A snapshot is a folder of JSON records named after the table and the UTC run
date, e.g. ``daily_sales_2024-09-02``. A second run on the same UTC date
replaces that folder (its name is derived here, never taken from the caller);
other days' folders are left alone. Null fields are written as ``null``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def utc_date() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def snapshot_path(root: str, name: str = "Default", run_date: str | None = None, separator: str = "_") -> str:
    return f"{root.rstrip('/')}/{name}{separator}{run_date or utc_date()}"


def write_json_snapshot(
    df: DataFrame, root: str, name: str = "Default", run_date: str | None = None, separator: str = "_"
) -> str:
    """Write ``df`` as the snapshot ``<root>/<name><separator><UTC date>`` and return its path."""
    path = snapshot_path(root, name, run_date, separator)
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
