"""Incremental batch upsert of newly arrived receipt lines into a stored daily sales table.

Store layout under one folder:

- ``data/v<n>-<id>``: the whole daily table as of version ``n`` (small:
  one row per trading day);
- ``commits/v<n>-<id>``: one JSON record naming that data folder and the
  highest line key it includes.

A run reads the last commit, takes the lines with a key above its high-water
mark, recomputes the days they touch from the line table, puts those days in the
place of the stored ones, writes the next version, and only then writes its commit
record. A touched day therefore also takes up changes of the part catalogue. A run interrupted before the commit leaves the table and the mark as
they were; a rerun writes a fresh version folder and commits it. Nothing is
deleted. Copies of a line share its key, so a later copy of a line already
counted is below the mark and cannot count twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardlens.operators.sales import GATE_FEE_PART, daily_sales

COMMIT = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("high_water", T.LongType()),
    ]
)
DAILY = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("TotalPartsSold", T.LongType()),
        T.StructField("TotalPrice", T.DecimalType(18, 2)),
    ]
)


def last_commit(spark: SparkSession, store: str):
    """The newest commit record of the store, or None before the first run."""
    try:
        commits = spark.read.schema(COMMIT).option("recursiveFileLookup", True).json(f"{store}/commits")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "does not exist" in str(error):
            return None
        raise
    return commits.orderBy(F.desc("version")).first()


def read_daily_sales_store(spark: SparkSession, store: str) -> DataFrame:
    """The committed daily sales table (empty before the first run)."""
    commit = last_commit(spark, store)
    if commit is None:
        return spark.createDataFrame([], DAILY)
    return spark.read.schema(DAILY).parquet(commit["data"])


def merge_daily_sales(
    spark: SparkSession, lines: DataFrame, parts: DataFrame, store: str, fee_parts=(GATE_FEE_PART,)
) -> int:
    """Bring the days of lines with a key above the stored high-water mark up to date; return the new version.

    ``lines`` is the whole line table as it stands, since a touched day is recomputed from all its lines.
    """
    commit = last_commit(spark, store)
    mark = commit["high_water"] if commit is not None else None
    version = (commit["version"] + 1) if commit is not None else 1
    fresh = lines if mark is None else lines.where(F.col("PosSaleDtlRno") > F.lit(mark))
    new_mark = fresh.agg(F.max("PosSaleDtlRno")).first()[0]
    if new_mark is None:
        return version - 1

    day = F.to_date("CreDtTm")
    # One row per calendar day at most.
    touched = F.broadcast(fresh.select(day.alias("Date")).distinct())
    touched_lines = lines.join(touched.alias("touched"), day.eqNullSafe(F.col("touched.Date")), "left_semi")
    recomputed = daily_sales(touched_lines, parts, fee_parts)
    current = read_daily_sales_store(spark, store).alias("stored")
    untouched = current.join(touched.alias("touched"), F.col("stored.Date").eqNullSafe(F.col("touched.Date")), "left_anti")
    merged = untouched.unionByName(recomputed)
    tag = f"v{version:010d}-{uuid.uuid4().hex[:12]}"
    data_path = f"{store}/data/{tag}"
    merged.write.mode("errorifexists").parquet(data_path)
    record = spark.createDataFrame([(version, data_path, int(new_mark))], COMMIT)
    record.coalesce(1).write.mode("errorifexists").json(f"{store}/commits/{tag}")
    return version
