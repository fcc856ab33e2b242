"""Readers for the three raw extracts stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files)
and is read with its declared schema, so column pruning and filter pushdown
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parts")


def read_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pos_sale_details")


def read_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicles")
