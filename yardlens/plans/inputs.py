"""Shared inputs of the named jobs, derived from the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlens.operators import baskets, presence, sales, stays
from yardlens.sources.tables import read_parts, read_sale_lines, read_vehicles


def named_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines: known parts with a name, gate fee included, repeated lines once."""
    return baskets.basket_lines(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))


def receipt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lines with each receipt in one partition, for jobs that work on whole receipts."""
    return baskets.receipt_lines(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_sales(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))


def vehicle_stays(spark: SparkSession, data_dir: str, ordered: bool = False) -> DataFrame:
    return stays.vehicle_stays(read_vehicles(spark, data_dir), ordered=ordered)


def presence_table(
    spark: SparkSession, data_dir: str, presence_type: str, key_type: str, target: str
) -> DataFrame:
    return presence.presence_features(
        vehicle_stays(spark, data_dir), daily_sales(spark, data_dir), presence_type, key_type, target
    )
