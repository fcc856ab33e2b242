"""Streaming and incremental jobs run over the raw extracts of a data folder.

Each job streams the extract with a fresh checkpoint and result folder under
the session's shared checkpoint folder, processes everything available, and
returns the maintained table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlens.session import new_work_dir
from yardlens.sources.tables import read_parts, read_sale_lines
from yardlens.streaming import jobs, merge
from yardlens.streaming.sources import table_stream


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales maintained continuously from streamed receipt lines."""
    root = new_work_dir(spark, "daily_sales_stream")
    lines = table_stream(spark, data_dir, "pos_sale_details")
    jobs.daily_sales_stream(spark, lines, read_parts(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return jobs.read_daily_sales(spark, f"{root}/table")


def part_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-part revenue, lines and units maintained continuously from streamed receipt lines."""
    root = new_work_dir(spark, "part_totals_stream")
    lines = table_stream(spark, data_dir, "pos_sale_details")
    jobs.part_totals_stream(spark, lines, read_parts(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return jobs.read_part_totals(spark, f"{root}/table")


def basket_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical-basket counts maintained continuously from streamed receipt lines."""
    root = new_work_dir(spark, "basket_counts_stream")
    lines = table_stream(spark, data_dir, "pos_sale_details")
    jobs.basket_counts_stream(spark, lines, read_parts(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return jobs.read_basket_counts(spark, f"{root}/table")


def pos_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines with part names appended exactly once to a stored line table."""
    root = new_work_dir(spark, "pos_lines_stream")
    lines = table_stream(spark, data_dir, "pos_sale_details")
    jobs.pos_lines_stream(spark, lines, read_parts(spark, data_dir), f"{root}/table", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/table")


def vehicle_stays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired yard stays kept current as vehicle records stream in."""
    root = new_work_dir(spark, "vehicle_stays_stream")
    vehicles = table_stream(spark, data_dir, "vehicles")
    jobs.vehicle_records_stream(spark, vehicles, f"{root}/table", f"{root}/checkpoint")
    return jobs.read_vehicle_stays(spark, f"{root}/table")


def daily_sales_merge(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """One incremental run of the daily sales upsert over the receipt lines, then the stored table."""
    store = store or new_work_dir(spark, "daily_sales_merge")
    merge.merge_daily_sales(spark, read_sale_lines(spark, data_dir), read_parts(spark, data_dir), store)
    return merge.read_daily_sales_store(spark, store)
