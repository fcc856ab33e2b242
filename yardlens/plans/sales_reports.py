"""Jobs over receipt lines: daily sales, the basket line extract and traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardlens.operators import catalogue, forecast, reconciliation, revenue_change, sales
from yardlens.plans import inputs
from yardlens.session import new_work_dir
from yardlens.sources.tables import read_parts, read_sale_lines, read_vehicles


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day: non-fee lines with a quantity and the sum of their unit prices, by date."""
    return inputs.daily_sales(spark, data_dir).select("Date", "TotalPartsSold", "TotalPrice")


def pos_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt lines joined with their part's code and name, gate fee included."""
    return sales.pos_lines(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))


def daily_sales_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw receipt row per day by what the daily sales report does with it.

    Lines without a known part are written, each once, to the Parquet table ``unmatched_lines``.
    """
    lines, parts = read_sale_lines(spark, data_dir), read_parts(spark, data_dir)
    root = out_dir.rstrip("/") if out_dir else new_work_dir(spark, "daily_sales_reconciliation")
    reconciliation.unmatched_lines(lines, parts).write.parquet(f"{root}/unmatched_lines")
    return reconciliation.daily_reconciliation(lines, parts)


def catalogue_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named catalogue part with the agreed spelling of its name."""
    return catalogue.catalogue_names(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))


def gate_visits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: gate fees rung up, on how many receipts, and what they brought in."""
    return sales.gate_visits_daily(read_sale_lines(spark, data_dir))


def monthly_part_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and revenue per part name and calendar month."""
    return sales.monthly_part_sales(inputs.named_lines(spark, data_dir))


def revenue_change_by_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part's monthly revenue against a year earlier, split into volume, price and range effects."""
    return revenue_change.revenue_change(monthly_part_sales(spark, data_dir))


def sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts sold per day of the coming month, and what earlier forecasts would have been."""
    return forecast.sales_forecast(inputs.daily_sales(spark, data_dir), read_vehicles(spark, data_dir))


def approx_daily_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated receipts per day, the yard's daily customer traffic."""
    return sales.approx_daily_receipts(read_sale_lines(spark, data_dir))


def approx_daily_distinct_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different part names sold each day."""
    from yardlens.operators.baskets import basket_lines_any_copy

    lines = basket_lines_any_copy(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))
    return sales.approx_daily_distinct_parts(lines)
