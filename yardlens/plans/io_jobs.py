"""Report and snapshot jobs: CSV round trips and dated JSON snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yardlens.plans import basket_reports, sales_reports, yard_reports
from yardlens.session import new_work_dir
from yardlens.sources.csv_io import read_csv_report, write_csv_report
from yardlens.sources.json_snapshot import read_json_snapshot, write_json_snapshot

PRESENCE_SCHEMA = T.StructType(
    [
        T.StructField("Date", T.DateType()),
        T.StructField("feature", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("TotalPartsSold", T.LongType()),
    ]
)


def csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The top-basket report written as header CSV (arrays as JSON text) and read back."""
    top = basket_reports.baskets.top_baskets(
        basket_reports.baskets.basket_counts(basket_reports.inputs.named_lines(spark, data_dir))
    )
    path = write_csv_report(top, basket_reports.report_dir(spark, out_dir, "POS_Transactions_Count"))
    return read_csv_report(spark, path, basket_reports.TOP_BASKETS_SCHEMA)


def json_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily sales written as the dated JSON snapshot ``daily_sales_<UTC date>`` and read back."""
    daily = sales_reports.daily_sales(spark, data_dir)
    path = write_json_snapshot(daily, root or new_work_dir(spark, "snapshots"), "daily_sales")
    return read_json_snapshot(spark, path, daily.schema)


def presence_binary_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Binary model presence exported as ``binary_vehicle_presence<UTC date>`` (the launcher's export)."""
    presence = yard_reports.presence_features(spark, data_dir)
    path = write_json_snapshot(presence, root or new_work_dir(spark, "snapshots"), "binary_vehicle_presence", separator="")
    return read_json_snapshot(spark, path, PRESENCE_SCHEMA)


def presence_count_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Model vehicle counts exported as ``continuous_vehicle_presence<UTC date>``."""
    presence = yard_reports.presence_count_model(spark, data_dir)
    path = write_json_snapshot(presence, root or new_work_dir(spark, "snapshots"), "continuous_vehicle_presence", separator="")
    return read_json_snapshot(spark, path, PRESENCE_SCHEMA)
