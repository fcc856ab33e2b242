"""Jobs over vehicle stays and presence features."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from yardlens.operators import demand, lift, presence, stays
from yardlens.plans import inputs
from yardlens.sources.tables import read_parts, read_sale_lines, read_vehicles


def vehicle_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One repaired stay per vehicle, missing ends filled from the mean stay."""
    return inputs.vehicle_stays(spark, data_dir, ordered=True)


def year_model_sales_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales on days with and without each year-model on the yard, for both targets."""
    stays, sales = inputs.vehicle_stays(spark, data_dir), inputs.daily_sales(spark, data_dir)
    return functools.reduce(DataFrame.union, [lift.sales_lift(stays, sales, target) for target in presence.TARGETS])


def mean_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days on the yard over vehicles with both dates known."""
    return stays.mean_stay(read_vehicles(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day from the first to the last yard entry day."""
    return presence.date_spine(inputs.vehicle_stays(spark, data_dir))


def yard_days_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: vehicles, vehicle-days on the yard and the mean complete stay."""
    return stays.yard_days_by_type(inputs.vehicle_stays(spark, data_dir))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 90th-percentile complete stay per model."""
    return stays.approx_stay_quantiles(inputs.vehicle_stays(spark, data_dir))


def stay_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vehicles of each model last on the yard, counting those still there."""
    return stays.stay_survival(read_vehicles(spark, data_dir))


def part_demand_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each part's daily sales with the vehicles of each model on the yard."""
    part_sales = demand.daily_part_sales(read_sale_lines(spark, data_dir), read_parts(spark, data_dir))
    return demand.part_demand(presence_count_model(spark, data_dir), part_sales)


def presence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary day × model presence with daily parts sold (the default mode)."""
    return inputs.presence_table(spark, data_dir, "binary", "model", "TotalPartsSold")


def presence_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day × model vehicle counts with daily parts sold."""
    return inputs.presence_table(spark, data_dir, "continuous", "model", "TotalPartsSold")


def presence_count_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day × year-model vehicle counts with daily parts sold, the model feature table."""
    return inputs.presence_table(spark, data_dir, "continuous", "year_model", "TotalPartsSold")


def presence_count_year_model_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day × year-model vehicle counts with the daily unit-price total."""
    return inputs.presence_table(spark, data_dir, "continuous", "year_model", "TotalPrice")


def presence_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight presence modes in one long table."""
    return presence.presence_modes(inputs.vehicle_stays(spark, data_dir), inputs.daily_sales(spark, data_dir))


def presence_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary day × model presence pivoted to one column per model."""
    return presence.presence_wide(presence_features(spark, data_dir), "TotalPartsSold")


def sales_vs_yard_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trading day, parts sold next to the number of vehicles on the yard."""
    return presence.sales_vs_yard_daily(inputs.vehicle_stays(spark, data_dir), inputs.daily_sales(spark, data_dir))
