"""Vehicle-stay operators: interval repair, stay statistics.

A stay is the closed interval a vehicle spends on the yard, from the day it is
set down to the day it is crushed. Either end may be missing; a missing end is
filled from the other end and the mean complete stay. The mean is a global
aggregate that Spark evaluates once as a scalar subquery, so the fill stays a
narrow projection over the distributed stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlens.functions.columns import UNKNOWN

STAY_COLUMNS = ["VehicleRno", "Year", "Make", "Model", "Color", "YardEnterDate", "YardRemovalDate", "DaysOnYard"]


def stay_days(vehicles: DataFrame) -> DataFrame:
    """De-duplicated vehicles with their entry and removal days and the whole days between them.

    A vehicle key is issued once, so rows sharing ``VehicleRno`` are copies.
    """
    return vehicles.dropDuplicates(["VehicleRno"]).select(
        "VehicleRno",
        "Year",
        "Make",
        "Model",
        "Color",
        "YardDtTm",
        F.to_date("YardDtTm").alias("YardEnterDate"),
        F.to_date("CrushDtTm").alias("YardRemovalDate"),
    ).withColumn("DaysOnYard", F.datediff("YardRemovalDate", "YardEnterDate"))


def mean_stay(vehicles: DataFrame) -> DataFrame:
    """Mean days on the yard over vehicles with both dates, and how many such vehicles there are."""
    days = stay_days(vehicles)
    return days.agg(
        F.avg("DaysOnYard").alias("MeanDaysOnYard"),
        F.count("DaysOnYard").alias("CompleteStays"),
    )


def impute_stays(days: DataFrame) -> DataFrame:
    """Fill one missing end of a stay from the other end and the unrounded mean stay.

    A stay with only an entry day leaves ``floor(mean)`` days later; one with only a
    removal day arrived ``ceil(mean)`` days earlier (the day-truncation of a
    fractional shift). With no complete stay the mean is null and nothing is filled.
    """
    mean = days.agg(F.avg("DaysOnYard")).scalar()
    enter, removal = F.col("YardEnterDate"), F.col("YardRemovalDate")
    return days.withColumns(
        {
            "YardEnterDate": F.coalesce(enter, F.date_sub(removal, F.ceil(mean).cast("int"))),
            "YardRemovalDate": F.coalesce(removal, F.date_add(enter, F.floor(mean).cast("int"))),
        }
    )


def drop_undated_stays(stays: DataFrame) -> DataFrame:
    """Drop stays that have neither an entry nor a removal day."""
    return stays.dropna(how="all", subset=["YardEnterDate", "YardRemovalDate"])


def stays_from_days(days: DataFrame) -> DataFrame:
    """One repaired stay per vehicle from entry and removal days."""
    days = days.dropDuplicates(["VehicleRno"]).withColumn("DaysOnYard", F.datediff("YardRemovalDate", "YardEnterDate"))
    return drop_undated_stays(impute_stays(days)).select(*STAY_COLUMNS)


def vehicle_stays(vehicles: DataFrame, ordered: bool = True) -> DataFrame:
    """One repaired stay per vehicle, in order of the raw entry time (unknown first)."""
    repaired = drop_undated_stays(impute_stays(stay_days(vehicles)))
    if ordered:
        repaired = repaired.orderBy(F.asc_nulls_first("YardDtTm"), "VehicleRno")
    return repaired.select(*STAY_COLUMNS)


def model_feature(model: str = "Model"):
    return F.coalesce(F.col(model), F.lit(UNKNOWN))


def yard_days_by_type(stays: DataFrame) -> DataFrame:
    """Per model: vehicles, vehicle-days on the yard (inclusive ends) and mean complete stay."""
    span = F.datediff("YardRemovalDate", "YardEnterDate") + F.lit(1)
    return stays.groupBy(model_feature().alias("feature")).agg(
        F.count(F.lit(1)).alias("Vehicles"),
        F.coalesce(F.sum(F.when(span > 0, span).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("YardDays"),
        F.avg("DaysOnYard").alias("MeanDaysOnYard"),
    )


def approx_stay_quantiles(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per model: number of complete stays and estimated median and 90th-percentile stay."""
    complete = stays.where(F.col("DaysOnYard").isNotNull())
    quantiles = F.percentile_approx("DaysOnYard", [0.5, 0.9], accuracy)
    return complete.groupBy(model_feature().alias("feature")).agg(
        F.count(F.lit(1)).alias("Stays"), quantiles.alias("q")
    ).select(
        "feature",
        "Stays",
        F.col("q")[0].cast("int").alias("P50"),
        F.col("q")[1].cast("int").alias("P90"),
    )


def stay_survival(vehicles: DataFrame) -> DataFrame:
    """Share of each model's vehicles still on the yard after so many days (Kaplan-Meier).

    Vehicles that were not removed count as at risk up to the last day that the extract
    knows. Vehicles without an entry day, or removed before it, are left out. Stays are
    counted per model and length first, so the windows see at most one row per day.
    """
    days = stay_days(vehicles)
    last = days.agg(F.greatest(F.max("YardEnterDate"), F.max("YardRemovalDate"))).scalar()
    stay = F.coalesce("DaysOnYard", F.datediff(last, "YardEnterDate"))
    counted = (
        days.where(F.col("YardEnterDate").isNotNull() & (F.col("DaysOnYard").isNull() | (F.col("DaysOnYard") >= 0)))
        .groupBy(model_feature().alias("feature"), stay.cast("int").alias("Days"))
        .agg(F.count(F.lit(1)).alias("Vehicles"), F.count("DaysOnYard").alias("Removed"))
    )
    longest_first = Window.partitionBy("feature").orderBy(F.desc("Days"))
    left = F.product(1 - F.col("Removed") / F.col("AtRisk")).over(Window.partitionBy("feature").orderBy("Days"))
    at_risk = counted.withColumn("AtRisk", F.sum("Vehicles").over(longest_first))
    return at_risk.withColumn("ShareLeft", left).where("Removed > 0").select("feature", "Days", "AtRisk", "Removed", "ShareLeft")
