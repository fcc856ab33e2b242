"""Why a part's monthly revenue differs from a year earlier: units, prices, or range.

Every month's row is also dealt to the month a year later, so both sides of a comparison
meet in one aggregation instead of a full outer join of the table with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlens.operators.presence import date_bounds

MONEY = "decimal(28,2)"


def rounded_share(amount: Column, units: Column, of: Column) -> Column:
    """``amount * units / of`` from its exact value to two decimals, halves away from zero; ``of`` is positive."""
    cents = (amount * 100).cast("decimal(28,0)") * units.cast("decimal(19,0)")
    whole = (2 * F.abs(cents) + of).cast("decimal(38,0)")
    parts = F.floor((whole - whole % (2 * of)) / (2 * of))
    return (F.signum(cents).cast("decimal(1,0)") * parts.cast("decimal(26,0)") / 100).cast(MONEY)


def revenue_change(monthly: DataFrame) -> DataFrame:
    """Each part's revenue against the same month a year earlier, split into three effects.

    ``monthly`` has ``Month``, ``PartName``, ``Units`` and ``Revenue``. The volume effect is
    the change in units at last year's revenue per unit, the price effect the rest. A part
    without units in one of the months has only a range effect. The effects add up
    exactly to the change.
    """
    lo, hi = date_bounds(monthly, "Month")
    none, nothing = F.lit(0).cast("bigint"), F.lit(0).cast(MONEY)
    sides = F.array(
        F.struct(F.col("Month"), F.col("Units").alias("u"), F.col("Revenue").alias("now"), none.alias("v"), nothing.alias("ago")),
        F.struct(F.add_months("Month", 12).alias("Month"), none.alias("u"), nothing.alias("now"), F.col("Units").alias("v"), F.col("Revenue").alias("ago")),
    )
    met = monthly.select("PartName", F.inline(sides)).where(F.col("Month").between(F.add_months(lo, 12), hi))
    both = met.groupBy("Month", "PartName").agg(
        F.sum("u").alias("u"), F.sum("v").alias("v"), F.sum("now").cast(MONEY).alias("Revenue"), F.sum("ago").cast(MONEY).alias("RevenueYearAgo")
    )
    sold = (F.col("u") > 0) & (F.col("v") > 0)
    change = F.col("Revenue") - F.col("RevenueYearAgo")
    volume = F.when(sold, rounded_share(F.col("RevenueYearAgo"), F.col("u") - F.col("v"), F.col("v"))).otherwise(nothing)
    return both.withColumn("VolumeEffect", volume).select(
        "Month", "PartName", "Revenue", "RevenueYearAgo", "VolumeEffect",
        F.when(sold, change - F.col("VolumeEffect")).otherwise(nothing).cast(MONEY).alias("PriceEffect"),
        F.when(sold, nothing).otherwise(change).cast(MONEY).alias("RangeEffect"),
    )
