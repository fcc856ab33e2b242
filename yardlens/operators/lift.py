"""How daily sales differ between days with and without a vehicle type on the yard.

The number of vehicles of a type only changes on days when one comes or goes.
Between two such days it is constant, so all sums over days come from running
totals of the target at both ends; no row per day and type is ever made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlens.operators.presence import keyed_stays, labelled_days, stay_events


def running_totals(days: DataFrame, target: str) -> DataFrame:
    """For every calendar day up to the day after the last: labelled days before it, and their target's sum."""
    spine = days.agg(F.min("Date").alias("lo"), F.date_add(F.max("Date"), 1).alias("hi"))
    spine = spine.select(F.explode(F.sequence("lo", "hi")).alias("Date"))
    # One row per calendar day, so one window over all of them is small.
    before = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    return spine.join(days, "Date", "left").select(
        "Date", F.count(target).over(before).alias("days"), F.coalesce(F.sum(F.col(target).cast("decimal(28,2)")).over(before), F.lit(0)).alias("total")
    )


def sales_lift(stays: DataFrame, sales: DataFrame, target: str) -> DataFrame:
    """Days with and without each year-model, the target's mean over both, and its correlation with their number."""
    days = labelled_days(sales, stays, target)
    totals = running_totals(days, target)
    value = F.col(target).cast("double")
    bounds = days.agg(
        F.min("Date").alias("lo"), F.date_add(F.max("Date"), 1).alias("hi"), F.count(F.lit(1)).alias("all_days"),
        F.sum(F.col(target).cast("decimal(28,2)")).alias("all_total"), F.var_pop(value).alias("variance"), (F.min(target) < F.max(target)).alias("varies"),
    )
    keyed = keyed_stays(stays, "year_model")
    types = keyed.select("feature", F.lit(None).cast("date").alias("Date"), F.lit(0).cast("bigint").alias("delta")).distinct()
    changes = stay_events(keyed).unionByName(types).crossJoin(F.broadcast(bounds))
    # Changes before the first or after the last labelled day count from there.
    day = F.greatest(F.least(F.coalesce("Date", "lo"), "hi"), "lo")
    changes = changes.withColumn("day", day).join(F.broadcast(totals.withColumnRenamed("Date", "day")), "day")
    order = Window.partitionBy("feature").orderBy("day")
    until = Window.partitionBy("feature").orderBy("day", "Date")
    n = F.sum("delta").over(order)
    spans = changes.select(
        "feature", "all_days", "all_total", "variance", "varies", n.alias("n"),
        (F.coalesce(F.lead("days").over(until), "all_days") - F.col("days")).alias("span"),
        (F.coalesce(F.lead("total").over(until), "all_total") - F.col("total")).alias("sold"),
    )
    present = F.col("n") > 0
    sums = spans.groupBy("feature").agg(
        *[F.first(c).alias(c) for c in ("all_days", "all_total", "variance", "varies")],
        F.coalesce(F.sum(F.when(present, F.col("span"))), F.lit(0)).alias("PresentDays"),
        F.coalesce(F.sum(F.when(present, F.col("sold"))), F.lit(0)).alias("sold"),
        F.sum(F.col("n") * F.col("span")).alias("vehicles"),
        F.sum(F.col("n") * F.col("n") * F.col("span")).alias("squares"),
        F.sum(F.col("n") * F.col("sold").cast("double")).alias("products"),
    )
    absent = F.col("all_days") - F.col("PresentDays")
    spread = F.col("all_days") * F.col("squares") - F.col("vehicles") * F.col("vehicles")
    together = F.col("products") / F.col("all_days") - F.col("vehicles") / F.col("all_days") * F.col("all_total").cast("double") / F.col("all_days")
    correlation = together / (F.sqrt(spread.cast("double")) / F.col("all_days") * F.sqrt("variance"))

    def mean(total, number):
        return F.when(number > 0, total.cast("double") / number)

    return sums.select(
        F.lit(target).alias("target"),
        "feature",
        "PresentDays",
        absent.alias("AbsentDays"),
        mean(F.col("sold"), F.col("PresentDays")).alias("MeanPresent"),
        mean(F.col("all_total") - F.col("sold"), absent).alias("MeanAbsent"),
        F.when((spread > 0) & F.col("varies"), F.round(F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0)), 4)).alias("Correlation"),
    )
