"""Daily sales of the coming month, from recent sales per vehicle and the vehicles on the yard.

A month's forecast is the parts sold per vehicle on the yard over the two months before it,
times the vehicles there when it begins, times a factor for the day of the week. All history
is summed per month first, so each month looks back over a few rows per earlier month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlens.operators.presence import date_bounds, vehicles_on_yard
from yardlens.operators.stays import stay_days

# Months that only serve as history, and those that the recent level is taken from.
HISTORY_MONTHS = 12
RECENT_MONTHS = 2
# Days at the overall mean that are added to each day of the week, which steadies rare ones.
STEADYING_DAYS = 4


def known_stays(vehicles: DataFrame) -> DataFrame:
    """Stays as recorded: a vehicle without a removal day is still there, and none is filled from the mean stay."""
    removal = F.coalesce("YardRemovalDate", F.lit("9999-01-01").cast("date"))
    return stay_days(vehicles).where(F.col("YardEnterDate").isNotNull()).withColumn("YardRemovalDate", removal)


def sales_forecast(sales: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every day from the thirteenth month to the month after the last sale, with the forecast and what was sold.

    A month's forecasts use only what was sold, entered or removed before its first day.
    Without vehicles, or without sales in the recent months, the plain mean is taken.
    """
    sold = F.col("TotalPartsSold")
    first, last = date_bounds(sales, "Date")
    start = F.trunc(first, "month")
    # Days and months are bounded by the calendar, so windows over all of them are small.
    calendar = sales.limit(1).select(F.explode(F.sequence(start, F.last_day(F.add_months(last, 1)))).alias("Date"))
    days = (
        calendar.join(sales.select("Date", "TotalPartsSold"), "Date", "left")
        .join(vehicles_on_yard(known_stays(vehicles), calendar), "Date")
        .select("Date", sold, "VehiclesOnYard", F.trunc("Date", "month").alias("Month"), F.dayofweek("Date").alias("weekday"))
    )
    monthly = days.groupBy("Month").agg(
        F.sum(sold).alias("sold"), F.count(sold).alias("open"),
        F.sum(F.when(sold.isNotNull(), F.col("VehiclesOnYard"))).alias("vehicles"),
        F.max_by("VehiclesOnYard", "Date").alias("at_end"),
    )
    by_month = Window.orderBy("Month")
    recent, year, ever = (by_month.rowsBetween(-n, -1) for n in (RECENT_MONTHS, HISTORY_MONTHS, -Window.unboundedPreceding))

    def mean(window):
        return F.try_divide(F.sum("sold").over(window), F.sum("open").over(window))

    stock, stood = F.lag("at_end").over(by_month), F.sum("vehicles").over(recent)
    per_vehicle = F.when((stock > 0) & (stood > 0), F.sum("sold").over(recent) * stock / stood)
    levels = monthly.select("Month", F.coalesce(per_vehicle, mean(recent), mean(ever)).alias("level"), mean(year).alias("mean"))
    before = Window.partitionBy("weekday").orderBy("Month").rowsBetween(-HISTORY_MONTHS, -1)
    weekdays = days.groupBy("Month", "weekday").agg(F.sum(sold).alias("sold"), F.count(sold).alias("open")).select(
        "Month", "weekday", F.coalesce(F.sum("sold").over(before), F.lit(0)).alias("sold"), F.sum("open").over(before).alias("open")
    )
    steadied = (F.col("sold") + STEADYING_DAYS * F.col("mean")) / (F.col("open") + STEADYING_DAYS)
    factors = weekdays.join(levels, "Month").select(
        "Month", "weekday", (F.col("level") * F.coalesce(F.try_divide(steadied, F.col("mean")), F.lit(1.0))).alias("Forecast")
    )
    return days.where(F.col("Month") >= F.add_months(start, HISTORY_MONTHS)).join(factors, ["Month", "weekday"]).select(
        "Date", "TotalPartsSold", "Forecast"
    )
