"""Sales forecasts: better than the mean of all earlier days, and blind to the future."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from frames import SALES, d
from yardlens.operators.forecast import sales_forecast
from yardlens.plans import inputs
from yardlens.sources.tables import read_vehicles


def forecasts(sales, vehicles):
    return {r.Date: r for r in sales_forecast(sales, vehicles).collect()}


def test_forecasts_beat_the_mean_and_do_not_look_ahead(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sales, vehicles = inputs.daily_sales(spark, folder).cache(), read_vehicles(spark, folder).cache()
    known = {r.Date: r.TotalPartsSold for r in sales.collect()}
    found = forecasts(sales, vehicles)
    first, last = min(known), max(known)
    assert min(found) == dt.date(first.year + 1, first.month, 1)
    assert max(found) == dt.date(last.year + (last.month + 1) // 12, (last.month + 1) % 12 + 1, 1) - dt.timedelta(1)
    assert len(found) == (max(found) - min(found)).days + 1
    assert all(r.TotalPartsSold == known.get(day) and r.Forecast >= 0 for day, r in found.items())
    plain = {month: np.mean([n for day, n in known.items() if day < month]) for month in {day.replace(day=1) for day in found}}
    errors = [(abs(r.Forecast - known[day]), abs(plain[day.replace(day=1)] - known[day])) for day, r in found.items() if day in known]
    own, mean = np.mean(errors, axis=0)
    assert own < 0.9 * mean

    cut = d("2022-09-01")
    # Made-up later events: other sales, no more arrivals, and everything still there removed at once.
    other_sales = sales.withColumn("TotalPartsSold", F.when(F.col("Date") >= cut, 7).otherwise(F.col("TotalPartsSold")))
    late = F.lit("2022-09-01 00:00:00").cast("timestamp_ntz")
    others = vehicles.where((F.col("YardDtTm") < late) | F.col("YardDtTm").isNull()).withColumn(
        "CrushDtTm", F.when(F.col("CrushDtTm") < late, F.col("CrushDtTm")).otherwise(late)
    )
    changed = forecasts(other_sales, others)
    same = [day for day in found if day < d("2022-10-01")]
    assert all(abs(changed[day].Forecast - found[day].Forecast) < 1e-9 for day in same)


def test_forecasts_without_vehicles_or_sales(spark, sf_small):
    vehicles = read_vehicles(spark, sf_small).limit(0)
    assert forecasts(spark.createDataFrame([], SALES), vehicles) == {}
    found = forecasts(spark.createDataFrame([(d("2020-01-15"), 4, None), (d("2021-03-02"), 6, None)], SALES), vehicles)
    assert len(found) == 120 and found[d("2021-01-20")].Forecast == 4 and found[d("2021-04-30")].Forecast == 6
