"""Forests cut from a larger one against MLlib's own, and the comparison of model families."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yardlens.operators import models
from yardlens.operators.forest_grid import Cut, cut_predictions
from yardlens.plans import model_runs


@pytest.fixture(scope="module")
def rows(spark):
    days = spark.range(400).withColumn("Date", F.date_add(F.lit(dt.date(2021, 1, 1)), F.col("id").cast("int")))
    features = [F.pmod(F.col("id") * k, F.lit(m)).cast("double") for k, m in ((3, 17), (7, 23), (11, 5))]
    days = days.withColumn("features", F.array(*features))
    label = F.col("features")[0] * F.col("features")[1] + F.pmod(F.xxhash64("id"), F.lit(9)) + 20
    return models.with_vectors(days.withColumn("label", label.cast("double"))).cache()


def predictions(df):
    return {r.Date: pytest.approx(r.prediction) for r in df.collect()}


def test_cut_forest_equals_a_forest_fitted_with_the_limits(spark, rows):
    # With all features at every split, a shallower fit grows the same tops of the same trees.
    forest = models.random_forest(6, 9, 4).setFeatureSubsetStrategy("all")
    cuts = [Cut(6, 9, 0), Cut(6, 3, 0), Cut(6, 9, 40), Cut(1, 0, 0)]
    found = cut_predictions(forest.fit(rows), rows, cuts).cache()
    assert predictions(found.where("cut = 0")) == predictions(forest.fit(rows).transform(rows))
    assert predictions(found.where("cut = 1")) == predictions(forest.setMaxDepth(3).fit(rows).transform(rows))
    assert found.where("cut = 2").select("prediction").distinct().count() < found.where("cut = 0").select("prediction").distinct().count()
    assert found.where("cut = 3").select("prediction").distinct().count() == 1


def test_model_families_are_compared_on_every_fifth_day(spark, sf_small, tmp_path):
    found = {(r.target, r.model): r for r in model_runs.model_comparison(spark, sf_small, str(tmp_path)).collect()}
    assert len(found) == 8 and all(r.score <= 0 for r in found.values())
    written = spark.read.parquet(f"{tmp_path}/model_comparison/predictions")
    for (target, model), r in found.items():
        days = [x.Date for x in written.where((F.col("target") == target) & (F.col("model") == model)).collect()]
        assert len(days) == len(set(days)) == r.TestDays == (r.TrainDays + r.TestDays) // 5
