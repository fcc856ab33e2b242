"""Models: the LASSO objective, trees on a planted signal, the scoring rule and coefficient ranks."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from yardlens.operators import features, lasso, models
from yardlens.plans import model_runs


def lasso_objective(X, y, w, b, alpha):
    r = y - X @ w - b
    return (r @ r) / (2 * len(y)) + alpha * np.abs(w).sum()


def coordinate_descent(X, y, alpha, sweeps=20000):
    """Brute-force LASSO with an intercept by cyclic coordinate descent (test reference)."""
    n, p = X.shape
    xm, ym = X.mean(0), y.mean()
    Xc, yc = X - xm, y - ym
    w = np.zeros(p)
    norms = (Xc**2).sum(0) / n
    r = yc.copy()
    for _ in range(sweeps):
        change = 0.0
        for j in range(p):
            old = w[j]
            rho = Xc[:, j] @ r / n + norms[j] * old
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / norms[j]
            if w[j] != old:
                r -= Xc[:, j] * (w[j] - old)
                change = max(change, abs(w[j] - old))
        if change < 1e-13:
            break
    return w, ym - xm @ w


def design(spark, X, y):
    start = dt.date(2021, 1, 1)
    rows = [(start + dt.timedelta(days=i), [float(v) for v in X[i]], float(y[i])) for i in range(len(y))]
    return spark.createDataFrame(rows, "Date date, features array<double>, label double")


def test_lasso_reaches_the_minimum_of_its_objective(spark):
    rng = np.random.default_rng(7)
    n, p = 80, 12
    base = rng.normal(size=(n, 4))
    X = np.hstack([base, base @ rng.normal(size=(4, p - 4)) + 0.1 * rng.normal(size=(n, p - 4))])
    X = (X - X.mean(0)) / X.std(0)
    y = 30 + X[:, 0] * 5 - X[:, 3] * 2 + rng.normal(size=n)
    alpha = 0.05
    model = lasso.fit_lasso(design(spark, X, y), [alpha]).first()
    w_ref, b_ref = coordinate_descent(X, y, alpha)
    ours = lasso_objective(X, y, np.array(model["weights"]), model["intercept"], alpha)
    best = lasso_objective(X, y, w_ref, b_ref, alpha)
    assert ours <= best * (1 + 1e-6)


def test_lasso_with_more_features_than_rows_and_weighted_rows(spark):
    rng = np.random.default_rng(11)
    n, p = 40, 90
    X = rng.normal(size=(n, p))
    X[:, -1] = X[:, 0]
    y = 10 + 3 * X[:, 0] - X[:, 5] + 0.1 * rng.normal(size=n)
    copies = rng.integers(1, 4, n)
    rows = design(spark, X, y)
    weights = spark.createDataFrame([(r["Date"], int(c)) for r, c in zip(rows.collect(), copies)], "Date date, copies int")
    found = lasso.fit_lasso(rows.join(weights, "Date"), [0.01, 1.0, 1e6], weight="copies").collect()
    assert [m["alpha"] for m in found] == [0.01, 1.0, 1e6]
    Xr, yr = np.repeat(X, copies, 0), np.repeat(y, copies)
    for m in found:
        assert m["gap"] <= lasso.GAP
        w_ref, b_ref = coordinate_descent(Xr, yr, m["alpha"])
        ours = lasso_objective(Xr, yr, np.array(m["weights"]), m["intercept"], m["alpha"])
        assert ours <= lasso_objective(Xr, yr, w_ref, b_ref, m["alpha"]) * (1 + 1e-6)
    assert not any(found[2]["weights"]) and found[2]["intercept"] == pytest.approx(yr.mean())


def test_lasso_path_reaches_tiny_penalties_in_few_steps():
    rng = np.random.default_rng(0)
    X = np.round(300 * rng.normal(size=(40, 90)))
    y = 1e4 * (10 + X[:, 0] / 100 + 0.1 * rng.normal(size=40))
    solver = lasso.Lasso(X.copy(), y, np.ones(40))
    looks, bounds = [], solver.bounds
    solver.bounds = lambda *args: looks.append(1) or bounds(*args)
    fits = solver.path([0.001, 100.0, 1e9])
    assert all(gap <= lasso.GAP for _, _, gap in fits) and len(looks) < 60
    assert not fits[2][0].any() and fits[2][1] == pytest.approx(y.mean())
    # No feature pulls harder than the penalty, which proves the minimum.
    w, b, _ = fits[1]
    assert np.abs((y - X @ w - b) @ (X - X.mean(0))).max() / 40 == pytest.approx(100.0, rel=1e-3)


def test_lasso_fits_large_labels_that_the_features_can_meet():
    rng = np.random.default_rng(4)
    n, p = 60, 300
    first, stay = rng.integers(0, n, p), rng.integers(2, n // 3, p)
    day = np.arange(n)[:, None]
    X = ((day >= first) & (day < first + stay)).astype(float)
    X = (X - X.mean(0)) / np.maximum(X.std(0), 1e-9)
    y = rng.normal(0, 30000, n)
    [(w, b, gap)] = lasso.Lasso(X.copy(), y, np.ones(n)).path([0.001])
    assert gap <= 1e-6
    r = y - X @ w - b
    # The minimum's conditions: no feature pulls harder than the penalty, and those in use pull as hard.
    pull = X.T @ r / n
    assert np.abs(pull).max() <= 0.001 * (1 + 1e-3)
    assert np.abs(np.abs(pull[np.abs(w) > 1e-3]) - 0.001).max() <= 1e-6


def test_lasso_search_scores_folds_of_copies(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(60, 4))
    y = 20 + 4 * X[:, 0] + rng.normal(size=60)
    rows = design(spark, X, y)
    found = {(k, a): (m, s) for k, a, m, s in model_runs.lasso_search(rows, [2, 3])}
    assert len(found) == 2 * len(model_runs.LASSO_ALPHAS)
    # Fit fold by fold on the written-out copies.
    copies = model_runs.placed_copies(rows, 3).where(~F.col("holdout")).join(rows, "Date").toPandas()
    scores = []
    for fold in range(5):
        train, test = copies[copies.fold != fold], copies[copies.fold == fold]
        w, b = coordinate_descent(np.stack(train.features), train.label.to_numpy(), 0.1)
        scores.append(-np.mean(np.abs(np.stack(test.features) @ w + b - test.label) / np.abs(test.label)))
    assert found[3, 0.1] == pytest.approx((np.mean(scores), np.std(scores)), rel=1e-3)


def planted(spark, n=400):
    random.seed(3)
    rows = []
    for i in range(n):
        x = [random.randint(0, 6) for _ in range(5)]
        y = 20 + 6 * x[0] + 3 * x[1] + random.gauss(0, 1)
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=i), [float(v) for v in x], y))
    df = spark.createDataFrame(rows, "Date date, features array<double>, label double")
    return models.with_vectors(features.train_test_split(features.replicate_rows(df, 1), 42, copy=None))


@pytest.mark.parametrize("kind", ["forest", "boosting"])
def test_trees_beat_the_mean_on_a_planted_signal(spark, kind):
    estimator = models.random_forest(50, 6, 4) if kind == "forest" else models.gradient_boosting(40, 0.1, 3, 0.8)
    rows = planted(spark)
    train, test = rows.where(~F.col("holdout")), rows.where(F.col("holdout"))
    scored = estimator.fit(train).transform(test)
    mean = train.agg(F.avg("label")).first()[0]
    ours = models.neg_mape(scored).first()["score"]
    baseline = models.neg_mape(test.withColumn("prediction", F.lit(mean))).first()["score"]
    assert ours > baseline


def test_neg_mape_is_a_negative_fraction(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 15.0), (0.0, 0.0)], "label double, prediction double")
    expected = -((2 / 10) + (5 / 20) + 0.0) / 3
    assert models.NegMAPEEvaluator().evaluate(df) == pytest.approx(expected)
    assert models.neg_mape(df).first()["score"] == pytest.approx(expected)


def test_cross_validation_reports_mean_and_population_std(spark):
    rows = planted(spark, 300).where(~F.col("holdout"))
    estimator = LinearRegression(featuresCol=models.FEATURES, labelCol="label")
    grid = ParamGridBuilder().addGrid(estimator.regParam, [0.01, 10.0]).build()
    means, stds = models.cross_validate(estimator, grid, rows, 5, 2)
    assert len(means) == 2 and all(m <= 0 for m in means) and all(s >= 0 for s in stds)
    # Refit fold by fold and compare.
    scores = []
    for fold in range(5):
        m = estimator.copy({estimator.regParam: 0.01}).fit(rows.where(F.col("fold") != fold))
        scores.append(models.NegMAPEEvaluator().evaluate(m.transform(rows.where(F.col("fold") == fold))))
    assert means[0] == pytest.approx(np.mean(scores), rel=1e-6)
    assert stds[0] == pytest.approx(np.std(scores), rel=1e-4, abs=1e-9)


def test_coefficient_ranks_share_the_lowest_rank_and_list_worst_first(spark):
    df = spark.createDataFrame(
        [("a", 3.0), ("b", -1.0), ("c", 3.0), ("d", 0.5), ("(intercept)", 9.0)], "feature string, Coefficient double"
    )
    got = [tuple(r) for r in models.rank_coefficients(df).collect()]
    assert got[0] == ("b", -1.0, 4)
    assert {r[0]: r[2] for r in got} == {"a": 1, "c": 1, "d": 3, "b": 4}
