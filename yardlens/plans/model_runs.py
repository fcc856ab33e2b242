"""Model fits and cross-validated tuning of daily sales on year-model presence.

The grids below are the experiment presets of the yard's sales study. Design
rows are checkpointed to the shared folder once per setting, so the many fits
of a search read a small materialised table instead of re-running the
presence pipeline.
"""

from __future__ import annotations

import functools
import itertools
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardlens.operators import features, lasso, models
from yardlens.operators.forest_grid import Cut, cut_predictions, cut_scores
from yardlens.plans import feature_tables
from yardlens.session import checkpoint_root, new_work_dir
from yardlens.sources.csv_io import write_csv_report
from yardlens.sources.tuning_results import RESULTS, read_tuning_results, write_tuning_results

TARGETS = ("TotalPartsSold", "TotalPrice")

# LASSO penalties searched by cross-validation.
LASSO_ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
# Penalty of the final LASSO fit, chosen outside the searched grid.
FINAL_LASSO_ALPHA = 0.001

# Random-forest grids per target: trees, depth, features per split, minimum
# samples to split a node, minimum samples per leaf.
FOREST_GRIDS = {
    "TotalPartsSold": {
        "n_estimators": [100, 200, 300],
        "max_depth": [10, 20],
        "max_features": ["log2"],
        "min_samples_split": [10],
        "min_samples_leaf": [4],
    },
    "TotalPrice": {
        "n_estimators": [100, 200, 300],
        "max_depth": [10, 20, 30],
        "max_features": ["log2"],
        "min_samples_split": [5, 10],
        "min_samples_leaf": [4],
    },
}

# Gradient-boosting grid: trees, learning rate, depth, row subsample.
BOOSTING_GRID = {
    "n_estimators": [100],
    "learning_rate": [0.01, 0.05, 0.1],
    "max_depth": [3, 5],
    "subsample": [0.8, 1.0],
}

MULTIPLIERS = [2, 3, 4]
LASSO_QUANTILES = [0.1, 0.5]
CV_FOLDS = 5
CV_PARALLELISM = 8


# Design rows are bounded by days × copies (a few thousand rows), so each fit
# reads them from two partitions and the searches run many fits side by side.
TRAINING_PARTITIONS = 2


def materialised(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """Checkpoint a small table to the shared folder and keep it cached for repeated fits."""
    checkpoint_root(df.sparkSession)
    return df.repartition(partitions).checkpoint(eager=True).cache()


def split_rows(rows: DataFrame, k: int, by_copy: bool = True) -> DataFrame:
    """Replicate ``k`` times, assign holdout and folds, and add MLlib vectors.

    With ``by_copy`` each (day, copy) row is placed on its own, as the
    experiments do; otherwise all copies of a day share a side.
    """
    split = features.train_test_split(
        features.replicate_rows(rows, k), feature_tables.SPLIT_SEED, copy="copy" if by_copy else None
    )
    return models.with_vectors(split)


def design(spark: SparkSession, data_dir: str, target: str, quantile: float | None) -> tuple[DataFrame, list[str]]:
    """Materialised design rows and feature names for one target and pruning quantile."""
    rows, names = feature_tables.scaled_rows(feature_tables.model_presence(spark, data_dir, target), target, quantile)
    return materialised(rows), names


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """LASSO of daily parts sold on all standardised design rows: one weight per feature and the intercept."""
    rows, names = design(spark, data_dir, "TotalPartsSold", 0.1)
    return models.coefficient_table(spark, lasso.fit_lasso(rows, [alpha]).first(), names)


def final_lasso(rows: DataFrame, copies: DataFrame) -> DataFrame:
    """The final LASSO model, fitted on the training copies of the design rows."""
    training = copies.where(~F.col("holdout")).groupBy("Date").agg(F.count(F.lit(1)).alias("copies"))
    return lasso.fit_lasso(rows.join(training, "Date"), [FINAL_LASSO_ALPHA], weight="copies")


def predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final LASSO (alpha 0.001) on the training copies, applied to the held-out copies."""
    rows, _ = design(spark, data_dir, "TotalPartsSold", 0.1)
    copies = placed_copies(rows, 4)
    predicted = rows.crossJoin(F.broadcast(final_lasso(rows, copies))).select(
        "Date", "label", lasso.linear_prediction().alias("prediction")
    )
    return copies.where("holdout").join(predicted, "Date").select("Date", "copy", "label", "prediction")


def coefficient_report(
    spark: SparkSession, data_dir: str, target: str = "TotalPartsSold", out_dir: str | None = None
) -> DataFrame:
    """Final LASSO coefficients per year-model, ranked largest first, listed worst first, written as CSV."""
    rows, names = design(spark, data_dir, target, 0.1)
    model = final_lasso(rows, placed_copies(rows, 4)).first()
    report = models.rank_coefficients(models.coefficient_table(spark, model, names))
    write_csv_report(report, results_dir(spark, out_dir, f"{target}_LASSO_Coefficients"))
    return report


def coefficient_report_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked final LASSO coefficients for the daily sum of unit prices."""
    return coefficient_report(spark, data_dir, "TotalPrice")


def coefficient_stability(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """LASSO coefficients with each calendar quarter left out once, and how often each is above or below 0.

    The fits are dealt out over the executors. With fewer than two quarters there is no row.
    """
    rows, names = design(spark, data_dir, "TotalPartsSold", 0.1)
    rows = rows.withColumn("quarter", F.trunc("Date", "quarter"))
    left_out = rows.select(F.col("quarter").alias("LeftOut")).distinct()
    training = rows.join(F.broadcast(left_out), F.col("quarter") != F.col("LeftOut"))
    return models.coefficient_signs(lasso.fit_lasso(training, [alpha], ["LeftOut"]), names)


def held_out_days(rows: DataFrame) -> DataFrame:
    return split_rows(rows, 1, by_copy=False)


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 trees, depth 10) on raw year-model counts, scored on held-out days."""
    presence = feature_tables.model_presence(spark, data_dir, "TotalPartsSold")
    rows = materialised(held_out_days(features.raw_design_rows(presence, "TotalPartsSold")))
    model = models.random_forest(200, 10, 4).fit(rows.where(~F.col("holdout")))
    return model.transform(rows.where(F.col("holdout"))).select("Date", "label", "prediction")


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees (100, rate 0.1, depth 5, subsample 0.8) on pruned, standardised presence."""
    rows = held_out_days(design(spark, data_dir, "TotalPartsSold", 0.1)[0])
    model = models.gradient_boosting(100, 0.1, 5, 0.8).fit(rows.where(~F.col("holdout")))
    return model.transform(rows.where(F.col("holdout"))).select("Date", "label", "prediction")


def training_rows(rows: DataFrame, k: int) -> DataFrame:
    """Training rows (with folds) of design rows replicated ``k`` times."""
    return materialised(split_rows(rows, k).where(~F.col("holdout")))


def placed_copies(rows: DataFrame, k: int) -> DataFrame:
    """``Date, copy, holdout, fold`` of ``k`` copies of each day."""
    return features.train_test_split(features.replicate_rows(rows.select("Date"), k), feature_tables.SPLIT_SEED)


def fold_weights(rows: DataFrame, k: int) -> DataFrame:
    """For each day and left-out fold, how many of its ``k`` copies train and how many test."""
    folds = F.explode(F.sequence(F.lit(0), F.lit(CV_FOLDS - 1))).alias("left_out")
    copies = placed_copies(rows, k).where(~F.col("holdout")).select("Date", "fold", folds)
    tests = F.count_if(F.col("fold") == F.col("left_out"))
    return copies.groupBy("Date", "left_out").agg((F.count("fold") - tests).alias("training"), tests.alias("testing"))


def lasso_search(rows: DataFrame, multipliers: list[int]) -> list[tuple[int, float, float, float]]:
    """Cross-validated score of every penalty: ``multiplier, alpha, mean, std``.

    Copies of a day are equal rows, so a day counts as often as it has copies. All
    multipliers and folds are fitted side by side.
    """
    days = [fold_weights(rows, k).withColumn("multiplier", F.lit(k)) for k in multipliers]
    weighted = rows.join(functools.reduce(DataFrame.union, days), "Date")
    fit = ["multiplier", "left_out"]
    fitted = lasso.fit_lasso(weighted.where("training > 0"), LASSO_ALPHAS, fit, "training")
    tested = weighted.where("testing > 0").join(fitted, fit).withColumn("prediction", lasso.linear_prediction())
    error = F.sum(models.ape() * F.col("testing")) / F.sum("testing")
    scores = tested.groupBy("alpha", *fit).agg((-error).alias("score"))
    summary = scores.groupBy("multiplier", "alpha").agg(F.avg("score"), F.stddev_pop("score"))
    return [tuple(r) for r in summary.orderBy("multiplier", "alpha").collect()]


LASSO_RESULTS = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("quantile", T.DoubleType()),
        T.StructField("multiplier", T.IntegerType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("mean_test_score", T.DoubleType()),
        T.StructField("std_test_score", T.DoubleType()),
    ]
)


def results_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_dir(spark, name)


def lasso_single_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-fold LASSO penalty search for the unit-price target, pruning 0.1, multiplier 2."""
    found = lasso_search(design(spark, data_dir, "TotalPrice", 0.1)[0], [2])
    rows = [(alpha, mean, std) for _, alpha, mean, std in found]
    schema = "alpha double, mean_test_score double, std_test_score double"
    result = spark.createDataFrame(rows, schema)
    write_csv_report(result, results_dir(spark, out_dir, "TotalPrice_0.1_2_LASSO_Results"))
    return result


def lasso_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """LASSO search for both targets, pruning quantiles 0.1 and 0.5, multipliers 2, 3 and 4."""
    root = out_dir or new_work_dir(spark, "lasso_sweep")
    rows = []
    for target in TARGETS:
        presence = feature_tables.model_presence(spark, data_dir, target)
        for quantile in LASSO_QUANTILES:
            scaled = materialised(feature_tables.scaled_rows(presence, target, quantile)[0])
            searched = lasso_search(scaled, MULTIPLIERS)
            for k in MULTIPLIERS:
                found = [(target, quantile, *row) for row in searched if row[0] == k]
                part = spark.createDataFrame(found, LASSO_RESULTS)
                write_csv_report(
                    part.select("alpha", "mean_test_score", "std_test_score"), f"{root}/{target}_{quantile}_{k}_LASSO_Results"
                )
                rows.extend(found)
            scaled.unpersist()
    return spark.createDataFrame(rows, LASSO_RESULTS)


def forest_points(target: str) -> list[dict]:
    grid = FOREST_GRIDS[target]
    keys = list(grid)
    return [dict(zip(keys, values)) for values in itertools.product(*grid.values())]


def forest_search(trainings: list[DataFrame], target: str) -> list[list[dict]]:
    """Cross-validate the forest grid of ``target`` on each of several training tables.

    Each fold fits one forest, the largest of the grid; the scores of all other grid
    points come from cutting its trees. All folds of all tables are fitted side by side.
    """
    points = forest_points(target)
    largest = models.random_forest(
        max(p["n_estimators"] for p in points), max(p["max_depth"] for p in points), points[0]["min_samples_leaf"]
    ).setCacheNodeIds(True).setMaxMemoryInMB(1024)
    cuts = [Cut(p["n_estimators"], p["max_depth"], p["min_samples_split"]) for p in points]

    def fold_scores(job: tuple[DataFrame, int]) -> list[float]:
        rows, fold = job
        return cut_scores(largest.fit(rows.where(F.col("fold") != fold)), rows.where(F.col("fold") == fold), cuts)

    with ThreadPoolExecutor(CV_PARALLELISM) as pool:
        scores = np.array(list(pool.map(fold_scores, itertools.product(trainings, range(CV_FOLDS)))))
    scores = scores.reshape(len(trainings), CV_FOLDS, len(points))
    return [
        [{**p, "mean_test_score": float(m), "std_test_score": float(s)} for p, m, s in zip(points, own.mean(axis=0), own.std(axis=0), strict=True)]
        for own in scores
    ]


FOREST_RESULTS = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_features", T.StringType()),
        T.StructField("min_samples_split", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
        T.StructField("mean_test_score", T.DoubleType()),
        T.StructField("std_test_score", T.DoubleType()),
    ]
)


def random_forest_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest grid search for both targets on unpruned, unreplicated raw presence counts."""
    root = out_dir or new_work_dir(spark, "random_forest_tuning")
    rows = []
    for target in TARGETS:
        presence = feature_tables.model_presence(spark, data_dir, target)
        training = materialised(held_out_days(features.raw_design_rows(presence, target)).where(~F.col("holdout")))
        found = [{"target": target, **p} for p in forest_search([training], target)[0]]
        training.unpersist()
        part = spark.createDataFrame(found, FOREST_RESULTS)
        write_csv_report(part.drop("target"), f"{root}/RF_{target}_Results")
        rows.extend(found)
    return spark.createDataFrame(rows, FOREST_RESULTS)


FOREST_SWEEP_RESULTS = T.StructType(
    [FOREST_RESULTS.fields[0], T.StructField("multiplier", T.IntegerType()), *FOREST_RESULTS.fields[1:]]
)


def random_forest_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forest grid search with 0.1 pruning, standardisation and multipliers 2, 3 and 4."""
    root = out_dir or new_work_dir(spark, "random_forest_sweep")
    rows = []
    for target in TARGETS:
        scaled, _ = design(spark, data_dir, target, 0.1)
        trainings = [training_rows(scaled, k) for k in MULTIPLIERS]
        for k, training, points in zip(MULTIPLIERS, trainings, forest_search(trainings, target), strict=True):
            found = [{"target": target, "multiplier": k, **p} for p in points]
            training.unpersist()
            part = spark.createDataFrame(found, FOREST_SWEEP_RESULTS)
            write_csv_report(part.drop("target", "multiplier"), f"{root}/{target}_0.1_{k}_RF_Results")
            rows.extend(found)
        scaled.unpersist()
    return spark.createDataFrame(rows, FOREST_SWEEP_RESULTS)


# Every so many days, one is kept out of training to compare model families.
COMPARED_DAY = 5


def family_predictions(rows: DataFrame, target: str) -> DataFrame:
    """``target, model, Date, label, prediction`` of every model family for every fifth day.

    ``rows`` are design rows, one per day; the models learn from the other days.
    """
    # One row per calendar day, so one window over all of them is small.
    numbered = rows.withColumn("held_out", F.row_number().over(Window.orderBy("Date")) % COMPARED_DAY == 0)
    numbered = materialised(models.with_vectors(numbered))
    training, tested = numbered.where(~F.col("held_out")), numbered.where("held_out")
    forest = models.random_forest(300, 20, 4).fit(training)
    boosted = models.gradient_boosting(100, 0.1, 5, 0.8).fit(training)
    families = {
        "baseline": tested.crossJoin(F.broadcast(training.agg(F.avg("label").alias("prediction")))),
        "lasso": tested.crossJoin(F.broadcast(lasso.fit_lasso(training, [0.01]))).withColumn("prediction", lasso.linear_prediction()),
        "random_forest": cut_predictions(forest, tested, [Cut(300, 20, 10)]),
        "gradient_boosting": boosted.transform(tested),
    }
    found = [df.select(F.lit(target).alias("target"), F.lit(name).alias("model"), "Date", "label", "prediction") for name, df in families.items()]
    return functools.reduce(DataFrame.union, found)


def model_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score of four model families on days that they have never seen, for both targets.

    Predictions for every held-out day are written to the Parquet table ``predictions``.
    """
    path = f"{results_dir(spark, out_dir, 'model_comparison')}/predictions"
    summaries = []
    for target in TARGETS:
        rows, _ = design(spark, data_dir, target, 0.1)
        family_predictions(rows, target).write.mode("append").parquet(path)
        days = rows.count()
        names = spark.createDataFrame([(target, m) for m in ("baseline", "lasso", "random_forest", "gradient_boosting")], "target string, model string")
        tested = F.lit(days // COMPARED_DAY).cast("long")
        summaries.append(names.select("*", (F.lit(days) - tested).alias("TrainDays"), tested.alias("TestDays")))
    scores = spark.read.parquet(path).groupBy("target", "model").agg((-F.avg(models.ape())).alias("score"))
    return functools.reduce(DataFrame.union, summaries).join(scores, ["target", "model"], "left")


BOOSTING_RESULTS = T.StructType(
    [
        T.StructField("target", T.StringType()),
        T.StructField("multiplier", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("mean_test_score", T.DoubleType()),
        T.StructField("std_test_score", T.DoubleType()),
    ]
)


def boosting_search(training: DataFrame) -> list[dict]:
    keys = list(BOOSTING_GRID)
    points = [dict(zip(keys, values)) for values in itertools.product(*BOOSTING_GRID.values())]
    estimator = models.gradient_boosting()
    grid = [
        {
            estimator.maxIter: p["n_estimators"],
            estimator.stepSize: p["learning_rate"],
            estimator.maxDepth: p["max_depth"],
            estimator.subsamplingRate: p["subsample"],
        }
        for p in points
    ]
    means, stds = models.cross_validate(estimator, grid, training, CV_FOLDS, CV_PARALLELISM)
    return [{**p, "mean_test_score": m, "std_test_score": s} for p, m, s in zip(points, means, stds)]


def gradient_boosting_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Boosted-tree grid search for both targets with 0.1 pruning and multipliers 2, 3 and 4."""
    root = out_dir or new_work_dir(spark, "gradient_boosting_sweep")
    rows = []
    for target in TARGETS:
        scaled, _ = design(spark, data_dir, target, 0.1)
        for k in MULTIPLIERS:
            training = training_rows(scaled, k)
            found = [{"target": target, "multiplier": k, **p} for p in boosting_search(training)]
            training.unpersist()
            part = spark.createDataFrame(found, BOOSTING_RESULTS)
            write_csv_report(part.drop("target", "multiplier"), f"{root}/GBR_{target}_QT_0.1_ImputeMult_{k}_Results")
            rows.extend(found)
        scaled.unpersist()
    return spark.createDataFrame(rows, BOOSTING_RESULTS)


def tuning_results_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the mean-predictor baseline as partitioned tuning results and read them back."""
    baseline = feature_tables.neg_mape_baseline(spark, data_dir)
    results = baseline.select(
        F.lit("baseline").alias("model"),
        "target",
        F.lit(0.1).alias("quantile"),
        F.lit(1).alias("multiplier"),
        F.col("score").alias("mean_test_score"),
        F.lit(0.0).alias("std_test_score"),
    )
    path = write_tuning_results(results, results_dir(spark, out_dir, "tuning_results"))
    return read_tuning_results(spark, path, RESULTS)
