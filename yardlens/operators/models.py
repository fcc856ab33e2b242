"""Regression models of daily sales on presence features, with MLlib.

Design rows arrive as ``Date, features ARRAY<DOUBLE>, label`` and are turned
into dense vectors on the executors. Tree fits, predictions and scores are MLlib
jobs; only coefficients, tuning metrics and feature names (bounded by the
vehicle-type catalogue) reach the driver. LASSO has a module of its own.
"""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Smallest positive double with 1 + eps != 1; guards the percentage error at a zero label.
EPSILON = 2.220446049250313e-16

FEATURES = "vector"
SEED = 42


def with_vectors(rows: DataFrame, features: str = "features") -> DataFrame:
    """Add the dense MLlib vector column the estimators read."""
    return rows.withColumn(FEATURES, array_to_vector(F.col(features)))


def ape(label: str = "label", prediction: str = "prediction"):
    """Absolute percentage error of one prediction, as a fraction."""
    return F.abs(F.col(label) - F.col(prediction)) / F.greatest(F.abs(F.col(label)), F.lit(EPSILON))


class NegMAPEEvaluator(Evaluator):
    """Negative mean absolute percentage error; larger is better and never above 0."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self.labelCol = labelCol
        self.predictionCol = predictionCol

    def _evaluate(self, dataset: DataFrame) -> float:
        mean_error = dataset.agg(F.avg(ape(self.labelCol, self.predictionCol))).first()[0]
        return -float(mean_error) if mean_error is not None else float("nan")

    def isLargerBetter(self) -> bool:
        return True

    def copy(self, extra=None):
        return NegMAPEEvaluator(self.labelCol, self.predictionCol)


def neg_mape(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The score of a table of predictions as a one-row DataFrame (``score``)."""
    return scored.agg((-F.avg(ape(label, prediction))).alias("score"))


def random_forest(
    num_trees: int = 200, max_depth: int = 10, min_leaf: int = 4, seed: int = SEED
) -> RandomForestRegressor:
    """Random forest trying log2(#features) features per split."""
    return RandomForestRegressor(
        featuresCol=FEATURES,
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="log2",
        minInstancesPerNode=min_leaf,
        seed=seed,
    )


def gradient_boosting(
    num_trees: int = 100, step_size: float = 0.1, max_depth: int = 5, subsample: float = 0.8, seed: int = SEED
) -> GBTRegressor:
    """Squared-loss gradient-boosted trees."""
    return GBTRegressor(
        featuresCol=FEATURES,
        labelCol="label",
        maxIter=num_trees,
        stepSize=float(step_size),
        maxDepth=max_depth,
        subsamplingRate=float(subsample),
        lossType="squared",
        seed=seed,
    )


def coefficient_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """The weights by feature name of a row with ``weights`` and ``intercept``, plus its ``(intercept)``."""
    weights = model["weights"]
    if len(weights) != len(names):
        raise ValueError(f"model has {len(weights)} weights for {len(names)} feature names")
    rows = [(name, float(w)) for name, w in zip(names, weights)] + [("(intercept)", float(model["intercept"]))]
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("Coefficient", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def coefficient_signs(fits: DataFrame, names: list[str]) -> DataFrame:
    """Every fit's coefficients by feature name, and in how many fits each is above or below 0.

    ``fits`` has ``LeftOut``, ``weights`` in the order of ``names``, and ``intercept``.
    """
    from pyspark.sql import Window

    all_names = F.array(*[F.lit(name) for name in [*names, "(intercept)"]])
    weights = F.concat("weights", F.array("intercept"))
    rows = fits.select("LeftOut", F.inline(F.arrays_zip(all_names.alias("feature"), weights.alias("Coefficient"))))
    fits_of = Window.partitionBy("feature")
    return rows.select(
        "LeftOut", "feature", "Coefficient",
        F.count_if(F.col("Coefficient") > 0).over(fits_of).alias("PositiveFits"),
        F.count_if(F.col("Coefficient") < 0).over(fits_of).alias("NegativeFits"),
    )


def rank_coefficients(coefficients: DataFrame) -> DataFrame:
    """Rank features by signed coefficient (largest = 1, ties share the lowest rank), worst first.

    One row per feature, so the ranking window is bounded by the vehicle types.
    """
    from pyspark.sql import Window

    ranked = coefficients.where(F.col("feature") != "(intercept)").withColumn(
        "Ranking", F.rank().over(Window.orderBy(F.desc("Coefficient")))
    )
    return ranked.select(
        F.col("feature").alias("Vehicle Year-Model"), "Coefficient", "Ranking"
    ).orderBy(F.desc("Ranking"))


def cross_validate(estimator, grid: list, training: DataFrame, folds: int = 5, parallelism: int = 4):
    """Score every grid point on ``folds`` folds given by the ``fold`` column.

    Returns the mean and population standard deviation of the fold scores per
    grid point, in grid order.
    """
    cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=NegMAPEEvaluator(),
        numFolds=folds,
        foldCol="fold",
        parallelism=parallelism,
        seed=SEED,
    )
    fitted = cv.fit(training)
    return [float(m) for m in fitted.avgMetrics], [float(s) for s in fitted.stdMetrics]
