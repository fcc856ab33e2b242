"""Feature tables of the sales models: popularity, pruning, scaling, design rows, split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.operators import features, models, presence
from yardlens.plans import inputs
from yardlens.session import new_work_dir

SPLIT_SEED = 42


def count_presence(spark: SparkSession, data_dir: str, target: str = "TotalPartsSold") -> DataFrame:
    """Day × year-model vehicle counts with one target: the input of every model experiment."""
    return inputs.presence_table(spark, data_dir, "continuous", "year_model", target)


def feature_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total presence of each year-model over the labelled days."""
    return features.feature_popularity(count_presence(spark, data_dir))


def popularity_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.1 and 0.5 quantiles of the feature totals (the pruning thresholds)."""
    return features.popularity_quantile(features.feature_popularity(count_presence(spark, data_dir)))


def approx_popularity_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 0.1 and 0.5 quantiles of the feature totals, for very large catalogues."""
    return features.approx_popularity_quantile(features.feature_popularity(count_presence(spark, data_dir)))


def prune_rare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-model count presence without the features at or below the 0.1 quantile of totals."""
    return features.prune_rare_features(model_presence(spark, data_dir), 0.1)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-model count presence restricted to the most present features, one per hundred days."""
    return features.top_features(model_presence(spark, data_dir))


def top_features_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most present year-models for the unit-price target, one per hundred labelled days."""
    return features.top_features(model_presence(spark, data_dir, "TotalPrice"))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the pruned year-model features over the labelled days."""
    return features.standardize_features(prune_rare_features(spark, data_dir))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder, cutting its lineage.

    The feature table is read by several steps (totals, the pruning threshold,
    scaling, assembly, feature names); one materialised copy keeps each of them
    from re-running the presence pipeline, and each reads only the columns it needs.
    """
    path = new_work_dir(df.sparkSession, "features")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def model_presence(spark: SparkSession, data_dir: str, target: str = "TotalPartsSold") -> DataFrame:
    """The count presence table of one target, materialised for the model experiments."""
    return checkpointed(count_presence(spark, data_dir, target))


def scaled_rows(presence: DataFrame, target: str, quantile: float | None = 0.1) -> tuple[DataFrame, list[str]]:
    """Design rows of a materialised presence table and the feature names in vector order."""
    pruned = features.prune_rare_features(presence, quantile) if quantile is not None else presence
    labels = pruned.select("Date", target).dropDuplicates(["Date"])
    rows = features.assemble_features(features.standardize_features(pruned), labels, target)
    return rows, features.feature_names(pruned)


def design_rows(
    spark: SparkSession, data_dir: str, target: str = "TotalPartsSold", quantile: float | None = 0.1
) -> DataFrame:
    """One design row per labelled day: pruned, standardised features and the label."""
    return scaled_rows(model_presence(spark, data_dir, target), target, quantile)[0]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design rows for daily parts sold: standardised feature vector and label per day."""
    return design_rows(spark, data_dir)


def replicate_rows(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """The design rows copied ``k`` times (the imputation multiplier)."""
    return features.replicate_rows(design_rows(spark, data_dir), k)


def train_test_split(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Reproducible 80/20 holdout and five training folds of the replicated design rows."""
    rows = features.train_test_split(replicate_rows(spark, data_dir, k), SPLIT_SEED)
    return rows.select("Date", "copy", "holdout", "fold")


def neg_mape_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring rule applied to predicting each target's mean over its labelled days."""
    stays = inputs.vehicle_stays(spark, data_dir)
    sales = inputs.daily_sales(spark, data_dir)
    per_target = []
    for target in presence.TARGETS:
        days = presence.labelled_days(sales, stays, target).select("Date", F.col(target).cast("double").alias("label"))
        mean = days.agg(F.avg("label")).scalar()
        scored = days.withColumn("prediction", mean)
        per_target.append(
            scored.agg(F.count(F.lit(1)).alias("days"), (-F.avg(models.ape())).alias("score")).select(
                F.lit(target).alias("target"), "days", "score"
            )
        )
    return per_target[0].unionByName(per_target[1])
