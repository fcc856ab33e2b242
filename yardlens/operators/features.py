"""Feature preparation for the sales models, on the long presence table.

Per-feature totals and statistics are aggregates with one row per vehicle type.
They are broadcast to the presence rows, so the long table is shuffled only once:
when it is assembled to design rows, one per day with one value per kept feature.
Their size is bounded by days × vehicle types, not by sales volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRUNE_QUANTILES = (0.1, 0.5)


def feature_popularity(presence: DataFrame) -> DataFrame:
    """Total presence of each feature over the labelled days (0 for never-present features)."""
    return presence.groupBy("feature").agg(F.sum("value").cast("bigint").alias("total"))


def popularity_quantile(popularity: DataFrame, quantiles=PRUNE_QUANTILES) -> DataFrame:
    """Exact, linearly interpolated quantiles of the feature totals: ``t[h] + frac(h)·(t[h+1] − t[h])``, ``h = q(n − 1)``."""
    qs = [float(q) for q in quantiles]
    values = popularity.agg(F.percentile(F.col("total").cast("double"), qs).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("threshold"))
    return values.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("threshold").cast("double"))


def approx_popularity_quantile(popularity: DataFrame, quantiles=PRUNE_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Estimated quantiles of the feature totals; each is an observed total within n/accuracy ranks."""
    qs = [float(q) for q in quantiles]
    values = popularity.agg(F.percentile_approx("total", qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("threshold"))
    return values.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("threshold").cast("double"))


def prune_rare_features(presence: DataFrame, quantile: float = 0.1) -> DataFrame:
    """Keep rows of features whose total presence is strictly above the ``quantile`` of all totals.

    Ties at the threshold are dropped, so at least one feature always goes.
    """
    totals = feature_popularity(presence)
    threshold = totals.agg(F.percentile(F.col("total").cast("double"), float(quantile))).scalar()
    kept = totals.where(F.col("total") > threshold).select("feature")
    return presence.join(F.broadcast(kept), "feature", "left_semi").select(*presence.columns)


def top_features(presence: DataFrame, days_per_feature: int = 100) -> DataFrame:
    """Keep the ``max(1, days // days_per_feature)`` most present features (ties by name)."""
    totals = feature_popularity(presence)
    n_days = presence.agg(F.count_distinct("Date")).scalar()
    keep = F.greatest(F.lit(1), F.floor(n_days / days_per_feature))
    # One row per feature: the number of vehicle types bounds this window.
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("feature"))))
    kept = ranked.where(F.col("rank") <= keep).select("feature")
    return presence.join(kept, "feature", "left_semi").select(*presence.columns)


def standardize_features(presence: DataFrame) -> DataFrame:
    """Z-score each feature over its rows with the population standard deviation; 0 for a constant feature."""
    statistics = presence.groupBy(F.col("feature").alias("of")).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    z = F.when(F.col("std") == 0, F.lit(0.0)).otherwise((F.col("value") - F.col("mean")) / F.col("std"))
    rows = presence.join(F.broadcast(statistics), F.col("feature").eqNullSafe(F.col("of")))
    return rows.select("Date", "feature", z.alias("z"))


def assemble_features(scaled: DataFrame, labels: DataFrame, target: str = "TotalPartsSold") -> DataFrame:
    """One design row per day: feature values ordered by feature name, and the label as a double.

    ``scaled`` has ``Date, feature, z``; ``labels`` has ``Date`` and ``target``.
    Fails with a ValueError when no feature is left, instead of returning rows.
    """
    if scaled.select("feature").isEmpty():
        raise ValueError("no feature is left after pruning; lower the pruning quantile")
    ordered = F.sort_array(F.collect_list(F.struct("feature", "z")))
    rows = scaled.groupBy("Date").agg(F.transform(ordered, lambda x: x["z"]).alias("features"))
    # One label per day: bounded by the calendar.
    label = F.broadcast(labels.select("Date", F.col(target).cast("double").alias("label")))
    return rows.join(label, "Date").select("Date", "features", "label")


def raw_design_rows(presence: DataFrame, target: str) -> DataFrame:
    """Design rows from unscaled presence values, ordered by feature name."""
    scaled = presence.select("Date", "feature", F.col("value").cast("double").alias("z"))
    labels = presence.select("Date", target).dropDuplicates(["Date"])
    return assemble_features(scaled, labels, target)


def scaled_design_rows(presence: DataFrame, target: str, quantile: float | None = 0.1) -> DataFrame:
    """Prune at ``quantile`` (if given), standardise, and assemble one row per day."""
    pruned = prune_rare_features(presence, quantile) if quantile is not None else presence
    labels = pruned.select("Date", target).dropDuplicates(["Date"])
    return assemble_features(standardize_features(pruned), labels, target)


def feature_names(presence: DataFrame) -> list[str]:
    """Feature names in design-vector order (bounded by the vehicle-type catalogue)."""
    return sorted(r["feature"] for r in presence.select("feature").distinct().collect())


def replicate_rows(rows: DataFrame, k: int) -> DataFrame:
    """Copy every row ``k`` times, numbering the copies 1..k in ``copy``."""
    if k < 1:
        raise ValueError("the row multiplier must be at least 1")
    copies = rows.select("Date", F.explode(F.sequence(F.lit(1), F.lit(int(k)))).alias("copy"), *[c for c in rows.columns if c != "Date"])
    return copies.withColumn("copy", F.col("copy").cast("int"))


# Irrational steps of the low-discrepancy split: the golden-ratio conjugate per
# day and sqrt(2) - 1 per unit of seed.
DAY_STEP = 0.6180339887498949
SEED_STEP = 0.41421356237309515


def split_position(seed: int, day: str = "Date", copy: str | None = "copy") -> Column:
    """A number in [0, 1) per row from its day, its copy number and the seed alone.

    Consecutive days move by an irrational step (a Weyl sequence), so any run of
    days fills [0, 1) evenly: holdout and fold shares stay within a fraction of a
    point of their targets instead of wandering like a hash. Each copy number has
    a step of its own, so copies of a day share a fold only as often as by chance.
    """
    step = F.lit(DAY_STEP)
    if copy is not None:
        step = step * F.sqrt(F.col(copy) * F.col(copy) + 1)
    x = F.lit(seed * SEED_STEP) + F.datediff(F.col(day), F.lit("1970-01-01").cast("date")).cast("double") * step
    return x - F.floor(x)


def train_test_split(
    rows: DataFrame,
    seed: int = 42,
    test_fraction: float = 0.2,
    folds: int = 5,
    day: str = "Date",
    copy: str | None = "copy",
) -> DataFrame:
    """Reproducible holdout flag and cross-validation fold for each row.

    Both depend only on the row's day, copy number and the seed, so reruns and
    repartitioning give the same split; copies of one day may land on different
    sides. A row is held out when its position ``u < test_fraction``; a training
    row's fold splits the rest of [0, 1) into ``folds`` equal bands.
    """
    u = split_position(seed, day, copy)
    holdout = u < F.lit(test_fraction)
    band = (1.0 - test_fraction) / folds
    fold = F.when(~holdout, F.least(F.floor((u - F.lit(test_fraction)) / F.lit(band)), F.lit(folds - 1)).cast("int"))
    return rows.withColumns({"holdout": holdout, "fold": fold})
