"""Scores of many random forests from one fitted forest.

Trees of a forest don't depend on each other, and a node's split doesn't depend on
what lies below it. So the first trees of a large forest are a smaller forest, and
a deep tree cut at some depth, or at nodes with few rows, is the tree that a fit
with these limits would have grown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlens.operators.models import ape
from yardlens.session import new_work_dir


class Cut(NamedTuple):
    """Limits of a forest: trees, depth, and rows that a node needs to be split."""

    trees: int
    depth: int
    split_rows: int


class Nodes(NamedTuple):
    """All nodes of a forest, tree by tree; ``feature`` is -1 at leaves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    rows: np.ndarray
    prediction: np.ndarray

    def predict(self, values: np.ndarray, cuts: list[Cut]) -> np.ndarray:
        """Prediction of every cut (columns) for every row of ``values``."""
        out = np.zeros((len(values), len(cuts)))
        row = np.arange(len(values))[:, None]
        for depth, split_rows in {(c.depth, c.split_rows) for c in cuts}:
            at = np.repeat(self.roots[None, :], len(values), axis=0)
            for _ in range(depth):
                split = (self.feature[at] >= 0) & (self.rows[at] >= split_rows)
                if not split.any():
                    break
                below = np.where(values[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
                at = np.where(split, below, at)
            mean = np.cumsum(self.prediction[at], axis=1) / np.arange(1, len(self.roots) + 1)
            for i, cut in enumerate(cuts):
                if (cut.depth, cut.split_rows) == (depth, split_rows):
                    out[:, i] = mean[:, cut.trees - 1]
        return out


def forest_nodes(model: RandomForestRegressionModel, spark) -> Nodes:
    """Nodes of a fitted forest, from its saved form; their number is bounded by trees and training rows."""
    path = f"{new_work_dir(spark, 'forest')}/model"
    model.save(path)
    node = F.col("nodeData")
    table = spark.read.parquet(f"{path}/data").select(
        "treeID", node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        node["split"]["featureIndex"].alias("feature"), F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["rawCount"].alias("rows"), node["prediction"].alias("prediction"),
    )
    table = table.toPandas().sort_values(["treeID", "id"], ignore_index=True)
    roots = np.flatnonzero(table["id"].to_numpy() == 0)
    first = roots[np.searchsorted(roots, np.arange(len(table)), side="right") - 1]
    leaf = table["left"].to_numpy() < 0
    return Nodes(
        roots,
        np.where(leaf, -1, table["feature"].fillna(-1).to_numpy()).astype(np.int64),
        table["threshold"].fillna(0).to_numpy(),
        np.where(leaf, 0, first + table["left"]),
        np.where(leaf, 0, first + table["right"]),
        table["rows"].to_numpy(),
        table["prediction"].to_numpy(),
    )


def cut_predictions(model: RandomForestRegressionModel, rows: DataFrame, cuts: list[Cut]) -> DataFrame:
    """``Date, cut, label, prediction`` of each cut of ``model`` for each of ``rows`` (``Date, features, label``)."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(forest_nodes(model, spark))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                row = np.repeat(np.arange(batch.num_rows), len(cuts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("Date").take(pa.array(row)),
                        pa.array(np.tile(np.arange(len(cuts), dtype=np.int32), batch.num_rows)),
                        batch.column("label").take(pa.array(row)),
                        pa.array(shared.value.predict(values, cuts).ravel()),
                    ],
                    ["Date", "cut", "label", "prediction"],
                )

    return rows.select("Date", "features", "label").mapInArrow(run, "Date date, cut int, label double, prediction double")


def cut_scores(model: RandomForestRegressionModel, rows: DataFrame, cuts: list[Cut]) -> list[float]:
    """Negative mean absolute percentage error of each cut of ``model`` on ``rows``."""
    found = dict(cut_predictions(model, rows, cuts).groupBy("cut").agg(-F.avg(ape())).collect())
    return [found.get(i, float("nan")) for i in range(len(cuts))]
