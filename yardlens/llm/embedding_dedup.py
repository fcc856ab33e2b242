"""Near-duplicate embeddings by random-hyperplane signs.

Each vector gets one bucket per table: the signs of its products with that
table's random planes. Vectors at a small angle share most signs, so they meet in
at least one table; there the exact cosine decides. Connected components of the
links give the groups.

A link is counted in the first table where its two vectors meet, so neither
counting nor grouping writes out pairs. Equal vectors are compared once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm.components import connected_components
from yardlens.llm.groups import COMPARISON, comparisons, map_groups, star_roots
from yardlens.session import checkpoint_root

BLOCK_ROWS = 1_000


def plan_tables(vectors: int, cosine: float, miss: float) -> tuple[int, int]:
    """Planes per table, and tables, for a corpus of ``vectors``.

    Planes grow with the logarithm of the corpus, which keeps buckets small; tables
    are as many as keep the chance to miss a pair at the threshold under ``miss``.
    """
    planes = min(max(round(math.log2(max(vectors, 1) / 64)), 6), 30)
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(miss) / math.log1p(-together))


def _matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat doubles and offsets of a list column; null lists are empty, null items NaN."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = vectors.flatten().cast(pa.float64())
    return flat.to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lengths)])


def _signer(planes: int, tables: int, seed: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        normals: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            flat, offsets = _matrix(batch.column("vector"))
            keys: list[bytes | None] = [None] * batch.num_rows
            signs: list[list[int] | None] = [None] * batch.num_rows
            spaces: list[int | None] = [None] * batch.num_rows
            labels = batch.column("label").to_pylist()
            sizes = np.diff(offsets)
            for size in np.unique(sizes[sizes > 0]).tolist():
                rows = np.flatnonzero(sizes == size)
                x = flat[offsets[rows][:, None] + np.arange(size)]
                good = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
                rows, x = rows[good], x[good] + 0.0
                if size not in normals:
                    normals[size] = np.random.default_rng([seed, size]).standard_normal((size, planes * tables))
                # Scaled first: products of very large components would overflow.
                bits = (x / np.abs(x).max(axis=1, keepdims=True)) @ normals[size] > 0
                buckets = bits.reshape(len(rows), tables, planes) @ weights
                for row, values, found in zip(rows.tolist(), x, buckets.tolist(), strict=True):
                    if labels[row] is not None:
                        keys[row] = hashlib.md5(labels[row].encode() + b"\0" + values.tobytes()).digest()
                        signs[row] = found
                        spaces[row] = int.from_bytes(hashlib.md5(f"{size} {labels[row]}".encode()).digest()[:7])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("vector"),
                    pa.array(keys, pa.binary()),
                    pa.array(signs, pa.list_(pa.int64())),
                    pa.array(spaces, pa.int64()),
                ],
                ["id", "vector", "key", "signs", "space"],
            )

    return sign


def _linker(cosine: float):
    """Count, for one comparison, the links that no earlier table has found."""

    def link(group: pa.Table) -> dict | None:
        table = group["table"][0].as_py()
        ids = group["id"].to_numpy()
        copies = group["copies"].to_numpy()
        block = group["block"].to_numpy()
        x = group["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy().reshape(len(ids), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        signs = group["signs"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[:, :table]
        across = group["low"][0].as_py() != group["high"][0].as_py()
        counts = np.zeros(len(ids), np.int64)
        lefts, rights = [], []
        for start in range(0, len(ids), 128):
            left, right = np.nonzero(x[start : start + 128] @ x[start:].T >= cosine)
            left, right = left + start, right + start
            new = (left < right) & ((block[left] != block[right]) | (not across))
            left, right = left[new], right[new]
            new = ~(signs[left] == signs[right]).any(axis=1)
            left, right = left[new], right[new]
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            lefts.append(left)
            rights.append(right)
        linked = np.flatnonzero(counts)
        if len(linked) == 0:
            return None
        root = star_roots(len(ids), np.concatenate(lefts), np.concatenate(rights))
        return {"id": ids[linked], "links": counts[linked], "peer": ids[root[linked]]}

    return link


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
    miss: float = 1e-6,
    seed: int = 7,
) -> DataFrame:
    """Group vectors of one label whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (least id reachable over links) and ``kept``, true for one
    vector of each component. A pair at the threshold is missed with probability
    ``miss``; no pair below it is linked.

    Vectors that are null, zero or hold null or non-finite components, and rows
    without a label or an id, link with nothing and are kept. A row that repeats
    both id and vector counts once; an id with several vectors gets a row for each.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label")
    )
    planes, tables = plan_tables(rows.count(), cosine, miss)
    kind = rows.schema["vector"].dataType.simpleString()
    signed = rows.mapInArrow(
        _signer(planes, tables, seed), f"id long, vector {kind}, key binary, signs array<long>, space long"
    ).checkpoint()
    members = signed.select("id", F.when(F.col("id").isNotNull(), F.col("key")).alias("key")).distinct()
    equal = members.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = signed.join(equal, ["key", "id"]).dropDuplicates(["key"])
    buckets = distinct.select("id", "key", F.posexplode("signs").alias("table", "sign"), "space").select(
        "id", "key", "table", F.xxhash64("space", "sign").alias("bucket")
    )
    keys = ["table", "bucket"]
    compared = comparisons(buckets, keys, "key", BLOCK_ROWS).join(distinct.select("key", "vector", "signs", "copies"), "key")
    found = map_groups(compared.drop("key"), [*keys, *COMPARISON], _linker(cosine), "id long, links long, peer long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    labelled = (
        equal.withColumnRenamed("id", "first")
        .join(links.withColumnRenamed("id", "first"), "first", "left")
        .join(grouped.withColumnRenamed("node", "first"), "first", "left")
    )
    component = F.coalesce("component", "first", "id")
    return members.join(labelled, "key", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
