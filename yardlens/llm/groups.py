"""Comparing the members of many groups without gathering a large group in one task.

A group larger than a block is cut into blocks, and every pair of blocks becomes
a comparison of its own. The members of a comparison arrive together, in a
stream of sorted rows, so a task holds one comparison at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISON = ["low", "high"]


def comparisons(members: DataFrame, keys: list[str], member: str, block_rows: int) -> DataFrame:
    """Assign group members to comparisons of at most two blocks.

    ``members`` holds one row per (group, member). Groups of one are left out. Adds
    ``block``, the member's block, and ``low`` and ``high``, the blocks compared;
    where they are equal, all pairs of that block are compared.
    """
    sizes = members.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).alias("blocks"), F.count("*").alias("size"))
    return (
        members.join(sizes.where("size > 1").drop("size"), keys)
        .withColumn("block", F.pmod(F.xxhash64(member), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )


def map_groups(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], dict | None], schema: str) -> DataFrame:
    """Run ``work`` on the rows of each group as one Arrow table; it returns columns or None."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[dict] = []
        waiting = 0
        for group in _groups(batches, keys):
            if (result := work(group)) is not None:
                out.append(result)
                waiting += len(next(iter(result.values())))
            if waiting >= 10_000:
                yield _batch(out)
                out, waiting = [], 0
        if out:
            yield _batch(out)

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _batch(parts: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in parts]) for name in parts[0]})


def _groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of sorted rows where a key changes."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for values in columns:
            changed[1:] |= values[1:] != values[:-1]
        first = tuple(values[0] for values in columns)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        last = tuple(values[-1] for values in columns)
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def star_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Least index reachable from each of ``n`` items over the links (left, right)."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, least)
        np.minimum.at(root, right, least)
        np.minimum.at(root, before[left], least)
        np.minimum.at(root, before[right], least)
        root = root[root]
        if np.array_equal(root, before):
            return root
