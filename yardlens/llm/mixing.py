"""Interleaving sources so that every stretch of the output meets target weights.

Each source is cut into blocks of equal text volume. A source of weight w gives
its block k a release time floor(k / w) and a deadline ceil((k + 1) / w); serving the
released block with the earliest deadline keeps every source within one block of
its share at any point, however long the output is.

The driver computes one number per block, the block's slot; documents look theirs up.
When a source runs out, the others go on with their weights scaled up.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 50_000
# Most blocks of a schedule, but for one more per source; larger tables get larger blocks.
MAX_BLOCKS = 2_000_000
# Blocks in a row of the schedule table.
BLOCKS_PER_ROW = 1_000
# Default weights flatten the sources' sizes by this power.
EXPONENT = 0.5
ROWS_PER_BUCKET = 2_000
# Largest schedule, in values, that is sent to every executor; beyond it the planner joins.
BROADCAST_VALUES = 1_000_000


def plan_slots(blocks: dict[int, int], weights: dict[int, float]) -> dict[int, array]:
    """The slot of every block of each source, by earliest deadline among released blocks."""
    # Weights as whole numbers, taken as they are written (0.1 is a tenth), so that times are exact.
    exact = {s: Fraction(repr(float(weights[s]))) for s in blocks}
    scale = math.lcm(*(w.denominator for w in exact.values()))
    units = {s: int(w * scale) for s, w in exact.items()}
    slots = {s: array("q") for s in blocks}
    start = 0
    while left := [s for s in blocks if len(slots[s]) < blocks[s]]:
        if len(left) == 1:
            rest = blocks[left[0]] - len(slots[left[0]])
            slots[left[0]].extend(range(start, start + rest))
            break
        whole = sum(units[s] for s in left)
        # Times count from the point where the last source ran out.
        coming = [(0, s, 0) for s in left]
        waiting: list[tuple[int, int]] = []
        slot = 0
        while True:
            while coming[0][0] <= slot:
                _, s, k = coming[0]
                heapq.heappush(waiting, (-(-(k + 1) * whole // units[s]), s))
                heapq.heapreplace(coming, ((k + 1) * whole // units[s], s, k + 1))
            s = heapq.heappop(waiting)[1]
            slots[s].append(start + slot)
            slot += 1
            if len(slots[s]) == blocks[s]:
                break
        start += slot
    return slots


def mix_sources(
    documents: DataFrame,
    weights: dict[str, float] | None = None,
    source_col: str = "source",
    text_col: str = "text",
    block_chars: int = BLOCK_CHARS,
    seed: int = 11,
) -> DataFrame:
    """Place every document so that sources follow their target weights.

    Adds ``mix_slot``, the block's place in the output, and ``mix_order``, the
    document's place inside its source; sorted by both, any stretch holds each source
    within one block of its share until a source runs out. A block has ``block_chars``
    characters, or more if the longest document has or ``MAX_BLOCKS`` would not hold the
    table. No row is dropped or repeated.

    ``weights`` maps source names to positive numbers. Sources without a weight, and
    all sources if it is None, get their size to the power 0.5, scaled to the mean of
    the given weights. Null is a source of its own; null and empty texts have no volume.
    """
    spark = documents.sparkSession
    given = weights or {}
    if any(w <= 0 for w in given.values()):
        raise ValueError("weights must be positive")
    whole_row = F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind])
    # Renamed by position, so that no column of the documents clashes with those made here.
    kept = {f"document_{i}": name for i, name in enumerate(documents.columns)}
    placed = documents.select(
        *[F.col(f"`{name}`").alias(alias) for alias, name in kept.items()],
        F.col(f"`{source_col}`").cast("string").alias("mix_source"),
        F.coalesce(F.length(F.col(f"`{text_col}`")), F.lit(0)).cast("long").alias("mix_size"),
        whole_row.alias("mix_hash"),
    )
    sizes = placed.groupBy("mix_source").agg(
        F.sum("mix_size").alias("chars"), F.count("*").alias("rows"), F.max("mix_size").alias("longest")
    ).collect()
    if not sizes:
        return documents.withColumns({"mix_slot": F.lit(0).cast("long"), "mix_order": F.lit(0).cast("long")})
    sizes.sort(key=lambda r: (r.mix_source is None, r.mix_source or ""))
    natural = {i: max(r.chars, 1) ** EXPONENT for i, r in enumerate(sizes)}
    known = [i for i, r in enumerate(sizes) if r.mix_source in given]
    scale = sum(given[sizes[i].mix_source] for i in known) / sum(natural[i] for i in known) if known else 1.0
    target = {i: given.get(r.mix_source, natural[i] * scale) for i, r in enumerate(sizes)}
    block_chars = max(block_chars, *(r.longest for r in sizes), sum(r.chars for r in sizes) // MAX_BLOCKS)
    blocks = {i: r.chars // block_chars + 1 for i, r in enumerate(sizes)}

    sources = spark.createDataFrame(
        [(r.mix_source, i, -(-r.rows // ROWS_PER_BUCKET)) for i, r in enumerate(sizes)], "name string, source_no int, buckets long"
    )
    rows = [
        (i, first // BLOCKS_PER_ROW, np.asarray(slots[first : first + BLOCKS_PER_ROW]))
        for i, slots in plan_slots(blocks, target).items()
        for first in range(0, len(slots), BLOCKS_PER_ROW)
    ]
    columns = zip(*rows, strict=True)
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64())]
    schedule = spark.createDataFrame(
        pa.table([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], ["source_no", "part", "slots"])
    )
    if sum(blocks.values()) <= BROADCAST_VALUES:
        schedule = F.broadcast(schedule)
    # Hash order inside a source; its high bits give buckets that keep a large source apart.
    fraction = F.shiftrightunsigned("mix_hash", 11) / F.lit(float(1 << 53))
    numbered = placed.join(F.broadcast(sources) if len(sizes) <= BROADCAST_VALUES else sources, F.col("mix_source").eqNullSafe(F.col("name"))).withColumn(
        "bucket", F.least(F.floor(fraction * F.col("buckets")), F.col("buckets") - 1)
    )
    before = (
        numbered.groupBy("source_no", "bucket")
        .agg(F.sum("mix_size").alias("chars"))
        .select(
            "source_no", "bucket",
            (F.sum("chars").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("chars")).alias("chars_before"),
        )
    )
    running = Window.partitionBy("source_no", "bucket").orderBy(F.shiftrightunsigned("mix_hash", 11), "mix_hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_bucket = numbered.withColumn("inside", F.sum("mix_size").over(running) - F.col("mix_size"))
    at = in_bucket.join(before, ["source_no", "bucket"]).withColumn("mix_order", F.col("chars_before") + F.col("inside"))
    at = at.withColumn("block", F.floor(F.col("mix_order") / block_chars))
    at = at.withColumn("part", F.floor(F.col("block") / BLOCKS_PER_ROW))
    slot = F.get("slots", (F.col("block") % BLOCKS_PER_ROW).cast("int"))
    return at.join(schedule, ["source_no", "part"]).select(
        *[F.col(alias).alias(name) for alias, name in kept.items()], slot.alias("mix_slot"), "mix_order"
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all ``documents`` in a mix of their sources."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(documents).select("doc_id", "source", "mix_slot", "mix_order")
