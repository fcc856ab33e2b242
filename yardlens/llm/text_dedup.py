"""Near-duplicate documents by SetSketch bands and exact shingle sets.

Each document's shingle set is sketched. Sketches that agree on a whole band of
registers make their documents candidates; candidates that hang together form a
family, and the full texts of a family meet once to confirm links on full sets.
Documents with equal sets are compared once.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm.components import connected_components
from yardlens.llm.groups import COMPARISON, comparisons, map_groups, star_roots
from yardlens.llm.setsketch import REGISTERS, equal_chance, may_reach, sketch
from yardlens.llm.text_arrays import mix64, shingle_sets, text_chunks, utf8_buffer
from yardlens.session import checkpoint_root

SHINGLE_WORDS = 5
PERCENT = 75
# Shortest band, in registers.
BAND = 6
# Chance of a pair at the least similarity to share no band, and unrelated documents
# that share a band with one document, on average.
MISSED = 2e-4
FALSE_PARTNERS = 0.2
# Most cuts of the registers; only similarities below about a half need as many.
MAX_ROUNDS = 64
BLOCK_ROWS = 1_000


def missed_chance(length: int, rounds: int, similarity: float) -> float:
    """Chance that two sets of this similarity share no band."""
    equal, bands = equal_chance(similarity), REGISTERS // length
    if rounds == 1:
        return (1 - equal**length) ** bands
    # Rounds cut the same registers, so they depend on how many of them are equal.
    return sum(
        math.comb(REGISTERS, n) * equal**n * (1 - equal) ** (REGISTERS - n) * (1 - (n / REGISTERS) ** length) ** (bands * rounds)
        for n in range(REGISTERS + 1)
    )


def false_partners(documents: int, length: int, rounds: int) -> float:
    """Unrelated documents that share a band with one document, at worst (sets of one size)."""
    return documents * rounds * (REGISTERS // length) * equal_chance(0.0) ** length


def plan_bands(documents: int, similarity: float = PERCENT / 100) -> tuple[int, int]:
    """Length of the bands, and how often the registers are cut into bands, for a table of this size.

    Chance meetings grow with the table. Longer bands prevent them, and cutting the
    registers again in another order makes up for the similar pairs that these miss.
    """
    length = BAND
    while True:
        rounds = next(r for r in itertools.count(1) if missed_chance(length, r, similarity) <= MISSED or r == MAX_ROUNDS)
        if false_partners(documents, length, rounds) <= FALSE_PARTNERS:
            return length, rounds
        length += 1


def _sketcher(words: int, length: int, rounds: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                sets = shingle_sets(*utf8_buffer(batch.column("text")), words)
                filled = [sketch(items) for items in sets if len(items)]
                found = iter(_bands(np.stack(filled), length, rounds) if filled else ())
                bands = [next(found) if len(items) else None for items in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.md5(s.tobytes()).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "key", "bands"],
                )

    return run


def _bands(registers: np.ndarray, length: int, rounds: int) -> np.ndarray:
    """One hash per band of registers; the band's number enters it."""
    used = REGISTERS // length * length
    orders = [np.arange(used), *(np.random.default_rng(r).permutation(REGISTERS)[:used] for r in range(1, rounds))]
    bands = registers[:, np.concatenate(orders)].reshape(len(registers), -1, length).astype(np.uint64)
    weights = mix64(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    place = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) << np.uint64(32)
    return mix64(mix64((bands * weights).sum(axis=2, dtype=np.uint64)) + place).view(np.int64)


def _linker(words: int, percent: int):
    """Confirm links inside one comparison; returns each member's least linked peer."""

    def link(group: pa.Table) -> dict | None:
        ids = group["id"].to_numpy()
        sets: list[np.ndarray] = []
        for batch in group.combine_chunks().to_batches():
            for chunk in text_chunks(batch, "text"):
                sets += shingle_sets(*utf8_buffer(chunk.column("text")), words)
        order = np.argsort(ids, kind="stable")
        ids, sets = ids[order], [sets[i] for i in order]
        block = group["block"].to_numpy()[order]
        across = group["low"][0].as_py() != group["high"][0].as_py()
        sizes = np.array([len(s) for s in sets])
        sketches = np.stack([sketch(s) for s in sets]) if len(ids) > 16 else None
        root = np.arange(len(ids))
        for i in range(len(ids) - 1):
            others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
            if len(others) == 0:
                continue
            if across:
                others = others[block[others] != block[i]]
            if sketches is not None:
                others = others[may_reach(sketches[i], sizes[i], sketches[others], sizes[others], percent / 100)]
            linked = [j for j in others.tolist() if _similar(sets[i], sets[j], percent)]
            if linked:
                joined = np.isin(root, root[[i, *linked]])
                root[joined] = root[joined].min()
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return {"a": ids[linked], "b": ids[root[linked]]} if len(linked) else None

    return link


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def near_duplicate_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (least id reachable over
    links) and ``kept``, true for one document of each group. Words are compared
    with A-Z lower-cased; a text with fewer than ``words`` words is one shingle.

    Texts that are null or without words, and rows without an id, link with
    nothing and are kept. Repeated rows are returned as often as they occur, with
    the same values.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    length, rounds = plan_bands(texts.count(), percent / 100)
    sketched = texts.mapInArrow(_sketcher(words, length, rounds), "id long, n_shingles long, key binary, bands array<long>").checkpoint()
    sets = sketched.where("key is not null and id is not null")
    equal = sets.groupBy("key").agg(F.min("id").alias("first"))
    distinct = sets.join(equal.select("key", F.col("first").alias("id")), ["key", "id"]).select("id", F.explode("bands").alias("band"))
    hubs = distinct.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("band", "hub")
    candidates = distinct.join(hubs, "band").where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    families = connected_components(candidates)
    members = comparisons(families.withColumnRenamed("node", "id"), ["component"], "id", BLOCK_ROWS)
    compared = members.join(texts, "id")
    links = map_groups(compared, ["component", *COMPARISON], _linker(words, percent), "a long, b long")
    grouped = connected_components(links).withColumnRenamed("node", "first")
    component = F.coalesce("component", "first", "id")
    return (
        sketched.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("key")).alias("key"))
        .join(equal.join(grouped, "first", "left"), "key", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
