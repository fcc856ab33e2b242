"""Packing tokenised documents into training sequences of fixed length.

Documents are cut into pieces of at most the sequence length. How pieces of each
length combine is a configuration linear program over the length histogram,
solved by multiplicative weights: lengths still to be covered gain weight, and a
knapsack over one sequence finds the combination worth most. The rounded plan
and a best fit for the rest are a small table; pieces find their place in it by
their number among pieces of equal length.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardlens.llm.text_arrays import text_chunks
from yardlens.session import checkpoint_root

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
ROUNDS = 60
STEP = 0.02

# Split pattern that the byte-level vocabulary was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(vocabulary: bytes, added: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=dict(added))


def _cutter(vocabulary: bytes, added: tuple[tuple[str, int], ...], length: int, end_id: int):
    """Pieces of each text; the first takes the remainder, so all others are full."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary, added)
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                rows: list[tuple[int, int, int, int, int]] = []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = np.array([*encoding.encode(text or "", allowed_special="all"), end_id], "<u4")
                    first = (len(ids) - 1) % length + 1
                    cuts = [0, *range(first, len(ids) + 1, length)]
                    rows += [
                        (row, k, start, end - start, zlib.crc32(ids[start:end].tobytes()))
                        for k, (start, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                    ]
                columns = [np.array(column) for column in zip(*rows, strict=True)]
                owner = batch.select(["doc_id", "run", "at"]).take(pa.array(columns[0]))
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [*owner.columns, *(pa.array(c, t) for c, t in zip(columns[1:], types, strict=True))],
                    ["doc_id", "run", "at", "piece", "start", "length", "ids_crc32"],
                )

    return run


def price_combinations(values: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Most worth that fits each room up to ``capacity``, and the length to take first (0: leave one token free).

    ``values[n]`` is the worth of one piece of length n.
    """
    best = np.zeros(capacity + 1)
    take = np.zeros(capacity + 1, np.int64)
    useful = np.flatnonzero(values > 0)
    worth = values[useful]
    for room in range(1, capacity + 1):
        fits = int(np.searchsorted(useful, room, side="right"))
        best[room] = best[room - 1]
        if fits:
            totals = worth[:fits] + best[room - useful[:fits]]
            top = int(totals.argmax())
            if totals[top] > best[room]:
                best[room], take[room] = totals[top], useful[top]
    return best, take


def _with(n: int, take: list[int], capacity: int) -> dict[int, int]:
    """The combination worth most among those that hold a piece of length ``n``."""
    taken, room = {n: 1}, capacity - n
    while room:
        m = take[room]
        if m:
            taken[m] = taken.get(m, 0) + 1
        room -= m or 1
    return taken


def fractional_plan(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], float]]:
    """Combinations with fractional copies that cover the histogram ``counts``.

    Every round covers an equal part of each length with the combinations that the
    current weights price highest. Weights start at the lengths, and fall for
    lengths covered beyond their part.
    """
    present = np.flatnonzero(counts)
    weights = np.zeros(len(counts))
    weights[present] = present
    plan: dict[tuple, float] = {}
    covered = np.zeros(len(counts))
    for done in range(1, rounds + 1):
        best, take = price_combinations(weights, capacity)
        take = take.tolist()
        worth = weights[present] + best[capacity - present]
        for n in present[np.lexsort((-present, -worth.round(9)))].tolist():
            due = counts[n] * done / rounds - covered[n]
            if due > 0:
                taken = _with(n, take, capacity)
                copies = due / taken[n]
                key = tuple(sorted(taken.items()))
                plan[key] = plan.get(key, 0.0) + copies
                for m, k in taken.items():
                    covered[m] += copies * k
        ahead = covered[present] / counts[present] - done / rounds
        weights[present] *= np.exp(-STEP * np.minimum(ahead * rounds, 5))
    return [(dict(key), copies) for key, copies in plan.items()]


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> list[tuple[dict[int, int], int]]:
    """Combinations with whole copies that hold exactly ``counts[n]`` pieces of each length n."""
    left = counts.astype(np.int64).copy()
    plan: list[tuple[dict[int, int], int]] = []

    def use(taken: dict[int, int], copies: int) -> None:
        copies = min([copies, *(int(left[n]) // k for n, k in taken.items())])
        if copies > 0:
            plan.append((taken, copies))
            for n, k in taken.items():
                left[n] -= copies * k

    if left.any():
        # Only combinations that fill a sequence well; the rest is left to the best fit.
        for taken, copies in sorted(fractional_plan(counts, capacity, rounds), key=lambda x: -sum(n * k for n, k in x[0].items())):
            if sum(n * k for n, k in taken.items()) >= 0.98 * capacity:
                use(taken, int(copies))
    while left.any():
        free, room, taken = left.copy(), capacity, {}
        while (fits := np.flatnonzero(free[: room + 1])).size:
            n = int(fits[-1])
            k = min(room // n, int(free[n]))
            taken[n] = taken.get(n, 0) + k
            free[n] -= k
            room -= n * k
        use(taken, int(left.max()))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, end, each, sequence, offset): where pieces first..end-1 of a length go."""
    used: dict[int, int] = {}
    rows = []
    sequence = 0
    for taken, copies in plan:
        offset = 0
        for n, k in taken.items():
            first = used.get(n, 0)
            used[n] = first + copies * k
            rows.append((n, first, used[n], k, sequence, offset))
            offset += n * k
        sequence += copies
    return rows


def pack_documents(
    documents: DataFrame,
    vocabulary_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Assign the tokens of all documents to sequences of at most ``length`` tokens.

    ``vocabulary_file`` holds byte-level BPE ranks; the tokenizer's JSON file of the same
    name beside it lists added tokens, which are one id wherever a text holds them. A
    document is its token ids and then ``end_id``. Only
    documents longer than a sequence are cut. Returns a row per piece: ``doc_id``,
    ``piece``, ``start``, ``length``, ``ids_crc32`` (of the little-endian 32-bit ids),
    ``sequence_id``, ``offset`` and ``progress``, how far through the input (0 to 1) the
    piece was read. Pieces of each length are used in the order they are read, so
    sequences sorted by progress keep the mix of an ordered input. Null and empty texts are ``end_id`` alone; repeated
    rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    with open(vocabulary_file, "rb") as file:
        vocabulary = file.read()
    with open(f"{os.path.splitext(vocabulary_file)[0]}.json", encoding="utf-8") as file:
        added = tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])
    # Where a row was read: its file, the split of the file, and its place there.
    file = F.substring_index(F.input_file_name(), "/", -1)
    run = F.format_string("%s %015d %010d", file, F.input_file_block_start(), F.spark_partition_id())
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(text_col).alias("text"),
        run.alias("run"),
        F.monotonically_increasing_id().alias("at"),
    )
    pieces = texts.mapInArrow(
        _cutter(vocabulary, added, length, end_id),
        "doc_id long, run string, at long, piece int, start long, length long, ids_crc32 long",
    ).checkpoint()
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    counts = np.zeros(length + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    places = spark.createDataFrame(
        _places(plan_sequences(counts, length)), "size int, first long, end long, each long, sequence long, place long"
    )
    # Pieces of a common length are numbered run by run, so that no task holds them all.
    before = pieces.groupBy("length", "run").count().select(
        "length", "run",
        (F.sum("count").over(Window.partitionBy("length").orderBy("run")) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy("length")).alias("total"),
    )
    row = F.row_number().over(Window.partitionBy("length", "run").orderBy("at", "piece")) - 1
    numbered = pieces.withColumn("row", row).join(before, ["length", "run"]).withColumn("number", F.col("row") + F.col("before"))
    inside = F.col("number") - F.col("first")
    return numbered.join(
        F.broadcast(places), (F.col("length") == F.col("size")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("place") + inside % F.col("each") * F.col("length")).alias("offset"),
        (F.col("number") / F.col("total")).alias("progress"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed with the vocabulary in ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
