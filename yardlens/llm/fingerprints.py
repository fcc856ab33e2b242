"""Document fingerprints from statistically improbable features.

Every 64-byte window of a text has an entropy. Windows whose entropy is rare in the
corpus are unlikely to be shared by chance; those that stay the rarest of their
neighbourhood are selected and hashed into a chain of small Bloom filters. Two
texts are as alike as the bits of their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from yardlens.llm.text_arrays import mix64, text_chunks, utf8_buffer

WINDOW = 64
# Entropy is told apart in this many steps between none and the most.
LEVELS = 1_000
# A window is selected if it is the rarest in this many of the runs of 64 windows over it.
POPULARITY = 16
# Below this many bytes, runs of so many bytes are features instead; up to a third more, both are:
# texts that are three quarters alike differ no more in length.
SHORT_TEXT, SHORT_WINDOW = 512, 12
FILTER_BYTES = 256
HASHES = 5
# Features in a filter before the next one starts.
FEATURES = 128
# Entropies of so many bytes at a time are found within a processor's cache.
CACHED_BYTES = 64 << 10

_COUNT = np.arange(WINDOW + 2)
# Sum of c * log2(c) over byte counts, in millionths, so that sums are exact.
_SPREAD = np.round(_COUNT * np.log2(np.maximum(_COUNT, 1)) * 1e6).astype(np.int64)
_GROWTH = np.diff(_SPREAD)
_CODES = mix64(np.arange(501, 757, dtype=np.uint64))


def window_entropy(raw: np.ndarray) -> np.ndarray:
    """Entropy level (0 to ``LEVELS``) of each window of 64 bytes."""
    if len(raw) < WINDOW:
        return np.zeros(0, np.int64)
    # How often each byte occurs among the 63 before it, and the 63 after it.
    earlier = np.zeros(len(raw), np.uint8)
    later = np.zeros(len(raw), np.uint8)
    for lag in range(1, WINDOW):
        # As numbers, since adding truth values to bytes converts them piece by piece.
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        earlier[lag:] += same
        later[:-lag] += same
    # While the first window fills, counts reach back to its start only, as they do here.
    change = _GROWTH[earlier]
    total = np.cumsum(change[:WINDOW])[-1]
    gone = _GROWTH[later[: len(raw) - WINDOW]]
    spread = np.concatenate([[total], total + np.cumsum(change[WINDOW:] - gone)])
    entropy = np.log2(WINDOW) - spread / 1e6 / WINDOW
    return np.clip(np.round(entropy / np.log2(WINDOW) * LEVELS), 0, LEVELS).astype(np.int64)


def entropy_ranks(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rarity of each entropy level: its number of windows in all texts; rare levels rank low."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, np.int64)
        for whole in batches:
            for batch in text_chunks(whole, "text", CACHED_BYTES):
                raw, offsets = utf8_buffer(batch.column("text"))
                levels = window_entropy(raw)
                inside = np.ones(len(levels), bool)
                for edge in offsets[1:-1].tolist():
                    inside[max(edge - WINDOW + 1, 0) : edge] = False
                total += np.bincount(levels[inside], minlength=LEVELS + 1)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS + 1), "windows": total})

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(run, "level long, windows long")
    totals = np.zeros(LEVELS + 1, np.int64)
    for row in counted.groupBy("level").agg(F.sum("windows").alias("windows")).collect():
        totals[row.level] = row.windows
    return np.argsort(np.argsort(totals, kind="stable")).astype(np.int64)


def _selected(levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Windows that are the leftmost rarest of at least ``POPULARITY`` runs of 64 windows."""
    if len(levels) == 0:
        return np.zeros(0, np.int64)
    # Rank and place in one number: the least is the rarest, leftmost among equals.
    order = ranks[levels] * (1 << 40) + np.arange(len(levels))
    run = min(WINDOW, len(order))
    span = 1
    while span * 2 <= run:
        order = np.minimum(order[: len(order) - span], order[span:])
        span *= 2
    order = np.minimum(order[: len(order) - (run - span)], order[run - span :]) if run > span else order
    winners = np.sort(order & ((1 << 40) - 1))
    found, wins = np.unique(winners, return_counts=True)
    return found[wins >= min(POPULARITY, wins.max())]


def fingerprint(raw: np.ndarray, levels: np.ndarray, ranks: np.ndarray) -> bytes:
    """Chained Bloom filters of one text; each is headed by its number of features.

    Short texts have too few windows to choose from: all their runs of a few bytes
    are features. Texts of middling length have filters of both kinds, so that two
    nearly equal texts always share a kind.
    """
    kinds = []
    if len(raw) >= SHORT_TEXT:
        kinds.append(np.lib.stride_tricks.sliding_window_view(raw, WINDOW)[_selected(levels, ranks)])
    if 3 * len(raw) < 4 * SHORT_TEXT:
        padded = np.concatenate([raw, np.zeros(max(SHORT_WINDOW - len(raw), 0), np.uint8)])
        kinds.append(np.lib.stride_tricks.sliding_window_view(padded, SHORT_WINDOW))
    return b"".join(_chain(rows) for rows in kinds)


def encoded_fingerprints(texts: pa.Array, ranks: np.ndarray) -> Iterator[str]:
    """Fingerprint of each text as a string; null is empty."""
    for part in text_chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", CACHED_BYTES):
        raw, offsets = utf8_buffer(part.column("text"))
        # Windows that reach into the next text belong to neither.
        levels = window_entropy(raw)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = levels[start : max(end - WINDOW + 1, start)]
            yield base64.b64encode(fingerprint(raw[start:end], own, ranks)).decode()


def _chain(rows: np.ndarray) -> bytes:
    """Bloom filters of byte runs of one length, in text order."""
    weights = mix64(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)
    hashes = mix64((_CODES[rows] * weights[: rows.shape[1]]).sum(axis=1, dtype=np.uint64))
    _, first = np.unique(hashes, return_index=True)
    hashes = hashes[np.sort(first)]
    out = []
    for start in range(0, len(hashes), FEATURES):
        part = hashes[start : start + FEATURES]
        bits = np.zeros(FILTER_BYTES * 8, np.uint8)
        for k in range(HASHES):
            bits[(part >> np.uint64(11 * k)).astype(np.int64) % len(bits)] = 1
        out.append(bytes([len(part)]) + np.packbits(bits).tobytes())
    return b"".join(out)


def _filters(text: str) -> tuple[np.ndarray, np.ndarray]:
    chain = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BYTES + 1)
    return chain[:, 0].astype(int), np.unpackbits(chain[:, 1:], axis=1).astype(np.float32)


def likeness(one: str, other: str) -> float:
    """Likeness (0 to 1) of two fingerprints.

    Each filter of the shorter chain takes its best partner in the other; common
    bits count from what chance gives (0) to all bits of the emptier filter (1).
    """
    if one == other:
        return 1.0
    (sizes_a, a), (sizes_b, b) = sorted((_filters(one), _filters(other)), key=lambda x: int(x[0].sum()))
    common = a @ b.T
    ones_a, ones_b = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance = ones_a * ones_b / (FILTER_BYTES * 8)
    chance += 2 * np.sqrt(chance)
    overlap = np.clip((common - chance) / np.maximum(np.minimum(ones_a, ones_b) - chance, 1), 0, 1)
    return float(np.average(overlap.max(axis=1), weights=sizes_a))


def with_fingerprints(texts: DataFrame, ranks: np.ndarray, pairs: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column in ``pairs`` (text column: new name).

    Null texts are empty. Equal texts have equal fingerprints for the same ``ranks``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def of(column: pd.Series) -> pd.Series:
        return pd.Series(list(encoded_fingerprints(pa.array(column, pa.string(), from_pandas=True), shared.value)), dtype=object)

    udf = F.pandas_udf(of, "string")
    return texts.withColumns({name: udf(F.col(column)) for column, name in pairs.items()})


def compare_in_order(rows: DataFrame, ranks: np.ndarray, text: str, other: str, group: str, order: Sequence[str]) -> DataFrame:
    """Fingerprints of two text columns, compared with each other and with the next row of the group.

    Replaces ``text`` and ``other`` by ``fingerprint``, ``other_fingerprint``, ``near_other`` and
    ``near_next``: the likeness of the row's first text to that of the next row in ``order``, null
    for the last row of a ``group``. Null texts are empty. The rows of a group must share a partition,
    as they do after a window over it. They pass through one at a time, so a group may have any size,
    and fingerprints are never shuffled.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    kept = [c for c in rows.columns if c not in (text, other)]
    added = [("fingerprint", StringType()), ("other_fingerprint", StringType()), ("near_other", DoubleType()), ("near_next", DoubleType())]
    schema = StructType([*(rows.schema[c] for c in kept), *(StructField(name, kind) for name, kind in added)])
    arrow_types = {StringType(): pa.string(), DoubleType(): pa.float64()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = arrow = None
        for batch in batches:
            arrow = pa.schema([*(batch.schema.field(c) for c in kept), *((name, arrow_types[kind]) for name, kind in added)])
            done = [] if waiting is None else [waiting]
            both = zip(*(encoded_fingerprints(batch.column(c), shared.value) for c in (text, other)), strict=True)
            for i, prints in enumerate(both):
                values = {c: batch.column(c)[i].as_py() for c in kept}
                if done and done[-1][group] == values[group]:
                    done[-1]["near_next"] = likeness(done[-1]["fingerprint"], prints[0])
                values |= {"fingerprint": prints[0], "other_fingerprint": prints[1], "near_other": likeness(*prints), "near_next": None}
                done.append(values)
            waiting = done.pop() if done else None
            yield pa.RecordBatch.from_pylist(done, arrow)
        if waiting is not None:
            yield pa.RecordBatch.from_pylist([waiting], arrow)

    return rows.sortWithinPartitions(group, *order).mapInArrow(run, schema)


def likeness_of(one: str, other: str) -> Column:
    """Column with the likeness of two fingerprint columns; null where either is."""

    def of(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in zip(a, b, strict=True)], dtype="float64")

    return F.pandas_udf(of, "double")(F.col(one), F.col(other))
