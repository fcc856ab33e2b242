"""Passages that repeat themselves: maximal runs of words with a short period.

The words of a batch of texts are compressed level by level: equal neighbours
become one symbol with their number, then frequent meetings of two kinds of
symbols become one symbol. Equal passages are compressed alike, apart from their
ends, so climbing the levels from two places tells in a few steps how far the
texts agree from there. A run of period p holds two agreeing places of a grid
whose step grows with p, so only the places of such grids are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlens.llm.text_arrays import mix64, text_chunks, utf8_buffer
from yardlens.llm.word_arrays import BETWEEN_SPACES, codes, text_words

# Grid places compared at once.
PLACES = 1 << 20
RUN = "struct<start:long,length:long,period:long>"


class Level(NamedTuple):
    """Symbols of one level, and the blocks of them that are the symbols of the next."""

    symbols: np.ndarray
    starts: np.ndarray
    block: np.ndarray
    repeats: bool

    def length(self, block: np.ndarray) -> np.ndarray:
        return np.append(self.starts, len(self.symbols))[block + 1] - self.starts[block]

    def reversed(self) -> Level:
        ends = np.append(self.starts[1:], len(self.symbols))
        starts = (len(self.symbols) - ends)[::-1]
        return Level(self.symbols[::-1], starts, len(starts) - 1 - self.block[::-1], self.repeats)


def compress(words: np.ndarray) -> list[Level]:
    """Levels of the grammar of ``words``; the last one holds a few symbols."""
    levels: list[Level] = []
    symbols, names = words, int(words.max()) + 1
    while len(symbols) > 16:
        for repeats in (True, False):
            if repeats:
                opens = np.append(True, symbols[1:] != symbols[:-1])
            else:
                first = mix64(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1) == 0
                opens = np.append(True, ~(first[:-1] & ~first[1:]))
            starts = np.flatnonzero(opens)
            lengths = np.diff(np.append(starts, len(symbols)))
            levels.append(Level(symbols, starts, np.cumsum(opens) - 1, repeats))
            merged = lengths > 1
            heads = starts[merged]
            tails = lengths[merged] if repeats else symbols[heads + 1]
            found, new = codes(symbols[heads] * max(names, len(symbols) + 1) + tails)
            symbols = symbols[starts]
            symbols[merged] = names + found
            names += new
    levels.append(Level(symbols, np.zeros(0, np.int64), np.zeros(0, np.int64), False))
    return levels


def agreement(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words agree from each place ``left`` and ``right`` on.

    ``left`` is below ``right``, and the last word differs from all others.
    """
    a, b = left.copy(), right.copy()
    active = np.arange(len(a))
    stopped = []
    for level in levels[:-1]:
        at, bt = a[active], b[active]
        same = level.symbols[at] == level.symbols[bt]
        stopped.append(active[~same])
        active, at, bt = active[same], at[same], bt[same]
        block_a, block_b = level.block[at], level.block[bt]
        loose = (at > level.starts[block_a]) | (bt > level.starts[block_b])
        # Places inside a block agree up to its end, then stand at the start of the next.
        rest_a = level.starts[block_a] + level.length(block_a) - at
        rest_b = level.starts[block_b] + level.length(block_b) - bt
        step = np.where(loose, np.minimum(rest_a, rest_b) if level.repeats else 1, 0)
        at, bt = at + step, bt + step
        ended = loose & (rest_a != rest_b) & level.repeats
        a[active], b[active] = at, bt
        stopped[-1] = np.concatenate([stopped[-1], active[ended]])
        active, at, bt = active[~ended], at[~ended], bt[~ended]
        a[active], b[active] = level.block[at], level.block[bt]
    top = levels[-1].symbols
    open_ = active
    while len(open_):
        open_ = open_[top[a[open_]] == top[b[open_]]]
        a[open_] += 1
        b[open_] += 1
    for level, here in zip(levels[-2::-1], stopped[::-1], strict=True):
        # Different blocks agree in their first symbol at most, or in the shorter of two repeats.
        block_a, block_b = a[active], b[active]
        at, bt = level.starts[block_a], level.starts[block_b]
        step = np.minimum(level.length(block_a), level.length(block_b)) if level.repeats else 1
        step = np.where(level.symbols[at] == level.symbols[bt], step, 0)
        a[active], b[active] = at + step, bt + step
        active = np.concatenate([active, here])
    return a - left


def _grid(periods: np.ndarray, steps: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places 0, step, 2 * step ... below ``ends`` with their period, a bounded number at a time."""
    counts = -(-ends // steps)
    total = np.cumsum(counts)
    for begin in range(0, int(total[-1]) if len(total) else 0, PLACES):
        place = np.arange(begin, min(begin + PLACES, total[-1]))
        which = np.searchsorted(total, place, side="right")
        yield (place - (total - counts)[which]) * steps[which], periods[which]


def runs_of(words: np.ndarray, first: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, ...]:
    """Maximal runs in texts given as word codes with ``len(texts) + 1`` offsets.

    Returns text, start, length and period of each run, by text, start and period.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    begins = np.append(1, 1 + np.cumsum(sizes + 1))
    # Texts stand from the longest to the shortest, each between two words found nowhere else.
    known = int(words.max()) + 1 if len(words) else 0
    line = np.arange(known, known + begins[-1])
    offset = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    line[np.repeat(begins[:-1], sizes) + offset] = words[np.repeat(first[order], sizes) + offset]
    periods = np.arange(1, max(int(sizes.max(initial=0)) // repeats, int(sizes.max(initial=0) >= least)) + 1)
    need = np.maximum(least, repeats * periods)
    reach = begins[np.searchsorted(-sizes, -need, side="right")] - 1
    found = [(np.zeros(0, np.int64),) * 2]
    for place, period in _grid(periods, need - periods, np.maximum(reach - periods, 0)):
        same = line[place] == line[place + period]
        found.append((place[same], period[same]))
    place, period = (np.concatenate(x) for x in zip(*found, strict=True))
    if len(place) == 0:
        return (np.zeros(0, np.int64),) * 4
    levels = compress(line)
    after = agreement(levels, place, place + period)
    last = len(line) - 1
    before = agreement([level.reversed() for level in levels], last - place - period, last - place)
    start, end = place - before + 1, place + period + after
    long = end - start >= np.maximum(least, repeats * period)
    # A multiple of the smallest period finds the same stretch.
    found = np.unique(np.stack([start, end, period])[:, long], axis=1)
    smallest = np.ones(found.shape[1], bool)
    smallest[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    start, end, period = found[:, smallest]
    row = np.searchsorted(begins, start, side="right") - 1
    out = np.stack([order[row], start - begins[row], end - start, period])
    return tuple(out[:, np.lexsort((out[3], out[1], out[0]))])


def find_periodic_runs(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, repeats: int = 4
) -> DataFrame:
    """Find every maximal run of words in each whole text, and cut all but its first period.

    A run has at least ``least`` words and ``repeats`` times its smallest period, and no
    neighbouring word continues it. Words are separated by ASCII white space and compare
    exactly. Returns the id column, ``runs`` (start, length and period in words, by start
    and period) and ``collapsed``: the kept words joined by one space. Every row gives one
    row, repeated ids included; a null text counts as empty: no runs, ``collapsed`` empty.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                words, first = text_words(*utf8_buffer(batch.column("text")), BETWEEN_SPACES)
                text, start, length, period = runs_of(codes(words)[0], first, least, repeats)
                cut = np.zeros(len(words) + 1, np.int64)
                np.add.at(cut, first[text] + start + period, 1)
                np.add.at(cut, first[text] + start + length, -1)
                kept = np.cumsum(cut)[:-1] == 0
                left = np.append(0, np.cumsum(kept))[first]
                lists = pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(kept)))
                runs = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                places = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.ListArray.from_arrays(places, runs),
                        pc.binary_join(lists, b" ").cast(pa.string()),
                    ],
                    ["id", "runs", "collapsed"],
                )

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
