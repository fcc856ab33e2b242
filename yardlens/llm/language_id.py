"""Language identification by cross-parsing entropy.

A suffix automaton per language accepts every substring of that language's
training text. A text is parsed greedily into the longest phrases the automaton
knows; the language that needs the fewest phrases for its length wins.

Texts are parsed in segments of fixed length, all segments of a batch in step: one
table lookup per character moves every segment's automaton and says whether a
phrase ended there.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardlens.llm.labelled import id_remainder
from yardlens.llm.text_arrays import text_chunks

# Training text per language, in characters, and the most taken from one document.
TRAIN_CHARS = 60_000
DOCUMENT_CHARS = 600
SEGMENT = 128
# Letters with a symbol of their own; rarer ones, as in Chinese, are written as two symbols.
COMMON_LETTERS = 200
UNKNOWN = "und"


def suffix_automaton(symbols: np.ndarray, alphabet: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton of all substrings; -1 where there is none."""
    size = 2 * len(symbols) + 2
    moves: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for symbol in symbols.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if longest[state] + 1 == longest[target]:
                link[new] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                longest.append(longest[state] + 1)
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = clone
                    state = link[state]
                link[target] = link[new] = clone
        last = new
    table = np.full((min(len(moves), size), alphabet), -1, np.int32)
    for state, out in enumerate(moves):
        table[state, list(out)] = list(out.values())
    return table


@dataclass
class LanguageModel:
    """Symbols of every code point, and a parsing table for each language.

    A code point has one symbol, or two where ``second`` is not 0. A table entry is twice the next state, plus one if a phrase ends before the
    symbol; the last symbol pads segments and never ends a phrase.
    """

    languages: list[str]
    first: np.ndarray
    second: np.ndarray
    tables: list[np.ndarray]

    @property
    def padding(self) -> int:
        return self.tables[0].shape[1] - 1

    def phrases(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language."""
        values, ends = spell(codes, self.first, self.second)
        offsets = ends[offsets]
        sizes = np.diff(offsets)
        parts = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(sizes)), parts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        start = offsets[owner] + place * SEGMENT
        inside = start[:, None] + np.arange(SEGMENT)
        padded = np.append(values, np.uint16(self.padding))
        grid = padded[np.where(inside < offsets[owner + 1][:, None], inside, len(values))].T.astype(np.int32)
        counts = np.zeros((len(self.languages), len(sizes)))
        for k, table in enumerate(self.tables):
            flat, width = table.ravel(), table.shape[1]
            state = np.zeros(len(owner), np.int32)
            ended = np.zeros(len(owner), np.int32)
            for column in grid:
                step = flat[state * width + column]
                ended += step & 1
                state = step >> 1
            counts[k] = np.bincount(owner, ended, len(sizes))
        return counts


def spell(codes: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a run of code points, and the number of symbols before each code point and after the last."""
    more = second[codes]
    ends = np.arange(len(codes) + 1)
    if not more.any():
        return first[codes], ends
    ends[1:] += np.cumsum(more > 0)
    symbols = np.zeros(ends[-1], np.uint16)
    symbols[ends[:-1]] = first[codes]
    symbols[ends[1:][more > 0] - 1] = more[more > 0]
    return symbols, ends


def fit_languages(texts: dict[str, str]) -> LanguageModel:
    """Build the automata from one training text per language.

    Every letter of the training texts is told apart, whatever its script.
    """
    counts = Counter(c for c in "".join(texts.values()).lower() if c.isalpha())
    letters = sorted(counts, key=lambda c: (-counts[c], c))
    rare = max(len(letters) - COMMON_LETTERS, 0)
    base = math.isqrt(rare - 1) + 1 if rare else 0
    common = len(letters) - rare
    # 0: not a letter; 1: a letter that no training text has; then the letters.
    first = np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), np.uint16, sys.maxunicode + 1)
    second = np.zeros_like(first)
    for i, letter in enumerate(letters):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                high, low = divmod(i - common, base) if i >= common else (i - common, 0)
                first[ord(form)] = common + 2 + high
                second[ord(form)] = common + 2 + base + low if i >= common else 0
    width = common + 2 * base + 3
    tables = []
    for text in texts.values():
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        moves = suffix_automaton(spell(codes, first, second)[0][:TRAIN_CHARS], width)
        again = np.where(moves[0] >= 0, moves[0], 0) * 2 + 1
        table = np.where(moves >= 0, moves * 2, again).astype(np.int32)
        table[:, -1] = np.arange(len(table)) * 2
        tables.append(table)
    return LanguageModel(list(texts), first, second, tables)


def training_texts(documents: DataFrame, use: Column) -> dict[str, str]:
    """At most ``TRAIN_CHARS`` characters per language, from many documents.

    Excerpts are cut from the middle of the text and taken in hash order of the ids.
    """
    excerpt = F.substring("text", F.greatest(F.lit(1), (F.length("text") - DOCUMENT_CHARS) / 2).cast("int"), F.lit(DOCUMENT_CHARS))
    usable = documents.where(use & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Spark keeps only the first rows of each language before it shuffles them.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id", "excerpt"))
    rows = (
        usable.select("lang", F.xxhash64("doc_id").alias("order"), "doc_id", excerpt.alias("excerpt"))
        .withColumn("place", place)
        .where(F.col("place") <= 2 * TRAIN_CHARS // DOCUMENT_CHARS)
        .orderBy("lang", "place")
        .collect()
    )
    excerpts: dict[str, dict[str, None]] = {}
    for row in rows:
        excerpts.setdefault(row.lang, {})[row.excerpt] = None
    chosen = {language: "\n".join(found)[:TRAIN_CHARS] for language, found in excerpts.items()}
    return {language: text for language, text in chosen.items() if any(c.isalpha() for c in text)}


def predict_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text in column ``text``.

    Texts that are null or without a letter, and all texts if there is no model, are
    ``und`` with score 0. Ties go to the language that sorts first.
    """
    kept = documents.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)}).drop("letters", "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(shared.value.languages, object)
        for whole in batches:
            for batch in text_chunks(whole, "text", 1 << 20):
                texts = batch.column("text").fill_null("").to_pylist()
                offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
                codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
                phrases = shared.value.phrases(codes, offsets)
                rates = phrases / np.maximum(np.diff(offsets), 1)
                best = rates.argmin(axis=0)
                closeness = np.exp(-np.clip((phrases - phrases.min(axis=0)), 0, 50))
                score = 1 / closeness.sum(axis=0)
                letters = np.array(batch.column("letters").to_pylist(), bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.where(letters, languages[best], UNKNOWN), pa.string()),
                        pa.array(np.where(letters, score, 0.0), pa.float64()),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    return kept.select("doc_id", "text", "letters").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text in ``documents``, learnt from the ``lang`` of four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = training_texts(documents, id_remainder("doc_id", 5) != 0)
    predicted = predict_languages(documents.select("doc_id", "text"), fit_languages(texts) if texts else None)
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
