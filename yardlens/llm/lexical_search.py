"""Ranked lexical search of a set of items over all documents, by a search on two trees.

A document is a point with one coordinate per term, its saturated frequency; an
item is a point with the terms' weights. Documents are grouped into a tree whose
nodes hold the greatest value of each coordinate below them, and so are items. The
product of two nodes bounds every score between them, so a pair of nodes that can't
beat the weakest of the best documents found so far for its items is left out.
Scores are whole numbers, so ranks don't depend on the order of sums.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardlens.llm.text_arrays import text_chunks, utf8_buffer
from yardlens.llm.word_arrays import LETTERS_AND_DIGITS, text_words

BEST = 20
# Items searched in one pass over the documents hold at most this many terms in all (or are one item).
PASS_TERMS = 50_000
# Children of a node in either tree.
FANOUT = 8
# Cells of the table of documents and terms that a task holds at once.
CELLS = 6_000_000
# Partial results of an item are ranked in so many parts first.
PARTS = 64


class Corpus(NamedTuple):
    """Counts over the documents with a term: documents, their terms, and documents by searched term."""

    documents: int
    terms: int
    holding: np.ndarray


class Items(NamedTuple):
    """Tree over the items, root first: each node's items, terms and greatest weight of each term."""

    levels: list[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def document_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return text_words(*utf8_buffer(texts), LETTERS_AND_DIGITS, lower=True)


def _frequencies(texts: pa.Array, searched: pa.Array) -> tuple[np.ndarray, ...]:
    """Length of each text, and the text, term and frequency of each searched term in it."""
    terms, first = document_terms(texts)
    found = pc.index_in(terms, value_set=searched)
    known = found.is_valid().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))[known]
    cells, times = np.unique(rows * len(searched) + found.drop_null().to_numpy().astype(np.int64), return_counts=True)
    return np.diff(first), cells // max(len(searched), 1), cells % max(len(searched), 1), times


def count_corpus(documents: DataFrame, searched: pa.Array) -> Corpus:
    """Count all documents for the weights of the ``searched`` terms."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(searched) + 2, np.int64)
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                lengths, _, term, _ = _frequencies(batch.column("text"), searched)
                totals[:2] += (lengths > 0).sum(), lengths.sum()
                totals[2:] += np.bincount(term, minlength=len(searched))
        yield pa.RecordBatch.from_pydict({"number": np.arange(len(totals)), "total": totals})

    totals = np.zeros(len(searched) + 2, np.int64)
    counted = documents.select("text").mapInArrow(run, "number long, total long")
    for row in counted.groupBy("number").agg(F.sum("total").alias("total")).collect():
        totals[row.number] = row.total
    return Corpus(int(totals[0]), int(totals[1]), totals[2:])


def build_items(texts: pa.Array, searched: pa.Array, corpus: Corpus) -> Items:
    """Weigh the items' terms and group items with the same heaviest terms into a tree."""
    weight = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in corpus.holding.tolist()], np.int64)
    _, row, term, times = _frequencies(texts, searched)
    edges = np.searchsorted(row, np.arange(len(texts) + 1))
    points = [(np.array([i]), term[a:b], times[a:b] * weight[term[a:b]]) for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))]
    # Items that share their most widespread term are mostly of one language.
    levels = [sorted(points, key=lambda p: int(p[1][np.argmax(corpus.holding[p[1]])]) if len(p[1]) else -1)]
    while len(levels[-1]) > 1:
        levels.append([_join(levels[-1][i : i + FANOUT]) for i in range(0, len(levels[-1]), FANOUT)])
    return Items(levels[::-1])


def _join(nodes: list[tuple]) -> tuple:
    """Node over others: their items, and the greatest weight of each term."""
    terms, place = np.unique(np.concatenate([n[1] for n in nodes]), return_inverse=True)
    weights = np.zeros(len(terms), np.int64)
    np.maximum.at(weights, place, np.concatenate([n[2] for n in nodes]))
    return np.concatenate([n[0] for n in nodes]), terms, weights


class Best:
    """The best documents of each item so far: scores and ids, best first."""

    def __init__(self, items: int, size: int) -> None:
        self.scores = np.zeros((items, size), np.int64)
        self.ids = np.full((items, size), np.iinfo(np.int64).max)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids)
        chosen = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[item], self.ids[item] = scores[chosen], ids[chosen]


def search(items: Items, ids: np.ndarray, values: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents ``ids`` with the term values ``values`` (terms x documents)."""
    tree = [values]
    while tree[-1].shape[1] > FANOUT:
        tree.append(np.maximum.reduceat(tree[-1], np.arange(0, tree[-1].shape[1], FANOUT), axis=1))

    def visit(depth: int, node: int, height: int, places: np.ndarray) -> None:
        members, terms, weights = items.levels[depth][node]
        bound = weights @ tree[height][np.ix_(terms, places)].astype(np.int64)
        able = (bound > 0) & (bound >= best.scores[members, -1].min())
        places = places[able]
        single = depth == len(items.levels) - 1
        if len(places) == 0:
            return
        if single and height == 0:
            best.add(members[0], bound[able], ids[places])
            return
        if height > 0:
            height -= 1
            places = (places[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            places = places[places < tree[height].shape[1]]
        if single:
            visit(depth, node, height, places)
            return
        for child in range(node * FANOUT, min((node + 1) * FANOUT, len(items.levels[depth + 1]))):
            visit(depth + 1, child, height, places)

    visit(0, 0, len(tree) - 1, np.arange(tree[-1].shape[1]))


def _blocks(ids: np.ndarray, texts: pa.Array, searched: pa.Array, corpus: Corpus) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents that hold a searched term, in blocks of bounded size: ids, and values by term and document."""
    lengths, row, term, times = _frequencies(texts, searched)
    if len(row) == 0:
        return
    average = 75 + 25 * lengths * corpus.documents // corpus.terms
    value = 1_000_000_000 * times // (1000 * times + 12 * average[row])
    # Documents with the same rarest term lie side by side, so that nodes have low maxima.
    last = np.lexsort((-corpus.holding[term], row))[np.append(row[1:] != row[:-1], True)]
    order = row[last][np.argsort(term[last], kind="stable")]
    place = np.full(len(texts), -1)
    place[order] = np.arange(len(order))
    columns = max(CELLS // len(searched), FANOUT)
    sort = np.argsort(place[row], kind="stable")
    column, term, value = place[row][sort], term[sort], value[sort]
    for start in range(0, len(order), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        values = np.zeros((len(searched), min(columns, len(order) - start)), np.int32)
        values[term[a:b], column[a:b] - start] = value[a:b]
        yield ids[order[start : start + columns]], values


def _rank_pass(documents: DataFrame, asked: list, best: int) -> DataFrame:
    texts = pa.array([row.text for row in asked], pa.string())
    searched = document_terms(texts)[0].unique()
    corpus = count_corpus(documents, searched)
    shared = documents.sparkSession.sparkContext.broadcast((build_items(texts, searched, corpus), searched, corpus))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, terms, counts = shared.value
        found = Best(len(asked), best)
        for whole in batches:
            for batch in text_chunks(whole, "text"):
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for own, values in _blocks(ids, batch.column("text"), terms, counts):
                    search(items, own, values, found)
        item, place = np.nonzero(found.scores)
        columns = {"item": item, "doc_id": found.ids[item, place], "score": found.scores[item, place]}
        yield pa.RecordBatch.from_pydict(columns)

    rows = documents.where("doc_id is not null").mapInArrow(run, "item long, doc_id long, score long")
    order = [F.desc("score"), "doc_id"]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
    whole = Window.partitionBy("item").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= best)
    names = documents.sparkSession.createDataFrame([(i, row.item_id) for i, row in enumerate(asked)], ["item", "item_id"])
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of each item by the saturated frequencies of its terms.

    ``documents`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; only
    scores above 0, equal ones by ascending ``doc_id``. Null and empty texts match nothing.
    Rows of ``documents`` that repeat an id are documents of their own; a row without an id is
    counted but not returned. Equal rows of ``items`` count once; items without an id, or
    without a match, give no row.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = items.select("item_id", "text").where("item_id is not null and text is not null").distinct().orderBy("item_id", "text")
    result = None
    for part in _passes(asked):
        found = _rank_pass(documents, part, best)
        result = found if result is None else result.union(found)
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    if result is None:
        return spark.createDataFrame([], schema)
    return result.select(F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score")


def _passes(asked: DataFrame) -> Iterator[list]:
    """Items in blocks of a bounded number of terms, read from Spark one partition at a time."""
    held: list = []
    size = 0
    for row in asked.toLocalIterator():
        terms = len(document_terms(pa.array([row.text], pa.string()))[0])
        if held and size + terms > PASS_TERMS:
            yield held
            held, size = [], 0
        held.append(row)
        size += terms
    if held:
        yield held


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    tables = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return rank_documents(*tables)
