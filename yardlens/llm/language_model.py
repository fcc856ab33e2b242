"""Scores of whole texts by a hierarchical Pitman-Yor language model.

A token is predicted from the token before it. Each context has a restaurant whose
tables are customers of one shared restaurant for all contexts, so what a context
hasn't seen is filled in from the whole corpus. Seating is sampled by Gibbs steps
and the predicted probabilities are averaged over the samples.

Tokens are dealt out by word: a task holds all contexts of its words, and so their
place in the shared restaurant. Between sweeps tasks exchange only how many
customers and tables each context has, a table of fixed size. The most frequent
words are dealt out by word and context, and their totals join that table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm.groups import map_groups
from yardlens.llm.labelled import id_remainder
from yardlens.llm.seating import draw_tables, stirling_logs
from yardlens.llm.text_arrays import mix64, text_chunks, utf8_buffer, word_hashes
from yardlens.session import new_work_dir

# Words before a token are hashed to so many contexts; the rarest share theirs.
CONTEXTS = 1 << 16
# Tokens for one task, and tokens and documents that a task reads before it deals them out.
BUCKET_TOKENS = 1_000_000
CHUNK_TOKENS, CHUNK_DOCUMENTS = 600_000, 30_000
# Buckets that one task scores, so that fewer partial sums of a document travel.
SCORED_TOGETHER = 8
# Partial sums that a task holds before it adds up those of the same document.
SUMMED_DOCUMENTS = 1_000_000
# Bytes of text hashed at once.
HASHED_BYTES = 1 << 20
# A word is frequent if it fills this share of a bucket and is at least one token in MOST_FREQUENT.
FREQUENT_SHARE = 8
MOST_FREQUENT = 1_000_000
# Sweeps before the first sample counts, and samples averaged.
BURN_IN, SAMPLES = 3, 5
STRENGTH = 1.0

_START, _END = mix64(np.array([71, 72], np.uint64))
# Columns of what travels for a bucket; packed, so that Spark moves bytes instead of single numbers.
_DEALT = ["words", "repeats", "contexts", "places", "ids", "learnt"]
_BUCKET = ["words", "pairs", "contexts", "tokens", "customers", "places", "ids"]
_PACKED = "bucket int, payload binary"
_SUMS = ["n_tokens", "n_known", "base_score", "score"]
_SCORED = "id long, n_tokens long, n_known long, base_score double, score double"
_TOTALS = "number int, customers long, tables long"


def _pack(row: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, row.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(row)
    return sink.getvalue().to_pybytes()


def _unpack(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z lower-cased, each text closed by an end token."""
    words, first = word_hashes(*utf8_buffer(texts))
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Tokens, contexts and document places of a bounded number of documents, with their ids and use."""
    held: list[tuple] = []
    sizes = np.zeros(2, np.int64)
    for whole in batches:
        for batch in text_chunks(whole, "text", HASHED_BYTES):
            for start in range(0, batch.num_rows, CHUNK_DOCUMENTS // 2):
                part = batch.slice(start, CHUNK_DOCUMENTS // 2)
                tokens, first = text_tokens(part.column("text"))
                before = np.append(_START, tokens[:-1])
                before[first[:-1]] = _START
                places = np.repeat(np.arange(sizes[1], sizes[1] + part.num_rows, dtype=np.int32), np.diff(first))
                flags = part.column("learnt").to_numpy(zero_copy_only=False).astype(bool)
                held.append((tokens, (mix64(before) >> np.uint64(48)).astype(np.uint16), places, part.column("id").to_numpy(), flags))
                sizes += len(tokens), part.num_rows
                if sizes[0] >= CHUNK_TOKENS or sizes[1] > CHUNK_DOCUMENTS // 2:
                    yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                    held, sizes = [], np.zeros(2, np.int64)
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the most frequent words, sorted, and the number of tokens of all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, *_ in _chunks(batches):
            words, times = np.unique(tokens, return_counts=True)
            often = times * MOST_FREQUENT // 10 >= len(tokens)
            often &= times >= 20
            yield pa.RecordBatch.from_pydict(
                {"word": np.append(words[often].view(np.int64), 0), "times": np.append(times[often], 0), "tokens": np.append(times[often] * 0, len(tokens))}
            )

    counts = texts.mapInArrow(run, "word long, times long, tokens long").groupBy("word").agg(F.sum("times").alias("times"), F.sum("tokens").alias("tokens"))
    total = counts.agg(F.sum("tokens")).first()[0] or 0
    least = max(BUCKET_TOKENS // FREQUENT_SHARE, total // MOST_FREQUENT)
    words = counts.where(F.col("times") >= least).select("word").toPandas()["word"].to_numpy(np.int64)
    return np.sort(words.view(np.uint64)), total


def _deal(texts: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """Deal tokens out by the hash of their word; frequent words by that of word and context."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, contexts, places, ids, learnt in _chunks(batches):
            spread = np.isin(tokens, shared.value)
            route = np.where(spread, mix64(tokens + contexts.astype(np.uint64)), tokens)
            order = np.argsort(route, kind="stable")
            tokens, contexts, places = tokens[order], contexts[order], places[order]
            bucket = ((route[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            del route, order
            numbers, edges = np.unique(bucket, return_index=True)
            edges = np.append(edges, len(bucket))
            opens = np.append(True, (tokens[1:] != tokens[:-1]) | (bucket[1:] != bucket[:-1]))
            starts = np.flatnonzero(opens)
            # Each bucket gets the ids of its own documents only.
            owners, place = np.unique(bucket * len(ids) + places, return_inverse=True)
            own = np.searchsorted(owners, numbers * len(ids))
            place -= np.repeat(own, np.diff(edges))
            owners %= len(ids)
            words = np.searchsorted(starts, edges)

            def lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
                return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))

            own = np.append(own, len(owners))
            rows = pa.RecordBatch.from_arrays(
                [
                    lists(words, tokens[starts].view(np.int64)),
                    lists(words, np.diff(np.append(starts, len(tokens))).astype(np.int32)),
                    lists(edges, contexts.view(np.int16)),
                    lists(edges, place.astype(np.int16)),
                    lists(own, ids[owners]),
                    lists(own, learnt[owners]),
                ],
                names=_DEALT,
            )
            packed = pa.array([_pack(rows.slice(i, 1)) for i in range(rows.num_rows)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), packed], ["bucket", "payload"])

    return texts.mapInArrow(run, _PACKED)


def _flat(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the length of each list."""
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())


def _gather(packed: pa.Table) -> dict:
    """One row for a bucket: its words, their contexts, and the documents of each pair of them."""
    table = pa.Table.from_batches([_unpack(x) for x in packed.column("payload")])
    words, runs = np.unique(_flat(table, "words")[0], return_inverse=True)
    contexts, sizes = _flat(table, "contexts")
    ids, owned = _flat(table, "ids")
    pair = np.repeat(runs * CONTEXTS, _flat(table, "repeats")[0]) + contexts.view(np.uint16)
    order = np.argsort(pair, kind="stable").astype(np.int32)
    pair = pair[order]
    places = (np.repeat((np.cumsum(owned) - owned).astype(np.int32), sizes) + _flat(table, "places")[0])[order]
    starts = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
    known, place = np.unique(ids, return_inverse=True)

    columns = [
        words,
        np.bincount(pair[starts] // CONTEXTS, minlength=len(words)).astype(np.int32),
        (pair[starts] % CONTEXTS).astype(np.int32),
        np.diff(np.append(starts, len(pair))).astype(np.int32),
        np.add.reduceat(_flat(table, "learnt")[0][places].astype(np.int32), starts).astype(np.int32),
        place.astype(np.int32)[places],
        known,
    ]
    row = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(x)], pa.array(x)) for x in columns], _BUCKET)
    return {"bucket": packed.column("bucket").to_numpy()[:1], "payload": np.array([_pack(row)], object)}


class Totals(NamedTuple):
    """Customers and tables of each context, then of each frequent word, then counts of the shared restaurant."""

    customers: np.ndarray
    tables: np.ndarray
    frequent: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.customers[:CONTEXTS].sum())

    @property
    def words(self) -> int:
        own = self.customers[CONTEXTS : CONTEXTS + len(self.frequent)]
        return int(self.customers[-3] + (own > 0).sum())

    def discounts(self) -> tuple[float, float]:
        """Discounts of a context and of the shared restaurant, from what was seen once and twice."""
        once, twice = self.customers[-2:], self.tables[-2:]
        return tuple(np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95))


class Bucket(NamedTuple):
    """Pairs of a context and a word that one task holds."""

    number: int
    words: np.ndarray
    word: np.ndarray
    contexts: np.ndarray
    tokens: np.ndarray
    customers: np.ndarray
    places: np.ndarray
    ids: np.ndarray

    def frequent(self, totals: Totals) -> tuple[np.ndarray, np.ndarray]:
        """Which words are frequent, and their places in ``totals``."""
        words = self.words.view(np.uint64)
        own = np.isin(words, totals.frequent)
        return own, CONTEXTS + np.searchsorted(totals.frequent, words[own])

    def seen(self, totals: Totals) -> np.ndarray:
        """Training tokens of each word."""
        seen = np.bincount(self.word, self.customers, len(self.words)).astype(np.int64)
        own, place = self.frequent(totals)
        seen[own] = totals.customers[place]
        return seen

    def sweeps(self, totals: Totals, number: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Seat all customers again and again: tables of each pair, tables above of each word, probability of each pair."""
        rng = np.random.default_rng([self.number, number])
        lower, upper = totals.discounts()
        lower_logs, upper_logs = stirling_logs(lower), stirling_logs(upper)
        own, place = self.frequent(totals)
        tables = np.minimum(self.customers, 1)
        context_tables = totals.tables[self.contexts]
        above = totals.tables[:CONTEXTS].sum()
        new_word = STRENGTH + upper * totals.tables[-3]
        base = new_word / (totals.words + 1)
        for _ in range(number):
            guests = np.bincount(self.word, tables, len(self.words)).astype(np.int64)
            guests[own] = totals.tables[place]
            shape = np.full(len(guests), base), np.full(len(guests), upper / new_word)
            shared = draw_tables(guests, *shape, upper_logs, rng)
            shared_probability = (guests - upper * shared + base) / (STRENGTH + above)
            others = STRENGTH + lower * np.maximum(context_tables - tables, 0)
            tables = draw_tables(self.customers, others * shared_probability[self.word], lower / others, lower_logs, rng)
            rest = (STRENGTH + lower * context_tables) * shared_probability[self.word]
            yield tables, shared, (self.customers - lower * tables + rest) / (STRENGTH + totals.customers[self.contexts])


def _buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[Bucket]:
    for batch in batches:
        for number, payload in zip(*batch.columns, strict=True):
            words, pairs, *rest = (x[0].values.to_numpy(zero_copy_only=False) for x in _unpack(payload).columns)
            yield Bucket(number.as_py(), words, np.repeat(np.arange(len(words)), pairs), *rest)


def _count(buckets: DataFrame, frequent: np.ndarray, before: Totals | None) -> Totals:
    """Add up customers and tables over all tasks, after some sweeps if there are totals to start from."""
    size = CONTEXTS + len(frequent) + 3
    shared = buckets.sparkSession.sparkContext.broadcast((frequent, before))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = shared.value
        empty = start or Totals(np.zeros(size, np.int64), np.zeros(size, np.int64), known)
        for bucket in _buckets(batches):
            tables = shared_tables = np.minimum(bucket.customers, 1)
            if start:
                for tables, shared_tables, _ in bucket.sweeps(start, BURN_IN):
                    pass
            own, place = bucket.frequent(empty)
            counts = [np.bincount(bucket.contexts, x, size).astype(np.int64) for x in (bucket.customers, tables)]
            seen, guests = (np.bincount(bucket.word, x, len(bucket.words)).astype(np.int64) for x in (bucket.customers, tables))
            counts[0][place], counts[1][place] = seen[own], guests[own]
            rare = ~own & (seen > 0)
            # Words and their tables above; pairs, and words by tables, that were met once and twice.
            counts[0][-3:] = rare.sum(), (bucket.customers == 1).sum(), (guests[rare] == 1).sum()
            counts[1][-3:] = (shared_tables[rare] if start else rare).sum(), (bucket.customers == 2).sum(), (guests[rare] == 2).sum()
            filled = np.flatnonzero(counts[0] + counts[1])
            yield pa.RecordBatch.from_pydict({"number": filled.astype(np.int32), "customers": counts[0][filled], "tables": counts[1][filled]})

    rows = buckets.mapInArrow(run, _TOTALS).groupBy("number").agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables"))
    found = rows.toPandas()
    totals = Totals(np.zeros(size, np.int64), np.zeros(size, np.int64), frequent)
    totals.customers[found["number"]] = found["customers"]
    totals.tables[found["number"]] = found["tables"]
    return totals


def _bucket_sums(bucket: Bucket, totals: Totals) -> np.ndarray:
    """Sums (rows as in ``_SUMS``) over the bucket's tokens of each of its documents."""
    mean = np.zeros(len(bucket.word))
    for i, (_, _, probability) in enumerate(bucket.sweeps(totals, BURN_IN + SAMPLES)):
        mean += probability / SAMPLES if i >= BURN_IN else 0
    seen = bucket.seen(totals)
    norm = np.log10(totals.tokens + 0.1 * (totals.words + 1))
    values = [None, (seen > 0)[bucket.word], (np.log10(seen + 0.1) - norm)[bucket.word], np.log10(mean)]
    sums = [np.bincount(bucket.places, None if v is None else np.repeat(v, bucket.tokens), len(bucket.ids)) for v in values]
    return np.stack(sums)


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of each document over several lists of documents."""
    ids, place = np.unique(np.concatenate([ids for ids, _ in parts]), return_inverse=True)
    sums = np.concatenate([sums for _, sums in parts], axis=1)
    return ids, np.stack([np.bincount(place, row, len(ids)) for row in sums])


def score_documents(documents: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text under a model learnt from the rows that ``learn`` selects.

    Tokens are words between ASCII white space, A-Z lower-cased, and one end per text; a null
    text is empty. Returns the id column, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (single words, smoothed) and ``score``. Rows that share an
    id count as one document and give one row; ids are whole numbers, and rows without one take
    no part. An empty table gives no rows.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learnt"))
    rows = rows.where("id is not null")
    frequent, tokens = frequent_words(rows)
    folder = f"{new_work_dir(spark, 'tokens')}/buckets"
    number = -(-max(tokens, 1) // BUCKET_TOKENS)
    dealt = _deal(rows, frequent, number)
    map_groups(dealt, ["bucket"], _gather, _PACKED).write.parquet(folder)
    buckets = spark.read.parquet(folder)
    totals = _count(buckets, frequent, _count(buckets, frequent, None))
    shared = spark.sparkContext.broadcast(totals)

    parts = -(-number // SCORED_TOGETHER)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.zeros(0, np.int64), np.zeros((len(_SUMS), 0)))]
        for bucket in _buckets(batches):
            held.append((bucket.ids, _bucket_sums(bucket, shared.value)))
            if sum(len(ids) for ids, _ in held) > SUMMED_DOCUMENTS:
                held = [_add_up(held)]
        ids, sums = _add_up(held)
        part = (mix64(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        for i in np.unique(part).tolist():
            own = pa.RecordBatch.from_arrays([pa.array(x[part == i]) for x in (ids, *sums)], ["id", *_SUMS])
            yield pa.RecordBatch.from_pydict({"part": np.array([i], np.int32), "payload": [_pack(own)]})

    def merge(packed: pa.Table) -> dict:
        rows = [_unpack(x) for x in packed.column("payload")]
        ids, sums = _add_up([(r.column(0).to_numpy(), np.stack([c.to_numpy() for c in r.columns[1:]])) for r in rows])
        return {"id": ids} | {k: v.round().astype(np.int64) if k[0] == "n" else v for k, v in zip(_SUMS, sums, strict=True)}

    together = buckets.coalesce(max(number // SCORED_TOGETHER, spark.sparkContext.defaultParallelism))
    scored = map_groups(together.mapInArrow(run, "part int, payload binary"), ["part"], merge, _SCORED)
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; one document in ten takes no part in training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = id_remainder("doc_id", 10) == 0
    scores = score_documents(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
