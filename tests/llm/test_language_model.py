"""Language model scores on texts made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardlens.llm import language_model
from yardlens.llm.seating import ROOM, draw_tables, stirling_logs


def seatings(customers):
    """All ways to seat customers at tables, as lists of table sizes."""
    if customers == 0:
        yield []
        return
    for sizes in seatings(customers - 1):
        yield [*sizes, 1]
        for i in range(len(sizes)):
            yield [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]


def test_drawn_tables_follow_all_seatings():
    discount, opening, growth, n = 0.6, 0.7, 0.4, 6
    weights = Counter()
    for sizes in seatings(n):
        seats = math.prod(j - discount for size in sizes for j in range(1, size))
        weights[len(sizes)] += seats * math.prod(opening * (1 + growth * k) for k in range(len(sizes)))
    many = 60_000
    shape = np.full(many, opening), np.full(many, growth)
    drawn = Counter(draw_tables(np.full(many, n), *shape, stirling_logs(discount), np.random.default_rng(2)).tolist())
    assert all(abs(drawn[t] / many - w / weights.total()) < 0.01 for t, w in weights.items())


def test_tables_of_few_and_very_many_customers():
    customers = np.array([0, 1, 5 * ROOM + 1, 100_000])
    tables = draw_tables(customers, np.full(4, 1e-6), np.zeros(4), stirling_logs(0.5), np.random.default_rng(1))
    assert tables.tolist() == [0, 1, 6, -(-100_000 // ROOM)]


@pytest.mark.parametrize("bucket_tokens", [language_model.BUCKET_TOKENS, 1_000])
def test_scores_and_counts(spark, monkeypatch, bucket_tokens):
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
    draw = random.Random(3)
    follow = {f"w{i}": [f"w{(7 * i + k) % 200}" for k in range(3)] for i in range(200)}

    def text(n):
        words = [f"w{draw.randrange(200)}"]
        while len(words) < n:
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(words)

    texts = {i: text(draw.randint(1, 60)) for i in range(600)} | {900: None, 901: "", 902: "\t \n", 903: "New WORD W1", 904: text(30_000)}
    texts[905] = " ".join(draw.sample(text(20_000).split(), 20_000))
    rows = spark.createDataFrame([(i, t, i % 10 == 0 or i == 905, 0) for i, t in texts.items()], "doc_id long, text string, out boolean, n_tokens int")
    nameless = spark.createDataFrame([(None, "w1", False, 0)], rows.schema)
    found = {r.doc_id: r for r in language_model.score_documents(rows.union(nameless).repartition(4), ~F.col("out")).collect()}

    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in texts.items()}
    seen = Counter(itertools.chain.from_iterable(t for i, t in tokens.items() if i % 10 and i != 905))
    assert set(found) == set(texts)
    for i, own in tokens.items():
        base = sum(math.log10((seen[t] + 0.1) / (seen.total() + 0.1 * (len(seen) + 1))) for t in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(seen[t] > 0 for t in own), seen.total())
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0
    # Texts in which words follow each other as in training are far likelier than single words tell; shuffled ones aren't.
    held_out = [found[i] for i in range(0, 600, 10)]
    assert sum(r.score for r in held_out) > 0.5 * sum(r.base_score for r in held_out)
    assert found[905].score < found[905].base_score


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(rows, F.lit(True)).collect() == []
