"""Ranked search against scoring every document, on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from yardlens.llm import lexical_search
from yardlens.llm.lexical_search import rank_documents


def plain_ranks(documents, items, best=20):
    """Score every document for every item by the definition."""
    bags = [(i, Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))) for i, t in documents]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in holding.items()}
    found = []
    for item, text in items:
        terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text.lower())
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // total
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms if t in bag)
            scored += [(-score, doc)] if score > 0 and doc is not None else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("pass_terms", [lexical_search.PASS_TERMS, 60])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", pass_terms)
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "abcdefghé" for b in ("", "1", "ø", "Zz")]

    def text(n):
        return " -".join(draw.choices(words, range(len(words), 0, -1), k=n))

    documents = [(i, text(draw.randint(0, 40))) for i in range(700)]
    documents += [(1_000 + i, documents[3][1]) for i in range(30)]
    documents += [(5, "a b c"), (2_000, None), (2_001, ""), (2_002, "§ ?!"), (2_003, text(30_000)), (None, "a1 a1 b1")]
    items = [(i, text(12)) for i in range(40)] + [(90, "nothing_here"), (91, "a1 a1 a1 A1 b")]
    rows = spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id long, text string, score int, item_id string").repartition(5)
    asked = spark.createDataFrame([*items, items[0], (92, None), (None, "a1")], "item_id int, text string")
    assert sorted(tuple(r) for r in rank_documents(rows, asked).collect()) == plain_ranks(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents.limit(0), items).collect() == []
    assert rank_documents(documents, items.limit(0)).collect() == []
