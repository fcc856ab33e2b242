"""Periodic runs against a plain search, on words made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from yardlens.llm.periodic_runs import find_periodic_runs, runs_of


def plain_runs(words, least, repeats):
    """Every stretch in which words a period apart agree, with its smallest period."""
    found = {}
    for period in range(1, len(words) + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - i + period >= max(least, repeats * period):
                found.setdefault((i, end - i + period), period)
            i = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=4), st.sampled_from([(6, 4), (4, 2), (9, 3)]))
def test_runs_equal_a_plain_search(texts, limits):
    first = np.append(0, np.cumsum([len(t) for t in texts]))
    found = np.stack(runs_of(np.array(sum(texts, []), np.int64), first, *limits), axis=1).tolist()
    assert found == [[i, *run] for i, t in enumerate(texts) for run in plain_runs(t, *limits)]


def test_runs_and_collapsed_texts(spark):
    long = " ".join(f"w{i}" for i in range(20_000)) + " x y" * 10_000
    rows = [(1, "no no no no no no, stop"), (2, " a\tb a b\na b a b  end "), (3, None), (4, ""), (5, " \n"), (6, long), (6, "Ho ho Ho ho"), (None, "é é é é é é é")]
    documents = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, runs int, id string")
    found = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in find_periodic_runs(documents).collect()), key=lambda r: (r[0], len(r[2])))
    assert found == [
        (0, [(0, 7, 1)], "é"),
        (1, [], "no no no no no no, stop"),
        (2, [(0, 8, 2)], "a b end"),
        (3, [], ""),
        (4, [], ""),
        (5, [], ""),
        (6, [], "Ho ho Ho ho"),
        (6, [(20_000, 20_000, 2)], long[: long.index(" x y") + 4]),
    ]
    assert find_periodic_runs(documents.limit(0)).collect() == []


@pytest.mark.parametrize("period", [1, 7, 250])
def test_a_long_loop_is_one_run(period):
    words = np.append(np.arange(100), 1_000 + np.arange(30_000) % period)
    found = runs_of(words, np.array([0, len(words)]), 6, 4)
    assert [x.tolist() for x in found] == [[0], [100], [30_000], [period]]
