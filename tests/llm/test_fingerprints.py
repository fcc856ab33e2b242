"""Fingerprints of texts of every length, on words made up for the tests."""

import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from yardlens.llm import fingerprints
from yardlens.llm.fingerprints import LEVELS, compare_in_order, encoded_fingerprints, fingerprint, likeness, window_entropy


def print_of(text):
    raw = np.frombuffer(text.encode(), np.uint8)
    return base64.b64encode(fingerprint(raw, window_entropy(raw), np.arange(LEVELS + 1))).decode()


@pytest.mark.parametrize("size", [0, 5, 60, 300, 500, 505, 511, 700, 1_010, 1_023, 3_000])
def test_a_few_more_bytes_keep_the_likeness_high(size):
    draw = random.Random(size)
    text = "".join(draw.choices("abcdefghij klmno", k=size))
    longer = text + " and then"
    assert likeness(print_of(text), print_of(text)) == 1.0
    if size >= 60:
        assert likeness(print_of(text), print_of(longer)) > 0.7
        other = "".join(draw.choices("abcdefghij klmno", k=size))
        assert likeness(print_of(text), print_of(other)) < 0.3


def test_texts_share_an_entropy_pass_and_keep_their_own_fingerprints(monkeypatch):
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefghij klmnoé", k=size)) for size in (0, 1, 63, 64, 65, 700, 0, 3_000, 90_000, 40, 2_000)]
    passes = []
    monkeypatch.setattr(fingerprints, "window_entropy", lambda raw: passes.append(len(raw)) or window_entropy(raw))
    found = list(encoded_fingerprints(pa.array([*texts, None]), np.arange(LEVELS + 1)))
    assert found == [print_of(text) for text in [*texts, ""]]
    assert len(passes) == 3


def test_rows_are_compared_with_their_next_one(spark):
    words = "rain falls on the old mill while carts roll down to the river and back again "
    # The last two columns are made up to clash with names that fingerprints use.
    rows = [("a", 2, words, words + "x", 1, "p"), ("a", 1, words, None, 2, "q"), ("b", 1, None, "", 3, None), ("b", 2, words, words, 4, "s")]
    texts = spark.createDataFrame(rows, "site string, place int, text string, edit string, part int, sizes string")
    found = compare_in_order(texts.repartition("site"), np.arange(LEVELS + 1), "text", "edit", "site", ["place"])
    got = {(r.site, r.place): r for r in found.collect()}
    assert got["a", 1].near_next == 1.0 and got["a", 1].near_other == 0.0
    assert got["a", 2].near_next is None and got["a", 2].near_other > 0.7
    assert got["b", 1].near_other == 1.0 and got["b", 1].near_next == 0.0 and got["b", 2].near_next is None
    assert {(r.part, r.sizes) for r in got.values()} == {(1, "p"), (2, "q"), (3, None), (4, "s")}
    assert found.where("false").collect() == []
    assert compare_in_order(texts.limit(0), np.arange(LEVELS + 1), "text", "edit", "site", ["place"]).collect() == []
