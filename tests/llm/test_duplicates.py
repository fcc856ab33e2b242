"""Near-duplicate operators against brute force, on rows made up for the tests."""

import random
import re

import numpy as np

from yardlens.llm import groups, text_dedup
from yardlens.llm.components import connected_components
from yardlens.llm.embedding_dedup import near_duplicate_vectors
from yardlens.llm.setsketch import merge, sketch
from yardlens.llm.text_arrays import mix64
from yardlens.llm.text_dedup import near_duplicate_texts


def components(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_texts_match_brute_force_with_large_families_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK_ROWS", 10)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    base = rng.choices(words, k=60)
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(60)] = rng.choice(words)
        rows.append((i, " ".join(copy)))
    rows += [(100 + i, " ".join(rng.choices(words, k=40))) for i in range(20)]
    rows += [(200, "Only Three words"), (201, "only three\nwords"), (202, ""), (203, None), (204, " \t\n"), (205, "x " * 50_000), (60, rows[0][1])]
    found = {r.doc_id: r for r in near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = {i: shingles(t) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    want = components(links, sets)
    assert {i: r.component_id for i, r in found.items()} == want
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_texts_with_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a b c d e f", 1), (1, "a b c d e f", 1), (None, "a b c d e f", 2), (2, "a b c d e f", 3)]
    found = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string, component long")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((15, 16))
    vectors = [centres[i % 15] + 0.05 * rng.standard_normal(16) for i in range(150)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(200 + i, rows[0][1], 0) for i in range(5)]
    odd = [(300, None, 0), (301, [0.0] * 16, 0), (302, [float("nan")] * 16, 0), (303, rows[0][1], None), (304, [], 0), (305, [None] + [1.0] * 15, 0)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([v for _, v, _ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.98
    links = [
        (rows[i][0], rows[j][0]) for i in range(len(rows)) for j in range(i + 1, len(rows)) if near[i, j] and rows[i][2] == rows[j][2]
    ]
    want = components(links, [r[0] for r in rows])
    assert {r[0]: found[r[0]].component_id for r in rows} == want
    assert {r[0]: found[r[0]].n_links for r in rows} == {r[0]: sum(r[0] in link for link in links) for r in rows}
    assert all((found[r[0]].n_links, found[r[0]].component_id, found[r[0]].kept) == (0, r[0], True) for r in odd)


def test_sketches_merge_to_the_sketch_of_the_union():
    items = mix64(np.arange(1, 400, dtype=np.uint64))
    assert np.array_equal(merge(sketch(items[:250]), sketch(items[200:])), sketch(items))


def test_bands_keep_unrelated_texts_apart_at_every_size():
    for documents in 10 ** np.arange(12):
        length, rounds = text_dedup.plan_bands(int(documents))
        assert text_dedup.false_partners(int(documents), length, rounds) <= 0.2
        assert text_dedup.missed_chance(length, rounds, 0.75) <= 2e-4


def test_bands_meet_as_often_as_planned():
    rng = np.random.default_rng(6)
    sketches = []
    for _ in range(300):
        items = rng.integers(0, 2**64, 230, np.uint64)
        # 150 of 230 items shared: 65% alike.
        sketches += [sketch(items[:190]), sketch(items[40:])]
    for length, rounds in ((6, 1), (9, 2)):
        bands = text_dedup._bands(np.stack(sketches), length, rounds)
        missed = np.mean([not (a == b).any() for a, b in zip(bands[::2], bands[1::2], strict=True)])
        assert abs(missed - text_dedup.missed_chance(length, rounds, 150 / 230)) < 0.08
        assert not any((a == b).any() for a, b in zip(bands[1:-1:2], bands[2::2], strict=True))


def test_star_roots():
    assert groups.star_roots(5, np.array([3, 1]), np.array([4, 3])).tolist() == [0, 1, 2, 1, 1]
