"""Line removal, mixing, packing, fingerprints and page text, on rows made up for the tests."""

import base64
import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from yardlens.llm import fingerprints, mixing, packing
from yardlens.llm.line_dedup import remove_spread_lines


def test_lines_on_many_sites_are_cut(spark):
    shared = "subscribe to our newsletter"
    rows = [(i, f"own text number {i} of this page\n {shared} \n\nmore of page {i}", f"s{i}", i) for i in range(12)]
    rows += [(20, shared, "s1", 0), (21, None, "s1", 0), (22, "", None, 0), (23, "on nine\nand own 23, which is longer", "s1", 0)]
    rows += [(30 + i, f"on nine\nand own {i}, which is longer", f"s{i}", 0) for i in range(9)]
    found = {r.doc_id: r for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string, gone int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].text == f"own text number {i} of this page\n\nmore of page {i}" and found[i].lines_removed == 1 for i in range(12))
    assert all(found[i].text == text and found[i].lines_removed == 0 for i, text, *_ in rows[12:])


def test_lines_are_cut_from_short_pages_but_not_from_copied_articles(spark):
    notice = "all prices include tax and every part is sold as seen without warranty"
    rows = [(i, f"door{i} mirror{i} lamp{i} hood{i}\n{notice}", f"s{i}") for i in range(12)]
    # An article of four lines that 16 sites print with one word changed, half of them under the notice.
    for i in range(16):
        words = [f"word{k}" for k in range(100)]
        words[i % 4 * 25 + i] = f"changed{i}"
        article = "\n".join(" ".join(words[k : k + 25]) for k in range(0, 100, 25))
        rows.append((100 + i, f"{article}\n{notice}" if i % 2 else article, f"s{i}"))
    found = {r.doc_id: r.text for r in remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: text.removesuffix(f"\n{notice}") for i, text, _ in rows}


def test_every_source_stays_within_a_block_of_its_weight():
    one_large = {0: 800.0} | {s: 70.0 + s for s in range(1, 20)}
    for weights in ({0: 5.0, 1: 2.5, 2: 0.1, 3: 1.0}, {0: 0.999, 1: 0.001}, one_large):
        slots = mixing.plan_slots(dict.fromkeys(weights, 20_000), weights)
        full = min(own[-1] for own in slots.values() if len(own) == 20_000)
        times = np.arange(full + 1)
        for source, weight in weights.items():
            served = np.searchsorted(np.asarray(slots[source]), times)
            assert np.abs(served - times * weight / sum(weights.values())).max() < 1


def test_slots_serve_every_block_once():
    slots = mixing.plan_slots({0: 400, 1: 30, 2: 1}, {0: 1.0, 1: 3.0, 2: 1.0})
    assert [len(slots[s]) for s in range(3)] == [400, 30, 1]
    assert sorted(slot for own in slots.values() for slot in own) == list(range(431))


def test_mix_follows_the_weights_and_keeps_all_rows(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small", i) for i in range(2_000)] + [(5000, None, None, 0), (5000, None, None, 0)]
    mixed = mixing.mix_sources(
        spark.createDataFrame(rows, "doc_id long, text string, source string, block long"), {"big": 1.0, "small": 1.0}, block_chars=100
    ).collect()
    assert sorted((r.doc_id, r.block) for r in mixed) == sorted((r[0], r[3]) for r in rows)
    start = sorted((r for r in mixed if r.source), key=lambda r: (r.mix_slot, r.mix_order))[:300]
    assert abs(sum(r.source == "small" for r in start) - 150) <= 15
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_packing_round_trip(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [(i, "some words, épais  and \n\n 12 more " * (i * i % 90)) for i in range(60)]
    rows += [(60, "one page<|endoftext|> next page <|endoftext|><|endoftext|>\n<|endoftext"), (100, None), (101, ""), (101, "")]
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), packing.default_vocabulary()).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(n for _, n in parts) <= 1024
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 1024 + 1
    for doc, text in rows[:61]:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc)
        assert own[0][0] == 0 and sum(n for _, n, _ in own) == len(ids) and all(n == 1024 for _, n, _ in own[1:])
        assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for s, n, crc in own)


def test_entropy_levels_match_their_definition():
    raw = np.random.default_rng(2).integers(97, 110, 300).astype(np.uint8)
    for i, level in enumerate(fingerprints.window_entropy(raw)):
        share = np.unique(raw[i : i + 64], return_counts=True)[1] / 64
        assert abs(level - round(-(share * np.log2(share)).sum() / 6 * 1000)) <= 1


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = np.random.default_rng(4)
    one, other = ("".join(chr(97 + c) for c in rng.integers(0, 20, 6_000)) for _ in range(2))
    rows = [(1, one, one[:4500] + other[:1500]), (2, other, one), (3, one, one), (4, None, ""), (5, "short", "short text")]
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    ranks = fingerprints.entropy_ranks(frame, "a")
    found = fingerprints.with_fingerprints(frame, ranks, {"a": "fa", "b": "fb"}).withColumn("near", fingerprints.likeness_of("fa", "fb"))
    near = {r.id: r.near for r in found.collect()}
    assert near[1] > 0.5 and near[2] < 0.05 and near[3] == near[4] == 1 and 0 <= near[5] <= 1
    assert base64.b64decode(found.first().fa)


def test_mixing_blocks_hold_the_longest_document(spark):
    rows = [(i, "x" * (900 if i % 7 == 0 else 50), "ab"[i % 2]) for i in range(400)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), {"a": 1, "b": 1}, block_chars=100).collect()
    sizes = {"a": 0, "b": 0}
    for row in sorted(mixed, key=lambda r: (r.mix_slot, r.mix_order)):
        sizes[row.source] += len(row.text)
        # One block, and the part of a document that reaches over its end.
        assert abs(sizes["a"] - sizes["b"]) <= 2 * 900
