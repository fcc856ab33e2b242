"""Held-out accuracy of the text models, and their results for odd texts."""

import zlib

import numpy as np
import pytest

from yardlens.llm import language_id, quality, toxicity


def held_out(found, spark, data_dir, table, column):
    truth = {r[0]: r[1] for r in spark.read.parquet(f"{data_dir}/{table}.parquet").select("doc_id", column).collect()}
    return [(r, truth[r.doc_id]) for r in found if r.held_out and truth.get(r.doc_id) is not None]


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_language_accuracy(spark, folder):
    rows = held_out(language_id.document_languages(spark, folder).collect(), spark, folder, "documents", "lang")
    assert np.mean([r.lang_pred == lang for r, lang in rows]) > 0.97


def test_quality_accuracy(spark, folder):
    rows = held_out(quality.document_quality(spark, folder).collect(), spark, folder, "labels", "quality")
    assert np.mean([r.predicted == label for r, label in rows]) > 0.93


def test_quality_is_learnt_from_every_labelled_text(spark):
    rng = np.random.default_rng(8)
    words = np.array("rain falls on the old mill while carts roll down to RIVER , 1999 $$ !!".split())
    # Made-up texts: poor ones hold more of the last words.
    good = (np.arange(8_500) % 6 > 0).astype(int)
    texts = [" ".join(words[(rng.random(int(n)) ** (1 + label) * len(words)).astype(int)]) for n, label in zip(rng.integers(3, 30, 8_500), good, strict=True)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame(list(enumerate(good.tolist())), "doc_id long, quality int")
    learnt = np.array([zlib.crc32(str(i).encode()) % 5 != 0 for i in range(8_500)])
    assert good[learnt].sum() > 5_000
    features = quality.features_of([text for text, use in zip(texts, learnt, strict=True) if use])
    found = quality.fit_on_labels(documents, labels)
    whole = quality.fit_ranking(lambda measure: measure(features, good[learnt]), found.cuts, 1 - good[learnt].mean())
    assert np.allclose(found.worth, whole.worth, atol=1e-4) and np.abs(found.worth).max() > 0.1
    assert found.threshold == pytest.approx(whole.threshold, abs=1e-3)


def test_toxicity_flags_toxic_texts_only(spark, folder):
    rows = held_out(toxicity.document_toxicity(spark, folder).collect(), spark, folder, "labels", "toxic")
    assert np.mean([r.predicted for r, label in rows if label == 0]) < 0.03
    assert np.mean([r.predicted for r, label in rows if label == 1]) > 0.4


def test_models_on_odd_rows(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for job in (language_id.document_languages, quality.document_quality, toxicity.document_toxicity):
        rows = job(spark, odd_dir).collect()
        assert len(rows) == documents.count()
        assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    model = language_id.fit_languages({"xx": "abab cdcd " * 20, "yy": "efef ghgh " * 20})
    rows = [(1, None), (2, ""), (3, "12 $$"), (4, "abab cd"), (5, "ghgh " * 30_000)]
    found = language_id.predict_languages(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "und", 3: "und", 4: "xx", 5: "yy"}


def test_scripts_with_thousands_of_letters_are_told_apart(spark):
    rng = np.random.default_rng(5)
    # Made-up languages: words of letters that both use, in other combinations.
    letters = [chr(0x4E00 + i) for i in range(1_500)]
    words = {name: ["".join(rng.choice(letters, 3)) for _ in range(800)] for name in ("ja", "zh")}
    model = language_id.fit_languages({name: "".join(rng.choice(own, 8_000)) for name, own in words.items()})
    rows = [(i, "".join(rng.choice(words["jazh"[i % 2 * 2 :][:2]], 20))) for i in range(40)] + [(40, "漢 and 1 😀")]
    found = {r.doc_id: r for r in language_id.predict_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert all(found[i].lang_pred == ("ja", "zh")[i % 2] and found[i].score > 0.9 for i in range(40))
    assert found[40].lang_pred in words


def test_automaton_accepts_exactly_the_substrings():
    text = np.array([0, 1, 0, 0, 1, 1, 0])
    moves = language_id.suffix_automaton(text, 2)
    known = {tuple(text[i:j]) for i in range(7) for j in range(i, 8)}
    for n in range(5):
        for bits in range(2**n):
            word = tuple(bits >> k & 1 for k in range(n))
            state = 0
            for symbol in word:
                state = moves[state, symbol] if state >= 0 else -1
            assert (state >= 0) == (word in known)


def test_fits_without_labels_or_with_one_class():
    assert toxicity.fit_toxicity([], np.array([])).intercept == 0
    assert toxicity.fit_toxicity(["a"], np.array([0])).intercept < 0
    assert quality.fit_quality(["a"], np.array([1]), 0.0).threshold == 0
