"""The whole pipeline on a small table with clashing column names, made up for the test."""

import random

import corpus_pipeline


def test_pipeline_with_clashing_columns(spark, tmp_path):
    rng = random.Random(8)
    words = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(60):
        toxic = i % 5 == 0
        text = " ".join(rng.choices(["vile", "filth", "scum", "rot"] if toxic else words, k=60))
        rows.append((i, text, "en", f"s{i % 4}", len(text), 0.99, 1, 2, "x"))
    rows += [(100, rows[1][1], "en", "s1", 1, 0.0, 0, 0, None), (101, None, None, None, None, None, None, None, None), (102, "", "en", "s1", 0, 0.0, 0, 0, "")]
    schema = "doc_id long, text string, lang string, source string, n_chars int, score double, lines_removed int, mix_slot int, added_0 string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found == {i for i in range(60) if i % 5} | {101, 102}


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
