"""From raw documents to packed training sequences.

Each stage takes the rows its predecessor kept and returns the columns of
``documents``; the last returns a row per packed piece. ``run`` chains the stages
through Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.llm import line_dedup, mixing, packing, text_dedup, toxicity
from yardlens.llm.labelled import score_texts
from yardlens.session import new_work_dir


def new_names(docs: DataFrame, count: int) -> list[str]:
    """Names for the columns that an operator adds at the end, none of which the documents have."""
    taken = {name.lower() for name in docs.columns}
    return list(itertools.islice((name for i in itertools.count() if (name := f"added_{i}") not in taken), count))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below the threshold."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    [score] = new_names(docs, 1)
    return score_texts(docs, model).toDF(*docs.columns, score).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def cut_spread_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that spread over many sources; every document stays."""
    [removed] = new_names(docs, 1)
    cleaned = line_dedup.remove_spread_lines(docs).toDF(*docs.columns, removed)
    changed = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group; rows without an id stay."""
    kept = text_dedup.near_duplicate_texts(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    first = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return first.union(docs.where("doc_id is null")).select(*docs.columns)


def order_by_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in the order that meets the sources' target weights."""
    places = new_names(docs, 2)
    mixed = mixing.mix_sources(docs).toDF(*docs.columns, *places)
    return mixed.repartitionByRange(*places).sortWithinPartitions(*places).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents, in their order, into training sequences."""
    return packing.pack_documents(docs, packing.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_spread_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", order_by_mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
