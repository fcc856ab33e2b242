"""Samples of labelled documents, and scoring of whole tables with a fitted model."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from yardlens.llm.text_arrays import text_chunks, utf8_buffer


class Model(Protocol):
    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray: ...


def id_remainder(id_col: str, folds: int) -> Column:
    """Fold of a row: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int, use: Column) -> pd.DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, with their class.

    ``use`` selects the label rows that may be learnt from. The sample is taken in
    hash order of the ids, from the labels alone, so only chosen texts are read out.
    Null labels, and null texts, teach nothing.
    """
    usable = labels.where(use & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    chosen = None
    for value in (0, 1):
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    return texts.select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"], ignore_index=True)


def score_texts(documents: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the model's value for each whole text, to all rows and columns."""
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    kept = {f"document_{i}": name for i, name in enumerate(documents.columns)}
    text = next(alias for alias, name in kept.items() if name == text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks(whole, text):
                scores = broadcast.value.scores(*utf8_buffer(batch.column(text)))
                yield batch.append_column("score", pa.array(scores, pa.float64()))

    renamed = documents.toDF(*kept)
    schema = StructType([*renamed.schema.fields, StructField("score", DoubleType())])
    return renamed.mapInArrow(run, schema).toDF(*documents.columns, "score")
