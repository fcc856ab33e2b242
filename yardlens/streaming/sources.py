"""Streaming reads of the raw extracts.

A table folder is streamed file by file in arrival order; the one-file layout
``<folder>/<name>.parquet`` is streamed from the folder with a file-name filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yardlens.sources.schemas import TABLES


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files under ``path`` (optionally only names matching ``glob``) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream one raw extract of a data folder, whether it is a single file or a folder of files."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return read_stream(spark, data_dir, TABLES[name], glob=f"{name}.parquet", max_files=max_files)
    return read_stream(spark, path, TABLES[name], max_files=max_files)
