"""Tuning-result sink: header CSV partitioned by model, target, quantile and multiplier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yardlens.sources.csv_io import read_csv_report, write_csv_report

PARTITIONS = ["model", "target", "quantile", "multiplier"]

RESULTS = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("target", T.StringType()),
        T.StructField("quantile", T.DoubleType()),
        T.StructField("multiplier", T.IntegerType()),
        T.StructField("mean_test_score", T.DoubleType()),
        T.StructField("std_test_score", T.DoubleType()),
    ]
)


def write_tuning_results(results: DataFrame, path: str) -> str:
    """One header CSV folder per (model, target, quantile, multiplier)."""
    return write_csv_report(results, path, partition_by=PARTITIONS)


def read_tuning_results(spark: SparkSession, path: str, schema: T.StructType = RESULTS) -> DataFrame:
    """Read the partitioned results back; folder names give the partition values."""
    data = read_csv_report(spark, path, schema)
    return data.select(*[f.name for f in schema.fields])
