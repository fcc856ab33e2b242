"""What became of every raw receipt row behind the daily sales report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlens.operators.sales import GATE_FEE_PART, distinct_lines

CLASSES = ["NoPartLines", "UnknownPartLines", "FeeLines", "NoQtyLines", "CountedLines"]


def unmatched_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines without a part of the catalogue, each once, with their class in ``LineClass``."""
    unmatched = distinct_lines(lines.join(parts.select("PartRno"), "PartRno", "left_anti"))
    return unmatched.select(*lines.columns, F.when(F.col("PartRno").isNull(), CLASSES[0]).otherwise(CLASSES[1]).alias("LineClass"))


def daily_reconciliation(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Raw rows per day by what the daily sales report does with them.

    Copies of a line beyond the first are ``RepeatedRows``. Every line then has the first
    class that fits: no part, a part missing from the catalogue, the gate fee, no quantity,
    or counted. ``UnmatchedRevenue`` is what the lines of the first two classes brought in.
    """
    # Copies are equal in every column, so any of them stands for the line.
    columns = ["PartRno", "Qty", "ExtPrice", "CreDtTm"]
    kept = lines.groupBy("PosSaleDtlRno").agg(F.count(F.lit(1)).alias("rows"), *[F.first(c).alias(c) for c in columns])
    known = parts.select("PartRno", F.lit(True).alias("known")).dropDuplicates(["PartRno"])
    line_class = (
        F.when(F.col("PartRno").isNull(), CLASSES[0])
        .when(F.col("known").isNull(), CLASSES[1])
        .when(F.col("PartRno") == GATE_FEE_PART, CLASSES[2])
        .when(F.col("Qty").isNull(), CLASSES[3])
        .otherwise(CLASSES[4])
    )
    classed = kept.join(known, "PartRno", "left").withColumn("LineClass", line_class)
    unmatched = F.when(F.col("LineClass").isin(CLASSES[:2]), F.col("ExtPrice"))
    return classed.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.sum("rows").alias("RawRows"),
        F.sum(F.col("rows") - 1).alias("RepeatedRows"),
        *[F.count_if(F.col("LineClass") == c).alias(c) for c in CLASSES],
        F.coalesce(F.sum(unmatched), F.lit(0)).cast("decimal(28,2)").alias("UnmatchedRevenue"),
    )
