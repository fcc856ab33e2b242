"""Receipt-line operators: de-duplication, the catalogue join and daily sales.

Receipt lines are the fact table and the only input that grows with the
business; the catalogue is a bounded dimension. Every operator here keeps the
lines distributed: one shuffle removes repeated lines, the catalogue join is
left to the planner (a broadcast hash join for a catalogue below the broadcast
threshold, a sort-merge join beyond it), and aggregates combine map-side
before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Part key of the gate fee, rung up when a customer enters the yard.
GATE_FEE_PART = 285


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop receipt lines repeated in every column (a register upload sent twice).

    A line key is issued once, so rows sharing ``PosSaleDtlRno`` are copies of
    one line; de-duplicating on the key alone lets Spark shuffle only the
    columns a job reads.
    """
    return lines.dropDuplicates(["PosSaleDtlRno"])


def exclude_fee_lines(lines: DataFrame, fee_parts=(GATE_FEE_PART,)) -> DataFrame:
    """Drop gate-fee lines; a null part key is dropped too, as the catalogue join would."""
    return lines.where(~F.col("PartRno").isin(list(fee_parts)))


def lines_with_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Inner join of lines to the catalogue: lines with a null or unknown part disappear."""
    return lines.join(parts, "PartRno", "inner")


def pos_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Receipt lines with their part's code and name, gate fee included.

    Repeated lines count once. Columns are renamed for the basket analysis:
    ``PartName`` (catalogue ``LongName``), ``LineItemID`` and ``TransactionID``.
    """
    joined = lines_with_parts(distinct_lines(lines), parts.select("PartRno", "PartId", "LongName"))
    return joined.select(
        "PartRno",
        "PartId",
        F.col("LongName").alias("PartName"),
        F.col("PosSaleDtlRno").alias("LineItemID"),
        F.col("PosSaleHdrRno").alias("TransactionID"),
        "Seq",
        "PartPriceRno",
        "Qty",
        "UnitPrice",
        "ExtPrice",
        "CreDtTm",
    )


def daily_sales(lines: DataFrame, parts: DataFrame, fee_parts=(GATE_FEE_PART,)) -> DataFrame:
    """Per trading day: non-fee lines with a quantity, and the sum of their unit prices.

    ``TotalPartsSold`` counts lines whose ``Qty`` is not null (the quantity is
    not summed); ``TotalPrice`` sums ``UnitPrice`` without multiplying by the
    quantity. Both keep the meaning the yard's daily sales report has always had.
    """
    kept = exclude_fee_lines(lines.select("PosSaleDtlRno", "PosSaleHdrRno", "PartRno", "Seq", "PartPriceRno",
                                          "Qty", "UnitPrice", "ExtPrice", "CreDtTm"), fee_parts)
    kept = lines_with_parts(distinct_lines(kept), parts.select("PartRno"))
    return daily_totals(kept).orderBy("Date")


def daily_totals(kept_lines: DataFrame) -> DataFrame:
    """Aggregate already filtered, de-duplicated lines to the daily sales table."""
    return kept_lines.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.count("Qty").alias("TotalPartsSold"),
        F.sum("UnitPrice").cast("decimal(18,2)").alias("TotalPrice"),
    )


def gate_visits_daily(lines: DataFrame, fee_parts=(GATE_FEE_PART,)) -> DataFrame:
    """Per day: gate-fee lines, the receipts they are on, and the fee revenue."""
    fees = distinct_lines(lines.where(F.col("PartRno").isin(list(fee_parts))))
    return fees.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.count(F.lit(1)).alias("FeeLines"),
        F.count_distinct("PosSaleHdrRno").alias("Receipts"),
        F.sum("ExtPrice").cast("decimal(28,2)").alias("FeeRevenue"),
    )


def monthly_part_sales(named_lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per part name and calendar month (names compared exactly)."""
    return named_lines.groupBy(
        F.trunc(F.to_date("CreDtTm"), "month").alias("Month"), "PartName"
    ).agg(
        F.count(F.lit(1)).alias("Lines"),
        F.coalesce(F.sum("Qty"), F.lit(0)).cast("bigint").alias("Units"),
        F.coalesce(F.sum("ExtPrice"), F.lit(0)).cast("decimal(28,2)").alias("Revenue"),
    )


def approx_daily_receipts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct receipts per day (HyperLogLog++); repeated lines cannot change it."""
    return lines.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.approx_count_distinct("PosSaleHdrRno", rsd).cast("bigint").alias("Receipts")
    )


def approx_daily_distinct_parts(named_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct part names sold per day (HyperLogLog++)."""
    return named_lines.groupBy(F.to_date("CreDtTm").alias("Date")).agg(
        F.approx_count_distinct("PartName", rsd).cast("bigint").alias("DistinctParts")
    )
