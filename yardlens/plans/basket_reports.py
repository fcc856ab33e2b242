"""Basket, pair-affinity and added-value jobs, with their CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from yardlens.operators import affinity, baskets, rules
from yardlens.plans import inputs
from yardlens.session import new_work_dir
from yardlens.sources.csv_io import read_csv_report, write_csv_report

TOP_BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.IntegerType()),
        T.StructField("TransactionLists", T.ArrayType(T.StringType())),
        T.StructField("Count", T.LongType()),
    ]
)


def report_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else new_work_dir(spark, name)


def written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``df`` as a header CSV report and return it read back from the files."""
    path = write_csv_report(df, report_dir(spark, out_dir, name))
    return read_csv_report(spark, path, df.schema)


def baskets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part names per receipt in line order, repeats kept."""
    return baskets.baskets(inputs.named_lines(spark, data_dir))


def part_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which combinations of parts lead customers to a further part on the same receipt."""
    return rules.association_rules(inputs.receipt_lines(spark, data_dir))


def basket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per identical multiset of part names."""
    return baskets.basket_counts(inputs.named_lines(spark, data_dir))


def top_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 500 most frequent baskets of two or more lines, written as the basket report."""
    top = baskets.top_baskets(baskets.basket_counts(inputs.named_lines(spark, data_dir)))
    return written(spark, top, out_dir, "POS_Transactions_Count")


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per number of lines."""
    return baskets.basket_size_distribution(inputs.named_lines(spark, data_dir))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-pair co-occurrence per pair of distinct names, zeros included."""
    return baskets.pair_counts(inputs.named_lines(spark, data_dir))


def pair_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All pairs, most frequent first, with their position, written as CSV in that order."""
    report = baskets.pair_count_report(baskets.pair_counts(inputs.named_lines(spark, data_dir)))
    return written(spark, report, out_dir, "pair_counts")


def directed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unordered pair in both directions with the same count."""
    return baskets.directed_pairs(baskets.pair_counts(inputs.named_lines(spark, data_dir)))


def approx_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent pairs of different part names."""
    return baskets.approx_top_pairs(inputs.named_lines(spark, data_dir))


def part_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, lines and units per part name."""
    return affinity.part_totals(inputs.named_lines(spark, data_dir))


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket line with its revenue and its name's line count and units."""
    lines = inputs.named_lines(spark, data_dir)
    return affinity.enrich_lines(lines, affinity.part_totals(lines))


def affinity_report(spark: SparkSession, data_dir: str, include_zero: bool = True) -> DataFrame:
    lines = inputs.named_lines(spark, data_dir)
    directed = baskets.directed_pairs(baskets.pair_counts(lines, include_zero))
    return affinity.pair_affinity_report(directed, affinity.part_totals(lines))


def pair_affinity_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ordered pairs with attach ratio and the first part's revenue per line, written as CSV."""
    return written(spark, affinity_report(spark, data_dir), out_dir, "pair_affinity")


def part_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part name, the five names most often sold with it."""
    return affinity.part_top_partners(affinity_report(spark, data_dir, include_zero=False))


def part_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean unit price per part name."""
    return affinity.part_mean_price(inputs.named_lines(spark, data_dir))


def transaction_pair_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of lines on a receipt with the value the later part adds."""
    return affinity.transaction_pair_value(inputs.receipt_lines(spark, data_dir))


def complete_added_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per part: base price plus the value of later parts bought with it.

    Writes the per-pair rows and the per-part report as header CSV files.
    """
    lines = inputs.receipt_lines(spark, data_dir)
    write_csv_report(affinity.transaction_pair_value(lines), report_dir(spark, out_dir, "part_combinations"))
    return written(spark, affinity.complete_added_value(lines), out_dir, "complete_added_value")


def pooled_pair_value(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sorted name pair over all receipts: pooled quantities and value at mean prices, written as CSV."""
    lines = inputs.named_lines(spark, data_dir)
    pooled = affinity.pooled_pair_value(lines, affinity.part_mean_price(lines))
    return written(spark, pooled, out_dir, "pooled_part_combinations")
