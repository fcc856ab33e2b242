"""Association rules between parts sold on the same receipt.

Frequent sets of part names grow by one name at a time, in ascending order: every
receipt that holds a frequent set offers its later names, and tasks add up the offers
before they are shuffled. What a task keeps in memory are counts of candidate sets,
whose number depends on the part names and the threshold and not on the receipts.
Rules are then joins between the frequent sets.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardlens.session import checkpoint_root

# A set is frequent on so many receipts, and on one in so many.
LEAST_RECEIPTS = 10
ONE_IN = 10_000

RULES = T.StructType(
    [
        T.StructField("Antecedent", T.ArrayType(T.StringType())),
        T.StructField("Consequent", T.StringType()),
        T.StructField("Receipts", T.LongType()),
        T.StructField("Confidence", T.DoubleType()),
        T.StructField("Lift", T.DoubleType()),
    ]
)


def frequent_sets(receipts: DataFrame, least: int) -> DataFrame:
    """``items`` (ascending) and ``freq`` of all sets of names on at least ``least`` receipts."""
    found = []
    # One row per receipt, set on it and later name, which stands at ``at`` in ``rest``.
    offers = receipts.select(F.array().cast("array<string>").alias("items"), F.array_sort("items").alias("rest"))
    offers = offers.select("items", "rest", F.posexplode("rest").alias("at", "name"))
    while True:
        counts = offers.groupBy("items", "name").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least).checkpoint()
        grown = counts.select(F.concat("items", F.array("name")).alias("items"), "freq")
        found.append(grown)
        if counts.isEmpty():
            return reduce(DataFrame.union, found)
        # Their number is bounded by the threshold.
        frequent = F.broadcast(counts.select("items", "name"))
        later = F.slice("rest", F.col("at") + 2, F.size("rest"))
        holders = offers.join(frequent, ["items", "name"]).select("items", F.col("name").alias("last"), later.alias("rest"))
        holders = holders.where(F.size("rest") > 0).checkpoint()
        # A name can only follow a set if it is frequent with the set's other names too.
        offers = holders.select("items", "last", "rest", F.posexplode("rest").alias("at", "name")).join(frequent, ["items", "name"], "left_semi")
        offers = offers.select(F.concat("items", F.array("last")).alias("items"), "rest", "at", "name")


def association_rules(named_lines: DataFrame, least: int = LEAST_RECEIPTS, one_in: int = ONE_IN) -> DataFrame:
    """For every frequent set of two or more part names and each name in it, how the others lead to it.

    A receipt counts once per name. ``Confidence`` is the share of the receipts with the
    antecedent that hold the consequent too, ``Lift`` that share against the consequent's
    share of all receipts.
    """
    spark = named_lines.sparkSession
    checkpoint_root(spark)
    receipts = named_lines.groupBy("TransactionID").agg(F.collect_set("PartName").alias("items")).select("items").checkpoint()
    total = receipts.count()
    if total == 0:
        return spark.createDataFrame([], RULES)
    sets = frequent_sets(receipts, max(least, math.ceil(total / one_in))).checkpoint()
    # Every part of a frequent set is frequent, so both sides of a rule are found among the sets.
    rules = sets.where(F.size("items") > 1).select("items", F.col("freq").alias("Receipts"), F.explode("items").alias("Consequent"))
    rules = rules.withColumn("Antecedent", F.array_remove("items", F.col("Consequent")))
    before = sets.select(F.col("items").alias("Antecedent"), F.col("freq").alias("before"))
    after = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("Consequent"), F.col("freq").alias("after"))
    confidence = F.col("Receipts") / F.col("before")
    return rules.join(before, "Antecedent").join(after, "Consequent").select(
        "Antecedent",
        "Consequent",
        "Receipts",
        confidence.alias("Confidence"),
        (confidence / (F.col("after") / F.lit(total))).alias("Lift"),
    )
