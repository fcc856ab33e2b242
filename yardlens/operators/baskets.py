"""Basket operators: receipts as multisets of part names, and pair co-occurrence.

A basket is the list of part names on one receipt, repeats kept. Pair
co-occurrence counts *pairs of lines*: for each receipt, ``n(a) * n(b)`` where
``n(x)`` is the number of its lines named ``x``. Lines are first collapsed to
one row per (receipt, name), so repeated names never multiply the join, and the
self-join on the receipt key is a shuffled equi-join that adaptive execution can
split when one receipt is hot. The pair universe (every pair of distinct names,
for the zero counts) is enumerated from a dense name index, so it needs no
cross join; its size is bounded by the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardlens.functions.columns import basket_key
from yardlens.operators.sales import distinct_lines, lines_with_parts
from yardlens.session import checkpoint_root

TOP_BASKETS = 500


def basket_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Lines of known parts with a name, gate fee included, repeated lines once."""
    return _with_names(distinct_lines(lines), parts)


def receipt_lines(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """``basket_lines`` with all lines of a receipt in one partition, in order, for work on whole receipts.

    Copies of a line are on the same receipt and side by side in its order, so one shuffle
    and one sort serve to remove them and for everything done per receipt afterwards.
    """
    in_order = Window.partitionBy("PosSaleHdrRno").orderBy("Seq", "PosSaleDtlRno")
    # In a struct, so that the first line of a receipt differs from a missing key.
    key = F.struct("PosSaleDtlRno")
    once = lines.withColumn("repeated", key.eqNullSafe(F.lag(key).over(in_order))).where(~F.col("repeated"))
    return _with_names(once, parts)


def _with_names(lines: DataFrame, parts: DataFrame) -> DataFrame:
    named = lines_with_parts(lines, parts.select("PartRno", "LongName"))
    return named.where(F.col("LongName").isNotNull()).select(
        F.col("PosSaleHdrRno").alias("TransactionID"),
        F.col("PosSaleDtlRno").alias("LineItemID"),
        "Seq",
        F.col("LongName").alias("PartName"),
        "Qty",
        "UnitPrice",
        "ExtPrice",
        "CreDtTm",
    )


def baskets(named_lines: DataFrame) -> DataFrame:
    """Part names per receipt in line order (Seq, null first, then line key), repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("Seq", "LineItemID", "PartName")))
    return named_lines.groupBy("TransactionID").agg(
        F.transform(ordered, lambda x: x["PartName"]).alias("PartNames")
    )


def basket_counts(named_lines: DataFrame) -> DataFrame:
    """Receipts per distinct multiset of names (sorted by code point, repeats kept)."""
    keys = named_lines.groupBy("TransactionID").agg(basket_key(F.collect_list("PartName")).alias("TransactionLists"))
    return keys.groupBy("TransactionLists").agg(F.count(F.lit(1)).alias("Count"))


def top_baskets(counts: DataFrame, n: int = TOP_BASKETS) -> DataFrame:
    """The ``n`` most frequent baskets of two or more lines, ties broken by the basket."""
    order = [F.desc("Count"), F.asc("TransactionLists")]
    top = counts.where(F.size("TransactionLists") >= 2).orderBy(*order).limit(n)
    # At most n rows reach this window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("Rank"), "TransactionLists", "Count"
    )


def basket_size_distribution(named_lines: DataFrame) -> DataFrame:
    """Receipts per number of lines."""
    sizes = named_lines.groupBy("TransactionID").agg(F.count(F.lit(1)).cast("int").alias("Lines"))
    return sizes.groupBy("Lines").agg(F.count(F.lit(1)).alias("Receipts"))


def name_groups(named_lines: DataFrame) -> DataFrame:
    """One row per (receipt, name): number of lines ``n`` and units ``q`` (null quantities as 0)."""
    return named_lines.groupBy("TransactionID", "PartName").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("Qty"), F.lit(0)).cast("bigint").alias("q"),
    )


def co_occurrence(groups: DataFrame, same_name: bool = False) -> DataFrame:
    """Pairs of names on the same receipt, from ``name_groups`` rows.

    With ``same_name`` the pair of a name with itself is kept too (``a <= b``).
    Columns: ``TransactionID, Part1, Part2, n1, q1, n2, q2``.
    """
    a = groups.select("TransactionID", F.col("PartName").alias("Part1"), F.col("n").alias("n1"), F.col("q").alias("q1"))
    b = groups.select("TransactionID", F.col("PartName").alias("Part2"), F.col("n").alias("n2"), F.col("q").alias("q2"))
    order = F.col("Part1") <= F.col("Part2") if same_name else F.col("Part1") < F.col("Part2")
    return a.join(b, "TransactionID").where(order)


def name_pairs(names: DataFrame) -> DataFrame:
    """Every pair of distinct names with ``Part1 < Part2`` (binary order), P(P-1)/2 rows.

    Names get a dense index in sorted order; each name then emits the indexes
    above its own and an equi-join on the index gives the partner. The name list
    is bounded by the part catalogue.
    """
    by_name = Window.orderBy("PartName")
    indexed = names.select(
        "PartName",
        F.row_number().over(by_name).alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("p"),
    )
    firsts = indexed.where(F.col("i") < F.col("p")).select(
        F.col("PartName").alias("Part1"), F.explode(F.sequence(F.col("i") + 1, F.col("p"))).alias("j")
    )
    # One row per distinct name: bounded by the catalogue.
    partners = F.broadcast(indexed.select(F.col("i").alias("j"), F.col("PartName").alias("Part2")))
    return firsts.join(partners, "j").select("Part1", "Part2")


def pair_counts(named_lines: DataFrame, include_zero: bool = True) -> DataFrame:
    """Line-pair co-occurrence count per unordered pair of distinct names.

    ``Count = sum over receipts of n(Part1) * n(Part2)``. With ``include_zero``
    every pair of names ever sold is listed, 0 when never sold together.
    """
    pairs = co_occurrence(name_groups(named_lines))
    counts = pairs.groupBy("Part1", "Part2").agg(F.sum(F.col("n1") * F.col("n2")).alias("Count"))
    if not include_zero:
        return counts
    universe = name_pairs(named_lines.select("PartName").distinct())
    return universe.join(counts, ["Part1", "Part2"], "left").select(
        "Part1", "Part2", F.coalesce("Count", F.lit(0)).cast("bigint").alias("Count")
    )


def directed_pairs(pairs: DataFrame) -> DataFrame:
    """Each unordered pair in both directions with the same count."""
    both = F.array(
        F.struct(F.col("Part1").alias("Part1"), F.col("Part2").alias("Part2"), F.col("Count").alias("Count")),
        F.struct(F.col("Part2").alias("Part1"), F.col("Part1").alias("Part2"), F.col("Count").alias("Count")),
    )
    return pairs.select(F.inline(both))


def global_position(df: DataFrame, order: list, name: str = "Position") -> DataFrame:
    """Sort ``df`` and number its rows 1..N in that order, without a single-partition window.

    The sort range-partitions the rows and is checkpointed, which fixes each
    row's partition and place. ``monotonically_increasing_id`` then encodes both;
    each partition is shifted by the row count of the partitions before it, a
    table with one row per partition. Partition order is row order, so the
    result can be written as it is.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.orderBy(*order).checkpoint(eager=True)
    ids = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumns(
        {"_pid": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}
    )
    sizes = ids.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted data.
    numbered = ids.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return numbered.drop("_id", "_pid", "_local", "_offset")


def pair_count_report(pairs: DataFrame) -> DataFrame:
    """All pairs, most frequent first (ties by Part1, Part2), with their 1-based position."""
    order = [F.desc("Count"), F.asc("Part1"), F.asc("Part2")]
    ranked = global_position(pairs, order)
    return ranked.select(F.col("Position").cast("bigint"), "Part1", "Part2", "Count")


def approx_top_pairs(named_lines: DataFrame, n: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``n`` most frequent pairs of distinct names, from a mergeable sketch of frequent items.

    Each task counts the pairs of its receipts in a sketch of at most ``tracked`` pairs, and
    only sketches are shuffled, so no table of all pairs arises. With W line pairs in all, a
    count is off by at most 2.7 * W / ``tracked``; it is exact while all pairs fit the sketch.
    """
    pairs = co_occurrence(name_groups(named_lines))
    # The sketch takes single values, one per occurrence: a pair becomes a JSON array of its names.
    seen = pairs.select(F.to_json(F.array("Part1", "Part2")).alias("pair"), F.explode(F.sequence(F.lit(1), F.col("n1") * F.col("n2"))))
    top = seen.agg(F.expr(f"approx_top_k(pair, {int(n)}, {int(tracked)})").alias("top")).select(F.inline("top"))
    names = F.from_json("item", "array<string>")
    return top.select(names[0].alias("Part1"), names[1].alias("Part2"), F.col("count").alias("Count"))


def basket_lines_any_copy(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Basket lines without removing repeated lines, for measures that repeats cannot change."""
    named = lines_with_parts(lines, parts.select("PartRno", "LongName"))
    return named.where(F.col("LongName").isNotNull()).select(
        F.col("PosSaleHdrRno").alias("TransactionID"), F.col("LongName").alias("PartName"), "CreDtTm"
    )
