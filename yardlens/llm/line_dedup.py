"""Removal of lines that spread over many sites.

Boilerplate is recognised by how many distinct sites use a line, not by how often
it occurs. One HyperLogLog sketch of sites per line hash is merged by aggregation,
so a very common line costs one small row per task. Lines that may be spread are few;
their sites are then counted exactly, with copies of one document counting as one
site, so that an article printed by many sites is not taken for boilerplate.
Everything is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardlens.session import checkpoint_root

MIN_SITES = 10
SKETCH_BITS = 8
# Documents are copies if this share of their five-word shingles is the same, as in
# document deduplication. It is estimated from so many of the smallest shingle hashes.
COPY_SHARE = 0.75
SHINGLE_WORDS = 5
SHINGLES_KEPT = 128


def _lines(rows: DataFrame) -> DataFrame:
    return (
        rows.select("row", "site", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .select("row", "site", "at", F.btrim("line", F.lit(" \t\r")).alias("line"))
        .where("line <> ''")
        .select("row", "site", "at", F.xxhash64("line").alias("line"))
    )


def _shingles(rows: DataFrame) -> DataFrame:
    """The smallest hashes of each text's shingles."""
    words = rows.select("row", F.transform(F.split("text", r"\s+"), lambda word: F.hash(word)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    hashes = F.transform(starts, lambda i: F.hash(F.slice("words", i, SHINGLE_WORDS)))
    return words.select("row", F.slice(F.sort_array(F.array_distinct(hashes)), 1, SHINGLES_KEPT).alias("shingles"))


def _likeness(one: Column, other: Column) -> Column:
    """Share of equal shingles, among the smallest of both texts."""
    smallest = F.slice(F.sort_array(F.array_union(one, other)), 1, SHINGLES_KEPT)
    return F.size(F.array_intersect(smallest, F.array_intersect(one, other))) / F.size(smallest)


def _originals(found: DataFrame, rows: DataFrame) -> DataFrame:
    """For each ``row`` in ``found``, the row it is a copy of, or itself, as ``original``.

    A document is compared with the first one that holds its rarest line: copies share
    lines that are rarer than the boilerplate on them.
    """
    uses = found.groupBy("line").agg(F.count("*").alias("uses"), F.min("row").alias("first"))
    rarest = found.join(uses, "line").groupBy("row").agg(F.min(F.struct("uses", "first")).alias("rarest"))
    pages = rarest.select("row", "rarest.first").join(_shingles(rows), "row").checkpoint()
    firsts = pages.select(F.col("row").alias("first"), F.col("shingles").alias("of_first")).join(
        pages.select("first").distinct(), "first", "left_semi"
    )
    copy = _likeness(F.col("shingles"), F.col("of_first")) >= COPY_SHARE
    return pages.join(firsts, "first").select("row", F.when(copy, F.col("first")).otherwise(F.col("row")).alias("original"))


def spread_lines(found: DataFrame, originals: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Hashes of the lines found on at least ``min_sites`` distinct sites, copies aside.

    ``found`` holds ``row``, ``line`` (a hash) and ``site``, ``originals`` the ``original`` of
    each row. An original adds one site in all, dealt out evenly over the sites that have
    it or a copy; a site counts once at most, and null sites count as none.
    """
    return (
        found.join(originals, "row")
        .groupBy("line", "original").agg(F.collect_set("site").alias("sites"))
        .select("line", F.explode("sites").alias("site"), (1 / F.size("sites")).alias("part"))
        .groupBy("line", "site").agg(F.least(F.sum("part"), F.lit(1.0)).alias("part"))
        .groupBy("line").agg(F.sum("part").alias("sites"))
        .where(F.round("sites", 6) >= min_sites)
        .select("line")
    )


def remove_spread_lines(
    documents: DataFrame,
    text_col: str = "text",
    site_col: str = "source",
    min_sites: int = MIN_SITES,
) -> DataFrame:
    """Cut lines that occur on at least ``min_sites`` sites out of every document.

    Returns all rows and columns of ``documents`` with the remaining text, and adds
    ``lines_removed``. Lines are compared without surrounding blanks; blank lines
    are neither counted nor removed. Copies of a document count as one site. A
    document that holds nothing but spread lines stays as it is, so no text is
    emptied. Null texts and rows of an empty table pass through; a null site adds
    nothing to a line's spread.
    """
    checkpoint_root(documents.sparkSession)
    text = F.col(f"`{text_col}`")
    row = F.xxhash64(*[F.col(f"`{name}`") for name, kind in documents.dtypes if "map<" not in kind])
    # Renamed by position, so that no column of the documents clashes with those made here.
    kept = {f"document_{i}": name for i, name in enumerate(documents.columns)}
    whole = next(F.col(alias) for alias, name in kept.items() if name == text_col)
    keyed = documents.select(*[F.col(f"`{name}`").alias(alias) for alias, name in kept.items()], row.alias("row"))
    rows = documents.select(row.alias("row"), F.col(f"`{site_col}`").alias("site"), text.alias("text"))
    lines = _lines(rows)
    margin = 4 * 1.04 / math.sqrt(2**SKETCH_BITS)
    estimates = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
    likely = estimates.where(F.col("sites") >= math.floor(min_sites * (1 - margin))).select("line")
    found = lines.join(likely, "line", "left_semi").checkpoint()
    spread = spread_lines(found, _originals(found, rows), min_sites)
    removed = found.join(spread, "line", "left_semi").groupBy("row").agg(F.collect_set("at").alias("gone"))
    left = F.array_join(F.filter(F.split(whole, "\n"), lambda _, at: ~F.array_contains("gone", at)), "\n")
    cut = keyed.join(removed, "row", "left").select(*kept, "gone", F.when(F.col("gone").isNotNull(), left).alias("left"))
    changed = F.btrim("left", F.lit(" \t\r\n")) != ""
    return cut.select(
        *[(F.when(changed, F.col("left")).otherwise(whole) if name == text_col else F.col(alias)).alias(name) for alias, name in kept.items()],
        F.when(changed, F.size("gone")).otherwise(0).alias("lines_removed"),
    )


def document_lines_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that spread over its sources."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_spread_lines(documents).select("doc_id", "lines_removed", "text")
