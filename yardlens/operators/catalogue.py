"""One agreed spelling for each part name of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlens.operators.sales import distinct_lines


def normal_name(name: str) -> Column:
    """Name in lower case with single spaces; every kind of white space counts as a space."""
    return F.trim(F.regexp_replace(F.lower(name), r"\p{IsWhite_Space}+", " "))


def catalogue_names(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Map every named part to the spelling of its name that sold on most lines.

    Names with the same normal form are one name; ties go to the first spelling in binary
    order. Adds ``CleanName``, ``Spellings`` and ``GroupLines`` (lines sold under any of them).
    """
    # Lines are counted per part before they meet the catalogue, which is small.
    sold = distinct_lines(lines.select("PosSaleDtlRno", "PartRno")).groupBy("PartRno").agg(F.count(F.lit(1)).alias("lines"))
    named = parts.where(F.col("LongName").isNotNull()).select("PartRno", "LongName")
    spellings = named.join(sold, "PartRno", "left").groupBy("LongName").agg(F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"))
    groups = spellings.groupBy(normal_name("LongName").alias("name")).agg(
        F.min(F.struct(-F.col("lines"), F.col("LongName")))["LongName"].alias("CleanName"),
        F.count(F.lit(1)).alias("Spellings"),
        F.sum("lines").alias("GroupLines"),
    )
    return named.withColumn("name", normal_name("LongName")).join(groups, "name").select(
        "PartRno", "LongName", "CleanName", "Spellings", "GroupLines"
    )
