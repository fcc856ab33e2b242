"""Which parts sell more on days when more vehicles of a model are on the yard.

A correlation over days needs only sums. The vehicle counts of a day are one vector with a
place per model, and each part adds up the vectors of the days it sold on, weighted by its
sales. Partial sums are made before the shuffle, so it carries vectors per part, not a
row per part, model and day.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardlens.operators.sales import distinct_lines, exclude_fee_lines, lines_with_parts


def daily_part_sales(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Non-fee lines with a quantity per part name and day: ``PartName, Date, Sold``."""
    kept = distinct_lines(exclude_fee_lines(lines).where(F.col("Qty").isNotNull()))
    named = parts.where(F.col("LongName").isNotNull()).select("PartRno", F.col("LongName").alias("PartName"))
    return lines_with_parts(kept, named).groupBy("PartName", F.to_date("CreDtTm").alias("Date")).agg(F.count(F.lit(1)).alias("Sold"))


def part_demand(presence: DataFrame, part_sales: DataFrame) -> DataFrame:
    """Correlation of each part's daily sales with the number of vehicles of each model.

    ``presence`` has a row for every day and ``feature``. Days without a sale of the part
    count as 0; sales on other days are ignored. The correlation is null if either side is
    the same on every day.
    """
    exact = "decimal(38,0)"
    vectors = presence.groupBy("Date").agg(F.array_sort(F.collect_list(F.struct("feature", "value"))).alias("types"))
    vectors = vectors.select("Date", array_to_vector(F.col("types.value").cast("array<double>")).alias("vehicles"))
    value = F.col("value").cast("bigint")
    types = presence.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("x"), F.sum(value * value).alias("xx"))
    # One row per model, in the order of the vectors.
    types = types.agg(F.array_sort(F.collect_list(F.struct("feature", "n", "x", "xx"))).alias("types"))
    sold = F.col("Sold")
    sums = part_sales.join(vectors, "Date").groupBy("PartName").agg(
        F.sum(sold).alias("y"), F.sum(sold * sold).alias("yy"), Summarizer.sum(F.col("vehicles"), sold.cast("double")).alias("xy")
    )
    pairs = sums.crossJoin(F.broadcast(types)).select(
        "PartName", "y", "yy", F.inline(F.arrays_zip("types", vector_to_array("xy").alias("xy")))
    ).select("PartName", "y", "yy", "types.*", "xy")
    n, x, y = (F.col(c).cast(exact) for c in ("n", "x", "y"))
    together = n * F.col("xy").cast(exact) - x * y
    spread_x, spread_y = n * F.col("xx") - x * x, n * F.col("yy") - y * y
    correlation = together.cast("double") / (F.sqrt(spread_x.cast("double")) * F.sqrt(spread_y.cast("double")))
    bounded = F.greatest(F.least(correlation, F.lit(1.0)), F.lit(-1.0))
    return pairs.select(
        "PartName", "feature", F.col("y").alias("PartsSold"), F.when((spread_x > 0) & (spread_y > 0), F.round(bounded, 4)).alias("Correlation")
    )
