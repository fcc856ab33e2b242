"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing component of a vehicle-type key.
UNKNOWN = "UNKNOWN"

KEY_TYPES = ("model", "year_model")


def feature_key(key_type: str, year: str = "Year", model: str = "Model") -> Column:
    """Vehicle-type key of a stay.

    ``model`` uses the model name exactly as stored; ``year_model`` is the model
    year as a plain integer, ``_``, and the model name. A missing component is
    written ``UNKNOWN``, so no stay gets a null key.
    """
    if key_type not in KEY_TYPES:
        raise ValueError(f"vehicle key type must be one of {list(KEY_TYPES)}, got {key_type!r}")
    model_text = F.coalesce(F.col(model), F.lit(UNKNOWN))
    if key_type == "model":
        return model_text
    year_text = F.coalesce(F.col(year).cast("string"), F.lit(UNKNOWN))
    return F.concat(year_text, F.lit("_"), model_text)


def round_half_even_2(x: Column) -> Column:
    """Round a double to two places the way NumPy does: scale, then round half to even.

    ``rint`` works on the scaled binary value, so 0.125 gives 0.12 and 0.575
    (stored as 0.57499...) gives 0.57, unlike Spark's ``round`` or ``bround``.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in double precision, rounded to two places; null on a zero denominator."""
    return round_half_even_2(F.try_divide(numerator.cast("double"), denominator.cast("double")))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, or 0 when the denominator is 0."""
    return F.when(denominator == 0, F.lit(0.0)).otherwise(
        F.try_divide(numerator.cast("double"), denominator.cast("double"))
    )


def mean_as_double(total: Column, count: Column) -> Column:
    """Mean from an exact (decimal) sum and a count, as a double; null when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def basket_key(names: Column) -> Column:
    """Order-free key of a basket that keeps repeats: the names sorted by code point."""
    return F.sort_array(names)
