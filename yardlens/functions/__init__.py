"""Column expressions shared by the operators (all JVM-side, no Python UDF)."""

from yardlens.functions.columns import (
    basket_key,
    feature_key,
    guarded_ratio,
    mean_as_double,
    rounded_ratio,
    round_half_even_2,
)

__all__ = [
    "basket_key",
    "feature_key",
    "guarded_ratio",
    "mean_as_double",
    "rounded_ratio",
    "round_half_even_2",
]
