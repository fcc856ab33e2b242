"""LASSO fits that stop on a proven distance from the minimum, many at a time.

A fit minimises ``(1/2n)·RSS + alpha·‖w‖₁`` with an unpenalised intercept, on features
used as given. Design rows are one per calendar day with one value per vehicle type, and
copies of a day are a weight, so the rows of a fit are bounded by the calendar and the
catalogue however many receipts there are. Spark deals the fits of a search (settings and
folds) out to the executors; a fit solves all its penalties in one task.

The solver is an augmented Lagrangian method on the dual problem, whose unknowns are the
residuals of the rows. Each of its steps is solved by Newton's method, where only the features
in use count, so a fit takes some ten steps however small the penalty is. A fit ends when its
duality gap, an upper bound on how far the objective is above the minimum, is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest accepted duality gap, relative to the objective.
GAP = 1e-6
# That of fits which only lead to a smaller penalty.
ROUGH_GAP = 1e-2
MAX_STEPS = 100
MAX_NEWTON_STEPS = 50
# How much the multiplier of the constraints grows from step to step.
GROWTH = 3.0
# Its largest value for features of variance 1; beyond it, rounding spoils the Newton steps.
LARGEST = 1e11
# A Newton problem is solved once its error is this small against the movement of the weights.
INNER_ERROR = 0.1
# Part of a Newton step below which rounding leaves nothing to gain. Small penalties need steps of a millionth.
SHORTEST = 1e-12

MODEL = [
    T.StructField("alpha", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("gap", T.DoubleType()),
]


def shrunk(values: np.ndarray, by: float) -> np.ndarray:
    """``values`` moved towards 0 by ``by``, at most to 0."""
    return values - np.clip(values, -by, by)


class Lasso:
    """LASSO fits of one weighted design for any penalty. Works in ``x``, whose values are overwritten."""

    def __init__(self, x: np.ndarray, y: np.ndarray, row_weight: np.ndarray):
        share = row_weight / row_weight.sum()
        self.x_mean, self.y_mean = share @ x, share @ y
        scale = np.sqrt(share)
        x -= self.x_mean
        x *= scale[:, None]
        self.a = x
        self.b = (y - self.y_mean) * scale
        # The smallest penalty at which all weights are 0, and the features' mean variance.
        self.peak = float(np.abs(self.b @ x).max(initial=0.0))
        self.variance = float(np.einsum("ij,ij->", x, x)) / max(x.shape[1], 1)

    def residuals(self, w: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(w)
        return self.b - self.a[:, used] @ w[used]

    def lower_bound(self, dual: np.ndarray, alpha: float) -> float:
        """A lower bound of the objective's minimum from any residuals, best from those at the minimum."""
        steepest = np.abs(dual @ self.a).max(initial=0.0)
        dual = dual * min(1.0, alpha / steepest) if steepest > 0 else dual
        return self.b @ dual - 0.5 * dual @ dual

    def bounds(self, w: np.ndarray, alpha: float) -> tuple[float, float]:
        """The objective at ``w``, and a lower bound of its minimum."""
        rest = self.residuals(w)
        return 0.5 * rest @ rest + alpha * np.abs(w).sum(), self.lower_bound(rest, alpha)

    def solved_on_support(self, w: np.ndarray, alpha: float) -> np.ndarray:
        """Where the minimum lies if ``w`` has the right non-zero features and signs."""
        used = np.flatnonzero(w)
        a = self.a[:, used]
        slope = alpha * np.sign(w[used]) - a.T @ self.residuals(w)
        out = np.zeros_like(w)
        out[used] = w[used] - np.linalg.pinv(a.T @ a, rcond=1e-9, hermitian=True) @ slope
        return out

    def newton_direction(self, slope: np.ndarray, used: np.ndarray, sigma: float) -> np.ndarray:
        """Minus ``slope`` divided by ``1 + sigma * a @ a.T`` over the used features."""
        a = self.a[:, used]
        if len(used) < len(slope):
            inner = a.T @ a
            inner[np.diag_indices(len(used))] += 1 / sigma
            return a @ np.linalg.solve(inner, a.T @ slope) - slope
        outer = a @ a.T
        outer *= sigma
        outer[np.diag_indices(len(slope))] += 1.0
        return -np.linalg.solve(outer, slope)

    def step(self, w: np.ndarray, dual: np.ndarray, alpha: float, sigma: float) -> tuple[np.ndarray, np.ndarray]:
        """The next weights and residuals: the minimum of the augmented Lagrangian at ``w``."""
        pull = dual @ self.a
        exact = 1e-13 * np.linalg.norm(self.b)

        def value(dual: np.ndarray, moved: np.ndarray) -> float:
            return 0.5 * dual @ dual - self.b @ dual + moved @ moved / (2 * sigma)

        moved = shrunk(w + sigma * pull, sigma * alpha)
        for _ in range(MAX_NEWTON_STEPS):
            slope = dual - self.residuals(moved)
            if np.linalg.norm(slope) <= max(exact, INNER_ERROR * np.linalg.norm(moved - w) / np.sqrt(sigma)):
                break
            direction = self.newton_direction(slope, np.flatnonzero(moved), sigma)
            pulled = direction @ self.a
            now, descent, length = value(dual, moved), slope @ direction, 1.0
            while True:
                moved = shrunk(w + sigma * (pull + length * pulled), sigma * alpha)
                if length < SHORTEST or value(dual + length * direction, moved) <= now + 1e-4 * length * descent + 1e-12 * abs(now):
                    break
                length /= 2
            dual, pull = dual + length * direction, pull + length * pulled
            if length < SHORTEST:
                break
        return moved, dual

    def fit(self, alpha: float, start: np.ndarray | None = None, gap: float = GAP) -> tuple[np.ndarray, float, float]:
        """Weights, intercept and relative duality gap for one penalty.

        ``start`` holds weights to begin with, such as those of a larger penalty.
        """
        w = np.zeros(self.a.shape[1]) if start is None else start
        best, (lowest, proven) = w, self.bounds(w, alpha)
        dual = self.residuals(w)
        variance = self.variance or 1.0
        sigma = 150 * np.sqrt(max(self.peak / alpha, 1.0)) / variance
        for _ in range(MAX_STEPS):
            if lowest - proven <= gap * lowest:
                return best, float(self.y_mean - self.x_mean @ best), float((lowest - proven) / lowest) if lowest else 0.0
            w, dual = self.step(w, dual, alpha, sigma)
            proven = max(proven, self.lower_bound(dual, alpha))
            value, bound = self.bounds(w, alpha)
            proven = max(proven, bound)
            if value < lowest:
                best, lowest = w, value
            sigma = min(sigma * GROWTH, LARGEST / variance)
        raise ArithmeticError(f"LASSO with penalty {alpha} is still {(lowest - proven) / lowest:.1e} from its bound")

    def path(self, alphas: Sequence[float]) -> list[tuple[np.ndarray, float, float]]:
        """``fit`` for every penalty, in the given order.

        Penalties are solved from the largest down, each from the weights of the one before.
        Rough fits in between keep every step at most tenfold, which small penalties need.
        """
        fits, start, before = {}, None, self.peak
        for alpha in sorted(set(alphas), reverse=True):
            while before > 10 * alpha > 0:
                before /= 10
                start = self.fit(before, start, ROUGH_GAP)[0]
            start, intercept, gap = self.fit(alpha, start)
            # The gap bounds the objective; this gives the weights their last digits too.
            exact = self.solved_on_support(start, alpha) if start.any() else start
            if self.bounds(exact, alpha)[0] < self.bounds(start, alpha)[0]:
                start, intercept = exact, float(self.y_mean - self.x_mean @ exact)
            fits[alpha], before = (start, intercept, gap), min(before, alpha)
        return [fits[alpha] for alpha in alphas]


def design_matrix(features: pa.ChunkedArray) -> np.ndarray:
    """A new matrix with one row per list of ``features``, filled chunk by chunk."""
    x = np.empty((len(features), len(features[0])))
    at = 0
    for chunk in features.chunks:
        x[at : at + len(chunk)] = chunk.flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)
        at += len(chunk)
    return x


def fit_lasso(rows: DataFrame, alphas: Sequence[float], keys: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """One fitted model per distinct ``keys`` and penalty: ``alpha, intercept, weights, gap``.

    ``rows`` has ``features ARRAY<DOUBLE>`` and ``label``; ``weight`` names a column that says
    how many times a row counts. Each key's rows must fit a task: one per day.
    """
    keys, alphas = list(keys), [float(a) for a in alphas]
    schema = T.StructType([*(rows.schema[k] for k in keys), *MODEL])

    def fit_group(table: pa.Table) -> pa.Table:
        solver = Lasso(design_matrix(table["features"]), table["label"].to_numpy(), table["row_weight"].to_numpy())
        models = [(alpha, *found) for alpha, found in zip(alphas, solver.path(alphas), strict=True)]
        return pa.table(
            {k: pa.array([table[k][0].as_py()] * len(alphas), table.schema.field(k).type) for k in keys}
            | {
                "alpha": [m[0] for m in models],
                "intercept": [m[2] for m in models],
                "weights": pa.array([m[1] for m in models], pa.list_(pa.float64())),
                "gap": [m[3] for m in models],
            }
        )

    row_weight = (F.col(weight) if weight else F.lit(1)).cast("double").alias("row_weight")
    return rows.select(*keys, "features", "label", row_weight).groupBy(*keys).applyInArrow(fit_group, schema)


def linear_prediction(features: str = "features", weights: str = "weights", intercept: str = "intercept") -> Column:
    """Intercept plus the weighted sum of an array of features."""
    products = F.zip_with(features, weights, lambda x, w: x * w)
    return F.aggregate(products, F.col(intercept), lambda total, x: total + x)
