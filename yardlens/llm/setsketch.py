"""SetSketch registers: mergeable, locality-sensitive summaries of sets.

Every register keeps the least of its own random values over a set's items,
rounded on an exponential scale. The register-wise maximum of two sketches is the
sketch of the union. Registers of similar sets are often equal, and the counts
of larger, equal and smaller registers give a likelihood for the Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from yardlens.llm.text_arrays import mix64

BASE = 1.11
REGISTERS = 252
# Registers run from 0, for the largest value that 32 bits give, to 250, for the least.
_ZERO = 30
_TOP = 250
_FACTORS = (mix64(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_OFFSETS = (mix64(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def sketch(items: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set of evenly spread 64-bit hashes."""
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    folded = (items >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(folded), 512):
        values = (folded[start : start + 512, None] ^ _OFFSETS) * _FACTORS
        np.minimum(least, values.min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32)
    return np.clip(np.floor(_ZERO - np.log(exponential) / np.log(BASE)), 0, _TOP).astype(np.uint8)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sketched sets."""
    return np.maximum(a, b)


def _order_chance(x: np.ndarray) -> np.ndarray:
    return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)


def _log_likelihood(jaccard: float, share: np.ndarray, more: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Of ``more`` and ``less`` registers being larger in the first and the second set."""
    larger = np.clip(_order_chance(np.maximum(share - (1 - share) * jaccard, 0)), 1e-9, 1)
    smaller = np.clip(_order_chance(np.maximum(1 - share - share * jaccard, 0)), 1e-9, 1)
    equal = np.clip(1 - larger - smaller, 1e-9, 1)
    return more * np.log(larger) + less * np.log(smaller) + (REGISTERS - more - less) * np.log(equal)


def equal_chance(jaccard: float) -> float:
    """Chance that a register is equal in two sets of one size."""
    return float(1 - 2 * _order_chance(np.array((1 - jaccard) / 2)))


def may_reach(
    one: np.ndarray, one_size: int, others: np.ndarray, other_sizes: np.ndarray, jaccard: float, slack: float = 12.0
) -> np.ndarray:
    """Which of ``others`` may have at least ``jaccard`` similarity with ``one``.

    Compares the best likelihood at or above ``jaccard`` with the best of all.
    ``slack`` is the difference of logarithms up to which a pair still passes; 12
    stands for about five standard deviations.
    """
    possible = np.minimum(one_size, other_sizes) >= jaccard * np.maximum(one_size, other_sizes)
    rows = np.flatnonzero(possible)
    more = (one > others[rows]).sum(axis=1)
    less = (one < others[rows]).sum(axis=1)
    share = one_size / (one_size + other_sizes[rows])
    grid = np.unique(np.append(np.linspace(0, 1, 21), jaccard))
    scores = np.stack([_log_likelihood(j, share, more, less) for j in grid])
    possible[rows] = scores[grid >= jaccard].max(axis=0) >= scores.max(axis=0) - slack
    return possible
