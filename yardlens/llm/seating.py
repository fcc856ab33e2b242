"""Seating of customers in Pitman-Yor restaurants.

A word seen ``n`` times in a context is ``n`` customers at ``t`` tables, and every
table is a customer of the restaurant above. Given all other tables, ``t`` follows
weights that hold generalised Stirling numbers, so a Gibbs step draws it at once
instead of seating one customer after another.
"""

from __future__ import annotations

import numpy as np

# Customers of a word beyond this many sit in further rooms, which share no table with the first.
ROOM = 256
# Numbers of tables weighed at once.
CELLS = 250_000


def stirling_logs(discount: float) -> np.ndarray:
    """Logarithms of the number of ways, by weight, to seat n customers at t tables, up to ``ROOM``."""
    logs = np.full((ROOM + 1, ROOM + 1), -np.inf)
    logs[0, 0] = 0
    tables = np.arange(1, ROOM + 1)
    for n in range(ROOM):
        stay = np.maximum(n - discount * tables, 0)
        with np.errstate(divide="ignore"):
            logs[n + 1, 1:] = np.logaddexp(logs[n, :-1], np.log(stay) + logs[n, 1:])
    return logs


def draw_tables(
    customers: np.ndarray, opening: np.ndarray, growth: np.ndarray, logs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Draw the number of tables of each word.

    ``opening`` weighs a new table against one customer; each table taken adds the share
    ``growth`` of it to the weight of the next. Words without customers have no table.
    """
    result = np.minimum(customers, 1).astype(np.int64)
    many = np.flatnonzero(customers > 1)
    if len(many) == 0:
        return result
    rooms = -(-customers[many] // ROOM)
    row = np.repeat(np.arange(len(many)), rooms)
    inside = np.full(len(row), ROOM)
    inside[np.cumsum(rooms) - 1] = customers[many] - (rooms - 1) * ROOM
    tables = np.ones(len(row), np.int64)
    # Single precision is enough to draw from the weights.
    opening, growth, logs = (x.astype(np.float32) for x in (opening, growth, logs))
    order = np.argsort(inside, kind="stable")
    edges = np.searchsorted(inside[order], np.arange(2, ROOM + 2))
    for n, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True), 2):
        for start in range(a, b, max(CELLS // n, 1)):
            who = order[start : min(start + max(CELLS // n, 1), b)]
            own = many[row[who]]
            weights = np.log(opening[own, None] * (1 + growth[own, None] * np.arange(n, dtype=np.float32)))
            np.cumsum(weights, axis=1, out=weights)
            weights += logs[n, 1 : n + 1]
            weights = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
            tables[who] = 1 + (weights < rng.random((len(who), 1), np.float32) * weights[:, -1:]).sum(axis=1)
    result[many] = np.bincount(row, tables)
    return result
