"""Distributed connected components.

Alternates two star operations until the links stop changing: every node passes
its larger neighbours, then its smaller ones, to the least node it knows. Each
step is a grouped minimum and a join, so no component is gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardlens.session import checkpoint_root


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def _state(links: DataFrame) -> tuple:
    digest: Column = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the least node they can reach.

    ``links`` holds integer columns ``a`` and ``b``; repeats, loops and either
    direction are welcome, rows with a null end are ignored. Returns ``node`` and
    ``component``, one row for each node that has a link to another node.
    """
    checkpoint_root(links.sparkSession)
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b"), F.col("a")))
        large = (
            both.join(_least_neighbour(both), "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
            .distinct()
        )
        least = _least_neighbour(large)
        links = (
            large.join(least, "a")
            .where("b <> least")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least)
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b"), F.col("b")).distinct()
    )
