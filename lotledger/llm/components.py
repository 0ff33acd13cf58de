"""Connected components of a link table, kept distributed from start to end."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.ordering import freeze


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self
    links and nulls do not matter. Returns ``node``, ``component`` for every node
    that reaches a smaller one; any other node is its own component.

    Alternates two steps until nothing moves: every node ties its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Each
    step at least halves long chains, and the table never outgrows the links.
    """
    edges = freeze(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        edges = freeze(_tie_smaller(_tie_larger(edges)))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _signature(edges: DataFrame) -> tuple:
    """Row count and order-free hash: equal before and after a round means settled."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least).distinct()


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of rows ``a[i]`` and ``b[i]`` in place; ``label`` holds each row's smallest known member."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = label[label]
            if np.array_equal(jumped, label):
                break
            label[:] = jumped
