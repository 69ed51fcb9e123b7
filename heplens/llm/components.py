"""Connected components of link tables, and exact clusters of small groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heplens.sources.tables import stage_table


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_least(edges: DataFrame, *more) -> DataFrame:
    """Links (a, b) with the smallest node that is linked with ``a``."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a"), *more).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: (node, component).

    ``edges`` has bigint columns ``a`` and ``b``.  Each round links a node's
    larger neighbours, and then its smaller ones, with the smallest node around
    it, until only links to the smallest nodes are left.  Rounds grow with the
    logarithm of a component's width; each is written to shared storage, so
    lost executors cost one round and plans stay short.
    """
    edges = stage_table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before, now = None, _sum(edges)
    while now != before:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = _with_least(larger).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = stage_table(smaller.where("a <> b").distinct(), "links")
        before, now = now, _sum(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def exact_clusters(size: int, order: np.ndarray, links_of: Callable[[int], np.ndarray]) -> np.ndarray:
    """The clusters of ``size`` items whose links ``links_of(item)`` finds among all of them.

    Items outside the largest cluster are compared with all others, in
    ``order``, until none is left, so of any link between clusters one end has
    been looked at.  A group of near copies needs few comparisons: the first
    item gathers most of them.
    """
    cluster, done = np.arange(size), np.zeros(size, bool)
    largest = -1
    for item in order:
        if done[item] or cluster[item] == largest:
            continue
        done[item] = True
        linked = np.unique(cluster[links_of(item)])
        if len(linked) > 1:
            cluster[np.isin(cluster, linked)] = linked[0]
            if size > 2:
                largest = np.bincount(cluster).argmax()
    # The largest cluster may have changed since an item was passed over.
    left = np.flatnonzero(~done & (cluster != largest))
    if len(left) and largest >= 0:
        for item in left:
            linked = np.unique(cluster[links_of(item)])
            cluster[np.isin(cluster, linked)] = linked[0]
    return cluster
