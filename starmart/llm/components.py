"""Connected components of a large set of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least)


def _components_of_few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Smallest node reachable from every node of one task's links."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": list(parent), "component": [root(node) for node in parent]}, dtype="int64")


def connected_components(links: DataFrame, few: int = 1 << 20) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has integer columns ``a`` and ``b``; direction and repeats don't matter.
    Returns ``node`` and ``component``. Up to ``few`` links are joined within
    one task, which needs some 200 MB for a million. More of them alternate two
    steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour. The number of links
    never grows, and the number of steps follows the logarithm of the longest
    chain. Each step is stored in the session's checkpoint folder, so a lost
    executor repeats one step.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if links.count() <= few:
        return links.coalesce(1).mapInPandas(_components_of_few, "node long, component long")
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
