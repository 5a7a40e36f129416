"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.shared import stored


def spanning_links(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Union-find over one batch of links: (node, smallest node of its group) pairs."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[x] != top:
            parent[x], x = top, parent[x]
        return top

    for x, y in zip(a, b):
        x, y = root(x), root(y)
        if x != y:
            parent[max(x, y)] = min(x, y)
    return [(x, top) for x in parent if (top := root(x)) != x]


def _merge_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(spanning_links(batch["node"].tolist(), batch["near"].tolist()),
                           columns=["node", "near"], dtype="int64")


def _star_round(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on its smallest neighbour."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    low = both.groupBy("node").agg(F.min("near").alias("low")) \
              .select("node", F.least("node", "low").alias("low"))
    hung = both.filter("near > node").join(low, "node") \
               .select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()
    low = hung.groupBy("node").agg(F.min("near").alias("low"))
    return hung.join(low, "node").filter("near > low") \
               .select(F.col("near").alias("node"), F.col("low").alias("near")) \
               .unionByName(low.select("node", F.col("low").alias("near"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, near: longs) that is not its group's smallest.

    ``component`` is the smallest node reachable.  Each batch of links is first
    reduced by union-find inside its task, then star rounds over the whole
    table repeat until every node hangs on its group's smallest node directly;
    the rounds grow with the logarithm of the longest chain.  An empty table
    gives an empty result.
    """
    links = stored(links.select("node", "near").mapInPandas(_merge_batches, "node long, near long"), "links")
    while True:
        tops = links.select(F.col("near").alias("node")).distinct()
        split = links.groupBy("node").count().filter("count > 1").select("node")
        if links.join(tops, "node", "left_semi").select("node").union(split).isEmpty():
            return links.select("node", F.col("near").alias("component"))
        links = stored(_star_round(links), "links")
