"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.session import written


def _follow(parents: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of parents; each step doubles the part that is followed."""
    while True:
        onward = parents.select(F.col("node").alias("parent"), F.col("parent").alias("__next"))
        parents = written(parents.join(onward, "parent", "left").select(
            "node", F.coalesce("__next", "parent").alias("parent"), F.col("__next").isNotNull().alias("__moved")), "groups")
        if parents.filter("__moved").isEmpty():
            return parents.drop("__moved")
        parents = parents.drop("__moved")


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of ``links`` (a, b: ids) that isn't its group's smallest; group is the smallest.

    In each round every group hangs itself on its smallest neighbouring group,
    chains of hung groups are followed to their end, and only links between
    different groups are kept.  So the table shrinks from round to round, and a
    long chain takes a number of steps that grows with its logarithm.  Links of
    a row to itself, repeated links and NULLs say nothing.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), F.col("a").isNull() | F.col("b").isNull())
                    .toDF("a", "b", "__null").filter("a <> b and not __null").drop("__null").distinct(), "groups")
    groups = None
    while not links.isEmpty():
        hung = _follow(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        if groups is None:
            groups = hung
        else:
            new = hung.select(F.col("node").alias("parent"), F.col("parent").alias("__new"))
            groups = written(groups.join(new, "parent", "left").select("node", F.coalesce("__new", "parent").alias("parent"))
                             .unionByName(hung), "groups")
        ends = [hung.select(F.col("node").alias(c), F.col("parent").alias(f"__{c}")) for c in ("a", "b")]
        moved = links.join(ends[0], "a", "left").join(ends[1], "b", "left") \
            .select(F.coalesce("__a", "a").alias("a"), F.coalesce("__b", "b").alias("b")).filter("a <> b")
        links = written(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "groups")
    if groups is None:
        return links.toDF("node", "group")
    return groups.select("node", F.col("parent").alias("group"))
