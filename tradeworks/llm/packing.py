"""Packs documents into training sequences of fixed length: best fit under conflicts.

Open bins are kept in the order of their free space.  A document goes to the
bin with the least space that still holds it; if that bin already has a copy
of the document or too much of its source, the search continues with the next
larger one until a compatible bin is found.  Bins carry bitmaps of the sources
and duplicate clusters in them, so the test is one AND.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents packed together by one task; they take some megabytes.
SHARD_ROWS = 20_000


class Shard:
    """Best-fit packing of one list of pieces."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.open: list[tuple[int, int]] = []  # (free space, bin), ascending
        self.taken: list[int] = []  # bitmap of each bin: full sources and clusters inside
        self.sources: list[Counter] = []

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Bin and offset for a piece.  ``source`` and ``cluster`` are single bits, or 0 for no conflict."""
        conflict, at = source | cluster, bisect_left(self.open, (length, -1))
        while at < len(self.open) and self.taken[self.open[at][1]] & conflict:
            at += 1
        if at < len(self.open):
            free, chosen = self.open.pop(at)
        else:
            free, chosen = self.capacity, len(self.taken)
            self.taken.append(0)
            self.sources.append(Counter())
        self.taken[chosen] |= cluster
        self.sources[chosen][source] += 1
        if self.sources[chosen][source] >= self.per_source:
            self.taken[chosen] |= source
        if free > length:
            insort(self.open, (free - length, chosen))
        return chosen, self.capacity - free


def _bits(values: pd.Series, first: int, alone: bool) -> tuple[list[int], int]:
    """One bit per value; values that occur once need none unless ``alone``."""
    counts = values.value_counts()
    bits = {v: 1 << (first + i) for i, v in enumerate(counts.index if alone else counts.index[counts > 1])}
    return [bits.get(v, 0) for v in values], first + len(bits)


def pack(documents: DataFrame, capacity: int = 16_384, per_source: int = 4) -> DataFrame:
    """Assign every document a place in bins of ``capacity``.

    Takes doc_id, length (long), source and cluster; other columns are ignored.
    Documents of one cluster never share a bin, and a bin holds at most
    ``per_source`` documents of one source; null means no conflict.  Returns
    shard, bin, offset (start in the bin), doc_id, start (start in the
    document) and length.  A document longer than a bin fills whole bins first
    and its rest is packed like any other; each part is one row.  Documents
    without length (null, 0 or less) get one row of length 0 without bin.
    """
    rows = documents.select("doc_id", F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0)).alias("length"),
                            F.xxhash64("source").alias("source_key"), F.xxhash64("cluster").alias("cluster_key"),
                            F.col("source").isNotNull().alias("has_source"), F.col("cluster").isNotNull().alias("has_cluster"))
    shards = max(1, -(-documents.count() // SHARD_ROWS))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "cluster_key"], ascending=[False, True, True])
        sources, used = _bits(group["source_key"].where(group["has_source"]), 0, True)
        clusters, _ = _bits(group["cluster_key"].where(group["has_cluster"]), used, False)
        shard, bins, out = int(group["shard"].iloc[0]), Shard(capacity, per_source), []
        for doc, length, source, cluster in zip(group["doc_id"], group["length"].tolist(), sources, clusters):
            if not length:
                out.append((shard, None, None, doc, 0, 0))
            whole = length // capacity * capacity
            for start in range(0, whole, capacity):
                out.append((shard, *bins.place(capacity, 0, 0), doc, start, capacity))
            if length > whole:
                out.append((shard, *bins.place(length - whole, source, cluster), doc, whole, length - whole))
        found = pd.DataFrame(out, columns=["shard", "bin", "offset", "doc_id", "start", "length"])
        return found.astype({"bin": "Int64", "offset": "Int64"})

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    # Rows are dealt by all their values, so every shard gets its part of a large source or cluster.
    return rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "length", "cluster_key"), F.lit(shards))) \
        .groupBy("shard").applyInPandas(
            packed, f"shard long, bin long, offset long, doc_id {doc_type}, start long, length long")
