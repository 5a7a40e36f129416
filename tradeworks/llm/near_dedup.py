"""Near-duplicate documents by SuperMinHash signatures, banding and exact verification.

1. Each text becomes its set of word shingles and a SuperMinHash signature:
   every shingle draws one random permutation of the signature's slots, and
   its value in a slot is that slot's rank in the permutation plus a random
   fraction.  Ranks only grow, so drawing stops as soon as no slot can still
   improve; a long text needs two or three draws per shingle.
2. Texts with equal sets collapse to one representative, so thousands of exact
   copies cost one row from there on.
3. Signatures are cut into bands; representatives that share a band are
   candidates.  In each bucket everybody is first held against one leader.
   Buckets that still hold several groups are then compared in blocks, so
   that no link between different texts is lost and no pair list is made.
4. Candidates are confirmed on their full shingle sets, and union-find joins
   the confirmed links to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.components import connected_components, spanning_links
from tradeworks.llm.shared import mix, shingles, stored

SLOTS, ROWS = 128, 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_DRAWS = np.arange(1, SLOTS + 1, dtype=np.uint64) * _STEP
_BLOCK = 8192
#: One bit per slot is compared before full sets are.  Sets at the threshold differ in
#: 16 of 128 bits on average; more than 36 happens about once in a million such pairs.
MAX_BITS_APART = 36
#: Ids that may be sent to every executor: about 30 MB.
BROADCAST_IDS = 1_000_000
LEADER_ROUNDS = 2
#: Shingles in one block of a bucket, about 12 MB, and documents: two blocks are compared in matrices of documents by documents.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 1_500_000, 2_000
_COLUMNS = 4096


def super_minhash(items: np.ndarray) -> np.ndarray:
    """Signature of a set of 64-bit hashes: per slot the least (rank, fraction) as one integer."""
    signature = np.full(SLOTS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), _BLOCK):
        block = items[start:start + _BLOCK]
        rows = np.arange(len(block))
        order = np.tile(np.arange(SLOTS, dtype=np.uint16), (len(block), 1))
        for rank in range(SLOTS):
            if int(signature.max()) >> 48 < rank:
                break
            drawn = mix(block + _DRAWS[rank])
            pick = rank + ((drawn & np.uint64(0xFFFF)) * np.uint64(SLOTS - rank) >> np.uint64(16)).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            np.minimum.at(signature, slot, (np.uint64(rank) << np.uint64(48)) | (drawn >> np.uint64(16)))
    return signature


def _profile(text: str | None) -> tuple:
    """n_shingles, set key, one-bit signature (two longs), band keys."""
    items = shingles(text)
    if not len(items):
        return 0, None, None, None, None
    signature = super_minhash(items)
    mixed = mix(signature)
    bits = np.packbits((mixed & np.uint64(1)).astype(bool)).view(np.int64)
    bands = np.arange(SLOTS // ROWS, dtype=np.uint64)
    for column in mixed.reshape(-1, ROWS).T:
        bands = mix(bands * _STEP + column)
    return len(items), xxhash.xxh3_128_digest(items.tobytes()), int(bits[0]), int(bits[1]), bands.view(np.int64)


def _profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = pd.DataFrame([_profile(t) for t in batch["text"]],
                             columns=["n_shingles", "set_key", "bits_a", "bits_b", "bands"])
        found.insert(0, "doc_id", batch["doc_id"].values)
        yield found.astype({"bits_a": "Int64", "bits_b": "Int64", "doc_id": "Int64"})


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"].values,
                            "items": [shingles(t).view(np.int64) for t in batch["text"]]})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (node, near) pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("node"), F.col("items").alias("items_a"))
    right = sets.select(F.col("doc_id").alias("near"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return pairs.join(left, "node").join(right, "near") \
                .select("node", "near", common.alias("common"),
                        (F.size("items_a") + F.size("items_b")).alias("total")) \
                .filter(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent) \
                .select("node", "near")


def _alike(a: str, b: str) -> F.Column:
    apart = [F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in ("bits_a", "bits_b")]
    return apart[0] + apart[1] <= MAX_BITS_APART


def _leader_pairs(members: DataFrame, salt: int) -> DataFrame:
    """Per document the leader, of all its buckets, that it shares most buckets with and isn't grouped with yet."""
    me = F.struct(F.xxhash64("doc_id", F.lit(salt)).alias("draw"), "doc_id", "bits_a", "bits_b", "component")
    leaders = members.groupBy("band").agg(F.min(me).alias("leader"))
    return members.alias("m").join(leaders, "band") \
        .filter(F.col("m.component") != F.col("leader.component")).filter(_alike("m", "leader")) \
        .groupBy(F.col("m.doc_id").alias("node"), F.col("leader.doc_id").alias("near")).count() \
        .groupBy("node").agg(F.max_by("near", F.struct("count", "near")).alias("near"))


def _common(sets_x: list[np.ndarray], sets_y: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two lists of sets, as a product of incidence matrices."""
    sizes = [len(s) for s in (*sets_x, *sets_y)]
    values, column = np.unique(np.concatenate([*sets_x, *sets_y]), return_inverse=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets_x), len(sets_y)), np.float32)
    for start in range(0, int(shared.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        holds = np.zeros((len(sizes), _COLUMNS), np.float32)
        holds[row[part], column[part] - start] = 1
        common += holds[:len(sets_x)] @ holds[len(sets_x):].T
    return common


def _block_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every bucket's documents once for each pair (low, high) of blocks that their own block is in."""
    sized = members.select("band", "doc_id", "component").join(sets, "doc_id")
    blocks = members.join(sets.select("doc_id", F.size("items").alias("n")), "doc_id").groupBy("band").agg(
        F.greatest(F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("n") / BLOCK_DOCUMENTS)).alias("blocks"))
    dealt = sized.join(blocks, "band").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    return dealt.select("band", "low", "high", "block", "component", "items")


def _crossing_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups that share a bucket, from comparing its documents block by block.

    A task holds two blocks of a bucket, so its size is bounded however full
    the bucket is, and returns at most one link per group, never all pairs.
    """
    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        low, high = int(bucket["low"].iloc[0]), int(bucket["high"].iloc[0])
        x, y = bucket[bucket["block"] == low], bucket[bucket["block"] == high]
        if not len(x) or not len(y):
            return pd.DataFrame({"node": [], "near": []}, dtype="int64")
        common = _common(list(x["items"]), list(y["items"]))
        total = np.add.outer(x["items"].str.len().values, y["items"].str.len().values)
        ours, theirs = x["component"].values, y["component"].values
        i, j = np.nonzero((common * 100 >= (total - common) * percent) & np.not_equal.outer(ours, theirs))
        return pd.DataFrame(spanning_links(ours[i].tolist(), theirs[j].tolist()), columns=["node", "near"], dtype="int64")

    return _block_pairs(members, sets) \
        .groupBy("band", "low", "high").applyInPandas(compare, "node long, near long")


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose word-shingle sets overlap by ``percent`` of their union or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored.  Returns
    one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    of the group) and kept (whether the row is that document).  Texts without
    words and rows without doc_id link with nothing; the latter have a null
    component_id and are kept.  Repeated rows stay repeated.  The chance to
    miss a pair just at the threshold is about 1 in 100,000, less above it.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(texts.mapInPandas(
        _profiles, "doc_id long, n_shingles long, set_key binary, bits_a long, bits_b long, bands array<long>"),
        "profiles")
    known = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct = known.groupBy("set_key").agg(F.min(F.struct("doc_id", "bits_a", "bits_b", "bands")).alias("first"))
    banded = distinct.select("first.doc_id", "first.bits_a", "first.bits_b", F.explode("first.bands").alias("band"))
    shared = banded.groupBy("band").count().filter("count > 1").select("band")
    members = stored(banded.join(shared, "band"), "buckets")

    candidates = stored(members.select("doc_id").distinct(), "candidates")
    ids = F.broadcast(candidates) if candidates.count() <= BROADCAST_IDS else candidates
    sets = stored(texts.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                  .mapInPandas(_shingle_sets, "doc_id long, items array<long>"), "shingles")

    links = groups = None
    for salt in range(LEADER_ROUNDS + 1):
        now = members.withColumn("component", F.col("doc_id")) if groups is None else \
            members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
                   .withColumn("component", F.coalesce("component", "doc_id"))
        split = now.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        now = stored(now.join(split.select("band"), "band"), "open_buckets")
        if now.isEmpty():
            break
        if salt < LEADER_ROUNDS:
            # Near copies share many buckets; a part of them is enough to find a leader.
            found = _confirmed(_leader_pairs(now.filter(F.pmod("band", F.lit(LEADER_ROUNDS + 1)) == salt), salt), sets, percent)
        else:
            found = _crossing_links(now, sets, percent)
        links = stored(found if links is None else links.unionByName(found), "confirmed")
        groups = connected_components(links)

    result = profiles.select("doc_id", "n_shingles", "set_key") \
        .join(distinct.select("set_key", F.col("first.doc_id").alias("node")), "set_key", "left")
    if groups is not None:
        result = result.join(groups, "node", "left")
    else:
        result = result.withColumn("component", F.lit(None).cast("long"))
    component = F.coalesce("component", "node", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
