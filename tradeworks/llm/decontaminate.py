"""Finds benchmark items inside training documents: MinHash containment search, then an exact check.

An item of forty words in a document of ten thousand has almost no overlap by
union, so the search asks how much of the item a document contains.  An item's
sketch is its smallest shingle hashes.  Items are partitioned by size, because
a short item needs a larger share of its shingles for a sketch of the same
strength; document shingles above every partition's bound are dropped before
the join.  Documents that hold enough of a sketch are compared with the item's
full shingle set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.shared import stored

#: Shingle hashes in an item's sketch.  A document with three quarters of an item holds 12 of 16 on
#: average, and fewer than 4 about once in 200,000 cases.
SKETCH = 16
NEEDED_SHARE = 0.25


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _grams(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words; none if there are fewer words."""
    # Binding the words to a lambda variable computes them once.
    return F.transform(F.array(words), lambda ws: F.transform(
        F.slice(ws, 1, F.greatest(F.size(ws) - (width - 1), F.lit(0))),
        lambda word, i: F.xxhash64(word, *[F.get(ws, i + k) for k in range(1, width)])))[0]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Pairs of a document and an item of which it contains ``percent`` of the word shingles or more.

    Takes documents (doc_id, text) and benchmark (item_id, text); other columns
    are ignored.  Returns doc_id, item_id, n_common, n_item and containment,
    one row per pair.  An item with fewer words than ``width`` is one shingle
    of all its words; items without words match nothing.  Rows without doc_id
    or item_id are left out, and rows that share an id count as one text.
    """
    items = benchmark.filter("item_id IS NOT NULL").select("item_id", _words("text").alias("words"))
    items = stored(items.select("item_id", "words", F.least(F.size("words"), F.lit(width)).alias("width"))
                   .filter("width > 0"), "items")
    widths = [r["width"] for r in items.select("width").distinct().collect()]  # at most ``width`` values
    if not widths:
        return documents.sparkSession.createDataFrame(
            [], documents.select("doc_id").schema.add("item_id", benchmark.schema["item_id"].dataType)
            .add("n_common", "long").add("n_item", "long").add("containment", "double"))

    by_width = F.coalesce(*[F.when(F.col("width") == w, _grams(F.col("words"), w)) for w in widths])
    grams = items.select("item_id", F.explode(by_width).alias("gram")).distinct()
    sets = grams.groupBy("item_id").agg(F.array_sort(F.collect_set("gram")).alias("grams"))
    sets = stored(sets.withColumn("n_item", F.size("grams").cast("long"))
                  .withColumn("size_class", F.ceil(F.log2("n_item")))
                  .withColumn("sketch", F.slice("grams", 1, SKETCH)), "item_sets")
    bounds = sets.groupBy("size_class").agg(F.max(F.element_at("sketch", -1)).alias("bound"))
    bound = bounds.agg(F.max("bound")).first()[0]

    def document_grams(rows: DataFrame) -> DataFrame:
        found = F.flatten(F.transform(F.array(_words("text")), lambda ws: F.concat(*[_grams(ws, w) for w in widths]))) \
            if len(widths) > 1 else _grams(_words("text"), widths[0])
        return rows.filter("doc_id IS NOT NULL").select("doc_id", F.explode(found).alias("gram"))

    sketches = stored(sets.select("item_id", F.size("sketch").alias("n_sketch"), F.explode("sketch").alias("gram")), "sketches")
    candidates = document_grams(documents).filter(F.col("gram") <= bound).join(sketches, "gram") \
        .groupBy("doc_id", "item_id", "n_sketch").agg(F.count_distinct("gram").alias("hits")) \
        .filter(F.col("hits") >= F.col("n_sketch") * NEEDED_SHARE)
    candidates = stored(candidates.select("doc_id", "item_id"), "candidates")

    suspects = documents.select("doc_id", "text").join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    full = stored(sets.select("item_id", "n_item", F.explode("grams").alias("gram")), "item_grams")
    return document_grams(suspects).join(full, "gram").join(candidates, ["doc_id", "item_id"], "left_semi") \
        .groupBy("doc_id", "item_id", "n_item").agg(F.count_distinct("gram").alias("n_common")) \
        .filter(F.col("n_common") * 100 >= F.col("n_item") * percent) \
        .select("doc_id", "item_id", "n_common", "n_item", (F.col("n_common") / F.col("n_item")).alias("containment"))
