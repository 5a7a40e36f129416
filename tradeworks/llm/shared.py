"""Helpers that several corpus operators share: word shingles and stored intermediate tables."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tradeworks.session import run_dir

_STEP = np.uint64(0x9E3779B97F4A7C15)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table on shared storage and read it back.

    Cuts the lineage: a lost executor costs a re-read of files, not the work
    that made them.  The table's real size is then known to the planner, which
    broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"corpus/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int = 5) -> np.ndarray:
    """Distinct 64-bit hashes of the text's word ``width``-grams, ascending.

    A-Z are lower-cased; words are runs without ASCII white space.  A text with
    fewer words than ``width`` is one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        grams = grams * _STEP + hashes[i:i + n]
    return np.unique(mix(grams))
