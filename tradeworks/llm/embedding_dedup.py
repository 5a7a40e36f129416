"""Near-duplicate vectors: spherical k-means cells, blocked cosine products, one row kept per group.

Equal vectors of a label collapse to one with a weight first.  Directions are
then assigned to the nearest of k centroids, and a vector near the border of
its cell visits the cells next to it.  Cosines are computed between blocks of
one cell, so the largest task holds two blocks however full a cell is.  A task
returns link counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeworks.llm.components import connected_components
from tradeworks.llm.shared import stored

#: Vectors that centroids are fitted on, drawn by hash from all.
SAMPLE = 20_000
MOST_CELLS = 4_096
BLOCK_ROWS = 1_500
#: A vector also visits cells whose centroid is nearly as close (difference of cosines).  Links at 0.98
#: turn a vector by 11 degrees, which moves this difference by about 0.03 in 64 dimensions.
BORDER = 0.12


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on unit rows; empty cells keep their centroid."""
    centroids = sample[np.random.default_rng(7).permutation(len(sample))[:k]].copy()
    for _ in range(rounds):
        cell = np.concatenate([np.argmax(part @ centroids.T, 1) for part in np.array_split(sample, 1 + len(sample) // 2000)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, cell, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centroids)
    return centroids


def _visits(rows: pd.DataFrame, cells: int) -> np.ndarray:
    """Which of the first ``cells`` cells each row visits."""
    visits = np.zeros((len(rows), cells), bool)
    for i, visited in enumerate(rows["visits"]):
        visits[i, [c for c in visited if c < cells]] = True
    return visits


def _counted(near: np.ndarray, x: pd.DataFrame, y: pd.DataFrame, cell: int) -> np.ndarray:
    """The links of ``near`` that are counted in ``cell``.

    A link between two cells is met in both if each vector visits the other's
    cell; then the lower cell counts it for both vectors.
    """
    x_home, y_home = x["home"].to_numpy(), y["home"].to_numpy()
    i, j = np.nonzero(near & ~np.logical_and.outer(x_home == cell, y_home == cell))
    here = x_home[i] == cell
    elsewhere = np.where(here, y_home[j], x_home[i])
    lower = elsewhere < cell
    i, j, here, elsewhere = i[lower], j[lower], here[lower], elsewhere[lower]
    met_there = np.where(here, _visits(x, cell)[i, elsewhere], _visits(y, cell)[j, elsewhere])
    counted = near.copy()
    counted[i, j] = ~met_there
    return counted


def _linked(x: pd.DataFrame, y: pd.DataFrame, cell: int, same: bool, least: float) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
    """Link counts of the rows of either block, and links that span what is connected."""
    near = np.stack(x["unit"]) @ np.stack(y["unit"]).T >= least
    near &= np.logical_or.outer(x["home"].values == cell, y["home"].values == cell)
    if same:
        np.fill_diagonal(near, False)
    counted = _counted(near, x, y, cell)
    counts = [pd.DataFrame({"vec_id": x["vec_id"], "links": counted @ y["weight"].values})]
    if not same:
        counts.append(pd.DataFrame({"vec_id": y["vec_id"], "links": x["weight"].values @ counted}))
    xs, ys, links = x["vec_id"].values, y["vec_id"].values, []
    fresh_x, fresh_y = near.any(1), near.any(0)
    for start in np.flatnonzero(fresh_x):
        todo = [(True, start)] if fresh_x[start] else []
        fresh_x[start] = False
        while todo:
            from_x, i = todo.pop()
            if from_x:
                found = np.flatnonzero(near[i] & fresh_y)
                fresh_y[found] = False
                links += [(int(xs[i]), int(ys[j])) for j in found]
            else:
                found = np.flatnonzero(near[:, i] & fresh_x)
                fresh_x[found] = False
                links += [(int(ys[i]), int(xs[j])) for j in found]
            todo += [(not from_x, j) for j in found]
    return pd.concat(counts), links


def similar_vectors(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Group vectors of one label whose cosine is ``least_cosine`` or more.

    Takes vec_id (long), embedding (array of floats) and label; other columns
    are ignored.  Returns one row per input row: vec_id, n_links (other vectors
    linked directly), component_id (smallest vec_id of the group) and kept.
    Vectors without label, direction or vec_id, or with null or non-finite
    components, link with nothing, and so do vectors of different length.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) \
        & F.coalesce(F.exists("embedding", lambda v: v != 0), F.lit(False))
    keyed = stored(rows.withColumn("vector_key", F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), "embedding"), 256)))
                       .withColumn("usable", usable), "vectors")
    distinct = keyed.filter("usable").groupBy("vector_key") \
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"),
             F.first("label").alias("label"), F.first("embedding").alias("embedding"))

    @F.pandas_udf("array<double>")
    def to_unit(vectors: pd.Series) -> pd.Series:
        scaled = [np.asarray(v) / np.abs(v).max() for v in vectors]
        return pd.Series([v / math.sqrt(v @ v) for v in scaled])

    units = stored(distinct.select("vector_key", "vec_id", "weight", "label", F.size("embedding").alias("width"),
                                   to_unit("embedding").alias("unit")), "directions")
    centroids = {}
    for width, n in units.groupBy("width").count().collect():  # one row per vector length
        sample = units.filter(F.col("width") == width).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("unit").toPandas()
        k = min(MOST_CELLS, len(sample), 1 + n // (4 * BLOCK_ROWS))
        centroids[width] = fit_centroids(np.stack(sample["unit"]), k)

    @F.pandas_udf("home int, visits array<int>")
    def cells(vectors: pd.Series) -> pd.DataFrame:
        homes, visits = [], []
        for v in vectors:
            cosines = centroids[len(v)] @ v
            homes.append(int(np.argmax(cosines)))
            visits.append(np.flatnonzero(cosines >= cosines[homes[-1]] - BORDER).tolist())
        return pd.DataFrame({"home": homes, "visits": visits})

    cell = ["label", "width", "cell"]
    placed = stored(units.withColumn("place", cells("unit"))
                    .select("vec_id", "weight", "unit", "label", "width", "place.home", "place.visits", F.explode("place.visits").alias("cell")), "cells")
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    dealt = placed.join(blocks, cell).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))) \
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        x, y = group[group["block"] == low], group[group["block"] == high]
        if not len(x) or not len(y):
            return pd.DataFrame({"vec_id": [], "near": [], "links": []})
        counts, links = _linked(x, y, int(group["cell"].iloc[0]), low == high, least_cosine)
        counts["near"] = None
        return pd.concat([counts[counts["links"] > 0],
                          pd.DataFrame(links, columns=["vec_id", "near"]).assign(links=0)]).astype(
            {"vec_id": "Int64", "near": "Int64", "links": "Int64"})[["vec_id", "near", "links"]]

    found = stored(dealt.select(*cell, "low", "high", "block", "vec_id", "weight", "home", "visits", "unit")
                   .groupBy(*cell, "low", "high").applyInPandas(compare, "vec_id long, near long, links long"), "links")
    groups = connected_components(found.filter("near IS NOT NULL").select(F.col("vec_id").alias("node"), "near"))
    counts = found.filter("near IS NULL").groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = units.select("vector_key", F.col("vec_id").alias("node"), "weight") \
        .join(groups, "node", "left").join(counts.withColumnRenamed("vec_id", "node"), "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    return keyed.select("vec_id", "vector_key").join(classes, "vector_key", "left") \
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).cast("long").alias("n_links"),
                component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
