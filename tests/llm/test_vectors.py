"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from tradeworks.llm import embedding_dedup
from tradeworks.llm.embedding_dedup import similar_vectors


@pytest.mark.parametrize("block_rows", [1_500, 7])
def test_links_match_brute_force(spark, monkeypatch, block_rows):
    """With small blocks the vectors fall into 12 cells of several blocks each."""
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 16))
    near = base[draw.integers(0, 40, 300)] + draw.normal(size=(300, 16)) * 0.12
    labels = draw.integers(0, 3, 340).tolist()
    vectors = [*base.tolist(), *near.tolist()]
    vectors[50] = vectors[49]
    labels[50] = labels[49]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] + [1.0] * 15, 1), (904, vectors[0], None), (905, [1.0], 1)]
    rows = [*((i, v, int(n)) for i, (v, n) in enumerate(zip(vectors, labels))), *odd]
    found = {r["vec_id"]: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & np.equal.outer(labels, labels)
    assert [found[i]["n_links"] for i in range(340)] == (linked.sum(1) - 1).tolist()
    group = np.arange(340)
    while (lower := np.array([group[row].min() for row in linked]) ).tolist() != group.tolist():
        group = lower
    assert [found[i]["component_id"] for i in range(340)] == group.tolist()
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _, _ in odd)
