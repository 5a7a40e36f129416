"""Approximate queries against exact answers computed the slow way."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.plans import rollups
from tradeworks.plans.common import tables


def test_clients_per_item_within_five_percent(spark):
    root = data_dir("sf0.01")
    po, lines = tables(spark, root, "purchase_orders", "po_lines")
    est = {r.item_id: r.approx_clients for r in rollups.approx_clients_per_item(spark, root).collect()}
    exact = {r.item_id: r.n for r in lines.filter(F.col("item_id").isNotNull()).join(po, "po_id")
             .groupBy("item_id").agg(F.count_distinct("client_id").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(est[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact) and min(est.values()) >= 1


def test_clients_per_item_makes_sketches_where_items_are_apart(spark):
    """Made-up orders: no task holds a sketch for every item, which takes memory in proportion to all items."""
    po = spark.range(2_000).selectExpr("id AS po_id", "id AS client_id")
    lines = spark.range(2_000).selectExpr("id % 100 AS item_id", "id AS po_id")
    found = rollups.clients_per_item(po, lines)
    assert all(abs(r.approx_clients - 20) <= 1 for r in found.collect()) and found.count() == 100
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")  # the last step comes first
    assert plan.index("partial_approx_count_distinct") < plan.index("Exchange hashpartitioning(item_id")


def test_turnaround_quantiles_rank_within_one_percent(spark):
    root = data_dir("sf0.01")
    (ar,) = tables(spark, root, "approval_requests")
    hours = {}
    for r in rollups._approval_keyed(ar).filter("__timed").select("doc_type", "__h").collect():
        hours.setdefault(r.doc_type, []).append(r["__h"])
    for row in rollups.approx_turnaround_quantiles(spark, root).collect():
        values = sorted(hours[row.doc_type])
        n = len(values)
        assert row.n_timed == n
        for q, got in ((0.5, row.p50_hours), (0.95, row.p95_hours)):
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            assert got in values
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
