"""Numbering on data that fills many partitions, and parsing of values with odd parts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradeworks.functions.text import email_ok, hs_code_ok
from tradeworks.operators.ordered import sequence_numbers
from tradeworks.plans import ingest, links, quality, staff, workflow


@pytest.mark.parametrize("slices", [8, 200])
def test_numbers_are_complete_and_in_order(spark, slices):
    """A million rows, two thirds in one group, with columns that are no part of the key."""
    rows = spark.range(1_000_000).select(
        F.when(F.col("id") % 3 < 2, 0).otherwise(F.col("id") % 7 + 1).alias("g"),
        F.xxhash64("id").alias("at"), F.repeat(F.lit("x"), 20).alias("extra"), "id")
    numbered = sequence_numbers(rows, ["g"], ["at", "id"], num_slices=slices)
    per_group = numbered.groupBy("g").agg(F.count("*").alias("n"), F.min("seq").alias("low"), F.max("seq").alias("high"),
                                          F.count_distinct("seq").alias("different"),
                                          F.corr(F.col("seq").cast("double"), F.col("at").cast("double")).alias("order"))
    found = per_group.collect()
    assert len(found) == 8
    assert all(r["low"] == 1 and r["n"] == r["high"] == r["different"] for r in found)
    assert all(r["order"] > 0.99 for r in found)


def test_odd_elements_keep_the_rest_of_an_array(spark):
    odd = '[{"id":"A","type":"PO","status":"open","amount":"2","quantity":"2","grossWeight":"3"},7,"x",null]'
    one = spark.createDataFrame([(1, odd)], "po_id long, doc string")
    po = one.select("po_id", F.col("doc").alias("po_linked_documents"), F.col("doc").alias("po_items_snapshot"))
    other = one.limit(0)
    edges = links.link_edges(po, other.select(F.col("po_id").alias("ci_id"), F.col("doc").alias("ci_linked_documents")),
                             other.select(F.col("po_id").alias("pl_id"), F.col("doc").alias("pl_linked_documents")))
    assert [(r["pos"], r["link_id"]) for r in edges.orderBy("pos").collect()] == [(0, "A"), (1, None), (2, None), (3, None)]
    drift = quality.line_drift(po, spark.createDataFrame([], "po_id long, po_item_amount decimal(15,2)")).first()
    assert (drift["snap_n"], float(drift["snap_amount"])) == (4, 2.0)
    gross = quality.snapshot_gross(one.select(F.col("po_id").alias("pl_id"), F.col("doc").alias("pl_items_snapshot"),
                                              F.lit(None).cast("decimal(38,2)").alias("pl_gross_weight"))).first()
    assert float(gross["snap_gross"]) == 6.0
    history = one.select("po_id", F.lit('[{"status":"draft"},7,{"status":"draft"}]').alias("po_revision_history"))
    assert {r["step"] for r in quality.transition_audit(history).collect()} == {2, 3}


def test_a_trailing_line_break_is_no_valid_address_or_code(spark):
    row = spark.createDataFrame([("a@b.example\n", "8471.30\n", "a@b.example", "8471.30")], "e string, h string, e2 string, h2 string")
    assert list(row.select(email_ok("e"), hs_code_ok("h"), email_ok("e2"), hs_code_ok("h2")).first()) == [False, False, True, True]


def test_refused_resends_do_not_extend_the_wait(spark):
    start = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame([(i, 1, start + dt.timedelta(minutes=6 * i)) for i in range(5)],
                                     "request_id long, outbox_id long, requested_at timestamp_ntz")
    outbox = spark.createDataFrame([(1, "MAIL", "FAILED", "D", "P", 3, 3, None, None, None, start, start)],
                                   "outbox_id long, event_type string, status string, document_code string, po_code string, "
                                   "attempts int, max_attempts int, next_attempt_at timestamp_ntz, processed_at timestamp_ntz, "
                                   "error_message string, created_at timestamp_ntz, updated_at timestamp_ntz")
    found = workflow.guard_resends(requests, outbox).orderBy("request_id").collect()
    assert [r["accepted"] for r in found] == [True, False, True, False, True]


def test_staff_follow_replaced_tables(spark, tiny, tmp_path):
    """The same folder first holds the whole staff, then a part of it."""
    whole = spark.read.parquet(f"{tiny}/users.parquet")
    everyone = {r["staff_id"] for r in staff.approvers(spark, tiny).collect()}
    for users, want in ((whole, everyone), (whole.filter("user_id % 2 = 1"), {i for i in everyone if i % 2})):
        users.write.mode("overwrite").parquet(f"{tmp_path}/users.parquet")
        assert {r["staff_id"] for r in staff.approvers(spark, str(tmp_path)).collect()} == want != set()


def test_ingest_restarts_after_a_stop_while_recording_progress(spark, tiny, tmp_path):
    """A stopped write leaves a folder with temporary files only."""
    (tmp_path / "progress/po_lines.parquet/attempt-0/_temporary/0").mkdir(parents=True)
    first = sorted(ingest.typed_ingest(spark, tiny, str(tmp_path)).collect())
    assert len(first) == 12 and sorted(ingest.typed_ingest(spark, tiny, str(tmp_path)).collect()) == first
