"""Stream-stream SLA join on events built here, delivered as files over time."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tradeworks.streaming import approvals


def _write(folder: str, name: str, rows: list[dict], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


def test_breaches_are_emitted_once_the_watermark_passes(spark):
    # made-up approval requests and decisions for the test
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    req_schema = pa.schema([("approval_request_id", pa.int64()), ("approval_document_type", pa.string()),
                            ("approval_document_id", pa.string()), ("requested_at", pa.timestamp("us"))])
    dec_schema = pa.schema([("approval_request_id", pa.int64()), ("decision", pa.string()),
                            ("reviewed_at", pa.timestamp("us"))])
    t0 = dt.datetime(2025, 1, 1)
    h = dt.timedelta(hours=1)
    reqs = [{"approval_request_id": i, "approval_document_type": "PO", "approval_document_id": f"PO25000{i}",
             "requested_at": t0 + i * h} for i in (1, 2, 3)]
    _write(f"{root}/req", "a", reqs, req_schema)
    _write(f"{root}/dec", "a", [{"approval_request_id": 1, "decision": "approved", "reviewed_at": t0 + 5 * h}],
           dec_schema)
    late = {"approval_request_id": 2, "decision": "approved", "reviewed_at": t0 + 60 * h}
    _write(f"{root}/dec", "b", [late], dec_schema)
    _write(f"{root}/req", "b", [{"approval_request_id": 4, "approval_document_type": "PI",
                                 "approval_document_id": "PI250004", "requested_at": t0 + 200 * h}], req_schema)
    requests = spark.readStream.schema(approvals.REQUEST_SCHEMA).option("maxFilesPerTrigger", 1) \
        .parquet(f"{root}/req")
    decisions = spark.readStream.schema(approvals.DECISION_SCHEMA).option("maxFilesPerTrigger", 1) \
        .parquet(f"{root}/dec")
    out = approvals.run_sla(spark, requests, decisions, f"{root}/out", sla_hours=48, delay="0 seconds")
    got = {r.request_id: r.within_sla for r in out.collect()}
    # 1 decided in time; 2 decided after 59 h and 3 never: both breaches; 4 not yet due
    assert got == {1: True, 2: False, 3: False}


def test_requests_without_a_decision_at_the_end_are_reported(spark):
    # made-up events; request 1 has been reported by the stream
    start = dt.datetime(2026, 1, 1)
    requests = spark.createDataFrame([(i, "PO", f"PO{i}", start + dt.timedelta(hours=h)) for i, h in ((1, 0), (2, 1), (3, 99))], approvals.REQUEST_SCHEMA)
    decisions = spark.createDataFrame([(1, "approved", start + dt.timedelta(hours=100))], approvals.DECISION_SCHEMA)
    found = approvals.undecided(requests, decisions, spark.createDataFrame([(1,)], "request_id long")).collect()
    assert {r.request_id: r.within_sla for r in found} == {2: False, 3: None}
