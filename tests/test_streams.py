"""Streams over the outbox log: several micro-batches and a restart give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.plans import outbox as O
from tradeworks.sources import load
from tradeworks.streaming.outbox import state_table


def _split_log(root: str, parts: int) -> tuple[str, list]:
    """Copy the outbox log into ``parts`` files, later files holding later rows."""
    table = pq.read_table(f"{root}/mail_outbox.parquet")
    size = -(-table.num_rows // parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]
    return tempfile.mkdtemp(prefix="run-", dir="/tmp"), chunks


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_final_state_survives_restart(spark):
    root = data_dir("sf0.01")
    stream_root, chunks = _split_log(root, 4)
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{stream_root}/mail_outbox.parquet"
    _mk(folder)
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (i, i))  # files are read in order of their times
    O.outbox_final_state(spark, stream_root, out_dir=out, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (i, i))
    got = O.outbox_final_state(spark, stream_root, out_dir=out, max_files_per_trigger=1)
    want = O.final_states(load(spark, root, "mail_outbox")).select(*got.columns)
    assert _rows(got, got.columns) == _rows(want, got.columns)
    # Every merge leaves one row for each entry seen so far, also after the restart.
    table = state_table(spark, f"{out}/tables/outbox_state/state", "outbox_id")
    for n, version in enumerate(table.versions()):
        ids = [r[0] for r in table.read("outbox_id long", version=version).collect()]
        assert sorted(ids) == sorted({i for c in chunks[:n + 1] for i in c["outbox_id"].to_pylist()})
    assert table.versions() == [0, 1, 2, 3]


def test_failure_rate_stream_equals_batch(spark):
    root = data_dir("odd")
    stream_root, chunks = _split_log(root, 3)
    folder = f"{stream_root}/mail_outbox.parquet"
    _mk(folder)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
    got = O.outbox_failure_rate(spark, stream_root, max_files_per_trigger=1)
    want = O.with_rate(O.hourly_failures(load(spark, root, "mail_outbox")))
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_failure_rate_keeps_hours_by_year(spark, tmp_path):
    # made-up log: the second file has a repeat, a late failure, rows without attempts or time, and an hour of the next year
    old, new = dt.datetime(2024, 12, 31, 23, 5), dt.datetime(2025, 1, 1, 0, 30)
    files = [[(1, 1, None, old), (1, 1, None, old), (2, 0, None, old), (3, 2, "refused", old - dt.timedelta(days=40))],
             [(1, 1, None, old), (None, 1, "refused", old), (4, None, "refused", old), (5, 1, None, None), (6, 1, None, new)]]
    for rows in files:
        log = spark.createDataFrame(rows, "outbox_id long, attempts int, error_message string, updated_at timestamp_ntz")
        log.coalesce(1).write.mode("append").parquet(f"{tmp_path}/mail_outbox.parquet")
    got = O.outbox_failure_rate(spark, str(tmp_path), f"{tmp_path}/out", max_files_per_trigger=1)
    assert _rows(got, got.columns) == [(dt.datetime(2024, 11, 21, 23), 1, 1, 1.0, True), (dt.datetime(2024, 12, 31, 23), 2, 1, 0.5, True),
                                       (dt.datetime(2025, 1, 1), 1, 0, 0.0, False)]
    assert set(state_table(spark, f"{tmp_path}/out/tables/hourly_by_year/state", "window_start").folders()) == {2024, 2025}
    # Repeats are looked for among rows with attempts only, so the stream remembers no others.
    checkpoint = f"{tmp_path}/out/checkpoint/hourly_by_year"
    (dedupe,) = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'dedupe'").select("operatorId").collect()
    seen = spark.read.format("statestore").option("operatorId", dedupe[0]).load(checkpoint)
    assert [r[0] for r in seen.select("key.attempts").orderBy("attempts").collect()] == [1, 1, 1, 1, 2]


def test_dedupe_stream_equals_batch(spark):
    root = data_dir("odd")
    stream_root, chunks = _split_log(root, 3)
    folder = f"{stream_root}/mail_outbox.parquet"
    _mk(folder)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
    got = O.outbox_dedupe(spark, stream_root, max_files_per_trigger=1)
    want = O.duplicate_pairs(O.earliest_versions(load(spark, root, "mail_outbox")))
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_ready_rows_keep_queue_order(spark):
    root = data_dir("sf0.01")
    rows = O.outbox_ready(spark, root).collect()
    keys = [(r.next_attempt_at, r.created_at, r.outbox_id) for r in rows]
    assert rows and keys == sorted(keys)


def _mk(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)


def test_notification_stream_equals_batch_feed(spark):
    from tradeworks.plans import alerts
    from tradeworks.streaming.notifications import notification_feed_stream
    root = data_dir("odd")
    got = notification_feed_stream(spark, root).select("kind", "source_id", "recipient_id", "event_date")
    ar, co = load(spark, root, "approval_requests"), load(spark, root, "collections")
    want = alerts.feed(ar, co)
    assert _rows(got, got.columns) == _rows(want, got.columns)


def test_typed_ingest_restart_skips_finished_tables(spark):
    from tradeworks.plans import ingest
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = ingest.typed_ingest(spark, root, out_dir=out)
    again = ingest.typed_ingest(spark, root, out_dir=out)
    assert _rows(first, first.columns) == _rows(again, again.columns)
    clean = ingest.clean_table(spark, out, "mail_outbox")
    counts = {r.table_name: r for r in first.collect()}
    assert clean.count() == counts["mail_outbox"].n_clean
    assert all(r.n_read == r.n_clean + r.n_quarantined for r in counts.values())


def test_ready_queue_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    stream_root, chunks = _split_log(root, 3)
    folder = f"{stream_root}/mail_outbox.parquet"
    _mk(folder)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
    got = O.outbox_ready_stream(spark, stream_root, max_files_per_trigger=1).collect()
    want = O.outbox_ready(spark, root).collect()
    assert got == want and len(got) > 0


def test_late_rows_stream_equals_batch(spark):
    from tradeworks.sources import read_stream
    from tradeworks.streaming import late
    root = data_dir("sf0.01")
    stream_root, chunks = _split_log(root, 3)
    folder = f"{stream_root}/mail_outbox.parquet"
    _mk(folder)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{folder}/part-{i}.parquet")
    got = late.run_late_rows(spark, read_stream(spark, stream_root, "mail_outbox", 1),
                             tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    batch = O.late_arrivals(O.with_arrival(spark.read.schema(load(spark, root, "mail_outbox").schema)
                                           .parquet(folder)))
    cols = ["outbox_id", "updated_at", "newest_seen", "late_by_us"]
    assert _rows(got, cols) == _rows(batch, cols) and got.count() > 0


def test_late_rows_are_found_over_micro_batches_without_python(spark):
    """Made-up entries: 1 is late after an earlier micro-batch, 2 within its own, 3 never."""
    from tradeworks.streaming import late
    day = [dt.datetime(2026, 1, d) for d in range(1, 10)]
    newest = spark.createDataFrame([(1, day[5]), (3, day[1])], "outbox_id long, updated_at timestamp_ntz")
    rows = [(1, " sent", 1, day[4], day[8], "a", 0), (2, "PENDING", 1, day[3], day[8], "a", 1), (2, "PENDING", 0, day[2], day[8], "a", 2),
            (3, "SENT", 1, day[2], day[8], "a", 3), (1, "SENT", 2, day[6], day[8], "b", 0), (1, "SENT", 2, day[5], day[8], "b", 1)]
    arrived = spark.createDataFrame(rows, "outbox_id long, status string, attempts int, updated_at timestamp_ntz, "
                                          "file_time timestamp, file_path string, arrival_row long")
    found = late.late_rows(arrived, newest)
    assert _rows(found, ["outbox_id", "updated_at", "newest_seen"]) == [(1, day[4], day[5]), (1, day[5], day[6]), (2, day[2], day[3])]
    assert "Pandas" not in found._jdf.queryExecution().toString()  # a Python call for each entry takes too long


def test_status_events_are_checked_over_micro_batches(spark):
    """Made-up events of three documents in two files; a task takes many documents."""
    from tradeworks.streaming import status
    feed, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    steps = [[(1, 1, "draft"), (1, 3, "deleted"), (2, 1, "confirmed"), (2, 2, "draft")],
             [(1, 2, "confirmed"), (2, 3, "confirmed"), (3, 1, "draft"), (3, 2, None), (3, 3, "confirmed")]]
    for events in steps:
        spark.createDataFrame([(d, s, to, to, "t") for d, s, to in events], status.EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        found = status.run_validation(spark, spark.readStream.schema(status.EVENT_SCHEMA).parquet(feed), out)
    got = sorted(((r.doc_id, r.step, r.from_status, r.reason) for r in found.collect()), key=lambda r: r[:2])
    assert got == [(1, 1, None, None), (1, 2, "deleted", "late_or_repeat"), (1, 3, "draft", None), (2, 1, None, "must_start_draft"),
                   (2, 2, None, None), (2, 3, "draft", None), (3, 1, None, None), (3, 2, "draft", "unknown_status"), (3, 3, "draft", None)]
