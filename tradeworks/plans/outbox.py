"""Mail outbox jobs: ready queue, final delivery state, duplicates, failure rate, late rows.

The outbox table is a change log of the worker's queue.  The current version
of an entry is its greatest (updated_at, attempts, status rank) version;
exact repeats are one version.  The same folding aggregates serve the batch
jobs here and the streams in ``tradeworks.streaming.outbox``, so a stream's
final result equals the batch result over the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.operators import first_per_group, sequence_numbers
from tradeworks.plans.common import tables
from tradeworks.session import run_dir
from tradeworks.sources.tables import read_stream
from tradeworks.streaming.late import run_late_rows
from tradeworks.streaming.outbox import fold_versions, run_to_table


def _status() -> F.Column:
    return F.upper(F.trim("status"))


# ---------------------------------------------------------------- ready queue

def ready_from_state(current: DataFrame, as_of) -> DataFrame:
    """Ready entries among current versions: PENDING, attempts left, due at ``as_of``."""
    ready = current.filter((_status() == "PENDING") & (F.col("attempts") < F.col("max_attempts"))
                           & (F.col("next_attempt_at") <= as_of))
    return ready.select("outbox_id", "event_type", "document_code", "attempts", "next_attempt_at",
                        "created_at") \
                .orderBy("next_attempt_at", "created_at", "outbox_id")


def _due(outbox: DataFrame, as_of: dt.datetime | None):
    return F.lit(as_of).cast("timestamp_ntz") if as_of is not None else \
        outbox.select(F.max("updated_at")).scalar()


def ready_rows(outbox: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Current versions that are PENDING, have attempts left and are due at ``as_of``.

    ``as_of`` defaults to the newest updated_at in the log (the log's own "now").
    """
    return ready_from_state(final_states(outbox), _due(outbox, as_of))


def outbox_ready_stream(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                        out_dir: str | None = None, max_files_per_trigger: int | None = None
                        ) -> DataFrame:
    """The ready queue from the streamed current-state table (same result as the batch job)."""
    run = run_dir(spark, "outbox_ready", out_dir)
    stream = read_stream(spark, root, "mail_outbox", max_files_per_trigger)
    current = run_to_table(fold_versions(stream), f"{run}/tables/outbox_state", f"{run}/checkpoint", "outbox_id")
    (outbox,) = tables(spark, root, "mail_outbox")
    return ready_from_state(current, _due(outbox, as_of))


def outbox_ready(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Outbox entries ready to send at ``as_of``, in queue order."""
    (outbox,) = tables(spark, root, "mail_outbox")
    return ready_rows(outbox, as_of)


_RANK_SQL = ("CASE upper(trim(status)) WHEN 'SENT' THEN 3 WHEN 'FAILED' THEN 2 "
             "WHEN 'PENDING' THEN 1 ELSE 0 END")
# version order, newest first; after the ranking fields every column breaks ties, NULL lowest
_ORDER_SQL = ("updated_at DESC, attempts DESC, rk DESC, created_at DESC, next_attempt_at DESC, "
              "processed_at DESC NULLS LAST, error_message DESC NULLS LAST, "
              "event_type DESC NULLS LAST, status DESC NULLS LAST, document_code DESC NULLS LAST, "
              "po_code DESC NULLS LAST, max_attempts DESC NULLS LAST")
CURRENT_OUTBOX_SQL = f"""
WITH r AS (SELECT *, {_RANK_SQL} rk FROM (SELECT DISTINCT * FROM mail_outbox)),
o AS (SELECT *, row_number() OVER (PARTITION BY outbox_id ORDER BY {_ORDER_SQL}) rn,
             count(*) OVER (PARTITION BY outbox_id) nv FROM r),
e AS (SELECT outbox_id, error_message,
             row_number() OVER (PARTITION BY outbox_id ORDER BY {_ORDER_SQL}) rn
      FROM r WHERE error_message IS NOT NULL)
SELECT o.*, e.error_message last_error FROM o LEFT JOIN e ON e.outbox_id = o.outbox_id AND e.rn = 1
WHERE o.rn = 1
"""

OUTBOX_READY_SQL = f"""
SELECT outbox_id, event_type, document_code, attempts, next_attempt_at, created_at
FROM ({CURRENT_OUTBOX_SQL}) c
WHERE upper(trim(status)) = 'PENDING' AND attempts < max_attempts
  AND next_attempt_at <= (SELECT max(updated_at) FROM mail_outbox)
ORDER BY next_attempt_at, created_at, outbox_id
"""


# ---------------------------------------------------------------- final state (stream)

FINAL_STATE_COLUMNS = ("outbox_id", "status", "attempts", "max_attempts", "state", "n_versions",
                       "last_error", "processed_at")


def outbox_final_state(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Final delivery state per outbox entry, computed by a restartable stream.

    Rerunning with the same ``out_dir`` resumes from the checkpoint: only
    new files of the log are read and state is restored, not rebuilt.
    """
    run = run_dir(spark, "outbox_final_state", out_dir)
    stream = read_stream(spark, root, "mail_outbox", max_files_per_trigger)
    return run_to_table(fold_versions(stream), f"{run}/tables/outbox_state", f"{run}/checkpoint", "outbox_id") \
        .select(*FINAL_STATE_COLUMNS)


def final_states(outbox: DataFrame) -> DataFrame:
    """The same final state computed as one batch aggregation.

    Hash-partitioning the log by outbox_id first lets both the exact-repeat
    removal and the per-entry fold run on that one shuffle.
    """
    return fold_versions(outbox.repartition("outbox_id"))


_STATE_SQL = ("CASE WHEN upper(trim(status)) = 'SENT' THEN 'sent' WHEN upper(trim(status)) = 'FAILED' "
              "OR attempts >= max_attempts THEN 'failed' ELSE 'open' END")

OUTBOX_FINAL_STATE_SQL = f"""
SELECT outbox_id, upper(trim(status)) status, attempts, max_attempts, {_STATE_SQL} state,
  nv::BIGINT n_versions, last_error, processed_at FROM ({CURRENT_OUTBOX_SQL}) c
"""


def resendable(outbox: DataFrame) -> DataFrame:
    return final_states(outbox).filter(F.col("state") == "failed").select(
        "outbox_id", "event_type", "document_code", "attempts", "last_error")


def resend_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Entries that may be resent by hand: only those whose delivery failed for good."""
    (outbox,) = tables(spark, root, "mail_outbox")
    return resendable(outbox)


RESEND_ELIGIBILITY_SQL = f"""
SELECT outbox_id, event_type, document_code, attempts, last_error FROM ({CURRENT_OUTBOX_SQL}) c
WHERE {_STATE_SQL} = 'failed'
"""


def queue_positions(outbox: DataFrame) -> DataFrame:
    current = final_states(outbox).select("outbox_id", "status", "next_attempt_at", "created_at")
    # global numbering, range-partitioned on the queue order instead of one sorted partition
    numbered = sequence_numbers(current, [], ["status", "next_attempt_at", "created_at",
                                              "outbox_id"], name="queue_pos")
    return numbered.select("outbox_id", "status", "next_attempt_at", "queue_pos")


def outbox_queue_order(spark: SparkSession, root: str) -> DataFrame:
    """Position of every current outbox entry in the worker's queue order."""
    (outbox,) = tables(spark, root, "mail_outbox")
    return queue_positions(outbox)


OUTBOX_QUEUE_ORDER_SQL = f"""
SELECT outbox_id, upper(trim(status)) status, next_attempt_at,
  row_number() OVER (ORDER BY upper(trim(status)), next_attempt_at, created_at, outbox_id)::BIGINT queue_pos
FROM ({CURRENT_OUTBOX_SQL}) c
"""


# ---------------------------------------------------------------- duplicates (stream)

def earliest_versions(outbox: DataFrame) -> DataFrame:
    """Per outbox_id, event_type, document_code and created_at of its earliest version."""
    return first_per_group(outbox, ["outbox_id"],
                           ["updated_at", "attempts", "created_at", "event_type", "document_code"],
                           ["event_type", "document_code", "created_at"])


def duplicate_pairs(first: DataFrame) -> DataFrame:
    return first.groupBy("event_type", "document_code").agg(
        F.min(F.struct("created_at", "outbox_id")).alias("__kept"),
        F.count(F.lit(1)).alias("n_outbox_ids")) \
        .filter(F.col("n_outbox_ids") >= 2) \
        .select("event_type", "document_code", F.col("__kept.outbox_id").alias("kept_outbox_id"),
                "n_outbox_ids")


def outbox_dedupe(spark: SparkSession, root: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """(event_type, document_code) pairs queued under several outbox entries; keep the first.

    The stream keeps each entry's earliest version in state; the pair
    rollup then runs over that per-entry table, which is far smaller than
    the log.
    """
    run = run_dir(spark, "outbox_dedupe", out_dir)
    stream = read_stream(spark, root, "mail_outbox", max_files_per_trigger)
    return duplicate_pairs(run_to_table(earliest_versions(stream), f"{run}/tables/first_versions", f"{run}/checkpoint", "outbox_id"))


OUTBOX_DEDUPE_SQL = """
WITH f AS (SELECT outbox_id, event_type, document_code, created_at, row_number() OVER (
             PARTITION BY outbox_id ORDER BY updated_at, attempts, created_at, event_type, document_code) rn
           FROM mail_outbox)
SELECT event_type, document_code, arg_min(outbox_id, (created_at, outbox_id)) kept_outbox_id,
  count(*)::BIGINT n_outbox_ids FROM f WHERE rn = 1 GROUP BY 1, 2 HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- failure rate (stream)

TARGET_FAILURE_RATE = 0.001


def hourly_failures(outbox: DataFrame) -> DataFrame:
    """Hourly results and failures of distinct attempt rows (works on a stream too)."""
    # A stream does not move the filter ahead of the repeats' removal, which keeps every row it gets.
    results = outbox.filter(F.col("attempts") >= 1).dropDuplicates()
    return results.groupBy(F.window("updated_at", "1 hour").alias("__w")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count(F.when(F.col("error_message").isNotNull(), 1)).alias("n_failures")) \
        .select(F.col("__w.start").alias("window_start"), "n_results", "n_failures")


def with_rate(df: DataFrame) -> DataFrame:
    rate = F.col("n_failures").cast("double") / F.col("n_results").cast("double")
    return df.select("window_start", F.col("n_results").cast("bigint").alias("n_results"),
                     F.col("n_failures").cast("bigint").alias("n_failures"),
                     rate.alias("failure_rate"), (rate > TARGET_FAILURE_RATE).alias("above_target"))


def outbox_failure_rate(spark: SparkSession, root: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly delivery failure rate from a stream of outbox versions, flagged against 0.1 %.

    No watermark drops anything: a late row updates its hour's window in a
    later micro-batch, and the latest emitted value per window is final.
    """
    run = run_dir(spark, "outbox_failure_rate", out_dir)
    stream = read_stream(spark, root, "mail_outbox", max_files_per_trigger)
    # Folders of their own: an out_dir whose hours were kept by day is not resumed but read anew.
    return with_rate(run_to_table(hourly_failures(stream), f"{run}/tables/hourly_by_year", f"{run}/checkpoint/hourly_by_year", "window_start"))


OUTBOX_FAILURE_RATE_SQL = f"""
SELECT date_trunc('hour', updated_at) window_start, count(*)::BIGINT n_results,
  count(*) FILTER (WHERE error_message IS NOT NULL)::BIGINT n_failures,
  (count(*) FILTER (WHERE error_message IS NOT NULL))::DOUBLE / count(*) failure_rate,
  (count(*) FILTER (WHERE error_message IS NOT NULL))::DOUBLE / count(*) > {TARGET_FAILURE_RATE} above_target
FROM (SELECT DISTINCT * FROM mail_outbox) WHERE attempts >= 1 GROUP BY 1
"""


# ---------------------------------------------------------------- late rows

def late_arrivals(outbox_with_arrival: DataFrame) -> DataFrame:
    """Rows whose outbox_id already had a newer version when they arrived.

    Input carries ``arrival`` (a total arrival order).  Per entry, the
    newest updated_at seen before each row is a running max; an entry has
    few versions, so the per-entry window stays small.
    """
    w = Window.partitionBy("outbox_id").orderBy("arrival") \
              .rowsBetween(Window.unboundedPreceding, -1)
    seen = outbox_with_arrival.withColumn("newest_seen", F.max("updated_at").over(w))
    return seen.filter(F.col("updated_at") < F.col("newest_seen")).select(
        "outbox_id", "arrival", "updated_at", "newest_seen", F.upper(F.trim("status")).alias("status"),
        "attempts", F.timestamp_diff("MICROSECOND", "updated_at", "newest_seen").alias("late_by_us"))


def with_arrival(outbox: DataFrame) -> DataFrame:
    """Arrival order of log rows: file commit time, file, then row position in the file."""
    meta = F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                    F.col("_metadata.row_index"))
    return outbox.withColumn("arrival", meta)


def outbox_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Outbox change rows that arrived after a newer version of the same entry."""
    (outbox,) = tables(spark, root, "mail_outbox")
    return late_arrivals(with_arrival(outbox)) \
        .withColumn("arrival_row", F.col("arrival.row_index")).drop("arrival")


def outbox_late_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Late outbox rows found by a stream keyed by outbox_id (same rows as outbox_late_rows)."""
    run = run_dir(spark, "outbox_late_stream", out_dir)
    return run_late_rows(spark, read_stream(spark, root, "mail_outbox", max_files_per_trigger), run)
