"""Document history: timelines, revision steps and daily mail health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import hours_between, json_objects
from tradeworks.plans.common import tables
from tradeworks.plans.outbox import CURRENT_OUTBOX_SQL
from tradeworks.plans.staff import po_timeline
from tradeworks.streaming.outbox import fold_versions

HISTORY = "struct<status:string,at:string>"


def document_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Unified per-PO timeline: issue, invoices, packing lists, collections, approvals, sent mails."""
    po, ci, pl, co, ar, outbox = tables(spark, root, "purchase_orders", "commercial_invoices",
                                        "packing_lists", "collections", "approval_requests",
                                        "mail_outbox")
    return po_timeline(po, ci, pl, co, ar, outbox)


def revision_steps(po: DataFrame) -> DataFrame:
    """One row per revision of each PO: ordinal, count, status before and after, latest flag.

    Built with array functions on each PO's own history, so no window or
    shuffle is needed.
    """
    h = po.filter(F.json_array_length("po_revision_history").isNotNull()).select(
        "po_id", json_objects("po_revision_history", HISTORY).alias("__h"))
    steps = F.transform("__h", lambda e, i: F.struct(
        (i + 1).alias("revision"),
        F.when(i > 0, L.doc_status(F.col("__h")[i - 1]["status"])).alias("before_status"),
        L.doc_status(e["status"]).alias("after_status"),
        F.try_to_timestamp(e["at"]).cast("timestamp_ntz").alias("at")))
    ex = h.select("po_id", F.size("__h").alias("n_revisions"), F.explode(steps).alias("__s"))
    return ex.select("po_id", F.col("__s.revision").cast("int").alias("revision"),
                     F.col("n_revisions").cast("int").alias("n_revisions"), "__s.before_status",
                     "__s.after_status", "__s.at",
                     (F.col("__s.revision") == F.col("n_revisions")).alias("is_latest"))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Revision ordinal, count and before/after status of every PO revision."""
    (po,) = tables(spark, root, "purchase_orders")
    return revision_steps(po)


def daily_health(outbox: DataFrame, drift: float = 0.10) -> DataFrame:
    """Per day: attempt results, failure rate, p95 hours from queueing to sending, and whether
    each figure stayed within ``drift`` of the previous day."""
    rows = outbox.dropDuplicates().filter(F.col("attempts") >= 1)
    per_day = rows.groupBy(F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_results"),
        F.avg(F.col("error_message").isNotNull().cast("double")).alias("failure_rate"))
    sent = fold_versions(outbox).filter((F.col("status") == "SENT") & F.col("processed_at").isNotNull())
    delay = sent.groupBy(F.to_date("processed_at").alias("day")).agg(
        F.percentile_approx(hours_between("processed_at", "created_at"), 0.95, 10000).alias("p95_hours"))
    daily = per_day.join(delay, "day", "full_outer")
    # one row per calendar day: this window is bounded by the number of days, not by rows
    w = Window.orderBy("day")

    def within(c: str):
        prev = F.lag(c).over(w)
        return F.when(prev.isNotNull() & (prev != 0), F.abs(F.col(c) - prev) / F.abs(prev) <= drift)
    return daily.select("day", F.coalesce("n_results", F.lit(0)).alias("n_results"), "failure_rate",
                        "p95_hours", within("failure_rate").alias("failure_rate_stable"),
                        within("p95_hours").alias("p95_stable"))


def ops_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily mail delivery health with day-over-day drift flags (within 10 %)."""
    (outbox,) = tables(spark, root, "mail_outbox")
    return daily_health(outbox)


_DOC_MAP = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.DOC_STATUS.items())

REVISION_HISTORY_SQL = f"""
WITH h AS (SELECT po_id, po_revision_history j FROM purchase_orders
           WHERE json_valid(po_revision_history) AND json_type(po_revision_history::JSON) = 'ARRAY'),
e AS (SELECT po_id, (i + 1)::INT revision, json_array_length(j)::INT n_revisions,
        CASE lower(trim(json_extract_string(j, '$[' || i || '].status'))) {_DOC_MAP} END after_status,
        TRY_CAST(json_extract_string(j, '$[' || i || '].at') AS TIMESTAMP) "at"
      FROM h, range(json_array_length(j)::BIGINT) r(i))
SELECT a.po_id, a.revision, a.n_revisions, b.after_status before_status, a.after_status, a."at",
  a.revision = a.n_revisions is_latest
FROM e a LEFT JOIN e b ON b.po_id = a.po_id AND b.revision = a.revision - 1
"""

_ISSUE_MAP = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.ISSUE_STATUS.items())

DOCUMENT_TIMELINE_SQL = f"""
WITH codes AS (SELECT po_id, upper(trim(po_code)) code FROM purchase_orders),
cur AS ({CURRENT_OUTBOX_SQL})
SELECT * FROM (
  SELECT po_id, 'po_issued' kind, po_code ref, po_issue_date "on" FROM purchase_orders
  UNION ALL SELECT po_id, 'ci_issued', ci_code, ci_invoice_date FROM commercial_invoices
  UNION ALL SELECT po_id, 'pl_issued', pl_code, pl_invoice_date FROM packing_lists
  UNION ALL SELECT po_id, 'collection_issued', collection_id::VARCHAR, collection_issue_date FROM collections
  UNION ALL SELECT c.po_id, 'approval_requested', a.approval_request_id::VARCHAR, a.approval_requested_at::DATE
    FROM approval_requests a JOIN codes c ON c.code = upper(trim(a.approval_document_id))
    WHERE upper(trim(a.approval_document_type)) = 'PO'
  UNION ALL SELECT k.po_id, 'mail_sent', m.outbox_id::VARCHAR, m.processed_at::DATE
    FROM cur m JOIN codes k ON k.code = upper(trim(m.po_code)) WHERE upper(trim(m.status)) = 'SENT'
) WHERE po_id IS NOT NULL AND "on" IS NOT NULL
"""
