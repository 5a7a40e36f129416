"""Alerts: approval requests past their SLA, and the notification feed.

Both are single-pass filters and projections over one table each (the SLA
reference time is a scalar subquery), so they scale with a plain scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import hours_between
from tradeworks.plans.common import tables
from tradeworks.plans.links import approvals_documents
from tradeworks.plans.staff import STAFF_DIRECTORY_SQL, directory


def sla_breaches(ar: DataFrame, sla_hours: float = 48) -> DataFrame:
    """Requests decided more than ``sla_hours`` after the request, or still open past it at
    the newest request time in the table."""
    as_of = ar.select(F.max("approval_requested_at")).scalar()
    open_ = L.is_pending("approval_status")
    end = F.when(open_, as_of).otherwise(F.col("approval_reviewed_at"))
    hours = hours_between(end, "approval_requested_at")
    rows = ar.filter(F.col("approval_requested_at").isNotNull()) \
             .select("approval_request_id", "approval_document_type", "approval_document_id",
                     open_.alias("open"), hours.alias("hours"))
    return rows.filter(F.col("hours").isNotNull() & (F.col("hours") > F.lit(float(sla_hours))))


def approval_decision_sla(spark: SparkSession, root: str, sla_hours: float = 48) -> DataFrame:
    """Approval requests decided later than the SLA, or open past it."""
    (ar,) = tables(spark, root, "approval_requests")
    return sla_breaches(ar, sla_hours)


APPROVAL_DECISION_SLA_SQL = """
WITH a AS (SELECT *, coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false) AS open,
  CASE WHEN coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false)
       THEN (SELECT max(approval_requested_at) FROM approval_requests) ELSE approval_reviewed_at END AS e
  FROM approval_requests WHERE approval_requested_at IS NOT NULL)
SELECT approval_request_id, approval_document_type, approval_document_id, open,
  (epoch_us(e) - epoch_us(approval_requested_at)) / 3600000000.0 AS hours
FROM a WHERE e IS NOT NULL AND (epoch_us(e) - epoch_us(approval_requested_at)) / 3600000000.0 > 48
"""


def feed(ar: DataFrame, co: DataFrame) -> DataFrame:
    """Pending approvals for their approver and paid collections for their manager."""
    pending = ar.filter(L.is_pending("approval_status")).select(
        F.lit("approval_pending").alias("kind"), F.col("approval_request_id").alias("source_id"),
        F.col("approval_approver_id").alias("recipient_id"),
        F.to_date("approval_requested_at").alias("event_date"))
    paid = co.filter(L.is_paid("collection_status")).select(
        F.lit("collection_paid").alias("kind"), F.col("collection_id").alias("source_id"),
        F.col("manager_id").alias("recipient_id"), F.col("collection_completed_date").alias("event_date"))
    return pending.unionByName(paid)


def notification_feed(spark: SparkSession, root: str) -> DataFrame:
    """Notification rows: pending approval requests and paid collections, with recipients."""
    ar, co = tables(spark, root, "approval_requests", "collections")
    return feed(ar, co)



NOTIFICATION_FEED_SQL = """
SELECT 'approval_pending' kind, approval_request_id source_id, approval_approver_id recipient_id,
  approval_requested_at::DATE event_date FROM approval_requests
WHERE lower(trim(approval_status)) IN ('pending', '대기')
UNION ALL
SELECT 'collection_paid', collection_id, manager_id, collection_completed_date FROM collections
WHERE lower(trim(collection_status)) IN ('paid', '수금완료')
"""


def review_problems(ar: DataFrame) -> DataFrame:
    """Requests whose review time disagrees with their status."""
    open_ = L.is_pending("approval_status")
    reviewed = F.col("approval_reviewed_at").isNotNull()
    problem = F.when(open_ & reviewed, "reviewed_while_pending") \
               .when(~open_ & ~reviewed, "decided_without_review_time") \
               .when(reviewed & (F.col("approval_reviewed_at") < F.col("approval_requested_at")),
                     "reviewed_before_request")
    return ar.select("approval_request_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def review_date_coherence(spark: SparkSession, root: str) -> DataFrame:
    """Approval requests reviewed while pending, decided without a review time, or reviewed
    before they were requested (first that applies)."""
    (ar,) = tables(spark, root, "approval_requests")
    return review_problems(ar)


REVIEW_DATE_COHERENCE_SQL = """
SELECT approval_request_id, problem FROM (SELECT approval_request_id,
  CASE WHEN coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false)
            AND approval_reviewed_at IS NOT NULL THEN 'reviewed_while_pending'
       WHEN NOT coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false)
            AND approval_reviewed_at IS NULL THEN 'decided_without_review_time'
       WHEN approval_reviewed_at < approval_requested_at THEN 'reviewed_before_request' END problem
  FROM approval_requests) WHERE problem IS NOT NULL
"""


def inbox(ar: DataFrame, pi: DataFrame, po: DataFrame, staff: DataFrame) -> DataFrame:
    """Pending requests with document id and status and the requester's and approver's names."""
    pending = ar.filter(L.is_pending("approval_status"))
    docs = approvals_documents(pending, pi, po, request_columns=(
        "approval_document_id", "approval_requester_id", "approval_approver_id", "approval_requested_at"))
    names = staff.select("staff_id", "name")
    requester = names.select(F.col("staff_id").alias("approval_requester_id"),
                             F.col("name").alias("requester_name"))
    approver = names.select(F.col("staff_id").alias("approval_approver_id"),
                            F.col("name").alias("approver_name"))
    return docs.join(requester, "approval_requester_id", "left") \
               .join(approver, "approval_approver_id", "left") \
               .select("approval_request_id", "doc_type", "approval_document_id", "doc_id", "doc_status",
                       "approval_requester_id", "requester_name", "approval_approver_id", "approver_name",
                       "approval_requested_at")


def approval_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Open approval requests enriched with their document and the staff names involved."""
    ar, pi, po = tables(spark, root, "approval_requests", "proforma_invoices", "purchase_orders")
    return inbox(ar, pi, po, directory(spark, root))


def _docs_sql() -> str:
    return """(SELECT t, code, min(id) id FROM (
        SELECT 'PI' t, upper(trim(pi_code)) code, pi_id id FROM proforma_invoices
        UNION ALL SELECT 'PO', upper(trim(po_code)), po_id FROM purchase_orders) WHERE code IS NOT NULL GROUP BY 1, 2)"""


_STATUS_BY_ID = """(SELECT 'PI' t, pi_id id, pi_status s FROM proforma_invoices
                   UNION ALL SELECT 'PO', po_id, po_status FROM purchase_orders)"""
_DOC_CASE = "CASE lower(trim({c})) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.DOC_STATUS.items()) + " END"

APPROVAL_INBOX_SQL = f"""
WITH d AS ({STAFF_DIRECTORY_SQL})
SELECT a.approval_request_id, upper(trim(a.approval_document_type)) doc_type, a.approval_document_id,
  k.id doc_id, {_DOC_CASE.format(c='s.s')} doc_status, a.approval_requester_id, r.name requester_name,
  a.approval_approver_id, v.name approver_name, a.approval_requested_at
FROM approval_requests a
LEFT JOIN {_docs_sql()} k ON k.t = upper(trim(a.approval_document_type)) AND k.code = upper(trim(a.approval_document_id))
LEFT JOIN {_STATUS_BY_ID} s ON s.t = k.t AND s.id = k.id
LEFT JOIN d r ON r.staff_id = a.approval_requester_id
LEFT JOIN d v ON v.staff_id = a.approval_approver_id
WHERE coalesce(lower(trim(a.approval_status)) IN ('pending', '대기'), false)
"""

NOTIFICATION_STREAM_SQL = f"""
WITH d AS ({STAFF_DIRECTORY_SQL})
SELECT f.*, d.name recipient_name, d.team_id FROM ({NOTIFICATION_FEED_SQL}) f
LEFT JOIN d ON d.staff_id = f.recipient_id
"""
