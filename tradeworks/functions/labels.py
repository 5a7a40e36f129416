"""Status and type labels: Korean or English in, stored English form out.

Every label is trimmed first; English labels match case-insensitively (Korean
has no case).  The maps are literal CASE expressions, so they stay inside
whole-stage code generation and need no join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeworks.functions.common import col_of

# PI and PO document statuses: the nine stored English values and their Korean labels.
DOC_STATUS_KO = {
    "초안": "draft",
    "등록요청": "registration_requested",
    "결재대기": "pending_approval",
    "확정": "confirmed",
    "수정요청": "modification_requested",
    "삭제요청": "deletion_requested",
    "반려": "rejected",
    "취소": "cancelled",
    "삭제": "deleted",
}
DOC_STATUSES = tuple(DOC_STATUS_KO.values())

# Commercial invoice and packing list statuses.
ISSUE_STATUS_KO = {"발행대기": "pending", "발행완료": "issued"}
# Collection statuses.
COLLECTION_STATUS_KO = {"미수금": "unpaid", "수금완료": "paid"}
# Approval request statuses.
APPROVAL_STATUS_KO = {"대기": "pending", "승인": "approved", "반려": "rejected"}
# Client and item master statuses.
MASTER_STATUS_KO = {"활성": "active", "비활성": "inactive"}
# Shipment statuses.
SHIPMENT_STATUS_KO = {"출하준비": "preparing", "출하완료": "completed"}
# Staff statuses; someone on leave is neither active nor retired.
USER_STATUS_KO = {"재직": "active", "휴직": "on_leave", "퇴직": "retired"}
# Kinds of sales activities.
ACTIVITY_TYPE_KO = {"미팅/협의": "meeting", "이슈": "issue", "메모/노트": "memo", "일정": "schedule"}
# Approval request types.
REQUEST_TYPE_KO = {"등록요청": "registration", "수정요청": "modification",
                   "삭제요청": "deletion"}

# Statuses in which a document waits for an approval decision.
AWAITING_STATUSES = ("registration_requested", "pending_approval", "modification_requested",
                     "deletion_requested")

# Allowed PI/PO status steps of the document lifecycle; cancelled and deleted are final.
ALLOWED_STEPS = (
    ("draft", "registration_requested"),
    ("draft", "pending_approval"),
    ("draft", "confirmed"),
    ("draft", "deleted"),
    ("registration_requested", "confirmed"),
    ("registration_requested", "rejected"),
    ("pending_approval", "confirmed"),
    ("pending_approval", "rejected"),
    ("modification_requested", "confirmed"),
    ("modification_requested", "rejected"),
    ("deletion_requested", "deleted"),
    ("deletion_requested", "rejected"),
    ("pending_approval", "draft"),
    ("confirmed", "modification_requested"),
    ("confirmed", "deletion_requested"),
    ("confirmed", "deleted"),
    ("rejected", "registration_requested"),
)


def _domain(korean: dict[str, str]) -> dict[str, str]:
    mapping = {v: v for v in korean.values()}
    mapping.update(korean)
    return mapping


DOC_STATUS = _domain(DOC_STATUS_KO)
ISSUE_STATUS = _domain(ISSUE_STATUS_KO)
COLLECTION_STATUS = _domain(COLLECTION_STATUS_KO)
APPROVAL_STATUS = _domain(APPROVAL_STATUS_KO)
MASTER_STATUS = _domain(MASTER_STATUS_KO)
REQUEST_TYPE = _domain(REQUEST_TYPE_KO)
SHIPMENT_STATUS = _domain(SHIPMENT_STATUS_KO)
USER_STATUS = _domain(USER_STATUS_KO)
ACTIVITY_TYPE = _domain(ACTIVITY_TYPE_KO)


def label_key(c: Column | str) -> Column:
    return F.lower(F.trim(col_of(c)))


def map_label(c: Column | str, mapping: dict[str, str], default: Column | None = None) -> Column:
    """Map a trimmed, case-folded label through ``mapping``; unknown labels give ``default``."""
    key = label_key(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def doc_status(c: Column | str) -> Column:
    return map_label(c, DOC_STATUS)


def issue_status(c: Column | str) -> Column:
    return map_label(c, ISSUE_STATUS)


def collection_status(c: Column | str) -> Column:
    return map_label(c, COLLECTION_STATUS)


def approval_status(c: Column | str) -> Column:
    return map_label(c, APPROVAL_STATUS)


def master_status(c: Column | str) -> Column:
    return map_label(c, MASTER_STATUS)


def request_type(c: Column | str) -> Column:
    return map_label(c, REQUEST_TYPE)


def shipment_status(c: Column | str) -> Column:
    return map_label(c, SHIPMENT_STATUS)


def user_status(c: Column | str) -> Column:
    return map_label(c, USER_STATUS)


def activity_type(c: Column | str) -> Column:
    return map_label(c, ACTIVITY_TYPE)


def is_pending(c: Column | str) -> Column:
    """Approval label 'pending' (any case) or '대기'; NULL counts as not pending."""
    return F.coalesce(label_key(c).isin("pending", "대기"), F.lit(False))


def is_paid(c: Column | str) -> Column:
    return F.coalesce(label_key(c).isin("paid", "수금완료"), F.lit(False))


def is_deleted(c: Column | str) -> Column:
    return F.coalesce(label_key(c).isin("deleted", "삭제"), F.lit(False))


def is_inactive(c: Column | str) -> Column:
    return F.coalesce(label_key(c).isin("inactive", "비활성"), F.lit(False))


# Final statuses: documents in them are soft-deleted and hidden from working lists.
FINAL_STATUSES = ("cancelled", "deleted")


def is_live(c: Column | str) -> Column:
    """Not soft-deleted: the normalised status is not cancelled or deleted (unknown counts as live)."""
    return F.coalesce(~doc_status(c).isin(*FINAL_STATUSES), F.lit(True))
