"""Each query against an independent SQL statement of the same question.

The SQL runs in DuckDB over the same Parquet files; results are compared as
sets of rows (decimals exactly, doubles to 1e-6).  Both the regular tables
and the small table set with NULLs, repeated rows and repeated keys are used.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tests.conftest import data_dir
from tradeworks.plans import alerts as A
from tradeworks.plans import backups, clients, sales
from tradeworks.plans import documents as D
from tradeworks.plans import history as H
from tradeworks.plans import ingest as I
from tradeworks.plans import links as K
from tradeworks.plans import listing as T
from tradeworks.plans import outbox as O
from tradeworks.plans import quality as Q
from tradeworks.plans import repair as P
from tradeworks.plans import rollups as R
from tradeworks.plans import shipments as SH
from tradeworks.plans import staff as S
from tradeworks.plans import workflow as W
from tradeworks.streaming import notifications as N

CASES = [
    ("po_totals_recompute", R.po_totals_recompute, R.PO_TOTALS_FROM_LINES_SQL),
    ("foreign_po_totals_by_country", R.foreign_po_totals_by_country,
     R.FOREIGN_TOTALS_BY_COUNTRY_SQL),
    ("po_gross_weight", R.po_gross_weight, R.PO_GROSS_WEIGHT_SQL),
    ("item_label", R.item_label, R.ITEM_LABEL_SQL),
    ("status_counts", R.status_counts, R.STATUS_COUNTS_SQL),
    ("collections_summary", R.collections_summary, R.COLLECTIONS_BY_GROUPING_SETS_SQL),
    ("collection_ageing", R.collection_ageing, R.COLLECTION_AGEING_SQL),
    ("running_balance", R.running_balance, R.RUNNING_BALANCE_SQL),
    ("client_rank", R.client_rank, R.CLIENT_RANK_SQL),
    ("approval_turnaround", R.approval_turnaround, R.APPROVAL_TURNAROUND_SQL),
    ("latest_approval", R.latest_approval, R.LATEST_APPROVAL_SQL),
    ("missing_children", R.missing_children, R.MISSING_CHILDREN_SQL),
    ("next_document_numbers", R.next_document_numbers, R.NEXT_DOCUMENT_NUMBERS_SQL),
    ("client_order_gaps", R.client_order_gaps, R.CLIENT_ORDER_GAPS_SQL),
    ("buyer_duplicates", R.buyer_duplicates, R.BUYER_DUPLICATES_SQL),
    ("po_with_pi", K.po_with_pi, K.PO_WITH_PI_SQL),
    ("approvals_with_documents", K.approvals_with_documents, K.APPROVALS_WITH_DOCUMENTS_SQL),
    ("document_lineage", K.document_lineage, K.DOCUMENT_LINEAGE_SQL),
    ("client_history", K.client_history, K.CLIENT_HISTORY_SQL),
    ("code_conflicts", K.code_conflicts, K.CODE_CONFLICTS_SQL),
    ("blocked_client_deletes", K.blocked_client_deletes, K.BLOCKED_CLIENT_DELETES_SQL),
    ("first_buyer", K.first_buyer, K.FIRST_BUYER_SQL),
    ("pi_price_for_po_lines", K.pi_price_for_po_lines, K.PI_PRICE_FOR_PO_LINES_SQL),
    ("po_from_pi", K.po_from_pi, K.PO_FROM_PI_SQL),
    ("unique_violations", Q.unique_violations, Q.UNIQUE_VIOLATIONS_SQL),
    ("orphan_references", Q.orphan_references, Q.ORPHAN_REFERENCES_SQL),
    ("line_amount_mismatch", Q.line_amount_mismatch, Q.LINE_AMOUNT_MISMATCH_SQL),
    ("header_total_mismatch", Q.header_total_mismatch, Q.HEADER_TOTAL_MISMATCH_SQL),
    ("cross_total_mismatch", Q.cross_total_mismatch, Q.CROSS_TOTAL_MISMATCH_SQL),
    ("unmatched_items", Q.unmatched_items, Q.UNMATCHED_ITEMS_SQL),
    ("residual_nulls", Q.residual_nulls, Q.RESIDUAL_NULLS_SQL),
    ("buyer_propagation_check", Q.buyer_propagation_check, Q.BUYER_PROPAGATION_CHECK_SQL),
    ("snapshot_drift", Q.snapshot_drift, Q.SNAPSHOT_DRIFT_SQL),
    ("collection_coherence", Q.collection_coherence, Q.COLLECTION_COHERENCE_SQL),
    ("temporal_violations", Q.temporal_violations, Q.TEMPORAL_VIOLATIONS_SQL),
    ("approval_coherence", Q.approval_coherence, Q.APPROVAL_COHERENCE_SQL),
    ("domain_violations", Q.domain_violations, Q.DOMAIN_VIOLATIONS_SQL),
    ("length_overflow", Q.length_overflow, Q.LENGTH_OVERFLOW_SQL),
    ("format_validation", Q.format_validation, Q.FORMAT_VALIDATION_SQL),
    ("client_master_validate", Q.client_master_validate, Q.CLIENT_MASTER_VALIDATE_SQL),
    ("item_master_validate", Q.item_master_validate, Q.ITEM_MASTER_VALIDATE_SQL),
    ("ci_snapshot_backfill", P.ci_snapshot_backfill, P.CI_SNAPSHOT_BACKFILL_SQL),
    ("pl_snapshot_backfill", P.pl_snapshot_backfill, P.PL_SNAPSHOT_BACKFILL_SQL),
    ("buyer_backfill", P.buyer_backfill, P.BUYER_BACKFILL_SQL),
    ("po_line_weight_snapshot", P.po_line_weight_snapshot, P.PO_LINE_WEIGHT_SNAPSHOT_SQL),
    ("weight_backfill", P.weight_backfill, P.WEIGHT_BACKFILL_SQL),
    ("stale_approval_cleanup", P.stale_approval_cleanup, P.STALE_APPROVAL_CLEANUP_SQL),
    ("purge_deleted_documents", P.purge_deleted_documents, P.PURGE_DELETED_DOCUMENTS_SQL),
    ("currency_repair", P.currency_repair, P.CURRENCY_REPAIR_SQL),
    ("status_normalise", D.status_normalise, D.STATUS_NORMALISE_SQL),
    ("code_parse", D.code_parse, D.CODE_PARSE_SQL),
    ("spec_assembly", D.spec_assembly, D.SPEC_ASSEMBLY_SQL),
    ("route_split", D.route_split, D.ROUTE_SPLIT_SQL),
    ("safe_filename", D.safe_filename, D.SAFE_FILENAME_SQL),
    ("client_profile", D.client_profile, D.CLIENT_PROFILE_SQL),
    ("generate_children", D.generate_children, D.GENERATE_CHILDREN_SQL),
    ("latest_purchase_orders", T.latest_purchase_orders, T.LATEST_PURCHASE_ORDERS_SQL),
    ("po_page", T.po_page, T.PO_PAGE_SQL),
    ("document_search", lambda s, r: T.document_search(s, r, dt.date(2000, 1, 1), dt.date(2099, 12, 31)), T.DOCUMENT_SEARCH_SQL),
    ("keyword_search", T.keyword_search, T.KEYWORD_SEARCH_SQL),
    ("outbox_ready", O.outbox_ready, O.OUTBOX_READY_SQL),
    ("outbox_final_state", O.outbox_final_state, O.OUTBOX_FINAL_STATE_SQL),
    ("resend_eligibility", O.resend_eligibility, O.RESEND_ELIGIBILITY_SQL),
    ("outbox_queue_order", O.outbox_queue_order, O.OUTBOX_QUEUE_ORDER_SQL),
    ("outbox_dedupe", O.outbox_dedupe, O.OUTBOX_DEDUPE_SQL),
    ("outbox_failure_rate", O.outbox_failure_rate, O.OUTBOX_FAILURE_RATE_SQL),
    ("typed_ingest", I.typed_ingest, I.TYPED_INGEST_SQL),
    ("approval_decision_sla", A.approval_decision_sla, A.APPROVAL_DECISION_SLA_SQL),
    ("notification_feed", A.notification_feed, A.NOTIFICATION_FEED_SQL),
    ("null_violations", Q.null_violations, Q.NULL_VIOLATIONS_SQL),
    ("illegal_transitions", Q.illegal_transitions, Q.ILLEGAL_TRANSITIONS_SQL),
    ("snapshot_line_drift", Q.snapshot_line_drift, Q.SNAPSHOT_LINE_DRIFT_SQL),
    ("pl_snapshot_gross", Q.pl_snapshot_gross, Q.PL_SNAPSHOT_GROSS_SQL),
    ("linked_document_edges", K.linked_document_edges, K.LINKED_DOCUMENT_EDGES_SQL),
    ("review_date_coherence", A.review_date_coherence, A.REVIEW_DATE_COHERENCE_SQL),
    ("revision_history", H.revision_history, H.REVISION_HISTORY_SQL),
    ("po_shipment_status", SH.po_shipment_status, SH.PO_SHIPMENT_STATUS_SQL),
    ("document_timeline", H.document_timeline, H.DOCUMENT_TIMELINE_SQL),
    ("phone_format", W.phone_format, W.PHONE_FORMAT_SQL),
    ("mail_bundle", S.mail_bundle, S.MAIL_BUNDLE_SQL),
    ("user_sessions", S.user_sessions, S.USER_SESSIONS_SQL),
    ("staff_directory", S.directory, S.STAFF_DIRECTORY_SQL),
    ("approvers", S.approvers, S.APPROVERS_SQL),
    ("teams_without_leader", S.teams_without_leader, S.TEAMS_WITHOUT_LEADER_SQL),
    ("employee_numbers", S.employee_numbers, S.EMPLOYEE_NUMBERS_SQL),
    ("contact_sync", S.contact_sync, S.CONTACT_SYNC_SQL),
    ("owned_rows", S.owned_rows, S.OWNED_ROWS_SQL),
    ("visible_clients", S.visible_clients, S.VISIBLE_CLIENTS_SQL),
    ("dashboard_kpis", S.dashboard_kpis, S.DASHBOARD_KPIS_SQL),
    ("approval_inbox", A.approval_inbox, A.APPROVAL_INBOX_SQL),
    ("approval_routing", W.approval_routing, W.APPROVAL_ROUTING_SQL),
    ("issue_on_shipment", SH.issue_on_shipment, SH.ISSUE_ON_SHIPMENT_SQL),
    ("notification_stream", N.notification_feed_stream, A.NOTIFICATION_STREAM_SQL),
    ("shipment_lock", SH.shipment_lock, SH.SHIPMENT_LOCK_SQL),
    ("activity_validate", Q.activity_validate, Q.ACTIVITY_VALIDATE_SQL),
    ("item_reference_repair", P.item_reference_repair, P.ITEM_REFERENCE_REPAIR_SQL),
    ("approval_reassignment", W.approval_reassignment, W.APPROVAL_REASSIGNMENT_SQL),
    ("team_sales_report", sales.team_sales_report, sales.TEAM_SALES_REPORT_SQL),
    ("order_to_cash", sales.order_to_cash, sales.ORDER_TO_CASH_SQL),
    ("items_ordered_together", sales.items_ordered_together, sales.ITEMS_ORDERED_TOGETHER_SQL),
    ("order_intake", sales.order_intake, sales.ORDER_INTAKE_SQL),
    ("order_backlog", sales.order_backlog, sales.ORDER_BACKLOG_SQL),
    ("nightly_backup", backups.nightly_backup, backups.NIGHTLY_BACKUP_SQL),
    ("client_search", clients.client_search, clients.CLIENT_SEARCH_SQL),
    ("item_search", clients.item_search, clients.ITEM_SEARCH_SQL),
    ("client_overview", clients.client_overview, clients.CLIENT_OVERVIEW_SQL),
    ("shipment_notifications", SH.shipment_notifications, SH.SHIPMENT_NOTIFICATIONS_SQL),
    ("fx_convert", W.fx_convert, W.FX_CONVERT_SQL),
    ("positions_simplify", W.positions_simplify, W.POSITIONS_SIMPLIFY_SQL),
    ("position_check", W.position_check, W.POSITION_CHECK_SQL),
    ("restore_from_backup", W.restore_from_backup, W.RESTORE_FROM_BACKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, scale, name, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), root, sql)
