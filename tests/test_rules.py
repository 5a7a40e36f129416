"""Business rules on small frames built here, each with the odd rows the rule must handle."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.functions import labels as L
from tradeworks.functions.text import email_ok, hs_code_ok, safe_file_name, tel_ok
from tradeworks.plans import quality, repair, rollups, staff, workflow
from tradeworks.plans.common import tables
from tradeworks.streaming import status


def test_status_map_and_its_law(spark):
    df = spark.createDataFrame([(" 확정 ",), ("CONFIRMED",), ("Draft",), ("삭제",), ("shipped",), (None,)], "s string")
    once = df.select(L.doc_status("s").alias("t"))
    assert [r.t for r in once.collect()] == ["confirmed", "confirmed", "draft", "deleted", None, None]
    twice = once.select(L.doc_status("t").alias("u"))
    assert [r.u for r in twice.collect()] == [r.t for r in once.collect()]


def test_text_rules(spark):
    # made-up rows for the test
    df = spark.createDataFrame([
        ("a@b.com", "+82 10-1234-5678", "8471.30", "PO250001", "ACME: A/B"),
        ("a@@b.com", "n/a", "847130", " PO250002 ", "  "),
        ("no at sign", "123", "8471.1234567", "PO250003", "Tab\there"),
    ], "email string, tel string, hs string, code string, name string")
    out = df.select(email_ok("email").alias("e"), tel_ok("tel").alias("t"), hs_code_ok("hs").alias("h"),
                    safe_file_name("code", "name").alias("f")).collect()
    assert [(r.e, r.t, r.h) for r in out] == [(True, True, True), (False, False, False), (False, False, False)]
    assert [r.f for r in out] == ["PO250001_ACME_ A_B.pdf", "PO250002.pdf", "PO250003_Tab_here.pdf"]


def test_illegal_transitions_on_built_histories(spark):
    # made-up rows for the test
    rows = [
        (1, '[{"status": "draft"}, {"status": "확정"}, {"status": "deleted"}, {"status": "draft"}]'),
        (2, '[{"status": "confirmed"}]'),
        (3, '[{"status": "draft"}, {"status": "shipped"}]'),
        (4, 'not json'),
        (5, None),
        (6, '{"status": "draft"}'),
    ]
    po = spark.createDataFrame(rows, "po_id bigint, po_revision_history string")
    got = sorted(tuple(r) for r in quality.transition_audit(po).collect())
    assert got == [(1, 4, "deleted", "draft"), (2, 1, None, "confirmed"), (3, 2, "draft", None)]


def test_stream_assessment_sets_aside_late_and_illegal_events():
    events = pd.DataFrame({"doc_id": [7, 7, 7], "step": [1, 3, 2],
                           "to_status": ["draft", "deleted", "confirmed"], "at": ["a", "c", "b"]})
    out, last, step = status.assess(events, None, 0)
    assert list(out.legal) == [True, True, True] and (last, step) == ("deleted", 3)
    late = pd.DataFrame({"doc_id": [7], "step": [2], "to_status": ["confirmed"], "at": ["b"]})
    out2, last2, _ = status.assess(late, last, step)
    assert list(out2.reason) == ["late_or_repeat"] and last2 == "deleted"
    bad = pd.DataFrame({"doc_id": [8], "step": [1], "to_status": ["confirmed"], "at": ["a"]})
    assert list(status.assess(bad, None, 0)[0].reason) == ["must_start_draft"]


def test_stream_assessment_takes_many_documents_at_once():
    """Made-up events; document 7 goes on from the given state, 8 from its own and 9 anew."""
    events = pd.DataFrame({"doc_id": [7, 8, 8, 9], "step": [2, 2, 5, 1], "to_status": ["confirmed", "confirmed", "deleted", "draft"],
                           "at": list("abcd"), "known_status": ["x", "draft", "draft", None], "known_step": [9, 4, 4, 0]})
    out, last, step = status.assess(events, "draft", 1)
    assert list(out.reason) == [None, "late_or_repeat", None, None] and (last, step) == ("draft", 1)
    assert list(out.from_status) == ["draft", "draft", "draft", None]


def test_items_snapshot_order_and_empty(spark):
    # made-up rows for the test
    po = spark.createDataFrame([(1,), (2,)], "po_id bigint")
    lines = spark.createDataFrame(
        [(11, 1, None, "B", 2, None, 1.5, 3.0, None), (10, 1, 5, "A", 1, "EA", 2.0, 2.0, "r")],
        "po_item_id bigint, po_id bigint, item_id bigint, po_item_name string, po_item_qty int, "
        "po_item_unit string, po_item_unit_price double, po_item_amount double, po_item_remark string")
    lines = lines.withColumn("po_item_unit_price", F.col("po_item_unit_price").cast("decimal(15,2)")) \
                 .withColumn("po_item_amount", F.col("po_item_amount").cast("decimal(15,2)"))
    got = {r.po_id: r.items for r in rollups.snapshot_items(po, lines).collect()}
    assert [e.itemName for e in got[1]] == ["A", "B"] and got[1][1].itemId == 0 and got[1][1].unit == ""
    assert got[2] == []


def test_collection_completion_only_unpaid(spark):
    # made-up rows for the test
    co = spark.createDataFrame([(1, "unpaid", dt.date(2025, 1, 1), None), (2, "수금완료", dt.date(2025, 1, 1),
                                dt.date(2025, 1, 9)), (3, "미수금", dt.date(2025, 3, 1), None),
                                (4, "on hold", dt.date(2025, 1, 1), None)],
                               "collection_id bigint, collection_status string, collection_issue_date date, "
                               "collection_completed_date date")
    req = spark.createDataFrame([(1, dt.date(2025, 2, 1)), (2, dt.date(2025, 2, 1)), (3, dt.date(2025, 2, 1)),
                                 (4, dt.date(2025, 2, 1)), (9, dt.date(2025, 2, 1))],
                                "collection_id bigint, completed_date date")
    updated, outcome = workflow.complete_collections(co, req)
    reasons = {r.collection_id: r.reason for r in outcome.collect()}
    assert reasons == {1: None, 2: "not_unpaid:paid", 3: "before_issue", 4: "not_unpaid:unknown",
                       9: "unknown_collection"}
    after = {r.collection_id: (r.collection_status, r.collection_completed_date) for r in updated.collect()}
    assert after[1] == ("paid", dt.date(2025, 2, 1)) and after[3][0] == "미수금"


def test_resend_guard_reasons(spark):
    # made-up outbox versions and resend requests for the test
    outbox = spark.createDataFrame([
        (1, "E", "FAILED", "D1", "P1", 3, 3, None, None, "x", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)),
        (2, "E", "SENT", "D2", "P2", 1, 3, None, None, None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)),
        (3, "E", "PENDING", "D3", "P3", 0, 3, None, None, None, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)),
    ], "outbox_id bigint, event_type string, status string, document_code string, po_code string, "
       "attempts int, max_attempts int, next_attempt_at timestamp_ntz, processed_at timestamp_ntz, "
       "error_message string, created_at timestamp_ntz, updated_at timestamp_ntz")
    t = dt.datetime(2025, 1, 3)
    req = spark.createDataFrame([(1, 1, t), (2, 1, t + dt.timedelta(minutes=2)), (3, 2, t), (4, 3, t), (5, 9, t)],
                                "request_id bigint, outbox_id bigint, requested_at timestamp_ntz")
    got = {r.request_id: r.reason for r in workflow.guard_resends(req, outbox).collect()}
    assert got == {1: None, 2: "resend_in_progress", 3: "already_sent", 4: "not_failed", 5: "unknown_mail"}


def test_tokens_dumps_positions_and_numbers(spark):
    # made-up rows for the test
    tokens = spark.createDataFrame([(1, 7, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 15)),
                                    (2, 7, dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 24)),
                                    (3, 8, dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 24))],
                                   "token_id bigint, user_id bigint, issued_at timestamp_ntz, expires_at timestamp_ntz")
    got = {r.token_id: r.reason for r in workflow.tokens_to_revoke(tokens, dt.datetime(2025, 1, 16)).collect()}
    assert got == {1: "expired"}
    dumps = spark.createDataFrame([("a", dt.date(2025, 1, 1)), ("b", dt.date(2025, 1, 9))], "path string, dump_date date")
    assert [r.path for r in workflow.dumps_to_expire(dumps, dt.date(2025, 1, 10)).collect()] == ["a"]
    positions = spark.createDataFrame([(1, "Manager"), (2, " manager"), (3, "Member"), (4, "Clerk ")],
                                      "position_id bigint, position_name string")
    users = spark.createDataFrame([(10, 2), (11, 3), (12, 99)], "staff_id bigint, position_id bigint")
    new_users, new_positions, _ = workflow.simplify_positions(users, positions)
    assert sorted((r.staff_id, r.position_id) for r in new_users.collect()) == [(10, 1), (11, 3), (12, 99)]
    assert sorted(r.position_id for r in new_positions.collect()) == [1, 3, 4]
    joiners = spark.createDataFrame([(i, dt.date(2025, 3, 1), None) for i in range(101)] + [(500, dt.date(2025, 3, 2), None)],
                                    "staff_id bigint, joined_on date, employee_no string")
    nums = {r.staff_id: (r.employee_no, r.status) for r in staff.employee_numbers_for(joiners).collect()}
    assert nums[0] == ("25030101", "assigned") and nums[98] == ("25030199", "assigned")
    assert nums[99] == (None, "rejected_daily_cap") and nums[500] == ("25030201", "assigned")


def test_phone_format(spark):
    # made-up rows for the test
    df = spark.createDataFrame([("010-1234-5678", "KR"), ("+1 (415) 555-0100", "US"), ("n/a", "KR"),
                                ("12345", "DE"), ("555 0100", "XX"), ("06 555 0100", "IT"),
                                ("01 55 50 10 00", "FR")], "tel string, cc string")
    f, v = workflow.format_phone(F.col("tel"), F.col("cc"))
    got = [(r.f, r.v) for r in df.select(f.alias("f"), v.alias("v")).collect()]
    assert got == [("+82 10 1234 5678", True), ("+14155550100", True), (None, False), (None, False),
                   (None, False), ("+39 06 555 0100", True), ("+33 1 55 50 10 00", True)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backfills_are_idempotent(spark):
    root = data_dir("odd")
    ci, po, pl, pi, buyers, lines, items = tables(spark, root, "commercial_invoices", "purchase_orders",
                                                   "packing_lists", "proforma_invoices", "buyer_master",
                                                   "po_lines", "item_master")
    once = repair.backfill_ci(ci, po)
    assert _rows(repair.backfill_ci(once, po)) == _rows(once)
    once = repair.backfill_pl(pl, po)
    assert _rows(repair.backfill_pl(once, po)) == _rows(once)
    first = repair.backfill_buyers(buyers, pi, po, ci, pl)
    second = repair.backfill_buyers(buyers, *[first[t] for t in repair.BUYER_COLUMNS])
    for t in repair.BUYER_COLUMNS:
        assert _rows(second[t]) == _rows(first[t])
    w1 = repair.snapshot_weights(lines, items)
    assert _rows(repair.snapshot_weights(w1, items)) == _rows(w1)


def test_currency_repair_twice_changes_nothing(spark):
    root = data_dir("odd")
    po, lines, pi, pi_lines = tables(spark, root, "purchase_orders", "po_lines", "proforma_invoices", "pi_lines")
    once, _, _ = repair.reprice_lines(po, lines, pi, pi_lines)
    once = once.drop("__repriced")
    twice, _, _ = repair.reprice_lines(po, once, pi, pi_lines)
    assert _rows(twice.drop("__repriced")) == _rows(once)


def test_day_split_sessions_equal_one_session_window(spark):
    # made-up activity: a session running across two midnights, one crossing one, and gaps
    base = dt.datetime(2025, 1, 1, 23, 0)
    times = [base + dt.timedelta(minutes=20 * i) for i in range(80)]          # 23:00 .. next day+
    times += [dt.datetime(2025, 1, 5, 23, 50), dt.datetime(2025, 1, 6, 0, 10),  # crosses one midnight
              dt.datetime(2025, 1, 6, 9, 0), dt.datetime(2025, 1, 6, 9, 45)]
    rows = [(7, "manager", t, None) for t in times] + [(8, "approver", dt.datetime(2025, 1, 1, 23, 59), None),
                                                      (8, "approver", dt.datetime(2025, 1, 2, 0, 1), None)]
    act = spark.createDataFrame(rows, "staff_id bigint, kind string, at timestamp_ntz, client_id bigint")
    got = sorted(tuple(r) for r in staff.sessions(act).collect())
    want = sorted(tuple(r) for r in staff.sessions_by_window(act).collect())
    assert got == want and len(got) == 5


def test_day_split_sessions_match_on_real_activity(spark):
    root = data_dir("sf0.01")
    pi, po, co, ar = tables(spark, root, "proforma_invoices", "purchase_orders", "collections",
                            "approval_requests")
    act = staff.staff_activity(pi, po, co, ar)
    got = sorted(tuple(r) for r in staff.sessions(act, "8 hours").collect())
    want = sorted(tuple(r) for r in staff.sessions_by_window(act, "8 hours").collect())
    assert got == want


def test_positions_default_and_admin_visibility(spark):
    # made-up rows for the test
    positions = spark.createDataFrame([(1, "Member"), (2, " member")], "position_id bigint, position_name string")
    users = spark.createDataFrame([(10, 2), (11, 99)], "staff_id bigint, position_id bigint")
    new_users, _, _ = workflow.simplify_positions(users, positions, unmatched="default")
    assert sorted((r.staff_id, r.position_id) for r in new_users.collect()) == [(10, 1), (11, 1)]
    clients = spark.createDataFrame([(1, "C1", 5), (2, "C2", 6)], "client_id bigint, client_code string, team_id bigint")
    docs = spark.createDataFrame([(7, 2)], "manager_id bigint, client_id bigint")
    for role, want in (("admin", [1, 2]), ("sales", [1]), ("production", [2])):
        user = spark.createDataFrame([(7, role, 5)], "staff_id bigint, role string, team_id bigint")
        got = sorted(r.client_id for r in staff.visible_clients_for(clients, docs, user).collect())
        assert got == want, role


def test_resend_requests_with_gaps_are_walked_apart(spark):
    requests = spark.range(400).selectExpr("1L outbox_id", "TIMESTAMP '2026-01-01' + make_interval(0, 0, 0, 0, 0, 10 * (id div 2), id % 2) requested_at")
    runs = workflow.request_runs(requests, F.expr("INTERVAL 10 MINUTES")).selectExpr("size(__times) n").collect()
    assert sum(r["n"] for r in runs) == 400 and max(r["n"] for r in runs) == 400
    apart = workflow.request_runs(requests, F.expr("INTERVAL 9 MINUTES")).selectExpr("size(__times) n").collect()
    assert [r["n"] for r in apart] == [2] * 200
