"""Jobs without a SQL statement: brute force on built rows, round trips and self-checks."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.plans import staff, testreport, workflow
from tradeworks.plans.common import tables
from tradeworks.streaming import changes

D = Decimal


def test_fx_conversion_rules(spark):
    # made-up rows for the test
    rates = spark.createDataFrame([("USD", dt.date(2025, 1, 1), D("1300.000000")),
                                   ("usd ", dt.date(2025, 1, 8), D("1310.000000")),
                                   ("JPY", dt.date(2025, 1, 1), D("0.000769"))],
                                  "currency_code string, effective_date date, rate decimal(18,6)")
    docs = spark.createDataFrame([
        ("PO", 1, "USD", dt.date(2025, 1, 7), D("10.00")),      # rate of Jan 1 (as of)
        ("PO", 2, "USD", dt.date(2025, 1, 8), D("10.00")),      # new rate that day
        ("PO", 3, None, dt.date(2025, 1, 8), D("5.00")),        # missing code means won
        ("PO", 4, " ", dt.date(2025, 1, 8), None),              # NULL amount converts as 0
        ("PO", 5, "JPY", dt.date(2025, 1, 9), D("130000.00")),  # 99.97 after half-up rounding
        ("PO", 6, "EUR", dt.date(2025, 1, 9), D("1.00")),       # no rate: NULL
    ], "doc_type string, doc_id bigint, currency_code string, issue_date date, amount decimal(15,2)")
    dense = workflow.dense_rates(rates, dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    got = {r.doc_id: r.amount_krw for r in workflow.to_krw(docs, dense).collect()}
    assert got == {1: D("13000.00"), 2: D("13100.00"), 3: D("5.00"), 4: D("0.00"), 5: D("99.97"), 6: None}


def _ar(spark, rows):
    return spark.createDataFrame(rows, "approval_request_id bigint, approval_document_type string, "
                                 "approval_document_id string, approval_request_type string, "
                                 "approval_status string")


def test_decisions_apply_restore_and_refuse(spark):
    # made-up rows for the test
    ar = _ar(spark, [(1, "PO", "PO250001", "registration", "pending"),
                     (2, "PO", "PO250002", "삭제요청", "대기"),
                     (3, "PI", "pi250001 ", "modification", "pending"),
                     (4, "PO", "PO250001", "registration", "approved"),
                     (5, "PO", "PO259999", "registration", "pending")])
    pi = spark.createDataFrame([(1, "PI250001", "modification_requested")], "pi_id bigint, pi_code string, pi_status string")
    po = spark.createDataFrame([(1, "PO250001", "registration_requested"), (2, "PO250002", "확정")],
                               "po_id bigint, po_code string, po_status string")
    t = dt.datetime(2025, 3, 1)
    decisions = spark.createDataFrame([(1, "approve", t), (2, "cancel", t), (3, "reject", t),
                                       (3, "approve", t - dt.timedelta(hours=1)), (4, "approve", t),
                                       (5, "approve", t), (9, "approve", t), (1, "archive", t - dt.timedelta(days=1))],
                                      "approval_request_id bigint, action string, decided_at timestamp")
    out = workflow.apply_decision_batch(ar, pi, po, decisions).collect()
    got = {(r.approval_request_id, r.action): (r.new_status, r.request_status, r.reason) for r in out}
    assert got[(1, "approve")] == ("confirmed", "approved", None)
    assert got[(2, "cancel")] == ("confirmed", "cancelled", None)
    assert got[(3, "reject")] == ("rejected", "rejected", None)
    assert got[(3, "approve")][2] == "superseded" and got[(1, "archive")][2] == "superseded"
    assert got[(4, "approve")][2] == "request_not_pending"
    assert got[(5, "approve")][2] == "unknown_document"
    assert got[(9, "approve")][2] == "unknown_request"


def test_completion_authority(spark):
    # made-up rows for the test
    po = spark.createDataFrame([(1, 10, 20), (2, None, 21)],
                               "po_id bigint, po_production_assignee_id bigint, po_shipping_assignee_id bigint")
    people = spark.createDataFrame([(10, "production"), (20, "shipping"), (30, "admin"), (40, "sales")],
                                   "staff_id bigint, role string")
    t = dt.datetime(2025, 1, 1)
    req = spark.createDataFrame([(1, "production", 10, t), (1, "production", 10, t + dt.timedelta(hours=1)),
                                 (1, "shipping", 40, t), (1, "shipping", 30, t + dt.timedelta(hours=2)),
                                 (2, "production", 30, t), (3, "shipping", 20, t)],
                                "po_id bigint, kind string, requester_id bigint, requested_at timestamp")
    got = sorted(((r.po_id, r.kind, r.requester_id, r.reason) for r in
                  workflow.authorise_completions(req, po, people).collect()), key=str)
    assert got == sorted([(1, "production", 10, None), (1, "production", 10, "already_completed"),
                          (1, "shipping", 30, None), (1, "shipping", 40, "not_assignee"),
                          (2, "production", 30, None), (3, "shipping", 20, "unknown_po_or_kind")], key=str)


def test_master_upsert_inserts_updates_and_refuses(spark):
    # made-up rows for the test
    clients = spark.createDataFrame([(1, "C001", "Alpha"), (2, "C002", "Beta")],
                                    "client_id bigint, client_code string, client_name string")
    changes_ = spark.createDataFrame([(" c001", "Alpha Ltd"), ("C003", "Gamma"), ("C004", "Delta"),
                                      ("c004 ", "Delta again"), ("", "Nameless")],
                                     "client_code string, client_name string")
    merged, outcome = workflow.upsert_masters(clients, changes_, "client_code", "client_id")
    rows = {r.client_id: r.client_name for r in merged.collect()}
    assert rows == {1: "Alpha Ltd", 2: "Beta", 3: "Gamma"}
    reasons = sorted((r.code_norm, r.reason) for r in outcome.collect())
    assert reasons == [("", "missing_code"), ("C001", None), ("C003", None),
                       ("C004", "duplicate_code_in_batch"), ("C004", "duplicate_code_in_batch")]
    buyers = spark.createDataFrame([(1, "b@x.com", 1)], "buyer_id bigint, buyer_code string, client_id bigint")
    bchanges = spark.createDataFrame([("b@x.com", 2), ("new@x.com", 9)], "buyer_code string, client_id bigint")
    _, bout = workflow.upsert_masters(buyers, bchanges, "buyer_code", "buyer_id", {"client_id": clients})
    assert sorted((r.code_norm, r.reason) for r in bout.collect()) == [
        ("B@X.COM", None), ("NEW@X.COM", "unknown_client_id")]


def test_routing_matches_brute_force(spark):
    root = data_dir("sf0.001")
    pi, po = tables(spark, root, "proforma_invoices", "purchase_orders")
    people = staff.directory(spark, root)
    got = {(r.doc_type, r.doc_id): (r.new_status, r.approver_id) for r in
           workflow.route_documents(pi, po, people).collect()}
    st = {r.staff_id: r for r in people.collect()}
    leads = {}
    for r in st.values():
        if r.level == 1 and r.active and r.team_id is not None:
            leads[r.team_id] = min(leads.get(r.team_id, r.staff_id), r.staff_id)
    want = {}
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        for r in df.select(f"{p}_id", f"{p}_status", "manager_id").collect():
            if (r[1] or "").strip().lower() not in ("draft", "초안"):
                continue
            m = st.get(r.manager_id)
            if m is not None and m.level == 1:
                want[(kind, r[0])] = ("confirmed", None)
            else:
                want[(kind, r[0])] = ("pending_approval", leads.get(m.team_id) if m else None)
    assert got == want


def test_line_resync_replaces_only_drifted_pos(spark):
    root = data_dir("sf0.001")
    po, pi, pi_lines, po_lines = tables(spark, root, "purchase_orders", "proforma_invoices", "pi_lines", "po_lines")
    new = workflow.lines_from_pi(po, pi, pi_lines, po_lines)
    changed = {r.po_id for r in new.select("po_id").distinct().collect()}
    out = workflow.replace_children(po_lines, new, "po_id")
    before = {}
    for r in po_lines.collect():
        before.setdefault(r.po_id, []).append(tuple(r))
    after = {}
    for r in out.collect():
        after.setdefault(r.po_id, []).append(tuple(r))
    for po_id, rows in before.items():
        if po_id not in changed:
            assert sorted(rows, key=str) == sorted(after[po_id], key=str)
    assert changed and all(po_id in after for po_id in changed)
    ids = [r.po_item_id for r in out.collect()]
    assert len(ids) == len(set(ids))


def test_change_propagation_batch(spark):
    # made-up rows for the test
    pi = spark.createDataFrame([(1, "PI250001", "Old Co", None, None, None, None)],
                               "pi_id bigint, pi_code string, pi_client_name string, pi_client_address string, "
                               "pi_country string, pi_currency_code string, pi_buyer_name string")
    po = spark.createDataFrame([(10, "PO250010", " pi250001", "Old Co", None, None, "USD", "Kim")],
                               "po_id bigint, po_code string, pi_id string, po_client_name string, "
                               "po_client_address string, po_country string, po_currency_code string, "
                               "po_buyer_name string")
    ci = spark.createDataFrame([(100, 10), (101, 10)], "ci_id bigint, po_id bigint")
    pl = spark.createDataFrame([(200, 10)], "pl_id bigint, po_id bigint")
    t = dt.datetime(2025, 1, 1)
    feed = spark.createDataFrame([(1, "PI", 1, "client_name", "New Co", t),
                                  (2, "PO", 10, "currency_code", "EUR", t),
                                  (3, "PO", 10, "unknown_field", "x", t)],
                                 "change_id bigint, doc_type string, doc_id bigint, field string, "
                                 "new_value string, changed_at timestamp")
    updates, revisions = changes.propagate(feed, pi, po, ci, pl)
    assert sorted((r.child_type, r.child_id, r.column, r.value) for r in updates.collect()) == [
        ("CI", 100, "ci_currency_code", "EUR"), ("CI", 101, "ci_currency_code", "EUR"),
        ("PO", 10, "po_client_name", "New Co")]
    assert sorted((r.change_id, r.old_value, r.n_children) for r in revisions.collect()) == [
        (1, "Old Co", 1), (2, "USD", 2)]


def _xml(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_report_build_and_verify_on_made_up_results(spark):
    # made-up build results and test sources for the test
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _xml(f"{root}/results/Auth/TEST-com.x.auth.LoginTest.xml",
         '<testsuite name="Display name"><testcase name="ok" time="0.5"/>'
         '<testcase name="bad" time="0.25"><failure message="expected 1&#10;but was 2">trace</failure></testcase>'
         '<testcase name="skip" time="0"><skipped/></testcase></testsuite>')
    _xml(f"{root}/results/Auth/TEST-com.x.auth.integration.FlowTest.xml",
         '<testsuite><testcase name="flow" time="1.0"><error message="boom"/></testcase></testsuite>')
    _xml(f"{root}/results/Master/TEST-com.x.master.ItemIntegrationTest.xml",
         '<testsuite><testcase name="i1" time="0.1"/></testsuite>')
    _xml(f"{root}/results/Auth/jacoco.xml",
         '<report name="auth"><counter type="LINE" missed="25" covered="75"/>'
         '<counter type="BRANCH" missed="0" covered="0"/></report>')
    _xml(f"{root}/src/Auth/LoginTest.java", "package com.x.auth;\n\npublic class LoginTest {\n}\n")
    _xml(f"{root}/src/Auth/FlowTest.java", "package com.x.auth.integration;\n\npublic class FlowTest {\n}\n")
    summary = testreport.build(spark, f"{root}/results", f"{root}/src", f"{root}/report")
    rows = {(r.kind, r.service): r for r in summary.collect()}
    auth = rows[("unit", "Auth")]
    assert (auth.n_methods, auth.n_pass, auth.n_fail, auth.n_skip) == (3, 1, 1, 1)
    assert auth.line_coverage == 75.0 and auth.branch_coverage == 0.0
    assert rows[("integration", "Auth")].n_error == 1
    assert rows[("integration", "Master")].n_methods == 1
    assert rows[("unit", "TOTAL")].n_methods == 3 and rows[("integration", "TOTAL")].n_methods == 2
    detail = spark.read.parquet(f"{root}/report/detail").filter(F.col("method") == "bad").first()
    assert detail.reason == "expected 1" and detail.class_simple == "LoginTest"
    checks = testreport.verify(spark, f"{root}/results", f"{root}/src", f"{root}/report")
    assert all(r.ok for r in checks.collect())


def test_restore_round_trip(spark):
    out = workflow.restore_from_backup(spark, data_dir("odd"))
    rows = out.collect()
    assert len(rows) == 4 and all(r.n_differs == 0 for r in rows) and any(r.n_restored > 0 for r in rows)


def test_items_snapshot_elements_match_sql(spark):
    from tests.compare import duck
    from tradeworks.plans import rollups
    root = data_dir("odd")
    got = rollups.items_snapshot(spark, root).select("po_id", F.posexplode("items").alias("pos", "e")) \
        .select("po_id", "pos", "e.*").collect()
    con = duck(root)
    want = con.execute("""
        SELECT l.po_id, (row_number() OVER (PARTITION BY l.po_id ORDER BY l.po_item_id) - 1)::INT pos,
               coalesce(item_id, 0), po_item_name, po_item_qty, coalesce(po_item_unit, ''),
               po_item_unit_price, po_item_amount, coalesce(po_item_remark, '')
        FROM po_lines l JOIN purchase_orders p ON p.po_id = l.po_id""").fetchall()
    assert sorted(tuple(r) for r in got) == sorted(want)
    n_po = con.execute("SELECT count(*) FROM purchase_orders").fetchall()[0][0]
    assert rollups.items_snapshot(spark, root).count() == n_po


def test_contacts_match_brute_force(spark):
    root = data_dir("sf0.001")
    buyers, clients = tables(spark, root, "buyer_master", "client_master")
    people = staff.directory(spark, root)
    got = sorted((r.writer_id, r.buyer_id) for r in staff.sync_contacts(buyers, clients, people).collect())
    team_of = {r.client_id: r.team_id for r in clients.collect()}
    sales = {}
    for r in people.collect():
        if r.role == "sales" and r.active and r.team_id is not None:
            sales.setdefault(r.team_id, []).append(r.staff_id)
    want = sorted((w, b.buyer_id) for b in buyers.collect()
                  for w in sales.get(team_of.get(b.client_id), []))
    assert got == want and got


def _norm(s):
    return (s or "").strip().lower()


def test_dashboard_figures_match_direct_counts(spark):
    root = data_dir("sf0.001")
    pi, po, co, ar = tables(spark, root, "proforma_invoices", "purchase_orders", "collections", "approval_requests")
    figures = {(r.role, r.kpi): r.value for r in staff.dashboard_kpis(spark, root).collect()}
    pos = po.select("po_status").collect()
    assert figures[("admin", "po_total")] == len(pos)
    assert figures[("admin", "po_confirmed")] == sum(_norm(r.po_status) in ("confirmed", "확정") for r in pos)
    pending = sum(_norm(r.approval_status) in ("pending", "대기") for r in ar.select("approval_status").collect())
    assert figures[("approver", "approvals_pending")] == pending
    unpaid_usd = sum(float(r.collection_sales_amount) for r in co.collect()
                     if _norm(r.collection_status) not in ("paid", "수금완료")
                     and (r.currency_code or "").strip().upper() == "USD")
    assert abs(figures.get(("sales", "outstanding_USD"), 0.0) - unpaid_usd) < 0.01


def test_handover_packages_hold_their_window_and_team(spark):
    root = data_dir("sf0.001")
    packages = staff.handover_package(spark, root).collect()
    assert packages
    for p in packages:
        assert p.n_items == len(p.items)
        assert all(p.window_start <= i.on <= p.window_end for i in p.items)
        assert p.viewers == sorted(set(p.viewers))


def test_buyer_cascade_adds_missing_buyer_columns(spark):
    from tradeworks.plans import repair
    root = data_dir("sf0.001")
    buyers, pi, po, ci, pl = tables(spark, root, "buyer_master", "proforma_invoices", "purchase_orders",
                                    "commercial_invoices", "packing_lists")
    # an older table version without the buyer columns
    old = {"pi": pi.drop("pi_buyer_name"), "po": po.drop("po_buyer_name"),
           "ci": ci.drop("ci_buyer"), "pl": pl.drop("pl_buyer")}
    out = repair.backfill_buyers(buyers, old["pi"], old["po"], old["ci"], old["pl"])
    assert "pi_buyer_name" in out["proforma_invoices"].columns and "pl_buyer" in out["packing_lists"].columns
    first = {r.client_id: r.buyer_name for r in repair.first_buyers(buyers).collect()}
    got = {r.pi_id: r.pi_buyer_name for r in out["proforma_invoices"].collect()}
    assert all(got[r.pi_id] == first.get(r.client_id) for r in pi.select("pi_id", "client_id").collect())
