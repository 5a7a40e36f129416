"""Jobs over staff, shipments and rates: made-up rows, and second runs over what a first one wrote."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tests.conftest import data_dir
from tradeworks.plans import documents, shipments, staff, workflow
from tradeworks.plans.common import tables


def test_only_fully_shipped_orders_are_locked(spark):
    rows = [(1, "completed"), (1, " 출하완료"), (2, "Completed "), (2, "preparing"), (3, "출하준비"), (4, "lost")]
    got = shipments.shipped_pos(spark.createDataFrame(rows, "po_id bigint, shipment_status string")).collect()
    assert {r.po_id: r.shipment_status for r in got} == {1: "completed", 2: "preparing", 3: "preparing", 4: "preparing"}


def test_lock_splits_open_changes_into_rejected_and_allowed(spark, tmp_path):
    root = data_dir("sf0.01")
    rejected = {r[0] for r in shipments.shipment_lock(spark, root, str(tmp_path)).collect()}
    allowed = {r[0] for r in spark.read.parquet(f"{tmp_path}/tables/allowed_changes.parquet").collect()}
    ar, pi, po = tables(spark, root, "approval_requests", "proforma_invoices", "purchase_orders")
    assert rejected and allowed and not rejected & allowed
    assert rejected | allowed == {r[0] for r in shipments.open_changes(ar, pi, po).collect()}


def _root_with(spark, root, names, written, folder):
    """A table folder with the ``written`` tables of a run and the others as they were."""
    for name in names:
        source = f"{written}/tables/{name}.parquet" if name in written_names(spark, written, names) else f"{root}/{name}.parquet"
        spark.read.parquet(source).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def written_names(spark, written, names):
    from tradeworks.sources.sinks import committed
    return {n for n in names if committed(spark, f"{written}/tables/{n}.parquet")}


def test_issuing_and_generating_twice_changes_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    issued = shipments.issue_on_shipment(spark, root, f"{tmp_path}/issue").filter("changed").count()
    assert issued
    again = _root_with(spark, root, ["commercial_invoices", "packing_lists", "purchase_orders", "shipments"], f"{tmp_path}/issue", tmp_path / "a")
    assert shipments.issue_on_shipment(spark, again).filter("changed").count() == 0

    made = documents.generate_children(spark, root, out_dir=f"{tmp_path}/children").count()
    children = ["commercial_invoices", "packing_lists", "collections"]
    again = _root_with(spark, root, [*children, "purchase_orders"], f"{tmp_path}/children", tmp_path / "b")
    assert made == sum(spark.read.parquet(f"{again}/{n}.parquet").count() - spark.read.parquet(f"{root}/{n}.parquet").count() for n in children) > 0
    assert documents.generate_children(spark, again).count() == 0


def test_work_orders_continue_numbers_and_are_made_once(spark, tmp_path):
    root = data_dir("sf0.001")
    orders = shipments.issue_work_orders(spark, root, last_so=41, out_dir=f"{tmp_path}/orders").collect()
    so = sorted((r.po_id, r.code) for r in orders if r.kind == "SO")
    assert [c for _, c in so] == [f"SO26{n:04d}" for n in range(42, 42 + len(so))] and so
    assert {r.po_id for r in orders if r.kind == "SHIPMENT"} == {p for p, _ in so} >= {r.po_id for r in orders if r.kind == "MO"}
    linked = spark.read.parquet(f"{tmp_path}/orders/tables/shipments.parquet")
    made = spark.read.parquet(f"{tmp_path}/orders/tables/shipment_orders.parquet")
    assert linked.join(made, ["po_id", "shipment_order_id"]).count() == len(so)
    again = _root_with(spark, root, ["purchase_orders", "po_lines", "shipments"], f"{tmp_path}/orders", tmp_path / "c")
    assert shipments.issue_work_orders(spark, again).count() == 0


def test_corrected_rates_replace_earlier_ones(spark):
    rates = spark.createDataFrame([(1, "usd ", dt.date(2024, 1, 5), D("1300")), (7, "USD", dt.date(2024, 1, 5), D("1200")),
                                   (9, "USD", dt.date(2024, 1, 6), None), (2, "USD", dt.date(2019, 1, 1), D("1100"))],
                                  "rate_id bigint, currency_code string, rate_date date, krw_rate decimal(18,6)")
    days = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 8),)], "day date")
    got = {r.day: r.rate for r in workflow.rates_between(rates, days).collect()}
    assert (got[dt.date(2023, 12, 31)], got[dt.date(2024, 1, 8)]) == (D("1100"), D("1200"))


USERS = ("user_id bigint, employee_no string, user_name string, user_role string, team_id bigint, team_name string, department_id bigint, "
         "department_name string, position_id bigint, position_name string, position_level int, user_status string, created_at timestamp_ntz")


def _users(spark, *rows):
    day = dt.datetime(2024, 3, 1)
    return spark.createDataFrame([(i, no, f"P{i}", role, team, "T", dep, "D", pos, name, level, status, day)
                                  for i, no, role, team, dep, pos, name, level, status in rows], USERS)


def test_employee_numbers_are_unique_and_continue_the_day(spark):
    people = _users(spark, (1, "24030107", "sales", 1, 1, 1, "x", 1, "active"), (2, "24030107", "sales", 1, 1, 1, "x", 1, "active"),
                    (3, "bad", "sales", 1, 1, 1, "x", 1, "active"), (4, None, "sales", 1, 1, 1, "x", 1, "active"))
    got = {r.staff_id: (r.employee_no, r.status) for r in staff.employee_numbers_for(staff.staff_directory(people)).collect()}
    assert got == {1: ("24030107", "kept"), 2: ("24030108", "assigned"), 3: ("24030109", "assigned"), 4: ("24030110", "assigned")}


def test_approvers_and_teams_follow_level_and_status(spark):
    people = staff.staff_directory(_users(
        spark, (1, "1", " Sales", 1, 1, 1, "Lead", 1, "Active "), (2, "2", "sales", 2, 1, 1, "Lead", 1, "on_leave"),
        (3, "3", "sales", 2, 1, 2, "Member", 2, "재직"), (4, "4", "admin", None, 1, 1, "Lead", 1, "퇴직")))
    assert [r.staff_id for r in staff.approver_candidates(people).collect()] == [1]
    assert [(r.team_id, r.n_staff) for r in staff.leaderless_teams(people).collect()] == [(2, 2)]


def test_packages_are_granted_to_active_team_members_only(spark):
    root = data_dir("sf0.01")
    packages = staff.handover_package(spark, root)
    clients, users, po = (t.collect() for t in tables(spark, root, "client_master", "users", "purchase_orders"))
    team = {c.client_id: c.team_id for c in clients}
    user = next(u for u in users if u.user_status == "active" and u.team_id is not None and u.team_id in team.values())
    want = {p.po_id for p in po if p.po_status.strip().lower() in ("confirmed", "확정") and team.get(p.client_id) == user.team_id}
    assert {r.package_id for r in staff.granted(packages, user.user_id).collect()} == want and want
