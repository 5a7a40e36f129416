"""Staff, teams and access: who approves, who sees what, sessions and handovers.

The staff directory is the ``users`` table with its labels read: one row per
person with team, department, position level, role and whether they are
active.  Every job here is a join, aggregate or window over that directory and
the document tables; per-team fan-outs are bounded by team size.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import currency, hours_between, norm_code
from tradeworks.functions.text import safe_file_name
from tradeworks.operators import sequence_numbers
from tradeworks.plans.common import tables
from tradeworks.plans.outbox import CURRENT_OUTBOX_SQL
from tradeworks.streaming.outbox import fold_versions


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def staff_activity(pi: DataFrame, po: DataFrame, co: DataFrame, ar: DataFrame) -> DataFrame:
    """Every staff action found in the documents: (staff_id, kind, at, client_id)."""
    def ev(df, who, kind, at, client="client_id"):
        c = F.col(client) if client else F.lit(None).cast("bigint")
        return df.filter(F.col(who).isNotNull() & F.col(at).isNotNull()).select(
            F.col(who).alias("staff_id"), F.lit(kind).alias("kind"),
            F.col(at).cast("timestamp_ntz").alias("at"), c.alias("client_id"))
    decided = ar.filter(~L.is_pending("approval_status"))
    return _union([
        ev(pi, "manager_id", "manager", "created_at"),
        ev(po, "manager_id", "manager", "created_at"),
        ev(co, "manager_id", "collector", "created_at"),
        ev(ar, "approval_requester_id", "requester", "approval_requested_at", None),
        ev(decided, "approval_approver_id", "approver", "approval_reviewed_at", None),
        ev(po, "po_production_assignee_id", "production", "updated_at"),
        ev(po, "po_shipping_assignee_id", "shipping", "updated_at"),
    ])


def staff_directory(users: DataFrame) -> DataFrame:
    """One row per person of ``users``; roles in lower case, unknown statuses count as not active."""
    return users.select(
        F.col("user_id").alias("staff_id"), F.col("user_name").alias("name"), "employee_no", "team_id", "team_name",
        "department_id", "department_name", "position_id", F.col("position_level").alias("level"),
        L.label_key("user_role").alias("role"), F.to_date("created_at").alias("joined_on"),
        F.coalesce(L.user_status("user_status") == "active", F.lit(False)).alias("active"))


def directory(spark: SparkSession, root: str) -> DataFrame:
    """The staff directory of the tables under ``root``."""
    return staff_directory(*tables(spark, root, "users"))


# ---------------------------------------------------------------- approvers and teams

def approver_candidates(staff: DataFrame) -> DataFrame:
    return staff.filter((F.col("level") == 1) & F.col("active")) \
                .select("staff_id", "name", "team_id", "department_id")


def approvers(spark: SparkSession, root: str) -> DataFrame:
    """Approver candidates: active staff at position level 1."""
    return approver_candidates(directory(spark, root))


def leaderless_teams(staff: DataFrame) -> DataFrame:
    members = staff.filter(F.col("team_id").isNotNull()).groupBy("team_id").agg(
        F.min("team_name").alias("team_name"), F.count(F.lit(1)).alias("n_staff"),
        F.count(F.when((F.col("level") == 1) & F.col("active"), 1)).alias("__leaders"))
    return members.filter(F.col("__leaders") == 0).drop("__leaders")


def teams_without_leader(spark: SparkSession, root: str) -> DataFrame:
    """Teams of which no active member has position level 1."""
    return leaderless_teams(directory(spark, root))


# ---------------------------------------------------------------- employee numbers

MAX_PER_DAY = 99


def employee_numbers_for(staff: DataFrame) -> DataFrame:
    """A number of their own for everyone: the join date as yyMMdd and a two-digit sequence.

    The lowest staff_id with a well-formed number keeps it.  The others (no
    number, a malformed one, or one given out before) get the numbers after
    the last one used on their join date, in staff_id order; beyond 99 a day
    they are rejected.
    """
    own = F.when(F.trim("employee_no").rlike("^[0-9]{8}$"), F.trim("employee_no"))
    people = staff.select("staff_id", "joined_on", own.alias("__no"))
    holders = people.filter(F.col("__no").isNotNull()).groupBy("__no").agg(F.min("staff_id").alias("staff_id"))
    kept = holders.join(people.select("staff_id", "joined_on"), "staff_id") \
        .select("staff_id", "joined_on", F.col("__no").alias("employee_no"), F.lit("kept").alias("status"))
    used = holders.groupBy(F.substring("__no", 1, 6).alias("__day")) \
        .agg(F.max(F.substring("__no", 7, 2).cast("int")).alias("__last"))
    new = people.join(holders, "staff_id", "left_anti").withColumn("__day", F.date_format("joined_on", "yyMMdd"))
    new = sequence_numbers(new, ["__day"], ["staff_id"], name="__n").join(used, "__day", "left") \
        .withColumn("__seq", F.coalesce("__last", F.lit(0)) + F.col("__n"))
    ok = F.col("joined_on").isNotNull() & (F.col("__seq") <= MAX_PER_DAY)
    number = F.concat("__day", F.lpad(F.col("__seq").cast("string"), 2, "0"))
    return kept.unionByName(new.select(
        "staff_id", "joined_on", F.when(ok, number).alias("employee_no"),
        F.when(ok, "assigned").when(F.col("joined_on").isNull(), "no_join_date").otherwise("rejected_daily_cap").alias("status")))


def employee_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Employee numbers of all staff, with new ones for those whose number is missing, malformed or given out twice."""
    return employee_numbers_for(directory(spark, root))


# ---------------------------------------------------------------- visibility

def visible_clients_for(clients: DataFrame, docs: DataFrame, user: DataFrame) -> DataFrame:
    """Clients a user sees: admins all; sales those of their team and of the teams of their department;
    others the clients of their documents.

    ``user`` has the columns staff_id, role and team_id: one row for each team whose clients the
    user may see.  ``docs`` holds (manager_id, client_id).
    """
    u = user.select(F.col("staff_id").alias("__u"), F.col("role").alias("__role"),
                    F.col("team_id").alias("__team"))
    c = clients.select("client_id", "client_code", "team_id")
    # whether the user is an admin is one value: a scalar subquery, not a key-less join
    is_admin = u.select(F.coalesce(F.max((F.col("__role") == "admin").cast("int")), F.lit(0))).scalar()
    admin = c.filter(is_admin == 1).withColumn("via", F.lit("admin"))
    team = c.join(u.filter(F.col("__role") == "sales"), c["team_id"] == F.col("__team"),
                  "left_semi").withColumn("via", F.lit("team"))
    own = docs.join(u.filter(~F.col("__role").isin("admin", "sales")),
                    docs["manager_id"] == F.col("__u"), "left_semi").select("client_id").distinct()
    linked = c.join(own, "client_id", "left_semi").withColumn("via", F.lit("document"))
    return admin.unionByName(team).unionByName(linked).select("client_id", "client_code", "via")


def visible_clients(spark: SparkSession, root: str, user_id: int | None = None,
                    role: str | None = None) -> DataFrame:
    """Clients visible to one user (default: the staff member managing the most documents)."""
    clients, pi, po = tables(spark, root, "client_master", "proforma_invoices", "purchase_orders")
    staff = directory(spark, root)
    docs = pi.select("manager_id", "client_id").unionByName(po.select("manager_id", "client_id"))
    if user_id is None:
        busiest = docs.groupBy("manager_id").agg(F.count(F.lit(1)).alias("__n")) \
                      .select(F.min(F.struct(-F.col("__n"), F.col("manager_id"))).alias("__b"))
        user = staff.join(busiest, staff["staff_id"] == F.col("__b.manager_id"), "left_semi")
    else:
        user = staff.filter(F.col("staff_id") == user_id)
    if role is not None:
        user = user.withColumn("role", F.lit(role))
    own = user.select("staff_id", "role", "team_id", "department_id")
    teams = staff.filter("team_id is not null").select("department_id", F.col("team_id").alias("__team")).distinct()
    shared = own.join(teams, "department_id").select("staff_id", "role", F.col("__team").alias("team_id"))
    return visible_clients_for(clients, docs, own.drop("department_id").unionByName(shared))


# ---------------------------------------------------------------- contacts and packages

def sync_contacts(buyers: DataFrame, clients: DataFrame, staff: DataFrame,
                  existing: DataFrame | None = None) -> DataFrame:
    """One contact per (buyer, active sales staff of the buyer's client's team).

    The fan-out is by team: a buyer meets only its team's sales staff, whose
    number is bounded by the team size.  Contacts already held by the same
    writer for the same e-mail are skipped.
    """
    sales = staff.filter((F.col("role") == "sales") & F.col("active") & F.col("team_id").isNotNull()) \
                 .select(F.col("staff_id").alias("writer_id"), "team_id")
    b = buyers.join(clients.select("client_id", "team_id"), "client_id") \
              .filter(F.col("team_id").isNotNull())
    contacts = b.join(sales, "team_id").select(
        "writer_id", "client_id", "buyer_id", F.trim("buyer_name").alias("contact_name"),
        F.lower(F.trim("buyer_email")).alias("contact_email"), F.col("buyer_tel").alias("contact_tel"))
    if existing is not None:
        contacts = contacts.join(existing.select("writer_id", "contact_email"),
                                 ["writer_id", "contact_email"], "left_anti")
    return contacts


def contact_sync(spark: SparkSession, root: str) -> DataFrame:
    """Sales contacts: every buyer of a client with each active sales person of its team."""
    buyers, clients = tables(spark, root, "buyer_master", "client_master")
    return sync_contacts(buyers, clients, directory(spark, root))


def owned(contacts: DataFrame, user_id: int, is_admin: bool = False) -> DataFrame:
    return contacts if is_admin else contacts.filter(F.col("writer_id") == user_id)


def owned_rows(spark: SparkSession, root: str, user_id: int | None = None,
               is_admin: bool = False) -> DataFrame:
    """Contacts one user may see: their own by writer (default user: the lowest writer id)."""
    contacts = contact_sync(spark, root)
    if user_id is None:
        user_id = contacts.select(F.min("writer_id")).scalar()
        return contacts.filter(F.col("writer_id") == user_id) if not is_admin else contacts
    return owned(contacts, user_id, is_admin)


def po_timeline(po, ci, pl, co, ar, outbox) -> DataFrame:
    """Activities of each PO as (po_id, kind, ref, on): issue, invoices, packing, collections,
    approval requests and sent mails."""
    codes = po.select("po_id", F.upper(F.trim("po_code")).alias("__code"))
    mails = fold_versions(outbox).filter(F.col("status") == "SENT") \
        .select(F.upper(F.trim("po_code")).alias("__code"), "outbox_id", "processed_at")
    return _union([
        po.select("po_id", F.lit("po_issued").alias("kind"), F.col("po_code").alias("ref"),
                  F.col("po_issue_date").alias("on")),
        ci.select("po_id", F.lit("ci_issued").alias("kind"), F.col("ci_code").alias("ref"),
                  F.col("ci_invoice_date").alias("on")),
        pl.select("po_id", F.lit("pl_issued").alias("kind"), F.col("pl_code").alias("ref"),
                  F.col("pl_invoice_date").alias("on")),
        co.select("po_id", F.lit("collection_issued").alias("kind"),
                  F.col("collection_id").cast("string").alias("ref"),
                  F.col("collection_issue_date").alias("on")),
        ar.filter(F.upper(F.trim("approval_document_type")) == "PO").select(
            F.upper(F.trim("approval_document_id")).alias("__code"),
            F.lit("approval_requested").alias("kind"),
            F.col("approval_request_id").cast("string").alias("ref"),
            F.to_date("approval_requested_at").alias("on")).join(codes, "__code").drop("__code"),
        mails.join(codes, "__code").select("po_id", F.lit("mail_sent").alias("kind"),
                                           F.col("outbox_id").cast("string").alias("ref"),
                                           F.to_date("processed_at").alias("on")),
    ]).filter(F.col("po_id").isNotNull() & F.col("on").isNotNull())


def build_packages(po, timeline, clients, staff, window_days: int = 90) -> DataFrame:
    """One handover package per confirmed PO: its activities within [issue, issue + window]
    and the active members of its client's team as viewers."""
    specs = po.filter(L.doc_status("po_status") == "confirmed").select(
        "po_id", "client_id", F.col("po_issue_date").alias("window_start"),
        F.date_add("po_issue_date", window_days).alias("window_end"))
    items = timeline.join(specs.select("po_id", "window_start", "window_end"), "po_id") \
        .filter(F.col("on").between(F.col("window_start"), F.col("window_end"))) \
        .groupBy("po_id").agg(F.array_sort(F.collect_list(F.struct("on", "kind", "ref"))).alias("items"))
    viewers = staff.filter(F.col("active") & F.col("team_id").isNotNull()) \
        .groupBy("team_id").agg(F.array_sort(F.collect_set("staff_id")).alias("viewers"))
    team = clients.select("client_id", "team_id")
    return specs.join(items, "po_id", "left").join(team, "client_id", "left") \
        .join(viewers, "team_id", "left").select(
            F.col("po_id").alias("package_id"), "po_id", "window_start", "window_end",
            F.coalesce(F.size("items"), F.lit(0)).alias("n_items"),
            F.coalesce("items", F.array().cast("array<struct<on:date,kind:string,ref:string>>")).alias("items"),
            F.coalesce("viewers", F.array().cast("array<bigint>")).alias("viewers"))


def po_activities(activities: DataFrame, po: DataFrame) -> DataFrame:
    """Sales activities of each PO as (po_id, kind, ref, on); of POs that share a code the lowest po_id has them."""
    codes = po.select(norm_code("po_code").alias("__code"), "po_id").groupBy("__code").agg(F.min("po_id").alias("po_id"))
    log = activities.select(norm_code("po_id").alias("__code"), L.activity_type("activity_type").alias("kind"),
                            F.col("activity_id").cast("string").alias("ref"), F.col("activity_date").alias("on"))
    return log.join(codes, "__code").select("po_id", "kind", "ref", "on")


def handover_package(spark: SparkSession, root: str, window_days: int = 90) -> DataFrame:
    """Handover packages of confirmed POs: activities in the window, team members as viewers."""
    po, activities, clients = tables(spark, root, "purchase_orders", "activities", "client_master")
    return build_packages(po, po_activities(activities, po), clients, directory(spark, root), window_days)


def granted(packages: DataFrame, user_id: int) -> DataFrame:
    return packages.filter(F.array_contains("viewers", F.lit(user_id)))


def granted_rows(spark: SparkSession, root: str, user_id: int | None = None) -> DataFrame:
    """Handover packages that list the user as a viewer (default: the lowest active staff id)."""
    packages = handover_package(spark, root)
    if user_id is None:
        staff = directory(spark, root).filter("active")
        user_id = staff.select(F.min("staff_id")).scalar()
        return packages.filter(F.array_contains("viewers", user_id))
    return granted(packages, user_id)


# ---------------------------------------------------------------- sessions

def sessions(activity: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Group each person's actions into sessions separated by idle gaps longer than ``gap``.

    A session window over all of one person's actions would put a very
    active person in one task.  Instead sessions are built per (person, day),
    where the work is bounded by one day's actions; only a day's first
    session can continue the previous day's last one, so those are stitched
    with a window over a person's days (one row per day, bounded by the
    calendar).  The result equals one session window over everything.
    """
    local = activity.withColumn("__day", F.to_date("at")) \
        .groupBy("staff_id", "__day", F.session_window("at", gap).alias("__s")).agg(
            F.count(F.lit(1)).alias("n_events"), F.collect_set("kind").alias("kinds")) \
        .select("staff_id", "__day", F.col("__s.start").alias("start"), F.col("__s.end").alias("end"),
                "n_events", "kinds")
    days = local.groupBy("staff_id", "__day").agg(
        F.min("start").alias("__first"), F.max("start").alias("__last_start"),
        F.max("end").alias("__last_end"), F.count(F.lit(1)).alias("__n"))
    by_day = Window.partitionBy("staff_id").orderBy("__day")
    joins_prev = F.coalesce((F.lag("__day").over(by_day) == F.date_sub("__day", 1)) &
                            (F.col("__first") < F.lag("__last_end").over(by_day)), F.lit(False))
    days = days.withColumn("__joins", joins_prev)
    # the last session of a day starts a new chain unless the day is one session that
    # itself continues the previous day
    brk = ~((F.col("__n") == 1) & F.col("__joins"))
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("__last_key", F.last(F.when(brk, F.col("__last_start")), ignorenulls=True)
                           .over(upto))
    days = days.withColumn("__first_key", F.when(F.col("__joins"), F.lag("__last_key").over(by_day))
                           .otherwise(F.col("__first")))
    keyed = local.join(days.select("staff_id", "__day", "__first", "__first_key"), ["staff_id", "__day"]) \
        .withColumn("__key", F.when(F.col("start") == F.col("__first"), F.col("__first_key"))
                    .otherwise(F.col("start")))
    merged = keyed.groupBy("staff_id", "__key").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("n_events").alias("n_events"), F.array_sort(F.array_distinct(F.flatten(
            F.collect_list("kinds")))).alias("kinds"))
    return merged.select("staff_id", "session_start", "session_end",
                         F.col("n_events").cast("bigint").alias("n_events"), "kinds")


def sessions_by_window(activity: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """The same sessions from one session window per person (the plain form, for comparison)."""
    s = activity.groupBy("staff_id", F.session_window("at", gap).alias("__s")).agg(
        F.count(F.lit(1)).alias("n_events"), F.collect_set("kind").alias("kinds"))
    return s.select("staff_id", F.col("__s.start").alias("session_start"),
                    F.col("__s.end").alias("session_end"), "n_events", F.array_sort("kinds").alias("kinds"))


def user_sessions(spark: SparkSession, root: str, gap: str = "30 minutes") -> DataFrame:
    """Staff work sessions from document and approval activity, split by idle gaps."""
    pi, po, co, ar = tables(spark, root, "proforma_invoices", "purchase_orders", "collections",
                            "approval_requests")
    return sessions(staff_activity(pi, po, co, ar), gap)


# ---------------------------------------------------------------- dashboard

def kpis(pi, po, co, ar, as_of: dt.date) -> DataFrame:
    """Dashboard figures per role as (role, kpi, value)."""
    month = F.trunc(F.lit(as_of), "month")
    po_s = L.doc_status("po_status")
    docs = po.agg(
        F.count(F.lit(1)).alias("po_total"),
        F.count(F.when(po_s == "confirmed", 1)).alias("po_confirmed"),
        F.count(F.when(po_s.isin(*L.AWAITING_STATUSES), 1)).alias("po_awaiting_approval"),
        F.count(F.when(F.col("po_issue_date") >= month, 1)).alias("po_issued_this_month"))
    pis = pi.agg(F.count(F.lit(1)).alias("pi_total"),
                 F.count(F.when(L.doc_status("pi_status") == "confirmed", 1)).alias("pi_confirmed"))
    timed = ~L.is_pending("approval_status") & F.col("approval_reviewed_at").isNotNull() & \
        F.col("approval_requested_at").isNotNull()
    appr = ar.agg(F.count(F.when(L.is_pending("approval_status"), 1)).alias("approvals_pending"),
                  F.avg(F.when(timed, hours_between("approval_reviewed_at", "approval_requested_at")))
                  .alias("approval_avg_hours"))
    cur = currency("currency_code")
    outstanding = co.filter(~L.is_paid("collection_status")).groupBy(cur.alias("__c")).agg(
        F.sum("collection_sales_amount").cast("double").alias("__v"),
        F.count(F.lit(1)).alias("__n"))
    per_cur = outstanding.select(F.lit("sales").alias("role"),
                                 F.concat(F.lit("outstanding_"), "__c").alias("kpi"), "__v") \
        .unionByName(outstanding.select(F.lit("sales").alias("role"),
                                        F.concat(F.lit("unpaid_count_"), "__c").alias("kpi"),
                                        F.col("__n").cast("double").alias("__v")))

    def melt(df, role, names):
        return _union([df.select(F.lit(role).alias("role"), F.lit(n).alias("kpi"),
                                 F.col(n).cast("double").alias("__v")) for n in names])
    rows = _union([
        melt(docs, "admin", ["po_total", "po_confirmed", "po_awaiting_approval"]),
        melt(pis, "admin", ["pi_total", "pi_confirmed"]),
        melt(docs, "sales", ["po_issued_this_month", "po_awaiting_approval"]),
        melt(appr, "approver", ["approvals_pending", "approval_avg_hours"]),
        per_cur,
    ])
    return rows.withColumnRenamed("__v", "value")


def dashboard_kpis(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Dashboard figures shown to each role (admin, sales, approver), one row per figure."""
    pi, po, co, ar = tables(spark, root, "proforma_invoices", "purchase_orders", "collections",
                            "approval_requests")
    return kpis(pi, po, co, ar, as_of)


# ---------------------------------------------------------------- mails

def bundle_mails(outbox, po, ci, pl) -> DataFrame:
    """One record per sent mail: its document types and attached PDF names (the PO's documents)."""
    sent = fold_versions(outbox).filter(F.col("status") == "SENT") \
        .select("outbox_id", "event_type", "document_code", F.upper(F.trim("po_code")).alias("__code"),
                "processed_at")
    docs = _union([
        po.select("po_id", F.lit("PO").alias("doc_type"),
                  safe_file_name("po_code", "po_client_name").alias("file_name")),
        ci.select("po_id", F.lit("CI").alias("doc_type"),
                  safe_file_name("ci_code", "ci_client_name").alias("file_name")),
        pl.select("po_id", F.lit("PL").alias("doc_type"),
                  safe_file_name("pl_code", "pl_client_name").alias("file_name")),
    ]).filter(F.col("po_id").isNotNull())
    per_po = docs.groupBy("po_id").agg(
        F.array_sort(F.collect_set("doc_type")).alias("doc_types"),
        F.array_sort(F.collect_list("file_name")).alias("attachments"))
    codes = po.select("po_id", F.upper(F.trim("po_code")).alias("__code"))
    j = sent.join(codes, "__code", "left").join(per_po, "po_id", "left")
    return j.select("outbox_id", "event_type", "document_code", "po_id", "processed_at",
                    F.coalesce("doc_types", F.array().cast("array<string>")).alias("doc_types"),
                    F.coalesce("attachments", F.array().cast("array<string>")).alias("attachments"))


def mail_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Each sent mail with the document types and attachment file names of its PO."""
    outbox, po, ci, pl = tables(spark, root, "mail_outbox", "purchase_orders",
                                "commercial_invoices", "packing_lists")
    return bundle_mails(outbox, po, ci, pl)


_UNSAFE = r'[\\/:*?"<>|\p{Cc}]'


def _file_sql(code: str, name: str) -> str:
    return (f"regexp_replace(CASE WHEN coalesce(trim({name}), '') = '' THEN trim({code}) "
            f"ELSE trim({code}) || '_' || trim({name}) END, '{_UNSAFE}', '_', 'g') || '.pdf'")


MAIL_BUNDLE_SQL = f"""
WITH cur AS ({CURRENT_OUTBOX_SQL}),
docs AS (SELECT po_id, 'PO' t, {_file_sql('po_code', 'po_client_name')} f FROM purchase_orders
         UNION ALL SELECT po_id, 'CI', {_file_sql('ci_code', 'ci_client_name')} FROM commercial_invoices
         UNION ALL SELECT po_id, 'PL', {_file_sql('pl_code', 'pl_client_name')} FROM packing_lists),
per AS (SELECT po_id, list_sort(list_distinct(list(t))) doc_types, list_sort(list(f)) attachments
        FROM docs WHERE po_id IS NOT NULL GROUP BY 1),
codes AS (SELECT po_id, upper(trim(po_code)) code FROM purchase_orders)
SELECT m.outbox_id, m.event_type, m.document_code, k.po_id, m.processed_at,
  coalesce(per.doc_types, []) doc_types, coalesce(per.attachments, []) attachments
FROM cur m LEFT JOIN codes k ON k.code = upper(trim(m.po_code)) LEFT JOIN per ON per.po_id = k.po_id
WHERE upper(trim(m.status)) = 'SENT'
"""

_ACTIVITY_SQL = """
SELECT manager_id staff_id, 'manager' kind, created_at t FROM proforma_invoices WHERE manager_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL SELECT manager_id, 'manager', created_at FROM purchase_orders WHERE manager_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL SELECT manager_id, 'collector', created_at FROM collections WHERE manager_id IS NOT NULL AND created_at IS NOT NULL
UNION ALL SELECT approval_requester_id, 'requester', approval_requested_at FROM approval_requests
  WHERE approval_requester_id IS NOT NULL AND approval_requested_at IS NOT NULL
UNION ALL SELECT approval_approver_id, 'approver', approval_reviewed_at FROM approval_requests
  WHERE approval_approver_id IS NOT NULL AND approval_reviewed_at IS NOT NULL
    AND NOT coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false)
UNION ALL SELECT po_production_assignee_id, 'production', updated_at FROM purchase_orders
  WHERE po_production_assignee_id IS NOT NULL AND updated_at IS NOT NULL
UNION ALL SELECT po_shipping_assignee_id, 'shipping', updated_at FROM purchase_orders
  WHERE po_shipping_assignee_id IS NOT NULL AND updated_at IS NOT NULL
"""

USER_SESSIONS_SQL = f"""
WITH a AS ({_ACTIVITY_SQL}),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END brk
      FROM a WINDOW w AS (PARTITION BY staff_id ORDER BY t)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY staff_id ORDER BY t, brk DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) sid FROM g)
SELECT staff_id, min(t) session_start, max(t) + INTERVAL 30 MINUTE session_end, count(*)::BIGINT n_events,
  list_sort(list_distinct(list(kind))) kinds
FROM s GROUP BY staff_id, sid
"""

STAFF_DIRECTORY_SQL = """
SELECT user_id staff_id, user_name name, employee_no, team_id, team_name, department_id, department_name, position_id,
  position_level level, lower(trim(user_role)) role, created_at::DATE joined_on,
  coalesce(lower(trim(user_status)) IN ('active', '재직'), false) active
FROM users
"""

APPROVERS_SQL = """
SELECT user_id staff_id, user_name name, team_id, department_id FROM users
WHERE position_level = 1 AND lower(trim(user_status)) IN ('active', '재직')
"""

TEAMS_WITHOUT_LEADER_SQL = f"""
SELECT team_id, min(team_name) team_name, count(*) n_staff FROM users WHERE team_id IS NOT NULL
AND team_id NOT IN (SELECT team_id FROM ({APPROVERS_SQL}) a WHERE team_id IS NOT NULL) GROUP BY 1
"""

EMPLOYEE_NUMBERS_SQL = """
WITH p AS (SELECT user_id staff_id, created_at::DATE joined_on,
             CASE WHEN regexp_full_match(trim(employee_no), '[0-9]{8}') THEN trim(employee_no) END no FROM users),
k AS (SELECT no, min(staff_id) staff_id FROM p WHERE no IS NOT NULL GROUP BY 1),
u AS (SELECT left(no, 6) d, max(right(no, 2)::INT) last_seq FROM k GROUP BY 1),
n AS (SELECT staff_id, joined_on, strftime(joined_on, '%y%m%d') d,
        row_number() OVER (PARTITION BY joined_on ORDER BY staff_id) i FROM p WHERE staff_id NOT IN (SELECT staff_id FROM k)),
s AS (SELECT n.*, coalesce(u.last_seq, 0) + i seq FROM n LEFT JOIN u ON u.d = n.d)
SELECT k.staff_id, p.joined_on, k.no employee_no, 'kept' status FROM k JOIN p ON p.staff_id = k.staff_id
UNION ALL SELECT staff_id, joined_on, CASE WHEN seq <= 99 THEN d || lpad(seq::VARCHAR, 2, '0') END,
  CASE WHEN joined_on IS NULL THEN 'no_join_date' WHEN seq <= 99 THEN 'assigned' ELSE 'rejected_daily_cap' END FROM s
"""

CONTACT_SYNC_SQL = f"""
WITH d AS ({STAFF_DIRECTORY_SQL})
SELECT d.staff_id writer_id, b.client_id, b.buyer_id, trim(b.buyer_name) contact_name,
  lower(trim(b.buyer_email)) contact_email, b.buyer_tel contact_tel
FROM buyer_master b JOIN client_master c ON c.client_id = b.client_id
JOIN d ON d.team_id = c.team_id AND d.role = 'sales' AND d.active
WHERE c.team_id IS NOT NULL
"""

OWNED_ROWS_SQL = f"""
WITH c AS ({CONTACT_SYNC_SQL})
SELECT * FROM c WHERE writer_id = (SELECT min(writer_id) FROM c)
"""

VISIBLE_CLIENTS_SQL = f"""
WITH d AS ({STAFF_DIRECTORY_SQL}),
docs AS (SELECT manager_id, client_id FROM proforma_invoices UNION ALL SELECT manager_id, client_id FROM purchase_orders),
busiest AS (SELECT manager_id FROM docs GROUP BY 1 ORDER BY count(*) DESC, manager_id LIMIT 1),
u AS (SELECT * FROM d WHERE staff_id IN (SELECT manager_id FROM busiest))
SELECT client_id, client_code, 'admin' via FROM client_master
WHERE coalesce((SELECT max((role = 'admin')::INT) FROM u), 0) = 1
UNION ALL SELECT c.client_id, c.client_code, 'team' FROM client_master c
WHERE c.team_id IN (SELECT team_id FROM u WHERE role = 'sales' UNION ALL
  SELECT team_id FROM d WHERE department_id IN (SELECT department_id FROM u WHERE role = 'sales'))
UNION ALL SELECT c.client_id, c.client_code, 'document' FROM client_master c
WHERE c.client_id IN (SELECT DISTINCT client_id FROM docs
                      WHERE manager_id IN (SELECT staff_id FROM u WHERE role NOT IN ('admin', 'sales')))
"""

_AWAIT_SQL = ", ".join(f"'{s}'" for s in L.AWAITING_STATUSES)
_DOC_CASE = "CASE lower(trim({c})) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.DOC_STATUS.items()) + " END"

DASHBOARD_KPIS_SQL = f"""
WITH po AS (SELECT {_DOC_CASE.format(c='po_status')} s, po_issue_date FROM purchase_orders),
pi AS (SELECT {_DOC_CASE.format(c='pi_status')} s FROM proforma_invoices),
ar AS (SELECT coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false) open,
         approval_reviewed_at r, approval_requested_at q FROM approval_requests),
co AS (SELECT CASE WHEN coalesce(trim(currency_code), '') = '' THEN 'KRW' ELSE upper(trim(currency_code)) END cur,
         collection_sales_amount amt FROM collections
       WHERE NOT coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false))
SELECT 'admin' role, 'po_total' kpi, count(*)::DOUBLE value FROM po
UNION ALL SELECT 'admin', 'po_confirmed', count(*) FILTER (WHERE s = 'confirmed') FROM po
UNION ALL SELECT 'admin', 'po_awaiting_approval', count(*) FILTER (WHERE s IN ({_AWAIT_SQL})) FROM po
UNION ALL SELECT 'admin', 'pi_total', count(*) FROM pi
UNION ALL SELECT 'admin', 'pi_confirmed', count(*) FILTER (WHERE s = 'confirmed') FROM pi
UNION ALL SELECT 'sales', 'po_issued_this_month', count(*) FILTER (WHERE po_issue_date >= DATE '2026-06-01') FROM po
UNION ALL SELECT 'sales', 'po_awaiting_approval', count(*) FILTER (WHERE s IN ({_AWAIT_SQL})) FROM po
UNION ALL SELECT 'approver', 'approvals_pending', count(*) FILTER (WHERE open) FROM ar
UNION ALL SELECT 'approver', 'approval_avg_hours',
  avg((epoch_us(r) - epoch_us(q)) / 3600000000.0) FILTER (WHERE NOT open AND r IS NOT NULL AND q IS NOT NULL) FROM ar
UNION ALL SELECT 'sales', 'outstanding_' || cur, sum(amt)::DOUBLE FROM co GROUP BY cur
UNION ALL SELECT 'sales', 'unpaid_count_' || cur, count(*)::DOUBLE FROM co GROUP BY cur
"""
