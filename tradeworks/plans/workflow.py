"""Lifecycle rules: routing, decisions, completions, locks, conversions and master batches.

Each rule is a set-based job over a *batch* of requests (decisions,
completion requests, master changes, resend requests ...) joined to the
current tables: valid requests are applied with a join-update, invalid ones
come back with a reason.  Nothing is applied row by row.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import blank, currency, norm_code
from tradeworks.operators import (first_per_group, replace_children, sequence_numbers, src,
                                  update_from, upsert)
from tradeworks.plans.common import po_with_matched_pi, tables
from tradeworks.plans.repair import Run, currency_repair
from tradeworks.plans.staff import STAFF_DIRECTORY_SQL, directory
from tradeworks.session import run_concurrently
from tradeworks.streaming.outbox import fold_versions


# ---------------------------------------------------------------- routing and decisions

def route_documents(pi: DataFrame, po: DataFrame, staff: DataFrame,
                    requested_at: Column | None = None) -> DataFrame:
    """Route draft PI/PO documents: a level-1 manager's go straight to confirmed; a member's
    become pending_approval with a registration request to an approver of their team
    (lowest active level-1 id; NULL approver when the team has none)."""
    drafts = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        drafts.append(df.filter(L.doc_status(f"{p}_status") == "draft").select(
            F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
            F.col(f"{p}_code").alias("doc_code"), "manager_id", "updated_at"))
    d = drafts[0].unionByName(drafts[1])
    who = staff.select(F.col("staff_id").alias("manager_id"), "level", "team_id")
    leads = staff.filter((F.col("level") == 1) & F.col("active") & F.col("team_id").isNotNull()) \
                 .groupBy("team_id").agg(F.min("staff_id").alias("approver_id"))
    j = d.join(who, "manager_id", "left").join(leads, "team_id", "left")
    bypass = F.coalesce(F.col("level") == 1, F.lit(False))
    return j.select("doc_type", "doc_id", "doc_code", F.col("manager_id").alias("requester_id"),
                    F.when(bypass, "confirmed").otherwise("pending_approval").alias("new_status"),
                    F.when(~bypass, "registration").alias("request_type"),
                    F.when(~bypass, F.col("approver_id")).alias("approver_id"),
                    F.when(~bypass, requested_at if requested_at is not None else F.col("updated_at"))
                    .alias("requested_at"))


def approval_routing(spark: SparkSession, root: str) -> DataFrame:
    """Routing of every draft PI/PO: confirmed for managers, approval request for members."""
    pi, po = tables(spark, root, "proforma_invoices", "purchase_orders")
    return route_documents(pi, po, directory(spark, root))


def reassign_approvals(ar: DataFrame, users: DataFrame) -> DataFrame:
    """Open requests whose approver can't decide them: approval_request_id, reason and new_approver_id.

    The new approver is the lowest active level-1 person of the requester's
    team, else of their department, but never the requester.
    """
    people = users.select("user_id", "team_id", "department_id", F.coalesce(L.user_status("user_status") == "active", F.lit(False)).alias("__active"),
                          F.coalesce(F.col("position_level") == 1, F.lit(False)).alias("__leads")).dropDuplicates(["user_id"])
    able = people.filter("__active and __leads")

    def first_two(group: str) -> DataFrame:  # the second is for requests by the first
        return able.filter(F.col(group).isNotNull()).groupBy(group).agg(F.slice(F.array_sort(F.collect_set("user_id")), 1, 2).alias(f"__of_{group}"))

    approver = people.select(F.col("user_id").alias("approval_approver_id"), "__active", "__leads")
    requester = people.select(F.col("user_id").alias("approval_requester_id"), "team_id", "department_id")
    stuck = ar.filter(L.is_pending("approval_status")).join(approver, "approval_approver_id", "left") \
        .withColumn("reason", F.when(F.col("__active").isNull(), "unknown").when(~F.col("__active"), "inactive").when(~F.col("__leads"), "no_authority")) \
        .filter(F.col("reason").isNotNull()).join(requester, "approval_requester_id", "left") \
        .join(first_two("team_id"), "team_id", "left").join(first_two("department_id"), "department_id", "left")
    others = [F.get(F.filter(c, lambda u: u != F.col("approval_requester_id")), F.lit(0)) for c in ("__of_team_id", "__of_department_id")]
    return stuck.select("approval_request_id", "reason", F.coalesce(*others).alias("new_approver_id"))


def approval_reassignment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hand stuck approval requests to someone who can decide them; write the requests and list those nobody can take."""
    ar, users = tables(spark, root, "approval_requests", "users")
    run = Run(spark, "approval_reassignment", out_dir)
    moved = run.report("reassigned", reassign_approvals(ar, users))
    taken = moved.filter(F.col("new_approver_id").isNotNull()).dropDuplicates(["approval_request_id"])
    run.write("approval_requests", update_from(ar, taken, ["approval_request_id"], {"approval_approver_id": src("new_approver_id")}))
    run.report("without_approver", moved.filter(F.col("new_approver_id").isNull()))
    return moved


# status after a decision, by (request type, action); cancel restores the prior status
DECISION_RESULT = {
    ("registration", "approve"): "confirmed", ("modification", "approve"): "confirmed",
    ("deletion", "approve"): "deleted",
    ("registration", "reject"): "rejected", ("modification", "reject"): "rejected",
    ("deletion", "reject"): "rejected",
    ("registration", "cancel"): "draft", ("modification", "cancel"): "confirmed",
    ("deletion", "cancel"): "confirmed",
}
ACTION_REQUEST_STATUS = {"approve": "approved", "reject": "rejected", "cancel": "cancelled"}


def apply_decision_batch(ar: DataFrame, pi: DataFrame, po: DataFrame,
                         decisions: DataFrame) -> DataFrame:
    """Apply (approval_request_id, action, decided_at) decisions.

    A decision is valid when its request exists, is pending, refers to an
    existing PI/PO, and the action is approve, reject or cancel.  Valid rows
    carry the request's and the document's new status; invalid rows a reason.
    The latest decision per request wins; earlier ones are 'superseded'.
    """
    latest = first_per_group(decisions, ["approval_request_id"], ["decided_at", "action"],
                             ["action", "decided_at"], largest=True).withColumn("__latest", F.lit(True))
    d = decisions.join(latest.select("approval_request_id", "action", "decided_at", "__latest"),
                       ["approval_request_id", "action", "decided_at"], "left")
    req = ar.select("approval_request_id",
                    F.upper(F.trim("approval_document_type")).alias("doc_type"),
                    F.upper(F.trim("approval_document_id")).alias("__code"),
                    L.map_label("approval_request_type", L.REQUEST_TYPE,
                                default=L.label_key("approval_request_type")).alias("request_type"),
                    L.is_pending("approval_status").alias("__pending"))
    heads = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        heads.append(first_per_group(
            df.select(F.lit(kind).alias("doc_type"), F.upper(F.trim(f"{p}_code")).alias("__code"),
                      F.col(f"{p}_id").alias("doc_id"), L.doc_status(f"{p}_status").alias("old_status")),
            ["doc_type", "__code"], ["doc_id"], ["doc_id", "old_status"]))
    docs = heads[0].unionByName(heads[1])
    j = d.join(req, "approval_request_id", "left").join(docs, ["doc_type", "__code"], "left")
    action = F.lower(F.trim("action"))
    result = None
    for (rtype, act), status in DECISION_RESULT.items():
        cond = (F.col("request_type") == rtype) & (action == act)
        result = F.when(cond, status) if result is None else result.when(cond, status)
    req_status = None
    for act, status in ACTION_REQUEST_STATUS.items():
        req_status = F.when(action == act, status) if req_status is None else \
            req_status.when(action == act, status)
    reason = F.when(F.col("__latest").isNull(), "superseded") \
              .when(F.col("request_type").isNull(), "unknown_request") \
              .when(~F.col("__pending"), "request_not_pending") \
              .when(F.col("doc_id").isNull(), "unknown_document") \
              .when(result.isNull(), "invalid_action")
    return j.select("approval_request_id", "doc_type", "doc_id", "request_type",
                    action.alias("action"), "decided_at", "old_status",
                    F.when(reason.isNull(), result).alias("new_status"),
                    F.when(reason.isNull(), req_status).alias("request_status"),
                    reason.isNull().alias("applied"), reason.alias("reason"))


# ---------------------------------------------------------------- completions

def authorise_completions(requests: DataFrame, po: DataFrame, staff: DataFrame,
                          admin_roles: tuple[str, ...] = ("admin",)) -> DataFrame:
    """Check (po_id, kind, requester_id, requested_at) completion requests.

    Allowed: the PO's production assignee for 'production', its shipping
    assignee for 'shipping', or staff holding an admin role.  A repeat of an
    already accepted completion is a no-op, reported as 'already_completed'.
    """
    heads = po.select("po_id", "po_production_assignee_id", "po_shipping_assignee_id")
    roles = staff.select(F.col("staff_id").alias("requester_id"), "role")
    j = requests.join(heads, "po_id", "left").join(roles, "requester_id", "left")
    kind = F.lower(F.trim("kind"))
    assignee = F.when(kind == "production", F.col("po_production_assignee_id")) \
                .when(kind == "shipping", F.col("po_shipping_assignee_id"))
    allowed = (F.col("requester_id") == assignee) | F.coalesce(F.col("role").isin(*admin_roles),
                                                               F.lit(False))
    base = F.when(F.col("po_production_assignee_id").isNull() & F.col("po_shipping_assignee_id").isNull()
                  & assignee.isNull(), "unknown_po_or_kind") \
            .when(~F.coalesce(allowed, F.lit(False)), "not_assignee")
    ok = base.isNull()
    w = Window.partitionBy("po_id", kind).orderBy("requested_at", "requester_id") \
              .rowsBetween(Window.unboundedPreceding, -1)
    prior_ok = F.max(ok.cast("int")).over(w)
    reason = F.when(~ok, base).when(F.coalesce(prior_ok, F.lit(0)) == 1, "already_completed")
    return j.select("po_id", kind.alias("kind"), "requester_id", "requested_at",
                    reason.isNull().alias("accepted"), reason.alias("reason"))


def complete_collections(co: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply (collection_id, completed_date) requests: only unpaid collections become paid.

    Returns (updated collections, per-request outcome with a reason for refusals).
    """
    req = first_per_group(requests, ["collection_id"], ["completed_date"], ["completed_date"])
    st = co.select("collection_id", L.collection_status("collection_status").alias("__s"),
                   "collection_issue_date")
    outcome = requests.join(st, "collection_id", "left")
    reason = F.when(F.col("__s").isNull() & F.col("collection_issue_date").isNull(), "unknown_collection") \
              .when(F.coalesce("__s", F.lit("unknown")) != "unpaid",
                    F.concat(F.lit("not_unpaid:"), F.coalesce("__s", F.lit("unknown")))) \
              .when(F.col("completed_date").isNull(), "missing_date") \
              .when(F.col("completed_date") < F.col("collection_issue_date"), "before_issue")
    outcome = outcome.select("collection_id", "completed_date", reason.isNull().alias("applied"),
                             reason.alias("reason"))
    gate = (L.collection_status("collection_status") == "unpaid") & src("completed_date").isNotNull() \
        & (src("completed_date") >= F.col("collection_issue_date"))
    updated = update_from(co, req, ["collection_id"],
                          {"collection_status": F.lit("paid"),
                           "collection_completed_date": src("completed_date")}, gate=gate)
    return updated, outcome


# ---------------------------------------------------------------- PO lines

def lines_from_pi(po: DataFrame, pi: DataFrame, pi_lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """New line sets for POs whose lines no longer match their PI: the PI's lines, renumbered.

    A PO is changed when its line count or line total differs from its
    matched PI's.  New po_item_id values follow the largest id in use.
    """
    link = po_with_matched_pi(po.select("po_id", "pi_id"), pi).filter(F.col("matched_pi_id").isNotNull()) \
        .select("po_id", F.col("matched_pi_id").alias("pi_id"))
    pi_sum = pi_lines.groupBy("pi_id").agg(F.count(F.lit(1)).alias("__n"), F.sum("pi_item_amount").alias("__s"))
    po_sum = po_lines.groupBy("po_id").agg(F.count(F.lit(1)).alias("__pn"), F.sum("po_item_amount").alias("__ps"))
    changed = link.join(pi_sum, "pi_id").join(po_sum, "po_id", "left") \
        .filter(~F.col("__n").eqNullSafe(F.col("__pn")) | ~F.col("__s").eqNullSafe(F.col("__ps"))) \
        .select("po_id", "pi_id")
    top = po_lines.select(F.coalesce(F.max("po_item_id"), F.lit(0))).scalar()
    new = sequence_numbers(changed.join(pi_lines, "pi_id"), [], ["po_id", "pi_item_id"], name="__k")
    return new.select((top + F.col("__k")).cast("bigint").alias("po_item_id"), "po_id",
                      "item_id", F.col("pi_item_name").alias("po_item_name"),
                      F.col("pi_item_qty").alias("po_item_qty"), F.col("pi_item_unit").alias("po_item_unit"),
                      F.col("pi_item_unit_price").alias("po_item_unit_price"),
                      F.col("pi_item_amount").alias("po_item_amount"),
                      F.col("pi_item_remark").alias("po_item_remark"),
                      F.lit(None).cast("decimal(10,3)").alias("po_item_weight"))


def replace_po_lines(spark: SparkSession, root: str) -> DataFrame:
    """Replace the whole line set of POs whose lines drifted from their PI with the PI's lines."""
    po, pi, pi_lines, po_lines = tables(spark, root, "purchase_orders", "proforma_invoices",
                                        "pi_lines", "po_lines")
    new = lines_from_pi(po, pi, pi_lines, po_lines)
    return replace_children(po_lines, new, "po_id")


# ---------------------------------------------------------------- restore

def restore_from_backup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the currency repair, then rebuild its tables from the backup it took.

    Tables are written from the backup alone, so rows that a repair removed
    return and rows that it added go (``restore_columns`` puts back chosen
    columns by key instead).  Returns, per table, rows, restored rows and rows
    that differ from the source (0 after a correct restore).
    """
    run = Run(spark, "restore_from_backup", out_dir)
    currency_repair(spark, root, out_dir=run.dir)

    def restore_table(table: str) -> tuple[str, int, int, int]:
        path = f"{run.dir}/restored/{table}.parquet"
        spark.read.parquet(f"{run.dir}/backup/{table}.parquet").write.mode("errorifexists").parquet(path)
        source, restored = tables(spark, root, table)[0], spark.read.parquet(path)
        # equal rows cancel out: +1 for each source row, -1 for each restored one
        row = F.xxhash64(*source.columns).alias("row")
        sides = source.select(row, F.lit(1).alias("n")).unionByName(restored.select(row, F.lit(-1).alias("n")))
        differs = sides.groupBy("row").agg(F.abs(F.sum("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        return table, source.count(), restored.count(), differs

    saved = ("po_lines", "purchase_orders", "commercial_invoices", "collections")
    rows = run_concurrently([partial(restore_table, t) for t in saved])
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_restored bigint, "
                                       "n_differs bigint")


# ---------------------------------------------------------------- FX

def dense_rates(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One rate per currency and calendar day: the latest published on or before that day.

    Densifying the rate table (currencies x days, small) turns the as-of
    lookup into an equi-join on (currency, date) instead of a window over all
    documents of a currency.  Days without a new rate carry the last one
    forward; the window runs over the rate calendar, not over documents.
    """
    r = rates.select(currency("currency_code").alias("currency_code"),
                     F.col("effective_date").alias("day"), "rate")
    days = r.select("currency_code").distinct().select(
        "currency_code", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    last = first_per_group(r, ["currency_code", "day"], ["rate"], ["rate"], largest=True)
    cal = days.join(last, ["currency_code", "day"], "full_outer")
    fill = Window.partitionBy("currency_code").orderBy("day") \
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cal.select("currency_code", "day", F.last("rate", ignorenulls=True).over(fill).alias("rate"))


def rates_between(exchange_rates: DataFrame, days: DataFrame) -> DataFrame:
    """Rates (currency_code, day, rate) for every day from the first to the last date in ``days`` (one column).

    NULL rates are skipped; of several rates for a day the one with the
    greatest rate_id is the corrected one.
    """
    valid = exchange_rates.filter(F.col("krw_rate").isNotNull()).withColumn("currency_code", currency("currency_code"))
    published = first_per_group(valid, ["currency_code", "rate_date"], ["rate_id"], ["krw_rate"], largest=True)
    first, last = days.agg(F.min(days.columns[0]), F.max(days.columns[0])).first()
    return dense_rates(published.select("currency_code", F.col("rate_date").alias("effective_date"), F.col("krw_rate").alias("rate")),
                       first or dt.date(2000, 1, 1), last or dt.date(2000, 1, 1))


def to_krw(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """(doc_type, doc_id, currency_code, issue_date, amount) -> amount in won, 2 dp half-up.

    Won converts at 1; a NULL amount converts as 0; a missing code means won.
    """
    d = docs.withColumn("currency_code", currency("currency_code"))
    j = d.join(rates, (d["currency_code"] == rates["currency_code"]) & (d["issue_date"] == rates["day"]),
               "left").drop(rates["currency_code"])
    rate = F.when(d["currency_code"] == "KRW", F.lit(1).cast("decimal(18,6)")).otherwise(F.col("rate"))
    krw = F.round((F.coalesce("amount", F.lit(0)).cast("decimal(20,2)") * rate.cast("decimal(18,6)")), 2)
    return j.select("doc_type", "doc_id", "currency_code", "issue_date", "amount",
                    rate.alias("rate"), krw.cast("decimal(22,2)").alias("amount_krw"))


def fx_documents(pi: DataFrame, po: DataFrame) -> DataFrame:
    return pi.select(F.lit("PI").alias("doc_type"), F.col("pi_id").alias("doc_id"),
                     F.col("pi_currency_code").alias("currency_code"),
                     F.col("pi_issue_date").alias("issue_date"), F.col("pi_total_amount").alias("amount")) \
        .unionByName(po.select(F.lit("PO").alias("doc_type"), F.col("po_id").alias("doc_id"),
                               F.col("po_currency_code").alias("currency_code"),
                               F.col("po_issue_date").alias("issue_date"),
                               F.col("po_total_amount").alias("amount")))


def fx_convert(spark: SparkSession, root: str) -> DataFrame:
    """PI and PO totals in won, by the latest rate of their currency on or before the issue date."""
    pi, po, exchange_rates = tables(spark, root, "proforma_invoices", "purchase_orders", "exchange_rates")
    docs = fx_documents(pi, po)
    return to_krw(docs, rates_between(exchange_rates, docs.select("issue_date")))


# ---------------------------------------------------------------- master batches

def upsert_masters(current: DataFrame, changes: DataFrame, code: str, id_col: str,
                   references: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert master ``changes`` keyed by normalised code.

    Changes with a duplicate code in the batch or a non-NULL reference to a
    missing parent are rejected with a reason; the rest update the row with
    that code or insert a new row with the next free id.
    Returns (new master table, per-change outcome).
    """
    ch = changes.withColumn("__code", norm_code(code))
    dup = ch.groupBy("__code").agg(F.count(F.lit(1)).alias("__n"))
    ch = ch.join(dup, "__code")
    reason = F.when(F.col("__code").isNull() | (F.col("__code") == ""), "missing_code") \
              .when(F.col("__n") > 1, "duplicate_code_in_batch")
    for col, parent in (references or {}).items():
        keys = parent.select(F.col(col).alias(f"__ref_{col}")).dropDuplicates() \
                     .withColumn(f"__has_{col}", F.lit(True))
        ch = ch.join(keys, ch[col] == keys[f"__ref_{col}"], "left")
        reason = reason.when(F.col(col).isNotNull() & F.col(f"__has_{col}").isNull(), f"unknown_{col}")
    ch = ch.withColumn("__reason", reason)
    good = ch.filter(F.col("__reason").isNull())
    existing = first_per_group(current.withColumn("__code", norm_code(code)), ["__code"], [id_col], [id_col])
    top = current.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    keyed = good.drop(id_col).join(existing, "__code", "left")
    fresh = sequence_numbers(keyed.filter(F.col(id_col).isNull()).drop(id_col), [], ["__code"],
                             name="__k").withColumn(id_col, (top + F.col("__k")).cast("bigint")) \
        .drop("__k")
    keyed = keyed.filter(F.col(id_col).isNotNull()).unionByName(fresh)
    cols = [c for c in changes.columns if c in current.columns]
    merged = upsert(current, keyed.select(id_col, *[c for c in cols if c != id_col]), [id_col])
    outcome = ch.join(keyed.select("__code", id_col), "__code", "left").select(
        "__code", id_col, F.col("__reason").isNull().alias("applied"), F.col("__reason").alias("reason"))
    return merged, outcome.withColumnRenamed("__code", "code_norm")


# ---------------------------------------------------------------- resend requests

def request_runs(requests: DataFrame, wait: Column) -> DataFrame:
    """(outbox_id, __times): each mail's request times, split wherever ``wait`` or more lies between two.

    The request after such a gap is always accepted, so every run can be walked by itself.
    """
    by_mail = Window.partitionBy("outbox_id").orderBy("requested_at")
    opens = F.col("requested_at") >= F.lag("requested_at").over(by_mail) + wait
    return requests.filter(F.col("requested_at").isNotNull()).select("outbox_id", "requested_at").distinct() \
        .withColumn("__opens", F.coalesce(opens.cast("int"), F.lit(0))).withColumn("__run", F.sum("__opens").over(by_mail)) \
        .groupBy("outbox_id", "__run").agg(F.array_sort(F.collect_list("requested_at")).alias("__times")).drop("__run")


def guard_resends(requests: DataFrame, outbox: DataFrame, in_flight: str = "10 minutes") -> DataFrame:
    """Accept (request_id, outbox_id, requested_at) resend requests only for failed mails.

    Refusal reasons: unknown_mail, already_sent, not_failed (still open), and
    resend_in_progress when the last accepted request for the same mail came
    less than ``in_flight`` before (that resend is still sending).
    """
    state = fold_versions(outbox).select("outbox_id", F.col("state").alias("__state"))
    wait = F.expr(f"INTERVAL {in_flight}")
    # walking a run in order keeps the times that were accepted
    accepted = F.aggregate("__times", F.slice("__times", 1, 1), lambda done, t: F.when(
        t >= F.element_at(done, -1) + wait, F.array_append(done, t)).otherwise(done))
    taken = request_runs(requests, wait).select("outbox_id", F.explode(accepted).alias("requested_at")).withColumn("__taken", F.lit(True))
    first = requests.groupBy("outbox_id", "requested_at").agg(F.min("request_id").alias("__first"))
    j = requests.join(state, "outbox_id", "left") \
        .join(taken, ["outbox_id", "requested_at"], "left") \
        .join(first, ["outbox_id", "requested_at"], "left")
    busy = ~F.coalesce(F.when(F.col("requested_at").isNotNull(), F.coalesce("__taken", F.lit(False))) & (F.col("request_id") == F.col("__first")), F.lit(True))
    reason = F.when(F.col("__state").isNull(), "unknown_mail") \
              .when(F.col("__state") == "sent", "already_sent") \
              .when(F.col("__state") != "failed", "not_failed") \
              .when(busy, "resend_in_progress")
    return j.select("request_id", "outbox_id", "requested_at", reason.isNull().alias("accepted"),
                    reason.alias("reason"))


# ---------------------------------------------------------------- tokens, dumps, positions

def tokens_to_revoke(tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """(token_id, user_id, issued_at, expires_at) tokens to revoke at ``as_of``:
    expired ones and live ones superseded by a newer token of the same user."""
    newest = tokens.groupBy("user_id").agg(F.max(F.struct("issued_at", "token_id")).alias("__n"))
    j = tokens.join(newest, "user_id")
    expired = F.col("expires_at") <= F.lit(as_of)
    superseded = F.col("token_id") != F.col("__n.token_id")
    reason = F.when(expired, "expired").when(superseded, "superseded")
    return j.select("token_id", "user_id", "issued_at", "expires_at", reason.alias("reason")) \
            .filter(F.col("reason").isNotNull())


def dumps_to_expire(dumps: DataFrame, as_of: dt.date, keep_days: int = 7) -> DataFrame:
    """Dated dump folders (path, dump_date) older than ``keep_days`` before ``as_of``."""
    cutoff = F.date_sub(F.lit(as_of), keep_days)
    return dumps.filter(F.col("dump_date") < cutoff) \
                .withColumn("age_days", F.datediff(F.lit(as_of), "dump_date"))


def simplify_positions(users: DataFrame, positions: DataFrame, unmatched: str = "keep"
                       ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge positions with the same name (trimmed, case ignored) into the lowest id.

    A NULL or blank name equals no other.  Returns (users re-pointed to the kept position, positions without the
    now-unused duplicates, mapping old -> kept id).  Users whose position
    does not exist keep it (``unmatched='keep'``) or get the kept id of a
    position named 'member' (``unmatched='default'``).
    """
    p = positions.withColumn("__name", F.when(~blank("position_name"), F.lower(F.trim("position_name"))))
    kept = p.groupBy("__name").agg(F.min("position_id").alias("kept_id"))
    mapping = p.join(kept, "__name").select("position_id", "kept_id", "__name")
    u = users.join(mapping.select("position_id", "kept_id"), "position_id", "left")
    if unmatched == "default":
        member = kept.filter(F.col("__name") == "member").select(F.min("kept_id")).scalar()
        u = u.withColumn("kept_id", F.coalesce("kept_id", member))
    new_users = u.withColumn("position_id", F.coalesce("kept_id", "position_id")).drop("kept_id")
    used = new_users.select("position_id").distinct()
    duplicates = mapping.filter(F.col("position_id") != F.col("kept_id")).select("position_id")
    new_positions = positions.join(duplicates.join(used, "position_id", "left_anti"),
                                   "position_id", "left_anti").select(*positions.columns)
    return new_users, new_positions, mapping.drop("__name")


def held_positions(users: DataFrame) -> DataFrame:
    """The positions that ``users`` name, with name and level as their holder with the lowest user_id has them."""
    return first_per_group(users.filter(F.col("position_id").isNotNull()), ["position_id"], ["user_id"],
                           ["position_name", "position_level"])


def positions_simplify(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge positions of one name and write ``users`` on the kept ones.

    One row per position: kept_id (the position that stands for it), n_users
    before and after, and whether it was kept.
    """
    (users,) = tables(spark, root, "users")
    run = Run(spark, "positions_simplify", out_dir)
    positions = held_positions(users)
    moved, kept, mapping = simplify_positions(users, positions)
    title = positions.select("position_id", F.col("position_name").alias("__name"), F.col("position_level").alias("__level"))
    moved = moved.join(title, "position_id", "left").withColumn("position_name", F.coalesce("__name", "position_name")) \
        .withColumn("position_level", F.coalesce("__level", "position_level"))
    after = run.write("users", moved.select(users.columns)).groupBy("position_id").agg(F.count(F.lit(1)).alias("n_after"))
    before = users.groupBy("position_id").agg(F.count(F.lit(1)).alias("n_before"))
    return positions.join(mapping, "position_id", "left").join(before, "position_id").join(after, "position_id", "left") \
        .join(kept.select("position_id", F.lit(True).alias("kept")), "position_id", "left").select(
            "position_id", F.coalesce("kept_id", "position_id").alias("kept_id"), "n_before",
            F.coalesce("n_after", F.lit(0)).alias("n_after"), F.coalesce("kept", F.lit(False)).alias("kept"))


def position_check(spark: SparkSession, root: str) -> DataFrame:
    """Positions that staff hold, and whether each is the one kept for its name."""
    (users,) = tables(spark, root, "users")
    positions = held_positions(users)
    name = F.when(~blank("position_name"), norm_code("position_name"))
    kept = positions.groupBy(name.alias("__name")).agg(F.min("position_id").alias("__kept"))
    held = users.groupBy("position_id").agg(F.count(F.lit(1)).alias("n_users"))
    return positions.withColumn("__name", name).join(kept, "__name", "left").join(held, "position_id").select(
        "position_id", "position_name", "n_users", (F.coalesce("__kept", "position_id") == F.col("position_id")).alias("ok"))


_POSITIONS_SQL = """
SELECT position_id, arg_min(coalesce(position_name, chr(0)), user_id) raw, count(*) n FROM users WHERE position_id IS NOT NULL GROUP BY 1
"""
_KEPT_POSITIONS_SQL = f"""
SELECT position_id, nullif(raw, chr(0)) position_name, n,
  CASE WHEN trim(raw) IN ('', chr(0)) THEN position_id ELSE min(position_id) OVER (PARTITION BY upper(trim(raw))) END kept_id
FROM ({_POSITIONS_SQL}) p
"""
POSITION_CHECK_SQL = f"SELECT position_id, position_name, n n_users, kept_id = position_id ok FROM ({_KEPT_POSITIONS_SQL}) k"
POSITIONS_SIMPLIFY_SQL = f"""
WITH k AS ({_KEPT_POSITIONS_SQL})
SELECT position_id, kept_id, n n_before, CASE WHEN kept_id = position_id THEN sum(n) OVER (PARTITION BY kept_id) ELSE 0 END::BIGINT n_after,
  kept_id = position_id kept FROM k
"""


# ---------------------------------------------------------------- phones

# International dialling codes of the client countries (ITU-T E.164 country codes).
DIALLING_CODES = {
    "AE": "971", "AU": "61", "BR": "55", "CA": "1", "CL": "56", "CN": "86", "DE": "49",
    "EG": "20", "ES": "34", "FR": "33", "GB": "44", "HK": "852", "ID": "62", "IN": "91",
    "IT": "39", "JP": "81", "KR": "82", "MX": "52", "MY": "60", "NL": "31", "PH": "63",
    "PL": "48", "SA": "966", "SG": "65", "TH": "66", "TR": "90", "TW": "886", "US": "1",
    "VN": "84", "ZA": "27",
}
# How national numbers are spaced: sizes of the groups after the first, and the countries that write them so.
# Countries whose area codes vary in length (BR, DE, GB) have no fixed groups.
PHONE_GROUPS = {
    (4,): ("HK", "SG"),
    (5,): ("IN",),
    (8,): ("NL",),
    (3, 3): ("AU", "ES", "PL", "TW"),
    (3, 4): ("AE", "CA", "IT", "MY", "PH", "SA", "TH", "US", "VN", "ZA"),
    (4, 4): ("CL", "CN", "EG", "ID", "JP", "KR", "MX"),
    (3, 2, 2): ("TR",),
    (2, 2, 2, 2): ("FR",),
}


def _group_pattern(sizes: tuple[int, ...]) -> str:
    return "^([0-9]+)" + "".join(f"([0-9]{{{n}}})" for n in sizes) + "$"


def format_phone(tel: Column, country: Column) -> tuple[Column, Column]:
    """(formatted, valid): '+<country code> <national number>'.

    Numbers written with a leading '+' are taken as international as they
    are; others get the dialling code of the country with the national
    trunk '0' dropped (in Italy it is part of the number) and the country's
    spacing.  Valid numbers use only phone characters and have 7 to
    15 digits in international form, or a 6 to 14 digit national part for a
    known country; invalid ones format to NULL.
    """
    codes = F.create_map(*[F.lit(x) for kv in DIALLING_CODES.items() for x in kv])
    t = F.trim(tel)
    digits = F.regexp_replace(t, r"[^0-9]", "")
    chars_ok = t.rlike(r"^\+?[0-9 ()\-]+$")
    cc = codes[F.upper(F.trim(country))]
    intl = t.startswith("+")
    land = F.upper(F.trim(country))
    national = F.when(land == "IT", digits).otherwise(F.regexp_replace(digits, r"^0+", ""))
    spaced = national
    for sizes, lands in PHONE_GROUPS.items():
        groups = " ".join(f"${i + 1}" for i in range(len(sizes) + 1))
        spaced = F.when(land.isin(*lands), F.regexp_replace(national, _group_pattern(sizes), groups)).otherwise(spaced)
    full = F.when(intl, digits).otherwise(F.concat(cc, national))
    national_ok = F.length(national).between(6, 14) & cc.isNotNull() & (F.length(full) <= 15)
    valid = F.coalesce(chars_ok & F.when(intl, F.length(digits).between(7, 15)).otherwise(national_ok),
                       F.lit(False))
    formatted = F.when(valid & intl, F.concat(F.lit("+"), digits)) \
                 .when(valid, F.concat(F.lit("+"), cc, F.lit(" "), spaced))
    return formatted, valid


def phones(clients: DataFrame, buyers: DataFrame) -> DataFrame:
    c = clients.select(F.lit("client").alias("kind"), F.col("client_id").alias("id"), "country_code",
                       F.col("client_tel").alias("raw"))
    b = buyers.join(clients.select("client_id", "country_code"), "client_id", "left") \
              .select(F.lit("buyer").alias("kind"), F.col("buyer_id").alias("id"), "country_code",
                      F.col("buyer_tel").alias("raw"))
    u = c.unionByName(b).filter(F.col("raw").isNotNull())
    formatted, valid = format_phone(F.col("raw"), F.col("country_code"))
    return u.select("kind", "id", "country_code", "raw", formatted.alias("formatted"), valid.alias("valid"))


def phone_format(spark: SparkSession, root: str) -> DataFrame:
    """Client and buyer phones formatted with their country's dialling code."""
    return phones(*tables(spark, root, "client_master", "buyer_master"))


_CC_SQL = "CASE upper(trim(country_code)) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in DIALLING_CODES.items()) + " END"

_SPACED_SQL = "CASE " + " ".join(
    f"WHEN upper(trim(country_code)) IN {str(lands).replace(',)', ')')} THEN regexp_replace(national, "
    f"'{_group_pattern(sizes)}', '{' '.join(chr(92) + str(i + 1) for i in range(len(sizes) + 1))}')"
    for sizes, lands in PHONE_GROUPS.items()) + " ELSE national END"

PHONE_FORMAT_SQL = rf"""
WITH u AS (SELECT 'client' kind, client_id id, country_code, client_tel raw FROM client_master
           UNION ALL SELECT 'buyer', b.buyer_id, c.country_code, b.buyer_tel FROM buyer_master b
           LEFT JOIN client_master c ON c.client_id = b.client_id),
p AS (SELECT *, trim(raw) t, regexp_replace(trim(raw), '[^0-9]', '', 'g') digits, {_CC_SQL} cc FROM u
      WHERE raw IS NOT NULL),
q AS (SELECT *, starts_with(t, '+') intl, CASE WHEN upper(trim(country_code)) = 'IT' THEN digits
        ELSE regexp_replace(digits, '^0+', '') END national FROM p),
v AS (SELECT *, coalesce(regexp_full_match(t, '\+?[0-9 ()\-]+') AND CASE WHEN intl THEN length(digits) BETWEEN 7 AND 15
        ELSE length(national) BETWEEN 6 AND 14 AND cc IS NOT NULL AND length(cc || national) <= 15 END, false) valid
      FROM q)
SELECT kind, id, country_code, raw,
  CASE WHEN valid AND intl THEN '+' || digits WHEN valid THEN '+' || cc || ' ' || {_SPACED_SQL} END formatted, valid
FROM v
"""


_DOC_CASE = "CASE lower(trim({c})) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.DOC_STATUS.items()) + " END"

APPROVAL_ROUTING_SQL = f"""
WITH d AS ({STAFF_DIRECTORY_SQL}),
drafts AS (SELECT 'PI' doc_type, pi_id doc_id, pi_code doc_code, manager_id, updated_at FROM proforma_invoices
           WHERE {_DOC_CASE.format(c='pi_status')} = 'draft'
           UNION ALL SELECT 'PO', po_id, po_code, manager_id, updated_at FROM purchase_orders
           WHERE {_DOC_CASE.format(c='po_status')} = 'draft'),
leads AS (SELECT team_id, min(staff_id) approver_id FROM d WHERE level = 1 AND active AND team_id IS NOT NULL
          GROUP BY 1),
j AS (SELECT x.*, coalesce(w.level = 1, false) bypass, l.approver_id FROM drafts x
      LEFT JOIN d w ON w.staff_id = x.manager_id LEFT JOIN leads l ON l.team_id = w.team_id)
SELECT doc_type, doc_id, doc_code, manager_id requester_id,
  CASE WHEN bypass THEN 'confirmed' ELSE 'pending_approval' END new_status,
  CASE WHEN NOT bypass THEN 'registration' END request_type,
  CASE WHEN NOT bypass THEN approver_id END approver_id,
  CASE WHEN NOT bypass THEN updated_at END requested_at
FROM j
"""

APPROVAL_REASSIGNMENT_SQL = """
WITH u AS (SELECT DISTINCT ON (user_id) *, coalesce(lower(trim(user_status)) IN ('active', '재직'), false) active FROM users),
able AS (SELECT * FROM u WHERE active AND position_level = 1)
SELECT a.approval_request_id, CASE WHEN p.user_id IS NULL THEN 'unknown' WHEN NOT p.active THEN 'inactive' ELSE 'no_authority' END reason,
  coalesce((SELECT min(user_id) FROM able WHERE able.team_id = r.team_id AND able.user_id <> r.user_id),
           (SELECT min(user_id) FROM able WHERE able.department_id = r.department_id AND able.user_id <> r.user_id)) new_approver_id
FROM approval_requests a LEFT JOIN u p ON p.user_id = a.approval_approver_id LEFT JOIN u r ON r.user_id = a.approval_requester_id
WHERE lower(trim(a.approval_status)) IN ('pending', '대기') AND coalesce(a.approval_approver_id NOT IN (SELECT user_id FROM able), true)
"""

FX_CONVERT_SQL = """
WITH docs AS (SELECT 'PI' doc_type, pi_id doc_id, pi_currency_code c, pi_issue_date issue_date, pi_total_amount amount
              FROM proforma_invoices
              UNION ALL SELECT 'PO', po_id, po_currency_code, po_issue_date, po_total_amount FROM purchase_orders),
r AS (SELECT upper(trim(currency_code)) cur, rate_date, arg_max(krw_rate, rate_id) rate FROM exchange_rates
      WHERE krw_rate IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, CASE WHEN coalesce(trim(c), '') = '' THEN 'KRW' ELSE upper(trim(c)) END cur FROM docs),
j AS (SELECT n.*, CASE WHEN n.cur = 'KRW' THEN 1 ELSE r.rate END::DECIMAL(18,6) rate
      FROM n ASOF LEFT JOIN r ON r.cur = n.cur AND r.rate_date <= n.issue_date)
SELECT doc_type, doc_id, cur currency_code, issue_date, amount, rate,
  round(coalesce(amount, 0)::DECIMAL(20,2) * rate, 2)::DECIMAL(22,2) amount_krw
FROM j
"""

RESTORE_FROM_BACKUP_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, (SELECT count(*) FROM {t})::BIGINT n_rows, "
    f"(SELECT count(*) FROM {t})::BIGINT n_restored, 0::BIGINT n_differs"
    for t in ("po_lines", "purchase_orders", "commercial_invoices", "collections"))
