"""Shipments: status per PO, what a completed shipment locks and issues, work orders and notifications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.codes import make_code
from tradeworks.operators import sequence_numbers, update_from
from tradeworks.plans.common import tables
from tradeworks.plans.links import approvals_documents
from tradeworks.plans.repair import Run
from tradeworks.plans.rollups import item_labels
from tradeworks.plans.staff import directory

_COMPLETED = "coalesce(lower(trim(shipment_status)) IN ('completed', '출하완료'), false)"


def shipped_pos(shipments: DataFrame) -> DataFrame:
    """Per PO with shipments: how many, how many are completed, and 'completed' when all are, else 'preparing'."""
    done = F.count(F.when(L.shipment_status("shipment_status") == "completed", 1))
    return shipments.groupBy("po_id").agg(F.count(F.lit(1)).alias("n_shipments"), done.alias("n_completed")) \
        .withColumn("shipment_status", F.when(F.col("n_completed") == F.col("n_shipments"), "completed").otherwise("preparing"))


def po_shipment_status(spark: SparkSession, root: str) -> DataFrame:
    """Shipment status of every PO; NULL for those without shipments."""
    po, shipments = tables(spark, root, "purchase_orders", "shipments")
    return po.select("po_id", "po_code").join(shipped_pos(shipments), "po_id", "left").select(
        "po_id", "po_code", F.coalesce("n_shipments", F.lit(0)).alias("n_shipments"),
        F.coalesce("n_completed", F.lit(0)).alias("n_completed"), "shipment_status")


SHIPPED_POS_SQL = f"""
SELECT po_id, count(*) n_shipments, count(*) FILTER (WHERE {_COMPLETED}) n_completed,
  CASE WHEN bool_and({_COMPLETED}) THEN 'completed' ELSE 'preparing' END shipment_status
FROM shipments GROUP BY 1
"""

PO_SHIPMENT_STATUS_SQL = f"""
SELECT p.po_id, p.po_code, coalesce(s.n_shipments, 0) n_shipments, coalesce(s.n_completed, 0) n_completed, s.shipment_status
FROM purchase_orders p LEFT JOIN ({SHIPPED_POS_SQL}) s ON s.po_id = p.po_id
"""


# ---------------------------------------------------------------- lock and issue

def open_changes(ar: DataFrame, pi: DataFrame, po: DataFrame) -> DataFrame:
    """Open requests to change or delete a PO: approval_request_id, po_id (NULL if unknown), request_type."""
    kind = L.map_label("approval_request_type", L.REQUEST_TYPE, default=L.label_key("approval_request_type"))
    asked = ar.filter(L.is_pending("approval_status")).withColumn("request_type", kind) \
        .filter(F.col("request_type").isin("modification", "deletion"))
    return approvals_documents(asked, pi, po, request_columns=("request_type",)).filter(F.col("doc_type") == "PO") \
        .select("approval_request_id", F.col("doc_id").alias("po_id"), "request_type")


def shipment_lock(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Open change requests for POs whose shipments are completed; those that may go ahead are written to ``allowed_changes``."""
    ar, pi, po, shipments = tables(spark, root, "approval_requests", "proforma_invoices", "purchase_orders", "shipments")
    run = Run(spark, "shipment_lock", out_dir)
    changes = open_changes(ar, pi, po).join(shipped_pos(shipments).select("po_id", "shipment_status"), "po_id", "left")
    judged = run.report("judged_changes", changes.withColumn("locked", F.coalesce(F.col("shipment_status") == "completed", F.lit(False))))
    columns = ["approval_request_id", "po_id", "request_type"]
    run.write("allowed_changes", judged.filter(~F.col("locked")).select(columns))
    return judged.filter("locked").select(columns)


_TYPE_SQL = "CASE lower(trim(approval_request_type)) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.REQUEST_TYPE.items()) + " END"

SHIPMENT_LOCK_SQL = f"""
SELECT a.approval_request_id, p.po_id, {_TYPE_SQL} request_type
FROM approval_requests a
JOIN (SELECT upper(trim(po_code)) code, min(po_id) po_id FROM purchase_orders GROUP BY 1) p ON p.code = upper(trim(a.approval_document_id))
WHERE upper(trim(a.approval_document_type)) = 'PO' AND lower(trim(a.approval_status)) IN ('pending', '대기')
  AND {_TYPE_SQL} IN ('modification', 'deletion')
  AND p.po_id IN (SELECT po_id FROM ({SHIPPED_POS_SQL}) s WHERE shipment_status = 'completed')
"""


def issue_on_shipment(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Set invoices and packing lists to issued once their PO is shipped, and write both tables.

    Returns every document with its status after the job and whether it changed.
    """
    ci, pl, po, shipments = tables(spark, root, "commercial_invoices", "packing_lists", "purchase_orders", "shipments")
    run = Run(spark, "issue_on_shipment", out_dir)
    shipped = shipped_pos(shipments).filter("shipment_status = 'completed'").join(po.select("po_id").distinct(), "po_id", "left_semi")
    parts = []
    for kind, name, df, p in (("CI", "commercial_invoices", ci, "ci"), ("PL", "packing_lists", pl, "pl")):
        status = f"{p}_status"
        unissued = F.coalesce(L.issue_status(status) != "issued", F.lit(True))
        marked = df.withColumn("__changed", F.lit(False))
        marked = update_from(marked, shipped.select("po_id"), ["po_id"], {status: F.lit("issued"), "__changed": F.lit(True)}, gate=unissued)
        report = run.report(f"{name}_changed", marked)
        run.write(name, report.drop("__changed"))
        parts.append(report.select(F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"), F.col(status).alias("status"),
                                   F.col("__changed").alias("changed")))
    return parts[0].unionByName(parts[1])


def _issue_sql(kind: str, table: str, p: str) -> str:
    return f"""SELECT '{kind}' doc_type, {p}_id doc_id, CASE WHEN c THEN 'issued' ELSE {p}_status END status, c changed
FROM (SELECT *, po_id IN (SELECT po_id FROM done) AND coalesce(lower(trim({p}_status)) NOT IN ('issued', '발행완료'), true) c FROM {table})"""


ISSUE_ON_SHIPMENT_SQL = f"""
WITH done AS (SELECT po_id FROM ({SHIPPED_POS_SQL}) s WHERE shipment_status = 'completed' AND po_id IN (SELECT po_id FROM purchase_orders))
{_issue_sql('CI', 'commercial_invoices', 'ci')} UNION ALL {_issue_sql('PL', 'packing_lists', 'pl')}
"""


# ---------------------------------------------------------------- work orders

def work_orders(po: DataFrame, lines: DataFrame, shipments: DataFrame, as_of: dt.date, last_mo: int = 0, last_so: int = 0) -> DataFrame:
    """Production order (MO), shipment order (SO) and shipment for each confirmed PO without a shipment."""
    waiting = po.filter(L.doc_status("po_status") == "confirmed").join(shipments.select("po_id"), "po_id", "left_anti") \
        .join(item_labels(po, lines).select("po_id", F.col("label").alias("item_name")), "po_id", "left")
    made = F.coalesce(F.upper(F.trim("po_production_route")) == "PRODUCTION", F.lit(False))
    parts = []
    for kind, df, last, manager, status in (("MO", waiting.filter(made), last_mo, "po_production_assignee_id", "in_progress"),
                                            ("SO", waiting, last_so, "po_shipping_assignee_id", "preparing")):
        numbered = sequence_numbers(df, [], ["po_id"], name="__n")
        code = make_code(F.lit(kind), F.lit(as_of.strftime("%y")), F.lit(last) + F.col("__n"))
        parts.append(numbered.select("po_id", F.lit(kind).alias("kind"), code.alias("code"), F.col(manager).alias("manager_id"),
                                     "item_name", F.lit(status).alias("status")))
    shipment = waiting.select("po_id", F.lit("SHIPMENT").alias("kind"), F.lit(None).cast("string").alias("code"),
                              F.lit(None).cast("bigint").alias("manager_id"), F.lit(None).cast("string").alias("item_name"),
                              F.lit("preparing").alias("status"))
    return parts[0].unionByName(parts[1]).unionByName(shipment)


def issue_work_orders(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1), last_mo: int = 0, last_so: int = 0,
                      out_dir: str | None = None) -> DataFrame:
    """Create the work orders of confirmed POs without a shipment.

    Writes ``production_orders``, ``shipment_orders`` (each with an id) and
    ``shipments`` with the new shipments appended, each naming its PO's new
    shipment order.  Over the written shipments a second run creates nothing.
    """
    po, lines, shipments = tables(spark, root, "purchase_orders", "po_lines", "shipments")
    run = Run(spark, "issue_work_orders", out_dir)
    orders = run.report("work_orders", work_orders(po, lines, shipments, as_of, last_mo, last_so))
    run.write("production_orders", sequence_numbers(orders.filter("kind = 'MO'"), [], ["po_id"], name="production_order_id"))
    last_order, last_shipment = shipments.agg(F.coalesce(F.max("shipment_order_id"), F.lit(0)), F.coalesce(F.max("shipment_id"), F.lit(0))).first()
    so = run.write("shipment_orders", sequence_numbers(orders.filter("kind = 'SO'"), [], ["po_id"], name="__n")
                   .withColumn("shipment_order_id", F.lit(last_order) + F.col("__n")))
    new = so.join(po.select("po_id", "client_id", "po_delivery_date"), "po_id").select(
        (F.lit(last_shipment) + F.col("__n")).alias("shipment_id"), "po_id", "shipment_order_id", "client_id",
        F.lit(as_of).alias("shipment_request_date"), F.col("po_delivery_date").alias("shipment_due_date"),
        F.lit("preparing").alias("shipment_status"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))
    run.write("shipments", shipments.unionByName(new))
    return orders


# ---------------------------------------------------------------- notifications

#: Roles that hear of a completed shipment.
TOLD_ROLES = ("admin", "sales", "shipping")


def shipment_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One notification per completed shipment and role that is told, with the number of active people in the role."""
    shipments, po, clients = tables(spark, root, "shipments", "purchase_orders", "client_master")
    staff = directory(spark, root).filter("active").groupBy("role").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["role"]: r["n"] for r in staff.filter(F.col("role").isin(*TOLD_ROLES)).collect()}
    roles = F.explode(F.array(*[F.struct(F.lit(r).alias("role"), F.lit(counts.get(r, 0)).cast("bigint").alias("n")) for r in TOLD_ROLES]))
    done = shipments.filter(L.shipment_status("shipment_status") == "completed").select("shipment_id", "po_id", "client_id")
    return done.join(po.select("po_id", "po_code"), "po_id", "left").join(clients.select("client_id", "client_name"), "client_id", "left") \
        .select("shipment_id", roles.alias("r"), "po_code", "client_name") \
        .select("shipment_id", "r.role", "po_code", "client_name", F.col("r.n").alias("n_recipients"))


SHIPMENT_NOTIFICATIONS_SQL = f"""
SELECT s.shipment_id, r.role, p.po_code, c.client_name,
  (SELECT count(*) FROM users u WHERE lower(trim(u.user_role)) = r.role AND lower(trim(u.user_status)) IN ('active', '재직')) n_recipients
FROM shipments s CROSS JOIN (VALUES {', '.join(f"('{r}')" for r in TOLD_ROLES)}) r(role)
LEFT JOIN purchase_orders p ON p.po_id = s.po_id LEFT JOIN client_master c ON c.client_id = s.client_id
WHERE {_COMPLETED}
"""
