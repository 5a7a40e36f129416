"""Data-quality checks: each returns the offending rows, never fixes them.

Declared constraints of the source schema (unique codes, foreign keys, enum
domains, column lengths) and business rules (line arithmetic, totals that
must agree, status/date coherence, temporal order, the document state
machine) are checked as set-based jobs.  Checks over one table run in a
single scan; foreign keys are left joins against de-duplicated parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import blank, json_objects, norm_code, null_or_empty
from tradeworks.functions.text import email_ok, hs_code_ok, tel_ok
from tradeworks.operators import first_per_group
from tradeworks.plans.common import doc_headers, po_with_matched_pi, tables
from tradeworks.plans.links import approvals_documents
from tradeworks.plans.rollups import _sql_map
from tradeworks.sources.schemas import FOREIGN_KEYS, MAX_LENGTH, REQUIRED

D25 = "decimal(25,2)"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- keys

CODE_COLUMNS = (("client_master", "client_code", "client_id"),
                ("item_master", "item_code", "item_id"),
                ("proforma_invoices", "pi_code", "pi_id"),
                ("purchase_orders", "po_code", "po_id"),
                ("commercial_invoices", "ci_code", "ci_id"),
                ("packing_lists", "pl_code", "pl_id"))


def duplicate_codes(dfs: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, code, id_col in CODE_COLUMNS:
        k = dfs[table].select(norm_code(code).alias("code_norm"), F.col(id_col).alias("__id")) \
                      .filter(F.col("code_norm").isNotNull())
        parts.append(k.groupBy("code_norm").agg(
            F.count(F.lit(1)).alias("n"), F.min("__id").alias("min_id"),
            F.max("__id").alias("max_id")).filter(F.col("n") >= 2)
            .select(F.lit(table).alias("table_name"), "code_norm", "n", "min_id", "max_id"))
    return _union(parts)


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Codes held by two or more rows of their table once trimmed and upper-cased."""
    names = [c[0] for c in CODE_COLUMNS]
    return duplicate_codes(dict(zip(names, tables(spark, root, *names))))


UNIQUE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, upper(trim({c})) code_norm, count(*)::BIGINT n, min({i}) min_id, "
    f"max({i}) max_id FROM {t} WHERE {c} IS NOT NULL GROUP BY 2 HAVING count(*) >= 2"
    for t, c, i in CODE_COLUMNS)


def orphans(dfs: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        textual = dict(dfs[child].dtypes)[ccol] == "string"
        ref = dfs[child].select(F.col(ccol).alias("__ref")).filter(F.col("__ref").isNotNull())
        keys = dfs[parent].select(F.col(pcol).alias("__key"))
        if textual:
            ref = ref.withColumn("__ref", norm_code("__ref"))
            keys = keys.select(norm_code("__key").alias("__key"))
        keys = keys.filter(F.col("__key").isNotNull()).dropDuplicates() \
                   .withColumn("__found", F.lit(True))
        j = ref.join(keys, ref["__ref"] == keys["__key"], "left")
        orphan = F.col("__found").isNull()
        if textual:
            orphan = orphan & (F.col("__ref") != "")
        parts.append(j.agg(F.count(F.lit(1)).alias("n_checked"),
                           F.count(F.when(orphan, 1)).alias("n_orphans"))
                      .select(F.lit(f"{child}.{ccol}").alias("child"),
                              F.lit(f"{parent}.{pcol}").alias("parent"), "n_checked", "n_orphans"))
    return _union(parts)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per declared foreign key: references checked and references without a parent row."""
    names = sorted({t for fk in FOREIGN_KEYS for t in (fk[0], fk[2])})
    return orphans(dict(zip(names, tables(spark, root, *names))))


def _orphan_sql(child, ccol, parent, pcol):
    if child == "purchase_orders" and ccol == "pi_id":
        return (f"SELECT '{child}.{ccol}' child, '{parent}.{pcol}' parent, count(*)::BIGINT n_checked, "
                f"count(*) FILTER (WHERE upper(trim({ccol})) <> '' AND upper(trim({ccol})) NOT IN "
                f"(SELECT upper(trim({pcol})) FROM {parent} WHERE {pcol} IS NOT NULL))::BIGINT n_orphans "
                f"FROM {child} WHERE {ccol} IS NOT NULL")
    return (f"SELECT '{child}.{ccol}' child, '{parent}.{pcol}' parent, count(*)::BIGINT n_checked, "
            f"count(*) FILTER (WHERE {ccol} NOT IN (SELECT {pcol} FROM {parent} "
            f"WHERE {pcol} IS NOT NULL))::BIGINT n_orphans FROM {child} WHERE {ccol} IS NOT NULL")


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(_orphan_sql(*fk) for fk in FOREIGN_KEYS)


# ---------------------------------------------------------------- arithmetic

def line_mismatches(pi_lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    parts = []
    for kind, df, p in (("PI", pi_lines, "pi"), ("PO", po_lines, "po")):
        expected = (F.col(f"{p}_item_qty").cast("decimal(10,0)") *
                    F.col(f"{p}_item_unit_price")).cast("decimal(28,2)")
        parts.append(df.filter(expected != F.col(f"{p}_item_amount")).select(
            F.lit(kind).alias("doc_type"), F.col(f"{p}_item_id").alias("line_id"),
            expected.alias("expected"), F.col(f"{p}_item_amount").alias("stored")))
    return _union(parts)


def line_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """PI and PO lines whose amount is not exactly quantity times unit price."""
    return line_mismatches(*tables(spark, root, "pi_lines", "po_lines"))


LINE_AMOUNT_MISMATCH_SQL = """
SELECT 'PI' doc_type, pi_item_id line_id, (pi_item_qty * pi_item_unit_price)::DECIMAL(28,2) expected,
       pi_item_amount stored FROM pi_lines WHERE pi_item_qty * pi_item_unit_price <> pi_item_amount
UNION ALL
SELECT 'PO', po_item_id, (po_item_qty * po_item_unit_price)::DECIMAL(28,2), po_item_amount
FROM po_lines WHERE po_item_qty * po_item_unit_price <> po_item_amount
"""


def header_mismatches(pi, pi_lines, po, po_lines) -> DataFrame:
    parts = []
    for kind, h, lines, p in (("PI", pi, pi_lines, "pi"), ("PO", po, po_lines, "po")):
        s = lines.groupBy(f"{p}_id").agg(F.sum(f"{p}_item_amount").alias("__s"))
        j = h.select(f"{p}_id", f"{p}_total_amount").join(s, f"{p}_id", "left")
        lt = F.coalesce("__s", F.lit(0)).cast(D25)
        parts.append(j.filter(lt != F.col(f"{p}_total_amount")).select(
            F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
            F.col(f"{p}_total_amount").alias("stored_total"), lt.alias("line_total")))
    return _union(parts)


def header_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """PI and PO headers whose stored total differs from the sum of their lines."""
    return header_mismatches(*tables(spark, root, "proforma_invoices", "pi_lines",
                                     "purchase_orders", "po_lines"))


HEADER_TOTAL_MISMATCH_SQL = """
SELECT 'PI' doc_type, h.pi_id doc_id, h.pi_total_amount stored_total, coalesce(s, 0)::DECIMAL(25,2) line_total
FROM proforma_invoices h LEFT JOIN (SELECT pi_id, sum(pi_item_amount) s FROM pi_lines GROUP BY 1) l
  ON l.pi_id = h.pi_id WHERE coalesce(s, 0) <> h.pi_total_amount
UNION ALL
SELECT 'PO', h.po_id, h.po_total_amount, coalesce(s, 0)::DECIMAL(25,2)
FROM purchase_orders h LEFT JOIN (SELECT po_id, sum(po_item_amount) s FROM po_lines GROUP BY 1) l
  ON l.po_id = h.po_id WHERE coalesce(s, 0) <> h.po_total_amount
"""


def cross_mismatches(po, pi, ci, co) -> DataFrame:
    po_pi = po_with_matched_pi(po.select("po_id", "pi_id", "po_total_amount"), pi,
                               "pi_total_amount") \
        .filter(F.col("matched_pi_id").isNotNull()) \
        .select(F.lit("po_vs_pi").alias("check"), F.col("po_id").alias("row_id"),
                F.col("po_total_amount").alias("amount"),
                F.col("pi_total_amount").alias("parent_amount"))
    totals = po.select("po_id", F.col("po_total_amount").alias("parent_amount"))
    ci_po = ci.join(totals, "po_id").select(F.lit("ci_vs_po").alias("check"),
                                            F.col("ci_id").alias("row_id"),
                                            F.col("ci_total_amount").alias("amount"), "parent_amount")
    co_po = co.join(totals, "po_id").select(F.lit("collection_vs_po").alias("check"),
                                            F.col("collection_id").alias("row_id"),
                                            F.col("collection_sales_amount").alias("amount"),
                                            "parent_amount")
    return _union([po_pi, ci_po, co_po]).filter(F.col("amount") != F.col("parent_amount"))


def cross_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """PO vs its PI, CI vs its PO and collection vs its PO totals that disagree."""
    return cross_mismatches(*tables(spark, root, "purchase_orders", "proforma_invoices",
                                    "commercial_invoices", "collections"))


_PI_BY_CODE = """(SELECT upper(trim(pi_code)) code, min(pi_id) pi_id FROM proforma_invoices
                  WHERE coalesce(trim(pi_code), '') <> '' GROUP BY 1)"""

CROSS_TOTAL_MISMATCH_SQL = f"""
SELECT 'po_vs_pi' "check", p.po_id row_id, p.po_total_amount amount, i.pi_total_amount parent_amount
FROM purchase_orders p JOIN {_PI_BY_CODE} m ON m.code = upper(trim(p.pi_id))
JOIN proforma_invoices i ON i.pi_id = m.pi_id WHERE p.po_total_amount <> i.pi_total_amount
UNION ALL
SELECT 'ci_vs_po', c.ci_id, c.ci_total_amount, p.po_total_amount FROM commercial_invoices c
JOIN purchase_orders p ON p.po_id = c.po_id WHERE c.ci_total_amount <> p.po_total_amount
UNION ALL
SELECT 'collection_vs_po', c.collection_id, c.collection_sales_amount, p.po_total_amount
FROM collections c JOIN purchase_orders p ON p.po_id = c.po_id
WHERE c.collection_sales_amount <> p.po_total_amount
"""


def items_unmatched(lines: DataFrame, po: DataFrame) -> DataFrame:
    return lines.filter(F.col("item_id").isNull()).select("po_item_id", "po_id", "po_item_name") \
        .join(po.select("po_id", "po_code"), "po_id", "left") \
        .select("po_item_id", "po_code", "po_item_name")


def unmatched_items(spark: SparkSession, root: str) -> DataFrame:
    """PO lines without an item reference, with their PO code, for manual review."""
    return items_unmatched(*tables(spark, root, "po_lines", "purchase_orders"))


UNMATCHED_ITEMS_SQL = """
SELECT l.po_item_id, p.po_code, l.po_item_name FROM po_lines l
LEFT JOIN purchase_orders p ON p.po_id = l.po_id WHERE l.item_id IS NULL
"""


# ---------------------------------------------------------------- snapshots and buyers

def ci_gate(ci: DataFrame | None = None) -> Column:
    return F.col("ci_client_name").isNull() | F.col("ci_country").isNull() | \
        null_or_empty("ci_currency_code") | F.col("ci_items_snapshot").isNull()


def pl_gate() -> Column:
    return F.col("pl_client_name").isNull() | F.col("pl_country").isNull() | \
        F.col("pl_items_snapshot").isNull()


def residual(ci, pl, pi, po) -> DataFrame:
    none = F.lit(None).cast("boolean")
    return _union([
        ci.filter(ci_gate()).select(F.lit("CI").alias("doc_type"), F.col("ci_id").alias("doc_id"),
                                    F.col("ci_code").alias("doc_code"),
                                    F.col("ci_items_snapshot").isNull().alias("items_null")),
        pl.filter(pl_gate()).select(F.lit("PL").alias("doc_type"), F.col("pl_id").alias("doc_id"),
                                    F.col("pl_code").alias("doc_code"),
                                    F.col("pl_items_snapshot").isNull().alias("items_null")),
        pi.filter(F.col("pi_buyer_name").isNull()).select(
            F.lit("PI").alias("doc_type"), F.col("pi_id").alias("doc_id"),
            F.col("pi_code").alias("doc_code"), none.alias("items_null")),
        po.filter(F.col("po_buyer_name").isNull()).select(
            F.lit("PO").alias("doc_type"), F.col("po_id").alias("doc_id"),
            F.col("po_code").alias("doc_code"), none.alias("items_null"))])


def residual_nulls(spark: SparkSession, root: str) -> DataFrame:
    """CIs and PLs still missing snapshot fields, PIs and POs still without a buyer."""
    return residual(*tables(spark, root, "commercial_invoices", "packing_lists",
                            "proforma_invoices", "purchase_orders"))


RESIDUAL_NULLS_SQL = """
SELECT 'CI' doc_type, ci_id doc_id, ci_code doc_code, ci_items_snapshot IS NULL items_null
FROM commercial_invoices WHERE ci_client_name IS NULL OR ci_country IS NULL
  OR coalesce(ci_currency_code, '') = '' OR ci_items_snapshot IS NULL
UNION ALL SELECT 'PL', pl_id, pl_code, pl_items_snapshot IS NULL FROM packing_lists
WHERE pl_client_name IS NULL OR pl_country IS NULL OR pl_items_snapshot IS NULL
UNION ALL SELECT 'PI', pi_id, pi_code, NULL FROM proforma_invoices WHERE pi_buyer_name IS NULL
UNION ALL SELECT 'PO', po_id, po_code, NULL FROM purchase_orders WHERE po_buyer_name IS NULL
"""


def buyer_mismatch(ci: DataFrame, po: DataFrame) -> DataFrame:
    j = ci.select("ci_id", "ci_code", "ci_buyer", "po_id") \
          .join(po.select("po_id", "po_buyer_name"), "po_id")
    bad = F.col("ci_buyer").isNull() | ~F.col("ci_buyer").eqNullSafe(F.col("po_buyer_name"))
    return j.filter(bad).select("ci_id", "ci_code", "ci_buyer", "po_buyer_name")


def buyer_propagation_check(spark: SparkSession, root: str) -> DataFrame:
    """CIs whose buyer is missing or differs from their PO's buyer."""
    return buyer_mismatch(*tables(spark, root, "commercial_invoices", "purchase_orders"))


BUYER_PROPAGATION_CHECK_SQL = """
SELECT c.ci_id, c.ci_code, c.ci_buyer, p.po_buyer_name FROM commercial_invoices c
JOIN purchase_orders p ON p.po_id = c.po_id
WHERE c.ci_buyer IS NULL OR c.ci_buyer IS DISTINCT FROM p.po_buyer_name
"""


def drift(pi, po, clients) -> DataFrame:
    m = clients.select("client_id", F.col("client_name").alias("master_name"))
    parts = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        j = df.select(F.col(f"{p}_id").alias("doc_id"), "client_id",
                      F.col(f"{p}_client_name").alias("snapshot_name")).join(m, "client_id")
        parts.append(j.filter(F.col("snapshot_name").isNotNull() &
                              (F.trim("snapshot_name") != F.trim("master_name")))
                      .select(F.lit(kind).alias("doc_type"), "doc_id", "snapshot_name",
                              "master_name"))
    return _union(parts)


def snapshot_drift(spark: SparkSession, root: str) -> DataFrame:
    """PI and PO client-name snapshots that differ from the client master (trimmed)."""
    return drift(*tables(spark, root, "proforma_invoices", "purchase_orders", "client_master"))


SNAPSHOT_DRIFT_SQL = """
SELECT 'PI' doc_type, d.pi_id doc_id, d.pi_client_name snapshot_name, c.client_name master_name
FROM proforma_invoices d JOIN client_master c ON c.client_id = d.client_id
WHERE d.pi_client_name IS NOT NULL AND trim(d.pi_client_name) <> trim(c.client_name)
UNION ALL
SELECT 'PO', d.po_id, d.po_client_name, c.client_name
FROM purchase_orders d JOIN client_master c ON c.client_id = d.client_id
WHERE d.po_client_name IS NOT NULL AND trim(d.po_client_name) <> trim(c.client_name)
"""


# ---------------------------------------------------------------- coherence

def collection_problems(co: DataFrame) -> DataFrame:
    paid = L.is_paid("collection_status")
    done = F.col("collection_completed_date")
    problem = F.when(paid & done.isNull(), "paid_without_date") \
               .when(~paid & done.isNotNull(), "date_while_unpaid") \
               .when(done < F.col("collection_issue_date"), "completed_before_issue")
    return co.select("collection_id", problem.alias("problem")).filter(F.col("problem").isNotNull())


def collection_coherence(spark: SparkSession, root: str) -> DataFrame:
    """Collections whose completion date disagrees with their paid status or issue date."""
    (co,) = tables(spark, root, "collections")
    return collection_problems(co)


COLLECTION_COHERENCE_SQL = """
SELECT collection_id, problem FROM (SELECT collection_id,
  CASE WHEN coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false)
            AND collection_completed_date IS NULL THEN 'paid_without_date'
       WHEN NOT coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false)
            AND collection_completed_date IS NOT NULL THEN 'date_while_unpaid'
       WHEN collection_completed_date < collection_issue_date THEN 'completed_before_issue' END problem
  FROM collections) WHERE problem IS NOT NULL
"""


def temporal(po, pi, ci, pl, co, ar) -> DataFrame:
    po_pi = po_with_matched_pi(po.select("po_id", "pi_id", "po_issue_date"), pi, "pi_issue_date") \
        .select(F.lit("po_before_pi").alias("check"), F.col("po_id").alias("row_id"),
                F.col("po_issue_date").alias("__child"), F.col("pi_issue_date").alias("__parent"))
    # the three child tables are unioned first so the PO dates are joined once
    kids = _union([df.select(F.lit(check).alias("check"), F.col(id_col).alias("row_id"), "po_id",
                             F.col(date).alias("__child"))
                   for check, df, id_col, date in (
                       ("ci_before_po", ci, "ci_id", "ci_invoice_date"),
                       ("pl_before_po", pl, "pl_id", "pl_invoice_date"),
                       ("collection_before_po", co, "collection_id", "collection_issue_date"))])
    kids = kids.join(po.select("po_id", F.col("po_issue_date").alias("__parent")), "po_id") \
               .drop("po_id")
    dated = po_pi.unionByName(kids).filter(F.col("__child") < F.col("__parent")).select(
        "check", "row_id", F.datediff("__parent", "__child").alias("days_early"))
    appr = approvals_documents(ar, pi, po, header_columns=("created_at",),
                               request_columns=("approval_requested_at",)) \
        .filter(F.col("approval_requested_at") < F.col("created_at")) \
        .select(F.lit("approval_before_doc").alias("check"),
                F.col("approval_request_id").alias("row_id"),
                F.datediff(F.to_date("created_at"), F.to_date("approval_requested_at")).alias("days_early"))
    return dated.unionByName(appr)


def temporal_violations(spark: SparkSession, root: str) -> DataFrame:
    """Documents (and approval requests) dated before the document they come from."""
    return temporal(*tables(spark, root, "purchase_orders", "proforma_invoices",
                            "commercial_invoices", "packing_lists", "collections",
                            "approval_requests"))


TEMPORAL_VIOLATIONS_SQL = f"""
WITH docs AS (SELECT 'PI' t, upper(trim(pi_code)) code, min(pi_id) id FROM proforma_invoices GROUP BY 2
              UNION ALL SELECT 'PO', upper(trim(po_code)), min(po_id) FROM purchase_orders GROUP BY 2),
created AS (SELECT 'PI' t, pi_id id, created_at FROM proforma_invoices
            UNION ALL SELECT 'PO', po_id, created_at FROM purchase_orders)
SELECT 'po_before_pi' "check", p.po_id row_id, (i.pi_issue_date - p.po_issue_date)::INT days_early
FROM purchase_orders p JOIN {_PI_BY_CODE} m ON m.code = upper(trim(p.pi_id))
JOIN proforma_invoices i ON i.pi_id = m.pi_id WHERE p.po_issue_date < i.pi_issue_date
UNION ALL SELECT 'ci_before_po', c.ci_id, (p.po_issue_date - c.ci_invoice_date)::INT
FROM commercial_invoices c JOIN purchase_orders p ON p.po_id = c.po_id
WHERE c.ci_invoice_date < p.po_issue_date
UNION ALL SELECT 'pl_before_po', c.pl_id, (p.po_issue_date - c.pl_invoice_date)::INT
FROM packing_lists c JOIN purchase_orders p ON p.po_id = c.po_id
WHERE c.pl_invoice_date < p.po_issue_date
UNION ALL SELECT 'collection_before_po', c.collection_id, (p.po_issue_date - c.collection_issue_date)::INT
FROM collections c JOIN purchase_orders p ON p.po_id = c.po_id
WHERE c.collection_issue_date < p.po_issue_date
UNION ALL SELECT 'approval_before_doc', a.approval_request_id,
  (cr.created_at::DATE - a.approval_requested_at::DATE)::INT
FROM approval_requests a JOIN docs d ON d.t = upper(trim(a.approval_document_type))
  AND d.code = upper(trim(a.approval_document_id))
JOIN created cr ON cr.t = d.t AND cr.id = d.id WHERE a.approval_requested_at < cr.created_at
"""


def approval_mismatch(pi, po, ar) -> DataFrame:
    openreq = approvals_documents(ar.filter(L.is_pending("approval_status")), pi, po) \
        .filter(F.col("doc_id").isNotNull()) \
        .groupBy("doc_type", "doc_id").agg(F.count(F.lit(1)).alias("n_open"))
    heads = doc_headers(pi, po).select("doc_type", "doc_id", L.doc_status("status").alias("__s"))
    j = heads.join(openreq, ["doc_type", "doc_id"], "left") \
             .withColumn("n_open", F.coalesce("n_open", F.lit(0)).cast("bigint"))
    awaiting = F.coalesce(F.col("__s").isin(*L.AWAITING_STATUSES), F.lit(False))
    problem = F.when(awaiting & (F.col("n_open") == 0), "awaiting_without_request") \
               .when(~awaiting & (F.col("n_open") > 0),
                     F.concat(F.lit("request_while_"), F.coalesce("__s", F.lit("unknown"))))
    return j.select("doc_type", "doc_id", problem.alias("problem"), "n_open") \
            .filter(F.col("problem").isNotNull())


def approval_coherence(spark: SparkSession, root: str) -> DataFrame:
    """PI/PO headers whose status disagrees with their open approval requests."""
    return approval_mismatch(*tables(spark, root, "proforma_invoices", "purchase_orders",
                                     "approval_requests"))


_DOC_MAP = _sql_map("{c}", L.DOC_STATUS)
_AWAIT = ", ".join(f"'{s}'" for s in L.AWAITING_STATUSES)

APPROVAL_COHERENCE_SQL = f"""
WITH docs AS (SELECT 'PI' t, upper(trim(pi_code)) code, min(pi_id) id FROM proforma_invoices GROUP BY 2
              UNION ALL SELECT 'PO', upper(trim(po_code)), min(po_id) FROM purchase_orders GROUP BY 2),
o AS (SELECT d.t, d.id, count(*) n FROM approval_requests a JOIN docs d
      ON d.t = upper(trim(a.approval_document_type)) AND d.code = upper(trim(a.approval_document_id))
      WHERE lower(trim(a.approval_status)) IN ('pending', '대기') GROUP BY 1, 2),
h AS (SELECT 'PI' t, pi_id id, {_DOC_MAP.format(c='pi_status')} s FROM proforma_invoices
      UNION ALL SELECT 'PO', po_id, {_DOC_MAP.format(c='po_status')} FROM purchase_orders),
x AS (SELECT h.t doc_type, h.id doc_id, coalesce(o.n, 0)::BIGINT n_open,
  CASE WHEN coalesce(h.s IN ({_AWAIT}), false) AND coalesce(o.n, 0) = 0 THEN 'awaiting_without_request'
       WHEN NOT coalesce(h.s IN ({_AWAIT}), false) AND coalesce(o.n, 0) > 0
       THEN 'request_while_' || coalesce(h.s, 'unknown') END problem
  FROM h LEFT JOIN o ON o.t = h.t AND o.id = h.id)
SELECT doc_type, doc_id, problem, n_open FROM x WHERE problem IS NOT NULL
"""


# ---------------------------------------------------------------- domains, lengths, formats

def _allowed(mapping: dict[str, str]) -> tuple[str, ...]:
    return tuple(mapping)


# (table, column, allowed lower-cased labels, NULL or blank allowed)
DOMAINS = (
    ("client_master", "client_status", _allowed(L.MASTER_STATUS), False),
    ("item_master", "item_status", _allowed(L.MASTER_STATUS), False),
    ("proforma_invoices", "pi_status", _allowed(L.DOC_STATUS), False),
    ("purchase_orders", "po_status", _allowed(L.DOC_STATUS), False),
    ("commercial_invoices", "ci_status", _allowed(L.ISSUE_STATUS), False),
    ("packing_lists", "pl_status", _allowed(L.ISSUE_STATUS), False),
    ("collections", "collection_status", _allowed(L.COLLECTION_STATUS), False),
    ("approval_requests", "approval_status", _allowed(L.APPROVAL_STATUS), False),
    ("approval_requests", "approval_document_type", ("pi", "po"), False),
    ("purchase_orders", "po_production_route", ("production", "direct"), True),
    ("mail_outbox", "status", ("pending", "sent", "failed"), False),
)


def domain_ok(column: str, allowed: tuple[str, ...], blank_ok: bool) -> Column:
    key = L.label_key(column)
    if blank_ok:
        return F.col(column).isNull() | (key == "") | key.isin(*allowed)
    return F.coalesce(key.isin(*allowed), F.lit(False))


def domain_breaks(dfs: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, column, allowed, blank_ok in DOMAINS:
        bad = dfs[table].filter(~domain_ok(column, allowed, blank_ok))
        parts.append(bad.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "value", "n"))
    return _union(parts)


def domain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Status and enum values outside their domains (English or Korean labels accepted)."""
    names = sorted({d[0] for d in DOMAINS})
    return domain_breaks(dict(zip(names, tables(spark, root, *names))))


def _domain_sql(table, column, allowed, blank_ok):
    vals = ", ".join(f"'{v}'" for v in allowed)
    ok = f"lower(trim({column})) IN ({vals})"
    if blank_ok:
        ok = f"({column} IS NULL OR trim({column}) = '' OR {ok})"
    return (f"SELECT '{table}' table_name, '{column}' column_name, {column} AS value, "
            f"count(*)::BIGINT n FROM {table} WHERE NOT coalesce({ok}, false) GROUP BY 3")


DOMAIN_VIOLATIONS_SQL = " UNION ALL ".join(_domain_sql(*d) for d in DOMAINS)


def overflows(dfs: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for table, limits in MAX_LENGTH.items():
        for column, limit in limits.items():
            over = dfs[table].select(F.length(column).alias("__len")).filter(F.col("__len") > limit)
            parts.append(over.groupBy().agg(F.count(F.lit(1)).alias("n"),
                                            F.max("__len").alias("max_len"))
                         .filter(F.col("n") > 0)
                         .select(F.lit(table).alias("table_name"),
                                 F.lit(column).alias("column_name"), "n",
                                 F.col("max_len").cast("int").alias("max_len")))
    return _union(parts)


def length_overflow(spark: SparkSession, root: str) -> DataFrame:
    """Per column: values longer than the declared length, and the longest one."""
    names = sorted(MAX_LENGTH)
    return overflows(dict(zip(names, tables(spark, root, *names))))


LENGTH_OVERFLOW_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, '{c}' column_name, count(*)::BIGINT n, max(length({c}))::INT max_len "
    f"FROM {t} WHERE length({c}) > {n} HAVING count(*) > 0"
    for t, cols in MAX_LENGTH.items() for c, n in cols.items())


def format_failures(clients: DataFrame, items: DataFrame) -> DataFrame:
    def check(df, name, id_col, column, ok):
        return df.filter(F.col(column).isNotNull() & ~ok(column)).select(
            F.lit(name).alias("check"), F.col(id_col).alias("row_id"),
            F.col(column).alias("value"))
    return _union([check(clients, "email", "client_id", "client_email", email_ok),
                   check(clients, "tel", "client_id", "client_tel", tel_ok),
                   check(items, "hs_code", "item_id", "item_hs_code", hs_code_ok)])


def format_validation(spark: SparkSession, root: str) -> DataFrame:
    """Malformed client e-mails and phones and item HS codes (trimmed; NULL not checked)."""
    return format_failures(*tables(spark, root, "client_master", "item_master"))


_EMAIL_SQL = r"regexp_full_match(trim(client_email), '[^@\s]+@[^@\s]*\.[^@\s]*')"
_TEL_SQL = (r"(regexp_full_match(trim(client_tel), '[0-9 +()\-]+') AND "
            r"length(regexp_replace(trim(client_tel), '[^0-9]', '', 'g')) BETWEEN 7 AND 15)")
_HS_SQL = r"regexp_full_match(trim(item_hs_code), '[0-9]{4}\.[0-9]{2,6}')"

FORMAT_VALIDATION_SQL = f"""
SELECT 'email' "check", client_id row_id, client_email value FROM client_master
WHERE client_email IS NOT NULL AND NOT {_EMAIL_SQL}
UNION ALL SELECT 'tel', client_id, client_tel FROM client_master
WHERE client_tel IS NOT NULL AND NOT {_TEL_SQL}
UNION ALL SELECT 'hs_code', item_id, item_hs_code FROM item_master
WHERE item_hs_code IS NOT NULL AND NOT {_HS_SQL}
"""


# ---------------------------------------------------------------- bulk master checks

KNOWN_CURRENCIES = ("USD", "EUR", "JPY", "CNY", "KRW", "GBP")


def _reasons(df: DataFrame, id_col: str, checks: list[tuple[str, Column]]) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return df.select(F.col(id_col), F.explode(F.array_compact(arr)).alias("reason")) \
             .dropDuplicates()


def _duplicate_flag(df: DataFrame, code: str) -> DataFrame:
    counts = df.groupBy(norm_code(code).alias("__code")).agg(F.count(F.lit(1)).alias("__dups"))
    return df.withColumn("__code", norm_code(code)).join(counts, "__code", "left")


def client_checks(clients: DataFrame) -> DataFrame:
    d = _duplicate_flag(clients, "client_code")
    cur = F.upper(F.trim("currency_code"))
    return _reasons(d, "client_id", [
        ("duplicate_code", F.coalesce(F.col("__dups") >= 2, F.lit(False)) & F.col("__code").isNotNull()),
        ("bad_email", F.col("client_email").isNotNull() & ~email_ok("client_email")),
        ("bad_tel", F.col("client_tel").isNotNull() & ~tel_ok("client_tel")),
        ("unknown_currency", F.coalesce(cur != "", F.lit(False)) & ~cur.isin(*KNOWN_CURRENCIES)),
        ("unknown_status", ~domain_ok("client_status", _allowed(L.MASTER_STATUS), False)),
    ])


def client_master_validate(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-import check of the client master: one row per (client, failed rule)."""
    (clients,) = tables(spark, root, "client_master")
    return client_checks(clients)


def item_checks(items: DataFrame) -> DataFrame:
    d = _duplicate_flag(items, "item_code")
    negative = (F.col("item_width") < 0) | (F.col("item_depth") < 0) | (F.col("item_height") < 0)
    return _reasons(d, "item_id", [
        ("duplicate_code", F.coalesce(F.col("__dups") >= 2, F.lit(False)) & F.col("__code").isNotNull()),
        ("negative_size", F.coalesce(negative, F.lit(False))),
        ("bad_hs_code", F.col("item_hs_code").isNotNull() & ~hs_code_ok("item_hs_code")),
        ("missing_price", F.col("item_unit_price").isNull()),
        ("unknown_status", ~domain_ok("item_status", _allowed(L.MASTER_STATUS), False)),
    ])


def item_master_validate(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-import check of the item master: one row per (item, failed rule)."""
    (items,) = tables(spark, root, "item_master")
    return item_checks(items)


_MASTER_OK = "coalesce(lower(trim({c})) IN ('active', 'inactive', '활성', '비활성'), false)"

CLIENT_MASTER_VALIDATE_SQL = f"""
WITH d AS (SELECT upper(trim(client_code)) code, count(*) n FROM client_master GROUP BY 1)
SELECT DISTINCT client_id, reason FROM (
  SELECT client_id, 'duplicate_code' reason FROM client_master c JOIN d ON d.code = upper(trim(c.client_code))
  WHERE d.n >= 2
  UNION ALL SELECT client_id, 'bad_email' FROM client_master
  WHERE client_email IS NOT NULL AND NOT {_EMAIL_SQL}
  UNION ALL SELECT client_id, 'bad_tel' FROM client_master WHERE client_tel IS NOT NULL AND NOT {_TEL_SQL}
  UNION ALL SELECT client_id, 'unknown_currency' FROM client_master
  WHERE upper(trim(currency_code)) <> '' AND upper(trim(currency_code)) NOT IN
    ({", ".join(f"'{c}'" for c in KNOWN_CURRENCIES)})
  UNION ALL SELECT client_id, 'unknown_status' FROM client_master
  WHERE NOT {_MASTER_OK.format(c='client_status')})
"""

ITEM_MASTER_VALIDATE_SQL = f"""
WITH d AS (SELECT upper(trim(item_code)) code, count(*) n FROM item_master GROUP BY 1)
SELECT DISTINCT item_id, reason FROM (
  SELECT item_id, 'duplicate_code' reason FROM item_master c JOIN d ON d.code = upper(trim(c.item_code))
  WHERE d.n >= 2
  UNION ALL SELECT item_id, 'negative_size' FROM item_master
  WHERE item_width < 0 OR item_depth < 0 OR item_height < 0
  UNION ALL SELECT item_id, 'bad_hs_code' FROM item_master WHERE item_hs_code IS NOT NULL AND NOT {_HS_SQL}
  UNION ALL SELECT item_id, 'missing_price' FROM item_master WHERE item_unit_price IS NULL
  UNION ALL SELECT item_id, 'unknown_status' FROM item_master WHERE NOT {_MASTER_OK.format(c='item_status')})
"""


# ---------------------------------------------------------------- JSON snapshots

def line_drift(po: DataFrame, lines: DataFrame) -> DataFrame:
    snap = po.filter(F.col("po_items_snapshot").isNotNull()).select("po_id", "po_items_snapshot")
    n = F.json_array_length("po_items_snapshot")
    arr = json_objects("po_items_snapshot", "struct<amount:string>")
    amounts = F.transform(arr, lambda e: F.coalesce(e["amount"].try_cast("decimal(25,2)"),
                                                    F.lit(0).cast("decimal(25,2)")))
    total = F.aggregate(amounts, F.lit(0).cast("decimal(25,2)"),
                        lambda acc, x: (acc + x).cast("decimal(25,2)"))
    parsed = snap.select("po_id", n.isNotNull().alias("parsed"),
                         n.cast("bigint").alias("snap_n"),
                         F.when(n.isNotNull(), total).alias("snap_amount"))
    per = lines.groupBy("po_id").agg(F.count(F.lit(1)).alias("line_n"),
                                     F.sum("po_item_amount").alias("__s"))
    j = parsed.join(per, "po_id", "left").select(
        "po_id", "parsed", "snap_n", F.coalesce("line_n", F.lit(0)).cast("bigint").alias("line_n"),
        "snap_amount", F.coalesce("__s", F.lit(0)).cast(D25).alias("line_amount"))
    return j.filter(~F.col("parsed") | (F.col("snap_n") != F.col("line_n")) |
                    (F.col("snap_amount") != F.col("line_amount")))


def snapshot_line_drift(spark: SparkSession, root: str) -> DataFrame:
    """POs whose stored items snapshot disagrees with their lines in count or amount."""
    return line_drift(*tables(spark, root, "purchase_orders", "po_lines"))


def snapshot_gross(pl: DataFrame) -> DataFrame:
    n = F.json_array_length("pl_items_snapshot")
    arr = json_objects("pl_items_snapshot", "struct<quantity:string,grossWeight:string>")
    zero = F.lit(0).cast("decimal(20,6)")
    prods = F.transform(arr, lambda e: (
        F.coalesce(e["quantity"].try_cast("decimal(20,6)"), zero) *
        F.coalesce(e["grossWeight"].try_cast("decimal(20,6)"), zero)).cast("decimal(38,12)"))
    total = F.aggregate(prods, F.lit(0).cast("decimal(38,12)"),
                        lambda acc, x: (acc + x).cast("decimal(38,12)"))
    out = pl.filter(F.col("pl_items_snapshot").isNotNull() & n.isNotNull()).select(
        "pl_id", F.round(total, 2).cast(D25).alias("snap_gross"),
        F.col("pl_gross_weight").alias("stored"))
    return out.withColumn("differs", F.col("stored").isNull() |
                          (F.col("stored") != F.col("snap_gross")))


def pl_snapshot_gross(spark: SparkSession, root: str) -> DataFrame:
    """Gross weight implied by each PL's items snapshot against the stored gross weight."""
    (pl,) = tables(spark, root, "packing_lists")
    return snapshot_gross(pl)


# ---------------------------------------------------------------- state machine

def transition_audit(po: DataFrame) -> DataFrame:
    n = F.json_array_length("po_revision_history")
    hist = po.filter(n.isNotNull()).select(
        "po_id", json_objects("po_revision_history", "struct<status:string>").alias("__h"))
    steps = F.transform("__h", lambda e, i: F.struct(
        (i + 1).alias("step"),
        F.when(i > 0, L.doc_status(F.col("__h")[i - 1]["status"])).alias("from_status"),
        L.doc_status(e["status"]).alias("to_status")))
    ex = hist.select("po_id", F.explode(steps).alias("__s")).select("po_id", "__s.*")
    allowed = [f"{a}>{b}" for a, b in L.ALLOWED_STEPS]
    first_ok = (F.col("step") == 1) & F.coalesce(F.col("to_status") == "draft", F.lit(False))
    later_ok = (F.col("step") > 1) & F.coalesce(
        F.concat("from_status", F.lit(">"), "to_status").isin(*allowed), F.lit(False))
    return ex.filter(~(first_ok | later_ok)).select(
        "po_id", F.col("step").cast("int").alias("step"), "from_status", "to_status")


def illegal_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Every step of a PO's revision history that the document state machine does not allow."""
    (po,) = tables(spark, root, "purchase_orders")
    return transition_audit(po)


def null_counts(dfs: dict[str, DataFrame]) -> DataFrame:
    """Per table and required column: NULL count, from one aggregate pass per table."""
    parts = []
    for table, cols in REQUIRED.items():
        agg = dfs[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = agg.select(F.explode(F.map_from_arrays(
            F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c) for c in cols])))
            .alias("column_name", "n_null"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "n_null")
                     .filter(F.col("n_null") > 0))
    return _union(parts)


def null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Required (NOT NULL) columns holding NULLs, with the count per table and column."""
    names = list(REQUIRED)
    return null_counts(dict(zip(names, tables(spark, root, *names))))


NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{t}' table_name, '{c}' column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT "
    f"n_null FROM {t}) WHERE n_null > 0" for t, cols in REQUIRED.items() for c in cols)


# ---------------------------------------------------------------- the JSON checks stated in SQL (used by tests)

_JSON_ARRAY = "(json_valid({c}) AND json_type({c}::JSON) = 'ARRAY')"
_ALLOWED_SQL = ", ".join(f"'{a}>{b}'" for a, b in L.ALLOWED_STEPS)

ILLEGAL_TRANSITIONS_SQL = f"""
WITH h AS (SELECT po_id, po_revision_history j FROM purchase_orders
           WHERE {_JSON_ARRAY.format(c='po_revision_history')}),
n AS (SELECT po_id, (i + 1)::INT step,
        {_DOC_MAP.format(c="json_extract_string(j, '$[' || i || '].status')")} s
      FROM h, range(json_array_length(j)::BIGINT) t(i)),
p AS (SELECT a.po_id, a.step, b.s from_status, a.s to_status FROM n a
      LEFT JOIN n b ON b.po_id = a.po_id AND b.step = a.step - 1)
SELECT po_id, step, from_status, to_status FROM p
WHERE (step = 1 AND NOT coalesce(to_status = 'draft', false))
   OR (step > 1 AND NOT coalesce((from_status || '>' || to_status) IN ({_ALLOWED_SQL}), false))
"""

SNAPSHOT_LINE_DRIFT_SQL = f"""
WITH s AS (SELECT po_id, po_items_snapshot t, {_JSON_ARRAY.format(c='po_items_snapshot')} ok
           FROM purchase_orders WHERE po_items_snapshot IS NOT NULL),
v AS (SELECT po_id, t FROM s WHERE ok),
e AS (SELECT po_id, sum(coalesce(TRY_CAST(json_extract_string(t, '$[' || i || '].amount') AS DECIMAL(25,2)), 0)) amt
      FROM v, range(json_array_length(t)::BIGINT) r(i) GROUP BY po_id),
a AS (SELECT s.po_id, s.ok, CASE WHEN s.ok THEN json_array_length(v.t) END n,
        CASE WHEN s.ok THEN coalesce(e.amt, 0) END amt FROM s LEFT JOIN v ON v.po_id = s.po_id
      LEFT JOIN e ON e.po_id = s.po_id),
l AS (SELECT po_id, count(*) n, sum(po_item_amount) amt FROM po_lines GROUP BY 1)
SELECT a.po_id, a.ok parsed, a.n::BIGINT snap_n, coalesce(l.n, 0)::BIGINT line_n,
  a.amt::DECIMAL(25,2) snap_amount, coalesce(l.amt, 0)::DECIMAL(25,2) line_amount
FROM a LEFT JOIN l ON l.po_id = a.po_id
WHERE NOT a.ok OR a.n <> coalesce(l.n, 0) OR a.amt <> coalesce(l.amt, 0)
"""

PL_SNAPSHOT_GROSS_SQL = f"""
WITH s AS (SELECT pl_id, pl_items_snapshot t, pl_gross_weight stored FROM packing_lists
           WHERE pl_items_snapshot IS NOT NULL AND {_JSON_ARRAY.format(c='pl_items_snapshot')}),
e AS (SELECT pl_id, sum(
        coalesce(TRY_CAST(json_extract_string(t, '$[' || i || '].quantity') AS DECIMAL(20,6)), 0) *
        coalesce(TRY_CAST(json_extract_string(t, '$[' || i || '].grossWeight') AS DECIMAL(20,6)), 0)) g
      FROM s, range(json_array_length(t)::BIGINT) r(i) GROUP BY pl_id)
SELECT s.pl_id, round(coalesce(e.g, 0), 2)::DECIMAL(25,2) snap_gross, s.stored,
  s.stored IS NULL OR s.stored <> round(coalesce(e.g, 0), 2) differs
FROM s LEFT JOIN e ON e.pl_id = s.pl_id
"""


# ---------------------------------------------------------------- activities

def activity_faults(activities: DataFrame, clients: DataFrame, po: DataFrame) -> DataFrame:
    """(activity_id, reason) for every rule that an entry of the activity log breaks."""
    kind = L.activity_type("activity_type")
    known = clients.select("client_id").distinct().withColumn("__known", F.lit(True))
    issued = first_per_group(po.select(norm_code("po_code").alias("__code"), "po_id", "po_issue_date").filter(F.col("__code").isNotNull()),
                             ["__code"], ["po_id"], ["po_issue_date"])
    scheduled = F.col("activity_schedule_from").isNotNull() | F.col("activity_schedule_to").isNotNull()
    reasons = F.array(F.when(kind.isNull(), "unknown_type"),
                      F.when(~blank("activity_priority") & ~kind.eqNullSafe("issue"), "priority_on_other_type"),
                      F.when(scheduled & ~kind.eqNullSafe("schedule"), "schedule_on_other_type"),
                      F.when(F.col("__known").isNull(), "unknown_client"),
                      F.when(F.col("activity_date") < F.col("po_issue_date"), "before_po"))
    return activities.withColumn("__code", norm_code("po_id")).join(issued, "__code", "left").join(known, "client_id", "left") \
        .select("activity_id", F.explode(F.array_compact(reasons)).alias("reason"))


def activity_validate(spark: SparkSession, root: str) -> DataFrame:
    """Check the activity log: known types and clients, fields only on their type, not dated before the PO."""
    return activity_faults(*tables(spark, root, "activities", "client_master", "purchase_orders"))


_ACTIVITY_TYPE_SQL = "CASE lower(trim(activity_type)) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.ACTIVITY_TYPE.items()) + " END"
ACTIVITY_VALIDATE_SQL = f"""
WITH p AS (SELECT upper(trim(po_code)) code, arg_min(po_issue_date, po_id) d FROM purchase_orders GROUP BY 1),
a AS (SELECT a.*, {_ACTIVITY_TYPE_SQL} k, p.d FROM activities a LEFT JOIN p ON p.code = upper(trim(a.po_id)))
SELECT activity_id, 'unknown_type' reason FROM a WHERE k IS NULL
UNION ALL SELECT activity_id, 'priority_on_other_type' FROM a WHERE trim(activity_priority) <> '' AND k IS DISTINCT FROM 'issue'
UNION ALL SELECT activity_id, 'schedule_on_other_type' FROM a
  WHERE coalesce(activity_schedule_from, activity_schedule_to) IS NOT NULL AND k IS DISTINCT FROM 'schedule'
UNION ALL SELECT activity_id, 'unknown_client' FROM a WHERE client_id IS NULL OR client_id NOT IN (SELECT client_id FROM client_master WHERE client_id IS NOT NULL)
UNION ALL SELECT activity_id, 'before_po' FROM a WHERE activity_date < d
"""
