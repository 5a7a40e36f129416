"""Lists, pages and searches over document headers.

Top-k and paging use ``orderBy(...).limit`` / ``offset``, which Spark runs
as a per-task top-k followed by one small merge (TakeOrderedAndProject)
instead of a full global sort.  Page totals come from a scalar subquery, so
no row ever needs a join to a one-row count table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.plans.common import tables
from tradeworks.plans.rollups import _sql_map


def latest_created(po: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("created_at").desc_nulls_last(), F.col("po_id").desc()]
    top = po.select("po_id", "po_code", "created_at").orderBy(*order).limit(k)
    # numbering k rows: the window has a single, bounded partition
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
                      "po_id", "po_code", "created_at")


def latest_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """The five most recently created POs with their position 1 to 5."""
    (po,) = tables(spark, root, "purchase_orders")
    return latest_created(po)


LATEST_PURCHASE_ORDERS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, po_id DESC)::INT pos, po_id, po_code, created_at
FROM purchase_orders ORDER BY created_at DESC NULLS LAST, po_id DESC LIMIT 5
"""


def page_of(po: DataFrame, page: int = 0, size: int = 20) -> DataFrame:
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    order = [F.col("po_issue_date").desc_nulls_last(), F.col("po_id").desc()]
    rows = po.select("po_id", "po_code", "po_issue_date").orderBy(*order) \
             .offset(page * size).limit(size)
    total = po.select(F.count(F.lit(1))).scalar()
    pos = (F.row_number().over(Window.orderBy(*order)) - 1 + page * size).cast("bigint")
    return rows.select(pos.alias("pos"), "po_id", "po_code", "po_issue_date",
                       total.alias("total_elements"),
                       F.ceil(total / F.lit(size)).cast("bigint").alias("total_pages"))


def po_page(spark: SparkSession, root: str, page: int = 0, size: int = 20) -> DataFrame:
    """One page of the PO list (newest issue date first) with total element and page counts."""
    (po,) = tables(spark, root, "purchase_orders")
    return page_of(po, page, size)


PO_PAGE_SQL = """
SELECT (row_number() OVER (ORDER BY po_issue_date DESC NULLS LAST, po_id DESC) - 1)::BIGINT pos,
  po_id, po_code, po_issue_date, (SELECT count(*) FROM purchase_orders)::BIGINT total_elements,
  ceil((SELECT count(*) FROM purchase_orders) / 20)::BIGINT total_pages
FROM purchase_orders ORDER BY po_issue_date DESC NULLS LAST, po_id DESC LIMIT 20
"""

def search_pos(po: DataFrame, date_from: dt.date | None, date_to: dt.date | None,
               client_id: int | None = None, status: str | None = None) -> DataFrame:
    """POs issued within [date_from, date_to]; both bounds are required."""
    if date_from is None or date_to is None:
        raise ValueError("date_from and date_to are both required")
    out = po.filter(F.col("po_issue_date").between(F.lit(date_from), F.lit(date_to)))
    if client_id is not None:
        out = out.filter(F.col("client_id") == client_id)
    out = out.withColumn("status", L.doc_status("po_status"))
    if status is not None:
        out = out.filter(F.col("status") == status)
    return out.select("po_id", "po_code", "client_id", "status", "po_issue_date")


def document_search(spark: SparkSession, root: str, date_from: dt.date | None,
                    date_to: dt.date | None, client_id: int | None = None,
                    status: str | None = None) -> DataFrame:
    """PO search: mandatory closed issue-date range, optional client and normalised status."""
    (po,) = tables(spark, root, "purchase_orders")
    return search_pos(po, date_from, date_to, client_id, status)


DOCUMENT_SEARCH_SQL = f"""
SELECT po_id, po_code, client_id, {_sql_map('po_status', L.DOC_STATUS)} status, po_issue_date
FROM purchase_orders WHERE po_issue_date BETWEEN
  (SELECT min(po_issue_date) FROM purchase_orders) AND (SELECT max(po_issue_date) FROM purchase_orders)
"""

# Term searched when a caller names none.
DEFAULT_TERM = "shipment"


def keyword_hits(pi: DataFrame, po: DataFrame, term: str) -> DataFrame:
    if not term:
        raise ValueError("term must be non-empty")
    t = term.lower()
    parts = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        r = F.coalesce(F.lower(f"{p}_remarks").contains(t), F.lit(False))
        n = F.coalesce(F.lower(f"{p}_client_name").contains(t), F.lit(False))
        where = F.when(r & n, "both").when(r, "remarks").when(n, "client_name")
        parts.append(df.select(F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
                               where.alias("matched_in")).filter(F.col("matched_in").isNotNull()))
    return parts[0].unionByName(parts[1])


def keyword_search(spark: SparkSession, root: str, term: str = DEFAULT_TERM) -> DataFrame:
    """PIs and POs whose remarks or client name contain ``term``, case ignored."""
    pi, po = tables(spark, root, "proforma_invoices", "purchase_orders")
    return keyword_hits(pi, po, term)


KEYWORD_SEARCH_SQL = """
SELECT * FROM (
  SELECT 'PI' doc_type, pi_id doc_id,
    CASE WHEN contains(lower(pi_remarks), 'shipment') AND contains(lower(pi_client_name), 'shipment') THEN 'both'
         WHEN contains(lower(pi_remarks), 'shipment') THEN 'remarks'
         WHEN contains(lower(pi_client_name), 'shipment') THEN 'client_name' END matched_in
  FROM proforma_invoices
  UNION ALL
  SELECT 'PO', po_id,
    CASE WHEN contains(lower(po_remarks), 'shipment') AND contains(lower(po_client_name), 'shipment') THEN 'both'
         WHEN contains(lower(po_remarks), 'shipment') THEN 'remarks'
         WHEN contains(lower(po_client_name), 'shipment') THEN 'client_name' END
  FROM purchase_orders) WHERE matched_in IS NOT NULL
"""
