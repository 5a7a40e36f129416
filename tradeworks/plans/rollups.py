"""Totals, counts and rankings over orders, collections and approvals.

Every aggregate is a hash or sort aggregate with partial (map-side)
aggregation, so a hot client or item only sends one partial row per task
across the shuffle.  Per-PO line sums are computed once on ``po_id`` and
joined to the (smaller) header table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.codes import PREFIX, code_seq, code_valid, code_year, make_code
from tradeworks.functions.common import currency, hours_between, is_foreign
from tradeworks.operators import first_per_group, running_sums, sequence_numbers
from tradeworks.plans.common import tables

D25 = "decimal(25,2)"


def line_totals(lines: DataFrame) -> DataFrame:
    """Per po_id: number of lines and sum of amounts (one partial aggregate)."""
    return lines.groupBy("po_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                      F.sum("po_item_amount").alias("line_total"))


# ---------------------------------------------------------------- PO totals

def po_totals(po: DataFrame, lines: DataFrame) -> DataFrame:
    t = line_totals(lines)
    j = po.select("po_id", "po_total_amount").join(t, "po_id", "left")
    line_total = F.coalesce(F.col("line_total"), F.lit(0)).cast(D25)
    return j.select("po_id", F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    line_total.alias("line_total"),
                    F.col("po_total_amount").alias("stored_total"),
                    (line_total != F.col("po_total_amount")).alias("differs"))


def po_totals_recompute(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every PO total from its lines (0 without lines) and flag stored totals that differ."""
    return po_totals(*tables(spark, root, "purchase_orders", "po_lines"))


PO_TOTALS_FROM_LINES_SQL = """
SELECT p.po_id, coalesce(l.n, 0)::BIGINT AS n_lines,
       coalesce(l.s, 0)::DECIMAL(25,2) AS line_total, p.po_total_amount AS stored_total,
       coalesce(l.s, 0) <> p.po_total_amount AS differs
FROM purchase_orders p
LEFT JOIN (SELECT po_id, count(*) n, sum(po_item_amount) s FROM po_lines GROUP BY po_id) l
  ON l.po_id = p.po_id
"""


def foreign_totals(po: DataFrame, lines: DataFrame, clients: DataFrame) -> DataFrame:
    t = line_totals(lines)
    foreign = po.filter(is_foreign("po_currency_code")) \
                .select("po_id", "client_id", currency("po_currency_code").alias("currency_code"))
    country = clients.select("client_id", F.col("country_code").alias("country"))
    j = foreign.join(t, "po_id", "left").join(country, "client_id", "left")
    return j.groupBy("country", "currency_code").agg(
        F.count(F.lit(1)).alias("n_po"),
        F.count(F.when(F.col("n_lines").isNull(), 1)).alias("n_empty"),
        F.sum(F.coalesce("line_total", F.lit(0))).cast("decimal(28,2)").alias("total_amount"))


def foreign_po_totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per client country and foreign currency: POs, POs without lines, recomputed totals."""
    return foreign_totals(*tables(spark, root, "purchase_orders", "po_lines", "client_master"))


FOREIGN_TOTALS_BY_COUNTRY_SQL = """
WITH l AS (SELECT po_id, sum(po_item_amount) s FROM po_lines GROUP BY po_id),
f AS (SELECT po_id, client_id, upper(trim(po_currency_code)) AS currency_code
      FROM purchase_orders
      WHERE upper(trim(po_currency_code)) NOT IN ('', 'KRW'))
SELECT c.country_code AS country, f.currency_code, count(*)::BIGINT AS n_po,
       count(*) FILTER (WHERE l.po_id IS NULL)::BIGINT AS n_empty,
       sum(coalesce(l.s, 0))::DECIMAL(28,2) AS total_amount
FROM f LEFT JOIN l ON l.po_id = f.po_id
LEFT JOIN client_master c ON c.client_id = f.client_id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------- line-based rollups

ITEM_STRUCT = ("struct<itemId:bigint,itemName:string,quantity:int,unit:string,"
               "unitPrice:decimal(15,2),amount:decimal(15,2),remark:string>")


def snapshot_items(po: DataFrame, lines: DataFrame) -> DataFrame:
    """po_id and the items array of its lines in po_item_id order ([] when none)."""
    element = F.struct(
        F.col("po_item_id").alias("__order"),
        F.coalesce("item_id", F.lit(0)).cast("bigint").alias("itemId"),
        F.col("po_item_name").alias("itemName"),
        F.col("po_item_qty").alias("quantity"),
        F.coalesce("po_item_unit", F.lit("")).alias("unit"),
        F.col("po_item_unit_price").alias("unitPrice"),
        F.col("po_item_amount").alias("amount"),
        F.coalesce("po_item_remark", F.lit("")).alias("remark"))
    per_po = lines.groupBy("po_id").agg(F.array_sort(F.collect_list(element)).alias("__items"))
    items = F.transform("__items", lambda e: e.dropFields("__order"))
    j = po.select("po_id").join(per_po, "po_id", "left")
    empty = F.array().cast(f"array<{ITEM_STRUCT}>")
    return j.select("po_id", F.coalesce(items, empty).cast(f"array<{ITEM_STRUCT}>").alias("items"))


def items_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild each PO's items snapshot array from its lines in line order."""
    return snapshot_items(*tables(spark, root, "purchase_orders", "po_lines"))


def gross_weights(po: DataFrame, lines: DataFrame) -> DataFrame:
    per_po = lines.groupBy("po_id").agg(
        F.sum(F.col("po_item_qty") * F.coalesce("po_item_weight", F.lit(0))).alias("__g"),
        F.count(F.when(F.col("po_item_weight").isNull(), 1)).alias("__nm"))
    j = po.select("po_id").join(per_po, "po_id", "left")
    return j.select("po_id", F.round(F.coalesce("__g", F.lit(0)), 2).cast(D25).alias("gross"),
                    F.coalesce("__nm", F.lit(0)).cast("bigint").alias("n_missing_weight"))


def po_gross_weight(spark: SparkSession, root: str) -> DataFrame:
    """Gross weight of every PO: quantity times stored weight snapshot, NULL weight as 0."""
    return gross_weights(*tables(spark, root, "purchase_orders", "po_lines"))


PO_GROSS_WEIGHT_SQL = """
SELECT p.po_id, round(coalesce(g, 0), 2)::DECIMAL(25,2) AS gross,
       coalesce(nm, 0)::BIGINT AS n_missing_weight
FROM purchase_orders p LEFT JOIN (
  SELECT po_id, sum(po_item_qty * coalesce(po_item_weight, 0)) g,
         count(*) FILTER (WHERE po_item_weight IS NULL) nm
  FROM po_lines GROUP BY po_id) l ON l.po_id = p.po_id
"""


def item_labels(po: DataFrame, lines: DataFrame) -> DataFrame:
    """Label per existing PO with lines; lines pointing at no PO are not a PO."""
    per_po = lines.join(po.select("po_id"), "po_id", "left_semi").groupBy("po_id").agg(
        F.min(F.struct("po_item_id", "po_item_name")).alias("__first"),
        F.count(F.lit(1)).alias("__n"))
    name = F.col("__first.po_item_name")
    label = F.when(F.col("__n") == 1, name).otherwise(
        F.concat(name, F.lit(" 외 "), (F.col("__n") - 1).cast("string"), F.lit("건")))
    return per_po.select("po_id", label.alias("label"))


def item_label(spark: SparkSession, root: str) -> DataFrame:
    """Short item label per PO: first line's name plus ' 외 N건' for the other lines."""
    return item_labels(*tables(spark, root, "purchase_orders", "po_lines"))


ITEM_LABEL_SQL = """
SELECT po_id, CASE WHEN count(*) = 1 THEN arg_min(po_item_name, po_item_id)
  ELSE arg_min(po_item_name, po_item_id) || ' 외 ' || (count(*) - 1)::VARCHAR || '건' END AS label
FROM po_lines WHERE po_id IN (SELECT po_id FROM purchase_orders) GROUP BY po_id
"""


def clients_per_item(po: DataFrame, lines: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    j = lines.filter(F.col("item_id").isNotNull()).select("item_id", "po_id") \
             .join(po.select("po_id", "client_id"), "po_id")
    # A sketch takes far more memory than a line, so each task gets its own items before any sketch is made.
    j = j.repartition("item_id")
    est = F.approx_count_distinct("client_id", rsd=relative_sd).cast("double")
    return j.groupBy("item_id").agg(F.greatest(est, F.lit(1.0)).alias("approx_clients"))


def approx_clients_per_item(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct ordering clients per item (exact item set)."""
    return clients_per_item(*tables(spark, root, "purchase_orders", "po_lines"))


# ---------------------------------------------------------------- statuses

def status_count_rows(pi, po, ci, pl, co, ar) -> DataFrame:
    unknown = F.lit("unknown")
    parts = [
        pi.select(F.lit("PI").alias("doc_type"), F.coalesce(L.doc_status("pi_status"), unknown).alias("status")),
        po.select(F.lit("PO").alias("doc_type"), F.coalesce(L.doc_status("po_status"), unknown).alias("status")),
        ci.select(F.lit("CI").alias("doc_type"), F.coalesce(L.issue_status("ci_status"), unknown).alias("status")),
        pl.select(F.lit("PL").alias("doc_type"), F.coalesce(L.issue_status("pl_status"), unknown).alias("status")),
        co.select(F.lit("COLLECTION").alias("doc_type"),
                  F.coalesce(L.collection_status("collection_status"), unknown).alias("status")),
        ar.select(F.lit("APPROVAL").alias("doc_type"),
                  F.coalesce(L.approval_status("approval_status"), unknown).alias("status")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("doc_type", "status").agg(F.count(F.lit(1)).alias("n"))


def status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per normalised status for each document table."""
    return status_count_rows(*tables(spark, root, "proforma_invoices", "purchase_orders",
                                     "commercial_invoices", "packing_lists", "collections",
                                     "approval_requests"))


def _sql_map(expr: str, pairs: dict[str, str]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs.items())
    return f"CASE lower(trim({expr})) {whens} END"


DOC_STATUS_SQL = _sql_map("{c}", L.DOC_STATUS)

STATUS_COUNTS_SQL = f"""
SELECT doc_type, coalesce(s, 'unknown') AS status, count(*)::BIGINT AS n FROM (
  SELECT 'PI' doc_type, {_sql_map('pi_status', L.DOC_STATUS)} s FROM proforma_invoices
  UNION ALL SELECT 'PO', {_sql_map('po_status', L.DOC_STATUS)} FROM purchase_orders
  UNION ALL SELECT 'CI', {_sql_map('ci_status', L.ISSUE_STATUS)} FROM commercial_invoices
  UNION ALL SELECT 'PL', {_sql_map('pl_status', L.ISSUE_STATUS)} FROM packing_lists
  UNION ALL SELECT 'COLLECTION', {_sql_map('collection_status', L.COLLECTION_STATUS)} FROM collections
  UNION ALL SELECT 'APPROVAL', {_sql_map('approval_status', L.APPROVAL_STATUS)} FROM approval_requests
) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- collections

def _collections_keyed(co: DataFrame) -> DataFrame:
    return co.withColumn("currency_code", currency("currency_code")) \
             .withColumn("__paid", L.is_paid("collection_status"))


def collections_rollup(co: DataFrame) -> DataFrame:
    k = _collections_keyed(co).withColumn("month", F.trunc("collection_issue_date", "month"))
    agg = k.groupingSets([["currency_code", "client_id"], ["currency_code", "month"],
                          ["currency_code"]], "currency_code", "client_id", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("collection_sales_amount").cast(D25).alias("sales"),
        F.sum(F.when(~F.col("__paid"), F.col("collection_sales_amount")).otherwise(F.lit(0)))
         .cast(D25).alias("outstanding"),
        F.grouping_id().alias("__gid"))
    # grouping_id bits (client_id, month): client level 1, month level 2, currency level 3
    level = F.when(F.col("__gid") == 1, "client").when(F.col("__gid") == 2, "month") \
             .otherwise("currency")
    return agg.select(level.alias("level"), "currency_code", "client_id", "month", "n", "sales",
                      "outstanding")


def collections_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales and outstanding collections per currency, by client, by month and overall."""
    (co,) = tables(spark, root, "collections")
    return collections_rollup(co)


_CUR_SQL = "CASE WHEN coalesce(trim(currency_code), '') = '' THEN 'KRW' ELSE upper(trim(currency_code)) END"
_PAID_SQL = "coalesce(lower(trim(collection_status)) IN ('paid', '수금완료'), false)"

COLLECTIONS_BY_GROUPING_SETS_SQL = f"""
WITH c AS (SELECT *, {_CUR_SQL} cur, {_PAID_SQL} paid,
                  date_trunc('month', collection_issue_date)::DATE m FROM collections)
SELECT 'client' AS level, cur AS currency_code, client_id, NULL::DATE AS month, count(*)::BIGINT n,
       sum(collection_sales_amount)::DECIMAL(25,2) sales,
       coalesce(sum(collection_sales_amount) FILTER (WHERE NOT paid), 0)::DECIMAL(25,2) outstanding
FROM c GROUP BY cur, client_id
UNION ALL
SELECT 'month', cur, NULL, m, count(*), sum(collection_sales_amount),
       coalesce(sum(collection_sales_amount) FILTER (WHERE NOT paid), 0) FROM c GROUP BY cur, m
UNION ALL
SELECT 'currency', cur, NULL, NULL, count(*), sum(collection_sales_amount),
       coalesce(sum(collection_sales_amount) FILTER (WHERE NOT paid), 0) FROM c GROUP BY cur
"""


def ageing(co: DataFrame, as_of: dt.date) -> DataFrame:
    k = _collections_keyed(co)
    end = F.when(F.col("__paid") & F.col("collection_completed_date").isNotNull(),
                 F.col("collection_completed_date")).otherwise(F.lit(as_of))
    age = F.datediff(end, "collection_issue_date")
    bucket = F.when(age < 0, "invalid").when(age <= 30, "0-30").when(age <= 60, "31-60") \
              .when(age <= 90, "61-90").otherwise(">90")
    return k.groupBy(F.col("__paid").alias("paid"), bucket.alias("bucket"), "currency_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("collection_sales_amount").cast(D25).alias("amount"))


def collection_ageing(spark: SparkSession, root: str,
                      as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Receivable ageing buckets: issue to completion, or to ``as_of`` while unpaid."""
    (co,) = tables(spark, root, "collections")
    return ageing(co, as_of)


COLLECTION_AGEING_SQL = f"""
WITH c AS (SELECT *, {_CUR_SQL} cur, {_PAID_SQL} paid FROM collections),
a AS (SELECT *, CASE WHEN paid AND collection_completed_date IS NOT NULL
                  THEN collection_completed_date - collection_issue_date
                  ELSE DATE '2026-06-30' - collection_issue_date END AS age FROM c)
SELECT paid, CASE WHEN age < 0 THEN 'invalid' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
                  WHEN age <= 90 THEN '61-90' ELSE '>90' END AS bucket,
       cur AS currency_code, count(*)::BIGINT n, sum(collection_sales_amount)::DECIMAL(25,2) amount
FROM a GROUP BY 1, 2, 3
"""


def running_balances(co: DataFrame) -> DataFrame:
    k = _collections_keyed(co)
    amt = F.col("collection_sales_amount")
    out = running_sums(k, ["client_id", "currency_code"], "collection_issue_date",
                       ["collection_id"],
                       {"running_sales": amt,
                        "running_outstanding": F.when(~F.col("__paid"), amt).otherwise(F.lit(0))})
    return out.select("collection_id", "client_id", "currency_code",
                      F.col("running_sales").cast(D25).alias("running_sales"),
                      F.col("running_outstanding").cast(D25).alias("running_outstanding"))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running sales and outstanding balance per client and currency in issue order."""
    (co,) = tables(spark, root, "collections")
    return running_balances(co)


RUNNING_BALANCE_SQL = f"""
WITH c AS (SELECT *, {_CUR_SQL} cur, {_PAID_SQL} paid FROM collections)
SELECT collection_id, client_id, cur AS currency_code,
  sum(collection_sales_amount) OVER w::DECIMAL(25,2) AS running_sales,
  sum(CASE WHEN NOT paid THEN collection_sales_amount ELSE 0 END) OVER w::DECIMAL(25,2)
    AS running_outstanding
FROM c WINDOW w AS (PARTITION BY client_id, cur ORDER BY collection_issue_date, collection_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def rank_clients(co: DataFrame) -> DataFrame:
    k = _collections_keyed(co)
    sales = k.groupBy("currency_code", "client_id") \
             .agg(F.sum("collection_sales_amount").cast(D25).alias("sales"))
    totals = sales.groupBy("currency_code").agg(F.sum("sales").alias("__total"))
    # dense rank = position among the distinct sales values of the currency, largest first;
    # numbered with the skew-safe sequence operator instead of one window per currency
    values = sales.select("currency_code", "sales").dropDuplicates() \
                  .withColumn("__neg", -F.col("sales"))
    ranks = sequence_numbers(values, ["currency_code"], ["__neg"], name="__rank") \
        .select("currency_code", "sales", "__rank")
    j = sales.join(ranks, ["currency_code", "sales"]).join(F.broadcast(totals), "currency_code")
    share = F.when(F.col("__total") != 0,
                   F.col("sales").cast("double") / F.col("__total").cast("double"))
    return j.select("currency_code", "client_id", "sales", F.col("__rank").cast("int").alias("rank"),
                    share.alias("share"))


def client_rank(spark: SparkSession, root: str) -> DataFrame:
    """Clients by collected sales within each currency: dense rank and share of the total."""
    (co,) = tables(spark, root, "collections")
    return rank_clients(co)


CLIENT_RANK_SQL = f"""
WITH s AS (SELECT {_CUR_SQL} currency_code, client_id, sum(collection_sales_amount)::DECIMAL(25,2) sales
           FROM collections GROUP BY 1, 2)
SELECT currency_code, client_id, sales,
       dense_rank() OVER (PARTITION BY currency_code ORDER BY sales DESC)::INT AS rank,
       CASE WHEN sum(sales) OVER (PARTITION BY currency_code) <> 0
            THEN sales::DOUBLE / (sum(sales) OVER (PARTITION BY currency_code))::DOUBLE END AS share
FROM s
"""


# ---------------------------------------------------------------- approvals

def _approval_keyed(ar: DataFrame) -> DataFrame:
    timed = ~L.is_pending("approval_status") & F.col("approval_reviewed_at").isNotNull() & \
        F.col("approval_requested_at").isNotNull()
    return ar.select(
        F.upper(F.trim("approval_document_type")).alias("doc_type"),
        L.map_label("approval_request_type", L.REQUEST_TYPE,
                    default=L.label_key("approval_request_type")).alias("request_type"),
        L.is_pending("approval_status").alias("__open"),
        timed.alias("__timed"),
        F.when(timed, hours_between("approval_reviewed_at", "approval_requested_at")).alias("__h"))


def turnaround(ar: DataFrame) -> DataFrame:
    return _approval_keyed(ar).groupBy("doc_type", "request_type").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count(F.when(F.col("__open"), 1)).alias("n_open"),
        F.count(F.when(F.col("__timed"), 1)).alias("n_timed"),
        F.avg("__h").alias("avg_hours"), F.max("__h").alias("max_hours"))


def approval_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Hours from approval request to decision per document type and request type."""
    (ar,) = tables(spark, root, "approval_requests")
    return turnaround(ar)


_PENDING_SQL = "coalesce(lower(trim(approval_status)) IN ('pending', '대기'), false)"
_REQ_TYPE_SQL = (f"coalesce({_sql_map('approval_request_type', L.REQUEST_TYPE_KO)}, "
                 "lower(trim(approval_request_type)))")

APPROVAL_TURNAROUND_SQL = f"""
WITH a AS (SELECT upper(trim(approval_document_type)) doc_type, {_REQ_TYPE_SQL} request_type,
  {_PENDING_SQL} AS open,
  NOT {_PENDING_SQL} AND approval_reviewed_at IS NOT NULL AND approval_requested_at IS NOT NULL AS timed,
  epoch_us(approval_reviewed_at) - epoch_us(approval_requested_at) AS us FROM approval_requests)
SELECT doc_type, request_type, count(*)::BIGINT n_requests,
  count(*) FILTER (WHERE open)::BIGINT n_open, count(*) FILTER (WHERE timed)::BIGINT n_timed,
  avg(us / 3600000000.0) FILTER (WHERE timed) avg_hours,
  max(us / 3600000000.0) FILTER (WHERE timed) max_hours
FROM a GROUP BY 1, 2
"""


def turnaround_quantiles(ar: DataFrame, accuracy: int = 10000) -> DataFrame:
    k = _approval_keyed(ar).filter("__timed")
    q = F.percentile_approx("__h", [0.5, 0.95], accuracy)
    return k.groupBy("doc_type").agg(F.count(F.lit(1)).alias("n_timed"), q.alias("__q")) \
            .select("doc_type", "n_timed", F.col("__q")[0].alias("p50_hours"),
                    F.col("__q")[1].alias("p95_hours"))


def approx_turnaround_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of approval turnaround hours per document type."""
    (ar,) = tables(spark, root, "approval_requests")
    return turnaround_quantiles(ar)


def latest_approvals(ar: DataFrame) -> DataFrame:
    keyed = ar.select(F.upper(F.trim("approval_document_type")).alias("doc_type"),
                      F.upper(F.trim("approval_document_id")).alias("doc_code"),
                      "approval_request_id", "approval_requested_at",
                      F.coalesce(L.approval_status("approval_status"), F.lit("unknown")).alias("status"))
    picked = first_per_group(keyed, ["doc_type", "doc_code"],
                             ["approval_requested_at", "approval_request_id"],
                             ["approval_request_id", "status"], largest=True)
    counts = keyed.groupBy("doc_type", "doc_code").agg(F.count(F.lit(1)).alias("n_requests"))
    return picked.join(counts, ["doc_type", "doc_code"])


def latest_approval(spark: SparkSession, root: str) -> DataFrame:
    """The most recent approval request of each document, with its request count."""
    (ar,) = tables(spark, root, "approval_requests")
    return latest_approvals(ar)


LATEST_APPROVAL_SQL = f"""
SELECT upper(trim(approval_document_type)) doc_type, upper(trim(approval_document_id)) doc_code,
  arg_max(approval_request_id, (coalesce(approval_requested_at, TIMESTAMP '0001-01-01'),
          approval_requested_at IS NOT NULL, approval_request_id)) approval_request_id,
  arg_max(coalesce({_sql_map('approval_status', L.APPROVAL_STATUS)}, 'unknown'),
          (coalesce(approval_requested_at, TIMESTAMP '0001-01-01'),
           approval_requested_at IS NOT NULL, approval_request_id)) status,
  count(*)::BIGINT n_requests
FROM approval_requests GROUP BY 1, 2
"""


# ---------------------------------------------------------------- documents

def children_missing(po: DataFrame, ci: DataFrame, pl: DataFrame, co: DataFrame) -> DataFrame:
    confirmed = po.filter(L.doc_status("po_status") == "confirmed").select("po_id", "po_code")
    flags = confirmed
    for name, df in (("has_ci", ci), ("has_pl", pl), ("has_collection", co)):
        present = df.select("po_id").dropDuplicates().withColumn(name, F.lit(True))
        flags = flags.join(present, "po_id", "left") \
                     .withColumn(name, F.coalesce(F.col(name), F.lit(False)))
    return flags.filter(~(F.col("has_ci") & F.col("has_pl") & F.col("has_collection")))


def missing_children(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed POs lacking a commercial invoice, packing list or collection."""
    return children_missing(*tables(spark, root, "purchase_orders", "commercial_invoices",
                                    "packing_lists", "collections"))


MISSING_CHILDREN_SQL = f"""
SELECT po_id, po_code,
  po_id IN (SELECT po_id FROM commercial_invoices WHERE po_id IS NOT NULL) has_ci,
  po_id IN (SELECT po_id FROM packing_lists WHERE po_id IS NOT NULL) has_pl,
  po_id IN (SELECT po_id FROM collections WHERE po_id IS NOT NULL) has_collection
FROM purchase_orders
WHERE {_sql_map('po_status', L.DOC_STATUS)} = 'confirmed'
  AND NOT (has_ci AND has_pl AND has_collection)
"""


def document_numbers(pi=None, po=None, ci=None, pl=None) -> DataFrame:
    """Last sequence and code count per (prefix, yy) over the given document tables."""
    codes = None
    for prefix, df in zip(("PI", "PO", "CI", "PL"), (pi, po, ci, pl)):
        if df is None:
            continue
        c = PREFIX[prefix]
        part = df.filter(code_valid(c, prefix)).select(
            F.lit(prefix).alias("prefix"), code_year(c, prefix).alias("yy"),
            code_seq(c, prefix).alias("seq"))
        codes = part if codes is None else codes.unionByName(part)
    agg = codes.groupBy("prefix", "yy").agg(F.max("seq").alias("last_seq"),
                                             F.count(F.lit(1)).alias("n_codes"))
    return agg.withColumn("next_code", make_code("prefix", "yy", F.col("last_seq") + 1))


def next_document_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Next free code per prefix and year, continuing after the greatest sequence used."""
    return document_numbers(*tables(spark, root, "proforma_invoices", "purchase_orders",
                                    "commercial_invoices", "packing_lists"))


def _code_sql(table: str, col: str, prefix: str) -> str:
    n = f"upper(trim({col}))"
    return (f"SELECT '{prefix}' prefix, regexp_extract({n}, '^{prefix}([0-9]{{2}})([0-9]{{4,}})$', 1) yy, "
            f"TRY_CAST(regexp_extract({n}, '^{prefix}([0-9]{{2}})([0-9]{{4,}})$', 2) AS BIGINT) seq "
            f"FROM {table} WHERE regexp_full_match({n}, '{prefix}[0-9]{{2}}[0-9]{{4,}}')")


NEXT_DOCUMENT_NUMBERS_SQL = f"""
WITH c AS ({_code_sql('proforma_invoices', 'pi_code', 'PI')}
  UNION ALL {_code_sql('purchase_orders', 'po_code', 'PO')}
  UNION ALL {_code_sql('commercial_invoices', 'ci_code', 'CI')}
  UNION ALL {_code_sql('packing_lists', 'pl_code', 'PL')})
SELECT prefix, yy, max(seq)::BIGINT last_seq, count(*)::BIGINT n_codes,
  prefix || yy || CASE WHEN length((max(seq) + 1)::VARCHAR) < 4 THEN lpad((max(seq) + 1)::VARCHAR, 4, '0')
                       ELSE (max(seq) + 1)::VARCHAR END AS next_code
FROM c GROUP BY 1, 2
"""


def order_gaps(po: DataFrame) -> DataFrame:
    # one row per (client, issue date): the gap window then spans days, not POs
    days = po.groupBy("client_id", "po_issue_date").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("client_id").orderBy("po_issue_date")
    gaps = days.withColumn("__gap", F.datediff("po_issue_date", F.lag("po_issue_date").over(w)))
    agg = gaps.groupBy("client_id").agg(
        F.sum("__n").alias("n_po"), F.max("po_issue_date").alias("last_issue"),
        F.min("po_issue_date").alias("__first"),
        F.coalesce(F.max("__gap"), F.lit(0)).cast("int").alias("max_gap_days"))
    avg = F.when(F.col("n_po") > 1, F.datediff("last_issue", "__first").cast("double") /
                 (F.col("n_po") - 1).cast("double"))
    return agg.select("client_id", F.col("n_po").cast("bigint").alias("n_po"), "last_issue",
                      "max_gap_days", avg.alias("avg_gap_days"))


def client_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per client: PO count, last issue date, largest and average gap in days between POs."""
    (po,) = tables(spark, root, "purchase_orders")
    return order_gaps(po)


CLIENT_ORDER_GAPS_SQL = """
WITH g AS (SELECT client_id, po_issue_date,
  po_issue_date - lag(po_issue_date) OVER (PARTITION BY client_id ORDER BY po_issue_date, po_id) gap
  FROM purchase_orders)
SELECT client_id, count(*)::BIGINT n_po, max(po_issue_date) last_issue,
  coalesce(max(gap), 0)::INT max_gap_days,
  CASE WHEN count(*) > 1 THEN (max(po_issue_date) - min(po_issue_date))::DOUBLE / (count(*) - 1) END
    avg_gap_days
FROM g GROUP BY client_id
"""


def duplicate_buyers(buyers: DataFrame) -> DataFrame:
    k = buyers.filter(F.coalesce(F.trim("buyer_name"), F.lit("")) != "").select(
        "client_id", F.lower(F.trim("buyer_name")).alias("name_norm"),
        F.lower(F.trim("buyer_email")).alias("email_norm"), "buyer_id")
    return k.groupBy("client_id", "name_norm", "email_norm").agg(
        F.count(F.lit(1)).alias("n"), F.min("buyer_id").alias("keep_buyer_id")) \
        .filter(F.col("n") >= 2)


def buyer_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Buyer rows of one client that are the same person by trimmed, case-folded name and e-mail."""
    (b,) = tables(spark, root, "buyer_master")
    return duplicate_buyers(b)


BUYER_DUPLICATES_SQL = """
SELECT client_id, lower(trim(buyer_name)) name_norm, lower(trim(buyer_email)) email_norm,
  count(*)::BIGINT n, min(buyer_id) keep_buyer_id
FROM buyer_master WHERE coalesce(trim(buyer_name), '') <> ''
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
