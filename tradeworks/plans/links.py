"""Joins across the document graph: PI -> PO -> {CI, PL, collection, outbox}.

Children are always aggregated to one row per parent key before they are
joined, so no join fans out and each join is a plain equi-join on ``po_id``
(or a normalised code) that Spark may run as a shuffled hash or sort-merge
join; small masters are broadcast by Spark's own size check
(``spark.sql.autoBroadcastJoinThreshold``) and AQE, never by assumption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import currency, json_objects, norm_code
from tradeworks.operators import first_per_group
from tradeworks.plans.common import doc_headers, po_with_matched_pi, tables
from tradeworks.plans.rollups import DOC_STATUS_SQL

DOC = DOC_STATUS_SQL


# ---------------------------------------------------------------- PO -> PI

def resolve_pi(po: DataFrame, pi: DataFrame) -> DataFrame:
    ref = po_with_matched_pi(po.select("po_id", "pi_id", F.col("client_id").alias("__po_client")),
                             pi.select("pi_id", "pi_code", F.col("client_id").alias("__pi_client")),
                             "__pi_client")
    same = F.when(F.col("matched_pi_id").isNotNull(), F.col("__pi_client") == F.col("__po_client"))
    return ref.select("po_id", F.col("pi_id").alias("pi_code_ref"), "matched_pi_id",
                      same.alias("same_client"))


def po_with_pi(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each PO's PI code reference to the PI row (lowest pi_id per code)."""
    po, pi = tables(spark, root, "purchase_orders", "proforma_invoices")
    return resolve_pi(po, pi)


_PI_BY_CODE = """(SELECT upper(trim(pi_code)) code, min(pi_id) pi_id FROM proforma_invoices
                  WHERE coalesce(trim(pi_code), '') <> '' GROUP BY 1)"""

PO_WITH_PI_SQL = f"""
SELECT p.po_id, p.pi_id AS pi_code_ref, m.pi_id AS matched_pi_id,
       CASE WHEN m.pi_id IS NOT NULL THEN i.client_id = p.client_id END AS same_client
FROM purchase_orders p
LEFT JOIN {_PI_BY_CODE} m ON m.code = upper(trim(p.pi_id))
LEFT JOIN proforma_invoices i ON i.pi_id = m.pi_id
"""


def approvals_documents(ar: DataFrame, pi: DataFrame, po: DataFrame,
                        header_columns: tuple[str, ...] = (),
                        request_columns: tuple[str, ...] = ()) -> DataFrame:
    """Each request with the PI/PO it names (lowest id per (type, code)).

    ``header_columns`` (of ``doc_headers``) and ``request_columns`` are carried
    along, so callers need no second scan of the headers or the requests.
    """
    docs = doc_headers(pi, po).select("doc_type", F.upper(F.trim("doc_code")).alias("__code"),
                                      "doc_id", "status", *header_columns)
    one = first_per_group(docs.filter(F.col("__code").isNotNull()), ["doc_type", "__code"],
                          ["doc_id"], ["doc_id", "status", *header_columns])
    req = ar.select("approval_request_id",
                    F.upper(F.trim("approval_document_type")).alias("doc_type"),
                    F.upper(F.trim("approval_document_id")).alias("__code"), *request_columns)
    j = req.join(one, ["doc_type", "__code"], "left")
    return j.select("approval_request_id", "doc_type", "doc_id",
                    L.doc_status("status").alias("doc_status"), *header_columns, *request_columns)


def approvals_with_documents(spark: SparkSession, root: str) -> DataFrame:
    """Attach the PI or PO each approval request refers to by (type, code)."""
    ar, pi, po = tables(spark, root, "approval_requests", "proforma_invoices", "purchase_orders")
    return approvals_documents(ar, pi, po)


_DOCS_BY_CODE = """(SELECT 'PI' t, upper(trim(pi_code)) code, min(pi_id) id FROM proforma_invoices GROUP BY 2
                    UNION ALL SELECT 'PO', upper(trim(po_code)), min(po_id) FROM purchase_orders GROUP BY 2)"""
_DOC_STATUS_BY_ID = """(SELECT 'PI' t, pi_id id, pi_status s FROM proforma_invoices
                        UNION ALL SELECT 'PO', po_id, po_status FROM purchase_orders)"""

APPROVALS_WITH_DOCUMENTS_SQL = f"""
SELECT a.approval_request_id, upper(trim(a.approval_document_type)) doc_type, d.id AS doc_id,
       {DOC.format(c='s.s')} AS doc_status
FROM approval_requests a
LEFT JOIN {_DOCS_BY_CODE} d ON d.t = upper(trim(a.approval_document_type))
                          AND d.code = upper(trim(a.approval_document_id))
LEFT JOIN {_DOC_STATUS_BY_ID} s ON s.t = d.t AND s.id = d.id
"""


# ---------------------------------------------------------------- lineage

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def lineage(po, pi, lines, ci, pl, co, outbox) -> DataFrame:
    base = po_with_matched_pi(po.select("po_id", "po_code", "pi_id"), pi) \
        .select("po_id", "po_code", F.col("matched_pi_id").alias("pi_id_matched"))
    # one pass over collections gives both the count and the paid amount
    col = co.groupBy("po_id").agg(
        F.count(F.lit(1)).alias("n_collections"),
        F.sum(F.when(L.is_paid("collection_status"), F.col("collection_sales_amount"))).alias("paid_amount"))
    out_n = outbox.select(norm_code("po_code").alias("__code"), "outbox_id") \
                  .filter(F.col("__code").isNotNull()) \
                  .groupBy("__code").agg(F.count_distinct("outbox_id").alias("n_outbox"))
    j = base
    for df, name in ((lines, "n_lines"), (ci, "n_ci"), (pl, "n_pl")):
        j = j.join(_count_by(df, "po_id", name), "po_id", "left")
    j = j.join(col, "po_id", "left") \
         .withColumn("__code", norm_code("po_code")).join(out_n, "__code", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("po_id", "po_code", "pi_id_matched",
                    *[F.coalesce(c, zero).alias(c) for c in
                      ("n_lines", "n_ci", "n_pl", "n_collections", "n_outbox")],
                    F.coalesce("paid_amount", F.lit(0)).cast("decimal(25,2)").alias("paid_amount"))


def document_lineage(spark: SparkSession, root: str) -> DataFrame:
    """One row per PO: matched PI and counts of lines, CIs, PLs, collections, outbox entries."""
    return lineage(*tables(spark, root, "purchase_orders", "proforma_invoices", "po_lines",
                           "commercial_invoices", "packing_lists", "collections", "mail_outbox"))


DOCUMENT_LINEAGE_SQL = f"""
SELECT p.po_id, p.po_code, m.pi_id AS pi_id_matched,
  coalesce((SELECT count(*) FROM po_lines x WHERE x.po_id = p.po_id), 0)::BIGINT n_lines,
  coalesce((SELECT count(*) FROM commercial_invoices x WHERE x.po_id = p.po_id), 0)::BIGINT n_ci,
  coalesce((SELECT count(*) FROM packing_lists x WHERE x.po_id = p.po_id), 0)::BIGINT n_pl,
  coalesce((SELECT count(*) FROM collections x WHERE x.po_id = p.po_id), 0)::BIGINT n_collections,
  coalesce((SELECT count(DISTINCT outbox_id) FROM mail_outbox o
            WHERE upper(trim(o.po_code)) = upper(trim(p.po_code))), 0)::BIGINT n_outbox,
  coalesce((SELECT sum(collection_sales_amount) FROM collections x WHERE x.po_id = p.po_id
            AND lower(trim(collection_status)) IN ('paid', '수금완료')), 0)::DECIMAL(25,2) paid_amount
FROM purchase_orders p LEFT JOIN {_PI_BY_CODE} m ON m.code = upper(trim(p.pi_id))
"""


def history(clients, pi, po, ci, pl, co) -> DataFrame:
    parts = [(pi, "n_pi", "pi_issue_date"), (po, "n_po", "po_issue_date"),
             (ci, "n_ci", "ci_invoice_date"), (pl, "n_pl", "pl_invoice_date"),
             (co, "n_collections", "collection_issue_date")]
    docs = None
    for df, name, date in parts:
        d = df.select("client_id", F.lit(name).alias("__kind"), F.col(date).alias("__d"))
        docs = d if docs is None else docs.unionByName(d)
    # one aggregate pass: a conditional count per kind plus the date range
    per = docs.groupBy("client_id").agg(
        *[F.count(F.when(F.col("__kind") == p[1], 1)).alias(p[1]) for p in parts],
        F.min("__d").alias("first_date"), F.max("__d").alias("last_date"))
    j = clients.select("client_id").join(per, "client_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select("client_id", *[F.coalesce(p[1], zero).alias(p[1]) for p in parts],
                    "first_date", "last_date")


def client_history(spark: SparkSession, root: str) -> DataFrame:
    """Per client: document counts by kind and first and last document dates."""
    return history(*tables(spark, root, "client_master", "proforma_invoices", "purchase_orders",
                           "commercial_invoices", "packing_lists", "collections"))


CLIENT_HISTORY_SQL = """
WITH d AS (SELECT client_id, 'pi' k, pi_issue_date d FROM proforma_invoices
  UNION ALL SELECT client_id, 'po', po_issue_date FROM purchase_orders
  UNION ALL SELECT client_id, 'ci', ci_invoice_date FROM commercial_invoices
  UNION ALL SELECT client_id, 'pl', pl_invoice_date FROM packing_lists
  UNION ALL SELECT client_id, 'co', collection_issue_date FROM collections)
SELECT c.client_id,
  count(d.k) FILTER (WHERE d.k = 'pi')::BIGINT n_pi, count(d.k) FILTER (WHERE d.k = 'po')::BIGINT n_po,
  count(d.k) FILTER (WHERE d.k = 'ci')::BIGINT n_ci, count(d.k) FILTER (WHERE d.k = 'pl')::BIGINT n_pl,
  count(d.k) FILTER (WHERE d.k = 'co')::BIGINT n_collections, min(d.d) first_date, max(d.d) last_date
FROM client_master c LEFT JOIN d ON d.client_id = c.client_id GROUP BY c.client_id
"""


# ---------------------------------------------------------------- masters

def conflicting_codes(clients: DataFrame) -> DataFrame:
    k = clients.select("client_id", norm_code("client_code").alias("code_norm")) \
               .filter(F.col("code_norm").isNotNull()).dropDuplicates()
    other = k.select(F.col("client_id").alias("other_client_id"), F.col("code_norm").alias("__c"))
    return k.join(other, (k["code_norm"] == other["__c"]) &
                  (k["client_id"] < other["other_client_id"])) \
            .select("client_id", "other_client_id", "code_norm")


def code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of clients whose codes are equal once trimmed and upper-cased."""
    (clients,) = tables(spark, root, "client_master")
    return conflicting_codes(clients)


CODE_CONFLICTS_SQL = """
WITH k AS (SELECT DISTINCT client_id, upper(trim(client_code)) code_norm FROM client_master
           WHERE client_code IS NOT NULL)
SELECT a.client_id, b.client_id AS other_client_id, a.code_norm
FROM k a JOIN k b ON a.code_norm = b.code_norm AND a.client_id < b.client_id
"""


def blocked_deletes(clients, pi, po, ci, pl, co, buyers) -> DataFrame:
    cand = clients.filter(L.is_inactive("client_status")).select("client_id").dropDuplicates()
    refs = None
    for df in (pi, po, ci, pl, co, buyers):
        r = df.groupBy("client_id").agg(F.count(F.lit(1)).alias("__n"))
        refs = r if refs is None else refs.unionByName(r)
    n = refs.groupBy("client_id").agg(F.sum("__n").cast("bigint").alias("n_refs"))
    return cand.join(n, "client_id")


def blocked_client_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Inactive clients still referenced by documents or buyers, with the reference count."""
    return blocked_deletes(*tables(spark, root, "client_master", "proforma_invoices",
                                   "purchase_orders", "commercial_invoices", "packing_lists",
                                   "collections", "buyer_master"))


BLOCKED_CLIENT_DELETES_SQL = """
WITH r AS (SELECT client_id FROM proforma_invoices UNION ALL SELECT client_id FROM purchase_orders
  UNION ALL SELECT client_id FROM commercial_invoices UNION ALL SELECT client_id FROM packing_lists
  UNION ALL SELECT client_id FROM collections UNION ALL SELECT client_id FROM buyer_master)
SELECT c.client_id, count(*)::BIGINT n_refs
FROM (SELECT DISTINCT client_id FROM client_master
      WHERE lower(trim(client_status)) IN ('inactive', '비활성')) c
JOIN r ON r.client_id = c.client_id GROUP BY c.client_id
"""


def first_buyers(buyers: DataFrame) -> DataFrame:
    return first_per_group(buyers.filter(F.col("client_id").isNotNull()), ["client_id"],
                           ["buyer_id"], ["buyer_id", "buyer_name"])


def first_buyer(spark: SparkSession, root: str) -> DataFrame:
    """Each client's buyer with the lowest buyer_id, name as stored."""
    (b,) = tables(spark, root, "buyer_master")
    return first_buyers(b)


FIRST_BUYER_SQL = """
SELECT client_id, min(buyer_id) buyer_id, arg_min(buyer_name, buyer_id) buyer_name
FROM buyer_master WHERE client_id IS NOT NULL GROUP BY client_id
"""


# ---------------------------------------------------------------- prices

def pi_line_for_po_line(lines, po, pi, pi_lines) -> DataFrame:
    """Per PO line with an item: the lowest PI line of the same item on the PO's matched PI."""
    link = po_with_matched_pi(po.select("po_id", "pi_id"), pi).select("po_id", "matched_pi_id") \
        .filter(F.col("matched_pi_id").isNotNull())
    pil = first_per_group(pi_lines.filter(F.col("item_id").isNotNull()), ["pi_id", "item_id"],
                          ["pi_item_id"], ["pi_item_id", "pi_item_unit_price", "pi_item_amount"])
    return lines.filter(F.col("item_id").isNotNull()).join(link, "po_id") \
        .join(pil.withColumnRenamed("pi_id", "matched_pi_id"), ["matched_pi_id", "item_id"])


def pi_prices(lines, po, pi, pi_lines) -> DataFrame:
    j = pi_line_for_po_line(lines, po, pi, pi_lines)
    differs = (F.col("po_item_unit_price") != F.col("pi_item_unit_price")) | \
              (F.col("po_item_amount") != F.col("pi_item_amount"))
    return j.select("po_item_id", "pi_item_id",
                    F.col("pi_item_unit_price").alias("pi_unit_price"),
                    F.col("pi_item_amount").alias("pi_amount"), differs.alias("differs"))


def pi_price_for_po_lines(spark: SparkSession, root: str) -> DataFrame:
    """For each PO line, the same item's price on the PO's PI (lowest PI line per item)."""
    return pi_prices(*tables(spark, root, "po_lines", "purchase_orders", "proforma_invoices",
                             "pi_lines"))


PI_PRICE_FOR_PO_LINES_SQL = f"""
WITH m AS (SELECT p.po_id, c.pi_id FROM purchase_orders p
           JOIN {_PI_BY_CODE} c ON c.code = upper(trim(p.pi_id))),
pl AS (SELECT pi_id, item_id, min(pi_item_id) pi_item_id FROM pi_lines
       WHERE item_id IS NOT NULL GROUP BY 1, 2)
SELECT l.po_item_id, pl.pi_item_id, x.pi_item_unit_price pi_unit_price, x.pi_item_amount pi_amount,
  (l.po_item_unit_price <> x.pi_item_unit_price OR l.po_item_amount <> x.pi_item_amount) differs
FROM po_lines l JOIN m ON m.po_id = l.po_id
JOIN pl ON pl.pi_id = m.pi_id AND pl.item_id = l.item_id
JOIN pi_lines x ON x.pi_item_id = pl.pi_item_id
"""


# ---------------------------------------------------------------- linked documents

LINK_SCHEMA = "struct<id:string,type:string,status:string>"


def link_edges(po: DataFrame, ci: DataFrame, pl: DataFrame) -> DataFrame:
    parts = None
    for kind, df, p in (("PO", po, "po"), ("CI", ci, "ci"), ("PL", pl, "pl")):
        # only real JSON arrays count: a lone object or broken text gives no edges
        parsed = df.filter(F.json_array_length(f"{p}_linked_documents").isNotNull()).select(
            F.lit(kind).alias("src_type"), F.col(f"{p}_id").alias("src_id"),
            json_objects(f"{p}_linked_documents", LINK_SCHEMA).alias("__arr"))
        parts = parsed if parts is None else parts.unionByName(parsed)
    ex = parts.select("src_type", "src_id", F.posexplode("__arr").alias("pos", "__e"))
    return ex.select("src_type", "src_id", F.col("pos").cast("int").alias("pos"),
                     F.col("__e.id").alias("link_id"), F.col("__e.type").alias("link_type"),
                     F.col("__e.status").alias("link_status"))


def linked_document_edges(spark: SparkSession, root: str) -> DataFrame:
    """One edge per element of the linked-document lists of POs, CIs and PLs."""
    return link_edges(*tables(spark, root, "purchase_orders", "commercial_invoices",
                              "packing_lists"))


# ---------------------------------------------------------------- PO drafts from PIs

def po_drafts(pi: DataFrame, po: DataFrame) -> DataFrame:
    confirmed = pi.filter(L.doc_status("pi_status") == "confirmed")
    referenced = po_with_matched_pi(po.select("pi_id"), pi).select(
        F.col("matched_pi_id").alias("pi_id")).filter(F.col("pi_id").isNotNull()).dropDuplicates()
    cand = confirmed.join(referenced, "pi_id", "left_anti")
    return cand.select("pi_id", "client_id", currency("pi_currency_code").alias("currency_code"),
                       F.col("pi_total_amount").alias("total"),
                       F.col("pi_buyer_name").alias("buyer_name"),
                       F.col("pi_delivery_date").alias("delivery_date"),
                       F.lit(False).alias("delivery_override"), F.lit("draft").alias("status"))


def po_from_pi(spark: SparkSession, root: str) -> DataFrame:
    """Draft POs for confirmed PIs that no PO refers to, inheriting the PI's terms."""
    pi, po = tables(spark, root, "proforma_invoices", "purchase_orders")
    return po_drafts(pi, po)


PO_FROM_PI_SQL = f"""
SELECT pi_id, client_id,
  CASE WHEN coalesce(trim(pi_currency_code), '') = '' THEN 'KRW' ELSE upper(trim(pi_currency_code)) END
    currency_code, pi_total_amount total, pi_buyer_name buyer_name, pi_delivery_date delivery_date,
  false delivery_override, 'draft' status
FROM proforma_invoices
WHERE {DOC.format(c='pi_status')} = 'confirmed'
  AND pi_id NOT IN (SELECT c.pi_id FROM purchase_orders p JOIN {_PI_BY_CODE} c
                    ON c.code = upper(trim(p.pi_id)))
"""


LINKED_DOCUMENT_EDGES_SQL = " UNION ALL ".join(
    f"SELECT '{k}' src_type, {p}_id src_id, i::INT pos, "
    f"json_extract_string(t, '$[' || i || '].id') link_id, "
    f"json_extract_string(t, '$[' || i || '].type') link_type, "
    f"json_extract_string(t, '$[' || i || '].status') link_status "
    f"FROM (SELECT {p}_id, {p}_linked_documents t FROM {t} WHERE json_valid({p}_linked_documents) "
    f"AND json_type({p}_linked_documents::JSON) = 'ARRAY') s, range(json_array_length(t)::BIGINT) r(i)"
    for k, p, t in (("PO", "po", "purchase_orders"), ("CI", "ci", "commercial_invoices"),
                    ("PL", "pl", "packing_lists")))
