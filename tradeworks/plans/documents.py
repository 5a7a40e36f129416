"""Document rules: labels, codes, specs, routes, file names, profiles, new children.

Row-wise rules are single projections (no shuffle).  Generating child
documents needs gap-free numbers per prefix and year; those come from the
skew-safe ``sequence_numbers`` operator rather than one window over all new
rows of a year.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.codes import PREFIX, code_seq, code_valid, code_year, make_code
from tradeworks.functions.common import blank, currency
from tradeworks.functions.text import safe_file_name, size_spec
from tradeworks.operators import sequence_numbers
from tradeworks.plans.common import tables
from tradeworks.plans.rollups import _sql_map, document_numbers
from tradeworks.sources.sinks import write_table
from tradeworks.session import run_concurrently, run_dir


def normalised_statuses(pi: DataFrame, po: DataFrame) -> DataFrame:
    parts = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        s = L.doc_status(f"{p}_status")
        parts.append(df.select(F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
                               s.alias("status"), s.isNotNull().alias("known")))
    return parts[0].unionByName(parts[1])


def status_normalise(spark: SparkSession, root: str) -> DataFrame:
    """English form of every PI and PO status label, Korean or English, with a known flag."""
    return normalised_statuses(*tables(spark, root, "proforma_invoices", "purchase_orders"))


_DOC = _sql_map("{c}", L.DOC_STATUS)

STATUS_NORMALISE_SQL = f"""
SELECT 'PI' doc_type, pi_id doc_id, {_DOC.format(c='pi_status')} status,
       {_DOC.format(c='pi_status')} IS NOT NULL known FROM proforma_invoices
UNION ALL SELECT 'PO', po_id, {_DOC.format(c='po_status')},
       {_DOC.format(c='po_status')} IS NOT NULL FROM purchase_orders
"""


def parsed_codes(pi, po, ci, pl) -> DataFrame:
    parts = []
    for kind, df in zip(("PI", "PO", "CI", "PL"), (pi, po, ci, pl)):
        c = PREFIX[kind]
        parts.append(df.select(F.lit(kind).alias("doc_type"),
                               F.col(f"{kind.lower()}_id").alias("doc_id"), F.col(c).alias("code"),
                               code_valid(c, kind).alias("valid"), code_year(c, kind).alias("yy"),
                               code_seq(c, kind).alias("seq")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def code_parse(spark: SparkSession, root: str) -> DataFrame:
    """Split every document code into prefix year and sequence; flag malformed codes."""
    return parsed_codes(*tables(spark, root, "proforma_invoices", "purchase_orders",
                                "commercial_invoices", "packing_lists"))


def _code_parse_sql(table, kind):
    n = f"upper(trim({kind.lower()}_code))"
    pat = f"'^{kind}([0-9]{{2}})([0-9]{{4,}})$'"
    ok = f"coalesce(regexp_full_match({n}, '{kind}[0-9]{{2}}[0-9]{{4,}}'), false)"
    return (f"SELECT '{kind}' doc_type, {kind.lower()}_id doc_id, {kind.lower()}_code code, {ok} valid, "
            f"CASE WHEN {ok} THEN regexp_extract({n}, {pat}, 1) END yy, "
            f"CASE WHEN {ok} THEN TRY_CAST(regexp_extract({n}, {pat}, 2) AS BIGINT) END seq FROM {table}")


CODE_PARSE_SQL = " UNION ALL ".join(_code_parse_sql(t, k) for t, k in (
    ("proforma_invoices", "PI"), ("purchase_orders", "PO"), ("commercial_invoices", "CI"),
    ("packing_lists", "PL")))


def item_specs(items: DataFrame) -> DataFrame:
    spec = size_spec("item_width", "item_depth", "item_height")
    return items.select("item_id", spec.alias("spec"),
                        (F.trim("item_spec") == spec).alias("matches_stored"))


def spec_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Item size spec 'W × D × H mm' from the three sizes, and whether the stored spec agrees."""
    (items,) = tables(spark, root, "item_master")
    return item_specs(items)


SPEC_ASSEMBLY_SQL = """
SELECT item_id, CASE WHEN item_width IS NOT NULL AND item_depth IS NOT NULL AND item_height IS NOT NULL
  THEN item_width::VARCHAR || ' × ' || item_depth::VARCHAR || ' × ' || item_height::VARCHAR || ' mm' END spec,
  trim(item_spec) = (item_width::VARCHAR || ' × ' || item_depth::VARCHAR || ' × ' || item_height::VARCHAR
  || ' mm') matches_stored
FROM item_master
"""


def routes(po: DataFrame) -> DataFrame:
    route = F.when(blank("po_production_route"), F.lit("DIRECT")) \
             .otherwise(F.upper(F.trim("po_production_route")))
    assignee = F.when(route == "PRODUCTION", F.col("po_production_assignee_id")) \
                .otherwise(F.col("po_shipping_assignee_id"))
    return po.select("po_id", route.alias("route"), assignee.alias("assignee_id"),
                     route.isin("PRODUCTION", "DIRECT").alias("valid"))


def route_split(spark: SparkSession, root: str) -> DataFrame:
    """Production or direct route of each PO (blank means direct) and its assignee."""
    (po,) = tables(spark, root, "purchase_orders")
    return routes(po)


ROUTE_SPLIT_SQL = """
WITH r AS (SELECT *, CASE WHEN coalesce(trim(po_production_route), '') = '' THEN 'DIRECT'
                     ELSE upper(trim(po_production_route)) END route FROM purchase_orders)
SELECT po_id, route, CASE WHEN route = 'PRODUCTION' THEN po_production_assignee_id
                     ELSE po_shipping_assignee_id END assignee_id,
       route IN ('PRODUCTION', 'DIRECT') valid FROM r
"""


def file_names(po: DataFrame) -> DataFrame:
    return po.select("po_id", safe_file_name("po_code", "po_client_name").alias("file_name"))


def safe_filename(spark: SparkSession, root: str) -> DataFrame:
    """PDF file name per PO from its code and client name, unsafe characters replaced."""
    (po,) = tables(spark, root, "purchase_orders")
    return file_names(po)


SAFE_FILENAME_SQL = r"""
SELECT po_id, regexp_replace(CASE WHEN coalesce(trim(po_client_name), '') = '' THEN trim(po_code)
  ELSE trim(po_code) || '_' || trim(po_client_name) END, '[\\/:*?"<>|\p{Cc}]', '_', 'g') || '.pdf' file_name
FROM purchase_orders
"""


def profiles(clients: DataFrame, buyers: DataFrame) -> DataFrame:
    n = buyers.groupBy("client_id").agg(F.count(F.lit(1)).alias("n_buyers"))
    port = F.when(blank("port_code"), F.lit("미등록")).otherwise(F.trim("port_code"))
    return clients.select("client_id", L.master_status("client_status").alias("status"),
                          currency("currency_code").alias("currency_code"), port.alias("port")) \
        .join(n, "client_id", "left") \
        .withColumn("n_buyers", F.coalesce("n_buyers", F.lit(0)).cast("bigint"))


def client_profile(spark: SparkSession, root: str) -> DataFrame:
    """Client master for display: English status, clean currency, unregistered port labelled."""
    return profiles(*tables(spark, root, "client_master", "buyer_master"))


CLIENT_PROFILE_SQL = f"""
SELECT c.client_id, {_sql_map('client_status', L.MASTER_STATUS)} status,
  CASE WHEN coalesce(trim(currency_code), '') = '' THEN 'KRW' ELSE upper(trim(currency_code)) END currency_code,
  CASE WHEN coalesce(trim(port_code), '') = '' THEN '미등록' ELSE trim(port_code) END port,
  (SELECT count(*) FROM buyer_master b WHERE b.client_id = c.client_id)::BIGINT n_buyers
FROM client_master c
"""


# ---------------------------------------------------------------- generated children

CHILD_KINDS = (("CI", "commercial_invoices"), ("PL", "packing_lists"),
               ("COLLECTION", "collections"))


def new_children(po, ci, pl, co, as_of: dt.date) -> DataFrame:
    """Missing CI, PL and collection rows for confirmed POs, CI/PL codes continuing each year."""
    confirmed = po.filter(L.doc_status("po_status") == "confirmed") \
                  .select("po_id", "po_total_amount")
    existing = {"CI": ci, "PL": pl, "COLLECTION": co}
    parts = []
    for kind, _ in CHILD_KINDS:
        have = existing[kind].select("po_id").filter(F.col("po_id").isNotNull()).dropDuplicates()
        parts.append(confirmed.join(have, "po_id", "left_anti").withColumn("kind", F.lit(kind)))
    missing = parts[0].unionByName(parts[1]).unionByName(parts[2])
    yy = as_of.strftime("%y")
    last = document_numbers(ci=ci, pl=pl).filter(F.col("yy") == yy) \
        .select(F.col("prefix").alias("kind"), "last_seq")
    numbered = sequence_numbers(missing.filter(F.col("kind") != "COLLECTION"), ["kind"], ["po_id"],
                                name="__n").join(F.broadcast(last), "kind", "left")
    seq = F.coalesce("last_seq", F.lit(0)) + F.col("__n")
    coded = numbered.select("po_id", "kind", make_code("kind", F.lit(yy), seq).alias("code"),
                            "po_total_amount")
    collections = missing.filter(F.col("kind") == "COLLECTION") \
        .select("po_id", "kind", F.lit(None).cast("string").alias("code"), "po_total_amount")
    out = coded.unionByName(collections)
    amount = F.when(F.col("kind") == "PL", F.lit(None)).otherwise(F.col("po_total_amount"))
    status = F.when(F.col("kind") == "COLLECTION", "unpaid").otherwise("pending")
    return out.select("po_id", "kind", "code", amount.cast("decimal(15,2)").alias("amount"),
                      status.alias("status"))


def child_rows(generated: DataFrame, po: DataFrame, ci: DataFrame, pl: DataFrame,
               co: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Full table rows for the generated children: new ids after the greatest id in use,
    snapshot fields copied from the PO, dated ``as_of``."""
    stamp = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")
    day = F.lit(as_of)
    head = po.select("po_id", "client_id", "manager_id", "po_client_name", "po_client_address",
                     "po_country", "po_currency_code", "po_items_snapshot", "po_buyer_name",
                     "po_linked_documents")
    out = {}
    for kind, name, df, id_col in (("CI", "commercial_invoices", ci, "ci_id"),
                                   ("PL", "packing_lists", pl, "pl_id"),
                                   ("COLLECTION", "collections", co, "collection_id")):
        top = df.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__top"))
        g = sequence_numbers(generated.filter(F.col("kind") == kind), [], ["po_id"], name="__k")
        g = g.join(head, "po_id")
        top_id = top.select("__top").scalar()
        new_id = top_id + F.col("__k")
        if kind == "CI":
            r = g.select(new_id.alias("ci_id"), F.col("code").alias("ci_code"), "po_id",
                         day.alias("ci_invoice_date"), "client_id",
                         F.col("amount").alias("ci_total_amount"), F.col("status").alias("ci_status"),
                         F.col("po_client_name").alias("ci_client_name"),
                         F.col("po_client_address").alias("ci_client_address"),
                         F.col("po_country").alias("ci_country"),
                         F.col("po_currency_code").alias("ci_currency_code"),
                         F.lit(None).cast("string").alias("ci_payment_terms"),
                         F.lit(None).cast("string").alias("ci_port_of_discharge"),
                         F.col("po_buyer_name").alias("ci_buyer"),
                         F.col("po_items_snapshot").alias("ci_items_snapshot"),
                         F.col("po_linked_documents").alias("ci_linked_documents"),
                         stamp.alias("created_at"))
        elif kind == "PL":
            r = g.select(new_id.alias("pl_id"), F.col("code").alias("pl_code"), "po_id",
                         day.alias("pl_invoice_date"), "client_id",
                         F.lit(None).cast("decimal(38,2)").alias("pl_gross_weight"),
                         F.col("status").alias("pl_status"),
                         F.col("po_client_name").alias("pl_client_name"),
                         F.col("po_client_address").alias("pl_client_address"),
                         F.col("po_country").alias("pl_country"),
                         F.lit(None).cast("string").alias("pl_payment_terms"),
                         F.lit(None).cast("string").alias("pl_port_of_discharge"),
                         F.col("po_buyer_name").alias("pl_buyer"),
                         F.lit(None).cast("string").alias("pl_items_snapshot"),
                         F.col("po_linked_documents").alias("pl_linked_documents"),
                         stamp.alias("created_at"))
        else:
            r = g.select(new_id.alias("collection_id"), "po_id", "client_id", "manager_id",
                         currency("po_currency_code").alias("currency_code"),
                         F.col("amount").alias("collection_sales_amount"),
                         day.alias("collection_issue_date"),
                         F.lit(None).cast("date").alias("collection_completed_date"),
                         F.col("status").alias("collection_status"), stamp.alias("created_at"),
                         stamp.alias("updated_at"))
        out[name] = r.select(*df.columns)
    return out


def generate_children(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1),
                      out_dir: str | None = None) -> DataFrame:
    """Create the missing CI, PL and collection of each confirmed PO and append them.

    Writes the generated rows and the three child tables with them appended;
    over the written tables a second run creates nothing.
    """
    po, ci, pl, co = tables(spark, root, "purchase_orders", "commercial_invoices",
                            "packing_lists", "collections")
    run = run_dir(spark, "generate_children", out_dir)
    marker = f"{run}/reports/generated_children.parquet"
    write_table(new_children(po, ci, pl, co, as_of), marker)
    generated = spark.read.parquet(marker)
    old = {"commercial_invoices": ci, "packing_lists": pl, "collections": co}
    run_concurrently([partial(write_table, old[name].unionByName(rows), f"{run}/tables/{name}.parquet")
                      for name, rows in child_rows(generated, po, ci, pl, co, as_of).items()])
    return generated


_CODES_26 = " UNION ALL ".join(
    f"SELECT '{k}' kind, TRY_CAST(regexp_extract(upper(trim({k.lower()}_code)), "
    f"'^{k}([0-9]{{2}})([0-9]{{4,}})$', 2) AS BIGINT) seq FROM {t} "
    f"WHERE regexp_full_match(upper(trim({k.lower()}_code)), '{k}26[0-9]{{4,}}')"
    for k, t in (("CI", "commercial_invoices"), ("PL", "packing_lists")))

GENERATE_CHILDREN_SQL = f"""
WITH c AS (SELECT po_id, po_total_amount FROM purchase_orders
           WHERE {_DOC.format(c='po_status')} = 'confirmed'),
m AS (SELECT po_id, 'CI' kind, po_total_amount FROM c
      WHERE po_id NOT IN (SELECT po_id FROM commercial_invoices WHERE po_id IS NOT NULL)
      UNION ALL SELECT po_id, 'PL', po_total_amount FROM c
      WHERE po_id NOT IN (SELECT po_id FROM packing_lists WHERE po_id IS NOT NULL)
      UNION ALL SELECT po_id, 'COLLECTION', po_total_amount FROM c
      WHERE po_id NOT IN (SELECT po_id FROM collections WHERE po_id IS NOT NULL)),
l AS (SELECT kind, max(seq) last_seq FROM ({_CODES_26}) GROUP BY 1),
n AS (SELECT m.*, coalesce(l.last_seq, 0) + row_number() OVER (PARTITION BY m.kind ORDER BY m.po_id) s
      FROM m LEFT JOIN l ON l.kind = m.kind)
SELECT po_id, kind,
  CASE WHEN kind = 'COLLECTION' THEN NULL
       ELSE kind || '26' || CASE WHEN length(s::VARCHAR) < 4 THEN lpad(s::VARCHAR, 4, '0') ELSE s::VARCHAR END END code,
  CASE WHEN kind = 'PL' THEN NULL ELSE po_total_amount END::DECIMAL(15,2) amount,
  CASE WHEN kind = 'COLLECTION' THEN 'unpaid' ELSE 'pending' END status
FROM n
"""
