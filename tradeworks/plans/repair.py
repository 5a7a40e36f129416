"""Repair jobs: backfills and cascades that write corrected tables.

Each job follows the same shape:

1. read the source tables with their declared schemas;
2. back up the rows the job may change (only those: at scale a full-table
   copy would double the largest tables for no benefit);
3. compute the corrected table as a join-update that keeps every row and
   every other column;
4. write it to the run folder, read it back (this cuts the lineage before
   the next step of a cascade reads it) and write the follow-up reports;
5. return the job's result table, read back from what was written.

Every gate tests the columns it assigns, so a second run over the written
tables changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import is_foreign, null_or_empty
from tradeworks.operators import first_per_group, src, update_from
from tradeworks.plans.common import po_with_matched_pi, tables
from tradeworks.plans.links import first_buyers
from tradeworks.plans.quality import ci_gate, cross_mismatches, items_unmatched, pl_gate
from tradeworks.plans.rollups import gross_weights, snapshot_items
from tradeworks.session import run_concurrently, run_dir
from tradeworks.sources.sinks import backup, write_table


class Run:
    """Folder layout of one job run: tables/, backup/ and reports/."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.dir = run_dir(spark, job, out_dir)

    def table_path(self, name: str) -> str:
        return f"{self.dir}/tables/{name}.parquet"

    def backup(self, name: str, df: DataFrame) -> None:
        backup(df, f"{self.dir}/backup/{name}.parquet")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        write_table(df, self.table_path(name))
        return self.spark.read.parquet(self.table_path(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.dir}/reports/{name}.parquet"
        write_table(df, path)
        return self.spark.read.parquet(path)


# ---------------------------------------------------------------- CI / PL snapshot backfill

CI_FILL = {"ci_client_name": "po_client_name", "ci_client_address": "po_client_address",
           "ci_country": "po_country", "ci_currency_code": "po_currency_code",
           "ci_items_snapshot": "po_items_snapshot", "ci_linked_documents": "po_linked_documents"}
PL_FILL = {"pl_client_name": "po_client_name", "pl_client_address": "po_client_address",
           "pl_country": "po_country", "pl_items_snapshot": "po_items_snapshot",
           "pl_linked_documents": "po_linked_documents"}


def _po_source(po: DataFrame, columns) -> DataFrame:
    return first_per_group(po.filter(F.col("po_id").isNotNull()), ["po_id"], ["po_id"],
                           list(columns))


def backfill_ci(ci: DataFrame, po: DataFrame) -> DataFrame:
    """Gated CIs take each missing snapshot field from their PO; '' currency counts as missing."""
    def fill(own: str, theirs: str):
        missing = null_or_empty(own) if own == "ci_currency_code" else F.col(own).isNull()
        return F.when(missing, src(theirs)).otherwise(F.col(own))
    return update_from(ci, _po_source(po, CI_FILL.values()), ["po_id"],
                       {c: fill(c, p) for c, p in CI_FILL.items()}, gate=ci_gate())


def backfill_pl(pl: DataFrame, po: DataFrame) -> DataFrame:
    """Gated PLs take each NULL snapshot field from their PO ('' is a value here)."""
    return update_from(pl, _po_source(po, PL_FILL.values()), ["po_id"],
                       {c: F.coalesce(F.col(c), src(p)) for c, p in PL_FILL.items()},
                       gate=pl_gate())


def ci_snapshot_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing CI snapshot fields from the PO; write the table and a still-missing report."""
    ci, po = tables(spark, root, "commercial_invoices", "purchase_orders")
    run = Run(spark, "ci_snapshot_backfill", out_dir)
    run.backup("commercial_invoices", ci)
    fixed = run.write("commercial_invoices", backfill_ci(ci, po))
    run.report("ci_still_missing", fixed.filter(ci_gate()).select("ci_id", "ci_code", *CI_FILL))
    return fixed.select("ci_id", *CI_FILL)


def pl_snapshot_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill NULL PL snapshot fields from the PO; write the table and a still-missing report."""
    pl, po = tables(spark, root, "packing_lists", "purchase_orders")
    run = Run(spark, "pl_snapshot_backfill", out_dir)
    run.backup("packing_lists", pl)
    fixed = run.write("packing_lists", backfill_pl(pl, po))
    run.report("pl_still_missing", fixed.filter(pl_gate()).select("pl_id", "pl_code", *PL_FILL))
    return fixed.select("pl_id", *PL_FILL)


# ---------------------------------------------------------------- buyer cascade

BUYER_COLUMNS = {"proforma_invoices": "pi_buyer_name", "purchase_orders": "po_buyer_name",
                 "commercial_invoices": "ci_buyer", "packing_lists": "pl_buyer"}


def ensure_column(df: DataFrame, name: str, dtype: str = "string") -> DataFrame:
    """Add ``name`` as NULL when an older table version lacks it."""
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast(dtype))


def buyer_pi_step(buyers: DataFrame, pi: DataFrame) -> DataFrame:
    """PI buyer from the client's first buyer where the PI has none."""
    pi = ensure_column(pi, "pi_buyer_name")
    first = first_buyers(buyers).select("client_id", F.col("buyer_name").alias("first_name"))
    return update_from(pi, first, ["client_id"], {"pi_buyer_name": src("first_name")},
                       gate=F.col("pi_buyer_name").isNull())


def buyer_po_step(buyers: DataFrame, pi: DataFrame, po: DataFrame) -> DataFrame:
    """PO buyer from its PI (already filled), else from the client's first buyer."""
    po = ensure_column(po, "po_buyer_name")
    first = first_buyers(buyers).select("client_id", F.col("buyer_name").alias("first_name"))
    link = po_with_matched_pi(po.select("po_id", "pi_id"), pi, "pi_buyer_name") \
        .select("po_id", "pi_buyer_name")
    po2 = update_from(po, link, ["po_id"], {"po_buyer_name": src("pi_buyer_name")},
                      gate=F.col("po_buyer_name").isNull() & src("pi_buyer_name").isNotNull())
    return update_from(po2, first, ["client_id"], {"po_buyer_name": src("first_name")},
                       gate=F.col("po_buyer_name").isNull())


def buyer_child_step(po: DataFrame, child: DataFrame, column: str) -> DataFrame:
    """CI / PL buyer from its PO where missing or ''."""
    child = ensure_column(child, column)
    po_buyer = _po_source(po, ["po_buyer_name"])
    return update_from(child, po_buyer, ["po_id"], {column: src("po_buyer_name")},
                       gate=null_or_empty(column) & src("po_buyer_name").isNotNull())


def backfill_buyers(buyers, pi, po, ci, pl) -> dict[str, DataFrame]:
    """PI from the client's first buyer; PO from its PI, else the first buyer; CI and PL from the PO."""
    pi2 = buyer_pi_step(buyers, pi)
    po3 = buyer_po_step(buyers, pi2, po)
    return {"proforma_invoices": pi2, "purchase_orders": po3,
            "commercial_invoices": buyer_child_step(po3, ci, "ci_buyer"),
            "packing_lists": buyer_child_step(po3, pl, "pl_buyer")}


def buyer_rows(out: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for (table, column), kind, id_col in zip(BUYER_COLUMNS.items(), ("PI", "PO", "CI", "PL"),
                                            ("pi_id", "po_id", "ci_id", "pl_id")):
        parts.append(out[table].select(F.lit(kind).alias("doc_type"), F.col(id_col).alias("doc_id"),
                                       F.col(column).alias("buyer_name")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def buyer_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cascade buyer names PI -> PO -> CI/PL; write the four tables and the follow-up reports.

    Each step reads the table the previous step wrote, so the PO step sees
    the updated PI buyers and the CI/PL step the updated PO buyers.
    """
    buyers, pi, po, ci, pl = tables(spark, root, "buyer_master", "proforma_invoices",
                                    "purchase_orders", "commercial_invoices", "packing_lists")
    run = Run(spark, "buyer_backfill", out_dir)
    for name, df in zip(BUYER_COLUMNS, (pi, po, ci, pl)):
        col = BUYER_COLUMNS[name]
        if col in df.columns:
            run.backup(name, df.filter(null_or_empty(col)))
    pi_w = run.write("proforma_invoices", buyer_pi_step(buyers, pi))
    po_w = run.write("purchase_orders", buyer_po_step(buyers, pi_w, po))
    ci_w, pl_w = run_concurrently([
        partial(run.write, "commercial_invoices", buyer_child_step(po_w, ci, "ci_buyer")),
        partial(run.write, "packing_lists", buyer_child_step(po_w, pl, "pl_buyer"))])
    written = {"proforma_invoices": pi_w, "purchase_orders": po_w,
               "commercial_invoices": ci_w, "packing_lists": pl_w}
    run.report("still_without_buyer", buyer_rows(written).filter(
        F.col("doc_type").isin("PI", "PO") & F.col("buyer_name").isNull()))
    ci_po = written["commercial_invoices"].join(
        written["purchase_orders"].select("po_id", "po_buyer_name"), "po_id")
    run.report("ci_buyer_differs", ci_po.filter(~F.col("ci_buyer").eqNullSafe(F.col("po_buyer_name")))
               .select("ci_id", "ci_code", "ci_buyer", "po_buyer_name"))
    return buyer_rows(written)


# ---------------------------------------------------------------- weights

def snapshot_weights(lines: DataFrame, items: DataFrame) -> DataFrame:
    lines = ensure_column(lines, "po_item_weight", "decimal(10,3)")
    w = first_per_group(items.filter(F.col("item_id").isNotNull()), ["item_id"], ["item_id"],
                        ["item_weight"])
    return update_from(lines, w, ["item_id"], {"po_item_weight": src("item_weight")},
                       gate=F.col("po_item_weight").isNull())


def po_line_weight_snapshot(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Copy master item weights into PO lines without a weight snapshot; write po_lines."""
    lines, items = tables(spark, root, "po_lines", "item_master")
    run = Run(spark, "po_line_weight_snapshot", out_dir)
    fixed = run.write("po_lines", snapshot_weights(lines, items))
    run.report("lines_without_weight", fixed.filter(F.col("po_item_weight").isNull())
               .select("po_item_id", "po_id", "item_id"))
    return fixed.select("po_item_id", "po_item_weight")


def backfill_gross(pl: DataFrame, po: DataFrame, lines: DataFrame) -> DataFrame:
    gross = gross_weights(po, lines)
    return update_from(pl, gross, ["po_id"], {"pl_gross_weight": src("gross").cast("decimal(38,2)")},
                       gate=F.col("pl_gross_weight").isNull() & (src("gross") > 0))


def weight_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Snapshot item weights into PO lines, then fill NULL PL gross weights from the lines."""
    lines, items, po, pl = tables(spark, root, "po_lines", "item_master", "purchase_orders",
                                  "packing_lists")
    run = Run(spark, "weight_backfill", out_dir)
    run.backup("packing_lists", pl.filter(F.col("pl_gross_weight").isNull()))
    lines_w = run.write("po_lines", snapshot_weights(lines, items))
    pl_w = run.write("packing_lists", backfill_gross(pl, po, lines_w))
    run.report("lines_without_weight", lines_w.filter(F.col("po_item_weight").isNull())
               .select("po_item_id", "po_id", "item_id"))
    before = pl.select("pl_id", F.col("pl_gross_weight").alias("__old"))
    updated = pl_w.join(before, "pl_id").filter(
        ~F.col("pl_gross_weight").eqNullSafe(F.col("__old")))
    run.report("latest_updated_packing_lists",
               updated.orderBy(F.col("created_at").desc_nulls_last(), F.col("pl_id").desc())
                      .limit(5).select("pl_id", "pl_code", "pl_gross_weight", "created_at"))
    return pl_w.select("pl_id", "pl_gross_weight")


# ---------------------------------------------------------------- stale approvals

APPROVAL_COLUMNS = ("approval_status", "request_status", "approval_action", "approval_requested_by",
                    "approval_requested_at")


def stale_headers(pi: DataFrame, po: DataFrame, ar: DataFrame) -> DataFrame:
    pending = ar.filter(L.is_pending("approval_status")).select(
        F.upper(F.trim("approval_document_type")).alias("doc_type"),
        F.upper(F.trim("approval_document_id")).alias("__code")).dropDuplicates()
    parts = []
    for kind, df, p in (("PI", pi, "pi"), ("PO", po, "po")):
        h = df.filter(L.is_pending(f"{p}_approval_status")).select(
            F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
            F.col(f"{p}_code").alias("doc_code"), F.upper(F.trim(f"{p}_code")).alias("__code"))
        parts.append(h.join(pending, ["doc_type", "__code"], "left_anti").drop("__code"))
    return parts[0].unionByName(parts[1])


def clear_stale(df: DataFrame, stale: DataFrame, kind: str, p: str) -> DataFrame:
    ids = stale.filter(F.col("doc_type") == kind).select(F.col("doc_id").alias(f"{p}_id")) \
               .dropDuplicates()
    return update_from(df, ids, [f"{p}_id"],
                       {f"{p}_{c}": F.lit(None).cast(dict(df.dtypes)[f"{p}_{c}"])
                        for c in APPROVAL_COLUMNS})


def stale_approval_cleanup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clear approval metadata on PI/PO headers pending without any pending request."""
    pi, po, ar = tables(spark, root, "proforma_invoices", "purchase_orders", "approval_requests")
    run = Run(spark, "stale_approval_cleanup", out_dir)
    stale = run.report("stale_headers", stale_headers(pi, po, ar))
    def backup_and_clear(kind: str, df: DataFrame, p: str, name: str) -> DataFrame:
        keep = stale.filter(F.col("doc_type") == kind).select(F.col("doc_id").alias(f"{p}_id"))
        run.backup(name, df.join(keep, f"{p}_id", "left_semi").select(*df.columns)
                   .select(f"{p}_id", f"{p}_code", *[f"{p}_{c}" for c in APPROVAL_COLUMNS]))
        return run.write(name, clear_stale(df, stale, kind, p))

    pi_w, po_w = run_concurrently([partial(backup_and_clear, "PI", pi, "pi", "proforma_invoices"),
                                   partial(backup_and_clear, "PO", po, "po", "purchase_orders")])
    remaining = stale_headers(pi_w, po_w, ar).count()
    if remaining:
        raise RuntimeError(f"stale approval cleanup left {remaining} stale headers")
    return stale


# ---------------------------------------------------------------- purge

PURGE_CHILDREN = ("po_lines", "commercial_invoices", "packing_lists", "collections")


def purge(po: DataFrame, children: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    doomed = po.filter(L.is_deleted("po_status")).select("po_id").dropDuplicates()
    kept = {"purchase_orders": po.join(doomed, "po_id", "left_anti").select(*po.columns)}
    for name, df in children.items():
        kept[name] = df.join(doomed, "po_id", "left_anti").select(*df.columns)
    return doomed, kept


def purge_deleted_documents(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Remove POs in final deleted state with their lines, invoices, PLs and collections."""
    names = ("purchase_orders",) + PURGE_CHILDREN
    dfs = dict(zip(names, tables(spark, root, *names)))
    run = Run(spark, "purge_deleted_documents", out_dir)
    doomed, kept = purge(dfs["purchase_orders"], {n: dfs[n] for n in PURGE_CHILDREN})
    doomed = run.report("doomed_po_ids", doomed)
    def purge_table(name: str) -> tuple[str, int, int]:
        run.backup(name, dfs[name].join(doomed, "po_id", "left_semi").select(*dfs[name].columns))
        written = run.write(name, kept[name])
        n_read, n_kept = dfs[name].count(), written.count()
        return name, n_read - n_kept, n_kept

    rows = run_concurrently([partial(purge_table, n) for n in names])
    out = spark.createDataFrame(rows, "table_name string, n_removed bigint, n_kept bigint")
    return run.report("purge_counts", out)


# ---------------------------------------------------------------- currency repair

def reprice_lines(po, lines, pi, pi_lines) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reprice lines of foreign-currency POs from the matched PI's line of the same item.

    Returns (all lines with repriced values and a ``__repriced`` flag, the
    foreign POs, the price table).  The price table has one row per
    (po_id, item_id), so the join never fans out.
    """
    foreign = po.filter(is_foreign("po_currency_code")).select("po_id", "po_code", "pi_id",
                                                               "po_total_amount")
    link = po_with_matched_pi(foreign.select("po_id", "pi_id"), pi) \
        .filter(F.col("matched_pi_id").isNotNull()).select("po_id", "matched_pi_id")
    pil = first_per_group(pi_lines.filter(F.col("item_id").isNotNull()), ["pi_id", "item_id"],
                          ["pi_item_id"], ["pi_item_unit_price", "pi_item_amount"])
    prices = link.join(pil.withColumnRenamed("pi_id", "matched_pi_id"), "matched_pi_id") \
                 .select("po_id", "item_id", "pi_item_unit_price", "pi_item_amount")
    j = lines.join(prices.withColumn("__hit", F.lit(True)), ["po_id", "item_id"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    out = [F.when(hit, F.col("pi_item_unit_price")).otherwise(F.col(c)).alias(c)
           if c == "po_item_unit_price" else
           F.when(hit, F.col("pi_item_amount")).otherwise(F.col(c)).alias(c)
           if c == "po_item_amount" else F.col(c) for c in lines.columns]
    return j.select(*out, hit.alias("__repriced")), foreign, prices


def currency_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Reprice foreign-currency PO lines from their PI and carry the new totals downstream.

    Cascade: lines -> PO totals and items snapshot JSON -> CI totals and
    collection amounts.  The repriced lines are written once and re-read, so
    every later step reads a short plan over stored data.
    """
    po, lines, pi, pi_lines, ci, co = tables(spark, root, "purchase_orders", "po_lines",
                                             "proforma_invoices", "pi_lines",
                                             "commercial_invoices", "collections")
    run = Run(spark, "currency_repair", out_dir)
    repriced, foreign, prices = reprice_lines(po, lines, pi, pi_lines)
    fids = foreign.select("po_id")
    run_concurrently([partial(run.backup, name, df)
                      for name, df in (("po_lines", lines), ("purchase_orders", po),
                                       ("commercial_invoices", ci), ("collections", co))])

    lines_w = run.write("po_lines", repriced.drop("__repriced"))

    per_po = lines_w.join(fids, "po_id", "left_semi").groupBy("po_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("po_item_amount").alias("__sum"))
    snap = snapshot_items(foreign, lines_w.join(fids, "po_id", "left_semi"))
    totals = foreign.join(per_po, "po_id", "left").join(snap, "po_id").select(
        "po_id", "po_code", F.col("po_total_amount").alias("old_total"),
        F.coalesce("__sum", F.lit(0)).cast("decimal(18,2)").alias("new_total"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.to_json("items", {"ignoreNullFields": "false"}).alias("__json"))
    totals = run.report("po_new_totals", totals)

    po_w, ci_w, co_w = run_concurrently([
        partial(run.write, "purchase_orders", update_from(
            po, totals, ["po_id"], {"po_total_amount": src("new_total").cast("decimal(15,2)"),
                                    "po_items_snapshot": src("__json")})),
        partial(run.write, "commercial_invoices", update_from(
            ci, totals, ["po_id"], {"ci_total_amount": src("new_total").cast("decimal(15,2)")})),
        partial(run.write, "collections", update_from(
            co, totals, ["po_id"], {"collection_sales_amount": src("new_total").cast("decimal(15,2)")}))])

    run.report("lines_without_item", items_unmatched(lines_w, po_w))
    run.report("total_mismatches", cross_mismatches(po_w, pi, ci_w, co_w)
               .filter(F.col("check").isin("po_vs_pi", "collection_vs_po")))

    # a line was repriced when its (po_id, item_id) has a PI price; two columns of the
    # written lines are enough to count them
    n_rep = lines_w.select("po_id", "item_id").join(prices.select("po_id", "item_id"),
                                                    ["po_id", "item_id"], "left_semi") \
        .groupBy("po_id").agg(F.count(F.lit(1)).alias("n_repriced"))
    n_ci = ci.groupBy("po_id").agg(F.count(F.lit(1)).alias("n_ci"))
    n_co = co.groupBy("po_id").agg(F.count(F.lit(1)).alias("n_collections"))
    zero = F.lit(0).cast("bigint")
    summary = totals.join(n_rep, "po_id", "left").join(n_ci, "po_id", "left") \
                    .join(n_co, "po_id", "left").select(
        "po_id", "po_code", "old_total", "new_total", "n_lines",
        F.coalesce("n_repriced", zero).alias("n_repriced"),
        F.coalesce("n_ci", zero).alias("n_ci"), F.coalesce("n_collections", zero).alias("n_collections"))
    return run.report("currency_repair_summary", summary)


# ---------------------------------------------------------------- the same results stated in SQL (used by tests)

_CI_GATE_SQL = ("(c.ci_client_name IS NULL OR c.ci_country IS NULL OR coalesce(c.ci_currency_code, '') = '' "
                "OR c.ci_items_snapshot IS NULL) AND p.po_id IS NOT NULL")

CI_SNAPSHOT_BACKFILL_SQL = f"""
SELECT c.ci_id,
  CASE WHEN {_CI_GATE_SQL} THEN coalesce(c.ci_client_name, p.po_client_name) ELSE c.ci_client_name END ci_client_name,
  CASE WHEN {_CI_GATE_SQL} THEN coalesce(c.ci_client_address, p.po_client_address) ELSE c.ci_client_address END ci_client_address,
  CASE WHEN {_CI_GATE_SQL} THEN coalesce(c.ci_country, p.po_country) ELSE c.ci_country END ci_country,
  CASE WHEN {_CI_GATE_SQL} AND coalesce(c.ci_currency_code, '') = '' THEN p.po_currency_code
       ELSE c.ci_currency_code END ci_currency_code,
  CASE WHEN {_CI_GATE_SQL} THEN coalesce(c.ci_items_snapshot, p.po_items_snapshot) ELSE c.ci_items_snapshot END ci_items_snapshot,
  CASE WHEN {_CI_GATE_SQL} THEN coalesce(c.ci_linked_documents, p.po_linked_documents) ELSE c.ci_linked_documents END ci_linked_documents
FROM commercial_invoices c LEFT JOIN purchase_orders p ON p.po_id = c.po_id
"""

_PL_GATE_SQL = ("(c.pl_client_name IS NULL OR c.pl_country IS NULL OR c.pl_items_snapshot IS NULL) "
                "AND p.po_id IS NOT NULL")

PL_SNAPSHOT_BACKFILL_SQL = "SELECT c.pl_id, " + ", ".join(
    f"CASE WHEN {_PL_GATE_SQL} THEN coalesce(c.{own}, p.{po}) ELSE c.{own} END {own}"
    for own, po in PL_FILL.items()) + \
    " FROM packing_lists c LEFT JOIN purchase_orders p ON p.po_id = c.po_id"

BUYER_BACKFILL_SQL = """
WITH fb AS (SELECT b.client_id, b.buyer_name n FROM buyer_master b
            JOIN (SELECT client_id, min(buyer_id) id FROM buyer_master GROUP BY 1) m ON m.id = b.buyer_id),
pi2 AS (SELECT i.pi_id, i.pi_code, coalesce(i.pi_buyer_name, fb.n) b
        FROM proforma_invoices i LEFT JOIN fb ON fb.client_id = i.client_id),
pic AS (SELECT pi2.* , upper(trim(pi_code)) code FROM pi2 JOIN (SELECT upper(trim(pi_code)) code, min(pi_id) id
        FROM proforma_invoices WHERE coalesce(trim(pi_code), '') <> '' GROUP BY 1) m ON m.id = pi2.pi_id),
po2 AS (SELECT p.po_id, coalesce(p.po_buyer_name, pic.b, fb.n) b FROM purchase_orders p
        LEFT JOIN pic ON pic.code = upper(trim(p.pi_id)) LEFT JOIN fb ON fb.client_id = p.client_id)
SELECT 'PI' doc_type, pi_id doc_id, b buyer_name FROM pi2
UNION ALL SELECT 'PO', po_id, b FROM po2
UNION ALL SELECT 'CI', c.ci_id, CASE WHEN coalesce(c.ci_buyer, '') = '' AND po2.b IS NOT NULL THEN po2.b
  ELSE c.ci_buyer END FROM commercial_invoices c LEFT JOIN po2 ON po2.po_id = c.po_id
UNION ALL SELECT 'PL', c.pl_id, CASE WHEN coalesce(c.pl_buyer, '') = '' AND po2.b IS NOT NULL THEN po2.b
  ELSE c.pl_buyer END FROM packing_lists c LEFT JOIN po2 ON po2.po_id = c.po_id
"""

PO_LINE_WEIGHT_SNAPSHOT_SQL = """
SELECT l.po_item_id, coalesce(l.po_item_weight, i.item_weight) po_item_weight
FROM po_lines l LEFT JOIN item_master i ON i.item_id = l.item_id
"""

WEIGHT_BACKFILL_SQL = """
WITH l AS (SELECT l.po_id, l.po_item_qty q, coalesce(l.po_item_weight, i.item_weight) w
           FROM po_lines l LEFT JOIN item_master i ON i.item_id = l.item_id),
g AS (SELECT p.po_id, round(coalesce(sum(q * coalesce(w, 0)), 0), 2) gross
      FROM purchase_orders p LEFT JOIN l ON l.po_id = p.po_id GROUP BY 1)
SELECT c.pl_id, CASE WHEN c.pl_gross_weight IS NULL AND g.gross > 0 THEN g.gross::DECIMAL(38,2)
  ELSE c.pl_gross_weight END pl_gross_weight
FROM packing_lists c LEFT JOIN g ON g.po_id = c.po_id
"""

STALE_APPROVAL_CLEANUP_SQL = """
WITH p AS (SELECT DISTINCT upper(trim(approval_document_type)) t, upper(trim(approval_document_id)) code
           FROM approval_requests WHERE lower(trim(approval_status)) IN ('pending', '대기'))
SELECT 'PI' doc_type, pi_id doc_id, pi_code doc_code FROM proforma_invoices
WHERE lower(trim(pi_approval_status)) IN ('pending', '대기')
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.t = 'PI' AND p.code = upper(trim(pi_code)))
UNION ALL
SELECT 'PO', po_id, po_code FROM purchase_orders
WHERE lower(trim(po_approval_status)) IN ('pending', '대기')
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.t = 'PO' AND p.code = upper(trim(po_code)))
"""

PURGE_DELETED_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT po_id FROM purchase_orders WHERE lower(trim(po_status)) IN ('deleted', '삭제'))
SELECT 'purchase_orders' table_name, count(*) FILTER (WHERE po_id IN (SELECT po_id FROM d))::BIGINT n_removed,
  count(*) FILTER (WHERE po_id IS NULL OR po_id NOT IN (SELECT po_id FROM d))::BIGINT n_kept FROM purchase_orders
""" + "".join(f"""UNION ALL SELECT '{t}', count(*) FILTER (WHERE po_id IN (SELECT po_id FROM d)),
  count(*) FILTER (WHERE po_id IS NULL OR po_id NOT IN (SELECT po_id FROM d)) FROM {t}
""" for t in PURGE_CHILDREN)

CURRENCY_REPAIR_SQL = """
WITH f AS (SELECT po_id, po_code, pi_id, po_total_amount FROM purchase_orders
           WHERE upper(trim(po_currency_code)) NOT IN ('', 'KRW')),
c AS (SELECT upper(trim(pi_code)) code, min(pi_id) pi_id FROM proforma_invoices
      WHERE coalesce(trim(pi_code), '') <> '' GROUP BY 1),
m AS (SELECT f.po_id, c.pi_id FROM f JOIN c ON c.code = upper(trim(f.pi_id))),
pl AS (SELECT pi_id, item_id, min(pi_item_id) id FROM pi_lines WHERE item_id IS NOT NULL GROUP BY 1, 2),
pr AS (SELECT m.po_id, pl.item_id, x.pi_item_amount amt FROM m JOIN pl ON pl.pi_id = m.pi_id
       JOIN pi_lines x ON x.pi_item_id = pl.id),
l AS (SELECT l.po_id, coalesce(pr.amt, l.po_item_amount) amt, pr.po_id IS NOT NULL hit
      FROM po_lines l JOIN f ON f.po_id = l.po_id
      LEFT JOIN pr ON pr.po_id = l.po_id AND pr.item_id = l.item_id)
SELECT f.po_id, f.po_code, f.po_total_amount old_total, coalesce(sum(l.amt), 0)::DECIMAL(18,2) new_total,
  count(l.po_id)::BIGINT n_lines, count(*) FILTER (WHERE l.hit)::BIGINT n_repriced,
  (SELECT count(*) FROM commercial_invoices x WHERE x.po_id = f.po_id)::BIGINT n_ci,
  (SELECT count(*) FROM collections x WHERE x.po_id = f.po_id)::BIGINT n_collections
FROM f LEFT JOIN l ON l.po_id = f.po_id GROUP BY f.po_id, f.po_code, f.po_total_amount
"""


# ---------------------------------------------------------------- item references

def plain_name(c: str) -> F.Column:
    """A name trimmed and upper-cased with single spaces; NULL when blank."""
    name = F.upper(F.trim(F.regexp_replace(c, r"\s+", " ")))
    return F.when(name != "", name)


def item_reference_repair(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing item references of PI and PO lines where exactly one item has the line's name.

    Writes both line tables and ``reports/manual_review``, the lines without a
    single candidate.  Returns every line that had no reference.
    """
    pi_lines, po_lines, items = tables(spark, root, "pi_lines", "po_lines", "item_master")
    run = Run(spark, "item_reference_repair", out_dir)
    named = items.groupBy(plain_name("item_name").alias("__name")).agg(
        F.count(F.lit(1)).alias("n_candidates"), F.min("item_id").alias("__item")).filter(F.col("__name").isNotNull())
    parts = []
    for kind, name, lines, p in (("PI", "pi_lines", pi_lines, "pi"), ("PO", "po_lines", po_lines, "po")):
        missing = F.col("item_id").isNull()
        found = lines.withColumn("__name", F.when(missing, plain_name(f"{p}_item_name"))).join(named, "__name", "left")
        filled = F.when(missing & (F.col("n_candidates") == 1), F.col("__item"))
        run.write(name, found.withColumn("item_id", F.coalesce("item_id", filled)).select(lines.columns))
        parts.append(found.filter(missing).select(F.lit(kind).alias("doc_type"), F.col(f"{p}_item_id").alias("line_id"),
                                                  F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), filled.alias("item_id")))
    result = run.report("item_references", parts[0].unionByName(parts[1]))
    run.report("manual_review", result.filter(F.col("item_id").isNull()))
    return result


def _references_sql(kind: str, p: str) -> str:
    return f"""SELECT '{kind}' doc_type, {p}_item_id line_id, coalesce(n, 0) n_candidates, CASE WHEN n = 1 THEN i END item_id
FROM {p}_lines LEFT JOIN n ON n.name = upper(trim(regexp_replace({p}_item_name, '\\s+', ' ', 'g'))) WHERE item_id IS NULL"""


ITEM_REFERENCE_REPAIR_SQL = f"""
WITH n AS (SELECT upper(trim(regexp_replace(item_name, '\\s+', ' ', 'g'))) AS name, count(*) n, min(item_id) i FROM item_master GROUP BY 1 HAVING name <> '')
{_references_sql('PI', 'pi')} UNION ALL {_references_sql('PO', 'po')}
"""
