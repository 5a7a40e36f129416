"""Client accounts: merging those of one company, searches and an overview."""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import blank, norm_code
from tradeworks.operators.grouping import connected_groups
from tradeworks.operators.paging import page_by_key
from tradeworks.plans.common import tables
from tradeworks.plans.repair import Run
from tradeworks.session import run_concurrently, written

#: Tables whose rows belong to a client.
CLIENT_TABLES = ("buyer_master", "proforma_invoices", "purchase_orders", "commercial_invoices", "packing_lists", "collections",
                 "shipments", "activities")


# ---------------------------------------------------------------- merge

def same_companies(clients: DataFrame) -> DataFrame:
    """(client_id, kept_client_id) for every client that shares its company with another one of lower id.

    Clients match by code, or by name and country, trimmed and upper-cased;
    matches chain.  A missing or blank value matches nothing.
    """
    def key(kind: str, *columns: str) -> F.Column:
        whole = reduce(lambda a, b: a & b, (~blank(c) for c in columns))
        return F.when(whole, F.struct(F.lit(kind).alias("kind"), F.array(*map(norm_code, columns)).alias("values")))

    keys = clients.select("client_id", F.explode(F.array(key("code", "client_code"), key("name", "client_name", "country_code"))).alias("key")) \
        .filter(F.col("key").isNotNull())
    # Each client is linked with the first of its key, not with every other one.
    first = keys.groupBy("key").agg(F.min("client_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = keys.join(first, "key").select(F.col("client_id").alias("a"), "b")
    return connected_groups(links).select(F.col("node").alias("client_id"), F.col("group").alias("kept_client_id"))


def client_merge(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the accounts of each company into its lowest client_id and write all nine tables.

    Returns each client of a merged company with the number of rows that were
    pointed from it to the kept one.  Over the written tables a second run
    finds nothing.
    """
    (clients,) = tables(spark, root, "client_master")
    run = Run(spark, "client_merge", out_dir)
    merged = written(same_companies(clients), "merged_clients")

    def repoint(name: str, df: DataFrame) -> DataFrame:
        moved = df.join(merged, "client_id", "left").withColumn("__old", F.col("client_id")) \
            .withColumn("client_id", F.coalesce("kept_client_id", "client_id"))
        run.write(name, moved.select(df.columns))
        return df.join(merged, "client_id", "left_semi").groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))

    counts = run_concurrently([partial(repoint, n, df) for n, df in zip(CLIENT_TABLES, tables(spark, root, *CLIENT_TABLES))])
    run.write("client_master", clients.join(merged, "client_id", "left_anti").select(clients.columns))
    moved = reduce(DataFrame.unionByName, counts).groupBy("client_id").agg(F.sum("n").alias("n_repointed"))
    kept = merged.select(F.col("kept_client_id").alias("client_id"), "kept_client_id").distinct()
    return run.report("merged_clients", merged.unionByName(kept).join(moved, "client_id", "left")
                      .select("client_id", "kept_client_id", F.coalesce("n_repointed", F.lit(0)).alias("n_repointed")))


# ---------------------------------------------------------------- search

def _contains(column: str, text: str) -> F.Column:
    return F.contains(F.lower(column), F.lower(F.lit(text)))


def client_search(spark: SparkSession, root: str, name: str | None = None, country_code: str | None = None, status: str | None = None,
                  department_id: int | None = None, page: int = 0, size: int = 10) -> DataFrame:
    """One page of the clients that meet all given criteria, in client_id order; without any, names with 'trading'.

    ``name`` is taken literally, ``status`` is the English form, and a
    department has the clients of the teams that its staff are in.
    """
    if name is country_code is status is department_id is None:
        name = "trading"
    clients, users = tables(spark, root, "client_master", "users")
    hits = clients.withColumn("status", L.master_status("client_status"))
    if name is not None:
        hits = hits.filter(_contains("client_name", name))
    if country_code is not None:
        hits = hits.filter(norm_code("country_code") == country_code.strip().upper())
    if status is not None:
        hits = hits.filter(F.col("status") == status)
    if department_id is not None:
        hits = hits.join(users.filter(F.col("department_id") == department_id).select("team_id").distinct(), "team_id", "left_semi")
    return page_by_key(hits.select("client_id", "client_name", "status"), "client_id", page, size)


def item_search(spark: SparkSession, root: str, name: str | None = None, category: str | None = None, status: str | None = None,
                page: int = 0, size: int = 20) -> DataFrame:
    """One page of the items that meet all given criteria, in item_id order; without any, the category 'Hardware'."""
    if name is category is status is None:
        category = "Hardware"
    (hits,) = tables(spark, root, "item_master")
    if name is not None:
        hits = hits.filter(_contains("item_name", name))
    if category is not None:
        hits = hits.filter(norm_code("item_category") == category.strip().upper())
    if status is not None:
        hits = hits.filter(L.master_status("item_status") == status)
    return page_by_key(hits.select("item_id", "item_code", "item_name"), "item_id", page, size)


_STATUS_SQL = "CASE lower(trim({c})) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.MASTER_STATUS.items()) + " END"

CLIENT_SEARCH_SQL = f"""
SELECT row_number() OVER (ORDER BY client_id) - 1 pos, client_id, client_name, {_STATUS_SQL.format(c='client_status')} status,
  count(*) OVER () total_elements, ceil(count(*) OVER () / 10.0)::BIGINT total_pages
FROM client_master WHERE contains(lower(client_name), 'trading') ORDER BY client_id LIMIT 10
"""
ITEM_SEARCH_SQL = """
SELECT row_number() OVER (ORDER BY item_id) - 1 pos, item_id, item_code, item_name,
  count(*) OVER () total_elements, ceil(count(*) OVER () / 20.0)::BIGINT total_pages
FROM item_master WHERE lower(trim(item_category)) = 'hardware' ORDER BY item_id LIMIT 20
"""


# ---------------------------------------------------------------- overview

def client_overview(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Each client's meetings, issues, memos, schedules and documents, its last activity and its next schedule."""
    clients, activities, *documents = tables(spark, root, "client_master", "activities", "proforma_invoices", "purchase_orders",
                                             "commercial_invoices", "packing_lists")
    kind = L.activity_type("activity_type")
    urgent = F.coalesce(L.label_key("activity_priority").isin("high", "높음"), F.lit(False))
    log = activities.groupBy("client_id").agg(
        *[F.count(F.when(kind == k, 1)).alias(f"n_{k}s") for k in ("meeting", "issue", "memo", "schedule")],
        F.count(F.when((kind == "issue") & urgent, 1)).alias("n_high_issues"),
        F.max(F.when(F.col("activity_date") <= as_of, F.col("activity_date"))).alias("last_activity"),
        F.min(F.when((kind == "schedule") & (F.col("activity_schedule_from") >= as_of), F.col("activity_schedule_from"))).alias("next_schedule"))
    papers = reduce(DataFrame.unionByName, (d.select("client_id") for d in documents)).groupBy("client_id").agg(F.count(F.lit(1)).alias("n_documents"))
    counts = ["n_meetings", "n_issues", "n_memos", "n_schedules", "n_high_issues"]
    return clients.select("client_id").join(log, "client_id", "left").join(papers, "client_id", "left").select(
        "client_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "last_activity", "next_schedule",
        F.coalesce("n_documents", F.lit(0)).alias("n_documents"))


_TYPE = "CASE lower(trim(activity_type)) " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in L.ACTIVITY_TYPE.items()) + " END"
CLIENT_OVERVIEW_SQL = f"""
WITH a AS (SELECT *, {_TYPE} k FROM activities),
d AS (SELECT client_id FROM proforma_invoices UNION ALL SELECT client_id FROM purchase_orders
      UNION ALL SELECT client_id FROM commercial_invoices UNION ALL SELECT client_id FROM packing_lists),
n AS (SELECT client_id, count(*) n FROM d GROUP BY 1),
g AS (SELECT client_id, count(*) FILTER (WHERE k = 'meeting') n_meetings, count(*) FILTER (WHERE k = 'issue') n_issues,
        count(*) FILTER (WHERE k = 'memo') n_memos, count(*) FILTER (WHERE k = 'schedule') n_schedules,
        count(*) FILTER (WHERE k = 'issue' AND lower(trim(activity_priority)) IN ('high', '높음')) n_high_issues,
        max(activity_date) FILTER (WHERE activity_date <= DATE '2026-06-30') last_activity,
        min(activity_schedule_from) FILTER (WHERE k = 'schedule' AND activity_schedule_from >= DATE '2026-06-30') next_schedule
      FROM a GROUP BY 1)
SELECT c.client_id, coalesce(n_meetings, 0) n_meetings, coalesce(n_issues, 0) n_issues, coalesce(n_memos, 0) n_memos,
  coalesce(n_schedules, 0) n_schedules, coalesce(n_high_issues, 0) n_high_issues, last_activity, next_schedule, coalesce(n.n, 0) n_documents
FROM client_master c LEFT JOIN g ON g.client_id = c.client_id LEFT JOIN n ON n.client_id = c.client_id
"""
