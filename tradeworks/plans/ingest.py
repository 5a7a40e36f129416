"""Typed ingest: read every table with its declared schema and quarantine bad rows.

A row is quarantined when a required column is NULL or a status/enum column
holds a value outside its domain.  Each table is read once and written once,
partitioned by ``quality`` (clean / quarantined) with the reasons kept on
quarantined rows, into a fresh attempt folder.  After a table is written, a
one-row progress record naming that attempt is written beside it; a
restarted run with the same output folder skips tables that have a progress
record and writes the others into new attempt folders.  Readers follow the
progress record, so rows of an interrupted attempt are never read and no
row is counted twice; nothing is deleted.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.plans.quality import DOMAINS, domain_ok
from tradeworks.session import run_concurrently, run_dir
from tradeworks.sources import load
from tradeworks.sources.schemas import REQUIRED


def quarantine_reasons(df: DataFrame, table: str) -> Column:
    """Array of every rule the row breaks (empty when clean)."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in REQUIRED[table]]
    checks += [F.when(~domain_ok(c, allowed, blank_ok), F.lit(f"domain:{c}"))
               for t, c, allowed, blank_ok in DOMAINS if t == table]
    return F.array_compact(F.array(*checks))


def split_rows(df: DataFrame, table: str) -> DataFrame:
    reasons = quarantine_reasons(df, table)
    return df.withColumn("table_name", F.lit(table)) \
             .withColumn("reason", F.when(F.size(reasons) > 0, F.array_join(reasons, ";"))) \
             .withColumn("quality", F.when(F.col("reason").isNull(), "clean")
                         .otherwise("quarantined"))


def _done(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_table(spark: SparkSession, root: str, run: str, table: str) -> None:
    """Ingest one table unless its progress record says it is done."""
    progress = f"{run}/progress/{table}.parquet"
    if _done(spark, f"{progress}/*") is not None:
        return
    # a fresh attempt folder: an interrupted earlier attempt is left as it is, never reused
    target = f"{run}/tables/{table}.parquet/attempt={uuid.uuid4().hex}"
    split_rows(load(spark, root, table), table).write.mode("errorifexists") \
        .partitionBy("quality").parquet(target)
    written = spark.read.parquet(target)
    counts = written.groupBy().agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count(F.when(F.col("quality") == "clean", 1)).alias("n_clean"),
        F.count(F.when(F.col("quality") == "quarantined", 1)).alias("n_quarantined"))
    # so is an interrupted progress record: the next attempt writes its own
    counts.select(F.lit(table).alias("table_name"), "n_read", "n_clean", "n_quarantined",
                  F.lit(target).alias("path")) \
          .write.mode("errorifexists").parquet(f"{progress}/attempt-{uuid.uuid4().hex}")


def typed_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                 parallel: int = 4) -> DataFrame:
    """Ingest the twelve tables; return per-table read, clean and quarantined counts.

    The tables are independent, so up to ``parallel`` of them are submitted
    as concurrent Spark jobs; each records its own progress.
    """
    run = run_dir(spark, "typed_ingest", out_dir)
    run_concurrently([partial(ingest_table, spark, root, run, t) for t in REQUIRED], parallel)
    return spark.read.parquet(*[f"{run}/progress/{t}.parquet/*" for t in REQUIRED]).drop("path")


def clean_table(spark: SparkSession, run: str, table: str) -> DataFrame:
    """Clean rows of an ingested table (from its completed attempt), declared columns only."""
    path = spark.read.parquet(f"{run}/progress/{table}.parquet/*").select("path").first()[0]
    t = spark.read.parquet(path)
    return t.filter(F.col("quality") == "clean").drop("quality", "reason", "table_name")


def _rule_sql(table: str) -> str:
    rules = [f"{c} IS NULL" for c in REQUIRED[table]]
    for t, c, allowed, blank_ok in DOMAINS:
        if t != table:
            continue
        vals = ", ".join(f"'{v}'" for v in allowed)
        ok = f"lower(trim({c})) IN ({vals})"
        if blank_ok:
            ok = f"({c} IS NULL OR trim({c}) = '' OR {ok})"
        rules.append(f"NOT coalesce({ok}, false)")
    return " OR ".join(rules)


TYPED_INGEST_SQL = " UNION ALL ".join(
    f"SELECT '{t}' table_name, count(*)::BIGINT n_read, count(*) FILTER (WHERE NOT ({_rule_sql(t)}))::BIGINT n_clean, "
    f"count(*) FILTER (WHERE {_rule_sql(t)})::BIGINT n_quarantined FROM {t}" for t in REQUIRED)

