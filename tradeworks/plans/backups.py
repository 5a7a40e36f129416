"""Nightly dumps of all tables, each proven to give its table back."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradeworks.plans.common import tables
from tradeworks.plans.workflow import dumps_to_expire
from tradeworks.session import run_concurrently, workspace_root
from tradeworks.sources.schemas import TABLES

CATALOG = "dump_date date, path string, taken_at timestamp_ntz"
KEEP_DAYS = 7


def row_hashes(table: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a row, over all its values and which of them are NULL."""
    values = [x for c in sorted(table.columns) for x in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"__h{seed}") for seed in (1, 2)]


def row_totals() -> list[Column]:
    """Row count and sums of the row hashes: the same for tables with the same rows, in whatever order.

    The halves of a hash are summed apart, as sums of whole hashes would overflow.
    """
    halves = [half for h in ("__h1", "__h2") for half in (F.shiftright(h, 32), F.shiftright(F.shiftleft(h, 32), 32))]
    return [F.count(F.lit(1)).alias("rows"), *[F.coalesce(F.sum(x), F.lit(0)).alias(f"sum{i}") for i, x in enumerate(halves)]]


def differing_rows(source: DataFrame, rebuilt: DataFrame, totals: dict | None = None) -> tuple[int, int, int]:
    """(rows of ``source``, those that ``rebuilt`` lacks, those that only it has); repeated rows count each time.

    With the ``totals`` of ``source`` known, it is read only if those of
    ``rebuilt`` differ.  Then rows are compared by their hashes, so only 16
    bytes a row are shuffled however wide the table is.
    """
    if sorted(source.columns) != sorted(rebuilt.columns):
        return source.count(), source.count(), rebuilt.count()
    if totals and totals == rebuilt.select(*row_hashes(rebuilt)).agg(*row_totals()).first().asDict():
        return totals["rows"], 0, 0
    both = source.select(*row_hashes(source), F.lit(1).alias("n")).unionAll(rebuilt.select(*row_hashes(rebuilt), F.lit(-1).alias("n")))
    left = both.groupBy("__h1", "__h2").agg(F.sum("n").alias("n"), F.count(F.when(F.col("n") > 0, 1)).alias("rows"))
    total = left.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("rows", F.greatest("n", F.lit(0)), F.greatest(-F.col("n"), F.lit(0)))])
    return tuple(total.first())


def write_with_totals(table: DataFrame, path: str) -> dict:
    """Write ``table`` to ``path`` and return the totals of its rows, taken while they are written."""
    seen = Observation()
    table.select("*", *row_hashes(table)).observe(seen, *row_totals()).select(*[f"`{c}`" for c in table.columns]).write.parquet(path)
    return seen.get


def dumps(spark: SparkSession, folder: str) -> DataFrame:
    """The dumps that count: of each date the one taken last, without those that were retired."""
    def entries(name: str) -> DataFrame:
        try:
            return spark.read.schema(CATALOG).parquet(f"{folder}/{name}")
        except AnalysisException:  # nothing has been entered yet
            return spark.createDataFrame([], CATALOG)

    latest = entries("catalog").groupBy("dump_date").agg(F.max_by("path", "taken_at").alias("path"))
    return latest.join(entries("retired").select("path"), "path", "left_anti").select("dump_date", "path")


def nightly_backup(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 7, 1), folder: str | None = None) -> DataFrame:
    """Dump every table whole, rebuild each from the dump and compare it with its source.

    Returns table_name, n_rows, n_missing and n_extra.  A table is read once for
    its dump, and again only if the dump does not hold the rows that were read.
    A dump gets a folder of its own under ``folder``/dump_date=<as_of> and enters
    the catalog once all tables are written; the last one of a date replaces
    those before it.  Dumps more than KEEP_DAYS days older than ``as_of`` are
    retired from the catalog.  Their files stay for the storage's own lifecycle
    rule to delete.
    """
    folder = (folder or f"{workspace_root(spark)}/tradeworks/dumps").rstrip("/")
    path = f"{folder}/dump_date={as_of}/{uuid.uuid4().hex[:12]}"

    def dump(name: str) -> dict:
        return write_with_totals(tables(spark, root, name)[0], f"{path}/{name}.parquet")

    def compare(name: str, totals: dict) -> tuple:
        return name, *differing_rows(tables(spark, root, name)[0], spark.read.parquet(f"{path}/{name}.parquet"), totals)

    dumped = run_concurrently([partial(dump, t) for t in TABLES])
    now = F.current_timestamp().cast("timestamp_ntz")
    spark.range(1).select(F.lit(as_of).alias("dump_date"), F.lit(path).alias("path"), now.alias("taken_at")).write.mode("append").parquet(f"{folder}/catalog")
    old = dumps_to_expire(dumps(spark, folder), as_of, KEEP_DAYS)
    old.select("dump_date", "path", now.alias("taken_at")).write.mode("append").parquet(f"{folder}/retired")
    return spark.createDataFrame(run_concurrently([partial(compare, *t) for t in zip(TABLES, dumped)]),
                                 "table_name string, n_rows bigint, n_missing bigint, n_extra bigint")


NIGHTLY_BACKUP_SQL = " UNION ALL ".join(f"SELECT '{t}' table_name, count(*) n_rows, 0::BIGINT n_missing, 0::BIGINT n_extra FROM {t}" for t in TABLES)
