"""Domain building blocks shared by the jobs.

* PO -> PI resolution: a PO stores its PI's *code*, compared trimmed and
  case-folded; when several PIs share a code the lowest pi_id wins.
* Current version of an outbox entry: the mail outbox table is a change log.
* PI and PO headers as one relation keyed by (doc_type, code).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import norm_code
from tradeworks.operators import first_per_group
from tradeworks.sources import load


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


def pi_by_code(pi: DataFrame, *columns: str) -> DataFrame:
    """One PI per normalised code (lowest pi_id), with ``columns``; key column ``__code``."""
    keyed = pi.select(norm_code("pi_code").alias("__code"), "pi_id", *columns) \
              .filter(F.col("__code").isNotNull() & (F.col("__code") != ""))
    return first_per_group(keyed, ["__code"], ["pi_id"], ["pi_id", *columns])


def po_with_matched_pi(po: DataFrame, pi: DataFrame, *pi_columns: str) -> DataFrame:
    """``po`` plus ``matched_pi_id`` and ``pi_columns`` of its PI (NULL when unmatched).

    The PI side is reduced to one row per code before the join, so the join
    never fans out and the PO row count is kept.
    """
    ref = pi_by_code(pi, *pi_columns).withColumnRenamed("pi_id", "matched_pi_id")
    return po.withColumn("__code", norm_code("pi_id")).join(ref, "__code", "left").drop("__code")


def doc_headers(pi: DataFrame, po: DataFrame, *extra: str) -> DataFrame:
    """PI and PO headers as (doc_type, doc_id, doc_code, status, client_id, issue_date, created_at)."""
    def one(df: DataFrame, kind: str, p: str) -> DataFrame:
        return df.select(F.lit(kind).alias("doc_type"), F.col(f"{p}_id").alias("doc_id"),
                         F.col(f"{p}_code").alias("doc_code"), F.col(f"{p}_status").alias("status"),
                         "client_id", F.col(f"{p}_issue_date").alias("issue_date"), "created_at",
                         *[F.col(e.format(p=p)).alias(e.format(p="doc")) for e in extra])
    return one(pi, "PI", "pi").unionByName(one(po, "PO", "po"))


def outbox_status_rank() -> F.Column:
    """Tie-break between versions with equal updated_at and attempts: SENT, then FAILED, then PENDING."""
    s = F.upper(F.trim("status"))
    return F.when(s == "SENT", 3).when(s == "FAILED", 2).when(s == "PENDING", 1).otherwise(0)


OUTBOX_COLUMNS = ("event_type", "status", "document_code", "po_code", "attempts", "max_attempts",
                  "next_attempt_at", "processed_at", "error_message", "created_at", "updated_at")


def current_outbox(outbox: DataFrame) -> DataFrame:
    """Current version of every outbox_id: greatest updated_at, then attempts, then status rank.

    Exact repeats are the same version, so they cannot change the pick; the
    remaining columns only break ties between otherwise equal versions.
    """
    return first_per_group(
        outbox, ["outbox_id"],
        [F.col("updated_at"), F.col("attempts"), outbox_status_rank(),
         F.col("created_at"), F.col("next_attempt_at"), F.col("processed_at"),
         F.col("error_message")],
        list(OUTBOX_COLUMNS), largest=True)


def doc_status_norm(df: DataFrame, column: str, out: str = "status") -> DataFrame:
    return df.withColumn(out, L.doc_status(column))
