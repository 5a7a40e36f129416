"""Forecasts learned from past documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.plans.common import tables
from tradeworks.session import written

#: Past payments for which a client's own median counts as much as that of all clients; None: it never counts.
STRENGTHS = (None, 3, 10, 30, 100)
#: Days at the end of the past on which the strengths are tried.
TRIAL_DAYS = 180


def payments_until(collections: DataFrame, day: dt.date) -> DataFrame:
    """Paid collections (client_id, issued, days) with a plausible completion date up to ``day``."""
    done, issued = F.col("collection_completed_date"), F.col("collection_issue_date")
    return collections.filter(L.is_paid("collection_status") & (done <= day) & (done >= issued)) \
        .select("client_id", issued.alias("issued"), F.datediff(done, issued).cast("double").alias("days"))


def expected_days(rows: DataFrame, known: DataFrame, usual: float, strength: int | None) -> DataFrame:
    """Add ``expected_days``: the client's median of ``known``, drawn towards ``usual`` where it rests on few payments."""
    if strength is None:
        return rows.withColumn("expected_days", F.lit(usual))
    own = known.groupBy("client_id").agg(F.median("days").alias("__own"), F.count(F.lit(1)).alias("__n"))
    weight = F.col("__n") / (F.col("__n") + strength)
    return rows.join(own, "client_id", "left") \
        .withColumn("expected_days", F.coalesce(weight * F.col("__own") + (1 - weight) * usual, F.lit(usual))).drop("__own", "__n")


def best_strength(known: DataFrame, last_day: dt.date) -> int | None:
    """The strength that would have forecast the latest payments best from those known before them."""
    start = last_day - dt.timedelta(TRIAL_DAYS)
    earlier = known.filter(F.date_add("issued", F.col("days").cast("int")) <= start)
    trial = known.filter(F.col("issued") > start)
    usual = earlier.agg(F.median("days")).first()[0]
    if usual is None:
        return None
    errors = []
    for strength in STRENGTHS:
        error = expected_days(trial, earlier, usual, strength).agg(F.avg(F.abs(F.col("expected_days") - F.col("days")))).first()[0]
        errors.append(float("inf") if error is None else error)
    return STRENGTHS[errors.index(min(errors))]


def payment_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Days from issue to payment to expect for collections issued after ``cutoff``, learned from payments up to it.

    Without any payment to learn from there are no rows.
    """
    (collections,) = tables(spark, root, "collections")
    known = written(payments_until(collections, cutoff), "known_payments")
    usual = known.agg(F.median("days")).first()[0]
    new = collections.filter(F.col("collection_issue_date") > cutoff).select("collection_id", "client_id")
    if usual is None:
        return new.limit(0).select("collection_id", F.lit(0.0).alias("expected_days"))
    return expected_days(new, known, usual, best_strength(known, cutoff)).select("collection_id", "expected_days")
