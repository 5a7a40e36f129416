"""Approval SLA as a stream-stream join.

Approval requests and their decisions arrive as two event streams.  A
left-outer interval join pairs each request with a decision made within
``sla_hours`` of the request.  Pairs are emitted as soon as they meet;
a request with no such decision is emitted as a breach once the watermark
has passed its deadline, and its state is dropped then, so state stays
bounded by the requests of the last ``sla_hours`` plus the allowed delay.
The newest requests stay in state when the events end, as nothing moves the
watermark on; ``undecided`` reports those.

Event times are cast to TIMESTAMP because watermarks need that type; the
session time zone should be UTC so the cast is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.sources.sinks import write_once

REQUEST_SCHEMA = ("approval_request_id bigint, approval_document_type string, "
                  "approval_document_id string, requested_at timestamp_ntz")
DECISION_SCHEMA = "approval_request_id bigint, decision string, reviewed_at timestamp_ntz"


def sla_join(requests: DataFrame, decisions: DataFrame, sla_hours: int = 48,
             delay: str = "1 hour") -> DataFrame:
    r = requests.select(F.col("approval_request_id").alias("request_id"), "approval_document_type",
                        "approval_document_id", F.col("requested_at").cast("timestamp").alias("requested_at")) \
                .withWatermark("requested_at", delay)
    d = decisions.select(F.col("approval_request_id").alias("decided_id"), "decision",
                         F.col("reviewed_at").cast("timestamp").alias("reviewed_at")) \
                 .withWatermark("reviewed_at", delay)
    cond = (F.col("request_id") == F.col("decided_id")) & \
        (F.col("reviewed_at") >= F.col("requested_at")) & \
        (F.col("reviewed_at") <= F.col("requested_at") + F.expr(f"INTERVAL {int(sla_hours)} HOURS"))
    j = r.join(d, cond, "leftOuter")
    return j.select("request_id", "approval_document_type", "approval_document_id",
                    F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
                    F.col("reviewed_at").cast("timestamp_ntz").alias("reviewed_at"), "decision",
                    F.col("reviewed_at").isNotNull().alias("within_sla"))


def run_sla(spark: SparkSession, requests: DataFrame, decisions: DataFrame, out_dir: str,
            sla_hours: int = 48, delay: str = "1 hour") -> DataFrame:
    """Run the join over everything available; each micro-batch writes its own folder."""
    table = f"{out_dir}/tables/sla"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{table}/batch_id={batch_id}")

    q = sla_join(requests, decisions, sla_hours, delay).writeStream.outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(sink) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(table).drop("batch_id")


def undecided(requests: DataFrame, decisions: DataFrame, reported: DataFrame, sla_hours: int = 48) -> DataFrame:
    """Requests that the stream has not reported yet, in the columns of ``reported``.

    ``requests`` and ``decisions`` are the events so far, read as tables.  By
    the newest of them ``within_sla`` is false where the time for a decision
    has run out, and NULL where it is still open.
    """
    now = F.greatest(requests.select(F.max("requested_at")).scalar(), decisions.select(F.max("reviewed_at")).scalar())
    waiting = requests.withColumnRenamed("approval_request_id", "request_id").join(reported.select("request_id"), "request_id", "left_anti")
    late = now > F.col("requested_at") + F.expr(f"INTERVAL {int(sla_hours)} HOURS")
    return waiting.select("request_id", "approval_document_type", "approval_document_id", "requested_at",
                          F.lit(None).cast("timestamp_ntz").alias("reviewed_at"), F.lit(None).cast("string").alias("decision"),
                          F.when(late, F.lit(False)).alias("within_sla"))
