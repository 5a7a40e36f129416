"""Notification feed as a stream, enriched with recipients by a stream-static join.

Approval requests and collections are read as streams; the same filters as
the batch feed pick pending requests and paid collections, and a
stream-static join adds the recipient's name and team from the staff
directory (a small, slowly changing table read per micro-batch).  Each
micro-batch writes its own replay-safe folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.sources.sinks import write_once

from tradeworks.plans.alerts import feed
from tradeworks.plans.staff import directory
from tradeworks.session import run_dir
from tradeworks.sources import read_stream


def notification_stream(approvals: DataFrame, collections: DataFrame, staff: DataFrame) -> DataFrame:
    recipients = staff.select(F.col("staff_id").alias("recipient_id"),
                              F.col("name").alias("recipient_name"), "team_id")
    return feed(approvals, collections).join(recipients, "recipient_id", "left")


def run_notifications(spark: SparkSession, approvals: DataFrame, collections: DataFrame,
                      staff: DataFrame, out_dir: str) -> DataFrame:
    table = f"{out_dir}/tables/notifications"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{table}/batch_id={batch_id}")

    q = notification_stream(approvals, collections, staff).writeStream.outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(sink) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(table).drop("batch_id")


def notification_feed_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The notification feed computed by a stream over both tables, with recipient names."""
    run = run_dir(spark, "notification_stream", out_dir)
    return run_notifications(spark, read_stream(spark, root, "approval_requests"),
                             read_stream(spark, root, "collections"), directory(spark, root), run)
