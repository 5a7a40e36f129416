"""Late outbox rows as a stream: rows that arrive after a newer version of their entry.

Arrival order is the file commit time, the file path and the row position in
the file (``_metadata``), available on the streaming file source as on a
batch read.  A parted table keeps the newest updated_at seen so far of every
outbox_id.  Each micro-batch reads the parts that hold its entries and takes an
entry's rows in arrival order; a row older than the newest version seen before
it is late.  Late rows go to their own table so they can be reported or replayed
apart from the on-time ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.sources.sinks import write_once
from tradeworks.streaming.outbox import state_table

ARRIVAL = ("file_time", "file_path", "arrival_row")


def _arrivals(log: DataFrame) -> DataFrame:
    return log.select(
        "outbox_id", F.upper(F.trim("status")).alias("status"), "attempts", "updated_at",
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("arrival_row"))


def late_rows(arrived: DataFrame, newest: DataFrame) -> DataFrame:
    """Late rows among those that arrived, given the ``newest`` updated_at of entries seen before."""
    # What was seen before has no arrival and so comes first.
    before = Window.partitionBy("outbox_id").orderBy(*[F.col(c).asc_nulls_first() for c in ARRIVAL]) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    rows = arrived.unionByName(newest, allowMissingColumns=True).withColumn("newest_seen", F.max("updated_at").over(before))
    return rows.filter(F.col("arrival_row").isNotNull() & (F.col("updated_at") < F.col("newest_seen"))) \
        .select("outbox_id", "arrival_row", "updated_at", "newest_seen", "status", "attempts",
                F.timestamp_diff("MICROSECOND", "updated_at", "newest_seen").alias("late_by_us"))


def run_late_rows(spark: SparkSession, log: DataFrame, out_dir: str) -> DataFrame:
    table = f"{out_dir}/tables/late_rows"

    def sink(batch: DataFrame, batch_id: int) -> None:
        seen = state_table(batch.sparkSession, f"{out_dir}/tables/newest_versions", "outbox_id")
        versions = batch.select("outbox_id", "updated_at")
        parts = seen.touched(versions)
        newest = seen.read(versions.schema, parts)
        # Late rows first: once the newest versions are replaced, those from before the batch aren't read any more.
        write_once(late_rows(batch, newest), f"{table}/batch_id={batch_id}")
        seen.replace(newest.unionByName(versions).groupBy("outbox_id").agg(F.max("updated_at").alias("updated_at")), parts, batch_id)

    q = _arrivals(log).writeStream.outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/checkpoint").foreachBatch(sink) \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(table).drop("batch_id")
