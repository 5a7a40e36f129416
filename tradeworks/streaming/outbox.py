"""Mail outbox as a stream: current state per outbox entry, kept across restarts.

The outbox table is a change log (one row per captured version of a queue
row).  The stream de-duplicates exact repeats, folds every version of an
``outbox_id`` into one state row with a streaming aggregation (state lives
in the state store and is restored from the checkpoint on restart), and
emits the changed keys of each micro-batch in update mode.

The sink merges each micro-batch's changed rows into a parted table with one
row per key and rewrites only the parts that hold changed keys.  A micro-batch
replayed after a failure finds its version and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.operators import first_per_group
from tradeworks.sources.parts import PartedTable
from tradeworks.sources.sinks import write_once

PAYLOAD = ("event_type", "status", "document_code", "po_code", "attempts", "max_attempts",
           "next_attempt_at", "processed_at", "error_message", "created_at", "updated_at")


def status_rank(status: Column | str = "status") -> Column:
    """Between versions with equal updated_at and attempts: SENT, then FAILED, then PENDING."""
    s = F.upper(F.trim(F.col(status) if isinstance(status, str) else status))
    return F.when(s == "SENT", 3).when(s == "FAILED", 2).when(s == "PENDING", 1).otherwise(0)


def version_order() -> list[Column]:
    """Order of versions of one outbox entry, oldest first; the last is the current one."""
    return [F.col("updated_at"), F.col("attempts"), status_rank(), F.col("created_at"),
            F.col("next_attempt_at"), F.col("processed_at"), F.col("error_message")]


def state_aggregates() -> list[Column]:
    """Aggregates folding the distinct versions of one outbox_id into its state.

    All are max/count over structs, so they work as batch aggregates and as
    streaming aggregates alike, and a late (older) version cannot replace
    the current one.
    """
    order = version_order()
    current = F.max(F.struct(*[o.alias(f"__k{i}") for i, o in enumerate(order)],
                             *[F.col(c) for c in PAYLOAD])).alias("__cur")
    err_key = F.when(F.col("error_message").isNotNull(),
                     F.struct(*[o.alias(f"__k{i}") for i, o in enumerate(order)]))
    last_error = F.max(F.struct(err_key.alias("__k"), F.col("error_message"))).alias("__err")
    return [current, F.count(F.lit(1)).alias("n_versions"), last_error]


def state_columns(agg: DataFrame) -> DataFrame:
    """Flatten the folded state into the current-state outbox row."""
    def cur(c: str) -> Column:
        return F.col(f"__cur.{c}")
    status = F.upper(F.trim(cur("status")))
    state = F.when(status == "SENT", "sent") \
             .when((status == "FAILED") | (cur("attempts") >= cur("max_attempts")), "failed") \
             .otherwise("open")
    return agg.select("outbox_id", *[cur(c).alias(c) for c in PAYLOAD if c != "status"],
                      status.alias("status"), state.alias("state"),
                      F.col("n_versions").cast("bigint").alias("n_versions"),
                      F.col("__err.error_message").alias("last_error"))


def fold_versions(outbox: DataFrame) -> DataFrame:
    """Current state per outbox_id of a batch or streaming change log (exact repeats once)."""
    return state_columns(outbox.dropDuplicates().groupBy("outbox_id").agg(*state_aggregates()))


#: Ids in one part of a table that is keyed by an id.  New mails and documents have the highest ids, so a small batch touches few parts.
PART_IDS = 100_000


def state_table(spark: SparkSession, table_dir: str, key: str) -> PartedTable:
    """Parted table with one row per ``key``: an id, by ranges of ids (null with the negative ones), or an hour, by year."""
    part = F.coalesce(F.floor(F.col(key) / PART_IDS), F.lit(-1)) if key.endswith("_id") else F.year(key)
    return PartedTable(spark, table_dir, part)


def merge_sink(table_dir: str, key: str):
    """foreachBatch function merging each micro-batch's rows into the table that the one before left."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = state_table(spark, f"{table_dir}/state", key)
        # The batch is read once only: reading it again would run its stateful operators again.
        write_once(batch, f"{table_dir}/changes/batch_id={batch_id}")
        changes = spark.read.schema(batch.schema).parquet(f"{table_dir}/changes/batch_id={batch_id}")
        parts = table.touched(changes)
        both = table.read(batch.schema, parts).withColumn("__changed", F.lit(0)).unionByName(changes.withColumn("__changed", F.lit(1)))
        merged = first_per_group(both, [key], ["__changed"], [c for c in batch.columns if c != key], largest=True)
        table.replace(merged.select(*batch.columns), parts, batch_id)
    return write


def run_to_table(stream: DataFrame, table_dir: str, checkpoint: str, key: str) -> DataFrame:
    """Run a streaming query over everything available now and return its table with one row per ``key``."""
    stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(merge_sink(table_dir, key)).trigger(availableNow=True).start().awaitTermination()
    return state_table(stream.sparkSession, f"{table_dir}/state", key).read(stream.schema)
