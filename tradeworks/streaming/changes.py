"""Carry PI and PO header edits from a change feed to child documents.

A change is (change_id, doc_type, doc_id, field, new_value, changed_at) with
field one of client_name, client_address, country, currency_code,
buyer_name.  A PI change flows to the POs that reference the PI's code; a PO
change flows to its commercial invoices and packing lists.  Every change
also yields one revision row with the header's old and new value.

Each micro-batch is handled by ``foreachBatch`` as ordinary batch joins;
child updates and revision rows are written once to their own
``batch_id=N`` folders, so a replayed micro-batch cannot add anything twice.  The current child values are the newest change per
(child, field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.operators import first_per_group
from tradeworks.plans.common import po_with_matched_pi
from tradeworks.sources.sinks import write_once

FIELDS = ("client_name", "client_address", "country", "currency_code", "buyer_name")
# child column receiving each header field
CI_COLUMN = {"client_name": "ci_client_name", "client_address": "ci_client_address",
             "country": "ci_country", "currency_code": "ci_currency_code", "buyer_name": "ci_buyer"}
PL_COLUMN = {"client_name": "pl_client_name", "client_address": "pl_client_address",
             "country": "pl_country", "buyer_name": "pl_buyer"}
PO_COLUMN = {f: f"po_{f}" for f in FIELDS}
PI_COLUMN = {f: f"pi_{f}" for f in FIELDS}


def _old_values(changes: DataFrame, headers: DataFrame, kind: str, p: str) -> DataFrame:
    """Header value before the change, looked up for the changed field only."""
    cols = {f: F.col(f"{p}_{f}") for f in FIELDS}
    melted = headers.select(F.col(f"{p}_id").alias("doc_id"), F.explode(F.map_from_arrays(
        F.array(*[F.lit(f) for f in FIELDS]), F.array(*cols.values()))).alias("field", "old_value"))
    return changes.filter(F.col("doc_type") == kind).join(melted, ["doc_id", "field"], "left")


def propagate(changes: DataFrame, pi: DataFrame, po: DataFrame, ci: DataFrame,
              pl: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(child updates, revision rows) for one batch of changes.

    Child updates are (child_type, child_id, column, value, change_id, changed_at).
    """
    ch = changes.filter(F.col("field").isin(*FIELDS))
    po_link = po_with_matched_pi(po.select("po_id", "pi_id"), pi).select(
        F.col("matched_pi_id").alias("doc_id"), F.col("po_id").alias("child_id")) \
        .filter(F.col("doc_id").isNotNull())
    kids = [
        ch.filter(F.col("doc_type") == "PI").join(po_link, "doc_id").select(
            F.lit("PO").alias("child_type"), "child_id",
            F.element_at(F.create_map(*[F.lit(x) for kv in PO_COLUMN.items() for x in kv]),
                         F.col("field")).alias("column"), "new_value", "change_id", "changed_at"),
    ]
    for kind, child, mapping, p in (("CI", ci, CI_COLUMN, "ci"), ("PL", pl, PL_COLUMN, "pl")):
        link = child.select(F.col("po_id").alias("doc_id"), F.col(f"{p}_id").alias("child_id"))
        kids.append(ch.filter((F.col("doc_type") == "PO") & F.col("field").isin(*mapping))
                    .join(link, "doc_id").select(
                        F.lit(kind).alias("child_type"), "child_id",
                        F.element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]),
                                     F.col("field")).alias("column"),
                        "new_value", "change_id", "changed_at"))
    updates = kids[0].unionByName(kids[1]).unionByName(kids[2]) \
                     .withColumnRenamed("new_value", "value")
    n_kids = updates.groupBy("change_id").agg(F.count(F.lit(1)).alias("n_children"))
    revisions = _old_values(ch, pi, "PI", "pi").unionByName(_old_values(ch, po, "PO", "po")) \
        .join(n_kids, "change_id", "left").select(
            "change_id", "doc_type", "doc_id", "field", "old_value", "new_value", "changed_at",
            F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"))
    return updates, revisions


def run_propagation(spark: SparkSession, feed: DataFrame, pi: DataFrame, po: DataFrame,
                    ci: DataFrame, pl: DataFrame, out_dir: str) -> DataFrame:
    """Run the change feed to completion; return all revision rows written."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        updates, revisions = propagate(batch, pi, po, ci, pl)
        write_once(updates, f"{out_dir}/tables/child_updates/batch_id={batch_id}")
        write_once(revisions, f"{out_dir}/tables/revisions/batch_id={batch_id}")

    q = feed.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint") \
        .foreachBatch(sink).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(f"{out_dir}/tables/revisions")


def current_child_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest propagated value per (child, column)."""
    u = spark.read.parquet(f"{out_dir}/tables/child_updates")
    return first_per_group(u, ["child_type", "child_id", "column"], ["changed_at", "change_id"],
                           ["value", "change_id", "changed_at"], largest=True)
