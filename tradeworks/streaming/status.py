"""Validate a stream of document status events against the lifecycle.

Events are (doc_id, step, status, at): ``step`` is the event's position in
the document's history.  A parted table with one row per document keeps the
last *accepted* status and the highest step seen.  Per micro-batch and
document the events are ordered by step; each is

* accepted when it follows the state machine from the last accepted status
  (the first event of a document must be ``draft``);
* set aside as ``illegal_step``, ``must_start_draft`` or ``unknown_status``
  otherwise, leaving the accepted status unchanged;
* set aside as ``late_or_repeat`` when its step is not after the highest
  step already seen (it arrived after a later event of the document).

A micro-batch reads and replaces only the parts of that table that hold its
documents, and each version of it belongs to one micro-batch, so a restart
continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeworks.functions import labels as L
from tradeworks.functions.common import json_objects
from tradeworks.sources.sinks import write_once
from tradeworks.streaming.outbox import state_table

HISTORY = "struct<status:string,at:string>"
EVENT_SCHEMA = "doc_id bigint, step int, status_raw string, to_status string, at string"
OUTPUT_SCHEMA = ("doc_id bigint, step int, from_status string, to_status string, at string, "
                 "legal boolean, reason string")
STATE_SCHEMA = "doc_id bigint, last_status string, last_step int"
ALLOWED = frozenset(L.ALLOWED_STEPS)


def status_events(po: DataFrame) -> DataFrame:
    """Status events of every PO from its revision history (unparsable histories give none)."""
    h = po.filter(F.json_array_length("po_revision_history").isNotNull()).select(
        F.col("po_id").alias("doc_id"),
        F.posexplode(json_objects("po_revision_history", HISTORY)).alias("__pos", "__e"))
    return h.select("doc_id", (F.col("__pos") + 1).cast("int").alias("step"),
                    F.col("__e.status").alias("status_raw"),
                    L.doc_status(F.col("__e.status")).alias("to_status"),
                    F.col("__e.at").alias("at"))


def assess(events: pd.DataFrame, last_status: str | None, last_step: int
          ) -> tuple[pd.DataFrame, str | None, int]:
    """Assess events (any order), one document after the other; return rows and the last document's new state.

    The state given is the first document's.  The others start from ``known_status`` and
    ``known_step`` of their rows, or anew without these columns.
    """
    events = events.sort_values(["doc_id", "step"], kind="stable")
    known = zip(events["known_status"], events["known_step"]) if "known_step" in events else repeat((None, 0))
    rows, doc = [], events["doc_id"].iloc[0]
    for doc_id, step, to, state in zip(events["doc_id"], events["step"], events["to_status"], known):
        if doc_id != doc:
            doc, (last_status, last_step) = doc_id, state
        frm = last_status
        if step <= last_step:
            reason = "late_or_repeat"
        elif not isinstance(to, str):
            reason = "unknown_status"
        elif last_status is None:
            reason = None if to == "draft" else "must_start_draft"
        else:
            reason = None if (last_status, to) in ALLOWED else "illegal_step"
        last_step = max(last_step, step)
        if reason is None:
            last_status = to
        rows.append((frm, reason is None, reason))
    out = events[["doc_id", "step", "to_status", "at"]].reset_index(drop=True)
    out[["from_status", "legal", "reason"]] = pd.DataFrame(rows, dtype="object")
    return out[["doc_id", "step", "from_status", "to_status", "at", "legal", "reason"]], last_status, last_step


def _validate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Assess events sorted by document and step; a document may go on in the next batch."""
    doc = last_status = last_step = None
    for events in batches:
        if len(events):
            first = events.iloc[0]
            if first["doc_id"] != doc:
                last_status, last_step = first["known_status"], first["known_step"]
            out, last_status, last_step = assess(events, last_status, last_step)
            doc = events["doc_id"].iloc[-1]
            yield out


def validate(events: DataFrame, states: DataFrame) -> DataFrame:
    """Assess events given the ``states`` of documents seen before.

    Many documents share a task and a call, as a call for each would take far longer than the assessment.
    """
    document = Window.partitionBy("doc_id")
    rows = events.select("doc_id", "step", "to_status", "at").unionByName(states, allowMissingColumns=True).repartition("doc_id") \
        .withColumn("known_status", F.max("last_status").over(document)) \
        .withColumn("known_step", F.coalesce(F.max("last_step").over(document), F.lit(0)))
    return rows.filter(F.col("step").isNotNull()).drop("last_status", "last_step") \
        .sortWithinPartitions("doc_id", "step", "to_status", "at").mapInPandas(_validate, OUTPUT_SCHEMA)


def new_states(states: DataFrame, checked: DataFrame) -> DataFrame:
    """States after the ``checked`` events; an accepted event is always later than those accepted before it."""
    before = states.select("doc_id", F.col("last_status").alias("status"), F.lit(0).alias("accepted"), F.col("last_step").alias("step"))
    after = checked.select("doc_id", F.col("to_status").alias("status"), F.when(F.col("legal"), F.col("step")).alias("accepted"), "step")
    return before.unionByName(after).groupBy("doc_id").agg(
        F.max_by("status", "accepted").alias("last_status"), F.max("step").alias("last_step"))


def run_validation(spark: SparkSession, events: DataFrame, out_dir: str) -> DataFrame:
    """Run the validator over all available events; accepted and set-aside rows land in
    one table (``legal`` tells them apart), one replay-safe folder per micro-batch."""
    table = f"{out_dir}/tables/status_events"

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = state_table(batch.sparkSession, f"{out_dir}/tables/document_states", "doc_id")
        parts = kept.touched(batch)
        states = kept.read(STATE_SCHEMA, parts)
        # Events first: once the states are replaced, those from before the batch aren't read any more.
        write_once(validate(batch, states), f"{table}/batch_id={batch_id}")
        checked = batch.sparkSession.read.schema(OUTPUT_SCHEMA).parquet(f"{table}/batch_id={batch_id}")
        kept.replace(new_states(states, checked), parts, batch_id)

    q = events.writeStream.outputMode("append") \
        .option("checkpointLocation", f"{out_dir}/checkpoint") \
        .foreachBatch(sink).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.parquet(table)
