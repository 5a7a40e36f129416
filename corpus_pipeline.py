"""Prepares a corpus for training in five stages, each working on what the one before kept.

``run(spark, root)`` reads ``documents`` under ``root`` (with ``labels`` and
``benchmark`` beside it), writes the result of every stage as Parquet to
shared storage and returns the packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.llm import decontaminate, jobs, near_dedup, packing, pii, toxicity
from tradeworks.llm.shared import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows without doc_id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the classifier scores under one half."""
    scored = toxicity.score_toxicity(docs, jobs.toxicity_model(spark, root), "toxicity_score")
    return scored.filter("toxicity_score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each repeated document."""
    groups = stored(near_dedup.near_duplicates(docs), "groups")
    kept = _without(docs, groups.filter("NOT kept"))
    repeated = groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    return _without(kept, repeated).unionByName(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    return _without(docs, stored(decontaminate.benchmark_matches(docs, jobs.table(spark, root, "benchmark")), "leaks"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind; the length column follows."""
    clean = docs.withColumn("text", pii.redact("text", pii.fit_personal_data(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return packing.pack(jobs.packing_input(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
