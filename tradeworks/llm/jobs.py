"""The corpus operators applied to the tables of a corpus folder.

Every job takes the session and the folder that holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings`` as
``<name>.parquet`` and returns its whole result.  Jobs that count or write
tokens read the tokenizer from the folder in the environment variable
TOKENIZER_DIR unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.llm import (alignment, decontaminate, embedding_dedup, license_scan, near_dedup, packing, pii,
                            secret_scan, token_counts, token_files, toxicity, url_filter)
from tradeworks.session import run_dir

#: Tokens from which a document doesn't fit a context window.
CONTEXT_TOKENS = 4_096


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each is kept."""
    return near_dedup.near_duplicates(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page; a page is good when its document is labelled of quality and not toxic."""
    good = ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good")
    return url_filter.judge_urls(table(spark, root, "pages"),
                                 table(spark, root, "labels").select(F.col("doc_id").alias("page_id"), good))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of all documents whose labels no model is fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """Classifier fitted on labelled documents that aren't held out."""
    labels = table(spark, root, "labels").filter(F.col("toxic").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # More rows than the model takes, as some have no text or a very long one; the number bounds the broadcast.
    drawn = labels.orderBy(F.xxhash64("doc_id")).limit(2 * toxicity.SAMPLE_ROWS)
    return toxicity.fit_toxicity(table(spark, root, "documents").select("doc_id", "text")
                                 .join(F.broadcast(drawn), "doc_id").select("text", "toxic"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic."""
    scored = toxicity.score_toxicity(table(spark, root, "documents").select("doc_id", "text"), toxicity_model(spark, root))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score") \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context window."""
    counted = token_counts.token_counts(table(spark, root, "documents").select("doc_id", "text"),
                                        _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens") \
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into sequences of bytes; exact copies never share one."""
    return packing.pack(packing_input(table(spark, root, "documents")))


def packing_input(documents: DataFrame) -> DataFrame:
    """Lengths in UTF-8 bytes, and equal texts as clusters."""
    return documents.select("doc_id", F.octet_length("text").alias("length"), "source", F.xxhash64("text").alias("cluster"))


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as compressed token files and read their positions and check-sums back."""
    path, model = run_dir(spark, "corpus/token_files"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    token_files.write_token_files(table(spark, root, "documents"), model, path)
    return token_files.read_token_files(spark, path, model)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices of every document."""
    return license_scan.license_notices(table(spark, root, "documents"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings, and which vector of each is kept."""
    return embedding_dedup.similar_vectors(table(spark, root, "embeddings"))


def _listed(kinds: tuple[str, ...], spans: str) -> F.Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _count(spans: str, kind: int) -> F.Column:
    """How many spans are of a kind."""
    # The lambda must take one argument: Spark would pass the span's position as a second one, even over a default.
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def _span_digests(found: DataFrame, kinds: tuple[str, ...], counted: int) -> DataFrame:
    """Per document the number of pattern spans of the first ``counted`` kinds, a digest of these spans, and all spans."""
    counts = [_count("found.base", k).alias(f"n_{kind}") for k, kind in enumerate(kinds[:counted])]
    return found.select("doc_id", *counts, F.sha2(_listed(kinds, "found.base"), 256).alias("base_sha256"),
                        _listed(kinds, "found.spans").alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts by pattern, a digest of the pattern spans, and all spans."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", pii.personal_data("text", pii.fit_personal_data(documents)).alias("found"))
    return _span_digests(found, pii.KINDS, 4)


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets: counts by pattern, a digest of the pattern spans, and all spans."""
    found = table(spark, root, "documents").select("doc_id", secret_scan.secrets("text").alias("found"))
    return _span_digests(found, secret_scan.KINDS, 3)


def token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens align under a byte-level and a piece tokenizer."""
    return alignment.token_alignment(table(spark, root, "documents"), _tokenizer(tokenizer_dir, "byte_bpe_50k.json"),
                                     _tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
