"""Parquet sinks: table writes, backups taken before a repair, and restores.

Parquet tables have no MERGE, so a repair writes each changed table as a new
table in the run folder and never overwrites a path it is reading.  Writes
never remove anything: tables are written with mode ``errorifexists``,
backups with mode ``ignore`` (the first backup is kept, so a rerun cannot
replace the pre-repair copy with repaired rows), and micro-batch outputs are
written once per batch id (a replayed batch whose output was committed is
skipped).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed (its job-commit marker exists)."""
    try:
        spark.read.text(f"{path.rstrip('/')}/_SUCCESS").isEmpty()
        return True
    except AnalysisException:
        return False


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` unless a completed write is already there.

    Used for micro-batch outputs keyed by batch id: a batch replayed after a
    failure finds its committed output and adds nothing; a batch whose
    earlier attempt failed before commit left no data files, so appending
    writes it exactly once.
    """
    if not committed(df.sparkSession, path):
        df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def backup(df: DataFrame, path: str, columns: Sequence[str] | None = None,
           where: Column | None = None) -> None:
    """Write a backup copy once; an existing backup at ``path`` is left as it is."""
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    df.write.mode("ignore").parquet(path)


def restore_columns(current: DataFrame, saved: DataFrame, key: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """Put back ``columns`` from ``saved`` on rows whose key is in the backup.

    Rows absent from the backup keep their current values; the row count and
    column order of ``current`` are unchanged.
    """
    key = list(key)
    renamed = saved.select(*key, *[F.col(c).alias(f"__saved_{c}") for c in columns]) \
                   .withColumn("__in_backup", F.lit(True))
    joined = current.join(renamed, on=key, how="left")
    out = [F.when(F.col("__in_backup"), F.col(f"__saved_{c}")).otherwise(F.col(c)).alias(c)
           if c in columns else F.col(c) for c in current.columns]
    return joined.select(*out)
