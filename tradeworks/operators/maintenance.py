"""Table maintenance helpers: predicate delete, schema evolution, defaults and update stamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is NULL stay (SQL DELETE semantics)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def evolve(df: DataFrame, target: StructType) -> DataFrame:
    """Add every column of ``target`` that ``df`` lacks, as NULL of the declared type.

    Older table versions read this way line up with the current schema, so
    a job that adds a column (for example a weight snapshot) can run over
    both.
    """
    out = df
    for field in target.fields:
        if field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill NULLs of the given columns with their declared defaults, as an insert would."""
    return df.select(*[F.coalesce(F.col(c), defaults[c]).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])


def touch(df: DataFrame, changed: Column, as_of: Column, column: str = "updated_at") -> DataFrame:
    """Set the modification stamp of changed rows to ``as_of``; other rows keep theirs."""
    return df.withColumn(column, F.when(F.coalesce(changed, F.lit(False)), as_of)
                         .otherwise(F.col(column)))
