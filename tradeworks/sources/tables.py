"""Read the trade tables with their declared schemas.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads always pass the declared schema, so Parquet column pruning and filter
pushdown apply and dirty files cannot change a column's type.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tradeworks.sources.schemas import TABLES, schema


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(schema(name)).parquet(table_path(root, name))


def load_all(spark: SparkSession, root: str,
             names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
    return {n: load(spark, root, n) for n in names}


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table: each Parquet file under its path becomes micro-batch input.

    The path is given as a one-name glob so the file source accepts both a
    single ``name.parquet`` file and a ``name.parquet/`` folder of part files.
    """
    reader = spark.readStream.schema(schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")
