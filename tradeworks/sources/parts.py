"""Tables in parts, of which a change writes only those that it touches.

Parquet files can't be changed in place, so a table that grows by small changes
would be written anew each time.  A parted table keeps its rows by the value of
a part column and notes which version holds each part:

* ``rows/<folder>/__part=P`` has the rows of part P as one version wrote them;
* ``parts/version=N`` lists every part with the folder that holds it.

A version counts once its list is written, which happens last; each attempt
writes to a folder of its own.  So earlier versions stay readable, a writer that
stopped halfway left nothing that counts, and writing a version again adds
nothing.  No file is ever changed or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeworks.sources.sinks import committed, write_once

PARTS = "part long, folder string"


class PartedTable:
    """The table under ``path``; ``part`` gives each row's part as an integer and must follow from the row's key."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part

    def versions(self) -> list[int]:
        """Versions that count, oldest first."""
        try:
            found = self.spark.read.schema(PARTS + ", version long").parquet(f"{self.path}/parts").select("version").distinct().collect()
        except AnalysisException:  # nothing has been written yet
            return []
        return sorted(r["version"] for r in found if committed(self.spark, f"{self.path}/parts/version={r['version']}"))

    def folders(self, version: int | None = None) -> dict[int, str]:
        """Which folder holds each part, as of ``version`` (default: the newest); one entry for each part."""
        version = max(self.versions(), default=None) if version is None else version
        if version is None:
            return {}
        return {r["part"]: r["folder"] for r in self.spark.read.schema(PARTS).parquet(f"{self.path}/parts/version={version}").collect()}

    def read(self, schema, parts: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
        """Rows of ``parts`` (default: all); only their files are read."""
        held = self.folders(version)
        chosen = held if parts is None else held.keys() & set(parts)
        paths = [f"{self.path}/rows/{held[p]}/__part={p}" for p in sorted(chosen)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` belong to."""
        return [r["part"] for r in rows.select(self.part.cast("long").alias("part")).distinct().collect()]

    def replace(self, rows: DataFrame, parts: Iterable[int], version: int) -> None:
        """Make ``rows`` the whole content of ``parts`` and leave all other parts as they are."""
        if committed(self.spark, f"{self.path}/parts/version={version}"):
            return
        parts = set(parts)
        held = {p: f for p, f in self.folders().items() if p not in parts}
        folder = f"{version}-{uuid.uuid4().hex[:8]}"
        # One task writes each part, or several where it is large.
        rows.withColumn("__part", self.part.cast("long")).hint("rebalance", "__part").write.partitionBy("__part").parquet(f"{self.path}/rows/{folder}")
        filled = self.spark.read.schema("__part long").parquet(f"{self.path}/rows/{folder}").distinct().collect()  # folder names only
        write_once(self.spark.createDataFrame([*held.items(), *((r["__part"], folder) for r in filled)], PARTS).coalesce(1),
                   f"{self.path}/parts/version={version}")
