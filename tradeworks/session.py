"""Where jobs keep their outputs.

Jobs that write tables (repairs, backfills, ingest) put them in a workspace
folder.  On a cluster that folder must be shared storage, so it is taken from
the session: ``spark.checkpoint.dir`` when set, else the SQL warehouse
directory.  Each run gets its own sub-folder unless the caller names one,
which is how a stopped job is restarted in place.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def workspace_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_tradeworks"
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder for one run of ``job``; a fresh one unless ``out_dir`` is given."""
    if out_dir:
        return out_dir.rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/tradeworks/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back: later steps start from files, whatever executors are lost."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: list, parallel: int = 4) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Jobs that touch different tables do not depend on each other; submitting
    them together keeps the cluster busy instead of waiting on each small
    job's tail.  Results come back in task order; the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
