"""Order-dependent operators that stay parallel when one group is huge.

A plain ``row_number()`` or running ``sum()`` over ``Window.partitionBy(g)``
sends every row of a group to one task.  When one client or one document
year holds a third of the data, that task is the whole job.  These operators
split the work: rows are range-partitioned on the full sort key, each task
numbers or sums its own slice, and a small table of per-slice totals gives
each slice its offset.  Spark draws new range limits whenever it runs a range
partitioning again, so the numbered slices are stored once and read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeworks.session import run_dir


def sequence_numbers(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                     name: str = "seq", num_slices: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, 3 ... within each group, following ``order_cols``.

    Gap-free and deterministic when ``order_cols`` is unique within a group.
    Range partitioning spreads one large group over many tasks; the offsets
    table has one row per (slice, group) that a slice touches, so it is at
    most slices + groups rows.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    sort_key = group_cols + order_cols
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *sort_key).sortWithinPartitions(*sort_key)
    tagged = ranged.withColumn("__slice", F.spark_partition_id()) \
                   .withColumn("__row", F.monotonically_increasing_id())
    path = run_dir(df.sparkSession, "numbered_slices")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    per_slice = tagged.groupBy("__slice", *group_cols) \
                      .agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    before = Window.partitionBy(*group_cols).orderBy("__slice") \
                   .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    joined = tagged.join(offsets.select(F.col("__slice").alias("__s2"), *[
        F.col(g).alias(f"__g_{g}") for g in group_cols], "__before", "__first"),
        [tagged["__slice"] == F.col("__s2")] + [tagged[g].eqNullSafe(F.col(f"__g_{g}"))
                                                  for g in group_cols])
    seq = F.col("__before") + (F.col("__row") - F.col("__first")) + F.lit(1)
    return joined.select(*[tagged[c] for c in df.columns], seq.cast("bigint").alias(name))


def running_sums(df: DataFrame, group_cols: Sequence[str], bucket_col: str,
                 order_cols: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """Running sums within each group in (bucket, order) order, up to and including the row.

    ``bucket_col`` (for example the issue date) is the leading sort key.  The
    detail window only spans one (group, bucket); the sums of earlier buckets
    come from a per-(group, bucket) aggregate whose own window has one row per
    bucket, so a hot group is still split by bucket.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keyed = df.select("*", *[v.alias(f"__v_{k}") for k, v in values.items()])
    in_bucket = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols) \
                      .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    detail = keyed.select("*", *[F.sum(f"__v_{k}").over(in_bucket).alias(f"__in_{k}")
                                 for k in values])
    totals = keyed.groupBy(*group_cols, bucket_col) \
                  .agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
    earlier = Window.partitionBy(*group_cols).orderBy(bucket_col) \
                    .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(g).alias(f"__g_{g}") for g in group_cols + [bucket_col]],
                            *[F.sum(f"__t_{k}").over(earlier).alias(f"__b_{k}") for k in values])
    cond = [detail[g].eqNullSafe(F.col(f"__g_{g}")) for g in group_cols + [bucket_col]]
    joined = detail.join(offsets, cond, "left")
    out = []
    for k, v in values.items():
        zero = F.lit(0).cast(detail.schema[f"__in_{k}"].dataType)
        out.append((F.coalesce(F.col(f"__b_{k}"), zero) + F.col(f"__in_{k}")).alias(k))
    return joined.select(*[detail[c] for c in df.columns], *out)
