"""Invariants of the generic operators on small frames built here (with odd rows)."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradeworks.operators import (first_per_group, replace_children, running_sums, sequence_numbers,
                                  src, update_from, upsert)


def test_first_per_group_picks_lowest_and_highest(spark):
    df = spark.createDataFrame(
        [(1, 3, "c"), (1, 1, "a"), (1, 2, "b"), (2, 5, "x"), (None, 9, "n")], "k int, o int, v string")
    low = {r.k: r.v for r in first_per_group(df, ["k"], ["o"], ["v"]).collect()}
    high = {r.k: r.v for r in first_per_group(df, ["k"], ["o"], ["v"], largest=True).collect()}
    assert low == {1: "a", 2: "x", None: "n"}
    assert high == {1: "c", 2: "x", None: "n"}


def test_update_from_keeps_rows_and_gates_on_old_values(spark):
    target = spark.createDataFrame([(1, 10, None), (2, 20, "set"), (3, None, None), (None, 5, None)],
                                   "k int, fk int, v string")
    source = spark.createDataFrame([(10, "from10"), (20, "from20")], "fk int, name string")
    out = update_from(target, source, ["fk"], {"v": src("name")}, gate=F.col("v").isNull())
    rows = {r.k: r.v for r in out.collect()}
    assert out.count() == 4 and out.columns == target.columns
    assert rows == {1: "from10", 2: "set", 3: None, None: None}
    again = update_from(out, source, ["fk"], {"v": src("name")}, gate=F.col("v").isNull())
    assert sorted(again.collect(), key=str) == sorted(out.collect(), key=str)


def test_upsert_inserts_updates_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], "id int, name string, x double")
    changes = spark.createDataFrame([(2, "B"), (3, "C")], "id int, name string")
    out = {r.id: (r.name, r.x, r["__action"]) for r in upsert(target, changes, ["id"]).collect()}
    assert out == {1: ("a", 1.0, "keep"), 2: ("B", 2.0, "update"), 3: ("C", None, "insert")}


def test_replace_children_replaces_whole_sets_only(spark):
    kids = spark.createDataFrame([(1, 11), (1, 12), (2, 21), (3, 31)], "p int, c int")
    new = spark.createDataFrame([(1, 13)], "p int, c int")
    emptied = spark.createDataFrame([(1,), (3,)], "p int")
    out = sorted((r.p, r.c) for r in replace_children(kids, new, "p", emptied).collect())
    assert out == [(1, 13), (2, 21)]


def test_sequence_numbers_are_gap_free_with_a_hot_group(spark):
    # one group holds a third of the rows; numbering must still be 1..n in order
    rows = [("hot", i) for i in range(300)] + [(f"g{i % 20}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, o int").repartition(7)
    got = sequence_numbers(df, ["g"], ["o"], num_slices=9)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("o")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_sums_match_a_plain_window(spark):
    rows = [(c, d, i, float(i % 7)) for i, (c, d) in enumerate(
        [(1, "2024-01-01"), (1, "2024-01-01"), (1, "2024-01-03"), (2, "2024-01-02"), (1, "2024-01-02")] * 20)]
    df = spark.createDataFrame(rows, "c int, d string, id int, v double").withColumn("d", F.to_date("d"))
    got = running_sums(df, ["c"], "d", ["id"], {"s": F.col("v")})
    w = Window.partitionBy("c").orderBy("d", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("s", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())


def test_maintenance_helpers(spark):
    import datetime as dt

    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from tradeworks.functions.labels import is_live
    from tradeworks.operators import apply_defaults, delete_where, evolve, touch
    df = spark.createDataFrame([(1, None, "취소"), (2, "x", "confirmed"), (3, None, None)],
                               "id int, v string, s string")
    assert [r.id for r in delete_where(df, F.col("v") == "x").collect()] == [1, 3]
    assert [r.id for r in df.filter(is_live("s")).collect()] == [2, 3]
    target = StructType([StructField("id", LongType()), StructField("extra", StringType())])
    assert evolve(df, target).columns == ["id", "v", "s", "extra"]
    filled = apply_defaults(df, {"v": F.lit("n/a")})
    assert [r.v for r in filled.collect()] == ["n/a", "x", "n/a"]
    stamp = dt.datetime(2026, 1, 1)
    t = df.withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    out = touch(t, F.col("v").isNull(), F.lit(stamp).cast("timestamp_ntz"))
    assert [r.updated_at for r in out.collect()] == [stamp, None, stamp]


def test_row_keeping_joins_keep_column_order(spark):
    from tradeworks.operators import cascade_delete
    kids = spark.createDataFrame([(11, 1), (21, 2)], "c int, p int")
    parents = spark.createDataFrame([(5, 1), (6, 2)], "x int, p int")
    out = replace_children(kids, spark.createDataFrame([(12, 1)], "c int, p int"), "p")
    assert out.columns == ["c", "p"] and sorted(tuple(r) for r in out.collect()) == [(12, 1), (21, 2)]
    gone = cascade_delete(parents, spark.createDataFrame([(1,)], "p int"), "p", {"kids": kids})
    assert gone["__parents"].columns == ["x", "p"] and gone["kids"].columns == ["c", "p"]


def test_write_once_skips_a_committed_batch(spark):
    import tempfile

    from tradeworks.sources.sinks import committed, write_once
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/batch_id=0"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert not committed(spark, path)
    write_once(df, path)
    assert committed(spark, path)
    write_once(df, path)
    assert spark.read.parquet(path).count() == 2
