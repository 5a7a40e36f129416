"""Tables in parts, and the order intake that is kept in one."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.plans import sales
from tradeworks.plans.common import tables
from tradeworks.sources.parts import PartedTable

ROWS = "id long, value string"


def _content(table, **options):
    return sorted(tuple(r) for r in table.read(ROWS, **options).collect())


def test_a_change_writes_only_its_parts(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path), F.floor(F.col("id") / 10))
    assert _content(table) == [] and table.versions() == []
    first = [(i, "old") for i in range(40)]
    table.replace(spark.createDataFrame(first, ROWS), range(4), 0)
    change = spark.createDataFrame([(i, "new") for i in range(10, 20)] + [(45, "new")], ROWS)
    assert sorted(table.touched(change)) == [1, 4]
    table.replace(change, [1, 4, 2], 1)  # part 2 is left empty
    want = sorted([(i, v) for i, v in first if not 10 <= i < 30] + [(i, "new") for i in range(10, 20)] + [(45, "new")])
    assert _content(table) == want and _content(table, version=0) == first
    assert _content(table, parts=[1, 2, 9]) == [(i, "new") for i in range(10, 20)]
    assert sorted(p.name for f in Path(tmp_path, "rows").glob("1-*") for p in f.glob("__part=*")) == ["__part=1", "__part=4"]
    table.replace(spark.createDataFrame([(1, "again")], ROWS), [0], 1)  # a version is written once
    assert _content(table) == want


def test_adding_orders_rewrites_their_months_and_repeats_nothing(spark, tmp_path):
    root = data_dir("sf0.001")
    po, *others = tables(spark, root, "purchase_orders", "po_lines", "item_master", "client_master", "exchange_rates")
    table = sales.OrderIntake(spark, str(tmp_path))
    table.add(sales.intake_of(po, *others))
    whole = sorted(map(str, table.read().collect()))
    late = po.filter(F.col("po_issue_date") >= dt.date(2026, 6, 1))
    assert table.add(sales.intake_of(late, *others)) == [202606]
    assert sorted(map(str, table.read().collect())) == whole
    # An order that moves to another month leaves the one it was in.
    moved = late.withColumn("po_issue_date", F.lit(dt.date(2026, 5, 20)))
    assert table.add(sales.intake_of(moved, *others)) == [202605, 202606]
    assert table.read().filter(F.col("month") >= dt.date(2026, 6, 1)).count() == 0
    again = sales.OrderIntake(spark, f"{tmp_path}/other")
    again.add(sales.intake_of(po.join(late.select("po_id"), "po_id", "left_anti").unionByName(moved), *others))
    assert sorted(map(str, again.read().collect())) == sorted(map(str, table.read().collect()))


def test_order_intake_is_the_same_whatever_came_first(spark):
    root = data_dir("sf0.001")
    results = [sorted(map(str, sales.order_intake(spark, root, since).collect())) for since in (dt.datetime(2020, 1, 1), dt.datetime(2025, 6, 1))]
    assert results[0] == results[1] != []
