"""Merging clients, deep pages, dumps and the payment forecast, on made-up rows and on the tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tradeworks.operators import paging
from tradeworks.operators.grouping import connected_groups
from tradeworks.plans import backups, clients, forecasts
from tradeworks.plans.common import tables
from tradeworks.sources.schemas import TABLES


def _groups(links):
    group = {}
    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((group.setdefault(a, a), group.setdefault(b, b)))
            group = {n: low if g == high else g for n, g in group.items()}
    return {n: g for n, g in group.items() if n != g}


def test_groups_match_union_of_links(spark):
    draw = random.Random(1)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)] + [(1, None), (None, None), (5, 5), (900, 901), (901, 900)]
    found = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["group"] for r in found} == _groups(links)
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_chained_clients_are_one_company(spark):
    """300 made-up clients, each matching the next by code or by name and country in turn, in mixed order."""
    ids = list(range(1, 301))
    random.Random(2).shuffle(ids)
    rows = [(i, f" c{k // 2} " if k % 2 else f"C{k // 2}", f"Name {(k + 1) // 2}", "kr" if k % 2 else "KR ") for k, i in enumerate(ids)]
    rows += [(400, "", "Alone", None), (401, " ", "Alone", None), (402, None, None, "KR"), (403, None, None, "KR")]
    found = clients.same_companies(spark.createDataFrame(rows, "client_id long, client_code string, client_name string, country_code string")).collect()
    assert {r["client_id"]: r["kept_client_id"] for r in found} == {i: 1 for i in range(2, 301)}


def test_merging_moves_all_rows_and_is_done_once(spark, tmp_path):
    root = data_dir("sf0.01")
    merged = clients.client_merge(spark, root, f"{tmp_path}/merge").collect()
    kept = {r.client_id: r.kept_client_id for r in merged}
    assert merged and all(r.n_repointed == 0 for r in merged if r.client_id == r.kept_client_id)
    again = f"{tmp_path}/merge/tables"
    moved = 0
    for name, old, new in zip(clients.CLIENT_TABLES, tables(spark, root, *clients.CLIENT_TABLES), tables(spark, again, *clients.CLIENT_TABLES)):
        key = new.columns[0]
        pairs = old.select(key, F.col("client_id").alias("old")).join(new.select(key, "client_id"), key).collect()
        assert len(pairs) == old.count() == new.count(), name
        assert all(r.client_id == kept.get(r.old, r.old) for r in pairs)
        moved += sum(r.client_id != r.old for r in pairs)
    assert moved == sum(r.n_repointed for r in merged)
    assert clients.client_merge(spark, again).count() == 0


@pytest.mark.parametrize("sorted_rows", [100_000, 5])
def test_pages_cover_all_hits_in_order(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(paging, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(paging, "RANGES", 7)
    draw = random.Random(3)
    keys = sorted([draw.choice((draw.randrange(50), draw.randrange(-10**12, 10**12))) for _ in range(90)] + [7] * 20)
    hits = spark.createDataFrame([(k,) for k in keys] + [(None,)], "id long")
    for page in (0, 1, 5, 10, 11, 400):
        got = paging.page_by_key(hits, "id", page, 10).orderBy("pos").collect()
        assert [(r.pos, r.id) for r in got] == list(enumerate(keys))[10 * page:10 * page + 10]
        assert all((r.total_elements, r.total_pages) == (110, 11) for r in got)
    assert paging.page_by_key(hits.limit(0), "id", 0, 10).count() == 0


def test_search_takes_text_literally_and_needs_every_criterion(spark, tmp_path):
    # made-up rows for the test
    (schema_of,) = tables(spark, data_dir("sf0.001"), "client_master")
    rows = spark.sql("""SELECT * FROM VALUES (1, 'A% Trading', 'kr ', 1, '활성'), (2, 'A_b', 'KR', 2, 'inactive'), (3, 'Ab', null, 1, 'active'),
                        (4, null, 'KR', null, 'active') v(client_id, client_name, country_code, team_id, client_status)""")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema_of.schema if f.name not in rows.columns]
    rows.select("*", *missing).select(*[F.col(f.name).cast(f.dataType) for f in schema_of.schema]).write.parquet(f"{tmp_path}/client_master.parquet")
    users = tables(spark, data_dir("sf0.001"), "users")[0].limit(1).withColumn("team_id", F.lit(1).cast("long")).withColumn("department_id", F.lit(9).cast("long"))
    users.write.parquet(f"{tmp_path}/users.parquet")

    def found(**criteria):
        return [r.client_id for r in clients.client_search(spark, str(tmp_path), **criteria).orderBy("pos").collect()]
    assert found() == [1] and found(name="a%") == [1] and found(name="A_") == [2] and found(name="a") == [1, 2, 3]
    assert found(country_code=" Kr") == [1, 2, 4] and found(status="active") == [1, 3, 4]
    assert found(department_id=9) == [1, 3] and found(department_id=9, country_code="kr") == [1] and found(department_id=8) == []


def test_lost_changed_and_repeated_rows_show_in_the_comparison(spark):
    rows = [(1, "a", None), (2, None, "a"), (3, "c ", "x"), (3, "c ", "x")]
    source = spark.createDataFrame(rows, "id long, s string, t string")
    def compare(other):
        return backups.differing_rows(source, spark.createDataFrame(other, source.schema))
    assert compare(rows) == (4, 0, 0)
    assert compare(rows[:-1]) == (4, 1, 0)
    assert compare([*rows, rows[0]]) == (4, 0, 1)
    assert compare([(1, None, "a"), *rows[1:]]) == (4, 1, 1)
    assert compare([*rows[:2], (3, "c", "x"), rows[3]]) == (4, 1, 1)
    assert compare([]) == (4, 4, 0)


def test_sound_dump_is_proven_without_reading_its_table_again(spark, tmp_path):
    # made-up rows with NULLs, a repeated row and text that ends in a space
    rows = [(1, "a", None), (2, None, "a"), (3, "c ", "x"), (3, "c ", "x"), (None, None, None)]
    source = spark.createDataFrame(rows, "id long, s string, t string")
    unreadable = source.withColumn("s", F.raise_error(F.lit("read again")).cast("string"))
    totals = backups.write_with_totals(source, f"{tmp_path}/whole")
    assert backups.differing_rows(unreadable, spark.read.parquet(f"{tmp_path}/whole"), totals) == (5, 0, 0)
    for other, found in ((rows[1:], (5, 1, 0)), ([*rows, rows[2]], (5, 0, 1)), ([*rows[:2], (3, "c", "x"), *rows[3:]], (5, 1, 1)),
                         ([*rows[:2], *rows[4:]], (5, 2, 0)), ([(1, None, "a"), *rows[1:]], (5, 1, 1)), ([], (5, 5, 0))):
        assert backups.differing_rows(source, spark.createDataFrame(other, source.schema), totals) == found
    (tmp_path / "no_files").mkdir()
    for name, empty in (("no_rows", source.limit(0)), ("none", spark.read.schema(source.schema).parquet(f"{tmp_path}/no_files"))):
        totals = backups.write_with_totals(empty, f"{tmp_path}/{name}")
        assert backups.differing_rows(empty, spark.read.parquet(f"{tmp_path}/{name}"), totals) == (0, 0, 0)


def test_dumps_replace_their_own_date_and_retire_after_a_week(spark, tmp_path):
    root, folder = data_dir("sf0.001"), str(tmp_path)
    for day in (1, 2, 2, 9):
        result = backups.nightly_backup(spark, root, dt.date(2026, 7, day), folder).collect()
        assert {r.table_name for r in result} == set(TABLES) and not any(r.n_missing or r.n_extra for r in result)
        if day == 2:
            kept = {r.dump_date.day: r.path for r in backups.dumps(spark, folder).collect()}
            assert set(kept) == {1, 2}
    left = {r.dump_date.day: r.path for r in backups.dumps(spark, folder).collect()}
    assert set(left) == {2, 9} and left[2] == kept[2]


def test_forecast_is_close_and_ignores_what_came_later(spark, tmp_path):
    cutoff = dt.date(2025, 12, 31)
    root = data_dir("sf0.1")
    (co,) = tables(spark, root, "collections")
    found = {r.collection_id: r.expected_days for r in forecasts.payment_forecast(spark, root, cutoff).collect()}
    new = F.col("collection_issue_date") > cutoff
    assert len(found) == co.filter(new).count() and all(d >= 0 for d in found.values())
    usual = forecasts.payments_until(co, cutoff).agg(F.median("days")).first()[0]
    paid = [(r.collection_id, (r.collection_completed_date - r.collection_issue_date).days) for r in co.filter(new).collect()
            if r.collection_status.strip().lower() in ("paid", "수금완료") and r.collection_completed_date and r.collection_completed_date >= r.collection_issue_date]
    assert len(paid) >= 500
    assert sum(abs(found[i] - d) for i, d in paid) <= 1.1 * sum(abs(usual - d) for _, d in paid)
    blind = co.withColumn("collection_status", F.when(new, "unpaid").otherwise(F.col("collection_status"))) \
        .withColumn("collection_completed_date", F.when(~new, F.col("collection_completed_date")))
    blind.write.parquet(f"{tmp_path}/collections.parquet")
    assert {r.collection_id: r.expected_days for r in forecasts.payment_forecast(spark, str(tmp_path), cutoff).collect()} == found
    assert forecasts.payment_forecast(spark, root, dt.date(2000, 1, 1)).count() == 0


def test_forecast_learns_clients_that_pay_late(spark):
    # made-up payments: client 1 pays after about 10 days, client 2 after about 80
    start = dt.date(2025, 1, 1)
    rows = [(1 + i % 2, start + dt.timedelta(i), float(10 + 70 * (i % 2) + i % 5)) for i in range(300)]
    known = spark.createDataFrame(rows, "client_id long, issued date, days double")
    strength = forecasts.best_strength(known, start + dt.timedelta(380))
    assert strength == 3
    asked = spark.createDataFrame([(1,), (2,), (3,)], "client_id long")
    got = {r.client_id: r.expected_days for r in forecasts.expected_days(asked, known, 45.0, strength).collect()}
    assert got[1] < 15 and got[2] > 75 and got[3] == 45.0
