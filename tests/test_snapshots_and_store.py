"""Snapshots switch in one step, corrections leave every count stored once, late counts are reported once."""

from __future__ import annotations

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from turnstile import fact_store, jobs, publish, snapshots
from turnstile.commits import CommitLog
from turnstile.model import STAR_TABLES, table_schema
from turnstile.plans.reports import GOLD_TABLES
from turnstile.sources.parquet import read_star
from turnstile.streaming import late_counts

def plain(rows):
    return sorted((tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in rows), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.corrected_fact_store, fact_store.CORRECTED_COUNTS_SQL), (jobs.late_counts, late_counts.LATE_COUNTS_SQL)],
                         ids=["corrected_fact_store", "late_counts"])
def test_equals_sql(spark, job, sql, folder):
    base, db = data_dir(folder), duckdb.connect()
    db.execute("SET TimeZone='UTC'")
    for table in STAR_TABLES:
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    found, expected = job(spark, base), db.sql(sql)
    assert found.columns == expected.columns
    rows = plain(found.collect())
    assert rows and rows == plain(expected.fetchall())


def test_commits_are_numbered_and_never_replaced(spark, scratch):
    log = CommitLog(spark, f"{scratch}/log")
    assert log.numbers() == [] and log.read() is None
    assert log.commit({"a": 1}) == 1 and log.commit({"a": 2}, after=1) == 2
    with pytest.raises(FileExistsError):
        log.commit({"a": 3}, after=1)
    assert (log.numbers(), log.read(), log.read(1)) == ([1, 2], {"a": 2}, {"a": 1})


def test_stopped_publication_leaves_the_snapshot_before(spark, scratch):
    star = read_star(spark, data_dir("sf0.001"))
    with pytest.raises(LookupError):
        snapshots.read_snapshot(spark, scratch)
    assert snapshots.publish_snapshot(spark, scratch, lambda folder: publish.gold_refresh(star, folder)) == 1
    reader = snapshots.read_snapshot(spark, scratch)

    def stopped(folder):
        publish.save_gold_table(star.dim_lines, publish.gold_folder(folder, GOLD_TABLES[0]))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        snapshots.publish_snapshot(spark, scratch, stopped)
    assert {r.snapshot for r in snapshots.snapshot_totals(spark, scratch).collect()} == {1}
    assert snapshots.publish_snapshot(spark, scratch, lambda folder: publish.gold_refresh(star, folder, busiest_k=3)) == 2
    assert snapshots.read_snapshot(spark, scratch)[GOLD_TABLES[0]].count() == 3
    assert reader[GOLD_TABLES[0]].count() == 10  # readers of the snapshot before can go on


def test_snapshot_totals(spark):
    base = data_dir("sf0.001")
    rows = {(r.snapshot, r.table_name): r for r in jobs.gold_snapshots(spark, base).collect()}
    assert set(rows) == {(n, t) for n in (1, 2) for t in GOLD_TABLES}
    assert all(r.is_current == (r.snapshot == 2) for r in rows.values())
    years = jobs.passengers_by_year(spark, base).collect()
    assert rows[1, "gold_passengers_by_year"][2:4] == (len(years), sum(r.total_passengers or 0 for r in years))
    lines = jobs.interchange_stations(spark, base).collect()
    assert rows[1, "gold_interchange_stations"][2:4] == (len(lines), sum(r.num_lines for r in lines))


def fact(spark, *rows):
    """Facts given as (entry_exit_id, date_id, total, created_at)."""
    return spark.createDataFrame([(i, 1, d, n, None, None, None, None, at) for i, d, n, at in rows],
                                 table_schema(fact_store.FACT))


def test_count_that_moves_to_another_year(spark, scratch):
    old, new = datetime(2021, 1, 1), datetime(2022, 1, 1)
    store = fact_store.FactStore(spark, scratch)
    assert store.counts().collect() == [] and store.correct(fact(spark)) == []
    assert store.correct(fact(spark, (1, 20190000, 5, old), (2, 20200000, 6, old), (3, None, 7, None), (5, 20180000, 1, old))) == [
        "2018", "2019", "2020", "none"]
    files = {r.period_year: r.path for r in store.counts().select("period_year", F.input_file_name().alias("path")).collect()}
    corrections = fact(spark, (1, 20200000, None, new), (2, 20200000, 1, None), (3, 20200100, 7, None), (4, 20200000, 8, old))
    assert store.correct(corrections) == ["2019", "2020", "none"]
    found = {r.entry_exit_id: (r.period_year, r.total_entry_exit) for r in store.counts().collect()}
    assert found == {1: (2020, None), 2: (2020, 6), 3: (2020, 7), 4: (2020, 8), 5: (2018, 1)} and store.counts().count() == 5
    assert store.correct(corrections) == []
    after = store.counts().filter("period_year = 2018").select(F.input_file_name()).first()[0]
    assert after == files[2018]  # an untouched year keeps its files


@pytest.mark.parametrize("most", [0, fact_store.BROADCAST_IDS])
def test_only_repeated_counts_are_exchanged(spark, scratch, monkeypatch, capsys, most):
    monkeypatch.setattr(fact_store, "BROADCAST_IDS", most)
    days = [datetime(2021, 1, day) for day in (1, 2, 3)]
    rows = [(i, 20190000, i, days[0]) for i in range(50)] + [(7, 20200000, 1, days[2]), (7, 20180000, 2, days[1]), (None, None, 3, days[0]), (None, None, 4, None)]
    fact(spark, *rows).write.parquet(f"{scratch}/fact")
    first, later = fact_store.first_and_later(spark.read.parquet(f"{scratch}/fact"))
    assert sorted(r.total_entry_exit for r in later.collect()) == [1, 2, 3, 4, 7]
    capsys.readouterr()
    later.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    store = fact_store.FactStore(spark, f"{scratch}/store")
    assert store.correct(first) == ["2019", "none"] and store.counts().count() == 51
    assert store.correct(later) == ["2019", "2020", "none"]
    found = {r.entry_exit_id: (r.period_year, r.total_entry_exit) for r in store.counts().collect()}
    assert found == {i: (2019, i) for i in range(50)} | {7: (2020, 1), None: (None, 3)} and store.counts().count() == 51


def test_corrections_are_computed_once_and_years_read_by_one_scan(spark, scratch, capsys):
    old, new = datetime(2021, 1, 1), datetime(2022, 1, 1)
    store = fact_store.FactStore(spark, scratch)
    store.correct(fact(spark, (1, 20190000, 5, old), (2, 20200000, 6, old), (3, None, 7, old), (None, -1, 8, old)))
    assert sorted((r.period_year or 0, r.total_entry_exit) for r in store.counts().collect()) == [(-1, 8), (0, 7), (2019, 5), (2020, 6)]
    capsys.readouterr()
    store.counts().explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    computed = spark.sparkContext.accumulator(0)

    def counted(row):
        computed.add(1)
        return row

    rows = fact(spark, (1, 20190000, 8, new), (1, 20190000, 9, new), (2, 20200000, 1, None))
    assert store.correct(spark.createDataFrame(rows.rdd.map(counted), rows.schema)) == ["2019"]
    assert computed.value == 3
    assert [r.total_entry_exit for r in store.counts().filter("period_year = 2019").collect()] == [9]
    assert [r.total_entry_exit for r in store.counts().filter("period_year IS NULL").collect()] == [7]


def test_update_stopped_before_its_commit_can_be_run_again(spark, scratch, monkeypatch):
    at = datetime(2021, 1, 1)
    store = fact_store.FactStore(spark, scratch)
    store.correct(fact(spark, (1, 20190000, 5, at)))
    correction = fact(spark, (1, 20200000, 6, datetime(2022, 1, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.correct(correction)
    assert [(r.period_year, r.total_entry_exit) for r in store.counts().collect()] == [(2019, 5)]
    store.correct(correction)
    assert [(r.period_year, r.total_entry_exit) for r in store.counts().collect()] == [(2020, 6)]


def test_late_counts_over_a_restart(spark, scratch):
    dates = spark.createDataFrame([(1, date(2020, 12, 31)), (1, date(2020, 6, 1)), (2, None)], "date_id long, period_end date")
    limit, late = datetime(2021, 12, 31, 23, 59), datetime(2022, 1, 1)
    arrivals = f"{scratch}/arrivals"

    def arrive(*rows):
        fact(spark, *rows).coalesce(1).write.mode("append").parquet(arrivals)
        stream = late_counts.fact_stream(spark, arrivals, max_files_per_trigger=1)
        found = late_counts.catch_up(stream, dates, f"{scratch}/out", f"{scratch}/state").collect()
        return sorted((r.entry_exit_id, r.total_entry_exit, r.days_after) for r in found)

    assert arrive((1, 1, 5, limit), (2, 1, 5, late), (2, 1, 5, late), (3, 2, 5, late), (4, 1, 5, None)) == [(2, 5, 366)]
    assert arrive((2, 1, 5, late), (2, 1, 6, late)) == [(2, 5, 366), (2, 6, 366)]
