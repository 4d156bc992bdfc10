"""A delivery replaces held rows by id, and taking it in again changes nothing."""

from __future__ import annotations

from collections import Counter

from tests.conftest import data_dir
from turnstile import jobs, merging
from turnstile.model import STAR_TABLES, column_names
from turnstile.plans import reports
from turnstile.sources.delivery import load_star
from turnstile.sources.parquet import read_star, read_table


def rows(table):
    return Counter(tuple(r) for r in table.collect())


def test_merged_star_and_its_reports(spark, scratch):
    base = data_dir("odd")
    held, landing = read_star(spark, base), read_table(spark, base, "landing_lines")
    loaded = load_star(landing).star.tables()
    first = rows(merging.merge_delivery(held, landing, f"{scratch}/star", f"{scratch}/gold"))
    star = merging.current_star(spark, f"{scratch}/star")
    for table in STAR_TABLES:
        new = rows(loaded[table].select(*column_names(table)))
        ids = {row[0] for row in new}
        kept = Counter({row: n for row, n in rows(held.tables()[table].select(*column_names(table))).items() if row[0] not in ids})
        assert rows(star.tables()[table].select(*column_names(table))) == kept + new

    by_name = {name: (number, total) for name, number, total in first}
    years = reports.passengers_by_year(star).collect()
    assert by_name["gold_passengers_by_year"] == (len(years), sum(r.total_passengers or 0 for r in years))
    assert rows(merging.merge_delivery(star, landing, f"{scratch}/star", f"{scratch}/gold")) == first


def test_job_returns_every_gold_table(spark):
    assert [r.table_name for r in jobs.delivery_merge_refresh(spark, data_dir("sf0.001")).collect()] == list(reports.GOLD_TABLES)
