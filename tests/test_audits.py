"""The audit tables equal their SQL, on plain tables and on ones with NULLs and repeated keys."""

from __future__ import annotations

import re

import duckdb
import pytest

from tests.conftest import data_dir
from turnstile import jobs
from turnstile.model import STAR_TABLES, Star, table_schema
from turnstile.plans import audits
from turnstile.sources.parquet import read_star

CASES = {
    jobs.star_key_audit: audits.STAR_KEY_AUDIT_SQL,
    jobs.fact_corrections: audits.FACT_CORRECTIONS_SQL,
    jobs.station_year_reconciliation: audits.STATION_YEAR_RECONCILIATION_SQL,
    jobs.station_yearly_growth: audits.STATION_YEARLY_GROWTH_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_equals_sql(spark, job, folder):
    base = data_dir(folder)
    db = duckdb.connect()
    for table in STAR_TABLES:
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    found = job(spark, base)
    expected = db.sql(CASES[job])
    assert found.columns == expected.columns
    rows = sorted((tuple(r) for r in found.collect()), key=str)
    assert rows and rows == sorted(expected.fetchall(), key=str)


def test_years_are_added_up_where_a_station_is(spark, capsys):
    audits.station_year_reconciliation(read_star(spark, data_dir("sf0.001"))).explain()
    exchanges = re.findall(r"hashpartitioning\((.*?), \d+\)", capsys.readouterr().out)
    assert sorted(re.sub(r"#\d+L?", "", keys) for keys in exchanges) == ["station_id", "station_id, date_id"]


def test_reconciliation_with_repeated_periods_and_missing_values(spark):
    dates = [(1, 2020, 1, 1, None), (2, 2020, 1, 1, False), (2, 2020, 1, 1, False), (3, 2020, 1, 2, None), (4, 2020, 3, None, None),
             (5, 2020, 99, None, None), (6, 2020, None, None, True), (7, None, None, None, None)]
    facts = [(9, 1, 10), (9, 2, 1), (9, 3, None), (9, 4, 5), (9, 4, 5), (9, 5, 7), (9, 6, 3), (9, 7, 2), (None, 6, None), (9, None, 4), (9, 8, 4)]
    frames = {t: spark.createDataFrame([], table_schema(t)) for t in STAR_TABLES}
    frames["dim_date"] = spark.createDataFrame(dates, "date_id long, year int, quarter int, month int, is_annual boolean")
    frames["fact_passenger_entry_exit"] = spark.createDataFrame(facts, "station_id long, date_id long, total_entry_exit long")
    found = {tuple(r) for r in audits.station_year_reconciliation(Star.from_tables(frames)).collect()}
    assert found == {(9, 2020, 3, 17, 12, None, 2, 1), (9, None, None, None, None, 2, 0, 0), (None, 2020, None, None, None, None, 0, 0)}
