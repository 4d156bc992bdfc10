"""Line service, station versions and checks of counts equal their SQL, and hold in hand-worked cases."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime

import duckdb
import pytest

from tests.conftest import data_dir
from turnstile import jobs
from turnstile.model import STAR_TABLES, Star, table_schema
from turnstile.operators import versions
from turnstile.plans import quality, service
from turnstile.plans.reports import station_name_totals
from turnstile.sources.parquet import read_star

CASES = {
    jobs.line_passengers_in_force: service.LINE_PASSENGERS_IN_FORCE_SQL,
    jobs.fewest_line_changes: service.FEWEST_LINE_CHANGES_SQL,
    jobs.station_versions: versions.STATION_VERSIONS_SQL,
    jobs.missing_counts: quality.MISSING_COUNTS_SQL,
    jobs.unusual_counts: quality.UNUSUAL_COUNTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_equals_sql(spark, job, folder):
    base = data_dir(folder)
    db = duckdb.connect()
    db.execute("SET TimeZone='UTC'")
    for table in STAR_TABLES:
        db.execute(f"CREATE VIEW {table} AS SELECT * FROM '{base}/{table}.parquet'")
    found, expected = job(spark, base), db.sql(CASES[job])
    assert found.columns == expected.columns
    plain = lambda value: value.replace(tzinfo=None) if isinstance(value, datetime) else value
    rows = sorted((tuple(map(plain, r)) for r in found.collect()), key=str)
    assert rows and rows == sorted((tuple(map(plain, r)) for r in expected.fetchall()), key=str)


def star(spark, **tables) -> Star:
    """Tables given as lists of {column: value}; missing columns and tables are empty."""
    frames = {}
    for table in STAR_TABLES:
        schema = table_schema(table)
        frames[table] = spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in tables.get(table, [])], schema)
    return Star.from_tables(frames)


def year(number):
    return {"date_id": number * 10_000, "year": number, "is_annual": True, "period_start": date(number, 1, 1), "period_end": date(number, 12, 31)}


def test_membership_that_ends_inside_a_period(spark):
    tables = star(
        spark, dim_date=[year(2020), year(2021)], dim_lines=[{"line_id": 1, "line_name": "Red"}, {"line_id": 1, "line_name": "Red"}],
        fact_station_lines=[{"station_id": 5, "line_id": 1, "effective_to": date(2020, 1, 1)},
                            {"station_id": 5, "line_id": 1, "effective_from": date(2020, 3, 1), "effective_to": date(2020, 5, 1)},
                            {"station_id": 6, "line_id": 1, "effective_from": date(2022, 1, 1)}],
        fact_passenger_entry_exit=[{"station_id": s, "date_id": d, "total_entry_exit": n} for s, d, n in
                                   [(5, 20200000, 10), (5, 20200000, 10), (5, 20210000, 7), (6, 20210000, 3)]])
    assert [tuple(r) for r in service.line_passengers_in_force(tables).collect()] == [("Red", 2020, 20)]


def test_journeys_with_changes_and_an_unreachable_station(spark):
    pairs = [(1, 10), (2, 10), (2, 20), (3, 20), (3, 30), (4, 30), (4, 40), (5, 40), (6, 50), (7, 10), (7, 40)]
    tables = star(spark, dim_stations=[{"station_id": s} for s in range(1, 9)], dim_lines=[{"line_id": n} for n in range(10, 60, 10)],
                  fact_station_lines=[{"station_id": s, "line_id": n, "effective_to": date(2020, 1, 1) if s == 7 else None} for s, n in pairs])
    changes = {r.station_id: r.num_changes for r in service.fewest_line_changes(tables, 1).collect()}
    assert changes == {1: 0, 2: 0, 3: 1, 4: 2, 5: 3, 6: None, 7: None, 8: None}
    assert {r.num_changes for r in service.fewest_line_changes(tables, 99).collect()} == {None}
    assert [r.num_changes for r in service.fewest_line_changes(tables, 8).collect() if r.station_id == 8] == [0]


def test_versions_with_equal_times_and_returning_values(spark):
    times = [datetime(2020 + n, 1, 1) for n in range(4)]
    rows = [("A", None), ("A", times[0]), ("B", times[1]), ("A", times[1]), ("A", times[2]), ("A", times[3])]
    tables = star(spark, dim_stations=[{"station_id": 1, "station_name": name, "updated_at": at} for name, at in rows])
    found = versions.station_versions(tables.dim_stations).orderBy(versions.F.col("valid_from").asc_nulls_first()).collect()
    assert [(r.station_name, r.valid_from, r.valid_to) for r in found] == [
        ("A", None, times[1]), ("B", times[1], times[2]), ("A", times[2], None)]


def test_gap_over_the_end_of_a_year(spark):
    months = [(2020, 11), (2020, 12), (2021, 1), (2021, 2), (2021, 3)]
    tables = star(
        spark, dim_date=[{"date_id": y * 100 + m, "month": m, "period_start": date(y, m, 1)} for y, m in months],
        fact_passenger_entry_exit=[{"station_id": 1, "date_id": d, "total_entry_exit": n} for d, n in
                                   [(202011, 1), (202012, None), (202102, 5)]])
    assert [tuple(r) for r in quality.missing_counts(tables).collect()] == [(1, "monthly", date(2020, 12, 1), date(2021, 1, 1), 2)]


def test_gaps_with_repeated_periods_and_missing_values(spark):
    months = [(1, 1), (2, 2), (20, 2), (20, 2), (3, 3), (4, 4), (5, 5), (5, 6), (6, None)]
    dates = [{"date_id": d, "month": m or 1, "period_start": m and date(2020, m, 1)} for d, m in months]
    counts = [(1, 1), (1, 2), (1, 20), (1, 20), (1, 4), (1, None), (2, 2), (2, 5), (2, 6), (None, 1), (None, 5), (3, 1), (3, 7)]
    tables = star(spark, dim_date=[*dates, year(2018), year(2019), year(2020)], fact_passenger_entry_exit=[
        {"station_id": s, "date_id": d, "total_entry_exit": 1} for s, d in [*counts, (1, 20180000), (1, 20200000)]])
    assert sorted(tuple(r) for r in quality.missing_counts(tables).collect()) == [
        (1, "annual", date(2019, 1, 1), date(2019, 1, 1), 1), (1, "monthly", date(2020, 3, 1), date(2020, 3, 1), 1),
        (2, "monthly", date(2020, 3, 1), date(2020, 4, 1), 2)]


def test_gaps_are_found_where_a_station_is(spark, capsys):
    quality.missing_counts(read_star(spark, data_dir("sf0.001"))).explain()
    exchanges = re.findall(r"hashpartitioning\((station_id.*?), \d+\)", capsys.readouterr().out)
    assert sorted(re.sub(r"#\d+L?", "", keys) for keys in exchanges) == ["station_id", "station_id, date_id"]


def test_unusual_only_beyond_the_factor(spark):
    counts = [(1, 100), (1, 1000), (1, 1001), (1, 10), (1, 9), (1, 100), (1, 2**62), (2, 5), (3, 1), (3, 2**40)]
    tables = star(spark, dim_date=[year(2020)], fact_passenger_entry_exit=[
        {"station_id": s, "date_id": 20200000, "total_entry_exit": n} for s, n in counts])
    found = {(r.station_id, r.total_entry_exit, r.usual_passengers) for r in quality.unusual_counts(tables).collect()}
    assert found == {(1, 1001, 100), (1, 9, 100), (1, 2**62, 100), (3, 2**40, 1)}


def apart(one, other):
    """Whether one inserted, deleted or replaced character turns one text into the other."""
    if len(one) > len(other):
        one, other = other, one
    return one != other and any(
        one[:k] + other[k:k + 1] + one[k + (len(one) == len(other)):] == other for k in range(len(other)))


def check_name_matches(tables, found):
    totals = {r.station_name: r.total_passengers for r in station_name_totals(tables).collect()}
    names = sorted({r.station_name for r in tables.dim_stations.collect() if r.station_name is not None})
    forms = [quality.plain_name(name) for name in names]
    assert {tuple(r) for r in found} == {
        (a, b, int(forms[i] != forms[k]), totals.get(a), totals.get(b)) for i, a in enumerate(names)
        for k, b in enumerate(names) if a < b and (forms[i] == forms[k] or apart(forms[i], forms[k]))}
    assert len(found) == len({(r.name_a, r.name_b) for r in found})


def test_name_spellings(spark):
    names = ["Café  Road", unicodedata.normalize("NFD", "café road"), "CAFE ROAD", "Cafe Roads", "afe road", "Cafe Rxad", "cafe raod",
             "", " ", "a", "B", "ab", "Straße", "STRASSE", "x" * 300, "x" * 301, None]
    tables = star(spark, dim_stations=[{"station_id": i, "station_name": n} for i, n in enumerate(names)],
                  fact_passenger_entry_exit=[{"station_id": 0, "total_entry_exit": 5}])
    check_name_matches(tables, quality.station_name_matches(tables).collect())


def test_name_spellings_of_odd_tables(spark):
    tables = read_star(spark, data_dir("odd"))
    check_name_matches(tables, jobs.station_name_matches(spark, data_dir("odd")).collect())
