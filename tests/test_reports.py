"""The seven reports and two rollups equal their SQL statements in DuckDB."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows
from turnstile import jobs
from turnstile.model import STAR_TABLES, Star
from turnstile.plans import reports
from turnstile.sources.parquet import read_star

CASES = {
    "busiest_stations": (jobs.busiest_stations, reports.BUSIEST_STATIONS_SQL),
    "passengers_by_year": (jobs.passengers_by_year, reports.PASSENGERS_BY_YEAR_SQL),
    "passengers_by_line": (jobs.passengers_by_line, reports.PASSENGERS_BY_LINE_SQL),
    "passengers_by_network": (jobs.passengers_by_network, reports.PASSENGERS_BY_NETWORK_SQL),
    "interchange_stations": (jobs.interchange_stations, reports.INTERCHANGE_STATIONS_SQL),
    "quarterly_trend": (jobs.quarterly_trend, reports.QUARTERLY_TREND_SQL),
    "night_tube_analysis": (jobs.night_tube_analysis, reports.NIGHT_TUBE_ANALYSIS_SQL),
    "station_rollup": (jobs.station_rollup, reports.STATION_ROLLUP_SQL),
    "period_rollup": (jobs.period_rollup, reports.PERIOD_ROLLUP_SQL),
}

EXPECTED_COLUMNS = {
    "busiest_stations": [("station_name", "string"), ("total_passengers", "bigint")],
    "passengers_by_year": [("year", "int"), ("total_passengers", "bigint")],
    "passengers_by_line": [("line_name", "string"), ("total_passengers", "bigint")],
    "passengers_by_network": [("network_name", "string"), ("network_type", "string"),
                              ("total_passengers", "bigint")],
    "interchange_stations": [("station_name", "string"), ("num_lines", "bigint")],
    "quarterly_trend": [("year", "int"), ("quarter", "int"), ("total_passengers", "bigint")],
    "night_tube_analysis": [("has_night_tube", "boolean"), ("num_records", "bigint"),
                            ("total_passengers", "bigint"), ("avg_passengers_per_record", "double")],
    "station_rollup": [("station_id", "bigint"), ("total_passengers", "bigint"),
                       ("num_records", "bigint"), ("num_measured", "bigint")],
    "period_rollup": [("date_id", "bigint"), ("total_passengers", "bigint"),
                      ("num_records", "bigint")],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_equals_sql(spark, name, folder):
    job, sql = CASES[name]
    base = data_dir(folder)
    df = job(spark, base)
    assert df.dtypes == EXPECTED_COLUMNS[name]
    assert_same_rows(df, duckdb_rows(base, sql))


def test_top_k_limits_take_effect(spark):
    base = data_dir("sf0.1")
    assert jobs.busiest_stations(spark, base).count() == 10
    assert jobs.interchange_stations(spark, base).count() == 15


# The tables that each report joins; rows missing from any other must not change it.
INPUTS = {
    "gold_busiest_stations": {"fact_passenger_entry_exit", "dim_stations"},
    "gold_passengers_by_year": {"fact_passenger_entry_exit", "dim_date"},
    "gold_passengers_by_line": {"fact_passenger_entry_exit", "fact_station_lines", "dim_lines"},
    "gold_passengers_by_network": {"fact_passenger_entry_exit", "dim_stations", "dim_networks"},
    "gold_interchange_stations": {"fact_station_lines", "dim_stations"},
    "gold_quarterly_trend": {"fact_passenger_entry_exit", "dim_date"},
    "gold_night_tube_analysis": {"fact_passenger_entry_exit", "dim_stations"},
}


@pytest.mark.parametrize("emptied", list(STAR_TABLES))
def test_reports_read_only_their_declared_inputs(spark, emptied):
    star = read_star(spark, data_dir("odd"))
    full = {t: Counter(map(tuple, df.collect())) for t, df in reports.gold_reports(star).items()}
    tables = star.tables()
    tables[emptied] = tables[emptied].limit(0)
    cut = {t: Counter(map(tuple, df.collect()))
           for t, df in reports.gold_reports(Star.from_tables(tables)).items()}
    changed = {t for t in reports.GOLD_TABLES if full[t] != cut[t]}
    assert changed == {table for table, inputs in INPUTS.items() if emptied in inputs}
