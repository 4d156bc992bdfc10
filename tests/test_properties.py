"""Reports on random small stars equal their SQL, however the fact is partitioned.

The stars are made up for the test: small key ranges give repeated dimension
keys and facts pointing at no dimension row, names collide, keys, flags and
measures are sometimes NULL, and one hub station holds a third of the facts.
"""

from __future__ import annotations

import os
import random

import pytest

from tests.oracle import assert_same_rows, duckdb_rows, normalise
from turnstile.model import STAR_TABLES, table_schema
from turnstile.plans import reports
from turnstile.sources.parquet import read_star

ROWS = {"dim_date": 8, "dim_lines": 6, "dim_networks": 4, "dim_stations": 12,
        "fact_passenger_entry_exit": 400, "fact_station_lines": 30}


def _value(rng: random.Random, table: str, column: str, row: int):
    def maybe(*values):
        return rng.choice(values)

    if column in ("entry_exit_id", "station_line_id"):
        return row
    if column == "station_id":
        if table == "dim_stations":
            return rng.randint(1, 10)
        if table == "fact_passenger_entry_exit" and row % 3 == 0:
            return 1
        return maybe(*range(1, 13), None)
    if column == "date_id":
        return rng.randint(1, 7) if table == "dim_date" else maybe(*range(1, 9), None)
    if column == "line_id":
        return rng.randint(1, 5) if table == "dim_lines" else maybe(*range(1, 7), None)
    if column == "network_id":
        return row + 1 if table == "dim_networks" else maybe(1, 2, 3, 4, 5, None)
    if column in ("station_name", "line_name", "network_name"):
        return maybe("Ash", "Bay", "Cove", "Dale", None)
    if column == "network_type":
        return maybe("rail", "tram", None)
    if column == "year":
        return maybe(2021, 2022, 2023, None)
    if column == "quarter":
        return maybe(1, 2, 3, 4, None)
    if column == "has_night_tube":
        return maybe(True, False, None)
    if column == "total_entry_exit":
        return maybe(rng.randint(0, 3_000_000_000), rng.randint(0, 500), None)
    return None


def _write_star(spark, folder: str, seed: int) -> None:
    rng = random.Random(seed)
    for table in STAR_TABLES:
        schema = table_schema(table)
        rows = [tuple(_value(rng, table, f.name, i) for f in schema.fields) for i in range(ROWS[table])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))


SQL = {
    "gold_busiest_stations": reports.BUSIEST_STATIONS_SQL,
    "gold_passengers_by_year": reports.PASSENGERS_BY_YEAR_SQL,
    "gold_passengers_by_line": reports.PASSENGERS_BY_LINE_SQL,
    "gold_passengers_by_network": reports.PASSENGERS_BY_NETWORK_SQL,
    "gold_interchange_stations": reports.INTERCHANGE_STATIONS_SQL,
    "gold_quarterly_trend": reports.QUARTERLY_TREND_SQL,
    "gold_night_tube_analysis": reports.NIGHT_TUBE_ANALYSIS_SQL,
}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_star_reports_equal_sql_under_any_partitioning(spark, scratch, seed):
    folder = os.path.join(scratch, "star")
    _write_star(spark, folder, seed)
    star = read_star(spark, folder)
    one = reports.gold_reports(star.with_fact(star.fact.coalesce(1)))
    many = reports.gold_reports(star.with_fact(star.fact.repartition(7)))
    for table, sql in SQL.items():
        want = duckdb_rows(folder, sql)
        assert_same_rows(one[table], want)
        assert normalise(tuple(r) for r in many[table].collect()) == normalise(want), table
