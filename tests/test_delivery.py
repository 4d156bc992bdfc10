"""The CSV delivery loaders equal a plain-Python reading of the same lines."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import csv_brute
from tests.conftest import data_dir
from turnstile import jobs
from turnstile.model import STAR_TABLES, TABLE_COLUMNS, table_schema
from turnstile.sources import delivery

# Lines made up for the test: quoting, blanks, flag spellings, bad numbers,
# impossible dates, headers, carriage returns, empty lines and wrong widths.
HANDMADE = [
    ("dim_networks/a.csv", 1, "network_id,network_name,network_type,created_at,updated_at"),
    ("dim_networks/a.csv", 2, '1,"Metro, North","rail ""heavy""",2020-01-01 00:00:00,'),
    ("dim_networks/a.csv", 3, ' +2 , Tram ,tram,2020-01-01 10:11:12 ,2021-06-30 23:59:59\r'),
    ("dim_networks/a.csv", 4, "\r"),
    ("dim_networks/a.csv", 5, ""),
    ("dim_networks/a.csv", 6, "3,Bus,bus,2020-01-01 00:00:00"),
    ("dim_networks/a.csv", 7, "4,Ferry,ferry,2020-01-01 00:00:00,2020-01-01 00:00:00,extra"),
    ("dim_networks/a.csv", 8, "n/a,Ferry,ferry,,"),
    ("dim_networks/a.csv", 9, '5,Un"quoted,x,,'),
    ("dim_networks/a.csv", 10, '6,"open quote,x,,'),
    ("dim_networks/a.csv", 11, "9223372036854775807,Max,,,"),
    ("dim_networks/a.csv", 12, "9223372036854775808,Over,,,"),
    ("dim_networks/a.csv", 13, ",,,,"),
    ("dim_networks/a.csv", 14, '7,"",x,,'),
    ("dim_date/b.csv", 1, "20230000,FY23,,,true,2023,2023-01-01,2023-12-31,2023-01-01 00:00:00"),
    ("dim_date/b.csv", 2, "20231000,2023,Q1,1,maybe,Q1,2023-01-01,2023-03-31,"),
    ("dim_date/b.csv", 3, "20232000,2023,2,2,N,Q2,2023-02-30,2023-06-30,"),
    ("dim_date/b.csv", 4, "20233000, 2023 ,+3,,yes,Q3,2023-07-01,2023-09-30,"),
    ("dim_date/b.csv", 5, "20234000,2023,4,12.5,NO,Q4,2023-10-01,2023-12-31,"),
    ("dim_stations/c.csv", 1, '10, 0501,"Kings, Cross ",1,t,F,1,0,Y,n,2020-01-01 00:00:00,'),
    ("dim_stations/c.csv", 2, "11,0502,Cafe\u0301,99,TRUE,false,,,,,,"),
    ("dim_stations/c.csv", 3, "12,0503,Caf\u00e9,1,yes,no,1,0,x,0,,"),
    ("fact_passenger_entry_exit/d.csv", 1, "1,10,20230000,1204,600,604,annual,counts,"),
    ("fact_passenger_entry_exit/d.csv", 2, '2,10,20230000,"1,204",,,Annual,,'),
    ("fact_passenger_entry_exit/d.csv", 3, "3,10,20230000,1e6,,,annual,,"),
    ("fact_passenger_entry_exit/d.csv", 4, "4,10,20230000,-,,,annual,,"),
    ("fact_passenger_entry_exit/d.csv", 5, "5,10,20230000,-17,,, annual,,"),
    ("fact_passenger_entry_exit/d.csv", 5, "5,10,20230000,-17,,, annual,,"),
    ("fact_station_lines/e.csv", 1, "1,10,3,yes,2020-01-01,,"),
    ("fact_station_lines/e.csv", 2, "2,10,1777,,2019-01-01,2019-12-31,2020-01-01 00:00:00"),
    ("notes/readme.txt", 1, "not a table"),
    ("dim_lines/f.csv", 1, "1,Central ,red,1,,"),
    ("dim_lines/f.csv", 2, "1,central,red,0,,"),
]


@pytest.fixture(scope="module")
def handmade(spark):
    return spark.createDataFrame(HANDMADE, delivery.LANDING_SCHEMA)


def _expected(lines, table):
    rows, rejected, widths = [], 0, []
    for path, line_no, line in lines:
        if path.split("/", 1)[0] != table:
            continue
        verdict, row = csv_brute.load_line(table, line)
        if verdict == "row":
            rows.append(row)
        elif verdict == "reject":
            rejected += 1
        width = csv_brute.width_of(line)
        if width is not None and width != len(TABLE_COLUMNS[table]):
            widths.append((path, line_no, table, len(TABLE_COLUMNS[table]), width))
    return rows, rejected, widths


def _local_lines(df):
    return [(r.file_path, r.line_no, r.line) for r in df.collect()]


@pytest.mark.parametrize("table", STAR_TABLES)
def test_handmade_lines_load_as_specified(spark, handmade, table):
    loaded = delivery.load_table(handmade, table)
    assert loaded.rows.schema == table_schema(table)
    rows, rejected, _ = _expected(HANDMADE, table)
    assert Counter(tuple(r) for r in loaded.rows.collect()) == Counter(rows)
    assert loaded.quarantine.count() == rejected


def test_handmade_values(spark, handmade):
    networks = {r.network_id: r for r in delivery.load_table(handmade, "dim_networks").rows.collect()}
    assert networks[1].network_name == "Metro, North"
    assert networks[1].network_type == 'rail "heavy"'
    assert networks[2].network_name == " Tram "
    assert networks[7].network_name == ""
    assert 9223372036854775807 in networks and None in networks
    dates = {r.date_id: r for r in delivery.load_table(handmade, "dim_date").rows.collect()}
    assert dates[20230000].year is None and dates[20233000].year == 2023
    assert dates[20233000].quarter == 3 and 20232000 not in dates
    assert set(dates) == {20230000, 20233000}
    stations = {r.station_id: r for r in delivery.load_table(handmade, "dim_stations").rows.collect()}
    assert stations[10].nlc_code == " 0501" and stations[10].station_name == "Kings, Cross "
    assert stations[11].station_name == "Cafe\u0301" and 12 not in stations
    facts = delivery.load_table(handmade, "fact_passenger_entry_exit").rows.collect()
    assert sorted(r.total_entry_exit for r in facts) == [-17, -17, 1204]


def test_handmade_quarantine_reasons(spark, handmade):
    q = delivery.load_star(handmade).quarantine
    assert q.columns == list(delivery.QUARANTINE_COLUMNS)
    reasons = {(r.file_path, r.line_no): r.reason for r in q.collect()}
    assert reasons[("dim_networks/a.csv", 1)] == delivery.HEADER
    assert reasons[("dim_networks/a.csv", 6)].startswith("wrong field count")
    assert reasons[("dim_networks/a.csv", 8)] == "value does not parse: network_id"
    assert reasons[("notes/readme.txt", 1)] == delivery.UNKNOWN_FOLDER
    assert ("dim_networks/a.csv", 4) not in reasons and ("dim_networks/a.csv", 5) not in reasons


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delivery_tables_equal_brute_force(spark, folder):
    landing = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    lines = _local_lines(landing)
    summary = {r.table_name: r for r in jobs.csv_star_load(spark, data_dir(folder)).collect()}
    assert set(summary) == set(STAR_TABLES)
    for table in STAR_TABLES:
        rows, rejected, _ = _expected(lines, table)
        got = delivery.load_table(landing, table).rows.collect()
        assert Counter(tuple(r) for r in got) == Counter(rows), table
        assert (summary[table].rows_loaded, summary[table].lines_rejected) == (len(rows), rejected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_width_check_equals_brute_force(spark, folder):
    landing = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    lines = _local_lines(landing)
    want = Counter(w for t in STAR_TABLES for w in _expected(lines, t)[2])
    got = jobs.csv_width_check(spark, data_dir(folder))
    assert got.dtypes == [("file_path", "string"), ("line_no", "bigint"), ("table_name", "string"),
                          ("expected_fields", "int"), ("actual_fields", "int")]
    assert Counter(tuple(r) for r in got.collect()) == want


def test_star_load_summary_lists_empty_tables(spark, handmade):
    only_lines = handmade.filter(F.col("file_path").startswith("dim_lines/"))
    summary = {r.table_name: (r.rows_loaded, r.lines_rejected)
               for r in delivery.load_summary(only_lines).collect()}
    assert summary["dim_lines"] == (2, 0)
    assert all(summary[t] == (0, 0) for t in STAR_TABLES if t != "dim_lines")


def test_loaded_rows_are_not_reparsed_per_column(spark):
    landing = spark.read.parquet(f"{data_dir('odd')}/landing_lines.parquet")
    plan = delivery.load_table(landing, "dim_stations").rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_stored_parse_schema_matches_the_parse(spark, handmade):
    parsed = delivery.parse_delivery(handmade)
    stored = {f.name: f.dataType.simpleString() for f in delivery.stored_parse_schema().fields}
    assert stored == {f.name: f.dataType.simpleString() for f in parsed.schema.fields}
    assert list(stored)[-1] == "table_name"


def _expected_quarantine_summary(lines):
    groups = {}
    for path, line_no, line in lines:
        folder = path.split("/", 1)[0] if "/" in path else None
        if folder in STAR_TABLES:
            reason = csv_brute.reject_reason(folder, line)
        else:
            text = line[:-1] if line.endswith("\r") else line
            reason = delivery.UNKNOWN_FOLDER if text != "" else None
        if reason is None:
            continue
        count, first = groups.get((folder, reason), (0, None))
        groups[(folder, reason)] = (count + 1, min(first, (path, line_no)) if first else (path, line_no))
    return Counter((t, r, n, p, ln) for (t, r), (n, (p, ln)) in groups.items())


def test_handmade_quarantine_summary(spark, handmade):
    got = delivery.quarantine_summary(handmade)
    assert got.dtypes == [("table_name", "string"), ("reason", "string"), ("num_lines", "bigint"),
                          ("first_file_path", "string"), ("first_line_no", "bigint")]
    assert Counter(tuple(r) for r in got.collect()) == _expected_quarantine_summary(HANDMADE)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_summary_equals_brute_force(spark, folder):
    landing = spark.read.parquet(f"{data_dir(folder)}/landing_lines.parquet")
    got = jobs.quarantine_summary(spark, data_dir(folder))
    assert Counter(tuple(r) for r in got.collect()) == _expected_quarantine_summary(_local_lines(landing))


def test_handmade_width_check_equals_brute_force(spark, handmade):
    want = Counter(w for t in STAR_TABLES for w in _expected(HANDMADE, t)[2])
    assert Counter(tuple(r) for r in delivery.width_check(handmade).collect()) == want


def _random_lines(seed: int, count: int):
    """Made-up lines over a small alphabet rich in commas, quotes and blanks."""
    rng = random.Random(seed)
    pieces = ["1", "-7", "x", " ", "\t", ",", ",", '"', '""', "2020-01-01 00:00:00", "TRUE", "\r", "é"]
    return [(f"{rng.choice(['dim_networks', 'dim_lines'])}/r.csv", i,
             "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))))
            for i in range(count)]


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_random_lines_equal_brute_force(spark, seed):
    lines = _random_lines(seed, 3000)
    landing = spark.createDataFrame(lines, delivery.LANDING_SCHEMA)
    for table in ("dim_networks", "dim_lines"):
        rows, rejected, widths = _expected(lines, table)
        loaded = delivery.load_table(landing, table)
        assert Counter(tuple(r) for r in loaded.rows.collect()) == Counter(rows), table
        assert loaded.quarantine.count() == rejected, table
    want_widths = Counter(w for t in ("dim_networks", "dim_lines") for w in _expected(lines, t)[2])
    assert Counter(tuple(r) for r in delivery.width_check(landing).collect()) == want_widths
    got = delivery.quarantine_summary(landing)
    assert Counter(tuple(r) for r in got.collect()) == _expected_quarantine_summary(lines)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", STAR_TABLES)
def test_stored_rows_of_a_load(spark, table, folder):
    base = data_dir(folder)
    lines = [tuple(r) for r in spark.read.parquet(f"{base}/landing_lines.parquet").select("file_path", "line_no", "line").collect()]
    stored = getattr(jobs, f"load_{table}")(spark, base)
    assert stored.schema == table_schema(table)
    plain = lambda row: tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v for v in row)
    assert Counter(plain(r) for r in stored.collect()) == Counter(map(plain, _expected(lines, table)[0]))
