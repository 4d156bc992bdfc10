"""Publishing: folders replaced on every write, tables registered by name, and
full refreshes equal to the reports they publish."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duckdb_rows
from turnstile import jobs, publish
from turnstile.plans import reports
from turnstile.plans.reports import GOLD_TABLES
from turnstile.sources import delivery
from turnstile.sources.parquet import read_star


def _folder_rows(spark, output, table):
    return spark.read.parquet(os.path.join(output, table))


def test_overwrite_replaces_other_schema(spark, scratch):
    folder = os.path.join(scratch, "busiest")
    spark.range(5).withColumnRenamed("id", "unrelated").write.parquet(folder)
    report = reports.busiest_stations(read_star(spark, data_dir("odd")))
    publish.save_gold_table(report, folder)
    publish.save_gold_table(report, folder)
    back = spark.read.parquet(folder)
    assert back.dtypes == [("station_name", "string"), ("total_passengers", "bigint")]
    assert_same_rows(back, duckdb_rows(data_dir("odd"), reports.BUSIEST_STATIONS_SQL))


@pytest.mark.parametrize("name", ["parquet_overwrite", "gold_refresh", "catalog_table"])
def test_publishing_jobs_equal_sql(spark, name):
    sql = {"parquet_overwrite": jobs.PARQUET_OVERWRITE_SQL, "gold_refresh": jobs.GOLD_REFRESH_SQL,
           "catalog_table": jobs.CATALOG_TABLE_SQL}[name]
    base = data_dir("sf0.01")
    assert_same_rows(getattr(jobs, name)(spark, base), duckdb_rows(base, sql))


def test_refresh_tables_equal_reports_and_rerun_replaces(spark, scratch):
    base = data_dir("odd")
    output = os.path.join(scratch, "gold")
    # A stopped earlier run: one folder holds stale rows, one is missing.
    spark.range(3).write.parquet(os.path.join(output, "gold_busiest_stations"))
    star = read_star(spark, base)
    for _ in range(2):
        counts = {r.table_name: r.num_rows for r in publish.gold_refresh(star, output).collect()}
    assert set(counts) == set(GOLD_TABLES)
    for table, sql in reports.GOLD_SQL.items():
        back = _folder_rows(spark, output, table)
        assert_same_rows(back, duckdb_rows(base, sql))
        assert back.count() == counts[table]


def test_catalog_reads_new_rows_after_second_refresh(spark, scratch):
    database = "turnstile_test_catalog"
    output = os.path.join(scratch, "gold")
    spark.catalog.setCurrentDatabase("default")
    star = read_star(spark, data_dir("sf0.01"))
    publish.gold_refresh(star, output, database).collect()
    assert spark.catalog.currentDatabase() == database
    first = spark.table(f"{database}.gold_passengers_by_line").count()
    assert spark.table(f"{database}.gold_night_tube_analysis").count() == 3
    # Second refresh over a star whose facts all lack a night flag group.
    trimmed = star.with_fact(star.fact.filter(F.col("station_id") < 0))
    publish.gold_refresh(trimmed, output, database).collect()
    assert spark.table(f"{database}.gold_night_tube_analysis").count() == 0
    assert spark.table(f"{database}.gold_passengers_by_line").count() <= first
    spark.catalog.setCurrentDatabase("default")


def test_catalog_job_restores_current_database(spark):
    spark.catalog.setCurrentDatabase("default")
    rows = jobs.catalog_table(spark, data_dir("odd")).collect()
    assert spark.catalog.currentDatabase() == "default"
    assert {r.table_name for r in rows} == set(GOLD_TABLES)
    assert {r.database for r in rows} == {jobs.GOLD_DATABASE}


def test_csv_refresh_equals_reports_over_loaded_tables(spark, scratch):
    landing = spark.read.parquet(f"{data_dir('sf0.01')}/landing_lines.parquet")
    output = os.path.join(scratch, "csv-gold")
    counts = {r.table_name: r.num_rows
              for r in publish.csv_gold_refresh(landing, output).collect()}
    direct = reports.gold_reports(delivery.load_star(landing).star)
    for table in GOLD_TABLES:
        want = [tuple(r) for r in direct[table].collect()]
        assert_same_rows(_folder_rows(spark, output, table), want)
        assert counts[table] == len(want)
    quarantine = spark.read.parquet(os.path.join(output, publish.QUARANTINE_TABLE))
    assert quarantine.count() == delivery.load_star(landing).quarantine.count()


def test_managed_tables_and_views_are_not_dropped(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS turnstile_test_managed")
    spark.range(4).write.mode("overwrite").saveAsTable("turnstile_test_managed.own")
    spark.sql("CREATE OR REPLACE VIEW turnstile_test_managed.seen AS SELECT 1 AS one")
    folder = publish.save_gold_table(spark.range(2), os.path.join(scratch, "t"))
    for name in ("own", "seen"):
        with pytest.raises(ValueError):
            publish.register_table(spark, "turnstile_test_managed", name, folder)
    assert spark.table("turnstile_test_managed.own").count() == 4


def test_publishing_runs_in_the_callers_job_group(spark, scratch):
    context = spark.sparkContext
    context.setJobGroup("publish-test", "writes of the test")
    try:
        before = set(context.statusTracker().getJobIdsForGroup("publish-test"))
        publish.publish_reports(spark, {"a": spark.range(3), "b": spark.range(4)}, scratch)
        assert len(set(context.statusTracker().getJobIdsForGroup("publish-test")) - before) >= 2
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_stored_load_has_rows_and_quarantine(spark, scratch):
    # Lines made up for the test, with very long quoted names.
    stamp = "2024-01-01 00:00:00"
    name = 'x""y,' * 40_000
    lines = [("dim_lines/p.csv", 1, f'1,"{name}",red,t,{stamp},{stamp}'), ("dim_lines/p.csv", 2, f'2,"{name},red,t,{stamp},{stamp}'),
             ("dim_lines/p.csv", 3, f"3,short,red,t,{stamp},{stamp}")]
    landing = spark.createDataFrame(lines, "file_path string, line_no long, line string")
    for part in (landing, landing.filter("line_no < 3")):
        summary = {r.table_name: (r.rows_loaded, r.lines_rejected) for r in publish.save_loaded_tables(part, scratch).collect()}
    assert summary["dim_lines"] == (1, 1) and summary["dim_date"] == (0, 0)
    assert [r.line_name for r in read_star(spark, scratch).dim_lines.collect()] == [name.replace('""', '"')]
    rejected = spark.read.parquet(os.path.join(scratch, publish.QUARANTINE_TABLE)).collect()
    assert [(r.line_no, r.line) for r in rejected] == [(2, lines[1][2])]
