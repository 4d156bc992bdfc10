"""Ready-to-run jobs: each takes a session and a base folder and returns a DataFrame.

The base folder holds the star as ``<base>/<table>.parquet`` and the raw CSV
delivery as ``<base>/landing_lines.parquet`` (one row per delivered line).
Jobs that publish tables write below the session's shared checkpoint folder
(see :mod:`turnstile.workspace`), each run into a fresh folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import fact_store, merging, publish, snapshots, workspace
from turnstile.operators import current, rollups, versions
from turnstile.plans import audits, quality, reports, service
from turnstile.sources import delivery
from turnstile.sources.parquet import read_star, read_table, table_path
from turnstile.streaming import late_counts as late

# Database the catalog job registers the gold tables in.
GOLD_DATABASE = "ridership_gold"

# What the publishing jobs return, over the six star tables registered under
# their names: the folder written twice holds the busiest stations once, and
# the refreshes hold each report's rows.
PARQUET_OVERWRITE_SQL = reports.BUSIEST_STATIONS_SQL
GOLD_REFRESH_SQL = reports.GOLD_REFRESH_SQL
CATALOG_TABLE_SQL = reports.row_count_sql(reports.GOLD_SQL, GOLD_DATABASE)


def _published(spark: SparkSession, table: str, report: DataFrame) -> DataFrame:
    """The report stored as its gold table in a fresh folder, and read back."""
    folder = publish.gold_folder(workspace.new_work_dir(spark, "report"), table)
    return spark.read.schema(report.schema).parquet(publish.save_gold_table(report, folder))


def busiest_stations(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_busiest_stations", reports.busiest_stations(read_star(spark, base)))


def passengers_by_year(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_passengers_by_year", reports.passengers_by_year(read_star(spark, base)))


def passengers_by_line(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_passengers_by_line", reports.passengers_by_line(read_star(spark, base)))


def passengers_by_network(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_passengers_by_network", reports.passengers_by_network(read_star(spark, base)))


def interchange_stations(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_interchange_stations", reports.interchange_stations(read_star(spark, base)))


def quarterly_trend(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_quarterly_trend", reports.quarterly_trend(read_star(spark, base)))


def night_tube_analysis(spark: SparkSession, base: str) -> DataFrame:
    return _published(spark, "gold_night_tube_analysis", reports.night_tube_analysis(read_star(spark, base)))


def station_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.station_rollup(read_table(spark, base, "fact_passenger_entry_exit"))


def period_rollup(spark: SparkSession, base: str) -> DataFrame:
    return rollups.period_rollup(read_table(spark, base, "fact_passenger_entry_exit"))


def station_period_history(spark: SparkSession, base: str) -> DataFrame:
    """Every passenger count with its station's current details, without doubling by repeated stations."""
    return current.station_period_history(read_table(spark, base, "fact_passenger_entry_exit"),
                                          read_table(spark, base, "dim_stations"))


def star_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Keys that make reports drop or repeat rows, with the passengers behind them."""
    return audits.star_key_audit(read_star(spark, base))


def fact_corrections(spark: SparkSession, base: str) -> DataFrame:
    """How far delivered corrections move each group of the passenger reports."""
    star, work = read_star(spark, base), workspace.new_work_dir(spark, "compared-rollups")
    audits.compared_rollups(star.fact).write.parquet(work)
    return audits.fact_corrections(star, spark.read.parquet(work))


def station_year_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Annual, quarterly and monthly passengers of each station and year, side by side."""
    return audits.station_year_reconciliation(read_star(spark, base))


def station_yearly_growth(spark: SparkSession, base: str) -> DataFrame:
    """Annual passengers of each station name against the year before."""
    return audits.station_yearly_growth(read_star(spark, base))


def line_passengers_in_force(spark: SparkSession, base: str) -> DataFrame:
    """Passengers per line and year, from stations that the line served at the time."""
    return service.line_passengers_in_force(read_star(spark, base))


def fewest_line_changes(spark: SparkSession, base: str) -> DataFrame:
    """The fewest line changes from the hub station to every other."""
    return service.fewest_line_changes(read_star(spark, base))


def station_versions(spark: SparkSession, base: str) -> DataFrame:
    """When each name, network and night flag of a station held."""
    return versions.station_versions(read_table(spark, base, "dim_stations"))


def missing_counts(spark: SparkSession, base: str) -> DataFrame:
    """Periods without a passenger count between a station's others."""
    return quality.missing_counts(read_star(spark, base))


def unusual_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts far above or below what their station usually reports."""
    return quality.unusual_counts(read_star(spark, base))


def station_name_matches(spark: SparkSession, base: str) -> DataFrame:
    """Station names that may be spellings of one station."""
    return quality.station_name_matches(read_star(spark, base))


def _landing(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landing_lines")


def _loaded(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The table's typed rows, stored in a fresh folder beside the quarantine of its rejected lines."""
    output = workspace.new_work_dir(spark, "load")
    own = _landing(spark, base).filter(F.col("file_path").startswith(f"{table}/"))
    publish.save_loaded_tables(own, output, (table,))
    return read_table(spark, output, table)


def load_dim_date(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "dim_date")


def load_dim_lines(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "dim_lines")


def load_dim_networks(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "dim_networks")


def load_dim_stations(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "dim_stations")


def load_fact_passenger_entry_exit(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "fact_passenger_entry_exit")


def load_fact_station_lines(spark: SparkSession, base: str) -> DataFrame:
    return _loaded(spark, base, "fact_station_lines")


def csv_star_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows loaded and lines rejected per table, after storing the six tables and one quarantine."""
    return publish.save_loaded_tables(_landing(spark, base), workspace.new_work_dir(spark, "star"))


def csv_width_check(spark: SparkSession, base: str) -> DataFrame:
    return delivery.width_check(_landing(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    return delivery.quarantine_summary(_landing(spark, base))


def gold_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The seven gold tables refreshed from the Parquet star into a fresh folder."""
    output = workspace.new_work_dir(spark, "gold")
    return publish.gold_refresh(read_star(spark, base), output)


def csv_gold_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The seven gold tables refreshed from the raw CSV delivery into a fresh folder."""
    output = workspace.new_work_dir(spark, "csv-gold")
    return publish.csv_gold_refresh(_landing(spark, base), output)


def delivery_merge_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The seven gold tables after the CSV delivery was merged into the Parquet star."""
    output = workspace.new_work_dir(spark, "merged-star")
    return merging.merge_delivery(read_star(spark, base), _landing(spark, base), f"{output}/star", f"{output}/gold")


def gold_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Two snapshots of the gold tables, of the Parquet star and of the CSV delivery, compared by their totals."""
    output = workspace.new_work_dir(spark, "gold-snapshots")
    snapshots.publish_snapshot(spark, output, lambda folder: publish.gold_refresh(read_star(spark, base), folder))
    snapshots.publish_snapshot(spark, output, lambda folder: publish.csv_gold_refresh(_landing(spark, base), folder))
    return snapshots.snapshot_totals(spark, output)


def corrected_fact_store(spark: SparkSession, base: str) -> DataFrame:
    """The passenger counts stored by year as first delivered, then corrected by all later deliveries."""
    first, later = fact_store.first_and_later(read_table(spark, base, fact_store.FACT))
    store = fact_store.FactStore(spark, workspace.new_work_dir(spark, "fact-store"))
    store.correct(first)
    store.correct(later)
    return store.counts()


def late_counts(spark: SparkSession, base: str) -> DataFrame:
    """Passenger counts that arrived more than a year after their period ended, from the fact read as a stream."""
    output = workspace.new_work_dir(spark, "late-counts")
    return late.catch_up(late.fact_stream(spark, table_path(base, late.FACT)), read_table(spark, base, "dim_date"),
                         f"{output}/counts", f"{output}/state")


def parquet_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """The busiest stations written twice to one folder, then read back."""
    folder = workspace.new_work_dir(spark, "busiest-stations")
    report = reports.busiest_stations(read_star(spark, base))
    publish.save_gold_table(report, folder)
    publish.save_gold_table(report, folder)
    return spark.read.parquet(folder)


def catalog_table(spark: SparkSession, base: str, database: str = GOLD_DATABASE) -> DataFrame:
    """The gold tables registered in ``database`` and counted by name.

    The current database is restored afterwards; the result reads the tables
    through their qualified names.
    """
    previous = spark.catalog.currentDatabase()
    output = workspace.new_work_dir(spark, "catalog-gold")
    try:
        publish.gold_refresh(read_star(spark, base), output, database)
    finally:
        spark.catalog.setCurrentDatabase(previous)
    return publish.registered_counts(spark, database)
