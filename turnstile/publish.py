"""Publishing reports: Parquet gold folders, a database, and the full refresh.

A refresh computes the seven ridership reports and replaces one Parquet folder
per report under an output folder. Each write is a full overwrite, so running
the refresh again after a stop or failure at any point leaves all seven
folders complete and current. When a database is named, every folder is also
registered in it as an external table and refreshed after each write, so a
read by name sees the new files at once.

The fact is scanned once per refresh: both fact rollups are computed in one
grouping-sets aggregation, written to a fresh work folder under the session's
shared checkpoint folder (which also cuts the lineage, so a lost executor
never forces a rescan of the fact), and every report reads the small rollup.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import workspace
from turnstile.model import STAR_TABLES, Star
from turnstile.operators.rollups import fact_rollups, split_rollups
from turnstile.plans.reports import BUSIEST_STATIONS_K, GOLD_TABLES, INTERCHANGE_STATIONS_K, gold_reports
from turnstile.sources.delivery import read_delivery_files, stage_delivery

# Folder of rejected lines beside the tables of a CSV load.
QUARANTINE_TABLE = "delivery_quarantine"

# Reports written at once by a refresh: all seven, as each is a small job.
PUBLISH_PARALLELISM = 7


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` when missing and make it the current database."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    spark.catalog.setCurrentDatabase(database)


def save_gold_table(df: DataFrame, folder: str) -> str:
    """Replace the contents of ``folder`` with the rows of ``df`` as Parquet.

    Whatever the folder held, files of another schema included, is replaced;
    rows are never appended. Returns the folder.
    """
    df.write.mode("overwrite").parquet(folder)
    return folder


def _table_details(spark: SparkSession, qualified: str) -> dict[str, str]:
    """What the catalog says of a table, such as its Type and Location."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").select("col_name", "data_type").collect()
    return {r.col_name: r.data_type for r in rows if r.col_name in ("Type", "Location")}


def _same_folder(spark: SparkSession, a: str | None, b: str) -> bool:
    if a is None:
        return False
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def qualify(p: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(conf).makeQualified(path).toString().rstrip("/")

    return qualify(a) == qualify(b)


def register_table(spark: SparkSession, database: str, table: str, folder: str) -> str:
    """Make ``database.table`` an external Parquet table over ``folder``.

    An existing table over the same folder is refreshed so readers see the
    latest files; one over another folder is re-pointed (dropping an external
    table keeps its data). A view or a managed table of that name, whose data
    dropping would delete, is left alone and raises ``ValueError``. Returns the
    qualified name.
    """
    qualified = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(qualified):
        details = _table_details(spark, qualified)
        if details.get("Type") != "EXTERNAL":
            raise ValueError(f"{qualified} exists and is not an external table")
        if _same_folder(spark, details.get("Location"), folder):
            spark.catalog.refreshTable(qualified)
            return qualified
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{table}", path=folder, source="parquet")
    return qualified


def gold_folder(output: str, table: str) -> str:
    return f"{output.rstrip('/')}/{table}"


def read_back_counts(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """One row per folder: table_name and the number of rows it holds, read lazily."""
    counts = [spark.read.parquet(folder).groupBy().count()
              .select(F.lit(name).alias("table_name"), F.col("count").alias("num_rows"))
              for name, folder in folders.items()]
    return reduce(DataFrame.unionByName, counts)


def _materialise(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a work folder that the calling job made itself."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def publish_reports(spark: SparkSession, reports: dict[str, DataFrame], output: str,
                    database: str | None = None, parallelism: int = PUBLISH_PARALLELISM) -> dict[str, str]:
    """Write each report to ``<output>/<table>``, registering it when a database
    is given. Returns table name -> folder.

    The reports are small and independent, so up to ``parallelism`` of them are
    written at once as concurrent Spark jobs; registration follows in the
    order of ``reports`` once every folder is written.
    """
    if database:
        ensure_database(spark, database)
    folders = {table: gold_folder(output, table) for table in reports}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # Each thread takes over the caller's job group, so cancelling it stops the writes.
        save = [inheritable_thread_target(spark)(save_gold_table) for _ in reports]
        writes = [pool.submit(save[k], df, folders[table]) for k, (table, df) in enumerate(reports.items())]
        for write in writes:
            write.result()
    if database:
        for table, folder in folders.items():
            register_table(spark, database, table, folder)
    return folders


def gold_refresh(star: Star, output: str, database: str | None = None,
                 busiest_k: int = BUSIEST_STATIONS_K,
                 interchange_k: int = INTERCHANGE_STATIONS_K) -> DataFrame:
    """Full refresh of the seven gold tables from ``star`` into ``output``.

    When ``database`` is given it is created if missing, made current, and
    holds each gold table as an external table over its folder. Returns one
    row per written table (table_name, num_rows), counted by reading the
    folder back.
    """
    spark = star.fact.sparkSession
    work = workspace.new_work_dir(spark, "gold-refresh-rollups")
    rollups = _materialise(fact_rollups(star.fact), work)
    station_totals, period_totals = split_rollups(rollups)
    reports = gold_reports(star, station_totals, period_totals, busiest_k, interchange_k)
    try:
        folders = publish_reports(spark, reports, output, database)
    finally:
        remove_folder(spark, work)
    return read_back_counts(spark, {t: folders[t] for t in GOLD_TABLES})


def registered_counts(spark: SparkSession, database: str,
                      tables: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    """One row per gold table of ``database``: database, table_name and the row
    count read through the qualified name."""
    counts = [spark.table(f"{_quote(database)}.{_quote(t)}").groupBy().count()
              .select(F.lit(database).alias("database"), F.lit(t).alias("table_name"),
                      F.col("count").alias("num_rows"))
              for t in tables]
    return reduce(DataFrame.unionByName, counts)


def csv_gold_refresh(landing: DataFrame, output: str, database: str | None = None,
                     busiest_k: int = BUSIEST_STATIONS_K,
                     interchange_k: int = INTERCHANGE_STATIONS_K) -> DataFrame:
    """The end-to-end job: load a CSV delivery, then refresh the gold tables.

    ``landing`` holds the delivered lines (see :mod:`turnstile.sources.delivery`).
    The delivery's rejected lines are published as
    ``<output>/delivery_quarantine``; they take part in no report. Returns what
    :func:`gold_refresh` returns.
    """
    staging = workspace.new_work_dir(landing.sparkSession, "delivery")
    try:
        loaded = stage_delivery(landing, staging)
        save_gold_table(loaded.quarantine, f"{output.rstrip('/')}/{QUARANTINE_TABLE}")
        return gold_refresh(loaded.star, output, database, busiest_k, interchange_k)
    finally:
        remove_folder(landing.sparkSession, staging)


def csv_folder_refresh(spark: SparkSession, delivery: str, output: str) -> DataFrame:
    """:func:`csv_gold_refresh` from CSV files in ``<delivery>/<table>`` folders.

    Returns the rejected lines with their place, for correction: file_path
    (below ``delivery``), line_no, line and reason.
    """
    work = workspace.new_work_dir(spark, "delivery-lines")
    try:
        csv_gold_refresh(read_delivery_files(spark, delivery, work), output)
    finally:
        remove_folder(spark, work)
    return (spark.read.parquet(gold_folder(output, QUARANTINE_TABLE))
            .select("file_path", "line_no", "line", "reason"))


def save_loaded_tables(landing: DataFrame, output: str, tables: tuple[str, ...] = STAR_TABLES) -> DataFrame:
    """Load star tables from delivered lines and store them with one quarantine.

    The lines are parsed once. ``<output>/<table>.parquet`` holds the typed
    rows, so :func:`turnstile.sources.parquet.read_star` reads them, and
    ``<output>/delivery_quarantine`` the rejected lines; earlier contents are
    replaced. Returns table_name, rows_loaded and lines_rejected per table.
    """
    spark, staging = landing.sparkSession, workspace.new_work_dir(landing.sparkSession, "delivery")
    try:
        loaded = stage_delivery(landing, staging, tables)
        parts = {f"{t}.parquet": loaded.star.tables()[t] for t in tables}
        publish_reports(spark, {**parts, QUARANTINE_TABLE: loaded.quarantine}, output)
    finally:
        remove_folder(spark, staging)
    rows = read_back_counts(spark, {t: gold_folder(output, f"{t}.parquet") for t in tables})
    rejected = (spark.read.parquet(gold_folder(output, QUARANTINE_TABLE)).groupBy("table_name")
                .agg(F.count("*").alias("lines_rejected")))
    return (rows.join(rejected, "table_name", "left")
            .select("table_name", F.col("num_rows").alias("rows_loaded"),
                    F.coalesce("lines_rejected", F.lit(0)).cast("bigint").alias("lines_rejected")))
