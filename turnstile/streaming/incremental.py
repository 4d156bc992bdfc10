"""Incremental gold refresh: keep the seven reports current as delivery files arrive.

Delivered lines (``file_path``, ``line_no``, ``line``) are read as a Structured
Streaming file source, so files may arrive in any order and one delivery
file's lines may be spread over several arrival files and batches. Every
micro-batch goes through ``foreachBatch``:

1. The batch's lines are parsed once with the declared schemas. The rejected
   ones are kept in ``<state>/quarantine/batch_id=<id>``; the parsed lines
   are deleted when the batch is done.
2. The batch's fact rows are folded into the running fact rollups: version
   ``<id>`` is version ``<id> - 1`` plus this batch's rollups, re-aggregated.
   Two folders take turns, so however long the stream runs and however often it
   is restarted, only the last two versions exist.
   The rollups hold one row per station and per period, so a batch costs what
   its own lines and the rollups cost, never a rescan of earlier facts.
3. The dimension and membership rows are kept as running versions as well:
   a batch that delivered such lines writes version ``<id>``, the newest
   earlier version plus its own loaded rows, in place of the version before
   that; other batches reuse the newest. Reports therefore read one folder, not every batch's lines.
4. All seven gold tables are recomputed from the current rollups and all
   dimension and membership rows seen so far, and their folders replaced.
   Dimension lines that arrive after their facts therefore still apply, and
   nothing that an output folder held before remains.

A version depends only on the one before it, which stays until a later batch
has started, and on the batch's lines, which the source replays unchanged after
a failure. So a batch that is run again after a stop (the checkpoint had not
recorded it as done) gives the same result, and each delivered line counts
exactly once, while lines repeated in the input count as often as they appear.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from turnstile import publish
from turnstile.model import STAR_TABLES, Star, table_schema
from turnstile.operators.rollups import fact_rollups, split_rollups
from turnstile.plans.reports import (
    BUSIEST_STATIONS_K, GOLD_TABLES, INTERCHANGE_STATIONS_K, gold_reports,
)
from turnstile.sources.delivery import (
    LANDING_SCHEMA, QUARANTINE_COLUMNS, parse_delivery, stored_parse_schema,
)

FACT = "fact_passenger_entry_exit"
DIMENSION_TABLES = tuple(t for t in STAR_TABLES if t != FACT)
ROLLUP_KEYS = ("rollup", "station_id", "date_id")


# No arrival file is too old to be read; Spark's own default skips those that
# are a week older than the newest. The query remembers the path of every file.
MAX_FILE_AGE = "36500d"


def quarantine_folder(state: str) -> str:
    return f"{state.rstrip('/')}/quarantine"


def version_folder(state: str, kind: str, slot: int) -> str:
    """One of the two folders that hold versions of the rollups or dimensions in turn."""
    return f"{state.rstrip('/')}/{kind}/{slot}"


def checkpoint_folder(state: str) -> str:
    return f"{state.rstrip('/')}/checkpoint"


def delivery_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                    max_file_age: str = MAX_FILE_AGE) -> DataFrame:
    """Delivered lines stored as Parquet files in ``folder``, read as a stream.

    Files older than the newest by more than ``max_file_age`` are skipped.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the version in ``folder``. Its number is the name of an empty file, written last."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_version-{batch_id}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()


def _versions(spark: SparkSession, state: str, kind: str) -> dict[int, str]:
    """The complete versions and their folders."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{version_folder(state, kind, 0)[:-1]}[01]/_version-*")
    statuses = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {int(st.getPath().getName().split("-")[1]): st.getPath().getParent().toString() for st in (statuses or [])}


def _fs_delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def delivered_tables(spark: SparkSession, batch_folder: str) -> set[str]:
    """Star tables with a ``table_name=`` folder among a batch's parsed lines.

    Read from the folder listing, so it costs no Spark job. A table whose
    lines were all rejected still counts, which at worst rewrites a dimension
    version unchanged.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{batch_folder}/table_name=*")
    statuses = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    names = {unquote(st.getPath().getName().split("=", 1)[1])
             for st in (statuses or []) if st.isDirectory()}
    return names & set(STAR_TABLES)


def _dimension_schema() -> T.StructType:
    """Stored dimension rows: one struct column per non-fact star table, and table_name."""
    return T.StructType([f for f in stored_parse_schema().fields
                         if f.name in DIMENSION_TABLES or f.name == "table_name"])


def dimension_star(spark: SparkSession, folder: str) -> Star:
    """The dimension and membership rows of the version in ``folder``, with an empty fact.

    The fact is left empty because the reports of a batch read it only
    through the running rollups.
    """
    dims = spark.read.schema(_dimension_schema()).parquet(folder)
    tables = {t: dims.filter(F.col("table_name") == t).select(f"{t}.*") for t in DIMENSION_TABLES}
    tables[FACT] = spark.createDataFrame([], table_schema(FACT))
    return Star.from_tables(tables)


def quarantine(spark: SparkSession, state: str) -> DataFrame:
    """The rejected lines of all batches applied so far, with path, line number and reason."""
    schema = T.StructType([T.StructField(c, T.LongType() if c == "line_no" else T.StringType()) for c in QUARANTINE_COLUMNS])
    return spark.read.schema(schema).parquet(quarantine_folder(state))


def _add_rollups(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    if previous is None:
        return batch
    return (previous.unionByName(batch).groupBy(*ROLLUP_KEYS)
            .agg(F.sum("total_passengers").alias("total_passengers"),
                 F.sum("num_records").alias("num_records"),
                 F.sum("num_measured").alias("num_measured")))


class BatchApplier:
    """The ``foreachBatch`` function of the incremental refresh."""

    def __init__(self, state: str, output: str, database: str | None,
                 busiest_k: int, interchange_k: int):
        self.state, self.output, self.database = state, output, database
        self.busiest_k, self.interchange_k = busiest_k, interchange_k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.state.rstrip('/')}/parsed/{batch_id}-{uuid.uuid4().hex[:12]}"
        try:
            parse_delivery(batch).write.partitionBy("table_name").parquet(folder)
            self._apply(spark, folder, batch_id)
        finally:
            _fs_delete(spark, folder)

    def _apply(self, spark: SparkSession, folder: str, batch_id: int) -> None:
        """Publish what the parsed lines of ``folder`` lead to."""
        parsed = spark.read.schema(stored_parse_schema()).parquet(folder)
        (parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
         .write.mode("overwrite").parquet(f"{quarantine_folder(self.state)}/batch_id={batch_id}"))
        changed = delivered_tables(spark, folder)
        # The rollups and the dimension version are independent writes: run them at once,
        # in the stream's job group, so that stopping the stream stops them too.
        with ThreadPoolExecutor(max_workers=2) as pool:
            rollups = pool.submit(inheritable_thread_target(spark)(self._write_rollups), parsed, batch_id)
            dimensions = pool.submit(inheritable_thread_target(spark)(self._current_dimensions), parsed, changed, batch_id)
            current, dims = rollups.result(), dimensions.result()
        station_totals, period_totals = split_rollups(spark.read.parquet(current))
        reports = gold_reports(dimension_star(spark, dims), station_totals,
                               period_totals, self.busiest_k, self.interchange_k)
        publish.publish_reports(spark, reports, self.output, self.database)

    def _write_rollups(self, parsed: DataFrame, batch_id: int) -> str:
        """Write rollup version ``batch_id``: version ``batch_id - 1`` plus the batch's facts."""
        spark = parsed.sparkSession
        facts = parsed.filter((F.col("table_name") == FACT) & F.col("reason").isNull()).select(f"{FACT}.*")
        previous = None
        if batch_id > 0:
            before = _versions(spark, self.state, "rollups").get(batch_id - 1)
            if before is None:
                raise RuntimeError(f"rollups of batch {batch_id - 1} missing under {self.state}")
            previous = spark.read.parquet(before)
        current = version_folder(self.state, "rollups", batch_id % 2)
        _write_version(_add_rollups(previous, fact_rollups(facts)), current, batch_id)
        return current

    def _current_dimensions(self, parsed: DataFrame, changed: set[str], batch_id: int) -> str:
        """The folder that holds every dimension and membership row so far.

        A batch that delivered such lines writes version ``batch_id``: the
        newest earlier version plus its own loaded rows. Other batches reuse
        the newest earlier version, so the rows are read from one folder
        rather than from every batch's lines.
        """
        spark = parsed.sparkSession
        earlier = {v: folder for v, folder in _versions(spark, self.state, "dimensions").items() if v < batch_id}
        prior = earlier[max(earlier)] if earlier else None
        if prior is not None and not changed & set(DIMENSION_TABLES):
            return prior
        own = parsed.filter(F.col("table_name").isin(*DIMENSION_TABLES) & F.col("reason").isNull())
        rows = own.select(*DIMENSION_TABLES, "table_name")
        if prior is not None:
            rows = spark.read.schema(_dimension_schema()).parquet(prior).unionByName(rows)
        current = version_folder(self.state, "dimensions", 1 if prior is not None and prior.endswith("/0") else 0)
        _write_version(rows, current, batch_id)
        return current


def start(lines: DataFrame, output: str, state: str, database: str | None = None,
          available_now: bool = False, processing_time: str | None = None,
          busiest_k: int = BUSIEST_STATIONS_K,
          interchange_k: int = INTERCHANGE_STATIONS_K) -> StreamingQuery:
    """Start keeping the gold tables of ``output`` current from a stream of lines.

    ``state`` holds the rejected lines, the running rollups and the streaming
    checkpoint; restarting with the same ``state`` resumes where the last run
    stopped. ``available_now`` processes what has arrived and stops;
    otherwise batches run every ``processing_time`` (default: back to back).
    """
    writer = (lines.writeStream
              .foreachBatch(BatchApplier(state, output, database, busiest_k, interchange_k))
              .option("checkpointLocation", checkpoint_folder(state)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def catch_up(spark: SparkSession, arrivals: str, output: str, state: str,
             database: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply every arrival file not yet applied, then return the gold row counts.

    Returns one row per gold table (table_name, num_rows) read back from
    ``output``.
    """
    query = start(delivery_stream(spark, arrivals, max_files_per_trigger), output, state,
                  database, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return publish.read_back_counts(
        spark, {t: publish.gold_folder(output, t) for t in GOLD_TABLES})
