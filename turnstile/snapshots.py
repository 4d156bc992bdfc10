"""The seven gold tables published as one snapshot, which readers switch to in one step.

``publish.gold_refresh`` replaces one folder after another, so whoever reads
meanwhile can meet new and old tables. Here every publication has folders of its
own under ``<output>/data``, and :mod:`turnstile.commits` in
``<output>/snapshots`` says which is current. Nothing is deleted: whoever owns
the output can remove the folders of snapshots that nobody reads any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import publish
from turnstile.commits import CommitLog
from turnstile.plans.reports import GOLD_TABLES

# What the tables add up for a comparison of snapshots.
MEASURES = {table: "num_lines" if table == "gold_interchange_stations" else "total_passengers" for table in GOLD_TABLES}


def _log(spark: SparkSession, output: str) -> CommitLog:
    return CommitLog(spark, f"{output.rstrip('/')}/snapshots")


def publish_snapshot(spark: SparkSession, output: str, refresh: Callable[[str], object]) -> int:
    """Make the gold tables that ``refresh`` writes to the folder it is given the current snapshot.

    Returns the snapshot's number. If ``refresh`` fails or the job is stopped,
    the snapshot before stays current, and the next publication starts afresh.
    """
    folder = f"{output.rstrip('/')}/data/{uuid.uuid4().hex}"
    refresh(folder)
    return _log(spark, output).commit({"folder": folder})


def read_snapshot(spark: SparkSession, output: str, number: int | None = None) -> dict[str, DataFrame]:
    """The seven gold tables of one publication, the current one unless a number is given."""
    found = _log(spark, output).read(number)
    if found is None:
        raise LookupError(f"{output} has no snapshot")
    return {table: spark.read.parquet(publish.gold_folder(found["folder"], table)) for table in GOLD_TABLES}


def snapshot_totals(spark: SparkSession, output: str) -> DataFrame:
    """Per snapshot and table: snapshot, table_name, num_rows, total (of its passengers or lines) and is_current."""
    numbers = _log(spark, output).numbers()
    counts = [table.agg(F.count(F.lit(1)).alias("num_rows"), F.sum(MEASURES[name]).alias("total"))
              .select(F.lit(number).cast("int").alias("snapshot"), F.lit(name).alias("table_name"), "num_rows", "total",
                      F.lit(number == numbers[-1]).alias("is_current"))
              for number in numbers for name, table in read_snapshot(spark, output, number).items()]
    return reduce(DataFrame.unionByName, counts)
