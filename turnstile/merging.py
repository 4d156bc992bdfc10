"""Taking a CSV delivery into the star already held, instead of loading everything again.

A delivered row replaces the held rows with its id. The merged star is stored in
fresh folders and becomes current in one step (:mod:`turnstile.commits`), then
the gold tables are refreshed from it. A job that was stopped can be run again
with the same delivery: taking it in twice changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import publish, workspace
from turnstile.commits import CommitLog
from turnstile.model import STAR_TABLES, Star, column_names
from turnstile.snapshots import MEASURES
from turnstile.sources.delivery import stage_delivery
from turnstile.sources.parquet import read_star


def _log(spark: SparkSession, folder: str) -> CommitLog:
    return CommitLog(spark, f"{folder.rstrip('/')}/versions")


def current_star(spark: SparkSession, folder: str) -> Star:
    """The star as the last delivery left it."""
    found = _log(spark, folder).read()
    if found is None:
        raise LookupError(f"{folder} holds no star")
    return read_star(spark, found["folder"])


def merged_table(table: str, held: DataFrame, loaded: DataFrame) -> DataFrame:
    """All loaded rows, repeats included, and the held rows whose id none of them has. NULL ids equal each other."""
    key = column_names(table)[0]
    delivered = loaded.select(F.col(key).alias("delivered")).distinct()
    return held.join(delivered, F.col(key).eqNullSafe(F.col("delivered")), "left_anti").unionByName(loaded)


def merge_delivery(held: Star, landing: DataFrame, folder: str, output: str) -> DataFrame:
    """Merge the delivered lines into ``held``, make that the current star of ``folder``, and refresh ``output``.

    Rejected lines replace nothing; they are stored beside the gold tables.
    Returns per gold table: table_name, num_rows and total (of its passengers
    or lines).
    """
    spark, staging = landing.sparkSession, workspace.new_work_dir(landing.sparkSession, "delivery")
    target = f"{folder.rstrip('/')}/data/{uuid.uuid4().hex}"
    try:
        loaded = stage_delivery(landing, staging)
        rows, own = held.tables(), loaded.star.tables()
        publish.publish_reports(spark, {f"{t}.parquet": merged_table(t, rows[t], own[t]) for t in STAR_TABLES}, target)
        _log(spark, folder).commit({"folder": target})
        publish.save_gold_table(loaded.quarantine, f"{output.rstrip('/')}/{publish.QUARANTINE_TABLE}")
    finally:
        publish.remove_folder(spark, staging)
    publish.gold_refresh(current_star(spark, folder), output)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(publish.gold_folder(output, name)).agg(F.count(F.lit(1)).alias("num_rows"), F.sum(measure).alias("total"))
        .select(F.lit(name).alias("table_name"), "num_rows", "total") for name, measure in MEASURES.items()])
