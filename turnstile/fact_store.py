"""Passenger counts stored by year and corrected in place.

The store holds one row per entry_exit_id, in one folder per year of its period.
Corrections rewrite only the years that they touch: those that hold an old row
of a corrected count and those where a new row belongs. The rewritten years go to
fresh folders, and :mod:`turnstile.commits` switches all of them at once, so a
count that moves to another year is at no time stored twice or not at all, and
an update that was stopped can simply be run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import workspace
from turnstile.commits import CommitLog
from turnstile.model import column_names, table_schema

FACT = "fact_passenger_entry_exit"

# Which of several rows of a count is right, NULL lowest: the latest, then the greatest values.
_ORDER = ("created_at", "total_entry_exit", "station_id", "date_id", "estimated_entries", "estimated_exits", "record_type",
          "data_source")
_YEAR_NAME = "coalesce(string(period_year), 'none')"

# Up to this many ids are sent to every task, some 300 MB in memory, so that the rows joined with them stay where they are.
BROADCAST_IDS = 4_000_000


def _with_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` whose entry_exit_id is in the stored ``ids`` ("left_semi") or not ("left_anti"); NULL equals NULL."""
    ids = ids.select(F.col("entry_exit_id").alias("wanted"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return rows.join(ids, F.col("entry_exit_id").eqNullSafe(F.col("wanted")), how)


def _once_and_repeated(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose entry_exit_id comes once, and all others. Only ids are exchanged to tell them apart."""
    ids = fact.groupBy("entry_exit_id").count().filter("count > 1").select("entry_exit_id")
    repeated = workspace.stored(ids, "repeated-counts")
    return _with_ids(fact, repeated, "left_anti"), _with_ids(fact, repeated, "left_semi")


def _one_each(once: DataFrame, repeated: DataFrame, choose: Callable[[Column], Column]) -> DataFrame:
    """One whole row per entry_exit_id, chosen by ``_ORDER`` where there are several."""
    chosen = repeated.groupBy("entry_exit_id").agg(choose(F.struct(*_ORDER)).alias("chosen")).select("entry_exit_id", "chosen.*")
    return once.select(*column_names(FACT)).unionByName(chosen)


def latest_counts(fact: DataFrame) -> DataFrame:
    """One whole row per entry_exit_id, the latest. ``fact`` is read more than once."""
    return _one_each(*_once_and_repeated(fact), F.max)


def first_and_later(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first delivered row of each count, and as corrections all rows of counts that have several.

    The first rows among the corrections change nothing.
    """
    once, repeated = _once_and_repeated(fact)
    return _one_each(once, repeated, F.min), repeated


class FactStore:
    """The counts stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")
        self._log = CommitLog(spark, f"{self._folder}/commits")

    def _current(self) -> tuple[int, dict[str, str]]:
        """The last commit's number and the folder of each year."""
        numbers = self._log.numbers()
        return (numbers[-1], self._log.read(numbers[-1])) if numbers else (0, {})

    def _read(self, folders: dict[str, str]) -> DataFrame:
        """The rows of these years. One scan reads all years that were written together."""
        together: dict[str, list[str]] = {}
        for path in folders.values():
            together.setdefault(path.rpartition("/")[0], []).append(path)
        parts = [self._spark.read.schema(table_schema(FACT).add("part", "string")).option("basePath", target).parquet(*paths)
                 .withColumn("period_year", F.expr("bigint(nullif(part, 'none'))")).drop("part")
                 for target, paths in together.items()]
        schema = table_schema(FACT).add("period_year", "long")
        return reduce(DataFrame.unionByName, parts) if parts else self._spark.createDataFrame([], schema)

    def counts(self) -> DataFrame:
        """All stored counts: entry_exit_id, period_year (NULL without a period) and the other columns of the fact."""
        key, *rest = column_names(FACT)
        return self._read(self._current()[1]).select(key, "period_year", *rest)

    def correct(self, corrections: DataFrame) -> list[str]:
        """Apply rows of the fact; each replaces the stored row of its entry_exit_id if it is later.

        Rows of unknown counts are added, so the first call fills an empty
        store. Returns the years that were rewritten ("none" for counts without
        a period). Two updates at once would lose one's work: the second to
        finish raises ``FileExistsError`` and can be run again.
        """
        number, folders = self._current()
        if folders:
            # They are read several times, so they are computed once. A first load, as large as the store, isn't copied.
            corrections = workspace.stored(corrections.select(*column_names(FACT)), "delivered-counts")
        new = latest_counts(corrections).withColumn("period_year", F.expr("floor(date_id / 10000)").cast("long"))
        if not folders:  # nothing to compare with or to keep
            written = self._write(new)
            if written:
                self._log.commit(written, after=number)
            return sorted(written)
        new = workspace.stored(new, "new-counts")
        # Only corrected counts are compared, and only those that change are written.
        old = _with_ids(self._read(folders), new, "left_semi").withColumn("stored", F.lit(True))
        same_id = F.col("old.entry_exit_id").eqNullSafe(F.col("new.entry_exit_id"))
        later = F.struct(*[F.col(f"new.{c}") for c in _ORDER]) > F.struct(*[F.col(f"old.{c}") for c in _ORDER])
        found = F.col("old.stored")
        changes = workspace.stored(
            new.alias("new").join(old.alias("old"), same_id, "left").filter(found.isNull() | later)
            .select("new.*", F.col("old.period_year").alias("old_year"), found.isNotNull().alias("known")), "fact-corrections")
        touched = (changes.select("period_year")
                   .unionByName(changes.filter("known").select(F.col("old_year").alias("period_year")))
                   .distinct().select(F.expr(_YEAR_NAME).alias("year")))
        years = sorted(row.year for row in touched.collect())
        if not years:
            return []
        kept = _with_ids(self._read({y: folders[y] for y in years if y in folders}), changes, "left_anti")
        written = self._write(kept.unionByName(changes.drop("old_year", "known")))
        left = {y: path for y, path in folders.items() if y not in years}
        self._log.commit({**left, **written}, after=number)
        return years

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to fresh folders and return that of each year."""
        target = f"{self._folder}/data/{uuid.uuid4().hex}"
        # Rebalancing spreads a large year over tasks and writes a small one as one file.
        (rows.withColumn("part", F.expr(_YEAR_NAME)).drop("period_year").hint("rebalance", "part")
         .write.partitionBy("part").parquet(target))
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        files = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return {name.removeprefix("part="): f"{target}/{name}" for name in names if name.startswith("part=")}


CORRECTED_COUNTS_SQL = """
SELECT entry_exit_id, date_id // 10000 AS period_year, station_id, date_id, total_entry_exit, estimated_entries,
       estimated_exits, record_type, data_source, created_at
FROM fact_passenger_entry_exit
QUALIFY ROW_NUMBER() OVER (PARTITION BY entry_exit_id ORDER BY created_at DESC NULLS LAST, total_entry_exit DESC NULLS LAST,
  station_id DESC NULLS LAST, date_id DESC NULLS LAST, estimated_entries DESC NULLS LAST, estimated_exits DESC NULLS LAST,
  record_type DESC NULLS LAST, data_source DESC NULLS LAST) = 1
"""
