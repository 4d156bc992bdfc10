"""Passenger counts reported as they arrive if they come long after their period ended.

Such counts change years that were already reported. Each is written with the
micro-batch that brings it, exactly once: the stream remembers the late rows it
has written, so that copies in later batches or after a restart are dropped.
Only late rows are remembered, a few per cent of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.model import column_names, table_schema

FACT = "fact_passenger_entry_exit"

# Days after the end of its period from which on a count is late.
LATE_DAYS = 365

COLUMNS = ("entry_exit_id", "station_id", "date_id", "total_entry_exit", "created_at", "period_end", "days_after")


def fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the fact from the Parquet file or folder ``path``, read as a stream."""
    reader = spark.readStream.schema(table_schema(FACT)).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Only folders can be streamed by name; the pattern matches nothing but the path, file or folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def late_counts(fact: DataFrame, dates: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Distinct rows of ``fact``, a stream or a table, created more than ``late_days`` days after their period ended.

    A period ends on the latest day that its rows of ``dates`` have. Days are
    those of UTC. Rows without a creation time, period or end are never late.
    """
    ends = dates.groupBy("date_id").agg(F.max("period_end").alias("period_end")).filter("period_end IS NOT NULL")
    created = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86_400).cast("int"))
    return (fact.select(*column_names(FACT)).join(ends, "date_id").withColumn("days_after", F.datediff(created, "period_end"))
            .filter(F.col("days_after") > late_days).dropDuplicates(column_names(FACT)).select(*COLUMNS))


def start(fact: DataFrame, dates: DataFrame, output: str, state: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep appending late counts of the stream ``fact`` to the Parquet folder ``output``.

    ``state`` holds the stream's progress and the late rows written so far; the
    same folders continue where the last run stopped. Without
    ``processing_time``, what has arrived is processed and the query ends.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (late_counts(fact, dates).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", state).trigger(**trigger).start(output))


def catch_up(fact: DataFrame, dates: DataFrame, output: str, state: str) -> DataFrame:
    """Report what has arrived since the last call, and return all late counts so far."""
    query = start(fact, dates, output, state)
    query.awaitTermination()
    return fact.sparkSession.read.schema(late_counts_schema(dates)).parquet(output)


def late_counts_schema(dates: DataFrame):
    """The columns of the report."""
    return late_counts(dates.sparkSession.createDataFrame([], table_schema(FACT)), dates).schema


LATE_COUNTS_SQL = """
WITH ends AS (
  SELECT date_id, MAX(period_end) AS period_end FROM dim_date GROUP BY date_id
)
SELECT entry_exit_id, station_id, date_id, total_entry_exit, created_at, period_end,
       CAST(date_diff('day', period_end, CAST(created_at AS DATE)) AS INT) AS days_after
FROM (SELECT DISTINCT * FROM fact_passenger_entry_exit) JOIN ends USING (date_id)
WHERE date_diff('day', period_end, CAST(created_at AS DATE)) > 365
"""
