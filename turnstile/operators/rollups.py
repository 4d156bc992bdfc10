"""Fact rollups: the fact table reduced to one row per station or per period.

Every station report needs only the per-station sum, row count and
measured-row count of the fact; the yearly and quarterly reports need only the
per-period sum. Aggregating the fact to these keys *before* any join keeps the
joins small and makes a hot station harmless: the partial aggregation on each
map task folds a hub's millions of rows into one row per task before the
shuffle, so no reducer ever receives the hub's raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATION_KIND = "station"
PERIOD_KIND = "period"


def _measures(measure: str = "total_entry_exit") -> list:
    return [
        F.sum(measure).alias("total_passengers"),
        F.count(F.lit(1)).alias("num_records"),
        F.count(measure).alias("num_measured"),
    ]


def station_rollup(fact: DataFrame) -> DataFrame:
    """Per ``station_id`` (NULL included): passenger sum, rows and measured rows.

    Columns: station_id, total_passengers, num_records, num_measured.
    """
    return fact.groupBy("station_id").agg(*_measures())


def period_rollup(fact: DataFrame) -> DataFrame:
    """Per ``date_id`` (NULL included): passenger sum and row count.

    Columns: date_id, total_passengers, num_records.
    """
    return fact.groupBy("date_id").agg(*_measures()[:2])


def fact_rollups(fact: DataFrame) -> DataFrame:
    """Both rollups from a single scan of the fact, as grouping sets.

    Columns: rollup (``"station"`` or ``"period"``), station_id, date_id,
    total_passengers, num_records, num_measured. A NULL key is a group of its
    own, told apart from the rolled-up key by ``grouping_id``.
    """
    grouped = fact.groupingSets([["station_id"], ["date_id"]], "station_id", "date_id")
    return grouped.agg(*_measures(), F.grouping_id().alias("_gid")).select(
        F.when(F.col("_gid") == 1, F.lit(STATION_KIND)).otherwise(F.lit(PERIOD_KIND)).alias("rollup"),
        "station_id", "date_id", "total_passengers", "num_records", "num_measured",
    )


def split_rollups(rollups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Station and period rollups out of :func:`fact_rollups`."""
    stations = rollups.filter(F.col("rollup") == STATION_KIND).select(
        "station_id", "total_passengers", "num_records", "num_measured")
    periods = rollups.filter(F.col("rollup") == PERIOD_KIND).select(
        "date_id", "total_passengers", "num_records")
    return stations, periods


def membership_counts(bridge: DataFrame) -> DataFrame:
    """Per ``station_id``: membership rows with a non-NULL line (``num_lines``).

    Repeated station-line pairs count twice and unknown line ids count; a
    station whose rows all lack a line gets 0.
    """
    return bridge.groupBy("station_id").agg(F.count("line_id").alias("num_lines"))
