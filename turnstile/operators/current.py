"""Stations as they are now, for deliveries that repeat a station id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What decides between rows of one station, NULL lowest: the latest update, then the greatest values.
_ORDER = ("updated_at", "station_name", "network_id", "has_night_tube")


def current_stations(stations: DataFrame) -> DataFrame:
    """One row per non-NULL station id, whole and with all columns, so that reports can read it instead."""
    rest = [c for c in stations.columns if c not in (*_ORDER, "station_id")]
    latest = F.max(F.struct(*_ORDER, *rest)).alias("latest")
    return (stations.filter(F.col("station_id").isNotNull()).groupBy("station_id").agg(latest)
            .select("station_id", "latest.*").select(*stations.columns))


def station_period_history(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Each passenger count of a known station once, with the station's current name, network and night flag."""
    details = current_stations(stations).select("station_id", "station_name", "network_id", "has_night_tube")
    return (fact.select("entry_exit_id", "station_id", "date_id", "total_entry_exit").join(details, "station_id")
            .select("entry_exit_id", "station_id", "date_id", "total_entry_exit", "station_name", "network_id",
                    "has_night_tube"))
