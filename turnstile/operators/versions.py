"""When the details of a station held, from the successive rows that deliveries hold of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ("station_name", "network_id", "has_night_tube")


def station_versions(stations: DataFrame) -> DataFrame:
    """One row per stretch of time in which a station's name, network and night flag stayed the same.

    ``valid_from`` is the ``updated_at`` of the stretch's first row and
    ``valid_to`` that of the station's next stretch, NULL for the last. Rows
    without an ``updated_at`` come first. Of rows with the same one the
    greatest counts, by name, network and flag, NULL lowest. Rows without a
    station id are left out. Columns: station_id, valid_from, valid_to,
    station_name, network_id, has_night_tube.
    """
    rows = (stations.filter(F.col("station_id").isNotNull()).groupBy("station_id", "updated_at")
            .agg(F.max(F.struct(*DETAILS)).alias("details")))
    history = Window.partitionBy("station_id").orderBy(F.col("updated_at").asc_nulls_first())
    changed = ~F.lag("details").over(history).eqNullSafe(F.col("details"))
    return (rows.withColumn("changed", changed).filter("changed")
            .select("station_id", F.col("updated_at").alias("valid_from"),
                    F.lead("updated_at").over(history).alias("valid_to"), "details.*"))


STATION_VERSIONS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, updated_at ORDER BY station_name DESC NULLS LAST,
    network_id DESC NULLS LAST, has_night_tube DESC NULLS LAST) AS place
  FROM dim_stations WHERE station_id IS NOT NULL
), compared AS (
  SELECT *, ROW_NUMBER() OVER history = 1
    OR station_name IS DISTINCT FROM LAG(station_name) OVER history
    OR network_id IS DISTINCT FROM LAG(network_id) OVER history
    OR has_night_tube IS DISTINCT FROM LAG(has_night_tube) OVER history AS changed
  FROM ranked WHERE place = 1 WINDOW history AS (PARTITION BY station_id ORDER BY updated_at NULLS FIRST)
)
SELECT station_id, updated_at AS valid_from,
       LEAD(updated_at) OVER (PARTITION BY station_id ORDER BY updated_at NULLS FIRST) AS valid_to,
       station_name, network_id, has_night_tube
FROM compared WHERE changed
"""
