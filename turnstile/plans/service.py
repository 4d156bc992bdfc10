"""What the lines of the network carried and connect, by their memberships in force.

``fact_station_lines`` says which line served which station and when. The
plain line report credits a station's whole total to every line it was ever
listed on; here a count goes only to lines that served the station in the
counted period, and journeys use only current memberships.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import workspace
from turnstile.model import Star

# Kelmere Central Interchange, where most lines meet.
HUB_STATION = 7300000001


def line_passengers_in_force(star: Star) -> DataFrame:
    """Passengers per line name and year, from stations that the line served during the counted period.

    A membership is in force if it shares a day with the period; an open end
    has no limit, and a period without both dates matches nothing. A count is
    credited whole, and once per line name and year, however many memberships
    or repeated dimension rows lead there. NULL names and years are groups;
    the total is NULL if every count is. Columns: line_name, year,
    total_passengers.
    """
    # A hub's many rows become one per period here, before the join with its memberships.
    totals = star.fact.groupBy("station_id", "date_id").agg(F.sum("total_entry_exit").alias("total"))
    periods = star.dim_date.filter("period_start IS NOT NULL AND period_end IS NOT NULL").select(
        "date_id", "year", "period_start", "period_end")
    service = (star.bridge.select("station_id", "line_id", "effective_from", "effective_to")
               .join(star.dim_lines.select("line_id", "line_name"), "line_id")
               .select("station_id", "line_name", "effective_from", "effective_to").distinct())
    shares_a_day = F.greatest("period_start", "effective_from") <= F.least("period_end", "effective_to")
    return (totals.join(periods, "date_id").join(service, "station_id").filter(shares_a_day)
            .select("station_id", "date_id", "line_name", "year", "total").distinct()
            .groupBy("line_name", "year").agg(F.sum("total").alias("total_passengers")))


def fewest_line_changes(star: Star, start: int = HUB_STATION) -> DataFrame:
    """The fewest changes between lines on a journey from ``start`` to every station.

    Memberships without an end whose station and line exist make up the
    network. The search goes from line to line, breadth first; each step's
    new lines are stored, so a step reads only those and the memberships.
    Stations that can't be reached, and all if ``start`` is unknown, get NULL.
    Columns: station_id, num_changes.
    """
    stations = star.dim_stations.select("station_id").distinct()
    served = workspace.stored(
        star.bridge.filter("effective_to IS NULL").select("station_id", "line_id").distinct()
        .join(stations, "station_id", "left_semi").join(star.dim_lines, "line_id", "left_semi")
        .select("station_id", "line_id"), "served-stations")

    steps = [workspace.stored(served.filter(F.col("station_id") == start)
                              .select("line_id", F.lit(0).alias("num_changes")).distinct(), "reached-lines")]
    while not steps[-1].isEmpty():
        # Semi joins, so that a line with many stations or a station with many lines multiplies no rows.
        at = served.join(steps[-1], "line_id", "left_semi").select("station_id").distinct()
        known = reduce(DataFrame.unionByName, steps)
        steps.append(workspace.stored(
            served.join(at, "station_id", "left_semi").select("line_id").distinct().join(known, "line_id", "left_anti")
            .withColumn("num_changes", F.lit(len(steps))), "reached-lines"))

    changes = (served.join(reduce(DataFrame.unionByName, steps), "line_id")
               .groupBy("station_id").agg(F.min("num_changes").alias("fewest")))
    return stations.join(changes, "station_id", "left").select(
        "station_id", F.when(F.col("station_id") == start, 0).otherwise(F.col("fewest")).alias("num_changes"))


LINE_PASSENGERS_IN_FORCE_SQL = """
WITH counts AS (
  SELECT *, ROW_NUMBER() OVER () AS count_no FROM fact_passenger_entry_exit
), credited AS (
  SELECT DISTINCT count_no, line_name, year, total_entry_exit
  FROM counts JOIN dim_date USING (date_id) JOIN fact_station_lines USING (station_id) JOIN dim_lines USING (line_id)
  WHERE period_start <= period_end
    AND (effective_from IS NULL OR effective_from <= period_end)
    AND (effective_to IS NULL OR effective_to >= period_start)
    AND (effective_from IS NULL OR effective_to IS NULL OR effective_from <= effective_to)
)
SELECT line_name, year, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM credited GROUP BY line_name, year
"""

FEWEST_LINE_CHANGES_SQL = f"""
WITH RECURSIVE served AS (
  SELECT DISTINCT station_id, line_id FROM fact_station_lines
  WHERE effective_to IS NULL AND station_id IN (SELECT station_id FROM dim_stations)
    AND line_id IN (SELECT line_id FROM dim_lines)
), change AS (
  SELECT DISTINCT a.line_id, b.line_id AS next_line FROM served a JOIN served b USING (station_id)
), reached(line_id, changes) AS (
  SELECT line_id, 0 FROM served WHERE station_id = {HUB_STATION}
  UNION
  SELECT next_line, changes + 1 FROM reached JOIN change USING (line_id)
  WHERE changes < (SELECT COUNT(DISTINCT line_id) FROM served)
), fewest AS (
  SELECT station_id, MIN(changes) AS changes FROM served JOIN reached USING (line_id) GROUP BY station_id
)
SELECT DISTINCT s.station_id, CASE WHEN s.station_id = {HUB_STATION} THEN 0 ELSE changes END AS num_changes
FROM dim_stations s LEFT JOIN fewest f ON s.station_id = f.station_id
"""
