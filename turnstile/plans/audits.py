"""Checks of what the ridership reports rest on: keys, corrections and periods.

The reports add up whatever joins. These tables show where that misleads: keys
that drop or repeat rows, counts that were delivered again with corrections,
and years whose annual, quarterly and monthly counts hold the same passengers.

The fact is reduced to stations, periods or both before any join. Each table
has a SQL statement of the same result over the six star tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.model import Star
from turnstile.operators.rollups import PERIOD_KIND, STATION_KIND, period_rollup, station_rollup

# What the groups of the compared reports can be made of.
GROUP_COLUMNS = {
    "station_name": "string", "year": "int", "quarter": "int", "line_name": "string", "network_name": "string",
    "network_type": "string", "has_night_tube": "boolean",
}


def star_key_audit(star: Star) -> DataFrame:
    """Key values that don't match exactly one dimension row.

    Columns: from_table, key_column, to_table, key_value, num_rows (referring
    rows), num_matches (dimension rows; 0 for NULL) and total_passengers (of
    the referring fact rows; NULL for the other tables).
    """
    def referring(table: DataFrame, key: str) -> DataFrame:
        return table.groupBy(key).agg(F.count(F.lit(1)).alias("num_records"),
                                      F.lit(None).cast("long").alias("total_passengers"))

    checks = [
        ("fact_passenger_entry_exit", "station_id", "dim_stations", station_rollup(star.fact), star.dim_stations),
        ("fact_passenger_entry_exit", "date_id", "dim_date", period_rollup(star.fact), star.dim_date),
        ("fact_station_lines", "station_id", "dim_stations", referring(star.bridge, "station_id"), star.dim_stations),
        ("fact_station_lines", "line_id", "dim_lines", referring(star.bridge, "line_id"), star.dim_lines),
        ("dim_stations", "network_id", "dim_networks", referring(star.dim_stations, "network_id"), star.dim_networks),
    ]

    def mismatches(table: str, key: str, dimension: str, values: DataFrame, rows: DataFrame) -> DataFrame:
        matches = rows.groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
        return (values.join(matches, key, "left")
                .select(F.lit(table).alias("from_table"), F.lit(key).alias("key_column"), F.lit(dimension).alias("to_table"),
                        F.col(key).alias("key_value"), F.col("num_records").alias("num_rows"),
                        F.coalesce("matches", F.lit(0)).cast("long").alias("num_matches"), "total_passengers")
                .filter(F.col("num_matches") != 1))

    return reduce(DataFrame.unionByName, [mismatches(*check) for check in checks])


def corrected_fact(fact: DataFrame) -> DataFrame:
    """One row per entry_exit_id, the latest delivered.

    Of rows created at the same time, that with the greatest count, station
    and period is kept; NULL is lowest. A kept NULL count stays NULL.
    """
    latest = F.max(F.struct("created_at", "total_entry_exit", "station_id", "date_id")).alias("latest")
    return fact.groupBy("entry_exit_id").agg(latest).select("entry_exit_id", "latest.*")


def compared_rollups(fact: DataFrame) -> DataFrame:
    """Passengers per station and per period, as delivered and as corrected.

    Columns: rollup, station_id, date_id, delivered and corrected. Callers
    store it, since every compared report reads it.
    """
    nothing = F.lit(None).cast("long")
    both = (fact.select("station_id", "date_id", F.col("total_entry_exit").alias("delivered"), nothing.alias("corrected"))
            .unionByName(corrected_fact(fact).select("station_id", "date_id", nothing.alias("delivered"),
                                                     F.col("total_entry_exit").alias("corrected"))))
    return (both.groupingSets([["station_id"], ["date_id"]], "station_id", "date_id")
            .agg(F.sum("delivered").alias("delivered"), F.sum("corrected").alias("corrected"), F.grouping_id().alias("_gid"))
            .select(F.when(F.col("_gid") == 1, STATION_KIND).otherwise(PERIOD_KIND).alias("rollup"),
                    "station_id", "date_id", "delivered", "corrected"))


def fact_corrections(star: Star, rollups: DataFrame) -> DataFrame:
    """How far corrections move each group of six passenger reports.

    ``rollups`` is :func:`compared_rollups` of the fact. Columns: report, the
    ``GROUP_COLUMNS`` (NULL where a report doesn't group by them),
    delivered_passengers, corrected_passengers and moved_passengers.
    """
    measures = ("delivered", "corrected")
    by_station = rollups.filter(F.col("rollup") == STATION_KIND).select("station_id", *measures)
    by_period = rollups.filter(F.col("rollup") == PERIOD_KIND).select("date_id", *measures)
    stations = by_station.join(star.dim_stations.select("station_id", "station_name", "network_id", "has_night_tube"),
                               "station_id")
    periods = by_period.join(star.dim_date.select("date_id", "year", "quarter"), "date_id")
    lines = (by_station.join(star.bridge.select("station_id", "line_id"), "station_id")
             .join(star.dim_lines.select("line_id", "line_name"), "line_id"))
    networks = stations.join(star.dim_networks.select("network_id", "network_name", "network_type"), "network_id")

    def moved(report: str, pairs: DataFrame, *groups: str) -> DataFrame:
        columns = [(F.col(c) if c in groups else F.lit(None)).cast(kind).alias(c) for c, kind in GROUP_COLUMNS.items()]
        return (pairs.groupBy(*groups).agg(*[F.sum(m).alias(f"{m}_passengers") for m in measures])
                .select(F.lit(report).alias("report"), *columns, "delivered_passengers", "corrected_passengers"))

    found = reduce(DataFrame.unionByName, [
        moved("busiest_stations", stations, "station_name"),
        moved("passengers_by_year", periods, "year"),
        moved("passengers_by_line", lines, "line_name"),
        moved("passengers_by_network", networks, "network_name", "network_type"),
        moved("quarterly_trend", periods, "year", "quarter"),
        moved("night_tube_analysis", stations, "has_night_tube"),
    ])
    return found.withColumn("moved_passengers", F.coalesce("corrected_passengers", F.lit(0))
                            - F.coalesce("delivered_passengers", F.lit(0)))


def _station_periods(fact: DataFrame) -> DataFrame:
    return fact.groupBy("station_id", "date_id").agg(F.sum("total_entry_exit").alias("total"))


def station_year_reconciliation(star: Star) -> DataFrame:
    """Annual, quarterly and monthly passengers of each station and year, side by side.

    A period is annual if so flagged, else monthly or quarterly if it has a
    month or quarter, else other. num_quarters and num_months count those with
    a passenger count, so that incomplete years show. Columns: station_id,
    year, annual_passengers, quarterly_passengers, monthly_passengers,
    other_passengers, num_quarters, num_months.
    """
    kind = (F.when(F.col("is_annual"), "annual").when(F.col("month").isNotNull(), "monthly")
            .when(F.col("quarter").isNotNull(), "quarterly").otherwise("other"))
    periods = star.dim_date.select("date_id", "year", "quarter", "month", kind.alias("kind"))

    def of(name: str, value: str) -> Column:
        return F.when((F.col("kind") == name) & F.col("total").isNotNull(), F.col(value))

    def num_distinct(values: Column) -> Column:
        # Unlike count_distinct, this doesn't copy each row per counted column and exchange the copies.
        return F.size(F.collect_set(values)).cast("long")

    # A station has at most one row per date_id by now, so even a busy one fits in a task, which adds up all its years.
    return (_station_periods(star.fact).repartition("station_id").join(periods, "date_id").groupBy("station_id", "year")
            .agg(*[F.sum(of(name, "total")).alias(f"{name}_passengers") for name in ("annual", "quarterly", "monthly", "other")],
                 num_distinct(of("quarterly", "quarter")).alias("num_quarters"),
                 num_distinct(of("monthly", "month")).alias("num_months")))


def station_yearly_growth(star: Star) -> DataFrame:
    """Annual passengers of each station name against the calendar year before.

    Only annual periods count. A gap between years isn't bridged, and a NULL
    year has no year before. Columns: station_name, year, total_passengers,
    previous_passengers, growth_percent (NULL without a previous count or
    where that is 0).
    """
    years = star.dim_date.filter("is_annual").select("date_id", "year")
    totals = (_station_periods(star.fact).join(years, "date_id").groupBy("station_id", "year")
              .agg(F.sum("total").alias("total"))
              .join(star.dim_stations.select("station_id", "station_name"), "station_id")
              .groupBy("station_name", "year").agg(F.sum("total").alias("total_passengers")))
    year_before = Window.partitionBy("station_name").orderBy("year").rangeBetween(-1, -1)
    previous = F.when(F.col("year").isNotNull(), F.max("total_passengers").over(year_before))
    change = (F.col("total_passengers") - F.col("previous_passengers")) * 100
    return (totals.withColumn("previous_passengers", previous)
            .withColumn("growth_percent", F.when(F.col("previous_passengers") != 0,
                                                 change.cast("double") / F.col("previous_passengers"))))


STAR_KEY_AUDIT_SQL = """
WITH referring AS (
  SELECT 'fact_passenger_entry_exit' AS from_table, 'station_id' AS key_column, 'dim_stations' AS to_table,
         station_id AS key_value, total_entry_exit AS passengers FROM fact_passenger_entry_exit
  UNION ALL SELECT 'fact_passenger_entry_exit', 'date_id', 'dim_date', date_id, total_entry_exit
  FROM fact_passenger_entry_exit
  UNION ALL SELECT 'fact_station_lines', 'station_id', 'dim_stations', station_id, NULL FROM fact_station_lines
  UNION ALL SELECT 'fact_station_lines', 'line_id', 'dim_lines', line_id, NULL FROM fact_station_lines
  UNION ALL SELECT 'dim_stations', 'network_id', 'dim_networks', network_id, NULL FROM dim_stations
), dimension AS (
  SELECT 'dim_stations' AS to_table, station_id AS key_value FROM dim_stations
  UNION ALL SELECT 'dim_date', date_id FROM dim_date
  UNION ALL SELECT 'dim_lines', line_id FROM dim_lines
  UNION ALL SELECT 'dim_networks', network_id FROM dim_networks
), matches AS (
  SELECT to_table, key_value, COUNT(*) AS matches FROM dimension GROUP BY ALL
), held AS (
  SELECT from_table, key_column, to_table, key_value, COUNT(*) AS num_rows,
         CAST(SUM(passengers) AS BIGINT) AS total_passengers
  FROM referring GROUP BY ALL
)
SELECT from_table, key_column, to_table, key_value, num_rows, COALESCE(matches, 0) AS num_matches, total_passengers
FROM held LEFT JOIN matches USING (to_table, key_value)
WHERE COALESCE(matches, 0) <> 1
"""

FACT_CORRECTIONS_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_exit_id ORDER BY created_at DESC NULLS LAST,
    total_entry_exit DESC NULLS LAST, station_id DESC NULLS LAST, date_id DESC NULLS LAST) AS place
  FROM fact_passenger_entry_exit
), fact AS (
  SELECT station_id, date_id, total_entry_exit AS delivered,
         CASE WHEN place = 1 THEN total_entry_exit END AS corrected FROM ranked
), pairs AS (
  SELECT 'busiest_stations' AS report, station_name, NULL AS year, NULL AS quarter, NULL AS line_name,
         NULL AS network_name, NULL AS network_type, NULL AS has_night_tube, delivered, corrected
  FROM fact JOIN dim_stations USING (station_id)
  UNION ALL SELECT 'passengers_by_year', NULL, year, NULL, NULL, NULL, NULL, NULL, delivered, corrected
  FROM fact JOIN dim_date USING (date_id)
  UNION ALL SELECT 'passengers_by_line', NULL, NULL, NULL, line_name, NULL, NULL, NULL, delivered, corrected
  FROM fact JOIN fact_station_lines USING (station_id) JOIN dim_lines USING (line_id)
  UNION ALL SELECT 'passengers_by_network', NULL, NULL, NULL, NULL, network_name, network_type, NULL, delivered, corrected
  FROM fact JOIN dim_stations USING (station_id) JOIN dim_networks USING (network_id)
  UNION ALL SELECT 'quarterly_trend', NULL, year, quarter, NULL, NULL, NULL, NULL, delivered, corrected
  FROM fact JOIN dim_date USING (date_id)
  UNION ALL SELECT 'night_tube_analysis', NULL, NULL, NULL, NULL, NULL, NULL, has_night_tube, delivered, corrected
  FROM fact JOIN dim_stations USING (station_id)
)
SELECT report, station_name, CAST(year AS INT) AS year, CAST(quarter AS INT) AS quarter, line_name, network_name,
       network_type, has_night_tube, CAST(SUM(delivered) AS BIGINT) AS delivered_passengers,
       CAST(SUM(corrected) AS BIGINT) AS corrected_passengers,
       CAST(COALESCE(SUM(corrected), 0) - COALESCE(SUM(delivered), 0) AS BIGINT) AS moved_passengers
FROM pairs
GROUP BY report, station_name, year, quarter, line_name, network_name, network_type, has_night_tube
"""

STATION_YEAR_RECONCILIATION_SQL = """
WITH pairs AS (
  SELECT station_id, year, quarter, month, total_entry_exit AS total,
         CASE WHEN is_annual THEN 'annual' WHEN month IS NOT NULL THEN 'monthly'
              WHEN quarter IS NOT NULL THEN 'quarterly' ELSE 'other' END AS kind
  FROM fact_passenger_entry_exit JOIN dim_date USING (date_id)
)
SELECT station_id, year,
       CAST(SUM(total) FILTER (WHERE kind = 'annual') AS BIGINT) AS annual_passengers,
       CAST(SUM(total) FILTER (WHERE kind = 'quarterly') AS BIGINT) AS quarterly_passengers,
       CAST(SUM(total) FILTER (WHERE kind = 'monthly') AS BIGINT) AS monthly_passengers,
       CAST(SUM(total) FILTER (WHERE kind = 'other') AS BIGINT) AS other_passengers,
       COUNT(DISTINCT quarter) FILTER (WHERE kind = 'quarterly' AND total IS NOT NULL) AS num_quarters,
       COUNT(DISTINCT month) FILTER (WHERE kind = 'monthly' AND total IS NOT NULL) AS num_months
FROM pairs GROUP BY station_id, year
"""

STATION_YEARLY_GROWTH_SQL = """
WITH totals AS (
  SELECT station_name, year, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
  FROM fact_passenger_entry_exit JOIN dim_date USING (date_id) JOIN dim_stations USING (station_id)
  WHERE is_annual GROUP BY station_name, year
)
SELECT t.station_name, t.year, t.total_passengers, p.total_passengers AS previous_passengers,
       CAST(100 * (t.total_passengers - p.total_passengers) AS DOUBLE) / NULLIF(p.total_passengers, 0) AS growth_percent
FROM totals t LEFT JOIN totals p ON t.station_name IS NOT DISTINCT FROM p.station_name AND p.year = t.year - 1
"""
