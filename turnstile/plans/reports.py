"""The seven ridership reports over a :class:`~turnstile.model.Star`.

Each report is a lazy DataFrame function. The grouping rules are deliberate:

* groups are *names*, not ids: stations sharing a name are one row, and so are
  lines sharing a name and networks sharing name and type;
* inner joins drop NULL and unknown keys, and a repeated dimension key counts
  its facts once per dimension row;
* a station's whole total is credited to every membership row it has;
* nothing is filtered: inactive stations, expired memberships, every record
  type and every period length count;
* a NULL group key is a group, and sums skip NULL measures (NULL when all are).

Each report joins only the tables it needs, so a row one report's join drops
still counts in the others. Station reports start from the per-station rollup
and period reports from the per-period rollup (see
:mod:`turnstile.operators.rollups`); callers that run several reports pass
precomputed rollups to share one scan of the fact.

Every report has a SQL statement stating the same result over the six tables
registered under their names; the tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.model import Star
from turnstile.operators.rollups import membership_counts, period_rollup, station_rollup
from turnstile.operators.topk import top_k

BUSIEST_STATIONS_K = 10
INTERCHANGE_STATIONS_K = 15


def _station_totals(star: Star, station_totals: DataFrame | None) -> DataFrame:
    return station_totals if station_totals is not None else station_rollup(star.fact)


def _period_totals(star: Star, period_totals: DataFrame | None) -> DataFrame:
    return period_totals if period_totals is not None else period_rollup(star.fact)


def station_name_totals(star: Star, station_totals: DataFrame | None = None) -> DataFrame:
    """Passenger totals over all time per station name: station_name, total_passengers."""
    pairs = _station_totals(star, station_totals).select("station_id", "total_passengers").join(
        star.dim_stations.select("station_id", "station_name"), "station_id")
    return pairs.groupBy("station_name").agg(F.sum("total_passengers").alias("total_passengers"))


def busiest_stations(star: Star, k: int = BUSIEST_STATIONS_K,
                     station_totals: DataFrame | None = None) -> DataFrame:
    """The ``k`` station names with the largest passenger totals over all time.

    Columns: station_name, total_passengers.
    """
    return top_k(station_name_totals(star, station_totals), "total_passengers", k, ["station_name"])


def passengers_by_year(star: Star, period_totals: DataFrame | None = None) -> DataFrame:
    """Total passengers per calendar year of the period, oldest first.

    Annual, quarterly and monthly periods all add up. Columns: year,
    total_passengers.
    """
    pairs = _period_totals(star, period_totals).select("date_id", "total_passengers").join(
        star.dim_date.select("date_id", "year"), "date_id")
    return (pairs.groupBy("year")
            .agg(F.sum("total_passengers").alias("total_passengers"))
            .orderBy(F.col("year").asc_nulls_first()))


def passengers_by_line(star: Star, station_totals: DataFrame | None = None) -> DataFrame:
    """Total passengers per line name, crediting a station's whole total to each
    of its membership rows; largest first.

    Columns: line_name, total_passengers.
    """
    pairs = (_station_totals(star, station_totals).select("station_id", "total_passengers")
             .join(star.bridge.select("station_id", "line_id"), "station_id")
             .join(star.dim_lines.select("line_id", "line_name"), "line_id"))
    return (pairs.groupBy("line_name")
            .agg(F.sum("total_passengers").alias("total_passengers"))
            .orderBy(F.col("total_passengers").desc_nulls_last(), F.col("line_name").asc_nulls_first()))


def passengers_by_network(star: Star, station_totals: DataFrame | None = None) -> DataFrame:
    """Total passengers per (network name, network type), largest first.

    Columns: network_name, network_type, total_passengers.
    """
    pairs = (_station_totals(star, station_totals).select("station_id", "total_passengers")
             .join(star.dim_stations.select("station_id", "network_id"), "station_id")
             .join(star.dim_networks.select("network_id", "network_name", "network_type"),
                   "network_id"))
    return (pairs.groupBy("network_name", "network_type")
            .agg(F.sum("total_passengers").alias("total_passengers"))
            .orderBy(F.col("total_passengers").desc_nulls_last(),
                     F.col("network_name").asc_nulls_first(),
                     F.col("network_type").asc_nulls_first()))


def interchange_stations(star: Star, k: int = INTERCHANGE_STATIONS_K) -> DataFrame:
    """The ``k`` station names with the most line-membership rows.

    Membership rows are counted, not distinct lines, and ``is_interchange`` is
    not consulted. Columns: station_name, num_lines.
    """
    pairs = membership_counts(star.bridge).join(
        star.dim_stations.select("station_id", "station_name"), "station_id")
    counts = pairs.groupBy("station_name").agg(F.sum("num_lines").alias("num_lines"))
    return top_k(counts, "num_lines", k, ["station_name"])


def quarterly_trend(star: Star, period_totals: DataFrame | None = None) -> DataFrame:
    """Total passengers per (year, quarter) as 32-bit integers, oldest first.

    Annual periods form the NULL-quarter group of their year; no deltas and no
    gap filling. Columns: year, quarter, total_passengers.
    """
    periods = star.dim_date.select(
        "date_id",
        F.col("year").try_cast("int").alias("year"),
        F.col("quarter").try_cast("int").alias("quarter"))
    pairs = _period_totals(star, period_totals).select("date_id", "total_passengers").join(
        periods, "date_id")
    return (pairs.groupBy("year", "quarter")
            .agg(F.sum("total_passengers").alias("total_passengers"))
            .orderBy(F.col("year").asc_nulls_first(), F.col("quarter").asc_nulls_first()))


def night_tube_analysis(star: Star, station_totals: DataFrame | None = None) -> DataFrame:
    """Fact rows, total and mean count per measured row, by night-service flag.

    ``num_records`` counts fact rows including unmeasured ones, while the mean
    divides by measured rows only. Unordered. Columns: has_night_tube,
    num_records, total_passengers, avg_passengers_per_record.
    """
    pairs = _station_totals(star, station_totals).join(
        star.dim_stations.select("station_id", "has_night_tube"), "station_id")
    grouped = pairs.groupBy("has_night_tube").agg(
        F.sum("num_records").alias("num_records"),
        F.sum("total_passengers").alias("total_passengers"),
        F.sum("num_measured").alias("_measured"))
    return grouped.select(
        "has_night_tube", "num_records", "total_passengers",
        F.when(F.col("_measured") > 0,
               F.col("total_passengers").cast("double") / F.col("_measured"))
        .alias("avg_passengers_per_record"))


# Gold table name -> report. The order is the order of publication.
GOLD_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "gold_busiest_stations": busiest_stations,
    "gold_passengers_by_year": passengers_by_year,
    "gold_passengers_by_line": passengers_by_line,
    "gold_passengers_by_network": passengers_by_network,
    "gold_interchange_stations": interchange_stations,
    "gold_quarterly_trend": quarterly_trend,
    "gold_night_tube_analysis": night_tube_analysis,
}

GOLD_TABLES: tuple[str, ...] = tuple(GOLD_REPORTS)


def gold_reports(star: Star, station_totals: DataFrame | None = None,
                 period_totals: DataFrame | None = None,
                 busiest_k: int = BUSIEST_STATIONS_K,
                 interchange_k: int = INTERCHANGE_STATIONS_K) -> dict[str, DataFrame]:
    """All seven reports keyed by gold table name, sharing the given rollups."""
    st = _station_totals(star, station_totals)
    pt = _period_totals(star, period_totals)
    return {
        "gold_busiest_stations": busiest_stations(star, busiest_k, st),
        "gold_passengers_by_year": passengers_by_year(star, pt),
        "gold_passengers_by_line": passengers_by_line(star, st),
        "gold_passengers_by_network": passengers_by_network(star, st),
        "gold_interchange_stations": interchange_stations(star, interchange_k),
        "gold_quarterly_trend": quarterly_trend(star, pt),
        "gold_night_tube_analysis": night_tube_analysis(star, st),
    }


# SQL statements of the same results over the six tables registered under
# their names. Ties at a top-k cut are broken by the group key, ascending,
# NULLs first, as the DataFrame reports do.

BUSIEST_STATIONS_SQL = """
SELECT station_name, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit JOIN dim_stations USING (station_id)
GROUP BY station_name
ORDER BY total_passengers DESC NULLS LAST, station_name ASC NULLS FIRST
LIMIT 10
"""

PASSENGERS_BY_YEAR_SQL = """
SELECT year, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit JOIN dim_date USING (date_id)
GROUP BY year
ORDER BY year ASC NULLS FIRST
"""

PASSENGERS_BY_LINE_SQL = """
SELECT line_name, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit
JOIN fact_station_lines USING (station_id)
JOIN dim_lines USING (line_id)
GROUP BY line_name
ORDER BY total_passengers DESC NULLS LAST, line_name ASC NULLS FIRST
"""

PASSENGERS_BY_NETWORK_SQL = """
SELECT network_name, network_type, CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit
JOIN dim_stations USING (station_id)
JOIN dim_networks USING (network_id)
GROUP BY network_name, network_type
ORDER BY total_passengers DESC NULLS LAST, network_name ASC NULLS FIRST,
         network_type ASC NULLS FIRST
"""

INTERCHANGE_STATIONS_SQL = """
SELECT station_name, COUNT(line_id) AS num_lines
FROM fact_station_lines JOIN dim_stations USING (station_id)
GROUP BY station_name
ORDER BY num_lines DESC, station_name ASC NULLS FIRST
LIMIT 15
"""

QUARTERLY_TREND_SQL = """
SELECT CAST(year AS INT) AS year, CAST(quarter AS INT) AS quarter,
       CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers
FROM fact_passenger_entry_exit JOIN dim_date USING (date_id)
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
"""

NIGHT_TUBE_ANALYSIS_SQL = """
SELECT has_night_tube,
       COUNT(*) AS num_records,
       CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers,
       CAST(SUM(total_entry_exit) AS DOUBLE) / NULLIF(COUNT(total_entry_exit), 0)
         AS avg_passengers_per_record
FROM fact_passenger_entry_exit JOIN dim_stations USING (station_id)
GROUP BY has_night_tube
"""

STATION_ROLLUP_SQL = """
SELECT station_id,
       CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers,
       COUNT(*) AS num_records,
       COUNT(total_entry_exit) AS num_measured
FROM fact_passenger_entry_exit
GROUP BY station_id
"""

PERIOD_ROLLUP_SQL = """
SELECT date_id,
       CAST(SUM(total_entry_exit) AS BIGINT) AS total_passengers,
       COUNT(*) AS num_records
FROM fact_passenger_entry_exit
GROUP BY date_id
"""


def row_count_sql(statements: dict[str, str], database: str | None = None) -> str:
    """One row per statement: its name as table_name and its row count as
    num_rows, led by a database column when ``database`` is given."""
    lead = f"'{database}' AS database, " if database else ""
    return "\nUNION ALL\n".join(
        f"SELECT {lead}'{name}' AS table_name, COUNT(*) AS num_rows FROM ({sql.strip()}) AS report"
        for name, sql in statements.items())


# Gold table name -> the SQL of its report.
GOLD_SQL: dict[str, str] = {
    "gold_busiest_stations": BUSIEST_STATIONS_SQL,
    "gold_passengers_by_year": PASSENGERS_BY_YEAR_SQL,
    "gold_passengers_by_line": PASSENGERS_BY_LINE_SQL,
    "gold_passengers_by_network": PASSENGERS_BY_NETWORK_SQL,
    "gold_interchange_stations": INTERCHANGE_STATIONS_SQL,
    "gold_quarterly_trend": QUARTERLY_TREND_SQL,
    "gold_night_tube_analysis": NIGHT_TUBE_ANALYSIS_SQL,
}

# Row counts a full refresh publishes: table_name, num_rows.
GOLD_REFRESH_SQL = row_count_sql(GOLD_SQL)
