"""Passenger counts and station names that look wrong: gaps, outliers and spellings.

Periods are annual if so flagged, else monthly or quarterly if they have a
month or quarter; other periods take no part.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile import workspace
from turnstile.model import Star
from turnstile.plans.reports import station_name_totals

# A count is unusual beyond this many times the usual one, or below that part of it.
UNUSUAL_FACTOR = 10

# Leading bits of a count that its bin keeps; bins bound how many counts one task has to order.
BIN_BITS = 10


def _kinds(dates: DataFrame) -> DataFrame:
    """``dates`` with the period_kind of each row, without other periods."""
    kind = (F.when(F.col("is_annual"), "annual").when(F.col("month").isNotNull(), "monthly")
            .when(F.col("quarter").isNotNull(), "quarterly"))
    return dates.withColumn("period_kind", kind).filter("period_kind IS NOT NULL")


def missing_counts(star: Star) -> DataFrame:
    """Runs of periods without a passenger count between two periods with one, per station and kind of period.

    Periods of one kind that start on the same day are one period. A NULL count
    is none. Gaps go over the end of a year; what lies before a station's
    first count or after its last is no gap. Columns: station_id, period_kind,
    missing_from, missing_to (the starts of the first and last missing period)
    and num_periods.
    """
    dates = _kinds(star.dim_date).filter("period_start IS NOT NULL").select("date_id", "period_kind", "period_start").distinct()
    calendar = Window.partitionBy("period_kind").orderBy("period_start")
    periods = (dates.select("period_kind", "period_start").distinct()
               .select("*", F.row_number().over(calendar).alias("number"), F.lag("period_start").over(calendar).alias("before"),
                       F.lead("period_start").over(calendar).alias("after")))
    # Without repeats even a busy station fits in a task, which finds its periods and puts them in order.
    counted = (star.fact.filter("station_id IS NOT NULL AND total_entry_exit IS NOT NULL").select("station_id", "date_id").distinct()
               .repartition("station_id").join(dates, "date_id").join(periods, ["period_kind", "period_start"]))
    # Several date_ids of a period repeat its number, which is no gap.
    station = Window.partitionBy("station_id", "period_kind").orderBy("number")
    return (counted.select("station_id", "period_kind", F.lag("after").over(station).alias("missing_from"),
                           F.col("before").alias("missing_to"),
                           (F.col("number") - F.lag("number").over(station) - 1).alias("num_periods"))
            .filter("num_periods > 0"))


def usual_counts(counts: DataFrame) -> DataFrame:
    """The median count per station_id and period_kind, the lower of two: usual_passengers.

    ``counts`` has a row per distinct total with how often it occurs (n). A
    station with very many counts isn't ordered in one task: bins of similar
    totals show in which one the median lies, and only that bin is ordered.
    """
    station = ["station_id", "period_kind"]
    # All but the leading bits of the total cleared.
    shift = F.greatest(F.lit(0), F.length(F.bin("total_entry_exit")) - BIN_BITS)
    binned = counts.withColumn("bin", F.call_function("shiftright", "total_entry_exit", shift) * F.pow(F.lit(2), shift))
    upwards = Window.partitionBy(*station).orderBy("bin")
    bins = (binned.groupBy(*station, "bin").agg(F.sum("n").alias("own"))
            .select(*station, "bin", "own", F.sum("own").over(upwards).alias("reached"),
                    F.sum("own").over(Window.partitionBy(*station)).alias("all"))
            .withColumn("middle", F.expr("(all + 1) div 2"))
            .filter("reached >= middle AND reached - own < middle")
            .select(*station, "bin", (F.col("middle") - (F.col("reached") - F.col("own"))).alias("place")))
    within = Window.partitionBy(*station).orderBy("total_entry_exit")
    return (binned.join(bins, [*station, "bin"]).withColumn("reached", F.sum("n").over(within))
            .filter("reached >= place").groupBy(*station).agg(F.min("total_entry_exit").alias("usual_passengers")))


def unusual_counts(star: Star, factor: int = UNUSUAL_FACTOR) -> DataFrame:
    """Counts of more than ``factor`` times, or less than that part of, the station's median for such periods.

    Only counts above 0 of rows with a station take part, repeats and
    corrections included. A count is judged once for each kind of period that
    its date_id has. Columns: entry_exit_id, station_id, date_id, period_kind,
    total_entry_exit, usual_passengers.
    """
    fact = star.fact.filter("station_id IS NOT NULL AND total_entry_exit > 0")
    kinds = _kinds(star.dim_date).select("date_id", "period_kind").distinct()
    counts = workspace.stored(
        fact.groupBy("station_id", "date_id", "total_entry_exit").agg(F.count(F.lit(1)).alias("n")).join(kinds, "date_id")
        .groupBy("station_id", "period_kind", "total_entry_exit").agg(F.sum("n").alias("n")), "distinct-counts")
    total, usual = (F.col(c).cast("decimal(38,0)") for c in ("total_entry_exit", "usual_passengers"))
    # Few distinct totals are unusual, so the fact meets a small table.
    unusual = (counts.join(usual_counts(counts), ["station_id", "period_kind"])
               .filter((total > usual * factor) | (total * factor < usual)).drop("n"))
    return (fact.select("entry_exit_id", "station_id", "date_id", "total_entry_exit").join(kinds, "date_id")
            .join(unusual, ["station_id", "period_kind", "total_entry_exit"])
            .select("entry_exit_id", "station_id", "date_id", "period_kind", "total_entry_exit", "usual_passengers"))


def plain_name(name: str) -> str:
    """The name without accents, case and surplus blanks."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(letters.casefold().split())


@F.pandas_udf(T.StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def _one_off(forms: DataFrame) -> DataFrame:
    """Pairs of different forms that one inserted, deleted or replaced character turns into each other: form_a, form_b.

    Such forms are equal once one character is left out of one or both, so they
    meet in a join on these shortened forms instead of being compared with all others.
    """
    shortened = F.transform(F.sequence(F.lit(1), F.length("form")), lambda at: F.concat(
        F.substring("form", F.lit(1), at - 1), F.substring("form", at + 1, F.length("form"))))
    keys = forms.select("form", F.explode(F.array_distinct(F.when(F.length("form") > 0, F.array_append(shortened, F.col("form")))
                                                           .otherwise(F.array("form")))).alias("key"))
    return (keys.withColumnRenamed("form", "form_a").join(keys.withColumnRenamed("form", "form_b"), "key")
            .filter("form_a < form_b").select("form_a", "form_b").distinct()
            .filter(F.levenshtein("form_a", "form_b") == 1))


def station_name_matches(star: Star) -> DataFrame:
    """Pairs of station names that may be spellings of one station, with the passengers of each.

    Case, accents and surplus blanks never matter, and one letter may be
    inserted, deleted or replaced (letters_apart 1 instead of 0). Pairs aren't
    chained. Columns: name_a, name_b (the greater), letters_apart,
    passengers_a, passengers_b (NULL for a name without counts).
    """
    names = workspace.stored(star.dim_stations.select("station_name").filter("station_name IS NOT NULL").distinct()
                             .withColumn("form", _plain_names("station_name")), "station-names")
    same = names.select("form").distinct().select(F.col("form").alias("form_a"), F.col("form").alias("form_b"),
                                                  F.lit(0).alias("letters_apart"))
    pairs = same.unionByName(_one_off(names.select("form").distinct()).withColumn("letters_apart", F.lit(1)))
    one, other = (names.select(F.col("form").alias(f"form_{side}"), F.col("station_name").alias(f"name_{side}")) for side in "ab")
    found = pairs.join(one, "form_a").join(other, "form_b").filter(
        (F.col("letters_apart") == 1) | (F.col("name_a") < F.col("name_b")))
    # Names are ordered as stored, not by their plain forms.
    found = found.select(F.least("name_a", "name_b").alias("name_a"), F.greatest("name_a", "name_b").alias("name_b"), "letters_apart")
    totals = workspace.stored(station_name_totals(star), "station-name-totals")
    for side in "ab":
        found = found.join(totals.select(F.col("station_name").alias(f"name_{side}"),
                                         F.col("total_passengers").alias(f"passengers_{side}")), f"name_{side}", "left")
    return found.select("name_a", "name_b", "letters_apart", "passengers_a", "passengers_b")


MISSING_COUNTS_SQL = """
WITH dates AS (
  SELECT date_id, period_start,
         CASE WHEN is_annual THEN 'annual' WHEN month IS NOT NULL THEN 'monthly'
              WHEN quarter IS NOT NULL THEN 'quarterly' END AS period_kind
  FROM dim_date WHERE period_start IS NOT NULL
), periods AS (
  SELECT DISTINCT period_kind, period_start FROM dates WHERE period_kind IS NOT NULL
), counted AS (
  SELECT DISTINCT station_id, period_kind, period_start FROM fact_passenger_entry_exit JOIN dates USING (date_id)
  WHERE station_id IS NOT NULL AND total_entry_exit IS NOT NULL AND period_kind IS NOT NULL
), pairs AS (
  SELECT *, LEAD(period_start) OVER (PARTITION BY station_id, period_kind ORDER BY period_start) AS next_start FROM counted
)
SELECT station_id, c.period_kind, MIN(p.period_start) AS missing_from, MAX(p.period_start) AS missing_to,
       CAST(COUNT(*) AS INT) AS num_periods
FROM pairs c JOIN periods p
  ON p.period_kind = c.period_kind AND p.period_start > c.period_start AND p.period_start < c.next_start
GROUP BY station_id, c.period_kind, c.period_start
"""

UNUSUAL_COUNTS_SQL = """
WITH kinds AS (
  SELECT DISTINCT date_id, CASE WHEN is_annual THEN 'annual' WHEN month IS NOT NULL THEN 'monthly'
    WHEN quarter IS NOT NULL THEN 'quarterly' END AS period_kind
  FROM dim_date
), judged AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY station_id, period_kind ORDER BY total_entry_exit) AS place,
         COUNT(*) OVER (PARTITION BY station_id, period_kind) AS counts
  FROM fact_passenger_entry_exit JOIN kinds USING (date_id)
  WHERE period_kind IS NOT NULL AND station_id IS NOT NULL AND total_entry_exit > 0
), usual AS (
  SELECT station_id, period_kind, total_entry_exit AS usual_passengers FROM judged WHERE place = (counts + 1) // 2
)
SELECT entry_exit_id, station_id, date_id, period_kind, total_entry_exit, usual_passengers
FROM judged JOIN usual USING (station_id, period_kind)
WHERE total_entry_exit > 10 * usual_passengers OR 10 * total_entry_exit < usual_passengers
"""
