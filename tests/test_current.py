"""The current row of a station is taken whole, with stated ties."""

from __future__ import annotations

from datetime import datetime

from turnstile.operators.current import station_period_history


def test_latest_row_with_ties_and_missing_times(spark):
    old, new = datetime(2024, 1, 1), datetime(2025, 1, 1)
    stations = spark.createDataFrame([
        (1, "Old", 5, True, old, "a"), (1, None, None, False, new, "b"),  # older values fill no gaps
        (2, "A", 9, True, new, "c"), (2, "B", None, None, new, "d"), (2, "Z", 1, True, None, "e"),
        (3, "Only", 1, False, None, "f"), (3, "Only", 1, False, None, "f"), (None, "X", 1, True, new, "g"),
    ], "station_id long, station_name string, network_id long, has_night_tube boolean, updated_at timestamp, nlc_code string")
    fact = spark.createDataFrame([(10, 1, 7, 100), (10, 1, 7, 100), (11, 2, 7, None), (12, 3, None, 5), (13, 4, 7, 1), (14, None, 7, 1)],
                                 "entry_exit_id long, station_id long, date_id long, total_entry_exit long")
    rows = sorted((tuple(r) for r in station_period_history(fact, stations).collect()), key=str)
    assert rows == [(10, 1, 7, 100, None, None, False)] * 2 + [(11, 2, 7, None, "B", None, None), (12, 3, None, 5, "Only", 1, False)]
