"""The inferred CSV scan: an exact round trip of typed rows, the type drift of
inference, and the width check of positional naming."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from turnstile.model import column_names
from turnstile.sources.csv_files import scan_inferred

# Made-up network rows, written as a headerless CSV folder.
NETWORKS = [
    (1, "Metro", "rail", dt.datetime(2020, 1, 1, 8, 30), dt.datetime(2021, 1, 1)),
    (2, "Metro", "tram", dt.datetime(2020, 1, 2), None),
    (3, "Bus, Night", None, None, dt.datetime(2022, 5, 6, 7, 8, 9)),
    (4000000000, 'Say "hi"', "ferry", dt.datetime(2020, 1, 3), dt.datetime(2020, 1, 3)),
]


def test_round_trip_keeps_values(spark, scratch):
    folder = os.path.join(scratch, "dim_networks")
    spark.createDataFrame(NETWORKS, "a bigint, b string, c string, d timestamp, e timestamp") \
        .write.csv(folder, header=False)
    df = scan_inferred(spark, folder, "dim_networks")
    assert df.columns == column_names("dim_networks")
    assert df.dtypes[0] == ("network_id", "bigint") and df.dtypes[3][1] == "timestamp"
    assert sorted(tuple(r) for r in df.collect()) == sorted(NETWORKS, key=lambda r: r[0])


def test_inference_drops_leading_zeros_and_reads_all_values(spark, scratch):
    folder = os.path.join(scratch, "codes")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.csv"), "w") as f:
        f.write("1,0501,Ashford,7,t,f,1,0,true,false,2020-01-01 00:00:00,\n")
        f.write("2,0017,Bow,7,t,f,1,0,true,false,2020-01-01 00:00:00,\n")
    with open(os.path.join(folder, "part-1.csv"), "w") as f:
        f.write("3,0002,Cray,n/a,t,f,1,0,true,false,2020-01-01 00:00:00,\n")
    df = scan_inferred(spark, folder, "dim_stations")
    types = dict(df.dtypes)
    assert types["nlc_code"] == "int" and types["network_id"] == "string"
    assert types["has_london_underground"] == "string" and types["has_night_tube"] == "boolean"
    assert sorted(r.nlc_code for r in df.collect()) == [2, 17, 501]


def test_wrong_width_fails(spark, scratch):
    folder = os.path.join(scratch, "short")
    spark.createDataFrame([(1, "x")], "a int, b string").write.csv(folder)
    with pytest.raises(Exception):
        scan_inferred(spark, folder, "dim_networks")
