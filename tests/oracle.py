"""Compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)  # both sides are in UTC
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, expected: list[tuple]) -> None:
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
