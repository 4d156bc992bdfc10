"""Lines of CSV files keep their file's name and their number, however the files are split."""

from __future__ import annotations

import os

import pytest

from turnstile.sources.delivery import read_delivery_files


def test_lines_have_exact_places(spark, scratch):
    files = {
        "dim_lines/a b+c%20.csv": [f"{k},Line {k}" + "\r" * (k % 3 == 0) if k % 7 else "" for k in range(400)],
        "dim_lines/b.csv": ["", "1,é", ""],
        "dim_date/one.csv": ["x" * 3000, "2"],
        "other/skipped.csv": ["1"],
    }
    for name, lines in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    try:
        rows = read_delivery_files(spark, f"{scratch}/in", f"{scratch}/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted(tuple(r) for r in rows) == sorted(
        (name, k, line) for name, lines in files.items() if name != "other/skipped.csv" for k, line in enumerate(lines, 1))


@pytest.mark.parametrize("name", ["_late.csv", ".late.csv"])
def test_files_that_would_be_skipped_are_reported(spark, scratch, name):
    os.makedirs(f"{scratch}/in/dim_lines")
    for file in ("a.csv", name, "_SUCCESS"):
        with open(f"{scratch}/in/dim_lines/{file}", "w", encoding="utf-8") as out:
            out.write("1,Red,,,,\n")
    with pytest.raises(ValueError, match="late.csv"):
        read_delivery_files(spark, f"{scratch}/in", f"{scratch}/work")
