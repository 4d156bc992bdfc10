"""Headerless CSV folders read the way the original job reads them.

Types are inferred from every value (one extra pass over the files), and the
columns are then named by position, which fails when the inferred width is not
the table's width. Deliveries are better read with the declared schemas of
:mod:`turnstile.sources.delivery`; this reader stays for comparison and for
folders whose types are not known in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.model import column_names


def scan_inferred(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The CSV files under ``path`` with inferred types and ``table``'s column names."""
    raw = spark.read.csv(path, header=False, inferSchema=True, samplingRatio=1.0)
    return raw.toDF(*column_names(table))
