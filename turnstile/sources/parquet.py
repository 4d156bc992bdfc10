"""Parquet star source: one Parquet table per star table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.model import STAR_TABLES, Star


def table_path(base: str, table: str, layout: str = "{base}/{table}.parquet") -> str:
    return layout.format(base=base.rstrip("/"), table=table)


def read_table(spark: SparkSession, base: str, table: str,
               layout: str = "{base}/{table}.parquet") -> DataFrame:
    """One table of ``base`` as a lazy DataFrame; Catalyst prunes its columns."""
    return spark.read.parquet(table_path(base, table, layout))


def read_star(spark: SparkSession, base: str, layout: str = "{base}/{table}.parquet") -> Star:
    """The six star tables stored as Parquet under ``base``.

    ``layout`` places each table; the default matches ``<base>/<table>.parquet``,
    and ``"{base}/{table}"`` reads plain table folders.
    """
    return Star.from_tables({t: read_table(spark, base, t, layout) for t in STAR_TABLES})
