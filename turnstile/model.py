"""The ridership star schema: declared table schemas and the ``Star`` bundle.

Six tables make up the star. Column order is part of the contract because
CSV deliveries are headerless and name their columns by position.
"""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Logical column kinds used by the CSV loaders. "text" keeps its exact
# characters; every other kind is trimmed and parsed strictly.
TEXT, BIGINT, INT, FLAG, DATE, TIMESTAMP = "text", "bigint", "int", "flag", "date", "timestamp"

_SPARK_TYPES = {
    TEXT: T.StringType(),
    BIGINT: T.LongType(),
    INT: T.IntegerType(),
    FLAG: T.BooleanType(),
    DATE: T.DateType(),
    TIMESTAMP: T.TimestampType(),
}

# Column names and kinds of each star table, in file column order.
TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_date": (
        ("date_id", BIGINT), ("year", INT), ("quarter", INT), ("month", INT),
        ("is_annual", FLAG), ("period_label", TEXT), ("period_start", DATE),
        ("period_end", DATE), ("created_at", TIMESTAMP),
    ),
    "dim_lines": (
        ("line_id", BIGINT), ("line_name", TEXT), ("line_color", TEXT),
        ("is_night_service", FLAG), ("created_at", TIMESTAMP), ("updated_at", TIMESTAMP),
    ),
    "dim_networks": (
        ("network_id", BIGINT), ("network_name", TEXT), ("network_type", TEXT),
        ("created_at", TIMESTAMP), ("updated_at", TIMESTAMP),
    ),
    "dim_stations": (
        ("station_id", BIGINT), ("nlc_code", TEXT), ("station_name", TEXT),
        ("network_id", BIGINT), ("has_london_underground", FLAG),
        ("has_elizabeth_line", FLAG), ("has_overground", FLAG), ("has_dlr", FLAG),
        ("has_night_tube", FLAG), ("is_active", FLAG), ("created_at", TIMESTAMP),
        ("updated_at", TIMESTAMP),
    ),
    "fact_passenger_entry_exit": (
        ("entry_exit_id", BIGINT), ("station_id", BIGINT), ("date_id", BIGINT),
        ("total_entry_exit", BIGINT), ("estimated_entries", BIGINT),
        ("estimated_exits", BIGINT), ("record_type", TEXT), ("data_source", TEXT),
        ("created_at", TIMESTAMP),
    ),
    "fact_station_lines": (
        ("station_line_id", BIGINT), ("station_id", BIGINT), ("line_id", BIGINT),
        ("is_interchange", FLAG), ("effective_from", DATE), ("effective_to", DATE),
        ("created_at", TIMESTAMP),
    ),
}

STAR_TABLES: tuple[str, ...] = tuple(TABLE_COLUMNS)

# Columns whose unparseable values become NULL instead of rejecting the line:
# deliveries spell some calendar parts as "FY19" or "Q3".
LENIENT_COLUMNS: dict[str, frozenset[str]] = {"dim_date": frozenset({"year", "quarter"})}


def column_names(table: str) -> list[str]:
    return [name for name, _ in TABLE_COLUMNS[table]]


def table_width(table: str) -> int:
    return len(TABLE_COLUMNS[table])


def table_schema(table: str) -> T.StructType:
    """The declared Spark schema of a star table; every column is nullable."""
    return T.StructType(
        [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in TABLE_COLUMNS[table]]
    )


@dataclass(frozen=True)
class Star:
    """The six star tables as lazy DataFrames.

    ``fact`` is ``fact_passenger_entry_exit`` and ``bridge`` is
    ``fact_station_lines``; the dimension fields carry their table names.
    """

    dim_date: DataFrame
    dim_lines: DataFrame
    dim_networks: DataFrame
    dim_stations: DataFrame
    fact: DataFrame
    bridge: DataFrame

    @staticmethod
    def from_tables(tables: dict[str, DataFrame]) -> "Star":
        return Star(
            dim_date=tables["dim_date"],
            dim_lines=tables["dim_lines"],
            dim_networks=tables["dim_networks"],
            dim_stations=tables["dim_stations"],
            fact=tables["fact_passenger_entry_exit"],
            bridge=tables["fact_station_lines"],
        )

    def tables(self) -> dict[str, DataFrame]:
        """The star keyed by table name."""
        by_field = {f.name: getattr(self, f.name) for f in fields(self)}
        return {
            "dim_date": by_field["dim_date"],
            "dim_lines": by_field["dim_lines"],
            "dim_networks": by_field["dim_networks"],
            "dim_stations": by_field["dim_stations"],
            "fact_passenger_entry_exit": by_field["fact"],
            "fact_station_lines": by_field["bridge"],
        }

    def with_fact(self, fact: DataFrame) -> "Star":
        return replace(self, fact=fact)
