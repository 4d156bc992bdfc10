"""Raw CSV deliveries: typed star tables plus a quarantine of rejected lines.

A delivery is a set of headerless CSV files, one folder per star table
(``<table>/part-....csv``). It is handled here as a DataFrame of delivered
lines with columns ``file_path`` (relative, ``<table>/<file>``), ``line_no``
(1-based within the file) and ``line`` (one CSV line without its newline).

Each line is parsed with the declared schema of its folder's table, in one
projection, without any inference pass. A line becomes a typed row when it has
exactly the table's number of fields and every field parses; every other
non-empty line, header lines included, goes to the quarantine with its path,
line number, text and a reason. Lines that are empty once one trailing
carriage return is removed are skipped. The work is a map-only scan: no
shuffle, and the cost per line does not depend on the rest of the delivery.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from turnstile.functions import csv_text
from turnstile.model import (
    LENIENT_COLUMNS, STAR_TABLES, TABLE_COLUMNS, TEXT, Star, column_names, table_schema,
    table_width,
)

LANDING_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

QUARANTINE_COLUMNS = ("file_path", "line_no", "table_name", "line", "reason")


def stored_parse_schema() -> T.StructType:
    """Schema of parsed lines written partitioned by table folder: the columns of
    :func:`parse_lines` with ``table_name``, the partition column, last."""
    return T.StructType(
        [T.StructField(name, T.StringType() if name != "line_no" else T.LongType(), True)
         for name in ("file_path", "line_no", "line", "reason")]
        + [T.StructField(t, table_schema(t), True) for t in STAR_TABLES]
        + [T.StructField("table_name", T.StringType(), True)])

UNKNOWN_FOLDER = "folder names no star table"
HEADER = "header line"


def folder_of(file_path: Column) -> Column:
    """The first path segment of a delivered file path (NULL without one)."""
    return F.when(F.instr(file_path, "/") > 0, F.substring_index(file_path, "/", 1))


def prepared_lines(landing: DataFrame) -> DataFrame:
    """Delivered lines with their table folder, the text without one trailing
    carriage return, and empty lines dropped.

    Columns: table_name, file_path, line_no, line, text.
    """
    return (landing
            .select(folder_of(F.col("file_path")).alias("table_name"),
                    "file_path", "line_no", "line",
                    csv_text.strip_one_cr(F.col("line")).alias("text"))
            .filter(F.col("text") != ""))


def _value_column(table: str, index: int) -> str:
    return f"_v_{table}_{index}"


def _typed_values(table: str) -> list[Column]:
    """Typed values of ``table``'s columns, each parsed once, NULL on other tables' lines."""
    is_table = F.col("table_name") == table
    return [
        F.when(is_table, csv_text.parse_value(F.get("_values", i), F.get("_trimmed", i), kind))
        .alias(_value_column(table, i))
        for i, (_, kind) in enumerate(TABLE_COLUMNS[table])
    ]


def _typed_struct(table: str) -> tuple[Column, Column]:
    """The typed row of ``table`` and the name of its first unparseable column."""
    lenient = LENIENT_COLUMNS.get(table, frozenset())
    values, bad = [], []
    for index, (name, kind) in enumerate(TABLE_COLUMNS[table]):
        value = F.col(_value_column(table, index))
        values.append(value.alias(name))
        if name in lenient:
            continue
        unparsed = F.get("_malformed", index)
        if kind != TEXT:
            unparsed = unparsed | (F.get("_values", index).isNotNull() & value.isNull())
        bad.append(F.when(unparsed, F.lit(name)))
    return F.struct(*values), F.coalesce(*bad)


def _header_key(text: Column) -> Column:
    """The line lower-cased without blanks and quotes, to recognise header lines."""
    return F.lower(F.regexp_replace(text, r'[ \t"]', ""))


def parse_lines(lines: DataFrame, tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """Parse prepared lines into one typed struct column per table.

    Columns: table_name, file_path, line_no, line, reason (NULL when the line
    was loaded), and for each table of ``tables`` a struct column named after
    it holding the typed row (NULL for other tables' lines).

    Fields are split, unquoted and trimmed once per line as arrays, each typed
    value is parsed once, and the reason is derived from the parsed values in
    a later projection, which keeps the generated code of each step small.
    """
    tables = tuple(tables)
    columns = _parse_columns(tables, lines.sparkSession.sparkContext.applicationId)
    split = (lines
             .withColumn("_fields", csv_text.split_fields(F.col("text")))
             .select(*columns.split)
             .withColumn("_trimmed", csv_text.trimmed_values(F.col("_values"))))
    return split.select(*columns.typed).select(*columns.final)


@dataclass(frozen=True)
class _ParseColumns:
    split: tuple[Column, ...]
    typed: tuple[Column, ...]
    final: tuple[Column, ...]


@lru_cache(maxsize=64)
def _parse_columns(tables: tuple[str, ...], application_id: str) -> _ParseColumns:
    """The projections of :func:`parse_lines`, built once per application.

    The expressions hold a few thousand nodes, and building each node is a
    call into the JVM; reusing the unresolved columns keeps planning a parse
    (once per micro-batch in a stream) cheap.
    """
    split = ("table_name", "file_path", "line_no", "line", "text",
             F.size("_fields").alias("_width"),
             csv_text.field_values(F.col("_fields")).alias("_values"),
             csv_text.malformed_flags(F.col("_fields")).alias("_malformed"))
    typed = ("table_name", "file_path", "line_no", "line", "_width", "_values", "_malformed",
             _header_key(F.col("text")).alias("_header_key"),
             *[v for t in tables for v in _typed_values(t)])

    reason = F.when(~F.col("table_name").isin(*STAR_TABLES) | F.col("table_name").isNull(),
                    F.lit(UNKNOWN_FOLDER))
    rows = []
    for table in tables:
        width = table_width(table)
        is_table = F.col("table_name") == table
        row, bad = _typed_struct(table)
        rows.append(F.when(is_table, row).alias(table))
        reason = (reason
                  .when(is_table & (F.col("_header_key") == ",".join(column_names(table))),
                        F.lit(HEADER))
                  .when(is_table & (F.col("_width") != width),
                        F.format_string(f"wrong field count: expected {width}, found %d",
                                        F.col("_width")))
                  .when(is_table & bad.isNotNull(),
                        F.concat(F.lit("value does not parse: "), bad)))
    final = ("table_name", "file_path", "line_no", "line", reason.alias("reason"), *rows)
    return _ParseColumns(tuple(F.col(c) if isinstance(c, str) else c for c in split),
                         tuple(F.col(c) if isinstance(c, str) else c for c in typed),
                         tuple(F.col(c) if isinstance(c, str) else c for c in final))


def parse_delivery(landing: DataFrame, tables: Iterable[str] = STAR_TABLES) -> DataFrame:
    """:func:`parse_lines` over delivered lines (see the module docstring)."""
    return parse_lines(prepared_lines(landing), tables)


def _keep_where(condition: Column, row: Column) -> Column:
    """Zero or one row per line, as an exploded array.

    Selecting rows through a generator rather than a filter keeps Catalyst from
    pushing the condition below the parse, where it would be inlined and every
    field re-parsed for each reference.
    """
    return F.explode(F.when(condition, F.array(row))).alias("_kept")


def typed_rows(parsed: DataFrame, table: str) -> DataFrame:
    """The loaded rows of ``table`` from :func:`parse_delivery` output."""
    keep = (F.col("table_name") == table) & F.col("reason").isNull()
    return parsed.select(_keep_where(keep, F.col(table))).select("_kept.*")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The quarantine: rejected lines with path, line number, text and reason."""
    row = F.struct(*QUARANTINE_COLUMNS)
    return parsed.select(_keep_where(F.col("reason").isNotNull(), row)).select("_kept.*")


@dataclass(frozen=True)
class LoadedTable:
    rows: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class LoadedStar:
    star: Star
    quarantine: DataFrame


def load_table(landing: DataFrame, table: str) -> LoadedTable:
    """Load one star table from the files of its folder in a delivery."""
    if table not in TABLE_COLUMNS:
        raise ValueError(f"{table!r} is not a star table")
    own = landing.filter(F.col("file_path").startswith(f"{table}/"))
    parsed = parse_delivery(own, [table])
    return LoadedTable(typed_rows(parsed, table), rejected_lines(parsed))


def load_star(landing: DataFrame) -> LoadedStar:
    """All six star tables of a delivery, lazily, and one quarantine for it."""
    parsed = parse_delivery(landing)
    star = Star.from_tables({t: typed_rows(parsed, t) for t in STAR_TABLES})
    return LoadedStar(star, rejected_lines(parsed))


def load_summary(landing: DataFrame) -> DataFrame:
    """Per star table: rows loaded and non-empty lines rejected, in one pass.

    All six tables appear, with zeros when a table has no lines. Lines of
    other folders are quarantined but counted in no row. Columns: table_name,
    rows_loaded, lines_rejected.
    """
    parsed = parse_delivery(landing)
    counts = (parsed.filter(F.col("table_name").isin(*STAR_TABLES))
              .groupBy("table_name")
              .agg(F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
                   F.count_if(F.col("reason").isNotNull()).alias("lines_rejected")))
    spark = landing.sparkSession
    names = spark.createDataFrame([(t,) for t in STAR_TABLES], "table_name string")
    return (names.join(F.broadcast(counts), "table_name", "left")
            .select("table_name",
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
                    F.coalesce("lines_rejected", F.lit(0)).cast("bigint").alias("lines_rejected")))


def width_check(landing: DataFrame) -> DataFrame:
    """Delivered lines whose field count differs from their table's width.

    Only lines of star-table folders are considered, and field values are not
    checked. Columns: file_path, line_no, table_name, expected_fields,
    actual_fields.
    """
    widths = F.create_map(*[x for t in STAR_TABLES for x in (F.lit(t), F.lit(table_width(t)))])
    lines = prepared_lines(landing).filter(F.col("table_name").isin(*STAR_TABLES))
    checked = lines.select(
        "file_path", "line_no", "table_name",
        widths[F.col("table_name")].cast("int").alias("expected_fields"),
        csv_text.field_count(F.col("text")).cast("int").alias("actual_fields"))
    return checked.filter(F.col("expected_fields") != F.col("actual_fields"))


def quarantine_summary(landing: DataFrame) -> DataFrame:
    """Rejected lines of a delivery per table folder and reason, the data-quality
    view of a load.

    Each row gives how many lines were rejected for one reason and the first of
    them (smallest path, then line number), so a delivery problem can be
    counted and looked up. Lines of folders that name no star table form their
    own rows. The counts are partial aggregates before the shuffle, so one
    reason holding most of the rejected lines stays one small group.
    Columns: table_name, reason, num_lines, first_file_path, first_line_no.
    """
    rejected = rejected_lines(parse_delivery(landing))
    grouped = rejected.groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("num_lines"),
        F.min(F.struct("file_path", "line_no")).alias("_first"))
    return grouped.select("table_name", "reason", "num_lines",
                          F.col("_first.file_path").alias("first_file_path"),
                          F.col("_first.line_no").alias("first_line_no"))


def read_delivery_files(spark: SparkSession, base: str, work: str) -> DataFrame:
    """The lines of a delivery stored as files ``<base>/<table>/<file>``.

    Files are read in splits, so their size doesn't matter. A line's number is
    its place in its split after the lines of the earlier ones. The lines are
    first written to ``work``, a fresh shared folder that the result reads, so
    that places are taken once. Spark would skip files named with a leading dot
    or underscore without a word; ``*.csv`` files with such names raise
    ``ValueError``. Columns: file_path (below ``base``), line_no, line.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hidden = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, f"{{{','.join(STAR_TABLES)}}}/[._]*.csv"))
    if hidden:
        raise ValueError(f"Spark reads no files with such names: {', '.join(status.getPath().toString() for status in hidden)}")
    root = files.makeQualified(path).toUri().getPath()
    # File paths come as URIs, in which a plus sign stands for itself.
    decoded = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substr(F.regexp_replace(decoded, r"^[A-Za-z][^:/]*:(//[^/]*)?", ""), F.lit(len(root.rstrip("/")) + 2))
    (spark.read.text(base, lineSep="\n", recursiveFileLookup=True)
     .filter(folder_of(below).isin(*STAR_TABLES))
     .select(below.alias("file_path"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
     .write.parquet(work))
    lines = spark.read.parquet(work)
    earlier = Window.partitionBy("file_path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_path", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("number"))
              .select("file_path", "split", (F.coalesce(F.sum("number").over(earlier), F.lit(0)) + 1 - F.col("first"))
                      .alias("shift")))
    return (lines.join(splits, ["file_path", "split"])
            .select("file_path", (F.col("place") + F.col("shift")).alias("line_no"), "line"))


def stage_delivery(landing: DataFrame, folder: str, tables: Iterable[str] = STAR_TABLES) -> LoadedStar:
    """Parse a delivery once into ``folder`` and load the star from there.

    The parsed lines are written as Parquet partitioned by table folder,
    replacing what ``folder`` held. Each typed table then reads only its own
    partition and struct column, and the quarantine reads the rejected lines,
    so no report re-parses the text and a lost executor never re-reads the
    delivery. The text of a line is stored only if it was rejected. Tables
    outside ``tables`` stay empty.
    """
    parsed = parse_delivery(landing, tables).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    parsed.write.mode("overwrite").partitionBy("table_name").parquet(folder)
    staged = landing.sparkSession.read.schema(stored_parse_schema()).parquet(folder)
    star = Star.from_tables({
        t: staged.filter((F.col("table_name") == t) & F.col("reason").isNull()).select(f"{t}.*")
        for t in STAR_TABLES})
    quarantine = staged.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return LoadedStar(star, quarantine)
