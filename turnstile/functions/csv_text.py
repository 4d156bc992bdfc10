"""Column expressions that split and type one CSV line, all evaluated JVM-side.

A delivered line is split on commas outside double quotes. Quote state
toggles at every ``"``, so ``""`` inside a quoted field is a literal quote and
an unterminated quote runs to the end of the line. A field that is fully
quoted loses its quotes and has ``""`` turned into ``"``; an empty unquoted
field is NULL; a field with quotes that do not enclose it whole is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.model import BIGINT, DATE, FLAG, INT, TEXT, TIMESTAMP

# One field (group 1) of a line with a comma put in front: the comma before
# the field, consumed by the match (so no match is empty), then quoted
# sections and ordinary characters. An unterminated quote runs to the end,
# and a comma it holds starts no field.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'
# A field wholly enclosed in quotes, with doubled quotes inside.
QUOTED_FIELD_PATTERN = r'^"(?:[^"]++|"")*+"\z'

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Flag spellings accepted in deliveries, compared in lower case.
TRUE_SPELLINGS = ("true", "t", "yes", "y", "1")
FALSE_SPELLINGS = ("false", "f", "no", "n", "0")


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(text: Column) -> Column:
    """The raw fields of a CSV line (quotes kept), as array<string>.

    Lines without quotes, nearly all of them, take a plain comma split; only
    lines holding a quote go through the quote-aware pattern.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), F.lit(1))
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def field_count(text: Column) -> Column:
    """Number of fields: one more than the commas outside quotes."""
    return F.size(split_fields(text))


def is_malformed(raw: Column) -> Column:
    """True when a field holds quotes that do not enclose it whole."""
    return raw.contains('"') & ~raw.rlike(QUOTED_FIELD_PATTERN)


def field_value(raw: Column) -> Column:
    """The text of a raw field: NULL when empty and unquoted, quotes removed."""
    quoted = raw.rlike(QUOTED_FIELD_PATTERN)
    inner = F.regexp_replace(raw, r'^"|"\z', "")
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(~raw.contains('"'), raw)
            .when(quoted, F.regexp_replace(inner, '""', '"'))
            .otherwise(raw))


def field_values(fields: Column) -> Column:
    """:func:`field_value` of every field of an array, evaluated once per line."""
    return F.transform(fields, field_value)


def trimmed_values(values: Column) -> Column:
    """:func:`trim_blanks` of every value of an array."""
    return F.transform(values, trim_blanks)


def malformed_flags(fields: Column) -> Column:
    """:func:`is_malformed` of every field of an array."""
    return F.transform(fields, is_malformed)


def trim_blanks(value: Column) -> Column:
    """The value without leading and trailing spaces and tabs."""
    return F.btrim(value, F.lit(" \t"))


def parse_integer(t: Column, spark_type: str = "bigint") -> Column:
    """Optional sign and digits within the type's range, else NULL."""
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(spark_type))


def parse_flag(t: Column) -> Column:
    """true/t/yes/y/1 and false/f/no/n/0 in any case, else NULL."""
    t = F.lower(t)
    return (F.when(t.isin(*TRUE_SPELLINGS), F.lit(True))
            .when(t.isin(*FALSE_SPELLINGS), F.lit(False)))


def parse_date(t: Column) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date, else NULL."""
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def parse_timestamp(t: Column) -> Column:
    """A valid ``yyyy-MM-dd HH:mm:ss`` read as UTC, else NULL."""
    return F.when(t.rlike(TIMESTAMP_PATTERN), F.concat(t, F.lit("Z")).try_cast("timestamp"))


def parse_value(value: Column, trimmed: Column, kind: str) -> Column:
    """The typed value of a field for a column kind of the model.

    ``value`` is the field's text and ``trimmed`` the same without blanks;
    text keeps its exact characters, every other kind is parsed trimmed.
    """
    if kind == TEXT:
        return value
    if kind == BIGINT:
        return parse_integer(trimmed, "bigint")
    if kind == INT:
        return parse_integer(trimmed, "int")
    if kind == FLAG:
        return parse_flag(trimmed)
    if kind == DATE:
        return parse_date(trimmed)
    if kind == TIMESTAMP:
        return parse_timestamp(trimmed)
    raise ValueError(f"unknown column kind {kind!r}")
