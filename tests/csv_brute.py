"""A plain-Python reading of delivered CSV lines, used to check the Spark loaders.

It follows the delivery rules character by character, without regular
expressions or Spark, so the two implementations share no code.
"""

from __future__ import annotations

import datetime as dt

from turnstile.model import BIGINT, DATE, FLAG, INT, LENIENT_COLUMNS, TABLE_COLUMNS, TEXT, TIMESTAMP

BLANKS = " \t"
TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}
BAD = object()


def split(text: str) -> list[str]:
    fields, current, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def unquote(raw: str):
    """Field text, None for an empty unquoted field, BAD for stray quotes."""
    if raw == "":
        return None
    if '"' not in raw:
        return raw
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        inner = raw[1:-1]
        i = 0
        out = []
        while i < len(inner):
            if inner[i] == '"':
                if i + 1 < len(inner) and inner[i + 1] == '"':
                    out.append('"')
                    i += 2
                    continue
                return BAD
            out.append(inner[i])
            i += 1
        return "".join(out)
    return BAD


def _integer(t: str, bits: int):
    body = t[1:] if t[:1] in "+-" else t
    if not body or not body.isascii() or not body.isdigit():
        return BAD
    value = int(t)
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        return BAD
    return value


def _date(t: str):
    if len(t) != 10 or t[4] != "-" or t[7] != "-":
        return BAD
    try:
        return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
    except ValueError:
        return BAD


def _timestamp(t: str):
    if len(t) != 19 or t[10] != " ":
        return BAD
    day = _date(t[:10])
    if day is BAD or t[13] != ":" or t[16] != ":":
        return BAD
    parts = (t[11:13], t[14:16], t[17:19])
    if not all(p.isascii() and p.isdigit() for p in parts):
        return BAD
    try:
        return dt.datetime(day.year, day.month, day.day, *map(int, parts))
    except ValueError:
        return BAD


def typed(value, kind: str):
    if value is None or value is BAD or kind == TEXT:
        return value
    t = value.strip(BLANKS)
    if t == "":
        return BAD
    if kind == BIGINT:
        return _integer(t, 64)
    if kind == INT:
        return _integer(t, 32)
    if kind == FLAG:
        low = t.lower()
        return True if low in TRUE else False if low in FALSE else BAD
    if kind == DATE:
        return _date(t)
    if kind == TIMESTAMP:
        return _timestamp(t)
    raise ValueError(kind)


def load_line(table: str, line: str):
    """("skip", None), ("row", tuple) or ("reject", None) for one delivered line."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "skip", None
    fields = split(text)
    columns = TABLE_COLUMNS[table]
    if len(fields) != len(columns):
        return "reject", None
    lenient = LENIENT_COLUMNS.get(table, frozenset())
    row = []
    for raw, (name, kind) in zip(fields, columns):
        value = typed(unquote(raw), kind)
        if value is BAD:
            if name not in lenient:
                return "reject", None
            value = None
        row.append(value)
    return "row", tuple(row)


def width_of(line: str) -> int | None:
    text = line[:-1] if line.endswith("\r") else line
    return None if text == "" else len(split(text))


def reject_reason(table: str, line: str) -> str | None:
    """Why a delivered line of a star table is rejected, None when it loads or is skipped.

    A line equal to the table's column names (ignoring case, blanks and
    quotes) is a header; then the field count is checked, then the first
    column whose value does not parse is named.
    """
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return None
    names = [name for name, _ in TABLE_COLUMNS[table]]
    key = "".join(ch for ch in text.lower() if ch not in ' \t"')
    if key == ",".join(names):
        return "header line"
    fields = split(text)
    if len(fields) != len(names):
        return f"wrong field count: expected {len(names)}, found {len(fields)}"
    lenient = LENIENT_COLUMNS.get(table, frozenset())
    for raw, (name, kind) in zip(fields, TABLE_COLUMNS[table]):
        if name not in lenient and typed(unquote(raw), kind) is BAD:
            return f"value does not parse: {name}"
    return None
