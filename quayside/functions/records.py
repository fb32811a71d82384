"""JSON rendering and parsing of records for the dead-letter files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import RECORD_COLUMNS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_string(text: str | Column) -> Column:
    """A JSON string literal: ``"`` and ``\\`` escaped by a backslash, every
    other character as it is (cleaned text holds no control characters)."""
    return F.concat(F.lit('"'), F.regexp_replace(_col(text), r'(["\\])', r"\\$1"), F.lit('"'))


def record_json(*columns: str, names: tuple[str, ...] = RECORD_COLUMNS) -> Column:
    """One compact JSON object per row, keys in the given order, no spaces:
    ``{"event_date":"...","payload":"..."}``."""
    cols = columns or names
    parts: list[Column] = []
    for i, (name, c) in enumerate(zip(names, cols)):
        parts.append(F.lit(("{" if i == 0 else ",") + '"' + name + '":'))
        parts.append(json_string(c))
    parts.append(F.lit("}"))
    return F.concat(*parts)


# A JSON object with exactly the members event_date and payload, both strings,
# in either order, with optional JSON whitespace between tokens.
_WS = r"[ \t\n\r]*+"
_JSON_STR = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
REFUSED_RECORD_JSON = (
    "^" + _WS + r"\{" + _WS
    + '"(event_date|payload)"' + _WS + ":" + _WS + _JSON_STR + _WS + "," + _WS
    + '"(event_date|payload)"' + _WS + ":" + _WS + _JSON_STR + _WS
    + r"\}" + _WS + r"\z"
)

REFUSED_RECORD_SCHEMA = "event_date STRING, payload STRING"


def is_refused_record_json(line: str | Column) -> Column:
    """True when the line is a JSON object with exactly the two string members
    ``event_date`` and ``payload`` (each once)."""
    l = _col(line)
    return (
        l.rlike(REFUSED_RECORD_JSON)
        & (F.regexp_extract(l, REFUSED_RECORD_JSON, 1) != F.regexp_extract(l, REFUSED_RECORD_JSON, 2))
    )


def parse_refused_record(line: str | Column) -> Column:
    """Struct ``<event_date, payload>`` with JSON escapes decoded, or null when
    the line is not a refused-record object."""
    l = _col(line)
    return F.when(is_refused_record_json(l), F.from_json(l, REFUSED_RECORD_SCHEMA))
