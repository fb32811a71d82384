"""Line cleaning and the quote-aware comma split.

All of these are single ``regexp_replace`` / ``regexp_extract_all`` calls, so
they run inside whole-stage codegen with a cached pattern per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name of the first column of the layout; raw lines starting with it are headers.
HEADER_PREFIX = "event_date"

# The two columns of a record, in file order.
RECORD_COLUMNS = ("event_date", "payload")

# Unicode category Cc: U+0000-U+001F and U+007F-U+009F.
CONTROL_CHAR = r"\p{Cc}"

# Java's default \s: space, tab, LF, VT, FF and CR (no NBSP, U+0085 or U+2028).
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]{2,}"

# One maximal run of control characters and spaces.  Replacing each control
# character by a space and then each run of 2+ whitespace by one space is the
# same as replacing each such run by one space, in a single pass.
CONTROL_OR_SPACE_RUN = r"[\p{Cc} ]+"

# One field after a leading comma: plain characters, or a quote that opens a
# quoted stretch (closing quote optional, so an unclosed quote runs to the end).
# Possessive quantifiers keep the scan linear and free of backtracking, so
# lines of hundreds of kilobytes split without deep recursion.
FIELD_AFTER_COMMA = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_header(line: str | Column, prefix: str = HEADER_PREFIX) -> Column:
    """True for a raw line starting with ``prefix`` (case-sensitive)."""
    return _col(line).startswith(prefix)


def scrub_control_chars(text: str | Column) -> Column:
    """Replace every control character by one space; length is unchanged."""
    return F.regexp_replace(_col(text), CONTROL_CHAR, " ")


def collapse_whitespace(text: str | Column) -> Column:
    """Shrink each run of two or more whitespace characters to one space."""
    return F.regexp_replace(_col(text), WHITESPACE_RUN, " ")


def clean_line(text: str | Column) -> Column:
    """Cleaning applied before the split: each run of control characters and
    spaces becomes one space.  No trimming; idempotent."""
    return F.regexp_replace(_col(text), CONTROL_OR_SPACE_RUN, " ")


def split_fields(cleaned: str | Column) -> Column:
    """Split at commas outside double quotes into ``ARRAY<STRING>``.

    Every ``"`` toggles the in-quotes state, quotes stay in the fields, ``""``
    is not unescaped, and the last field is always produced (even empty or
    inside an unclosed quote), so the array has at least one element and
    ``array_join(fields, ',')`` gives back the input.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(cleaned)), F.lit(FIELD_AFTER_COMMA), 1)
