"""File-pattern globs and file-name rules of the landing folders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of every landing file the ingest reads: five folders deep
# (feed, year, month, day), any name containing ``.csv`` after its stem.
LANDING_PATTERN = "/landing/*/*/*/*/*.csv*"


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regex for a glob where ``*`` matches any run of
    characters except ``/`` and every other character matches itself."""
    return "^" + "[^/]*".join(re.escape(part) for part in pattern.split("*")) + "$"


def glob_to_regex_column(pattern: str | Column) -> Column:
    """``glob_to_regex`` for a pattern held in a column (one per row), so a
    table of feeds can be matched against a table of files in one join."""
    p = F.col(pattern) if isinstance(pattern, str) else pattern
    escaped = F.regexp_replace(p, r"([\\.^$|?+()\[\]{}])", r"\\$1")
    return F.concat(F.lit("^"), F.regexp_replace(escaped, r"\*", "[^/]*"), F.lit("$"))


def file_name(path: str | Column) -> Column:
    """The part of a path after its last ``/``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_hidden_name(path: str | Column) -> Column:
    """True when the file name starts with ``_`` or ``.``; Hadoop-style
    listings (and so Spark's file sources) never read such files."""
    return file_name(path).rlike(r"^[_.]")
