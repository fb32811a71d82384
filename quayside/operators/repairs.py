"""Repairs of dead-letter lines whose fault is known and whose repair loses nothing.

A line is cut at its first comma outside quotes, so commas in an unquoted payload stay
in it.  Its time text then goes through the rules in order; the first that knows it gives the instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.records import parse_refused_record
from quayside.functions.text import clean_line
from quayside.functions.timestamps import warehouse_timestamp

#: The text before the first comma outside quotes, and everything after it.
TIME_AND_REST = r'(?s)^((?:[^,"]++|"[^"]*+"?+)*+),(.*)\z'
DAY, TIME, ZONE = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", r"Z| UTC|[+-][0-9]{2}:[0-9]{2}"


def from_milliseconds(text: Column) -> Column:
    """13 digits: milliseconds since 1970 in UTC."""
    return F.when(text.rlike(r"^[0-9]{13}\z"), F.timestamp_millis(text.try_cast("long")))


def from_slashes(text: Column) -> Column:
    """``MM/DD/YYYY hh:mm`` in UTC."""
    known = text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z") & ~text.contains("/0000 ")
    return F.when(known, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("MM/dd/yyyy HH:mmXXX")))


def from_iso(text: Column) -> Column:
    """What a ``TIMESTAMP`` column takes, also with a ``T`` before the time and without a fraction."""
    spaced = F.regexp_replace(F.trim(text), f"^({DAY})T(?=[0-9])", "$1 ")
    return warehouse_timestamp(F.regexp_replace(spaced, rf"^({DAY} {TIME})({ZONE})?\z", "$1.0$2"))


RULES = (from_milliseconds, from_slashes, from_iso)


def repair_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``event_date`` and ``payload``; both are null for lines beyond repair."""
    record = parse_refused_record(line)
    cut = lines.withColumn("_record", record).withColumn("_clean", clean_line(line))
    parts = [F.when(F.isnotnull("_record"), F.col("_record")[name]).when(
        F.col("_clean").rlike(TIME_AND_REST), F.regexp_extract("_clean", TIME_AND_REST, group)).alias(f"_{name}")
        for group, name in ((1, "event_date"), (2, "payload"))]
    named = cut.select(*lines.columns, *parts)
    bare = F.regexp_replace(F.trim("_event_date"), r'(?s)^"(.*)"\z', "$1")
    timed = named.withColumn("_event_date", bare).withColumn("event_date", F.coalesce(*(rule(F.col("_event_date")) for rule in RULES)))
    return timed.select(*lines.columns, "event_date", F.when(F.isnotnull("event_date"), F.col("_payload")).alias("payload"))
