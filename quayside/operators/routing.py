"""Line routing: header, field count and timestamp shape.

A raw line is a ``header`` when it starts with the first column name.  Any
other line is cleaned and split; it fails with ``field_count`` unless it has
exactly two fields, then with ``bad_timestamp`` unless its first field has
the lenient timestamp shape; otherwise it is ``valid``.  The first rule that
matches wins.  Failed lines go to the dead letter unchanged (raw, uncleaned);
valid ones become ``event_date, payload`` records of cleaned strings.

Everything is one projection of built-in expressions, so routing is a narrow
transformation: no shuffle, whole-stage code generation, and the same code
for a static DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions import text as T
from quayside.functions.timestamps import has_lenient_timestamp_shape
from quayside.operators.metrics import observe_counts

HEADER = "header"
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"
VALID = "valid"
ROUTING_STATUSES = (HEADER, FIELD_COUNT, BAD_TIMESTAMP, VALID)

# Number of fields of a record line.
RECORD_WIDTH = len(T.RECORD_COLUMNS)

def fields_of(line: str | Column, header_prefix: str = T.HEADER_PREFIX) -> Column:
    """Cleaned and split fields of a raw line; null for header lines, which
    are never split."""
    l = F.col(line) if isinstance(line, str) else line
    return F.when(~T.is_header(l, header_prefix), T.split_fields(T.clean_line(l)))


def routing_status(line: Column, fields: Column, header_prefix: str = T.HEADER_PREFIX,
                   width: int = RECORD_WIDTH) -> Column:
    """Routing status of a raw line given its split fields."""
    return (
        F.when(T.is_header(line, header_prefix), F.lit(HEADER))
        .when(F.size(fields) != width, F.lit(FIELD_COUNT))
        .when(~F.coalesce(has_lenient_timestamp_shape(F.get(fields, 0)), F.lit(False)), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(VALID))
    )


def route_lines(df: DataFrame, line: str = "line", header_prefix: str = T.HEADER_PREFIX,
                width: int = RECORD_WIDTH, observe: bool = True) -> DataFrame:
    """Add ``fields`` (ARRAY<STRING>, null for headers) and ``status``.

    ``fields`` is computed once in its own projection and ``status`` refers to
    it, so the split is not repeated for each use.  Status counts are
    observed metrics of the result unless ``observe`` is off (for callers
    that observe a later stage).
    """
    with_fields = df.withColumn("fields", fields_of(line, header_prefix))
    routed = with_fields.withColumn(
        "status", routing_status(F.col(line), F.col("fields"), header_prefix, width)
    )
    return observe_counts(routed, "status", ROUTING_STATUSES) if observe else routed


def drop_headers(df: DataFrame, line: str = "line", header_prefix: str = T.HEADER_PREFIX) -> DataFrame:
    """Discard raw lines that start with the header prefix.  Plain
    ``startswith`` on the raw column, so Parquet can push it down."""
    return df.filter(~T.is_header(line, header_prefix))


def record_columns(fields: str | Column = "fields", names: tuple[str, ...] = T.RECORD_COLUMNS) -> list[Column]:
    """``event_date`` and ``payload`` (cleaned strings) from the fields array."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return [F.get(f, i).alias(name) for i, name in enumerate(names)]


def project_records(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as records: ``keep`` columns, then ``event_date`` and
    ``payload`` as untrimmed strings with quotes kept; an empty payload is
    ``''``."""
    return routed.filter(F.col("status") == VALID).select(*keep, *record_columns())


def failure_reason(status: Column, fields: Column, line: Column) -> Column:
    """Readable reason for a failed line (null for headers and valid lines)."""
    return (
        F.when(status == FIELD_COUNT, F.concat(
            F.lit("A record has %d fields; this line splits into " % RECORD_WIDTH),
            F.size(fields).cast("string"), F.lit(": "), line))
        .when(status == BAD_TIMESTAMP, F.concat(
            F.lit('Unparseable date: "'), F.get(fields, 0),
            F.lit('" does not look like yyyy-MM-dd HH:mm:ss.SSSSSS')))
    )


def reject_reasons(routed: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Failed lines with their status and a readable reason, as a table
    instead of a log: ``keep``, line (raw), status, reason."""
    failed = routed.filter(F.col("status").isin(FIELD_COUNT, BAD_TIMESTAMP))
    return failed.select(
        *keep, F.col(line).alias("line"), "status",
        failure_reason(F.col("status"), F.col("fields"), F.col(line)).alias("reason"),
    )
