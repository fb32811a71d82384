"""Per-line views of the validation, one job per step of the routing.

Each function reads ``feed_lines`` from ``tables_dir`` and returns one row
per line (or per field) with the columns an operator of the ingest produces,
so every step can be inspected on its own.  Each ``*_SQL`` constant states
the same result in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import text as T
from quayside.operators import routing
from quayside.operators.sink_checks import SINK_REJECTED
from quayside.operators.sink_checks import rejects_to_json as to_json
from quayside.plans.classified import ROUTED_LINES_SQL, classified_lines
from quayside.sources import tables

KEY = ("file_id", "line_no")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.feed_lines(spark, tables_dir, "file_id", "line_no", "line")


def drop_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not start with ``event_date`` (raw, case-sensitive)."""
    return routing.drop_headers(_lines(spark, tables_dir))


NON_HEADER_LINES_SQL = "SELECT file_id, line_no, line FROM feed_lines WHERE NOT starts_with(line, 'event_date')"


def scrub_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with each control character replaced by one space."""
    return _lines(spark, tables_dir).select(*KEY, T.scrub_control_chars("line").alias("line"))


SCRUBBED_LINES_SQL = r"SELECT file_id, line_no, regexp_replace(line, '\p{Cc}', ' ', 'g') AS line FROM feed_lines"


def collapse_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with each run of 2+ whitespace characters made one space."""
    return _lines(spark, tables_dir).select(*KEY, T.collapse_whitespace("line").alias("line"))


COLLAPSED_LINES_SQL = r"SELECT file_id, line_no, regexp_replace(line, '[ \t\n\x0B\f\r]{2,}', ' ', 'g') AS line FROM feed_lines"


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line cleaned as before the split."""
    return _lines(spark, tables_dir).select(*KEY, T.clean_line("line").alias("line"))


CLEANED_LINES_SQL = r"SELECT file_id, line_no, regexp_replace(line, '[\p{Cc} ]+', ' ', 'g') AS line FROM feed_lines"


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per field of each non-header line: file_id, line_no, pos, field."""
    lines = routing.drop_headers(_lines(spark, tables_dir))
    fields = lines.select(*KEY, T.split_fields(T.clean_line("line")).alias("fields"))
    return fields.select(*KEY, F.posexplode("fields").alias("pos", "field"))


FIELDS_SQL = r"""
SELECT file_id, line_no, CAST(pos - 1 AS INTEGER) AS pos, fields[pos] AS field
FROM (SELECT file_id, line_no,
             regexp_extract_all(',' || regexp_replace(line, '[\p{Cc} ]+', ' ', 'g'), ',((?:[^,"]+|"[^"]*"?)*)', 1) AS fields
      FROM feed_lines WHERE NOT starts_with(line, 'event_date')) s,
     range(1, len(fields) + 1) r(pos)
"""


def check_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field count of each non-header line, and whether it is exactly two."""
    routed = routing.route_lines(routing.drop_headers(_lines(spark, tables_dir)))
    n = F.size("fields")
    return routed.select(*KEY, n.alias("n_fields"), (n == routing.RECORD_WIDTH).alias("ok"))


FIELD_COUNTS_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, line_no, CAST(len(fields) AS INTEGER) AS n_fields, len(fields) = 2 AS ok
FROM routed WHERE status <> 'header'
"""


def check_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First field of each two-field line and whether it has the timestamp shape."""
    routed = routing.route_lines(_lines(spark, tables_dir))
    two = routed.filter(F.col("status").isin(routing.BAD_TIMESTAMP, routing.VALID))
    return two.select(*KEY, F.get("fields", 0).alias("event_date"),
                      (F.col("status") == routing.VALID).alias("ok"))


TIMESTAMP_CHECKS_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, line_no, fields[1] AS event_date, status = 'valid' AS ok
FROM routed WHERE status IN ('bad_timestamp', 'valid')
"""


def project_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as ``event_date, payload`` string records."""
    return routing.project_records(routing.route_lines(_lines(spark, tables_dir)), keep=KEY)


RECORDS_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, line_no, fields[1] AS event_date, fields[2] AS payload FROM routed WHERE status = 'valid'
"""


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing status of every line: header, field_count, bad_timestamp or valid."""
    return routing.route_lines(_lines(spark, tables_dir)).select(*KEY, "status")


ROUTING_STATUS_SQL = "WITH " + ROUTED_LINES_SQL + "SELECT file_id, line_no, status FROM routed"


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing validation, raw, with status and a readable reason."""
    return routing.reject_reasons(routing.route_lines(_lines(spark, tables_dir)), keep=KEY)


def rejects_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON line of every record the table refuses."""
    refused = classified_lines(spark, tables_dir).filter(F.col("outcome") == SINK_REJECTED)
    return to_json(refused, keep=KEY)


REFUSED_JSON_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, line_no, error_line AS json FROM outcomes WHERE outcome = 'sink_rejected'
"""


def union_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All dead-letter lines: raw failed lines and refused-record JSON,
    duplicates kept.  Both kinds come from one pass over the lines."""
    lines = classified_lines(spark, tables_dir)
    return lines.filter(F.col("error_line").isNotNull()).select(*KEY, F.col("error_line").alias("line"))


ERROR_LINES_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, line_no, error_line AS line FROM outcomes WHERE error_line IS NOT NULL
"""


def sink_refusals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records the destination refuses, with its reason: the rows a
    warehouse would return as failed inserts, decided here by the table's
    column types before the write."""
    refused = classified_lines(spark, tables_dir).filter(F.col("outcome") == SINK_REJECTED)
    return refused.select(*KEY, "event_date", "payload", F.col("sink_reason").alias("reason"))
