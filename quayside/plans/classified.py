"""The shared first stage of every job: landed lines with their outcome.

``classified_lines`` routes each line and applies the destination's checks,
giving one of header, field_count, bad_timestamp, sink_rejected or loaded,
plus the error line each failure writes to the dead letter.  It is one
projection over the scan, so reports built on it stay a single pass with
one shuffle at most (their aggregation).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.records import record_json
from quayside.functions.timestamps import LENIENT_TIMESTAMP_SHAPE, WAREHOUSE_TIMESTAMP
from quayside.operators.routing import BAD_TIMESTAMP, FIELD_COUNT, route_lines
from quayside.operators.metrics import observe_counts
from quayside.operators.sink_checks import DESTINATION_SCHEMA, OUTCOMES, SINK_REJECTED, outcome_columns
from quayside.sources import tables

# DuckDB form of the destination's timestamp rule: from ``parts`` (regexp
# groups ``p`` of the warehouse pattern) to ``event_ts``, null when refused.
TYPED_PARTS_SQL = r"""
  SELECT *,
    CASE WHEN p.y <> '' AND TRY_CAST(p.y AS INT) >= 1 AND TRY_CAST(p.s AS INT) < 60
              AND (p.z NOT SIMILAR TO '[+-].*'
                   OR (TRY_CAST(substr(p.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(p.z, 5, 2) AS INT) <= 1080
                       AND TRY_CAST(substr(p.z, 5, 2) AS INT) < 60))
         THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(p.y AS INT), TRY_CAST(p.mo AS INT),
                                   TRY_CAST(p.d AS INT), TRY_CAST(p.h AS INT), TRY_CAST(p.mi AS INT), TRY_CAST(p.s AS INT)),
                            '%Y-%m-%d %H:%M:%S')
              + to_microseconds(TRY_CAST(rpad(p.f, 6, '0') AS BIGINT))
              - CASE WHEN p.z SIMILAR TO '[+-].*'
                     THEN to_minutes((CASE WHEN p.z[1] = '-' THEN -1 ELSE 1 END)
                                     * (TRY_CAST(substr(p.z, 2, 2) AS INT) * 60 + TRY_CAST(substr(p.z, 5, 2) AS INT)))
                     ELSE INTERVAL 0 MINUTE END
    END AS event_ts
  FROM parts
"""

# DuckDB form of the routing and sink rules over ``feed_lines``, as CTEs.
# The split uses the same field pattern without possessive quantifiers
# (RE2 never backtracks).  Each report's SQL appends its own SELECT.
ROUTED_LINES_SQL = r"""
split AS (
  SELECT l.*,
    CASE WHEN starts_with(line, 'event_date') THEN NULL
         ELSE regexp_extract_all(',' || regexp_replace(line, '[\p{Cc} ]+', ' ', 'g'),
                                 ',((?:[^,"]+|"[^"]*"?)*)', 1) END AS fields
  FROM feed_lines l
),
routed AS (
  SELECT *,
    CASE WHEN starts_with(line, 'event_date') THEN 'header'
         WHEN len(fields) <> 2 THEN 'field_count'
         WHEN NOT coalesce(regexp_matches(fields[1], '@SHAPE@'),
           false) THEN 'bad_timestamp'
         ELSE 'valid' END AS status
  FROM split
),
parts AS (
  SELECT *,
    CASE WHEN status = 'valid' THEN fields[1] END AS event_date,
    CASE WHEN status = 'valid' THEN fields[2] END AS payload,
    regexp_extract(trim(CASE WHEN status = 'valid' THEN fields[1] END),
      '@WAREHOUSE@',
      ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS p
  FROM routed
),
typed AS (
@TYPED@),
outcomes AS (
  SELECT *,
    CASE WHEN status <> 'valid' THEN status
         WHEN event_ts IS NULL THEN 'sink_rejected' ELSE 'loaded' END AS outcome,
    CASE WHEN status IN ('field_count', 'bad_timestamp') THEN line
         WHEN status = 'valid' AND event_ts IS NULL THEN
           '{"event_date":"' || regexp_replace(event_date, '(["\\])', '\\\1', 'g')
           || '","payload":"' || regexp_replace(payload, '(["\\])', '\\\1', 'g') || '"}'
    END AS error_line
  FROM typed
)
""".replace("@TYPED@", TYPED_PARTS_SQL).replace("@SHAPE@", LENIENT_TIMESTAMP_SHAPE).replace("@WAREHOUSE@", WAREHOUSE_TIMESTAMP)


def error_line(outcome: Column, line: Column) -> Column:
    """The dead-letter line of a failed line: the raw line for field_count
    and bad_timestamp, the record's JSON for sink_rejected; null otherwise."""
    return (
        F.when(outcome.isin(FIELD_COUNT, BAD_TIMESTAMP), line)
        .when(outcome == SINK_REJECTED, record_json("event_date", "payload"))
    )


def classify(lines: DataFrame, line: str = "line", schema: StructType = DESTINATION_SCHEMA) -> DataFrame:
    """Route and sink-check any DataFrame with a raw ``line`` column; ``schema`` is
    the destination's (``sinks.table.record_schema``).

    Adds fields, status (routing), event_date and payload (strings of valid
    lines), typed (the values the table stores), sink_reason, outcome and
    error_line.  Outcome counts are observed metrics of the result.
    """
    outcomes = outcome_columns(route_lines(lines, line, observe=False), schema)
    with_errors = outcomes.withColumn("error_line", error_line(F.col("outcome"), F.col(line)))
    return observe_counts(with_errors, "outcome", OUTCOMES)


def classified_lines(spark: SparkSession, tables_dir: str, *extra: str, schema: StructType = DESTINATION_SCHEMA) -> DataFrame:
    """``feed_lines`` (file_id, line_no, line and ``extra`` columns),
    classified for a table of ``schema``."""
    return classify(tables.feed_lines(spark, tables_dir, "file_id", "line_no", "line", *extra), schema=schema)
