"""The lateness rule of the error windows, replayed poll by poll in batch.

Files are delivered poll by poll (the 5-minute slot of their discovery, in
time order).  Before each poll the watermark is the latest arrival among the
error lines of earlier polls minus one minute; an error line is late when
its hour window ends at or before that watermark.  ``drop_late`` keeps the
others; ``late_error_lines`` lists the dropped ones with the watermark that
dropped them, for audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.landing import LINE_ARRIVALS_CTE, lines_with_arrival
from quayside.session import checkpoint_root
from quayside.streaming.windows import with_lateness


def error_lines_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines with their poll's watermark.  They are saved first: both the
    watermarks and the result need them, and lines are classified once."""
    errors = lines_with_arrival(spark, tables_dir).filter(F.col("error_line").isNotNull())
    checkpoint_root(spark)
    return with_lateness(errors.select("file_id", "line_no", "error_line", "arrival", "window_start", "poll_start").checkpoint())


def drop_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines that are not late, with their window."""
    kept = error_lines_with_lateness(spark, tables_dir).filter(~F.col("late"))
    return kept.select("file_id", "line_no", F.col("error_line").alias("line"), "window_start")


def late_error_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines the lateness rule drops, with the watermark that did."""
    late = error_lines_with_lateness(spark, tables_dir).filter(F.col("late"))
    return late.select("file_id", "line_no", F.col("error_line").alias("line"), "window_start", "watermark")


LATENESS_CTE = LINE_ARRIVALS_CTE + """,
errs AS (SELECT * FROM arrivals WHERE error_line IS NOT NULL),
per_poll AS (SELECT poll_start, max(arrival) AS latest FROM errs GROUP BY 1),
marks AS (
  SELECT poll_start,
         max(latest) OVER (ORDER BY poll_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 1 MINUTE AS watermark
  FROM per_poll),
judged AS (
  SELECT e.*, m.watermark, coalesce(e.window_start + INTERVAL 1 HOUR <= m.watermark, false) AS late
  FROM errs e JOIN marks m USING (poll_start))
"""

ON_TIME_ERROR_LINES_SQL = "WITH " + LATENESS_CTE + """
SELECT file_id, line_no, error_line AS line, window_start FROM judged WHERE NOT late
"""

LATE_ERROR_LINES_SQL = "WITH " + LATENESS_CTE + """
SELECT file_id, line_no, error_line AS line, window_start, CAST(watermark AS TIMESTAMP) AS watermark
FROM judged WHERE late
"""
