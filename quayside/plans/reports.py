"""Counts over the classified lines: what a run would load and reject.

All reports are one scan plus one aggregation.  Aggregations pre-aggregate
on the map side, so a file or hour holding a large share of all lines still
reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import text as T
from quayside.operators import routing
from quayside.operators.sink_checks import OUTCOMES
from quayside.plans.classified import ROUTED_LINES_SQL, classified_lines
from quayside.sources import tables


def _count_when(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per outcome: always the five outcomes, zero when absent.

    The counts are conditional sums of a single global aggregate, turned into
    rows afterwards, so no outcome can go missing and no join is needed.
    """
    lines = classified_lines(spark, tables_dir)
    totals = lines.agg(*[_count_when(F.col("outcome") == o).alias(o) for o in OUTCOMES])
    return totals.unpivot([], list(OUTCOMES), "status", "lines")


OUTCOME_TOTALS_SQL = "WITH " + ROUTED_LINES_SQL + """,
names(status) AS (VALUES ('header'), ('field_count'), ('bad_timestamp'), ('sink_rejected'), ('loaded'))
SELECT n.status, count(o.outcome) AS lines
FROM names n LEFT JOIN outcomes o ON o.outcome = n.status GROUP BY n.status
"""


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: outcome counts per file, writing nothing."""
    lines = classified_lines(spark, tables_dir)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[_count_when(F.col("outcome") == o).alias(o) for o in OUTCOMES],
    )


OUTCOMES_PER_FILE_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT file_id, count(*) AS lines,
  count(*) FILTER (WHERE outcome = 'header') AS header,
  count(*) FILTER (WHERE outcome = 'field_count') AS field_count,
  count(*) FILTER (WHERE outcome = 'bad_timestamp') AS bad_timestamp,
  count(*) FILTER (WHERE outcome = 'sink_rejected') AS sink_rejected,
  count(*) FILTER (WHERE outcome = 'loaded') AS loaded
FROM outcomes GROUP BY file_id
"""


def field_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many non-header lines have each field count."""
    lines = routing.drop_headers(tables.feed_lines(spark, tables_dir, "line"))
    n = F.size(T.split_fields(T.clean_line("line"))).alias("n_fields")
    return lines.groupBy(n).agg(F.count(F.lit(1)).alias("lines"))


FIELD_COUNT_HISTOGRAM_SQL = "WITH " + ROUTED_LINES_SQL + """
SELECT CAST(len(fields) AS INTEGER) AS n_fields, count(*) AS lines FROM routed
WHERE status <> 'header' GROUP BY 1
"""

# Relative rank error of the approximate quantiles (1 / accuracy of the sketch).
QUANTILE_ACCURACY = 10_000


def line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, approximate p50/p90/p99 and exact maximum of raw line length
    in characters.  The quantile sketch merges per task, so this is one pass
    with a constant-size shuffle."""
    length = F.char_length("line")
    lines = tables.feed_lines(spark, tables_dir, "line")
    stats = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
        F.max(length).alias("max_len"),
    )
    return stats.select("rows", *[F.get("q", i).cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
                        F.col("max_len").cast("int").alias("max_len"))



def relay_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, how many landed rows are resends of a line already landed
    (same file and line number): rows, distinct lines and repeated rows, to
    size the relay's resend rate and check deduplication downstream.

    Two map-side-combined aggregations: per (file, line) and then per file.
    """
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line_no")
    per_line = lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    return per_line.groupBy("file_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )


RELAY_REPEATS_SQL = """
SELECT file_id, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated_rows
FROM feed_lines GROUP BY file_id
"""
