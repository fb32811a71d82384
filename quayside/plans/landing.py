"""Reports on the landing folders: which files each job reads, when lines
arrive, and how outcomes spread over files, feeds, hours and polls.

Reports that only count lines count them per file, arrival hour and outcome
first (``arrival_counts``), so what meets the file listing is small however
many lines a file has.  Reports that return lines join them on ``file_id``;
adaptive execution splits a file holding a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.paths import LANDING_PATTERN
from quayside.functions.slots import arrival_time, poll_start, slot_start, window_end, window_start
from quayside.operators import files as file_ops
from quayside.operators.routing import HEADER
from quayside.operators.sink_checks import ERROR_OUTCOMES, LOADED, SINK_REJECTED
from quayside.plans.classified import ROUTED_LINES_SQL, classified_lines
from quayside.sources import tables

DAY_SECONDS = 86_400

# DuckDB form of the streaming file rules, as CTEs over delivered_files.
SKIPPED_FILES_CTE = r"""
ranked_files AS (
  SELECT f.*, row_number() OVER (PARTITION BY file_path ORDER BY discovered_ts, file_id) AS path_rank
  FROM delivered_files f
),
file_reasons AS (
  SELECT *, CASE
      WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]') THEN 'hidden'
      WHEN NOT regexp_matches(file_path, '^/landing/[^/]*/[^/]*/[^/]*/[^/]*/[^/]*\.csv[^/]*$') THEN 'unmatched'
      WHEN path_rank > 1 THEN 'seen_path' END AS reason,
    make_timestamp(epoch_us(discovered_ts) // 300000000 * 300000000) AS poll_start
  FROM ranked_files
),
read_files AS (SELECT * FROM file_reasons WHERE reason IS NULL)
"""

# Arrival time and hour of every classified line, in DuckDB.
LINE_ARRIVALS_CTE = ROUTED_LINES_SQL + r""",
arrivals AS (
  SELECT o.*, f.feed_id, f.file_path, f.discovered_ts,
    coalesce(o.arrival_ts, f.discovered_ts) AS arrival,
    make_timestamp(epoch_us(coalesce(o.arrival_ts, f.discovered_ts)) // 3600000000 * 3600000000) AS window_start,
    make_timestamp(epoch_us(f.discovered_ts) // 300000000 * 300000000) AS poll_start
  FROM outcomes o LEFT JOIN delivered_files f USING (file_id)
)
"""


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.delivered_files(spark, tables_dir, "file_id", "feed_id", "file_path", "discovered_ts")


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files the streaming ingest does not read, with the first
    reason: hidden, unmatched or seen_path."""
    marked = file_ops.with_skip_reason(_files(spark, tables_dir), LANDING_PATTERN)
    return marked.filter(F.col("skip_reason").isNotNull()).select(
        "file_id", "file_path", F.col("skip_reason").alias("reason"))


SKIPPED_FILES_SQL = "WITH " + SKIPPED_FILES_CTE + """
SELECT file_id, file_path, reason FROM file_reasons WHERE reason IS NOT NULL
"""


def match_files_to_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed of each delivered file: the smallest feed_id whose pattern matches
    its whole path, or null."""
    files = tables.delivered_files(spark, tables_dir, "file_id", "file_path")
    patterns = tables.feeds(spark, tables_dir, "feed_id", "file_pattern")
    pairs = file_ops.match_patterns(files, patterns)
    best = pairs.groupBy("file_id").agg(F.min("feed_id").alias("feed_id"))
    return files.select("file_id").join(best, "file_id", "left")


FEED_OF_FILE_SQL = r"""
SELECT f.file_id, min(c.feed_id) AS feed_id
FROM delivered_files f LEFT JOIN feeds c
  ON regexp_full_match(f.file_path,
       '^' || replace(regexp_replace(c.file_pattern, '([.^$|?+()\[\]{}\\])', '\\\1', 'g'), '*', '[^/]*') || '$')
GROUP BY f.file_id
"""


def discovery_lag_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from last modification to discovery, per feed: file count,
    approximate median and exact maximum."""
    files = tables.delivered_files(spark, tables_dir, "feed_id", "modified_ts", "discovered_ts")
    lag = (F.unix_micros("discovered_ts") - F.unix_micros("modified_ts")) / F.lit(1_000_000.0)
    return files.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.percentile_approx(lag, 0.5, 10_000).cast("double").alias("median_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def stream_skipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day of discovery: files that the stream skips, their lines by
    the reason of the skip, and how many of those the table would have taken."""
    skipped = file_ops.with_skip_reason(_files(spark, tables_dir), LANDING_PATTERN).filter(F.col("skip_reason").isNotNull())
    per_file = classified_lines(spark, tables_dir).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("outcome") == LOADED).alias("loadable"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("discovered_ts") / DAY_SECONDS).cast("int"))
    return skipped.join(per_file, "file_id", "left").groupBy("feed_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(lines_where(F.col("skip_reason") == reason), F.lit(0)).alias(reason)
          for reason in (file_ops.HIDDEN, file_ops.UNMATCHED, file_ops.SEEN_PATH)],
        F.coalesce(F.sum("loadable"), F.lit(0)).alias("missed_rows"))


SKIPPED_LINES_SQL = "WITH " + SKIPPED_FILES_CTE + ", " + ROUTED_LINES_SQL + """,
per_file AS (SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE outcome = 'loaded') AS loadable FROM outcomes GROUP BY 1)
SELECT feed_id, CAST(discovered_ts AS DATE) AS day, count(*) AS files,
  CAST(coalesce(sum(lines) FILTER (WHERE reason = 'hidden'), 0) AS BIGINT) AS hidden,
  CAST(coalesce(sum(lines) FILTER (WHERE reason = 'unmatched'), 0) AS BIGINT) AS unmatched,
  CAST(coalesce(sum(lines) FILTER (WHERE reason = 'seen_path'), 0) AS BIGINT) AS seen_path,
  CAST(coalesce(sum(loadable), 0) AS BIGINT) AS missed_rows
FROM file_reasons LEFT JOIN per_file USING (file_id) WHERE reason IS NOT NULL GROUP BY 1, 2
"""


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the files a batch run reads (current content of each
    visible, matching path), blank lines included."""
    current = file_ops.current_files(_files(spark, tables_dir), LANDING_PATTERN).select("file_id")
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line_no", "line")
    return lines.join(current, "file_id", "left_semi")


CURRENT_FILE_LINES_SQL = r"""
WITH visible AS (
  SELECT * FROM delivered_files
  WHERE NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]')
    AND regexp_matches(file_path, '^/landing/[^/]*/[^/]*/[^/]*/[^/]*/[^/]*\.csv[^/]*$')
), current_files AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY file_path ORDER BY discovered_ts DESC, file_id DESC) AS r
    FROM visible) WHERE r = 1
)
SELECT file_id, line_no, line FROM feed_lines WHERE file_id IN (SELECT file_id FROM current_files)
"""


def lines_with_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified lines with their file's feed, path and discovery time, and
    ``arrival`` (relay stamp, else discovery) with its hour window."""
    lines = classified_lines(spark, tables_dir, "arrival_ts")
    joined = lines.join(_files(spark, tables_dir), "file_id", "left")
    arrival = arrival_time("arrival_ts", "discovered_ts")
    return joined.select("*", arrival.alias("arrival"), window_start(arrival).alias("window_start"),
                         window_end(arrival).alias("window_end"),
                         poll_start("discovered_ts").alias("poll_start"))


def arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ``lines`` per file, arrival hour (``window_start``) and outcome,
    with the file's feed and poll."""
    counts = classified_lines(spark, tables_dir, "arrival_ts").groupBy(
        "file_id", window_start("arrival_ts").alias("stamped_hour"), "outcome").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(_files(spark, tables_dir), "file_id", "left").select(
        "file_id", "feed_id", "outcome", "lines", F.coalesce("stamped_hour", window_start("discovered_ts")).alias("window_start"),
        poll_start("discovered_ts").alias("poll_start"))


def lines_where(condition: Column) -> Column:
    """Sum of ``lines`` over the counts that meet ``condition``."""
    return F.sum(F.when(condition, F.col("lines")).otherwise(F.lit(0)))


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error line in its 1-hour arrival window, without aggregating."""
    lines = lines_with_arrival(spark, tables_dir).filter(F.col("error_line").isNotNull())
    return lines.select("file_id", "line_no", F.col("error_line").alias("line"), "window_start", "window_end")


WINDOWED_ERROR_LINES_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT file_id, line_no, error_line AS line, window_start, window_start + INTERVAL 1 HOUR AS window_end
FROM arrivals WHERE error_line IS NOT NULL
"""


def error_rate_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: non-header lines, failed ones, and their share."""
    lines = arrival_counts(spark, tables_dir).filter(F.col("outcome") != HEADER)
    counts = lines.groupBy("window_start").agg(
        F.sum("lines").alias("total"), lines_where(F.col("outcome").isin(*ERROR_OUTCOMES)).alias("errors"))
    return counts.withColumn("error_rate", F.col("errors") / F.col("total"))


ERROR_RATE_BY_WINDOW_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT window_start, count(*) AS total,
  count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) AS errors,
  count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) / count(*) AS error_rate
FROM arrivals WHERE outcome <> 'header' GROUP BY window_start
"""


def status_counts_by_feed_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per feed, arrival hour and outcome."""
    return arrival_counts(spark, tables_dir).groupBy(
        "feed_id", F.col("window_start").alias("hour"), F.col("outcome").alias("status")).agg(F.sum("lines").alias("lines"))


OUTCOMES_BY_FEED_HOUR_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT feed_id, window_start AS hour, outcome AS status, count(*) AS lines FROM arrivals GROUP BY 1, 2, 3
"""

# Length of the failing-files report.
TOP_FAILING_FILES = 20


def top_failing_files(spark: SparkSession, tables_dir: str, k: int = TOP_FAILING_FILES) -> DataFrame:
    """The ``k`` files with the most failed lines (ties: smaller file_id).

    Counts are a map-side-combined aggregation per file; the top ``k`` is
    taken per partition and merged (``orderBy().limit()``), and only those
    ``k`` rows meet the file listing.
    """
    lines = classified_lines(spark, tables_dir)
    per_file = lines.groupBy("file_id").agg(
        F.count(F.when(F.col("outcome").isin(*ERROR_OUTCOMES), F.lit(1))).alias("failed"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_file.filter(F.col("failed") > 0).orderBy(F.col("failed").desc(), F.col("file_id")).limit(k)
    paths = tables.delivered_files(spark, tables_dir, "file_id", "file_path")
    ranked = top.join(paths, "file_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("failed").desc(), F.col("file_id"))).cast("int"))
    return ranked.select("rank", "file_id", "file_path", "failed", "lines")


TOP_FAILING_FILES_SQL = "WITH " + ROUTED_LINES_SQL + """,
per_file AS (
  SELECT file_id, count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) AS failed,
         count(*) AS lines
  FROM outcomes GROUP BY file_id)
SELECT CAST(row_number() OVER (ORDER BY failed DESC, file_id) AS INTEGER) AS rank, p.file_id, f.file_path, failed, lines
FROM per_file p LEFT JOIN delivered_files f USING (file_id)
WHERE failed > 0 ORDER BY failed DESC, p.file_id LIMIT 20
"""


def emit_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every error line in its pane: (arrival hour, poll of its file)."""
    lines = lines_with_arrival(spark, tables_dir).filter(F.col("error_line").isNotNull())
    return lines.select("window_start", "poll_start", "file_id", "line_no", F.col("error_line").alias("line"))


PANE_LINES_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT window_start, poll_start, file_id, line_no, error_line AS line FROM arrivals WHERE error_line IS NOT NULL
"""


def error_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error files the ingest writes: one per pane holding error lines,
    with its line count."""
    read = file_ops.files_read_by_stream(_files(spark, tables_dir), LANDING_PATTERN).select("file_id")
    failed = arrival_counts(spark, tables_dir).filter(F.col("outcome").isin(*ERROR_OUTCOMES))
    return failed.join(read, "file_id", "left_semi").groupBy("window_start", "poll_start").agg(F.sum("lines").alias("lines"))


ERROR_FILES_SQL = "WITH " + SKIPPED_FILES_CTE + ", " + LINE_ARRIVALS_CTE + """
SELECT window_start, poll_start, count(*) AS lines FROM arrivals
WHERE error_line IS NOT NULL AND file_id IN (SELECT file_id FROM read_files) GROUP BY 1, 2
"""


def _read_files_with_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    read = file_ops.files_read_by_stream(_files(spark, tables_dir), LANDING_PATTERN)
    return read.select("file_id", poll_start("discovered_ts").alias("poll_start"))


def lines_per_file(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Each file that the stream reads, its poll slot and its line count; ``files`` are the rows of a ``FileIndex``."""
    counts = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    return files.filter(F.col("skip_reason").isNull()).join(counts, "file_id", "left").select(
        "file_id", poll_start("discovered_ts").alias("poll_start"), F.coalesce("lines", F.lit(0)).alias("lines"))


FILES_PER_POLL_SQL = "WITH " + SKIPPED_FILES_CTE + """
SELECT r.file_id, r.poll_start, count(l.file_id) AS lines
FROM read_files r LEFT JOIN feed_lines l USING (file_id) GROUP BY 1, 2
"""


def poll_cycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll that reads a file: files, lines, loaded rows and error lines."""
    read = _read_files_with_poll(spark, tables_dir)
    per_file = classified_lines(spark, tables_dir).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("outcome") == LOADED, F.lit(1))).alias("loaded"),
        F.count(F.when(F.col("outcome").isin(*ERROR_OUTCOMES), F.lit(1))).alias("errors"),
    )
    joined = read.join(per_file, "file_id", "left")
    return joined.groupBy("poll_start").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("lines", "loaded", "errors")],
    )


POLL_SUMMARY_SQL = "WITH " + SKIPPED_FILES_CTE + ", " + ROUTED_LINES_SQL + """,
per_file AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE outcome = 'loaded') AS loaded,
         count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) AS errors
  FROM outcomes GROUP BY file_id)
SELECT r.poll_start, count(*) AS files, coalesce(sum(p.lines), 0) AS lines,
       coalesce(sum(p.loaded), 0) AS loaded, coalesce(sum(p.errors), 0) AS errors
FROM read_files r LEFT JOIN per_file p USING (file_id) GROUP BY 1
"""


def feed_health_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and UTC day of arrival: lines, non-header lines, failed lines,
    refused records and the failure share, to spot a carrier whose feed
    degrades."""
    lines = arrival_counts(spark, tables_dir).withColumn("day_start", slot_start("window_start", DAY_SECONDS))
    counts = lines.groupBy("feed_id", "day_start").agg(
        F.sum("lines").alias("lines"),
        lines_where(F.col("outcome") != HEADER).alias("non_header"),
        lines_where(F.col("outcome").isin(*ERROR_OUTCOMES)).alias("errors"),
        lines_where(F.col("outcome") == SINK_REJECTED).alias("refused"),
    )
    rate = F.when(F.col("non_header") > 0, F.col("errors") / F.col("non_header"))
    return counts.withColumn("error_rate", rate)


FEED_HEALTH_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT feed_id, make_timestamp(epoch_us(arrival) // 86400000000 * 86400000000) AS day_start,
  count(*) AS lines,
  count(*) FILTER (WHERE outcome <> 'header') AS non_header,
  count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) AS errors,
  count(*) FILTER (WHERE outcome = 'sink_rejected') AS refused,
  CASE WHEN count(*) FILTER (WHERE outcome <> 'header') > 0 THEN
    count(*) FILTER (WHERE outcome IN ('field_count', 'bad_timestamp', 'sink_rejected'))
    / count(*) FILTER (WHERE outcome <> 'header') END AS error_rate
FROM arrivals GROUP BY 1, 2
"""
