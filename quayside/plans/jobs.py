"""Batch jobs that write: loads, backfills, replays, dead-letter reruns,
checked loads, per-feed jobs and the error files of landed lines.

Each job classifies its input once, persists the classified rows, and
writes the destination table and the error files from them, so the split
and checks run once per line however many outputs there are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.paths import LANDING_PATTERN, is_hidden_name
from quayside.functions.slots import arrival_time, poll_start
from quayside.operators import files as file_ops
from quayside.operators.repairs import repair_lines
from quayside.operators.routing import VALID
from quayside.operators.sink_checks import ERROR_OUTCOMES, LOADED, SINK_REJECTED
from quayside.plans.classified import ROUTED_LINES_SQL, classify, classified_lines
from quayside.plans.dead_letters import reprocessed_outcomes
from quayside.plans.landing import LINE_ARRIVALS_CTE, lines_with_arrival
from quayside.sinks.table import (append_table, dynamic_partition_overwrite, in_table_order, record_schema,
                                   require_table, write_batch)
from quayside.session import checkpoint_root, new_work_dir
from quayside.sinks.text import pane_name, plan_files, read_windowed_text, write_windowed_text
from quayside.sources import tables


def run_name(job: str, run_id: str | None) -> str:
    """Names what one run writes.  A retry that passes the run's id again replaces
    it; without an id every run is new and leaves earlier ones alone."""
    return f"{job}-{run_id or uuid.uuid4().hex}"


def append_accepted_lines(spark: SparkSession, tables_dir: str, table_name: str) -> None:
    """Append the accepted records of every landed line to an existing table."""
    loaded = classified_lines(spark, tables_dir, schema=record_schema(spark, table_name)).filter(F.col("outcome") == LOADED).select("typed.*")
    append_table(loaded, table_name)


def _lines_with_files(spark: SparkSession, tables_dir: str, files: DataFrame) -> DataFrame:
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line_no", "arrival_ts", "line")
    joined = lines.join(files.select("file_id", "discovered_ts"), "file_id")
    return joined.withColumn("arrival", arrival_time("arrival_ts", "discovered_ts"))


def load_checked_records(spark: SparkSession, tables_dir: str, table_name: str, error_dir: str,
                         run_id: str | None = None) -> DataFrame:
    """Check every valid record against the table before writing: accepted
    rows are appended, refused ones are set aside as JSON error lines (by
    arrival hour).  Returns the check of each valid record: file_id,
    line_no, event_date, payload (cleaned strings), refused and reason."""
    stream_id = run_name("checked", run_id)
    require_table(spark, table_name)
    listing = tables.delivered_files(spark, tables_dir, "file_id", "discovered_ts")
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line_no", "arrival_ts", "line")
    with_arrival = lines.join(listing, "file_id", "left").withColumn(
        "arrival", arrival_time("arrival_ts", "discovered_ts"))
    checked = classify(with_arrival, schema=record_schema(spark, table_name)).filter(F.col("status") == VALID).select(
        "file_id", "line_no", "event_date", "payload", "typed", "arrival", "error_line",
        (F.col("outcome") == SINK_REJECTED).alias("refused"), F.col("sink_reason").alias("reason"))
    kept = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(kept.filter(~F.col("refused")).select("typed.*"), table_name, stream_id, 0)
        set_aside = kept.filter(F.col("refused")).select(
            F.col("error_line").alias("line"), "arrival", pane_name(F.lit(stream_id), F.lit(0)).alias("pane"))
        write_windowed_text(set_aside, error_dir, "arrival", ("pane",),
                            plan=plan_files(set_aside, "arrival", ("pane",)))
        # The check is saved to the session's checkpoint folder from the
        # persisted rows, so the caller reads what was written instead of
        # routing every line again.
        checkpoint_root(spark)
        report = kept.select("file_id", "line_no", "event_date", "payload", "refused", "reason").checkpoint()
    finally:
        kept.unpersist()
    return report


@dataclass
class LoadResult:
    """Where a job wrote: its table and error folder."""
    table_name: str
    error_dir: str


def backfill(spark: SparkSession, tables_dir: str, table_name: str, error_dir: str,
             pattern: str = LANDING_PATTERN, run_id: str | None = None, error_shards: int = 1) -> LoadResult:
    """Load every file already landed, in one batch run.

    Reads the current content of each visible path matching ``pattern``,
    appends accepted rows once and writes failed lines and refused rows to
    error files by arrival hour.
    """
    stream_id = run_name("backfill", run_id)
    require_table(spark, table_name)
    listing = tables.delivered_files(spark, tables_dir, "file_id", "file_path", "discovered_ts")
    current = file_ops.current_files(listing, pattern)
    classified = classify(_lines_with_files(spark, tables_dir, current), schema=record_schema(spark, table_name))
    kept = classified.select("outcome", "typed", "error_line", "arrival").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(kept.filter(F.col("outcome") == LOADED).select("typed.*"), table_name, stream_id, 0)
        errors = kept.filter(F.col("error_line").isNotNull()).select(
            F.col("error_line").alias("line"), "arrival", pane_name(F.lit(stream_id), F.lit(0)).alias("pane"))
        write_windowed_text(errors, error_dir, "arrival", ("pane",), shards=error_shards,
                            plan=plan_files(errors, "arrival", ("pane",), error_shards))
    finally:
        kept.unpersist()
    return LoadResult(table_name, error_dir)


def reprocess_dead_letters(spark: SparkSession, tables_dir: str, table_name: str, error_dir: str,
                           run_id: str | None = None) -> LoadResult:
    """Re-run old dead-letter lines: load what the table now takes, write the
    rest to new error files (by their old window); old files are only read."""
    stream_id = run_name("reprocess", run_id)
    require_table(spark, table_name)
    old = tables.error_lines(spark, tables_dir, "window_start", "line")
    outcomes = reprocessed_outcomes(old, record_schema(spark, table_name)).select("outcome", "typed", "line", "window_start")
    outcomes = outcomes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(outcomes.filter(F.col("outcome") == LOADED).select("typed.*"), table_name, stream_id, 0)
        still_failing = outcomes.filter(F.col("outcome") != LOADED).select(
            "line", F.col("window_start").alias("arrival"), pane_name(F.lit(stream_id), F.lit(0)).alias("pane"))
        write_windowed_text(still_failing, error_dir, "arrival", ("pane",),
                            plan=plan_files(still_failing, "arrival", ("pane",)))
    finally:
        outcomes.unpersist()
    return LoadResult(table_name, error_dir)


def repair_dead_letters(spark: SparkSession, tables_dir: str, table_name: str, error_dir: str,
                        run_id: str | None = None) -> DataFrame:
    """Load old dead-letter lines that can be repaired without loss and write the rest to new
    error files, by their old window; old files are only read.  Returns the repaired
    lines: ``error_file, line, event_date, payload``."""
    stream_id = run_name("repair", run_id)
    require_table(spark, table_name)
    checkpoint_root(spark)
    lines = repair_lines(tables.error_lines(spark, tables_dir, "error_file", "window_start", "line")).checkpoint()
    repaired = lines.filter(F.col("event_date").isNotNull())
    write_batch(repaired.select("event_date", "payload"), table_name, stream_id, 0)
    rest = lines.filter(F.col("event_date").isNull()).select(
        "line", F.col("window_start").alias("arrival"), pane_name(F.lit(stream_id), F.lit(0)).alias("pane"))
    write_windowed_text(rest, error_dir, "arrival", ("pane",), plan=plan_files(rest, "arrival", ("pane",)))
    return repaired.select("error_file", "line", "event_date", "payload")


def poll_batches(spark: SparkSession, tables_dir: str, schema: StructType) -> DataFrame:
    """Accepted rows of every landed line with ``batch_id``: the rank of its
    file's poll among the polls that have accepted rows (0-based, in time
    order).

    The rows are saved first, so that lines are classified once for the
    ranking and the result.  Polls are ranked on the small table of distinct
    poll slots (bounded by the time span, not the data).
    """
    listing = tables.delivered_files(spark, tables_dir, "file_id", "discovered_ts")
    lines = classified_lines(spark, tables_dir, schema=schema).filter(F.col("outcome") == LOADED).select("file_id", "typed")
    checkpoint_root(spark)
    with_poll = lines.join(listing.select("file_id", poll_start("discovered_ts").alias("poll_start")), "file_id").checkpoint()
    polls = with_poll.select("poll_start").distinct()
    numbered = polls.withColumn("batch_id", (F.row_number().over(Window.orderBy("poll_start")) - 1).cast("long"))
    return with_poll.join(numbered, "poll_start").select("batch_id", "typed.*")


def replay_batches(spark: SparkSession, tables_dir: str, table_name: str, stream_id: str = "backfill",
                   writes: int = 2) -> None:
    """Load the accepted rows poll by poll as batches of ``stream_id`` into a
    replay-safe table, writing every batch ``writes`` times as a retry would.

    Each write replaces exactly the ``(stream_id, batch_id)`` partitions it
    holds, so the repeats leave one copy and no other batch is touched.  Rows
    are gathered by batch before a write, a large batch in several tasks, so a
    batch is about one file.
    """
    columns = require_table(spark, table_name)
    batches = poll_batches(spark, tables_dir, record_schema(spark, table_name)).withColumn("stream_id", F.lit(stream_id))
    for _ in range(writes):
        with dynamic_partition_overwrite(spark):
            in_table_order(batches.hint("rebalance", "batch_id"), columns).write.insertInto(table_name, overwrite=True)


def write_error_files(spark: SparkSession, tables_dir: str, error_dir: str | None = None,
                      error_shards: int = 1) -> DataFrame:
    """Write the error lines of every landed line as text by arrival hour,
    one file per pane (here one run, so one pane per hour), and return what
    the files hold: ``window_start, line``."""
    error_dir = error_dir or new_work_dir(spark, "error-files")
    errors = lines_with_arrival(spark, tables_dir).filter(F.col("error_line").isNotNull()).select(
        F.col("error_line").alias("line"), "arrival", "file_id", "line_no")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_windowed_text(errors, error_dir, "arrival", shards=error_shards, spread_cols=("file_id", "line_no"),
                        tasks=tasks)
    return read_windowed_text(spark, error_dir).select("window_start", "line")


ERROR_LINES_BY_WINDOW_SQL = "WITH " + LINE_ARRIVALS_CTE + """
SELECT window_start, error_line AS line FROM arrivals WHERE error_line IS NOT NULL
"""

# DuckDB form of the glob rule: '*' is any run of characters except '/'.
GLOB_REGEX_SQL = "'^' || replace(regexp_replace(file_pattern, '([.^$|?+()\\[\\]{}\\\\])', '\\\\\\1', 'g'), '*', '[^/]*') || '$'"

FEED_FILES_SQL = """ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY file_path ORDER BY discovered_ts, file_id) AS path_rank
  FROM delivered_files f
),
feed_files AS (
  SELECT r.file_id, c.feed_id FROM ranked r JOIN feeds c
    ON regexp_full_match(r.file_path, """ + GLOB_REGEX_SQL + """)
  WHERE r.path_rank = 1 AND NOT regexp_matches(regexp_extract(r.file_path, '([^/]*)$', 1), '^[_.]')
)"""

FEED_REPORT_SQL = "WITH " + ROUTED_LINES_SQL + ", " + FEED_FILES_SQL + """,
per_feed AS (
  SELECT ff.feed_id, count(*) FILTER (WHERE o.outcome = 'loaded') AS loaded_rows,
         count(*) FILTER (WHERE o.outcome IN ('field_count', 'bad_timestamp', 'sink_rejected')) AS error_lines
  FROM outcomes o JOIN feed_files ff USING (file_id) GROUP BY 1
)
SELECT c.feed_id, c.table_name, coalesce(p.loaded_rows, 0) AS loaded_rows, coalesce(p.error_lines, 0) AS error_lines
FROM feeds c LEFT JOIN per_feed p USING (feed_id)
"""


@dataclass
class FeedJob:
    """Parameters of one feed's ingest job."""
    feed_id: int
    file_pattern: str
    table_name: str
    error_dir: str


def feed_jobs(spark: SparkSession, tables_dir: str, error_root: str = "",
              table_names: dict[str, str] | None = None) -> list[FeedJob]:
    """One job per row of the small ``feeds`` configuration table.

    ``error_root`` is prefixed to each feed's error folder and
    ``table_names`` may point a configured table name at another table.
    """
    rows = tables.feeds(spark, tables_dir, "feed_id", "file_pattern", "table_name", "error_prefix").collect()
    names = table_names or {}
    return [FeedJob(r.feed_id, r.file_pattern, names.get(r.table_name, r.table_name),
                    error_root.rstrip("/") + r.error_prefix) for r in sorted(rows, key=lambda r: r.feed_id)]


def load_feeds(lines: DataFrame, jobs: list[FeedJob], schema: StructType, run_id: str) -> dict[int, tuple[int, int]]:
    """Write each job's table and error folder from ``lines`` with ``feed_id`` and
    ``arrival``; the tables share ``schema``.  Returns rows loaded and error lines by feed."""
    mine = lines.filter(F.col("feed_id").isin([job.feed_id for job in jobs]))
    classified = classify(mine, schema=schema).select("feed_id", "outcome", "typed", "error_line", "arrival")
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for job in jobs:
            stream_id = run_name(f"feed-{job.feed_id}", run_id)
            rows = classified.filter(F.col("feed_id") == job.feed_id)
            write_batch(rows.filter(F.col("outcome") == LOADED).select("typed.*"), job.table_name, stream_id, 0)
            errors = rows.filter(F.col("error_line").isNotNull()).select(
                F.col("error_line").alias("line"), "arrival", pane_name(F.lit(stream_id), F.lit(0)).alias("pane"))
            write_windowed_text(errors, job.error_dir, "arrival", ("pane",), plan=plan_files(errors, "arrival", ("pane",)))
        counts = classified.groupBy("feed_id").agg(
            F.count_if(F.col("outcome") == LOADED).alias("loaded_rows"),
            F.count_if(F.col("outcome").isin(*ERROR_OUTCOMES)).alias("error_lines")).collect()
    finally:
        classified.unpersist()
    return {row.feed_id: (row.loaded_rows, row.error_lines) for row in counts}


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, feed_id, discovered_ts`` of the files that each feed's job reads."""
    listing = tables.delivered_files(spark, tables_dir, "file_id", "file_path", "discovered_ts")
    firsts = file_ops.first_per_path(listing)
    visible = listing.filter(~is_hidden_name("file_path")).join(firsts, "file_id", "left_semi")
    patterns = tables.feeds(spark, tables_dir, "feed_id", "file_pattern")
    return file_ops.match_patterns(visible, patterns).select("file_id", "feed_id", "discovered_ts")


def ingest_feeds(spark: SparkSession, tables_dir: str, error_root: str = "",
                 table_names: dict[str, str] | None = None, run_id: str | None = None) -> DataFrame:
    """Run every feed's ingest as a batch and report, per feed, the rows
    loaded and the error lines written (zero for a feed with no files).

    A feed reads the visible files matching its pattern whose path was not
    discovered earlier.  Feeds whose tables have the same columns are classified
    in one pass; each job then writes its own table and error folder.
    """
    run_id = run_id or uuid.uuid4().hex
    jobs = feed_jobs(spark, tables_dir, error_root, table_names)
    by_schema: dict[StructType, list[FeedJob]] = {}
    for job in jobs:
        by_schema.setdefault(record_schema(spark, job.table_name), []).append(job)
    config = tables.feeds(spark, tables_dir, "feed_id", "file_pattern", "table_name")
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line_no", "arrival_ts", "line")
    joined = lines.join(feed_files(spark, tables_dir), "file_id").withColumn("arrival", arrival_time("arrival_ts", "discovered_ts"))
    by_feed: dict[int, tuple[int, int]] = {}
    for schema, group in by_schema.items():
        by_feed |= load_feeds(joined, group, schema, run_id)
    report = [(j.feed_id, by_feed.get(j.feed_id, (0, 0))[0], by_feed.get(j.feed_id, (0, 0))[1]) for j in jobs]
    result = spark.createDataFrame(report, "feed_id BIGINT, loaded_rows BIGINT, error_lines BIGINT")
    return config.select("feed_id", "table_name").join(result, "feed_id").select(
        "feed_id", "table_name", "loaded_rows", "error_lines")
