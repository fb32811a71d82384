"""Windowing of the error stream: hourly windows, lateness and panes.

Errors are grouped in 1-hour tumbling windows of their *arrival* time (never
the event_date text).  A window accepts lines until the watermark -- the
latest arrival seen in earlier micro-batches minus the allowed lateness --
reaches its end; later lines are dropped.  A pane is one window's lines from
one delivery, and each line is emitted in exactly one pane.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.slots import window_end

ALLOWED_LATENESS = "1 minute"
ALLOWED_LATENESS_SECONDS = 60
ERROR_WINDOW = "1 hour"


@contextmanager
def current_watermark_lateness(spark: SparkSession):
    """Judge late rows against the current micro-batch's watermark.

    By default Spark compares rows with the previous micro-batch's watermark
    (so that several stateful operators can be chained); with one stateful
    operator, this setting restores the rule "late when the window ended at
    or before the watermark built from all earlier deliveries".  Start the
    query inside this block; the stream keeps the setting.
    """
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def drop_late(stream: DataFrame, row_id: str, time_col: str = "arrival", window: str = ERROR_WINDOW,
              lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Drop stream rows whose window closed more than ``lateness`` ago.

    State is keyed on (window, ``row_id``) with the raw time projected away,
    so Spark's late-row rule compares the *window end* with the watermark;
    ``row_id`` must be unique per row so that repeated lines both survive.
    State for a window is dropped once the watermark passes its end.  Start
    the query under ``current_watermark_lateness`` to compare with the
    watermark of all earlier micro-batches rather than those before the last.
    """
    watermarked = stream.withWatermark(time_col, lateness)
    others = [c for c in stream.columns if c != time_col]
    # The raw time travels as plain microseconds: a second event-time column
    # next to the window would be refused, and the window must decide lateness.
    windowed = watermarked.select(*others, F.unix_micros(time_col).alias("_micros"),
                                  F.window(time_col, window).alias("window"))
    kept = windowed.dropDuplicates(["window", row_id])
    return kept.select(*others, F.timestamp_micros("_micros").alias(time_col),
                       F.col("window.start").alias("window_start"))


def latest_per_poll(errors: DataFrame, poll_col: str = "poll_start", time_col: str = "arrival",
                    known: DataFrame | None = None) -> DataFrame:
    """``poll_col, latest, earlier``: the latest arrival among a poll's error lines and among
    those of all polls before it (null for the first).

    ``known`` holds such a row for the last poll seen before these lines.  Computed on
    one row per poll (bounded by the time span, not the data), so the
    ordered window over polls stays small.
    """
    per_poll = errors.filter(F.col(poll_col).isNotNull()).groupBy(poll_col).agg(
        F.max(time_col).alias("latest"), F.lit(None).cast("timestamp").alias("earlier"))
    if known is not None:
        per_poll = per_poll.unionByName(known).groupBy(poll_col).agg(F.max("latest").alias("latest"), F.max("earlier").alias("earlier"))
    before = Window.orderBy(poll_col).rowsBetween(Window.unboundedPreceding, -1)
    until = Window.orderBy(poll_col).rowsBetween(Window.unboundedPreceding, 0)
    return per_poll.select(poll_col, "latest", F.greatest(F.max("latest").over(before), F.max("earlier").over(until)).alias("earlier"))


def with_lateness(errors: DataFrame, poll_col: str = "poll_start", time_col: str = "arrival",
                  lateness_seconds: int = ALLOWED_LATENESS_SECONDS, known: DataFrame | None = None) -> DataFrame:
    """Mark each error line ``late`` when its window end is at or before the ``watermark`` of
    its poll: the latest arrival of earlier polls minus the lateness."""
    marks = latest_per_poll(errors, poll_col, time_col, known).select(
        poll_col, (F.col("earlier") - F.make_dt_interval(secs=F.lit(lateness_seconds))).alias("watermark"))
    joined = errors.join(marks, poll_col, "left")
    return joined.withColumn("late", F.coalesce(window_end(time_col) <= F.col("watermark"), F.lit(False)))
