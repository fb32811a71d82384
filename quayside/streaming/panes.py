"""Emitting windowed error lines in panes.

The first error line of an hourly window opens a pane.  After a delay of processing
time the pane is written with every line that has arrived for it since, and
closed; the window's next line opens another.  Each line is in one pane.

Waiting lines are kept in Spark's state store, so a restarted stream goes on where it
stopped.  A replayed batch sees the clock of its first run and writes the same panes.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from quayside.functions.slots import window_start
from quayside.sinks.table import with_retries
from quayside.sinks.text import pane_name, write_windowed_text

FLUSH_DELAY_SECONDS = 180
#: Lines of a pane that Python hands to Spark at a time.
FRAME_LINES = 10_000

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class DelayedPanes(StatefulProcessor):
    """Holds the lines of one (window, shard) until the pane's timer ends."""

    def __init__(self, delay_seconds: float):
        self.delay_ms = int(delay_seconds * 1000)

    def init(self, handle) -> None:
        self.handle = handle
        self.lines = handle.getListState("lines", "line STRING")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            self.lines.appendList([(line,) for line in frame["line"]])
        if not any(True for _ in self.handle.listTimers()):
            self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() + self.delay_ms)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        held = []
        for (line,) in self.lines.get():
            held.append(line)
            if len(held) == FRAME_LINES:
                yield pd.DataFrame({"window_start": key[0], "line": held})
                held = []
        if held:
            yield pd.DataFrame({"window_start": key[0], "line": held})
        self.lines.clear()

    def close(self) -> None:
        pass


def delayed_panes(errors: DataFrame, delay_seconds: float = FLUSH_DELAY_SECONDS, time_col: str = "arrival",
                  shards: int = 1, spread_cols: tuple[str, ...] = ("line",)) -> DataFrame:
    """Stream of ``window_start, line``: each line of ``errors`` when its pane is flushed.

    ``shards`` deals every window over that many tasks by a hash of ``spread_cols``; each
    shard then has panes of its own.
    """
    shard = F.pmod(F.xxhash64(*spread_cols), F.lit(shards))
    keyed = errors.select(window_start(time_col).alias("window_start"), shard.alias("shard"), "line")
    return keyed.groupBy("window_start", "shard").transformWithStateInPandas(
        DelayedPanes(delay_seconds), "window_start TIMESTAMP, line STRING", "Append", "ProcessingTime")


def start_error_panes(errors: DataFrame, error_dir: str, checkpoint_dir: str, stream_id: str,
                      delay_seconds: float = FLUSH_DELAY_SECONDS, check_every: str = "10 seconds",
                      time_col: str = "arrival", shards: int = 1, spread_cols: tuple[str, ...] = ("line",)) -> StreamingQuery:
    """Write a streaming DataFrame of ``line`` and ``time_col`` as windowed text, each pane
    ``delay_seconds`` after its first line.  New lines and ended delays are looked for ``check_every`` so often."""
    def flush(batch: DataFrame, batch_id: int) -> None:
        panes = batch.select("line", "window_start", pane_name(F.lit(stream_id), F.lit(batch_id)).alias("pane"))
        with_retries(lambda: write_windowed_text(panes, error_dir, "window_start", ("pane",), shards=shards))

    spark = errors.sparkSession
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKS_DB)  # the query keeps the store that it starts with
    try:
        return (delayed_panes(errors, delay_seconds, time_col, shards, spread_cols).writeStream
                .option("checkpointLocation", checkpoint_dir).foreachBatch(flush).trigger(processingTime=check_every).start())
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def await_batch(query: StreamingQuery, after: float = 0) -> float:
    """Wait for a batch that started ``after`` that time and found nothing new; returns its start.

    While panes wait, batches follow one another even without input, so
    ``processAllAvailable`` would never return.
    """
    while query.isActive:
        last = query.lastProgress
        if last and "addBatch" in last.durationMs and all(source.startOffset == source.endOffset for source in last.sources):
            started = datetime.fromisoformat(last.timestamp).timestamp()
            if started > after:
                return started
        time.sleep(0.1)
    raise query.exception() or RuntimeError("the query was stopped")


def stop_when_flushed(query: StreamingQuery, delay_seconds: float = FLUSH_DELAY_SECONDS) -> None:
    """Stop the query once it has read all that has landed and written every pane opened by it."""
    await_batch(query, await_batch(query) + delay_seconds)
    query.stop()
