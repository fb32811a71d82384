"""Error panes that wait for their timer, and lateness judged poll by poll in a stream.
The lines are made up for these tests."""

import os
from datetime import datetime, timedelta

from quayside.session import new_work_dir
from quayside.streaming.lateness import start_on_time_lines

SCHEMA = "line STRING, arrival TIMESTAMP, poll_start TIMESTAMP"
START = datetime(2025, 3, 1, 10)


class Source:
    def __init__(self, spark):
        self.spark, self.path = spark, new_work_dir(spark, "lines")

    def land(self, *rows):
        self.spark.createDataFrame([(line, START + timedelta(minutes=arrival), poll is not None and START + timedelta(minutes=poll) or None)
                                    for line, arrival, poll in rows], SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return self.spark.readStream.schema(SCHEMA).parquet(self.path)


def test_late_lines_are_dropped_poll_by_poll(spark):
    source, output, checkpoint = Source(spark), new_work_dir(spark, "on-time"), new_work_dir(spark, "checkpoint")

    def deliver(*rows):
        source.land(*rows)
        start_on_time_lines(source.stream(), output, checkpoint, available_now=True).awaitTermination()
        return sorted(row.line for row in spark.read.parquet(output).collect())

    # One delivery of three polls: 61 minutes less one reaches the end of the first hour.
    assert deliver(("a", 59, 0), ("b", 61, 0), ("late", 58, 5), ("c", 62, 5), ("late", 59, 10), ("no poll", 3, None)) == [
        "a", "b", "c", "no poll"]
    # The mark outlives the delivery; a poll older than the last counts as part of it.
    assert deliver(("late", 30, 10), ("late", 30, 0), ("d", 63, 15)) == ["a", "b", "c", "d", "no poll"]
    assert deliver(("e", 181, 20), ("f", 70, 20), ("late", 70, 25)) == ["a", "b", "c", "d", "e", "f", "no poll"]
