"""Leaving late error lines out of a stream, with a watermark that moves poll by poll.

Spark's own watermark moves once per micro-batch.  This one follows the polls inside a
micro-batch as well, so a stream that catches up may take many polls at once and drop the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.slots import window_start
from quayside.sinks.table import with_retries
from quayside.streaming.windows import ALLOWED_LATENESS_SECONDS, latest_per_poll, with_lateness


def start_on_time_lines(errors: DataFrame, output_dir: str, checkpoint_dir: str, poll_col: str = "poll_start",
                        time_col: str = "arrival", lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
                        processing_time: str = "5 minutes", available_now: bool = False) -> StreamingQuery:
    """Write the lines of ``errors`` that are not late, with their ``window_start``, as Parquet.

    A line is late when its hourly window ended at or before the latest arrival of all earlier
    polls less the lateness.  A poll that lands after a later one counts as part of that later one.
    Lines without a poll or an arrival time are never late.

    The watermark is kept beside the checkpoint, one row per micro-batch made from the
    row before.  A replayed batch replaces its row and its lines.
    """
    marks = f"{checkpoint_dir.rstrip('/')}/watermarks"

    def judge(batch: DataFrame, batch_id: int) -> None:
        spark, carried, newest = batch.sparkSession, None, F.col(poll_col)
        kinds = f"{poll_col} TIMESTAMP, latest TIMESTAMP, earlier TIMESTAMP"
        if batch_id:
            carried = spark.read.schema(kinds).parquet(f"{marks}/{batch_id - 1}")
            last = carried.first()
            if last:
                newest = F.greatest(poll_col, F.lit(last[poll_col]))
        batch = batch.withColumn("_poll", F.when(F.col(poll_col).isNotNull(), newest)).persist()
        try:
            known = carried and carried.select(F.col(poll_col).alias("_poll"), "latest", "earlier")
            polls = latest_per_poll(batch, "_poll", time_col, known)
            mark = polls.agg(F.max_by(F.struct(F.col("_poll").alias(poll_col), "latest", "earlier"), "_poll").alias("mark"))
            with_retries(lambda: mark.where("mark is not null").select("mark.*").write.mode("overwrite").parquet(f"{marks}/{batch_id}"))
            kept = (with_lateness(batch, "_poll", time_col, lateness_seconds, known).filter(~F.col("late"))
                    .withColumn("window_start", window_start(time_col)).drop("late", "watermark", "_poll"))
            with_retries(lambda: kept.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = errors.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(judge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
