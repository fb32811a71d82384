"""Running line-outcome counts per hourly arrival window.

A streaming aggregation keyed by (window, outcome).  The state is one count
per key -- bounded by the time span times five outcomes, not by the data --
so it is kept without a watermark and no row is dropped for lateness.  Each
micro-batch rewrites the whole (small) result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.classified import classify
from quayside.streaming.windows import ERROR_WINDOW


def outcome_counts(lines: DataFrame, time_col: str = "arrival", window: str = ERROR_WINDOW) -> DataFrame:
    """Streaming counts per (window_start, status) of classified lines."""
    classified = classify(lines)
    counts = classified.groupBy(F.window(time_col, window).alias("w"), F.col("outcome").alias("status")).agg(
        F.count(F.lit(1)).alias("lines"))
    return counts.select(F.col("w.start").alias("window_start"), "status", "lines")


def start_outcome_counts(lines: DataFrame, output_path: str, checkpoint_dir: str,
                         available_now: bool = False, processing_time: str = "5 minutes") -> StreamingQuery:
    """Keep ``outcome_counts`` current in Parquet at ``output_path``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (outcome_counts(lines).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
