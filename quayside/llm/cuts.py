"""Weighted quantiles of many groups at once, exact and without sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import saved


def weighted_cuts(rows: DataFrame, ranges: DataFrame, bins: int = 4096, passes: int = 5) -> DataFrame:
    """``node, cut`` such that the weight of the node's rows with ``place < cut``
    is as near to its goal as the rows allow.

    ``rows(node, place, weight)``, ``ranges(node, low, high, goal)``: the places of a
    node, longs whose spread fits a long, lie from ``low`` to ``high``.  Each pass sums
    the weight in ``bins`` equal ranges and goes on inside the range where the
    goal is met, so what is shuffled are sums and not rows.  Places are told apart
    when their spread is at most ``bins ** passes``.
    """
    cuts = ranges.withColumn("before", F.lit(0).cast("double"))
    for turn in range(passes):
        cuts = saved(cuts) if turn else cuts
        width = F.expr(f"(high - low) div {bins} + 1")
        inside = rows.join(cuts.withColumn("width", width), "node").where("place between low and high")
        sums = (inside.withColumn("bin", F.expr("(place - low) div width"))
                .groupBy("node", "low", "high", "before", "goal", "width", "bin").agg(F.sum("weight").cast("double").alias("held")))
        up, down = (Window.partitionBy("node").orderBy(order) for order in (F.asc("bin"), F.desc("bin")))
        sums = sums.withColumn("upto", F.col("before") + F.sum("held").over(up)).withColumn("last", F.row_number().over(down))
        start = F.col("low") + F.col("bin") * F.col("width")
        found = F.struct(start.alias("low"), F.least("high", start + F.col("width") - 1).alias("high"),
                         (F.col("upto") - F.col("held")).alias("before"), "held", "goal")
        reached = sums.where("upto >= goal or last = 1").groupBy("node").agg(F.min_by(found, "bin").alias("at"))
        cuts = reached.select("node", "at.*")
    below = F.col("goal") - F.col("before") > F.col("held") / 2
    return cuts.select("node", F.when(below, F.col("high") + 1).otherwise(F.col("low")).alias("cut"))
