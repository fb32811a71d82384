"""Correcting the table for files that carriers rewrote after they had been loaded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.paths import LANDING_PATTERN
from quayside.operators.files import first_per_path, last_per_path, name_reason
from quayside.operators.sink_checks import LOADED
from quayside.plans.classified import ROUTED_LINES_SQL, classify
from quayside.session import checkpoint_root
from quayside.sinks.table import (BATCH_PARTITION, dynamic_partition_overwrite, in_table_order, is_replay_safe, record_schema,
                                  require_table)
from quayside.sources import tables

RECORD = ["event_date", "payload"]


def rewritten_files(listing: DataFrame, pattern: str = LANDING_PATTERN) -> DataFrame:
    """``file_id, file_path, copies``: of each path listed several times, the file found first (-1),
    which the stream has loaded, and the one found last (1), which is there now."""
    visible = listing.filter(name_reason("file_path", pattern).isNull())
    first = first_per_path(visible).withColumn("copies", F.lit(-1))
    last = last_per_path(visible).withColumn("copies", F.lit(1))
    ends = first.unionByName(last).groupBy("file_id").agg(F.sum("copies").alias("copies")).filter("copies != 0")  # 0: the only one
    return visible.select("file_id", "file_path").join(ends, "file_id")


def content_changes(spark: SparkSession, tables_dir: str, table_name: str, pattern: str = LANDING_PATTERN) -> DataFrame:
    """``file_path, event_date, payload, change``: how many copies of a row the current content of
    a path has more (or fewer, when negative) than the content that was loaded."""
    files = rewritten_files(tables.delivered_files(spark, tables_dir, "file_id", "file_path", "discovered_ts"), pattern)
    lines = tables.feed_lines(spark, tables_dir, "file_id", "line").join(files, "file_id")
    rows = classify(lines, schema=record_schema(spark, table_name)).filter(F.col("outcome") == LOADED)
    changes = rows.select("file_path", "typed.event_date", "typed.payload", "copies").groupBy("file_path", *RECORD).agg(
        F.sum("copies").alias("change"))
    return changes.filter("change != 0")


def apply_changes(changes: DataFrame, table_name: str, run_id: str) -> None:
    """Remove and add as many copies of each row as ``changes(event_date, payload, change)`` says.

    The table takes both in one write.  Of a table partitioned by ``stream_id, batch_id`` only
    batches that lose rows are rewritten, and new rows form a batch of their own;
    another table is rewritten as a whole.  More removals than copies leave none.
    """
    spark = changes.sparkSession
    columns = require_table(spark, table_name)
    batch = list(BATCH_PARTITION) if is_replay_safe(spark, table_name) else []
    held = spark.table(table_name)
    net = changes.groupBy(*RECORD).agg(F.sum("change").alias("change")).filter("change != 0")
    others = [name for name in columns if name not in (*RECORD, *batch)]

    lost = net.filter("change < 0")
    counts = held.join(lost, RECORD).groupBy(*columns, "change").agg(F.count("*").alias("copies"))
    ahead = Window.partitionBy(*RECORD).orderBy(*batch, *others).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("copies").over(ahead), F.lit(0))
    counts = counts.withColumn("gone", F.least("copies", F.greatest(-F.col("change") - before, F.lit(0)))).checkpoint()
    rewritten = held
    if batch:
        rewritten = held.join(counts.filter("gone > 0").select(*batch).distinct(), batch, "left_semi")
        counts = counts.join(counts.filter("gone > 0").select(*batch).distinct(), batch, "left_semi")
    stays = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies") - F.col("gone")))
    left = counts.filter("copies > gone").select(*columns, stays.alias("copy")).select(columns)
    added = net.filter("change > 0").select(*RECORD, F.explode(F.sequence(F.lit(1).cast("long"), "change")).alias("copy")).select(
        *RECORD, *(F.lit(None).cast(held.schema[name].dataType).alias(name) for name in others),
        *([F.lit(f"corrections-{run_id}").alias("stream_id"), F.lit(0).cast("long").alias("batch_id")] if batch else []))
    result = rewritten.join(lost, RECORD, "left_anti").select(columns).unionByName(left).unionByName(added).checkpoint()
    with dynamic_partition_overwrite(spark):  # read in full above, before it is replaced
        in_table_order(result, columns).write.insertInto(table_name, overwrite=True)


def correct_rewritten_files(spark: SparkSession, tables_dir: str, table_name: str, run_id: str | None = None) -> DataFrame:
    """Bring a table that holds what the stream loaded up to the current content of every path.
    Returns the changes by path, as applied; run it once per state of the listing."""
    checkpoint_root(spark)
    changes = content_changes(spark, tables_dir, table_name).checkpoint()
    apply_changes(changes, table_name, run_id or uuid.uuid4().hex)
    return changes


REWRITE_CHANGES_SQL = r"""
WITH visible AS (
  SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY discovered_ts, file_id) AS age,
         row_number() OVER (PARTITION BY file_path ORDER BY discovered_ts DESC, file_id DESC) AS youth
  FROM delivered_files
  WHERE NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]')
    AND regexp_matches(file_path, '^/landing/[^/]*/[^/]*/[^/]*/[^/]*/[^/]*\.csv[^/]*$')
), ends AS (SELECT file_id, file_path, CASE WHEN age = 1 THEN -1 ELSE 1 END AS copies FROM visible WHERE (age = 1) <> (youth = 1)),
@ROUTED@
SELECT file_path, CAST(event_ts AS TIMESTAMP) AS event_date, payload, CAST(sum(copies) AS BIGINT) AS change
FROM outcomes JOIN ends USING (file_id) WHERE outcome = 'loaded' GROUP BY ALL HAVING sum(copies) <> 0
""".replace("@ROUTED@", ROUTED_LINES_SQL)
