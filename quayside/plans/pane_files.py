"""Error files as a trigger writes them that flushes three minutes after a pane's first line.

Panes follow the arrival times alone: the earliest line of a feed's hour opens pane 0, the
earliest that pane 0 does not hold opens pane 1, and so on.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.slots import arrival_time, window_end, window_start
from quayside.plans.classified import classify
from quayside.plans.jobs import FEED_FILES_SQL, feed_files
from quayside.plans.landing import LINE_ARRIVALS_CTE
from quayside.session import checkpoint_root, new_work_dir
from quayside.sources import tables

FLUSH_SECONDS = 180
#: Parts over which the lines of one feed and hour are dealt when they meet its panes.
PARTS = 32
HOUR = ["feed_id", "window_start"]


def dealt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.pmod(F.xxhash64("arrival"), F.lit(PARTS)))


def for_all_parts(hours: DataFrame) -> DataFrame:
    return hours.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))


def pane_starts(lines: DataFrame, seconds: int = FLUSH_SECONDS) -> DataFrame:
    """``feed_id, window_start, starts``: the arrivals that open the panes of each hour, in order.

    Panes open at least ``seconds`` apart, so a slot of that length opens one at most.  Every round
    reads the arrivals of one slot alone and finds what it opens in all hours at once, as a minimum
    that is combined before the shuffle.
    """
    spark = lines.sparkSession
    saved = new_work_dir(spark, "pane-arrivals")
    slot = F.floor((F.unix_micros("arrival") - F.unix_micros("window_start")) / F.lit(seconds * 1_000_000))
    times = dealt(lines.select(*HOUR, "arrival").distinct()).withColumn("slot", slot).filter(F.col("slot").isNotNull())
    times.sortWithinPartitions("slot").write.mode("append").parquet(saved)
    arrivals = spark.read.schema(times.schema).parquet(saved)
    slots = sorted(row.slot for row in arrivals.select("slot").distinct().collect())
    latest = starts = arrivals.groupBy(*HOUR).agg(F.min("arrival").alias("start")).checkpoint()
    for number in slots[1:]:
        left = arrivals.filter(F.col("slot") == number).join(for_all_parts(latest), [*HOUR, "part"]).filter(
            F.col("arrival") >= F.col("start") + F.make_dt_interval(secs=F.lit(seconds))).select(*HOUR, "arrival")
        latest = left.unionByName(latest, allowMissingColumns=True).groupBy(*HOUR).agg(
            F.coalesce(F.min("arrival"), F.min("start")).alias("start")).checkpoint()
        starts = starts.unionByName(latest)
    return starts.groupBy(*HOUR).agg(F.sort_array(F.collect_set("start")).alias("starts"))


def utc_text(time: Column) -> Column:
    utc = F.convert_timezone(F.current_timezone(), F.lit("UTC"), time)
    return F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def with_panes(lines: DataFrame, seconds: int = FLUSH_SECONDS) -> DataFrame:
    """Add the ``pane`` of each of ``lines(feed_id, arrival, window_start, ...)``, numbered from 0 in its feed's hour."""
    starts = for_all_parts(pane_starts(lines, seconds))
    opened = F.size(F.filter("starts", lambda start: start <= F.col("arrival")))
    return dealt(lines).join(starts, [*HOUR, "part"]).withColumn("pane", opened - 1).drop("starts", "part")


@contextmanager
def listing_tasks(spark: SparkSession, tasks: int):
    """List folders in at most ``tasks`` tasks per job, each taking many; Spark's own limit gives almost every
    pane's folder a task."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(tasks))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def folder_value(name: str) -> Column:
    """The value in a file's folder ``name=value``.  Spark can find such columns itself, but takes time that grows
    with the square of the number of folders."""
    value = F.regexp_extract("_metadata.file_path", f".*/{name}=([^/]*)/", 1)
    for _ in range(2):  # escaped once as a folder name and once as part of a URI
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return F.nullif(value, F.lit("__HIVE_DEFAULT_PARTITION__"))


def write_pane_files(spark: SparkSession, tables_dir: str, error_dir: str | None = None) -> DataFrame:
    """Write each feed's error lines, a text file per pane, and return what the files
    hold: ``feed_id, error_file, line``.  A file's name gives its feed's prefix, its hour and its pane."""
    error_dir = error_dir or new_work_dir(spark, "pane-files")
    checkpoint_root(spark)
    lines = tables.feed_lines(spark, tables_dir, "file_id", "arrival_ts", "line").join(feed_files(spark, tables_dir), "file_id")
    arrived = lines.withColumn("arrival", arrival_time("arrival_ts", "discovered_ts"))
    errors = classify(arrived).filter(F.col("error_line").isNotNull()).select(
        "feed_id", "arrival", window_start("arrival").alias("window_start"), F.col("error_line").alias("value")).checkpoint()
    prefixes = tables.feeds(spark, tables_dir, "feed_id", "error_prefix")
    name = F.concat("error_prefix", utc_text(F.col("window_start")), F.lit("-"), utc_text(window_end("window_start")),
                    F.lit("-pane-"), F.col("pane").cast("string"), F.lit("-00000-of-00001"))
    named = with_panes(errors).join(prefixes, "feed_id").select("feed_id", name.alias("error_file"), "value")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: else small panes are all written by one task
    named.repartition(tasks, "feed_id", "error_file").write.mode("append").partitionBy("feed_id", "error_file").text(error_dir)
    with listing_tasks(spark, tasks):
        written = spark.read.schema("value STRING").option("recursiveFileLookup", "true").text(error_dir)
    return written.select(folder_value("feed_id").cast("long").alias("feed_id"), folder_value("error_file").alias("error_file"),
                          F.col("value").alias("line"))


PANE_FILES_SQL = """
WITH RECURSIVE @FEEDS@,
lines AS (
  SELECT ff.feed_id, a.arrival, a.window_start, a.error_line AS line
  FROM arrivals a JOIN feed_files ff USING (file_id) WHERE a.error_line IS NOT NULL
), times AS (SELECT DISTINCT feed_id, window_start, arrival FROM lines),
panes AS (
  SELECT feed_id, window_start, min(arrival) AS start, 0 AS pane FROM times GROUP BY ALL
  UNION ALL
  SELECT p.feed_id, p.window_start, (SELECT min(t.arrival) FROM times t WHERE t.feed_id = p.feed_id
    AND t.window_start = p.window_start AND t.arrival >= p.start + INTERVAL 3 MINUTE) AS start, p.pane + 1
  FROM panes p WHERE p.start IS NOT NULL
)
SELECT l.feed_id, f.error_prefix || strftime(l.window_start, '%Y-%m-%dT%H:%M:%S.000Z') || '-'
  || strftime(l.window_start + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') || '-pane-' || p.pane || '-00000-of-00001' AS error_file, l.line
FROM lines l JOIN panes p ON p.feed_id = l.feed_id AND p.window_start = l.window_start
  AND l.arrival >= p.start AND l.arrival < p.start + INTERVAL 3 MINUTE
JOIN feeds f ON f.feed_id = l.feed_id
""".replace("@FEEDS@", LINE_ARRIVALS_CTE + ", " + FEED_FILES_SQL)
