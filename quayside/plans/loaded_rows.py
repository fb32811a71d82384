"""What the destination table holds: the state of each shipment, and the repair of
batches that replays wrote more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.sink_checks import LOADED
from quayside.plans.classified import ROUTED_LINES_SQL, classified_lines
from quayside.session import checkpoint_root
from quayside.sinks.table import dynamic_partition_overwrite, in_table_order, is_replay_safe, require_table
from quayside.sources import tables

#: A shipment's id (SHP and exactly ten digits) and the first status after it.
SHIPMENT_STATUS = r"(?s)(SHP[0-9]{10})(?![0-9]).*?([A-Z_]{2,})"
#: Euclid's algorithm takes at most this many steps on two longs.
DIVISOR_STEPS = 92


def shipment_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shipment: the status and time of its latest record, and its number of records.

    Records are the table's rows and the newly landed lines that it takes.  Of
    records of one instant the status last in code point order counts.  Records
    without a time, id or status are left out.
    """
    landed = classified_lines(spark, tables_dir).filter(F.col("outcome") == LOADED).select("typed.event_date", "typed.payload")
    records = tables.loaded_events(spark, tables_dir, "event_date", "payload").unionByName(landed)
    named = records.filter(F.col("event_date").isNotNull()).select(
        "event_date", *[F.regexp_extract("payload", SHIPMENT_STATUS, group).alias(name)
                        for group, name in ((1, "shipment_id"), (2, "status"))])
    latest = named.filter(F.col("shipment_id") != "").groupBy("shipment_id").agg(
        F.max(F.struct("event_date", "status")).alias("latest"), F.count(F.lit(1)).alias("records"))
    return latest.select("shipment_id", "latest.status", "latest.event_date", "records")


# The pattern without look-ahead, which DuckDB lacks.
SHIPMENT_STATUS_SQL = "WITH " + ROUTED_LINES_SQL + r""",
records AS (
  SELECT CAST(event_ts AS TIMESTAMP) AS event_date, payload FROM outcomes WHERE outcome = 'loaded'
  UNION ALL SELECT CAST(event_date AS TIMESTAMP), payload FROM loaded_events
), named AS (
  SELECT event_date, regexp_extract(payload,
    '(?s)(SHP[0-9]{10})(?:[^0-9A-Z_].*?|[A-Z_][^A-Z_].*?)?([A-Z_]{2,})', ['shipment_id', 'status']) AS found
  FROM records WHERE event_date IS NOT NULL AND payload IS NOT NULL
), ranked AS (
  SELECT found.shipment_id AS shipment_id, found.status AS status, event_date,
    count(*) OVER (PARTITION BY found.shipment_id) AS records,
    row_number() OVER (PARTITION BY found.shipment_id ORDER BY event_date DESC, found.status DESC) AS place
  FROM named WHERE found.shipment_id <> ''
)
SELECT shipment_id, status, event_date, records FROM ranked WHERE place = 1
"""


def common_divisor(counts: Column) -> Column:
    """The greatest number that divides all of an array of positive longs."""
    def of_two(a: Column, b: Column) -> Column:
        step = lambda pair, _: F.when(pair["b"] == 0, pair).otherwise(
            F.struct(pair["b"].alias("a"), F.try_mod(pair["a"], pair["b"]).alias("b")))
        start = F.struct(a.alias("a"), b.alias("b"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(DIVISOR_STEPS)), start, step)["a"]

    return F.aggregate(counts, F.lit(0).cast("long"), of_two)


def without_replays(rows: DataFrame) -> DataFrame:
    """``stream_id, batch_id, event_date, payload`` with one copy of each batch, and
    ``writes``: how often the batch had been written.

    A batch written n times holds every distinct row a multiple of n times, so n is
    the greatest common divisor of these counts.  Repeats inside a batch stay;
    nulls equal each other.
    """
    batch = ["stream_id", "batch_id"]
    counts = rows.groupBy(*batch, "event_date", "payload").agg(F.count(F.lit(1)).alias("copies"))
    written = counts.groupBy(*batch).agg(common_divisor(F.collect_set("copies")).alias("writes")).select(
        *[F.col(name).alias(f"of_{name}") for name in batch], "writes")
    same = [F.col(name).eqNullSafe(F.col(f"of_{name}")) for name in batch]
    once = F.sequence(F.lit(1).cast("long"), (F.col("copies") / F.col("writes")).cast("long"))
    return counts.join(written, same).select(*batch, "event_date", "payload", "writes", F.explode(once).alias("copy")).drop("copy")


def remove_replayed_batches(spark: SparkSession, table_name: str) -> None:
    """Rewrite the batches of a table partitioned by ``stream_id`` and ``batch_id`` that
    were written more than once; the others are not touched.  Running it again
    changes nothing."""
    columns = require_table(spark, table_name)
    if not is_replay_safe(spark, table_name):
        raise ValueError(f"{table_name} is not partitioned by stream_id and batch_id")
    checkpoint_root(spark)
    repaired = without_replays(spark.table(table_name)).filter(F.col("writes") > 1).checkpoint()  # read before it is replaced
    with dynamic_partition_overwrite(spark):
        in_table_order(repaired.hint("rebalance", "batch_id"), columns).write.insertInto(table_name, overwrite=True)


SINGLE_BATCHES_SQL = """
WITH counts AS (
  SELECT stream_id, batch_id, event_date, payload, count(*) AS copies FROM loaded_events GROUP BY ALL
), written AS (
  SELECT stream_id, batch_id, list_reduce(list(copies), lambda a, b: gcd(a, b)) AS writes FROM counts GROUP BY ALL
)
SELECT stream_id, batch_id, CAST(event_date AS TIMESTAMP) AS event_date, payload
FROM (SELECT c.*, unnest(range(CAST(copies // writes AS BIGINT))) FROM counts c JOIN written w
      ON c.stream_id IS NOT DISTINCT FROM w.stream_id AND c.batch_id IS NOT DISTINCT FROM w.batch_id)
"""
