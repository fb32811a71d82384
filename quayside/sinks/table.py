"""Appends to an existing destination table.

The table is never created: a missing table is an error before anything
is written.  Rows are written with ``insertInto``, in the table's column
order, so the table keeps its own layout and format.  A table partitioned by
``(stream_id, batch_id)`` is written replay-safe: a micro-batch replaces its
own partition (dynamic partition overwrite), so writing it again after a
retry or a restart leaves one copy.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from contextlib import contextmanager
from typing import TypeVar

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

# Partition columns that make a destination replay-safe.
BATCH_PARTITION = ("stream_id", "batch_id")

T = TypeVar("T")


class MissingTableError(RuntimeError):
    """The destination table does not exist; the ingest never creates it."""


def require_table(spark: SparkSession, table_name: str) -> list[str]:
    """Column names of an existing table, in order; raise when it is missing.

    Read from the catalog, without resolving the table's files, so the
    session caches no listing that later writes would leave stale.
    """
    if not spark.catalog.tableExists(table_name):
        raise MissingTableError(f"destination table {table_name} does not exist")
    return [c.name for c in spark.catalog.listColumns(table_name)]


def in_table_order(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns of ``df`` arranged as the table's, by name."""
    return df.select(*[F.col(c) for c in columns])


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Make ``insertInto(overwrite=True)`` replace only the partitions it
    writes.  The writer option is ignored by ``insertInto``, so the session
    setting is switched for the duration of the write and then restored."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def append_table(df: DataFrame, table_name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name."""
    spark = df.sparkSession
    columns = require_table(spark, table_name)
    in_table_order(df, columns).write.insertInto(table_name)


def is_replay_safe(spark: SparkSession, table_name: str) -> bool:
    """True when the table is partitioned by ``(stream_id, batch_id)``."""
    parts = [c.name for c in spark.catalog.listColumns(table_name) if c.isPartition]
    return tuple(parts) == BATCH_PARTITION


def record_schema(spark: SparkSession, table_name: str) -> StructType:
    """Columns that the table takes from records, as declared: all but its batch partitions.

    ``DESCRIBE`` tells the length of ``VARCHAR(n)`` and ``CHAR(n)``, which the catalog's columns leave out.
    """
    require_table(spark, table_name)
    ours = BATCH_PARTITION if is_replay_safe(spark, table_name) else ()
    declared = {row.col_name: row.data_type for row in reversed(spark.sql(f"DESCRIBE TABLE {table_name}").collect())}
    return StructType([StructField(c.name, DataType.fromDDL(declared[c.name]), c.nullable)
                       for c in spark.catalog.listColumns(table_name) if c.name not in ours])


def write_batch(df: DataFrame, table_name: str, stream_id: str, batch_id: int) -> None:
    """Write one micro-batch's rows.

    On a replay-safe table the batch replaces its own ``(stream_id,
    batch_id)`` partition, also when it has no rows, and touches no other; on any
    other table it is a plain append (at-least-once).
    """
    spark = df.sparkSession
    columns = require_table(spark, table_name)
    if is_replay_safe(spark, table_name):
        rows = in_table_order(df, [c for c in columns if c not in BATCH_PARTITION])
        spark.sql(f"INSERT OVERWRITE TABLE {table_name} PARTITION (stream_id = :stream_id, batch_id = {int(batch_id)}) "
                  "SELECT * FROM {rows}", args={"stream_id": stream_id}, rows=rows)
    else:
        in_table_order(df, columns).write.insertInto(table_name)


def is_transient(error: BaseException) -> bool:
    """Failures worth retrying: I/O and timeouts, not analysis or data errors."""
    text = f"{type(error).__name__} {error}".lower()
    if isinstance(error, MissingTableError):
        return False
    if isinstance(error, PySparkException) and "analysis" in type(error).__name__.lower():
        return False
    return any(word in text for word in ("ioexception", "timeout", "timed out", "connection", "temporarily", "temporary failure",
                                         "unavailable", "too many requests", "rate limit"))


def with_retries(action: Callable[[], T], attempts: int = 3, backoff_seconds: float = 1.0,
                 transient: Callable[[BaseException], bool] = is_transient,
                 sleep: Callable[[float], None] = time.sleep) -> T:
    """Run ``action``, retrying transient failures with exponential backoff.

    A non-transient failure is raised at once; when the attempts run out the
    last failure is raised, which fails the streaming query rather than
    dropping the batch (an outage is not a bad row).
    """
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception as error:
            if attempt == attempts or not transient(error):
                raise
            sleep(backoff_seconds * 2 ** (attempt - 1))
    raise AssertionError("unreachable")


def batch_recorded(spark: SparkSession, ledger_dir: str, batch_id: int) -> bool:
    """True when ``record_batch`` marked ``batch_id`` in the ledger."""
    try:
        spark.read.parquet(f"{ledger_dir}/batch_id={batch_id}").limit(1).collect()
        return True
    except AnalysisException:
        return False


def record_batch(spark: SparkSession, ledger_dir: str, batch_id: int) -> None:
    """Mark ``batch_id`` as appended, after its append has committed."""
    marker = spark.createDataFrame([(batch_id,)], "appended BIGINT")
    marker.write.mode("overwrite").parquet(f"{ledger_dir}/batch_id={batch_id}")


def append_batch_once(df: DataFrame, table_name: str, ledger_dir: str, batch_id: int) -> None:
    """Append a micro-batch to a table without batch partitions, skipping a
    batch the ledger already records, so a batch replayed after a failure
    later in its processing (the error write) is not appended twice.  Only
    a failure between the append's commit and the mark can still repeat it;
    a table partitioned by ``(stream_id, batch_id)`` closes that gap."""
    spark = df.sparkSession
    if batch_recorded(spark, ledger_dir, batch_id):
        return
    append_table(df, table_name)
    record_batch(spark, ledger_dir, batch_id)
