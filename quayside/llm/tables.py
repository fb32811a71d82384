"""Working tables, row keys, and sums, places and digests in the order of a group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the caller did, for
    clusters where it is on a shared path but not installed."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and held in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame, name: str = "row") -> DataFrame:
    """Saves ``df`` with a unique long per row; the numbers have gaps."""
    return saved(df.withColumn(name, F.monotonically_increasing_id()))


def content_key(id_column: str, text_column: str) -> Column:
    """Finds a document again in a later scan; only repeated rows share it."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def keep_by_key(docs: DataFrame, keys: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row of ``docs``, with all its columns, for each ``content_key`` in
    ``keys`` (unique, column ``key``); of repeated rows, any one.

    The columns travel inside one struct, so none can clash with a working name.
    """
    found = (docs.select(content_key(id_column, text_column).alias("key"), F.struct("*").alias("document"))
             .join(keys.select("key"), "key"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return found.withColumn("copy", first).where("copy = 1").select("document.*")


def running_start(rows: DataFrame, group: str, amount: str, name: str, order: str = "row",
                  parts: int = 1024) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows ahead of this one in its group.

    Rows stand in the order of (hash of ``order``, ``order``).  Each group is
    dealt over ``parts`` hash parts that are summed apart, so a group that
    holds most rows is never sorted by one task.  ``group`` may not be null,
    ``order`` must be unique, and each part should stay under some million rows.
    """
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(order), F.lit(parts)))
    totals = dealt.groupBy(group, "part").agg(F.sum(amount).alias("part_total"))
    ahead = Window.partitionBy(group).orderBy("part")
    starts = totals.select(group, "part", (F.sum("part_total").over(ahead) - F.col("part_total")).alias("part_start"))
    inside = Window.partitionBy(group, "part").orderBy(order)
    return (dealt.withColumn("inside", F.sum(amount).over(inside) - F.col(amount))
            .join(starts, [group, "part"])
            .withColumn(name, F.col("part_start") + F.col("inside"))
            .drop("part", "inside", "part_start"))


def placed(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Saves ``rows`` with their ``place`` in their group, from 0, in ascending ``order``.

    Rows are sorted over all tasks, so a group with most rows spans many: ``part``
    numbers them and ``row`` ascends over all.  Rows equal in ``order`` may change places.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # small rows may be much work
    ordered = saved(rows.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
                    .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")))
    pieces = ordered.groupBy(group, "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    before = F.sum("held").over(Window.partitionBy(group).orderBy("part")) - F.col("held")
    return (ordered.join(pieces.select(group, "part", (before - F.col("first")).alias("shift")), [group, "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("shift"))


def look_up(rows: DataFrame, table: DataFrame, key: str | list[str], uses: str) -> DataFrame:
    """Inner join with ``table``, whose ``key`` is unique and whose ``uses`` says how many
    rows have it.  Keys of over a 1024th of the rows, so at most 1024, are broadcast.
    Both sides are read more than once, so they should be saved."""
    share = (table.agg(F.sum(uses)).first()[0] or 0) / 1024
    hot = F.broadcast(table.where(F.col(uses) > share))
    rest = rows.join(hot.select(key), key, "left_anti").join(table.where(F.col(uses) <= share), key)
    return rows.join(hot, key).unionByName(rest)


def digests(rows: DataFrame, group: str, order: list[str], text: str, separator: str) -> DataFrame:
    """``group, sha256`` of each group's texts, joined in ``order`` (group and text: strings).

    A digest needs its texts one after another, so one task reads a whole group;
    it streams the rows and never holds them.
    """
    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in frames:
            done = []
            for name, part in zip(frame[group], frame[text]):
                if name != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = name, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(part.encode())
            yield pd.DataFrame(done, columns=[group, "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=[group, "sha256"])

    share_package(rows.sparkSession)
    in_order = rows.repartition(group).sortWithinPartitions(group, *order).select(group, text)
    return in_order.mapInPandas(digest, f"`{group}` string, sha256 string")
