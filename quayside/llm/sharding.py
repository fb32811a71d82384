"""Shards of near equal size that keep similar documents together.

A k-d tree over the documents' metadata: the rows of a node are split at a
weighted median of the dimension in which they spread most, until each leaf is a
shard of the wanted size.  The tree is built on one small row per group of equal
texts; texts never move.  The few groups that are large beside a shard are placed first,
and the tree fills the room that they leave.
"""

from __future__ import annotations

import heapq
import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.cuts import weighted_cuts
from quayside.llm.tables import numbered, running_start, saved

#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Places that a dimension tells apart, and parts in which documents at one place can be cut.
STEPS, TIES = 1 << 12, 1 << 20
#: Part of a shard, as one in so many, from which a group is placed before the tree is built.
FINE = 32


def unit(value: Column) -> Column:
    """Places a category in [0, 1), the same everywhere."""
    return F.crc32(F.coalesce(value.cast("string"), F.lit("")).cast("binary")) / float(1 << 32)


def text_groups(rows: DataFrame, most_bytes: float) -> DataFrame:
    """Adds ``item``: equal texts share one, but a group over ``most_bytes``, a whole shard, is dealt
    over many small ones by row."""
    text = ["text_hash", "text_crc32", "size"]
    groups = rows.groupBy(*text).agg(
        F.when(F.sum("size") > most_bytes, F.ceil(F.sum("size") / most_bytes * FINE)).otherwise(1).alias("parts"))
    large = F.broadcast(groups.where("parts > 1"))  # fewer than the bytes of all rows / `most_bytes`
    part = F.pmod(F.xxhash64("row"), F.coalesce("parts", F.lit(1)))
    return rows.join(large, text, "left").withColumn("item", F.xxhash64(*text, part)).drop("parts")


def place_large(large: list[tuple[int, int]], total: int, shards: int) -> tuple[list[tuple[int, int]], list[float]]:
    """``(item, shard)`` for the large ``(item, size)``, each in the emptiest shard, the largest
    first; and the room that each shard then has for the rest of ``total``."""
    filled, placed = [(0, shard) for shard in range(shards)], []
    for item, size in sorted(large, key=lambda pair: (-pair[1], pair[0])):
        held, shard = heapq.heappop(filled)
        placed.append((item, shard))
        heapq.heappush(filled, (held + size, shard))
    rest, open_ = total - sum(size for _, size in large), sorted(filled)
    while len(open_) > 1 and open_[-1][0] * len(open_) > rest + sum(held for held, _ in open_):
        open_.pop()  # fuller than the level that the rest reaches
    level, room = (rest + sum(held for held, _ in open_)) / len(open_), [0.0] * shards
    for held, shard in open_:
        room[shard] = level - held
    return placed, room


def split_levels(items: DataFrame, room: list[float], dimensions: int) -> DataFrame:
    """``item, shard`` for ``items(item, size, place, node, span)``: ``place`` is an array of
    ``dimensions`` numbers from 0 to 1, ``node`` is 0 and ``span`` the number of shards, which have ``room``."""
    nodes, shards = items, len(room)
    upto = F.split(F.lit(",".join(map(repr, itertools.accumulate(room, initial=0.0)))), ",").cast("array<double>")

    def room_of(first: Column, count: Column) -> Column:
        return F.get(upto, (first + count).cast("int")) - F.get(upto, first)

    for _ in range(math.ceil(math.log2(shards)) if shards > 1 else 0):
        open_ = nodes.where("span > 1")
        ends = F.array_max(F.array(*(
            F.struct((F.max(at) - F.min(at)).alias("spread"), F.lit(-axis).alias("axis"), F.min(at).alias("least"), F.max(at).alias("most"))
            for axis, at in ((axis, F.get("place", F.lit(axis))) for axis in range(dimensions)))))
        plans = open_.groupBy("node", "span").agg(ends.alias("widest"), F.sum("size").alias("held"))
        share = F.try_divide(room_of(F.col("node"), F.floor(F.col("span") / 2)), room_of(F.col("node"), F.col("span")))
        plans = plans.withColumn("goal", F.col("held") * F.coalesce(share, F.lit(0.5)))
        plans = saved(plans.select(
            "node", "goal", (-F.col("widest.axis")).alias("axis"), (step(F.col("widest.least")) * TIES).alias("low"),
            (step(F.col("widest.most")) * TIES + TIES - 1).alias("high")))
        rank = step(F.get("place", F.col("axis"))) * TIES + F.pmod(F.xxhash64("item"), F.lit(TIES))
        ranked = open_.join(plans.select("node", "axis"), "node").select("node", F.col("size").alias("weight"), rank.alias("place"))
        cuts = weighted_cuts(ranked, plans.drop("axis"), bins=1 << 16, passes=2).join(plans.select("node", "axis"), "node")
        left = F.floor(F.col("span") / 2).cast("int")
        moved = F.coalesce(rank >= F.col("cut"), F.lit(False))
        nodes = saved(nodes.join(cuts, "node", "left").select(
            "item", "size", "place",
            F.when(moved, F.col("node") + left).otherwise(F.col("node")).alias("node"),
            F.when(moved, F.col("span") - left).when(F.col("span") > 1, left).otherwise(F.col("span")).alias("span")))
    return nodes.select("item", F.col("node").alias("shard"))


def step(place: Column) -> Column:
    return F.floor(place * (STEPS - 1))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    id_column: str = "doc_id", text_column: str = "text",
                    metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """One row per input row: ``doc_id, size, text_crc32, shard, slot``.

    ``shards`` leaves, or as many as it takes for ``target_bytes`` each, hold near
    equal sums of ``size``: the text's UTF-8 bytes and 8 more, null counting as
    none.  Documents are told apart by ``metadata`` and by length.  Equal texts
    share a shard unless their group is larger than a shard.  Groups over a 32nd of a
    shard, at most 32 per shard, are placed by the driver.
    ``slot`` numbers the documents of a shard from 0 without gaps.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    text = F.coalesce(text_column, F.lit(""))
    rows = numbered(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        F.array(*(unit(F.col(name)) for name in metadata)).alias("place")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    rows = saved(text_groups(rows, max(1, total / shards)))
    length = F.log2(F.first("size")) / 40
    items = saved(rows.groupBy("item").agg(F.concat(F.min("place"), F.array(length)).alias("place"), F.sum("size").alias("size"))
                  .select("*", F.lit(0).alias("node"), F.lit(shards).alias("span")))
    is_large = F.col("size") > total / shards / FINE
    large, room = place_large([tuple(row) for row in items.where(is_large).select("item", "size").collect()], total, shards)
    nodes = split_levels(items.where(~is_large), room, len(metadata) + 1).unionByName(
        docs.sparkSession.createDataFrame(large, "item long, shard int"))
    placed = rows.join(nodes, "item").withColumn("one", F.lit(1).cast("long"))
    return running_start(placed, "shard", "one", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")
