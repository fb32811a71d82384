"""Mixing sources to target weights, block by block.

The words of each source are laid end to end and cut into blocks of a fixed
length.  Every output shard draws how many blocks it takes from each source
from one multinomial distribution; those slots are numbered per source and a
pseudorandom permutation of the source's block numbers says which block a slot
gets.  No table is shuffled at random and any shard can be made again alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import WORD, content_key, running_start, saved, share_package


def repeating_weights(place: int) -> int:
    return 1 + place % 3


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of ``sum(sizes)`` in proportion to ``weights``, none above ``most``
    times its size; what a source cannot give, the others share by weight."""
    given, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, size in enumerate(sizes) if size]
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] > most * sizes[i]]
        for i in full or open_:
            given[i] = float(most * sizes[i]) if full else level * weights[i]
        left -= sum(given[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return given


def permuted(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(count)`` sends ``index``: a
    four-round Feistel network over the next even power of two, repeated for
    values that fall outside."""
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    rounds = np.random.default_rng(key).integers(1, 1 << 62, 4, np.uint64)
    value, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = value[outside] >> half, value[outside] & mask
        for salt in rounds:
            spread = (right + salt) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((spread ^ (spread >> np.uint64(29))) >> np.uint64(7)) & mask
        value[outside] = (left << half) | right
        outside = value >= count
    return value.astype(np.int64)


@dataclass(frozen=True)
class Plan:
    """What each source holds and gives; one entry per source in each list."""

    blocks: list[int]
    slots: list[int]
    slots_per_shard: int
    seed: int

    @property
    def shards(self) -> int:
        return -(-sum(self.slots) // self.slots_per_shard)

    def draw(self, shard: int) -> np.ndarray:
        """Blocks that a shard takes from each source."""
        total = sum(self.slots)
        size = min(self.slots_per_shard, total - shard * self.slots_per_shard)
        return np.random.default_rng([self.seed, shard]).multinomial(size, np.array(self.slots) / total)


def draws(spark, plan: Plan) -> DataFrame:
    """``shard, place, taken, start``: blocks taken from the source at ``place``
    and how many the shards before took."""

    def draw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                taken = plan.draw(shard)
                places = np.flatnonzero(taken)
                yield pd.DataFrame({"shard": shard, "place": places, "taken": taken[places]})

    drawn = spark.range(plan.shards).mapInPandas(draw, "shard long, place int, taken long")
    before = Window.partitionBy("place").orderBy("shard")
    return drawn.withColumn("start", F.sum("taken").over(before) - F.col("taken"))


def filled_slots(drawn: DataFrame, plan: Plan) -> DataFrame:
    """``shard, order, place, epoch, block`` for every slot of every shard.

    The draws of all shards add up to a little more or less than a source
    should give.  The last slots of sources drawn too often go to those drawn
    too seldom, so each gives exactly its number and no block is taken
    more often than planned.
    """
    totals = np.zeros(len(plan.slots), np.int64)
    for row in drawn.groupBy("place").agg(F.sum("taken").alias("taken")).collect():  # one row per source
        totals[row["place"]] = row["taken"]
    slots, blocks = np.array(plan.slots), np.array(plan.blocks)
    surplus = np.concatenate([[0], np.cumsum(np.maximum(totals - slots, 0))])
    missing = np.concatenate([[0], np.cumsum(np.maximum(slots - totals, 0))])

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard, drawn_place, taken, start in frame[["shard", "place", "taken", "start"]].itertuples(index=False):
                index = np.arange(start, start + taken)
                place = np.full(taken, drawn_place)
                over = index >= slots[drawn_place]
                moved = surplus[drawn_place] + index[over] - slots[drawn_place]
                place[over] = np.searchsorted(missing, moved, side="right") - 1
                index[over] = totals[place[over]] + moved - missing[place[over]]
                epoch, within = index // blocks[place], index % blocks[place]
                block = np.empty(taken, np.int64)
                for pair in np.unique(np.stack([place, epoch]), axis=1).T:
                    at = (place == pair[0]) & (epoch == pair[1])
                    block[at] = permuted(within[at], int(blocks[pair[0]]), [plan.seed, *map(int, pair)])
                order = np.random.default_rng([plan.seed, shard, drawn_place]).permutation(taken) / taken
                yield pd.DataFrame({"shard": shard, "order": order, "place": place, "epoch": epoch, "block": block})

    tasks = int(drawn.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few draws make many slots
    return drawn.repartition(tasks, "shard").mapInPandas(fill, "shard long, order double, place int, epoch int, block long")


@dataclass(frozen=True)
class Mix:
    """``sizes``: ``doc_id, key, row, size, source_size, target`` per document.
    ``pieces``: ``shard, order, epoch, row, start, words`` -- the mix itself: in
    each shard, by ``order``, ``words`` words of a document from word ``start``."""

    sizes: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weight=repeating_weights, most: float = 3, block: int = 64, slots_per_shard: int = 8192,
                seed: int = 1) -> Mix:
    """Draws as many words as there are, in shares set by ``weight``.

    ``weight(place)`` weighs the source at that place in code point order, null
    last; no source gives more than ``most`` times its words and no document
    more than that times its own.  Words are what white space parts; null,
    empty and blank texts have none, are never taken and keep a target of
    their source.  Repeated rows count as documents of their own.  The same
    rows and ``seed`` give the same mix, however they are partitioned.  One row per source is held by the driver.
    """
    spark = docs.sparkSession
    share_package(spark)
    facts = ["doc_id", "key", "source", "size"]
    documents = docs.select(
        F.col(id_column).alias("doc_id"), content_key(id_column, text_column).alias("key"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Rows are named for their content, repeated ones numbered, so that any partitioning gives the same mix.
    documents = saved(documents.groupBy(*facts).agg(F.count("*").alias("copies"))
                      .select(*facts, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
                      .select(*facts, F.struct("key", "doc_id", "source", "copy").alias("row")))
    sources = sorted(documents.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                     key=lambda row: (row["source"] is None, row["source"] or ""))
    sizes = [row["size"] for row in sources]
    given = targets(sizes, [weight(place) for place in range(len(sizes))], most)
    blocks = [-(-size // block) for size in sizes]
    plan = Plan(blocks, [round(t * n / size) if size else 0 for t, n, size in zip(given, blocks, sizes)],
                slots_per_shard, seed)

    known = spark.createDataFrame(
        [(row["source"], place, row["size"], given[place]) for place, row in enumerate(sources)],
        "known_source string, place int, source_size long, target double")
    documents = documents.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("source", "known_source")
    laid = running_start(documents.select("place", "row", "size"), "place", "size", "first")
    last = F.col("first") + F.col("size")
    cut = (laid.where("size > 0")
           .withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((last - 1) / block))))
           .withColumn("start", F.greatest(F.col("block") * block, "first") - F.col("first"))
           .withColumn("words", F.least((F.col("block") + 1) * block, last) - F.col("first") - F.col("start")))
    pieces = filled_slots(draws(spark, plan), plan).join(
        cut.select("place", "block", "row", "start", "words").hint("merge"), ["place", "block"])  # both grow with the corpus
    return Mix(documents, pieces.select("shard", "order", "epoch", "row", "start", "words"))


def words_taken(mix: Mix) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document."""
    taken = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.sizes.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The mix as documents: for each time that blocks of a document are taken, a
    row with all its columns and the taken words as its text, in their order and
    with the white space after them."""
    mix = mix_sources(docs, id_column, text_column, **options)
    taken = (mix.pieces.groupBy("row", "epoch")
             .agg(F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts"), F.sum("words").alias("taken"))
             .join(mix.sizes.select("row", "key", "size"), "row")
             .groupBy("key").agg(F.collect_list(F.struct("parts", (F.col("taken") == F.col("size")).alias("whole"))).alias("takes")))
    found = (docs.select(content_key(id_column, text_column).alias("key"), F.struct("*").alias("document"))
             .join(taken, "key")
             .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("copy = 1"))
    words = F.regexp_extract_all(F.col("document")[text_column], F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    chosen = F.flatten(F.transform("take.parts", lambda part: F.slice("all_words", (part["start"] + 1).cast("int"), part["words"].cast("int"))))
    text = F.when(F.col("take.whole"), F.col("document")[text_column]).otherwise(F.array_join(chosen, ""))
    return (found.withColumn("all_words", words).withColumn("take", F.explode("takes"))
            .select(F.col("document").withField(f"`{text_column}`", text).alias("document")).select("document.*"))
