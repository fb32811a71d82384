"""Near-duplicate texts: a Jaccard self-join over word n-gram sets.

MinHash bands propose pairs, full n-gram sets decide.  Three things keep hot
groups in bounds without losing a link: texts with one n-gram set are joined
as one, buckets with the same members are compared once, and a large bucket is
compared block by block, each task returning counts and a spanning set of links
instead of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.graph import components, smallest_reachable
from quayside.llm.ngrams import MinHash, WordHashes, bands_for, mixed, ngram_set
from quayside.llm.tables import content_key, keep_by_key, look_up, numbered, saved, share_package

#: Sets of one bucket that a task compares with as many others at a time.
BLOCK = 256


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, key, size, digest, other_digest, bands`` of ``docs(doc_id, key, text)``;
    the digests are two sums over the whole n-gram set."""

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, signature = WordHashes(), MinHash(bands, rows)
        for frame in frames:
            sets = [ngram_set(text, n, hashes) for text in frame.pop("text")]
            frame["size"] = [len(s) for s in sets]
            frame["digest"] = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
            frame["other_digest"] = [int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            frame["bands"] = [signature(s) if len(s) else None for s in sets]
            yield frame

    as_text = docs.select(F.col("doc_id").cast("string"), "key", "text")  # pandas would round long ids beside nulls
    signed = as_text.mapInPandas(
        sign, "doc_id string, key long, size long, digest long, other_digest long, bands array<long>")
    return signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sorted sets."""
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    common = np.bincount(places, minlength=len(values)) > 1
    column = np.cumsum(common) - 1
    used = common[places]
    owners, columns = owners[used], column[places[used]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    counts = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[owners[low:high], columns[low:high] - start] = 1
        counts += part @ part.T
    return counts


def compare_block(n: int, threshold: float):
    """Compares the texts of one block, or of one block with another."""

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("node").sort_values("node")
        hashes, bucket = WordHashes(), frame["bucket"].iloc[0]
        sets = [ngram_set(text, n, hashes) for text in frame["text"]]
        sizes = np.array([len(s) for s in sets], np.float64)
        shared = shared_counts(sets)
        linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-9
        earlier = [np.array([b for b in own if b < bucket], np.int64) for own in frame["buckets"]]
        linked &= shared_counts(earlier) == 0  # such a pair is counted in the earlier bucket
        own, other = frame["own_block"].to_numpy(), frame["low_block"].iloc[0] != frame["high_block"].iloc[0]
        if other:
            linked &= own[:, None] != own[None, :]
        np.fill_diagonal(linked, False)
        nodes = frame["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": (linked * frame["copies"].to_numpy()[None, :]).sum(axis=1),
                             "root": smallest_reachable(linked, nodes)})

    return compare


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5,
                    threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row per input row: ``doc_id, class_id, n_links, kept, key``.

    Two rows are linked when the Jaccard similarity of their sets of ``n``-word
    runs is at least ``threshold``; words are what white space parts.
    ``n_links`` counts the rows linked directly and ``class_id`` is the smallest
    id reachable over links.  A text of fewer than ``n`` words is one run; null,
    empty and blank texts link with nothing.  One row of each class is kept:
    that of ``class_id``.  Rows with null ids take part; a class of nothing else has
    a null ``class_id``.  Other columns are not read.

    ``recall`` is the chance that a pair right at ``threshold`` is compared;
    more similar pairs are missed less often.
    """
    share_package(docs.sparkSession)
    bands, rows = bands_for(threshold, recall)
    texts = docs.select(F.col(id_column).alias("doc_id"), content_key(id_column, text_column).alias("key"),
                        F.col(text_column).alias("text"))
    signed = numbered(signatures(texts, n, bands, rows))
    same = ["size", "digest", "other_digest"]
    sets = numbered(signed.where("size > 0").groupBy(*same).agg(
        F.first("bands").alias("bands"), F.min("key").alias("key"), F.count("*").alias("copies"),
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")), "node")

    met = sets.select("node", F.posexplode("bands").alias("band", "value"))
    buckets = met.groupBy("band", "value").agg(
        F.count("*").alias("members"), F.min("node").alias("least"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("sum"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("xor"))
    buckets = numbered(buckets.where("members > 1").groupBy("members", "least", "sum", "xor")
                       .agg(F.min(F.struct("band", "value")).alias("first")).select("members", "first.*"), "bucket")
    routes = (met.join(buckets, ["band", "value"]).groupBy("node")
              .agg(F.collect_list(F.struct("bucket", "members")).alias("routes")))
    routes = sets.select("node", "key", "copies").join(routes, "node")

    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("route.members") / BLOCK))
    blocks = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("route.members") / BLOCK) - 1)
    compared = (texts.select("key", "text").join(routes, "key")
                .select("node", "copies", "text", F.col("routes.bucket").alias("buckets"), F.explode("routes").alias("route"))
                .select("*", F.col("route.bucket").alias("bucket"), block.alias("own_block"), F.explode(blocks).alias("with_block"))
                .withColumn("low_block", F.least("own_block", "with_block"))
                .withColumn("high_block", F.greatest("own_block", "with_block"))
                .drop("route", "with_block")
                .groupBy("bucket", "low_block", "high_block")
                .applyInPandas(compare_block(n, threshold), "node long, links long, root long"))
    compared = saved(compared.where("links > 0"))

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    nodes = saved(sets.select("node", "copies", "first", *same).join(links, "node", "left").join(classes, "node", "left")
                  .select(*same, "copies", "first", F.coalesce("component", "node").alias("component"),
                          (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    firsts = saved(nodes.groupBy("component").agg(F.min("first").alias("first"), F.count("*").alias("sets")))
    classed = saved(look_up(nodes.drop("first"), firsts, "component", "sets").select(*same, "copies", "n_links", "first"))
    alone = signed.where("size = 0").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"), "key")
    return look_up(signed.where("size > 0").drop("bands"), classed, same, "copies").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links",
        (F.col("row") == F.col("first.row")).alias("kept"), "key").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of each class of near-duplicates, with all its columns."""
    kept = near_duplicates(docs, id_column, text_column, **options).where("kept")
    return keep_by_key(docs, kept, id_column, text_column)
