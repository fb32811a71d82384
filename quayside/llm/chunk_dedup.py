"""Exact duplicates found by comparing lists of chunk identifiers.

Texts are cut where their own characters say so, each distinct chunk gets an
identifier, and two texts are equal when their ordered identifier lists are.
The text crosses the network once, with repeated chunks combined beforehand;
everything after that moves eight bytes a chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import WHITE_SPACE, content_key, keep_by_key, numbered, saved

#: A chunk ends after three letters of this set once it has 512 characters, at 4096 at the latest.
CHUNK = r"(?s).{512,4093}?[dhlptDHLPT]{3}|.{1,4096}"


def without_white_space(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE + "+", "")


def chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def clashing_identifiers(normalised: DataFrame) -> DataFrame:
    """Identifiers that stand for two different chunks of ``normalised(text)``."""
    store = (normalised.select(F.explode_outer(chunks(F.col("text"))).alias("chunk"))  # outer: cuts each text once only
             .select(F.xxhash64("chunk").alias("chunk_id"), "chunk").distinct())
    return store.groupBy("chunk_id").count().where("count > 1").select("chunk_id")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256, key``.

    Texts are equal when they are identical without spaces and the characters
    9 to 13; null counts as empty, so null, empty and blank texts are one
    group.  The row with the longest original text stays, then the smallest
    id (null last); of rows repeated in every column one stays.  Other columns
    are not read.  ``key`` is the row's ``content_key``.

    A chunk's identifier is its 64-bit hash, verified against the chunks
    themselves.  Should two chunks share one, the lists that hold it are
    told apart by the SHA-256 of the text.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), content_key(id_column, text_column).alias("key"),
                        F.coalesce(F.length(text_column), F.lit(0)).alias("n_chars"),
                        without_white_space(F.col(text_column)).alias("text"))
    lists = numbered(texts.select(
        "doc_id", "key", "n_chars", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda chunk: F.xxhash64(chunk)).alias("recipe")))
    lists = lists.withColumn("apart", F.lit(""))
    clashes = saved(clashing_identifiers(texts))
    if not clashes.isEmpty():
        unsure = (lists.select("row", F.explode("recipe").alias("chunk_id")).join(clashes, "chunk_id", "left_semi")
                  .select("row", F.lit(True).alias("unsure")).distinct())
        lists = lists.join(unsure, "row", "left").withColumn("apart", F.when(F.col("unsure"), F.col("text_sha256")).otherwise(""))
    rank = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")
    groups = lists.groupBy("recipe", "apart").agg(F.min(rank).alias("first"), F.count("*").alias("group_size"))
    return (lists.join(groups, ["recipe", "apart"])
            .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "key"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept")
    return keep_by_key(docs, kept, id_column, text_column)
