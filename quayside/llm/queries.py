"""The corpus operators over the tables of one folder.

Each function takes ``(spark, tables_dir)`` and reads whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.chunk_dedup import exact_duplicates
from quayside.llm.decontamination import benchmark_overlap
from quayside.llm.mixing import mix_sources, words_taken
from quayside.llm.ngram_join import near_duplicates
from quayside.llm.packing import pack_documents
from quayside.llm.quality import resample_good
from quayside.llm.sharding import shard_documents
from quayside.llm.site_lines import drop_site_lines, html_text
from quayside.llm.url_filter import judge_urls, url_host
from quayside.llm.vector_dedup import near_duplicate_vectors

SHARDS = 24

#: Host and path prefixes, and what becomes of pages below them.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_ranks() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between near-equal embeddings of one label, per vector."""
    return near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_duplicates(table(spark, tables_dir, "documents")).drop("key")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return words_taken(mix_sources(table(spark, tables_dir, "documents")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn by their likeness to texts labelled good."""
    return resample_good(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")).drop("key")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in shards of near equal bytes."""
    placed = shard_documents(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = pack_documents(table(spark, tables_dir, "documents"), byte_ranks())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pages_without_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each page without the lines that its site repeats."""
    pages = table(spark, tables_dir, "pages")
    return drop_site_lines(pages.select("page_id", url_host(F.col("url")).alias("host"), html_text(F.col("html")).alias("text")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return near_duplicates(table(spark, tables_dir, "documents")).drop("key")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and which items those are."""
    found = benchmark_overlap(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
