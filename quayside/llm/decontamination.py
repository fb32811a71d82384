"""Benchmark passages in training text, found by winnowing.

Every window of consecutive words is represented by the smallest hash of the short
word runs in it.  Neighbouring windows mostly share that fingerprint, and equal windows
always do, so no shared passage of a window's length escapes.  Documents and benchmark
meet by fingerprint; each hit is extended to the windows that it stands for, and their words decide.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import look_up, numbered, saved
from quayside.llm.url_filter import MOST_BLOCKS, bit_table, may_be_in

#: Digits, letters a to z and every character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in the runs that are hashed.
RUN = 5


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def windows(words: Column, length: int, wanted: Callable[[Column], Column]) -> Column:
    """``start, length, fingerprint, window`` for each window of ``length`` words whose fingerprint is ``wanted``."""
    run = min(RUN, length)

    def places(size: int) -> Column:
        return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))

    def found(fingerprints: Column) -> Column:
        chosen = F.filter(places(length), lambda start: wanted(F.get(fingerprints, start)))
        return F.transform(chosen, lambda start: F.struct(
            start.alias("start"), F.lit(length).alias("length"), F.get(fingerprints, start).alias("fingerprint"),
            F.array_join(F.slice(words, start + 1, length), " ").alias("window")))

    def of_runs(runs: Column) -> Column:
        smallest = F.transform(places(length), lambda start: F.array_min(F.slice(runs, start + 1, length - run + 1)))
        return with_value(smallest if length > run else runs, found)

    def of_hashes(hashes: Column) -> Column:
        return with_value(F.transform(places(run), lambda start: F.xxhash64(*(F.get(hashes, start + k) for k in range(run)))), of_runs)

    return with_value(F.transform(words, lambda word: F.xxhash64(word)), of_hashes)


def benchmark_windows(items: DataFrame, id_column: str, text_column: str, length: int) -> DataFrame:
    """``length, fingerprint, window, items``: the distinct windows, with the sorted ids of the items that hold them."""
    split = items.select(F.col(id_column).cast("string").alias("item"), words(F.col(text_column)).alias("words"))
    cut = F.lit(None)
    for size in range(1, length + 1):
        fits = F.size("words") == size if size < length else F.size("words") >= size
        cut = F.when(fits, windows(F.col("words"), size, lambda fingerprint: F.lit(True))).otherwise(cut)
    return (split.where(F.size("words") > 0).select("item", F.explode(cut).alias("at")).select("item", "at.*")
            .groupBy("length", "fingerprint", "window").agg(F.array_sort(F.collect_set("item")).alias("items")))


def covered(spans: Column) -> Column:
    """How many places the union of ``spans(start, length)`` covers."""
    def add(state: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        return F.struct((state["total"] + F.greatest(F.lit(0), end - F.greatest(span["start"], state["upto"]))).alias("total"),
                        F.greatest(end, state["upto"]).alias("upto"))

    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto")), add)["total"]


def benchmark_overlap(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", length: int = 10) -> DataFrame:
    """One row per input row: ``doc_id, n_words, n_hit, items``.

    A window is ``length`` consecutive words of an item, or the whole of a shorter
    item.  ``n_hit`` counts the document's words inside any occurrence of a window,
    ``items`` are the sorted ids of the items whose windows occur.  Null, empty and
    wordless texts hit nothing and are hit by nothing.  Items with a null id hit words
    but are not listed; items with one id count as one.  Repeated documents get a row each.
    Other columns are not read.
    """
    known = saved(benchmark_windows(items, item_column, item_text_column, length))
    sets = numbered(known.select("items").distinct(), "set")
    known = saved(known.join(sets, "items").select("length", "fingerprint", "window", "set"))
    sizes = {row["length"]: row["fingerprints"] for row in  # at most `length` rows
             known.groupBy("length").agg(F.approx_count_distinct("fingerprint").alias("fingerprints")).collect()}
    blocks = min(MOST_BLOCKS, 64 + sum(sizes.values()) // 4)
    table = bit_table(known, "fingerprint", blocks)

    def possible(split: Column) -> Column:
        found = [windows(split, size, lambda fingerprint: may_be_in(table, fingerprint, blocks)) for size in sorted(sizes)]
        return F.struct(F.size(split).cast("long").alias("n_words"), F.concat(*found).alias("at") if found else F.array().alias("at"))

    read = docs.select(F.col(id_column).alias("doc_id"), with_value(words(F.col(text_column)), possible).alias("read"))
    read = numbered(read.select("doc_id", "read.*"))
    if not sizes:
        return read.select("doc_id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"))
    hits = (read.select("row", F.explode("at").alias("at")).select("row", "at.*")
            .join(known.drop("length"), ["fingerprint", "window"]))
    hit = saved(hits.groupBy("row").agg(covered(F.collect_list(F.struct("start", "length"))).cast("long").alias("n_hit"),
                                        F.array_sort(F.collect_set("set")).alias("sets")))
    # Documents that hold the same passages share one list of items.
    lists = hit.groupBy("sets").agg(F.count("*").alias("uses"))
    named = (lists.select("sets", "uses", F.explode("sets").alias("set")).join(sets, "set").groupBy("sets", "uses")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    return read.select("row", "doc_id", "n_words").join(look_up(hit, saved(named), "sets", "uses"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))
