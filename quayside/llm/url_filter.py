"""URL rules looked up through a blocked Bloom filter.

A rule is a canonical URL prefix: a host and the start of a path.  For each URL the
prefixes that a rule could be are tested against a small bit table; only the
few possible hits reach the exact join with the list, which removes false
positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits a rule sets inside its 64-bit block.
PROBES = 4
#: Most 64-bit words of a filter, which travels with the plan.
MOST_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def block_of(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bits_of(key: Column) -> Column:
    """The bits of a key inside its block."""
    hashed, bits = F.xxhash64(key, F.lit(1)), F.lit(0).cast("long")
    for probe in range(PROBES):
        place = F.shiftrightunsigned(hashed, 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bit_table(keys: DataFrame, column: str, blocks: int) -> Column:
    """The filter over all keys, as one constant array of ``blocks`` longs."""
    filled = keys.groupBy(block_of(F.col(column), blocks).alias("block")).agg(F.bit_or(bits_of(F.col(column))).alias("bits"))
    table = [0] * blocks
    for row in filled.collect():  # at most `blocks` rows
        table[row["block"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")


def may_be_in(table: Column, key: Column, blocks: int) -> Column:
    """False only for keys that are surely not in the filter."""
    return F.bitwise_not(F.get(table, block_of(key, blocks))).bitwiseAND(bits_of(key)) == 0


def prefixes(host: Column, path: Column, lengths: list[int], labels: int) -> Column:
    """Every rule that could fit this URL: the host and its parent domains of at most
    ``labels`` labels, each with the path's first characters for every length that rules have."""
    end = F.substring_index(host, ".", -labels)  # a host has few labels, but a bad one may have thousands
    hosts = F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda count: F.call_function("substring_index", end, F.lit("."), -count)))
    fitting = F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda length: length <= F.length(path))
    return F.flatten(F.transform(hosts, lambda domain: F.transform(
        fitting, lambda length: F.concat(domain, F.substring(path, F.lit(1), length)))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               blocks: int | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``rules(rule, verdict)`` are host and path prefixes such as ``example.com/en/``;
    one fits its host and all subdomains when the URL's path starts with its
    own.  The longest that fits decides; without one the verdict is ``allow``.
    Of repeated rules the first verdict in code point order counts.  The host
    is lower-cased; null URLs and URLs without ``://`` have an empty host and
    path and fit no rule.  Other columns are not read.

    The filter has ``blocks`` longs: by default one for every four rules, which keeps false
    positives, which only cost time, below 1%, and a million at most.
    """
    listed = rules.where("rule is not null").groupBy("rule").agg(F.min("verdict").alias("verdict"))
    host = F.substring_index("rule", "/", 1)
    lengths = listed.select((F.length("rule") - F.length(host)).alias("length")).distinct()
    lengths = sorted(row["length"] for row in lengths.collect())  # at most one row per possible length of a path
    shape = listed.agg(F.count("*").alias("rules"), F.max(F.size(F.split(host, r"\."))).alias("labels")).first()
    blocks, labels = blocks or min(MOST_BLOCKS, 64 + shape["rules"] // 4), shape["labels"] or 1
    table = bit_table(listed, "rule", blocks)

    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("page_id"),
                        url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    possible = urls.withColumn("rule", F.explode_outer(F.filter(
        prefixes(F.col("host"), F.col("path"), lengths, labels), lambda key: may_be_in(table, key, blocks))))
    judged = possible.join(listed, "rule", "left").withColumn("fits", F.when(F.isnotnull("verdict"), F.struct(F.length("rule"), "rule", "verdict")))
    return (judged.groupBy("row", "page_id", "host", "path").agg(F.max("fits").alias("fits"))
            .select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", F.lit("allow")).alias("verdict")))
