"""Boilerplate lines, judged by how many pages of their own site repeat them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved

#: Sites with more than this part of all pages are dealt over several tasks.
LARGE = 1024
#: Elements whose content is no text, and elements that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|noscript|template)\b[^>]*>.*?</\1\s*>"
BREAKS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
#: Character references, `&amp;` last so that nothing is decoded twice.
REFERENCES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&nbsp;": " ", "&amp;": "&"}


def html_text(html: Column) -> Column:
    """The text of a page, one line per block of it."""
    text = F.regexp_replace(F.regexp_replace(html, HIDDEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return text


def large_sites(counts: DataFrame) -> DataFrame:
    """``site, site_pages, parts`` for sites with over a 1024th of all pages, so at most 1024
    rows; a site's ``parts`` hold about a 1024th each."""
    share = (counts.agg(F.sum("pages")).first()[0] or 0) / LARGE
    return F.broadcast(counts.where(F.col("pages") > share).select(
        "site", F.col("pages").alias("site_pages"), F.ceil(F.col("pages") / share).alias("parts")))


def site_repeats(lines: DataFrame, counts: DataFrame, large: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``site, repeats``: the lines that stand on more than ``ratio`` of a site's pages,
    for ``lines(site, lines)`` with distinct lines and ``counts(site, pages)``.  An array
    holds fewer lines than the site's mean page divided by ``ratio``."""
    uses = lines.select("site", F.explode_outer("lines").alias("line")).groupBy("site", "line").agg(F.count("*").alias("uses"))
    # Rare lines of large sites go before lines meet by site.
    common = (uses.where((F.col("uses") > 1) & F.isnotnull("line")).join(large, "site", "left")
              .where(F.col("uses") > ratio * F.coalesce("site_pages", F.lit(0))).select("site", "line", "uses")
              .join(counts.where(F.col("pages") >= least_pages), "site").where(F.col("uses") > ratio * F.col("pages")))
    return common.groupBy("site").agg(F.collect_set("line").alias("repeats"))


def drop_site_lines(pages: DataFrame, id_column: str = "page_id", host_column: str = "host", text_column: str = "text",
                    ratio: float = 0.2, least_pages: int = 5) -> DataFrame:
    """One row per page: ``page_id, host, text, dropped``.

    A line is dropped from all pages of a host when it stands on more than
    ``ratio`` of them, however often on each; hosts with fewer than
    ``least_pages`` pages keep everything, as nothing can be said about them.
    Lines are compared without spaces at their ends, and blank lines
    are left out.  ``dropped`` counts the lines removed.  Null hosts are one host,
    null texts are empty.  Repeated rows are pages of their own.
    """
    lines = F.transform(F.split(F.coalesce(text_column, F.lit("")), "\n"), lambda line: F.trim(line))
    split = pages.select(F.col(id_column).alias("page_id"), F.col(host_column).alias("host"),
                         F.coalesce(host_column, F.lit("")).alias("site"), F.filter(lines, lambda line: line != "").alias("lines"))
    counts = saved(split.groupBy("site").agg(F.count("*").alias("pages")))
    large = large_sites(counts)
    repeats = site_repeats(split.select("site", F.array_distinct("lines").alias("lines")), counts, large, ratio, least_pages)
    # Pages of a large site are dealt over its parts, each of which gets the site's repeats.
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    repeats = repeats.join(large, "site", "left").select(
        "site", "repeats", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    dealt = split.join(large, "site", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "lines"), parts))
    judged = dealt.join(repeats, ["site", "part"], "left")
    kept = F.when(F.isnull("repeats"), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("repeats", line)))
    return (judged.withColumn("kept", kept)
            .select("page_id", "host", F.array_join("kept", "\n").alias("text"), (F.size("lines") - F.size("kept")).alias("dropped")))
