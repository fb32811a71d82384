"""Which delivered files a job reads.

A listing of the landing folders (``file_id, file_path, discovered_ts``)
decides what each job picks up:

* the stream reads every new path once: hidden names (``_`` or ``.``) and
  paths outside the pattern are skipped, and a path seen before is not read
  again even when its content is rewritten;
* a batch run reads the current content: of the files sharing a path, the
  last discovered one.

"First" and "last" per path are aggregations (``min``/``max`` of
``(discovered_ts, file_id)``) joined back on the unique ``file_id``, so a
path rewritten many times never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.paths import LANDING_PATTERN, glob_to_regex, glob_to_regex_column, is_hidden_name

HIDDEN = "hidden"
UNMATCHED = "unmatched"
SEEN_PATH = "seen_path"


def _order_key() -> F.Column:
    return F.struct("discovered_ts", "file_id")


def first_per_path(files: DataFrame) -> DataFrame:
    """``file_id`` of the earliest discovered file of each path."""
    first = files.groupBy("file_path").agg(F.min(_order_key()).alias("k"))
    return first.select(F.col("k.file_id").alias("file_id"))


def last_per_path(files: DataFrame) -> DataFrame:
    """``file_id`` of the latest discovered file of each path."""
    last = files.groupBy("file_path").agg(F.max(_order_key()).alias("k"))
    return last.select(F.col("k.file_id").alias("file_id"))


def name_reason(path: str, pattern: str = LANDING_PATTERN) -> F.Column:
    """``hidden`` or ``unmatched`` for a path that no job reads, else null."""
    return (F.when(is_hidden_name(path), F.lit(HIDDEN))
            .when(~F.col(path).rlike(glob_to_regex(pattern)), F.lit(UNMATCHED)))


def with_skip_reason(files: DataFrame, pattern: str = LANDING_PATTERN) -> DataFrame:
    """Add ``skip_reason``: the first of hidden, unmatched and seen_path that
    holds for the streaming ingest, else null (the file is read)."""
    firsts = first_per_path(files).withColumn("_first", F.lit(True))
    marked = files.join(firsts, "file_id", "left")
    reason = F.coalesce(name_reason("file_path", pattern), F.when(F.col("_first").isNull(), F.lit(SEEN_PATH)))
    return marked.withColumn("skip_reason", reason).drop("_first")


def files_read_by_stream(files: DataFrame, pattern: str = LANDING_PATTERN) -> DataFrame:
    """Files the streaming ingest reads (no skip reason)."""
    return with_skip_reason(files, pattern).filter(F.col("skip_reason").isNull()).drop("skip_reason")


def drop_skipped_files(lines: DataFrame, files: DataFrame, pattern: str = LANDING_PATTERN) -> DataFrame:
    """``lines`` without those of files that the stream skips.  Lines of a file
    that is not listed yet stay."""
    skipped = with_skip_reason(files, pattern).groupBy("file_id").agg(
        F.every(F.col("skip_reason").isNotNull()).alias("_skipped"))
    return lines.join(skipped.filter("_skipped"), "file_id", "left_anti")


def current_files(files: DataFrame, pattern: str = LANDING_PATTERN) -> DataFrame:
    """Files a batch run reads: visible, matching, and the latest content of
    their path."""
    visible = files.filter(~is_hidden_name("file_path") & F.col("file_path").rlike(glob_to_regex(pattern)))
    return visible.join(last_per_path(visible), "file_id", "left_semi")


def directory_prefixes(path: F.Column) -> F.Column:
    """Every folder prefix of a path, ending in ``/``: ``/``, ``/a/``, ``/a/b/``."""
    parts = F.split(path, "/")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )


def literal_folder(pattern: F.Column) -> F.Column:
    """The folder part of a glob before its first ``*``; every path the glob
    matches starts with it."""
    return F.regexp_extract(pattern, r"^([^*]*/)", 1)


def match_patterns(files: DataFrame, patterns: DataFrame, pattern_col: str = "file_pattern") -> DataFrame:
    """All (file, pattern) pairs where the glob matches the whole path.

    The join is an equi-join on the glob's literal folder against each of the
    path's folder prefixes (a handful per path), then the full glob test; no
    pair of unrelated folders is ever formed.
    """
    keyed_files = files.select("*", F.explode(directory_prefixes(F.col("file_path"))).alias("_folder"))
    keyed_patterns = patterns.select(
        "*", literal_folder(F.col(pattern_col)).alias("_folder"),
        glob_to_regex_column(pattern_col).alias("_regex"),
    )
    pairs = keyed_files.join(keyed_patterns, "_folder")
    return pairs.filter(F.rlike(F.col("file_path"), F.col("_regex"))).drop("_folder", "_regex")
