"""The error stream: failed raw lines and refused-record JSON together."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_errors(refused_json: DataFrame, dead_letters: DataFrame, line: str = "line") -> DataFrame:
    """Merge refused-record JSON lines and dead-letter lines into one stream
    of ``line`` (plus any columns both share), keeping duplicates and adding
    no marker of the kind.  Works on static and streaming DataFrames."""
    shared = [c for c in refused_json.columns if c in dead_letters.columns and c != line]
    return refused_json.select(line, *shared).unionByName(dead_letters.select(line, *shared))
