"""Observed metrics on a DataFrame: counts per outcome, reported by Spark
with each action (or each micro-batch of a stream) at no extra pass.

The metrics node also fixes the routing in place: Spark does not push later
filters below it, so a filter on an outcome does not re-run the split and
timestamp checks inside the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def observe_counts(df: DataFrame, column: str, values: Iterable[str], name: str | None = None) -> DataFrame:
    """Count rows per value of ``column`` as observed metrics named ``name``
    (a unique name is made when none is given)."""
    name = name or f"{column}_counts_{uuid.uuid4().hex[:8]}"
    metrics = [F.count(F.when(F.col(column) == v, F.lit(1))).alias(v) for v in values]
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *metrics)
