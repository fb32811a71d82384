"""Windows, polls and the timestamp rule are UTC slots whatever the
session time zone."""

import pytest
from pyspark.sql import functions as F

from quayside.plans import landing


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def _instants(df, cols):
    return sorted(tuple(r) for r in df.select(*[F.unix_micros(c) if c.endswith(("start", "end")) else F.col(c)
                                                  for c in cols]).collect())


def test_hour_and_poll_slots_are_utc(spark, sf0001):
    cols = ["window_start", "poll_start", "file_id", "line_no"]
    utc = _instants(landing.emit_panes(spark, sf0001), cols)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = _instants(landing.emit_panes(spark, sf0001), cols)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == shifted
    assert all(w % 3_600_000_000 == 0 and p % 300_000_000 == 0 for w, p, _, _ in utc)
