"""Batch jobs that write, on small landing tables the tests build."""

import datetime
import os
import uuid

import pytest
from pyspark.sql import functions as F

from quayside.operators.errors import union_errors
from quayside.plans import jobs
from quayside.session import new_work_dir
from quayside.sinks.table import MissingTableError

T0 = datetime.datetime(2025, 3, 1, 10, 0)


def _landing(spark):
    """A tiny landing area: two feeds, a rewritten path, a hidden file."""
    root = new_work_dir(spark, "tables")
    feeds = [(1, "east", "/landing/east/*/*/*/*.csv*", "shipping.east", "/errors/east/"),
             (2, "west", "/landing/west/*/*/*/*.csv*", "shipping.west", "/errors/west/"),
             (3, "idle", "/landing/idle/*/*/*/*.csv*", "shipping.idle", "/errors/idle/")]
    files = [(10, 1, "/landing/east/2025/03/01/e1.csv", T0),
             (11, 1, "/landing/east/2025/03/01/e1.csv", T0 + datetime.timedelta(hours=1)),
             (12, 2, "/landing/west/2025/03/01/w1.csv.gz", T0),
             (13, 2, "/landing/west/2025/03/01/_w2.csv", T0)]
    lines = [(10, 1, None, "event_date,payload"), (10, 2, None, "2025-03-01 09:00:00.1,old"),
             (11, 1, None, "2025-03-01 09:00:00.1,new"), (11, 2, T0, "bad,line,here"),
             (11, 2, T0, "bad,line,here"),
             (12, 1, None, "2025-03-01 09:00:00.1,w"), (12, 2, None, "2025-13-01 09:00:00.1,refused"),
             (13, 1, None, "2025-03-01 09:00:00.1,hidden")]
    spark.createDataFrame(feeds, "feed_id BIGINT, feed_name STRING, file_pattern STRING, table_name STRING, "
                                 "error_prefix STRING").write.parquet(f"{root}/feeds.parquet")
    spark.createDataFrame([(i, f, p, None, t, t, None) for i, f, p, t in files],
                          "file_id BIGINT, feed_id BIGINT, file_path STRING, size_bytes BIGINT, "
                          "modified_ts TIMESTAMP, discovered_ts TIMESTAMP, compression STRING"
                          ).write.parquet(f"{root}/delivered_files.parquet")
    spark.createDataFrame(lines, "file_id BIGINT, line_no INT, arrival_ts TIMESTAMP, line STRING"
                          ).write.parquet(f"{root}/feed_lines.parquet")
    return root


def _table(spark, name="dest"):
    db = f"j_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, 'wh')}'")
    spark.sql(f"CREATE TABLE {db}.{name} (event_date TIMESTAMP, payload STRING) USING parquet")
    return f"{db}.{name}"


def test_backfill_needs_the_table(spark):
    root = _landing(spark)
    with pytest.raises(MissingTableError):
        jobs.backfill(spark, root, "default.missing_dest", new_work_dir(spark, "errors"))


def test_feed_jobs_write_their_own_tables_and_folders(spark):
    root = _landing(spark)
    names = {"shipping.east": _table(spark, "east"), "shipping.west": _table(spark, "west"),
             "shipping.idle": _table(spark, "idle")}
    error_root = new_work_dir(spark, "feed-errors")
    report = {r.feed_id: (r.table_name, r.loaded_rows, r.error_lines)
              for r in jobs.ingest_feeds(spark, root, error_root, names).collect()}
    assert report == {1: ("shipping.east", 1, 0), 2: ("shipping.west", 1, 1), 3: ("shipping.idle", 0, 0)}
    spark.catalog.refreshTable(names["shipping.east"])
    assert [r.payload for r in spark.table(names["shipping.east"]).collect()] == ["old"]
    west = os.path.join(error_root, "errors", "west")
    assert [d for d in os.listdir(west) if d.startswith("window=")]
    east = os.path.join(error_root, "errors", "east")
    assert not os.path.exists(east) or not [d for d in os.listdir(east) if d.startswith("window=")]


def test_union_errors_keeps_duplicates(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1)], "line STRING, n INT")
    b = spark.createDataFrame([(2, "x")], "n INT, line STRING")
    assert sorted((r.line, r.n) for r in union_errors(a, b).collect()) == [("x", 1), ("x", 1), ("x", 2)]
    assert F is not None
