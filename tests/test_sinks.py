"""Destination table and error-file writers."""

import datetime
import os
import uuid

import pytest

from quayside.session import new_work_dir
from quayside.sinks.table import MissingTableError, append_table, with_retries, write_batch


def _table(spark, replay_safe=False):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, 'wh')}'")
    extra = ", stream_id STRING, batch_id BIGINT" if replay_safe else ""
    part = " PARTITIONED BY (stream_id, batch_id)" if replay_safe else ""
    spark.sql(f"CREATE TABLE {db}.dest (event_date TIMESTAMP, payload STRING{extra}) USING parquet{part}")
    return f"{db}.dest"


def _rows(spark, n, tag):
    return spark.createDataFrame([(datetime.datetime(2025, 3, 1, 1, 0, i), f"{tag}{i}") for i in range(n)],
                                 "event_date TIMESTAMP, payload STRING")


def test_missing_table_fails_and_creates_nothing(spark):
    name = f"nowhere_{uuid.uuid4().hex[:8]}"
    with pytest.raises(MissingTableError):
        append_table(_rows(spark, 1, "a"), f"default.{name}")
    assert not spark.catalog.tableExists(f"default.{name}")


def test_append_keeps_rows_and_matches_columns_by_name(spark):
    table = _table(spark)
    append_table(_rows(spark, 2, "a"), table)
    append_table(_rows(spark, 3, "b").select("payload", "event_date"), table)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == 5


def test_replayed_batch_replaces_only_itself(spark):
    table = _table(spark, replay_safe=True)
    write_batch(_rows(spark, 2, "a"), table, "s1", 0)
    write_batch(_rows(spark, 3, "b"), table, "s1", 1)
    write_batch(_rows(spark, 2, "a"), table, "s1", 0)
    spark.catalog.refreshTable(table)
    counts = {r.batch_id: r["count"] for r in spark.table(table).groupBy("batch_id").count().collect()}
    assert counts == {0: 2, 1: 3}


def test_retries_transient_then_fails():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise IOError("connection reset")
        return "done"

    assert with_retries(flaky, attempts=3, sleep=lambda s: None) == "done"
    calls.clear()
    with pytest.raises(IOError):
        with_retries(lambda: (calls.append(1), (_ for _ in ()).throw(IOError("timeout")))[1], attempts=2,
                     sleep=lambda s: None)
    assert len(calls) == 2
    calls.clear()
    with pytest.raises(ValueError):
        with_retries(lambda: (calls.append(1), (_ for _ in ()).throw(ValueError("bad row")))[1], sleep=lambda s: None)
    assert len(calls) == 1


def _pane_files(path):
    out = {}
    for root, _, files in os.walk(path):
        data = [f for f in files if f.startswith("part-")]
        if data:
            out[os.path.relpath(root, path)] = data
    return out


def test_a_temporary_folder_in_the_message_is_not_transient():
    from quayside.sinks.table import is_transient
    assert not is_transient(RuntimeError("permission denied: /table/_temporary/0"))
    assert is_transient(RuntimeError("service temporarily overloaded"))
