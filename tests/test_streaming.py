"""Streaming scenarios: discovery, old files, empty sources, repeats,
restart after a failure, lateness and panes.  Each delivery is one
``availableNow`` run on the same checkpoint."""

import datetime
import gzip
import os
import time
import uuid

import pytest
from quayside.session import new_work_dir
from quayside.streaming.windows import drop_late

GOOD = "2025-03-01 10:00:00.5,SHP1|AT_HUB"
BAD = "not-a-time,SHP2|AT_HUB"
REFUSED = "2025-13-45 10:00:00.5,SHP3"


def _destination(spark, replay_safe=False):
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, 'wh')}'")
    extra = ", stream_id STRING, batch_id BIGINT" if replay_safe else ""
    part = " PARTITIONED BY (stream_id, batch_id)" if replay_safe else ""
    spark.sql(f"CREATE TABLE {db}.dest (event_date TIMESTAMP, payload STRING{extra}) USING parquet{part}")
    return f"{db}.dest"


def _write(path, lines, age_days=0):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode()
    if path.endswith(".gz"):
        data = gzip.compress(data)
    with open(path, "wb") as f:
        f.write(data)
    if age_days:
        old = time.time() - age_days * 86400
        os.utime(path, (old, old))


def test_lateness_follows_window_end(spark):
    source = new_work_dir(spark, "late-src")
    checkpoint = new_work_dir(spark, "late-ckpt")
    output = new_work_dir(spark, "late-out")
    deliveries = [
        [("a", "10:10:00"), ("b", "11:00:30")],
        [("c", "10:20:00"), ("d", "11:01:30")],
        [("e", "10:59:59"), ("f", "11:00:10")],
    ]
    emitted, seen = [], set()
    for k, rows in enumerate(deliveries):
        df = spark.createDataFrame(
            [(f"{k}-{i}", datetime.datetime.fromisoformat(f"2025-03-01T{t}"), line) for i, (line, t) in enumerate(rows)],
            "row_id STRING, arrival TIMESTAMP, line STRING")
        df.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("row_id STRING, arrival TIMESTAMP, line STRING").parquet(source)
        q = (drop_late(stream, "row_id").writeStream
             .foreachBatch(lambda b, i: b.write.mode("append").parquet(output))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()
        lines = {r.line for r in spark.read.parquet(output).collect()}
        emitted.append(sorted(lines - seen))
        seen |= lines
    assert emitted == [["a", "b"], ["c", "d"], ["f"]]
