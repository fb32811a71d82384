"""Repair of batches that were written more than once, and shipment states."""

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quayside.plans.loaded_rows import SHIPMENT_STATUS, remove_replayed_batches
from quayside.session import new_work_dir

COLUMNS = "stream_id STRING, batch_id BIGINT, event_date TIMESTAMP, payload STRING"


def test_one_copy_of_each_batch_stays(spark):
    twice = [("s", 1, None, "a"), ("s", 1, None, "a"), ("s", 1, None, None)] * 2
    others = [("s", 2, None, "a"), ("s", 2, None, "a"), ("s", 2, None, "b"), ("t", 1, None, "a")] + [("t", 3, None, "")] * 6
    db = f"r_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_work_dir(spark, 'wh')}'")
    spark.sql(f"CREATE TABLE {db}.t (event_date TIMESTAMP, payload STRING, stream_id STRING, batch_id BIGINT) "
              "USING parquet PARTITIONED BY (stream_id, batch_id)")
    rows = spark.createDataFrame(twice + others, COLUMNS)
    rows.select("event_date", "payload", "stream_id", "batch_id").write.insertInto(f"{db}.t")
    expected = Counter(twice[:3] + others[:4] + [("t", 3, None, "")])
    for _ in range(2):  # the second repair changes nothing
        remove_replayed_batches(spark, f"{db}.t")
        spark.catalog.refreshTable(f"{db}.t")
        kept = spark.table(f"{db}.t").select("stream_id", "batch_id", "event_date", "payload").collect()
        assert Counter(map(tuple, kept)) == expected


# Payloads made up for the test.
@pytest.mark.parametrize("payload, found", [
    ("SHP0000000001|IN_TRANSIT|HUB-01", ("SHP0000000001", "IN_TRANSIT")),
    ("SHP00000000012|SHP0000000002 x A-OK", ("SHP0000000002", "OK")),
    ('"{""id"":""SHP0000000003"",\n""s"":""LOST""}"', ("SHP0000000003", "LOST")),
    ("SHP0000000004DELIVERED", ("SHP0000000004", "DELIVERED")),
    ("SHP0000000005|a|B", ("", "")),
    ("", ("", "")),
])
def test_shipment_and_status_in_a_payload(spark, payload, found):
    row = spark.createDataFrame([(payload,)], "p string").select(
        F.regexp_extract("p", SHIPMENT_STATUS, 1), F.regexp_extract("p", SHIPMENT_STATUS, 2)).first()
    assert tuple(row) == found
