"""The destination's TIMESTAMP rule and the refused-record JSON."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.records import is_refused_record_json, parse_refused_record, record_json
from quayside.functions.timestamps import warehouse_timestamp
from quayside.operators.sink_checks import capture_sink_rejects

UTC = datetime.datetime


@pytest.mark.parametrize("text,expected", [
    ("2024-01-15 10:30:00.123456", UTC(2024, 1, 15, 10, 30, 0, 123456)),
    (" 2024-01-15 10:30:00.1", UTC(2024, 1, 15, 10, 30, 0, 100000)),
    ("2024-1-5 1:2:3.4", UTC(2024, 1, 5, 1, 2, 3, 400000)),
    ("2024-02-29 23:59:59.999", UTC(2024, 2, 29, 23, 59, 59, 999000)),
    ("2024-01-15 10:30:00.1Z", UTC(2024, 1, 15, 10, 30, 0, 100000)),
    ("2024-01-15 10:30:00.1 UTC", UTC(2024, 1, 15, 10, 30, 0, 100000)),
    ("2024-01-15 10:30:00.1+01:00", UTC(2024, 1, 15, 9, 30, 0, 100000)),
    ("2024-01-15 00:30:00.1-02:30", UTC(2024, 1, 15, 3, 0, 0, 100000)),
    ("2023-02-29 10:00:00.0", None),
    ("2024-13-45 25:61:61.0", None),
    ("2024-01-15 10:30:60.0", None),
    ("2024-01-15 24:00:00.0", None),
    ("2024-01-15 10:30:00.1xyz", None),
    ("2024-01-15 10:30:00.1 approx", None),
    ("2024-01-15 10:30:00.1234567", None),
    ("24-01-15 10:30:00.1", None),
    ("2024-01-15 10:30:00", None),
    ("0000-01-01 00:00:00.0", None),
    ("2024-01-15 10:30:00.1+19:00", None),
])
def test_warehouse_timestamp(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t STRING").select(warehouse_timestamp("t").alias("v")).collect()[0].v
    assert got == expected


def test_capture_sink_rejects_splits_and_explains(spark):
    rows = [(1, "2024-01-15 10:30:00.1", "a"), (2, "2024-13-45 25:61:61.0", "b"), (3, "2024-01-15 10:30:00.1", "")]
    df = spark.createDataFrame(rows, "id INT, event_date STRING, payload STRING")
    out = {r.id: r for r in capture_sink_rejects(df, keep=("id",)).collect()}
    assert not out[1].refused and out[1].reason is None and out[1].typed.payload == "a"
    assert out[2].refused and out[2].reason
    assert not out[3].refused and out[3].typed.payload == ""


def test_capture_sink_rejects_other_types_and_missing_columns(spark):
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("req", T.StringType())])
    df = spark.createDataFrame([("12", "x"), ("zz", "y"), (None, "z")], "n STRING, s STRING")
    out = capture_sink_rejects(df, schema, names=("n", "s"), required=("req",)).collect()
    assert all(r.refused for r in out)
    out = capture_sink_rejects(df, schema, names=("n", "s")).collect()
    assert [r.refused for r in out] == [False, True, False]
    assert out[0].typed.n == 12 and out[2].typed.n is None


def test_record_json_escapes_quotes_and_backslashes(spark):
    df = spark.createDataFrame([('2024-13-45 25:61:61.0', 'a"b\\cé ')], "event_date STRING, payload STRING")
    got = df.select(record_json("event_date", "payload").alias("j")).collect()[0].j
    assert got == '{"event_date":"2024-13-45 25:61:61.0","payload":"a\\"b\\\\cé "}'


@pytest.mark.parametrize("line,record", [
    ('{"event_date":"2025-13-46 13:12:19.9","payload":"SHP1|X"}', ("2025-13-46 13:12:19.9", "SHP1|X")),
    (' { "payload" : "p\\"q\\u00e9" , "event_date" : "d" } ', ("d", 'p"qé')),
    ('{"event_date":"d","payload":"p","x":"y"}', None),
    ('{"event_date":"d","event_date":"e"}', None),
    ('{"event_date":1,"payload":"p"}', None),
    ('{"event_date":"d","payload":null}', None),
    ('["event_date","payload"]', None),
    ('2024-01-15 10:30:00.1,{"event_date":"d","payload":"p"}', None),
    ('{"event_date":"d","payload":"p"', None),
])
def test_refused_record_detection(spark, line, record):
    df = spark.createDataFrame([(line,)], "line STRING")
    r = df.select(is_refused_record_json("line").alias("ok"), parse_refused_record("line").alias("r")).collect()[0]
    assert r.ok == (record is not None)
    assert (None if r.r is None else (r.r.event_date, r.r.payload)) == record


def test_no_python_udf_in_classification(spark, sf001):
    from quayside.plans.classified import classified_lines
    plan = classified_lines(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
