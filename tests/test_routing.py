"""Routing of hand-written edge-case lines: status and record."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions import text as T
from quayside.operators import routing

# (raw line, routing status, record when valid)
EDGE_CASES = [
    ["event_date,payload", "header", None],
    ["event_date_x,1,2", "header", None],
    [" event_date,payload", "bad_timestamp", None],
    ["EVENT_DATE,payload", "bad_timestamp", None],
    ["event_name,payload", "bad_timestamp", None],
    ["", "field_count", None],
    [",", "bad_timestamp", None],
    ["bad\t\ttime,a,b", "field_count", None],
    ["2024-01-15 10:30:00.1", "field_count", None],
    ["2024-01-15 10:30:00.1,a,", "field_count", None],
    ["2024-01-15 10:30:00.1\",a", "field_count", None],
    ["2024-01-15 10:30:00.1,{\"k\":1,\"j\":2}", "field_count", None],
    ["2024-01-15 10:30:00.1,\"x\\\",y\"", "field_count", None],
    ["2024-01-15 10:30:00.123456,ok", "valid", ["2024-01-15 10:30:00.123456", "ok"]],
    ["2024-01-15 10:30:00.1,", "valid", ["2024-01-15 10:30:00.1", ""]],
    ["2024-01-15 10:30:00.1,\"a,b\"", "valid", ["2024-01-15 10:30:00.1", "\"a,b\""]],
    ["2024-01-15 10:30:00.1,\"a,b", "valid", ["2024-01-15 10:30:00.1", "\"a,b"]],
    ["2024-01-15 10:30:00.1,\"x \"\"q\"\", y\"", "valid", ["2024-01-15 10:30:00.1", "\"x \"\"q\"\", y\""]],
    ["2024-01-15\t10:30:00.1,  a\u0001\t b\u0085", "valid", ["2024-01-15 10:30:00.1", " a b "]],
    ["2024-01-15 10:30:00.1,a  b", "valid", ["2024-01-15 10:30:00.1", "a  b"]],
    ["  2024-01-15 10:30:00.1,a", "valid", [" 2024-01-15 10:30:00.1", "a"]],
    ["2024-1-5 1:2:3.4,a", "valid", ["2024-1-5 1:2:3.4", "a"]],
    ["2024-13-45 25:61:61.0,a", "valid", ["2024-13-45 25:61:61.0", "a"]],
    ["2024-01-15 10:30:00.1xyz,a", "valid", ["2024-01-15 10:30:00.1xyz", "a"]],
    ["2024-01-15 10:30:00,a", "bad_timestamp", None],
    ["2024-01-15T10:30:00.1,a", "bad_timestamp", None],
    ["2024-01-15,a", "bad_timestamp", None],
    ["\"2024-01-15 10:30:00.1\",a", "bad_timestamp", None],
    ["-2024-1E2-5  1:2:3.4,a", "valid", ["-2024-1E2-5 1:2:3.4", "a"]],
    ["2024-01-15 10:30:00.1 ,a", "valid", ["2024-01-15 10:30:00.1 ", "a"]],
]


def test_edge_cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(EDGE_CASES)]
    df = spark.createDataFrame(rows, "id INT, line STRING")
    routed = routing.route_lines(df)
    got = {r.id: r for r in routed.select("id", "status", *routing.record_columns()).collect()}
    for i, (line, status, record) in enumerate(EDGE_CASES):
        assert got[i].status == status, (line, got[i].status)
        if record is not None:
            assert [got[i].event_date, got[i].payload] == record, line


def test_failed_lines_keep_raw_text(spark):
    df = spark.createDataFrame([("bad\t\ttime,a,b",)], "line STRING")
    out = routing.reject_reasons(routing.route_lines(df)).collect()
    assert out[0].line == "bad\t\ttime,a,b"
    assert out[0].status == "field_count" and out[0].reason


def test_huge_line_splits_without_overflow(spark):
    payload = '"x,y"z' * 200_000
    df = spark.createDataFrame([("2024-01-15 10:30:00.1," + payload,)], "line STRING")
    row = routing.route_lines(df).select(F.size("fields").alias("n"), routing.record_columns()[1]).collect()[0]
    assert row.n == 2 and row.payload == payload


def test_drop_headers_is_pushed_to_parquet(spark, sf001):
    from quayside.sources import tables
    plan = routing.drop_headers(tables.feed_lines(spark, sf001, "line"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "event_date" in plan


TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\t\u0001\u0085  x')), max_size=30)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_split_joins_back_and_cleaning_is_idempotent(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id INT, line STRING")
    cleaned = df.select("id", T.clean_line("line").alias("c"))
    out = cleaned.select(
        "id", "c",
        F.array_join(T.split_fields("c"), ",").alias("joined"),
        T.clean_line("c").alias("twice"),
        F.size(T.split_fields("c")).alias("n"),
    ).collect()
    for r in out:
        assert r.joined == r.c
        assert r.twice == r.c
        assert r.n == _brute_force_field_count(r.c)


def _brute_force_field_count(s: str) -> int:
    """Brute-force field count: every quote toggles, commas outside quotes split."""
    n, quoted = 1, False
    for ch in s:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            n += 1
    return n


@pytest.mark.parametrize("text,scrubbed,collapsed", [
    ("a\tb", "a b", "a\tb"),
    ("a\t\tb", "a  b", "a b"),
    ("a\u0085\u0085b", "a  b", "a\u0085\u0085b"),
    ("a  b", "a  b", "a  b"),
    ("a \n\x0b\x0c\rb", "a     b", "a b"),
])
def test_scrub_and_collapse(spark, text, scrubbed, collapsed):
    df = spark.createDataFrame([(text,)], "t STRING")
    r = df.select(T.scrub_control_chars("t").alias("s"), T.collapse_whitespace("t").alias("c")).collect()[0]
    assert (r.s, r.c) == (scrubbed, collapsed)
    assert json.dumps(r.s)
