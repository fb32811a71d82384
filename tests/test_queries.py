"""Library jobs over the sample tables against their DuckDB SQL."""

import math
import os

import pytest

from quayside.plans import documents, jobs, landing, line_checks, loaded_rows, reports


def test_line_length_quantiles_within_one_percent(spark, sf001):
    from quayside.sources import tables
    lengths = sorted(len(r.line) for r in tables.feed_lines(spark, sf001, "line").collect())
    got = reports.line_length_quantiles(spark, sf001).collect()[0]
    n = len(lengths)
    assert got.rows == n and got.max_len == lengths[-1]
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
        assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n


def test_discovery_lag(spark, sf001):
    from quayside.sources import tables
    rows = tables.delivered_files(spark, sf001, "feed_id", "modified_ts", "discovered_ts").collect()
    by_feed = {}
    for r in rows:
        by_feed.setdefault(r.feed_id, []).append((r.discovered_ts - r.modified_ts).total_seconds())
    for r in landing.discovery_lag_by_feed(spark, sf001).collect():
        lags = sorted(by_feed[r.feed_id])
        assert r.files == len(lags)
        assert abs(r.max_lag_s - lags[-1]) < 1e-6
        exact = -(-len(lags) // 2)
        ranks = [i + 1 for i, v in enumerate(lags) if abs(v - r.median_lag_s) < 1e-6]
        assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * len(lags))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_line_has_one_outcome(spark, sf):
    from quayside.sources import tables
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    totals = {r.status: r.lines for r in reports.status_totals(spark, tables_dir).collect()}
    assert sum(totals.values()) == tables.feed_lines(spark, tables_dir).count()
    errors = line_checks.union_errors(spark, tables_dir).count()
    assert errors == totals["field_count"] + totals["bad_timestamp"] + totals["sink_rejected"]
    per_file = reports.validation_report(spark, tables_dir).collect()
    assert all(r.lines == r.header + r.field_count + r.bad_timestamp + r.sink_rejected + r.loaded for r in per_file)


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = reports.status_totals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan
    plan = reports.field_count_histogram(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan and "PushedFilters" in plan
