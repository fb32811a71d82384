"""Repaired dead letters, corrections after rewritten files and pane files, against plain
Python; all lines are made up for the tests unless they come from the sample tables."""

import datetime
import json
import os
import random
import re
import uuid
from collections import Counter, defaultdict

import pytest
from quayside.plans.corrections import REWRITE_CHANGES_SQL, apply_changes, content_changes, correct_rewritten_files
from quayside.plans.pane_files import PANE_FILES_SQL, with_panes, write_pane_files
from quayside.session import new_work_dir
from quayside.sinks.table import append_table, write_batch
from quayside.sources import tables
from tests.oracle import assert_same


def instant(text):
    text = text.strip(" ")
    if len(text) > 1 and text[0] == text[-1] == '"':
        text = text[1:-1]
    if re.fullmatch("[0-9]{13}", text):
        return datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=int(text))
    try:
        if re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", text):
            return datetime.datetime.strptime(text, "%m/%d/%Y %H:%M")
        found = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)[ T](\d\d?):(\d\d?):(\d\d?)(?:\.(\d{1,6}))?(Z| UTC|([+-])(\d\d):(\d\d))?",
                             text.strip(" "), re.ASCII)
        if found:
            *parts, fraction, _, sign, hours, minutes = found.groups()
            if sign and (int(minutes) > 59 or int(hours) * 60 + int(minutes) > 18 * 60):
                return None
            offset = datetime.timedelta(hours=int(hours or 0), minutes=int(minutes or 0)) * (-1 if sign == "-" else 1)
            return datetime.datetime(*map(int, parts), int((fraction or "0").ljust(6, "0"))) - offset
    except ValueError:
        return None


def repaired(line):
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if isinstance(record, dict) and set(record) == {"event_date", "payload"} and all(isinstance(v, str) for v in record.values()):
        time, payload = record["event_date"], record["payload"]
    else:
        line = re.sub("[\x00-\x1f\x7f-\x9f ]+", " ", line)
        quoted = False
        for place, mark in enumerate(line):
            quoted ^= mark == '"'
            if mark == "," and not quoted:
                break
        else:
            return None
        time, payload = line[:place], line[place + 1:]
    found = instant(time)
    return None if found is None else (found, payload)


CASES = [
    "1740786938237,SHP1|A", "174078693823,SHP1", "02/29/2024 23:59,x", "02/30/2024 10:00,x", "2/3/2024 10:00,x", "02/03/2024 24:00,x",
    "2025-03-01T10:00:00,a,b,,c", "2025-03-01T10:00:00+01:00,a", "2025-03-01 10:00:00 UTC,", ' "2025-03-01 1:2:3.5" ,{"a":1,"b":2}',
    '"2025-03-01 10:00:00.5,x', "2025-03-01,x", "no comma", "", "2025-13-01T10:00:00,x", "2025-03-01 10:00:00.5 approx,x",
    '{"event_date":"2025-03-01T10:00:00Z","payload":"say \\"hi\\", you"}', '{"event_date":"1740786938237","payload":""}',
    '{"event_date":1740786938237,"payload":"x"}', "2025-03-01T10:00:00.1234567,x", "2025-03-01\t10:00:00.5,tab\there",
    '{"event_date":"2025-03-01 10:00:00.5","payload":"x"}\u0085', '""2025-03-01 10:00:00.5"",x', "N/A,x",
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_changes_and_panes_match_sql(spark, sf):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    table = destination(spark, "")
    assert_same(content_changes(spark, tables_dir, table), tables_dir, REWRITE_CHANGES_SQL)
    assert_same(write_pane_files(spark, tables_dir), tables_dir, PANE_FILES_SQL)


def destination(spark, partitions):
    database = f"fix_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{new_work_dir(spark, 'warehouse')}'")
    extra = ", stream_id STRING, batch_id BIGINT) USING parquet PARTITIONED BY (stream_id, batch_id)" if partitions else ") USING parquet"
    spark.sql(f"CREATE TABLE {database}.events (event_date TIMESTAMP, payload STRING{extra}")
    return f"{database}.events"


@pytest.mark.parametrize("partitions", [False, True])
def test_changes_remove_and_add_exact_copies(spark, partitions):
    at, table = datetime.datetime(2025, 3, 1), destination(spark, partitions)
    schema = "event_date TIMESTAMP, payload STRING"
    batches = [[(at, "a"), (at, "a"), (at, "b"), (None, None)], [(at, "a"), (at, "c")], [(at, "d")]]
    for number, rows in enumerate(batches):
        rows = spark.createDataFrame(rows, schema)
        write_batch(rows, table, "s", number) if partitions else append_table(rows, table)
    changes = [(at, "a", -3), (at, "a", 1), (at, "b", 2), (at, "c", -5), (at, "new", 1), (at, "same", 1), (at, "same", -1)]
    apply_changes(spark.createDataFrame(changes, schema + ", change BIGINT"), table, "1")
    spark.catalog.refreshTable(table)
    assert Counter(row.payload for row in spark.table(table).collect()) == Counter({"a": 1, "b": 3, None: 1, "d": 1, "new": 1})
    if partitions:
        assert {row.batch_id for row in spark.table(table).where("payload = 'd'").collect()} == {2}


def test_a_corrected_table_holds_the_current_content(spark):
    """Three versions of one path, two of another, and one that a carrier emptied."""
    draw, folder, table = random.Random(1), new_work_dir(spark, "tables"), destination(spark, False)
    files = [(1, "a", 1), (2, "a", 2), (3, "a", 3), (4, "b", 1), (5, "b", 1), (6, "c", 1), (7, "d", 1), (8, "d", 2), (9, "_e", 1), (10, "_e", 2)]
    start = datetime.datetime(2025, 3, 1)
    lines = [(file, n, f"2025-03-01 10:00:0{draw.randrange(2)}.5,{draw.choice('xyz')}") for file, *_ in files if file != 8 for n in range(9)]
    spark.createDataFrame([(file, f"/landing/f/2025/03/01/{name}.csv", start + datetime.timedelta(hours=hour)) for file, name, hour in files],
                          "file_id BIGINT, file_path STRING, discovered_ts TIMESTAMP").write.parquet(f"{folder}/delivered_files.parquet")
    spark.createDataFrame(lines, "file_id BIGINT, line_no INT, line STRING").write.parquet(f"{folder}/feed_lines.parquet")

    def rows(*chosen):
        return [(datetime.datetime.fromisoformat(line[:21] + "00000"), line[22:]) for file, _, line in lines if file in chosen]

    append_table(spark.createDataFrame(rows(1, 4, 6, 7), "event_date TIMESTAMP, payload STRING"), table)
    changes = correct_rewritten_files(spark, folder, table)
    spark.catalog.refreshTable(table)
    assert Counter(map(tuple, spark.table(table).collect())) == Counter(rows(3, 5, 6))
    assert {row.file_path[-5] for row in changes.collect()} == {"a", "b", "d"}


def test_panes_start_at_the_first_line_left(spark):
    draw, start = random.Random(2), datetime.datetime(2025, 3, 1, 10)
    lines = [(feed, start + datetime.timedelta(seconds=draw.choice([draw.randrange(3600), 180, 0]), microseconds=draw.randrange(2)), start)
             for feed in (1, 1, 1, 2) for _ in range(60)]
    expected, by_feed = Counter(), defaultdict(list)
    for feed, arrival, _ in sorted(lines):
        by_feed[feed].append(arrival)
    for feed, arrivals in by_feed.items():
        pane, opened = -1, None
        for arrival in arrivals:
            if opened is None or arrival - opened >= datetime.timedelta(minutes=3):
                pane, opened = pane + 1, arrival
            expected[feed, arrival, pane] += 1
    found = with_panes(spark.createDataFrame(lines, "feed_id BIGINT, arrival TIMESTAMP, window_start TIMESTAMP"))
    assert Counter((row.feed_id, row.arrival, row.pane) for row in found.collect()) == expected


def test_reading_many_pane_files_takes_few_tasks(spark):
    """A feed with a pane in each of 60 hours; the lines are made up for the test."""
    folder, start, group = new_work_dir(spark, "tables"), datetime.datetime(2025, 3, 1), uuid.uuid4().hex
    lines = [(1, n, start + datetime.timedelta(hours=n), f"no fields {n}") for n in range(60)]
    for name, rows, schema in [
            ("feeds", [(1, "/landing/f/*.csv", "/errors/a+b 5%2F=é/")], "feed_id BIGINT, file_pattern STRING, error_prefix STRING"),
            ("delivered_files", [(1, "/landing/f/a.csv", start)], "file_id BIGINT, file_path STRING, discovered_ts TIMESTAMP"),
            ("feed_lines", lines, "file_id BIGINT, line_no INT, arrival_ts TIMESTAMP, line STRING")]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.sparkContext.setJobGroup(group, "pane files")
    try:
        written = write_pane_files(spark, folder)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    found = written.collect()
    assert Counter(row.line for row in found) == Counter(line for *_, line in lines)
    assert {(row.feed_id, row.error_file[:-71]) for row in found} == {(1, "/errors/a+b 5%2F=é/")}
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup(group)]
    stages = [status.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    tasks = [stage.numTasks for stage in stages if stage]
    assert tasks and max(tasks) < 60
