"""File selection: globs, hidden names, rewritten paths and feed matching,
checked against brute force on small listings the tests build."""

import datetime
import fnmatch
import re

from quayside.functions.paths import LANDING_PATTERN, glob_to_regex
from quayside.operators.files import current_files, match_patterns, with_skip_reason

T0 = datetime.datetime(2025, 3, 1, 0, 0)

# (file_id, path, minutes after T0 of discovery)
LISTING = [
    (1, "/landing/a/2025/03/01/a_1.csv", 0),
    (2, "/landing/a/2025/03/01/a_1.csv", 30),
    (3, "/landing/a/2025/03/01/_tmp.csv", 5),
    (4, "/landing/a/2025/03/01/.a_2.csv", 5),
    (5, "/landing/a/2025/03/01/a_3.zip", 5),
    (6, "/landing/b/2025/03/01/b_1.csv.gz", 10),
    (7, "/landing/b/2025/03/b_2.csv", 10),
    (8, "/landing/b/2025/03/01/b_3.csv", 10),
    (9, "/landing/b/2025/03/01/b_3.csv", 10),
    (10, "/landing/c/x/2025/03/01/c.csv", 10),
    (11, "/other/a/2025/03/01/a.csv", 10),
]


def _listing(spark):
    rows = [(i, p, T0 + datetime.timedelta(minutes=m)) for i, p, m in LISTING]
    return spark.createDataFrame(rows, "file_id BIGINT, file_path STRING, discovered_ts TIMESTAMP")


def _matches(pattern, path):
    return re.fullmatch(glob_to_regex(pattern), path) is not None


def test_glob_regex_against_fnmatch_within_segments():
    for _, path, _ in LISTING:
        segments_ok = len(path.split("/")) == len(LANDING_PATTERN.split("/")) and all(
            fnmatch.fnmatchcase(p, g) for p, g in zip(path.split("/"), LANDING_PATTERN.split("/")))
        assert _matches(LANDING_PATTERN, path) == segments_ok


def test_skip_reasons(spark):
    got = {r.file_id: r.skip_reason for r in with_skip_reason(_listing(spark)).collect()}
    assert got == {1: None, 2: "seen_path", 3: "hidden", 4: "hidden", 5: "unmatched", 6: None,
                   7: "unmatched", 8: None, 9: "seen_path", 10: "unmatched", 11: "unmatched"}


def test_current_files_keep_latest_content(spark):
    got = sorted(r.file_id for r in current_files(_listing(spark)).collect())
    assert got == [2, 6, 9]


def test_match_patterns_brute_force(spark):
    patterns = [(1, "/landing/a/*/*/*/*.csv*"), (2, "/landing/*/2025/*/*/*"), (3, "/*/a/*/*/*/a*.csv"),
                (4, "/landing/b/*"), (5, "*")]
    pdf = spark.createDataFrame(patterns, "feed_id BIGINT, file_pattern STRING")
    got = sorted((r.file_id, r.feed_id) for r in match_patterns(_listing(spark), pdf).collect())
    want = sorted((i, f) for i, p, _ in LISTING for f, g in patterns if _matches(g, p))
    assert got == want
