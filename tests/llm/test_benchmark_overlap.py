"""Benchmark passages in documents against brute force on made-up rows."""

import random
import re
import string

import pytest

from quayside.llm.decontamination import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
DOCS, ITEMS = "doc_id long, text string, row int, items string", "item_id long, text string, set int"


def split(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(docs, items, length):
    windows = {}
    for item, text, *_ in items:
        words = split(text)
        size = min(length, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[start:start + size]), set()).add(item)
    rows = []
    for doc_id, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for size in {len(window) for window in windows}:
            for start in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[start:start + size])):
                    hit.update(range(start, start + size))
                    found |= items_here
        rows.append((doc_id, len(words), len(hit), tuple(sorted(str(item) for item in found if item is not None))))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(1)

    def text(n):
        return " ".join(draw.choice(["ab", "Cd", "é9", "É9", "f-g", "ha", "ij"]) for _ in range(n))

    shared = text(30)
    items = [(k, text(draw.randrange(8, 40)), 1) for k in range(20)]
    items += [(k, f"{text(3)} {shared}", 1) for k in range(20, 30)]
    items += [(30, "One two, three", 1), (31, "nine words " * 4 + "here", 1), (32, None, 1), (33, " .", 1), (None, text(12), 1), items[0], (3, text(15), None)]
    docs = [(k, text(draw.randrange(0, 60)), 1, "") for k in range(60)]
    docs += [(100 + k, f"{text(k)}\n{items[k][1]}; {text(5)} {shared.upper()}", 1, "") for k in range(25)]
    docs += [(200, None, 1, ""), (201, "", 1, ""), (202, "...", 1, ""), (203, "ONE-TWO-THREE one two", 1, None), docs[70], docs[70],
             (None, shared, 1, ""), (204, text(60_000) + shared, 1, "")]
    return docs, items


@pytest.mark.parametrize("length", [10, 4])
def test_words_in_shared_windows_are_found(spark, tables, length):
    docs, items = tables
    rows = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), length=length).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows), key=str)
    assert got == expected(docs, items, length)
    assert 0 < sum(n_hit > 0 for _, _, n_hit, _ in got) < len(docs)


def test_empty_tables(spark, tables):
    docs, items = tables
    none = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS))
    assert {(r.n_hit, len(r["items"])) for r in none.collect()} == {(0, 0)} and none.count() == len(docs)
    assert benchmark_overlap(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).collect() == []
