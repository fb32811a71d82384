"""Prefix tries and repaired conversations against brute force; all turns are made up for the test."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import conversation_repair
from quayside.llm.conversation_repair import START, Search, Strings, finished, repair_conversations
from quayside.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node int, place int"


def frame(spark, turns):
    return spark.createDataFrame([(*turn, 1, 1) for turn in turns], SCHEMA)


def test_trie_totals(spark):
    draw = random.Random(2)
    turns = [(c, n, draw.choice("ua"), draw.choice(["", "x", "é"])) for c in range(60) for n in range(draw.randrange(9))]
    long = [(100, n, "u", f"{n}") for n in range(150)]  # three levels of bands
    turns += long + [(101, n, r, x if n < 140 else "other") for _, n, r, x in long] + [(102, None, None, None), (102, 7, "u", "0"), (None, 1, "u", "x")]
    trie = prefix_trie(frame(spark, turns), spark.createDataFrame([(500,), (3,)], "conv_id long"))

    said = defaultdict(list, {500: [], 3: []})
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0] or 0, t[1] is not None, t[1] or 0)):
        if conv is not None:
            said[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv, own in said.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
    below, leaves, saved = defaultdict(list), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[child] for child in below[node])
        if node:
            below[node[:-1]].append(node)
    expected = sorted(((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below[node]), leaves[node], saved[node])
                       for node, convs in members.items()), key=str)
    rows = trie.nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes").collect()
    assert sorted(map(tuple, rows), key=str) == expected
    ends = trie.ends.join(trie.nodes.select("node", "depth"), "node").select("conv_id", "depth").collect()
    assert {tuple(row) for row in ends} == {(conv, len(own)) for conv, own in said.items()}


def test_trie_of_nothing(spark):
    trie = prefix_trie(frame(spark, []))
    assert trie.nodes.collect() == [] and trie.ends.collect() == []


def test_strings_compare_as_text():
    draw = random.Random(3)
    strings, texts = Strings(), [""]
    for _ in range(400):
        parent = draw.randrange(max(0, len(texts) - 20), len(texts))
        letter = draw.choice("DIK")
        strings.add(parent, letter)
        texts.append(texts[parent] + letter)
    for a, b in itertools.product(draw.sample(range(401), 60), repeat=2):
        if texts[a] != texts[b]:
            assert strings.before(a, b) == (texts[a] < texts[b])
    strings.hash = [0] * len(texts)  # every hash clashes
    for a, b in itertools.product(draw.sample(range(401), 40), repeat=2):
        if texts[a] != texts[b]:
            assert strings.before(a, b) == (texts[a] < texts[b])


def cheapest(turns):
    """The least of all edit strings; ``turns``: role letter, must go, truncated."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        for edits in itertools.product("KRD", repeat=len(turns)):
            roles, cost, string = [], 0, ""
            for k, count in enumerate(inserts):
                roles += ["?"] * count
                cost += 3 * count
                string += "I" * count
                if k < len(turns):
                    role, must_go, truncated = turns[k]
                    string += edits[k]
                    cost += 4 if edits[k] == "D" else 3 * (edits[k] == "R") + 3 * truncated + 1000 * must_go
                    roles += {"K": [role], "R": ["?"], "D": []}[edits[k]]
            start = roles[:1] == ["s"]
            rest = roles[start:]
            if len(rest) % 2 == 0 and (rest or not start) and all(role in ("?", "ua"[k % 2]) for k, role in enumerate(rest)):
                best = min(best or (cost, string), (cost, string))
    return best


@pytest.mark.parametrize("most_nodes", [100_000, 5])
def test_search_finds_the_least_of_the_cheapest(monkeypatch, most_nodes):
    monkeypatch.setattr(conversation_repair, "MOST_NODES", most_nodes)
    draw = random.Random(4)
    for _ in range(60):
        turns = [(draw.choice("suuaa "), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randrange(5))]
        search = Search(START)
        for turn in turns:
            search.feed(*turn)
        assert finished(search.results()) == cheapest(turns), turns


def test_repaired_turns_and_report(spark):
    turns = [(1, 0, "system", "Hi."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "So. \n"),
             (2, 0, "assistant", "cut"), (3, None, None, None), (3, 4, "user", "\t"), (4, 0, "user", "a."), (4, 1, "user", "b."),
             (None, 0, "user", "x.")]
    report, repaired = repair_conversations(frame(spark, turns))
    assert {tuple(row) for row in report.collect()} == {
        (1, 2, 0, 1, 0, 1, 4, "KKDK"), (2, 0, 0, 0, 1, 0, 4, "D"), (3, 0, 2, 0, 0, 1, 8, "DD"), (4, 0, 0, 0, 0, 1, 3, "KR")}
    assert sorted(map(tuple, repaired.select("conv_id", "place", "role", "text", "edit").collect())) == [
        (1, 0, "system", "Hi.", "K"), (1, 1, "user", "Why?", "K"), (1, 2, "assistant", "So. \n", "K"),
        (4, 0, "user", "a.", "K"), (4, 1, "assistant", "b.", "R")]
    report, repaired = repair_conversations(frame(spark, []))
    assert report.collect() == [] and repaired.collect() == []


def test_a_conversation_over_many_tasks_is_repaired_as_one(spark):
    draw = random.Random(5)
    turns = [(7, n, draw.choice(["user", "user", "assistant"]), f"{n}{draw.choice(['.', ''])}") for n in range(3000)]
    turns += [(c, n, "user", f"{n}.") for c in range(100, 140) for n in range(3)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report, repaired = repair_conversations(frame(spark, turns).repartition(16))
        row = report.where("conv_id = 7").first()
        texts = repaired.where("conv_id = 7").orderBy("place").select("role", "text", "edit").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    search = Search(START)
    for _, _, role, text in turns[:3000]:
        search.feed(role[0], False, not text.endswith("."))
    assert (row.cost, row.edits) == finished(search.results())
    assert [r.role for r in texts] == ["user", "assistant"] * (len(texts) // 2)
    assert [r.text for r in texts if r.edit != "I"] == [t[3] for t, e in zip(turns, row.edits.replace("I", "")) if e != "D"]
    assert report.where(F.col("conv_id") >= 100).select("edits").distinct().count() == 1
