"""Exact and near duplicates against brute force on small made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import chunk_dedup
from quayside.llm.chunk_dedup import drop_exact_duplicates, exact_duplicates
from quayside.llm.graph import components
from quayside.llm.ngram_join import drop_near_duplicates, near_duplicates
from quayside.llm.ngrams import bands_for
from quayside.llm.vector_dedup import near_duplicate_vectors, passes_for

SCHEMA = "doc_id long, text string, key string, row int"  # two names that the operators use themselves


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def documents():
    long = " ".join(words(1, 60_000))
    texts = [None, "", " \t\n", "one", "one", "o n e", "one  ", "two words", long, long + "\n", long[:-1] + "z"]
    base = words(2, 120)
    for change in range(12):  # copies with one to twelve changed words
        copy = list(base)
        for k in range(change):
            copy[k * 9] = f"new{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(seed, 80)) for seed in range(3, 20)]
    return [(k, text, "k", 1) for k, text in enumerate(texts)] + [(None, "one", None, None), (3, "one", "k", 1)]


def test_equal_texts_form_groups_and_the_longest_stays(spark, documents):
    rows = exact_duplicates(spark.createDataFrame(documents, SCHEMA)).collect()
    assert len(rows) == len(documents)
    groups = {}
    for doc_id, text, *_ in documents:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = {hashlib.sha256(text.encode()).hexdigest(): (min(group)[2], len(group)) for text, group in groups.items()}
    assert {(r.text_sha256, r.keep_id, r.group_size) for r in rows} == {(k, *v) for k, v in expected.items()}
    assert sorted(r.text_sha256 for r in rows if r.kept) == sorted(expected)


def test_clashing_chunk_identifiers_change_nothing(spark, documents, monkeypatch):
    docs = spark.createDataFrame(documents, SCHEMA)
    expected = exact_duplicates(docs).drop("key").collect()
    monkeypatch.setattr(chunk_dedup, "clashing_identifiers", lambda texts: texts.select(
        F.explode(chunk_dedup.chunks(F.col("text"))).alias("chunk")).select(F.xxhash64("chunk").alias("chunk_id")).distinct())
    assert sorted(map(repr, exact_duplicates(docs).drop("key").collect())) == sorted(map(repr, expected))


def test_dropping_duplicates_keeps_all_columns(spark, documents):
    docs = spark.createDataFrame(documents, SCHEMA)
    exact, near = drop_exact_duplicates(docs), drop_near_duplicates(docs)
    assert exact.schema == docs.schema and near.schema == docs.schema
    assert exact.count() == exact_duplicates(docs).where("kept").count()
    assert near.count() == near_duplicates(docs).where("kept").count()


def shingles(text):
    words = (text or "").split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, documents):
    documents = [d for d in documents if d[0] is not None][:-1]
    sets = {doc_id: shingles(text) for doc_id, text, *_ in documents}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    classes = roots(sets, links)
    rows = near_duplicates(spark.createDataFrame(documents, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {
        d: (classes[d], sum(d in link for link in links)) for d in sets}
    assert {r.doc_id for r in rows if r.kept} == set(classes.values())


def test_a_group_larger_than_a_block_loses_no_link(spark):
    base = words(5, 300)
    rows = [(k, " ".join(base[:k % 290] + [f"own{k}"] + base[k % 290 + 1:])) for k in range(600)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 599)}


def test_bands_reach_the_recall():
    for threshold, recall in ((0.5, 0.9), (0.8, 0.9995), (0.95, 0.99)):
        bands, rows = bands_for(threshold, recall)
        assert 1 - (1 - threshold ** rows) ** bands >= recall and bands * rows <= 128


def test_components_of_a_chain_and_a_hub(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_passes_grow_with_the_vectors():
    assert passes_for(0, 128, 0.93, 0.9999) == passes_for(1000, 128, 0.93, 0.9999) == 16
    few, many = passes_for(10**6, 128, 0.93, 0.9999), passes_for(10**9, 128, 0.93, 0.9999)
    assert 16 < few < many < 1000


def test_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((8, 16))
    vectors = np.concatenate([c + draw.standard_normal((40, 16)) * s for c, s in zip(centres, np.linspace(0.05, 0.6, 8))])
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [], 1), (1002, [0.0] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, [None] + [1.0] * 15, 1),
             (1005, vectors[0].tolist(), None), (1006, (vectors[0] * 1e200).tolist(), 0), (1007, [1.0, 2.0], 1), (1008, [2.0, 4.0], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    unit = np.concatenate([unit, unit[:1]])
    labels, ids = np.append(np.arange(320) % 2, 0), [*range(320), 1006]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :]) & ~np.eye(321, dtype=bool)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(linked)))] + [(1007, 1008)]
    classes = roots([r[0] for r in rows], links)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        k: (sum(k in link for link in links), classes[k], classes[k] == k) for k, *_ in rows}


@pytest.mark.parametrize("operator, schema", [
    (exact_duplicates, "doc_id long, text string"), (near_duplicates, "doc_id long, text string"),
    (near_duplicate_vectors, "vec_id long, embedding array<float>, label int")])
def test_empty_tables_give_no_rows(spark, operator, schema):
    assert operator(spark.createDataFrame([], schema)).collect() == []
