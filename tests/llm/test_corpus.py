"""Mixing, packing, sharding, quality, URL rules, site lines and revisits on small made-up rows."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.mixing import mix_sources, mixed_documents, permuted, targets, words_taken
from quayside.llm.packing import pack_documents
from quayside.llm.quality import keep_good, resample_good
from quayside.llm.queries import byte_ranks
from quayside.llm.revisits import canonical_url, resolve_revisits
from quayside.llm.sharding import shard_documents
from quayside.llm.site_lines import drop_site_lines, html_text
from quayside.llm.url_filter import judge_urls

SCHEMA = "doc_id long, text string, source string, lang string, size int, row int"


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(1)
    rows = [(k, " ".join(f"w{draw.randrange(500)}" for _ in range(draw.randrange(1, 400))),
             draw.choice(["a", "b", "b", "b", "é", None]), "en", 1, 2) for k in range(300)]
    rows += [(300, None, "a", None, None, None), (301, "", "b", None, None, None), (302, " \n ", "empty", "en", 1, 1),
             (None, "no id <|endoftext|>  here\r\n\r\n ok", "a", "en", 1, 1), rows[5], rows[5],
             (303, "long " * 40_000, "b", "en", 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_shares_stop_at_the_most_a_source_gives():
    assert targets([100, 100, 100], [1, 2, 3], 3) == [50, 100, 150]
    given = targets([10, 1000, 0, 500], [3, 1, 2, 1], 3)
    assert given[0] == 30 and given[2] == 0 and sum(given) == pytest.approx(1510) and given[1] == given[3]
    assert targets([], [], 3) == [] and targets([0], [1], 3) == [0]


@pytest.mark.parametrize("count", [1, 2, 3, 100, 1025])
def test_permutation_holds_every_number_once(count):
    assert sorted(permuted(np.arange(count), count, 5)) == list(range(count))


def test_mix_meets_targets_and_caps(spark, documents):
    rows = words_taken(mix_sources(documents)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, words_taken(mix_sources(documents)).collect()))
    assert len(rows) == documents.count() and all(r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    for (size, target), words in taken.items():
        assert abs(words - target) <= 64 + 0.001 * target


def test_mixed_documents_hold_the_words_taken(spark, documents):
    mixed = mixed_documents(documents)
    assert mixed.schema == documents.schema
    words = defaultdict(int)
    for row in mixed.collect():
        words[row.doc_id] += len(row.text.split())
    taken = defaultdict(int)
    for row in words_taken(mix_sources(documents)).collect():
        taken[row.doc_id] += row.taken
    assert {k: v for k, v in taken.items() if v} == dict(words)


def test_the_mix_does_not_depend_on_partitions(spark, documents):
    def rows(docs):
        return Counter(map(tuple, words_taken(mix_sources(docs)).collect()))

    assert rows(documents.repartition(7)) == rows(documents.orderBy("text").coalesce(2))


def test_packed_ids_are_the_documents_tokens(spark, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(documents, byte_ranks(), docs_per_shard=100).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for row in documents.dropDuplicates(["doc_id"]).collect():
        if row.doc_id == 5:  # stands there three times
            continue
        ids = [i for start, part in sorted(by_document[row.doc_id]) for i in part]
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
    lengths = []
    for parts in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        lengths.append(ends[-1])
    assert max(lengths) == 2048 and sum(length < 2048 for length in lengths) <= 4


def test_a_similar_document_is_found_wherever_it_lies(spark):
    def text(seed):
        return random.Random(seed).choices([f"w{k}" for k in range(3000)], k=100)

    pairs = [(k, " ".join(text(k % 2000)[:90] + text(k + 9000)[:10])) for k in range(4000)]  # k and k + 2000 share nine tenths
    pieces = pack_documents(spark.createDataFrame(pairs, "doc_id long, text string"), byte_ranks(), window=800, docs_per_shard=100).collect()
    where = defaultdict(set)
    for piece in pieces:
        where[piece.doc_id].add(piece.sequence_id)
    assert np.mean([bool(where[k] & where[k + 2000]) for k in range(2000)]) > 0.5  # dealt at random: 0.02


def test_similar_documents_share_a_sequence(spark):
    rows = [(k, " ".join(random.Random(k).choices([f"{'red' if k % 2 else 'blue'}{w}" for w in range(50)], k=60))) for k in range(40)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), byte_ranks(), window=600).collect()
    kinds = defaultdict(Counter)
    for piece in pieces:
        kinds[piece.sequence_id][piece.doc_id % 2] += piece.length
    assert sum(max(kind.values()) for kind in kinds.values()) > 0.8 * sum(piece.length for piece in pieces)


def test_shards_are_even_and_numbered(spark, documents):
    documents = documents.where("doc_id is null or doc_id != 303")
    rows = shard_documents(documents, 6).collect()
    size, slots = Counter(), defaultdict(list)
    for row in rows:
        size[row.shard] += row.size
        slots[row.shard].append(row.slot)
    mean = sum(size.values()) / 6
    assert set(size) == set(range(6)) and all(abs(total - mean) < 0.15 * mean for total in size.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    by_bytes = shard_documents(documents, target_bytes=int(mean)).select("shard").distinct().count()
    assert by_bytes == 6 and shard_documents(documents.limit(0), 6).count() == 0


def test_equal_texts_share_a_shard(spark):
    draw = random.Random(6)
    texts = ["x" * 4000] + [f"{k} " * draw.randrange(1, 300) for k in range(400)]
    copies = [100] + [1 if k > 30 else draw.randrange(2, 40) for k in range(400)]
    rows = [(text, "en", "a") for text, n in zip(texts, copies) for _ in range(n)]
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string, source string")
    found = shard_documents(docs, 8).join(docs, "doc_id").select("shard", "text", "size").collect()
    shards, size = defaultdict(set), Counter()
    for row in found:
        shards[row.text].add(row.shard)
        size[row.shard] += row.size
    mean = sum(size.values()) / 8
    total = {text: n * (len(text) + 8) for text, n in zip(texts, copies)}
    assert all(len(shards[text]) == 1 for text in texts if total[text] <= mean)
    assert len(found) == len(rows) and all(abs(held - mean) < 0.1 * mean for held in size.values())


def test_quality_on_documents_not_labelled(spark):
    draw = random.Random(4)
    good = [" ".join(f"word{draw.randrange(300)}" for _ in range(80)) for _ in range(300)]
    bad = [" ".join(f"WORD{draw.randrange(300)}!!" for _ in range(80)) for _ in range(100)]
    rows = [(k, text) for k, text in enumerate([*good, *bad])]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, ""), (None, good[0])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(0, 400, 2)] + [(None, 1), (1, None)], "doc_id long, quality int")
    kept = {row.doc_id for row in resample_good(docs, labels).collect()}
    unseen = range(1, 400, 2)
    assert np.mean([(k in kept) == (k < 300) for k in unseen]) > 0.97 and {None, 1000, 1001} <= kept
    assert keep_good(docs, labels).schema == docs.schema
    assert resample_good(docs, labels.limit(0)).count() == docs.count() and resample_good(docs.limit(0), labels).count() == 0


def test_url_rules(spark):
    urls = {"http://EXAMPLE.net/en/x?q#f": ("example.net", "/en/x", "example.net/en/"), "https://a.b.net/": ("a.b.net", "/", "net/"),
            "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/"), "http://badexample.com/de/": ("badexample.com", "/de/", None),
            "http://x.net": ("x.net", "", None), "http://x.net?a=/": ("x.net", "", None), "no scheme": ("", "", None), None: ("", "", None),
            "http://x.org/fr": ("x.org", "/fr", None), "http://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/")}
    rules = spark.createDataFrame([("net/", "block"), ("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"),
                                   ("org/fr/", "block"), (None, "block")], "rule string, verdict string")
    pages = spark.createDataFrame([(k, url) for k, url in enumerate(urls)], "page_id long, url string")
    for blocks in (1, 4096):  # one block lets nearly everything through to the exact join
        found = judge_urls(pages, rules, blocks=blocks).orderBy("page_id").collect()
        assert [(r.host, r.path, r.rule) for r in found] == list(urls.values())
    assert {r.verdict for r in found if r.rule is None} == {"allow"}
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_lines_common_on_their_site_go(spark):
    pages = [(k, "a", f"menu\n  own {k} \n\nmenu\n" + ("rare" if k < 2 else "")) for k in range(10)]
    pages += [(10, "b", "menu\nfew pages"), (11, None, None), (12, None, "menu")]
    found = {r.page_id: (r.text, r.dropped) for r in drop_site_lines(spark.createDataFrame(pages, "page_id long, host string, text string")).collect()}
    assert found == {**{k: (f"own {k}" + ("\nrare" if k < 2 else ""), 2) for k in range(10)}, 10: ("menu\nfew pages", 0), 11: ("", 0), 12: ("menu", 0)}


def test_html_becomes_lines(spark):
    html = "<html><style>p{}</style><nav><li>A &amp;lt;</li></nav><!-- <p>x</p> --><p>b <b>c</b>\nd</p></html>"
    text = spark.createDataFrame([(html,)], "html string").select(html_text("html")).first()[0]
    assert [line.strip() for line in text.split("\n") if line.strip()] == ["A &lt;", "b c d"]


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2025, 3, 1)
    draw = random.Random(2)
    rows, expected = [], {}
    for url in ("http://a.com/x", "http://b.com/"):  # enough rows of one URL to span several tasks
        latest = None
        for k in range(400):
            record, date = f"{url}{k}", start + timedelta(minutes=k)
            if draw.random() < 0.1:
                latest = record
                rows.append((record, url, date, 200, {"etag": record, "content-length": "9", "expires": "1"}, f"body {record}"))
            else:
                tag = "another" if k % 7 == 0 else f"W/{latest}"
                rows.append((record, url + "#part", date, 304, {"etag": tag, "content-length": "0", "expires": "2"}, None))
                expected[record] = (latest, "missing" if latest is None else "changed" if k % 7 == 0 else "resolved")
    rows += [("n1", None, start, 304, None, None), ("n2", "http://a.com/x", None, 304, {}, None), rows[0], rows[0]]
    expected |= {"n1": (None, "missing"), "n2": (None, "missing")}
    records = spark.createDataFrame(rows, "record_id string, url string, date timestamp, status int, headers map<string,string>, payload string")
    found = resolve_revisits(records.repartition(7)).collect()
    assert {r.record_id: (r.response_id, r.outcome) for r in found} == expected
    for row in found:
        if row.outcome == "resolved":
            assert row.payload == f"body {row.response_id}" and row.headers["content-length"] == "9" and row.headers["expires"] == "2"
        else:
            assert row.payload is None


@pytest.mark.parametrize("url, expected", [
    ("HTTP://A.com:80?utm_source=x", "http://a.com/"), ("https://a.com:443/P?b=1&utm_medium=y&c=2#f", "https://a.com/P?b=1&c=2"),
    ("http://a.com/?utm_a=1&b=2", "http://a.com/?b=2"), ("mailto:x", "mailto:x"), (None, None)])
def test_canonical_urls(spark, url, expected):
    assert spark.createDataFrame([(url,)], "url string").select(canonical_url(F.col("url"))).first()[0] == expected
