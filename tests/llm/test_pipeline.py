"""All stages in a row on a small made-up table with odd rows."""

import random
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from quayside.session import new_work_dir


def test_odd_rows_pass_all_stages(spark):
    draw = random.Random(8)
    good = [" ".join(f"word{draw.randrange(400)}" for _ in range(60)) for _ in range(60)]
    rows = [(k, text) for k, text in enumerate(good)] + [(100 + k, good[k]) for k in range(5)]
    rows += [(110 + k, good[k] + " changed") for k in range(5, 10)] + [(200, None), (201, ""), (202, " \n"), (None, good[20] + " x"), rows[30], rows[30]]
    folder = new_work_dir(spark, "tables")
    spark.createDataFrame([(doc_id, text, "en", draw.choice(["a", "b", None]), len(text or "")) for doc_id, text in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)] + [(None, None, None)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {piece.doc_id for piece in pieces} <= {doc_id for doc_id, _ in rows}
    for first, second in [(k, 100 + k) for k in range(5)] + [(k, 110 + k) for k in range(5, 10)]:  # of copies one stays
        assert len({piece.doc_id for piece in pieces} & {first, second}) <= 1
    held = defaultdict(list)
    for piece in pieces:
        assert len(np.frombuffer(piece.ids, "<u4")) == piece.length
        held[piece.sequence_id].append((piece.offset, piece.length))
    assert Counter(sum(length for _, length in parts) for parts in held.values())[2048] >= len(held) - 1
