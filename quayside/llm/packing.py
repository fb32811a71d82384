"""Packing documents into training sequences beside lexically similar ones.

Documents are sorted by the smallest hashes of their token runs, so similar ones stand
near each other wherever they came from, and cut into shards of a bounded number.
Each shard keeps a BM25 inverted index of its whole documents.  A seed
opens a sequence and its best-scoring unused neighbours fill it; the last one
is cut where the sequence is full, and its rest is the next seed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.ngrams import mixed
from quayside.llm.tables import numbered, share_package

#: How the byte-level vocabulary parts text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Tokens in the runs by which documents are sorted; shorter ones are so common that they tell little.
RUN = 4
#: Strings that stand for one id of their own.
SPECIAL = {"<|endoftext|>": 50256}


@cache
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level encoding of a file with one base64 token and its id a line."""
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, Path(ranks_file).read_bytes().splitlines())}
    return tiktoken.Encoding(Path(ranks_file).stem, pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL)


class Bm25:
    """BM25 weights of every term in every text, by term."""

    def __init__(self, texts: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        lengths = np.array([len(text) for text in texts])
        ids = np.concatenate(texts)
        known = np.bincount(ids) > 0
        places = (np.cumsum(known) - 1)[ids]
        counts = np.zeros((int(known.sum()), len(texts)), np.float32)
        np.add.at(counts, (places, np.repeat(np.arange(len(texts)), lengths)), 1)
        holders = (counts > 0).sum(axis=1)
        rarity = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5)).astype(np.float32)
        whole = counts + (k1 * (1 - b + b * lengths / lengths.mean())).astype(np.float32)
        counts *= rarity[:, None] * np.float32(k1 + 1)
        counts /= whole
        self.weights = counts
        ends = np.cumsum(lengths)
        self.terms = [places[end - length:end] for end, length in zip(ends, lengths)]

    def neighbours(self, text: int) -> np.ndarray:
        """All texts, the most similar first."""
        return np.argsort(-self.weights[np.unique(self.terms[text])].sum(axis=0), kind="stable")


def similarity_keys(ids: np.ndarray) -> tuple[int, int]:
    """The smallest of two hashes over the document's runs of tokens.  Documents share one with a
    chance equal to the part of their runs that they share."""
    length = min(RUN, len(ids))
    runs = np.zeros(len(ids) - length + 1, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + len(runs)]
    hashes = mixed(runs)
    return int(hashes.min().view(np.int64)), int((hashes * np.uint64(0x9E3779B97F4A7C15)).min().view(np.int64))


def filled_windows(texts: list[np.ndarray], done: list[int], window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(text, start, length)`` of what follows the first ``done`` ids of each text; all but the last are full."""
    index, unused, start = Bm25(texts), np.ones(len(texts), bool), np.array(done, np.int64)
    seed = 0
    while True:
        pieces, space, rest = [], window, None
        for text in [seed, *index.neighbours(seed)]:
            if not unused[text]:
                continue
            length = min(space, len(texts[text]) - start[text])
            pieces.append((int(text), int(start[text]), int(length)))
            space -= length
            start[text] += length
            if start[text] < len(texts[text]):
                rest = text
            else:
                unused[text] = False
            if not space:
                break
        yield pieces
        if not unused.any():
            return
        seed = int(np.argmax(unused)) if rest is None else rest


def shard_sequences(ids: list[np.ndarray], window: int) -> list[list[tuple[int, int, int]]]:
    """The sequences of one shard: long documents fill some alone, their ends and all others share the rest."""
    whole = [len(x) - len(x) % window for x in ids]
    sequences = [[(k, start, window)] for k, end in enumerate(whole) for start in range(0, end, window)]
    open_ = [k for k, end in enumerate(whole) if end < len(ids[k])]
    if open_:
        for pieces in filled_windows([ids[k] for k in open_], [whole[k] for k in open_], window):
            sequences.append([(open_[text], start, length) for text, start, length in pieces])
    return sequences


def pack_documents(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                   window: int = 2048, end_id: int = 1, docs_per_shard: int = 512) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens and the closing ``end_id`` lie in exactly one piece
    each; ``start`` counts its tokens before the piece and ``offset`` those of the
    sequence.  ``ids`` holds little-endian unsigned 32-bit ids.  Every sequence
    has ``window`` tokens but for one shorter one per shard of at most
    ``docs_per_shard`` documents.  Null texts count as empty: a piece of the
    closing id alone.  Repeated rows are packed as often as they stand there.
    A string that names a special token becomes that token.

    ``ranks_file`` must be readable on every worker.
    """
    share_package(docs.sparkSession)
    columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(ranks_file)
        for frame in frames:
            width = 2 if max(encoding.n_vocab, end_id + 1) <= 1 << 16 else 4  # bytes of an id on its way
            ids = [np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype(f"<u{width}") for text in frame.pop("text")]
            frame["key"], frame["other_key"] = zip(*map(similarity_keys, ids)) if ids else ((), ())
            frame["width"], frame["ids"] = width, [x.tobytes() for x in ids]
            yield frame

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = 0
        for frame in frames:
            for first in range(0, len(frame), docs_per_shard):
                shard = frame.iloc[first:first + docs_per_shard]
                names, part = shard["doc_id"].to_numpy(), int(shard["part"].iloc[0])
                ids = [np.frombuffer(x, f"<u{width}").astype("<u4") for x, width in zip(shard["ids"], shard["width"])]
                rows = []
                for pieces in shard_sequences(ids, window):
                    offset = 0
                    for k, start, length in pieces:
                        rows.append((names[k], start, length, ids[k][start:start + length].tobytes(), len(ids[k]), (part << 32) + number, offset))
                        offset += length
                    number += 1
                yield pd.DataFrame(rows, columns=columns)

    # Ids travel as text: pandas would round long ones that stand beside nulls.
    texts = docs.select(F.col(id_column).cast("string").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    encoded = numbered(texts.mapInPandas(encode, "doc_id string, key long, other_key long, width int, ids binary"))
    order = ["key", "other_key", "row"]  # the row parts a large group of copies
    in_order = encoded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "width", "ids", F.spark_partition_id().alias("part"))
    packed = in_order.mapInPandas(
        pack, "doc_id string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_column].dataType))
