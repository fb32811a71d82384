"""Hashed word n-gram sets and their MinHash signatures, for use inside tasks."""

from __future__ import annotations

import math

import numpy as np
import xxhash

MASK = (1 << 64) - 1


class WordHashes(dict):
    """64-bit hashes of the words met so far; starts afresh at ``limit`` words."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``n`` words.  A text of
    fewer words is one run; a text without words has none."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + values[k:len(words) - n + 1 + k]
    return np.unique(mixed(runs))


def bands_for(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """``(bands, rows)``: the most rows a band, and so the fewest false
    candidates, with which pairs at ``threshold`` meet with chance ``recall``."""
    best = None
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"recall {recall} at {threshold} needs more than {most_hashes} hashes")
    return best


class MinHash:
    """Band hashes of an n-gram set."""

    def __init__(self, bands: int, rows: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = draw.integers(0, MASK, bands * rows, np.uint64, endpoint=True) | np.uint64(1)
        self.offsets = draw.integers(0, MASK, bands * rows, np.uint64, endpoint=True)

    def __call__(self, members: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), MASK, np.uint64)
        for start in range(0, len(members), 8192):
            part = members[start:start + 8192]
            lowest = np.minimum(lowest, (self.factors[:, None] * part + self.offsets[:, None]).min(axis=1))
        bands = np.zeros(self.bands, np.uint64)
        for column in lowest.reshape(self.bands, self.rows).T:
            bands = mixed(bands * np.uint64(31) + column)
        return bands.view(np.int64)
