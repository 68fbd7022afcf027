"""Benchmark passages in training texts, found by greedy string tiling.

A text that shares a run of words with a benchmark item is compared with it: the longest run that both
have is marked in both, then the longest run among what is left, and so on. The marked share of the item
is its coverage. It stays high when the passage was cut up and put back in another order, which a search
for the whole passage or for one long run would miss.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendcat.llm.texts import add_columns

WORD = re.compile(r"[^\W_]+")
BLOCK_CHARS = 16_000_000
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit integers
INVERSE = pow(BASE, -1, 1 << 64)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of `length` word codes, as 64-bit integers with overflow."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _powers(BASE, len(codes) - 1))])
    return (sums[length:] - sums[:n]) * _powers(INVERSE, n - 1)


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """(start in text, start in item, length) of the longest runs of codes that both have and that do not
    overlap in either, down to `least` codes. Code 0 in the text matches nothing."""
    text, item, tiles, longest = text.copy(), item.copy(), [], min(len(text), len(item))

    def common(n: int) -> np.ndarray:
        return np.intersect1d(window_hashes(text, n), window_hashes(item, n))

    while longest >= least:
        low, high = least - 1, longest  # a common run of some length holds one of every smaller length
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(common(middle)) else (low, middle - 1)
        longest = low
        if longest < least:
            break
        starts, shared = defaultdict(list), common(longest)
        for at in np.flatnonzero(np.isin(hashes := window_hashes(item, longest), shared)):
            starts[hashes[at]].append(at)
        for at in np.flatnonzero(np.isin(hashes := window_hashes(text, longest), shared)):
            run = text[at : at + longest]
            for start in starts[hashes[at]]:
                if run[0] and run[-1] and np.array_equal(run, item[start : start + longest]):
                    tiles.append((int(at), int(start), longest))
                    text[at : at + longest] = 0
                    item[start : start + longest] = 1
                    break
    return tiles


class Items:
    """A block of benchmark items, with the hash of every run of `least` words they hold."""

    def __init__(self, items: list[tuple[object, str | None]], least: int):
        words = [(key, words_of(text)) for key, text in items]
        self.least, kept = least, [(key, w) for key, w in words if len(w) >= least]
        self.keys = [key for key, _ in kept]
        self.place = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in kept for w in ws), 1)}
        self.code = np.array([0, *(xxh64_intdigest(w) | 2 for w in self.place)], np.uint64)
        self.codes = [self.code[[self.place[w] for w in ws]] for _, ws in kept]
        seeds = [window_hashes(c, least) for c in self.codes]
        owner = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
        seeds = np.concatenate([*seeds, np.zeros(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]

    def coverage(self, text: str | None, threshold: float) -> list[dict]:
        """Items of which the text holds at least the share `threshold`."""
        get = self.place.get
        places = np.array([get(w, 0) for w in words_of(text)], np.int64)
        known = np.concatenate([np.zeros(1, np.int64), np.cumsum(places != 0)])
        at = np.flatnonzero(known[self.least :] - known[: -self.least] == self.least)
        if not len(at):
            return []
        codes = self.code[places]
        hashes = window_hashes(codes, self.least)[at]
        first, last = (np.searchsorted(self.seeds, hashes, side) for side in ("left", "right"))
        at, first, width = at[last > first], first[last > first], (last - first)[last > first]
        owners = self.owner[np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())]
        starts, found = np.repeat(at, width), []
        for item in np.unique(owners):
            # Only words in shared runs can be tiled; what lies between them shrinks to one unknown word.
            shared = np.zeros(len(codes) + 1, np.int64)
            own = np.unique(starts[owners == item])
            shared[own] += 1
            np.subtract.at(shared, own + self.least, 1)
            inside = np.cumsum(shared)[:-1] > 0
            keep = inside | np.concatenate([[False], inside[:-1]])
            tiles = greedy_tiles(np.where(inside, codes, 0)[keep].astype(np.uint64), self.codes[item], self.least)
            share = sum(length for *_, length in tiles) / len(self.codes[item])
            if share >= threshold:
                found.append({"item": self.keys[item], "coverage": share, "n_tiles": len(tiles)})
        return found


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    least_words: int = 5,
    threshold: float = 0.5,
) -> DataFrame:
    """Adds `leaks`: (item, coverage, n_tiles) for every benchmark item of which the text holds at least the
    share `threshold` in runs of `least_words` words or more.

    The benchmark goes to the tasks in blocks of about 16 million characters, each of which meets every text.
    Case and punctuation do not count. Null or empty texts match nothing, and items with fewer than
    `least_words` words are left out, since any text could hold them by chance."""
    items = benchmark.select(F.col(item_key).alias("key"), F.col(item_text).alias("text")).dropna().distinct()
    blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS) or 1
    leak = f"array<struct<item:{benchmark.schema[item_key].dataType.simpleString()},coverage:double,n_tiles:int>>"

    def search(block: Items) -> Callable:
        return lambda: lambda texts: [(block.coverage(t, threshold),) for t in texts]

    names = [f"_leaks{i}" for i in range(blocks)]
    for i, name in enumerate(names):
        block = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == i).collect()
        docs = add_columns(docs, text, f"{name} {leak}", search(Items([tuple(r) for r in block], least_words)))
    return docs.withColumn("leaks", F.flatten(F.array(*names))).drop(*names)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row (`key`, item, coverage, n_tiles) for every leaked item of every text; `how` as in `mark_leaks`."""
    marked = mark_leaks(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), benchmark, "text", **how)
    return marked.select(F.col("key").alias(key), F.inline("leaks"))
