"""Removes word sequences that a corpus holds more than once, found by difference-cover anchors.

Hashing every window of every text would send one row per word through the cluster. Here a text is only
hashed at cover positions: places whose remainder modulo a period belongs to a difference cover. Any two
places can be moved on by the same number of words, less than the period, so that both are cover positions.
Two equal long windows therefore share an aligned anchor, a shorter window at a cover position. Only
windows around anchors that occur more than once are then extended to full length and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendcat.llm.decontamination import window_hashes
from spendcat.llm.texts import add_columns

PERIOD = 21
COVER = (0, 1, 4, 14, 16)  # every remainder modulo 21 is a difference of two of these


def word_codes() -> Callable[[str], np.ndarray]:
    """A function from a text to one 64-bit code per word; words end at ASCII white space only."""
    known: dict[bytes, int] = {}

    def codes(text: str) -> np.ndarray:
        words = text.encode().split()
        if len(known) > 1_000_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))

    return codes


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads what tells hashes apart over all bits, as signed integers."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


def cover_places(n: int) -> np.ndarray:
    """The cover positions below n."""
    return np.flatnonzero(np.isin(np.arange(n) % PERIOD, COVER))


def anchors(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions of a text and the hashes of the anchors that start there."""
    hashes = window_hashes(codes, window - PERIOD + 1)
    places = cover_places(len(hashes))
    return places, mixed(hashes[places])


def extended(codes: np.ndarray, shared: list[int], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all full windows that hold one of the anchors at `shared`, less than a period behind
    the window's start."""
    hashes = window_hashes(codes, window)
    starts = np.unique(np.subtract.outer(np.array(shared, np.int64), np.arange(PERIOD)))
    starts = starts[(starts >= 0) & (starts < len(hashes))]
    return starts, mixed(hashes[starts])


def without_windows(text: str, places: list[int] | None, copies: int, window: int) -> tuple[int, int, str]:
    """Words of a text, how many of them windows at `places` cover, and the others joined by spaces. In a text that
    occurs several times, every window is repeated."""
    words = text.encode().split()
    starts = range(len(words) - window + 1) if copies > 1 else places or []
    edges = np.zeros(len(words) + window + 1, np.int64)
    starts = np.unique(np.array(starts, np.int64))
    edges[starts] += 1
    edges[starts + window] -= 1
    covered = np.cumsum(edges)[: len(words)] > 0
    kept = [words[i] for i in np.flatnonzero(~covered)] if covered.any() else words
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def _repeated(texts: DataFrame, window: int, find: Callable) -> DataFrame:
    """(text_hash, places) of the places whose hash occurs anywhere else.

    `find` gives places and hashes for the words of a text and for its `places`, if `texts` has that column. What
    occurs twice among the texts that a task reads together is known to be repeated. Only the first of these
    travels under its hash, for others to find, so no task gets all the places of a very frequent hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes()
        for batch in batches:
            values = zip(*(batch.column(c).to_pylist() for c in ("text", "places") if c in batch.schema.names), strict=True)
            found = [find(codes(text), *places, window) for text, *places in values]
            if not found:
                continue
            place, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
            owner = np.repeat(batch.column("text_hash").to_numpy(), [len(p) for p, _ in found])
            _, first, at, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            known = count[at] > 1
            own = mixed(owner.view(np.uint64) + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            key = np.where(known & (first[at] != np.arange(len(at))), own, hashes)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key, owner, place.astype(np.int32), known)], names)

    names = ["key", "text_hash", "place", "known"]
    places = texts.mapInArrow(run, "key bigint, text_hash bigint, place int, known boolean")
    places = places.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("known OR n > 1")
    return places.groupBy("text_hash").agg(F.collect_list("place").alias("places"))


def cut_texts(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """(text_hash, n_words, n_removed, kept_text) of every distinct text; `text_hash` is its `xxhash64`.

    `kept_text` holds the words that no run of `window` words covers which starts anywhere else too, in the same
    text, in another or in a copy. All copies of a repeated run go, and runs are judged on the input, not on what
    is left. Words are separated by ASCII white space and compared as they are. Null and empty texts have no
    words. Runs are compared by 64-bit hashes."""
    if window < PERIOD:
        raise ValueError(f"window must have at least {PERIOD} words")
    whole = F.coalesce(F.col(text), F.lit(""))
    texts = docs.groupBy(F.xxhash64(whole).alias("text_hash")).agg(F.first(whole).alias("text"), F.count("*").alias("copies"))
    # Every step reads the same columns of `texts`, so Spark shuffles the texts once and reads the result again.
    near = texts.join(_repeated(texts, window, anchors), "text_hash")
    starts = _repeated(near, window, extended)
    joined = texts.join(starts, "text_hash", "left").select("text_hash", F.struct("text", "places", "copies").alias("text"))

    def cut() -> Callable[[list], list[tuple]]:
        return lambda values: [without_windows(**v, window=window) for v in values]

    added = "n_words bigint, n_removed bigint, kept_text string"
    return add_columns(joined.withColumnRenamed("text", "_"), "_", added, cut, keep_source=False)


def drop_repeated_passages(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Every row with `n_words`, `n_removed` and `kept_text`, as described for `cut_texts`. Other columns stay; those
    with the names of new ones are replaced. Repeated rows count as copies of each other."""
    cut = cut_texts(docs, window, text)
    docs = docs.select(*(f"`{c}`" for c in docs.columns if c not in cut.columns))
    return docs.withColumn("text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit("")))).join(cut, "text_hash").drop("text_hash")
