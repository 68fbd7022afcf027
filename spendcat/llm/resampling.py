"""Draws documents that resemble a target, by importance weights of hashed words and word pairs.

Words and pairs of words are hashed into buckets. A document's weight is the mean log ratio of how often
its buckets occur in the target and in the corpus. With random noise of the right shape added, the highest
scores are a sample without replacement in proportion to the weights.

Texts are scanned with an Aho-Corasick automaton of their distinct words, each between delimiters, which
returns the checksum and length of every word it meets. The checksum of a pair follows from those of its two
words, without putting the pair together.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcat.llm.texts import add_columns
from spendcat.sources.tables import work_dir

BUCKETS = 10_000
NOISE_SEED = 7
# Lower-cases A-Z and turns every other ASCII character that is neither letter nor digit into a space.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def _zeros_table(matrix: np.ndarray) -> np.ndarray:
    """For each byte of a checksum, what its 256 values turn into under a linear map given by its 32 columns."""
    bits = np.arange(256)[:, None] >> np.arange(8) & 1
    columns = matrix.reshape(4, 1, 8)
    return np.bitwise_xor.reduce(np.where(bits, columns, 0).astype(np.uint32), axis=2)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    out = table[0][crc & 255]
    for i in (1, 2, 3):
        out = out ^ table[i][crc >> np.uint32(8 * i) & 255]
    return out


@cache
def _behind_zeros(power: int) -> np.ndarray:
    """The map of a checksum register over 2**power zero bytes."""
    if power:
        half = _behind_zeros(power - 1)
        return _zeros_table(_apply(half, _apply(half, np.uint32(1) << np.arange(32, dtype=np.uint32))))
    # zlib's checksum inverts its register before and after; without that, one zero byte is a linear map.
    step = [zlib.crc32(b"\0", bit ^ 0xFFFFFFFF) ^ 0xFFFFFFFF for bit in (1 << i for i in range(32))]
    return _zeros_table(np.array(step, np.uint32))


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from their own and the length of the second."""
    power, first, length = 0, first.copy(), length.copy()
    while length.any():
        odd = np.flatnonzero(length & 1)
        first[odd] = _apply(_behind_zeros(power), first[odd])
        length >>= 1
        power += 1
    return first ^ second


def dictionary(texts: list[str]) -> ahocorasick.Automaton:
    """Finds every distinct word of the texts between two spaces; its payload is the length above the checksum."""
    found = ahocorasick.Automaton()
    for word in {w for t in texts for w in t.split(" ")} - {""}:
        data = word.encode("latin-1")
        found.add_word(f" {word} ", len(data) << 32 | zlib.crc32(data))
    found.make_automaton()
    return found


def feature_buckets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words of each text, and the buckets of its words and of its pairs of neighbouring words."""
    plain = [f" {(t or '').encode().translate(PLAIN).decode('latin-1')} " for t in texts]
    words = dictionary(plain)
    for text in plain:
        payloads = np.fromiter((p for _, p in words.iter(text)), np.int64) if len(words) else np.zeros(0, np.int64)
        crc, length = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
        space = np.full(max(len(crc) - 1, 0), zlib.crc32(b" "), np.uint32)
        behind = joined_crc(space, crc[1:], length[1:])
        pairs = joined_crc(crc[:-1], behind, length[1:] + 1)
        yield len(crc), (np.concatenate([crc, pairs]) % BUCKETS).astype("<u2")


def with_buckets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Puts `n_words` and `buckets`, unsigned 16-bit little-endian integers, in the place of the text."""

    def make() -> Callable[[list], list[tuple]]:
        return lambda texts: [(n, buckets.tobytes()) for n, buckets in feature_buckets(texts)]

    return add_columns(docs, text, "n_words bigint, buckets binary", make, keep_source=False)


def bucket_counts(hashed: DataFrame) -> DataFrame:
    """(bucket, n) over all rows: each task adds up its own and returns at most one row per bucket."""

    def count(batches: Iterator) -> Iterator:
        import pyarrow as pa

        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_py(), "<u2"), minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    return hashed.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target, rounded down. Every bucket
    counts once more than it occurs. The two tables of counts have one row per bucket at most."""
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for counts, table in ((s, corpus), (t, target)):
        for bucket, n in table.collect():
            counts[bucket] = n
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def draw_like_target(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(`key`, n_features, weight, score, rank) of every row; `rank` counts from 1 for the rows drawn, `percent` in a
    hundred of those with `least_words` words or more, and is null for the others.

    `weight` is the mean gain of a text's features, zero for null texts and those without words. `score` adds
    noise that only depends on the key; a null key counts as an empty one. Ties go to the smaller key, then to
    the text with the smaller hash; of equal rows any comes first. An empty target makes frequent features weigh
    less. Hashed texts are written to the folder of `spark.checkpoint.dir`, as they are needed twice."""
    spark = docs.sparkSession
    folder = work_dir(spark, "hashed_texts")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    with_buckets(rows).write.parquet(folder)
    hashed = spark.read.parquet(folder)
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(with_buckets(target.select(F.col(text).alias("text")))))

    def make() -> Callable[[list], list[tuple]]:
        def weigh(packed: bytes) -> tuple[int, int]:
            buckets = np.frombuffer(packed, "<u2")
            return len(buckets), int(gains[buckets].sum()) // max(len(buckets), 1)

        return lambda values: [weigh(v) for v in values]

    digest = F.sha2(F.concat(F.lit(f"{NOISE_SEED}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    weighed = add_columns(hashed, "buckets", "n_features bigint, weight bigint", make, keep_source=False)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select("key", "tie", "n_features", "weight", score.alias("score"), (F.col("n_words") >= least_words).alias("able"))
    return _ranked(scored.checkpoint(), percent).withColumnRenamed("key", key)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Ranks rows within their score, behind all rows with higher scores. Scores are whole numbers within some tens
    of thousands, so the table of how many rows have each of them stays small."""
    levels = scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    above = levels.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above"))
    drawn = scored.where("able").count() * percent // 100
    within = F.row_number().over(Window.partitionBy("score", "able").orderBy("key", "tie"))
    place = F.when(F.col("able"), F.col("above") + F.col("within"))
    joined = scored.withColumn("within", within).join(above, "score", "left")
    return joined.select("key", "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))
