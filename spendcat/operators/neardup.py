"""Near-duplicate texts by MinHash signatures and banded candidate joins.

A text is the set of its 3-word shingles. Exact copies are first collapsed
to one representative text, so a text repeated many times costs one
signature. Each distinct text gets ``bands * rows`` MinHash values; texts
that agree on all values of any band become candidates, unless a bound on
their similarity rules them out. Every candidate pair is then scored with
the exact Jaccard index. With 5 bands of 4 rows a pair at similarity 0.9 is
a candidate with probability 0.995. Texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcat.schema import DESCRIPTION, KEY

WHITESPACE = r"(?U)\s+"


def words(col: str = DESCRIPTION):
    """Upper-cased words split on any run of white space; no empty words."""
    stripped = F.regexp_replace(F.upper(F.col(col)), r"(?U)^\s+|\s+$", "")
    return F.when(stripped != "", F.split(stripped, WHITESPACE)).otherwise(F.array().cast("array<string>"))


def shingles(word_array, size: int = 3):
    """Distinct runs of ``size`` consecutive words, joined by one space."""
    n = F.size(word_array)
    starts = F.sequence(F.lit(1), F.greatest(n - size + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(word_array, i, size), " "))
    return F.array_distinct(grams)


def _seeded_hash(seed: int):
    def h(s):
        return F.xxhash64(s, F.lit(seed))

    return h


def signature(shingle_array, n_hashes: int):
    """MinHash values: for each seed, the least 64-bit hash over the shingles."""
    return F.array(*[F.array_min(F.transform(shingle_array, _seeded_hash(j))) for j in range(n_hashes)])


def shingle_bits(shingle_array):
    """64 bits; each shingle sets the one that its hash picks."""
    one = F.lit(1).cast("long")

    def add(bits, shingle):
        return bits.bitwiseOR(F.call_function("shiftleft", one, F.pmod(F.xxhash64(shingle), F.lit(64)).cast("int")))

    return F.aggregate(shingle_array, F.lit(0).cast("long"), add)


def greatest_similarity(a: str, b: str):
    """No less than the Jaccard index of two sets of ``size`` shingles with these ``bits``.

    A bit that only one set has comes from at least one shingle that the other lacks.
    """

    def most_shared(x: str, y: str):
        return F.col(f"{x}.size") - F.bit_count(F.col(f"{x}.bits").bitwiseAND(F.bitwise_not(F.col(f"{y}.bits"))))

    shared = F.least(most_shared(a, b), most_shared(b, a))
    return shared / (F.col(f"{a}.size") + F.col(f"{b}.size") - shared)


def near_duplicate_pairs(
    rows: DataFrame, min_words: int = 5, min_similarity: float = 0.7, bands: int = 5, rows_per_band: int = 4
) -> DataFrame:
    """Pairs ``key_a < key_b`` whose texts' shingle sets have Jaccard index >= ``min_similarity``."""
    texts = rows.select(KEY, words().alias("_w")).filter(F.col(KEY).isNotNull() & (F.size("_w") >= min_words))
    texts = texts.select(KEY, F.array_join("_w", " ").alias("_text")).withColumn("_id", F.xxhash64("_text"))
    distinct = texts.groupBy("_id").agg(F.first("_text").alias("_text"))

    split = distinct.select("_id", F.split("_text", " ").alias("_w"))
    signed = split.select("_id", shingles(F.col("_w")).alias("_sh")).select(
        "_id", F.size("_sh").alias("size"), shingle_bits(F.col("_sh")).alias("bits"),
        signature(F.col("_sh"), bands * rows_per_band).alias("_sig"),
    )
    buckets = F.array(*[F.xxhash64(F.lit(b), F.slice("_sig", b * rows_per_band + 1, rows_per_band)) for b in range(bands)])
    banded = signed.select("_id", "size", "bits", F.explode(buckets).alias("bucket"))
    # Most texts of a bucket share few shingles. Their pairs are dropped inside the join, as their number can grow
    # with the square of the texts.
    may_be_near = (F.col("a._id") < F.col("b._id")) & (greatest_similarity("a", "b") >= min_similarity)
    candidates = (
        banded.alias("a").join(banded.alias("b"), F.col("a.bucket") == F.col("b.bucket")).filter(may_be_near)
        .select(F.col("a._id").alias("id_a"), F.col("b._id").alias("id_b")).distinct()
    )
    text_a, text_b = (distinct.select(F.col("_id").alias(f"id_{x}"), F.col("_text").alias(f"text_{x}")) for x in "ab")
    sets = (
        candidates.join(text_a, "id_a").join(text_b, "id_b")
        .select("id_a", "id_b", *[F.split(f"text_{x}", " ").alias(f"w_{x}") for x in "ab"])
        .select("id_a", "id_b", *[shingles(F.col(f"w_{x}")).alias(f"sh_{x}") for x in "ab"])
    )
    similarity = F.size(F.array_intersect("sh_a", "sh_b")) / F.size(F.array_union("sh_a", "sh_b"))
    scored = sets.select("id_a", "id_b", similarity.alias("similarity")).filter(F.col("similarity") >= min_similarity)

    # Texts that are exact copies pair with similarity 1.
    same = texts.select("_id", KEY)
    copies = (
        same.alias("a").join(same.alias("b"), "_id")
        .filter(F.col(f"a.{KEY}") < F.col(f"b.{KEY}"))
        .select(F.col(f"a.{KEY}").alias("key_a"), F.col(f"b.{KEY}").alias("key_b"), F.lit(1.0).alias("similarity"))
    )
    ka, kb = (same.select(F.col("_id").alias(f"id_{x}"), F.col(KEY).alias(f"_k{x}")) for x in "ab")
    expanded = scored.join(ka, "id_a").join(kb, "id_b").filter(F.col("_ka") != F.col("_kb"))
    near = expanded.select(
        F.least("_ka", "_kb").alias("key_a"), F.greatest("_ka", "_kb").alias("key_b"), "similarity"
    )
    pairs = near.unionByName(copies)
    return pairs.groupBy("key_a", "key_b").agg(F.max("similarity").alias("similarity"))
