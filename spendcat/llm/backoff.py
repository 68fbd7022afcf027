"""Stupid-backoff language-model scores of documents under n-gram counts of the whole corpus.

A word scores the share of its two-word context that it follows, if those three words occur more than once
in the corpus. Otherwise it scores 0.4 times the same for one word of context, and then for none.

All n-grams of the corpus are counted in tables that Spark partitions by hash. From the counts, every pair of
words gets the log score of its second word. Every repeated triple gets what a word gains by the longer context.
A document's score is then a plain sum: its pairs and triples are joined to those weights and added up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISCOUNT = 0.4
SPACE = r"[\x20\x09-\x0D]+"
NO_WORD = 0  # stands before the first word of a text


def word_triples(texts: DataFrame) -> DataFrame:
    """(text_id, copies, a, b, c) for every word c of the texts, with the two words before it; words as hashes."""
    words = F.array_remove(F.split("text", SPACE, -1), "")
    coded = texts.select("text_id", "copies", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    before = lambda place, n: F.coalesce(F.get("words", place - n), F.lit(NO_WORD).cast("long"))
    triples = F.transform(
        "words", lambda word, i: F.struct(before(i, 2).alias("a"), before(i, 1).alias("b"), word.alias("c"))
    )
    return coded.select("text_id", "copies", F.inline(triples))


def ngram_weights(triples: DataFrame, total: int) -> DataFrame:
    """(gram, weight, words) by the hash of each pair and of each repeated triple; `words` is 1 for a pair."""
    three = triples.groupBy("a", "b", "c").agg(F.sum("copies").alias("n"))
    two = three.groupBy("b", "c").agg(F.sum("n").alias("n"))
    one = two.groupBy("c").agg(F.sum("n").alias("n"))

    context = one.select(F.col("c").alias("b"), F.col("n").alias("n_context"))
    alone = F.log(F.col("n_alone") / total)
    pairs = two.join(one.withColumnRenamed("n", "n_alone"), "c").join(context, "b", "left")
    pair_score = (
        F.when(F.col("b") == NO_WORD, alone)
        .when(F.col("n") > 1, F.log(F.col("n") / F.col("n_context")))
        .otherwise(alone + log(DISCOUNT))
    )
    pairs = pairs.select("b", "c", pair_score.alias("score"))

    context = two.select(F.col("b").alias("a"), F.col("c").alias("b"), F.col("n").alias("n_context"))
    repeated = three.where("n > 1").join(context, ["a", "b"]).join(pairs, ["b", "c"])
    gain = F.log(F.col("n") / F.col("n_context")) - F.col("score") - log(DISCOUNT)
    return pairs.select(F.xxhash64("b", "c").alias("gram"), F.col("score").alias("weight"), F.lit(1).alias("words")).union(
        repeated.select(F.xxhash64("a", "b", "c"), gain, F.lit(0))
    )


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(`key`, n_words, log_score, mean_log_score) of every row. A text without words, or a null one, has a sum of
    zero and no mean. Repeated rows are counted like any others; equal texts are scored once. Words and n-grams
    are compared by 64-bit hashes."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.size(F.array_remove(F.split("text", SPACE, -1), "")))).first()[0]
    texts = rows.groupBy(F.xxhash64("text").alias("text_id")).agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    triples = word_triples(texts)
    longer = F.when(F.col("a") != NO_WORD, F.xxhash64("a", "b", "c"))
    grams = triples.select("text_id", F.explode(F.array(F.xxhash64("b", "c"), longer)).alias("gram"))
    sums = grams.join(ngram_weights(triples, total or 1), "gram").groupBy("text_id")
    sums = sums.agg(F.sum("words").alias("n_words"), F.sum("weight").alias("weight"))

    scored = rows.select("key", F.xxhash64("text").alias("text_id")).join(sums, "text_id", "left")
    n_words = F.coalesce("n_words", F.lit(0).cast("long"))
    # Every word with two words before it that no repeated triple ends in has backed off once more.
    score = F.coalesce(F.col("weight") + log(DISCOUNT) * F.greatest(n_words - 2, F.lit(0)), F.lit(0.0))
    scored = scored.select(F.col("key").alias(key), n_words.alias("n_words"), score.alias("log_score"))
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
