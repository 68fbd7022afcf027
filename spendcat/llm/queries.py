"""Each operator over the corpus tables of a folder: (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.llm import (
    alignment, backoff, bpe, decontamination, passages, pii, quality_rules, resampling, secrets, simhash, subwords,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds at least half of a benchmark item, with the item and the share."""
    docs, benchmark = read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark")
    return decontamination.find_leaks(docs, benchmark)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus's own three-word statistics predict each document."""
    return backoff.score_documents(read(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential found in a document, by digest, with the forest's score."""
    model = secrets.train(secrets.example_findings(spark))
    found = secrets.find_secrets(read(spark, tables_dir, "documents"), model)
    return found.select("doc_id", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near copies."""
    found = simhash.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, radius=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def is_held_out(key: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, is never trained on."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> subwords.SubwordModel:
    labels = read(spark, tables_dir, "labels").where(~is_held_out())
    return subwords.fit_on_sample(docs, labels, "quality")


def documents_by_learned_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned quality score of every document; a score of 0.3 or more predicts good quality."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = subwords.score_texts(docs, quality_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, tokenizer_file()).drop("text")
    decoded = bpe.decode_ids(encoded, tokenizer_file())
    return decoded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the threshold table."""
    docs = quality_rules.apply_thresholds(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = [F.array_contains("failed_rules", t.name) for t in quality_rules.BASE_THRESHOLDS]
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0] | base[1]).alias("base_failed"), "kept", "failed_rules",
    )


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of personal data per document, with every span as kind:start:end."""
    docs = pii.find_personal_data(read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined("pii_spans").alias("spans"),
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in runs of 35 words that the corpus holds elsewhere too, with a
    digest of the words that are left."""
    docs = read(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cut = passages.cut_texts(docs, window=35)
    digests = cut.select("text_hash", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(digests, "text_hash").drop("text_hash")


def aligned_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how well the corpus supports their links."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_texts(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).drop("text")
    digest = F.when(F.col("token_groups") == "", "").otherwise(F.sha2("token_groups", 256))
    supported = alignment.with_link_support(aligned.withColumn("groups_sha256", digest).drop("token_groups"))
    return supported.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's, ranked among all."""
    return resampling.draw_like_target(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), percent=25)
