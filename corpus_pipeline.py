"""From crawled documents to token ids: each stage is written as Parquet and read again by the next."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.llm import bpe, decontamination, queries, secrets, simhash, subwords


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the learned classifier scores under 0.3."""
    scored = subwords.score_texts(docs, queries.quality_model(spark, docs, tables_dir), score="_score")
    return scored.where("_score >= 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the first row of each group of near copies.

    Rows are told apart by their place in the files, as different texts can share a doc_id. `docs` must
    therefore come straight from files, which return the same places on every read."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(numbered, key="_row", shingle_words=4, radius=4)
    return numbered.join(groups.where("_row != component_id").select("_row"), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold at least half of a benchmark item."""
    marked = decontamination.mark_leaks(docs, queries.read(spark, tables_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a placeholder; every document stays."""
    model = secrets.train(secrets.example_findings(spark))
    return secrets.redact_secrets(docs, model).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, packed as unsigned 32-bit little-endian integers."""
    return bpe.encode_texts(docs, queries.tokenizer_file()).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder. Results of the stages lie in the folder that
    `spark.checkpoint.dir` names."""
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = queries.read(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
