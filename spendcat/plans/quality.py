"""Data-quality jobs: quarantines, key and lookup problems, text profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendcat.operators.prepare import invalid_rows
from spendcat.operators.quality import (
    description_quality,
    duplicate_transaction_keys,
    inventory_key_problems,
    late_modifications,
    latest_versions,
    taxonomy_conflicts,
)
from spendcat.sources.sinks import write_table
from spendcat.sources.tables import ARCHIVE, INVENTORY, TAXONOMY, read_table, work_dir


def invalid_row_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows the categorization drops, with the reason, written to their own table."""
    out = work_dir(spark, "invalid_row_quarantine")
    write_table(invalid_rows(read_table(spark, tables_dir, ARCHIVE)), out)
    return spark.read.parquet(out)


def inventory_key_problems_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory ids that repeat, carry white space or lower-case letters."""
    return inventory_key_problems(read_table(spark, tables_dir, INVENTORY))


def taxonomy_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes listed more than once in the taxonomy, and whether the copies disagree."""
    return taxonomy_conflicts(read_table(spark, tables_dir, TAXONOMY))


def duplicate_transaction_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated transaction keys: exact repeats versus re-issued versions."""
    return duplicate_transaction_keys(read_table(spark, tables_dir, ARCHIVE))


def latest_transaction_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive reduced to the latest version of each key, written as a table."""
    out = work_dir(spark, "latest_transaction_versions")
    write_table(latest_versions(read_table(spark, tables_dir, ARCHIVE)), out)
    return spark.read.parquet(out)


def description_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description text quality per archive export file."""
    return description_quality(read_table(spark, tables_dir, ARCHIVE))


def late_modification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions modified more than 90 days after their action date, per agency and month."""
    return late_modifications(read_table(spark, tables_dir, ARCHIVE))
