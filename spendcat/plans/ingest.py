"""Ingestion and export jobs: typed archive with quarantine, TSV output and its read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.functions.parsing import parse_amount, parse_date
from spendcat.plans.core import categorized_table
from spendcat.schema import ACTION_DATE, AMOUNT, ARCHIVE_COLUMNS, ARCHIVE_PART, LAST_MODIFIED, require_columns
from spendcat.sources.sinks import write_table, write_tsv
from spendcat.sources.tables import ARCHIVE, read_table, work_dir


def typed_archive(archive: DataFrame) -> DataFrame:
    """All archive columns with amount as a double and action date as a date; text kept exactly."""
    require_columns(archive, ARCHIVE_COLUMNS, "archive")
    cols = []
    for c in ARCHIVE_COLUMNS:
        if c == AMOUNT:
            cols.append(parse_amount(c).alias(c))
        elif c == ACTION_DATE:
            cols.append(parse_date(c).alias(c))
        elif c == LAST_MODIFIED:
            cols.append(F.col(c).cast("timestamp").alias(c))
        elif c == ARCHIVE_PART:
            cols.append(F.col(c).cast("smallint").alias(c))
        else:
            cols.append(F.col(c))
    return archive.select(*cols)


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Raw rows whose amount or action date text cannot be parsed, one row per bad column."""
    bad_amount = F.col(AMOUNT).isNotNull() & (F.col(AMOUNT) != "") & parse_amount(AMOUNT).isNull()
    bad_date = F.col(ACTION_DATE).isNotNull() & parse_date(ACTION_DATE).isNull()
    reasons = F.array_compact(
        F.array(
            F.when(bad_amount, F.lit(f"unparseable {AMOUNT}")),
            F.when(bad_date, F.lit(f"unparseable {ACTION_DATE}")),
        )
    )
    flagged = archive.select(*ARCHIVE_COLUMNS, reasons.alias("_reasons")).filter(F.size("_reasons") > 0)
    return flagged.select(*ARCHIVE_COLUMNS, F.explode("_reasons").alias("reason"))


def ingest_archive(archive: DataFrame, typed_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write the typed archive partitioned by export file, and the quarantine beside it."""
    write_table(typed_archive(archive), typed_path, mode=mode, partition_by=[ARCHIVE_PART])
    write_table(archive_quarantine(archive), quarantine_path, mode=mode)


def read_typed_archive(spark: SparkSession, typed_path: str) -> DataFrame:
    """Read the typed archive back in its column order and types."""
    df = spark.read.parquet(typed_path)
    return df.select(*[F.col(c).cast("smallint").alias(c) if c == ARCHIVE_PART else F.col(c) for c in ARCHIVE_COLUMNS])


def ingest_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed archive, written partitioned by export file with a quarantine table; read back."""
    root = work_dir(spark, "ingest_archive")
    ingest_archive(read_table(spark, tables_dir, ARCHIVE), f"{root}/typed", f"{root}/quarantine")
    return read_typed_archive(spark, f"{root}/typed")


def read_categorized_tsv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a categorized TSV folder back with a known schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", "\t")
        .option("multiLine", True)
        .csv(path)
    )


def export_categorized_tsv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the categorized archive as TSV with a header and return what a reader gets back."""
    categorized = categorized_table(spark, tables_dir)
    out = work_dir(spark, "export_categorized_tsv")
    write_tsv(categorized, out)
    return read_categorized_tsv(spark, out, categorized.schema)
