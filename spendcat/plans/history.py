"""What the archive looked like after each delivery of changes, and how spend was restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcat.operators.deltas import STATE_COLUMNS, initial_state, typed_state
from spendcat.plans.categorize import categorize_spend
from spendcat.schema import AMOUNT, CHANGE_KIND, CHANGE_SEQ, DELTA_FILE_DATE, KEY, L1
from spendcat.sources.sinks import write_table
from spendcat.sources.tables import ARCHIVE, DELTAS, INVENTORY, TAXONOMY, read_table, work_dir

VALID_FROM = "valid_from"
VALID_TO = "valid_to"


def transaction_versions(archive: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every version of each transaction, as raw text, with the deliveries between which it was current.

    A change takes effect with its delivery if no change received so far has
    a greater sequence number. Only keys, dates and sequence numbers are
    sorted; the changes themselves join back on their sequence number.
    """
    keyed = deltas.filter(F.col(KEY).isNotNull())
    newest = keyed.groupBy(KEY, DELTA_FILE_DATE).agg(F.max(CHANGE_SEQ).alias(CHANGE_SEQ))
    by_date = Window.partitionBy(KEY).orderBy(DELTA_FILE_DATE)
    before = F.max(CHANGE_SEQ).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    effective = newest.withColumn("_before", before).filter(F.col("_before").isNull() | (F.col(CHANGE_SEQ) > F.col("_before")))
    spans = effective.select(
        KEY, CHANGE_SEQ, F.col(DELTA_FILE_DATE).alias(VALID_FROM), F.lead(DELTA_FILE_DATE).over(by_date).alias(VALID_TO)
    )
    columns = [*STATE_COLUMNS, CHANGE_SEQ, VALID_FROM, VALID_TO]
    kept = keyed.filter(F.coalesce(F.col(CHANGE_KIND) != "D", F.lit(True)))
    changed = kept.join(spans.drop(KEY), CHANGE_SEQ).select(*columns)
    first = spans.groupBy(KEY).agg(F.min(VALID_FROM).alias(VALID_TO))
    base = initial_state(archive).join(first, KEY, "left").withColumn(VALID_FROM, F.lit(None).cast("date"))
    return base.select(*columns).unionByName(changed)


def transaction_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of every transaction, written as a table and read back."""
    versions = transaction_versions(read_table(spark, tables_dir, ARCHIVE), read_table(spark, tables_dir, DELTAS))
    out = work_dir(spark, "transaction_history")
    write_table(typed_state(versions, [VALID_FROM, VALID_TO]), out)
    return spark.read.parquet(out)


def spend_restatement(archive: DataFrame, deltas: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Categorized spend per level 1 as of the archive alone (null date) and after each delivery.

    Each version is categorized once. Its amounts are added up by the span in
    which they hold, and only these sums are repeated for every delivery of
    the span. The distinct delivery dates are read by the driver.
    """
    versions = transaction_versions(archive, deltas)
    categorized = categorize_spend(versions, inventory, taxonomy, carry=[VALID_FROM, VALID_TO])
    sums = categorized.groupBy(VALID_FROM, VALID_TO, L1).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    dates = sorted(r[0] for r in deltas.select(DELTA_FILE_DATE).distinct().collect())
    states = F.array(F.lit(None).cast("date"), *map(F.lit, dates))
    begun = lambda day: F.col(VALID_FROM).isNull() | F.coalesce(day >= F.col(VALID_FROM), F.lit(False))
    lasting = lambda day: F.col(VALID_TO).isNull() | day.isNull() | (day < F.col(VALID_TO))
    held = F.filter(states, lambda day: begun(day) & lasting(day))
    return (
        sums.withColumn(DELTA_FILE_DATE, F.explode(held))
        .groupBy(DELTA_FILE_DATE, L1)
        .agg(F.sum("n").alias("n_rows"), F.sum("amount").alias("total_obligation"))
    )


def spend_restatement_by_delivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How categorized spend per level 1 changed with each delivery of changes."""
    return spend_restatement(*(read_table(spark, tables_dir, n) for n in (ARCHIVE, DELTAS, INVENTORY, TAXONOMY)))
