"""Change-feed jobs: the current archive, its categorization kept up to date, and what changed.

Changes arrive in dated deliveries. The tables remember the last delivery
applied, so a job that runs again, after a stop or with more changes,
continues behind it. Of the changes to one transaction the one with the
greatest sequence number counts, whichever delivery brought it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.deltas import DELETED, STATE_COLUMNS, initial_state, latest_changes, live_rows, merged_archive, state_rows
from spendcat.operators.prepare import contract_id
from spendcat.operators.rules import Rule
from spendcat.plans.categorize import categorize_spend
from spendcat.schema import CHANGE_SEQ, CONTRACT_ID, DELTA_FILE_DATE, KEY, L1, L2, L3
from spendcat.sources.keyed import RANGE, VERSION, KeyedTable
from spendcat.sources.tables import ARCHIVE, DELTAS, INVENTORY, TAXONOMY, read_table, work_dir


class CurrentArchive:
    """The newest version of every transaction, in a table that changes are applied to.

    The table's version is the date of the last delivery applied, in days
    since 1970; it is 0 for the archive alone. Deleted transactions stay as
    marked rows, as a delivery can bring changes older than the delete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = KeyedTable(spark, folder, KEY)

    def start(self, archive: DataFrame) -> None:
        """Fill the table from the archive, unless it has been filled before."""
        self.table.replace(initial_state(archive), 0)

    def apply(self, changes: DataFrame) -> None:
        """Apply those deliveries that came after the last one applied."""
        delivery = F.unix_date(DELTA_FILE_DATE)
        new = changes.filter(delivery > self.table.version())
        last = new.agg(F.max(delivery)).first()[0]
        if last is None:
            return
        latest = latest_changes(new)
        # Rows of the archive itself (version 0) have no sequence number, so any change is newer.
        known = self.table.sharing_keys(latest, 0).select(KEY, F.col(CHANGE_SEQ).alias("_known"))
        newer = F.col("_known").isNull() | (F.col(CHANGE_SEQ) > F.col("_known"))
        self.table.replace(state_rows(latest.join(known, KEY, "left").filter(newer)), last)

    def read(self) -> DataFrame:
        """One typed row per transaction that is not deleted, with the sequence number of its change."""
        return merged_archive(self.table.read())


def merge_archive_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current archive after the change feed."""
    current = CurrentArchive(spark, work_dir(spark, "merge_archive_deltas"))
    current.start(read_table(spark, tables_dir, ARCHIVE))
    current.apply(read_table(spark, tables_dir, DELTAS))
    return current.read()


class IncrementalCategorizer:
    """Keeps a categorized table current as changes arrive; only changed transactions are categorized again."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inventory: DataFrame,
        taxonomy: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ):
        self.archive = CurrentArchive(spark, f"{root}/archive")
        self.table = KeyedTable(spark, f"{root}/categorized", KEY)
        self.lookups = inventory, taxonomy, rules

    def start(self, archive: DataFrame) -> None:
        """Categorize the whole archive, unless that has been done before."""
        self.archive.start(archive)
        self._catch_up()

    def apply(self, changes: DataFrame) -> None:
        """Apply new changes and categorize the transactions they change."""
        self.archive.apply(changes)
        self._catch_up()

    def _catch_up(self) -> None:
        """Categorize what the archive has changed since; that includes changes from before a stop."""
        done = self.table.version()
        rows = self.archive.table.read(after=done)
        inventory, *others = self.lookups
        if done is not None:
            # The inventory is copied for its join, so a delivery only takes the contracts that it needs.
            inventory = inventory.join(rows.select(contract_id().alias(CONTRACT_ID)).distinct(), CONTRACT_ID, "left_semi")
        live = categorize_spend(live_rows(rows).select(*STATE_COLUMNS), inventory, *others).withColumn(DELETED, F.lit(False))
        if done is not None:
            # One marked row for each changed key takes the old rows' place even if nothing is left to categorize.
            live = live.unionByName(rows.select(KEY, F.lit(True).alias(DELETED)), allowMissingColumns=True)
        self.table.replace(live, self.archive.table.version())

    def current(self) -> DataFrame:
        """The categorized table after the last change applied."""
        return live_rows(self.table.read()).drop(VERSION, RANGE)


def change_batches(deltas: DataFrame) -> list[DataFrame]:
    """One batch per delivery of changes, in order; only the few delivery dates reach the driver."""
    dates = [r[0] for r in deltas.select(DELTA_FILE_DATE).distinct().orderBy(DELTA_FILE_DATE).collect()]
    return [deltas.filter(F.col(DELTA_FILE_DATE) == d) for d in dates]


def categorize_incremental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized archive kept current delivery by delivery through the change feed."""
    runner = IncrementalCategorizer(
        spark, work_dir(spark, "categorize_incremental"),
        read_table(spark, tables_dir, INVENTORY), read_table(spark, tables_dir, TAXONOMY),
    )
    runner.start(read_table(spark, tables_dir, ARCHIVE))
    for batch in change_batches(read_table(spark, tables_dir, DELTAS)):
        runner.apply(batch)
    return runner.current()


def level_sets(categorized: DataFrame) -> DataFrame:
    """Per non-null key, the sorted set of distinct (level 1, 2, 3) triples."""
    return (
        categorized.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.array_sort(F.collect_set(F.struct(L1, L2, L3))).alias("_levels"))
    )


def categorization_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys whose set of category triples differs between two categorized tables."""
    o = level_sets(old).withColumnRenamed("_levels", "_old")
    n = level_sets(new).withColumnRenamed("_levels", "_new")
    joined = o.join(n, KEY, "full_outer")
    status = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    differs = F.col("_old").isNull() | F.col("_new").isNull() | ~F.col("_old").eqNullSafe(F.col("_new"))
    return joined.filter(differs).select(KEY, status.alias("status"))


def categorization_diff_after_deltas_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose categories change when the change feed is applied."""
    archive, inventory, taxonomy = (
        read_table(spark, tables_dir, ARCHIVE), read_table(spark, tables_dir, INVENTORY),
        read_table(spark, tables_dir, TAXONOMY),
    )
    old = categorize_spend(archive, inventory, taxonomy)
    return categorization_diff(old, categorize_incremental_job(spark, tables_dir))
