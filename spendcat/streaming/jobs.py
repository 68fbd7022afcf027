"""Streaming jobs on the change feed and on arriving archive files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendcat.functions.parsing import parse_amount, utc_date
from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.rules import Rule
from spendcat.plans.categorize import categorize_spend
from spendcat.plans.ingest import archive_quarantine, typed_archive
from spendcat.schema import AMOUNT, CHANGE_KIND, CHANGE_SEQ, DELTA_FILE_DATE, EXCLUDED, KEY, L1, L3, LAST_MODIFIED
from spendcat.sources.keyed import KeyedTable
from spendcat.streaming.batches import BATCH, file_stream, write_batch


N_CHANGES = "n_changes"
OPEN_DAYS = f"day date, {L1} string, n_rows bigint, total_obligation double, greatest_stamp timestamp"


def each_batch(
    stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> StreamingQuery:
    """Start a query that passes what has arrived to ``process`` and then ends."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    return writer.trigger(availableNow=True).start()


def not_delete() -> F.Column:
    return F.coalesce(F.col(CHANGE_KIND) != "D", F.lit(True))


def categorize_changes(
    changes: DataFrame, inventory: DataFrame, taxonomy: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Categorize change rows as archive rows, each judged on its own values, keeping ``change_seq``."""
    rows = changes.filter(not_delete())
    return categorize_spend(rows, inventory, taxonomy, rules, carry=[CHANGE_SEQ])


def start_categorize_deltas(
    spark: SparkSession, landing_dir: str, schema: StructType, inventory: DataFrame, taxonomy: DataFrame,
    out_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Append every arriving non-delete change, categorized, to a Parquet table.

    The file sink and the checkpoint together make each change land exactly
    once across restarts.
    """
    categorized = categorize_changes(file_stream(spark, landing_dir, schema), inventory, taxonomy)
    return (
        categorized.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


class LatestByKey:
    """The newest change of each transaction key and the number of its changes, in a table updated by each batch.

    The table holds one row per key. It remembers the last batch it took in,
    so a batch that Spark repeats after a stop is not counted twice. Table
    and checkpoint belong together: start neither without the other.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = KeyedTable(spark, table_dir, KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cols = [CHANGE_SEQ, CHANGE_KIND, LAST_MODIFIED, AMOUNT]
        new = batch.filter(F.col(KEY).isNotNull()).select(KEY, *cols, F.lit(1).cast("bigint").alias(N_CHANGES))
        if self.table.version() is not None:
            new = new.unionByName(self.table.sharing_keys(new).select(*new.columns))
        latest = new.groupBy(KEY).agg(
            F.max_by(F.struct(*cols), CHANGE_SEQ).alias("_latest"), F.sum(N_CHANGES).alias(N_CHANGES)
        )
        self.table.replace(latest.select(KEY, "_latest.*", N_CHANGES), batch_id)

    def start(self, spark: SparkSession, landing_dir: str, schema: StructType, checkpoint_dir: str) -> StreamingQuery:
        return each_batch(file_stream(spark, landing_dir, schema), self.process, checkpoint_dir)

    def read(self) -> DataFrame:
        return self.table.read().select(
            KEY, CHANGE_SEQ, CHANGE_KIND, F.coalesce(F.col(CHANGE_KIND) == "D", F.lit(False)).alias("is_deleted"),
            LAST_MODIFIED, parse_amount(AMOUNT).alias(AMOUNT), N_CHANGES,
        )


class DailySpendByLevel1:
    """Daily categorized spend per level 1; each day is written once, when no more changes to it are accepted.

    A change is late, and dropped, when its ``last_modified_date`` is more
    than ``allowance_days`` before the greatest one in earlier deliveries. A
    delivery must reach the landing folder as a whole. Days that may still
    change are carried from batch to batch in two folders that take turns,
    so a batch can be repeated and the state holds open days only.
    """

    def __init__(self, spark: SparkSession, out_dir: str, inventory: DataFrame, taxonomy: DataFrame,
                 allowance_days: int = 30):
        self.spark = spark
        self.closed, self.state = f"{out_dir}/closed", f"{out_dir}/state"
        self.lookups = inventory, taxonomy
        self.allowance = F.expr(f"INTERVAL {allowance_days} DAYS")

    def _open(self, batch_id: int) -> DataFrame:
        """Open days after a batch, and a row without a day that holds the greatest stamp so far."""
        return self.spark.read.schema(OPEN_DAYS).parquet(f"{self.state}/{batch_id % 2}")

    def _in_time(self, batch: DataFrame, greatest: dt.datetime | None) -> DataFrame:
        """Drops late changes; ``greatest`` is the greatest stamp before the batch, which may hold several deliveries."""
        stamps = batch.groupBy(DELTA_FILE_DATE).agg(F.max(LAST_MODIFIED).alias("_stamp"))
        earlier = Window.orderBy(DELTA_FILE_DATE).rowsBetween(Window.unboundedPreceding, -1)
        before = F.greatest(F.max("_stamp").over(earlier), F.lit(greatest).cast("timestamp"))
        limits = stamps.select(DELTA_FILE_DATE, (before - self.allowance).alias("_limit"))
        in_time = F.col("_limit").isNull() | (F.col(LAST_MODIFIED) >= F.col("_limit"))
        return batch.join(limits, DELTA_FILE_DATE).filter(in_time & not_delete()).select(*batch.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self._open(batch_id - 1) if batch_id else self.spark.createDataFrame([], OPEN_DAYS)
        greatest = before.agg(F.max("greatest_stamp")).first()[0]
        rows = self._in_time(batch.filter(F.col(LAST_MODIFIED).isNotNull()), greatest)
        categorized = categorize_spend(rows, *self.lookups, carry=[LAST_MODIFIED])
        counted = categorized.select(
            utc_date(LAST_MODIFIED).alias("day"), L1, F.lit(1).cast("bigint").alias("n_rows"), F.col(AMOUNT).alias("total_obligation")
        )
        days = counted.unionByName(before.filter("day IS NOT NULL").drop("greatest_stamp")).groupBy("day", L1).agg(
            F.sum("n_rows").alias("n_rows"), F.sum("total_obligation").alias("total_obligation")
        )
        stamp = max(filter(None, [greatest, batch.agg(F.max(LAST_MODIFIED)).first()[0]]), default=None)
        stamp = F.lit(stamp).cast("timestamp")
        days = days.withColumn("_closed", F.coalesce(F.col("day") < utc_date(stamp - self.allowance), F.lit(False))).checkpoint()
        write_batch(days.filter("_closed").drop("_closed"), self.closed, batch_id)
        seen = self.spark.range(1).select(stamp.alias("greatest_stamp"))
        still_open = days.filter("NOT _closed").drop("_closed").unionByName(seen, allowMissingColumns=True)
        still_open.write.mode("overwrite").parquet(f"{self.state}/{batch_id % 2}")

    def start(self, spark: SparkSession, landing_dir: str, schema: StructType, checkpoint_dir: str) -> StreamingQuery:
        return each_batch(file_stream(spark, landing_dir, schema), self.process, checkpoint_dir)

    def closed_days(self) -> DataFrame:
        """Days that can no longer change, each written by the batch that closed it."""
        return self.spark.read.parquet(self.closed)

    def result(self) -> DataFrame:
        """Closed days, and those still open after the last batch as they stand."""
        last = self.closed_days().agg(F.max(BATCH)).first()[0]
        still_open = self._open(last).filter("day IS NOT NULL")
        return self.closed_days().drop(BATCH).unionByName(still_open.drop("greatest_stamp"))


def excluded_keys(categorized_archive: DataFrame) -> DataFrame:
    """Distinct non-null keys the archive's categorization already excludes."""
    return categorized_archive.filter(F.col(L1) == EXCLUDED).select(KEY).filter(F.col(KEY).isNotNull()).distinct()


def start_exclusion_alerts(
    spark: SparkSession, landing_dir: str, schema: StructType, inventory: DataFrame, taxonomy: DataFrame,
    already_excluded: DataFrame, out_dir: str, checkpoint_dir: str,
) -> StreamingQuery:
    """Alert on changes that newly exclude a key the archive had in scope.

    All rows of one change arrive in the same micro-batch, so the least
    level 3 per change is computed inside the batch, without stream state.
    The archive's excluded keys are first narrowed to the batch's keys.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        excluded = categorize_changes(batch, inventory, taxonomy).filter(F.col(L1) == EXCLUDED)
        batch_keys = excluded.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
        known = already_excluded.join(batch_keys, KEY, "left_semi")
        fresh = excluded.join(known, KEY, "left_anti")
        alerts = fresh.groupBy(CHANGE_SEQ, KEY).agg(F.min(L3).alias(L3))
        write_batch(alerts, out_dir, batch_id)

    return each_batch(file_stream(spark, landing_dir, schema), process, checkpoint_dir)


def start_archive_ingest(
    spark: SparkSession, landing_dir: str, schema: StructType, typed_dir: str, quarantine_dir: str,
    checkpoint_dir: str,
) -> StreamingQuery:
    """Type each arriving archive file and set its unparseable values aside."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(typed_archive(batch), typed_dir, batch_id)
        write_batch(archive_quarantine(batch), quarantine_dir, batch_id)

    return each_batch(file_stream(spark, landing_dir, schema), process, checkpoint_dir)
