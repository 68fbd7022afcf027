"""Alerts on contracts whose obligations exceed their ceiling, as changes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendcat.functions.parsing import parse_amount
from spendcat.operators.deltas import initial_state
from spendcat.operators.prepare import contract_id, is_valid_or_false
from spendcat.schema import AMOUNT, CHANGE_SEQ, CONTRACT_ID, DELTA_FILE_DATE, KEY
from spendcat.sources.keyed import KeyedTable
from spendcat.streaming.batches import file_stream, write_batch
from spendcat.streaming.jobs import each_batch, not_delete

CEILING = "ceiling_amount"
ALERT = f"alerted bigint, {CEILING} double, over_since date, obligation_then double"


def _obligated(rows: DataFrame, counts, *others: str) -> DataFrame:
    """Contract and amount that each row stands for; neither if it does not count."""
    amount = F.coalesce(parse_amount(AMOUNT), F.lit(0.0))
    return rows.select(KEY, CHANGE_SEQ, *others, F.when(counts, contract_id()).alias(CONTRACT_ID), F.when(counts, amount).alias(AMOUNT))


class CeilingAlerts:
    """One alert per contract, raised by the first delivery after which its obligations exceed its ceiling.

    Two tables carry the state: what each transaction obligates now, and the
    sum per contract with its alert. A batch only touches the transactions it
    changes and their contracts. The sums are written first, so a batch that
    Spark repeats after a stop finds either both tables as they were, or its
    sums in place.
    """

    def __init__(self, spark: SparkSession, folder: str, inventory: DataFrame):
        self.transactions = KeyedTable(spark, f"{folder}/transactions", KEY)
        self.contracts = KeyedTable(spark, f"{folder}/contracts", CONTRACT_ID)
        self.alerts = f"{folder}/alerts"
        self.ceilings = inventory.filter(F.col(CEILING) > 0).groupBy(CONTRACT_ID).agg(F.max(CEILING).alias(CEILING))

    def begin(self, archive: DataFrame) -> None:
        """Take in the archive, unless that has been done before. Its alerts have no date."""
        if self.contracts.version() is None:
            self.transactions.replace(_obligated(initial_state(archive), is_valid_or_false()), 0)
            held = self.transactions.read().filter(F.col(CONTRACT_ID).isNotNull())
            sums = held.groupBy(CONTRACT_ID).agg(F.sum(AMOUNT).alias("change")).withColumn(DELTA_FILE_DATE, F.lit(None).cast("date"))
            unknown = sums.sparkSession.createDataFrame([], f"{CONTRACT_ID} string, obligation double, alert struct<{ALERT}>")
            self.contracts.replace(self._judged(sums, unknown, 0), 0)
        write_batch(self._raised_by(0), self.alerts, -1)

    def _judged(self, changes: DataFrame, known: DataFrame, version: int) -> DataFrame:
        """New sums of contracts from their changes by delivery; an alert once raised stays as it was."""
        so_far = Window.partitionBy(CONTRACT_ID).orderBy(DELTA_FILE_DATE)
        total = F.coalesce("obligation", F.lit(0.0)) + F.sum("change").over(so_far)
        states = changes.join(known, CONTRACT_ID, "left").withColumn("_total", total).join(self.ceilings, CONTRACT_ID, "left")
        is_over = F.round("_total", 2) > F.round(CEILING, 2)
        state = F.struct(F.col(DELTA_FILE_DATE).alias("day"), F.col("_total").alias("total"))
        raised = F.struct(F.lit(version).cast("bigint"), F.col(CEILING), F.col("_first.day"), F.col("_first.total"))
        return states.groupBy(CONTRACT_ID).agg(
            F.max(state)["total"].alias("obligation"), F.first("alert").alias("alert"),
            F.min(F.when(is_over, state)).alias("_first"), F.first(CEILING).alias(CEILING),
        ).select(
            CONTRACT_ID, "obligation",
            F.coalesce("alert", F.when(F.col("_first").isNotNull(), raised).cast(f"struct<{ALERT}>")).alias("alert"),
        )

    def _raised_by(self, version: int) -> DataFrame:
        return self._alerts().filter(F.col("alerted") == version).drop("alerted", "obligation_now")

    def _alerts(self) -> DataFrame:
        return self.contracts.read().filter("alert IS NOT NULL").select(CONTRACT_ID, "alert.*", F.col("obligation").alias("obligation_now"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes = _obligated(batch.filter(F.col(KEY).isNotNull()), is_valid_or_false() & not_delete(), DELTA_FILE_DATE)
        columns = [CHANGE_SEQ, CONTRACT_ID, AMOUNT]
        newest = changes.groupBy(KEY, DELTA_FILE_DATE).agg(F.max_by(F.struct(*columns), CHANGE_SEQ).alias("_row"))
        known = self.transactions.sharing_keys(changes).select(KEY, F.lit(None).cast("date").alias(DELTA_FILE_DATE), *columns)
        versions = newest.select(KEY, DELTA_FILE_DATE, "_row.*").unionByName(known)

        # A change takes effect if no change received before it has a greater number.
        by_delivery = Window.partitionBy(KEY).orderBy(F.col(DELTA_FILE_DATE).asc_nulls_first())
        before = F.max(CHANGE_SEQ).over(by_delivery.rowsBetween(Window.unboundedPreceding, -1))
        in_effect = versions.withColumn("_before", before).filter(F.coalesce(F.col(CHANGE_SEQ) > F.col("_before"), F.lit(True)))
        replaced = F.lag(F.struct(CONTRACT_ID, AMOUNT)).over(by_delivery)
        is_last = F.lead(KEY).over(by_delivery).isNull()
        steps = in_effect.select("*", replaced.alias("_replaced"), is_last.alias("_is_last"))
        steps = steps.filter(F.col(DELTA_FILE_DATE).isNotNull()).checkpoint()

        moved = F.array(
            F.struct(F.col(CONTRACT_ID), F.col(AMOUNT).alias("change")),
            F.struct(F.col("_replaced")[CONTRACT_ID].alias(CONTRACT_ID), (-F.col("_replaced")[AMOUNT]).alias("change")),
        )
        sums = steps.select(DELTA_FILE_DATE, F.inline(moved)).filter(F.col(CONTRACT_ID).isNotNull())
        sums = sums.groupBy(CONTRACT_ID, DELTA_FILE_DATE).agg(F.sum("change").alias("change"))
        known = self.contracts.sharing_keys(sums).select(CONTRACT_ID, "obligation", "alert")
        self.contracts.replace(self._judged(sums, known, version), version)
        self.transactions.replace(steps.filter("_is_last").select(KEY, *columns), version)
        write_batch(self._raised_by(version), self.alerts, batch_id)

    def start(self, spark: SparkSession, landing_dir: str, schema: StructType, checkpoint_dir: str) -> StreamingQuery:
        return each_batch(file_stream(spark, landing_dir, schema), self.process, checkpoint_dir)

    def read(self) -> DataFrame:
        """All alerts so far, each with the contract's obligations now."""
        return self._alerts().drop("alerted")
