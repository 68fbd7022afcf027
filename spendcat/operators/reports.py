"""Spending reports over categorized rows.

All reports aggregate with Spark's partial (map-side) aggregation, so a
category or agency holding a large share of the rows is summed inside each
task before the shuffle, and only one partial row per group and task moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcat.schema import ACTION_DATE, AMOUNT, CONTRACT_ID, EXCLUDED, L1, L2, L3, RULE_ID, VENDOR


def total(col: str = AMOUNT) -> Column:
    """Sum of non-null amounts; null when all are null."""
    return F.sum(col).alias("total_obligation")


def total_or_zero(col: str = AMOUNT, name: str = "total_obligation") -> Column:
    """Sum of non-null amounts; zero when all are null."""
    return F.coalesce(F.sum(col), F.lit(0.0)).alias(name)


def spend_by(rows: DataFrame, keys: Sequence[str | Column], extra: Sequence[Column] = ()) -> DataFrame:
    """Row count and total obligation per group; null keys form their own groups."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), total(), *extra)


def spend_by_category(categorized: DataFrame) -> DataFrame:
    return spend_by(
        categorized, [L1, L2, L3], [F.countDistinct(CONTRACT_ID).alias("n_contracts")]
    )


def month_start(col: str = ACTION_DATE) -> Column:
    return F.trunc(F.col(col), "month")


def excluded_spend_by_reason(ruled: DataFrame, level1_setters: Sequence[str]) -> DataFrame:
    """Excluded spend by the rule that excluded it, or ``TAXONOMY``."""
    reason = F.when(F.col(RULE_ID).isin(*level1_setters), F.col(RULE_ID)).otherwise(F.lit("TAXONOMY"))
    excluded = ruled.filter(F.col(L1) == EXCLUDED).withColumn("reason", reason)
    return spend_by(excluded, ["reason"])


def ranked_top(
    grouped: DataFrame, partition: str, order: Sequence[Column], limit: int, output: Sequence[str]
) -> DataFrame:
    """Top ``limit`` rows per partition value.

    ``row_number`` with a filter on it lets Spark insert a per-task group
    limit before the shuffle, so each task ships at most ``limit`` rows per
    partition value, however large the partition is.
    """
    w = Window.partitionBy(partition).orderBy(*order)
    ranked = grouped.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return ranked.select(partition, "rank", *output)


def top_contracts_by_spend(categorized: DataFrame, limit: int = 10) -> DataFrame:
    per_contract = (
        categorized.filter(F.col(L1).isNotNull() & F.col(CONTRACT_ID).isNotNull())
        .groupBy(L1, CONTRACT_ID)
        .agg(total_or_zero())
    )
    return ranked_top(
        per_contract, L1, [F.col("total_obligation").desc(), F.col(CONTRACT_ID).asc()], limit,
        [CONTRACT_ID, "total_obligation"],
    )


def top_vendors_by_level2(categorized: DataFrame, limit: int = 5) -> DataFrame:
    per_vendor = (
        categorized.filter(F.col(VENDOR).isNotNull() & F.col(L2).isNotNull() & (F.col(L2) != ""))
        .groupBy(L2, VENDOR)
        .agg(total_or_zero())
    )
    return ranked_top(
        per_vendor, L2, [F.col("total_obligation").desc(), F.col(VENDOR).asc()], limit,
        [VENDOR, "total_obligation"],
    )


def fiscal_quarter(col: str = ACTION_DATE) -> Column:
    """1 for October-December through 4 for July-September."""
    return F.floor(((F.month(col) + F.lit(2)) % 12) / 3).cast("int") + 1


def fiscal_quarter_spend_pivot(categorized: DataFrame) -> DataFrame:
    """Spend per level 1 with one column per fiscal quarter.

    The quarter values are given to ``pivot`` so Spark does not run a job to
    discover them, and all four columns exist even when a quarter is empty.
    """
    dated = categorized.filter(F.col(ACTION_DATE).isNotNull())
    q = F.concat(F.lit("q"), fiscal_quarter().cast("string"))
    return dated.withColumn("_q", q).groupBy(L1).pivot("_q", ["q1", "q2", "q3", "q4"]).agg(F.sum(AMOUNT))


def spend_category_rollup(categorized: DataFrame) -> DataFrame:
    """Subtotals at every depth of the hierarchy, plus the grand total.

    ``rollup`` computes all four grouping levels in one aggregation;
    ``grouping_id`` tells a real null category from a subtotal.
    """
    rolled = categorized.rollup(L1, L2, L3).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("n_rows"), total()
    )
    depth = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(depth.cast("int").alias("depth"), L1, L2, L3, "n_rows", "total_obligation")
