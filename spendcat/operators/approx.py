"""Sketch-based and sampled reports that stay cheap at any scale."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendcat.schema import AMOUNT, KEY, L1, L2, L3, VENDOR

# Columns a reviewer needs from each sampled row.
SAMPLE_COLUMNS = (KEY, L1, L2, L3, AMOUNT)


def approx_distinct_by(rows: DataFrame, group: str, col: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per group; empty groups give 0."""
    return rows.groupBy(group).agg(F.approx_count_distinct(col, rsd).cast("long").alias("est_vendors"))


def approx_quantiles_by(
    rows: DataFrame, group: str, col: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of a column per group, from mergeable per-task sketches.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    valued = rows.filter(F.col(col).isNotNull())
    agg = valued.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, list(quantiles), accuracy).alias("_q")
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def unit_hash(seed: int, cols: Sequence[str]) -> Column:
    """A deterministic number in [0, 1) per row content and seed, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(
    rows: DataFrame, fraction: float, seed: int, out_cols: Sequence[str], row_id: Sequence[str] | None = None
) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of the row and the seed.

    Every stratum is sampled at the same rate, so each level-2 group keeps
    about ``fraction`` of its rows; the same seed always gives the same sample.
    Copies of a row are kept or dropped together unless ``row_id`` names
    columns that tell them apart, which are then hashed instead.
    """
    return rows.filter(unit_hash(seed, row_id or rows.columns) < fraction).select(*out_cols)


def top_vendors_by_rows(archive: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vendors with the most rows.

    Counts are combined inside each task before the shuffle, and the top
    ``k`` is taken per partition before the final merge.
    """
    counts = archive.filter(F.col(VENDOR).isNotNull()).groupBy(VENDOR).agg(F.count(F.lit(1)).alias("est_rows"))
    top = counts.orderBy(F.col("est_rows").desc(), F.col(VENDOR).asc()).limit(k)
    w = Window.orderBy(F.col("est_rows").desc(), F.col(VENDOR).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), VENDOR, "est_rows")

