"""Data-quality profiles of the inputs: keys, lookups and text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcat.functions.parsing import parse_date, utc_date
from spendcat.schema import (
    ACTION_DATE,

    ARCHIVE_PART,
    AWARDING_AGENCY,
    CONTRACT_ID,
    DESCRIPTION,
    EXCLUDED,
    KEY,
    L1,
    L2,
    L3,
    LAST_MODIFIED,
    PSC_CODE,
)


def inventory_key_problems(inventory: DataFrame) -> DataFrame:
    """Inventory ids that repeat, carry surrounding white space or lower-case letters."""
    per_id = inventory.groupBy(CONTRACT_ID).agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("contract_name").alias("n_names")
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("n_rows") >= 2, F.lit("repeated")),
            F.when(F.col(CONTRACT_ID).rlike(r"(?U)^\s|\s$"), F.lit("untrimmed")),
            F.when(F.col(CONTRACT_ID).rlike(r"\p{Ll}"), F.lit("lower_case")),
        )
    )
    return per_id.select(CONTRACT_ID, F.explode(problems).alias("problem"), "n_rows", "n_names")


def taxonomy_conflicts(taxonomy: DataFrame) -> DataFrame:
    """Codes listed more than once, with the number of distinct level triples."""
    per_code = taxonomy.groupBy(PSC_CODE).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct(L1, L2, L3))).cast("long").alias("n_variants"),
        F.coalesce(F.max(F.col(L1) == EXCLUDED), F.lit(False)).alias("any_excluded"),
    )
    return per_code.filter(F.col("n_rows") >= 2).select(
        PSC_CODE, "n_rows", "n_variants", (F.col("n_variants") > 1).alias("conflicting"), "any_excluded"
    )


def duplicate_transaction_keys(archive: DataFrame) -> DataFrame:
    """Keys held by two or more archive rows: exact repeats versus re-issued versions.

    Few keys repeat, so whole rows are compared only for those.
    """
    keyed = archive.filter(F.col(KEY).isNotNull())
    repeated = keyed.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    distinct_rows = keyed.join(repeated, KEY, "left_semi").distinct()
    per_key = distinct_rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_distinct_rows"), F.countDistinct(LAST_MODIFIED).alias("n_versions")
    )
    return repeated.join(per_key, KEY)


def latest_versions(archive: DataFrame) -> DataFrame:
    """One row per non-null key: the version with the greatest ``last_modified_date``.

    ``max_by`` keeps the newest whole row per key with partial aggregation,
    so a key repeated many times is reduced inside each task first. The key
    stays outside that row, so that a join by key needs no further shuffle.
    """
    cols = [c for c in archive.columns if c != KEY]
    latest = (
        archive.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(LAST_MODIFIED)).alias("_row"))
    )
    return latest.select(*[F.col(KEY) if c == KEY else F.col("_row")[c].alias(c) for c in archive.columns])


def description_quality(archive: DataFrame) -> DataFrame:
    """Per export file: nulls, non-ASCII, very long, multi-line and mixed-case descriptions."""
    d = F.col(DESCRIPTION)

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return archive.groupBy(ARCHIVE_PART).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(d.isNull()).alias("n_null"),
        count_if(d.rlike(r"[^\x00-\x7F]")).alias("n_non_ascii"),
        count_if(F.length(d) > 1000).alias("n_long"),
        count_if(d.rlike(r"[\n\r]")).alias("n_line_break"),
        count_if(d.rlike(r"\p{Ll}")).alias("n_mixed_case"),
    )


def late_modifications(archive: DataFrame, min_lag_days: int = 90) -> DataFrame:
    """Rows changed more than ``min_lag_days`` after their action date, per agency and month."""
    acted = parse_date(ACTION_DATE)
    modified = utc_date(LAST_MODIFIED)
    lagged = archive.select(
        AWARDING_AGENCY,
        F.trunc(modified, "month").alias("modified_month"),
        F.datediff(modified, acted).alias("lag_days"),
    ).filter(F.col("lag_days") > min_lag_days)
    return lagged.groupBy(AWARDING_AGENCY, "modified_month").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("lag_days").cast("int").alias("max_lag_days")
    )


