"""Reporting jobs: spend by category, agency, time, contract and vendor; rule behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.prepare import valid_transactions
from spendcat.operators.reports import (
    excluded_spend_by_reason,
    fiscal_quarter_spend_pivot,
    month_start,
    spend_by,
    spend_by_category,
    spend_category_rollup,
    top_contracts_by_spend,
    top_vendors_by_level2,
    total,
)
from spendcat.operators.rule_analysis import (
    keyword_hit_counts,
    rule_hit_counts,
    rule_keyword_ablation,
    rule_overlap_pairs,
    rule_precedence_losses,
)
from spendcat.operators.rules import any_rule_matches, apply_rules
from spendcat.plans.core import categorized_table, enriched_table, ruled_table
from spendcat.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARDING_AGENCY,
    CONTRACT_ID,
    L1,
    L2,
    NAICS,
    PSC,
    PSC_CODE,
    RULE_ID,
    VENDOR,
)
from spendcat.sources.tables import ARCHIVE, INVENTORY, read_table


def level1_setters() -> list[str]:
    return [r.rule_id for r in DEFAULT_RULES if any(name == L1 for name, _ in r.assign)]


def spend_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, spend and distinct contracts per level 1/2/3 category."""
    return spend_by_category(categorized_table(spark, tables_dir))


def spend_by_agency_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and spend per awarding agency (as spelled) and level 1."""
    return spend_by(categorized_table(spark, tables_dir), [AWARDING_AGENCY, L1])


def monthly_spend_by_level1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rows and spend per level 1; undated rows form the null month."""
    return spend_by(categorized_table(spark, tables_dir), [month_start().alias("month"), L1])


def excluded_spend_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excluded spend by the rule that excluded it or by the taxonomy."""
    return excluded_spend_by_reason(ruled_table(spark, tables_dir), level1_setters())


def rule_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule: matched rows, won rows and won spend."""
    return rule_hit_counts(spark, enriched_table(spark, tables_dir), DEFAULT_RULES)


def rule_overlap_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of rules competing for the same rows."""
    return rule_overlap_pairs(enriched_table(spark, tables_dir), DEFAULT_RULES)


def rule_precedence_losses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows matched by several rules with every match, the winner and the final levels."""
    return rule_precedence_losses(enriched_table(spark, tables_dir), DEFAULT_RULES)


def keyword_hit_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule keyword: rows it matches and rows only it matches."""
    return keyword_hit_counts(spark, enriched_table(spark, tables_dir), DEFAULT_RULES)


def rule_keyword_ablation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule keyword: rows whose winning rule changes without it."""
    return rule_keyword_ablation(spark, enriched_table(spark, tables_dir), DEFAULT_RULES)


def unmapped_psc_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions whose code has no taxonomy entry, with spend at stake."""
    enriched = enriched_table(spark, tables_dir).filter(F.col(PSC_CODE).isNull())
    matched = any_rule_matches(DEFAULT_RULES)
    return enriched.groupBy(PSC).agg(
        F.count(F.lit(1)).alias("n_rows"), total(), F.count(F.when(matched, F.lit(1))).alias("n_rule_matched")
    )


def inventory_match_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each agency's in-scope rows and spend the inventory covers.

    Inventory ids are made distinct before the join, so a repeated id marks
    a row as matched once instead of doubling it. Rows are added up per
    contract and agency first, so a much used vehicle is one row in the join.
    """
    tx = valid_transactions(read_table(spark, tables_dir, ARCHIVE))
    ids = read_table(spark, tables_dir, INVENTORY).select(CONTRACT_ID).distinct().withColumn("_m", F.lit(True))
    per_contract = tx.groupBy(CONTRACT_ID, AWARDING_AGENCY).agg(F.count(F.lit(1)).alias("_n"), F.sum(AMOUNT).alias("_sum"))
    flagged = per_contract.join(ids, CONTRACT_ID, "left")
    matched = F.col("_m").isNotNull()
    per_agency = flagged.groupBy(AWARDING_AGENCY).agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(matched, F.col("_n"))), F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce(F.sum(F.when(matched, F.col("_sum"))), F.lit(0.0)).alias("matched_obligation"),
    )
    return per_agency.select(
        AWARDING_AGENCY, "n_rows", "n_matched", (F.col("n_matched") / F.col("n_rows")).alias("match_share"),
        "matched_obligation",
    )


def contract_spend_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contract id: transactions, spend, first and last action date, vendors."""
    tx = valid_transactions(read_table(spark, tables_dir, ARCHIVE)).filter(F.col(CONTRACT_ID).isNotNull())
    return tx.groupBy(CONTRACT_ID).agg(
        F.count(F.lit(1)).alias("n_transactions"),
        total(),
        F.min(ACTION_DATE).alias("first_action_date"),
        F.max(ACTION_DATE).alias("last_action_date"),
        F.countDistinct(VENDOR).alias("n_vendors"),
    )


def top_contracts_by_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten largest contracts by spend within each level 1 category."""
    return top_contracts_by_spend(categorized_table(spark, tables_dir))


def top_vendors_by_level2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five largest vendors by spend within each level 2 category."""
    return top_vendors_by_level2(categorized_table(spark, tables_dir))


def cumulative_contract_obligations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of obligations per contract, by action date.

    Rows are first summed per (contract, day); the running sum is a window
    over those daily totals, whose size per contract is bounded by the
    number of distinct days, and joins back on (contract, day). No window
    ever holds all rows of a large contract.
    """
    tx = valid_transactions(read_table(spark, tables_dir, ARCHIVE)).filter(
        F.col(CONTRACT_ID).isNotNull() & F.col(ACTION_DATE).isNotNull()
    )
    daily = tx.groupBy(CONTRACT_ID, ACTION_DATE).agg(F.sum(AMOUNT).alias("_day_total"))
    w = Window.partitionBy(CONTRACT_ID).orderBy(ACTION_DATE).rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select(
        CONTRACT_ID, ACTION_DATE, F.coalesce(F.sum("_day_total").over(w), F.lit(0.0)).alias("cumulative_obligation")
    )
    return tx.join(running, [CONTRACT_ID, ACTION_DATE], "inner").select(
        "contract_transaction_unique_key", CONTRACT_ID, ACTION_DATE, AMOUNT, "cumulative_obligation"
    )


def deobligation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts with negative obligations: negative, positive and net totals."""
    tx = valid_transactions(read_table(spark, tables_dir, ARCHIVE)).filter(F.col(CONTRACT_ID).isNotNull())
    a = F.col(AMOUNT)
    per_contract = tx.groupBy(CONTRACT_ID).agg(
        F.count(F.when(a < 0, F.lit(1))).alias("n_negative"),
        F.coalesce(F.sum(F.when(a < 0, a)), F.lit(0.0)).alias("negative_total"),
        F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("positive_total"),
    )
    return per_contract.filter(F.col("n_negative") > 0).withColumn(
        "net_total", F.col("negative_total") + F.col("positive_total")
    )


def category_transition_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and spend moving from taxonomy level 1 to final level 1, per winning rule."""
    enriched = enriched_table(spark, tables_dir).withColumn("from_level_1", F.col(L1))
    ruled = apply_rules(enriched, DEFAULT_RULES)
    return spend_by(ruled, ["from_level_1", F.col(L1).alias("to_level_1"), RULE_ID])


def idle_inventory_contracts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory contracts that no in-scope transaction rolls up to."""
    inventory = read_table(spark, tables_dir, INVENTORY)
    used = valid_transactions(read_table(spark, tables_dir, ARCHIVE)).select(CONTRACT_ID).distinct()
    return inventory.join(used, CONTRACT_ID, "left_anti").select(*inventory.columns)


def spend_by_vehicle_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and spend per inventory vehicle type and level 1; unmatched spend is the null type."""
    return spend_by(categorized_table(spark, tables_dir), ["vehicle_type", L1])


def contract_ceiling_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each inventory contract's ceiling obligated by in-scope transactions.

    Transactions are summed per contract before the join, so the join moves
    one row per contract however many transactions it has.
    """
    inventory = read_table(spark, tables_dir, INVENTORY).filter(F.col("ceiling_amount") > 0)
    tx = valid_transactions(read_table(spark, tables_dir, ARCHIVE))
    obligated = tx.filter(F.col(CONTRACT_ID).isNotNull()).groupBy(CONTRACT_ID).agg(F.sum(AMOUNT).alias("_sum"))
    joined = inventory.join(obligated, CONTRACT_ID, "left")
    ob = F.coalesce(F.col("_sum"), F.lit(0.0))
    return joined.select(
        CONTRACT_ID, "ceiling_amount", ob.alias("obligated"), (ob / F.col("ceiling_amount")).alias("utilization")
    )


def psc_naics_crosstab_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Human-capital code rows by industry code and final level 2."""
    rows = categorized_table(spark, tables_dir).filter(F.col(PSC) == "R431")
    return spend_by(rows, [NAICS, L2])


def fiscal_quarter_spend_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per level 1 in fiscal-quarter columns."""
    return fiscal_quarter_spend_pivot(categorized_table(spark, tables_dir))


def spend_category_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend subtotals at every depth of the category hierarchy."""
    return spend_category_rollup(categorized_table(spark, tables_dir))


def spend_change(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Categorized spend of two periods side by side, per awarding agency and level 1 category.

    A null agency or category is a group of its own. The share of change is
    null unless the earlier period had spend to compare with.
    """
    sides = {"earlier": earlier, "later": later}
    sums = [
        rows.groupBy(AWARDING_AGENCY, L1).agg(
            F.count("*").alias(f"{side}_rows"), F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias(f"{side}_obligation")
        )
        for side, rows in sides.items()
    ]
    both = sums[0].unionByName(sums[1], allowMissingColumns=True).groupBy(AWARDING_AGENCY, L1).agg(
        *[F.coalesce(F.sum(f"{side}_rows"), F.lit(0)).alias(f"{side}_rows") for side in sides],
        *[F.coalesce(F.sum(f"{side}_obligation"), F.lit(0.0)).alias(f"{side}_obligation") for side in sides],
    )
    before, after = F.col("earlier_obligation"), F.col("later_obligation")
    return both.withColumn("change_share", F.when(F.round(before, 2) > 0, (after - before) / before))
