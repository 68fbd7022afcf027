"""Reports on the contracts behind the spend: management, families, periods, and a stricter reading of ids."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.operators.catalog import DEFAULT_RULES, rules_by_id
from spendcat.operators.prepare import contract_id, join_taxonomy, valid_transactions
from spendcat.operators.rules import apply_rules, rule_outcome
from spendcat.plans.analytics import contract_families
from spendcat.plans.categorize import categorize_spend
from spendcat.plans.core import load_inputs
from spendcat.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARDING_AGENCY,
    CONTRACT_ID,
    EXCLUDED,
    KEY,
    L1,
    L2,
    L3,
    LEVELS,
    PSC_CODE,
)

BEST_IN_CLASS = "BIC"
MANAGED_STATUSES = (BEST_IN_CLASS, "TIER 1", "TIER 2")


def managed_contracts(inventory: DataFrame) -> DataFrame:
    """(contract id, best) of the contracts with a managed status in any entry; ``best`` if one of them is best in class."""
    status = F.col("solution_status")
    managed = inventory.filter(status.isin(*MANAGED_STATUSES)).groupBy(CONTRACT_ID)
    return managed.agg(F.max(status == BEST_IN_CLASS).alias("best"))


def spend_under_management(archive: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per agency, how much in-scope spend runs through managed and best-in-class contracts.

    A transaction counts once, however often its code or contract is listed:
    it is out of scope only if all entries of its code exclude it. Amounts
    are added up per contract before they meet the inventory.
    """
    all_excluded = F.min(F.coalesce(F.col(L1) == EXCLUDED, F.lit(False)))
    codes = taxonomy.groupBy(PSC_CODE).agg(F.when(all_excluded, EXCLUDED).alias(L1))
    codes = codes.withColumns({level: F.lit(None).cast("string") for level in (L2, L3)})
    ruled = apply_rules(join_taxonomy(valid_transactions(archive), codes), DEFAULT_RULES)
    in_scope = ruled.filter(F.col(L1).isNull() | (F.col(L1) != EXCLUDED))
    per_contract = in_scope.groupBy(CONTRACT_ID, AWARDING_AGENCY).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    joined = per_contract.join(managed_contracts(inventory), CONTRACT_ID, "left")
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0.0))
    per_agency = joined.groupBy(AWARDING_AGENCY).agg(
        F.sum("n").alias("n_rows"),
        amount(F.lit(True)).alias("in_scope_obligation"),
        amount(F.col("best").isNotNull()).alias("managed_obligation"),
        amount(F.col("best")).alias("bic_obligation"),
    )
    return per_agency.withColumns(
        {f"{part}_share": F.try_divide(f"{part}_obligation", "in_scope_obligation") for part in ("managed", "bic")}
    )


def spend_by_contract_family(archive: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Categorized spend per contract family and level 1, added up per contract before the families join."""
    families = contract_families(valid_transactions(archive)).select(F.col("piid").alias(CONTRACT_ID), "family_id")
    per_contract = categorize_spend(archive, inventory, taxonomy).groupBy(CONTRACT_ID, L1)
    per_contract = per_contract.agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    joined = per_contract.join(families, CONTRACT_ID, "left")
    return joined.groupBy(F.coalesce("family_id", CONTRACT_ID).alias("family_id"), L1).agg(
        F.sum("n").alias("n_rows"), F.count(CONTRACT_ID).alias("n_contracts"), F.sum("amount").alias("total_obligation")
    )


def spend_outside_contract_period(archive: DataFrame, inventory: DataFrame) -> DataFrame:
    """Transactions dated outside every period that the inventory gives for their contract.

    Periods are compared with the distinct days of a contract, not with each
    of its transactions. A period that ends before it starts holds no day.
    """
    rows = valid_transactions(archive).select(KEY, CONTRACT_ID, AWARDING_AGENCY, ACTION_DATE, AMOUNT)
    days = rows.select(CONTRACT_ID, ACTION_DATE).dropna().distinct()
    start, end, day = F.col("period_start"), F.col("period_end"), F.col(ACTION_DATE)
    distance = F.greatest(F.lit(0), F.datediff(start, day), F.datediff(day, end))
    distance = F.when(end < start, F.lit(None)).otherwise(distance)
    periods = inventory.select(CONTRACT_ID, "period_start", "period_end").distinct()
    nearest = days.join(periods, CONTRACT_ID).groupBy(CONTRACT_ID, ACTION_DATE).agg(F.min(distance).alias("days_outside"))
    outside = nearest.filter(F.col("days_outside").isNull() | (F.col("days_outside") > 0))
    return rows.join(outside, [CONTRACT_ID, ACTION_DATE]).select(
        KEY, CONTRACT_ID, AWARDING_AGENCY, ACTION_DATE, AMOUNT, "days_outside"
    )


def inventory_match_repairs(archive: DataFrame, inventory: DataFrame) -> DataFrame:
    """Inventory ids without spending, paired with unlisted contracts that differ only in case, spaces or punctuation.

    Spending is added up per contract before anything joins. A pair is
    ambiguous when either id has another partner.
    """
    spending = valid_transactions(archive).groupBy(CONTRACT_ID).agg(
        F.count("*").alias("n_rows"), F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("total_obligation")
    )
    listed = inventory.select(CONTRACT_ID).distinct()
    alike = F.upper(F.regexp_replace(CONTRACT_ID, "[^A-Za-z0-9]", "")).alias("_alike")
    idle = listed.join(spending, CONTRACT_ID, "left_anti").select(F.col(CONTRACT_ID).alias("inventory_id"), alike)
    unlisted = spending.join(listed, CONTRACT_ID, "left_anti").select(
        F.col(CONTRACT_ID).alias("contract_id"), "n_rows", "total_obligation", alike
    )
    idle, unlisted = idle.filter("_alike != ''"), unlisted.filter("_alike != ''")
    partners = lambda ids, name: ids.groupBy("_alike").agg(F.count("*").alias(name))
    several = partners(idle, "_idle").join(partners(unlisted, "_unlisted"), "_alike")
    several = several.select("_alike", (F.greatest("_idle", "_unlisted") > 1).alias("is_ambiguous"))
    return idle.join(unlisted, "_alike").join(several, "_alike").drop("_alike")


def literal_reading_differences(archive: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Which categories and inventory matches move for users whose earlier job read ids and rules literally.

    In the literal reading a transaction without a parent id has no contract
    id, and the protective-gear rule R09 looks for the body-armor keywords of
    R08. Rows are added up before lost ids are looked up in the inventory.
    """
    armor, gear = rules_by_id(("R08", "R09"))
    literal_rules = [replace(r, values=armor.values) if r == gear else r for r in DEFAULT_RULES]
    pairs = join_taxonomy(valid_transactions(archive), taxonomy)
    pairs = pairs.withColumns(
        {
            "_ours": rule_outcome(DEFAULT_RULES, blank=True),
            "_literal": rule_outcome(literal_rules, blank=True),
            "contract_id_lost": F.col(CONTRACT_ID).isNotNull() & contract_id("keep").isNull(),
        }
    )
    levels = [F.col("_ours")[level].alias(level) for level in LEVELS]
    literal = {"literal_level_2_category": L2, "literal_level_3_category": L3}
    levels += [F.col("_literal")[level].alias(name) for name, level in literal.items()]
    moved = F.lit(False)
    for level in literal.values():
        moved = moved | ~F.col("_ours")[level].eqNullSafe(F.col("_literal")[level])
    lost_id = F.when(F.col("contract_id_lost"), F.col(CONTRACT_ID)).alias(CONTRACT_ID)
    keys = [*LEVELS, *literal, "contract_id_lost"]
    differing = pairs.filter(F.col("contract_id_lost") | moved).select(*levels, "contract_id_lost", lost_id, AMOUNT)
    sums = differing.groupBy(*keys, CONTRACT_ID).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    listed = inventory.select(CONTRACT_ID).distinct().withColumn("_listed", F.lit(True))
    joined = sums.join(listed, CONTRACT_ID, "left").withColumn("match_lost", F.col("_listed").isNotNull())
    return joined.groupBy(*keys, "match_lost").agg(F.sum("n").alias("n_rows"), F.sum("amount").alias("total_obligation"))


def spend_under_management_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed and best-in-class shares of each agency's in-scope spend."""
    return spend_under_management(*load_inputs(spark, tables_dir))


def spend_by_contract_family_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized spend per contract family."""
    return spend_by_contract_family(*load_inputs(spark, tables_dir))


def spend_outside_contract_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions dated outside their contract's periods."""
    return spend_outside_contract_period(*load_inputs(spark, tables_dir)[:2])


def inventory_match_repairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract ids to correct in the inventory, with the spending each would win back."""
    return inventory_match_repairs(*load_inputs(spark, tables_dir)[:2])


def literal_reading_differences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and dollars that differ from the literal reading of ids and rules."""
    return literal_reading_differences(*load_inputs(spark, tables_dir))
