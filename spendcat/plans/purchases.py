"""Reports for buyers: contracts that overlap or were bypassed, purchases split to stay under a threshold, and awards
that grew or changed often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendcat.functions.parsing import parse_amount, parse_date
from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.prepare import valid_transactions
from spendcat.operators.quality import latest_versions
from spendcat.operators.rules import apply_rules
from spendcat.plans.analytics import normal_name
from spendcat.plans.contracts import managed_contracts
from spendcat.plans.core import load_inputs
from spendcat.plans.deltas import merge_archive_deltas_job
from spendcat.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD,
    AWARDING_AGENCY,
    CONTRACT_ID,
    EXCLUDED,
    FLAG,
    KEY,
    L1,
    L2,
    LAST_MODIFIED,
    LEVELS,
    MODIFICATION,
    PARENT,
    PSC,
    PSC_CODE,
    VENDOR,
)
from spendcat.sources.tables import ARCHIVE, read_table

NO_END = "9999-12-31"
MICRO_PURCHASE = 10_000
WINDOW_DAYS = 7
QUIET_DAYS = 30
BURST = 3


def in_scope_purchases(archive: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """In-scope transactions with their awarding agency, contract, day, amount and level 2 category.

    A transaction counts once in each category it ends in, however often its
    code is listed: all entries of the code are looked at together.
    """
    unset = F.lit(None).cast("string")
    ruled = apply_rules(valid_transactions(archive).withColumns(dict.fromkeys(LEVELS, unset)), DEFAULT_RULES)
    entries = taxonomy.groupBy(PSC_CODE).agg(F.collect_set(F.struct(L1, L2)).alias("_entries"))
    joined = ruled.join(entries, F.col(PSC) == F.col(PSC_CODE), "left")
    listed = F.coalesce("_entries", F.array(F.struct(unset.alias(L1), unset.alias(L2))))
    in_scope = F.filter(listed, lambda e: F.coalesce(F.coalesce(L1, e[L1]) != EXCLUDED, F.lit(True)))
    categories = F.array_distinct(F.transform(in_scope, lambda e: F.coalesce(L2, e[L2])))
    return joined.filter(F.col(AWARDING_AGENCY).isNotNull()).select(
        AWARDING_AGENCY, CONTRACT_ID, ACTION_DATE, AMOUNT, F.explode(F.filter(categories, lambda c: c != "")).alias(L2)
    )


def running_periods(inventory: DataFrame) -> DataFrame:
    """(contract id, first, last) of the spans of days on which each contract runs; spans of one contract don't overlap."""
    last = F.coalesce("period_end", F.lit(NO_END).cast("date"))
    listed = inventory.select(CONTRACT_ID, F.col("period_start").alias("first"), last.alias("last")).filter("last >= first")
    order = Window.partitionBy(CONTRACT_ID).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = listed.withColumn("_begins", F.coalesce(F.col("first") > before, F.lit(True)).cast("int"))
    spans = spans.withColumn("_span", F.sum("_begins").over(order)).groupBy(CONTRACT_ID, "_span")
    return spans.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def overlapping_contract_periods(archive: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Agencies that buy one category through several contracts running on the same day.

    Contracts are not compared with each other. Per group and day it is added
    up how many contracts begin and end. A contract shares a day with another
    if more than one runs on its first day, or if another begins by its last.
    """
    group = [AWARDING_AGENCY, L2]
    spend = in_scope_purchases(archive, taxonomy).groupBy(*group, CONTRACT_ID).agg(F.sum(AMOUNT).alias(AMOUNT))
    held = spend.join(running_periods(inventory), CONTRACT_ID)
    event = lambda day, change, begun: F.struct(day.alias("day"), F.lit(change).alias("change"), F.lit(begun).alias("begun"))
    first, last = F.col("first"), F.col("last")
    events = F.array(event(first, 1, 1), event(last, 0, 0), event(F.date_add(last, 1), -1, 0))
    days = held.select(*group, F.inline(events)).groupBy(*group, "day").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    so_far = Window.partitionBy(*group).orderBy("day")
    days = days.select(*group, "day", F.sum("change").over(so_far).alias("running"), F.sum("begun").over(so_far).alias("begun"))
    at = lambda day, name: days.select(*group, F.col("day").alias(day), F.struct("running", "begun").alias(name))
    spans = held.join(at("first", "_at_first"), [*group, "first"]).join(at("last", "_at_last"), [*group, "last"])
    shared = spans.filter("_at_first.running > 1 OR _at_last.begun > _at_first.begun")
    shared = shared.groupBy(*group, CONTRACT_ID).agg(F.first(AMOUNT).alias(AMOUNT)).groupBy(*group)
    shared = shared.agg(F.count("*").alias("n_contracts"), F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("total_obligation"))
    peak = days.groupBy(*group).agg(F.max(F.struct("running", (-F.unix_date("day")).alias("earlier"))).alias("_peak"))
    return shared.join(peak, group).select(
        *group, "n_contracts", "total_obligation", F.col("_peak.running").alias("max_parallel"),
        F.date_from_unix_date(-F.col("_peak.earlier")).alias("peak_start"),
    )


def bypassed_contract_spend(archive: DataFrame, inventory: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Spend outside managed contracts on days when a best-in-class contract was in force that the agency uses for the category.

    Purchases are added up by contract and day first. Each best-in-class
    contract then sends its periods to the agencies and categories that use
    it. On any day, the latest end among the periods begun so far tells
    whether one of them still runs.
    """
    group = [AWARDING_AGENCY, L2]
    dated = in_scope_purchases(archive, taxonomy).filter(F.col(ACTION_DATE).isNotNull())
    daily = dated.groupBy(*group, CONTRACT_ID, F.col(ACTION_DATE).alias("day")).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    periods = running_periods(inventory).groupBy(CONTRACT_ID).agg(F.collect_list(F.struct("first", "last")).alias("_periods"))
    contracts = managed_contracts(inventory).join(periods, CONTRACT_ID, "left")
    outside = F.col("best").isNull()
    purchase = F.struct(
        "day", "n", "amount", F.when(outside, F.col("n")).alias("n_outside"), F.when(outside, F.col("amount")).alias("outside"),
        F.lit(None).cast("date").alias("last"),
    )
    no_count, no_amount = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    in_force = F.transform(
        F.when(F.col("best"), F.col("_periods")),
        lambda p: F.struct(
            p["first"].alias("day"), no_count.alias("n"), no_amount.alias("amount"), no_count.alias("n_outside"),
            no_amount.alias("outside"), p["last"].alias("last"),
        ),
    )
    events = F.concat(F.array(purchase), F.coalesce(in_force, F.array()))
    days = daily.join(contracts, CONTRACT_ID, "left").select(*group, F.inline(events)).groupBy(*group, "day").agg(
        *[F.sum(c).alias(c) for c in ("n", "amount", "n_outside", "outside")], F.max("last").alias("last")
    )
    in_force_until = F.max("last").over(Window.partitionBy(*group).orderBy("day"))
    bypassing = F.col("day") <= F.col("in_force_until")
    sums = days.withColumn("in_force_until", in_force_until).groupBy(*group).agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_obligation"),
        F.sum(F.when(bypassing, F.col("n_outside"))).alias("n_bypassing"),
        F.coalesce(F.sum(F.when(bypassing, F.col("outside"))), F.lit(0.0)).alias("bypassing_obligation"),
    )
    return sums.filter(F.col("n_bypassing") > 0)


def split_purchases(archive: DataFrame, threshold: float = MICRO_PURCHASE, days: int = WINDOW_DAYS) -> DataFrame:
    """Purchases up to the threshold by one agency from one vendor that exceed it together within some days.

    One row per day with purchases, for the days up to and including it, if
    they hold several awards. Each day's purchases of an award are added up
    and sent to every day whose window they fall in, so no vendor's purchases
    have to be sorted in one task.
    """
    columns = [KEY, LAST_MODIFIED, FLAG, AWARDING_AGENCY, VENDOR, AWARD, AMOUNT, ACTION_DATE]
    rows = latest_versions(archive.select(*columns)).filter(F.col(FLAG) == "AWARD").select(
        AWARDING_AGENCY, normal_name(VENDOR).alias("vendor"), AWARD,
        parse_date(ACTION_DATE).alias("day"), parse_amount(AMOUNT).alias("amount"),
    )
    small = rows.filter((F.col("amount") > 0) & (F.col("amount") <= threshold)).dropna()
    by = [AWARDING_AGENCY, "vendor"]
    daily = small.groupBy(*by, AWARD, "day").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("window_end")
    awards = daily.select("*", ends).groupBy(*by, "window_end", AWARD).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"), F.max(F.col("day") == F.col("window_end")).alias("bought")
    )
    windows = awards.groupBy(*by, "window_end").agg(
        F.count("*").alias("n_awards"), F.sum("n").alias("n_rows"), F.sum("amount").alias("total_obligation"), F.max("bought").alias("bought")
    )
    return windows.filter((F.col("n_awards") > 1) & (F.round("total_obligation", 2) > threshold) & F.col("bought")).drop("bought")


def award_cost_growth(current: DataFrame) -> DataFrame:
    """How far awards have grown beyond their original value through modifications.

    ``current`` is the current archive with typed amounts. An award is an
    award id under a parent id, which can be null. Awards whose original
    value is missing or not positive are left out.
    """
    is_base = F.coalesce(F.col(MODIFICATION) == "0", F.lit(False))
    amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col(AMOUNT))), F.lit(0.0))
    awards = current.filter(F.col(FLAG) == "AWARD").groupBy(AWARD, PARENT).agg(
        amount(is_base).alias("base_obligation"),
        amount(~is_base).alias("modification_obligation"),
        F.count_if(~is_base).alias("n_modifications"),
    )
    grown = awards.filter((F.col("n_modifications") > 0) & (F.round("base_obligation", 2) > 0))
    return grown.withColumn("growth_share", F.col("modification_obligation") / F.col("base_obligation"))


def modification_bursts(current: DataFrame, quiet_days: int = QUIET_DAYS, least: int = BURST) -> DataFrame:
    """Runs of at least ``least`` modifications of an award, each at most ``quiet_days`` after the one before.

    ``current`` is the current archive with typed dates and amounts. An award
    is an award id under a parent id, which can be null. Modifications without
    a date or an award id are left out. They are added up by day first, so a session window
    holds one row per day however many modifications an award has.
    """
    is_modification = (F.col(FLAG) == "AWARD") & ~F.coalesce(F.col(MODIFICATION) == "0", F.lit(False))
    dated = current.filter(is_modification).dropna(subset=[AWARD, ACTION_DATE])
    award = [AWARD, PARENT]
    daily = dated.groupBy(*award, F.col(ACTION_DATE).cast("date").alias("day")).agg(F.count("*").alias("n"), F.sum(AMOUNT).alias("amount"))
    run = F.session_window(F.col("day").cast("timestamp_ntz"), f"{quiet_days} days")
    bursts = daily.groupBy(*award, run).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").alias("n_modifications"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_obligation"),
    )
    return bursts.filter(F.col("n_modifications") >= least).drop("session_window")


def modification_bursts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards modified three times or more in quick succession, after the change feed."""
    return modification_bursts(merge_archive_deltas_job(spark, tables_dir))


def award_cost_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each award through later modifications, after the change feed."""
    return award_cost_growth(merge_archive_deltas_job(spark, tables_dir))


def overlapping_contract_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates for consolidation: several contracts of an agency for one category at the same time."""
    return overlapping_contract_periods(*load_inputs(spark, tables_dir))


def bypassed_contract_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend that a best-in-class contract already in use by the agency could have taken."""
    return bypassed_contract_spend(*load_inputs(spark, tables_dir))


def split_purchase_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small purchases within a week that together exceed the micro-purchase threshold."""
    return split_purchases(read_table(spark, tables_dir, ARCHIVE))
