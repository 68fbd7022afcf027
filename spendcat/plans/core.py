"""Core categorization jobs over the input tables in one folder.

Each function takes a session and the folder that holds the Parquet tables
and returns a lazy DataFrame; the caller decides whether to collect, write
or explain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.functions.text import currency
from spendcat.operators.catalog import DEFAULT_RULES, RADIO_LEVEL2_RULE, rules_by_id
from spendcat.operators.keyed import anti_join_keys, categorize_by_key_replacement, matched_keys, upsert_by_key
from spendcat.operators.prepare import (
    derive_contract_id,
    enrich_archive,
    filter_valid_psc,
    join_inventory,
    join_taxonomy,
    valid_transactions,
)
from spendcat.operators.rules import apply_rules, blank_excluded_level2, rule_audit, rule_matches
from spendcat.functions.parsing import parse_amount
from spendcat.operators.reports import ranked_top
from spendcat.plans.categorize import categorize_spend
from spendcat.schema import AMOUNT, AWARD, CONTRACT_ID, KEY, L1, L2, L3, PARENT, RULE_ID
from spendcat.sources.tables import ARCHIVE, INVENTORY, TAXONOMY, read_table


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Archive, contract inventory and taxonomy from one folder."""
    return (
        read_table(spark, tables_dir, ARCHIVE),
        read_table(spark, tables_dir, INVENTORY),
        read_table(spark, tables_dir, TAXONOMY),
    )


def enriched_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive, inventory, taxonomy = load_inputs(spark, tables_dir)
    return enrich_archive(archive, inventory, taxonomy)


def categorized_table(spark: SparkSession, tables_dir: str, keep_rule_id: bool = False) -> DataFrame:
    archive, inventory, taxonomy = load_inputs(spark, tables_dir)
    return categorize_spend(archive, inventory, taxonomy, DEFAULT_RULES, keep_rule_id=keep_rule_id)


def ruled_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows with the winning rule applied and ``rule_id``; level 2 not blanked."""
    return apply_rules(enriched_table(spark, tables_dir), DEFAULT_RULES)


# --- whole job ---------------------------------------------------------------------------------


def categorize_spend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorized archive: every enriched row with its final three levels."""
    return categorized_table(spark, tables_dir)


def enrich_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched archive: valid rows with contract id, inventory and taxonomy."""
    return enriched_table(spark, tables_dir)


# --- cleaning and enrichment steps -------------------------------------------------------------


def filter_valid_psc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive rows whose code has exactly four characters, as raw text."""
    return filter_valid_psc(read_table(spark, tables_dir, ARCHIVE))


def derive_contract_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive row's contract id next to the ids it comes from."""
    archive = read_table(spark, tables_dir, ARCHIVE)
    return derive_contract_id(archive).select(KEY, PARENT, AWARD, CONTRACT_ID)


def valid_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope transactions, 13 typed working columns plus contract id."""
    return valid_transactions(read_table(spark, tables_dir, ARCHIVE))


def join_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions with inventory details; unmatched rows kept."""
    archive, inventory, _ = load_inputs(spark, tables_dir)
    return join_inventory(valid_transactions(archive), inventory)


def join_taxonomy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid transactions with the three category levels; unmapped codes kept."""
    archive, _, taxonomy = load_inputs(spark, tables_dir)
    return join_taxonomy(valid_transactions(archive), taxonomy)


# --- rules -------------------------------------------------------------------------------------


def apply_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows after the ordered rules, with the winning ``rule_id``."""
    return ruled_table(spark, tables_dir)


def blank_excluded_level2_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ruled rows with level 2 emptied where level 1 is ``Excluded``."""
    return blank_excluded_level2(ruled_table(spark, tables_dir)).drop(RULE_ID)


def _matches_of(spark: SparkSession, tables_dir: str, rule_ids: tuple[str, ...]) -> DataFrame:
    return rule_matches(enriched_table(spark, tables_dir), rules_by_id(rule_ids))


def reclassify_by_psc_naics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the human-capital code relabelled by industry code (R01-R05)."""
    return _matches_of(spark, tables_dir, ("R01", "R02", "R03", "R04", "R05"))


def refine_level2_by_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tactical radio rows relabelled at level 2 only, level 3 kept."""
    return rule_matches(enriched_table(spark, tables_dir), (RADIO_LEVEL2_RULE,))


def refine_levels_by_keyword_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows relabelled at levels 2 and 3 by code and description keyword (R06-R09)."""
    return _matches_of(spark, tables_dir, ("R06", "R07", "R08", "R09"))


def exclude_with_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prison and detention purchases excluded with the reason in level 3 (R10)."""
    return _matches_of(spark, tables_dir, ("R10",))


def exclude_by_agency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed goods bought or funded by the defense department, excluded (R11)."""
    return _matches_of(spark, tables_dir, ("R11",))


def exclude_by_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows excluded by code and description keyword (R12, R14, R15)."""
    return _matches_of(spark, tables_dir, ("R12", "R14", "R15"))


def exclude_by_vendor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farm and agricultural vendors excluded by name (R13)."""
    return _matches_of(spark, tables_dir, ("R13",))


# --- keys --------------------------------------------------------------------------------------


def matched_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule, the keys of the rows it matches."""
    return matched_keys(enriched_table(spark, tables_dir), DEFAULT_RULES)


def anti_join_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose key no rule matched."""
    enriched = enriched_table(spark, tables_dir)
    return anti_join_keys(enriched, matched_keys(enriched, DEFAULT_RULES))


def upsert_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows with the defense-exclusion matches upserted by key."""
    enriched = enriched_table(spark, tables_dir)
    updates = rule_matches(enriched, rules_by_id(("R11",))).drop(RULE_ID)
    return upsert_by_key(enriched, updates)


def categorize_by_key_replacement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorization by successive key replacement, in the categorized column order."""
    archive, inventory, taxonomy = load_inputs(spark, tables_dir)
    enriched = enrich_archive(archive, inventory, taxonomy)
    replaced = categorize_by_key_replacement(enriched, DEFAULT_RULES)
    return replaced.select(*categorize_spend_job(spark, tables_dir).columns)


# --- reports on the rules ----------------------------------------------------------------------


def with_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive amount as a number and as US-style currency text."""
    archive = read_table(spark, tables_dir, ARCHIVE)
    amount = parse_amount(AMOUNT)
    return archive.select(KEY, amount.alias(AMOUNT), currency(amount).alias("currency"))


def rule_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (rule, matched row) with the levels that rule assigns, plus final excluded rows as ``BLANK``."""
    return rule_audit(enriched_table(spark, tables_dir), DEFAULT_RULES).withColumn("currency", currency(AMOUNT))


def rule_audit_preview_job(spark: SparkSession, tables_dir: str, rows_per_rule: int = 20) -> DataFrame:
    """A repeatable preview of the audit: the first rows of each rule (and ``BLANK``) by key."""
    audit = rule_audit_job(spark, tables_dir)
    order = [F.col(KEY).asc_nulls_last(), F.col(L1).asc(), F.col(L2).asc(), F.col(L3).asc(), F.col(AMOUNT).asc()]
    return ranked_top(audit, RULE_ID, order, rows_per_rule, [KEY, L1, L2, L3, AMOUNT, "currency"])


def distinct_level1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct level 1 values of the enriched archive, null included."""
    return enriched_table(spark, tables_dir).select(L1).distinct()
