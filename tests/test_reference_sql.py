"""Each job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest
from compare import assert_same

from spendcat.plans import analytics, analytics_sql, contracts, contracts_sql, core, deltas, deltas_sql, history
from spendcat.plans import history_sql, ingest, purchases, purchases_sql, quality, quality_sql, reference_sql, reports, reports_sql

JOBS = [
    (core.categorize_spend_job, reference_sql.CATEGORIZED_SPEND_SQL),
    (core.enrich_archive_job, reference_sql.ENRICHED_ARCHIVE_SQL),
    (core.filter_valid_psc_job, reference_sql.FILTER_VALID_PSC_SQL),
    (core.derive_contract_id_job, reference_sql.DERIVE_CONTRACT_ID_SQL),
    (core.valid_transactions_job, reference_sql.VALID_TRANSACTIONS_SQL),
    (core.join_inventory_job, reference_sql.JOIN_INVENTORY_SQL),
    (core.join_taxonomy_job, reference_sql.JOIN_TAXONOMY_SQL),
    (core.apply_rules_job, reference_sql.RULED_ARCHIVE_SQL),
    (core.blank_excluded_level2_job, reference_sql.BLANKED_LEVEL2_SQL),
    (core.reclassify_by_psc_naics_job, reference_sql.RECLASSIFIED_BY_PSC_NAICS_SQL),
    (core.refine_level2_by_keyword_job, reference_sql.REFINED_LEVEL2_BY_KEYWORD_SQL),
    (core.refine_levels_by_keyword_job, reference_sql.REFINED_LEVELS_BY_KEYWORD_SQL),
    (core.exclude_with_reason_job, reference_sql.EXCLUDED_WITH_REASON_SQL),
    (core.exclude_by_agency_job, reference_sql.EXCLUDED_BY_AGENCY_SQL),
    (core.exclude_by_description_job, reference_sql.EXCLUDED_BY_DESCRIPTION_SQL),
    (core.exclude_by_vendor_job, reference_sql.EXCLUDED_BY_VENDOR_SQL),
    (core.matched_keys_job, reference_sql.MATCHED_KEYS_SQL),
    (core.anti_join_keys_job, reference_sql.ANTI_JOIN_KEYS_SQL),
    (core.with_currency_job, reference_sql.WITH_CURRENCY_SQL),
    (core.upsert_by_key_job, reference_sql.UPSERT_BY_KEY_SQL),
    (core.categorize_by_key_replacement_job, reference_sql.KEY_REPLACEMENT_SQL),
    (core.rule_audit_job, reference_sql.RULE_AUDIT_SQL),
    (core.rule_audit_preview_job, reference_sql.RULE_AUDIT_PREVIEW_SQL),
    (core.distinct_level1_job, reference_sql.DISTINCT_LEVEL1_SQL),
    (reports.spend_by_category_job, reports_sql.SPEND_BY_CATEGORY_SQL),
    (reports.spend_by_agency_category_job, reports_sql.SPEND_BY_AGENCY_CATEGORY_SQL),
    (reports.monthly_spend_by_level1_job, reports_sql.MONTHLY_SPEND_BY_LEVEL1_SQL),
    (reports.excluded_spend_by_reason_job, reports_sql.EXCLUDED_SPEND_BY_REASON_SQL),
    (reports.rule_hit_counts_job, reports_sql.RULE_HIT_COUNTS_SQL),
    (reports.rule_overlap_pairs_job, reports_sql.RULE_OVERLAP_PAIRS_SQL),
    (reports.rule_precedence_losses_job, reports_sql.RULE_PRECEDENCE_LOSSES_SQL),
    (reports.unmapped_psc_report_job, reports_sql.UNMAPPED_PSC_REPORT_SQL),
    (reports.keyword_hit_counts_job, reports_sql.KEYWORD_HIT_COUNTS_SQL),
    (analytics.approx_top_vendors_job, reports_sql.APPROX_TOP_VENDORS_SQL),
    (reports.inventory_match_rate_job, reports_sql.INVENTORY_MATCH_RATE_SQL),
    (reports.contract_spend_rollup_job, reports_sql.CONTRACT_SPEND_ROLLUP_SQL),
    (reports.top_contracts_by_spend_job, reports_sql.TOP_CONTRACTS_BY_SPEND_SQL),
    (reports.top_vendors_by_level2_job, reports_sql.TOP_VENDORS_BY_LEVEL2_SQL),
    (reports.cumulative_contract_obligations_job, reports_sql.CUMULATIVE_CONTRACT_OBLIGATIONS_SQL),
    (reports.deobligation_report_job, reports_sql.DEOBLIGATION_REPORT_SQL),
    (reports.category_transition_counts_job, reports_sql.CATEGORY_TRANSITION_COUNTS_SQL),
    (reports.idle_inventory_contracts_job, reports_sql.IDLE_INVENTORY_CONTRACTS_SQL),
    (reports.spend_by_vehicle_type_job, reports_sql.SPEND_BY_VEHICLE_TYPE_SQL),
    (reports.contract_ceiling_utilization_job, reports_sql.CONTRACT_CEILING_UTILIZATION_SQL),
    (reports.psc_naics_crosstab_job, reports_sql.PSC_NAICS_CROSSTAB_SQL),
    (reports.fiscal_quarter_spend_pivot_job, reports_sql.FISCAL_QUARTER_SPEND_PIVOT_SQL),
    (reports.spend_category_rollup_job, reports_sql.SPEND_CATEGORY_ROLLUP_SQL),
    (quality.invalid_row_quarantine_job, quality_sql.INVALID_ROW_QUARANTINE_SQL),
    (quality.inventory_key_problems_job, quality_sql.INVENTORY_KEY_PROBLEMS_SQL),
    (quality.taxonomy_conflicts_job, quality_sql.TAXONOMY_CONFLICTS_SQL),
    (quality.duplicate_transaction_keys_job, quality_sql.DUPLICATE_TRANSACTION_KEYS_SQL),
    (quality.latest_transaction_versions_job, quality_sql.LATEST_TRANSACTION_VERSIONS_SQL),
    (quality.description_quality_report_job, quality_sql.DESCRIPTION_QUALITY_REPORT_SQL),
    (quality.late_modification_report_job, quality_sql.LATE_MODIFICATION_REPORT_SQL),
    (deltas.merge_archive_deltas_job, deltas_sql.MERGED_ARCHIVE_SQL),
    (deltas.categorize_incremental_job, deltas_sql.CATEGORIZED_INCREMENTAL_SQL),
    (deltas.categorization_diff_after_deltas_job, deltas_sql.CATEGORIZATION_DIFF_AFTER_DELTAS_SQL),
    (analytics.contract_family_components_job, analytics_sql.CONTRACT_FAMILY_COMPONENTS_SQL),
    (analytics.vendor_name_resolution_job, analytics_sql.VENDOR_NAME_RESOLUTION_SQL),
    (ingest.ingest_archive_job, analytics_sql.TYPED_ARCHIVE_SQL),
    (history.transaction_history_job, history_sql.TRANSACTION_HISTORY_SQL),
    (history.spend_restatement_by_delivery_job, history_sql.SPEND_RESTATEMENT_BY_DELIVERY_SQL),
    (contracts.spend_under_management_job, contracts_sql.SPEND_UNDER_MANAGEMENT_SQL),
    (contracts.spend_by_contract_family_job, contracts_sql.SPEND_BY_CONTRACT_FAMILY_SQL),
    (contracts.spend_outside_contract_period_job, contracts_sql.SPEND_OUTSIDE_CONTRACT_PERIOD_SQL),
    (contracts.literal_reading_differences_job, contracts_sql.LITERAL_READING_DIFFERENCES_SQL),
    (purchases.overlapping_contract_periods_job, purchases_sql.OVERLAPPING_CONTRACT_PERIODS_SQL),
    (purchases.split_purchase_alerts_job, purchases_sql.SPLIT_PURCHASE_ALERTS_SQL),
    (purchases.award_cost_growth_job, purchases_sql.AWARD_COST_GROWTH_SQL),
    (purchases.modification_bursts_job, purchases_sql.MODIFICATION_BURSTS_SQL),
    (purchases.bypassed_contract_spend_job, purchases_sql.BYPASSED_CONTRACT_SPEND_SQL),
    (contracts.inventory_match_repairs_job, contracts_sql.INVENTORY_MATCH_REPAIRS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    assert_same(job(spark, tables), tables, sql)


def test_enrich_with_inventory_too_large_to_broadcast(spark, data_root):
    from spendcat.operators.prepare import enrich_archive
    from spendcat.plans.core import load_inputs

    tables = os.path.join(data_root, "sf0.01")
    # Keep Spark from broadcasting the small inventory so both sides are shuffled.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        archive, inventory, taxonomy = load_inputs(spark, tables)
        df = enrich_archive(archive, inventory, taxonomy)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert_same(df, tables, reference_sql.ENRICHED_ARCHIVE_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_rule_audit_scans_the_archive_once(spark, data_root):
    df = core.rule_audit_job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 3
