"""Small enriched rows built inside tests."""

from pyspark.sql import SparkSession

from spendcat.schema import DEFENSE_AGENCY

ENRICHED_SCHEMA = (
    "unique_contract_id string, award_or_idv_flag string, parent_award_id_piid string, award_id_piid string, "
    "idv_type string, product_or_service_code string, naics_code string, award_description string, "
    "federal_action_obligation double, recipient_name string, contract_transaction_unique_key string, "
    "action_date date, funding_agency_name string, awarding_agency_name string, contract_name string, "
    "psc_code string, v2_level_1_category string, v2_level_2_category string, v2_level_3_category string, "
    "psc_name string"
)


def enriched_row(key, psc, naics="999999", description="support", vendor="Acme Inc", defense=None,
                 levels=("T1", "T2", "T3"), amount=100.0):
    funding = DEFENSE_AGENCY if defense == "funding" else None
    awarding = DEFENSE_AGENCY if defense == "awarding" else None
    return (
        "C1", "AWARD", None, "AW1", None, psc, naics, description, amount, vendor, key, None,
        funding, awarding, None, psc, *levels, None,
    )


def enriched_frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, ENRICHED_SCHEMA)
