"""Jobs that learn from the categorized archive to review the taxonomy and rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.learning import (
    amount_anomalies,
    exclusion_terms,
    fit_category_models,
    predict_categories,
    suggest_levels,
)
from spendcat.operators.prepare import join_taxonomy, valid_transactions
from spendcat.plans.core import categorized_table
from spendcat.schema import KEY, L1, L2, PSC, PSC_CODE
from spendcat.sources.tables import ARCHIVE, TAXONOMY, read_table


def category_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted level 1 and 2 for valid rows whose code the taxonomy cannot map.

    Trained on the mapped rows' description, code and industry.
    """
    rows = join_taxonomy(valid_transactions(read_table(spark, tables_dir, ARCHIVE)), read_table(spark, tables_dir, TAXONOMY))
    fitted = fit_category_models(rows.filter(F.col(PSC_CODE).isNotNull()))
    unmapped = rows.filter(F.col(PSC_CODE).isNull()).drop(L1, L2)
    predicted = predict_categories(fitted, unmapped)
    return predicted.select(
        KEY, PSC, f"predicted_{L1}", f"confidence_{L1}", f"predicted_{L2}", f"confidence_{L2}"
    )


def exclusion_keyword_mining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top description words separating excluded from in-scope categorized rows."""
    return exclusion_terms(categorized_table(spark, tables_dir), DEFAULT_RULES)


def obligation_anomaly_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust score of each categorized amount against its product or service code."""
    return amount_anomalies(categorized_table(spark, tables_dir))


def psc_category_suggestion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three suggested level triples for each code missing from the taxonomy."""
    valid = valid_transactions(read_table(spark, tables_dir, ARCHIVE))
    return suggest_levels(valid, read_table(spark, tables_dir, TAXONOMY))
