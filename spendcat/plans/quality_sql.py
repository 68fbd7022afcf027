"""Reference SQL for the data-quality jobs (views named after the input tables)."""

from __future__ import annotations

from spendcat.plans.reference_sql import ARCHIVE_RAW_COLUMNS

INVALID_ROW_QUARANTINE_SQL = """
SELECT contract_transaction_unique_key, product_or_service_code, award_or_idv_flag, idv_type,
       federal_action_obligation,
       CASE WHEN product_or_service_code IS NULL OR length(product_or_service_code) <> 4 THEN 'bad_psc'
            ELSE 'out_of_scope_flag' END AS reason
FROM spend_archive
WHERE NOT coalesce(length(product_or_service_code) = 4
                   AND (award_or_idv_flag = 'AWARD' OR (award_or_idv_flag = 'IDV' AND idv_type = 'IDC')), FALSE)
"""

INVENTORY_KEY_PROBLEMS_SQL = """
WITH per AS (SELECT unique_contract_id, count(*) AS n_rows, count(DISTINCT contract_name) AS n_names
             FROM contract_inventory GROUP BY ALL)
SELECT unique_contract_id, 'repeated' AS problem, n_rows, n_names FROM per WHERE n_rows >= 2
UNION ALL
SELECT unique_contract_id, 'untrimmed', n_rows, n_names FROM per WHERE regexp_matches(unique_contract_id, '^\\s|\\s$')
UNION ALL
SELECT unique_contract_id, 'lower_case', n_rows, n_names FROM per WHERE regexp_matches(unique_contract_id, '\\p{Ll}')
"""

TAXONOMY_CONFLICTS_SQL = """
SELECT psc_code, count(*) AS n_rows,
       count(DISTINCT (v2_level_1_category, v2_level_2_category, v2_level_3_category)) AS n_variants,
       count(DISTINCT (v2_level_1_category, v2_level_2_category, v2_level_3_category)) > 1 AS conflicting,
       coalesce(bool_or(v2_level_1_category = 'Excluded'), FALSE) AS any_excluded
FROM category_taxonomy GROUP BY ALL HAVING count(*) >= 2
"""

DUPLICATE_TRANSACTION_KEYS_SQL = f"""
SELECT contract_transaction_unique_key, count(*) AS n_rows,
       count(DISTINCT ({ARCHIVE_RAW_COLUMNS})) AS n_distinct_rows,
       count(DISTINCT last_modified_date) AS n_versions
FROM spend_archive WHERE contract_transaction_unique_key IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

LATEST_TRANSACTION_VERSIONS_SQL = f"""
SELECT DISTINCT ON (contract_transaction_unique_key) {ARCHIVE_RAW_COLUMNS}
FROM spend_archive WHERE contract_transaction_unique_key IS NOT NULL
ORDER BY contract_transaction_unique_key, last_modified_date DESC
"""

DESCRIPTION_QUALITY_REPORT_SQL = """
SELECT archive_part, count(*) AS n_rows, count(*) FILTER (WHERE award_description IS NULL) AS n_null,
       count(*) FILTER (WHERE regexp_matches(award_description, '[^\\x00-\\x7F]')) AS n_non_ascii,
       count(*) FILTER (WHERE length(award_description) > 1000) AS n_long,
       count(*) FILTER (WHERE regexp_matches(award_description, '[\\n\\r]')) AS n_line_break,
       count(*) FILTER (WHERE regexp_matches(award_description, '\\p{Ll}')) AS n_mixed_case
FROM spend_archive GROUP BY ALL
"""

LATE_MODIFICATION_REPORT_SQL = """
WITH t AS (SELECT awarding_agency_name,
                  CAST(timezone('UTC', last_modified_date) AS DATE) AS modified,
                  CAST(TRY_STRPTIME(action_date, '%Y-%m-%d') AS DATE) AS acted FROM spend_archive),
l AS (SELECT awarding_agency_name, CAST(date_trunc('month', modified) AS DATE) AS modified_month,
             date_diff('day', acted, modified) AS lag_days FROM t WHERE acted IS NOT NULL)
SELECT awarding_agency_name, modified_month, count(*) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l WHERE lag_days > 90 GROUP BY ALL
"""
