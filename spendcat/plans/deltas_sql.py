"""Reference SQL for the change-feed jobs (views named after the input tables)."""

from __future__ import annotations

from spendcat.plans.reference_sql import CATEGORIZED_SPEND_SQL

_STATE = (
    "contract_transaction_unique_key", "award_or_idv_flag", "parent_award_id_piid", "award_id_piid", "idv_type",
    "modification_number", "product_or_service_code", "naics_code", "award_description",
    "federal_action_obligation", "recipient_name", "action_date", "funding_agency_name", "awarding_agency_name",
    "last_modified_date",
)

_PICK = ",\n       ".join(
    f"CASE WHEN c.contract_transaction_unique_key IS NOT NULL THEN c.{col} ELSE b.{col} END AS {col}"
    for col in _STATE[1:]
)

# Raw merged rows: newest archive version per key, replaced by the newest change, deletes removed.
MERGED_RAW_SQL = f"""
WITH b AS (SELECT DISTINCT ON (contract_transaction_unique_key) {', '.join(_STATE)} FROM spend_archive
           WHERE contract_transaction_unique_key IS NOT NULL
           ORDER BY contract_transaction_unique_key, last_modified_date DESC),
c AS (SELECT DISTINCT ON (contract_transaction_unique_key) * FROM spend_deltas
      WHERE contract_transaction_unique_key IS NOT NULL
      ORDER BY contract_transaction_unique_key, change_seq DESC)
SELECT coalesce(c.contract_transaction_unique_key, b.contract_transaction_unique_key) AS contract_transaction_unique_key,
       {_PICK},
       c.change_seq AS change_seq
FROM b FULL OUTER JOIN c ON b.contract_transaction_unique_key = c.contract_transaction_unique_key
WHERE c.correction_delete_ind IS DISTINCT FROM 'D'
"""

MERGED_ARCHIVE_SQL = f"""
SELECT {', '.join(c if c not in ('federal_action_obligation', 'action_date') else
                  ("TRY_CAST(federal_action_obligation AS DOUBLE) AS federal_action_obligation" if c ==
                   'federal_action_obligation' else "CAST(TRY_STRPTIME(action_date, '%Y-%m-%d') AS DATE) AS action_date")
                  for c in _STATE)}, change_seq
FROM ({MERGED_RAW_SQL})
"""

CATEGORIZED_INCREMENTAL_SQL = f"WITH merged_raw AS ({MERGED_RAW_SQL})\n" + CATEGORIZED_SPEND_SQL.replace(
    "FROM spend_archive", "FROM merged_raw"
)

CATEGORIZATION_DIFF_AFTER_DELTAS_SQL = f"""
WITH old AS ({CATEGORIZED_SPEND_SQL}),
new AS ({CATEGORIZED_INCREMENTAL_SQL}),
o AS (SELECT contract_transaction_unique_key AS k,
             list_sort(list_distinct(list((v2_level_1_category, v2_level_2_category, v2_level_3_category)))) AS s
      FROM old WHERE contract_transaction_unique_key IS NOT NULL GROUP BY 1),
n AS (SELECT contract_transaction_unique_key AS k,
             list_sort(list_distinct(list((v2_level_1_category, v2_level_2_category, v2_level_3_category)))) AS s
      FROM new WHERE contract_transaction_unique_key IS NOT NULL GROUP BY 1)
SELECT coalesce(o.k, n.k) AS contract_transaction_unique_key,
       CASE WHEN o.k IS NULL THEN 'added' WHEN n.k IS NULL THEN 'removed' ELSE 'changed' END AS status
FROM o FULL OUTER JOIN n ON o.k = n.k
WHERE o.k IS NULL OR n.k IS NULL OR o.s IS DISTINCT FROM n.s
"""
