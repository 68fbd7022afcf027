"""Reference SQL for the history jobs: every state of the archive is written out in full and compared."""

from __future__ import annotations

from spendcat.operators.deltas import STATE_COLUMNS
from spendcat.plans.reference_sql import categorized_spend_sql

_COLUMNS = ", ".join(STATE_COLUMNS)

# All rows of all states: the archive alone (null date) and the archive after each delivery.
STATE_ROWS_SQL = f"""
WITH states AS (SELECT CAST(NULL AS DATE) AS state UNION ALL SELECT DISTINCT delta_file_date FROM spend_deltas),
base AS (SELECT DISTINCT ON (contract_transaction_unique_key) {_COLUMNS} FROM spend_archive
         WHERE contract_transaction_unique_key IS NOT NULL
         ORDER BY contract_transaction_unique_key, last_modified_date DESC),
applied AS (SELECT DISTINCT ON (state, contract_transaction_unique_key) state, spend_deltas.*
            FROM states JOIN spend_deltas ON delta_file_date <= state
            WHERE contract_transaction_unique_key IS NOT NULL
            ORDER BY state, contract_transaction_unique_key, change_seq DESC)
SELECT state, CAST(NULL AS BIGINT) AS change_seq, {_COLUMNS} FROM states CROSS JOIN base
WHERE NOT EXISTS (SELECT 1 FROM applied WHERE applied.state = states.state
                  AND applied.contract_transaction_unique_key = base.contract_transaction_unique_key)
UNION ALL
SELECT state, change_seq, {_COLUMNS} FROM applied WHERE correction_delete_ind IS DISTINCT FROM 'D'
"""

_TYPED = {
    "federal_action_obligation": "TRY_CAST(any_value(federal_action_obligation) AS DOUBLE)",
    "action_date": "CAST(TRY_STRPTIME(any_value(action_date), '%Y-%m-%d') AS DATE)",
}
_VALUES = ", ".join(f"{_TYPED.get(c, f'any_value({c})')} AS {c}" for c in STATE_COLUMNS[1:])

TRANSACTION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT contract_transaction_unique_key, {_VALUES}, change_seq,
         CASE WHEN count(state) = count(*) THEN min(state) END AS valid_from, max(state) AS last_state
  FROM ({STATE_ROWS_SQL}) GROUP BY contract_transaction_unique_key, change_seq)
SELECT versions.* EXCLUDE (last_state),
       (SELECT min(delta_file_date) FROM spend_deltas WHERE last_state IS NULL OR delta_file_date > last_state) AS valid_to
FROM versions
"""

SPEND_RESTATEMENT_BY_DELIVERY_SQL = f"""
WITH state_rows AS ({STATE_ROWS_SQL})
SELECT state AS delta_file_date, v2_level_1_category, count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM ({categorized_spend_sql("state_rows", ("state",))}) GROUP BY ALL
"""
