"""Reference SQL for the contract reports (views named after the input tables)."""

from __future__ import annotations

from dataclasses import replace

from spendcat.operators.catalog import DEFAULT_RULES, rules_by_id
from spendcat.plans.analytics_sql import CONTRACT_FAMILY_COMPONENTS_SQL
from spendcat.plans.reference_sql import CATEGORIZED_SPEND_SQL, VALID_TRANSACTIONS_SQL, level_after_sql, winning_rule_sql

# Transactions are numbered, so that all categorized rows of one can be looked at together.
SPEND_UNDER_MANAGEMENT_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS n, * FROM ({VALID_TRANSACTIONS_SQL})),
ruled AS (SELECT n, {level_after_sql("v2_level_1_category", winning_rule_sql())} AS level_1
          FROM t LEFT JOIN category_taxonomy ON product_or_service_code = psc_code),
scope AS (SELECT * FROM t WHERE n IN (SELECT n FROM ruled WHERE level_1 IS DISTINCT FROM 'Excluded')),
flagged AS (SELECT *,
  EXISTS (SELECT 1 FROM contract_inventory i WHERE i.unique_contract_id = scope.unique_contract_id
          AND solution_status IN ('BIC', 'TIER 1', 'TIER 2')) AS managed,
  EXISTS (SELECT 1 FROM contract_inventory i WHERE i.unique_contract_id = scope.unique_contract_id
          AND solution_status = 'BIC') AS best FROM scope),
sums AS (SELECT awarding_agency_name, count(*) AS n_rows, coalesce(sum(federal_action_obligation), 0) AS in_scope_obligation,
         coalesce(sum(federal_action_obligation) FILTER (WHERE managed), 0) AS managed_obligation,
         coalesce(sum(federal_action_obligation) FILTER (WHERE best), 0) AS bic_obligation FROM flagged GROUP BY ALL)
SELECT *, managed_obligation / nullif(in_scope_obligation, 0) AS managed_share,
       bic_obligation / nullif(in_scope_obligation, 0) AS bic_share FROM sums
"""

SPEND_BY_CONTRACT_FAMILY_SQL = f"""
SELECT coalesce(family_id, unique_contract_id) AS family_id, v2_level_1_category, count(*) AS n_rows,
       count(DISTINCT unique_contract_id) AS n_contracts, sum(federal_action_obligation) AS total_obligation
FROM ({CATEGORIZED_SPEND_SQL}) c LEFT JOIN ({CONTRACT_FAMILY_COMPONENTS_SQL}) f ON unique_contract_id = piid
GROUP BY ALL
"""

SPEND_OUTSIDE_CONTRACT_PERIOD_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS n, * FROM ({VALID_TRANSACTIONS_SQL}) WHERE action_date IS NOT NULL),
compared AS (SELECT t.*, CASE WHEN period_end < period_start THEN NULL
                              WHEN action_date < period_start THEN period_start - action_date
                              WHEN action_date > period_end THEN action_date - period_end ELSE 0 END AS days
             FROM t JOIN contract_inventory USING (unique_contract_id))
SELECT contract_transaction_unique_key, unique_contract_id, awarding_agency_name, action_date,
       federal_action_obligation, min(days) AS days_outside
FROM compared GROUP BY n, contract_transaction_unique_key, unique_contract_id, awarding_agency_name, action_date,
         federal_action_obligation HAVING coalesce(min(days), 1) > 0
"""

INVENTORY_MATCH_REPAIRS_SQL = f"""
WITH t AS (SELECT *, unique_contract_id AS id FROM ({VALID_TRANSACTIONS_SQL})),
i AS (SELECT DISTINCT unique_contract_id AS id FROM contract_inventory),
pairs AS (SELECT i.id AS inventory_id, t.id AS contract_id, count(*) AS n_rows, coalesce(sum(federal_action_obligation), 0) AS total_obligation
          FROM i JOIN t ON upper(regexp_replace(i.id, '[^A-Za-z0-9]', '', 'g')) = upper(regexp_replace(t.id, '[^A-Za-z0-9]', '', 'g'))
          WHERE regexp_matches(i.id, '[A-Za-z0-9]') AND i.id NOT IN (SELECT id FROM t WHERE id IS NOT NULL)
            AND t.id NOT IN (SELECT id FROM i WHERE id IS NOT NULL) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY inventory_id) > 1 OR count(*) OVER (PARTITION BY contract_id) > 1 AS is_ambiguous FROM pairs
"""

_ARMOR, _GEAR = rules_by_id(("R08", "R09"))
_READINGS = {"": DEFAULT_RULES, "literal_": [replace(r, values=_ARMOR.values) if r == _GEAR else r for r in DEFAULT_RULES]}
_WINNERS = ", ".join(f"{winning_rule_sql(rules)} AS {name}winner" for name, rules in _READINGS.items())
_LEVELS = ", ".join(
    f"{level_after_sql(f'v2_level_{n}_category', f'{name}winner', rules)} AS {name}level_{n}"
    for name, rules in _READINGS.items()
    for n in (1, 2, 3)
)

LITERAL_READING_DIFFERENCES_SQL = f"""
WITH pairs AS (SELECT *, {_WINNERS} FROM ({VALID_TRANSACTIONS_SQL})
               LEFT JOIN category_taxonomy ON product_or_service_code = psc_code),
levels AS (SELECT *, {_LEVELS}, parent_award_id_piid IS NULL AND unique_contract_id IS NOT NULL AS contract_id_lost FROM pairs),
rows AS (SELECT level_1 AS v2_level_1_category,
  CASE WHEN level_1 = 'Excluded' THEN '' ELSE level_2 END AS v2_level_2_category, level_3 AS v2_level_3_category,
  CASE WHEN literal_level_1 = 'Excluded' THEN '' ELSE literal_level_2 END AS literal_level_2_category,
  literal_level_3 AS literal_level_3_category, contract_id_lost,
  contract_id_lost AND unique_contract_id IN (SELECT unique_contract_id FROM contract_inventory) AS match_lost,
  federal_action_obligation FROM levels)
SELECT * EXCLUDE (federal_action_obligation), count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM rows WHERE contract_id_lost OR v2_level_2_category IS DISTINCT FROM literal_level_2_category
  OR v2_level_3_category IS DISTINCT FROM literal_level_3_category GROUP BY ALL
"""
