"""Reference SQL for the buyers' reports (views named after the input tables): every pair is compared."""

from __future__ import annotations

from spendcat.plans.deltas_sql import MERGED_ARCHIVE_SQL
from spendcat.plans.quality_sql import LATEST_TRANSACTION_VERSIONS_SQL
from spendcat.plans.reference_sql import VALID_TRANSACTIONS_SQL, level_after_sql, winning_rule_sql

OVERLAPPING_CONTRACT_PERIODS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS n, * FROM ({VALID_TRANSACTIONS_SQL})),
won AS (SELECT *, {winning_rule_sql()} AS winner FROM t),
ruled AS (SELECT DISTINCT n, awarding_agency_name AS agency, unique_contract_id AS id, federal_action_obligation AS amount,
                 {level_after_sql("v2_level_2_category", "winner")} AS category
          FROM won LEFT JOIN category_taxonomy ON product_or_service_code = psc_code
          WHERE {level_after_sql("v2_level_1_category", "winner")} IS DISTINCT FROM 'Excluded'),
spend AS (SELECT agency, category, id, sum(amount) AS amount FROM ruled
          WHERE agency IS NOT NULL AND category != '' GROUP BY ALL),
periods AS (SELECT DISTINCT unique_contract_id AS id, period_start AS s, coalesce(period_end, DATE '9999-12-31') AS e
            FROM contract_inventory WHERE period_end IS NULL OR period_end >= period_start),
held AS (SELECT * FROM spend JOIN periods USING (id)),
pairs AS (SELECT DISTINCT a.agency, a.category, a.id, a.amount FROM held a JOIN held b
          ON a.agency = b.agency AND a.category = b.category AND a.id != b.id AND a.s <= b.e AND b.s <= a.e),
days AS (SELECT d.agency, d.category, d.s AS day, count(DISTINCT h.id) AS running FROM held d JOIN held h
         ON d.agency = h.agency AND d.category = h.category AND d.s BETWEEN h.s AND h.e GROUP BY ALL),
peaks AS (SELECT DISTINCT ON (agency, category) * FROM days ORDER BY agency, category, running DESC, day)
SELECT agency AS awarding_agency_name, category AS v2_level_2_category, count(*) AS n_contracts,
       coalesce(sum(amount), 0) AS total_obligation, any_value(running) AS max_parallel, any_value(day) AS peak_start
FROM pairs JOIN peaks USING (agency, category) GROUP BY ALL
"""

BYPASSED_CONTRACT_SPEND_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS n, * FROM ({VALID_TRANSACTIONS_SQL})),
won AS (SELECT *, {winning_rule_sql()} AS winner FROM t),
spend AS (SELECT DISTINCT n, awarding_agency_name AS agency, unique_contract_id AS id, action_date AS day, federal_action_obligation AS amount,
                 {level_after_sql("v2_level_2_category", "winner")} AS category
          FROM won LEFT JOIN category_taxonomy ON product_or_service_code = psc_code
          WHERE {level_after_sql("v2_level_1_category", "winner")} IS DISTINCT FROM 'Excluded'
            AND awarding_agency_name IS NOT NULL AND action_date IS NOT NULL),
named AS (SELECT * FROM spend WHERE category != ''),
best AS (SELECT DISTINCT agency, category, period_start AS s, period_end AS e
         FROM named JOIN contract_inventory ON id = unique_contract_id
         WHERE id IN (SELECT unique_contract_id FROM contract_inventory WHERE solution_status = 'BIC')),
judged AS (SELECT *, NOT EXISTS (SELECT 1 FROM contract_inventory WHERE unique_contract_id = id
                                 AND solution_status IN ('BIC', 'TIER 1', 'TIER 2'))
                     AND EXISTS (SELECT 1 FROM best WHERE best.agency = named.agency AND best.category = named.category
                                 AND s <= day AND (e IS NULL OR day <= e)) AS bypasses FROM named)
SELECT agency AS awarding_agency_name, category AS v2_level_2_category, count(*) AS n_rows,
       coalesce(sum(amount), 0) AS total_obligation, count(*) FILTER (WHERE bypasses) AS n_bypassing,
       coalesce(sum(amount) FILTER (WHERE bypasses), 0) AS bypassing_obligation
FROM judged GROUP BY ALL HAVING count(*) FILTER (WHERE bypasses) > 0
"""

SPLIT_PURCHASE_ALERTS_SQL = rf"""
WITH p AS (
  SELECT awarding_agency_name AS agency, award_id_piid AS award, CAST(TRY_STRPTIME(action_date, '%Y-%m-%d') AS DATE) AS day,
         regexp_replace(regexp_replace(upper(recipient_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS vendor,
         TRY_CAST(federal_action_obligation AS DOUBLE) AS amount
  FROM ({LATEST_TRANSACTION_VERSIONS_SQL}) WHERE award_or_idv_flag = 'AWARD'),
small AS (SELECT * FROM p WHERE amount > 0 AND amount <= 10000 AND agency IS NOT NULL AND vendor IS NOT NULL AND day IS NOT NULL)
SELECT d.agency AS awarding_agency_name, d.vendor, d.day AS window_end, count(DISTINCT award) AS n_awards,
       count(*) AS n_rows, sum(amount) AS total_obligation
FROM (SELECT DISTINCT agency, vendor, day FROM small) d
JOIN small s ON s.agency = d.agency AND s.vendor = d.vendor AND s.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL HAVING count(DISTINCT award) > 1 AND round(sum(amount), 2) > 10000
"""

AWARD_COST_GROWTH_SQL = f"""
WITH a AS (SELECT award_id_piid, parent_award_id_piid,
                  coalesce(sum(federal_action_obligation) FILTER (WHERE modification_number = '0'), 0) AS base_obligation,
                  coalesce(sum(federal_action_obligation) FILTER (WHERE modification_number IS DISTINCT FROM '0'), 0) AS modification_obligation,
                  count(*) FILTER (WHERE modification_number IS DISTINCT FROM '0') AS n_modifications
           FROM ({MERGED_ARCHIVE_SQL}) WHERE award_or_idv_flag = 'AWARD' GROUP BY ALL)
SELECT *, modification_obligation / base_obligation AS growth_share
FROM a WHERE n_modifications > 0 AND round(base_obligation, 2) > 0
"""

MODIFICATION_BURSTS_SQL = f"""
WITH m AS (SELECT award_id_piid, parent_award_id_piid, CAST(action_date AS DATE) AS day, federal_action_obligation AS amount
           FROM ({MERGED_ARCHIVE_SQL})
           WHERE award_or_idv_flag = 'AWARD' AND modification_number IS DISTINCT FROM '0'
             AND action_date IS NOT NULL AND award_id_piid IS NOT NULL),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY award_id_piid, parent_award_id_piid ORDER BY day) AS gap FROM m),
runs AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 30)
                   OVER (PARTITION BY award_id_piid, parent_award_id_piid ORDER BY day) AS run FROM gaps)
SELECT award_id_piid, parent_award_id_piid, min(day) AS first_day, max(day) AS last_day,
       count(*) AS n_modifications, coalesce(sum(amount), 0) AS total_obligation
FROM runs GROUP BY award_id_piid, parent_award_id_piid, run HAVING count(*) >= 3
"""
