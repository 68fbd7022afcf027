"""Reference SQL for the reporting jobs (views named after the input tables)."""

from __future__ import annotations

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.plans.reference_sql import (
    ENRICHED_ARCHIVE_SQL,
    VALID_TRANSACTIONS_SQL,
    rule_condition_sql,
    level_after_sql,
    winning_rule_sql,
    with_categorized,
    with_enriched,
)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


SPEND_BY_CATEGORY_SQL = with_categorized("""
SELECT v2_level_1_category, v2_level_2_category, v2_level_3_category, count(*) AS n_rows,
       sum(federal_action_obligation) AS total_obligation, count(DISTINCT unique_contract_id) AS n_contracts
FROM categorized GROUP BY ALL
""")

SPEND_BY_AGENCY_CATEGORY_SQL = with_categorized("""
SELECT awarding_agency_name, v2_level_1_category, count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM categorized GROUP BY ALL
""")

MONTHLY_SPEND_BY_LEVEL1_SQL = with_categorized("""
SELECT CAST(date_trunc('month', action_date) AS DATE) AS month, v2_level_1_category, count(*) AS n_rows,
       sum(federal_action_obligation) AS total_obligation
FROM categorized GROUP BY ALL
""")

EXCLUDED_SPEND_BY_REASON_SQL = with_enriched("""
SELECT CASE WHEN rule_id IN ('R10', 'R11', 'R12', 'R13', 'R14', 'R15') THEN rule_id ELSE 'TAXONOMY' END AS reason,
       count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM ruled WHERE v2_level_1_category = 'Excluded' GROUP BY ALL
""")

# Enriched rows with one match flag per rule and the winning rule.
FLAGGED_ROWS_SQL = (
    "SELECT e.*, "
    + ", ".join(f"{rule_condition_sql(r, 'e.')} AS m_{r.rule_id}" for r in DEFAULT_RULES)
    + f", {winning_rule_sql(DEFAULT_RULES, 'e.')} AS winner FROM ({ENRICHED_ARCHIVE_SQL}) e"
)

RULE_HIT_COUNTS_SQL = f"WITH flagged AS MATERIALIZED ({FLAGGED_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT {_q(r.rule_id)} AS rule_id, count(*) FILTER (WHERE m_{r.rule_id}) AS n_matched, "
    f"count(*) FILTER (WHERE winner = {_q(r.rule_id)}) AS n_won, "
    f"coalesce(sum(federal_action_obligation) FILTER (WHERE winner = {_q(r.rule_id)}), 0) AS won_obligation "
    "FROM flagged"
    for r in DEFAULT_RULES
)

RULE_OVERLAP_PAIRS_SQL = f"WITH flagged AS MATERIALIZED ({FLAGGED_ROWS_SQL})\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {_q(a.rule_id)} AS rule_a, {_q(b.rule_id)} AS rule_b, count(*) AS n_rows FROM flagged "
    f"WHERE m_{a.rule_id} AND m_{b.rule_id}"
    for i, a in enumerate(DEFAULT_RULES)
    for b in DEFAULT_RULES[i + 1 :]
) + "\n) WHERE n_rows > 0"

_MATCHED_LIST = "list_sort(list_distinct([" + ", ".join(
    f"CASE WHEN m_{r.rule_id} THEN {_q(r.rule_id)} END" for r in DEFAULT_RULES
) + "]))"

_L1_AFTER = level_after_sql("v2_level_1_category", "winner")
_L2_AFTER = level_after_sql("v2_level_2_category", "winner")
_L3_AFTER = level_after_sql("v2_level_3_category", "winner")

RULE_PRECEDENCE_LOSSES_SQL = f"""
WITH flagged AS MATERIALIZED ({FLAGGED_ROWS_SQL}),
listed AS (SELECT *, {_MATCHED_LIST} AS matched_rules FROM flagged),
final AS (SELECT contract_transaction_unique_key, matched_rules, winner, {_L1_AFTER} AS l1,
                 {_L2_AFTER} AS l2, {_L3_AFTER} AS l3 FROM listed WHERE len(matched_rules) >= 2)
SELECT contract_transaction_unique_key, matched_rules, winner AS winning_rule, l1 AS v2_level_1_category,
       CASE WHEN l1 = 'Excluded' THEN '' ELSE l2 END AS v2_level_2_category, l3 AS v2_level_3_category
FROM final
"""

UNMAPPED_PSC_REPORT_SQL = f"""
WITH flagged AS MATERIALIZED ({FLAGGED_ROWS_SQL})
SELECT product_or_service_code, count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation,
       count(*) FILTER (WHERE winner IS NOT NULL) AS n_rule_matched
FROM flagged WHERE psc_code IS NULL GROUP BY ALL
"""

INVENTORY_MATCH_RATE_SQL = f"""
WITH t AS ({VALID_TRANSACTIONS_SQL}),
m AS (SELECT t.*, t.unique_contract_id IN (SELECT unique_contract_id FROM contract_inventory) AS matched FROM t)
SELECT awarding_agency_name, count(*) AS n_rows, count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE matched) / count(*) AS match_share,
       coalesce(sum(federal_action_obligation) FILTER (WHERE matched), 0) AS matched_obligation
FROM m GROUP BY ALL
"""

CONTRACT_SPEND_ROLLUP_SQL = f"""
SELECT unique_contract_id, count(*) AS n_transactions, sum(federal_action_obligation) AS total_obligation,
       min(action_date) AS first_action_date, max(action_date) AS last_action_date,
       count(DISTINCT recipient_name) AS n_vendors
FROM ({VALID_TRANSACTIONS_SQL}) WHERE unique_contract_id IS NOT NULL GROUP BY ALL
"""

TOP_CONTRACTS_BY_SPEND_SQL = with_categorized("""
, per AS (SELECT v2_level_1_category, unique_contract_id, coalesce(sum(federal_action_obligation), 0) AS total_obligation
          FROM categorized WHERE v2_level_1_category IS NOT NULL AND unique_contract_id IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY v2_level_1_category
                  ORDER BY total_obligation DESC, unique_contract_id ASC) AS INTEGER) AS rank FROM per)
SELECT v2_level_1_category, rank, unique_contract_id, total_obligation FROM ranked WHERE rank <= 10
""")

TOP_VENDORS_BY_LEVEL2_SQL = with_categorized("""
, per AS (SELECT v2_level_2_category, recipient_name, coalesce(sum(federal_action_obligation), 0) AS total_obligation
          FROM categorized WHERE recipient_name IS NOT NULL AND v2_level_2_category IS NOT NULL
            AND v2_level_2_category <> '' GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY v2_level_2_category
                  ORDER BY total_obligation DESC, recipient_name ASC) AS INTEGER) AS rank FROM per)
SELECT v2_level_2_category, rank, recipient_name, total_obligation FROM ranked WHERE rank <= 5
""")

CUMULATIVE_CONTRACT_OBLIGATIONS_SQL = f"""
WITH t AS (SELECT * FROM ({VALID_TRANSACTIONS_SQL}) WHERE unique_contract_id IS NOT NULL AND action_date IS NOT NULL)
SELECT contract_transaction_unique_key, unique_contract_id, action_date, federal_action_obligation,
       coalesce(sum(federal_action_obligation) OVER (PARTITION BY unique_contract_id ORDER BY action_date
                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cumulative_obligation
FROM t
"""

DEOBLIGATION_REPORT_SQL = f"""
SELECT unique_contract_id, count(*) FILTER (WHERE federal_action_obligation < 0) AS n_negative,
       coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0) AS negative_total,
       coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS positive_total,
       coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0)
         + coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS net_total
FROM ({VALID_TRANSACTIONS_SQL}) WHERE unique_contract_id IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE federal_action_obligation < 0) > 0
"""

CATEGORY_TRANSITION_COUNTS_SQL = f"""
WITH flagged AS MATERIALIZED ({FLAGGED_ROWS_SQL})
SELECT v2_level_1_category AS from_level_1, {_L1_AFTER} AS to_level_1, winner AS rule_id,
       count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM flagged GROUP BY ALL
"""

IDLE_INVENTORY_CONTRACTS_SQL = f"""
SELECT * FROM contract_inventory i
WHERE NOT EXISTS (SELECT 1 FROM ({VALID_TRANSACTIONS_SQL}) t WHERE t.unique_contract_id = i.unique_contract_id)
"""

SPEND_BY_VEHICLE_TYPE_SQL = with_categorized("""
SELECT vehicle_type, v2_level_1_category, count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM categorized GROUP BY ALL
""")

CONTRACT_CEILING_UTILIZATION_SQL = f"""
WITH s AS (SELECT unique_contract_id, sum(federal_action_obligation) AS s FROM ({VALID_TRANSACTIONS_SQL})
           WHERE unique_contract_id IS NOT NULL GROUP BY ALL)
SELECT i.unique_contract_id, i.ceiling_amount, coalesce(s.s, 0) AS obligated,
       coalesce(s.s, 0) / i.ceiling_amount AS utilization
FROM contract_inventory i LEFT JOIN s ON i.unique_contract_id = s.unique_contract_id
WHERE i.ceiling_amount > 0
"""

PSC_NAICS_CROSSTAB_SQL = with_categorized("""
SELECT naics_code, v2_level_2_category, count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation
FROM categorized WHERE product_or_service_code = 'R431' GROUP BY ALL
""")

FISCAL_QUARTER_SPEND_PIVOT_SQL = with_categorized("""
, q AS (SELECT v2_level_1_category, federal_action_obligation AS a,
               CASE WHEN month(action_date) >= 10 THEN 1 WHEN month(action_date) <= 3 THEN 2
                    WHEN month(action_date) <= 6 THEN 3 ELSE 4 END AS fq
        FROM categorized WHERE action_date IS NOT NULL)
SELECT v2_level_1_category, sum(a) FILTER (WHERE fq = 1) AS q1, sum(a) FILTER (WHERE fq = 2) AS q2,
       sum(a) FILTER (WHERE fq = 3) AS q3, sum(a) FILTER (WHERE fq = 4) AS q4
FROM q GROUP BY ALL
""")

SPEND_CATEGORY_ROLLUP_SQL = with_categorized("""
SELECT 0 AS depth, NULL AS v2_level_1_category, NULL AS v2_level_2_category, NULL AS v2_level_3_category,
       count(*) AS n_rows, sum(federal_action_obligation) AS total_obligation FROM categorized
UNION ALL
SELECT 1, v2_level_1_category, NULL, NULL, count(*), sum(federal_action_obligation) FROM categorized GROUP BY 1, 2
UNION ALL
SELECT 2, v2_level_1_category, v2_level_2_category, NULL, count(*), sum(federal_action_obligation)
FROM categorized GROUP BY 1, 2, 3
UNION ALL
SELECT 3, v2_level_1_category, v2_level_2_category, v2_level_3_category, count(*), sum(federal_action_obligation)
FROM categorized GROUP BY 1, 2, 3, 4
""")


def _keyword_hit_counts_sql() -> str:
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ctes = [f"e AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL})"]
    selects = []
    for n, rule in enumerate(r for r in DEFAULT_RULES if r.kind == "keywords"):
        folded = f"translate({rule.text_column}, '{lower}', '{upper}')"
        flags = [f"coalesce(contains({folded}, {_q(k.translate(str.maketrans(lower, upper)))}), FALSE) AS f{i}"
                 for i, k in enumerate(rule.keywords)]
        total = " + ".join(f"CAST(f{i} AS INTEGER)" for i in range(len(rule.keywords)))
        codes = ", ".join(_q(c) for c in rule.psc_codes)
        ctes.append(
            f"h{n} AS MATERIALIZED (SELECT *, {total} AS n_hit FROM (SELECT {', '.join(flags)} FROM e "
            f"WHERE product_or_service_code IN ({codes})))"
        )
        for i, k in enumerate(rule.keywords):
            selects.append(
                f"SELECT {_q(rule.rule_id)} AS rule_id, {_q(k)} AS keyword, count(*) FILTER (WHERE f{i}) AS n_rows, "
                f"count(*) FILTER (WHERE f{i} AND n_hit = 1) AS n_only FROM h{n}"
            )
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


KEYWORD_HIT_COUNTS_SQL = _keyword_hit_counts_sql()

APPROX_TOP_VENDORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY est_rows DESC, recipient_name ASC) AS INTEGER) AS rank, recipient_name, est_rows
FROM (SELECT recipient_name, count(*) AS est_rows FROM spend_archive WHERE recipient_name IS NOT NULL GROUP BY 1)
ORDER BY est_rows DESC, recipient_name ASC LIMIT 20
"""
