"""Reference SQL for the categorization, for checking the Spark jobs.

The text is plain SQL over views named after the input tables
(``spend_archive``, ``contract_inventory``, ``category_taxonomy``,
``spend_deltas``). It states each result row by row, with no Spark, so the
tests can run it in another engine and compare. The rule conditions are
written out from the same catalogue the jobs use; the catalogue itself is
checked by hand-worked cases in the tests.
"""

from __future__ import annotations

import string

from spendcat.operators.catalog import DEFAULT_RULES, RADIO_LEVEL2_RULE, rules_by_id
from spendcat.operators.rules import Rule

_LOWER, _UPPER = string.ascii_lowercase, string.ascii_uppercase


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in_list(values) -> str:
    return "(" + ", ".join(_quote(v) for v in values) + ")"


def rule_condition_sql(rule: Rule, prefix: str = "") -> str:
    """SQL for one rule's predicate, null counting as false."""
    psc = f"{prefix}product_or_service_code IN {_in_list(rule.psc_codes)}"
    if rule.kind == "naics":
        cond = f"{prefix}naics_code IN {_in_list(rule.values)}"
    elif rule.kind == "agency":
        a = _quote(rule.values[0])
        cond = f"({prefix}awarding_agency_name = {a} OR {prefix}funding_agency_name = {a})"
    else:
        folded = f"translate({prefix}{rule.text_column}, '{_LOWER}', '{_UPPER}')"
        hits = [f"contains({folded}, {_quote(k)})" for k in rule.keywords]
        cond = "(" + " OR ".join(hits) + ")" if hits else "FALSE"
    return f"coalesce({psc} AND {cond}, FALSE)"


def winning_rule_sql(rules=DEFAULT_RULES, prefix: str = "") -> str:
    branches = " ".join(f"WHEN {rule_condition_sql(r, prefix)} THEN {_quote(r.rule_id)}" for r in reversed(rules))
    return f"CASE {branches} ELSE NULL END"


def level_after_sql(level: str, rule_col: str, rules=DEFAULT_RULES) -> str:
    branches = []
    for r in rules:
        for name, value in r.assign:
            if name == level:
                branches.append(f"WHEN {rule_col} = {_quote(r.rule_id)} THEN {_quote(value)}")
    if not branches:
        return level
    return f"CASE {' '.join(branches)} ELSE {level} END"


def valid_transactions_sql(source: str = "spend_archive", carry: tuple[str, ...] = ()) -> str:
    """In-scope rows of ``source`` with typed amount and date and the contract id."""
    extra = "".join(f", {c}" for c in carry)
    return f"""
SELECT award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type, product_or_service_code,
       naics_code, award_description,
       TRY_CAST(federal_action_obligation AS DOUBLE) AS federal_action_obligation,
       recipient_name, contract_transaction_unique_key,
       CAST(TRY_STRPTIME(action_date, '%Y-%m-%d') AS DATE) AS action_date,
       funding_agency_name, awarding_agency_name,
       CASE WHEN length(parent_award_id_piid) >= 3 THEN parent_award_id_piid ELSE award_id_piid END
         AS unique_contract_id{extra}
FROM {source}
WHERE length(product_or_service_code) = 4
  AND (award_or_idv_flag = 'AWARD' OR (award_or_idv_flag = 'IDV' AND idv_type = 'IDC'))
"""


def enriched_archive_sql(source: str = "spend_archive", carry: tuple[str, ...] = ()) -> str:
    extra = "".join(f", t.{c}" for c in carry)
    return f"""
SELECT t.unique_contract_id, t.award_or_idv_flag, t.parent_award_id_piid, t.award_id_piid, t.idv_type,
       t.product_or_service_code, t.naics_code, t.award_description, t.federal_action_obligation,
       t.recipient_name, t.contract_transaction_unique_key, t.action_date, t.funding_agency_name,
       t.awarding_agency_name, i.contract_name, i.vehicle_type, i.managing_agency, i.period_start,
       i.period_end, i.ceiling_amount, i.solution_status, x.psc_code, x.v2_level_1_category,
       x.v2_level_2_category, x.v2_level_3_category, x.psc_name{extra}
FROM ({valid_transactions_sql(source, carry)}) t
LEFT JOIN contract_inventory i ON t.unique_contract_id = i.unique_contract_id
LEFT JOIN category_taxonomy x ON t.product_or_service_code = x.psc_code
"""


def ruled_archive_sql(source: str = "spend_archive", carry: tuple[str, ...] = ()) -> str:
    extra = "".join(f", {c}" for c in carry)
    return f"""
SELECT unique_contract_id, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type,
       product_or_service_code, naics_code, award_description, federal_action_obligation, recipient_name,
       contract_transaction_unique_key, action_date, funding_agency_name, awarding_agency_name,
       contract_name, vehicle_type, managing_agency, period_start, period_end, ceiling_amount,
       solution_status, psc_code,
       {level_after_sql('v2_level_1_category', 'rule_id')} AS v2_level_1_category,
       {level_after_sql('v2_level_2_category', 'rule_id')} AS v2_level_2_category,
       {level_after_sql('v2_level_3_category', 'rule_id')} AS v2_level_3_category,
       psc_name, rule_id{extra}
FROM (SELECT *, {winning_rule_sql()} AS rule_id FROM ({enriched_archive_sql(source, carry)}))
"""


def categorized_spend_sql(source: str = "spend_archive", carry: tuple[str, ...] = ()) -> str:
    extra = "".join(f", {c}" for c in carry)
    return f"""
SELECT unique_contract_id, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type,
       product_or_service_code, naics_code, award_description, federal_action_obligation, recipient_name,
       contract_transaction_unique_key, action_date, funding_agency_name, awarding_agency_name,
       contract_name, vehicle_type, managing_agency, period_start, period_end, ceiling_amount,
       solution_status, psc_code, v2_level_1_category, v2_level_3_category, psc_name,
       CASE WHEN v2_level_1_category = 'Excluded' THEN '' ELSE v2_level_2_category END AS v2_level_2_category{extra}
FROM ({ruled_archive_sql(source, carry)})
"""


VALID_TRANSACTIONS_SQL = valid_transactions_sql()
ENRICHED_ARCHIVE_SQL = enriched_archive_sql()
RULED_ARCHIVE_SQL = ruled_archive_sql()
CATEGORIZED_SPEND_SQL = categorized_spend_sql()


def with_categorized(body: str) -> str:
    """SQL that first names the categorized rows ``categorized``, then runs ``body``."""
    return f"WITH categorized AS MATERIALIZED ({CATEGORIZED_SPEND_SQL})\n{body}"


def with_enriched(body: str) -> str:
    """SQL that names the enriched rows ``enriched`` and the ruled rows ``ruled``."""
    return f"WITH enriched AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL}), ruled AS MATERIALIZED ({RULED_ARCHIVE_SQL})\n{body}"


ENRICHED_COLUMNS = (
    "unique_contract_id, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type, "
    "product_or_service_code, naics_code, award_description, federal_action_obligation, recipient_name, "
    "contract_transaction_unique_key, action_date, funding_agency_name, awarding_agency_name, "
    "contract_name, vehicle_type, managing_agency, period_start, period_end, ceiling_amount, "
    "solution_status, psc_code"
)


def rule_matches_sql(rules, source: str | None = None) -> str:
    """One row per (rule, matched enriched row), levels set by that rule alone.

    ``source`` names a relation holding the enriched rows; by default they
    are computed inline.
    """
    source = source or f"({ENRICHED_ARCHIVE_SQL})"
    parts = []
    for r in rules:
        levels = []
        for level in ("v2_level_1_category", "v2_level_2_category", "v2_level_3_category"):
            value = dict(r.assign).get(level)
            levels.append(f"{_quote(value)} AS {level}" if value is not None else level)
        parts.append(
            f"SELECT {ENRICHED_COLUMNS}, {', '.join(levels)}, psc_name, {_quote(r.rule_id)} AS rule_id "
            f"FROM {source} WHERE {rule_condition_sql(r)}"
        )
    return "\nUNION ALL\n".join(parts)


ARCHIVE_RAW_COLUMNS = (
    "contract_transaction_unique_key, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type, "
    "modification_number, product_or_service_code, naics_code, award_description, federal_action_obligation, "
    "recipient_name, action_date, funding_agency_name, awarding_agency_name, last_modified_date, archive_part"
)

FILTER_VALID_PSC_SQL = f"SELECT {ARCHIVE_RAW_COLUMNS} FROM spend_archive WHERE length(product_or_service_code) = 4"

DERIVE_CONTRACT_ID_SQL = """
SELECT contract_transaction_unique_key, parent_award_id_piid, award_id_piid,
       CASE WHEN length(parent_award_id_piid) >= 3 THEN parent_award_id_piid ELSE award_id_piid END
         AS unique_contract_id
FROM spend_archive
"""

JOIN_INVENTORY_SQL = f"""
SELECT t.*, i.contract_name, i.vehicle_type, i.managing_agency, i.period_start, i.period_end,
       i.ceiling_amount, i.solution_status
FROM ({VALID_TRANSACTIONS_SQL}) t LEFT JOIN contract_inventory i ON t.unique_contract_id = i.unique_contract_id
"""

JOIN_TAXONOMY_SQL = f"""
SELECT t.*, x.psc_code, x.v2_level_1_category, x.v2_level_2_category, x.v2_level_3_category, x.psc_name
FROM ({VALID_TRANSACTIONS_SQL}) t LEFT JOIN category_taxonomy x ON t.product_or_service_code = x.psc_code
"""

BLANKED_LEVEL2_SQL = f"""
SELECT {ENRICHED_COLUMNS}, v2_level_1_category,
       CASE WHEN v2_level_1_category = 'Excluded' THEN '' ELSE v2_level_2_category END AS v2_level_2_category,
       v2_level_3_category, psc_name
FROM ({RULED_ARCHIVE_SQL})
"""

DISTINCT_LEVEL1_SQL = f"SELECT DISTINCT v2_level_1_category FROM ({ENRICHED_ARCHIVE_SQL})"

WITH_CURRENCY_SQL = """
SELECT contract_transaction_unique_key, a AS federal_action_obligation,
       CASE WHEN a IS NULL THEN NULL
            ELSE (CASE WHEN a < 0 THEN '-$' ELSE '$' END) || format('{:,.2f}', abs(a)) END AS currency
FROM (SELECT contract_transaction_unique_key, TRY_CAST(federal_action_obligation AS DOUBLE) AS a FROM spend_archive)
"""


def matched_keys_sql(rules=DEFAULT_RULES) -> str:
    return (
        f"WITH enriched AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL})\n"
        f"SELECT rule_id, contract_transaction_unique_key FROM ({rule_matches_sql(rules, 'enriched')})"
    )


MATCHED_KEYS_SQL = matched_keys_sql()

ANTI_JOIN_KEYS_SQL = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL}),
matched AS MATERIALIZED (SELECT contract_transaction_unique_key FROM ({rule_matches_sql(DEFAULT_RULES, 'enriched')}))
SELECT * FROM enriched e
WHERE e.contract_transaction_unique_key IS NULL
   OR e.contract_transaction_unique_key NOT IN (
        SELECT contract_transaction_unique_key FROM matched WHERE contract_transaction_unique_key IS NOT NULL)
"""

RECLASSIFIED_BY_PSC_NAICS_SQL = rule_matches_sql(rules_by_id(("R01", "R02", "R03", "R04", "R05")))
REFINED_LEVEL2_BY_KEYWORD_SQL = rule_matches_sql((RADIO_LEVEL2_RULE,))
REFINED_LEVELS_BY_KEYWORD_SQL = rule_matches_sql(rules_by_id(("R06", "R07", "R08", "R09")))
EXCLUDED_WITH_REASON_SQL = rule_matches_sql(rules_by_id(("R10",)))
EXCLUDED_BY_AGENCY_SQL = rule_matches_sql(rules_by_id(("R11",)))
EXCLUDED_BY_DESCRIPTION_SQL = rule_matches_sql(rules_by_id(("R12", "R14", "R15")))
EXCLUDED_BY_VENDOR_SQL = rule_matches_sql(rules_by_id(("R13",)))

_ENRICHED_ALL = ENRICHED_COLUMNS + ", v2_level_1_category, v2_level_2_category, v2_level_3_category, psc_name"

UPSERT_BY_KEY_SQL = f"""
WITH e AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL}),
u AS MATERIALIZED (SELECT {_ENRICHED_ALL} FROM ({rule_matches_sql(rules_by_id(("R11",)), 'e')}))
SELECT * FROM e
WHERE contract_transaction_unique_key IS NULL
   OR contract_transaction_unique_key NOT IN (SELECT contract_transaction_unique_key FROM u
                                              WHERE contract_transaction_unique_key IS NOT NULL)
UNION ALL
SELECT * FROM u
"""


def key_replacement_sql(rules=DEFAULT_RULES) -> str:
    """Replacement by key, rule after rule, written as one step per rule."""
    steps = [f"s0 AS MATERIALIZED (SELECT {_ENRICHED_ALL} FROM ({ENRICHED_ARCHIVE_SQL}))"]
    for i, rule in enumerate(rules, start=1):
        m = f"m{i}"
        steps.append(f"{m} AS MATERIALIZED (SELECT {_ENRICHED_ALL} FROM ({rule_matches_sql((rule,), 's0')}))")
        steps.append(
            f"s{i} AS MATERIALIZED (SELECT * FROM s{i - 1} WHERE contract_transaction_unique_key IS NULL "
            f"OR contract_transaction_unique_key NOT IN (SELECT contract_transaction_unique_key FROM {m} "
            f"WHERE contract_transaction_unique_key IS NOT NULL) UNION ALL SELECT * FROM {m})"
        )
    last = f"s{len(rules)}"
    return "WITH " + ",\n".join(steps) + f"""
SELECT unique_contract_id, award_or_idv_flag, parent_award_id_piid, award_id_piid, idv_type,
       product_or_service_code, naics_code, award_description, federal_action_obligation, recipient_name,
       contract_transaction_unique_key, action_date, funding_agency_name, awarding_agency_name,
       contract_name, vehicle_type, managing_agency, period_start, period_end, ceiling_amount,
       solution_status, psc_code, v2_level_1_category, v2_level_3_category, psc_name,
       CASE WHEN v2_level_1_category = 'Excluded' THEN '' ELSE v2_level_2_category END AS v2_level_2_category
FROM {last}
"""


KEY_REPLACEMENT_SQL = key_replacement_sql()

_CURRENCY = (
    "CASE WHEN federal_action_obligation IS NULL THEN NULL ELSE "
    "(CASE WHEN federal_action_obligation < 0 THEN '-$' ELSE '$' END) || format('{:,.2f}', abs(federal_action_obligation)) END"
)

RULE_AUDIT_SQL = f"""
WITH enriched AS MATERIALIZED ({ENRICHED_ARCHIVE_SQL}),
a AS (
  SELECT rule_id, contract_transaction_unique_key, v2_level_1_category, v2_level_2_category, v2_level_3_category,
         federal_action_obligation FROM ({rule_matches_sql(DEFAULT_RULES, 'enriched')})
  UNION ALL
  SELECT 'BLANK', contract_transaction_unique_key, v2_level_1_category, v2_level_2_category, v2_level_3_category,
         federal_action_obligation FROM ({CATEGORIZED_SPEND_SQL}) WHERE v2_level_1_category = 'Excluded')
SELECT *, {_CURRENCY} AS currency FROM a
"""

RULE_AUDIT_PREVIEW_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY rule_id ORDER BY contract_transaction_unique_key ASC NULLS LAST,
                  v2_level_1_category ASC NULLS FIRST, v2_level_2_category ASC NULLS FIRST,
                  v2_level_3_category ASC NULLS FIRST, federal_action_obligation ASC NULLS FIRST) AS rn
           FROM ({RULE_AUDIT_SQL}))
SELECT rule_id, CAST(rn AS INTEGER) AS rank, contract_transaction_unique_key, v2_level_1_category,
       v2_level_2_category, v2_level_3_category, federal_action_obligation, currency
FROM r WHERE rn <= 20
"""
