"""Hand-worked rule cases: precedence, substring keywords, nulls and blanking."""

import pytest
from compare import canon_rows
from rows import enriched_frame, enriched_row

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.rules import apply_rules, blank_excluded_level2

# (case, psc, naics, description, vendor, defense, winner, L1, L2, L3)
CASES = [
    ("C01", "R431", "923130", "support", "Acme Inc", None, "R01", "T1", "Compensation and Benefits", "T3"),
    ("C02", "R431", "561611", "support", "Acme Inc", None, "R02", "T1", "Employee Relations", "T3"),
    ("C03", "R431", "813930", "support", "Acme Inc", None, "R03", "T1", "Human Capital Evaluation", "T3"),
    ("C04", "R431", "541612", "support", "Acme Inc", None, "R04", "T1", "Strategy, Policies, and Operations Plan", "T3"),
    ("C05", "R431", "561320", "support", "Acme Inc", None, "R05", "T1", "Talent Acquisition", "T3"),
    ("C06", "R430", "923130", "support", "Acme Inc", None, None, "T1", "T2", "T3"),
    ("C07", "S206", None, "Portable radio", "Acme Inc", "funding", "R06", "T1", "Security Systems",
     "Tactical Communication Equipment"),
    ("C08", "V127", None, "vehicle purchase", "Acme Inc", None, "R07", "T1", "Protective Apparel and Equipment",
     "Armored Vehicle Purchase"),
    ("C09", "8470", None, "template", "Acme Inc", None, "R08", "T1", "Protective Apparel and Equipment", "Body Armor"),
    ("C10", "8465", None, "radio holster and plate", "Acme Inc", None, "R09", "T1",
     "Protective Apparel and Equipment", "Law Enforcement Equipment and Apparel"),
    ("C11", "6350", None, "radio for prison", "Acme Inc", None, "R10", "Excluded", "", "Prison and Detention Supplies"),
    ("C12", "8470", None, "body armor", "Acme Inc", "awarding", "R11", "Excluded", "", "T3"),
    ("C13", "1005", None, "inmate uniform", "Acme Inc", "funding", "R11", "Excluded", "", "T3"),
    ("C14", "V127", None, "hotel purchase", "Acme Inc", None, "R12", "Excluded", "", "T3"),
    ("C15", "3770", None, None, "Davis Corp", None, "R13", "Excluded", "", "T3"),
    ("C16", "J088", None, "cattle feed", "Acme Inc", None, "R14", "Excluded", "", "T3"),
    ("C17", "8465", None, "firearm sight", "Acme Inc", None, "R15", "Excluded", "", "T3"),
    ("C18", "8710", None, "forest corn flour", "Acme Inc", None, None, "T1", "T2", "T3"),
    ("C19", "8710", None, "carbon", "Acme Inc", None, "R14", "Excluded", "", "T3"),
    ("C20", "8465", None, None, "Acme Inc", None, None, "T1", "T2", "T3"),
    # Odd rows: lower-case code, padded code, unicode that only looks like ASCII, null agency, null levels.
    ("C21", "r431", "923130", "support", "Acme Inc", None, None, "T1", "T2", "T3"),
    ("C22", "V127", None, "ＨＯＴＥＬ stay", "Acme Inc", None, None, "T1", "T2", "T3"),
    ("C23", "8470", None, "Body ARMOR", None, None, "R08", "T1", "Protective Apparel and Equipment", "Body Armor"),
]


@pytest.fixture(scope="module")
def outcome(spark):
    rows = [enriched_row(c[0], c[1], c[2] or "999999", c[3], c[4], c[5]) for c in CASES]
    df = enriched_frame(spark, rows)
    ruled = apply_rules(df, DEFAULT_RULES)
    return {r["contract_transaction_unique_key"]: r for r in blank_excluded_level2(ruled).collect()}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_case(outcome, case):
    row = outcome[case[0]]
    assert row["rule_id"] == case[6]
    assert (row["v2_level_1_category"], row["v2_level_2_category"], row["v2_level_3_category"]) == case[7:10]


def test_apply_rules_keeps_rows_and_other_columns(spark):
    rows = [enriched_row(f"K{i}", c[1], c[2] or "999999", c[3], c[4], c[5]) for i, c in enumerate(CASES)]
    rows.append(rows[0])  # an exact repeat stays
    df = enriched_frame(spark, rows)
    ruled = apply_rules(df, DEFAULT_RULES, keep_rule_id=False)
    assert ruled.count() == len(rows)
    keep = [c for c in df.columns if not c.startswith("v2_level")]
    assert canon_rows(ruled.select(*keep).collect()) == canon_rows(df.select(*keep).collect())


def test_blanking_is_idempotent(spark):
    rows = [enriched_row("K1", "9999", levels=("Excluded", "L2", "L3")), enriched_row("K2", "1234", levels=(None, "x", "y"))]
    once = blank_excluded_level2(enriched_frame(spark, rows))
    twice = blank_excluded_level2(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["contract_transaction_unique_key"]: r["v2_level_2_category"] for r in once.collect()}
    assert got == {"K1": "", "K2": "x"}


def test_rule_catalogue_lists():
    by_id = {r.rule_id: r for r in DEFAULT_RULES}
    assert [r.rule_id for r in DEFAULT_RULES] == [f"R{i:02d}" for i in range(1, 16)]
    assert len(by_id["R09"].keywords) == 15
    assert len(by_id["R13"].keywords) == 88 and by_id["R13"].keywords == by_id["R14"].keywords
    assert len(by_id["R15"].keywords) == 35
    assert len(by_id["R10"].psc_codes) == 29
    assert {"ENVI ", "FL ", "RAPT ", "ARB"} <= set(by_id["R14"].keywords)
