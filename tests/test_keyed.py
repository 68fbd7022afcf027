"""Key operators: anti join, upsert, and replacement by key against a step-by-step fold."""

from functools import reduce

from compare import canon_rows
from rows import enriched_frame, enriched_row

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.keyed import anti_join_keys, categorize_by_key_replacement, matched_keys, upsert_by_key
from spendcat.operators.rules import blank_excluded_level2, rule_matches


def _rows():
    return [
        enriched_row("K1", "8470", description="body armor", defense="awarding"),  # R08 and R11
        enriched_row("K1", "8470", description="office chairs"),  # shares K1, matches nothing
        enriched_row("K2", "R431", naics="923130"),  # R01
        enriched_row("K3", "7030"),  # no rule
        enriched_row(None, "V127", description="hotel purchase"),  # null key, R07 and R12
        enriched_row(None, "7030"),  # null key, no rule
        enriched_row("K4", "6350", description="radio for prison"),  # R06 and R10
        enriched_row("K4", "6350", description="radio for prison"),  # exact repeat
    ]


def _canon(df):
    return canon_rows(df.select(*sorted(df.columns)).collect())


def test_replacement_closed_form_equals_fold(spark):
    contested = [  # one key, three rules
        enriched_row("K5", "6350", description="radio"),
        enriched_row("K5", "8470", description="body armor", defense="awarding"),
        enriched_row("K5", "R431", naics="923130"),
    ]
    enriched = enriched_frame(spark, _rows() + contested)
    folded = enriched
    for rule in DEFAULT_RULES:
        matches = rule_matches(enriched, (rule,)).drop("rule_id")
        folded = upsert_by_key(folded, matches)
    expected = blank_excluded_level2(folded)
    got = categorize_by_key_replacement(enriched, DEFAULT_RULES)
    assert _canon(got) == _canon(expected)


def test_anti_join_keeps_null_keys(spark):
    enriched = enriched_frame(spark, _rows())
    keys = matched_keys(enriched, DEFAULT_RULES)
    kept = anti_join_keys(enriched, keys).collect()
    got = sorted((r["contract_transaction_unique_key"] or "-", r["product_or_service_code"]) for r in kept)
    # K1's unmatched copy goes with its matched twin; both null-key rows stay.
    assert got == [("-", "7030"), ("-", "V127"), ("K3", "7030")]


def test_upsert_replaces_every_row_sharing_a_key(spark):
    base = enriched_frame(spark, _rows())
    updates = enriched_frame(spark, [enriched_row("K1", "8470", levels=("Excluded", "T2", "T3")), enriched_row(None, "1")])
    out = upsert_by_key(base, updates).collect()
    k1 = [r for r in out if r["contract_transaction_unique_key"] == "K1"]
    assert len(k1) == 1 and k1[0]["v2_level_1_category"] == "Excluded"
    assert len([r for r in out if r["contract_transaction_unique_key"] is None]) == 3
    assert len(out) == len(_rows()) - 2 + 2


def test_matched_keys_repeat_per_rule_and_row(spark):
    enriched = enriched_frame(spark, _rows())
    got = sorted((r["rule_id"], r["contract_transaction_unique_key"] or "-") for r in matched_keys(enriched, DEFAULT_RULES).collect())
    assert got == sorted(
        [("R08", "K1"), ("R11", "K1"), ("R01", "K2"), ("R07", "-"), ("R12", "-"),
         ("R06", "K4"), ("R10", "K4"), ("R06", "K4"), ("R10", "K4")]
    )


def test_fold_helper_is_reduce(spark):
    enriched = enriched_frame(spark, _rows())
    assert reduce(lambda acc, _: acc, [], enriched) is enriched
