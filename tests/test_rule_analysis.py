"""Keyword hits and keyword ablation against brute force on rows built here."""

import string

from rows import enriched_frame, enriched_row

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.rule_analysis import keyword_hit_counts, rule_keyword_ablation, rule_overlap_pairs

FOLD = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def _rows():
    texts = [
        ("8465", "radio holster and plate", None),
        ("8465", "firearm sight", None),
        ("8470", "body armor plate", "awarding"),
        ("6350", "radio for prison uniform", None),
        ("J088", "cattle feed and seed", None),
        ("3770", None, None),
        ("V127", "hotel purchase", None),
        ("V127", "MOTEL purchase of vehicle", None),
        ("8710", "carbon fiber", None),
        ("8465", None, None),
        ("8470", "Knife, knives and a sleeping bag", None),
    ]
    rows = [enriched_row(f"K{i}", p, description=t, defense=d) for i, (p, t, d) in enumerate(texts)]
    rows.append(enriched_row("K99", "3770", description="nothing", vendor="Davis Farm"))
    return rows


def _hits(rule, row):
    text = row[9] if rule.text_column == "recipient_name" else row[7]
    if text is None or row[5] not in rule.psc_codes:
        return []
    folded = text.translate(FOLD)
    return [k for k in rule.keywords if k.translate(FOLD) in folded]


def _matches(rule, row):
    if row[5] not in rule.psc_codes:
        return False
    if rule.kind == "naics":
        return row[6] in rule.values
    if rule.kind == "agency":
        return rule.values[0] in (row[12], row[13])
    return bool(_hits(rule, row))


def _winner(rules, row):
    won = [r.rule_id for r in rules if _matches(r, row)]
    return won[-1] if won else None


def test_keyword_hit_counts(spark):
    rows = _rows()
    got = {(r["rule_id"], r["keyword"]): (r["n_rows"], r["n_only"])
           for r in keyword_hit_counts(spark, enriched_frame(spark, rows), DEFAULT_RULES).collect()}
    expected = {}
    for rule in DEFAULT_RULES:
        if rule.kind != "keywords":
            continue
        for k in rule.keywords:
            hit = [row for row in rows if k in _hits(rule, row)]
            only = [row for row in hit if _hits(rule, row) == [k]]
            expected[(rule.rule_id, k)] = (len(hit), len(only))
    assert got == expected


def test_keyword_ablation(spark):
    rows = _rows()
    got = {(r["rule_id"], r["keyword"]): r["n_changed"]
           for r in rule_keyword_ablation(spark, enriched_frame(spark, rows), DEFAULT_RULES).collect()}
    expected = {}
    for i, rule in enumerate(DEFAULT_RULES):
        if rule.kind != "keywords":
            continue
        for k in rule.keywords:
            changed = list(DEFAULT_RULES)
            changed[i] = rule.without_keyword(k)
            expected[(rule.rule_id, k)] = sum(1 for row in rows if _winner(changed, row) != _winner(DEFAULT_RULES, row))
    assert got == expected
    assert any(v > 0 for v in got.values())


def test_overlap_pairs(spark):
    rows = _rows()
    got = {(r["rule_a"], r["rule_b"]): r["n_rows"] for r in rule_overlap_pairs(enriched_frame(spark, rows), DEFAULT_RULES).collect()}
    expected = {}
    for row in rows:
        m = [r.rule_id for r in DEFAULT_RULES if _matches(r, row)]
        for i, a in enumerate(m):
            for b in m[i + 1:]:
                expected[(a, b)] = expected.get((a, b), 0) + 1
    assert got == expected
