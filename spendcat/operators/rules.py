"""Category rules and the one-pass rule engine.

Every rule is a predicate over a row's original values plus constant
assignments to some of the three levels. When several rules match, the
highest-numbered one wins the whole row: the row ends as its taxonomy
levels with only the winner's assignments applied. The engine therefore
chooses the winner once, with a single ``CASE`` that tests rules from the
last to the first, and derives all three levels from it. It adds no join
and no shuffle, and keeps the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcat.functions.text import contains_any, keyword_hits
from spendcat.schema import (
    AMOUNT,
    AWARDING_AGENCY,
    DEFENSE_AGENCY,
    EXCLUDED,
    FUNDING_AGENCY,
    KEY,
    L1,
    L2,
    L3,
    NAICS,
    PSC,
    RULE_ID,
)


@dataclass(frozen=True)
class Rule:
    """One category rule.

    ``kind`` is ``naics`` (industry code in ``values``), ``keywords`` (the
    ``text_column`` holds any of ``values``) or ``agency`` (the awarding or
    funding agency equals ``values[0]``). ``regex`` replaces the keyword
    list with a raw Java regular expression for callers that need one.
    """

    rule_id: str
    psc_codes: tuple[str, ...]
    kind: str
    values: tuple[str, ...] = ()
    text_column: str | None = None
    assign: tuple[tuple[str, str], ...] = field(default=())
    regex: str | None = None

    @staticmethod
    def _assign(level_1: str | None, level_2: str | None, level_3: str | None) -> tuple[tuple[str, str], ...]:
        pairs = ((L1, level_1), (L2, level_2), (L3, level_3))
        return tuple((k, v) for k, v in pairs if v is not None)

    @classmethod
    def by_naics(cls, rule_id, psc_codes, naics_codes, level_1=None, level_2=None, level_3=None) -> Rule:
        return cls(rule_id, tuple(psc_codes), "naics", tuple(naics_codes), None, cls._assign(level_1, level_2, level_3))

    @classmethod
    def by_keywords(cls, rule_id, psc_codes, keywords, text_column, level_1=None, level_2=None, level_3=None) -> Rule:
        return cls(
            rule_id, tuple(psc_codes), "keywords", tuple(keywords), text_column, cls._assign(level_1, level_2, level_3)
        )

    @classmethod
    def by_regex(cls, rule_id, psc_codes, regex, text_column, level_1=None, level_2=None, level_3=None) -> Rule:
        return cls(
            rule_id, tuple(psc_codes), "keywords", (), text_column, cls._assign(level_1, level_2, level_3), regex
        )

    @classmethod
    def by_agency(cls, rule_id, psc_codes, agency=DEFENSE_AGENCY, level_1=EXCLUDED, level_2=None, level_3=None) -> Rule:
        return cls(rule_id, tuple(psc_codes), "agency", (agency,), None, cls._assign(level_1, level_2, level_3))

    @property
    def keywords(self) -> tuple[str, ...]:
        """Distinct keywords in list order (empty for non-keyword rules)."""
        return tuple(dict.fromkeys(self.values)) if self.kind == "keywords" else ()

    def without_keyword(self, keyword: str) -> Rule:
        """The same rule with one keyword removed; with none left it matches nothing."""
        return Rule(
            self.rule_id,
            self.psc_codes,
            self.kind,
            tuple(k for k in self.values if k != keyword),
            self.text_column,
            self.assign,
            self.regex,
        )

    def code_matches(self) -> Column:
        return F.col(PSC).isin(*self.psc_codes)

    def condition(self) -> Column:
        """The non-code part of the predicate; may be null."""
        if self.kind == "naics":
            return F.col(NAICS).isin(*self.values)
        if self.kind == "keywords":
            if self.regex is not None:
                return F.col(self.text_column).rlike(self.regex)
            return contains_any(self.text_column, self.values)
        if self.kind == "agency":
            agency = F.lit(self.values[0])
            return (F.col(AWARDING_AGENCY) == agency) | (F.col(FUNDING_AGENCY) == agency)
        raise ValueError(f"unknown rule kind {self.kind!r}")

    def predicate(self) -> Column:
        """True when the rule matches; a null test counts as no match.

        The code test comes first so the keyword search only runs on rows
        with a listed code.
        """
        return F.coalesce(self.code_matches() & self.condition(), F.lit(False))

    def level_value(self, level: str) -> Column:
        """The level after applying only this rule's assignments."""
        for name, value in self.assign:
            if name == level:
                return F.lit(value)
        return F.col(level)

    def matched_keywords(self) -> Column:
        """Distinct keywords of this rule that the row's text holds (rows with a listed code only).

        Keywords are enumerated only on rows the rule's combined pattern
        already matches, so the per-keyword scan runs on actual hits.
        """
        return F.when(self.predicate(), keyword_hits(self.text_column, self.values)).otherwise(
            F.array().cast("array<string>")
        )


def winning_rule(rules: Sequence[Rule]) -> Column:
    """Id of the highest-numbered matching rule, or null when none matches."""
    if not rules:
        return F.lit(None).cast("string")
    ordered = list(reversed(rules))
    expr = F.when(ordered[0].predicate(), F.lit(ordered[0].rule_id))
    for rule in ordered[1:]:
        expr = expr.when(rule.predicate(), F.lit(rule.rule_id))
    return expr


def _level_after(rules: Sequence[Rule], level: str, winner: Column) -> Column:
    setters = [r for r in rules if any(name == level for name, _ in r.assign)]
    if not setters:
        return F.col(level)
    expr = None
    for r in setters:
        value = r.level_value(level)
        expr = F.when(winner == r.rule_id, value) if expr is None else expr.when(winner == r.rule_id, value)
    return expr.otherwise(F.col(level))


def _outcome(rule_id: Column, l1: Column, l2: Column, l3: Column, blank: bool, l1_is_excluded: bool | None) -> Column:
    if blank:
        if l1_is_excluded is True:
            l2 = F.lit("")
        elif l1_is_excluded is None:
            l2 = F.when(l1 == EXCLUDED, F.lit("")).otherwise(l2)
    return F.struct(rule_id.alias(RULE_ID), l1.alias(L1), l2.alias(L2), l3.alias(L3))


def rule_outcome(rules: Sequence[Rule], blank: bool = False) -> Column:
    """Struct of the winning rule id and the three levels it leaves, in one ``CASE``.

    Each branch holds the final levels of its rule, so the winner is found
    once and nothing downstream repeats the rule predicates, even when
    Catalyst pushes a filter on a level through this projection. With
    ``blank`` the level 2 of excluded rows is already emptied.
    """
    original = (F.col(L1), F.col(L2), F.col(L3))

    def branch(rule: Rule | None) -> Column:
        if rule is None:
            return _outcome(F.lit(None).cast("string"), *original, blank, None)
        assigned = dict(rule.assign)
        levels = [F.lit(assigned[lvl]) if lvl in assigned else col for lvl, col in zip((L1, L2, L3), original)]
        excluded = (assigned[L1] == EXCLUDED) if L1 in assigned else None
        return _outcome(F.lit(rule.rule_id), *levels, blank, excluded)

    ordered = list(reversed(rules))
    if not ordered:
        return branch(None)
    expr = F.when(ordered[0].predicate(), branch(ordered[0]))
    for rule in ordered[1:]:
        expr = expr.when(rule.predicate(), branch(rule))
    return expr.otherwise(branch(None))


def apply_rules(enriched: DataFrame, rules: Sequence[Rule], keep_rule_id: bool = True, blank: bool = False) -> DataFrame:
    """Apply an ordered rule set to every row at once; the last matching rule wins.

    The winner and its levels come from one struct-valued ``CASE``, so each
    rule predicate is evaluated at most once per row. Columns keep their
    places; ``rule_id`` is added last.
    """
    with_outcome = enriched.withColumn("_outcome", rule_outcome(rules, blank))
    cols = [F.col("_outcome")[c].alias(c) if c in (L1, L2, L3) else F.col(c) for c in enriched.columns]
    if keep_rule_id:
        cols.append(F.col("_outcome")[RULE_ID].alias(RULE_ID))
    return with_outcome.select(*cols)


def blank_excluded_level2(df: DataFrame) -> DataFrame:
    """Set level 2 to the empty string where level 1 is exactly ``Excluded``; idempotent."""
    return df.withColumn(L2, F.when(F.col(L1) == EXCLUDED, F.lit("")).otherwise(F.col(L2)))


def rule_matches(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows each rule matches, relabelled by that rule alone, with ``rule_id``.

    One row per (rule, matched row); a row matched by several rules appears
    under each. The input is scanned once: the matching rule ids are
    gathered into an array and exploded, instead of one filter per rule.
    """
    exploded = enriched.withColumn("_matched", matched_rule_ids(rules)).filter(F.size("_matched") > 0)
    exploded = exploded.withColumn(RULE_ID, F.explode("_matched")).drop("_matched")
    return relabelled(exploded, rules).select(*enriched.columns, RULE_ID)


def relabelled(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Gives each row the levels of the one rule that its ``rule_id`` names; a null id changes nothing."""
    return rows.withColumns({lvl: _level_after(rules, lvl, F.col(RULE_ID)) for lvl in (L1, L2, L3)})


def rule_audit(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Key, levels and amount of every (rule, matched row), and of every row that ends excluded as ``BLANK``.

    Both come from one scan: ``BLANK`` joins the array of matching rules
    before it is exploded.
    """
    final = F.col("_outcome")
    rows = enriched.withColumn("_outcome", rule_outcome(rules, blank=True))
    blank = F.when(final[L1] == EXCLUDED, F.array(F.lit("BLANK"))).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn(RULE_ID, F.explode(F.concat(matched_rule_ids(rules), blank)))
    levels = [
        F.when(F.col(RULE_ID) == "BLANK", final[level]).otherwise(_level_after(rules, level, F.col(RULE_ID))).alias(level)
        for level in (L1, L2, L3)
    ]
    return rows.select(RULE_ID, KEY, *levels, AMOUNT)


def matched_rule_ids(rules: Sequence[Rule]) -> Column:
    """Array of the ids of all matching rules, in rule order."""
    return F.array_compact(F.array(*[F.when(r.predicate(), F.lit(r.rule_id)) for r in rules]))


def any_rule_matches(rules: Sequence[Rule]) -> Column:
    return reduce(lambda a, b: a | b, [r.predicate() for r in rules], F.lit(False))
