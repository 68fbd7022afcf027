"""Reports that explain how the rule set behaves on the data.

All of them evaluate every rule on every row once, in one projection, and
then aggregate; rule and keyword lists come from the catalogue, so the
zero rows of rules and keywords that match nothing are added with a small
join against the catalogue itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendcat.operators.rules import Rule, apply_rules, matched_rule_ids, winning_rule
from spendcat.schema import AMOUNT, KEY, L1, L2, L3, RULE_ID


def rule_hit_counts(spark: SparkSession, enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: rows matched, rows won and the spend it decides; every rule listed."""
    flagged = enriched.select(
        matched_rule_ids(rules).alias("_matched"), winning_rule(rules).alias("_winner"), F.col(AMOUNT)
    ).filter(F.size("_matched") > 0)
    exploded = flagged.select(F.explode("_matched").alias(RULE_ID), "_winner", AMOUNT)
    won = F.col(RULE_ID) == F.col("_winner")
    counts = exploded.groupBy(RULE_ID).agg(
        F.count(F.lit(1)).alias("n_matched"),
        F.count(F.when(won, F.lit(1))).alias("n_won"),
        F.sum(F.when(won, F.col(AMOUNT))).alias("won_obligation"),
    )
    catalogue = spark.createDataFrame([(r.rule_id,) for r in rules], f"{RULE_ID} string")
    return catalogue.join(counts, RULE_ID, "left").select(
        RULE_ID,
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        F.coalesce("n_won", F.lit(0)).cast("long").alias("n_won"),
        F.coalesce("won_obligation", F.lit(0.0)).alias("won_obligation"),
    )


def rule_overlap_pairs(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Pairs of rules matching the same row, with the number of such rows.

    Pairs are formed inside each row from its (at most ``len(rules)``)
    matching rule ids, so the work per row is bounded by the rule count.
    """
    matched = enriched.select(matched_rule_ids(rules).alias("m")).filter(F.size("m") >= 2)
    pairs = F.flatten(
        F.transform(
            "m",
            lambda a, i: F.transform(
                F.slice("m", i + 2, F.size("m")), lambda b: F.struct(a.alias("rule_a"), b.alias("rule_b"))
            ),
        )
    )
    exploded = matched.select(F.explode(pairs).alias("p")).select("p.rule_a", "p.rule_b")
    return exploded.groupBy("rule_a", "rule_b").agg(F.count(F.lit(1)).alias("n_rows"))


def rule_precedence_losses(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows matched by two or more rules: every rule that matched, the winner, final levels."""
    flagged = enriched.withColumn("matched_rules", matched_rule_ids(rules)).filter(F.size("matched_rules") >= 2)
    final = apply_rules(flagged, rules, blank=True)
    return final.select(
        KEY, "matched_rules", F.col(RULE_ID).alias("winning_rule"), L1, L2, L3
    )


def keyword_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.kind == "keywords" and r.regex is None]


def _keyword_catalogue(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    rows = [(r.rule_id, k) for r in keyword_rules(rules) for k in r.keywords]
    return spark.createDataFrame(rows, f"{RULE_ID} string, keyword string")


def _tag_keywords(rule: Rule):
    def tag(keyword):
        return F.struct(F.lit(rule.rule_id).alias(RULE_ID), keyword.alias("keyword"))

    return F.transform(rule.matched_keywords(), tag)


def _with_hit_count(col: str):
    def add(hit):
        return F.struct(hit[RULE_ID].alias(RULE_ID), hit["keyword"].alias("keyword"), F.size(col).alias("n_hit"))

    return F.transform(col, add)


def _keyword_hits(enriched: DataFrame, rules: Sequence[Rule], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, keyword rule, keyword the row's text holds), with the rule's hit count."""
    per_rule = [_tag_keywords(r).alias(f"_k{n}") for n, r in enumerate(keyword_rules(rules))]
    tagged = enriched.select(*extra, *per_rule)
    cols = [c for c in tagged.columns if c.startswith("_k")]
    hits = tagged.select(*extra, F.flatten(F.array(*[_with_hit_count(c) for c in cols])).alias("_hits"))
    hits = hits.filter(F.size("_hits") > 0)
    return hits.select(*extra, F.explode("_hits").alias("h")).select(*extra, "h.*")


def keyword_hit_counts(spark: SparkSession, enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per keyword of each keyword rule: rows it matches, and rows only it matches."""
    hits = _keyword_hits(enriched, rules)
    counts = hits.groupBy(RULE_ID, "keyword").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("n_hit") == 1, F.lit(1))).alias("n_only")
    )
    return _keyword_catalogue(spark, rules).join(counts, [RULE_ID, "keyword"], "left").select(
        RULE_ID,
        "keyword",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_only", F.lit(0)).cast("long").alias("n_only"),
    )


def rule_keyword_ablation(spark: SparkSession, enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per keyword: rows whose winning rule changes when only that keyword is removed.

    Removing keyword ``k`` from rule ``r`` unmatches exactly the rows where
    ``k`` is the only keyword of ``r`` the text holds. The winner changes
    only if ``r`` was the winner of such a row: a lower rule, or none, takes
    over. So one pass that counts, per (rule, keyword), the won rows where
    the keyword is the rule's only hit gives every ablation at once,
    instead of re-running the rule set once per keyword.
    """
    with_winner = enriched.withColumn("_winner", winning_rule(rules))
    hits = _keyword_hits(with_winner, rules, extra=["_winner"])
    changed = (
        hits.filter((F.col("n_hit") == 1) & (F.col(RULE_ID) == F.col("_winner")))
        .groupBy(RULE_ID, "keyword")
        .agg(F.count(F.lit(1)).alias("n_changed"))
    )
    return _keyword_catalogue(spark, rules).join(changed, [RULE_ID, "keyword"], "left").select(
        RULE_ID, "keyword", F.coalesce("n_changed", F.lit(0)).cast("long").alias("n_changed")
    )
