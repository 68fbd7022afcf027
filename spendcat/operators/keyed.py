"""Key-based operators: matched keys, complements and upserts.

Keys stay in DataFrames and meet the rows through joins, never through a
list on the driver. Null keys equal nothing: an anti join keeps a null-key
row, and a null key never removes anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcat.operators.rules import Rule, blank_excluded_level2, matched_rule_ids, relabelled, rule_matches
from spendcat.schema import KEY, RULE_ID


def matched_keys(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule_id, key)`` for every (rule, matched row); repeats and null keys included."""
    return rule_matches(enriched, rules).select(RULE_ID, KEY)


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose key is not among ``keys``; null-key rows are kept."""
    distinct_keys = keys.select(KEY).filter(F.col(KEY).isNotNull()).distinct()
    return rows.join(distinct_keys, on=KEY, how="left_anti").select(*rows.columns)


def upsert_by_key(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Drop every base row sharing a key with an update, then add all updates."""
    return anti_join_keys(base, updates).unionByName(updates.select(*base.columns))


def categorize_by_key_replacement(enriched: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Successive replacement by key, rule by rule, computed in one pass.

    Folding :func:`upsert_by_key` over the rules' match sets leaves, for each
    non-null key some rule matched, exactly the relabelled matches of the
    highest such rule; keys no rule matched keep their rows. A null key
    removes nothing, so such a row stays and is added once more by every rule
    that matches it. One aggregation finds the highest rule of each key, and an
    anti join drops the rows that it outranks. As the rules only test transaction
    columns, Spark moves this join ahead of those that enriched the rows, and so
    shuffles the rows by key before they are widened.
    """
    matched = matched_rule_ids(rules)
    hits = enriched.select(F.col(KEY).alias("_key"), matched.alias("_matched"))
    hits = hits.filter(F.col("_key").isNotNull() & (F.size("_matched") > 0))
    last_rule = hits.groupBy("_key").agg(F.max(F.array_max("_matched")).alias("_last"))
    is_outranked = ~F.coalesce(F.array_max(matched) >= F.col("_last"), F.lit(False))
    kept = enriched.join(last_rule, (F.col(KEY) == F.col("_key")) & is_outranked, "left_anti").withColumn("_matched", matched)
    as_it_is = F.array(F.lit(None).cast("string"))
    takes = (
        F.when(F.col(KEY).isNull(), F.concat(as_it_is, "_matched"))
        .when(F.size("_matched") == 0, as_it_is)
        .otherwise(F.filter("_matched", lambda r: r == F.array_max("_matched")))
    )
    taken = kept.withColumn(RULE_ID, F.explode(takes))
    return blank_excluded_level2(relabelled(taken, rules).select(*enriched.columns))
