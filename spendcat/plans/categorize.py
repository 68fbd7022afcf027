"""The categorization job: enriched archive, ordered rules, blanking, output order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from spendcat.operators.catalog import DEFAULT_RULES
from spendcat.operators.prepare import enrich_archive
from spendcat.operators.rules import Rule, apply_rules
from spendcat.schema import CONTRACT_ID, L2, RULE_ID, WORKING_COLUMNS


def categorized_order(inventory_columns: Sequence[str], taxonomy_columns: Sequence[str]) -> list[str]:
    """Output order: contract id, 13 working columns, inventory, taxonomy without level 2, level 2 last."""
    inv = [c for c in inventory_columns if c != CONTRACT_ID]
    tax = [c for c in taxonomy_columns if c != L2]
    return [CONTRACT_ID, *WORKING_COLUMNS, *inv, *tax, L2]


def categorize(
    enriched: DataFrame,
    inventory_columns: Sequence[str],
    taxonomy_columns: Sequence[str],
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep_rule_id: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply the rules and blank level 2 of excluded rows over an enriched archive."""
    blanked = apply_rules(enriched, rules, keep_rule_id=True, blank=True)
    cols = categorized_order(inventory_columns, taxonomy_columns)
    return blanked.select(*cols, *([RULE_ID] if keep_rule_id else []), *carry)


def categorize_spend(
    archive: DataFrame,
    inventory: DataFrame,
    taxonomy: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    null_parent: str = "fallback",
    keep_rule_id: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The whole job as one lazy plan: clean, enrich, apply the rules, blank level 2.

    One row per joined row; nothing is collected, cached or deduplicated.
    ``carry`` names extra input columns to keep at the end.
    """
    enriched = enrich_archive(archive, inventory, taxonomy, null_parent, carry)
    return categorize(enriched, inventory.columns, taxonomy.columns, rules, keep_rule_id, carry)


def run_categorization(
    spark,
    archive_paths: Sequence[str],
    inventory_path: str,
    taxonomy_path: str,
    output_path: str,
    mode: str = "errorifexists",
    single_file: bool = False,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep_spaces: bool = False,
) -> None:
    """The job from delimited files to delimited files.

    Reads comma-separated archive parts (columns bound by header name; a
    missing required column fails naming the part and column), the
    tab-separated inventory and taxonomy, categorizes, and writes one
    tab-separated folder with a header. An existing output path is refused
    unless ``mode`` says otherwise. ``keep_spaces`` keeps leading and trailing
    spaces of the written text.
    """
    from spendcat.schema import INVENTORY_REQUIRED, TAXONOMY_REQUIRED
    from spendcat.sources.delimited import read_archive_parts, read_lookup_tsv
    from spendcat.sources.sinks import write_tsv

    archive = read_archive_parts(spark, archive_paths, WORKING_COLUMNS)
    inventory = read_lookup_tsv(spark, inventory_path, INVENTORY_REQUIRED, "contract inventory")
    taxonomy = read_lookup_tsv(spark, taxonomy_path, TAXONOMY_REQUIRED, "category taxonomy")
    categorized = categorize_spend(archive, inventory, taxonomy, rules)
    write_tsv(categorized, output_path, mode=mode, single_file=single_file, keep_spaces=keep_spaces)
