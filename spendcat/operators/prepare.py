"""From raw archive rows to the enriched archive.

The in-scope rows are awards and IDC vehicles with a four-character product
or service code. Each one rolls up to a contract id and is joined to the
contract inventory and the category taxonomy. All steps are narrow except
the two lookups, and the whole chain scans the archive once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcat.functions.parsing import parse_amount, parse_date
from spendcat.schema import (
    ACTION_DATE,
    AMOUNT,
    AWARD,
    CONTRACT_ID,
    FLAG,
    IDV_TYPE,
    INVENTORY_REQUIRED,
    KEY,
    PARENT,
    PSC,
    PSC_CODE,
    TAXONOMY_REQUIRED,
    WORKING_COLUMNS,
    check_no_clash,
    require_columns,
)

CONTRACT_PARTS = 4  # tasks that share the transactions of one contract when the inventory is joined


def valid_psc() -> Column:
    """The code has exactly four characters, untrimmed; null gives null, which a filter drops.

    Kept free of ``coalesce`` so Catalyst can derive ``IsNotNull`` and push it
    into the Parquet scan.
    """
    return F.length(PSC) == 4


def in_scope_flag() -> Column:
    """Awards (flag exactly ``AWARD``) or IDC vehicles (``IDV`` with type ``IDC``)."""
    is_award = F.col(FLAG) == "AWARD"
    is_idc = (F.col(FLAG) == "IDV") & (F.col(IDV_TYPE) == "IDC")
    return is_award | is_idc


def is_valid() -> Column:
    """The validity test the categorization applies before any join; usable as a filter."""
    return valid_psc() & in_scope_flag()


def is_valid_or_false() -> Column:
    """The validity test with null read as false, for negation."""
    return F.coalesce(is_valid(), F.lit(False))


def contract_id(null_parent: str = "fallback") -> Column:
    """The contract a transaction rolls up to.

    The parent vehicle id when it has at least three characters, otherwise
    the award id. With ``null_parent="keep"`` a null parent yields null, as
    an equality test against null would; the default falls back to the award.
    """
    parent = F.col(PARENT)
    if null_parent == "keep":
        return F.when(F.length(parent) < 3, F.col(AWARD)).otherwise(parent)
    if null_parent != "fallback":
        raise ValueError("null_parent must be 'fallback' or 'keep'")
    return F.when(F.length(parent) >= 3, parent).otherwise(F.col(AWARD))


def filter_valid_psc(archive: DataFrame) -> DataFrame:
    """Keep rows whose code has exactly four characters; columns unchanged."""
    return archive.filter(valid_psc())


def derive_contract_id(archive: DataFrame, null_parent: str = "fallback") -> DataFrame:
    """Add ``unique_contract_id`` to every row."""
    return archive.withColumn(CONTRACT_ID, contract_id(null_parent))


def typed_working_columns(df: DataFrame) -> list[Column]:
    """The 13 working columns, with amount and action date parsed."""
    cols = []
    for name in WORKING_COLUMNS:
        if name == AMOUNT:
            cols.append(parse_amount(name).alias(name))
        elif name == ACTION_DATE:
            cols.append(parse_date(name).alias(name))
        else:
            cols.append(F.col(name))
    return cols


def valid_transactions(archive: DataFrame, null_parent: str = "fallback", carry: Sequence[str] = ()) -> DataFrame:
    """In-scope rows, narrowed to the 13 working columns, with contract id last.

    Typing happens after the filter and the projection, so the scan reads
    only these columns and the filter reaches Parquet. ``carry`` names
    extra input columns to keep at the end, such as a change sequence.
    """
    require_columns(archive, [*WORKING_COLUMNS, *carry], "archive")
    return archive.filter(is_valid()).select(
        *typed_working_columns(archive), contract_id(null_parent).alias(CONTRACT_ID), *carry
    )


def join_inventory(transactions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left join on the exact contract id; one id column; duplicate ids repeat rows.

    Spark broadcasts a small inventory. With a large one, the rows of a
    vehicle that carries a large share of them all would meet in one task.
    So each contract's transactions are dealt by key to several parts, and
    each part gets the inventory's rows.
    """
    require_columns(inventory, INVENTORY_REQUIRED, "contract inventory")
    check_no_clash(transactions, inventory, [CONTRACT_ID], "contract inventory")
    extra = [c for c in inventory.columns if c != CONTRACT_ID]
    part = F.pmod(F.xxhash64(KEY), F.lit(CONTRACT_PARTS)).cast("int")
    copies = F.explode(F.sequence(F.lit(0), F.lit(CONTRACT_PARTS - 1)))
    dealt, copied = transactions.withColumn("_part", part), inventory.withColumn("_part", copies)
    return dealt.join(copied, [CONTRACT_ID, "_part"], "left").select(*transactions.columns, *extra)


def join_taxonomy(transactions: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Left join of the code to ``psc_code``, exact text; both code columns kept."""
    require_columns(taxonomy, TAXONOMY_REQUIRED, "category taxonomy")
    check_no_clash(transactions, taxonomy, [], "category taxonomy")
    return transactions.join(taxonomy, F.col(PSC) == taxonomy[PSC_CODE], "left")


def enrich_archive(
    archive: DataFrame,
    inventory: DataFrame,
    taxonomy: DataFrame,
    null_parent: str = "fallback",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Valid rows joined to inventory and taxonomy, contract id first; no deduplication."""
    tx = valid_transactions(archive, null_parent, carry)
    with_inventory = join_inventory(tx, inventory)
    enriched = join_taxonomy(with_inventory, taxonomy)
    inv_extra = [c for c in inventory.columns if c != CONTRACT_ID]
    return enriched.select(CONTRACT_ID, *WORKING_COLUMNS, *inv_extra, *taxonomy.columns, *carry)


def invalid_rows(archive: DataFrame) -> DataFrame:
    """Rows the validity test drops, each with its reason, as raw text.

    ``bad_psc`` when the code is null or not four characters, else
    ``out_of_scope_flag``. Valid plus invalid rows equal the archive.
    """
    bad_psc = ~F.coalesce(valid_psc(), F.lit(False))
    reason = F.when(bad_psc, F.lit("bad_psc")).otherwise(F.lit("out_of_scope_flag"))
    return archive.filter(~is_valid_or_false()).select(
        "contract_transaction_unique_key", PSC, FLAG, IDV_TYPE, AMOUNT, reason.alias("reason")
    )
