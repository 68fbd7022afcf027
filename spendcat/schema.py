"""Column names, types and required-column checks shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

# Transaction key and the derived contract id.
KEY = "contract_transaction_unique_key"
CONTRACT_ID = "unique_contract_id"

# Raw archive fields the categorization reads.
FLAG = "award_or_idv_flag"
PARENT = "parent_award_id_piid"
AWARD = "award_id_piid"
IDV_TYPE = "idv_type"
PSC = "product_or_service_code"
NAICS = "naics_code"
DESCRIPTION = "award_description"
AMOUNT = "federal_action_obligation"
VENDOR = "recipient_name"
ACTION_DATE = "action_date"
FUNDING_AGENCY = "funding_agency_name"
AWARDING_AGENCY = "awarding_agency_name"

# Archive bookkeeping columns.
MODIFICATION = "modification_number"
LAST_MODIFIED = "last_modified_date"
ARCHIVE_PART = "archive_part"

# Change feed columns.
CHANGE_SEQ = "change_seq"
CHANGE_KIND = "correction_delete_ind"
DELTA_FILE_DATE = "delta_file_date"

# Taxonomy columns.
PSC_CODE = "psc_code"
L1 = "v2_level_1_category"
L2 = "v2_level_2_category"
L3 = "v2_level_3_category"
LEVELS = (L1, L2, L3)

RULE_ID = "rule_id"

# The 13 working columns of a transaction, in output order.
WORKING_COLUMNS: tuple[str, ...] = (
    FLAG,
    PARENT,
    AWARD,
    IDV_TYPE,
    PSC,
    NAICS,
    DESCRIPTION,
    AMOUNT,
    VENDOR,
    KEY,
    ACTION_DATE,
    FUNDING_AGENCY,
    AWARDING_AGENCY,
)

# All raw archive columns, in the archive's own order.
ARCHIVE_COLUMNS: tuple[str, ...] = (
    KEY,
    FLAG,
    PARENT,
    AWARD,
    IDV_TYPE,
    MODIFICATION,
    PSC,
    NAICS,
    DESCRIPTION,
    AMOUNT,
    VENDOR,
    ACTION_DATE,
    FUNDING_AGENCY,
    AWARDING_AGENCY,
    LAST_MODIFIED,
    ARCHIVE_PART,
)

INVENTORY_REQUIRED: tuple[str, ...] = (CONTRACT_ID,)
TAXONOMY_REQUIRED: tuple[str, ...] = (PSC_CODE, L1, L2, L3)

EXCLUDED = "Excluded"
DEFENSE_AGENCY = "DEPARTMENT OF DEFENSE (DOD)"


class MissingColumnError(ValueError):
    """Raised when an input lacks a column the job needs."""


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> DataFrame:
    """Return ``df`` unchanged, or fail naming every missing column."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def check_no_clash(left: DataFrame, right: DataFrame, keep: Sequence[str], what: str) -> None:
    """Fail when a lookup would bring a column the left side already has."""
    clash = sorted((set(left.columns) & set(right.columns)) - set(keep))
    if clash:
        raise ValueError(f"{what} repeats column(s) already present: {', '.join(clash)}")
