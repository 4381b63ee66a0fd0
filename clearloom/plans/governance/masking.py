"""Column masking policies for batch and streaming DataFrames.

Masking only affects the output. It does not restrict anyone with read access to the source table.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clearloom.functions import masks
from clearloom.functions.masks import Mask
from clearloom.plans.governance.access import CARD_ROLES, EXTERNAL_ANALYST

CLASSIFICATION_MASKS: dict[str, Mask] = {
    "public": masks.no_mask,
    "sensitive": masks.partial_mask,
    "pii": masks.hash_mask,
    "confidential": masks.full_mask,
}


@dataclass(frozen=True)
class MaskingPolicy:
    """Column classifications per table, and the roles that masking applies to (None means all roles)."""

    classifications: Mapping[str, Mapping[str, str]]
    roles: Collection[str] | None = None

    def masks_for(self, table: str, role: str) -> dict[str, Mask]:
        if self.roles is not None and role not in self.roles:
            return {}
        return {
            column: CLASSIFICATION_MASKS[classification]
            for column, classification in self.classifications.get(table, {}).items()
        }


# Platform-wide column classifications. Unlisted columns are public.
PLATFORM_POLICY = MaskingPolicy(
    {
        "transactions.raw_transactions": {
            "account_id": "pii",
            "account_holder_name": "pii",
            "customer_name": "pii",
            "ssn": "confidential",
        },
        "accounts.account_balances": {
            "account_id": "pii",
            "customer_name": "pii",
            "balance": "sensitive",
        },
        "risk_compliance.fraud_scores": {
            "account_id": "pii",
            "fraud_score": "sensitive",
        },
    },
    roles={EXTERNAL_ANALYST},
)

# Internal roles, which are exempt from EXTRACT_MASKS.
STAFF_ROLES = (
    "internal-analyst",
    "analyst",
    "fraud-team",
    "data-owner",
    "admin",
    "privacy-officer",
    *CARD_ROLES,
)

# Masks required by the owning domains for external extracts, by role and column.
EXTRACT_MASKS: dict[str, dict[str, Mask]] = {
    EXTERNAL_ANALYST: {
        "account_id": masks.full_hash,
        "account_holder_name": masks.initial_and_hash,
        "merchant_id": masks.hash_mask,
        "customer_id": masks.full_hash,
        "customer_name": masks.initial_and_hash,
        "credit_limit": masks.full_mask,
        "fraud_score": masks.full_hash,
        "reasons": masks.full_hash,
        "risk_level": masks.coarse_level,
    },
    "contractor": {
        "account_id": masks.full_hash,
        "account_holder_name": masks.initial_and_hash,
        "credit_limit": masks.full_mask,
        "fee_percentage": masks.full_mask,
        "fraud_score": masks.full_hash,
        "reasons": masks.full_hash,
        "transaction_id": masks.hash_mask,
    },
}


def get_extract_masks(role: str) -> dict[str, Mask]:
    """Return the column masks to apply to an extract for ``role``.

    Unknown or misspelled roles get the external analyst masks. Only ``CARD_ROLES`` see unmasked card numbers.
    """
    role_masks = (
        {}
        if role in STAFF_ROLES
        else EXTRACT_MASKS.get(role, EXTRACT_MASKS[EXTERNAL_ANALYST])
    )
    return (
        role_masks
        if role in CARD_ROLES
        else role_masks | {"card_number": masks.card_mask}
    )


def get_masked_columns(df: DataFrame, column_masks: Mapping[str, Mask]) -> list[str]:
    return [
        name
        for name in df.columns
        if column_masks.get(name, masks.no_mask) is not masks.no_mask
    ]


def apply_masks(df: DataFrame, column_masks: Mapping[str, Mask]) -> DataFrame:
    """Apply ``column_masks``, skipping columns that are not in ``df``."""
    return df.withColumns(
        {
            name: column_masks[name](col(name))
            for name in get_masked_columns(df, column_masks)
        }
    )
