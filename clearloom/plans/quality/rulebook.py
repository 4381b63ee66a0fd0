"""Data quality rules for each table. A rule that evaluates to null passes."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from clearloom.clock import DAY
from clearloom.functions.risk import RISK_LEVELS, risk_band
from clearloom.functions.times import elapsed, shift_time
from clearloom.operators.rules import Rules

# Allowed values for enum columns.
TRANSACTION_STATUSES = ("PENDING", "CLEARED", "FAILED", "REVERSED")
ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "MONEY_MARKET")
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "CLOSED")
COMPLIANCE_STATUSES = ("COMPLIANT", "UNDER_REVIEW", "NON_COMPLIANT", "SUSPENDED")
KYC_STATUSES = ("NOT_STARTED", "IN_PROGRESS", "VERIFIED", "REJECTED", "EXPIRED")

# Allowed settlement status transitions. Every status except PENDING is terminal.
SETTLEMENT_TRANSITIONS = {"PENDING": ("CLEARED", "FAILED", "REVERSED")}

MAX_QUOTE_AGE_SECONDS = 300


def transaction_rules() -> Rules:
    settled_at = col("settlement_timestamp")
    return {
        "positive_amount": col("amount") > 0,
        "account_id_present": col("account_id").isNotNull(),
        "valid_settlement_date": settled_at >= col("booking_timestamp"),
        "settlement_within_3_days": settled_at
        <= shift_time("booking_timestamp", 3 * DAY),
        "mcc_code_format": _has_category_code(),
        "valid_status": col("status").isin(*TRANSACTION_STATUSES),
    }


def account_rules() -> Rules:
    return {
        "positive_balance": col("balance") >= 0,
        "available_not_greater_than_balance": col("available_balance")
        <= col("balance"),
        "valid_account_type": col("account_type").isin(*ACCOUNT_TYPES),
        "valid_status": col("status").isin(*ACCOUNT_STATUSES),
    }


def counterparty_rules() -> Rules:
    return {
        "positive_credit_limit": col("credit_limit") > 0,
        "valid_fee_percentage": col("fee_percentage").between(0, Decimal("0.5")),
        "valid_settlement_period": col("settlement_period").between(0, 3),
        "mcc_format_if_merchant": (col("counterparty_type") != "merchant")
        | _has_category_code(),
    }


def fx_rate_rules() -> Rules:
    return {
        "positive_rate": col("rate") > 0,
        "recent_timestamp": F.abs(elapsed("tick_time", "ingest_timestamp"))
        < MAX_QUOTE_AGE_SECONDS,
        "valid_currency_pair": col("currency_pair").rlike(r"\A[A-Z]{6}\z"),
    }


def bond_price_rules() -> Rules:
    return {"valid_yield": (col("yield") > -1) & (col("yield") < 100)}


def fraud_score_rules() -> Rules:
    expected_level = risk_band("fraud_score")
    return {
        "valid_fraud_score": col("fraud_score").between(0, 1),
        "risk_level_matches_score": col("risk_level") == expected_level,
        "reasons_not_empty_if_high_risk": expected_level.isin("LOW", "MEDIUM")
        | get("reasons", 0).isNotNull(),
    }


def risk_profile_rules() -> Rules:
    return {
        "valid_risk_score": col("risk_score").between(0, 1),
        "valid_risk_level": col("risk_level").isin(*RISK_LEVELS),
        "valid_compliance_status": col("compliance_status").isin(*COMPLIANCE_STATUSES),
        "valid_kyc_status": col("kyc_status").isin(*KYC_STATUSES),
        "valid_fraud_flags": col("fraud_flags_count") >= 0,
    }


def kyc_verdict_rules() -> Rules:
    return {
        "approved_date_before_expiry": col("approved_at") < col("expires_at"),
        "approved_status_has_date": (col("kyc_status") != "APPROVED")
        | col("approved_at").isNotNull(),
    }


def _has_category_code() -> Column:
    return col("merchant_category_code").rlike(r"\A[0-9]{4}\z")
