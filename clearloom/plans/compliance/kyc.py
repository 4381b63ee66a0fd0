"""Customer KYC status, expiry and transition checks."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit

from clearloom.clock import DAY, start_of_day
from clearloom.functions.identity import PERSON_KEY, person_key
from clearloom.functions.risk import PROFILE_SCORE_CUTS, risk_band
from clearloom.functions.times import utc_day
from clearloom.operators.timeline import find_invalid_transitions
from clearloom.operators.versions import latest
from clearloom.sources.schemas import PUBLICATION_ORDER

# Allowed next statuses for each KYC status.
KYC_TRANSITIONS = {
    "NOT_STARTED": ("IN_PROGRESS",),
    "IN_PROGRESS": ("VERIFIED", "REJECTED"),
    "VERIFIED": ("EXPIRED",),
}


def count_by_status(risk_profiles: DataFrame) -> DataFrame:
    """Count profiles per KYC status and score band, and those whose risk level does not match the band."""
    score_band = risk_band("risk_score", PROFILE_SCORE_CUTS)
    return risk_profiles.groupBy(
        coalesce("kyc_status", lit("UNKNOWN")).alias("kyc_status"),
        coalesce(score_band, lit("UNSCORED")).alias("score_band"),
    ).agg(
        count("*").alias("profile_count"),
        count_if(col("risk_level") != score_band).alias("level_mismatch_count"),
    )


def find_expiring_approvals(
    verdicts: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return accounts whose latest published verdict is an approval that has expired or expires within ``days``."""
    needs_renewal = (col("kyc_status") == "APPROVED") & (
        col("expires_at") < start_of_day(as_of) + days * DAY
    )
    return (
        latest(verdicts, ["account_id"], PUBLICATION_ORDER)
        .filter(needs_renewal)
        .select(
            "account_id",
            "customer_id",
            col("expires_at").alias("expiry_date"),
            datediff(utc_day("expires_at"), utc_day(as_of)).alias("days_until_expiry"),
        )
    )


def find_invalid_kyc_transitions(risk_profiles: DataFrame) -> DataFrame:
    """Return reviews with a status change not allowed by ``KYC_TRANSITIONS``, per normalized person key."""
    reviews = (
        risk_profiles.dropna(
            subset=[
                "customer_email",
                "customer_kyc_id",
                "kyc_status",
                "last_review_date",
            ]
        )
        .withColumns(person_key())
        .select(*PERSON_KEY, "risk_id", "kyc_status", "last_review_date")
    )
    return find_invalid_transitions(
        reviews,
        PERSON_KEY,
        ["last_review_date", "risk_id"],
        "kyc_status",
        KYC_TRANSITIONS,
    ).select(
        "risk_id",
        col("before.risk_id").alias("previous_risk_id"),
        col("before.kyc_status").alias("from_status"),
        col("kyc_status").alias("to_status"),
        col("last_review_date").alias("changed_at"),
    )
