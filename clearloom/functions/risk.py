"""Threshold-based classification of scores and metrics."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from clearloom.functions import ColumnOrName, as_column

RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Inclusive lower bounds for MEDIUM, HIGH and CRITICAL.
TRANSACTION_SCORE_CUTS = (0.3, 0.7, 0.9)
PROFILE_SCORE_CUTS = (0.25, 0.5, 0.75)


def risk_band(
    score: ColumnOrName, thresholds: tuple[float, float, float] = TRANSACTION_SCORE_CUTS
) -> Column:
    """Map a score to a risk level using inclusive lower bounds. Return null for a null score."""
    level_index = sum(
        (as_column(score) >= threshold).cast("int") for threshold in thresholds
    )
    return get(lit(list(RISK_LEVELS)), level_index)


def label_by_threshold(
    value: ColumnOrName,
    thresholds: Mapping[str, Column | Decimal | float],
    otherwise: str,
) -> Column:
    """Return the first label whose threshold the value strictly exceeds, defaulting to ``otherwise``."""
    cases = (
        when(as_column(value) > threshold, label)
        for label, threshold in thresholds.items()
    )
    return coalesce(*cases, lit(otherwise))


def fraud_decision(risk_level: ColumnOrName) -> Column:
    """Return BLOCK for a CRITICAL risk level and ALLOW for any other, preserving nulls."""
    level = as_column(risk_level)
    return when(level == "CRITICAL", "BLOCK").when(level.isNotNull(), "ALLOW")
