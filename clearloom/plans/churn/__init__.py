"""Customer churn risk detection from cross-domain signals."""
