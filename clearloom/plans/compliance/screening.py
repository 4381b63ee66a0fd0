"""Point-in-time screening of transactions against their account's sanctions, AML and KYC status."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from clearloom.operators.timeline import as_of_join
from clearloom.operators.versions import latest
from clearloom.sources.schemas import MESSAGE_POSITION, PUBLICATION_ORDER
from clearloom.sources.workspace import materialize

_DETAIL_COLUMNS = ("account_id", "amount", "status", "booking_timestamp")


def build_screening_findings(
    transactions: DataFrame, screenings: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return one row per transaction and finding, ignoring screenings and verdicts after the booking time."""
    latest_messages = latest(transactions, ["transaction_id"], PUBLICATION_ORDER)
    current_transactions = materialize(
        latest_messages.select("transaction_id", *_DETAIL_COLUMNS)
    )
    event = col("event")

    def evaluate_rules(
        events: DataFrame,
        time_column: str,
        evidence_columns: list[str],
        rules: Mapping[str, Column],
    ) -> DataFrame:
        order_by = [time_column, *MESSAGE_POSITION]
        events = events.select("account_id", *order_by, *evidence_columns)
        finding = explode(
            array_compact(array(*(when(rule, name) for name, rule in rules.items())))
        )
        return as_of_join(
            current_transactions, events, ["account_id"], "booking_timestamp", order_by
        ).select(
            "transaction_id",
            finding.alias("finding"),
            *_DETAIL_COLUMNS,
            event[time_column].alias("checked_at")
        )

    is_approved = event["kyc_status"] == "APPROVED"
    watchlist_rules = {
        "SANCTIONS_MATCH": event["sanctions_match"],
        "AML_FLAG": event["aml_flag"],
    }
    is_expired = event["expires_at"] <= col("booking_timestamp")
    kyc_rules = {
        "KYC_NOT_APPROVED": ~is_approved,
        "KYC_EXPIRED": is_approved & is_expired,
    }
    return evaluate_rules(
        screenings, "verified_at", ["sanctions_match", "aml_flag"], watchlist_rules
    ).union(
        evaluate_rules(
            verdicts, "published_at", ["kyc_status", "expires_at"], kyc_rules
        )
    )
