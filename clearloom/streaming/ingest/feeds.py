"""Topic-to-table mappings and the ingestion steps shared by all feeds."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, when

from clearloom.clock import MINUTE
from clearloom.operators.rules import Rules, failed_rules
from clearloom.operators.shapes import merge_columns
from clearloom.plans.quality import rulebook
from clearloom.sources import topics
from clearloom.sources.schemas import MESSAGE_POSITION, PUBLICATION_ORDER
from clearloom.sources.topics import ENVELOPE_COLUMNS, Topic, decode
from clearloom.sources.warehouse import (
    BY_BOOKING_DAY,
    BY_EVALUATION_DAY,
    BY_TICK_HOUR,
    BY_UPDATE_DAY,
    PartitionLayout,
)
from clearloom.streaming.runner import StreamJob, StreamOptions

BY_PUBLICATION_DAY = PartitionLayout("published_at", {"published_day": "day"})
_BY_PUBLICATION_MONTH = PartitionLayout("published_at", {"published_month": "month"})
_MAX_TOPIC_PARTITIONS = 2**16


@dataclass(frozen=True)
class Destination:
    """A sink table with one row per valid message: partition, offset, publish and ingest times, and ``columns``.

    ``sources`` maps each renamed column to its source field in the payload.
    """

    table: str
    columns: Sequence[str]
    layout: PartitionLayout
    sources: Mapping[str, str] = field(default_factory=dict)

    def project(self, df: DataFrame) -> DataFrame:
        columns = dict.fromkeys(
            (
                "record_id",
                *PUBLICATION_ORDER,
                *self.columns,
                self.layout.time,
                "ingest_timestamp",
            )
        )
        return df.select(
            *(col(self.sources.get(name, name)).alias(name) for name in columns)
        )


@dataclass(frozen=True)
class Feed:
    topic: Topic
    commit_every: timedelta
    destinations: Sequence[Destination]
    rules: Callable[[], Rules] = dict


TRANSACTIONS = Feed(
    topics.TRANSACTIONS,
    5 * MINUTE,
    [
        Destination(
            "transactions.raw_transactions",
            (*topics.TRANSACTIONS.columns, "ingest_timestamp"),
            BY_BOOKING_DAY,
        )
    ],
)
ACCOUNTS = Feed(
    topics.ACCOUNTS,
    10 * MINUTE,
    [
        Destination(
            "accounts.accounts",
            (
                "account_id",
                "customer_id",
                "customer_name",
                "account_type",
                "currency",
                "status",
                "opened_date",
                "last_updated",
            ),
            BY_UPDATE_DAY,
        ),
        Destination(
            "accounts.account_balances",
            (
                "account_id",
                "balance",
                "available_balance",
                "snapshot_date",
                "ingest_timestamp",
            ),
            PartitionLayout("snapshot_date", {"snapshot_day": "day"}),
            sources={"snapshot_date": "last_updated"},
        ),
    ],
)
RISK_SCORES = Feed(
    topics.RISK_SCORES,
    5 * MINUTE,
    [
        Destination(
            "risk_compliance.fraud_scores",
            (
                "transaction_id",
                "account_id",
                "fraud_score",
                "risk_level",
                "evaluated_at",
            ),
            BY_EVALUATION_DAY,
        ),
        Destination(
            "risk_compliance.kyc_verdicts",
            ("account_id", "kyc_status", "sanctions_match", "aml_flag", "verified_at"),
            PartitionLayout("verified_at", {"verified_month": "month"}),
            sources={"verified_at": "evaluated_at"},
        ),
    ],
)
KYC_VERDICTS = Feed(
    topics.KYC_VERDICTS,
    5 * MINUTE,
    [
        Destination(
            "risk_compliance.identity_verdicts",
            topics.KYC_VERDICTS.columns,
            _BY_PUBLICATION_MONTH,
        )
    ],
    rulebook.kyc_verdict_rules,
)
MERCHANTS = Feed(
    topics.MERCHANTS,
    30 * MINUTE,
    [
        Destination(
            "counterparties.merchants", topics.MERCHANTS.columns, _BY_PUBLICATION_MONTH
        )
    ],
)
FX_RATES = Feed(
    topics.FX_RATES,
    MINUTE / 2,
    [
        Destination(
            "market_data.fx_rates",
            ("currency_pair", "rate", "tick_time", "rate_source"),
            BY_TICK_HOUR,
            sources={"tick_time": "timestamp", "rate_source": "source"},
        )
    ],
)
BOND_PRICES = Feed(
    topics.BOND_PRICES,
    MINUTE / 2,
    [
        Destination(
            "market_data.bond_prices",
            ("bond_isin", "price", "bond_yield", "price_time"),
            PartitionLayout("price_time", {"price_day": "day"}),
            sources={"bond_yield": "yield", "price_time": "timestamp"},
        )
    ],
    rulebook.bond_price_rules,
)


def route_valid_messages(
    job: StreamJob, topic: Topic, table: str, rules: Rules | None = None
) -> DataFrame:
    """Return the topic's decoded messages that are well formed and pass the validation rules.

    Invalid messages go to ``<table>_dead_letters`` with the failure reason and raw payload, so that a bad
    message never stops the stream and can be replayed once its producer is fixed.
    """
    decoded = decode(job.messages(topic), topic)
    if rules:
        decoded = decoded.withColumn("reason", coalesce("reason", failed_rules(rules)))
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    decoded = job.stage(decoded.withColumn("payload", rejected_payload), "decoded")
    rejected = decoded.filter(col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason"
    )
    job.append(rejected, f"{table}_dead_letters", BY_PUBLICATION_DAY)
    return decoded.filter(col("reason").isNull()).drop("topic", "payload", "reason")


def with_ingest_metadata(df: DataFrame) -> DataFrame:
    record_id = col("message_offset") * _MAX_TOPIC_PARTITIONS + col("partition_id")
    return df.withColumns(
        {"record_id": record_id, "ingest_timestamp": current_timestamp()}
    )


def run_feed(
    spark: SparkSession, feed: Feed, source: str, options: StreamOptions
) -> DataFrame:
    """Ingest a feed and return its destination tables combined into one row per message."""
    job = StreamJob(
        spark, f"ingest-{feed.topic.name}", source, options, feed.commit_every
    )
    records = with_ingest_metadata(
        route_valid_messages(job, feed.topic, feed.destinations[0].table, feed.rules())
    )
    for destination in feed.destinations:
        job.append(destination.project(records), destination.table, destination.layout)
    job.run()
    tables = (
        job.warehouse.read(dest.table).select(*MESSAGE_POSITION, *dest.columns)
        for dest in feed.destinations
    )
    return merge_columns(tables, MESSAGE_POSITION)
