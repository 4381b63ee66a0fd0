"""Topic payload schemas and helpers for reading and decoding messages."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    explode,
    inline,
    lit,
    when,
)

from clearloom.functions.payloads import Field, decode_payload, validate_payload
from clearloom.sources.schemas import MESSAGE_POSITION
from clearloom.sources.tables import stream_table

KAFKA_SCHEME = "kafka://"

ENVELOPE_COLUMNS = ("topic", *MESSAGE_POSITION, "published_at", "payload")


@dataclass(frozen=True)
class Topic:
    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)


TRANSACTIONS = Topic(
    "transactions-raw",
    (
        Field("transaction_id"),
        Field("account_id"),
        Field("account_holder_name"),
        Field("amount", "money"),
        Field("currency"),
        Field("merchant_id"),
        Field("merchant_category_code", required=False),
        Field("booking_timestamp", "millis"),
        Field("settlement_timestamp", "millis", required=False),
        Field("transaction_type"),
        Field("status"),
    ),
)
SETTLEMENTS = Topic(
    "settlement-messages",
    (
        Field("transaction_id"),
        Field("status"),
        Field("booking_timestamp", "millis"),
        Field("settlement_timestamp", "millis", required=False),
        Field("clearing_status", required=False),
        Field("failure_reason", required=False),
    ),
)
ACCOUNTS = Topic(
    "accounts-raw",
    (
        Field("account_id"),
        Field("customer_id"),
        Field("customer_name"),
        Field("account_type"),
        Field("currency"),
        Field("balance", "money"),
        Field("available_balance", "money"),
        Field("status"),
        Field("opened_date", "millis"),
        Field("last_updated", "millis"),
    ),
)
RISK_SCORES = Topic(
    "risk-scores-raw",
    (
        Field("transaction_id"),
        Field("account_id"),
        Field("fraud_score", "number"),
        Field("risk_level"),
        Field("kyc_status"),
        Field("sanctions_match", "boolean"),
        Field("aml_flag", "boolean"),
        Field("evaluated_at", "millis"),
    ),
)
KYC_VERDICTS = Topic(
    "kyc-verdicts-raw",
    (
        Field("account_id"),
        Field("customer_id"),
        Field("kyc_status"),
        Field("kyc_type"),
        Field("risk_profile"),
        Field("approved_at", "millis", required=False),
        Field("expires_at", "millis", required=False),
    ),
)
MERCHANTS = Topic(
    "counterparties-raw",
    (
        Field("merchant_id"),
        Field("merchant_name"),
        Field("category"),
        Field("credit_limit", "money"),
    ),
)
FX_RATES = Topic(
    "market-rates-raw",
    (
        Field("currency_pair"),
        Field("rate", "number"),
        Field("timestamp", "millis"),
        Field("source", required=False),
    ),
)
BOND_PRICES = Topic(
    "market-prices-raw",
    (
        Field("bond_isin"),
        Field("price", "number"),
        Field("yield", "number"),
        Field("timestamp", "millis"),
    ),
)

TOPICS = (
    TRANSACTIONS,
    SETTLEMENTS,
    ACCOUNTS,
    RISK_SCORES,
    KYC_VERDICTS,
    MERCHANTS,
    FX_RATES,
    BOND_PRICES,
)


def stream_messages(
    spark: SparkSession,
    source: str,
    topic: Topic | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Stream messages from ``topic``, or from all topics if none is given.

    Args:
        source: ``kafka://host:port[,host:port][?option=value&...]``, or a directory with a ``topic_messages`` table.
        batch_limit: maximum number of offsets (Kafka) or files (directory) per micro-batch.
    """
    if source.startswith(KAFKA_SCHEME):
        options = build_kafka_options(source, [topic] if topic else TOPICS, batch_limit)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    messages = stream_table(spark, source, "topic_messages", batch_limit)
    return messages.filter(col("topic") == topic.name) if topic else messages


def build_kafka_options(
    source: str, topics: Sequence[Topic], batch_limit: int | None = None
) -> dict[str, str]:
    """Build Kafka reader options. New jobs default to the earliest offset so all their tables see the same messages."""
    servers, _, overrides = source.removeprefix(KAFKA_SCHEME).partition("?")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topic.name for topic in topics),
        "startingOffsets": "earliest",
    }
    if batch_limit:
        options["maxOffsetsPerTrigger"] = str(batch_limit)
    return options | dict(parse_qsl(overrides))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``topic_messages`` schema."""
    return records.select(
        col("offset").alias("message_offset"),
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("key").cast("string").alias("message_key"),
        col("value").cast("string").alias("payload"),
        col("timestamp").alias("published_at"),
        current_timestamp().alias("read_at"),
    )


def decode(messages: DataFrame, topic: Topic) -> DataFrame:
    """Decode a topic's messages into typed columns, with a rejection ``reason`` that is null for valid messages."""
    return messages.filter(col("topic") == topic.name).select(
        *ENVELOPE_COLUMNS, inline(decode_payload(topic.fields))
    )


def parse_valid_messages(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return the partition, offset, publish time and typed fields of a topic's valid messages."""
    return (
        decode(messages, topic)
        .filter(col("reason").isNull())
        .drop("topic", "payload", "reason")
    )


def validate(messages: DataFrame) -> DataFrame:
    """Validate each message against its topic's schema, adding a rejection ``reason`` that is null if it is valid."""
    checks = (
        when(col("topic") == topic.name, validate_payload(topic.fields))
        for topic in TOPICS
    )
    return messages.select(
        *ENVELOPE_COLUMNS,
        explode(coalesce(*checks, lit(["unknown_topic"]))).alias("reason")
    )
