"""Helpers for building small input tables. Rows specify only the relevant columns; the rest use defaults.

All people, accounts and messages in the tests are synthetic.
"""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clearloom.clock import DEFAULT_AS_OF, HOUR
from clearloom.sources.schemas import SCHEMAS
from clearloom.sources.topics import Topic

NOW = DEFAULT_AS_OF
EARLIER = NOW - 3 * HOUR

_DEFAULT_CUSTOMER_IDENTITY = {
    "customer_email": "ada@example.com",
    "customer_kyc_id": "kyc_1",
}
_DEFAULTS = {
    "raw_transactions": {
        "transaction_id": "tx_1",
        "account_id": "acc_1",
        "account_holder_name": "Ada Example",
        "amount": 10,
        "currency": "USD",
        "merchant_id": "cp_1",
        "booking_timestamp": EARLIER,
        "transaction_type": "PAYMENT",
        "status": "PENDING",
        "is_deleted": False,
        "batch_id": 1,
        "ingest_timestamp": EARLIER,
    },
    "fraud_scores": {
        "transaction_id": "tx_1",
        "account_id": "acc_1",
        "fraud_score": 0.1,
        "risk_level": "LOW",
        "evaluated_at": EARLIER,
        "ingest_timestamp": EARLIER,
    },
    "account_updates": {
        "account_id": "acc_1",
        "customer_id": "cus_1",
        "customer_name": "Ada Example",
        "account_type": "CHECKING",
        "currency": "USD",
        "balance": 100,
        "available_balance": 100,
        "status": "ACTIVE",
        "opened_date": EARLIER,
        "last_updated": EARLIER,
        "ingest_timestamp": EARLIER,
    },
    "fx_rates": {
        "currency_pair": "EURUSD",
        "rate": 1.1,
        "tick_time": EARLIER,
        "ingest_timestamp": EARLIER,
    },
    "customers": {
        "email": "ada@example.com",
        "kyc_id": "kyc_1",
        "customer_name": "Ada Example",
        "status": "active",
    },
    "customer_accounts": _DEFAULT_CUSTOMER_IDENTITY
    | {"balance": 100, "status": "active", "account_type": "checking"},
    "payments": _DEFAULT_CUSTOMER_IDENTITY
    | {
        "counterparty_id": "cp_1",
        "amount": 10,
        "status": "executed",
        "transaction_date": EARLIER,
    },
    "counterparties": {
        "counterparty_name": "Corner Shop",
        "counterparty_type": "merchant",
        "status": "ACTIVE",
    },
    "risk_profiles": _DEFAULT_CUSTOMER_IDENTITY
    | {"risk_score": "0.9", "risk_level": "HIGH", "compliance_status": "COMPLIANT"},
    "support_tickets": {
        "customer_id": "cus_1",
        "reason": "fees",
        "created_date": EARLIER,
        "escalation_flag": True,
    },
    "topic_messages": {"partition_id": 0, "published_at": EARLIER, "read_at": EARLIER},
    "audit_log": {
        "requested_at": EARLIER,
        "user_id": "user_1",
        "request_action": "read",
        "data_product_id": "transaction-feed",
        "data_domain": "transactions",
        "data_table": "transactions.raw_transactions",
        "status": "success",
    },
}
_DEFAULT_FIELD_VALUES = {
    "text": "x",
    "money": 12.5,
    "number": 0.5,
    "millis": 1_780_000_000_000,
    "boolean": False,
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def payload(topic: Topic, **overrides: object) -> dict[str, object]:
    return {
        field.name: _DEFAULT_FIELD_VALUES[field.kind]
        for field in topic.fields
        if field.required
    } | overrides


def make_topic_message(topic: Topic, **overrides: object) -> dict[str, object]:
    """Build a ``topic_messages`` row by applying ``overrides`` to a valid default payload."""
    return {"topic": topic.name, "payload": json.dumps(payload(topic, **overrides))}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pyarrow.Table:
    """Build an Arrow table from partial rows, generating a unique ID if the first column has no value or default."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    decimal_cols = {
        field.name for field in schema if pyarrow.types.is_decimal(field.type)
    }
    records = []
    for row_number, row in enumerate(rows, start=1):
        assert row.keys() <= set(schema.names)
        generated_id = (
            row_number
            if pyarrow.types.is_integer(schema[0].type)
            else f"id_{row_number}"
        )
        row = {schema[0].name: generated_id} | _DEFAULTS[table_name] | row
        records.append(
            {
                k: Decimal(str(v)) if k in decimal_cols and v is not None else v
                for k, v in row.items()
            }
        )
    return pyarrow.Table.from_pylist(records, schema)


def table(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named table under ``folder``."""
    for table_name, rows in tables.items():
        # Spark ignores file names that start with an underscore, so a running stream never reads a partial write.
        temp_path = folder / f"{table_name}.parquet" / f"_{uuid.uuid4().hex}.parquet"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pyarrow.parquet.write_table(make_arrow_table(table_name, rows), temp_path)
        temp_path.rename(temp_path.with_name(temp_path.name[1:]))
    return str(folder)


def values(df: DataFrame, *columns: object) -> list:
    """Collect rows in order as tuples, or as scalars for a single column. Timestamps are in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in arrow_table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))
