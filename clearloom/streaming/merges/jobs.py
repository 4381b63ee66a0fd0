"""Upserts and deduplication.

These jobs keep their state in the target table, not in the state store. Changes can therefore be arbitrarily
late, and neither arrival order nor a replay affects the result.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clearloom.clock import MINUTE
from clearloom.sources.lake import SCORE_ORDER, current_accounts, current_transactions
from clearloom.sources.schemas import MESSAGE_POSITION, PUBLICATION_ORDER
from clearloom.sources.tables import read_table
from clearloom.sources.topics import ACCOUNTS, TRANSACTIONS, parse_valid_messages
from clearloom.streaming.lateness import drop_stale
from clearloom.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions


def merge_transactions(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert new transactions, status changes and corrections into ``transactions.current_transactions``.

    The table is seeded with a snapshot of the lake in ``lake_dir`` (by default ``source``). Seed rows have no
    publish time, so any message supersedes them. ``merge_action`` reports how each row has changed since seeding.
    """
    job = StreamJob(spark, "merge-transactions", source, options, 5 * MINUTE)
    changes = parse_valid_messages(job.messages(TRANSACTIONS), TRANSACTIONS)
    snapshot = current_transactions(
        read_table(spark, lake_dir or source, "raw_transactions")
    )
    table = job.merge(
        changes,
        "transactions.current_transactions",
        ["transaction_id"],
        PUBLICATION_ORDER,
        starting_rows=snapshot,
    )
    job.run()
    return table.read_with_actions(col("published_at").isNotNull()).select(
        *TRANSACTIONS.columns, "merge_action"
    )


def upsert_accounts(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    lake_dir: str | None = None,
) -> DataFrame:
    """Upsert each account's latest state into ``accounts.current_accounts``; older updates never overwrite it.

    The table is seeded with a snapshot of the lake in ``lake_dir`` (by default ``source``). Ties on
    ``last_updated`` favor messages over seed rows, and later messages over earlier ones.
    """
    job = StreamJob(spark, "upsert-accounts", source, options, 10 * MINUTE)
    changes = parse_valid_messages(job.messages(ACCOUNTS), ACCOUNTS)
    snapshot = current_accounts(
        read_table(spark, lake_dir or source, "account_updates")
    )
    order_by = ("last_updated", *MESSAGE_POSITION)
    table = job.merge(
        changes,
        "accounts.current_accounts",
        ["account_id"],
        order_by,
        starting_rows=snapshot,
    )
    job.run()
    origin = when(col("message_offset").isNull(), "table").otherwise("topic")
    return table.read().select(*ACCOUNTS.columns, origin.alias("origin"))


def merge_score_corrections(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Upsert each transaction's latest evaluation into ``risk_compliance.current_scores``."""
    job = StreamJob(spark, "merge-score-corrections", source, options, 5 * MINUTE)
    scores = job.rows_of("fraud_scores").select(
        "transaction_id",
        "record_id",
        "account_id",
        "fraud_score",
        "risk_level",
        "reasons",
        "evaluated_at",
    )
    table = job.merge(
        scores, "risk_compliance.current_scores", ["transaction_id"], SCORE_ORDER
    )
    job.run()
    return table.read()


def dedup_transactions_stream(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Keep the first message per transaction id in ``transactions.first_seen``, dropping duplicates however late."""
    job = StreamJob(spark, "dedup-transactions", source, options)
    columns = (
        "transaction_id",
        "account_id",
        "merchant_id",
        "amount",
        "booking_timestamp",
        "status",
    )
    messages = parse_valid_messages(job.messages(TRANSACTIONS), TRANSACTIONS).select(
        *columns, *PUBLICATION_ORDER
    )
    table = job.merge(
        messages,
        "transactions.first_seen",
        ["transaction_id"],
        PUBLICATION_ORDER,
        keep_first=True,
    )
    job.run()
    return table.read().drop(*MESSAGE_POSITION)


def fresh_fx_ticks_stream(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Write FX quotes to ``market_data.clean_ticks``, dropping duplicates and quotes that were stale on arrival."""
    job = StreamJob(spark, "fresh-fx-ticks", source, options, MINUTE / 2)
    merge_keys = ("currency_pair", "tick_time")
    fresh_ticks = drop_stale(
        job.rows_of("fx_rates"), "tick_time", "ingest_timestamp", stale_after
    )
    quotes = fresh_ticks.select(*merge_keys, "record_id", "rate", "rate_source")
    table = job.merge(
        quotes, "market_data.clean_ticks", merge_keys, ["record_id"], keep_first=True
    )
    job.run()
    return table.read()
