"""Ingest jobs. ``source`` is ``kafka://host:port`` or a directory containing a ``topic_messages`` table.

Ingestion validates structure, not semantics: duplicate, late and implausible messages are all written, so that
the lake stays an accurate record of the source and the data quality jobs can measure it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from clearloom.clock import MINUTE
from clearloom.sources.schemas import PUBLICATION_ORDER
from clearloom.sources.topics import SETTLEMENTS, validate
from clearloom.sources.warehouse import BY_BOOKING_DAY
from clearloom.streaming.ingest import feeds, ledger
from clearloom.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions


def ingest_transactions(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Land transaction messages in ``transactions.raw_transactions``, by booking day."""
    return feeds.run_feed(spark, feeds.TRANSACTIONS, source, options)


def ingest_accounts(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest account updates into ``accounts.accounts`` and their balances into ``accounts.account_balances``."""
    return feeds.run_feed(spark, feeds.ACCOUNTS, source, options)


def ingest_risk_scores(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest risk scores into ``risk_compliance.fraud_scores`` and their compliance checks into ``kyc_verdicts``."""
    return feeds.run_feed(spark, feeds.RISK_SCORES, source, options)


def ingest_kyc_verdicts(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest identity checks into ``risk_compliance.identity_verdicts``, rejecting those with invalid dates."""
    return feeds.run_feed(spark, feeds.KYC_VERDICTS, source, options)


def ingest_merchants(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest all merchant versions into ``counterparties.merchants``, partitioned by publication month."""
    return feeds.run_feed(spark, feeds.MERCHANTS, source, options)


def ingest_fx_rates(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest exchange-rate quotes into ``market_data.fx_rates``, partitioned by day and hour."""
    return feeds.run_feed(spark, feeds.FX_RATES, source, options)


def ingest_bond_prices(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Ingest bond prices into ``market_data.bond_prices``, rejecting invalid yields."""
    return feeds.run_feed(spark, feeds.BOND_PRICES, source, options)


def ingest_settlement_status(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Keep the clearing house's last word on each transaction in ``transactions.settlement_status``."""
    table = "transactions.settlement_status"
    job = StreamJob(spark, "ingest-settlement-status", source, options, 5 * MINUTE)
    valid_messages = feeds.route_valid_messages(job, SETTLEMENTS, table)
    statuses = job.merge(
        valid_messages,
        table,
        ["transaction_id"],
        PUBLICATION_ORDER,
        layout=BY_BOOKING_DAY,
    )
    job.run()
    return statuses.read().select(*SETTLEMENTS.columns)


def ingest_dead_letters(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Write malformed messages from all topics to ``platform.dead_letters`` with their failure reasons."""
    table = "platform.dead_letters"
    job = StreamJob(spark, "ingest-dead-letters", source, options)
    rejected = validate(job.messages()).filter(col("reason").isNotNull())
    job.append(rejected, table, feeds.BY_PUBLICATION_DAY)
    job.run()
    return job.warehouse.read(table).select(*rejected.columns)


def land_all_topics(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Archive messages from all topics with an outcome of ``landed`` or ``dead``, and reconcile their offsets.

    Both outcomes go to ``<target>/platform/messages`` in a single write, so they are always consistent.
    ``<target>/platform/commits`` records each commit's time, offset ranges and record counts.
    """
    job = StreamJob(spark, "land-all-topics", source, options, 5 * MINUTE)
    archive = job.storage("platform.messages", ["outcome"])
    commits = job.storage("platform.commits")
    outcome = when(col("reason").isNull(), "landed").otherwise("dead")
    validated = validate(job.messages()).withColumn("outcome", outcome)

    def commit_batch(batch_df: DataFrame, commit_id: str) -> None:
        commits.append(
            ledger.build_commit_records(archive.append(batch_df, commit_id), commit_id),
            commit_id,
        )

    job.for_each_batch(validated, "platform.messages", commit_batch)
    job.run()
    return ledger.compute_offset_ranges(archive.read(validated.schema))
