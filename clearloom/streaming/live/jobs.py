"""Jobs that process events in real time.

No event is considered late unless the caller sets a state horizon. Jobs whose state would grow with event volume
persist it in tables instead of the state store.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    floor,
    pmod,
    sha2,
    struct,
    to_json,
    unix_date,
    unix_seconds,
    xxhash64,
)

from clearloom.clock import DEFAULT_AS_OF, HOUR, MINUTE, SECOND, start_of_day
from clearloom.functions.risk import risk_band
from clearloom.functions.times import floor_time, shift_time, utc_day
from clearloom.plans.fraud.jobs import fraud_model_training
from clearloom.plans.fraud.model import (
    STATELESS_FEATURES,
    FraudModel,
    with_stateless_features,
)
from clearloom.plans.fraud.signals import MAX_PAYMENTS_PER_HOUR, busy_hours
from clearloom.plans.governance.access import EXTERNAL_ANALYST
from clearloom.plans.governance.masking import PLATFORM_POLICY, apply_masks
from clearloom.plans.payments.parties import CUSTOMER_KEY
from clearloom.sources.schemas import PUBLICATION_ORDER
from clearloom.sources.tables import read_table, read_tables
from clearloom.sources.topics import (
    RISK_SCORES,
    TRANSACTIONS,
    validate,
    parse_valid_messages,
)
from clearloom.streaming.lateness import drop_stale
from clearloom.streaming.live import decisions, velocity, windows
from clearloom.streaming.runner import DEFAULT_STREAM_OPTIONS, StreamJob, StreamOptions
from clearloom.streaming.shelves import EventBuckets

_PAYER_BUCKET_COUNT = 64
_LOW_LATENCY_TRIGGER_INTERVAL = 5 * SECOND


def fx_bars_stream(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    grace: timedelta = 10 * MINUTE,
) -> DataFrame:
    """Maintain hourly OHLC bars in ``market_data.hourly_bars``, including quotes backfilled within ``grace``."""
    job = StreamJob(spark, "fx-bars", source, options, _LOW_LATENCY_TRIGGER_INTERVAL)
    is_eligible = (col("rate") > 0) & (
        col("ingest_timestamp") <= shift_time("tick_time", grace)
    )
    quotes = (
        job.rows_of("fx_rates")
        .filter(is_eligible)
        .withColumn("bar_start", floor_time("tick_time", HOUR))
    )
    bars = windows.build_price_bars(job.within_horizon(quotes, "bar_start", HOUR))
    table = job.merge(
        bars, "market_data.hourly_bars", ["currency_pair", "bar_start"], ["quotes_seen"]
    )
    job.run()
    return table.read().drop("quotes_seen")


def velocity_alerts_stream(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    more_than: int = MAX_PAYMENTS_PER_HOUR,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Write an alert to ``transactions.velocity_alerts`` when a customer exceeds the payment count for a clock hour.

    The alert is updated as more payments arrive. Payments that are stale on arrival are left to the batch report.
    """
    job = StreamJob(
        spark, "velocity-alerts", source, options, _LOW_LATENCY_TRIGGER_INTERVAL
    )
    payments = drop_stale(
        job.rows_of("payments"), "transaction_date", "created_at", stale_after
    )
    events = payments.drop("created_at", "is_fraud").withColumn(
        "hour", floor_time("transaction_date", HOUR)
    )
    buckets = EventBuckets(unix_date(utc_day("hour")), ["hour", *CUSTOMER_KEY])
    find_alerts = partial(busy_hours, more_than=more_than)
    table = job.revise(
        events,
        buckets,
        find_alerts,
        "transactions.velocity_alerts",
        [*CUSTOMER_KEY, "transaction_hour"],
    )
    job.run()
    return table.read().drop("revision")


def ingest_throughput_stream(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain each topic's message and error rates over a five-minute sliding window in ``platform.throughput``."""
    job = StreamJob(spark, "ingest-throughput", source, options)
    rates = windows.throughput(
        job.within_horizon(validate(job.messages()), "published_at")
    )
    table = job.merge(
        rates, "platform.throughput", ["topic", "window_start"], ["record_count"]
    )
    job.run()
    return table.read()


def fraud_decisions_stream(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Block or allow each transaction as soon as its score arrives, appending to ``risk_compliance.decisions``."""
    job = StreamJob(
        spark, "fraud-decisions", source, options, _LOW_LATENCY_TRIGGER_INTERVAL
    )
    events = decisions.union_events(
        *(
            parse_valid_messages(job.messages(topic), topic)
            for topic in (TRANSACTIONS, RISK_SCORES)
        )
    )
    buckets = EventBuckets(
        floor(unix_seconds("published_at") / HOUR.total_seconds()),
        ["transaction_id"],
        reach=1,
    )
    merge_keys = [
        "transaction_partition",
        "transaction_offset",
        "score_partition",
        "score_offset",
    ]
    table = job.revise(
        events, buckets, decisions.decide, "risk_compliance.decisions", merge_keys
    )
    job.run()
    return table.read().drop("revision")


def fraud_model_scoring_stream(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    live_from: datetime = start_of_day(DEFAULT_AS_OF, 14),
    model_path: str | None = None,
) -> DataFrame:
    """Score payments from ``live_from`` onward as they arrive, appending to ``risk_compliance.payment_scores``.

    Without a ``model_path``, the first run trains a model on the earlier labels and saves it alongside the
    scores, and restarts reload it. The model uses only stateless features, so scores do not depend on batching.
    """
    table = "risk_compliance.payment_scores"
    job = StreamJob(
        spark, "fraud-model-scoring", source, options, _LOW_LATENCY_TRIGGER_INTERVAL
    )
    payments, counterparties = read_tables(spark, source, "payments", "counterparties")
    is_live = col("transaction_date") >= live_from
    model_storage = job.storage("risk_compliance.payment_model")
    if not model_path and not model_storage.versions():
        training_df = with_stateless_features(payments.filter(~is_live), counterparties)
        FraudModel.fit(training_df, STATELESS_FEATURES).save(spark, model_storage.path)
    model = FraudModel.load(spark, model_path or model_storage.path)
    if stateful_features := set(model.features) - set(STATELESS_FEATURES):
        raise ValueError(
            f"use fraud_velocity_scoring_stream for a model with the features {sorted(stateful_features)}"
        )
    scores = (
        with_stateless_features(job.rows_of("payments").filter(is_live), counterparties)
        .select("transaction_id", model.probability().alias("fraud_score"))
        .withColumn("risk_level", risk_band("fraud_score"))
    )
    job.append(scores, table)
    job.run()
    return job.warehouse.read(table)


def fraud_velocity_scoring_stream(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    live_from: datetime = start_of_day(DEFAULT_AS_OF, 14),
    model_path: str | None = None,
) -> DataFrame:
    """Score payments with the trained model and live velocity features, writing to ``risk_compliance.velocity_scores``.

    A late payment, regardless of delay, triggers rescoring of the payer's subsequent payments. Payments currently
    scoring above 0.9 are kept in ``risk_compliance.manual_review``. ``model_path`` is where the training job saved
    its model; if omitted, the first run calls that job on the labels before ``live_from``.
    """
    job = StreamJob(spark, "fraud-velocity-scoring", source, options)
    training_dir = job.warehouse.location("risk_compliance.velocity_training")
    if (
        not model_path
        and not job.storage("risk_compliance.velocity_training.fraud_model").versions()
    ):
        fraud_model_training(
            spark, source, live_from, held_out_days=0, target=training_dir
        )
    model = FraudModel.load(spark, model_path or f"{training_dir}/fraud_model")
    counterparties = read_table(spark, source, "counterparties")
    table = job.revise(
        job.rows_of("payments").drop("created_at", "is_fraud"),
        EventBuckets(pmod(xxhash64(*CUSTOMER_KEY), _PAYER_BUCKET_COUNT), CUSTOMER_KEY),
        partial(
            velocity.rescore,
            counterparties=counterparties,
            model=model,
            live_from=live_from,
        ),
        "risk_compliance.velocity_scores",
        ["transaction_id"],
        lambda scores: job.warehouse.replace(
            "risk_compliance.manual_review", scores.read().filter("flagged")
        ),
    )
    job.run()
    return table.read().drop("revision")


def masked_transaction_feed(
    spark: SparkSession,
    source: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    role: str = EXTERNAL_ANALYST,
) -> DataFrame:
    """Append every transaction version to ``feeds.transactions_<role>``, applying that role's column masks."""
    table = f"feeds.transactions_{role.replace('-', '_')}"
    job = StreamJob(spark, "masked-transaction-feed", source, options)
    versions = job.rows_of("raw_transactions").drop("batch_id", "ingest_timestamp")
    job.append(
        apply_masks(
            versions, PLATFORM_POLICY.masks_for("transactions.raw_transactions", role)
        ),
        table,
    )
    job.run()
    return job.warehouse.read(table)


def transaction_changes_stream(
    spark: SparkSession, source: str, options: StreamOptions = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Write each distinct transaction version once to ``transactions.changes``, as a change feed for consumers.

    Deduplicating by content hash keeps status changes and corrections and drops resent messages, regardless of
    lateness. Each version has the publish time, partition and offset of its first message, for ordering downstream.
    """
    job = StreamJob(
        spark, "transaction-changes", source, options, _LOW_LATENCY_TRIGGER_INTERVAL
    )
    content_hash = sha2(
        to_json(struct(*TRANSACTIONS.columns), {"timeZone": "UTC"}), 256
    ).alias("content")
    messages = parse_valid_messages(job.messages(TRANSACTIONS), TRANSACTIONS)
    versions = messages.select(*TRANSACTIONS.columns, *PUBLICATION_ORDER, content_hash)
    table = job.merge(
        versions,
        "transactions.changes",
        ["content"],
        PUBLICATION_ORDER,
        keep_first=True,
    )
    job.run()
    return table.read().drop("content")
