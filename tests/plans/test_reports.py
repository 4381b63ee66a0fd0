"""Tests for behavior the SQL comparison does not cover: parameters, side outputs, open formats and query plans."""

import re
from decimal import Decimal
from random import Random

import pytest

from clearloom.clock import DAY, HOUR
from clearloom.plans.churn import markets
from clearloom.plans.compliance.jobs import suspicious_activity_filing
from clearloom.plans.fraud import features, signals
from clearloom.plans.history import states
from clearloom.plans.market import feed_health
from clearloom.plans.market.jobs import fx_volatility
from clearloom.plans.monitoring import service_levels
from clearloom.plans.payments import jobs as payments
from clearloom.plans.scores.jobs import risky_merchants
from clearloom.plans.settlement import jobs as settlement
from clearloom.plans.settlement import payouts
from clearloom.sources.tables import create_small_table
from clearloom.sources.versioned import VersionedTable
from tests.awkward import TICK
from tests.comparison import assert_matches_spec
from tests.plan_text import get_executed_plan
from tests.rows import NOW, at, table, values, write_tables


@pytest.mark.parametrize(
    "job",
    [
        payments.customer_payment_history,
        payments.customer_payment_summary,
        payments.customer_daily_payments,
    ],
)
def test_customer_report_filters_by_exact_match(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        payments=[{}, {"customer_email": "ADA@example.com"}],
        counterparties=[],
    )
    assert values(
        job(spark, data_dir, "ada@example.com", "kyc_1"), "customer_email"
    ) == ["ada@example.com"]
    assert job(spark, data_dir, "' OR true --", "kyc_1").isEmpty()
    with pytest.raises(ValueError, match="together"):
        job(spark, data_dir, email="ada@example.com")


def test_daily_reconciliation_writes_all_five_reports(spark, awkward_dir, tmp_path):
    settlement.daily_reconciliation(spark, awkward_dir, target=str(tmp_path))
    report_dirs = list(tmp_path.iterdir())
    assert len(report_dirs) == 5
    for path in report_dirs:
        assert_matches_spec(
            getattr(settlement, path.name),
            VersionedTable(spark, str(path)).read(),
            awkward_dir,
        )


def test_fees_and_net_settlement_are_rounded_independently(spark):
    terms_df = table(
        spark,
        "counterparties",
        {"counterparty_id": "cp_1", "settlement_period": 1, "fee_percentage": "0.5"},
    )
    cleared_df = table(spark, "raw_transactions", {"status": "CLEARED", "amount": 1})
    payouts_df = payouts.compute_net_payouts(terms_df, cleared_df, NOW)
    assert values(payouts_df, "fees", "net_settlement") == [
        (Decimal("0.01"), Decimal("1.00"))
    ]


def test_suspicious_activity_filing_uses_point_in_time_score_history(spark, tmp_path):
    score_histories = {
        "raised": (0.2, 0.95),
        "withdrawn": (0.95, 0.2),
        "small": (0.95, 0.95),
        "never": (0.9, 0.9),
    }
    data_dir = write_tables(
        tmp_path,
        raw_transactions=[
            {
                "transaction_id": case,
                "account_id": case,
                "amount": "4999.99" if case == "small" else -5000,
            }
            for case in score_histories
        ],
        fraud_scores=[
            {
                "transaction_id": case,
                "fraud_score": score,
                "evaluated_at": ts,
                "ingest_timestamp": ts,
            }
            for case, scores in score_histories.items()
            for score, ts in zip((*scores, 0.99), (NOW - HOUR, NOW, NOW + TICK))
        ],
        account_updates=[],
    )
    cases_df = suspicious_activity_filing(spark, data_dir, NOW, target=str(tmp_path))
    dispositions = dict(values(cases_df, "account_id", "disposition"))
    assert dispositions == {"raised": "FILE", "withdrawn": "CLOSE", "small": "MONITOR"}
    assert list(
        tmp_path.glob("suspicious_activity/*/quarter_start=2026-04-01/*.parquet")
    )


def test_market_correlation_detects_known_lag(spark):
    rng, start_date = Random(0), NOW.date()
    market_rows = [
        ("EURUSD", start_date + offset * DAY, rng.random()) for offset in range(60)
    ]
    churn_rows = [
        (day + 2 * DAY, volatility + rng.gauss(0, 0.05))
        for _, day, volatility in market_rows
    ]
    result_df = markets.correlate_with_lags(
        create_small_table(
            spark, market_rows, "currency_pair string, day date, volatility double"
        ),
        create_small_table(spark, churn_rows, "day date, churn_risk double"),
    )
    assert values(
        result_df.filter("correlation > 0.9 OR abs(t_statistic) > 4"),
        "lag_days",
        "day_count",
    ) == [(2, 60)]


def test_delayed_payments_are_high_risk_only_with_as_of_time(spark):
    pending_rows = (
        {"status": "pending", "transaction_date": NOW - age}
        for age in (2 * HOUR, 2 * HOUR + TICK)
    )
    payments_df = table(
        spark,
        "payments",
        *pending_rows,
        {"amount": 5000},
        {"amount": "5000.01", "status": "failed"},
    )
    payees_df = table(spark, "counterparties")
    assert values(
        signals.get_high_risk_payments(payments_df, payees_df), "risk_category"
    ) == ["HIGH_AMOUNT"]
    assert sorted(
        values(
            signals.get_high_risk_payments(payments_df, payees_df, NOW), "risk_category"
        )
    ) == ["DELAYED", "HIGH_AMOUNT"]


def test_rolling_count_window_bounds_are_inclusive(spark):
    timestamps = (NOW, NOW, NOW + DAY, NOW + DAY + TICK)
    counts_df = features.with_rolling_counts(
        table(spark, "payments", *({"transaction_date": ts} for ts in timestamps))
    )
    assert values(counts_df.orderBy("transaction_id"), *features.ROLLING_WINDOWS) == [
        (2, 2),
        (2, 2),
        (3, 3),
        (2, 4),
    ]


def test_feed_gap_starting_at_midnight_is_assigned_to_next_day(spark):
    quotes = (
        {"tick_time": at(f"2026-05-{suffix}")}
        for suffix in ("01T23:59:30", "03T23:59", "04T00:05")
    )
    gaps_df = feed_health.find_feed_gaps(table(spark, "fx_rates", *quotes))
    assert sorted(values(gaps_df, "missing_minutes", "day_completeness_pct")) == [
        (5, 100 / 1440),
        (2879, 0.0),
    ]


def test_batch_checksum_ignores_row_order_and_detects_changes(spark):
    first = {"record_id": 1}
    second = {"record_id": 2, "account_id": None, "account_holder_name": "x"}
    batches = [
        [first, second],
        [second, first],
        [first],
        [first, second, second, second],
        [first, second | {"amount": "10.01"}],
        [first, second | {"account_id": "x", "account_holder_name": None}],
    ]
    commit_dfs = (
        states.commits(table(spark, "raw_transactions", *rows)) for rows in batches
    )
    baseline_checksum, *other_checksums = (df.first().checksum for df in commit_dfs)
    assert baseline_checksum == other_checksums[0]
    assert len(set(other_checksums)) == len(other_checksums)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark):
    durations = [float(rank) for rank in Random(0).sample(range(1, 30_001), 30_000)]
    log_df = table(
        spark,
        "audit_log",
        *({"duration_seconds": duration} for duration in (*durations, None)),
    )
    (result,) = service_levels.compute_latency_percentiles(
        log_df.union(log_df.filter("duration_seconds < 9000"))
    ).collect()
    for quantile, estimate in (
        (0.5, result.p50_seconds),
        (0.95, result.p95_seconds),
        (0.99, result.p99_seconds),
    ):
        assert estimate in durations
        assert abs(estimate - quantile * 30_000) <= 0.001 * 30_000 + 1
    assert (result.query_count, result.is_slow) == (30_000, True)


def test_scans_use_time_filter_pushdown_and_column_pruning(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(
        r"PushedFilters: \[.*GreaterThan\(tick_time",
        get_executed_plan(fx_volatility(spark, sample_dir)),
    )
    plan = get_executed_plan(risky_merchants(spark, sample_dir))
    assert re.search(r"DataFilters: \[.*ingest_timestamp#\d+ >= \d{4}-\d\d-\d\d ", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ingest_timestamp", plan)
    assert "account_holder_name" not in plan and "reasons" not in plan
