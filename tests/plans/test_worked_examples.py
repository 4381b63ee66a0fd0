"""Small per-job examples with expected results calculated by hand, independently of the jobs' SQL."""

from datetime import date
from decimal import Decimal

import pytest

from clearloom.clock import DAY, HOUR, SECOND
from clearloom.plans.accounts import jobs as accounts
from clearloom.plans.churn import jobs as churn
from clearloom.plans.fraud import jobs as fraud
from clearloom.plans.governance import jobs as governance
from clearloom.plans.graph import jobs as graph
from clearloom.plans.market import jobs as market
from clearloom.plans.monitoring import jobs as monitoring
from clearloom.plans.settlement import jobs as settlement
from clearloom.sources import topics
from tests.rows import NOW, at, make_topic_message, values, write_tables


@pytest.fixture
def payments_dir(spark, tmp_path):
    payments = [
        {"transaction_id": "a", "amount": 10, "transaction_date": NOW - 2 * HOUR},
        {
            "transaction_id": "b",
            "amount": 20,
            "transaction_date": NOW,
            "status": "failed",
        },
        {"transaction_id": "c", "amount": 30, "transaction_date": NOW},
        {
            "transaction_id": "d",
            "amount": 5001,
            "counterparty_id": "CP_1",
            "customer_email": "ADA@example.com",
        },
    ]
    return write_tables(
        tmp_path, payments=payments, counterparties=[{"counterparty_id": "cp_1"}]
    )


def test_fraud_features(spark, payments_dir):
    features_df = fraud.fraud_features(spark, payments_dir).orderBy("transaction_id")
    assert [row[-8:-6] + row[-5:] for row in values(features_df)] == [
        (1, 3, None, 1, 20, 10, False),
        (2, 2, 2, 3, 20, 10, True),
        (3, 1, 0, 3, 20, 10, False),
        (1, 1, None, 1, 5001, None, True),
    ]


def test_counterparty_reports(spark, payments_dir):
    assert sorted(values(fraud.counterparty_risk(spark, payments_dir))) == [
        ("CP_1", None, None, 1, 1, 0, 0, 5001, 5001, 5001, 5001, 1),
        (
            "cp_1",
            "Corner Shop",
            "merchant",
            3,
            2,
            1,
            Decimal("33.33"),
            60,
            20,
            10,
            30,
            1,
        ),
    ]
    assert sorted(values(settlement.settlement_by_counterparty(spark, payments_dir)))[
        1:
    ] == [
        ("cp_1", "Corner Shop", "executed", 2, 40, 20, NOW - 2 * HOUR, NOW),
        ("cp_1", "Corner Shop", "failed", 1, 20, 20, NOW, NOW),
    ]


def test_balances_and_statements(spark, tmp_path):
    monday = at("2026-05-25")
    updates = [
        {"balance": 100, "last_updated": monday - DAY},
        {"balance": 130, "last_updated": monday},
    ]
    bookings = [
        (1, monday - DAY, "CLEARED"),
        (2, monday, "CLEARED"),
        (-4, NOW, "PENDING"),
        (8, NOW + SECOND, "CLEARED"),
    ]
    transactions = [
        {
            "transaction_id": str(amount),
            "transaction_type": "ADJUSTMENT",
            "amount": amount,
            "status": status,
        }
        | {"booking_timestamp": ts, "settlement_timestamp": ts}
        for amount, ts, status in bookings
    ]
    data_dir = write_tables(
        tmp_path,
        account_updates=updates,
        raw_transactions=transactions,
        counterparties=[],
    )

    assert values(accounts.restated_balances(spark, data_dir)) == [
        ("acc_1", monday, 130, 1, -4, 126)
    ]
    assert sorted(values(accounts.daily_balance_verification(spark, data_dir))) == [
        ("acc_1", date(2026, 5, 24), 100, None, None, None),
        ("acc_1", date(2026, 5, 25), 130, 30, 1, 2),
    ]
    statements_df = accounts.account_statements(spark, data_dir).orderBy(
        "booking_timestamp"
    )
    assert values(
        statements_df,
        "week_start",
        "line_no",
        "cleared_total",
        "opening_balance",
        "closing_balance",
    ) == [
        (date(2026, 5, 18), 1, 1, None, 100),
        (date(2026, 5, 25), 1, 2, 100, 130),
        (date(2026, 5, 25), 2, 2, 100, 130),
        (date(2026, 5, 25), 3, 10, 100, 130),
    ]


def test_topic_credit_limit_overrides_table_value(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        topic_messages=[
            make_topic_message(topics.MERCHANTS, merchant_id="cp_1", credit_limit=limit)
            for limit in (50, 5)
        ],
        counterparties=[
            {"counterparty_id": "cp_1", "credit_limit": 99},
            {"counterparty_id": "cp_2"},
        ],
        raw_transactions=[
            {},
            {"transaction_id": "tx_2"},
            {"transaction_id": "tx_2", "status": "CLEARED"},
        ],
    )
    assert sorted(values(settlement.merchant_credit_exposure(spark, data_dir))) == [
        ("cp_1", "x", 5, "topic", 1, 10, -5, True),
        ("cp_2", "Corner Shop", None, "table", 0, 0, None, None),
    ]


def test_benchmark_deviations(spark, tmp_path):
    quotes = [
        (9.0, None),
        (2.0, "benchmark"),
        (2.001, "feed"),
        (4.0, "benchmark"),
        (3.0, None),
        (0.0, "feed"),
    ]
    rates = [
        {"rate": rate, "rate_source": source, "tick_time": NOW + i * HOUR}
        for i, (rate, source) in enumerate(quotes)
    ]
    deviations_df = market.fx_benchmark_deviations(
        spark, write_tables(tmp_path, fx_rates=rates)
    )
    assert values(deviations_df) == [
        ("EURUSD", NOW + 4 * HOUR, None, 3.0, NOW + 3 * HOUR, 4.0, 0.25)
    ]


def test_position_valuation_reflects_account_currency_change(spark, tmp_path):
    updates = [
        {"currency": "JPY", "last_updated": NOW - 9 * DAY},
        {"currency": "EUR", "last_updated": NOW},
    ]
    rates = [
        {"currency_pair": "USDJPY", "rate": 200.0, "tick_time": NOW - age * DAY}
        for age in (20, 2, 0)
    ]
    data_dir = write_tables(tmp_path, account_updates=updates, fx_rates=rates)
    assert sorted(values(market.currency_position_valuation(spark, data_dir))) == [
        (date(2026, 5, 28), "JPY", 1, 100, 0.005, 0.5),
        (date(2026, 5, 30), "EUR", 1, 100, None, None),
    ]


def test_churn_tiers(spark, tmp_path):
    customers = [
        ("0.81", 1, 3),
        ("0.8", 1, 3),
        ("0.82", 1, 2),
        ("0.83", 0, 3),
        ("0.59", 1, 3),
        ("0.84", 0, 2),
    ]
    tables = {
        "customers": [],
        "risk_profiles": [],
        "payments": [],
        "support_tickets": [],
    }
    for score, failures, escalations in customers:
        tables["customers"].append({"customer_id": score, "kyc_id": score})
        tables["risk_profiles"].append({"customer_kyc_id": score, "risk_score": score})
        tables["payments"] += [
            {"customer_kyc_id": score, "status": "failed"}
        ] * failures
        tables["support_tickets"] += [
            {"customer_id": score, "created_date": at("2026-04-30")}
        ] * escalations
    tiers_df = churn.churn_tiers(spark, write_tables(tmp_path, **tables)).orderBy(
        "risk_score"
    )
    assert values(tiers_df, "churn_tier") == [
        None,
        "HIGH",
        "CRITICAL",
        "MEDIUM",
        "MEDIUM",
        None,
    ]


def test_churn_correlation_uses_point_in_time_risk_score(spark, tmp_path):
    days = [NOW - age * DAY for age in (403, 402, 401, 400)]
    data_dir = write_tables(
        tmp_path,
        customers=[{}],
        support_tickets=[],
        payments=[{"status": "failed", "transaction_date": day} for day in days],
        risk_profiles=[
            {"risk_score": "0.25", "last_review_date": days[1]},
            {"last_review_date": NOW},
        ],
        fx_rates=[
            {"tick_time": day + rate * HOUR, "rate": rate}
            for day in days
            for rate in (1.0, 2.0)
        ],
    )
    zero_lag_df = churn.churn_market_correlation(spark, data_dir).filter("lag_days = 0")
    assert values(zero_lag_df, "day_count", "avg_churn_risk") == [(3, 0.25)]


def test_access_decisions_and_routing(spark, tmp_path):
    requests = [
        {"user_role": "fraud-team", "data_classification": "public"},
        {
            "user_role": "fraud-team",
            "data_classification": "public",
            "requires_approval": True,
        },
        {
            "user_role": "external-analyst",
            "data_classification": "pii",
            "columns_requested": ["account_id"],
        },
        {
            "user_role": "analyst",
            "data_classification": "restricted",
            "columns_requested": ["card_number"],
        },
        {
            "user_role": "admin",
            "data_classification": "confidential",
            "request_action": "write",
        },
        {"user_role": "contractor", "data_domain": "risk_compliance"},
    ]
    data_dir = write_tables(tmp_path, audit_log=requests)

    def collect_truthy_fields(job):
        rows = job(spark, data_dir).orderBy("request_id").drop("request_id").collect()
        return [
            {name: value for name, value in row.asDict().items() if value}
            for row in rows
        ]

    needs_approval = {"needs_approval": True}
    expected_decisions = [
        {"allowed": True},
        {},
        needs_approval | {"mask_pii": True},
        {},
        needs_approval,
        {},
    ]
    assert collect_truthy_fields(governance.access_decisions) == expected_decisions
    assert collect_truthy_fields(governance.access_routing) == [
        {},
        {},
        {"audit_required": True},
        {"approval_hours": 2, "mask_card": True, "audit_required": True},
        {"allowed": True, "approval_hours": 1},
        {"escalate": True},
    ]


def test_approval_sla_report(spark, tmp_path):
    def make_request(status, age, latency=None):
        decided_at = NOW - age + latency if latency else None
        return {
            "requested_at": NOW - age,
            "approval": {"status": status, "decided_at": decided_at},
        }

    requests = [
        make_request("approved", DAY, 4 * HOUR),
        make_request("approved", DAY, 6 * HOUR),
        make_request("approved", DAY),
    ]
    requests += [
        make_request("denied", DAY, HOUR),
        make_request("pending", 4 * HOUR),
        make_request("pending", 4 * HOUR + SECOND),
        {},
    ]
    report_df = monitoring.approval_sla_report(
        spark, write_tables(tmp_path, audit_log=requests)
    )
    assert values(report_df) == [("transaction-feed", 6, 3, 1, 2, 300, 0.5, 1)]


def test_ontology_export_includes_term_usage_counts(spark, tmp_path):
    (tmp_path / "own.csv").write_text(
        "predicate,domain,range\ntransactionDebtor,Transaction,Customer\n"
    )
    data_dir = write_tables(
        tmp_path, **dict.fromkeys(graph.CORE_TABLES, []) | {"payments": [{}, {}]}
    )
    exported_df = graph.ontology_export(
        spark, data_dir, declarations=f"{tmp_path}/own.csv", target=str(tmp_path)
    )
    assert sorted(values(exported_df)) == [
        ("Customer", "rdf:type", "rdfs:Class", 0),
        ("Transaction", "rdf:type", "rdfs:Class", 2),
        ("transactionDebtor", "rdf:type", "rdf:Property", 2),
        ("transactionDebtor", "rdfs:domain", "Transaction", 2),
        ("transactionDebtor", "rdfs:range", "Customer", 2),
    ]
    assert ":Customer rdf:type rdfs:Class ." in "".join(
        f.read_text() for f in tmp_path.glob("ontology/turtle/*/part*")
    )
