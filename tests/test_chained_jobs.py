"""Test that downstream jobs read upstream output correctly or raise a clear error."""

import pytest

from clearloom.clock import DAY, HOUR
from clearloom.plans.compliance import jobs as compliance
from clearloom.plans.governance import jobs as governance
from clearloom.plans.graph import jobs as graph
from clearloom.plans.graph.mappings import map_graphs
from clearloom.plans.graph.store import TripleStore
from clearloom.plans.market import jobs as market
from clearloom.plans.scores import jobs as scores
from clearloom.sources import topics
from clearloom.sources.tables import read_table, stream_table
from clearloom.streaming.ingest import jobs as ingest
from tests.plan_text import get_executed_plan
from tests.rows import NOW, at, make_topic_message, table, values, write_tables


def millis(dt):
    return int(dt.timestamp() * 1000)


def test_fraud_audit_prunes_partitions_and_prefilters_scores_without_missing_corrections(
    spark, tmp_path, stream_options
):
    def make_transaction(txn_id, amount, booking_date, partition, offset):
        metadata = {
            "partition_id": partition,
            "message_offset": offset,
            "published_at": NOW + partition * HOUR,
        }
        fields = {
            "transaction_id": txn_id,
            "amount": amount,
            "booking_timestamp": millis(at(booking_date)),
        }
        return make_topic_message(topics.TRANSACTIONS, **fields) | metadata

    messages = [
        make_transaction("raised", 2000, "2026-04-10", 0, 900),
        make_transaction("raised", 3000, "2026-04-10", 1, 5),
    ]
    messages += [
        make_transaction("moved", 4000, "2026-04-10", 0, 901),
        make_transaction("moved", 4000, "2026-01-10", 1, 6),
    ]
    messages += [
        make_topic_message(topics.RISK_SCORES, transaction_id=txn_id, fraud_score=0.95)
        for txn_id in ("raised", "moved")
    ]
    source = write_tables(tmp_path, topic_messages=messages)
    for job in (ingest.ingest_transactions, ingest.ingest_risk_scores):
        job(spark, source, stream_options)

    audit_df = scores.fraud_audit(spark, stream_options.target)
    plan = get_executed_plan(audit_df)
    assert "PartitionFilters: [isnotnull(booking_day" in plan
    assert "LeftSemi, BuildRight" in plan[plan.rindex("[evaluated_at") :]
    assert values(audit_df, "transaction_id", "amount") == [("raised", 3000)]


def test_retention_sweep_preserves_partitions_and_does_not_shadow_later_ingests(
    spark, tmp_path, stream_options
):
    lake_tables = {
        "raw_transactions": [{}],
        "fraud_scores": [],
        "account_updates": [],
        "fx_rates": [],
    }
    source = write_tables(
        tmp_path,
        topic_messages=[make_topic_message(topics.TRANSACTIONS)],
        **lake_tables,
    )
    for rewrite_job in (governance.retention_sweep, governance.erase_customers):
        with pytest.raises(ValueError, match="own input"):
            rewrite_job(spark, source, target=f"{source}/")

    governance.retention_sweep(spark, source, target=stream_options.target)
    assert list(
        tmp_path.glob("target/raw_transactions/*/booking_day=2026-05-30/*.parquet")
    )
    assert read_table(spark, stream_options.target, "fraud_scores").isEmpty()
    ingest.ingest_transactions(spark, source, stream_options)
    for reader in (read_table, stream_table):
        with pytest.raises(ValueError, match="several copies"):
            reader(spark, stream_options.target, "raw_transactions")


def test_screening_and_retention_on_ingested_tables(spark, tmp_path, stream_options):
    times_ms = {
        name: millis(NOW + hours * HOUR)
        for name, hours in (("before", -1), ("at", 0), ("after", 2))
    }
    approval = {
        "kyc_status": "APPROVED",
        "approved_at": millis(at("2016-01-01")),
        "expires_at": times_ms["after"],
    }
    messages = [
        make_topic_message(
            topics.TRANSACTIONS, transaction_id=name, booking_timestamp=ts
        )
        for name, ts in times_ms.items()
    ]
    messages += [
        make_topic_message(
            topics.RISK_SCORES, sanctions_match=True, evaluated_at=times_ms["at"]
        ),
        make_topic_message(topics.RISK_SCORES, evaluated_at=times_ms["at"] + 1),
        make_topic_message(topics.KYC_VERDICTS, **approval),
    ]
    source = write_tables(tmp_path, topic_messages=messages)
    lake_dir = stream_options.target
    for topic in ("transactions", "risk_scores", "kyc_verdicts", "settlement_status"):
        getattr(ingest, f"ingest_{topic}")(spark, source, stream_options)

    findings = values(
        compliance.sanctions_kyc_screening(spark, "unused", lake_dir),
        "transaction_id",
        "finding",
    )
    assert sorted(findings) == [("after", "KYC_EXPIRED"), ("at", "SANCTIONS_MATCH")]
    assert values(
        compliance.kyc_expiring(spark, "unused", lake=lake_dir), "days_until_expiry"
    ) == [-1]

    for input_dir, target, expired_count in (
        (lake_dir, f"{tmp_path}/swept", 1),
        (f"{tmp_path}/swept", None, 0),
    ):
        report_df = governance.sweep_ingested_tables(
            spark, "unused", input_dir, NOW, target
        )
        assert sorted(values(report_df, "table_name", "kept_rows", "expired_rows")) == [
            ("identity_verdicts", 0, expired_count),
            ("kyc_verdicts", 2, 0),
            ("settlement_status", 0, 0),
        ]
    assert list(
        tmp_path.glob("swept/risk_compliance/kyc_verdicts/*/verified_month=2026-05-01")
    )


def test_bond_price_history_ignores_duplicate_quotes(spark, tmp_path):
    quotes = [(99, NOW - 5 * DAY), (100, NOW - HOUR), (101, NOW), (555, NOW)]
    messages = [
        make_topic_message(topics.BOND_PRICES, price=price, timestamp=millis(quoted_at))
        for price, quoted_at in quotes
    ]
    history_df = market.bond_price_history(
        spark, write_tables(tmp_path, topic_messages=messages)
    ).orderBy("price_day")
    assert values(history_df, "quote_count", "close_price", "previous_close_price") == [
        (1, 99, None),
        (2, 101, 99),
    ]


def test_republishing_adds_ingestion_time_without_duplicating_directory_row(
    spark, tmp_path
):
    store = TripleStore(spark, str(tmp_path))
    tables = {"counterparties": table(spark, "counterparties", {})}
    runs = {
        f"run_{day}": store.insert(map_graphs(tables, ingested_at=NOW + day * DAY))
        for day in (0, 1)
    }
    growth_df = store.growth(runs, ["transactions"]).filter("run_1 > 0")
    assert values(growth_df) == [("transactions", "sourceIngestionTime", 1, 1, 2)]
    assert values(
        graph.counterparty_directory(spark, "unused", store.path), "ingested_at"
    ) == [NOW + DAY]
