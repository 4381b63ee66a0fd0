import re
from collections import Counter

from clearloom.clock import DAY
from clearloom.functions.masks import MASKED
from clearloom.plans.governance import jobs, retention
from clearloom.plans.governance.extracts import write_masked_extract
from clearloom.plans.governance.masking import (
    PLATFORM_POLICY,
    MaskingPolicy,
    apply_masks,
    get_extract_masks,
)
from clearloom.sources.schemas import LAKE_SCHEMAS
from clearloom.sources.tables import read_named_tables, read_table, create_small_table
from clearloom.sources.versioned import VersionedTable
from clearloom.streaming.live.jobs import velocity_alerts_stream
from tests.awkward import TICK
from tests.plan_text import get_executed_plan
from tests.rows import NOW, table, values, write_tables

DELETION_REQUEST = {
    "request_action": "delete",
    "user_role": "privacy-officer",
    "data_classification": "pii",
}


def test_masking_policy_applies_only_to_configured_roles_and_existing_columns(spark):
    # The social security number is synthetic test data.
    df = create_small_table(
        spark,
        [("acct_001", "000-00-0000", 5)],
        "account_id string, ssn string, amount int",
    )
    rows_by_role = {
        role: values(
            apply_masks(
                df, PLATFORM_POLICY.masks_for("transactions.raw_transactions", role)
            )
        )
        for role in ("external-analyst", "fraud-team")
    }
    assert rows_by_role == {
        "external-analyst": [("acct...9185c685", MASKED, 5)],
        "fraud-team": values(df),
    }
    all_roles_policy = MaskingPolicy(
        {"t": {"account_id": "sensitive", "amount": "public"}}
    )
    assert values(apply_masks(df, all_roles_policy.masks_for("t", "admin"))) == [
        ("ac****01", "000-00-0000", 5)
    ]


def test_extracts_mask_cards_by_role_and_write_audit_trail(spark, tmp_path):
    # The card number is synthetic test data.
    df = create_small_table(
        spark, [("1234000000004567", 9)] * 2, "card_number string, credit_limit int"
    )
    assert values(
        write_masked_extract(df, str(tmp_path), "cards", "u1", "contractor", NOW)
    )[0] == ("1234-****-****-4567", MASKED)
    assert values(
        write_masked_extract(df, str(tmp_path), "cards", "u2", "payments-manager", NOW)
    ) == values(df)
    audit_df = VersionedTable(spark, f"{tmp_path}/audit_trail").read()
    assert sorted(values(audit_df, "user_id", "columns_masked", "rows_returned")) == [
        ("u1", ["card_number", "credit_limit"], 2),
        ("u2", [], 2),
    ]


def test_unknown_role_defaults_to_external_analyst_masks():
    assert get_extract_masks("external_analysts") == get_extract_masks(
        "external-analyst"
    )
    assert get_extract_masks("fraud-team").keys() == {"card_number"}


def test_retention_is_shorter_for_test_transactions_and_longer_for_fraud(spark):
    ages = {
        "test_kept": 30 * DAY,
        "test_fraud": 30 * DAY + TICK,
        "tx_kept": 2555 * DAY,
        "tx_old": 2555 * DAY + TICK,
        "tx_fraud_kept": 3650 * DAY,
        "tx_fraud_old": 3650 * DAY + TICK,
    }
    transactions = (
        {"transaction_id": key, "booking_timestamp": NOW - age}
        for key, age in ages.items()
    )
    critical_scores = (
        {"transaction_id": key, "risk_level": "CRITICAL"}
        for key in ages
        if "fraud" in key
    )
    tables = {
        "raw_transactions": table(spark, "raw_transactions", *transactions),
        "fraud_scores": table(spark, "fraud_scores", *critical_scores),
        "payments": table(spark, "payments", {"transaction_date": NOW - 9999 * DAY}),
    }
    retained = retention.kept_rows(tables, NOW)
    assert set(values(retained["raw_transactions"], "transaction_id")) == {
        key for key in ages if "kept" in key
    }
    assert retained["payments"].count() == 1
    no_expiry_policy = {"payments": retention.RetentionRule("transaction_date", days=0)}
    assert retention.kept_rows(tables, NOW, no_expiry_policy)["payments"].count() == 1


def test_retention_sweep_output_matches_reported_counts(spark, awkward_dir, tmp_path):
    reported_counts = Counter()
    for name, count in values(
        jobs.retention_sweep(spark, awkward_dir, target=str(tmp_path)),
        "table_name",
        "kept_rows",
    ):
        reported_counts[name] += count
    for name in LAKE_SCHEMAS:
        output_df = read_table(spark, str(tmp_path), name)
        input_df = read_table(spark, awkward_dir, name)
        assert output_df.count() == reported_counts[name] < input_df.count()
        assert output_df.drop("booking_day").exceptAll(input_df).isEmpty()


def test_retention_report_prunes_unused_columns(spark, awkward_dir):
    report_df = retention.build_retention_report(
        read_named_tables(spark, awkward_dir, *LAKE_SCHEMAS), NOW
    )
    scanned_columns = set(
        re.findall(
            r"(\w+):",
            "".join(
                re.findall(r"ReadSchema: struct(<.*>)", get_executed_plan(report_df))
            ),
        )
    )
    assert scanned_columns == {
        "transaction_id",
        "risk_level",
        *(retention.LAKE_RETENTION_POLICY[name].time for name in LAKE_SCHEMAS),
    }


def test_erasure_matches_normalized_identifiers_and_logs_each_deleted_row(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        audit_log=[
            DELETION_REQUEST | {"request_id": "req_1", "subject_id": "cus_1"},
            DELETION_REQUEST | {"request_id": "req_2", "subject_id": "cus_1"},
            DELETION_REQUEST
            | {"request_id": "req_3", "subject_id": "cus_3", "status": "denied"},
            DELETION_REQUEST | {"request_id": "req_4", "subject_id": "cus_keyless"},
        ],
        customers=[
            {"customer_id": "cus_1"},
            {"customer_id": "cus_again", "email": "ADA@example.com "},
            {"customer_id": "cus_3", "kyc_id": "kyc_3"},
            {"customer_id": "cus_keyless", "kyc_id": None},
        ],
        payments=[
            {"transaction_id": "gone", "customer_kyc_id": "KYC_1"},
            {"transaction_id": "stays", "customer_kyc_id": "kyc_3"},
        ],
        risk_profiles=[{"customer_kyc_id": None}],
        support_tickets=[{"ticket_id": "t"}] * 2,
        account_updates=[],
        customer_accounts=[],
    )
    jobs.erase_customers(spark, data_dir, target=f"{tmp_path}/erased")
    assert values(
        read_table(spark, f"{tmp_path}/erased", "payments"), "transaction_id"
    ) == ["stays"]
    assert values(
        velocity_alerts_stream(spark, f"{tmp_path}/erased", more_than=0),
        "customer_kyc_id",
    ) == ["kyc_3"]
    deletion_log_df = VersionedTable(spark, f"{tmp_path}/erased/deletion_log").read()
    assert sorted(values(deletion_log_df, "table_name", "row_id", "request_id")) == [
        ("customers", "cus_1", "req_1"),
        ("customers", "cus_again", "req_1"),
        ("customers", "cus_keyless", "req_4"),
        ("payments", "gone", "req_1"),
        *[("support_tickets", "t", "req_1")] * 2,
    ]
    assert spark.read.parquet(f"{data_dir}/payments.parquet").count() == 2


def test_downstream_impact_for_single_table(spark, tmp_path):
    write_events = [
        {
            "request_action": "write",
            "source_tables": [source],
            "data_table": target,
            "status": status,
        }
        for source, target, status in (
            ("a", "b", "success"),
            ("b", "c", "success"),
            ("c", "d", "error"),
        )
    ]
    impact_df = jobs.downstream_impact(
        spark, write_tables(tmp_path, audit_log=write_events), changed_table="a"
    )
    assert sorted(values(impact_df)) == [("a", "b", 1), ("a", "c", 2)]
