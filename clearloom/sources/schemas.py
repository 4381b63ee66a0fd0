"""Spark DDL schemas for the platform's input tables."""

MESSAGE_POSITION = ("partition_id", "message_offset")
PUBLICATION_ORDER = ("published_at", *MESSAGE_POSITION)

# Business columns shared by the transaction topic and tables.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "account_holder_name",
    "amount",
    "currency",
    "merchant_id",
    "merchant_category_code",
    "booking_timestamp",
    "settlement_timestamp",
    "transaction_type",
    "status",
)

# Lake tables keep every version of a key. Rows with the same record_id are duplicates from retried writes.
LAKE_SCHEMAS = {
    "raw_transactions": """
        record_id bigint, transaction_id string, account_id string, account_holder_name string,
        amount decimal(15,2), currency string, merchant_id string, merchant_category_code string,
        booking_timestamp timestamp, settlement_timestamp timestamp, transaction_type string, status string,
        is_deleted boolean, batch_id bigint, ingest_timestamp timestamp""",
    "fraud_scores": """
        record_id bigint, transaction_id string, account_id string, fraud_score double, risk_level string,
        reasons array<string>, evaluated_at timestamp, ingest_timestamp timestamp""",
    "account_updates": """
        record_id bigint, account_id string, customer_id string, customer_name string, account_type string,
        currency string, balance decimal(15,2), available_balance decimal(15,2), status string,
        opened_date timestamp, last_updated timestamp, ingest_timestamp timestamp""",
    "fx_rates": """
        record_id bigint, currency_pair string, rate double, tick_time timestamp, rate_source string,
        ingest_timestamp timestamp""",
}

# Relational tables come from the operational systems. The first column is the primary key.
RELATIONAL_SCHEMAS = {
    "customers": """
        customer_id string, email string, kyc_id string, customer_name string, status string""",
    "customer_accounts": """
        account_id string, customer_email string, customer_kyc_id string, balance decimal(15,2),
        status string, account_type string""",
    "payments": """
        transaction_id string, customer_email string, customer_kyc_id string, counterparty_id string,
        amount decimal(15,2), status string, transaction_date timestamp, created_at timestamp,
        is_fraud boolean""",
    "counterparties": """
        counterparty_id string, counterparty_name string, counterparty_type string,
        merchant_category_code string, credit_limit decimal(15,2), settlement_period int,
        fee_percentage decimal(5,3), status string""",
    "risk_profiles": """
        risk_id string, customer_email string, customer_kyc_id string, risk_score decimal(5,4),
        risk_level string, compliance_status string, kyc_status string, fraud_flags_count int,
        last_review_date timestamp, next_review_date timestamp, review_notes string""",
    "support_tickets": """
        ticket_id string, customer_id string, reason string, created_date timestamp, escalation_flag boolean""",
}

LOG_SCHEMAS = {
    "topic_messages": """
        message_offset bigint, topic string, partition_id bigint, message_key string, payload string,
        published_at timestamp, read_at timestamp""",
    "audit_log": """
        request_id string, requested_at timestamp, user_id string, user_role string, request_action string,
        data_product_id string, data_domain string, data_table string, data_classification string,
        requires_approval boolean, table_retention_days int, columns_requested array<string>,
        columns_masked array<string>, source_tables array<string>, subject_id string, rows_scanned bigint,
        rows_returned bigint, duration_seconds double, status string,
        approval struct<status: string, justification: string, decided_by: string, decided_at: timestamp>""",
}

SCHEMAS = LAKE_SCHEMAS | RELATIONAL_SCHEMAS | LOG_SCHEMAS

# Maps each input table to its backing catalog tables.
CATALOG_TABLES = {
    "raw_transactions": ["transactions.raw_transactions"],
    "fraud_scores": ["risk_compliance.fraud_scores"],
    "account_updates": ["accounts.accounts", "accounts.account_balances"],
    "fx_rates": ["market_data.fx_rates"],
    **{name: [f"relational.{name}"] for name in RELATIONAL_SCHEMAS},
    **{name: [f"platform.{name}"] for name in LOG_SCHEMAS},
}
