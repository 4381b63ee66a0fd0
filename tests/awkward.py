"""Random tables sampled from small sets of edge-case values to cover ties, nulls, duplicates and thresholds.

All data here, including the deliberately malformed payloads, is synthetic.
"""

import json
from datetime import timedelta
from random import Random

from clearloom.clock import DAY, HOUR, MINUTE, SECOND
from clearloom.sources.topics import RISK_SCORES, TOPICS, TRANSACTIONS, Topic
from tests.rows import NOW, at

TICK = timedelta(microseconds=1)

# Timestamps that the reports use as window boundaries or cutoffs.
BOUNDARIES = [
    *(
        NOW - span
        for span in (
            0 * HOUR,
            HOUR,
            2 * HOUR,
            4 * HOUR,
            6 * HOUR,
            12 * HOUR,
            DAY,
            36 * HOUR,
            7 * DAY,
        )
    ),
    *map(
        at,
        (
            "2026-04-01",
            "2026-04-20T23:59:59",
            "2026-04-23",
            "2026-04-25T10:00",
            "2026-04-30",
            "2026-05-01",
        ),
    ),
    *map(at, ("2026-05-16", "2026-05-23", "2026-03-08T02:30", "2026-03-08T05:30")),
]
RETENTION_CUTOFFS = [
    NOW - days * DAY for days in (30, 365, 730, 1095, 1825, 2555, 3650)
]
DELAYS = [seconds * SECOND for seconds in (0, 0, 5, 10, 30, 60, 300, 600, -300, 7200)]

# The last two identities collide on the first eight hex digits of their digest.
CUSTOMER_IDENTITIES = [
    *((f"p{i}@example.com", f"kyc_{i}") for i in range(12)),
    ("zoë@example.com", "kyc_é"),
    ("c45625@example.com", "kyc_45625"),
    ("c76931@example.com", "kyc_76931"),
]
NAMES = [
    "Ada Example",
    "",
    "Bo",
    "Ivy",
    "Четы",
    'O\'Neil, "Jo"',
    "😀😀😀😀😀",
    " padded ",
    "back\\slash\r\nand\tmore",
]
AMOUNTS = [
    "0",
    "-25.50",
    "0.50",
    "1000",
    "1000.01",
    "5000",
    "5000.01",
    "33.33",
    "100000",
    "100000.01",
    "250000",
]
SCORES = [0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 0.91, 0.99, 1.0, 1.2, -0.1]
LEVELS = ["LOW", "MEDIUM", "HIGH", "CRITICAL", "critical"]
STATUSES = ["PENDING", "CLEARED", "CLEARED", "FAILED", "REVERSED", "cleared"]
CATEGORY_CODES = ["5411", "5411", "541", "5411\n", "٥٤١١", "", None]
COLUMN_LISTS = [
    None,
    [],
    ["amount"],
    ["account_id", "ssn", "ssn"],
    ["card_number", "account_holder_name"],
]
PRODUCTS = [
    "transaction-feed",
    "account-master",
    "risk-scores",
    "partner-master",
    "market-feeds",
    "other",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "5",
    "not json",
    '{"cut": "of',
    "{} {}",
    "[{}]",
]


class RandomDataGenerator(Random):
    def near(self, base_times: list):
        return self.choice(base_times) + self.choice(
            [0 * TICK, 0 * TICK, TICK, -TICK, MINUTE, -20 * MINUTE]
        )

    def id(self, prefix: str, count: int) -> str:
        """Return one of ``count`` IDs, skewed so that the first is a hot key."""
        return f"{prefix}_{self.randrange(count) if self.random() > 0.3 else 0}"

    def or_null(self, value):
        return value if self.random() > 0.12 else None

    def spelled(self, key: str) -> str:
        return self.choice([key] * 5 + [key.upper(), f" {key}\t", f" {key}\x1f"])

    def unique_ids(self, prefix: str, count: int) -> list[str]:
        """Return distinct IDs, including some that differ only in case or whitespace or need IRI escaping."""
        base_ids = [f"{prefix}_{i}" for i in range(count)]
        variants = [
            variant
            for key in base_ids[: count // 6]
            for variant in (key.upper(), f"{key} ")
        ]
        return [
            *base_ids,
            *variants,
            f"{prefix} <a>",
            f"{prefix}|{{b}}",
            f"{prefix} c",
            f"{prefix}%20c",
        ]

    def person(
        self, email_col: str = "customer_email", kyc_id_col: str = "customer_kyc_id"
    ) -> dict:
        identity = (
            self.choice(CUSTOMER_IDENTITIES)
            if self.random() > 0.3
            else CUSTOMER_IDENTITIES[0]
        )
        return dict(zip((email_col, kyc_id_col), map(self.spelled, identity)))

    def holed(self, row: dict) -> dict:
        return {name: self.or_null(value) for name, value in row.items()}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = [
            *rows,
            *self.choices(rows, k=len(rows) // 8),
            *[rows[0]] * (len(rows) // 4),
        ]
        return self.sample(rows, len(rows))

    def records(self, count: int, row_factory) -> list[dict]:
        return self.with_copies(
            [{"record_id": i, **row_factory(self)} for i in range(count)]
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    draw = RandomDataGenerator(seed)
    return {
        "raw_transactions": draw.records(600, _generate_transaction),
        "fraud_scores": draw.records(600, _generate_fraud_score),
        "account_updates": draw.records(150, _generate_account_update),
        "fx_rates": draw.records(400, _generate_fx_quote),
        "customers": [
            {"customer_id": f"cus_{i}"} | _generate_customer(draw) for i in range(30)
        ],
        "customer_accounts": [
            {"account_id": key} | _generate_account(draw)
            for key in draw.unique_ids("acc", 24)
        ],
        "payments": [
            {"transaction_id": key} | _generate_payment(draw)
            for key in draw.unique_ids("pay", 500)
        ],
        "counterparties": [
            {"counterparty_id": key} | _generate_counterparty(draw)
            for key in draw.unique_ids("cp", 30)
        ],
        "risk_profiles": [
            {"risk_id": key} | _generate_risk_profile(draw)
            for key in draw.unique_ids("risk", 60)
        ],
        "support_tickets": draw.with_copies(
            [
                {"ticket_id": key} | _generate_ticket(draw)
                for key in draw.unique_ids("t", 120)
            ]
        ),
        "topic_messages": [
            {"message_offset": 2 * i} | _generate_topic_message(draw)
            for i in range(700)
        ],
        "audit_log": draw.with_copies(
            [
                {"request_id": f"req_{i}"} | _generate_access_request(draw)
                for i in range(600)
            ]
        ),
    }


def _generate_transaction(draw: RandomDataGenerator) -> dict:
    booked_at = draw.near(BOUNDARIES + RETENTION_CUTOFFS)
    return {
        "transaction_id": draw.id(draw.choice(["tx"] * 9 + ["test"]), 300),
        "account_id": draw.or_null(draw.id("acc", 50)),
        "account_holder_name": draw.or_null(draw.choice(NAMES)),
        "amount": draw.choice(AMOUNTS),
        "merchant_id": draw.id("cp", 35),
        "merchant_category_code": draw.choice(CATEGORY_CODES),
        "booking_timestamp": booked_at,
        "settlement_timestamp": draw.or_null(
            draw.near([booked_at, booked_at, booked_at + 3 * DAY])
        ),
        "transaction_type": draw.choice(["PAYMENT", "ADJUSTMENT", "REVERSAL"]),
        "status": draw.choice(STATUSES),
        "is_deleted": draw.random() < 0.1,
        "batch_id": draw.randrange(200),
        "ingest_timestamp": draw.near(BOUNDARIES),
    }


def _generate_fraud_score(draw: RandomDataGenerator) -> dict:
    return {
        "transaction_id": draw.id(draw.choice(["tx"] * 9 + ["test"]), 320),
        "account_id": draw.id("acc", 50),
        "fraud_score": draw.choice(SCORES),
        "risk_level": draw.choice(LEVELS),
        "reasons": draw.choice([None, [], ["velocity"], ["", "new_device"]]),
        "evaluated_at": draw.near(BOUNDARIES + RETENTION_CUTOFFS),
        "ingest_timestamp": draw.near(BOUNDARIES),
    }


def _generate_account_update(draw: RandomDataGenerator) -> dict:
    return {
        "account_id": draw.id("acc", 70),
        "customer_id": draw.id("cus", 35),
        "customer_name": draw.choice(NAMES),
        "account_type": draw.choice(["CHECKING", "SAVINGS", "MONEY_MARKET", "loan"]),
        "balance": draw.choice(AMOUNTS),
        "available_balance": draw.choice(AMOUNTS),
        "status": draw.choice(["ACTIVE", "ACTIVE", "CLOSED", "active"]),
        "last_updated": draw.near(BOUNDARIES + RETENTION_CUTOFFS),
    }


def _generate_fx_quote(draw: RandomDataGenerator) -> dict:
    quoted_at = draw.near(BOUNDARIES + RETENTION_CUTOFFS[:2])
    return {
        "currency_pair": draw.choice(
            ["EURUSD", "EURUSD", "EURUSD", "USDJPY", "eurusd", "USDJPY\n"]
        ),
        "rate": draw.choice([0.0, -1.0, 1.0, 1.001, 1.0005, 1.02, 1.0375, 0.97]),
        "tick_time": quoted_at,
        "rate_source": draw.choice(["feed", "feed", "benchmark", "unknown", None]),
        "ingest_timestamp": quoted_at + draw.near(DELAYS),
    }


def _generate_customer(draw: RandomDataGenerator) -> dict:
    return draw.holed(
        draw.person("email", "kyc_id")
        | {"customer_name": draw.choice(NAMES), "status": "active"}
    )


def _generate_account(draw: RandomDataGenerator) -> dict:
    return draw.holed(
        draw.person()
        | {
            "balance": draw.choice(AMOUNTS),
            "status": "active",
            "account_type": "credit",
        }
    )


def _generate_payment(draw: RandomDataGenerator) -> dict:
    paid_at = draw.near(BOUNDARIES + RETENTION_CUTOFFS[:1])
    return draw.person() | {
        "counterparty_id": draw.spelled(draw.id("cp", 35)),
        "amount": draw.choice(AMOUNTS),
        "status": draw.choice(
            ["executed", "executed", "failed", "pending", "cancelled", "FAILED"]
        ),
        "transaction_date": paid_at,
        "created_at": draw.or_null(paid_at + draw.near(DELAYS)),
        "is_fraud": draw.choice([True, False, None]),
    }


def _generate_counterparty(draw: RandomDataGenerator) -> dict:
    return draw.holed(
        {
            "counterparty_name": draw.choice(NAMES),
            "counterparty_type": draw.choice(["merchant", "exchange"]),
            "merchant_category_code": draw.choice(CATEGORY_CODES),
            "credit_limit": draw.choice(["0", "50000", "50000.01", "90000"]),
            "settlement_period": draw.choice([-1, 0, 1, 2, 3, 8]),
            "fee_percentage": draw.choice(
                ["0", "0.5", "0.501", "1", "-0.125", "99.999"]
            ),
            "status": draw.choice(["ACTIVE", "ACTIVE", "SUSPENDED"]),
        }
    )


def _generate_risk_profile(draw: RandomDataGenerator) -> dict:
    return draw.holed(
        {
            **draw.person(),
            "risk_score": draw.choice(
                [
                    "0",
                    "0.25",
                    "0.5",
                    "0.6",
                    "0.75",
                    "0.8",
                    "0.8001",
                    "0.85",
                    "0.95",
                    "1.2",
                ]
            ),
            "risk_level": draw.choice(LEVELS),
            "compliance_status": draw.choice(
                ["COMPLIANT", "NON_COMPLIANT", "SUSPENDED", "unknown"]
            ),
            "kyc_status": draw.choice(
                [
                    "NOT_STARTED",
                    "IN_PROGRESS",
                    "VERIFIED",
                    "REJECTED",
                    "EXPIRED",
                    "UNKNOWN",
                ]
            ),
            "fraud_flags_count": draw.choice([-1, 0, 3]),
            "last_review_date": draw.near(BOUNDARIES),
            "next_review_date": draw.near(BOUNDARIES) + SECOND / 2,
            "review_notes": draw.choice(NAMES),
        }
    )


def _generate_ticket(draw: RandomDataGenerator) -> dict:
    return draw.holed(
        {
            "customer_id": draw.id("cus", 35),
            "reason": draw.choice(NAMES),
            "created_date": draw.near(BOUNDARIES),
            "escalation_flag": draw.random() < 0.6,
        }
    )


def _generate_topic_message(draw: RandomDataGenerator) -> dict:
    topic = draw.choice([*TOPICS, TRANSACTIONS, TRANSACTIONS, RISK_SCORES])
    published_at = (
        at("2026-05-29T23:30")
        + draw.randrange(60) * MINUTE
        + draw.choice([0 * TICK, TICK])
    )
    return {
        "topic": topic.name if draw.random() > 0.02 else "market-gossip",
        "partition_id": draw.randrange(2),
        "payload": (
            _generate_payload(draw, topic)
            if draw.random() > 0.08
            else draw.choice(MALFORMED_PAYLOADS)
        ),
        "published_at": published_at,
        "read_at": published_at + draw.near(DELAYS[3:]),
    }


def _generate_payload(draw: RandomDataGenerator, topic: Topic) -> str:
    generators = {
        "text": lambda: draw.choice([*NAMES, 7, True]),
        "money": lambda: draw.choice([12.5, 1.005, -2.675, 0, 40, 0.004]),
        "number": lambda: draw.choice([0.5, -1, 100, 99.9, 0]),
        "millis": lambda: int(draw.choice(BOUNDARIES).timestamp() * 1000),
        "boolean": lambda: draw.random() < 0.5,
    }
    overrides = {
        "transaction_id": draw.id("tx", 40),
        "account_id": draw.id("acc", 80),
        "kyc_status": draw.choice(["APPROVED", "APPROVED", "PENDING"]),
        "risk_level": draw.choice(LEVELS),
    }
    fields = {
        field.name: overrides.get(field.name) or generators[field.kind]()
        for field in topic.fields
    }
    fields |= {
        "mcc": draw.or_null("7011"),
        "fraud_risk_score": draw.choice([0.25, 1, "0.25", None]),
    }
    if draw.random() < 0.3:
        fields[draw.choice(list(fields))] = draw.choice(
            [None, None, "12", "", -5, 1.5, False, 10**15, [1], {"a": 1}]
        )
    if draw.random() < 0.15:
        del fields[draw.choice(list(fields))]
    return json.dumps(fields, ensure_ascii=draw.random() < 0.5)


def _generate_access_request(draw: RandomDataGenerator) -> dict:
    roles = [
        "internal-analyst",
        "external-analyst",
        "analyst",
        "contractor",
        "admin",
        "payments-analyst",
        None,
    ]
    role, action = draw.choice(
        [
            (draw.choice(roles), action)
            for action in ("read", "read", "read", "write", "review")
        ]
        + [("ingest-service", "write"), ("privacy-officer", "delete")]
    )
    requested_at = draw.near([*BOUNDARIES, NOW - 3 * MINUTE, NOW - 5 * MINUTE])
    approval = {
        "status": draw.choice(["approved", "denied", "pending"]),
        "decided_at": requested_at + draw.near([2 * HOUR, 4 * HOUR]),
    }
    return {
        "requested_at": requested_at,
        "user_id": draw.id("user", 6),
        "user_role": role,
        "request_action": action,
        "data_product_id": draw.choice(PRODUCTS),
        "data_domain": draw.choice(["transactions", "risk_compliance"]),
        "data_table": draw.id("table", 40),
        "status": draw.choice(["success", "success", "success", "denied", "error"]),
        "columns_requested": draw.choice(COLUMN_LISTS),
        "columns_masked": draw.choice(COLUMN_LISTS),
    } | draw.holed(
        {
            "data_classification": draw.choice(
                ["public", "sensitive", "pii", "confidential", "restricted"]
            ),
            "requires_approval": draw.random() < 0.5,
            "table_retention_days": draw.choice([364, 365, 3649, 3650, 3651]),
            "source_tables": [draw.id("table", 40) for _ in range(draw.randrange(3))],
            "subject_id": (
                draw.id("tx", 100) if action == "review" else draw.id("cus", 35)
            ),
            "rows_scanned": draw.choice([0, 100]),
            "rows_returned": draw.choice([0, 99, 100]),
            "duration_seconds": draw.choice([0.5, 1.0, 30.0, 30.5, 60.0, 4000.0]),
            "approval": draw.holed(approval),
        }
    )
