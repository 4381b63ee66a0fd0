"""Tests for JSON payload decoding. All payloads are synthetic, and many are deliberately malformed."""

import json
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import inline

from clearloom.functions.payloads import Field, decode_payload
from clearloom.sources.tables import create_small_table
from tests.rows import at, values

FIELDS = (
    Field("id"),
    Field("amount", "money"),
    Field("time", "millis", required=False),
    Field("rate", "number", required=False),
    Field("flag", "boolean", required=False),
)
VALID_PAYLOAD = '{"id": "a", "amount": 1}'


def with_field(text):
    return f"{VALID_PAYLOAD[:-1]}, {text}}}"


def with_amount(text):
    return f'{{"id": "a", "amount": {text}}}'


PAYLOADS = {
    None: [
        f" {VALID_PAYLOAD}\n",
        '{"amount":1,"\\u0069d":""}',
        *map(
            with_field,
            [
                '"time": null',
                '"Time": "x"',
                '"_seal2": 1',
                '"more": {"amount": "x", "amount": []}',
            ],
        ),
        *map(
            with_field,
            ['"corrupt": 1', '"pair": 1', '"_seal": "x"', f'"note": "{"x" * 50_000}"'],
        ),
    ],
    "not_json_object": [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '"text"',
            '""',
            "[]",
            "<html/>",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:9],
            VALID_PAYLOAD.replace('"', "'"),
        ),
        *(
            f"[{VALID_PAYLOAD}]",
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD + VALID_PAYLOAD,
            f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
            VALID_PAYLOAD + ',{"_seal":0}]}',
            VALID_PAYLOAD + "]}",
        ),
        *map(
            with_field,
            [
                '"rate": NaN',
                '"rate": 01',
                '"other": "\\q"',
                '"other": "a\tb"',
                '"time": "x",',
                "",
            ],
        ),
    ],
    "wrong_type": [
        *map(
            with_amount,
            [
                '"1.5"',
                '""',
                "true",
                "[1]",
                '{"value": 1}',
                "9999999999999.995",
                "1e999",
            ],
        ),
        *map(
            with_field,
            [
                '"time": 1.0',
                '"time": 1e3',
                '"time": "1"',
                '"time": -1',
                '"time": 253402300800000',
            ],
        ),
        *map(
            with_field,
            [
                '"time": ""',
                f'"time": {10**30}',
                '"rate": "0.5"',
                '"rate": "NaN"',
                '"rate": false',
            ],
        ),
        *map(with_field, ['"flag": 1', '"flag": "true"']),
        '{"amount": "and the id is missing too"}',
    ],
    "missing_field": [
        *("{}", '{"id": "a"}', '{"ID": "a", "amount": 1}'),
        *(with_amount("null"), '{"id": null, "amount": 1}'),
    ],
}


def decoded(spark, payloads):
    df = create_small_table(
        spark, [(payload,) for payload in payloads], "payload string"
    )
    return df.select("payload", inline(decode_payload(FIELDS)))


@pytest.mark.parametrize("reason", PAYLOADS)
def test_reports_expected_rejection_reason(spark, reason):
    actual = dict(values(decoded(spark, PAYLOADS[reason]), "payload", "reason"))
    assert actual == dict.fromkeys(PAYLOADS[reason], reason)


def test_money_rounds_exact_decimal_half_away_from_zero(spark):
    cases = {
        "1.005": "1.01",
        "-2.675": "-2.68",
        "1.00499999999999999999": "1.00",
        "1.5e3": "1500.00",
        "9999999999999.994": "9999999999999.99",
    }
    assert values(decoded(spark, map(with_amount, cases)), "amount") == list(
        map(Decimal, cases.values())
    )


def test_decodes_typed_values_and_coerces_text_fields_to_string(spark):
    payloads = [
        '{"id": "\\"\\u00e9\\ud83d\\ude00\\n", "amount": 1, "time": 1780000000123, "rate": 2, "flag": true}',
        '{"id": 42, "amount": 1}',
    ]
    assert values(decoded(spark, payloads), "id", "time", "rate", "flag") == [
        ('"é😀\n', at("2026-05-28T20:26:40.123"), 2.0, True),
        ("42", None, None, None),
    ]


def test_payload_wrapped_in_fragments_is_accepted_only_if_single_json_object(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    fragments = [
        "",
        " ",
        ",",
        "]",
        "[",
        "}",
        "]}",
        '{"a":1}',
        '{"a":',
        '],"pair":[',
        '],"sealed":[',
        '],"x":[0',
        "%s",
    ]
    payloads = sorted(
        {f"{a}{b}{VALID_PAYLOAD}{c}{d}" for a, b, c, d in product(fragments, repeat=4)}
    )
    actual = values(decoded(spark, payloads), "payload", "reason")
    assert [
        payload
        for payload, reason in actual
        if (reason != "not_json_object") != is_json_object(payload)
    ] == []
