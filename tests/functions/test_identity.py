from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearloom.functions.identity import DEFAULT_SCHEME, WHITESPACE, IriScheme
from clearloom.sources.tables import create_small_table
from tests.rows import values

KEYS = st.text(st.sampled_from([*WHITESPACE, *"aZ09@._|ÉßẞЖ漢😀​"]), max_size=12)


def compute_customer_iris(spark, pairs, scheme=DEFAULT_SCHEME):
    return values(
        create_small_table(
            spark, pairs, "customer_email string, customer_kyc_id string"
        ),
        scheme.customer(),
    )


def test_customer_iri_ignores_case_and_surrounding_whitespace(spark):
    variants = [
        ("c45625@example.com", "kyc_45625"),
        (" C45625@Example.COM\t", " KYC_45625\x1c"),
    ]
    assert (
        compute_customer_iris(spark, variants)
        == ["https://example.org/customer#38166998"] * 2
    )


def test_customer_iri_depends_on_both_keys_and_their_order(spark):
    assert (
        len(
            set(
                compute_customer_iris(
                    spark, [("a", "b"), ("a", "c"), ("c", "b"), ("b", "a"), ("ab", "")]
                )
            )
        )
        == 5
    )


def test_customer_iri_is_null_when_either_key_is_null(spark):
    assert compute_customer_iris(
        spark, [(None, "kyc_1"), ("ada@example.com", None)]
    ) == [None, None]


@settings(max_examples=10, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(KEYS, KEYS), min_size=20, max_size=40))
def test_customer_iris_are_digests_of_normalized_keys(spark, pairs):
    digests = [
        sha256("|".join(key.lower().strip() for key in pair).encode()).hexdigest()
        for pair in pairs
    ]
    scheme = IriScheme("https://bank.test/", digest_length=32)
    assert compute_customer_iris(spark, pairs, scheme) == [
        f"https://bank.test/customer#{digest[:32]}" for digest in digests
    ]


def test_entity_iri_contains_normalized_id(spark):
    ids_df = create_small_table(
        spark, [("  TXN_001 ",), ("a <b>",), (None,)], "id string"
    )
    assert values(ids_df, DEFAULT_SCHEME.entity("transaction", "id")) == [
        "https://example.org/transaction#txn_001",
        "https://example.org/transaction#a <b>",
        None,
    ]


@pytest.mark.parametrize("length", [0, 65])
def test_rejects_invalid_digest_length(length):
    with pytest.raises(ValueError, match="digest_length"):
        IriScheme(digest_length=length)
