from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from clearloom.functions import masks
from clearloom.functions.masks import MASKED
from clearloom.sources.tables import create_small_table
from tests.rows import values


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


# The card numbers and the salt are synthetic test values.
CASES = {
    "hash": (
        masks.hash_mask,
        {
            "acct_001": "acct...9185c685",
            "abcd": MASKED,
            None: MASKED,
            "😀" * 5: f"😀😀😀😀...{sha256_hex('😀' * 5)[:8]}",
        },
    ),
    "salted hash": (
        partial(masks.hash_mask, visible=1, salt="pepper"),
        {"ab": f"a...{sha256_hex('pepperab')[:8]}"},
    ),
    "partial": (
        masks.partial_mask,
        {
            "-1234.50": "-1****50",
            "abcde": "ab*de",
            "0.50": MASKED,
            "": MASKED,
            None: MASKED,
        },
    ),
    "partial, nothing visible": (
        partial(masks.partial_mask, visible=0),
        {"secret": "******"},
    ),
    "full": (masks.full_mask, {"anything": MASKED, None: MASKED}),
    "none": (masks.no_mask, {"anything": "anything", None: None}),
    "whole digest": (
        masks.full_hash,
        {" a": sha256_hex(" a"), "": MASKED, None: MASKED},
    ),
    "initial": (
        masks.initial_and_hash,
        {"Émile": "É" + sha256_hex("Émile"), "": MASKED, None: MASKED},
    ),
    "card": (
        masks.card_mask,
        {
            "1234 0000 0000 4567": "1234-****-****-4567",
            "123400000004567": "1234-****-****-4567",
            "12344567": MASKED,
        },
    ),
    "level": (
        masks.coarse_level,
        {"CRITICAL": "CRITICAL", "critical": "NON_CRITICAL", None: None},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_mask_returns_expected_values(spark, case):
    mask, expected = CASES[case]
    df = create_small_table(spark, [(text,) for text in expected], "text string")
    assert dict(values(df, "text", mask(col("text")).alias("masked"))) == expected
