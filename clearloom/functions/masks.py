"""Column masking functions.

Hash-based masks are deterministic pseudonyms, so masked columns still work as join keys. Unsalted hashes of
short values can be brute-forced; bind a secret ``salt`` with ``functools.partial`` where that matters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_replace,
    repeat,
    right,
    sha2,
    substring,
    when,
)

Mask = Callable[[Column], Column]

MASKED = "[MASKED]"


def no_mask(value: Column) -> Column:
    return value


def full_mask(value: Column) -> Column:
    """Redact every value, including nulls."""
    return lit(MASKED)


def hash_mask(value: Column, visible: int = 4, salt: str = "") -> Column:
    """``acct...9185c685``: the first characters and a short digest of the whole value."""
    text = value.cast("string")
    masked = concat(
        substring(text, 1, visible), lit("..."), substring(_digest(text, salt), 1, 8)
    )
    return _mask_with_min_length(text, visible, masked)


def partial_mask(value: Column, visible: int = 2) -> Column:
    """Keep ``visible`` characters at each end and replace the rest with asterisks, e.g. ``12***50``."""
    text = value.cast("string")
    asterisks = repeat(lit("*"), length(text) - 2 * visible)
    masked = concat(left(text, lit(visible)), asterisks, right(text, lit(visible)))
    return _mask_with_min_length(text, 2 * visible, masked)


def full_hash(value: Column, salt: str = "") -> Column:
    """Replace the value with its full SHA-256 hash."""
    text = value.cast("string")
    return _mask_with_min_length(text, 0, _digest(text, salt))


def initial_and_hash(value: Column, salt: str = "") -> Column:
    """Keep the first character and append the value's full SHA-256 hash."""
    text = value.cast("string")
    return _mask_with_min_length(
        text, 0, concat(substring(text, 1, 1), _digest(text, salt))
    )


def card_mask(value: Column) -> Column:
    """``1234-****-****-4567``, however the number was punctuated."""
    digits = regexp_replace(value.cast("string"), "[^0-9]", "")
    masked = concat(left(digits, lit(4)), lit("-****-****-"), right(digits, lit(4)))
    return _mask_with_min_length(digits, 8, masked)


def coarse_level(level: Column) -> Column:
    """Generalize a risk level to CRITICAL or NON_CRITICAL, preserving nulls."""
    return when(level == "CRITICAL", "CRITICAL").when(level.isNotNull(), "NON_CRITICAL")


def _digest(text: Column, salt: str) -> Column:
    return sha2(concat(lit(salt), text) if salt else text, 256)


def _mask_with_min_length(
    text: Column, length_threshold: int, masked: Column
) -> Column:
    """Return ``masked``, or fully redact the value if it is null or so short that the mask would reveal it."""
    return when(length(text) > length_threshold, masked).otherwise(MASKED)
