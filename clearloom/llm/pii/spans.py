"""PII spans, redaction, and rule-based detection of the four fixed-format kinds."""

import re
from collections.abc import Iterable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import pyarrow as pa

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind string, start long, end long>>"
ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str, start: int, end: int) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers in a range of complete lines.

    Each kind uses its leftmost non-overlapping matches. Matches that fail validation are dropped.
    """
    rules = (
        ("ip", _IP, _is_ipv4),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [
        *_find_emails(text, start, end),
        *(
            Span(kind, *match.span())
            for kind, pattern, is_valid in rules
            for match in pattern.finditer(text, start, end)
            if is_valid(match[0])
        ),
    ]


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with ``[KIND]``, merging overlaps into one placeholder. Spans must be sorted by start offset."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield email spans by matching the domain and scanning backwards for the local part.

    Searching for the local part first would take quadratic time on long words.
    """
    cursor = start
    for match in _AT_DOMAIN.finditer(text, start, end):
        local_start = cursor + len(
            text[cursor : match.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if local_start < match.start():
            yield Span("email", local_start, match.end())
        cursor = match.end() if local_start < match.start() else match.start()


def _is_ipv4(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    number = _NOT_DIGITS.sub("", found)
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(number))
    )
    return (
        12 <= len(number) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", found)) <= 15
