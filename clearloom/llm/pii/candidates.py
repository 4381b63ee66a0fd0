"""High-recall PII candidate generation and feature extraction for the candidate classifier."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from clearloom.llm.pii.spans import Span

# Prefilter that matches every line containing a candidate or rule-based span. Valid in both Python and Arrow.
TRIGGER = r"[0-9@=:]|[ (\[]dot[ )\]]|[A-Z]{16}"

_GENERATORS = {
    "telephone": r"(?<![\w.+-])((?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?![\w-]|\.\d)",
    "ssn": r"(?<![\w-])(\d{3}[ -]?\d{2}[ -]?\d{4})(?![\w-])",
    "iban": r"\b([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "idnumber": r"(?<![\w.-])([A-Z]{0,2}\d{6,12})(?![\w-])",
    "birthdate": r"(?<![\w.-])(\d{1,4}[./-]\d{1,2}[./-]\d{2,4})(?![\w-]|\.\d)",
    "address": r"(?<![\w.-])(\d{1,5}(?: [A-Z][a-z]{1,20}){2,3})\b",
    "device": r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
    "mailbox": r"(?<![\w.])([\w.]{1,40} ?[ (\[]at[ )\]] ?[\w-]{1,40}(?: ?[ (\[]dot[ )\]] ?\w{2,20}){1,3})",
    "secret": r"""(?:[=:] ?["']?|(?<![\w-])(?=[\w-]{16})(?=[\w-]{0,40}\d|[A-Z]{16}))([\w+/!#$%*-]{6,}+)""",
}
LEARNED_KINDS = tuple(_GENERATORS)

# Context keywords that indicate the type of the value following them. The last group indicates non-PII values.
_CUES = (
    "phone telephone tel mobile cell call fax telefon téléphone teléfono",
    "ssn social security taxpayer",
    "passport licence account acct iban patient member",
    "born birth birthday dob geboren né née nacido",
    "password passwd pwd secret token key apikey bearer passwort",
    "mail email write contact",
    "order invoice ticket ref sku isbn version build commit checksum sha total price released updated page part",
)
_STREET_WORDS = frozenset(
    "Street St Avenue Ave Road Rd Lane Drive Boulevard Court Way Place".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "sk_live_", "xoxb-")

_TRIGGER = re.compile(TRIGGER)
_PATTERNS = {kind: re.compile(pattern) for kind, pattern in _GENERATORS.items()}
_CUE_GROUP = {
    word: group for group, words in enumerate(_CUES) for word in words.split()
}
_LETTER_RUN = re.compile(r"[^\W\d_]+")
_DIGIT_RUN = re.compile(r"\d+")
_HEX = re.compile("[0-9a-fA-F]+")
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 40, 4


def find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    """Yield the start and end offsets of each line that may contain PII."""
    end = 0
    while match := _TRIGGER.search(text, end):
        start = text.rfind("\n", 0, match.start()) + 1
        end = text.find("\n", match.end())
        end = len(text) if end < 0 else end
        yield start, end


def generate_candidates(text: str, start: int, end: int) -> list[Span]:
    """Return the candidate spans from all patterns on one line. They may overlap, and most are false positives."""
    return [
        Span(kind, *match.span(1))
        for kind, pattern in _PATTERNS.items()
        for match in pattern.finditer(text, start, end)
    ]


def describe(text: str, spans: Sequence[Span]) -> np.ndarray:
    """Build a feature matrix with one row per span."""
    rows = [
        [
            *_extract_format_features(text[span.start : span.end], span.kind),
            *_extract_context_features(text, span),
        ]
        for span in spans
    ]
    return np.array(rows, float)


def iban_remainder(iban: str) -> int:
    """Return the ISO 7064 mod-97 remainder of an IBAN without spaces. A valid IBAN has remainder 1."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_format_features(value: str, kind: str) -> list[float]:
    digit_run_lengths = [len(run) for run in _DIGIT_RUN.findall(value)] or [0]
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return [
        *(kind == learned_kind for learned_kind in LEARNED_KINDS),
        *(value.count(separator) for separator in " .-/:([_"),
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        digit_run_lengths[0],
        digit_run_lengths[-1],
        max(digit_run_lengths),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        entropy,
        bool(_HEX.fullmatch(value)),
        value.startswith("0"),
        value.startswith(KEY_PREFIXES),
        value.rpartition(" ")[2] in _STREET_WORDS,
        kind == "iban" and iban_remainder(value.replace(" ", "")) == 1,
    ]


def _extract_context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + 2]
    cues = [
        _CUE_GROUP[word]
        for word in _LETTER_RUN.findall(before.lower())[-_CONTEXT_WORDS:]
        if word in _CUE_GROUP
    ]
    prev_char = before.rstrip(" \"'")[-1:]
    return [
        *(cues[-1:] == [group] for group in range(len(_CUES))),
        prev_char in ("=", ":"),
        prev_char in ("$", "€", "£", "#"),
        prev_char.isdigit(),
        after.strip()[:1].isdigit(),
    ]
