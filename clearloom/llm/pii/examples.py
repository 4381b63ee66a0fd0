"""Synthetic training data for the PII detector, for use when no real annotations exist. All values are random."""

import random
import re
from collections.abc import Iterator
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clearloom.llm.pii.candidates import KEY_PREFIXES, iban_remainder
from clearloom.llm.pii.spans import ARROW_SPANS, SPANS_TYPE

# In a template, {d4} expands to four characters from alphabet d, and {l3-8} to three to eight from alphabet l.
_ALPHABETS = {
    "d": digits,
    "h": digits + "abcdef",
    "l": ascii_lowercase,
    "u": ascii_uppercase,
    "U": ascii_uppercase + digits,
    "x": ascii_letters + digits,
}
_PHONES = (
    "({d3}) {d3}-{d4}",
    "{d3}-{d3}-{d4}",
    "{d3}.{d3}.{d4}",
    "0{d1} {d2} {d2} {d2} {d2}",
    "0{d2} {d4} {d4}",
)
_NUMBERS = ("{d7-11}", "{d3} {d3} {d3}", "{d3}-{d4}", "{d4} {d6}")
_DATES = (
    "19{d2}-0{d1}-1{d1}",
    "20{d2}-1{d1}-2{d1}",
    "{d2}/{d2}/19{d2}",
    "{d1-2}.{d1-2}.20{d2}",
)
_TOKENS = ("{h16-40}", "{x8-32}", "{l4-8}{d2-4}!", "{h8}-{h4}-{h4}-{h4}-{h12}")
_CODES = ("{u1-2}{d6-9}", "{d8-12}")
_STREETS = ("Street", "St", "Avenue", "Road", "Lane", "Drive", "Court")
_NEUTRAL_PREFIXES = ("", "", "", "{l3-8}: ", "{l3-8}=", "use ", "{d1-4} ")
_NON_PII_PREFIXES = (
    "order ",
    "invoice #",
    "ticket ",
    "ref: ",
    "SKU ",
    "ISBN ",
    "build ",
    "total $",
    "price: ",
    "part no. ",
)
_PHONE_PREFIXES = ("phone: ", "tel. ", "call me on ", "mobile ", "fax ", "Telefon: ")
_CREDENTIAL_PREFIXES = (
    "password=",
    "password: ",
    "pwd=",
    'token = "',
    "api_key=",
    "secret: '",
    "Bearer token: ",
)

# Each case is (PII kind or None for negative examples, prefix templates, value templates).
_CASES = (
    ("telephone", _PHONE_PREFIXES + _NEUTRAL_PREFIXES[:-1], _PHONES),
    ("telephone", _PHONE_PREFIXES, _NUMBERS),
    (
        "ssn",
        ("SSN ", "social security number ", *_NEUTRAL_PREFIXES),
        ("{d3}-{d2}-{d4}",),
    ),
    ("ssn", ("SSN: ", "ssn=", "taxpayer id "), ("{d9}", "{d3} {d2} {d4}")),
    (
        "iban",
        ("IBAN ", "account: ", *_NEUTRAL_PREFIXES),
        ("DE??{d18}", "GB?? {u4} {d4} {d4} {d4} {d2}", "FR??{d23}"),
    ),
    (
        "idnumber",
        (
            "passport no. ",
            "driving licence ",
            "account number ",
            "patient: ",
            "member id ",
        ),
        _CODES,
    ),
    (
        "birthdate",
        ("born ", "born on ", "date of birth: ", "DOB ", "geboren am "),
        _DATES,
    ),
    (
        "address",
        _NEUTRAL_PREFIXES,
        tuple(f"{{d1-4}} {{u1}}{{l3-9}} {street}" for street in _STREETS),
    ),
    (
        "device",
        _NEUTRAL_PREFIXES,
        (":".join(["{h2}"] * 6), ":".join(["{h1-4}"] * 8), "2001:db8::{h1-4}:{h1-4}"),
    ),
    (
        "mailbox",
        _NEUTRAL_PREFIXES,
        ("{l3-9} [at] {l4-9} [dot] com", "{l3-6}.{l3-6}(at){l4-9}(dot)org"),
    ),
    ("mailbox", ("write to ", "email ", "contact: "), ("{l3-9} at {l4-9} dot {l2-3}",)),
    ("secret", _CREDENTIAL_PREFIXES, _TOKENS),
    (
        "secret",
        _CREDENTIAL_PREFIXES + _NEUTRAL_PREFIXES,
        ("AKIA{U16}", "AKIA{u16}", *(f"{prefix}{{x24-36}}" for prefix in KEY_PREFIXES)),
    ),
    (None, _NON_PII_PREFIXES + _NEUTRAL_PREFIXES, _NUMBERS + _CODES),
    (
        None,
        _NEUTRAL_PREFIXES,
        _NUMBERS
        + _CODES
        + ("{d13-19}", "{d4} {d4}", "{d4}-{d4}", "{d2-4}.{d2}", "{d2} {d2} {d2}"),
    ),
    (
        None,
        _NON_PII_PREFIXES,
        ("{d3}-{d3}-{d4}", "{d3}-{d2}-{d4}", "978-{d1}-{d4}-{d4}-{d1}"),
    ),
    (
        None,
        ("released ", "updated: ", "version ", *_NEUTRAL_PREFIXES),
        (*_DATES, "{d1}.{d1-2}.{d2}", "{d2}:{d2}:{d2}"),
    ),
    (None, ("commit ", "checksum: ", "sha=", *_NEUTRAL_PREFIXES), _TOKENS),
    (
        None,
        _NEUTRAL_PREFIXES,
        (
            "{l6-24}",
            "{u16-24}",
            "{u1}{l5-12}",
            "{l4-9}_{l4-9}_{l4-9}{d1}",
            "https://{l4-9}.org/{l3-9}",
        ),
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        ("{u2}{d20}", "{d1-4} {u1}{l3-9} {u1}{l3-9}", "{l3-9} at {l3-9} dot {l4-9}"),
    ),
    (None, ("password: ", "key: ", "token: "), ("{l6-10}",)),
)

_PLACEHOLDER = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")


def generate_synthetic_annotations(
    spark: SparkSession, num_sentences: int = 6000
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``, with PII values and hard negatives embedded among random words."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(_generate_sentence, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": texts, "spans": pa.array(spans, ARROW_SPANS)}
            )

    return spark.range(num_sentences).mapInArrow(
        generate_batches, f"text string, spans {SPANS_TYPE}"
    )


def _generate_sentence(seed: int) -> tuple[str, list[tuple[str, int, int]]]:
    rng = random.Random(seed)

    def expand_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len = placeholder.groups()
        return "".join(
            rng.choices(
                _ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    kind, prefixes, templates = _CASES[seed % len(_CASES)]
    prefix = _PLACEHOLDER.sub(
        expand_placeholder, "{l2-9} " * rng.randrange(4) + rng.choice(prefixes)
    )
    value = _PLACEHOLDER.sub(expand_placeholder, rng.choice(templates))
    suffix = _PLACEHOLDER.sub(
        expand_placeholder, rng.choice(("", ".", ", {l2-9}", " {l2-9} {l2-9}"))
    )
    if "??" in value:
        value = value.replace(
            "??",
            f"{98 - iban_remainder(value.replace('??', '00').replace(' ', '')):02}",
        )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )
