"""Strict decoding of JSON payloads against a declared schema.

``from_json`` alone is too permissive for financial data: it reads ``"12.5"`` as a decimal, ignores text after
the closing brace and does not report why it rejected a payload. The expressions built here add those checks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class _FieldType(NamedTuple):
    """The Spark type to parse a field as, and SQL templates that validate and convert the parsed value ``{0}``."""

    parsed_as: str
    value: str = "{0}"
    fits: str = "true"
    is_missing: str = "{0} IS NULL"


_FIELD_TYPES = {
    "text": _FieldType("string"),
    "number": _FieldType("double"),
    "boolean": _FieldType("boolean"),
    # Valid from the start of 1970 to the end of 9999.
    "millis": _FieldType(
        "bigint",
        value="timestamp_millis({0})",
        fits="{0} >= 0 AND {0} <= 253402300799999",
    ),
    # Parse as a variant to preserve full precision and detect quoted numbers.
    "money": _FieldType(
        "variant",
        value="cast({0} AS decimal(15,2))",
        fits="""{0} IS NULL OR is_variant_null({0})
            OR schema_of_variant({0}) NOT IN ('STRING', 'BOOLEAN') AND try_cast({0} AS decimal(15,2)) IS NOT NULL""",
        is_missing="{0} IS NULL OR is_variant_null({0})",
    ),
}


@dataclass(frozen=True)
class Field:
    """A payload field. ``text`` accepts any JSON value; ``millis`` expects integer epoch milliseconds."""

    name: str
    kind: Literal["text", "money", "number", "millis", "boolean"] = "text"
    required: bool = True

    def sql(
        self, template_name: Literal["value", "fits", "is_missing"], body: str
    ) -> str:
        """Render the named SQL template for this field of the parsed struct ``body``."""
        return (
            "("
            + getattr(_FIELD_TYPES[self.kind], template_name).format(
                f"{body}.`{self.name}`"
            )
            + ")"
        )


def decode_payload(fields: Sequence[Field]) -> Column:
    """Decode the ``payload`` column to a single-struct array holding the typed fields or a rejection ``reason``.

    Unpack it with ``inline``. Spark does not push these filters through a generator, so the payload is parsed
    once regardless of how many fields are filtered on downstream.
    """
    values = (
        f"'{field.name}', if(p.reason IS NULL, {field.sql('value', 'p.body')}, NULL)"
        for field in fields
    )
    return expr(
        f"transform({_build_validation_sql(fields)}, p -> named_struct({', '.join(values)}, 'reason', p.reason))"
    )


def validate_payload(fields: Sequence[Field]) -> Column:
    """Return only the ``reason`` that ``decode_payload`` would produce, as an array to unpack with ``explode``."""
    return expr(f"{_build_validation_sql(fields)}.reason")


def _build_validation_sql(fields: Sequence[Field]) -> str:
    """Build SQL for a single-struct array holding the parsed ``body`` and a ``reason`` that is null if valid.

    Any syntax or type error marks the record as corrupt. Only corrupt records are parsed again, without
    fields, to distinguish the two kinds of error.
    """
    body = "get(parsed.sealed, 1)"
    has_valid_types = " AND ".join(field.sql("fits", body) for field in fields)
    has_missing_field = " OR ".join(
        field.sql("is_missing", body) for field in fields if field.required
    )
    opening, closing = (f"get(parsed.sealed, {index})._seal" for index in (0, 2))
    has_valid_sentinels = f"size(parsed.sealed) <=> 3 AND {opening} <=> md5(payload) AND {closing} <=> {opening}"
    is_single_object = f"{has_valid_sentinels} AND {body} IS NOT NULL"
    return f"""transform({_build_parse_sql(fields)}, parsed -> named_struct('body', {body}, 'reason', CASE
        WHEN parsed.corrupt IS NOT NULL
            THEN if(exists({_build_parse_sql(())}, parsed -> {is_single_object}), 'wrong_type', 'not_json_object')
        WHEN NOT ({is_single_object}) THEN 'not_json_object'
        WHEN NOT ({has_valid_types}) THEN 'wrong_type'
        WHEN {has_missing_field or "false"} THEN 'missing_field'
    END))"""


def _build_parse_sql(fields: Sequence[Field]) -> str:
    """Build SQL that wraps the parse result in an array, so a lambda can bind it and it is evaluated once.

    The payload is parsed between two sentinels holding its hash, which it cannot contain itself. The sentinels
    enclose exactly one element only if it is a single JSON value; closing or reopening the array drops one of them.
    """
    fields_ddl = "".join(
        f"`{field.name}` {_FIELD_TYPES[field.kind].parsed_as}, " for field in fields
    )
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "corrupt"}
    return f"""array(from_json(
        format_string('{{"sealed":[{{"_seal":"%1$s"}},%2$s,{{"_seal":"%1$s"}}]}}', md5(payload), payload),
        'sealed array<struct<{fields_ddl}_seal string>>, corrupt string',
        map({", ".join(f"'{name}', '{value}'" for name, value in options.items())})))"""
