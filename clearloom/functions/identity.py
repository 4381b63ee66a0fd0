"""Stable entity identifiers.

Each domain derives an entity's IRI from its natural key with the same expression, so domains link to
one another without a lookup or a shared sequence.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, lower, sha2, substring

from clearloom.functions import ColumnOrName

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim() strips only the ASCII space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

PERSON_KEY = ("email_key", "kyc_key")


def normalized(key: ColumnOrName) -> Column:
    """Normalize a key by lowercasing it and trimming surrounding whitespace."""
    return btrim(lower(key), lit(WHITESPACE))


def person_key(
    email: str = "customer_email", kyc_id: str = "customer_kyc_id"
) -> dict[str, Column]:
    """Return the two normalized ``PERSON_KEY`` columns as a mapping for ``withColumns``."""
    return dict(zip(PERSON_KEY, (normalized(email), normalized(kyc_id))))


@dataclass(frozen=True)
class IriScheme:
    """Configuration for generating IRIs. A null key produces a null IRI.

    Eight hex digits are 32 bits, so the probability of an IRI collision reaches 50% at about 77,000 people.
    Increase ``digest_length`` for larger populations; the identity map reports collisions.
    """

    base_url: str = "https://example.org"
    digest_length: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.digest_length <= 64:
            raise ValueError(
                f"digest_length must be from 1 to 64, not {self.digest_length}"
            )

    def entity(self, entity_type: str, key: ColumnOrName) -> Column:
        """Build the IRI of an entity whose ID is not PII, such as an account or a payment."""
        return self._iri(entity_type, normalized(key))

    def customer(
        self,
        email: ColumnOrName = "customer_email",
        kyc_id: ColumnOrName = "customer_kyc_id",
    ) -> Column:
        """Build a customer IRI, hashing the natural key to avoid exposing the email address."""
        natural_key = concat(normalized(email), lit("|"), normalized(kyc_id))
        return self._iri(
            "customer", substring(sha2(natural_key, 256), 1, self.digest_length)
        )

    @property
    def ontology(self) -> str:
        """The namespace of classes and properties."""
        return f"{self.base_url.rstrip('/')}/ontology/"

    def _iri(self, entity_type: str, fragment: Column) -> Column:
        return concat(lit(f"{self.base_url.rstrip('/')}/{entity_type}#"), fragment)


DEFAULT_SCHEME = IriScheme()
