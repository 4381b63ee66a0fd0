"""SLA targets for each data product, used by the monitoring and approval reports."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class ServiceLevel:
    freshness_minutes: int
    availability_pct: Decimal
    completeness_pct: Decimal
    approval_hours: int | None


# Published SLA targets for the five data products.
SERVICE_LEVELS = {
    "transaction-feed": ServiceLevel(5, Decimal("99.9"), Decimal("100"), 4),
    "account-master": ServiceLevel(10, Decimal("99.95"), Decimal("100"), 4),
    "risk-scores": ServiceLevel(10, Decimal("99.99"), Decimal("100"), 2),
    "partner-master": ServiceLevel(60, Decimal("99.9"), Decimal("100"), 8),
    "market-feeds": ServiceLevel(1, Decimal("99.95"), Decimal("99"), None),
}


def get_sla_target(field_name: str) -> Column:
    """Look up a ``ServiceLevel`` field by ``data_product_id``, returning null for unknown products."""
    return coalesce(
        *(
            when(col("data_product_id") == product_id, lit(getattr(sla, field_name)))
            for product_id, sla in SERVICE_LEVELS.items()
        )
    )
