"""Mappings from relational tables to the triples of each domain graph."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower

from clearloom.clock import DEFAULT_AS_OF
from clearloom.functions.identity import DEFAULT_SCHEME, IriScheme
from clearloom.functions.rdf import (
    RDF_TYPE,
    Term,
    constant,
    date_time,
    iri_term,
    literal,
)
from clearloom.parallel import run_in_parallel
from clearloom.plans.graph.entities import (
    EntityMapping,
    MappedGraph,
    UniqueEntityMapping,
    find_duplicate_subjects,
)
from clearloom.plans.graph.people import filter_known_customers

ACCOUNTS = "accounts"
TRANSACTIONS = "transactions"
RISK = "risk_compliance"


@dataclass(frozen=True)
class EntityMapper:
    """Builds the entity mappings for one run. All entities share ``ingested_at``, so reruns yield the same triples."""

    tables: Mapping[str, DataFrame]
    scheme: IriScheme
    ingested_at: datetime

    def customers(self) -> EntityMapping:
        properties = self._provenance(ACCOUNTS, "Customer") | {
            "customerName": literal("customer_name"),
            "customerEmail": literal(lower("email")),
            "customerStatus": literal("status"),
        }
        return EntityMapping(
            ACCOUNTS,
            self.tables["customers"],
            self.scheme.customer("email", "kyc_id"),
            properties,
        )

    def accounts(self) -> EntityMapping:
        """Map only accounts with a registered owner, so the domain that owns customers has no dangling links."""
        df = self.tables["customer_accounts"]
        subject = self.scheme.entity("account", "account_id")
        properties = self._provenance(ACCOUNTS, "Account") | {
            "accountId": literal("account_id"),
            "accountBalance": literal("balance", "decimal"),
            "accountStatus": literal("status"),
            "accountType": literal("account_type"),
            "accountOwner": iri_term(self.scheme.customer()),
        }
        matched_df = filter_known_customers(df, self.tables["customers"])
        return UniqueEntityMapping(
            ACCOUNTS,
            matched_df,
            subject,
            properties,
            find_duplicate_subjects(df, subject),
        )

    def payments(self) -> EntityMapping:
        """Map payments. Linked IRIs are derived from the payment's keys without a lookup, so links may be dangling."""
        df = self.tables["payments"]
        subject = self.scheme.entity("transaction", "transaction_id")
        properties = self._provenance(TRANSACTIONS, "Transaction") | {
            "transactionId": literal("transaction_id"),
            "transactionAmount": literal("amount", "decimal"),
            "transactionStatus": literal("status"),
            "transactionDate": date_time("transaction_date"),
            "transactionDebtor": iri_term(self.scheme.customer()),
            "transactionCreditor": iri_term(
                self.scheme.entity("counterparty", "counterparty_id")
            ),
        }
        return UniqueEntityMapping(
            TRANSACTIONS, df, subject, properties, find_duplicate_subjects(df, subject)
        )

    def counterparties(self) -> EntityMapping:
        properties = self._provenance(TRANSACTIONS, "Counterparty") | {
            "counterpartyId": literal("counterparty_id"),
            "counterpartyName": literal("counterparty_name"),
            "counterpartyType": literal("counterparty_type"),
        }
        subject = self.scheme.entity("counterparty", "counterparty_id")
        return EntityMapping(
            TRANSACTIONS, self.tables["counterparties"], subject, properties
        )

    def risk_profiles(self) -> EntityMapping:
        df = self.tables["risk_profiles"]
        subject = self.scheme.entity("risk-profile", "risk_id")
        properties = self._provenance(RISK, "RiskProfile") | {
            "riskProfileId": literal("risk_id"),
            "riskScore": literal("risk_score", "decimal"),
            "riskLevel": literal("risk_level"),
            "complianceStatus": literal("compliance_status"),
            "kycStatus": literal("kyc_status"),
            "fraudFlagsCount": literal("fraud_flags_count", "integer"),
            "lastReviewDate": date_time("last_review_date"),
            "nextReviewDate": date_time("next_review_date"),
            "reviewNotes": literal("review_notes"),
            "forCustomer": iri_term(self.scheme.customer()),
        }
        return UniqueEntityMapping(
            RISK, df, subject, properties, find_duplicate_subjects(df, subject)
        )

    def support_tickets(self) -> EntityMapping:
        """Map support tickets. They only have a customer ID, so the IRI comes from a join to customers."""
        customer_iris = self.tables["customers"].select(
            "customer_id", self.scheme.customer("email", "kyc_id").alias("filer")
        )
        properties = self._provenance(RISK, "SupportTicket") | {
            "ticketReason": literal("reason"),
            "createdDate": date_time("created_date"),
            "escalationFlag": literal("escalation_flag", "boolean"),
            "forCustomer": iri_term(col("filer")),
        }
        tickets = self.tables["support_tickets"].join(
            customer_iris, "customer_id", "left"
        )
        return EntityMapping(
            RISK, tickets, self.scheme.entity("ticket", "ticket_id"), properties
        )

    def _provenance(self, graph: str, rdf_class: str) -> dict[str, Term]:
        return {
            RDF_TYPE: constant(iri_term(lit(rdf_class))),
            "sourceSystem": constant(literal(lit(graph))),
            "sourceIngestionTime": constant(date_time(self.ingested_at)),
        }


# Source table -> (target graph, mapping method).
MAPPINGS = {
    "customers": (ACCOUNTS, EntityMapper.customers),
    "customer_accounts": (ACCOUNTS, EntityMapper.accounts),
    "payments": (TRANSACTIONS, EntityMapper.payments),
    "counterparties": (TRANSACTIONS, EntityMapper.counterparties),
    "risk_profiles": (RISK, EntityMapper.risk_profiles),
    "support_tickets": (RISK, EntityMapper.support_tickets),
}


def get_graph_names(tables: Collection[str]) -> list[str]:
    return list(
        dict.fromkeys(
            graph for table, (graph, _) in MAPPINGS.items() if table in tables
        )
    )


def map_graphs(
    tables: Mapping[str, DataFrame],
    scheme: IriScheme = DEFAULT_SCHEME,
    ingested_at: datetime = DEFAULT_AS_OF,
) -> dict[str, MappedGraph]:
    """Map the given tables to domain graphs, keyed by graph name."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    mapper = EntityMapper(tables, scheme, ingested_at)
    builders = [builder for table, (_, builder) in MAPPINGS.items() if table in tables]
    parts = run_in_parallel(spark, builders, lambda builder: builder(mapper)).values()
    return {
        name: MappedGraph(name, [part for part in parts if part.graph == name])
        for name in get_graph_names(tables)
    }
