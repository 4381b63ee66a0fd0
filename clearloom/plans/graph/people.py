"""Cross-domain identity resolution and referential integrity checks for customers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, when

from clearloom.functions.identity import (
    DEFAULT_SCHEME,
    PERSON_KEY,
    IriScheme,
    person_key,
)
from clearloom.operators.joins import splittable_join
from clearloom.operators.shapes import union_with_label
from clearloom.plans.payments.parties import CUSTOMER_KEY

# Tables that reference a customer, mapped to their primary key column.
REFERENCING_TABLES = {
    "customer_accounts": "account_id",
    "payments": "transaction_id",
    "risk_profiles": "risk_id",
}

_COUNT_COLUMNS = {
    "customers": "customer_rows",
    "customer_accounts": "account_rows",
    "payments": "payment_rows",
    "risk_profiles": "profile_rows",
}


def filter_known_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows whose normalized email and KYC ID match a registered customer."""
    return _join_registered_customers(df, customers, "left_semi")


def filter_unknown_customers(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Return rows with no registered customer. Joins on keys, not IRIs, so hash collisions cannot hide orphans."""
    return _join_registered_customers(df, customers, "left_anti")


def require_no_orphans(orphan_accounts: DataFrame) -> None:
    if orphan := orphan_accounts.select("account_id").orderBy("account_id").first():
        raise ValueError(f"account {orphan.account_id!r} references unknown customer")


def find_dangling_links(
    tables: Mapping[str, DataFrame], scheme: IriScheme = DEFAULT_SCHEME
) -> DataFrame:
    references = union_with_label(
        {
            name: tables[name].select(col(key).alias("source_id"), *CUSTOMER_KEY)
            for name, key in REFERENCING_TABLES.items()
        },
        "source_table",
    )
    iri = scheme.customer()
    return filter_unknown_customers(references, tables["customers"]).select(
        "source_table",
        "source_id",
        when(iri.isNull(), "null_key").otherwise("unknown_customer").alias("reason"),
        iri.alias("customer_iri"),
    )


def build_identity_map(
    tables: Mapping[str, DataFrame], scheme: IriScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return one row per person found in any table, with their IRI and per-table row counts.

    ``keys_sharing_iri`` above 1 indicates an IRI collision, which merges different people in the graphs. Rows are
    aggregated per person first, so each IRI is hashed once and its window partition holds only the colliding keys.
    """
    keys_by_table = {
        name: tables[name].select(*CUSTOMER_KEY) for name in REFERENCING_TABLES
    }
    keys_by_table["customers"] = (
        tables["customers"].select("email", "kyc_id").toDF(*CUSTOMER_KEY)
    )
    return (
        union_with_label(keys_by_table, "source_table")
        .dropna()
        .withColumns(person_key())
        .groupBy(*PERSON_KEY)
        .agg(
            *(
                count_if(col("source_table") == table).alias(name)
                for table, name in _COUNT_COLUMNS.items()
            )
        )
        .select(
            *PERSON_KEY,
            scheme.customer(*PERSON_KEY).alias("customer_iri"),
            *_COUNT_COLUMNS.values(),
        )
        .withColumn(
            "keys_sharing_iri", count("*").over(Window.partitionBy("customer_iri"))
        )
    )


def _join_registered_customers(
    df: DataFrame, customers: DataFrame, how: str
) -> DataFrame:
    registered_keys = (
        customers.withColumns(person_key("email", "kyc_id"))
        .select(*PERSON_KEY)
        .distinct()
    )
    return splittable_join(
        df.withColumns(person_key()), registered_keys, PERSON_KEY, how
    ).select(*df.columns)
