"""Jobs that run each operator on its full table in a data directory, with production settings.

Token ids, texts and spans are reported as counts and digests to keep results small and easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_extract,
    sha2,
    size,
    transform,
    xxhash64,
)

from clearloom.llm.bpe.tokenizer import BpeTokenizer
from clearloom.llm.embeddings.dedup import SearchConfig, find_embedding_duplicates
from clearloom.llm.jaccard_join import jaccard_components
from clearloom.llm.language_id import fit_language_model, identify_language
from clearloom.llm.packing import pack_documents
from clearloom.llm.pii.detector import find_personal_data, fit_detector
from clearloom.llm.pii.examples import generate_synthetic_annotations
from clearloom.llm.pii.spans import BASE_KINDS
from clearloom.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    quality_score,
)
from clearloom.llm.quality_rules import assess_documents
from clearloom.llm.sharding import assign_shards
from clearloom.llm.tables import is_held_out, read_corpus_table
from clearloom.llm.url_reputation import UrlRule, classify_urls
from clearloom.operators.joins import splittable_join

MIN_QUALITY_SCORE = 0.3
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    A page takes the quality label of the document whose id ends its URL path, if there is one.
    """
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    parsed_id = regexp_extract(
        "url", r"\A[^?#]*/([0-9]+)(?:/|\.html?)?(?:[?#]|\z)", 1
    ).try_cast("long")
    # Give pages without a document id a hashed negative join key, to avoid skew from null keys.
    join_key = coalesce(parsed_id, xxhash64("page_id").bitwiseOR(-(2**63))).alias(
        "doc_id"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", join_key
    )
    labelled = splittable_join(
        pages,
        labels.withColumn("doc_id", col("doc_id").cast("long")),
        ["doc_id"],
        "left",
    )
    return classify_urls(labelled, URL_RULES)


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences, returning each chunk's position and a checksum of its token ids."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), BpeTokenizer(spark, vocabulary)
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weakly supervised quality rules."""
    return assess_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "votes"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards, carry=[checksum]
    ).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokens = BpeTokenizer(spark, vocabulary).round_trip("text").alias("tokens")
    encoded = (
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", tokens)
        .select("doc_id", "tokens.*")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the fixed-format kinds."""
    detector = fit_detector(generate_synthetic_annotations(spark))
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", find_personal_data(detector).alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets ``MIN_QUALITY_SCORE``."""
    score = quality_score(spark, train_quality_model(spark, data_dir)).alias("score")
    scored = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Return each vector's link count within its label, its component, and whether deduplication keeps it."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), SearchConfig(threshold)
    )


def shingle_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and near-duplicate component."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, threshold
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    prediction = identify_language(
        spark, fit_language_model(docs.filter(~is_held_out()))
    ).alias("guess")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), prediction)
    return scored.select(
        "doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score"
    )
