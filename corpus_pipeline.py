"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output, and all but the last preserve their input columns,
regardless of name. Empty input produces empty output. Each stage's output is materialized in the shared
directory, so losing an executor only reruns tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from clearloom.llm.bpe.tokenizer import BpeTokenizer
from clearloom.llm.jaccard_join import drop_near_duplicates
from clearloom.llm.jobs import MIN_QUALITY_SCORE, train_quality_model
from clearloom.llm.packing import pack_documents
from clearloom.llm.pii.detector import fit_detector, redact_personal_data
from clearloom.llm.pii.examples import generate_synthetic_annotations
from clearloom.llm.quality_classifier import quality_score
from clearloom.llm.quality_rules import filter_documents
from clearloom.llm.tables import read_corpus_table
from clearloom.sources.workspace import materialize


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return docs.filter(
        quality_score(spark, train_quality_model(spark, sf_dir)) >= MIN_QUALITY_SCORE
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null, empty or very short text."""
    return filter_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster and one copy of each duplicate row.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = docs.withColumn(
        "text",
        redact_personal_data(fit_detector(generate_synthetic_annotations(spark))),
    )
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk with its token IDs and position.

    Null text is encoded as just the end-of-text token.
    """
    chunks = pack_documents(docs, BpeTokenizer(spark))
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("jaccard_join", deduplicate),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
