"""Corpus table loading and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(num_folds: int = 5) -> Column:
    """Return true for documents in the first fold. Folds use a checksum of ``doc_id``, so the split is deterministic."""
    return crc32(col("doc_id").cast("string")) % num_folds == 0
