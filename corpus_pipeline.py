"""Prepare a document corpus for training: filter, deduplicate, mask and pack it.

STAGES lists the stages in order.  Each takes (spark, docs, data_dir) and returns
a DataFrame; all but the last return rows with the columns of ``documents``.
``run`` applies them to a data folder and writes every stage's result as Parquet
before the next one reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsentry.llm.exact_dedup import drop_copies
from finsentry.llm.jaccard_join import drop_near_copies
from finsentry.llm.packing import pack_documents
from finsentry.llm.pii import mask_personal_data
from finsentry.llm.quality_rules import keep_good_documents
from finsentry.llm.queries import tokenizer_file
from finsentry.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    return drop_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring n_chars in line with the new text."""
    masked = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    folder = fresh_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
