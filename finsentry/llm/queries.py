"""The text operators applied to the tables of a data folder, with production settings.

Each function takes (spark, data_dir) and reads ``<data_dir>/<table>.parquet``.
Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names; it must be readable on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsentry.llm.exact_dedup import deduplicate
from finsentry.llm.jaccard_join import near_duplicate_components
from finsentry.llm.language import identify_language
from finsentry.llm.packing import pack_documents
from finsentry.llm.pii import find_personal_data
from finsentry.llm.quality_model import score_quality
from finsentry.llm.quality_rules import judge_documents
from finsentry.llm.secrets import find_secrets
from finsentry.llm.sentencepiece_codec import encode_and_restore
from finsentry.llm.source_divergence import audit_sources
from finsentry.llm.suffix_dedup import remove_repeats
from finsentry.llm.web_archive import read_archive, write_archive
from finsentry.session import fresh_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return deduplicate(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, with a digest of the text that they decode to."""
    return encode_and_restore(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's e-mail addresses, IP addresses, card numbers and phone numbers."""
    return find_personal_data(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's passwords, keys and tokens."""
    return find_secrets(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's record, written to a new archive and read back from it."""
    archive = fresh_dir(spark, "web_archive")
    write_archive(_table(spark, data_dir, "pages"), archive)
    return read_archive(spark, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return judge_documents(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates."""
    return near_duplicate_components(_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language."""
    return identify_language(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 400 bytes or more of any text, with a digest of what remains."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source lies from the others of its language, and the terms that mark it out."""
    return audit_sources(_table(spark, data_dir, "documents"))
