"""The compliance ETL steps: typed read, combine, cleanse, keep reportable rows, summarize."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.time import parse_utc
from finsentry.operators.bank_rules import pending_transactions

FEED_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "transaction_date",
    "transaction_type",
    "country",
    "payee_id",
    "channel",
    "memo",
)


def read_compliance_feed(raw: DataFrame) -> DataFrame:
    """Type the export: dates from 'yyyy-MM-dd HH:mm:ss' text as UTC, NaN amounts as NULL.

    Every row is kept; text that is present but does not parse fails the job.
    """
    amount = F.col("amount").cast("double")
    return raw.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        F.col("account_id").cast("long").alias("account_id"),
        F.when(F.isnan(amount), F.lit(None).cast("double")).otherwise(amount).alias("amount"),
        parse_utc(F.col("transaction_date").cast("string")).alias("transaction_date"),
        F.col("transaction_type").cast("string").alias("transaction_type"),
        F.col("country").cast("string").alias("country"),
        F.col("payee_id").cast("long").alias("payee_id"),
        F.col("channel").cast("string").alias("channel"),
        F.col("memo").cast("string").alias("memo"),
    )


def combine_sources(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """All typed export rows plus the pending ledger rows, matched by name, duplicates kept."""
    pending = pending_transactions(ledger).withColumn("amount", F.col("amount").cast("double"))
    combined = feed.unionByName(pending, allowMissingColumns=True)
    return combined.select(*FEED_COLUMNS, "processed")


def cleanse_transactions(combined: DataFrame, places: int = D.CENTS_PLACES) -> DataFrame:
    """Keep positive amounts and round them half-to-even in binary double arithmetic."""
    scale = float(10**places)
    return combined.filter(F.col("amount") > 0).withColumn(
        "amount", F.rint(F.col("amount") * F.lit(scale)) / F.lit(scale)
    )


def reportable_transactions(cleansed: DataFrame, threshold: float = D.REPORTING_THRESHOLD) -> DataFrame:
    """Cleansed rows whose rounded amount is strictly above ``threshold``."""
    return cleansed.filter(F.col("amount") > F.lit(threshold))


def source_overlap(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids present in the export and among pending ledger rows, with copies on each side."""
    feed_ids = (
        feed.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("feed_copies"))
    )
    ledger_ids = pending_transactions(ledger).groupBy("transaction_id").agg(F.count(F.lit(1)).alias("ledger_copies"))
    return feed_ids.join(ledger_ids, "transaction_id", "inner")


def compliance_summary(loaded: DataFrame) -> DataFrame:
    """Per non-NULL type: exact decimal sum of the two-place amounts and their count, by type."""
    return (
        loaded.filter(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(
            F.sum(F.col("amount").cast("decimal(18,2)")).cast("decimal(28,2)").alias("amount_sum"),
            F.count(F.lit(1)).alias("amount_count"),
        )
        .orderBy("transaction_type")
    )
