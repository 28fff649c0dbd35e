"""Summaries of the bank rules and of the ledger, for monitoring and investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finsentry.functions.time import utc_date
from finsentry.operators.bank_rules import RULE_COLUMNS, rule_flags


def detection_counts(ledger: DataFrame) -> DataFrame:
    """Hits per rule label (0 when none) plus 'any': transactions with at least one hit.

    Always six rows.  The counts are one aggregate over the per-row flags, so
    the result needs no join with a label table.
    """
    flags = rule_flags(ledger)
    any_hit = None
    aggs = []
    for label, column in RULE_COLUMNS.items():
        aggs.append(F.count_if(F.col(column)).alias(column))
        any_hit = F.col(column) if any_hit is None else any_hit | F.col(column)
    aggs.append(F.count_if(any_hit).alias("any"))
    totals = flags.agg(*aggs)
    entries = [F.struct(F.lit(label).alias("alert_type"), F.col(c).alias("hits")) for label, c in RULE_COLUMNS.items()]
    entries.append(F.struct(F.lit("any").alias("alert_type"), F.col("any").alias("hits")))
    return totals.select(F.inline(F.array(*entries)))


def account_alert_profile(ledger: DataFrame) -> DataFrame:
    """Per account (NULL is one account): rows, hits of each rule, and rows with any hit."""
    flags = rule_flags(ledger)
    any_hit = None
    aggs = [F.count(F.lit(1)).alias("n_transactions")]
    for column in RULE_COLUMNS.values():
        aggs.append(F.count_if(F.col(column)).alias(column))
        any_hit = F.col(column) if any_hit is None else any_hit | F.col(column)
    aggs.append(F.count_if(any_hit).alias("flagged_transactions"))
    return flags.groupBy("account_id").agg(*aggs)


def distinct_per_key(df: DataFrame, key: str, value: str, count_name: str, distinct_name: str,
                     exact: bool = True, relative_sd: float = 0.02) -> DataFrame:
    """Per non-NULL ``key``: row count and the number of distinct non-NULL ``value``.

    ``exact`` counts with two partial aggregations, (key, value) then key,
    which combine map-side and whose shuffle carries one row per distinct pair
    and partition; for many keys with few values each this moves less data
    than fixed-size HyperLogLog++ buffers and has no estimation error.  With
    ``exact=False`` a HyperLogLog++ sketch of ``relative_sd`` is used instead.
    """
    rows = df.filter(F.col(key).isNotNull())
    if not exact:
        return rows.groupBy(key).agg(
            F.count(F.lit(1)).alias(count_name),
            F.approx_count_distinct(value, relative_sd).cast("double").alias(distinct_name),
        )
    pairs = rows.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(key).agg(
        F.sum("_n").alias(count_name), F.count(value).cast("double").alias(distinct_name)
    )


def approx_distinct_payees(ledger: DataFrame, exact: bool = True, relative_sd: float = 0.02) -> DataFrame:
    """Per non-NULL account: row count and the number of distinct non-NULL payees."""
    return distinct_per_key(ledger, "account_id", "payee_id", "n_transactions", "approx_payees", exact, relative_sd)


def amount_quantiles_by_type(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per transaction type: amount count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a very common type does not gather its rows in one task.  The
    rank error is at most 1 / ``accuracy``.
    """
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        ledger.filter(F.col("transaction_type").isNotNull() & F.col("amount").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "transaction_type",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )



def structuring_days(
    ledger: DataFrame, threshold: float = 10000, band: float = 0.1, min_count: int = 2
) -> DataFrame:
    """Account-days with ``min_count`` or more amounts just under ``threshold`` that together exceed it.

    "Just under" is at least ``threshold * (1 - band)`` and below ``threshold``:
    splitting a large sum into amounts that each stay under a reporting limit
    (structuring).  One partial aggregation per (account, UTC day).
    """
    amount = F.col("amount")
    near = (amount >= F.lit(threshold * (1 - band))) & (amount < F.lit(threshold))
    return (
        ledger.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .withColumn("day", utc_date(F.col("transaction_date")))
        .groupBy("account_id", "day")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_if(near).alias("n_near_limit"),
            F.sum(F.when(near, amount)).cast("decimal(28,2)").alias("near_limit_total"),
        )
        .filter((F.col("n_near_limit") >= min_count) & (F.col("near_limit_total") > F.lit(threshold)))
    )


def dormant_reactivation(ledger: DataFrame, silence_days: int = 30) -> DataFrame:
    """Days on which an account transacts again after more than ``silence_days`` days without activity.

    Rows are first reduced to one row per (account, UTC day); the window that
    finds the previous active day then runs over an account's active days, at
    most one row per calendar day, however many transactions the account has.
    """
    days = (
        ledger.filter(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .withColumn("day", utc_date(F.col("transaction_date")))
        .groupBy("account_id", "day")
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("amount").alias("total_amount"))
    )
    previous = F.lag("day").over(Window.partitionBy("account_id").orderBy("day"))
    return (
        days.withColumn("previous_day", previous)
        .withColumn("gap_days", F.datediff(F.col("day"), F.col("previous_day")))
        .filter(F.col("gap_days") > silence_days)
        .select("account_id", "day", "previous_day", "gap_days", "n_transactions", "total_amount")
    )
