"""The live ledger together with its archive, and the stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.time import utc_date

LEDGER_COLUMNS = (
    "transaction_id",
    "account_id",
    "amount",
    "transaction_date",
    "country",
    "transaction_type",
    "payee_id",
    "processed",
)


def _tagged(live: DataFrame, archive: DataFrame) -> DataFrame:
    cols = list(LEDGER_COLUMNS)
    return live.select(*cols, F.lit(0).alias("_archived")).unionByName(
        archive.select(*cols, F.lit(1).alias("_archived"))
    )


def ledger_history(live: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per transaction id over live and archive: the live row when there is one.

    A single aggregation picks, per id, the smallest (archived flag, values)
    struct, so the live copy wins and archive copies are chosen the same way on
    every run.  The aggregation is partial, so an id with very many copies is
    combined map-side before the shuffle.
    """
    rest = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    tagged = _tagged(live, archive)
    best = tagged.groupBy("transaction_id").agg(F.min(F.struct("_archived", *rest)).alias("_b"))
    return best.select(
        "transaction_id",
        *[F.col(f"_b.{c}").alias(c) for c in rest],
        F.when(F.col("_b._archived") == 0, F.lit("live")).otherwise(F.lit("archive")).alias("source"),
    )


def ledger_duplicate_keys(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Ids with more than one row across live and archive, with copies per side and distinct versions.

    Versions compare all eight columns, NULL equal to NULL.  Two aggregations:
    first per (id, version), then per id, so no id's copies meet in one task
    before they are combined.
    """
    tagged = _tagged(live, archive)
    versions = tagged.groupBy(*LEDGER_COLUMNS).agg(
        F.count_if(F.col("_archived") == 0).alias("_live"),
        F.count_if(F.col("_archived") == 1).alias("_arch"),
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("_live").alias("live_copies"),
            F.sum("_arch").alias("archive_copies"),
            F.count(F.lit(1)).alias("distinct_versions"),
        )
        .filter(F.col("live_copies") + F.col("archive_copies") > 1)
    )


def orphan_alerts(alerts: DataFrame, live: DataFrame, archive: DataFrame) -> DataFrame:
    """Stored alerts whose non-NULL transaction id is in neither ledger."""
    known = live.select("transaction_id").unionByName(archive.select("transaction_id"))
    return (
        alerts.filter(F.col("transaction_id").isNotNull())
        .join(known, "transaction_id", "left_anti")
        .select("alert_id", "transaction_id", "alert_type", "alert_date")
    )


def stored_alert_summary(alerts: DataFrame) -> DataFrame:
    """Per (alert_type, UTC day): alerts, distinct transactions and repeated inserts."""
    per_tx = (
        alerts.withColumn("day", utc_date(F.col("alert_date")))
        .groupBy("alert_type", "day", "transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_tx.groupBy("alert_type", "day")
        .agg(
            F.sum("_n").alias("n_alerts"),
            F.count("transaction_id").alias("n_transactions"),
            F.count(F.lit(1)).alias("_distinct_with_null"),
        )
        .select(
            "alert_type",
            "day",
            "n_alerts",
            "n_transactions",
            (F.col("n_alerts") - F.col("_distinct_with_null")).alias("n_repeats"),
        )
    )


def dedupe_alerts(alerts: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL (transaction_id, alert_type): the earliest copy and the number of copies.

    Earliest means the earliest alert_date, NULL dates last, then the smallest
    alert_id.  ``extra`` names further columns to take from that copy.
    """
    first = F.min(
        F.struct(
            F.col("alert_date").isNull().alias("_no_date"),
            F.col("alert_date"),
            F.col("alert_id"),
            *[F.col(c) for c in extra],
        )
    )
    return (
        alerts.filter(F.col("transaction_id").isNotNull() & F.col("alert_type").isNotNull())
        .groupBy("transaction_id", "alert_type")
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            "transaction_id",
            "alert_type",
            F.col("_first.alert_id").alias("alert_id"),
            F.col("_first.alert_date").alias("alert_date"),
            *[F.col(f"_first.{c}").alias(c) for c in extra],
            "copies",
        )
    )
