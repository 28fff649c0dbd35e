"""One monitoring pass over a ledger: validate, detect, store only new alerts, mark the batch.

Write order makes a pass safe to retry: issues and new alerts are written
first and the next ledger snapshot is published last.  A pass is named after its
time and its pending rows, wherever they come from.  Alerts are only ever added:
those that any earlier batch holds are left out, so a retry stores no copy and no
pass can replace the alerts of another one.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry import defaults as D
from finsentry.functions.text import alert_id
from finsentry.functions.time import ts_literal
from finsentry.operators import bank_rules, crypto, graph
from finsentry.sources.snapshots import add_batch, publish_snapshot, read_batches, rows_key, write_batch

BANK_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_date", T.TimestampType()),
    ]
)

CRYPTO_ALERTS = T.StructType(
    [
        T.StructField("alert_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("alert_type", T.StringType()),
        T.StructField("alert_date", T.TimestampType()),
        T.StructField("risk_score", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class CycleOutput:
    """Where a pass writes: issues, new alerts (append tables) and ledger snapshots."""

    issues_dir: str
    alerts_dir: str
    ledger_dir: str


def cycle_key(as_of: _dt.datetime, pending: DataFrame) -> str:
    """Name of a pass: its time and its pending rows, so only a retry has it again."""
    return f"{as_of.strftime('%Y%m%dT%H%M%S')}-{rows_key(pending, 'transaction_id')}"


def mark_processed(ledger: DataFrame) -> DataFrame:
    """The next ledger snapshot: processed = true on every pending row, flagged or not.

    The batch is the rows with processed = false in the same snapshot, so this
    is a projection, with no join against the batch ids.
    """
    pending = F.col("processed") == F.lit(False)
    return ledger.withColumn("processed", F.when(pending, F.lit(True)).otherwise(F.col("processed")))


def _new_only(found: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``found`` whose (transaction_id, alert_type) is not stored; NULLs in stored rows match nothing."""
    known = stored.select("transaction_id", "alert_type").filter(
        F.col("transaction_id").isNotNull() & F.col("alert_type").isNotNull()
    )
    return found.join(known, ["transaction_id", "alert_type"], "left_anti")


def append_alerts(
    found: DataFrame,
    stored: DataFrame,
    alerts_dir: str,
    key: str,
    ledger_name: str,
    as_of: _dt.datetime,
    schema: T.StructType,
) -> DataFrame:
    """Append the alerts of ``found`` that are not yet stored; returns all that the pass ``key`` has stored.

    Stored alerts are ``stored`` plus every batch of ``alerts_dir``, so a retry
    adds what is missing and returns the same alerts as the first attempt.  ``alert_id`` is the SHA-256 of '<ledger_name>:<transaction_id>:<alert_type>'
    and ``alert_date`` is ``as_of``; further columns of ``schema`` are taken from ``found``.
    """
    spark = found.sparkSession
    earlier = read_batches(spark, alerts_dir, schema)
    known = stored.select("transaction_id", "alert_type").unionByName(earlier.select("transaction_id", "alert_type"))
    extra = [f.name for f in schema.fields if f.name not in ("alert_id", "transaction_id", "alert_type", "alert_date")]
    new = _new_only(found, known).select(
        alert_id(ledger_name, F.col("transaction_id"), F.col("alert_type")).alias("alert_id"),
        "transaction_id",
        "alert_type",
        ts_literal(as_of).alias("alert_date"),
        *extra,
    )
    add_batch(new, alerts_dir, key)
    return read_batches(spark, alerts_dir, schema, run=key)


def monitor_cycle(
    ledger: DataFrame,
    stored_alerts: DataFrame,
    out: CycleOutput,
    as_of: _dt.datetime = D.DEFAULT_AS_OF,
    cycle_id: str | None = None,
    **rule_options,
) -> DataFrame:
    """One bank pass; returns the new alerts (empty, with nothing written, when nothing is pending)."""
    spark = ledger.sparkSession
    pending = bank_rules.pending_transactions(ledger)
    if pending.isEmpty():
        return spark.createDataFrame([], BANK_ALERTS)
    key = cycle_id or cycle_key(as_of, pending)
    write_batch(bank_rules.validate_transactions(pending), out.issues_dir, key)
    found = bank_rules.generate_alerts(ledger, **rule_options)
    new = append_alerts(found, stored_alerts, out.alerts_dir, key, "bank", as_of, BANK_ALERTS)
    publish_snapshot(mark_processed(ledger), out.ledger_dir)
    return new


def crypto_analysis_cycle(
    transfers: DataFrame,
    watchlist: DataFrame,
    stored_alerts: DataFrame,
    out: CycleOutput,
    as_of: _dt.datetime = D.DEFAULT_AS_OF,
    cycle_id: str | None = None,
) -> DataFrame:
    """One crypto pass over the pending batch alone; returns the new scored alerts.

    The address components of the batch are computed once and shared by the
    detectors; alerts with score 0 (frequency only) are kept.
    """
    spark = transfers.sparkSession
    batch = crypto.pending_crypto_transactions(transfers)
    if batch.isEmpty():
        return spark.createDataFrame([], CRYPTO_ALERTS)
    key = cycle_id or cycle_key(as_of, batch)
    write_batch(crypto.validate_crypto(batch), out.issues_dir, key)
    components = graph.address_components(batch)
    flags = crypto.detector_flags(batch, watchlist, components=components)
    scored = crypto.crypto_risk_score(crypto.crypto_flagged(flags))
    new = append_alerts(scored, stored_alerts, out.alerts_dir, key, "crypto", as_of, CRYPTO_ALERTS)
    publish_snapshot(mark_processed(transfers), out.ledger_dir)
    return new
