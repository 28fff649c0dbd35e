"""Crypto transfer detectors, the risk score and tier, and watchlist views.

Four detectors run over a batch of transfers: high value, a watch-listed end,
frequent sending (under ``gap`` after the same sender's previous transfer) and
membership of a large address cluster.  A flagged transfer scores 30 for high
value, 50 for the watchlist and 20 for the cluster, capped at 100; frequency
flags without adding points.  70 or more is 'High Risk'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.gaps import with_previous_gap
from finsentry.functions.sizing import broadcast_if_small
from finsentry.operators.graph import address_components

MICROS_PER_MINUTE = 60_000_000

DETECTORS = ("high_value", "watchlist", "frequent", "complex")


def pending_crypto_transactions(transfers: DataFrame) -> DataFrame:
    """Transfers still waiting for the monitor: ``processed`` is false (NULL is not pending)."""
    return transfers.filter(F.col("processed") == F.lit(False))


def validate_crypto(pending: DataFrame) -> DataFrame:
    """One row per (transaction_id, issue) of pending transfers; filters nothing."""
    issues = F.array_compact(
        F.array(
            F.when(F.col("value_usd") <= 0, F.lit("non_positive_amount")),
            F.when(
                F.col("transaction_date").isNull()
                | F.col("value_usd").isNull()
                | F.col("from_address").isNull()
                | F.col("to_address").isNull(),
                F.lit("missing_data"),
            ),
        )
    )
    return pending.select("transaction_id", F.explode(issues).alias("issue"))


def high_value_flag(threshold: float = D.CRYPTO_HIGH_VALUE) -> Column:
    return F.coalesce(F.col("value_usd") > F.lit(threshold), F.lit(False))


def watched_addresses(watchlist: DataFrame) -> DataFrame:
    """Distinct listed addresses as stored, broadcast when the list is of bounded size."""
    return broadcast_if_small(watchlist.filter(F.col("address").isNotNull()).select("address").distinct())


def _watch_flags(transfers: DataFrame, watched: DataFrame) -> DataFrame:
    """Adds ``watchlist``: the sender or the receiver is a listed address."""
    on_from = watched.select(F.col("address").alias("from_address"), F.lit(True).alias("_w_from"))
    on_to = watched.select(F.col("address").alias("to_address"), F.lit(True).alias("_w_to"))
    flagged = transfers.join(on_from, "from_address", "left").join(on_to, "to_address", "left")
    return flagged.withColumn(
        "watchlist", F.coalesce(F.col("_w_from"), F.lit(False)) | F.coalesce(F.col("_w_to"), F.lit(False))
    ).drop("_w_from", "_w_to")


def _frequent_flags(transfers: DataFrame, gap_minutes: int = D.CRYPTO_GAP_MINUTES) -> DataFrame:
    """Adds ``frequent``: under ``gap_minutes`` after the sender's previous transfer, at full precision."""
    eligible = F.col("from_address").isNotNull() & F.col("transaction_date").isNotNull()
    time = F.when(eligible, F.unix_micros("transaction_date"))
    order = ["transaction_date", "transaction_id"]
    near = with_previous_gap(transfers, ["from_address"], time, order, gap_minutes * MICROS_PER_MINUTE)
    return near.withColumn("frequent", F.col("gap").isNotNull()).drop("gap")


def _complex_flags(transfers: DataFrame, components: DataFrame, size_limit: int) -> DataFrame:
    """Adds ``complex``, ``component`` and ``size`` from the sender's component (two non-NULL ends only)."""
    labels = components.select(
        F.col("address").alias("from_address"), F.col("component"), F.col("size")
    )
    joined = transfers.join(labels, "from_address", "left")
    has_ends = F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
    component = F.when(has_ends, F.col("component"))
    size = F.when(has_ends, F.col("size"))
    return (
        joined.withColumn("component", component)
        .withColumn("size", size)
        .withColumn("complex", F.coalesce(F.col("size") > F.lit(size_limit), F.lit(False)))
    )


def detector_flags(
    transfers: DataFrame,
    watchlist: DataFrame,
    *,
    high_value: float = D.CRYPTO_HIGH_VALUE,
    gap_minutes: int = D.CRYPTO_GAP_MINUTES,
    size_limit: int = D.CLUSTER_SIZE_LIMIT,
    components: DataFrame | None = None,
) -> DataFrame:
    """Every transfer with the four detector flags (never NULL), its component and the component size.

    ``components`` may be passed when the address components of the same
    transfers are already computed, so they are found once per batch.
    """
    if components is None:
        components = address_components(transfers)
    # The row-local detector is evaluated at the scan; only its Boolean travels through the joins.
    flagged = transfers.select(
        "transaction_id",
        "from_address",
        "to_address",
        "transaction_date",
        high_value_flag(high_value).alias("high_value"),
    )
    flagged = _watch_flags(flagged, watched_addresses(watchlist))
    flagged = _frequent_flags(flagged, gap_minutes)
    flagged = _complex_flags(flagged, components, size_limit)
    return flagged.select("transaction_id", *DETECTORS, "component", "size")


def _single(flags: DataFrame, column: str, *extra: str) -> DataFrame:
    return flags.filter(F.col(column)).select("transaction_id", *extra)


def crypto_high_value(transfers: DataFrame, threshold: float = D.CRYPTO_HIGH_VALUE) -> DataFrame:
    """Transfers worth strictly more than ``threshold`` US dollars."""
    return transfers.filter(high_value_flag(threshold)).select("transaction_id")


def crypto_watchlist(transfers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Transfers sent from or to a listed address (exact text)."""
    return _single(_watch_flags(transfers.select("transaction_id", "from_address", "to_address"), watched_addresses(watchlist)), "watchlist")


def crypto_frequent(transfers: DataFrame, gap_minutes: int = D.CRYPTO_GAP_MINUTES) -> DataFrame:
    """Transfers less than ``gap_minutes`` after the same sender's previous transfer."""
    base = transfers.select("transaction_id", "from_address", "transaction_date")
    return _single(_frequent_flags(base, gap_minutes), "frequent")


def crypto_complex_patterns(
    transfers: DataFrame, size_limit: int = D.CLUSTER_SIZE_LIMIT, components: DataFrame | None = None
) -> DataFrame:
    """Transfers (two non-NULL ends) inside a component of more than ``size_limit`` addresses."""
    if components is None:
        components = address_components(transfers)
    base = transfers.select("transaction_id", "from_address", "to_address")
    return _single(_complex_flags(base, components, size_limit), "complex", "component", "size")


def crypto_flagged(flags: DataFrame) -> DataFrame:
    """One row per transfer hit by at least one detector, with a flag per detector."""
    any_hit = F.col("high_value") | F.col("watchlist") | F.col("frequent") | F.col("complex")
    return flags.filter(any_hit).select("transaction_id", *DETECTORS)


def risk_score(
    w_high_value: int = D.WEIGHT_HIGH_VALUE,
    w_watchlist: int = D.WEIGHT_WATCHLIST,
    w_complex: int = D.WEIGHT_COMPLEX,
    cap: int = D.SCORE_CAP,
) -> Column:
    """Points of the flags present, capped; frequency adds nothing."""
    points = (
        F.when(F.col("high_value"), F.lit(w_high_value)).otherwise(F.lit(0))
        + F.when(F.col("watchlist"), F.lit(w_watchlist)).otherwise(F.lit(0))
        + F.when(F.col("complex"), F.lit(w_complex)).otherwise(F.lit(0))
    )
    return F.least(points, F.lit(cap)).cast("int")


def risk_tier(score: Column, high_at: int = D.HIGH_RISK_SCORE) -> Column:
    return F.when(score >= F.lit(high_at), F.lit(D.HIGH_RISK_TIER)).otherwise(F.lit(D.MODERATE_RISK_TIER))


def crypto_risk_score(flagged: DataFrame) -> DataFrame:
    """Score and tier of each flagged transfer."""
    scored = flagged.withColumn("risk_score", risk_score())
    return scored.select("transaction_id", "risk_score", risk_tier(F.col("risk_score")).alias("alert_type"))


def crypto_detection_counts(flags: DataFrame) -> DataFrame:
    """Six rows: hits per detector, flagged transfers and 'High Risk' transfers."""
    any_hit = F.col("high_value") | F.col("watchlist") | F.col("frequent") | F.col("complex")
    high = any_hit & (risk_score() >= F.lit(D.HIGH_RISK_SCORE))
    totals = flags.agg(
        *[F.count_if(F.col(d)).alias(d) for d in DETECTORS],
        F.count_if(any_hit).alias("flagged"),
        F.count_if(high).alias("high_risk"),
    )
    names = list(DETECTORS) + ["flagged", "high_risk"]
    entries = [F.struct(F.lit(n).alias("detector"), F.col(n).alias("hits")) for n in names]
    return totals.select(F.inline(F.array(*entries)))


def approx_counterparties(transfers: DataFrame, exact: bool = True, relative_sd: float = 0.02) -> DataFrame:
    """Per non-NULL sender: transfer count and the number of distinct non-NULL receivers."""
    from finsentry.operators.bank_reports import distinct_per_key

    return distinct_per_key(transfers, "from_address", "to_address", "transfers", "approx_receivers", exact, relative_sd)


def dedupe_crypto_alerts(alerts: DataFrame) -> DataFrame:
    """One row per (transaction_id, alert_type): earliest copy, copies, distinct scores, tier conflicts."""
    expected_tier = risk_tier(F.col("risk_score"))
    mismatch = F.col("risk_score").isNotNull() & (expected_tier != F.col("alert_type"))
    first = F.min(
        F.struct(
            F.col("alert_date").isNull().alias("_no_date"),
            F.col("alert_date"),
            F.col("alert_id"),
            F.col("risk_score"),
        )
    )
    return (
        alerts.filter(F.col("transaction_id").isNotNull() & F.col("alert_type").isNotNull())
        .groupBy("transaction_id", "alert_type")
        .agg(
            first.alias("_first"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("risk_score").alias("scores"),
            F.max(mismatch).alias("tier_mismatch"),
        )
        .select(
            "transaction_id",
            "alert_type",
            F.col("_first.alert_id").alias("alert_id"),
            F.col("_first.alert_date").alias("alert_date"),
            F.col("_first.risk_score").alias("risk_score"),
            "copies",
            "scores",
            F.coalesce(F.col("tier_mismatch"), F.lit(False)).alias("tier_mismatch"),
        )
    )
