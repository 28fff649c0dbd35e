"""Crypto monitoring jobs over ``crypto_transactions`` (every row, as one detector batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finsentry.operators import circles, clusters, crypto, graph, layering, tracing
from finsentry.plans import cluster_updates
from finsentry.session import fresh_dir
from finsentry.sources.tables import read_table


def _transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crypto_transactions")


def _watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")


def _flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.detector_flags(_transfers(spark, data_dir), _watchlist(spark, data_dir))


def pending_crypto_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.pending_crypto_transactions(_transfers(spark, data_dir))


def validate_crypto(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.validate_crypto(crypto.pending_crypto_transactions(_transfers(spark, data_dir)))


def crypto_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_high_value(_transfers(spark, data_dir))


def crypto_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_watchlist(_transfers(spark, data_dir), _watchlist(spark, data_dir))


def crypto_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_frequent(_transfers(spark, data_dir))


def address_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.address_edges(_transfers(spark, data_dir))


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.address_components(_transfers(spark, data_dir))


def crypto_complex_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_complex_patterns(_transfers(spark, data_dir))


def crypto_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_flagged(_flags(spark, data_dir))


def crypto_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_risk_score(crypto.crypto_flagged(_flags(spark, data_dir)))


def crypto_detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.crypto_detection_counts(_flags(spark, data_dir))


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    transfers = _transfers(spark, data_dir)
    return clusters.component_summary(transfers, graph.address_components(transfers))


def top_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.top_components(component_summary(spark, data_dir))


def watchlist_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    components = graph.address_components(_transfers(spark, data_dir))
    return clusters.watchlist_clusters(components, _watchlist(spark, data_dir))


def watchlist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.watchlist_exposure(_transfers(spark, data_dir), _watchlist(spark, data_dir))


def approx_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.approx_counterparties(_transfers(spark, data_dir))


def dedupe_crypto_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return crypto.dedupe_crypto_alerts(read_table(spark, data_dir, "crypto_alerts"))


def crypto_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.crypto_fan_in(_transfers(spark, data_dir))


def watched_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracing.watched_funds_trace(_transfers(spark, data_dir), _watchlist(spark, data_dir))


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return circles.circular_flow_groups(_transfers(spark, data_dir))


def layering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return layering.layering_chains(_transfers(spark, data_dir))


def component_updates(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Clusters of the processed transfers, with the pending ones folded in by batches; those that grew or merged."""
    table = f"{fresh_dir(spark, 'component_updates')}/clusters"
    transfers = _transfers(spark, data_dir)
    pending = F.col("processed") == F.lit(False)
    cluster_updates.start_clusters(transfers.filter(F.coalesce("processed", F.lit(True))), table)
    for k in range(batches):
        mine = F.pmod(F.xxhash64("transaction_id"), F.lit(batches)) == k
        cluster_updates.fold_in(transfers.filter(pending & mine), table)
    return cluster_updates.changed_clusters(cluster_updates.read_clusters(spark, table))
