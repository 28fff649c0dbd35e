"""Jobs over the live ledger, its archive and the stored bank alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsentry.operators import ledger, names, sar
from finsentry.sources.tables import read_table


def _both(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "transactions"), read_table(spark, data_dir, "transactions_archive")


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_history(*_both(spark, data_dir))


def ledger_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.ledger_duplicate_keys(*_both(spark, data_dir))


def orphan_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.orphan_alerts(read_table(spark, data_dir, "alerts"), *_both(spark, data_dir))


def stored_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stored_alert_summary(read_table(spark, data_dir, "alerts"))


def dedupe_stored_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.dedupe_alerts(read_table(spark, data_dir, "alerts"))


def validate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sar.validate_alerts(read_table(spark, data_dir, "alerts"))


def enrich_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sar.enrich_alerts(read_table(spark, data_dir, "alerts"), *_both(spark, data_dir))


def sar_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sar.sar_records(read_table(spark, data_dir, "alerts"), *_both(spark, data_dir))


def render_sar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sar.render_sar(read_table(spark, data_dir, "alerts"), *_both(spark, data_dir))


def subject_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.subject_links(read_table(spark, data_dir, "alerts"))
