"""Bank monitoring jobs over the live ledger ``transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsentry.operators import bank_reports, bank_rules
from finsentry.sources.tables import read_table


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")


def pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.pending_transactions(_ledger(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.validate_transactions(bank_rules.pending_transactions(_ledger(spark, data_dir)))


def high_risk_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.high_risk_country(_ledger(spark, data_dir))


def round_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.round_amount(_ledger(spark, data_dir))


def round_amount_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.round_amount(_ledger(spark, data_dir), exact=True)


def large_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.large_amount(_ledger(spark, data_dir))


def rapid_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.rapid_succession(_ledger(spark, data_dir))


def high_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.high_frequency(_ledger(spark, data_dir))


def payee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.payee_counts(_ledger(spark, data_dir))


def new_payee(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.new_payee(_ledger(spark, data_dir))


def generate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.generate_alerts(_ledger(spark, data_dir))


def detection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.detection_counts(_ledger(spark, data_dir))


def account_alert_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.account_alert_profile(_ledger(spark, data_dir))


def high_frequency_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.high_frequency_days(_ledger(spark, data_dir))


def approx_distinct_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.approx_distinct_payees(_ledger(spark, data_dir))


def amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.amount_quantiles_by_type(_ledger(spark, data_dir))


def structuring_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.structuring_days(_ledger(spark, data_dir))


def dormant_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_reports.dormant_reactivation(_ledger(spark, data_dir))


def rule_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    return bank_rules.rule_tuning(_ledger(spark, data_dir))
