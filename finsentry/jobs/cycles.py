"""Stateful batch jobs: monitoring passes, retention, the compliance ETL and the report batch.

Each call starts from the tables in ``data_dir`` and writes its state into a
new folder under the session's work folder, so repeated calls do not see each
other's writes.  The functions in ``finsentry.plans`` take explicit locations
for use against long-lived tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsentry import defaults as D

from finsentry.plans import etl, monitor, retention, sar_batch as sar_plan
from finsentry.session import fresh_dir
from finsentry.sources.tables import read_table


def _cycle_output(root: str) -> monitor.CycleOutput:
    return monitor.CycleOutput(issues_dir=f"{root}/issues", alerts_dir=f"{root}/alerts", ledger_dir=f"{root}/ledger")


def monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "monitor_cycle")
    return monitor.monitor_cycle(
        read_table(spark, data_dir, "transactions"),
        read_table(spark, data_dir, "alerts"),
        _cycle_output(root),
        as_of=D.DEFAULT_AS_OF,
    )


def crypto_analysis_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "crypto_analysis_cycle")
    return monitor.crypto_analysis_cycle(
        read_table(spark, data_dir, "crypto_transactions"),
        read_table(spark, data_dir, "watchlist"),
        read_table(spark, data_dir, "crypto_alerts"),
        _cycle_output(root),
        as_of=D.DEFAULT_AS_OF,
    )


def bank_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "bank_retention")
    return retention.move_to_archive(
        read_table(spark, data_dir, "transactions"),
        archive_dir=f"{root}/transactions_archive",
        live_dir=f"{root}/transactions",
        as_of=D.DEFAULT_AS_OF,
        days=D.RETENTION_DAYS,
    )


def crypto_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "crypto_retention")
    return retention.move_to_archive(
        read_table(spark, data_dir, "crypto_transactions"),
        archive_dir=f"{root}/crypto_transactions_archive",
        live_dir=f"{root}/crypto_transactions",
        as_of=D.DEFAULT_AS_OF,
        days=D.RETENTION_DAYS,
    )


def compliance_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "compliance_etl")
    return etl.compliance_etl(
        read_table(spark, data_dir, "compliance_feed"),
        read_table(spark, data_dir, "transactions"),
        table_path=f"{root}/compliance_transactions",
        summary_path=f"{root}/summary",
    )


def sar_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "sar_batch")
    out = sar_plan.SarOutput(
        rejected_dir=f"{root}/rejected",
        records_dir=f"{root}/records",
        documents_dir=f"{root}/documents",
        files_dir=f"{root}/files",
        status_dir=f"{root}/status",
    )
    return sar_plan.sar_batch(
        read_table(spark, data_dir, "alerts"),
        read_table(spark, data_dir, "transactions"),
        read_table(spark, data_dir, "transactions_archive"),
        out,
    )


