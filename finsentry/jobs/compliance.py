"""Compliance ETL steps over the export file ``compliance_feed`` and the live ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finsentry.operators import compliance
from finsentry.sources.tables import read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.read_compliance_feed(read_table(spark, data_dir, "compliance_feed"))


def _combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.combine_sources(_feed(spark, data_dir), read_table(spark, data_dir, "transactions"))


def read_compliance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir)


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return _combined(spark, data_dir)


def cleanse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.cleanse_transactions(_combined(spark, data_dir))


def reportable_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.reportable_transactions(compliance.cleanse_transactions(_combined(spark, data_dir)))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return compliance.source_overlap(_feed(spark, data_dir), read_table(spark, data_dir, "transactions"))
