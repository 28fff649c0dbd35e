"""Suspicious Activity Report batch: one HTML page per valid stored alert, each written as a file.

Rejected alerts are listed with their missing fields; pages are rendered in
the JVM as one projection, stored as a document table, and written as files
by the executors, each file's outcome recorded in a status table.  A rerun
rewrites every report.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from finsentry import defaults as D
from finsentry.operators import sar
from finsentry.sources.sinks import write_files


@dataclass(frozen=True)
class SarOutput:
    rejected_dir: str
    records_dir: str
    documents_dir: str
    files_dir: str
    status_dir: str


def write_sar_documents(documents: DataFrame, files_dir: str, status_dir: str) -> DataFrame:
    """Write one file per report from the executors and store each file's status; returns the statuses."""
    write_files(documents, files_dir).write.mode("overwrite").parquet(status_dir)
    return documents.sparkSession.read.parquet(status_dir)


def sar_batch(
    alerts: DataFrame,
    live: DataFrame,
    archive: DataFrame,
    out: SarOutput,
    as_of: _dt.datetime = D.DEFAULT_AS_OF,
    default: str = D.UNKNOWN_SUBJECT,
    template: str = sar.SAR_TEMPLATE,
) -> DataFrame:
    """Write rejected alerts, the document table, the files and their status; return the documents."""
    spark = alerts.sparkSession
    sar.validate_alerts(alerts).write.mode("overwrite").parquet(out.rejected_dir)
    sar.sar_records(alerts, live, archive, as_of, default).write.mode("overwrite").parquet(out.records_dir)
    docs = sar.render_sar(alerts, live, archive, template)
    docs.write.mode("overwrite").parquet(out.documents_dir)
    written = spark.read.parquet(out.documents_dir)
    write_sar_documents(written, out.files_dir, out.status_dir)
    return written
