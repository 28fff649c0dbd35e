"""Suspicious Activity Reports: validate stored alerts, fill them from the ledgers, render pages."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.functions.text import html_escape, names_of_nulls
from finsentry.functions.time import utc_string, utc_text
from finsentry.operators.ledger import ledger_history

REQUIRED_FIELDS = ("transaction_id", "alert_id", "alert_type")

# The report page; {{ name }} marks a value that is filled in, HTML-escaped.
SAR_TEMPLATE = """<!DOCTYPE html>
<html lang="en">
<meta charset="utf-8">
<title>Alert report {{ transaction_id }}</title>
<style>
main { max-width: 44rem; margin: 2rem auto; font: 1rem/1.5 serif; color: #222; }
.reason { border-left: 0.3rem solid #a33; padding: 0.2rem 1rem; background: #f7f3f2; }
table { width: 100%; border-collapse: collapse; }
td, th { border-bottom: 1px solid #ccc; padding: 0.4rem; text-align: left; font-weight: normal; }
td { font-family: monospace; text-align: right; }
</style>
<main>
<p class="reason"><strong>{{ alert_type }}</strong><br>{{ description }}</p>
<table>
<tr><th scope="row">Ledger entry</th><td>{{ transaction_id }}</td></tr>
<tr><th scope="row">Charged account</th><td>{{ account_id }}</td></tr>
<tr><th scope="row">Sum in US dollars</th><td>{{ amount }}</td></tr>
<tr><th scope="row">Booked at (UTC)</th><td>{{ transaction_date }}</td></tr>
</table>
</main>
</html>
"""

_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}")


def valid_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts with transaction_id, alert_id and alert_type all present."""
    cond = None
    for c in REQUIRED_FIELDS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return alerts.filter(cond)


def validate_alerts(alerts: DataFrame) -> DataFrame:
    """Rejected alerts: alert_id and the names of the missing required fields."""
    missing = names_of_nulls(REQUIRED_FIELDS)
    return alerts.select("alert_id", missing.alias("missing")).filter(F.col("missing") != "")


def _enriched(alerts: DataFrame, live: DataFrame, archive: DataFrame) -> DataFrame:
    """Valid alerts with the ledger date, account and amount of their transaction (NULL when unknown).

    Only ledger rows whose id some alert names take part in the history
    aggregation: the ledgers are semi-joined with the alert ids first.
    """
    valid = valid_alerts(alerts)
    ids = valid.select("transaction_id").distinct()
    history = ledger_history(
        live.join(ids, "transaction_id", "left_semi"), archive.join(ids, "transaction_id", "left_semi")
    ).select("transaction_id", "transaction_date", "account_id", "amount")
    return valid.join(history, "transaction_id", "left")


def enrich_alerts(alerts: DataFrame, live: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per valid alert with the transaction date, account and amount the report prints."""
    return _enriched(alerts, live, archive).select(
        "alert_id", "transaction_id", "alert_type", "transaction_date", "account_id", "amount"
    )


def _record_columns(as_of: _dt.datetime, default: str) -> list[Column]:
    return [
        F.col("alert_id").alias("report_id"),
        F.lit(utc_string(as_of)).alias("date"),
        F.coalesce(F.col("subject_name"), F.lit(default)).alias("subject_name"),
        F.coalesce(F.col("account_number"), F.col("account_id").cast("string"), F.lit(default)).alias(
            "account_number"
        ),
        F.col("transaction_id"),
        F.col("alert_type").alias("activity_description"),
        F.lit(D.SAR_COMMENTS).alias("comments"),
    ]


def sar_records(
    alerts: DataFrame,
    live: DataFrame,
    archive: DataFrame,
    as_of: _dt.datetime = D.DEFAULT_AS_OF,
    default: str = D.UNKNOWN_SUBJECT,
) -> DataFrame:
    """The seven fields of a report record per valid alert; no identity is ever invented."""
    return _enriched(alerts, live, archive).select(*_record_columns(as_of, default))


def render_template(template: str, values: dict[str, Column]) -> Column:
    """Fill ``{{ name }}`` placeholders with HTML-escaped columns; unknown names render empty.

    The template is split once on the driver; each row is a single ``concat``
    of literal pieces and escaped values, evaluated inside the JVM.
    """
    parts: list[Column] = []
    pos = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos : match.start()]))
        value = values.get(match.group(1))
        parts.append(html_escape(value) if value is not None else F.lit(""))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def page_values(description: Column | None = None) -> dict[str, Column]:
    """The six values a report page prints, from an enriched alert row."""
    return {
        "transaction_id": F.col("transaction_id"),
        "transaction_date": utc_text(F.col("transaction_date")),
        "account_id": F.col("account_id"),
        "amount": F.col("amount").cast("decimal(18,2)"),
        "alert_type": F.col("alert_type"),
        "description": description if description is not None else F.lit(D.SAR_COMMENTS),
    }


def render_sar(
    alerts: DataFrame,
    live: DataFrame,
    archive: DataFrame,
    template: str = SAR_TEMPLATE,
) -> DataFrame:
    """One page per valid alert: report_id, file_name, transaction_id, alert_type, content."""
    enriched = _enriched(alerts, live, archive)
    return enriched.select(
        F.col("alert_id").alias("report_id"),
        F.concat(F.lit("SAR_"), F.col("alert_id"), F.lit(".html")).alias("file_name"),
        "transaction_id",
        "alert_type",
        render_template(template, page_values()).alias("content"),
    )
