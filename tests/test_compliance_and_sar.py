"""Compliance ETL steps and Suspicious Activity Reports on hand-worked cases."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finsentry import schemas
from finsentry.operators import compliance, sar
from finsentry.plans import etl
from finsentry.plans import sar_batch as sar_plan
from tests.helpers import ledger, ts


def _feed(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, schemas.COMPLIANCE_FEED)


def test_cleanse_rounds_then_filters(spark):
    amounts = [-5.0, None, float("nan"), 1000.004, 1000.005, 1000.006, 1500.125, 1000.0]
    raw = _feed(spark, [(i, 1, a, "2024-01-01 00:00:00", "wire") for i, a in enumerate(amounts)])
    feed = compliance.read_compliance_feed(raw)
    cleansed = compliance.cleanse_transactions(feed.withColumn("processed", F.lit(None).cast("boolean")))
    assert sorted(r["amount"] for r in cleansed.collect()) == [1000.0, 1000.0, 1000.0, 1000.01, 1500.12]
    kept = compliance.reportable_transactions(cleansed)
    assert sorted(r["amount"] for r in kept.collect()) == [1000.01, 1500.12]


def test_feed_dates_parse_as_utc_and_bad_text_fails(spark):
    raw = _feed(spark, [(1, 1, 1.0, "2024-01-02 03:04:05"), (2, 1, 1.0, None), (3, 1, 1.0, "")])
    got = {r["transaction_id"]: r["transaction_date"] for r in compliance.read_compliance_feed(raw).collect()}
    assert got == {1: ts("2024-01-02 03:04:05"), 2: None, 3: None}
    bad = _feed(spark, [(4, 1, 1.0, "02/01/2024")])
    with pytest.raises(Exception):
        compliance.read_compliance_feed(bad).collect()


def test_combine_keeps_both_copies(spark):
    raw = _feed(spark, [(7, 1, 20.0, "2024-01-01 00:00:00", "wire", "FR", 3, "web", "memo")])
    live = ledger(spark, [(7, 1, 20.0, "2024-01-01 00:00:00", "FR", 3, False), (8, 1, 5.0, None, "FR", 3, True)])
    combined = compliance.combine_sources(compliance.read_compliance_feed(raw), live).collect()
    assert len(combined) == 2
    ledger_row = [r for r in combined if r["channel"] is None][0]
    assert ledger_row["processed"] is False and ledger_row["memo"] is None
    overlap = compliance.source_overlap(compliance.read_compliance_feed(raw), live).collect()
    assert [(r["transaction_id"], r["feed_copies"], r["ledger_copies"]) for r in overlap] == [(7, 1, 1)]


def test_etl_loads_and_summarizes(spark):
    raw = _feed(
        spark,
        [
            (1, 1, 1000.006, "2024-01-01 00:00:00", "wire"),
            (2, 1, 1500.125, "2024-01-01 00:00:00", "wire"),
            (3, 1, 2000.0, "2024-01-01 00:00:00", None),
        ],
    )
    live = ledger(spark, [(9, 1, 5.0, None, "FR", 3, True)])
    root = tempfile.mkdtemp(prefix="etl-test-")
    summary = etl.compliance_etl(raw, live, f"{root}/table", f"{root}/summary").collect()
    assert [(r["transaction_type"], r["amount_sum"], r["amount_count"]) for r in summary] == [
        ("wire", Decimal("2500.13"), 2)
    ]
    assert spark.read.parquet(f"{root}/table").count() == 3
    again = etl.compliance_etl(raw, live, f"{root}/table", f"{root}/summary").collect()
    assert again == summary
    csv_files = [f for f in os.listdir(f"{root}/summary") if f.endswith(".csv")]
    assert len(csv_files) == 1
    with open(f"{root}/summary/{csv_files[0]}") as fh:
        assert fh.read().splitlines() == ["transaction_type,amount_sum,amount_count", "wire,2500.13,2"]


def test_etl_stops_on_a_bad_date_of_any_row(spark):
    live = ledger(spark, [(9, 1, 5.0, None, "FR", 3, True)])
    root = tempfile.mkdtemp(prefix="etl-bad-date-")
    good = [(1, 1, 1500.0, "2024-01-01 00:00:00", "wire")]
    etl.compliance_etl(_feed(spark, good), live, f"{root}/table", f"{root}/summary")
    # Below the reporting threshold, so the row would never be loaded.
    with pytest.raises(ValueError, match="02/01/2024"):
        etl.compliance_etl(_feed(spark, [*good, (2, 1, 5.0, "02/01/2024", "wire")]), live, f"{root}/table", f"{root}/summary")
    assert spark.read.parquet(f"{root}/table").count() == 1


def _alerts(spark, rows):
    full = [(r + (None,) * 6)[:6] for r in rows]
    return spark.createDataFrame([(a, t, ty, ts(d), n, acc) for a, t, ty, d, n, acc in full], schemas.ALERTS)


def test_validate_and_render(spark):
    alerts = _alerts(
        spark,
        [
            ("a1", 1, "<b>Round & \"x\"</b>", "2024-01-05 00:00:00"),
            ("a2", 99, "New Payee", None),
            ("a3", None, None, None),
            (None, 1, "New Payee", None),
            ("a5", 1, "High Frequency", None, "Ana, Díaz", None),
        ],
    )
    live = ledger(spark, [(1, 42, 1234.5, "2024-01-02 03:04:05", "FR", 3)])
    archive = ledger(spark, [])
    rejected = sorted((r["alert_id"] or "", r["missing"]) for r in sar.validate_alerts(alerts).collect())
    assert rejected == [("", "alert_id"), ("a3", "transaction_id, alert_type")]
    pages = {r["report_id"]: r for r in sar.render_sar(alerts, live, archive).collect()}
    assert set(pages) == {"a1", "a2", "a5"}
    page = pages["a1"]["content"]
    assert "&lt;b&gt;Round &amp; &#34;x&#34;&lt;/b&gt;" in page and "<b>" not in page
    assert "2024-01-02 03:04:05" in page and ">42<" in page and ">1234.50<" in page
    assert pages["a2"]["content"].count("<td></td>") == 3
    records = {r["report_id"]: r for r in sar.sar_records(alerts, live, archive).collect()}
    assert records["a1"]["account_number"] == "42" and records["a1"]["subject_name"] == "UNKNOWN"
    assert records["a2"]["account_number"] == "UNKNOWN"
    assert records["a5"]["subject_name"] == "Ana, Díaz"
    assert records["a1"]["date"] == "2024-02-10 00:00:00"


def _sar_out(root):
    return sar_plan.SarOutput(
        rejected_dir=f"{root}/rejected",
        records_dir=f"{root}/records",
        documents_dir=f"{root}/documents",
        files_dir=f"{root}/files",
        status_dir=f"{root}/status",
    )


def test_sar_batch_writes_one_file_per_report(spark):
    alerts = _alerts(spark, [("a1", 1, "New Payee", None), ("a1b", 1, "New Payee", None), ("a3", None, None, None)])
    live = ledger(spark, [(1, 42, 10.0, "2024-01-02 03:04:05", "FR", 3)])
    root = tempfile.mkdtemp(prefix="sar-test-")
    docs = sar_plan.sar_batch(alerts, live, ledger(spark, []), _sar_out(root)).collect()
    assert sorted(r["file_name"] for r in docs) == ["SAR_a1.html", "SAR_a1b.html"]
    assert sorted(os.listdir(f"{root}/files")) == ["SAR_a1.html", "SAR_a1b.html"]
    status = spark.read.parquet(f"{root}/status").collect()
    assert {r["status"] for r in status} == {"written"}
    empty_root = tempfile.mkdtemp(prefix="sar-empty-")
    none = sar_plan.sar_batch(_alerts(spark, []), live, ledger(spark, []), _sar_out(empty_root)).collect()
    assert none == []
    assert not os.path.exists(f"{empty_root}/files") or os.listdir(f"{empty_root}/files") == []


def test_conform_ledger_defaults_and_duplicates(spark):
    from finsentry.sources.tables import conform_ledger

    raw = spark.createDataFrame(
        [("1", "5", "10.50", "x"), ("1", "5", "oops", "y"), ("2", None, "3", "z")],
        "transaction_id string, account_id string, amount string, extra string",
    )
    conformed, duplicates = conform_ledger(raw)
    rows = sorted(conformed.collect(), key=lambda r: (r["transaction_id"], str(r["amount"])))
    assert [r["processed"] for r in rows] == [False, False, False]
    assert rows[0]["amount"] is None or rows[1]["amount"] is None
    assert [(r["transaction_id"], r["copies"]) for r in duplicates.collect()] == [(1, 2)]
