"""Ledger history over live and archive rows, on the odd tables with repeated and conflicting copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from finsentry.jobs import ledger as ledger_jobs
from finsentry.operators import ledger
from finsentry.sources.tables import read_table
from tests.helpers import ledger as build_ledger

COLS = list(ledger.LEDGER_COLUMNS)


def test_history_prefers_live_and_keeps_archive_copies(spark, odd):
    live = read_table(spark, odd, "transactions")
    archive = read_table(spark, odd, "transactions_archive")
    history = ledger.ledger_history(live, archive)
    ids = live.select("transaction_id").unionByName(archive.select("transaction_id")).distinct()
    assert history.count() == ids.count() == history.select("transaction_id").distinct().count()
    live_rows = history.filter(F.col("source") == "live").select(*COLS)
    assert live_rows.exceptAll(live.select(*COLS)).count() == 0
    assert live_rows.count() == live.count()
    archived = history.filter(F.col("source") == "archive").select(*COLS)
    assert archived.exceptAll(archive.select(*COLS)).count() == 0
    assert archived.join(live, "transaction_id", "left_semi").count() == 0


def test_history_choice_is_stable_under_repartitioning(spark, odd):
    live = read_table(spark, odd, "transactions")
    archive = read_table(spark, odd, "transactions_archive")
    a = ledger.ledger_history(live, archive)
    b = ledger.ledger_history(live.repartition(7), archive.repartition(5, "amount"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_enrich_never_multiplies_alerts(spark, odd):
    enriched = ledger_jobs.enrich_alerts(spark, odd)
    alerts = read_table(spark, odd, "alerts")
    valid = alerts.filter(
        F.col("transaction_id").isNotNull() & F.col("alert_id").isNotNull() & F.col("alert_type").isNotNull()
    )
    assert enriched.count() == valid.count()


def test_duplicate_keys_count_versions(spark):
    live = build_ledger(spark, [(1, 1, 5.0, "2024-01-01 00:00:00", "FR", 2, True), (2, 1, 5.0, None, "FR", 2, True)])
    archive = build_ledger(
        spark,
        [
            (1, 1, 5.0, "2024-01-01 00:00:00", "FR", 2, True),
            (1, 1, 5.0, "2024-01-01 00:00:00", "FR", 2, False),
            (3, None, None, None, None, None, None),
            (3, None, None, None, None, None, None),
        ],
    )
    got = sorted(tuple(r) for r in ledger.ledger_duplicate_keys(live, archive).collect())
    assert got == [(1, 1, 2, 2), (3, 0, 2, 1)]
