"""Physical plans: pruned scans, no Python in the rule plans, no window over a whole account or table."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from finsentry.jobs import bank, compliance, crypto
from finsentry.operators import bank_rules
from tests.helpers import ledger


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return df._jdf.queryExecution().explainString(jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _only_short_windows(plan: str) -> bool:
    """Whether every window runs within a span of time, never over a whole account, sender or table."""
    return all("_span" in line for line in plan.splitlines() if re.search(r"\bWindow\b", line))


def _scans(plan: str) -> int:
    return plan.split("Initial Plan")[0].count("FileScan")


def test_bank_rules_plan(spark, sf001):
    df = bank.generate_alerts(spark, sf001)
    plan = _plan(df)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert _only_short_windows(plan)
    assert _scans(plan) == 3 and "SortAggregate" not in plan
    assert _scans(_plan(bank.rule_tuning(spark, sf001))) == 3
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", _formatted(df)):
        assert "transaction_type" not in schema and "processed" not in schema


def test_pending_filter_reaches_the_scan(spark, sf001):
    text = _formatted(bank.pending_transactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(processed), Not(EqualTo(processed,true))]" in text


def test_crypto_plans_stay_in_the_jvm(spark, sf001):
    for df in (crypto.crypto_frequent(spark, sf001), crypto.crypto_watchlist(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and _only_short_windows(plan)
    for df in (crypto.crypto_frequent(spark, sf001), bank.rapid_succession(spark, sf001)):
        plan = _plan(df)
        assert _scans(plan) == 1 and "SortAggregate" not in plan and "Join" not in plan
    assert "Python" not in _plan(compliance.reportable_transactions(spark, sf001))


def test_hot_account_is_spread_over_tasks(spark):
    # One account holds a third of the rows; the rules must not give it a single task.
    hot = [(i, 1, 10.0, f"2024-01-{1 + i % 28:02d} {i % 24:02d}:{i % 60:02d}:{(i * 7) % 60:02d}", "FR", i % 50) for i in range(3000)]
    rest = [(10_000 + i, 2 + i % 400, 10.0, f"2024-01-{1 + i % 28:02d} 10:00:00", "FR", i) for i in range(6000)]
    df = ledger(spark, hot + rest).repartition(8)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        flags = bank_rules.rule_flags(df)
        per_task = flags.filter(F.col("account_id") == 1).groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) > 1
        assert flags.count() == 9000
    finally:
        spark.conf.set(key, before)
