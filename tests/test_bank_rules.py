"""Bank rules on hand-worked edge cases, and their algebraic properties."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finsentry.operators import bank_reports, bank_rules
from tests.helpers import ledger, pairs

# id, account, amount, time, country, payee; rules hit with a daily limit of 2 and Large Amount on.
EDGE_ROWS = [
    (1, 1, 50.25, "2024-01-01 10:00:00.900", "France", 7),
    (2, 1, 1000.50, "2024-01-01 10:00:59.000", "Iran", 7),
    (3, 1, 10000.00, "2024-01-01 10:01:59.900", "iran", 8),
    (4, 2, 10000.01, "2024-01-01 23:59:30.900", "France", 7),
    (5, 2, 0.99, "2024-01-02 00:00:30.100", None, None),
    (6, 3, -2000.00, "2024-01-03 09:00:00.000", "Syria", 9),
    (7, 3, None, "2024-01-03 09:00:00.000", "France", 9),
    (8, None, 12.00, None, "France", 5),
]

EXPECTED = {
    1: {"High Frequency"},
    2: {"High-Risk Country", "Round Amount", "Rapid Succession", "High Frequency"},
    3: {"Round Amount", "New Payee", "High Frequency"},
    4: {"Round Amount", "Large Amount", "New Payee"},
    5: {"Round Amount"},
    6: {"High-Risk Country", "Round Amount"},
    7: {"Rapid Succession"},
    8: set(),
}


def _hits(df):
    out = defaultdict(set)
    for r in df.collect():
        out[r["transaction_id"]].add(r["alert_type"])
    return out


def test_edge_cases(spark):
    df = ledger(spark, EDGE_ROWS)
    got = _hits(bank_rules.generate_alerts(df, daily_limit=2, large_amount=10000))
    for tid, labels in EXPECTED.items():
        assert got.get(tid, set()) == labels, tid


def test_validation_reports_without_filtering(spark):
    df = ledger(spark, EDGE_ROWS)
    issues = pairs(bank_rules.validate_transactions(bank_rules.pending_transactions(df)), "transaction_id", "issue")
    assert issues == [(6, "non_positive_amount"), (7, "missing_data"), (8, "missing_data")]


def test_exact_round_keeps_cents(spark):
    df = ledger(spark, EDGE_ROWS)
    assert pairs(bank_rules.round_amount(df, exact=True), "transaction_id") == [(3,), (6,)]


def test_union_equals_single_rules_and_ignores_partitioning(spark, sf001):
    from finsentry.jobs import bank

    live = bank._ledger(spark, sf001)
    union = (
        bank_rules.high_risk_country(live)
        .unionByName(bank_rules.rapid_succession(live))
        .unionByName(bank_rules.round_amount(live))
        .unionByName(bank_rules.high_frequency(live))
        .unionByName(bank_rules.new_payee(live))
    )
    expected = pairs(union, "transaction_id", "alert_type")
    assert pairs(bank_rules.generate_alerts(live), "transaction_id", "alert_type") == expected
    shuffled = live.repartition(13, F.rand(seed=7))
    assert pairs(bank_rules.generate_alerts(shuffled), "transaction_id", "alert_type") == expected


def test_rapid_succession_across_bucket_edges(spark):
    # Gaps straddling minute boundaries, equal times and a long quiet gap within one account.
    rows = [
        (1, 5, 1.0, "2024-01-01 10:00:59.999", "X", 1),
        (2, 5, 1.0, "2024-01-01 10:01:58.000", "X", 2),  # 59 s after 10:00:59 -> flagged
        (3, 5, 1.0, "2024-01-01 10:02:58.000", "X", 3),  # 60 s -> not flagged
        (4, 5, 1.0, "2024-01-01 10:02:58.000", "X", 4),  # equal time, higher id -> flagged
        (5, 5, 1.0, "2024-01-01 12:00:00.000", "X", 5),  # long gap -> not flagged
        (6, 5, 1.0, "2024-01-01 12:00:00.500", "X", 6),  # same second -> flagged
        (7, 6, 1.0, "2024-01-01 12:00:00.600", "X", 7),  # other account -> not flagged
    ]
    got = pairs(bank_rules.rapid_succession(ledger(spark, rows)), "transaction_id")
    assert got == [(2,), (4,), (6,)]


def test_reports_agree_with_rules(spark, sf001):
    from finsentry.jobs import bank

    live = bank._ledger(spark, sf001)
    counts = {r["alert_type"]: r["hits"] for r in bank_reports.detection_counts(live).collect()}
    assert len(counts) == 6
    profile = bank_reports.account_alert_profile(live).agg(
        *[F.sum(c).alias(c) for c in bank_rules.RULE_COLUMNS.values()], F.sum("n_transactions").alias("n")
    ).first()
    for label, column in bank_rules.RULE_COLUMNS.items():
        assert profile[column] == counts[label]
    assert profile["n"] == live.count()
    hf_days = bank_rules.high_frequency_days(live).agg(F.sum("n_transactions")).first()[0]
    assert hf_days == counts["High Frequency"]


def test_approximations_within_bounds(spark, sf001):
    from finsentry.jobs import bank

    live = bank._ledger(spark, sf001)
    exact = {
        r["account_id"]: r["n"]
        for r in live.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count_distinct("payee_id").alias("n"))
        .collect()
    }
    for r in bank_reports.approx_distinct_payees(live).collect():
        e = exact[r["account_id"]]
        assert abs(r["approx_payees"] - e) <= 0.1 * e
    q = bank_reports.amount_quantiles_by_type(live).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)


def test_structuring_and_dormancy(spark):
    rows = [
        (1, 1, 9500.00, "2024-01-05 09:00:00", "FR", 1),
        (2, 1, 9100.00, "2024-01-05 15:00:00", "FR", 2),
        (3, 1, 10000.00, "2024-01-05 16:00:00", "FR", 3),  # at the limit: not "just under"
        (4, 2, 9999.99, "2024-01-05 09:00:00", "FR", 1),  # only one near-limit amount
        (5, 2, 50.00, "2024-01-05 10:00:00", "FR", 1),
        (6, 1, 10.00, "2024-02-20 10:00:00", "FR", 1),  # 46 days after the last active day
        (7, 2, 10.00, "2024-02-04 10:00:00", "FR", 1),  # exactly 30 days: not dormant
    ]
    df = ledger(spark, rows)
    got = [(r["account_id"], str(r["day"]), r["n_near_limit"], str(r["near_limit_total"]))
           for r in bank_reports.structuring_days(df).collect()]
    assert got == [(1, "2024-01-05", 2, "18600.00")]
    dormant = [(r["account_id"], str(r["day"]), r["gap_days"]) for r in bank_reports.dormant_reactivation(df).collect()]
    assert dormant == [(1, "2024-02-20", 46)]


def _brute_force(rows, limit):
    """Rule hits computed row by row in Python (rows: id, account, amount, time, country, payee)."""
    import datetime as dt
    import math
    from collections import Counter

    def when(text):
        return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")

    hits = set()
    parsed = [(r[0], r[1], r[2], when(r[3]), r[4], r[5]) for r in rows]
    for tid, _, amount, _, country, _ in parsed:
        if country in ("Iran", "Syria"):
            hits.add((tid, "High-Risk Country"))
        if amount is not None and int(amount) % 1000 == 0:
            hits.add((tid, "Round Amount"))
    by_account = {}
    for r in parsed:
        by_account.setdefault(r[1], []).append(r)
    for group in by_account.values():
        group.sort(key=lambda r: (r[3] is not None, r[3] or dt.datetime.min, r[0]))
        for prev, cur in zip(group, group[1:]):
            if prev[3] is not None and cur[3] is not None:
                utc = dt.timezone.utc
                gap = math.floor(cur[3].replace(tzinfo=utc).timestamp()) - math.floor(prev[3].replace(tzinfo=utc).timestamp())
                if gap < 60:
                    hits.add((cur[0], "Rapid Succession"))
    days = Counter((r[1], None if r[3] is None else r[3].date()) for r in parsed)
    pairs_seen = Counter((r[1], r[5]) for r in parsed if r[1] is not None and r[5] is not None)
    for tid, acct, _, ts, _, payee in parsed:
        if days[(acct, None if ts is None else ts.date())] > limit:
            hits.add((tid, "High Frequency"))
        if acct is not None and payee is not None and pairs_seen[(acct, payee)] == 1:
            hits.add((tid, "New Payee"))
    return sorted(hits)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from([1, 2, None]),
            st.one_of(st.none(), st.sampled_from([0.99, 999.99, 1000.5, 2000.0, -3000.0, 12.5])),
            st.one_of(st.none(), st.integers(0, 2 * 86400 * 1000)),
            st.sampled_from(["Iran", "iran", "Syria", "France", None]),
            st.one_of(st.none(), st.integers(1, 4)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_rules_match_brute_force(spark, raw):
    import datetime as dt

    start = dt.datetime(2024, 1, 1, 23, 58, 0)
    rows = []
    for i, (acct, amount, millis, country, payee) in enumerate(raw):
        # Times cluster around a midnight and minute edges, with millisecond fractions and exact ties.
        when = None if millis is None else (start + dt.timedelta(milliseconds=millis % 240_000)).strftime("%Y-%m-%d %H:%M:%S.%f")
        rows.append((i, acct, amount, when, country, payee))
    df = ledger(spark, rows)
    got = pairs(
        bank_rules.generate_alerts(df, countries=("Iran", "Syria"), daily_limit=2), "transaction_id", "alert_type"
    )
    assert got == _brute_force(rows, 2)
