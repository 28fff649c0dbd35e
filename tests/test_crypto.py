"""Crypto detectors, score and tier on hand-worked cases; components on hard graph shapes."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from finsentry.operators import clusters, crypto, graph
from tests.helpers import pairs, transfers, watchlist

# Watchlist X; A..E and X form a component of 6 addresses, P..T one of 5.
CASES = [
    ("t01", "A", "B", 10, "2024-01-01 10:00:00"),
    ("t02", "A", "B", 20000, "2024-01-01 10:09:59"),
    ("t03", "C", "B", 10, "2024-01-01 10:00:00"),
    ("t04", "C", "D", 10, "2024-01-01 10:10:00"),
    ("t05", "D", "E", 10000, "2024-01-01 11:00:00"),
    ("t06", "E", "X", 10, "2024-01-01 11:00:00"),
    ("t07", "X", "X", 10001, "2024-01-01 11:00:00"),
    ("t08", "P", "Q", 10, "2024-01-01 10:00:00"),
    ("t09", "P", "R", 10, "2024-01-01 10:05:00"),
    ("t10", "R", "S", 10001, "2024-01-01 11:00:00"),
    ("t11", "S", "T", 10, "2024-01-01 11:00:00"),
]

EXPECTED = {
    "t01": (20, "Moderate Risk"),
    "t02": (50, "Moderate Risk"),
    "t03": (20, "Moderate Risk"),
    "t04": (20, "Moderate Risk"),
    "t05": (20, "Moderate Risk"),
    "t06": (70, "High Risk"),
    "t07": (100, "High Risk"),
    "t09": (0, "Moderate Risk"),
    "t10": (30, "Moderate Risk"),
}


def test_scores_and_tiers(spark):
    flags = crypto.detector_flags(transfers(spark, CASES), watchlist(spark, ["X"]))
    scored = crypto.crypto_risk_score(crypto.crypto_flagged(flags))
    got = {r["transaction_id"]: (r["risk_score"], r["alert_type"]) for r in scored.collect()}
    assert got == EXPECTED
    counts = {r["detector"]: r["hits"] for r in crypto.crypto_detection_counts(flags).collect()}
    assert counts == {"high_value": 3, "watchlist": 2, "frequent": 2, "complex": 7, "flagged": 9, "high_risk": 2}


def test_frequent_boundaries_and_nulls(spark):
    rows = [
        ("a", "S", "R", 1, "2024-01-01 10:00:00.000000"),
        ("b", "S", "R", 1, "2024-01-01 10:09:59.999999"),  # just under 10 minutes -> flagged
        ("c", "S", "R", 1, "2024-01-01 10:19:59.999999"),  # exactly 10 minutes after b -> not flagged
        ("d", "S", None, 1, "2024-01-01 10:19:59.999999"),  # tie with c, later id -> flagged
        ("e", None, "R", 1, "2024-01-01 10:20:00.000000"),  # NULL sender never counts
        ("f", "S", "R", 1, None),  # NULL date never counts
    ]
    assert pairs(crypto.crypto_frequent(transfers(spark, rows)), "transaction_id") == [("b",), ("d",)]


def test_watchlist_is_exact(spark):
    rows = [("a", "X", "Y", 1, None), ("b", "x", "Y", 1, None), ("c", "Y", " X", 1, None), ("d", None, None, 1, None)]
    got = pairs(crypto.crypto_watchlist(transfers(spark, rows), watchlist(spark, ["X", "X"])), "transaction_id")
    assert got == [("a",)]


def _components(spark, edges):
    rows = [(f"t{i}", a, b, 1, None) for i, (a, b) in enumerate(edges)]
    df = transfers(spark, rows) if rows else transfers(spark, [])
    return {r["address"]: (r["component"], r["size"]) for r in graph.address_components(df).collect()}


def _union_find(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None:
            continue
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(m), len(m)) for m in groups.values() for v in m}


def test_components_of_hard_shapes(spark):
    chain = [(f"c{i:05d}", f"c{i + 1:05d}") for i in range(9999)]
    random.Random(1).shuffle(chain)
    star = [("hub", f"s{i:03d}") for i in range(200)]
    cycle = [(f"y{i}", f"y{(i + 1) % 7}") for i in range(7)]
    loop = [("lonely", "lonely")]
    edges = chain + star + cycle + loop + [("n1", None)]
    got = _components(spark, edges)
    assert got == _union_find(edges)
    assert got["c09999"] == ("c00000", 10000)
    assert got["lonely"] == ("lonely", 1)
    assert "n1" not in got
    assert _components(spark, []) == {}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60))
def test_components_match_union_find(spark, raw):
    edges = [(f"a{a:02d}", f"a{b:02d}") for a, b in raw]
    assert _components(spark, edges) == _union_find(edges)


def test_cluster_views(spark):
    df = transfers(spark, CASES)
    comps = graph.address_components(df)
    summary = {r["component"]: r for r in clusters.component_summary(df, comps).collect()}
    assert summary["A"]["addresses"] == 6 and summary["A"]["transfers"] == 7
    assert summary["P"]["addresses"] == 5 and summary["P"]["transfers"] == 4
    top = clusters.top_components(clusters.component_summary(df, comps)).collect()
    assert [(r["rank"], r["component"]) for r in top] == [(1, "A"), (2, "P")]
    watched = clusters.watchlist_clusters(comps, watchlist(spark, ["X", "nowhere"]))
    assert sorted(r["address"] for r in watched.collect()) == ["A", "B", "C", "D", "E", "X"]
    exposure = {r["address"]: r for r in clusters.watchlist_exposure(df, watchlist(spark, ["X", "nowhere"])).collect()}
    assert exposure["X"]["transfers_out"] == 1 and exposure["X"]["transfers_in"] == 2
    assert exposure["X"]["counterparties"] == 1
    assert exposure["nowhere"]["transfers_in"] == 0 and exposure["nowhere"]["first_at"] is None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["S", "T", None]), st.one_of(st.none(), st.integers(0, 3_600_000_000))),
        min_size=1,
        max_size=40,
    )
)
def test_frequent_matches_brute_force(spark, raw):
    import datetime as dt

    start = dt.datetime(2024, 1, 1, 9, 50, 0)
    rows = []
    for i, (sender, micros) in enumerate(raw):
        when = None if micros is None else (start + dt.timedelta(microseconds=micros % 1_800_000_000)).strftime("%Y-%m-%d %H:%M:%S.%f")
        rows.append((f"t{i:03d}", sender, "R", 1, when))
    got = pairs(crypto.crypto_frequent(transfers(spark, rows)), "transaction_id")
    expected = set()
    by_sender = {}
    for tid, sender, _, _, when in rows:
        if sender is not None and when is not None:
            by_sender.setdefault(sender, []).append((when, tid))
    for group in by_sender.values():
        group.sort()
        for (w0, _), (w1, t1) in zip(group, group[1:]):
            gap = dt.datetime.strptime(w1, "%Y-%m-%d %H:%M:%S.%f") - dt.datetime.strptime(w0, "%Y-%m-%d %H:%M:%S.%f")
            if gap < dt.timedelta(minutes=10):
                expected.add(t1)
    assert got == sorted((t,) for t in expected)
