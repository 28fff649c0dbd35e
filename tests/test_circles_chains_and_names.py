"""Circular flows, layering chains, cluster updates and subject names.  All rows and names are made up."""

from __future__ import annotations

import random
import tempfile

from finsentry.functions import components
from finsentry.functions.components import connected_components
from finsentry.functions.strong_components import _lowest_ends
from finsentry.jobs import ledger as ledger_jobs
from finsentry.operators.circles import circular_flow_groups
from finsentry.operators.graph import address_components
from finsentry.operators.layering import layering_chains
from finsentry.operators.names import plain_name, subject_links
from finsentry.plans import cluster_updates
from finsentry.sources.tables import read_table
from tests.helpers import pairs, transfers


def _reached(graph, start):
    seen, todo = {start}, [start]
    while todo:
        for w in graph.get(todo.pop(), ()):
            if w not in seen:
                seen.add(w)
                todo.append(w)
    return seen


def _circles(rows):
    """(address, circle, size, sent, received) by searching from every address."""
    real = [(a, b, v) for a, b, v in rows if a is not None and b is not None and a != b and v is not None and v > 0]
    graph = {}
    for a, b, _ in real:
        graph.setdefault(a, set()).add(b)
    reach = {x: _reached(graph, x) for a, b, _ in real for x in (a, b)}
    circle = {x: {y for y in reach[x] if x in reach[y]} for x in reach}
    return sorted(
        (x, min(c), len(c), sum(v for a, b, v in real if a == x and b in c), sum(v for a, b, v in real if b == x and a in c))
        for x, c in circle.items()
    )


def _found(df):
    return sorted(tuple(r) for r in df.collect())


def test_circles_equal_a_search_from_every_address(spark):
    draw = random.Random(4)
    rows = [("A", "B", 1), ("B", "C", 2), ("C", "A", 3), ("A", "D", 4), ("D", "D", 5), (None, "A", 1), ("D", "A", 0), ("D", "B", None)]
    rows += [(f"L{k}", f"L{k + 1}", 1) for k in range(40)]  # a chain without a way back
    rows += [(f"R{k:02d}", f"R{(k + 1) % 30:02d}", 1) for k in range(30)] + [("R03", "L0", 1), ("L20", "R07", 1)]  # a ring with a long detour
    rows += [("P", "Q", 1), ("Q", "P", 1), ("P", "S", 1), ("S", "P", 1)]
    for g in range(12):
        rows += [(f"g{g}-{draw.randrange(14)}", f"g{g}-{draw.randrange(14)}", draw.randrange(1, 5)) for _ in range(10 + 2 * g)]
    table = transfers(spark, [(str(k), a, b, v, "2024-01-01 10:00:00") for k, (a, b, v) in enumerate(rows)])
    assert _found(circular_flow_groups(table)) == _circles(rows)
    assert circular_flow_groups(table.limit(0)).count() == 0


def test_large_groups_are_split_until_a_task_can_hold_them(spark):
    draw = random.Random(5)
    rows = [(f"R{k}", f"R{(k + 1) % 9}", 1) for k in range(9)] + [("R3", "S0", 2)]
    rows += [(f"S{draw.randrange(16)}", f"S{draw.randrange(16)}", 1) for _ in range(24)]
    table = transfers(spark, [(str(k), a, b, v, None) for k, (a, b, v) in enumerate(rows)])
    assert _found(circular_flow_groups(table, edges_per_task=15)) == _circles(rows)


def _planned_bytes(df):
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def test_planned_sizes_do_not_multiply_over_rounds(spark):
    path = spark.range(60).selectExpr("id AS src", "id + 1 AS dst")
    assert _planned_bytes(connected_components(path)) < 1_000_000
    ring = path.selectExpr("src", "dst % 60 AS dst")
    lowest = _lowest_ends(ring)
    assert _planned_bytes(lowest) < 1_000_000
    assert {tuple(r) for r in lowest.collect()} == {(k, 0, 0) for k in range(60)}


def test_circles_of_the_odd_tables(spark, odd):
    table = read_table(spark, odd, "crypto_transactions")
    rows = [tuple(r) for r in table.select("from_address", "to_address", "value_usd").collect()]
    assert _found(circular_flow_groups(table)) == _circles(rows)


def test_layering_follows_the_best_continuation(spark):
    rows = [
        ("a", "A", "B", 100, "2024-01-01 10:00:00"),
        ("b", "B", "C", 90, "2024-01-02 10:00:00"),  # both bounds just met
        ("b1", "B", "D", "89.99999999", "2024-01-01 11:00:00"),
        ("b2", "B", "D", 95, "2024-01-01 10:00:00"),  # not later
        ("b3", "B", "D", 95, "2024-01-02 10:00:00.000001"),  # too late
        ("c2", "C", "E", 85, "2024-01-02 12:00:00"),
        ("c1", "C", "F", 85, "2024-01-02 12:00:00"),
        ("x", "X", "C", 86, "2024-01-02 11:00:00"),  # joins the same continuation
        *[(f"n{k:02d}", f"N{k}", f"N{k + 1}", 50, f"2024-01-05 10:00:{k:02d}") for k in range(21)],
    ]
    got = pairs(layering_chains(transfers(spark, rows)), "first_id", "last_id", "from_address", "to_address", "transfers")
    assert got == [("a", "c1", "A", "F", 3), ("n00", "n20", "N0", "N21", 21), ("x", "c1", "X", "F", 2)]
    assert layering_chains(transfers(spark, rows[:1])).count() == 0


def test_cluster_changes_by_hand(spark):
    root = tempfile.mkdtemp(prefix="clusters-")
    cluster_updates.start_clusters(transfers(spark, [("1", "A", "B", 1, None), ("2", "C", "D", 1, None), ("3", "X", "Y", 1, None)]), root)
    cluster_updates.fold_in(transfers(spark, [("4", "B", "C", 1, None), ("5", "P", "P", 1, None)]), root)
    cluster_updates.fold_in(transfers(spark, [("6", "D", "E", 1, None), ("7", "X", "Y", 1, None)]), root)
    assert _found(cluster_updates.changed_clusters(cluster_updates.read_clusters(spark, root))) == [("A", 5, 2, 1), ("P", 1, 0, 1)]


def _apart_by_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_names_by_hand(spark):
    names = ["  KALO  Mirvën ", "Mirven, Kalo", "Kalo Mirver", "Kalo Morvan", "Kalo Mirven", "Kalo Mirven", "A", "12-3", "", None, "x, y, z"]
    alerts = spark.createDataFrame([(n,) for n in names], "subject_name string")
    got = {r[0]: (r[1], r[2]) for r in subject_links(alerts).collect()}
    same = ["  KALO  Mirvën ", "Kalo Mirven", "Kalo Mirver", "Mirven, Kalo"]
    assert got == {
        **{n: (2 if n == "Kalo Mirven" else 1, [m for m in same if m != n]) for n in same},
        "Kalo Morvan": (1, []),
        "A": (1, []),
        "x, y, z": (1, []),
    }


def _matches(stored):
    plain = {n: plain_name(n) for n in stored if n and any(c.isalpha() for c in n)}
    return sorted((n, sorted(m for m in plain if m != n and _apart_by_one(plain[n], plain[m]))) for n in plain)


def test_names_equal_a_comparison_of_all_pairs(spark, odd):
    draw = random.Random(3)
    short = {"".join(draw.choice("abÁ ,") for _ in range(draw.randrange(1, 6))) for _ in range(120)}
    found = subject_links(spark.createDataFrame([(n,) for n in short], "subject_name string"))
    assert sorted((r[0], r[2]) for r in found.collect()) == _matches(short)
    stored = [r[0] for r in read_table(spark, odd, "alerts").select("subject_name").distinct().collect()]
    assert sorted((r[0], r[2]) for r in ledger_jobs.subject_links(spark, odd).collect()) == _matches(stored)


def test_rounds_over_text_vertices_carry_numbers(spark, monkeypatch):
    carried = set()
    step = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda edges: carried.update(t for _, t in edges.dtypes) or step(edges))
    edges = spark.createDataFrame([("b", "é"), ("é", "B"), ("c", "d"), ("d", "c"), ("e", "e"), (None, "f"), ("10", "9")], "a string, b string")
    found = connected_components(edges)
    assert {tuple(r) for r in found.collect()} == {("b", "B"), ("é", "B"), ("d", "c"), ("9", "10")}
    assert carried == {"bigint"}
