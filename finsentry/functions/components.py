"""Connected components of an undirected graph given as edges.

Alternating large-star / small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) need O(log n) rounds even on
long chains, where label propagation would need one round per hop.  A round is
a few aggregations and equi-joins on a vertex, so a hub is split by adaptive
skew-join handling instead of landing in one task.  Each round's edges are
checkpointed to the session's checkpoint folder to keep the plan short.

Every round shuffles the edges several times, so text vertices are numbered in
their order first and the rounds carry numbers alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry.functions.rounds import store_round
from finsentry.session import checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a vertex to the smallest member of the vertex's neighbourhood."""
    both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Duplicates are left for the small-star step's distinct; they change no minimum.
    return both.filter(F.col("v") > F.col("u")).join(mins, "u").select(F.col("m").alias("lo"), F.col("v").alias("hi"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    mins = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = edges.join(mins, "hi")
    neighbours = joined.filter(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    centres = mins.select(F.col("m").alias("lo"), F.col("hi"))
    return neighbours.unionByName(centres).distinct()


def _fingerprint() -> tuple[Column, Column]:
    """Row count and order-free hash sum of a round's edges; one aggregation without a shuffle of rows."""
    return F.count(F.lit(1)), F.sum(F.xxhash64("lo", "hi").cast("decimal(20,0)"))


def _numbers(edges: DataFrame) -> DataFrame:
    """(name, number) of every vertex of ``edges``; a smaller name has a smaller number."""
    names = edges.select(F.explode(F.array("lo", "hi")).alias("name")).distinct()
    return store_round(names.sort("name").select("name", F.monotonically_increasing_id().alias("number")))[0]


def _translate(rows: DataFrame, numbers: DataFrame, source: str, target: str) -> DataFrame:
    """``rows`` with ``lo`` and ``hi`` looked up in the column ``source`` of ``numbers`` and replaced by ``target``."""
    for end in ("hi", "lo"):
        other = "lo" if end == "hi" else "hi"
        rows = rows.join(numbers.select(F.col(source).alias(end), F.col(target).alias("_found")), end).select(other, F.col("_found").alias(end))
    return rows.select("lo", "hi")


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Every vertex of ``edges`` but the smallest of its component, with that smallest one.

    ``edges`` has two columns of one orderable type; self-loops, repeats, either
    direction and rows with a null end are fine.  Returns (vertex, component).
    A round that changes no edge ends the search; raises when none does within
    ``max_rounds``.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    ordered = edges.filter(a != b).select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).distinct()
    numbers = None
    if isinstance(ordered.schema["lo"].dataType, T.StringType):
        ordered, _ = store_round(ordered)
        numbers = _numbers(ordered)
        ordered = _translate(ordered, numbers, "name", "number")
    current, seen = store_round(ordered, *_fingerprint())
    for _ in range(max_rounds if seen[0] else 0):
        current, now = store_round(_small_star(_large_star(current)), *_fingerprint())
        if now == seen:
            break
        seen = now
    else:
        if seen[0]:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    if numbers is not None:
        current = _translate(current, numbers, "number", "name")
    return current.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
