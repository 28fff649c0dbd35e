"""Strongly connected components of a directed graph given as edges of whole numbers.

Each round finds for every vertex the lowest one that leads to it and the lowest one
that it leads to.  Where they are the same, they name the vertex's component.  Vertices
that differ in either cannot share a component, so the edges between them go and the
rest fall into independent groups (after Blelloch et al., "Parallelism in Randomized
Incremental Algorithms", SPAA 2016).  Edges into dead ends lie on no cycle and are trimmed
off first.  A group of few edges is finished by one task in memory; larger ones are split
further.  Vertex numbers should be in random order, which keeps the number of rounds small.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.rounds import store_round
from finsentry.session import checkpoint_dir

EDGES_PER_TASK = 100_000  # groups up to this size are held in memory by the task that finishes them


def components_in_memory(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """(vertex, component) of every vertex, by two depth-first searches without recursion."""
    forth: dict[int, list[int]] = {}
    back: dict[int, list[int]] = {}
    for a, b in edges:
        forth.setdefault(a, []).append(b)
        forth.setdefault(b, [])
        back.setdefault(b, []).append(a)
    finished: list[int] = []
    seen = set()
    for start in forth:
        if start in seen:
            continue
        seen.add(start)
        path = [(start, iter(forth[start]))]
        while path:
            vertex, ahead = path[-1]
            following = next((w for w in ahead if w not in seen), None)
            if following is None:
                finished.append(vertex)
                path.pop()
            else:
                seen.add(following)
                path.append((following, iter(forth[following])))
    named = set()
    for root in reversed(finished):
        todo = [] if root in named else [root]
        named.add(root)
        while todo:
            vertex = todo.pop()
            yield vertex, root
            fresh = {w for w in back.get(vertex, ()) if w not in named}
            named |= fresh
            todo.extend(fresh)


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of edges that arrive sorted by group, one group in memory at a time."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    found = (pair for _, group in itertools.groupby(rows, key=lambda r: r[:2]) for pair in components_in_memory(r[2:] for r in group))
    while part := list(itertools.islice(found, 10_000)):
        yield pd.DataFrame(part, columns=["vertex", "component"])


def _trimmed(edges: DataFrame) -> DataFrame:
    """``edges`` without those into dead ends and those out of vertices that nothing leads to.

    No cycle holds such an edge.  Removing some lays bare others, so this is repeated for
    as long as a round removes at least a tenth.
    """
    before = edges.count()
    while True:
        goes_on = edges.select(F.col("src").alias("dst")).distinct()
        comes_in = edges.select(F.col("dst").alias("src")).distinct()
        edges, (now,) = store_round(edges.join(goes_on, "dst", "left_semi").join(comes_in, "src", "left_semi"))
        if now > 0.9 * before or now == 0:
            return edges
        before = now


def _lowest_ends(edges: DataFrame) -> DataFrame:
    """(vertex, low, back): the lowest vertices that lead to each one and that it leads to, itself included.

    Both directions are searched side by side.  A round takes the lowest of the
    predecessors' values and of the value of the vertex's own lowest one so far, which
    jumps ahead on long paths.
    """
    forth = edges.select(F.lit(False).alias("turned"), "src", "dst")
    arcs, _ = store_round(forth.unionByName(edges.select(F.lit(True).alias("turned"), F.col("dst").alias("src"), F.col("src").alias("dst"))))
    ends = arcs.select("turned", F.col("src").alias("vertex")).unionByName(arcs.select("turned", F.col("dst").alias("vertex")))
    total = F.sum(F.col("low").cast("decimal(20,0)"))
    lows, (before,) = store_round(ends.distinct().withColumn("low", F.col("vertex")), total)
    while True:
        along = arcs.join(lows.withColumnRenamed("vertex", "src"), ["turned", "src"]).select("turned", F.col("dst").alias("vertex"), "low")
        ahead = lows.select("turned", F.col("vertex").alias("of"), F.col("low").alias("vertex")).join(lows, ["turned", "vertex"])
        lower = along.unionByName(ahead.select("turned", F.col("of").alias("vertex"), "low")).groupBy("turned", "vertex").agg(F.min("low").alias("low"))
        lows, (now,) = store_round(lower, total)
        if now == before:  # values only ever fall, so an equal sum means that none did
            return lows.groupBy("vertex").agg(F.min(F.expr("IF(turned, NULL, low)")).alias("low"), F.min(F.expr("IF(turned, low, NULL)")).alias("back"))
        before = now


def _split(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges inside groups that are still open, and (vertex, component) of the vertices now known."""
    both, _ = store_round(_lowest_ends(edges))
    still_open = both.filter("low != back")
    rest = edges.join(still_open.withColumnRenamed("vertex", "src"), "src").join(
        still_open.withColumnRenamed("vertex", "dst"), ["dst", "low", "back"]
    )
    return rest.select("low", "back", "src", "dst"), both.filter("low = back").select("vertex", F.col("low").alias("component"))


def strong_components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(vertex, component) of every vertex that lies on a cycle of two or more; others may be absent.

    ``edges`` has the columns src and dst of type long; repeats and self-loops are fine.
    ``component`` is one of the component's vertices.
    """
    checkpoint_dir(edges.sparkSession)
    one = F.lit(0).cast("long")
    rest = edges.filter("src != dst").select(one.alias("low"), one.alias("back"), "src", "dst").distinct()
    found = edges.sparkSession.createDataFrame([], "vertex long, component long")
    while not (rest := _trimmed(rest)).isEmpty():
        sizes = rest.groupBy("low", "back").agg((F.count(F.lit(1)) <= edges_per_task).alias("small"))
        grouped, _ = store_round(rest.join(sizes, ["low", "back"]))
        small = grouped.filter("small").select("low", "back", "src", "dst")
        finished = small.repartition("low", "back").sortWithinPartitions("low", "back").mapInPandas(_finish, found.schema)
        found = found.unionByName(finished)
        large = grouped.filter("NOT small").select("src", "dst")
        if large.isEmpty():
            break
        rest, known = _split(large)
        found = found.unionByName(known)
    return found.checkpoint()
