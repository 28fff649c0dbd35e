"""Periodic runs: stretches of a text that repeat the same words three times or more.

A run is a maximal stretch of words with smallest period q.  If it starts at word s
and has length L, the suffixes at s and s + q share exactly L - q words, and no
position between them shares as many.  So runs show up when suffixes are united by
decreasing common prefix, as Kruskal's algorithm unites vertices:

1. Texts in which no stretch of words occurs twice are set aside by their hashes.
2. The suffixes of the others are sorted, many texts at once, and the common
   prefix (LCP) of each suffix with its neighbour is worked out.
3. Neighbours are united from the greatest LCP down.  Each class keeps its positions
   in order, and the smaller class is put into the larger one.  Two positions that
   become adjacent in their class, at a distance q that fits into their LCP, seed a
   run of period q; it counts where it can't be extended to the left.

Memory is bounded by a batch of rows and, for one text, by its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry.llm.shingles import word_hashes

MIN_WORDS = 24  # a run has at least so many words
MIN_REPEATS = 3  # and at least so many periods
_SORTED_TOGETHER = 400_000  # words whose suffixes are sorted at once

Run = tuple[int, int, int]  # start, length, period


def _shortest_prefix(min_words: int, min_repeats: int) -> int:
    """The fewest words that the suffixes one period apart share at the start of a run."""
    return min(max(min_words, min_repeats * q) - q for q in range(1, min_words + 1))


def _repeats(words: np.ndarray, length: int) -> bool:
    """Whether a stretch of ``length`` words occurs twice (a hash may say so wrongly, never deny it)."""
    n = len(words) - length + 1
    if n < 2:
        return False
    mixed, have = words, 1
    while have * 2 <= length:  # hashes of stretches that double in length
        mixed = mixed[:-have] * np.uint64(0x9E3779B97F4A7C15) + (mixed[have:] ^ (mixed[have:] >> np.uint64(29)))
        have *= 2
    mixed = np.sort(mixed)
    return bool((mixed[1:] == mixed[:-1]).any())


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array by doubling, and the LCP of each suffix with the next one in order."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    order = np.argsort(ranks[0], kind="stable")
    step = 1
    while ranks[-1].max() < n - 1:
        key = ranks[-1] * (n + 1)
        key[:-step] += ranks[-1][step:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, dtype=np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        ranks.append(rank)
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    lcp = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 2, -1, -1):
        same = ranks[level][left] == ranks[level][right]
        for places in (left, right, lcp):
            places += same << level
    return order, lcp


def _united(words: np.ndarray, min_words: int, min_repeats: int) -> list[Run]:
    """The runs of a word sequence whose texts end with separators that occur nowhere else."""
    order, lcp = _sorted_suffixes(words)
    links = np.flatnonzero(lcp >= _shortest_prefix(min_words, min_repeats))
    links = links[np.argsort(-lcp[links], kind="stable")]
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs: list[Run] = []

    def root(rank: int) -> int:
        if rank not in parent:
            parent[rank] = rank
            members[rank] = [int(order[rank])]
            return rank
        while parent[rank] != rank:
            parent[rank] = rank = parent[parent[rank]]
        return rank

    for rank, shared in zip(links.tolist(), lcp[links].tolist()):
        large, small = root(rank), root(rank + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        parent[small] = large
        into, moved = members[large], members.pop(small)
        for x in moved:
            insort(into, x)
        for k, x in enumerate(moved):
            at = bisect_left(into, x)
            pairs = []
            if at > 0 and (k == 0 or into[at - 1] != moved[k - 1]):
                pairs.append((into[at - 1], x))
            if at + 1 < len(into) and (k + 1 == len(moved) or into[at + 1] != moved[k + 1]):
                pairs.append((x, into[at + 1]))
            for first, second in pairs:
                period = second - first
                if shared + period >= max(min_words, min_repeats * period) and (
                    first == 0 or words[first - 1] != words[second - 1]
                ):
                    runs.append((first, shared + period, period))
    return runs


def runs_of(texts: list[np.ndarray], min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[list[Run]]:
    """Per word sequence (one hash per word) its runs, by start and then period."""
    found: list[list[Run]] = [[] for _ in texts]
    shortest = _shortest_prefix(min_words, min_repeats)
    waiting = [k for k, words in enumerate(texts) if _repeats(words, shortest)]
    while waiting:
        together, size = [], 0
        while waiting and (not together or size + len(texts[waiting[-1]]) <= _SORTED_TOGETHER):
            together.append(waiting.pop())
            size += len(texts[together[-1]]) + 1
        # Words become small numbers; a separator after each text gets a number of its own.
        numbers = np.unique(np.concatenate([texts[k] for k in together]), return_inverse=True)[1]
        ends = np.cumsum([len(texts[k]) for k in together])
        joined = np.insert(numbers, ends, numbers.max() + 1 + np.arange(len(together)))
        starts = np.concatenate(([0], ends[:-1] + np.arange(1, len(together))))
        for start, length, period in _united(joined, min_words, min_repeats):
            at = int(np.searchsorted(starts, start, side="right")) - 1
            found[together[at]].append((start - int(starts[at]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words but those that a run repeats, joined by single spaces."""
    if runs:
        change = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Every document's periodic runs and its text without their repeats.

    ``docs`` has doc_id and text; other columns are ignored.  Words are runs of
    anything but white space (space, tab to carriage return); their case counts.
    Returns doc_id, runs (start, length, period in words, by start and period) and
    collapsed, the words that no run repeats, joined by single spaces: of each run its
    first period stays.  A null, empty or blank text has no run and an empty
    ``collapsed``.  Repeated rows give repeated results, an empty table an empty one.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            runs = runs_of([word_hashes(t, lower=False) for t in texts], min_words, min_repeats)
            collapsed = [_collapsed(t.encode("utf-8", "surrogatepass").split(), r) for t, r in zip(texts, runs)]
            rows = [[dict(zip(("start", "length", "period"), run)) for run in r] for r in runs]
            columns = [batch.column(0), pa.array(rows, pa.list_(run_type)), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.record_batch(columns, names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def _better(a: Column, b: Column) -> Column:
    """Whether run b repeats more often than run a, exactly; on a tie the earlier one stays."""
    return b["length"] * a["period"] > a["length"] * b["period"]


def run_report(found: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text."""
    nothing = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.aggregate("runs", nothing, lambda a, b: F.when(a.isNull() | _better(a, b), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")
    ).select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
