"""Removal of long passages that occur more than once, by external induced suffix sorting.

Sorting every suffix of a corpus is not needed to find the stretches of ``length``
bytes (400 by default) that occur twice.  As in induced sorting, a sample of suffixes
is sorted, and the order of the others follows from it:

1. Each stretch has an anchor, the least hashed place in its first part.  Equal
   stretches have their anchors at the same distance, and one anchor serves a hundred
   neighbouring stretches or more.  Anchors whose next bytes occur nowhere else are
   dropped after one count.  So are those whose whole surroundings occur again: all
   their stretches do.  What is left lies at the edges of passages.
2. The suffixes at the remaining anchors are dealt out by their first bytes and put
   in order by Spark, which spills to disk.  Neighbours get their common prefix.
3. Each shard then induces the order of the suffixes one byte earlier, again and
   again: a queue takes tuples of a suffix by its preceding byte and gives them back
   in order of that byte and of their last order.  Neighbours with the same bytes
   before the anchor and enough in common behind it are equal stretches.  The queue
   moves to disk when it outgrows its memory, and so do the bytes before the anchors.

Shards therefore need a few numbers per anchor in memory, not their texts.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.llm.lookup import with_lists
from finsentry.llm.shingles import prefix_sums, span_hashes
from finsentry.session import checkpoint_dir, fresh_dir

LENGTH = 400
QUEUE_BYTES = 64_000_000  # what a queue holds before it moves to disk
_CHUNK = 50_000  # suffixes sorted together at least, unless fewer are left
_PLACE = np.uint64(0xFFFFFFFF)
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TUPLE = np.dtype([("rank", np.int64), ("name", np.int64)])


def _reach(length: int) -> int:
    """How many places from its start a stretch looks for its anchor."""
    return max(1, length * 4 // 5)


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """The anchors of a byte string: place, first and last stretch served (by start), hash of the bytes behind the
    anchor that all these stretches hold, and hash of all bytes that they cover."""
    stretches = len(data) - length + 1
    if stretches < 1:
        none = np.empty(0, dtype=np.int64)
        return none, none, none, none, none
    reach = _reach(length)
    behind = length - reach + 1
    sums = prefix_sums(data)
    places = np.arange(stretches + reach - 1)
    keys = (span_hashes(sums, places, places + min(behind, 16)) & ~_PLACE) | places.astype(np.uint64)
    # The least key of each window, from running minima of blocks as long as a window.
    blocks = np.append(keys, np.full(-len(keys) % reach, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, reach)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(after[:stretches], before[reach - 1 : reach - 1 + stretches]) & _PLACE
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    last = np.append(first[1:] - 1, stretches - 1)
    place = least[first].astype(np.int64)
    around = span_hashes(sums, first, last + length) * np.uint64(0x9E3779B97F4A7C15) + (place - first).astype(np.uint64)
    return place, first, last, span_hashes(sums, place, place + behind).view(np.int64), around.view(np.int64)


class InductionQueue:
    """A priority queue of suffix tuples by preceding byte, first in first out for equal bytes, that moves to disk."""

    def __init__(self, memory: int = QUEUE_BYTES) -> None:
        self._memory, self._held, self._size, self._disk = memory, 0, 0, None
        self._stored: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        self._blocks: list[list[np.ndarray]] = [[] for _ in range(256)]

    def push(self, tuples: np.ndarray, preceding: np.ndarray) -> None:
        order = np.argsort(preceding, kind="stable")
        tuples, preceding = tuples[order], preceding[order]
        cuts = np.flatnonzero(np.append(True, preceding[1:] != preceding[:-1])) if len(tuples) else []
        for start, end in zip(cuts, np.append(cuts[1:], len(tuples))):
            self._blocks[preceding[start]].append(tuples[start:end])
        self._held += tuples.nbytes
        if self._held > self._memory:
            self._spill()

    def _spill(self) -> None:
        self._disk = self._disk or tempfile.TemporaryFile()
        for byte, blocks in enumerate(self._blocks):
            for block in blocks:
                self._disk.write(block.tobytes())
                self._stored[byte].append((self._size, len(block)))
                self._size += block.nbytes
            blocks.clear()
        self._held = 0

    def pop_all(self) -> Iterator[tuple[int, np.ndarray]]:
        """All tuples in order, as blocks with their preceding byte."""
        for byte in range(256):
            for place, count in self._stored[byte]:
                self._disk.seek(place)
                yield byte, np.frombuffer(self._disk.read(count * _TUPLE.itemsize), dtype=_TUPLE)
            if self._blocks[byte]:
                yield byte, np.concatenate(self._blocks[byte])
        if self._disk:
            self._disk.close()


def induced_matches(
    shared: np.ndarray, left: np.ndarray, least: np.ndarray, most: np.ndarray, length: int, memory: int = QUEUE_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which stretches of sorted suffixes occur twice: blocks of (suffix, smallest distance, greatest distance).

    ``shared`` has what each suffix has in common with the one before it, ``left`` the
    bytes before it, nearest first.  It serves stretches that start ``least`` to ``most``
    bytes earlier.
    """
    n = len(shared)
    since = np.full(n, -1, dtype=np.int32)  # where the current row of matching distances began
    waiting = np.zeros(n, dtype=_TUPLE)
    waiting["rank"] = np.arange(n)
    blocks: Iterator[tuple[int, np.ndarray]] = iter([(0, waiting)])
    for distance in range(int(most.max(initial=-1)) + 2):
        equal_behind = np.cumsum(shared < length - distance)
        matched = np.zeros(n, dtype=bool)
        queue = InductionQueue(memory)
        name, held, last_key = 0, None, None
        for byte, block in _with_end(blocks):
            # Names number the classes of suffixes with the same bytes before their anchors.
            if block is not None:
                change = np.append(True, block["name"][1:] != block["name"][:-1])
                change[0] = (byte, int(block["name"][0])) != last_key
                last_key = (byte, int(block["name"][-1]))
                block = np.rec.fromarrays([block["rank"], name + np.cumsum(change)], dtype=_TUPLE)
                name = int(block["name"][-1])
            # The last class of a block may go on in the next one, so its last two suffixes wait for it.
            joined = block if held is None else held if block is None else np.concatenate((held, block))
            if joined is None or not len(joined):
                continue
            alike = joined["name"][1:] == joined["name"][:-1]
            ranks = joined["rank"]
            twice = alike & (equal_behind[ranks[1:]] == equal_behind[ranks[:-1]])
            matched[ranks[1:][twice]] = matched[ranks[:-1][twice]] = True
            company = np.append(False, alike) | np.append(alike, False)  # a suffix alone in its class has no match from here on
            done = len(joined) if block is None else len(joined) - 1
            if held is not None:
                company[0] |= held_company
            held, held_company = joined[done:], bool(company[-1])
            going = joined[:done][company[:done] & (most[ranks[:done]] > distance)]
            if len(going):
                queue.push(going, left[going["rank"], distance])
        matched &= (least <= distance) & (distance <= most)
        ended = np.flatnonzero((since >= 0) & ~matched)
        if len(ended):
            yield ended, since[ended].copy(), np.full(len(ended), distance - 1)
            since[ended] = -1
        since[matched & (since < 0)] = distance
        blocks = queue.pop_all()


def _with_end(blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray | None]]:
    yield from blocks
    yield 0, None


def _padded(values: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v[:width].ljust(width, b"\0") for v in values), dtype=np.uint8).reshape(-1, width)


def _induce_shard(length: int):
    """Read a shard's suffixes in order and give the stretches that occur twice, by document."""

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = _reach(length)

        def matches() -> Iterator[pa.RecordBatch]:
            left.flush()
            if not rows:
                return
            before = np.memmap(left, dtype=np.uint8, mode="r", shape=(len(rows), width))
            place = np.array([r[1] for r in rows], dtype=np.int64)
            least, most = (place - np.array([r[k] for r in rows], dtype=np.int64) for k in (3, 2))
            for which, near, far in induced_matches(np.array(shared), before, least, most, length):
                ids = [rows[k][0] for k in which.tolist()]
                yield pa.record_batch([pa.array(ids, id_type), pa.array(place[which] - far), pa.array(place[which] - near)], names=["doc_id", "first", "last"])

        rows: list[tuple] = []
        shared: list[int] = []
        left = tempfile.TemporaryFile()
        previous, core, id_type = b"", None, None
        for batch in batches:
            id_type = batch.column(1).type
            cores, ids, places, firsts, lasts, lefts, rights = (column.to_pylist() for column in batch.columns)
            if not cores:
                continue
            behind = _padded([previous, *rights], length)
            differ = behind[1:] != behind[:-1]
            common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
            sizes = np.array([len(previous), *map(len, rights)])
            common = np.minimum(common, np.minimum(sizes[1:], sizes[:-1]))
            padded = _padded(lefts, width)
            begun = 0
            for k, now in enumerate(cores):
                if now != core:
                    common[k] = 0
                    if len(rows) + k - begun >= _CHUNK:
                        rows += zip(ids[begun:k], places[begun:k], firsts[begun:k], lasts[begun:k])
                        shared += common[begun:k].tolist()
                        left.write(padded[begun:k].tobytes())
                        yield from matches()
                        left.close()
                        rows, shared, left, begun = [], [], tempfile.TemporaryFile(), k
                    core = now
            rows += zip(ids[begun:], places[begun:], firsts[begun:], lasts[begun:])
            shared += common[begun:].tolist()
            left.write(padded[begun:].tobytes())
            previous = rights[-1]
        yield from matches()
        left.close()

    return induce


def _bytes_of(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The starts (first to last, in bytes) of all stretches of ``length`` bytes that also start elsewhere."""
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    where = "place long, first long, last long"

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [anchors(np.frombuffer(_bytes_of(t), dtype=np.uint8), length) for t in part.column(1).to_pylist()]
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                columns = [pa.array(np.concatenate([f[k] for f in found])) for k in range(5)]
                yield pa.record_batch([ids, *columns], names=["doc_id", "place", "first", "last", "core", "around"])

    folder = fresh_dir(spark, "suffix_anchors")
    docs.select("doc_id", "text").mapInArrow(locate, f"doc_id {id_type}, {where}, core long, around long").write.parquet(folder)
    table = spark.read.parquet(folder)

    counted = table.groupBy("core", "around").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("doc_id", "place", "first", "last")]
    )
    counted.write.parquet(f"{folder}-counted")
    kinds = spark.read.parquet(f"{folder}-counted")
    whole = table.join(kinds.filter("copies > 1").select("core", "around"), ["core", "around"], "left_semi").select("doc_id", "first", "last")
    # Surroundings that occur once may still share stretches with others behind the same bytes; one copy stands for all.
    open_cores = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).filter("kinds > 1 AND fewest = 1")
    wanted = (
        kinds.join(open_cores.select("core"), "core", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("core", "place", "first", "last")).alias("anchors"))
        .checkpoint()
    )

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data = _bytes_of(text)
                places = [[a[c] for a in found] for c in ("core", "place", "first", "last")]
                lefts = [data[a["first"] : a["place"]][::-1] for a in found]
                rights = [data[a["place"] : a["last"] + length] for a in found]
                columns = [pa.array(p, pa.int64()) for p in places]
                ids = pa.array([doc_id.as_py()] * len(found), doc_id.type)
                yield pa.record_batch(
                    [columns[0], ids, *columns[1:], pa.array(lefts, pa.binary()), pa.array(rights, pa.binary())],
                    names=["core", "doc_id", "place", "first", "last", "before", "behind"],
                )

    suffixes = with_lists(docs.select("doc_id", "text"), wanted, entry_bytes=48)
    suffixes = suffixes.mapInArrow(surroundings, f"core long, doc_id {id_type}, {where}, before binary, behind binary")
    suffixes = suffixes.repartition("core").sortWithinPartitions("core", "behind")
    edges = suffixes.mapInArrow(_induce_shard(length), f"doc_id {id_type}, first long, last long")
    return whole.unionByName(edges)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes that a stretch of ``length`` bytes covers which also starts anywhere else.

    ``docs`` has doc_id and text; other columns are ignored.  Texts are taken as UTF-8;
    stretches never cross documents, may overlap, and are judged on the texts as given.
    Returns doc_id, n_bytes, spans (start and end of each removed run, in bytes) and
    kept, the remaining bytes, which may end inside a character.  A null or empty text
    has no byte.  Ids are expected to be unique; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = "array<struct<start: long, end: long>>"

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covered = [_joined(found, length).tolist() for found in batch.column(1)]
            rows = [[{"start": a, "end": b} for a, b in spans] for spans in covered]
            yield pa.record_batch([batch.column(0), pa.array(rows, _SPANS)], names=["doc_id", "spans"])

    stretches = repeated_stretches(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("stretches"))
    removed = stretches.mapInArrow(join_up, f"doc_id {id_type}, spans {span}").checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                data, found = _bytes_of(text), found or []
                edges = [0, *(place for s in found for place in (s["start"], s["end"])), len(data)]
                sizes.append(len(data))
                spans.append(found)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, _SPANS), pa.array(kept, pa.binary())]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])

    return with_lists(docs, removed, entry_bytes=32, how="left").mapInArrow(cut, f"doc_id {id_type}, n_bytes long, spans {span}, kept binary")


def _joined(found: pa.ListScalar, length: int) -> np.ndarray:
    """The runs of bytes that stretches cover, as rows of start and end."""
    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate(last[order] + length)
    cut = np.flatnonzero(start[1:] > end[:-1])
    return np.column_stack((start[np.append(0, cut + 1)], end[np.append(cut, len(end) - 1)]))
