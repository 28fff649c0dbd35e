"""Near-duplicate search: a Jaccard join over word shingles with grouped prefixes.

Two documents link when their sets of word shingles have a Jaccard similarity
of at least ``percent``/100.  If all shingles are put in one fixed order, two
linked sets share a shingle among their first n - ceil(n * percent / 100) + 1:
their prefixes.  Rare shingles come first, so few documents meet.

1. One pass over the texts counts shingles in a hashed table, which gives the
   order.  A second pass writes each document's prefix.
2. Documents with identical prefixes and set sizes form one group.  Only groups
   are indexed and paired.
3. Every group is first compared with one pivot group per shared shingle, which
   is linear in the index and already joins most of a large family of near copies.
4. Remaining group pairs that share a prefix shingle and lie in different
   components are filtered by size, by the shingle's places in both sets and by a
   bitmap bound on the overlap, then expanded to their members, and each pair of
   members is verified exactly.

Components need no pair inside a component, so a family of thousands of copies
never turns into all its pairs, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from finsentry.functions.components import connected_components
from finsentry.llm.lookup import BROADCAST_IDS, rows_except, rows_of
from finsentry.llm.shingles import shingle_set
from finsentry.llm.slices import in_slices
from finsentry.session import checkpoint_dir, short_batches

_WORDS_OF_BITS = 16  # a set's bitmap has 64 times as many bits
_COUNT_SLICE = 1 << 18  # cells of the count table that travel together
MIN_TABLE_BITS, MAX_TABLE_BITS = 18, 26  # at most 64 MB of one-byte cells, whatever the corpus
_BLOCK = 4096  # groups per block of a very common shingle


def _table_bits(docs: DataFrame) -> int:
    """Bits of a count table with about one cell for each shingle, at most MAX_TABLE_BITS."""
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return min(max((characters // 6).bit_length(), MIN_TABLE_BITS), MAX_TABLE_BITS)


def _shingle_ranks(docs: DataFrame, words: int, table_bits: int) -> np.ndarray:
    """How common the shingles in each cell of a table of 2**table_bits cells are, over all documents.

    A rank is the rounded logarithm of the number of documents, so a cell takes one byte.
    Tasks send only the slices of the table that they filled, compressed.
    """
    shift = np.uint64(64 - table_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << table_bits, dtype=np.uint8)
        for batch in batches:
            for text in batch.column(0):
                cells = (shingle_set(text.as_py(), words) >> shift).astype(np.int64)
                now = seen[cells]
                seen[cells] = now + (now < 255)
        packer = zstandard.ZstdCompressor(level=1)
        for k in range(len(seen) // _COUNT_SLICE):
            cells = seen[k * _COUNT_SLICE : (k + 1) * _COUNT_SLICE]
            if cells.any():
                yield _slices([(k, packer.compress(cells.tobytes()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(k, np.zeros(_COUNT_SLICE, dtype=np.int64))
                total += np.frombuffer(zstandard.decompress(cells.as_py()), dtype=np.uint8)
        for k, total in totals.items():
            yield _slices([(k, np.minimum(np.rint(8 * np.log2(total + 1)), 255).astype(np.uint8).tobytes())])

    def _slices(slices: list[tuple[int, bytes]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array([k for k, _ in slices], pa.int32()), pa.array([v for _, v in slices], pa.binary())], names=["slice", "cells"]
        )

    schema = "slice int, cells binary"
    counted = docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema)
    table = np.zeros(1 << table_bits, dtype=np.uint8)
    for row in counted.toLocalIterator():
        table[row["slice"] * _COUNT_SLICE : (row["slice"] + 1) * _COUNT_SLICE] = np.frombuffer(row["cells"], dtype=np.uint8)
    return table


def _signatures(docs: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document: set size, keys of its set and of its prefix, the prefix, and the set's bitmap."""
    shift = np.uint64(65 - len(ranks).bit_length())
    shared_ranks = docs.sparkSession.sparkContext.broadcast(ranks)
    names = ["doc_id", "n", "set_key", "group_key", "prefix", *(f"b{k}" for k in range(_WORDS_OF_BITS))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_ranks.value
        for batch in in_slices(batches):
            sizes, set_keys, group_keys, prefixes, bitmaps = [], [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                n = len(found)
                order = np.argsort(table[(found >> shift).astype(np.int64)], kind="stable")  # equal ranks stay in order of hash
                prefix = found[order[: n - -(-n * percent // 100) + 1]]
                bits = np.zeros(64 * _WORDS_OF_BITS, dtype=bool)
                bits[(found % np.uint64(len(bits))).astype(np.int64)] = True
                sizes.append(n)
                set_keys.append(xxh3_128_digest(found.tobytes()) if n else None)
                group_keys.append(xxh3_128_digest(prefix.tobytes() + n.to_bytes(8, "little")) if n else None)
                prefixes.append(prefix.view(np.int64))
                bitmaps.append(np.packbits(bits).view(np.int64))
            columns = np.array(bitmaps, dtype=np.int64).reshape(-1, _WORDS_OF_BITS).T
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(set_keys, pa.binary()),
                    pa.array(group_keys, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    *(pa.array(np.ascontiguousarray(c)) for c in columns),
                ],
                names=names,
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n long, set_key binary, group_key binary, prefix array<long>, "
    schema += ", ".join(f"b{k} long" for k in range(_WORDS_OF_BITS))
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _sets_of(docs: DataFrame, ids: DataFrame, words: int, names: tuple[str, str]) -> DataFrame:
    """The shingle sets of the documents in ``ids``, in columns of these names."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(text.as_py(), words).view(np.int64) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows_of(docs, ids, "doc_id").mapInArrow(expand, f"{names[0]} {id_type}, {names[1]} array<long>")


def _enough(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether an overlap of two sets of these sizes gives the wanted similarity, in whole numbers."""
    return overlap * 100 >= (n_a + n_b - overlap) * percent


def _possible(g: str, h: str, percent: int, places: bool = False) -> Column:
    """Whether two groups may be similar enough, by their sizes and bitmaps.

    Columns carry the groups' names as suffixes.  A bit that all sets of g have
    and no set of h stands for at least one shingle outside the overlap.

    With ``places``, the two also share the shingle at these places of their
    sorted sets.  If it is the first that they share, the overlap lies in what
    follows the places, so a similar pair passes there at least.
    """
    missing = sum(
        (F.bit_count(F.col(f"all{k}_{g}").bitwiseAND(F.bitwise_not(f"any{k}_{h}"))) for k in range(_WORDS_OF_BITS)), F.lit(0)
    )
    n_g, n_h = F.col(f"n_{g}"), F.col(f"n_{h}")
    most = [n_g - missing, n_h]
    if places:
        most += [n_g - F.col(f"place_{g}"), n_h - F.col(f"place_{h}")]
    return _enough(F.least(*most), n_g, n_h, percent)


def _side(groups: DataFrame, name: str, bits: str) -> DataFrame:
    """Groups with their size and one kind of bitmap, named for one side of a pair."""
    columns = (F.col(f"{bits}{k}").alias(f"{bits}{k}_{name}") for k in range(_WORDS_OF_BITS))
    return groups.select(F.col("g").alias(name), F.col("n").alias(f"n_{name}"), *columns)


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    left = _sets_of(docs, pairs.select("a").distinct(), words, ("a", "items_a"))
    right = _sets_of(docs, pairs.select("b").distinct(), words, ("b", "items_b"))
    left = left.join(F.broadcast(pairs) if pairs.count() <= BROADCAST_IDS else pairs, "a")
    overlap = F.size(F.array_intersect("items_a", "items_b"))
    return left.join(right, "b").filter(_enough(overlap, F.size("items_a"), F.size("items_b"), percent)).select("a", "b")


def _with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with their component, which is the member itself when nothing links to it."""
    found = connected_components(links)
    return members.join(found.withColumnRenamed("vertex", "member"), "member", "left").withColumn(
        "component", F.coalesce("component", "member")
    )


def _cross_pairs(index: DataFrame, groups: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Member pairs of different components whose groups share a prefix shingle and pass the size and bitmap filters.

    ``members`` has each member's group and component.  A shingle that many
    groups share is split into blocks, so no task meets all its groups.
    """
    spans = members.groupBy("g").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    entries = index.join(spans, "g")
    mixed = (
        entries.groupBy("token")
        .agg(F.min("low").alias("_low"), F.max("high").alias("_high"), F.count(F.lit(1)).alias("_size"))
        .filter(F.col("_low") != F.col("_high"))
        .select("token", F.ceil(F.col("_size") / _BLOCK).cast("int").alias("blocks"))
    )
    entries = entries.join(mixed, "token")
    left = entries.select(
        "token", F.pmod(F.xxhash64("g"), F.col("blocks")).cast("int").alias("block"), "g",
        F.col("place").alias("place_g"), F.col("low").alias("low_g"), F.col("high").alias("high_g"),
    ).join(_side(groups, "g", "all"), "g")
    right = entries.select(
        "token", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("g").alias("h"),
        F.col("place").alias("place_h"), F.col("low").alias("low_h"), F.col("high").alias("high_h"),
    ).join(_side(groups, "h", "any"), "h")
    apart = F.least("low_g", "low_h") != F.greatest("high_g", "high_h")
    # Of two groups, the one with the smaller name stands on the left; a group meets itself when its members are apart.
    pairs = (
        left.join(right, ["token", "block"])
        .filter((F.col("g") <= F.col("h")) & apart & _possible("g", "h", percent, places=True))
        .select("g", "h")
        .distinct()
    )
    one = members.select("g", F.col("member").alias("a"), F.col("component").alias("component_a"))
    two = members.select(F.col("g").alias("h"), F.col("member").alias("b"), F.col("component").alias("component_b"))
    return (
        pairs.join(one, "g")
        .join(two, "h")
        .filter(F.col("component_a") != F.col("component_b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80, table_bits: int | None = None) -> DataFrame:
    """Every document with the size of its shingle set and its component of near duplicates.

    ``docs`` has doc_id and text; other columns are ignored.  Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach, itself
    included.  A null, empty or blank text has no shingle and no link.  Equal
    sets are linked.  Repeated rows give repeated result rows; an empty table
    gives an empty result.  Ids are expected to be unique: rows with one id and
    different texts count as one document that has all of their links.

    ``table_bits`` sizes the shingle count table, which only orders shingles:
    any size gives the same links, a larger one fewer candidates.  By default it
    grows with the texts up to 2**MAX_TABLE_BITS cells.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_dir(spark)
    short_batches(spark)
    docs = docs.select("doc_id", "text")
    signed = _signatures(docs, _shingle_ranks(docs, words, table_bits or _table_bits(docs)), words, percent).checkpoint()

    bits = range(_WORDS_OF_BITS)
    filled = signed.filter(F.col("n") > 0)
    # Groups are named by their smallest id, whose row stands for the group; so are distinct sets, for their copies.
    named = filled.groupBy("group_key").agg(F.min("doc_id").alias("g")).checkpoint()
    firsts = filled.groupBy("set_key").agg(F.min("doc_id").alias("member"), F.first("group_key").alias("group_key"), F.first("n").alias("n"))
    firsts = firsts.join(named, "group_key").select("set_key", "member", "g", "n").checkpoint()

    heads = rows_of(filled.select("doc_id", "prefix"), named.select("g"), "doc_id")
    postings = heads.select(F.col("doc_id").alias("g"), F.posexplode("prefix").alias("place", "token"))
    meeting = postings.groupBy("token").agg(F.count(F.lit(1)).alias("groups")).filter("groups > 1").select("token")
    # A group with several distinct sets also meets itself, under a token of its own.
    several = firsts.groupBy("g").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    itself = several.select(F.xxhash64("g").alias("token"), "g", F.lit(0).alias("place"))
    index = postings.join(meeting, "token").select("token", "g", "place").unionByName(itself).checkpoint()

    involved = index.select("g").distinct().checkpoint()
    members = rows_of(firsts.select("g", "member"), involved, "g").checkpoint()
    groups = (
        filled.select("group_key", "n", *(f"b{k}" for k in bits))
        .join(rows_of(named, involved, "g"), "group_key")
        .groupBy("g")
        .agg(
            F.first("n").alias("n"),
            *(F.expr(f"bit_and(b{k})").alias(f"all{k}") for k in bits),
            *(F.expr(f"bit_or(b{k})").alias(f"any{k}") for k in bits),
        )
        .checkpoint()
    )

    pivots = index.groupBy("token").agg(F.min("g").alias("h"))
    stars = index.join(pivots, "token").select("g", "h").distinct()
    stars = stars.join(_side(groups, "g", "all"), "g").join(_side(groups, "h", "any"), "h").filter(_possible("g", "h", percent))
    centres = members.groupBy(F.col("g").alias("h")).agg(F.min("member").alias("b"))
    star = (
        stars.select("g", "h").join(centres, "h").join(members, "g").filter(F.col("member") != F.col("b"))
        .select(F.col("member").alias("a"), "b").distinct()
    )
    links = _verified(star, docs, words, percent).checkpoint()
    placed = _with_component(members, links).checkpoint()
    links = links.unionByName(_verified(_cross_pairs(index, groups, placed, percent), docs, words, percent))
    component = _with_component(members.select("member"), links)

    classes = firsts.join(component, "member", "left").select(
        "set_key", F.coalesce("component", "member").alias("component_id")
    ).checkpoint()
    return signed.select("doc_id", F.col("n").alias("n_shingles"), "set_key").join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay: of each component the document with the smallest id, with its columns unchanged."""
    found = near_duplicate_components(docs)
    return rows_except(docs, found.select("doc_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
