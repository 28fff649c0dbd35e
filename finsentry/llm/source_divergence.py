"""How far the word use of each source lies from the other sources of its language.

Frequencies come from a single pass that never holds the vocabulary of the corpus:

1. Each task counts terms per (language, source) in memory.  When its block is full
   it writes a run, sorted by term, and starts the next one.
2. Runs are dealt out by a hash of the term.  Each shard merges its runs with a heap
   into one frequency list per term.
3. A group's share of a term depends on its count only, so the distance of two
   sources is first summed as if they shared no term: per distinct count instead of
   per term.  One more pass streams the terms that several sources use and corrects
   the sums for them.  No table of terms times pairs of sources is ever built.

Shares are whole numbers in units of 10**-9, and all arithmetic is exact.
"""

from __future__ import annotations

import heapq
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finsentry.session import checkpoint_dir, fresh_dir

MIN_DOCUMENTS = 10
TOP_TERMS = 10
BLOCK_ENTRIES = 1_000_000  # counts that a task holds before it writes a run
_SHARD_ROWS = 200_000
_UNIT = 1_000_000_000
# Letters A to Z become small, other ASCII characters separate terms, everything beyond ASCII belongs to terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

_RUNS = "run string, lang string, term string, documents long, sources array<string>, counts array<long>"


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of letters A to Z, lowered, and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _sorted_run(counts: dict[tuple[str, str], Counter], documents: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    """A block's postings as rows in order of language and term."""
    run = uuid.uuid4().hex
    for lang in sorted(documents):
        postings: dict[bytes, list[tuple[str, int]]] = {term: [] for term in sorted(documents[lang])}
        for (key, source), found in counts.items():
            if key == lang:
                for term, n in found.items():
                    postings[term].append((source, n))
        terms = list(postings)
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            lists = [postings[term] for term in part]
            ends = pa.array(np.cumsum([0, *map(len, lists)]), pa.int32())
            flat = [entry for entries in lists for entry in entries]
            yield pa.record_batch(
                [
                    pa.array([run] * len(part)),
                    pa.array([lang] * len(part)),
                    pa.array(part, pa.binary()).cast(pa.string()),
                    pa.array([documents[lang][term] for term in part], pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array([source for source, _ in flat], pa.string())),
                    pa.ListArray.from_arrays(ends, pa.array([n for _, n in flat], pa.int64())),
                ],
                names=["run", "lang", "term", "documents", "sources", "counts"],
            )


def _index_blocks(block_entries: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}
        documents: dict[str, Counter] = {}
        for batch in batches:
            for text, lang, source in zip(*(column.to_pylist() for column in batch.columns)):
                terms = terms_of(text)
                counts.setdefault((lang, source), Counter()).update(terms)
                documents.setdefault(lang, Counter()).update(set(terms))
            if sum(map(len, counts.values())) >= block_entries:
                yield from _sorted_run(counts, documents)
                counts, documents = {}, {}
        yield from _sorted_run(counts, documents)

    return index


def _frequent(entries: pa.Table, min_documents: int) -> pa.Table:
    """The entries of terms that enough documents have in all runs together, with language and term as one key."""
    key = pc.binary_join_element_wise(entries["lang"], entries["term"], " ")
    totals = pa.table({"key": key, "documents": entries["documents"]}).group_by("key").aggregate([("documents", "sum")])
    kept = totals.filter(pc.greater_equal(totals["documents_sum"], min_documents))["key"]
    return entries.append_column("key", key).filter(pc.is_in(key, value_set=kept.combine_chunks()))


def _merge_runs(min_documents: int):
    """Merge a shard's runs into one row per term, leaving out terms that too few documents have."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = list(batches)
        if not shard:
            return
        entries = _frequent(pa.Table.from_batches(shard), min_documents)
        runs: dict[str, list[tuple]] = {}
        # A run has a key once, so comparing entries never goes beyond key and run.
        for entry in zip(*(entries[c].to_pylist() for c in ("key", "run", "sources", "counts"))):
            runs.setdefault(entry[1], []).append(entry)
        for postings in runs.values():
            postings.sort()  # they arrive in order; an exchange only does not promise it
        keys, sources, counts = [], [], []
        for key, same in groupby(heapq.merge(*runs.values()), key=itemgetter(0)):
            total: dict[str, int] = {}
            for _, _, names, found in same:
                for source, n in zip(names, found):
                    total[source] = total.get(source, 0) + n
            keys.append(key.rsplit(" ", 1))  # a term has no space
            sources.append(list(total))
            counts.append(list(total.values()))
        columns = [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string())]
        columns += [pa.array(sources, pa.list_(pa.string())), pa.array(counts, pa.list_(pa.int64()))]
        yield pa.record_batch(columns, names=["lang", "term", "sources", "counts"])

    return merge


def term_frequencies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Per language and term in at least ``min_documents`` of its documents: the sources that use it, and how often."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "term_runs")
    docs.select("text", "lang", "source").mapInArrow(_index_blocks(block_entries), _RUNS).write.parquet(folder)
    runs = spark.read.schema(_RUNS).parquet(folder)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // _SHARD_ROWS))
    schema = "lang string, term string, sources array<string>, counts array<long>"
    return runs.repartition(shards, "lang", "term").mapInArrow(_merge_runs(min_documents), schema)


def _share(count: Column) -> Column:
    """Smoothed share of a count in its group of n occurrences and v terms, in units."""
    wide = count.cast("decimal(20,0)") + 2
    return F.lit(1) + F.call_function("div", F.lit(_UNIT).cast("decimal(10,0)") * wide, F.greatest(F.col("n") + 2 * F.col("v"), F.lit(1)).cast("decimal(20,0)"))


def _distance(p, q):
    """Squared difference over sum, rounded down; for whole numbers and arrays of them."""
    return (p - q) * (p - q) // (p + q)


def _unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance sums of each source to the others of its language as if no term had occurrences in both.

    A row has a source, its share of a term that it lacks, the number of terms, its
    shares of those that it has with their number, and the same share for every source.
    """
    for batch in batches:
        for row in batch.to_pylist():
            shares = np.array([s["share"] for s in row["shares"]], dtype=np.int64)
            terms = np.array([s["terms"] for s in row["shares"]], dtype=np.int64)
            others = [o for o in row["others"] if o["source"] != row["source"]]
            sums = []
            for other in others:
                base = _distance(row["absent"], other["absent"])
                own = int(((_distance(shares, other["absent"]) - base) * terms).sum()) if len(shares) else 0
                sums.append((own, row["v"] * base))
            names = [o["source"] for o in others]
            # A source's own terms count in both directions; what both lack is added once per direction.
            yield _sums([row["lang"]] * len(names), [row["source"]] * len(names), names, [own + both for own, both in sums])
            yield _sums([row["lang"]] * len(names), names, [row["source"]] * len(names), [own for own, _ in sums])


def _sums(lang: list, source: list, item: list, value: list) -> pa.RecordBatch:
    kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.record_batch([pa.array(v, k) for v, k in zip((lang, source, item, value), kinds)], names=["lang", "source", "item", "value"])


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms that several sources use change in the sums of ``_unshared``, summed per batch.

    Terms with the same number of users are handled together, pair by pair of users.
    """
    for batch in batches:
        users = batch.column(1)
        flat = users.flatten()
        sizes = pc.list_value_length(users).to_numpy()
        langs = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        groups = pc.binary_join_element_wise(langs, flat.field("source"), "\0").dictionary_encode()
        code, p, z = groups.indices.to_numpy().astype(np.int64), flat.field("share").to_numpy(), flat.field("absent").to_numpy()
        starts = np.cumsum(sizes) - sizes
        keys, changes = [], []
        for size in np.unique(sizes).tolist():
            i, j = np.triu_indices(size, 1)
            begin = starts[sizes == size]
            step = max(1, 1_000_000 // len(i))
            for at in range(0, len(begin), step):
                rows = begin[at : at + step, None]
                one, two = (rows + i).ravel(), (rows + j).ravel()
                change = _distance(p[one], p[two]) - _distance(p[one], z[two]) - _distance(z[one], p[two]) + _distance(z[one], z[two])
                key, place = np.unique(code[one] * len(groups.dictionary) + code[two], return_inverse=True)
                total = np.zeros(len(key), dtype=np.int64)
                np.add.at(total, place, change)
                keys.append(key)
                changes.append(total)
        if keys:
            names = [name.split("\0", 1) for name in groups.dictionary.to_pylist()]
            one, two = (part.tolist() for part in np.divmod(np.concatenate(keys), len(names)))
            lang, value = [names[k][0] for k in one], np.concatenate(changes)
            yield _sums(lang, [names[k][1] for k in one], [names[k][1] for k in two], value)
            yield _sums(lang, [names[k][1] for k in two], [names[k][1] for k in one], value)


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Rank, for every source of a language, the other sources by distance and the terms that mark it out.

    ``docs`` has text, lang and source, read as '' where null; other columns are
    ignored.  Returns lang, source, part, item, value and rank.  Part ``pair`` lists
    every other source of the language, part ``term`` the ``top_terms`` terms that the
    source uses more than its language does.  Values fall with the rank; ties go by
    item.  A source without terms takes part with no occurrences.  An empty table gives
    an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    frequencies = term_frequencies(docs, min_documents).checkpoint()
    uses = frequencies.select("lang", "term", F.inline(F.arrays_zip("sources", "counts"))).withColumnsRenamed({"sources": "source", "counts": "count"})

    languages = frequencies.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    groups = (
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
        .join(languages.select("lang", "v"), "lang", "left")
        .select("lang", "source", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("v", F.lit(0)).alias("v"))
        .withColumn("absent", _share(F.lit(0)))
        .checkpoint()
    )
    shares = uses.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("count"))).select("lang", "term", "source", "share", "absent").checkpoint()

    others = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "absent")).alias("others"))
    distinct = shares.groupBy("lang", "source", "share").agg(F.count(F.lit(1)).alias("terms"))
    distinct = distinct.groupBy("lang", "source").agg(F.collect_list(F.struct("share", "terms")).alias("shares"))
    sources = groups.join(distinct, ["lang", "source"], "left").join(others, "lang").withColumn("shares", F.coalesce("shares", F.array()))
    sums = "lang string, source string, item string, value long"
    together = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "absent")).alias("users"))
    together = together.filter(F.size("users") > 1).select("lang", "users")
    pairs = (
        sources.select("lang", "source", "v", "absent", "shares", "others").mapInArrow(_unshared, sums)
        .unionByName(together.mapInArrow(_corrections, sums))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )

    total = frequencies.join(languages, "lang").select(
        "lang", "term", _share(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("usual")
    )
    marks = (
        shares.join(total, ["lang", "term"])
        .filter(F.col("share") > F.col("usual"))
        .withColumn("gap", F.col("share") - F.col("usual"))
        .select("lang", "source", F.col("term").alias("item"), F.call_function("div", F.col("gap") * F.col("gap"), F.col("share") + F.col("usual")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        rows.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
        for part, rows in (("pair", pairs), ("term", marks))
    ]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top_terms))
