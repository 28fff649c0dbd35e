"""Exact deduplication of texts against immutable snapshots.

A snapshot is the set of distinct texts of one batch, kept as digests in
buckets.  It never changes, so each bucket gets a static binary fuse filter.  A
new batch is first grouped on its own; each of its distinct digests is then
screened by the filters of the earlier snapshots.  A negative is surely new and
goes no further.  A positive joins the snapshot's exact digests, and the bytes
of both texts are compared before they count as equal.

Texts are equal when they match after all spaces, tabs, line feeds, vertical
tabs, form feeds and carriage returns are deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finsentry.llm.fuse_filter import FuseFilter, build_filter, may_contain
from finsentry.llm.lookup import rows_except, rows_of
from finsentry.session import checkpoint_dir

DIGESTS_PER_BUCKET = 500_000
_FILTER = "bucket long, seed long, segment long, segments long, cells binary"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def group_batch(fingerprints: DataFrame) -> DataFrame:
    """One row per distinct digest of a batch: digest, n_chars, keep_id, group_size."""
    return (
        fingerprints.groupBy("digest")
        .agg(F.max_by("doc_id", F.struct("n_chars", F.negative("doc_id"))).alias("keep_id"),
             F.max("n_chars").alias("n_chars"), F.count(F.lit(1)).alias("group_size"))
    )


def _with_bucket(classes: DataFrame, buckets: int) -> DataFrame:
    key = F.xxhash64("digest")
    return classes.withColumn("key", key).withColumn("bucket", F.pmod(key, F.lit(buckets)))


def snapshot_filters(classes: DataFrame, buckets: int) -> DataFrame:
    """A static filter per bucket of a snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        fuse = build_filter(table.column("key").to_numpy().view(np.uint64))
        return pa.table(
            {
                "bucket": table.column("bucket").slice(0, 1),
                "seed": [fuse.seed], "segment": [fuse.segment], "segments": [fuse.segments],
                "cells": pa.array([fuse.cells], pa.binary()),
            }
        )

    return _with_bucket(classes, buckets).select("bucket", "key").groupBy("bucket").applyInArrow(build, _FILTER)


def screen(classes: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of a new batch that the snapshot may hold; the others are surely new."""

    def probe(fresh: pa.Table, filed: pa.Table) -> pa.Table:
        if not filed.num_rows or not fresh.num_rows:
            return fresh.select(["digest"]).slice(0, 0)
        row = filed.to_pylist()[0]
        fuse = FuseFilter(row["seed"], row["segment"], row["segments"], row["cells"])
        found = may_contain(fuse, fresh.column("key").to_numpy().view(np.uint64))
        return fresh.select(["digest"]).filter(pa.array(found))

    keyed = _with_bucket(classes, buckets).select("bucket", "key", "digest")
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(probe, "digest string")


def _same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests whose texts are equal byte for byte in both batches; ``pairs`` has digest, old_id and new_id."""
    wanted = rows_of(docs, pairs.select(F.explode(F.array("old_id", "new_id"))).distinct().checkpoint(), "doc_id")
    texts = wanted.select("doc_id", F.encode(normalised(F.col("text")), "UTF-8").alias("bytes")).withColumn(
        "digest", F.sha2("bytes", 256)
    )
    old = texts.join(pairs.select("digest", F.col("old_id").alias("doc_id")), ["digest", "doc_id"])
    new = texts.join(pairs.select("digest", F.col("new_id").alias("doc_id")), ["digest", "doc_id"])
    return old.join(new.withColumnRenamed("bytes", "new_bytes"), "digest").filter("bytes = new_bytes").select("digest").distinct()


def deduplicate(docs: DataFrame, digests_per_bucket: int = DIGESTS_PER_BUCKET) -> DataFrame:
    """Every document with the one that stays of its group of equal texts.

    The table is taken as two batches, split by a hash of doc_id: the first
    becomes the snapshot, against which the second is screened.  Returns doc_id,
    keep_id, group_size, kept and text_sha256.  Of equal texts the row with the
    most characters stays, then the one with the smallest doc_id.  A null text
    counts as empty, and all blank texts are equal.  Rows that share an id and a
    text are one document repeated: all have the same keep_id.  An empty table
    gives an empty result; columns other than doc_id and text are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    fingerprints = docs.select(
        "doc_id",
        F.sha2(normalised(F.col("text")), 256).alias("digest"),
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("early"),
    ).checkpoint()
    snapshot = group_batch(fingerprints.filter("early")).checkpoint()
    batch = group_batch(fingerprints.filter("not early")).checkpoint()
    buckets = max(1, -(-max(snapshot.count(), batch.count()) // digests_per_bucket))

    positives = screen(batch, snapshot_filters(snapshot, buckets), buckets)
    pairs = (
        batch.join(positives, "digest", "left_semi")
        .select("digest", F.col("keep_id").alias("new_id"))
        .join(snapshot.select("digest", F.col("keep_id").alias("old_id")), "digest")
        .checkpoint()
    )
    known = _same_bytes(docs, pairs).withColumn("known", F.lit(True))
    # A digest of both batches forms one class if the bytes agree; else each batch keeps its own.
    both = snapshot.withColumn("early", F.lit(True)).unionByName(batch.withColumn("early", F.lit(False)))
    both = both.join(known, "digest", "left").withColumn("side", F.when(F.col("known"), F.lit(None)).otherwise(F.col("early")))
    classes = both.groupBy("digest", "side").agg(
        F.max_by("keep_id", F.struct("n_chars", F.negative("keep_id"))).alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.collect_set("early").alias("sides"),
    )
    classes = classes.select("digest", F.explode("sides").alias("early"), "keep_id", "group_size").checkpoint()
    return fingerprints.join(classes, ["digest", "early"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with their columns unchanged."""
    return rows_except(docs, deduplicate(docs).select("doc_id", "kept"))
