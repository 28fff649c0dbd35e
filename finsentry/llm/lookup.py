"""Fetching the rows of a wide table that a list of ids names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_IDS = 1_000_000  # about 16 MB
BROADCAST_LIST_BYTES = 64_000_000


def rows_of(table: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``table`` whose ``id_col`` is among the distinct ``ids`` (one column, cheap to count).

    A list of at most BROADCAST_IDS goes to every task, so the table's wide rows
    stay where they are; a longer one is joined by a shuffle.
    """
    ids = ids.toDF(id_col)
    return table.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, id_col, "left_semi")


def rows_except(table: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``table`` without those whose doc_id ``judged`` (doc_id, kept) drops.

    An id that any row keeps stays, as does a null one.  Few rows are dropped as a
    rule, so their ids are the shorter list.
    """
    dropped = judged.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter(~F.col("kept")).select("doc_id").checkpoint()
    return table.join(F.broadcast(dropped) if dropped.count() <= BROADCAST_IDS else dropped, "doc_id", "left_anti").select(*table.columns)


def with_lists(table: DataFrame, lists: DataFrame, entry_bytes: int, how: str = "inner") -> DataFrame:
    """``table`` joined by doc_id with ``lists``, a stored table of doc_id and one array whose entries take ``entry_bytes``.

    Lists of at most BROADCAST_LIST_BYTES in all go to every task, so the table's wide
    rows stay where they are; longer ones are joined by a shuffle.
    """
    rows, entries = lists.agg(F.count(F.lit(1)), F.sum(F.size(lists.columns[1]))).first()
    small = 64 * rows + entry_bytes * (entries or 0) <= BROADCAST_LIST_BYTES
    return table.join(F.broadcast(lists) if small else lists, "doc_id", how)
