"""Storing the result of one round of a search that joins its rows again in the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def store_round(df: DataFrame, *measures: Column) -> tuple[DataFrame, Row]:
    """``df`` as a checkpoint whose size Spark knows, and the aggregates ``measures`` over its rows (by default their number).

    A checkpoint keeps the size that was estimated for its plan, and a join multiplies the
    sizes of its sides.  Over many rounds such an estimate doubles its digits each time,
    until the number alone fills the driver's memory.  Cached rows have a measured size,
    so the checkpoint is taken from them.
    """
    held = df.persist()
    measured = held.agg(*measures or [F.count(F.lit(1))]).first()
    stored = held.select("*").checkpoint()
    held.unpersist()
    return stored, measured
