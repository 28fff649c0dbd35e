"""The exact gap between a row and the one before it with the same key, in one pass.

A window over a key's whole history would put a busy account into one task.  Gaps
matter here only up to a limit, so time is cut into spans much longer than the
limit and a window runs within one (key, span).  The rows in the last stretch of a
span, as long as the limit, are also sent to the next span, where the last of them
stands before the span's first row.  One scan, one shuffle, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPANS_PER_LIMIT = 12  # a span is this much longer than the limit, so at most a twelfth of the rows is sent twice


def with_previous_gap(rows: DataFrame, keys: Sequence[str], time: Column, order: Sequence[str], limit: int) -> DataFrame:
    """Adds ``gap``: how far ``time`` lies after the key's previous row, NULL when that is ``limit`` or more.

    ``time`` is a whole number that never falls along ``order``.  NULL keys form one
    group; a row without a time has no gap and is nobody's previous row.
    """
    span = limit * SPANS_PER_LIMIT
    own = F.floor(F.col("_time") / F.lit(span)).cast("long")
    near_end = F.pmod(F.col("_time"), F.lit(span)) > span - limit
    spread = (
        rows.withColumn("_time", time)
        .withColumn("_span", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))
        .withColumn("_own", F.col("_span").eqNullSafe(own))
    )
    # A row without a time is spread by its order columns: it needs no neighbour.
    spread = spread.withColumn("_lone", F.when(F.col("_time").isNull(), F.xxhash64(*order)))
    window = Window.partitionBy(*keys, "_span", "_lone").orderBy(*order)
    gap = F.col("_time") - F.lag("_time").over(window)
    return (
        spread.withColumn("gap", gap)
        .filter("_own")
        .withColumn("gap", F.when(F.col("gap") < limit, F.col("gap")))
        .drop("_time", "_span", "_own", "_lone")
    )
