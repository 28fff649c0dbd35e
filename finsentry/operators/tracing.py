"""Following money through crypto transfers, forward in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.rounds import store_round
from finsentry.session import checkpoint_dir

_EARLIEST, _LATEST = -(1 << 62), 1 << 62  # before and after every timestamp in microseconds


def real_transfers(transfers: DataFrame) -> DataFrame:
    """Transfers of a positive value between two different known addresses."""
    ends = F.col("from_address").isNotNull() & F.col("to_address").isNotNull() & (F.col("from_address") != F.col("to_address"))
    return transfers.filter(ends & (F.col("value_usd") > 0))


def watched_funds_trace(transfers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every address that money from a listed address can have reached, with the fewest hops and what it received.

    A transfer is tainted when its sender is listed or received a tainted transfer
    strictly earlier.  Round k finds the tainted transfers whose shortest path has k
    transfers.  An address passes on only when its earliest taint moved forward, and
    then only what it sent between the new date and the old one, so every transfer
    is found once.  Rounds go on until no date moves; a chain takes one per hop.
    """
    checkpoint_dir(transfers.sparkSession)
    moves = (
        real_transfers(transfers)
        .filter(F.col("transaction_date").isNotNull())
        .select("from_address", "to_address", "value_usd", F.unix_micros("transaction_date").alias("at"))
        .checkpoint()
    )
    listed = watchlist.select("address").filter(F.col("address").isNotNull()).distinct().checkpoint()
    passing = listed.select("address", F.lit(_EARLIEST).alias("since"), F.lit(_LATEST).alias("until"))
    reached = None
    hops = 0
    while not passing.isEmpty():
        hops += 1
        tainted = moves.join(passing, F.col("from_address") == F.col("address")).filter((F.col("at") > F.col("since")) & (F.col("at") <= F.col("until")))
        received = (
            tainted.groupBy(F.col("to_address").alias("address"))
            .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("transfers"), F.sum("value_usd").alias("value_usd"))
            .join(listed, "address", "left_anti")
            .select("address", F.lit(hops).alias("hops"), "first", "transfers", F.col("value_usd").cast("decimal(28,8)").alias("value_usd"))
            .checkpoint()
        )
        if reached is None:
            passing = received.select("address", F.col("first").alias("since"), F.lit(_LATEST).alias("until"))
            reached = received
            continue
        before = reached.select("address", F.col("first").alias("until"))
        passing, _ = store_round(
            received.select("address", F.col("first").alias("since"))
            .join(before, "address", "left")
            .select("address", "since", F.coalesce("until", F.lit(_LATEST)).alias("until"))
            .filter(F.col("since") < F.col("until"))
        )
        reached = (
            reached.unionByName(received)
            .groupBy("address")
            .agg(
                F.min("hops").alias("hops"),
                F.min("first").alias("first"),
                F.sum("transfers").alias("transfers"),
                F.sum("value_usd").cast("decimal(28,8)").alias("value_usd"),
            )
            .checkpoint()
        )
    if reached is None:
        return transfers.sparkSession.createDataFrame([], "address string, hops int, first_at timestamp, transfers long, value_usd decimal(28,8)")
    return reached.select("address", "hops", F.timestamp_micros("first").alias("first_at"), "transfers", "value_usd")
