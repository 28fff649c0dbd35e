"""Layering: money handed on from address to address, soon after it arrived and almost whole."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.rounds import store_round
from finsentry.functions.time import SECONDS_PER_DAY
from finsentry.operators.tracing import real_transfers
from finsentry.session import checkpoint_dir

MAX_GAP = SECONDS_PER_DAY * 1_000_000
MIN_PERCENT = 90
# Values are compared within bands a little wider than the allowed loss, so that a match lies in the same band or the next lower one.
_BAND = math.log(100 / MIN_PERCENT) * 1.05


def _continuations(moves: DataFrame) -> DataFrame:
    """(id, next): the transfer in which each one continues, for those that do.

    Candidates meet on the address, the day and a band of values, so that a busy
    address is compared only with transfers of about the same time and value.
    """
    day = F.floor(F.col("at") / F.lit(MAX_GAP))
    band = F.floor(F.log(F.col("value_usd").cast("double")) / F.lit(_BAND))
    arrived = (
        moves.select("id", F.col("to_address").alias("address"), F.col("at").alias("came_at"), F.col("value_usd").alias("came"), day.alias("d"), band.alias("b"))
        .withColumn("day", F.explode(F.array(F.col("d"), F.col("d") + 1)))
        .withColumn("band", F.explode(F.array(F.col("b"), F.col("b") - 1)))
        .drop("d", "b")
    )
    sent = moves.select(F.col("id").alias("next"), F.col("from_address").alias("address"), "at", "value_usd", day.alias("day"), band.alias("band"))
    soon = (F.col("at") > F.col("came_at")) & (F.col("at") <= F.col("came_at") + F.lit(MAX_GAP))
    whole = (F.col("value_usd") <= F.col("came")) & (F.col("value_usd") * 100 >= F.col("came") * MIN_PERCENT)
    best = F.min(F.struct((-F.col("value_usd")).alias("value"), "at", "next"))
    return arrived.join(sent, ["address", "day", "band"]).filter(soon & whole).groupBy("id").agg(best["next"].alias("next"))


def layering_chains(transfers: DataFrame) -> DataFrame:
    """One row per chain of two or more transfers that each continue the one before.

    A transfer continues in one that its receiver sent at most 24 hours later and that
    is worth 90% to 100% of it: the most valuable, then the earliest, then that with the
    smallest id.  Chains are followed by doubling the steps, so one of n transfers takes
    O(log n) rounds.  Dates rise along a chain, so that it cannot loop.
    """
    checkpoint_dir(transfers.sparkSession)
    moves = (
        real_transfers(transfers)
        .filter(F.col("transaction_date").isNotNull())
        .select(F.col("transaction_id").alias("id"), "from_address", "to_address", "value_usd", F.unix_micros("transaction_date").alias("at"))
        .checkpoint()
    )
    steps = _continuations(moves).checkpoint()
    starts = steps.join(steps.select(F.col("next").alias("id")), "id", "left_anti").select("id")
    jumps = steps.select("id", "next", F.lit(1).cast("long").alias("hops"))
    ended = None
    while not jumps.isEmpty():
        ahead = jumps.select(F.col("id").alias("next"), F.col("next").alias("beyond"), F.col("hops").alias("more"))
        joined, _ = store_round(jumps.join(ahead, "next", "left"))
        done = joined.filter("beyond IS NULL").select("id", "next", "hops")
        if ended is not None:
            # Jumps that land on a finished transfer take over its end.
            tail = ended.select(F.col("id").alias("next"), F.col("next").alias("last"), F.col("hops").alias("rest"))
            done = done.join(tail, "next", "left").select("id", F.coalesce("last", "next").alias("next"), (F.col("hops") + F.coalesce("rest", F.lit(0))).alias("hops"))
        ended, _ = store_round(done if ended is None else ended.unionByName(done))
        jumps = joined.filter("beyond IS NOT NULL").select("id", F.col("beyond").alias("next"), (F.col("hops") + F.col("more")).alias("hops"))
    if ended is None:
        ended = jumps
    first = moves.select("id", "from_address", F.col("value_usd").alias("value_in"), F.col("at").alias("started"))
    last = moves.select(F.col("id").alias("next"), "to_address", F.col("value_usd").alias("value_out"), F.col("at").alias("ended"))
    return (
        starts.join(ended, "id")
        .join(first, "id")
        .join(last, "next")
        .select(
            F.col("id").alias("first_id"),
            F.col("next").alias("last_id"),
            "from_address",
            "to_address",
            (F.col("hops") + 1).alias("transfers"),
            "value_in",
            "value_out",
            F.timestamp_micros("started").alias("started_at"),
            F.timestamp_micros("ended").alias("ended_at"),
        )
    )
