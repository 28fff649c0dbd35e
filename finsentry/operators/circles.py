"""Addresses among which money can travel in circles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.strong_components import EDGES_PER_TASK, strong_components
from finsentry.operators.tracing import real_transfers
from finsentry.session import checkpoint_dir


def circular_flow_groups(transfers: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """Every address with its circle, the circle's size, and what it sent and received inside it.

    Two addresses share a circle when transfers lead from each to the other, over any
    number of steps and at any dates.  A circle is named after its smallest address; an
    address to which no money can come back is alone in its own.  Transfers without two
    different addresses or a positive value do not count.
    """
    checkpoint_dir(transfers.sparkSession)
    pairs = real_transfers(transfers).groupBy("from_address", "to_address").agg(F.sum("value_usd").alias("value_usd")).checkpoint()
    ends = pairs.select(F.col("from_address").alias("address")).unionByName(pairs.select(F.col("to_address").alias("address")))
    # Numbered in the order of a hash: the search for components needs neighbours to have unrelated numbers.
    numbered = ends.distinct().orderBy(F.xxhash64("address"), "address").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    senders = numbered.select(F.col("address").alias("from_address"), F.col("id").alias("src"))
    receivers = numbered.select(F.col("address").alias("to_address"), F.col("id").alias("dst"))
    flows = pairs.join(senders, "from_address").join(receivers, "to_address").select("src", "dst", "value_usd").checkpoint()

    components = strong_components(flows, edges_per_task)
    members = numbered.join(components, F.col("id") == F.col("vertex"), "left").select(
        "id", "address", F.coalesce("component", "id").alias("component")
    )
    circles = members.groupBy("component").agg(F.min("address").alias("circle"), F.count(F.lit(1)).alias("size"))

    of_src = components.select(F.col("vertex").alias("src"), "component")
    of_dst = components.select(F.col("vertex").alias("dst"), "component")
    inside = flows.join(of_src, "src").join(of_dst, ["dst", "component"])
    none = F.lit(0).cast("decimal(18,8)")
    sums = (
        inside.select(F.col("src").alias("id"), F.col("value_usd").alias("sent"), none.alias("received"))
        .unionByName(inside.select(F.col("dst").alias("id"), none.alias("sent"), F.col("value_usd").alias("received")))
        .groupBy("id")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    return (
        members.join(circles, "component")
        .join(sums, "id", "left")
        .select(
            "address",
            "circle",
            "size",
            F.coalesce("sent", none).cast("decimal(28,8)").alias("sent_usd"),
            F.coalesce("received", none).cast("decimal(28,8)").alias("received_usd"),
        )
    )
