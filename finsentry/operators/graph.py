"""The address graph of crypto transfers and its connected components.

Addresses are vertices and transfers with two non-NULL ends are undirected edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finsentry.functions.components import connected_components


def _with_ends(transfers: DataFrame) -> DataFrame:
    return transfers.filter(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())


def address_edges(transfers: DataFrame) -> DataFrame:
    """One row per unordered address pair: src < dst (equal for a self-transfer), transfers, latest value.

    The latest transfer is the one with the latest date (NULL dates earliest),
    then the greatest transaction id.
    """
    latest = F.max(
        F.struct(
            F.col("transaction_date").isNotNull().alias("_dated"),
            F.col("transaction_date"),
            F.col("transaction_id"),
            F.col("value_usd"),
        )
    )
    return (
        _with_ends(transfers)
        .select(
            F.least("from_address", "to_address").alias("src"),
            F.greatest("from_address", "to_address").alias("dst"),
            "transaction_date",
            "transaction_id",
            "value_usd",
        )
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("transfers"), latest.alias("_latest"))
        .select("src", "dst", "transfers", F.col("_latest.value_usd").alias("value_usd"))
    )


def address_components(transfers: DataFrame) -> DataFrame:
    """Every vertex with its component (smallest address in it) and the component's size."""
    ends = _with_ends(transfers).select("from_address", "to_address")
    vertices = (
        ends.select(F.col("from_address").alias("address"))
        .unionByName(ends.select(F.col("to_address").alias("address")))
        .distinct()
    )
    parents = connected_components(ends).withColumnRenamed("vertex", "address")
    labelled = vertices.join(parents, "address", "left").select(
        "address", F.coalesce(F.col("component"), F.col("address")).alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("address", "component", "size")
