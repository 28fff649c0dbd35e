"""Views of address clusters and watch-listed addresses for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finsentry.operators.crypto import watched_addresses


def component_summary(transfers: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: addresses, transfers inside it, exact value total and active period."""
    inside = (
        transfers.filter(F.col("from_address").isNotNull() & F.col("to_address").isNotNull())
        .join(components.select(F.col("address").alias("from_address"), "component"), "from_address")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("transfers"),
            F.sum("value_usd").alias("total_value_usd"),
            F.min("transaction_date").alias("first_at"),
            F.max("transaction_date").alias("last_at"),
        )
    )
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("addresses"))
    return sizes.join(inside, "component", "left").select(
        "component",
        "addresses",
        F.coalesce(F.col("transfers"), F.lit(0)).cast("long").alias("transfers"),
        F.col("total_value_usd").cast("decimal(28,8)").alias("total_value_usd"),
        "first_at",
        "last_at",
    )


def top_components(summary: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` components with most addresses, then most transfers, then the smaller label.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a merge of
    those; the rank window only sees the ``k`` chosen rows.
    """
    order = [F.col("addresses").desc(), F.col("transfers").desc(), F.col("component").asc()]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "component",
        "addresses",
        "transfers",
    )


def watchlist_clusters(components: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every vertex whose component holds a listed address, with the number of listed members."""
    watched = watched_addresses(watchlist).withColumn("listed", F.lit(True))
    tagged = components.join(watched, "address", "left")
    hot = (
        tagged.filter(F.col("listed"))
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("watched"))
    )
    return tagged.join(hot, "component").select(
        "address", "component", "size", "watched", F.coalesce(F.col("listed"), F.lit(False)).alias("listed")
    )


def watchlist_exposure(transfers: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per distinct listed address: transfers and value out and in, counterparties and dates.

    Transfers are first reduced to those touching a listed address, by joins
    with the (broadcast when small) list on each end.
    """
    watched = watched_addresses(watchlist)
    base = transfers.select("from_address", "to_address", "value_usd", "transaction_date")
    out_side = base.join(watched.withColumnRenamed("address", "from_address"), "from_address").select(
        F.col("from_address").alias("address"),
        F.lit(1).alias("_out"),
        F.lit(0).alias("_in"),
        F.col("value_usd").alias("_v_out"),
        F.lit(None).cast("decimal(18,8)").alias("_v_in"),
        F.col("to_address").alias("_other"),
        "transaction_date",
    )
    in_side = base.join(watched.withColumnRenamed("address", "to_address"), "to_address").select(
        F.col("to_address").alias("address"),
        F.lit(0).alias("_out"),
        F.lit(1).alias("_in"),
        F.lit(None).cast("decimal(18,8)").alias("_v_out"),
        F.col("value_usd").alias("_v_in"),
        F.col("from_address").alias("_other"),
        "transaction_date",
    )
    touches = out_side.unionByName(in_side)
    activity = touches.groupBy("address").agg(
        F.sum("_out").alias("transfers_out"),
        F.sum("_in").alias("transfers_in"),
        F.sum("_v_out").alias("value_out"),
        F.sum("_v_in").alias("value_in"),
        F.min("transaction_date").alias("first_at"),
        F.max("transaction_date").alias("last_at"),
    )
    partners = (
        touches.filter(F.col("_other").isNotNull() & (F.col("_other") != F.col("address")))
        .select("address", "_other")
        .distinct()
        .groupBy("address")
        .agg(F.count(F.lit(1)).alias("counterparties"))
    )
    zero = F.lit(0).cast("decimal(28,8)")
    return (
        watched.join(activity, "address", "left")
        .join(partners, "address", "left")
        .select(
            "address",
            F.coalesce(F.col("transfers_out"), F.lit(0)).cast("long").alias("transfers_out"),
            F.coalesce(F.col("transfers_in"), F.lit(0)).cast("long").alias("transfers_in"),
            F.coalesce(F.col("value_out").cast("decimal(28,8)"), zero).alias("value_out"),
            F.coalesce(F.col("value_in").cast("decimal(28,8)"), zero).alias("value_in"),
            F.coalesce(F.col("counterparties"), F.lit(0)).cast("long").alias("counterparties"),
            "first_at",
            "last_at",
        )
    )


def crypto_fan_in(transfers: DataFrame, min_senders: int = 5) -> DataFrame:
    """Receiving addresses paid by at least ``min_senders`` distinct senders, with volume and period.

    The mirror of fan-out: many sources paying one address is the shape of
    collection and mixing.  Exact distinct counts from two aggregations, first
    per (receiver, sender) and then per receiver, so a receiver with very many
    senders is combined map-side instead of gathered in one task.
    """
    per_sender = (
        transfers.filter(F.col("to_address").isNotNull() & F.col("from_address").isNotNull())
        .groupBy("to_address", "from_address")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("value_usd").alias("_v"),
            F.min("transaction_date").alias("_first"),
            F.max("transaction_date").alias("_last"),
        )
    )
    return (
        per_sender.groupBy("to_address")
        .agg(
            F.count(F.lit(1)).alias("senders"),
            F.sum("_n").alias("transfers"),
            F.sum("_v").cast("decimal(28,8)").alias("total_value_usd"),
            F.min("_first").alias("first_at"),
            F.max("_last").alias("last_at"),
        )
        .filter(F.col("senders") >= min_senders)
    )
