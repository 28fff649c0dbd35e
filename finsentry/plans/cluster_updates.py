"""Stored address clusters, kept current as transfers arrive.

The table is a versioned snapshot of (address, component, size, first_component).
A batch of transfers touches it only through the clusters at the ends of its
transfers: these are joined into a small graph of clusters, whose components say
which of them are now one.  Earlier transfers are not read again.
``first_component`` is the cluster that an address had when the table was started,
NULL for later ones, so that growth and mergers can be reported at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finsentry.functions.components import connected_components
from finsentry.operators.graph import address_components
from finsentry.sources.snapshots import publish_snapshot, read_snapshot

CLUSTERS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("component", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("first_component", T.StringType()),
    ]
)


def start_clusters(transfers: DataFrame, table_dir: str) -> None:
    """Store the clusters of ``transfers`` as the table's next version."""
    publish_snapshot(address_components(transfers).withColumn("first_component", F.col("component")), table_dir)


def read_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored clusters; no rows when there are none yet."""
    stored = read_snapshot(spark, table_dir, CLUSTERS)
    return spark.createDataFrame([], CLUSTERS) if stored is None else stored


def fold_in(transfers: DataFrame, table_dir: str) -> bool:
    """Bring the stored clusters up to date with a batch of transfers; False when it changes nothing.

    A new version is published last, so a batch that fails half-way can be run again,
    and one that is replayed finds all its addresses joined already.  Transfers with a
    NULL end are ignored.
    """
    stored = read_clusters(transfers.sparkSession, table_dir)
    ends = transfers.select("from_address", "to_address").dropna().distinct()
    seen = ends.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct()
    # An address that no cluster holds is a cluster of its own until it is joined.
    nodes = (
        seen.join(stored.select("address", "component"), "address", "left")
        .select("address", F.coalesce("component", "address").alias("node"), F.col("component").isNull().alias("new"))
        .cache()
    )
    links = ends.join(nodes.select(F.col("address").alias("from_address"), F.col("node").alias("a")), "from_address").join(
        nodes.select(F.col("address").alias("to_address"), F.col("node").alias("b")), "to_address"
    )
    joined = connected_components(links.select("a", "b")).cache()
    added = nodes.filter("new").select("address", F.col("node").alias("component"), F.lit(None).cast("string").alias("first_component"))
    changed = not (joined.isEmpty() and added.isEmpty())
    if changed:
        rows = stored.select("address", "component", "first_component").unionByName(added)
        rows = rows.join(joined.select(F.col("vertex").alias("component"), F.col("component").alias("into")), "component", "left")
        rows = rows.select("address", F.coalesce("into", "component").alias("component"), "first_component")
        sizes = rows.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        publish_snapshot(rows.join(sizes, "component").select(*CLUSTERS.names), table_dir)
    nodes.unpersist()
    joined.unpersist()
    return changed


def changed_clusters(clusters: DataFrame) -> DataFrame:
    """The clusters that grew or merged since the table was started: size, merged clusters and added addresses."""
    return (
        clusters.groupBy("component", "first_component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("component")
        .agg(
            F.sum("n").alias("size"),
            F.count("first_component").alias("merged"),
            F.coalesce(F.sum(F.when(F.col("first_component").isNull(), F.col("n"))), F.lit(0)).alias("added"),
        )
        .filter("merged > 1 OR added > 0")
    )
