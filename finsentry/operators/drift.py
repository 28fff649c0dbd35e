"""How far the features of incoming requests have moved from those a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finsentry import defaults as D
from finsentry.operators.scoring import parse_requests

RANGES = 256  # ranges of values per feature, each a window of its own


def feature_drift(cards: DataFrame, requests: DataFrame, features: Sequence[str] = D.FRAUD_FEATURES) -> DataFrame:
    """Per feature the two-sample Kolmogorov-Smirnov distance between card values and valid requests.

    All features are handled in one keyed pass: rows are counted per (feature,
    value), and running totals follow the values within ranges cut at approximate
    quantiles, so no window holds a whole feature.  NULL and NaN values are left out.
    """
    valid = parse_requests(requests, features).filter("valid")
    sides = [
        side.select(F.lit(name).alias("_side"), *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in features])
        for name, side in (("card", cards), ("request", valid))
    ]
    both = sides[0].unionByName(sides[1]).cache()
    cuts = both.approxQuantile(list(features), [k / RANGES for k in range(1, RANGES)], 1 / (4 * RANGES))
    splits = [[float("-inf"), *sorted(set(c)), float("inf")] if c else [float("-inf"), 0.0, float("inf")] for c in cuts]
    ranges = [f"_range_{c}" for c in features]
    ranged = Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=ranges, handleInvalid="keep").transform(both)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(r).alias("range"), F.col(c).alias("value")) for c, r in zip(features, ranges)]
    counts = (
        ranged.select("_side", F.inline(F.array(*entries)))
        .groupBy("feature", "range", "value")
        .agg(F.count_if(F.col("_side") == "card").alias("a"), F.count_if(F.col("_side") == "request").alias("b"))
    )
    counts = counts.filter(F.col("value").isNotNull()).checkpoint()
    both.unpersist()

    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    offsets = (
        counts.groupBy("feature", "range")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .select(
            "feature",
            "range",
            F.coalesce(F.sum("a").over(earlier), F.lit(0)).alias("a_before"),
            F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias("b_before"),
            F.sum("a").over(whole).alias("n_cards"),
            F.sum("b").over(whole).alias("n_requests"),
        )
    )
    upto = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    distance = F.abs(
        F.try_divide(F.col("a_before") + F.sum("a").over(upto), F.col("n_cards"))
        - F.try_divide(F.col("b_before") + F.sum("b").over(upto), F.col("n_requests"))
    )
    found = (
        counts.join(F.broadcast(offsets), ["feature", "range"])
        .select("feature", "n_cards", "n_requests", distance.alias("distance"))
        .groupBy("feature")
        .agg(F.max("n_cards").alias("n_cards"), F.max("n_requests").alias("n_requests"), F.max("distance").alias("drift"))
    )
    names = cards.sparkSession.createDataFrame([(c,) for c in features], "feature string")
    zero = F.lit(0).cast("long")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n_cards", zero).alias("n_cards"), F.coalesce("n_requests", zero).alias("n_requests"), "drift"
    )
