"""Segments of traders with similar behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.schema import PURCHASE

SEEDS = 8
"""Runs of k-means from different starts; the one with the least sum of squares counts."""


def trader_profiles(routed: DataFrame) -> DataFrame:
    """Per trader: number of trades, share of purchases and mean price, over trades with a price above 0."""
    return routed.where(F.col("person_name").isNotNull() & (F.col("price") > 0)).groupBy("person_name").agg(
        F.count("*").alias("n_trades"), F.avg((F.col("operation") == PURCHASE).cast("double")).alias("purchase_share"),
        F.avg("price").alias("mean_price"))


def segment_traders(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Put every trader in one of at most ``k`` segments, numbered from 0.

    Traders are compared by the logarithms of trades and mean price and by the share of purchases, each standardised. k-means runs on the
    cluster, so only the segments' centres pass through the driver. ``profiles`` is read several times and should be stored.
    """
    features = {"n_trades": F.log("n_trades"), "purchase_share": F.col("purchase_share"), "mean_price": F.log("mean_price")}
    spread = profiles.agg(*(f(value).alias(f"{name}_{f.__name__}") for name, value in features.items() for f in (F.avg, F.stddev_pop))).first()
    if spread["n_trades_avg"] is None:
        return profiles.withColumn("segment", F.lit(0))

    def standardised(name: str, value: Column) -> Column:
        deviation = spread[f"{name}_stddev_pop"]
        return (value - spread[f"{name}_avg"]) / deviation if deviation > 1e-12 else F.lit(0.0)

    placed = profiles.withColumn("position", array_to_vector(F.array(*(standardised(n, v) for n, v in features.items()))))
    means = KMeans(k=k, featuresCol="position", predictionCol="segment", maxIter=50, tol=1e-5)
    models = [means.setSeed(seed).fit(placed) for seed in range(SEEDS)] if k > 1 else []
    if not models:
        return profiles.withColumn("segment", F.lit(0))
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(placed).drop("position")
