"""Compare and cluster batters by scoring profile."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebox.models import training
from scorebox.operators.neighbours import nearest_neighbours
from scorebox.scoring.balls import build_ball_rows
from scorebox.sources.scratch import checkpoint_rows

# Profile features: each is the fraction of a batter's deliveries with this many runs off the bat.
SHARES = {"dot_share": 0, "single_share": 1, "four_share": 4, "six_share": 6}


def build_profiles(delivery: DataFrame, min_deliveries: int = 60) -> DataFrame:
    """Build a scoring profile per batter who faced at least ``min_deliveries``, legal or not."""
    delivery_count = F.count("*")
    shares = [
        (F.count_if(F.col("runs") == runs) / delivery_count).alias(name)
        for name, runs in SHARES.items()
    ]
    return (
        build_ball_rows(delivery, ("batter", "runs"))
        .groupBy("batter")
        .agg(*shares, delivery_count.alias("faced"))
        .where(F.col("faced") >= min_deliveries)
        .drop("faced")
    )


def find_similar_batters(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find each batter's exact ``k`` nearest neighbours in :func:`build_profiles` output."""
    points = profiles.select(
        F.col("batter").alias("id"), F.array(*SHARES).alias("point")
    )
    return nearest_neighbours(points, k).withColumnRenamed("id", "batter")


def with_styles(profiles: DataFrame, num_styles: int = 5) -> DataFrame:
    """Add a k-means ``style`` to :func:`build_profiles` output, numbered by ascending run rate."""
    points = checkpoint_rows(
        training.with_features(profiles, [F.col(name) for name in SHARES])
    )
    # MLlib cannot fit fewer than two distinct points.
    if points.select(*SHARES).distinct().count() < 2:
        return profiles.withColumn("style", F.lit(0))
    model = KMeans(k=num_styles, seed=1, maxIter=100, tol=1e-3).fit(points)
    scoring_rates = np.array(model.clusterCenters()) @ list(SHARES.values())
    cluster_to_style = F.lit(scoring_rates.argsort().argsort().tolist())
    style = F.get(cluster_to_style, "prediction").alias("style")
    return model.transform(points).select(*profiles.columns, style)


def style_means(clustered_profiles: DataFrame) -> DataFrame:
    """Return the batter count and mean profile for each style."""
    means = [F.avg(name).alias(name) for name in SHARES]
    return clustered_profiles.groupBy("style").agg(
        F.count("*").alias("batters"), *means
    )
