"""Cluster sets into peer groups with similar seasonal outage patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from voltledger.schema import SET_KEY
from voltledger.scratch import materialize

_MONTHS = range(1, 13)
_MAX_FIT_ATTEMPTS = 10
# Each k-means iteration lowers the cost, so it converges without an iteration limit.
_UNLIMITED = 2**31 - 1


def build_seasonal_profiles(facts: DataFrame, indicator: str = "ind_dec") -> DataFrame:
    """Compute each set's twelve calendar-month means, normalized by their average, ``mean_level``.

    Sets with a missing calendar month or no outages are excluded.
    """
    means = [avg(when(col("ref_month") == month, col(indicator))) for month in _MONTHS]
    level = col("mean_level")
    return (
        facts.groupBy(*SET_KEY)
        .agg(array(*means).alias("means"))
        .withColumn(
            "mean_level", sum(col("means")[month - 1] for month in _MONTHS) / 12
        )
        .filter(level > 0)
        .select(
            *SET_KEY,
            level,
            transform("means", lambda mean: mean / level).alias("profile"),
        )
    )


def seasonal_peer_groups(
    facts: DataFrame, n_groups: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster the profiles with k-means and compute each set's distance to its centroid."""
    profiles = materialize(
        build_seasonal_profiles(facts).withColumn(
            "features", array_to_vector("profile")
        )
    )
    k = len(profiles.select("profile").distinct().take(n_groups))
    if k > 1:
        clustered = _fit_kmeans(profiles, k, seed).transform(profiles)
    else:
        clustered = profiles.withColumn("group", lit(0))
    centroid = array(*[avg(col("profile")[month - 1]) for month in _MONTHS])
    centroids = clustered.groupBy("group").agg(centroid.alias("centre"))
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    # Safe to broadcast: there are only k centroids.
    return clustered.join(broadcast(centroids), "group").select(
        *SET_KEY,
        "mean_level",
        (col("group") + 1).alias("group_no"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_kmeans(profiles: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed + attempt, maxIter=_UNLIMITED, predictionCol="group"
        )
        model = kmeans.fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"k-means left a group empty in each of {_MAX_FIT_ATTEMPTS} starts"
    )
