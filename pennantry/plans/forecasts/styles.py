"""Cluster teams by management style."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from pennantry.functions.facts import is_daily
from pennantry.operators.skew import count_copies
from pennantry.runtime import materialize
from pennantry.sources.season import Season, Source

FEATURE_COLUMNS = ["bench_share", "pitcher_share", "players_used"]

Point = list[float]


def team_style_clusters(
    spark: SparkSession, source: Source, styles: int = 4, seed: int = 7
) -> DataFrame:
    """Group teams into ``styles`` clusters by bench use, reliance on pitching and roster turnover.

    The three features are standardized across all teams and clustered with k-means. Clusters are
    numbered in ascending order of bench use.
    """
    teams = materialize(_build_features(Season.open(spark, source)))
    means, stddevs, variance_flags = teams.agg(
        array([avg(feature) for feature in FEATURE_COLUMNS]),
        array([stddev_pop(feature) for feature in FEATURE_COLUMNS]),
        array([F.min(feature) < F.max(feature) for feature in FEATURE_COLUMNS]),
    ).first()
    if not any(variance_flags):
        return teams.withColumn("cluster", lit(0))
    scaled_features = [
        (col(feature) - mean) / stddev if has_variance else lit(0.0)
        for feature, mean, stddev, has_variance in zip(
            FEATURE_COLUMNS, means, stddevs, variance_flags
        )
    ]
    feature_vector = array_to_vector(array(scaled_features))
    training = count_copies(teams.select(FEATURE_COLUMNS)).withColumn(
        "features", feature_vector
    )
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=styles, seed=seed, weightCol="copies", maxIter=100, tol=0.01, solver="row"
    )
    fitted_centroids = [
        centroid.tolist() for centroid in k_means.fit(training).clusterCenters()
    ]
    centroids = _reseed_empty_clusters(fitted_centroids, styles, teams, scaled_features)
    return teams.withColumn(
        "cluster", _find_nearest_centroid(scaled_features, sorted(centroids))["cluster"]
    )


def _build_features(season: Season) -> DataFrame:
    rules = season.rules
    return (
        season.player_facts.where(is_daily() & col("lineup_slot_id").isNotNull())
        .groupBy("team_id")
        .agg(
            (count_if(rules.is_benched()) / count("*")).alias("bench_share"),
            (count_if(rules.is_pitching()) / count("*")).alias("pitcher_share"),
            count_distinct("player_id").alias("players_used"),
        )
        .join(season.teams.select("team_id"), "team_id")
    )


def _find_nearest_centroid(features: list[Column], centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster`` index."""
    distances = [
        struct(
            sum(
                (feature - coord) ** 2 for feature, coord in zip(features, centroid)
            ).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(distances))


def _reseed_empty_clusters(
    centroids: list[Point], num_clusters: int, teams: DataFrame, features: list[Column]
) -> list[Point]:
    """Reseed each cluster that k-means left empty with the team farthest from its centroid."""
    while True:
        farthest_per_cluster = (
            teams.select(
                _find_nearest_centroid(features, centroids).alias("nearest"),
                array(features).alias("place"),
            )
            .groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.distance", "place")).alias("team"))
            .collect()
        )
        centroids = [centroids[row.cluster] for row in farthest_per_cluster]
        outlier = max(row.team for row in farthest_per_cluster)
        if len(centroids) == num_clusters or outlier.distance < 1e-18:
            return centroids
        centroids.append(outlier.place)
