"""Cluster teams by their engagement survey scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from rosterlake.measures import kpi
from rosterlake.model.mart import Mart
from rosterlake.session import run_concurrently
from rosterlake.sources.scratch import materialize
from rosterlake.vocabulary import ENGAGEMENT_CATEGORIES

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
# Convergence tolerance: stop once no centroid moves by more than this many score points.
_TOLERANCE = 0.005


def build_team_profiles(mart: Mart) -> DataFrame:
    """Return the five category means for each team that meets the minimum respondent count."""
    return (
        mart.answers("employee_id", "manager_id")
        .where(col("category").isin(*ENGAGEMENT_CATEGORIES.values()))
        .dropna(subset=["manager_id", "score"])
        .groupBy("manager_id")
        .agg(
            kpi.respondents().alias("respondents"),
            *kpi.category_scores(ENGAGEMENT_CATEGORIES),
        )
        .where(col("respondents") >= mart.settings.min_team_size)
        .dropna()
    )


def team_engagement_segments(mart: Mart, num_segments: int = 4) -> DataFrame:
    """Cluster the output of `build_team_profiles` with k-means. Segment 1 has the lowest scores."""
    profiles = materialize(build_team_profiles(mart), "team-profiles")
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(None).cast("int"))
    clustered = profiles.withColumn(
        "cluster", _nearest_centroid(_fit_best_centroids(profiles, num_segments))
    )

    total_score = sum(map(col, ENGAGEMENT_CATEGORIES))
    cluster_scores = clustered.groupBy("cluster").agg(avg(total_score).alias("level"))
    sorted_clusters = cluster_scores.select(
        sort_array(collect_list(struct("level", "cluster")))["cluster"]
    )
    segment = array_position(sorted_clusters.scalar(), col("cluster")).cast("int")
    return clustered.withColumn("segment", segment).drop("cluster")


def _fit_best_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    features_df = profiles.select(
        array_to_vector(array(*ENGAGEMENT_CATEGORIES)).alias("features")
    )

    def fit(seed: int) -> KMeansModel:
        # Unlike the block solver, the row solver handles fewer distinct points than clusters.
        return KMeans(k=k, seed=seed, tol=_TOLERANCE, maxIter=100, solver="row").fit(
            features_df
        )

    models = run_concurrently(profiles.sparkSession, fit, _SEEDS)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(ENGAGEMENT_CATEGORIES, centroid)
            )
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances))
