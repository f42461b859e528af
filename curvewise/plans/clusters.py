"""Monthly k-means of the places' trend slopes.

Points are per-month slopes of daily new cases per place name: the 50
steepest per month for the published report, or every place.  Two methods
are offered: a fixed-start Lloyd iteration (reproducible; one job per iteration
for all places, none of its own for the top 50) and MLlib's k-means (one model per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.operators.best_split import least_costs
from curvewise.operators.kmeans import (
    LloydResult, assign, cluster_summary, clustering_cost, library_kmeans_centres, lloyd, lloyd_of_small_groups, range_init)
from curvewise.plans.matrix import top_per_month

MONTH = ["year", "month"]
K = 4
ITERATIONS = 20
TOP = 50


def monthly_points(slopes: DataFrame, top: int | None = TOP) -> DataFrame:
    """(year, month, entity, slope) points: the top ``top`` per month, or all
    non-NULL slopes when ``top`` is None."""
    if top is None:
        return slopes.filter(F.col("slope").isNotNull()).select(*MONTH, "entity", "slope")
    return top_per_month(slopes, top).select(*MONTH, "entity", "slope")


def monthly_range_init(slopes: DataFrame, k: int = K) -> DataFrame:
    """Starting centres per month: k points spread evenly over the top-50 range."""
    return range_init(monthly_points(slopes), MONTH, k)


def top_clusters(slopes: DataFrame, k: int = K, iterations: int = ITERATIONS) -> LloydResult:
    """Lloyd clustering of each month's top 50."""
    return lloyd_of_small_groups(monthly_points(slopes), MONTH, k, iterations)


def monthly_trend_clusters_lloyd(slopes: DataFrame, k: int = K,
                                 iterations: int = ITERATIONS) -> DataFrame:
    """Per month, the top-50 places and their Lloyd cluster index."""
    result = top_clusters(slopes, k, iterations)
    return result.labels.select(*MONTH, "entity", "slope", "cluster")


def monthly_lloyd_centres(slopes: DataFrame, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Final centres per month with each cluster's size and slope range."""
    return cluster_summary(top_clusters(slopes, k, iterations))


def lloyd_iteration_trace(slopes: DataFrame, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Every intermediate centre and the cost of the labelling it induces."""
    trace = top_clusters(slopes, k, iterations).trace
    return trace.select(*MONTH, "iteration", "cluster", "centre", "cost")


def monthly_lloyd_cost(slopes: DataFrame, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Within-cluster sum of squared errors of each month's final clustering."""
    result = top_clusters(slopes, k, iterations)
    return clustering_cost(result.labels, result.centres, MONTH).select(*MONTH, "points", "cost")


def monthly_clusters_all_places(slopes: DataFrame, k: int = K,
                                iterations: int = ITERATIONS) -> DataFrame:
    """The same Lloyd clustering over every place's monthly slope."""
    result = lloyd(monthly_points(slopes, top=None), MONTH, k, iterations)
    return result.labels.select(*MONTH, "entity", "slope", "cluster")


def assign_places_to_monthly_centres(slopes: DataFrame, k: int = K,
                                     iterations: int = ITERATIONS) -> DataFrame:
    """Every place's monthly slope labelled with the centres learned from the top 50."""
    centres = top_clusters(slopes, k, iterations).centres
    labelled = assign(monthly_points(slopes, top=None), centres, MONTH, k)
    return labelled.select(*MONTH, "entity", "slope", "cluster", "distance")


def monthly_trend_clusters_library(slopes: DataFrame, k: int = K, max_iter: int = ITERATIONS,
                                   seed: int = 1) -> DataFrame:
    """Per month, the top-50 places clustered by MLlib's k-means.

    Clusters are numbered by ascending centre so the labels are stable; each
    place takes its nearest learned centre.
    """
    points = monthly_points(slopes)
    centres = library_kmeans_centres(points, MONTH, k, max_iter, seed)
    return assign(points, centres, MONTH, k).select(*MONTH, "entity", "slope", "cluster")


def monthly_clustering_comparison(slopes: DataFrame, k: int = K, iterations: int = ITERATIONS) -> DataFrame:
    """Per month: what each of the two clusterings costs, and the least that any could."""
    points = monthly_points(slopes)
    lloyd_cost = monthly_lloyd_cost(slopes, k, iterations).withColumnRenamed("cost", "lloyd_cost")
    # The variance times the count is the squared distance to the cluster's own mean.
    library_cost = (monthly_trend_clusters_library(slopes, k, iterations).groupBy(*MONTH, "cluster")
                    .agg((F.var_pop("slope") * F.count("slope")).alias("cost"))
                    .groupBy(*MONTH).agg(F.sum("cost").alias("library_cost")))
    return (lloyd_cost.join(library_cost, MONTH).join(least_costs(points, MONTH, k), MONTH)
            .select(*MONTH, "points", "lloyd_cost", "library_cost", "least_cost"))
