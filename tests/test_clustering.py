"""Clustering checked against a plain-Python Lloyd iteration on the real
monthly slopes, plus the laws the clustering must satisfy."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from conftest import data_dir
from curvewise import jobs
from curvewise.operators import kmeans
from curvewise.plans import clusters, matrix
from curvewise.sources import read_table


def brute_force_lloyd(values: list[float], k: int = 4, iterations: int = 20):
    lo, hi = min(values), max(values)
    centres = [lo + (hi - lo) * (i + 0.5) / k for i in range(k)]

    def label(v):
        return min(range(k), key=lambda i: (abs(v - centres[i]), i))

    for _ in range(iterations):
        groups = defaultdict(list)
        for v in values:
            groups[label(v)].append(v)
        centres = [sum(groups[i]) / len(groups[i]) if groups[i] else centres[i] for i in range(k)]
    return [label(v) for v in values], centres


@pytest.fixture(scope="module")
def slopes(spark):
    wide = read_table(spark, str(data_dir() / "sf0.01"), "place_totals")
    return matrix.entity_monthly_slopes(wide).checkpoint()


def test_lloyd_matches_brute_force(slopes):
    labels = clusters.monthly_trend_clusters_lloyd(slopes).toPandas()
    assert len(labels) > 0
    for (_, _), grp in labels.groupby(["year", "month"]):
        grp = grp.sort_values("entity")
        expected, _ = brute_force_lloyd(grp["slope"].tolist())
        assert grp["cluster"].tolist() == expected


def test_trace_cost_never_rises_and_ends_at_final_cost(slopes):
    trace = clusters.lloyd_iteration_trace(slopes).toPandas()
    costs = trace.groupby(["year", "month", "iteration"])["cost"].first().reset_index()
    for _, grp in costs.groupby(["year", "month"]):
        seq = grp.sort_values("iteration")["cost"].tolist()
        assert len(seq) == 21
        assert all(b <= a + 1e-9 * max(1.0, abs(a)) for a, b in zip(seq, seq[1:]))
    final = clusters.monthly_lloyd_cost(slopes).toPandas()
    last = costs[costs.iteration == 20].merge(final, on=["year", "month"])
    assert (abs(last.cost_x - last.cost_y) <= 1e-6 * last.cost_x.abs().clip(lower=1)).all()
    assert (final.points <= 50).all()


def test_clusters_are_intervals_and_sizes_add_up(slopes):
    centres = clusters.monthly_lloyd_centres(slopes).toPandas()
    labels = clusters.monthly_trend_clusters_lloyd(slopes).toPandas()
    for (y, m), grp in centres.groupby(["year", "month"]):
        assert sorted(grp.cluster) == [0, 1, 2, 3]
        pts = labels[(labels.year == y) & (labels.month == m)]
        assert grp.members.sum() == len(pts)
        for row in grp.itertuples():
            if row.members:
                inside = pts[(pts.slope > row.min_slope) & (pts.slope < row.max_slope)]
                assert (inside.cluster == row.cluster).all()


def test_assignment_of_all_places_agrees_with_top50(slopes):
    top = clusters.monthly_trend_clusters_lloyd(slopes).toPandas()
    every = clusters.assign_places_to_monthly_centres(slopes).toPandas()
    merged = top.merge(every, on=["year", "month", "entity"])
    assert len(merged) == len(top)
    assert (merged.cluster_x == merged.cluster_y).all()
    assert (every.distance >= 0).all()


def test_all_places_clustering_matches_brute_force(slopes):
    labels = clusters.monthly_clusters_all_places(slopes).toPandas()
    for _, grp in labels.groupby(["year", "month"]):
        grp = grp.sort_values("entity")
        expected, _ = brute_force_lloyd(grp["slope"].tolist())
        assert grp["cluster"].tolist() == expected


def test_library_kmeans_gives_nearest_centres(spark, slopes):
    from curvewise.operators.kmeans import library_kmeans_centres

    points = clusters.monthly_points(slopes)
    centres = library_kmeans_centres(points, ["year", "month"]).toPandas()
    labels = clusters.monthly_trend_clusters_library(slopes).toPandas()
    assert len(labels) == points.count()
    for row in labels.itertuples():
        cs = centres[(centres.year == row.year) & (centres.month == row.month)].sort_values("cluster")
        dist = [abs(row.slope - c) for c in cs.centre]
        assert dist[row.cluster] == min(dist)


def test_monthly_top_trending_ranks(spark):
    top = jobs.monthly_top_trending(spark, str(data_dir() / "sf0.001")).toPandas()
    for _, grp in top.groupby(["year", "month"]):
        grp = grp.sort_values("rank")
        assert grp["rank"].tolist() == list(range(1, len(grp) + 1))
        assert grp["slope"].is_monotonic_decreasing


def test_large_groups_read_only_the_blocks_between_clusters(spark, monkeypatch):
    """Thousands of points in small blocks, two groups of different size, many equal values."""
    monkeypatch.setattr(kmeans, "LEAST_BLOCK", 50)
    monkeypatch.setattr(kmeans, "BLOCKS", 60)
    rng = random.Random(6)
    points = [("a", round(rng.gauss(0, 3) ** 3, 2)) for _ in range(3000)] + [("b", float(rng.choice([1, 2, 2.5, 40]))) for _ in range(700)]
    result = kmeans.lloyd(spark.createDataFrame([*points, ("a", None)], "g string, slope double"), ["g"])
    found = result.labels.toPandas()
    for group in "ab":
        own = found[found.g == group]
        expected, cost = brute_force_lloyd(own.slope.tolist())
        assert len(own) == sum(g == group for g, _ in points) and own.cluster.tolist() == list(expected)
