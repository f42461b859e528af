"""Matrix and feed meet as one row per place, so that days are not shuffled or sorted one by one."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from curvewise import jobs, session
from curvewise.plans import feed
from curvewise.sources import read_table


@pytest.mark.parametrize("job", [feed.merge_feed_into_totals, feed.matrix_feed_reconciliation, feed.feed_dense_cumulative])
def test_places_are_shuffled_once_and_unfolded_last(spark, job):
    folder = str(data_dir() / "sf0.001")
    plan = job(read_table(spark, folder, "place_totals"), read_table(spark, folder, "count_feed"))._jdf.queryExecution()
    physical = plan.sparkPlan().toString()
    assert "Window" not in physical and "Join" not in physical
    assert physical.index("Generate") < physical.index("Aggregate")
    assert plan.executedPlan().toString().count("Exchange") == 1


def sorted_tasks(plan) -> int:
    """How many tasks of a finished query gave up grouping in a hash table and sorted their rows."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return sorted_tasks(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return sorted_tasks(plan.plan())
    found = plan.metrics().get("numTasksFallBacked")
    children = plan.children()
    return (found.get().value() if found.isDefined() else 0) + sum(sorted_tasks(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("job", [feed.matrix_feed_reconciliation, feed.dense_series])
def test_many_places_are_gathered_without_sorting_their_records(spark, job):
    wide = spark.range(600).selectExpr("concat('p', id) province", "'c' country", "0d lat", "0d lng", "id day_2020_06_01", "id + 1 day_2020_06_02")
    records = spark.range(1200).selectExpr("id record_id", "concat('p', id % 600) province", "'c' country",
                                           "if(id < 600, '6/1/20', '6/2/20') report_date", "id + 5 cumulative", "timestamp_ntz'2020-06-03 10:00:00' published_at")
    found = job(wide, records)
    assert len(found.collect()) == (1200 if job is feed.matrix_feed_reconciliation else 600)
    assert sorted_tasks(found._jdf.queryExecution().executedPlan()) == 0


@pytest.mark.parametrize("job", [jobs.refreshed_monthly_trend_clusters, jobs.stream_place_daily_increments, jobs.merge_feed_into_totals])
def test_shuffles_begin_with_more_partitions_for_a_larger_feed(spark, monkeypatch, tmp_path, job):
    folder = str(data_dir() / "sf0.001")
    records = read_table(spark, folder, "count_feed").count()
    monkeypatch.setattr(session, "PARTITION_VALUES", records // 20)
    stream = {"progress": str(tmp_path)} if job is jobs.stream_place_daily_increments else {}
    plan = job(spark, folder, **stream)._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"hashpartitioning\(province#\d+, country#\d+, (\d+)\)", plan)]
    assert dealt and min(dealt) > 8
    session.deal_by_size(spark, 0)
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "8"
