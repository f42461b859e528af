"""Streaming jobs must end with the batch results, whatever the batch sizes
and with a stop and restart in the middle."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import compare
from conftest import data_dir
from curvewise.operators.increments import cumulative_to_daily
from curvewise.plans import feed as feed_plans
from curvewise.plans import reports
from curvewise.sources import read_table
from curvewise.sources.count_feed import feed_clean_records
from curvewise.streaming import feed as feed_stream
from curvewise.streaming import reports as report_stream

FOLDER = "sf0.001"


def land_in_arrival_order(df, order_col: str, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files in ``order_col`` order, like a feed
    arriving over time; returns the file folders in arrival order."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i:03d}")
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_into(paths: list[str], landing: str) -> None:
    os.makedirs(landing, exist_ok=True)
    for p in paths:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, f"{os.path.basename(p)}-{name}"))


@pytest.mark.parametrize("newest_first", [False, True])
def test_feed_stream_with_restart_equals_clean_records(spark, scratch_dir, newest_first):
    feed = read_table(spark, str(data_dir() / FOLDER), "count_feed")
    parts = land_in_arrival_order(feed, "published_at", os.path.join(scratch_dir, "staged"), 6)
    parts = parts[::-1] if newest_first else parts
    landing = os.path.join(scratch_dir, "landing")
    paths = feed_stream.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    move_into(parts[:3], landing)
    feed_stream.start_feed_to_table(spark, landing, paths, max_files=1)
    move_into(parts[3:], landing)
    feed_stream.start_feed_to_table(spark, landing, paths, max_files=2)
    got = feed_stream.fed_table(spark, paths).toPandas()
    assert got.record_id.is_unique
    assert compare(got, feed_clean_records(feed).toPandas()) == []
    rejects = feed_stream.fed_rejects(spark, paths).toPandas()
    assert len(rejects) == feed.dropDuplicates(["record_id"]).count() - len(got)


def test_place_increment_stream_matches_merge(spark, scratch_dir):
    folder = str(data_dir() / FOLDER)
    feed = read_table(spark, folder, "count_feed")
    wide = read_table(spark, folder, "place_totals")
    lookup = read_table(spark, folder, "country_continents")
    parts = land_in_arrival_order(feed, "published_at", os.path.join(scratch_dir, "staged"), 4)
    landing = os.path.join(scratch_dir, "landing")
    paths = feed_stream.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    move_into(parts[:2], landing)
    feed_stream.start_place_increments(spark, landing, wide, paths, max_files=1)
    move_into(parts[2:], landing)
    feed_stream.start_place_increments(spark, landing, wide, paths, max_files=1)
    got = feed_stream.place_increments_table(spark, paths)

    merged = feed_plans.merge_feed_into_totals(wide, feed)
    expected = (cumulative_to_daily(merged, ["province", "country"], "date", "cumulative", "increment")
                .filter(F.col("source") == "feed")
                .select("province", "country", "entity", "date", "increment"))
    assert compare(got.toPandas(), expected.toPandas()) == []

    cont = feed_stream.continent_cases_table(spark, paths, lookup)
    exp_cont = (expected.withColumn("country", F.regexp_replace("country", ",", ""))
                .join(lookup, "country").groupBy("continent", "date")
                .agg(F.sum("increment").cast("bigint").alias("cases")))
    assert compare(cont.toPandas(), exp_cont.toPandas()) == []


@pytest.mark.parametrize("newest_first", [False, True])
def test_outbreak_alerts_equal_plain_python(spark, scratch_dir, newest_first):
    folder = str(data_dir() / FOLDER)
    feed, wide = read_table(spark, folder, "count_feed"), read_table(spark, folder, "place_totals")
    parts = land_in_arrival_order(feed, "published_at", os.path.join(scratch_dir, "staged"), 4)
    parts = parts[::-1] if newest_first else parts
    landing = os.path.join(scratch_dir, "landing")
    paths = feed_stream.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    for some in (parts[:2], parts[2:]):
        move_into(some, landing)
        feed_stream.start_outbreak_alerts(spark, landing, wide, paths, max_files=1)
    got = {tuple(r) for r in feed_stream.outbreak_alerts_table(spark, paths).collect()}

    series = collections.defaultdict(dict)
    for r in feed_plans.merge_feed_into_totals(wide, feed).collect():
        series[r.province, r.country][r.date] = (r.cumulative, r.source)
    expected = set()
    for place, values in series.items():
        total = lambda d: next((values[x][0] for x in sorted(values, reverse=True) if x <= d), None)
        for day in (d for d, (_, source) in values.items() if source == "feed"):
            now, week, fortnight = (total(day - dt.timedelta(days=n)) for n in (0, 7, 14))
            if fortnight is not None:
                new, previous = max(0, now - week), max(0, week - fortnight)
                if new >= 50 and new >= 2 * previous:
                    expected.add((*place, day, new, previous))
    assert expected and got == expected


def test_weekly_stream_equals_batch(spark, scratch_dir):
    areas = read_table(spark, str(data_dir() / "odd"), "area_reports")
    parts = land_in_arrival_order(areas, "area_code", os.path.join(scratch_dir, "staged"), 5)
    landing = os.path.join(scratch_dir, "landing")
    paths = feed_stream.StreamPaths(os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck"))
    move_into(parts[:2], landing)
    report_stream.start_weekly_report_means(spark, landing, paths, max_files=1)
    move_into(parts[2:], landing)
    report_stream.start_weekly_report_means(spark, landing, paths, max_files=2)
    got = report_stream.weekly_table(spark, paths).toPandas()
    assert compare(got, reports.weekly_report_means(areas).toPandas()) == []
    assert len(report_stream.weekly_rejects(spark, paths).toPandas()) > 0


@pytest.mark.parametrize("name", ["stream_feed_to_table", "stream_weekly_report_means"])
def test_stream_jobs_run_on_table_folders(spark, name):
    from curvewise import jobs

    assert getattr(jobs, name)(spark, str(data_dir() / FOLDER)).count() > 0
