"""Sinks (key-value store, result folders) and the approximate aggregates."""

from __future__ import annotations

import json
import math
import os

import pandas as pd

from conftest import data_dir
from curvewise import jobs
from curvewise.sinks.files import write_lines
from curvewise.sinks.keyvalue import TableKeyValueStore, write_key_value

FOLDER = "sf0.001"


def records(spark):
    rows = [(1, "(A,9)", "old", 1), (1, "(A,9)", "new", 2), (1, "(B,9)", "b", 1),
            (4, "Naive month: 0 State: X", "x", 202001)]
    return spark.createDataFrame(rows, "db int, key string, value string, ord bigint")


def test_table_store_upsert_is_idempotent(spark, scratch_dir):
    store = TableKeyValueStore(spark, os.path.join(scratch_dir, "kv"))
    summary = {r.db: (r.keys, r.records) for r in store.upsert(records(spark)).collect()}
    assert summary == {1: (2, 3), 4: (1, 1)}
    first = sorted(map(tuple, store.read().collect()))
    store.upsert(records(spark))
    assert sorted(map(tuple, store.read().collect())) == first
    assert (1, "(A,9)", "new") in first
    later = spark.createDataFrame([(1, "(C,9)", "c", 1)], "db int, key string, value string, ord bigint")
    store.upsert(later)
    keys = {(r.db, r.key) for r in store.read().collect()}
    assert keys == {(1, "(A,9)"), (1, "(B,9)"), (1, "(C,9)"), (4, "Naive month: 0 State: X")}


class FileClient:
    """Stand-in for a key-value server: appends each write to a local file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"client-{os.getpid()}-{id(self)}.jsonl")

    def set_many(self, db, pairs):
        with open(self.path, "a") as f:
            for k, v in pairs:
                f.write(json.dumps([db, k, v]) + "\n")

    def close(self):
        pass


def test_client_writer_sends_last_value_per_key(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "clients")
    os.makedirs(folder)
    write_key_value(records(spark), lambda: FileClient(folder))
    sent = [json.loads(line) for name in os.listdir(folder)
            for line in open(os.path.join(folder, name))]
    assert sorted(map(tuple, sent)) == [(1, "(A,9)", "new"), (1, "(B,9)", "b"),
                                        (4, "Naive month: 0 State: X", "x")]


def test_result_folders_are_replaced(spark, scratch_dir):
    lines = spark.createDataFrame([("query1", "a"), ("query1", "b"), ("query2", "c")],
                                  "result string, line string")
    root = os.path.join(scratch_dir, "results")
    write_lines(lines, root)
    write_lines(lines.filter("line != 'b'"), root)
    assert sorted(r.value for r in spark.read.text(f"{root}/query1").collect()) == ["a"]
    assert sorted(r.value for r in spark.read.text(f"{root}/query2").collect()) == ["c"]


def test_run_all_reports_counts_match_queries(spark, scratch_dir):
    folder = str(data_dir() / FOLDER)
    out = {r.result: (r.db, r.records) for r in
           jobs.run_all_reports(spark, folder, os.path.join(scratch_dir, "results")).collect()}
    assert [out[k][0] for k in ("query1", "query2", "query3_library", "query3_lloyd")] == [1, 2, 3, 4]
    assert out["query1"][1] == jobs.weekly_report_means(spark, folder).count()
    assert out["query3_lloyd"][1] == jobs.monthly_trend_clusters_lloyd(spark, folder).count()
    lines = spark.read.text(os.path.join(scratch_dir, "results", "query2")).count()
    assert lines == out["query2"][1]


def test_approx_reporting_places_within_ten_percent(spark):
    folder = str(data_dir() / "sf0.01")
    got = jobs.approx_reporting_places(spark, folder).toPandas()
    clean = jobs.feed_clean_records(spark, folder).toPandas()
    clean["place"] = clean.province.fillna("\0") + "|" + clean.country
    exact = clean.groupby(["country", "date"]).agg(n=("place", "nunique"), r=("place", "size")).reset_index()
    merged = got.merge(exact, on=["country", "date"])
    assert len(merged) == len(got) == len(exact)
    assert (merged.records == merged.r).all()
    assert ((merged.places - merged.n).abs() <= 0.1 * merged.n).all()


def test_approx_quantiles_within_rank_tolerance(spark):
    folder = str(data_dir() / "sf0.001")
    got = jobs.approx_continent_weekly_quantiles(spark, folder).toPandas()
    inc = jobs.place_daily_increments(spark, folder).toPandas()
    lookup = jobs.load_continent_lookup(spark, folder).toPandas()
    inc["country"] = inc.country.str.replace(",", "", regex=False)
    vals = inc.merge(lookup, on="country")
    cal = jobs.day_calendar(spark, folder).toPandas()[["date", "week_year", "week"]].dropna()
    vals = vals.merge(cal.drop_duplicates("date"), on="date")
    for row in got.itertuples():
        v = sorted(vals[(vals.continent == row.continent) & (vals.week_year == row.week_year)
                        & (vals.week == row.week)].increment.tolist())
        assert len(v) == row.n_values
        for q, answer in ((0.5, row.median_cases), (0.9, row.p90_cases)):
            rank = math.ceil(q * len(v))
            tol = math.ceil(0.01 * len(v))
            allowed = set(v[max(0, rank - 1 - tol): rank + tol])
            assert answer in allowed
    assert isinstance(got, pd.DataFrame)
