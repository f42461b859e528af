"""What the jobs leave behind: tables, quarantines, result folders, key-value records.

Each job runs twice, since a rerun must leave the same as one run.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from compare import compare
from conftest import data_dir
from curvewise import jobs
from curvewise.sinks.keyvalue import TableKeyValueStore
from curvewise.sources import read_table


@pytest.mark.parametrize("store, usable, refused", [
    (jobs.store_area_reports, jobs.load_area_reports, jobs.area_report_rejects),
    (jobs.store_place_matrix, jobs.load_place_matrix, jobs.place_matrix_rejects),
    (jobs.store_feed_records, jobs.feed_clean_records, jobs.feed_rejects)])
def test_tables_and_quarantines_are_replaced(spark, scratch_dir, store, usable, refused):
    folder = str(data_dir() / "sf0.001")
    # A first run over other rows, of which nothing may stay.
    store(spark, str(data_dir() / "odd"), scratch_dir)
    stored = store(spark, folder, scratch_dir)
    assert compare(stored.toPandas(), usable(spark, folder).toPandas()) == []
    kept = spark.read.parquet(f"{scratch_dir}/quarantine").toPandas()
    assert len(kept) > 0 and compare(kept, refused(spark, folder).toPandas()) == []


def test_tables_without_rows_are_stored(spark, scratch_dir):
    empty = read_table(spark, str(data_dir() / "sf0.001"), "area_reports").limit(0)
    empty.write.parquet(f"{scratch_dir}/area_reports.parquet")
    assert jobs.store_area_reports(spark, scratch_dir).collect() == []
    assert jobs.publish_weekly_report_means(spark, scratch_dir, f"{scratch_dir}/out").collect() == []


def test_merged_totals_have_one_row_per_place_and_day_after_a_rerun(spark):
    folder = str(data_dir() / "sf0.001")
    first = jobs.store_merged_totals(spark, folder).toPandas()
    again = jobs.store_merged_totals(spark, folder).toPandas()
    assert compare(first, again) == []
    assert not again.duplicated(["province", "country", "date"]).any()


def test_a_feed_of_new_records_keeps_what_earlier_feeds_brought(spark, scratch_dir):
    """The feed comes in two halves, then the first again: the table is that of the whole feed."""
    folder, out = str(data_dir() / "sf0.001"), f"{scratch_dir}/out"
    whole = read_table(spark, folder, "count_feed")
    for number, half in enumerate(["record_id % 2 = 0", "record_id % 2 = 1", "record_id % 2 = 0"]):
        read_table(spark, folder, "place_totals").write.parquet(f"{scratch_dir}/{number}/place_totals.parquet")
        whole.where(half).write.parquet(f"{scratch_dir}/{number}/count_feed.parquet")
        stored = jobs.store_merged_totals(spark, f"{scratch_dir}/{number}", out)
    assert compare(stored.toPandas(), jobs.merge_feed_into_totals(spark, folder).toPandas()) == []


class LostConnection:
    """A key-value client whose server is gone."""

    def set_many(self, db, pairs):
        raise ConnectionError("connection lost")

    def close(self):
        pass


@pytest.mark.parametrize("publish, result, db, quarantine", [
    (jobs.publish_weekly_report_means, "query1", 1, "area_reports"),
    (jobs.publish_continent_weekly_case_stats, "query2", 2, "place_totals"),
    (jobs.publish_monthly_trend_clusters, "query3_lloyd", 4, None)])
def test_reports_are_published_again_after_a_failure(spark, scratch_dir, publish, result, db, quarantine):
    folder = str(data_dir() / "sf0.001")
    with pytest.raises(Exception, match="connection lost"):
        publish(spark, folder, scratch_dir, lambda: LostConnection())
    rows = publish(spark, folder, scratch_dir).count()
    assert spark.read.text(f"{scratch_dir}/{result}").count() == rows
    stored = TableKeyValueStore(spark, jobs.kv_store_path(spark)).read()
    assert stored.where(f"db = {db}").count() > 0
    if quarantine:
        assert spark.read.parquet(f"{scratch_dir}/quarantine/{quarantine}").count() > 0


def test_upserts_leave_other_parts_of_a_database_alone(spark, scratch_dir):
    store = TableKeyValueStore(spark, scratch_dir + "/store")
    schema = "db int, key string, value string, ord bigint"
    store.upsert(spark.createDataFrame([(1, f"k{i}", "old", 1) for i in range(200)], schema))
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(f"{store.root}/data") for f in names if f.endswith(".parquet")}
    before = files()
    store.upsert(spark.createDataFrame([(1, "k7", "new", 1)], schema))
    assert before <= files() and len(files() - before) == 1
    found = {r.key: r.value for r in store.read().collect()}
    assert len(found) == 200 and [k for k, v in found.items() if v == "new"] == ["k7"]


def test_a_write_that_fails_at_any_moment_leaves_the_last_version(spark, scratch_dir, monkeypatch):
    """The n-th step of each write breaks, before or after its files appear; then the write is repeated."""
    schema, parquet = "db int, key string, value string, ord bigint", DataFrameWriter.parquet
    store, expected = TableKeyValueStore(spark, f"{scratch_dir}/store"), {}
    for number, (step, written) in enumerate([(1, False), (1, True), (2, False), (1, True), (2, False), (1, False)]):
        records = [(1 + k % 2, f"k{k}", f"v{number}", 1) for k in range(number, number + 20)]
        calls = []

        def fail(writer, path, *args, **more):
            calls.append(path)
            if len(calls) != step:
                return parquet(writer, path, *args, **more)
            if written:
                parquet(writer, path, *args, **more)
            raise ConnectionError("storage lost")

        monkeypatch.setattr(DataFrameWriter, "parquet", fail)
        with pytest.raises(ConnectionError):
            store.upsert(spark.createDataFrame(records, schema))
        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
        assert {(r.db, r.key): r.value for r in store.read().collect()} == expected
        store.upsert(spark.createDataFrame(records, schema))
        expected |= {(db, key): value for db, key, value, _ in records}
        assert {(r.db, r.key): r.value for r in store.read().collect()} == expected


def test_replaced_databases_hold_nothing_else(spark, scratch_dir):
    schema = "db int, key string, value string, ord bigint"
    store = TableKeyValueStore(spark, f"{scratch_dir}/store")
    store.upsert(spark.createDataFrame([(db, f"k{k}", "old", 1) for db in (1, 2) for k in range(30)], schema))
    for keys in (range(5, 8), range(6, 40), range(0)):
        store.replace(spark.createDataFrame([(2, f"k{k}", "new", 1) for k in keys], schema), [2])
        found = {(r.db, r.key): r.value for r in store.read().collect()}
        assert found == {(1, f"k{k}"): "old" for k in range(30)} | {(2, f"k{k}"): "new" for k in keys}


def test_stopped_run_leaves_no_earlier_results(spark, scratch_dir, monkeypatch):
    folder, results = str(data_dir() / "sf0.001"), ["query1", "query2", "query3_library", "query3_lloyd"]
    for name in [*results, "other"]:
        spark.createDataFrame([("old",)], "line string").write.text(f"{scratch_dir}/{name}")
    monkeypatch.setattr(jobs.exports, "text_lines", lambda reports: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.run_all_reports(spark, folder, scratch_dir)
    assert [spark.read.text(f"{scratch_dir}/{name}").count() for name in [*results, "other"]] == [0, 0, 0, 0, 1]


def test_corrected_reports_replace_what_was_published(spark):
    folder = str(data_dir() / "sf0.001")
    store = TableKeyValueStore(spark, jobs.kv_store_path(spark))
    store.upsert(spark.createDataFrame([(1, "kept", "v", 1), (2, "stale", "v", 1)], "db int, key string, value string, ord bigint"))
    found = {(r.db, r.key): r.change for r in jobs.republish_corrected_reports(spark, folder).collect()}
    stored = {(r.db, r.key): r.value for r in store.read().where("db in (2, 4)").collect()}
    assert set(stored) == {at for at, change in found.items() if change != "removed"}
    assert store.read().where("db = 1 and key = 'kept'").count() == 1
    first = {(r.db, r.key): r.value for r in jobs.key_value_records(spark, folder).where("db in (2, 4)").collect()}
    assert set(first) == {at for at, change in found.items() if change != "added"}
    for at, change in found.items():
        if change in ("same", "changed"):
            assert (first[at] == stored[at]) == (change == "same")
    assert set(found.values()) >= {"added", "changed", "same"}


def test_weekly_stream_without_a_valid_report_has_no_rows(spark, scratch_dir):
    raw = read_table(spark, str(data_dir() / "sf0.001"), "area_reports").limit(5)
    raw.selectExpr("'soon' as report_time", *raw.columns[1:]).write.parquet(f"{scratch_dir}/area_reports.parquet")
    assert jobs.stream_weekly_report_means(spark, scratch_dir, f"{scratch_dir}/progress").collect() == []


def test_streams_take_up_where_they_stopped(spark, scratch_dir):
    folder = str(data_dir() / "sf0.001")
    first = jobs.stream_feed_to_table(spark, folder, scratch_dir).count()
    batches = os.listdir(f"{scratch_dir}/out/records")
    assert jobs.stream_feed_to_table(spark, folder, scratch_dir).count() == first
    assert os.listdir(f"{scratch_dir}/out/records") == batches
