"""Matrices of several years, feeds of one month, and plain-Python results of the situation reports."""

from __future__ import annotations

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from curvewise import jobs
from curvewise.functions.calendar import parse_report_time
from curvewise.plans import continents, feed, matrix
from curvewise.sinks.keyvalue import TableKeyValueStore
from curvewise.sources import read_table
from curvewise.sources.place_matrix import load_place_matrix

FOLDER = "sf0.001"


def matrix_of(spark, n_days, n_rows=20):
    """A matrix whose places grow by a square law and fall back once; names repeat."""
    first = dt.date(2020, 1, 22)
    days = [first + dt.timedelta(days=i) for i in range(n_days)]
    rows = [(f"p{r % 15}" if r % 4 else None, f"c{r % 3}", 1.0, 1.0,
             *[(i * i * (r + 1)) // 7 - (500 * r if i == 40 else 0) for i in range(n_days)]) for r in range(n_rows)]
    schema = "province string, country string, lat double, lng double, " + ", ".join(f"day_{d:%Y_%m_%d} long" for d in days)
    return spark.createDataFrame(rows, schema), days, rows


def test_matrix_of_1200_days(spark):
    """Every job on the matrix over more than three years, against plain Python."""
    wide, days, rows = matrix_of(spark, 1200)
    new = [[row[4]] + [max(0, b - a) for a, b in zip(row[4:], row[5:])] for row in rows]
    assert load_place_matrix(wide).count() == 20 * 1200

    def slope(y):
        mx, my = (len(y) - 1) / 2, sum(y) / len(y)
        return sum((i - mx) * (v - my) for i, v in enumerate(y)) / sum((i - mx) ** 2 for i in range(len(y)))

    def total(key):
        sums = collections.defaultdict(lambda: [0] * 1200)
        for row, series in zip(rows, new):
            sums[key(row)] = [a + b for a, b in zip(sums[key(row)], series)]
        return sums

    entities, countries = total(lambda r: r[0] or r[1]), total(lambda r: r[1])
    daily = {(r.entity, r.date): r.cases for r in matrix.entity_daily_increments(wide).collect()}
    assert daily == {(e, d): v for e, y in entities.items() for d, v in list(zip(days, y))[1:]}
    found = sorted(r.slope for r in matrix.place_trend_slopes(wide).collect())
    assert found == pytest.approx(sorted(map(slope, new)))
    assert sorted(r.slope for r in matrix.place_trend_diagnostics(wide).collect()) == pytest.approx(found)
    assert matrix.place_trend_forecast(wide).count() == 20 * 7
    ranking = {r.country: (r.total_cases, r.slope) for r in matrix.country_trend_ranking(wide).collect()}
    assert {c: (sum(y), pytest.approx(slope(y))) for c, y in countries.items()} == ranking
    months = {(r.year, r.month, r.entity): (r.n_days, r.slope) for r in matrix.entity_monthly_slopes(wide).collect()}
    assert len(months) == len(entities) * len({(d.year, d.month) for d in days[1:]})
    for (year, month, entity), result in months.items():
        y = [v for d, v in list(zip(days, entities[entity]))[1:] if (d.year, d.month) == (year, month)]
        assert result == (len(y), pytest.approx(slope(y)))
    lookup = spark.createDataFrame([("c0", "Asia"), ("c1", "Europe"), ("c1", "Europe")], "country string, continent string")
    found = {(r.continent, r.date): (r.cases, r.places) for r in continents.continent_daily_new_cases(wide, lookup).collect()}
    places = collections.Counter(r[1] for r in rows)
    assert found == {(name, d): (times * v, times * places[c]) for c, name, times in (("c0", "Asia", 1), ("c1", "Europe", 2))
                     for d, v in zip(days, countries[c])}


def one_month(table, month):
    return table.where(F.col("report_date").startswith(f"{month}/"))


def test_reports_keep_their_days_for_a_feed_of_one_month(spark):
    folder = str(data_dir() / FOLDER)
    wide, fed = read_table(spark, folder, "place_totals"), read_table(spark, folder, "count_feed")
    last = feed.feed_dense_cumulative(wide, one_month(fed, 6)).agg(F.max("date")).first()[0]
    assert last == dt.date(2020, 7, 31)
    july = feed.feed_gap_report(wide, one_month(fed, 7)).where("days_missing + days_reported != 61")
    assert july.isEmpty()
    assert feed.matrix_feed_reconciliation(wide, one_month(fed, 7)).isEmpty()
    assert feed.matrix_feed_reconciliation(wide.select(*wide.columns[:40]), fed).isEmpty()


def test_situation_and_peaks_equal_plain_python(spark):
    folder = str(data_dir() / FOLDER)
    series = collections.defaultdict(dict)
    for r in jobs.feed_dense_cumulative(spark, folder).collect():
        series[r.province, r.country][r.date] = (r.cumulative, r.filled)
    end, day = dt.date(2020, 7, 31), dt.timedelta(days=1)
    new = {place: {d: max(0, s[d][0] - s[d - day][0]) for d in s if d - day in s} for place, s in series.items()}
    peaks = {(r.province, r.country): r for r in jobs.place_outbreak_peaks(spark, folder).collect()}
    assert set(peaks) == {p for p, s in series.items() if len(s) > 1}
    for place, r in peaks.items():
        week = {d: sum(new[place].get(d - i * day, 0) for i in range(7)) for d in new[place]}
        most = max(week.values())
        assert (r.peak_cases, r.latest_cases) == (most, week[end])
        assert r.peak_date == (min(d for d, v in week.items() if v == most) if most else None)
    found = {r.country: r for r in jobs.country_situation_report(spark, folder).collect()}
    assert set(found) == {c for _, c in series}
    for country, r in found.items():
        own = [p for p in series if p[1] == country]
        used = [p for p in own if not p[0]] or own
        recent = lambda a, b: sum(new[p].get(end - i * day, 0) for p in used for i in range(a, b))
        assert (r.total_cases, r.new_7d, r.previous_7d) == (sum(series[p][end][0] for p in used), recent(0, 7), recent(7, 14))
        assert r.last_reported == max(d for p in used for d, (_, filled) in series[p].items() if not filled)


def test_doubling_times_equal_plain_python(spark):
    folder = str(data_dir() / FOLDER)
    places, totals = collections.defaultdict(set), collections.defaultdict(int)
    dense = jobs.feed_dense_cumulative(spark, folder).collect()
    for r in dense:
        places[r.country].add(r.province)
    for r in dense:
        if not r.province or not any(not p for p in places[r.country]):
            totals[r.country, r.date] += r.cumulative
    found = {(r.country, r.date): (r.total_cases, r.doubling_days) for r in jobs.country_doubling_times(spark, folder).collect()}
    days = collections.defaultdict(list)
    for (country, date), total in sorted(totals.items()):
        half = [d for d, v in days[country] if 2 * v <= total]
        days[country].append((date, total))
        assert found.pop((country, date)) == (total, (date - half[-1]).days if half and total > 0 else None)
    assert not found


def test_weekly_testing_report(spark):
    rows = [("2020-03-01T17:00:00", "A", 10, 100, 5, 1), ("2020-03-02T17:00:00", "A", 8, 90, 9, None),
            ("2020-03-02T18:00:00", "A", 14, 120, 6, 2), ("2020-03-02T18:00:00", "A", 15, 110, 4, 3),
            ("2020-03-04T17:00:00", "A", 12, 120, None, None), ("2020-03-09T17:00:00", "A", 20, 120, 7, 1),
            ("bad", "A", 99, 999, 99, 9), ("2020-03-02T17:00:00", "B", 1, 1, 1, 1)]
    raw = spark.createDataFrame(rows, "report_time string, area_code string, total_cases long, tests long, total_hospitalized long, intensive_care long")
    from curvewise.plans.reports import area_weekly_testing_report
    found = [tuple(r) for r in area_weekly_testing_report(raw).orderBy("week").collect()]
    assert found == [("A", 2020, 10, 5, 20, 0.25, 6, 3), ("A", 2020, 11, 8, 0, None, 7, 1)]


def test_report_time_with_a_trailing_newline_is_refused(spark):
    df = spark.createDataFrame([("2020-03-01T17:00:00\n",), ("2020-03-01T17:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_report_time("t")).collect()] == [True, False]


def test_store_with_other_columns_is_not_taken_for_an_empty_one(spark, scratch_dir):
    spark.createDataFrame([(1, "a", "b")], "db int, name string, value string").write.partitionBy("db").parquet(f"{scratch_dir}/store")
    with pytest.raises(Exception):
        TableKeyValueStore(spark, f"{scratch_dir}/store").read().count()
    assert TableKeyValueStore(spark, f"{scratch_dir}/absent").read().isEmpty()
