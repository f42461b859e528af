"""Small hand-checked examples.  All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from curvewise.functions.calendar import parse_mdy, parse_report_time, with_week
from curvewise.functions.render import double_text
from curvewise.operators.increments import cumulative_to_daily, series_increments
from curvewise.operators.kmeans import lloyd
from curvewise.operators.trend import diagnostics_from_sums, fit_sums
from curvewise.plans import continents, matrix, reports

AREA_COLUMNS = ("report_time string, area_code string, hospitalized_with_symptoms bigint, "
                "intensive_care bigint, total_hospitalized bigint, home_isolation bigint, "
                "total_positive bigint, positive_change bigint, new_positive bigint, "
                "recovered bigint, deaths bigint, total_cases bigint, tests bigint, "
                "people_tested bigint, notes_local string, notes_en string")


def area_rows(spark, rows):
    full = [(t, a, None, None, None, None, None, None, None, r, None, None, s, None, None, None)
            for t, a, r, s in rows]
    return spark.createDataFrame(full, AREA_COLUMNS)


def five_days(spark):
    days = [dt.date(2020, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    rec = [1, 2, 6, 10, 20]
    tests = [10, 20, 60, 100, 300]
    return area_rows(spark, [(f"{d.isoformat()}T17:00:00", "A", r, t)
                             for d, r, t in zip(days, rec, tests)])


def test_sunday_and_iso_weekly_means(spark):
    sunday = {(r.week): (r.avg_recovered, r.avg_tests)
              for r in reports.weekly_report_means(five_days(spark)).collect()}
    assert sunday == {9: (3.0, 30.0), 10: (15.0, 200.0)}
    iso = {(r.week): (r.avg_recovered, r.avg_tests)
           for r in reports.weekly_report_means(five_days(spark), week_start="iso").collect()}
    assert iso == {9: (4.75, 47.5), 10: (20.0, 300.0)}


def test_weekly_means_skip_bad_rows_and_count_repeats(spark):
    rows = [("2020-03-02T17:00:00", "A", 2, 20), ("2020-03-02T17:00:00", "A", 2, 20),
            ("2020-03-03T18:00:00", "A", 5, 50), ("report_time", None, None, None),
            ("2020-03-04T17:00:00", "A", None, 7), ("2020-02-30T17:00:00", "A", 9, 9)]
    out = reports.weekly_report_means(area_rows(spark, rows)).collect()
    assert [(r.week, r.avg_recovered, r.avg_tests) for r in out] == [(10, 3.0, 30.0)]


def test_week_boundaries(spark):
    days = [dt.date(2020, 12, 26), dt.date(2020, 12, 27), dt.date(2021, 1, 3), dt.date(2022, 12, 31)]
    df = with_week(spark.createDataFrame([(d,) for d in days], "date date"))
    got = {r.date: (r.week_year, r.week) for r in df.collect()}
    assert got == {days[0]: (2020, 52), days[1]: (2021, 1), days[2]: (2021, 2), days[3]: (2022, 53)}


def test_strict_parsers(spark):
    texts = ["6/1/20", "06/01/20", "2/30/20", "2020-06-01", "6/1/2020", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_mdy("t").alias("d"))
    got = {r.t: r.d for r in df.collect()}
    assert got["6/1/20"] == dt.date(2020, 6, 1) and got["06/01/20"] == dt.date(2020, 6, 1)
    assert got["2/30/20"] is None and got["2020-06-01"] is None and got["6/1/2020"] is None
    times = ["2020-02-24T17:00:00", "2020-02-24T24:00:00", "2020-02-24 17:00:00", "2020-02-24T17:00:60"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(
        "t", parse_report_time("t").alias("ts"))
    got = {r.t: r.ts for r in df.collect()}
    assert got[times[0]] == dt.datetime(2020, 2, 24, 17, 0, 0)
    assert got[times[1]] is None and got[times[2]] is None and got[times[3]] is None


def test_increments_clamp_and_measure_from_raw_previous(spark):
    long = spark.createDataFrame([("s", dt.date(2020, 1, 1) + dt.timedelta(days=i), v)
                                  for i, v in enumerate([5, 8, 6, 9])],
                                 "k string, date date, cumulative bigint")
    got = [r.increment for r in cumulative_to_daily(long, ["k"]).orderBy("date").collect()]
    assert got == [5, 3, 0, 3]
    series = spark.createDataFrame([([5, 8, 6, 9],), ([7],), ([],)], "series array<bigint>")
    assert [r[0] for r in series.select(series_increments("series")).collect()] == [[5, 3, 0, 3], [7], []]


def test_trend_fit_examples(spark):
    series = {"a": [1, 3, 2, 6], "flat": [3, 3, 3], "one": [5]}
    rows = [(k, i, v) for k, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "k string, x bigint, y bigint")
    diag = diagnostics_from_sums()
    fits = (df.groupBy("k").agg(*fit_sums(F.col("x"), F.col("y"), with_syy=True))
            .select("k", *[c.alias(n) for n, c in diag.items()]))
    got = {r.k: r for r in fits.collect()}
    a = got["a"]
    assert a.slope == pytest.approx(1.4) and a.intercept == pytest.approx(0.9)
    assert a.r2 == pytest.approx(0.7) and a.slope_se == pytest.approx(0.648074, abs=1e-6)
    assert a.intercept_se == pytest.approx(1.212436, abs=1e-6)
    assert a.slope * 4 + a.intercept == pytest.approx(6.5)
    flat = got["flat"]
    assert (flat.slope, flat.intercept, flat.r2, flat.slope_se, flat.intercept_se) == (0.0, 3.0, None, 0.0, 0.0)
    one = got["one"]
    assert all(v is None for v in (one.slope, one.intercept, one.r2, one.slope_se, one.intercept_se))


def test_lloyd_example(spark):
    pts = spark.createDataFrame([("g", f"p{i}", float(v)) for i, v in enumerate([0, 1, 2, 10, 11, 40])],
                                "g string, entity string, slope double")
    result = lloyd(pts, ["g"], k=4, iterations=20)
    trace = {(r.iteration, r.cluster): r.centre for r in result.trace.collect()}
    assert [trace[(0, i)] for i in range(4)] == [5.0, 15.0, 25.0, 35.0]
    assert [trace[(1, i)] for i in range(4)] == [3.25, 11.0, 25.0, 40.0]
    assert [trace[(20, i)] for i in range(4)] == [1.0, 10.5, 25.0, 40.0]
    labels = {r.entity: r.cluster for r in result.labels.collect()}
    assert [labels[f"p{i}"] for i in range(6)] == [0, 0, 0, 1, 1, 3]
    costs = {r.iteration: r.cost for r in result.trace.collect()}
    assert costs[20] == pytest.approx(2.5)


def small_matrix(spark):
    days = ["day_2020_01_29", "day_2020_01_30", "day_2020_01_31", "day_2020_02_01",
            "day_2020_02_02", "day_2020_02_03"]
    schema = "province string, country string, lat double, lng double, " + ", ".join(
        f"{d} bigint" for d in days)
    rows = [(None, "Alpha", 0.0, 0.0, 1, 3, 6, 10, 15, 21),
            (None, "Beta, South", 0.0, 0.0, 5, 8, 6, 9, 9, 16),
            ("Port", "Gamma", 0.0, 0.0, 0, 0, 4, 4, 14, 34),
            ("Port", "Delta", 0.0, 0.0, 0, 1, 1, 1, 1, 1)]
    wide = spark.createDataFrame(rows, schema)
    lookup = spark.createDataFrame([("Alpha", "Asia"), ("Beta South", "Asia"), ("Gamma", "Europe")],
                                   "country string, continent string")
    return wide, lookup


def test_small_matrix_slopes(spark):
    wide, _ = small_matrix(spark)
    got = {(r.province, r.country): r.slope for r in matrix.place_trend_slopes(wide).collect()}
    assert got[("Port", "Gamma")] == pytest.approx(3.6)
    assert got[(None, "Alpha")] == pytest.approx(1.0)
    assert got[(None, "Beta, South")] == pytest.approx(0.114286, abs=1e-6)
    assert got[("Port", "Delta")] == pytest.approx(-0.085714, abs=1e-6)


def test_small_matrix_continent_weeks(spark):
    wide, lookup = small_matrix(spark)
    trunc = {(r.continent, r.week): (r.min_cases, r.max_cases, r.avg_cases, r.std_cases)
             for r in continents.continent_weekly_case_stats(wide, lookup, n=3).collect()}
    assert trunc == {("Asia", 5): (3, 7, 5.0, 1.5), ("Asia", 6): (5, 13, 9.0, 4.0)}
    exact = {(r.continent, r.week): (r.avg_cases, r.std_cases)
             for r in continents.continent_weekly_case_stats(
                 wide, lookup, n=3, truncate_mean=False).collect()}
    assert exact[("Asia", 5)][0] == 5.25
    assert exact[("Asia", 5)][1] == pytest.approx(1.479020, abs=1e-6)


def test_small_matrix_monthly_slopes(spark):
    wide, _ = small_matrix(spark)
    got = {(r.entity, r.month): r.slope for r in matrix.entity_monthly_slopes(wide).collect()}
    assert got[("Port", 1)] == 3.0 and got[("Alpha", 1)] == 1.0 and got[("Beta South", 1)] == -3.0
    assert got[("Port", 2)] == 10.0 and got[("Alpha", 2)] == 1.0 and got[("Beta South", 2)] == 2.0


DOUBLE_TEXTS = [
    (1.2345678e7, "1.2345678E7"), (1e-4, "1.0E-4"), (0.001, "0.001"), (3.0, "3.0"),
    (123.456, "123.456"), (1e7, "1.0E7"), (9999999.0, "9999999.0"), (-2.5, "-2.5"),
    (0.1 + 0.2, "0.30000000000000004"), (0.0, "0.0"), (5.25, "5.25"), (1.479019945774904, "1.479019945774904"),
    (-1.5e-7, "-1.5E-7"), (123456789012.0, "1.23456789012E11"), (2e-3, "0.002"), (100.0, "100.0"), (None, None),
    (-0.0, "-0.0"), (float("inf"), "Infinity"), (float("nan"), "NaN"), (5e-324, "5.0E-324"), (1e23, "1.0E23")]


def test_double_text(spark):
    """Also on numbers whose shortest digits Python's repr gives."""
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(2000)] + [round(rng.uniform(0, 1e5), rng.randint(0, 3)) for _ in range(1000)]
    table = spark.createDataFrame([(v,) for v, _ in DOUBLE_TEXTS] + [(v,) for v in values], "v double")
    found = [r[0] for r in table.select(double_text("v")).collect()]
    special = [t for _, t in DOUBLE_TEXTS]
    assert found[:len(special)] == special
    for value, text in zip(values, found[len(special):]):
        digits = lambda t: t.lower().split("e")[0].replace(".", "").strip("-0")
        assert float(text) == value and digits(text) == digits(repr(value))
        assert ("E" in text) != (value == 0 or 1e-3 <= abs(value) < 1e7)


def test_rendered_lines(spark):
    from curvewise.plans.exports import Reports, csv_lines, key_value_records, text_lines

    q1 = spark.createDataFrame([Row(area_code="A,1", week_year=2020, week=9, avg_recovered=3.0,
                                    avg_tests=1.2345678e7)])
    q3 = spark.createDataFrame([Row(year=2020, month=1, entity='Name "x"', slope=1.0, cluster=2)])
    rep = Reports(query1=q1, query3_lloyd=q3)
    lines = {r.result: r.line for r in text_lines(rep).collect()}
    assert lines == {"query1": "((A,1,9),(3.0,1.2345678E7))", "query3_lloyd": '(0,(Name "x",2))'}
    csv = {r.result: r.line for r in csv_lines(rep).collect()}
    assert csv == {"query1": '"A,1",9,3.0,1.2345678E7', "query3_lloyd": '0,"Name ""x""",2'}
    kv = {(r.db, r.key): r.value for r in key_value_records(rep).collect()}
    assert kv == {(1, "(A,1,9)"): "**Week: 9** AVG Healed: 3.0, AVG Swads: 1.2345678E7",
                  (4, 'Naive month: 0 State: Name "x"'): 'Naive ** Month: 0, State: Name "x" ** Cluster: 2'}


def test_intensive_care_follows_after_five_days_without_a_join(spark):
    """Made-up counters: what is reported as new comes back as intensive care five days later."""
    new = [(n * 37) % 101 for n in range(80)]
    rows = [("2020-03-01T17:00:00", "B", 1, 1)]
    rows += [(f"{dt.date(2020, 3, 1) + dt.timedelta(days=n)}T17:00:00", "A", v, 2 * new[n - 5] if n >= 5 else None)
             for n, v in enumerate(new)]
    areas = spark.createDataFrame(rows, "report_time string, area_code string, new_positive long, intensive_care long")
    found = reports.area_intensive_care_lag(areas)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.area_code, r.lag_days, round(r.correlation, 9)) for r in found.collect()] == [("A", 5, 1.0)]
