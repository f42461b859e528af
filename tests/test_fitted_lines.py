"""Printed trend lines, weekly forecasts and the cost of clusterings."""

from __future__ import annotations

import datetime as dt
from itertools import product

import numpy as np
import pytest

from conftest import data_dir
from curvewise import jobs
from curvewise.operators.best_split import least_split_cost
from curvewise.plans import feed, matrix


def wide_rows(spark, rows, first=dt.date(2020, 6, 26)):
    days = [f"day_{first + dt.timedelta(days=i):%Y_%m_%d}" for i in range(len(rows[0]) - 2)]
    schema = "province string, country string, lat double, lng double, " + ", ".join(f"{d} bigint" for d in days)
    return spark.createDataFrame([(p, c, None, None, *v) for p, c, *v in rows], schema)


def test_equations(spark):
    # New cases 0, 3, 4, 4, 7: slope 15 / 10, intercept 3.6 - 2 * 1.5, R squared 15 * 15 / (10 * 25.2).
    wide = wide_rows(spark, [("P", "C", 0, 3, 7, 11, 18), (None, "Flat", 0, 0, 0, 0, 0), ("Down", "C", 9, 9, 9, 9, 9)])
    found = {r.entity: r.equation for r in matrix.place_trend_equations(wide).collect()}
    assert found == {"P": "1.50 n + 0.60  (R^2 = 0.893)", "Flat": "0.00 n + 0.00  (R^2 = NaN)",
                     "Down": "-1.80 n + 5.40  (R^2 = 0.500)"}


def test_weekly_forecast_beside_reported_cases(spark):
    wide = wide_rows(spark, [("P", "C", 0, 3, 7, 11, 18), ("P", "C", 0, 3, 7, 11, 18), (None, "Silent", 1, 2, 3, 4, 5)])
    published = dt.datetime(2020, 7, 9)
    # The total falls on 3 July, and Q is in no matrix row.
    records = [(1, "P", "C", "7/1/20", 20, published), (2, "P", "C", "7/3/20", 19, published),
               (3, "P", "C", "7/6/20", 29, published), (4, "Q", "C", "7/1/20", 5, published)]
    fed = spark.createDataFrame(records, "record_id bigint, province string, country string, report_date string, "
                                         "cumulative bigint, published_at timestamp_ntz")
    rows = feed.place_trend_forecast_weekly(wide, fed, end=dt.date(2020, 7, 6)).collect()
    found = {(r.country, r.week): (round(r.forecast_cases, 6), r.reported_days, r.actual_cases) for r in rows}
    # The line is 1.5 n + 0.6; 1 July is n = 5, and week 27 ends on Saturday, 4 July.
    assert found == {("C", 27): (sum(1.5 * n + 0.6 for n in range(5, 9)), 2, 2), ("C", 28): (1.5 * 19 + 1.2, 1, 10),
                     ("Silent", 27): (4, 0, None), ("Silent", 28): (2, 0, None)}


@pytest.mark.parametrize("values", [[1.0], [2.0, 2.0, 2.0], [5.0, 1.0, 9.0, 1.5, 5.2, 30.0, 8.0], [0.1, 0.1, 0.3, 7.0, 7.0, 2.0]])
def test_least_cost_is_that_of_the_best_split(values):
    x = np.array(values)
    splits = (np.array(labels) for labels in product(range(3), repeat=len(x)))
    best = min(sum(np.square(x[s == c] - x[s == c].mean()).sum() for c in set(s)) for s in splits)
    assert least_split_cost(x, 3) == pytest.approx(best, abs=1e-12)


def test_no_clustering_beats_the_least_cost(spark):
    out = jobs.monthly_clustering_comparison(spark, str(data_dir() / "sf0.001")).toPandas()
    assert len(out) == 6
    assert (out.least_cost <= out[["lloyd_cost", "library_cost"]].min(axis=1) * (1 + 1e-9)).all()
