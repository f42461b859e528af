"""The reports rerun on the matrix merged with the feed, against the same worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pandas as pd
import pytest

from conftest import data_dir
from curvewise import jobs
from test_clustering import brute_force_lloyd

FOLDER = "sf0.001"
LAST_DAY = dt.date(2020, 7, 31)


def read(name: str) -> pd.DataFrame:
    return pd.read_parquet(data_dir() / FOLDER / f"{name}.parquet")


@pytest.fixture(scope="module")
def new_cases():
    """(province, country) to its new cases for every day from its first one."""
    totals = defaultdict(dict)
    text = lambda v: None if pd.isna(v) else v
    wide = read("place_totals")
    days = [dt.date.fromisoformat(c[4:].replace("_", "-")) for c in wide.columns[4:]]
    for row in wide.itertuples(index=False):
        cells = row[4:]
        if pd.isna(row[1]) or pd.isna(list(cells)).any():
            continue
        place = totals[text(row[0]), row[1]]
        for day, value in zip(days, cells):
            place[day] = max(int(value), place.get(day, int(value)))
    for r in read("count_feed").sort_values(["published_at", "record_id"]).itertuples():
        if re.fullmatch(r"\d+/\d+/\d\d", r.report_date) and not pd.isna(r.cumulative):
            month, day, year = map(int, r.report_date.split("/"))
            totals[text(r.province), r.country][dt.date(2000 + year, month, day)] = int(r.cumulative)
    series = {}
    for place, values in totals.items():
        day, total, found = min(values), 0, {}
        while day <= LAST_DAY:
            now = values.get(day, total)
            found[day] = max(now - total, 0) if found else now
            total, day = now, day + dt.timedelta(days=1)
        series[place] = found
    return series


def name(place) -> str:
    return (place[0] or place[1]).replace(",", "")


def slope(xs: list[int], ys: list[int]) -> float | None:
    n, sx, sy = len(xs), sum(xs), sum(ys)
    below = n * sum(x * x for x in xs) - sx * sx
    return (n * sum(x * y for x, y in zip(xs, ys)) - sx * sy) / below if below else None


def test_refreshed_continent_stats_match_plain_python(spark, new_cases):
    slopes = {p: slope(list(range(len(v))), list(v.values())) for p, v in new_cases.items()}
    order = lambda p: (slopes[p] is None, -(slopes[p] or 0), name(p), p[0] is not None, p[0] or "", p[1])
    daily = defaultdict(int)
    for place in sorted(slopes, key=order)[:100]:
        for row in read("country_continents").itertuples():
            if row.country == name(place):
                for day, cases in new_cases[place].items():
                    daily[row.continent, day] += cases
    weeks = defaultdict(list)
    for (continent, day), cases in daily.items():
        saturday = day + dt.timedelta(days=(5 - day.weekday()) % 7)
        weeks[continent, saturday.year, (saturday.timetuple().tm_yday + 6) // 7].append(cases)
    expected = {}
    for key, values in weeks.items():
        mean = sum(values) // len(values)
        spread = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        expected[key] = (min(values), max(values), mean, pytest.approx(spread))
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.refreshed_continent_weekly_case_stats(spark, str(data_dir() / FOLDER)).collect()}
    assert len(got) > 0 and got == expected


def test_refreshed_clusters_match_plain_python(spark, new_cases):
    cases = defaultdict(int)
    for place, values in new_cases.items():
        for day, value in values.items():
            if day != dt.date(2020, 1, 22):
                cases[name(place), day] += value
    months = defaultdict(dict)
    for (entity, day), value in cases.items():
        months[day.year, day.month, entity][day] = value
    points = defaultdict(list)
    for (year, month, entity), values in months.items():
        found = slope([(d - min(values)).days for d in values], list(values.values()))
        if found is not None:
            points[year, month].append((-found, entity))
    expected = {}
    for month, found in points.items():
        top = sorted(found)[:50]
        for (value, entity), label in zip(top, brute_force_lloyd([-v for v, _ in top])[0]):
            expected[(*month, entity)] = (pytest.approx(-value), label)
    got = {tuple(r[:3]): tuple(r[3:]) for r in jobs.refreshed_monthly_trend_clusters(spark, str(data_dir() / FOLDER)).collect()}
    assert {month for _, month, _ in got} == set(range(1, 8)) and got == expected


def test_refreshed_continent_stats_of_odd_rows_are_consistent(spark):
    out = jobs.refreshed_continent_weekly_case_stats(spark, str(data_dir() / "odd")).toPandas()
    assert len(out) > 0
    assert (out.min_cases <= out.avg_cases).all() and (out.avg_cases <= out.max_cases).all()
    assert not out.duplicated(["continent", "week_year", "week"]).any()
