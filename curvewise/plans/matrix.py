"""Analyses of the wide matrix of cumulative cases per place.

A row's days are one array.  Per-row work (increments, whole-series fits,
forecasts) is computed on it: one narrow stage, no shuffle.  Work that merges
rows (per name, per country, per continent) first adds up the arrays by key, in
chunks of days, before the shuffle and after it, and only then makes long rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions.calendar import with_month, with_week
from curvewise.operators.increments import series_increments
from curvewise.operators.ranking import top_n, top_n_per_group
from curvewise.operators.stats import combine_series, period_stats
from curvewise.operators.trend import (
    day_number, diagnostics_from_sums, fit_sums, positions, series_fit_sums, slope_from_sums)
from curvewise.sources.place_matrix import day_dates, long_series, place_series

PLACE_IDS = ["province", "country", "entity"]
MONTH_KEYS = ["year", "month", "entity"]


def increment_series(wide: DataFrame) -> DataFrame:
    """Usable matrix rows with their ``series`` of daily new cases."""
    return place_series(wide).withColumn("series", series_increments("series"))


def place_daily_increments(wide: DataFrame) -> DataFrame:
    """One row per usable matrix row and day: its daily new cases.

    Every row is its own series, a repeated row included; the first day keeps
    its value and falls clamp at zero.
    """
    return long_series(increment_series(wide), PLACE_IDS, "increment", day_dates(wide))


def summed_days(wide: DataFrame, key: str) -> DataFrame:
    """Daily new cases (``cases``) per ``key`` and date, over all usable rows."""
    return long_series(combine_series(increment_series(wide), [key]), [key], "cases", day_dates(wide), F.col("first"))


def entity_daily_increments(wide: DataFrame) -> DataFrame:
    """Daily new cases per place name, rows sharing a name merged, first axis day left out."""
    return summed_days(wide, "entity").where(F.col("date") != F.lit(day_dates(wide)[0]))


def series_sums(rows: DataFrame, ids: list[str], n_days: int, with_syy: bool = False) -> DataFrame:
    """The sums of a fit of each row's series against day positions, beside ``ids``."""
    with_x = rows.withColumn("x", positions(n_days))
    return with_x.select(*ids, *[c.alias(name) for name, c in series_fit_sums("series", "x", with_syy).items()])


def place_trend_slopes(wide: DataFrame) -> DataFrame:
    """Whole-series slope of each usable row's increments against day position."""
    return (series_sums(increment_series(wide), PLACE_IDS, len(day_dates(wide)))
            .select(*PLACE_IDS, slope_from_sums().alias("slope")))


def place_trend_diagnostics(wide: DataFrame) -> DataFrame:
    """Full straight-line fit per usable row: slope, intercept, R², standard errors."""
    diag = diagnostics_from_sums()
    return (series_sums(increment_series(wide), PLACE_IDS, len(day_dates(wide)), with_syy=True)
            .select(*PLACE_IDS, *[diag[c].alias(c) for c in ("slope", "intercept", "r2", "slope_se", "intercept_se")]))


def place_trend_equations(wide: DataFrame) -> DataFrame:
    """Each row's fitted line as text, such as ``1.40 n + 0.90  (R^2 = 0.700)``."""
    numbers = [F.coalesce(c, F.lit(float("nan"))) for c in ("slope", "intercept", "r2")]
    return place_trend_diagnostics(wide).select(
        *PLACE_IDS, F.format_string("%.2f n + %.2f  (R^2 = %.3f)", *numbers).alias("equation"))


def place_trend_forecast(wide: DataFrame, horizon: int = 7) -> DataFrame:
    """Each row's fitted line extended over the ``horizon`` days after the matrix."""
    dates = day_dates(wide)
    n, last = len(dates), dates[-1]
    diag = diagnostics_from_sums(syy=F.lit(0))
    fits = (series_sums(increment_series(wide), PLACE_IDS, n)
            .select(*PLACE_IDS, diag["slope"].alias("slope"), diag["intercept"].alias("intercept")))
    steps = F.array(*[F.struct(F.lit(n + i).alias("x"),
                               F.lit(last + dt.timedelta(days=i + 1)).alias("date"))
                      for i in range(horizon)])
    return (fits.select(*PLACE_IDS, "slope", "intercept", F.inline(steps))
            .select(*PLACE_IDS, "date",
                    (F.col("slope") * F.col("x") + F.col("intercept")).alias("fitted")))


def top_order() -> list:
    """Steepest slope first; ties by name, province (NULL first), country."""
    return [F.col("slope").desc(), F.col("entity").asc(),
            F.col("province").asc_nulls_first(), F.col("country").asc()]


def top_trending_places(wide: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` usable rows with the largest whole-series slope, ranked."""
    ranked = top_n(place_trend_slopes(wide), n, top_order())
    return ranked.select("rank", *PLACE_IDS, "slope")


def monthly_slopes(daily: DataFrame, key: str = "entity", value: str = "cases") -> DataFrame:
    """Per key and calendar month: days present and the slope of ``value``
    against the day (NULL with fewer than two days)."""
    return (with_month(daily).groupBy("year", "month", key)
            .agg(*fit_sums(day_number("date"), F.col(value)))
            .select("year", "month", key, F.col("n").cast("int").alias("n_days"),
                    slope_from_sums().alias("slope")))


def entity_monthly_slopes(wide: DataFrame) -> DataFrame:
    """Per place name and month: days and slope, the first axis day left out.

    The sums of a fit are linear in the values and all rows share one axis, so
    each row forms its own per month and the shuffle adds up two numbers a month.
    """
    months: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for i, date in list(enumerate(day_dates(wide)))[1:]:
        months.setdefault((date.year, date.month), []).append((i, date.day))
    axis = F.expr("array(" + ", ".join(
        f"named_struct('year', {year}, 'month', {month}, 'first', {days[0][0] + 1}, 'x', array({', '.join(f'{d}L' for _, d in days)}))"
        for (year, month), days in months.items()) + ")")
    pieces = F.transform(axis, lambda m: F.struct(
        m["year"].alias("year"), m["month"].alias("month"), m["x"].alias("x"),
        F.slice("series", m["first"], F.size(m["x"])).alias("series")))
    keys = ["year", "month", "entity"]
    fits = increment_series(wide).select("entity", F.inline(pieces)).select(
        *keys, *[c.alias(name) for name, c in series_fit_sums("series", "x").items()])
    return (fits.groupBy(*keys)
            .agg(*[F.max(c).alias(c) for c in ("n", "sx", "sxx")], *[F.sum(c).alias(c) for c in ("sy", "sxy")])
            .select(*keys, F.col("n").cast("int").alias("n_days"), slope_from_sums().alias("slope")))


def top_per_month(slopes: DataFrame, n: int = 50, key: str = "entity") -> DataFrame:
    """Per month, the ``n`` largest non-NULL slopes (ties by name), ranked."""
    order = [F.col("slope").desc(), F.col(key).asc()]
    return (top_n_per_group(slopes.filter(F.col("slope").isNotNull()), ["year", "month"], n, order)
            .select("year", "month", key, "slope", "rank"))


def monthly_top_trending(wide: DataFrame, n: int = 50) -> DataFrame:
    return top_per_month(entity_monthly_slopes(wide), n)


def country_trend_ranking(wide: DataFrame) -> DataFrame:
    """Every country ranked by the slope of its total daily new cases.

    Each row is fitted by itself and the sums are added up per country.  The final
    numbering sees one row per country, a table bounded by geography, so a single
    ordered window is fine.
    """
    fitted = (series_sums(increment_series(wide), ["country"], len(day_dates(wide))).groupBy("country")
              .agg(*[F.max(c).alias(c) for c in ("n", "sx", "sxx")], *[F.sum(c).alias(c) for c in ("sy", "sxy")])
              .select("country", F.col("sy").alias("total_cases"), slope_from_sums().alias("slope")))
    w = Window.orderBy(F.col("slope").desc_nulls_last(), F.col("country").asc())
    return fitted.withColumn("rank", F.row_number().over(w).cast("int"))


def entity_monthly_case_stats(wide: DataFrame) -> DataFrame:
    """Per place name and month: days, total, least, greatest, mean, deviation."""
    stats = period_stats(with_month(entity_daily_increments(wide)), MONTH_KEYS, "cases")
    return stats.select(*MONTH_KEYS, "n_days", "total_cases", "min_cases", "max_cases",
                        "avg_cases", "std_cases")


def country_weekly_case_stats(wide: DataFrame) -> DataFrame:
    """Per country and Sunday week: statistics of the country's daily new cases."""
    keys = ["country", "week_year", "week"]
    stats = period_stats(with_week(summed_days(wide, "country")), keys, "cases")
    return stats.select(*keys, "n_days", "min_cases", "max_cases", "total_cases",
                        "avg_cases", "std_cases")


def place_weekly_new_cases(wide: DataFrame) -> DataFrame:
    """Weekly new cases per place name (Sunday weeks) and the days present."""
    keys = ["entity", "week_year", "week"]
    return (with_week(entity_daily_increments(wide)).groupBy(*keys)
            .agg(F.sum("cases").cast("bigint").alias("cases"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))

