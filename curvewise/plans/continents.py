"""Continent-level analyses: matrix rows joined to the country lookup.

The lookup is joined by exact text: unmatched rows drop out and a key listed
twice counts twice.  Where every row takes part, the rows are first summed
per country in chunks of days, so the join and everything after it see a few
rows per country rather than one per place and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions.calendar import with_week
from curvewise.functions.names import strip_commas
from curvewise.operators.ranking import top_n
from curvewise.operators.stats import combine_series, period_stats
from curvewise.operators.trend import day_number, fit_sums, positions, series_fit_sums, slope_from_sums
from curvewise.plans.matrix import PLACE_IDS, increment_series, top_order
from curvewise.sources.lookup import clean_continent_lookup, load_continent_lookup
from curvewise.sources.place_matrix import day_dates, long_series

WEEK_KEYS = ["continent", "week_year", "week"]
STAT_COLUMNS = ["min_cases", "max_cases", "avg_cases", "std_cases"]


def continent_daily_new_cases(wide: DataFrame, lookup: DataFrame) -> DataFrame:
    """Daily new cases per continent over every usable row.

    Rows join the lookup by country with commas removed.  ``places`` counts
    the matched rows (lookup copies included) that day.
    """
    keyed = increment_series(wide).withColumn("country", strip_commas("country"))
    joined = combine_series(keyed, ["country"]).join(load_continent_lookup(lookup), "country")
    long = long_series(joined, ["continent", "n_rows"], "cases", day_dates(wide), F.col("first"))
    return (long.groupBy("continent", "date")
            .agg(F.sum("cases").cast("bigint").alias("cases"),
                 F.sum("n_rows").cast("bigint").alias("places")))


def continent_trend_slopes(wide: DataFrame, lookup: DataFrame) -> DataFrame:
    """Slope of each continent's total daily new cases over the matrix period."""
    daily = continent_daily_new_cases(wide, lookup)
    return (daily.groupBy("continent").agg(*fit_sums(day_number("date"), F.col("cases")))
            .select("continent", slope_from_sums().alias("slope")))


def weekly_stats(daily: DataFrame, key: str, truncate_mean: bool) -> DataFrame:
    """Per key and Sunday week: least, greatest, mean, deviation of a daily total."""
    keys = [key, "week_year", "week"]
    stats = period_stats(with_week(daily), keys, "cases", truncate_mean=truncate_mean)
    return stats.select(*keys, *STAT_COLUMNS)


def top_rows_by_continent(wide: DataFrame, lookup: DataFrame, n: int = 100) -> DataFrame:
    """Daily continent totals over the ``n`` rows with the steepest whole-series slope.

    The ranking comes first and the lookup join second, so a kept row whose
    name is not a listed country (a province) takes a place and then drops
    out.  Only the n kept rows are joined: that side is bounded by n and is
    broadcast.
    """
    dates = day_dates(wide)
    inc = increment_series(wide).withColumn("x", positions(len(dates)))
    sums = series_fit_sums("series", "x")
    fitted = inc.select(*PLACE_IDS, "series", slope_from_sums(*[sums[c] for c in ("n", "sx", "sy", "sxx", "sxy")]).alias("slope"))
    best = top_n(fitted, n, top_order())
    joined = load_continent_lookup(lookup).join(
        F.broadcast(best.select(F.col("entity").alias("country"), "series")), "country")
    long = long_series(joined, ["continent"], "cases", dates)
    return long.groupBy("continent", "date").agg(F.sum("cases").cast("bigint").alias("cases"))


def continent_weekly_case_stats(wide: DataFrame, lookup: DataFrame, n: int = 100,
                                truncate_mean: bool = True, clean_lookup: bool = False) -> DataFrame:
    """Weekly statistics of each continent's daily new cases over the top-n rows.

    ``truncate_mean`` gives ⌊total/n⌋ and the deviation around it (the
    published layout); ``clean_lookup`` trims and de-duplicates the lookup.
    """
    table = clean_continent_lookup(lookup) if clean_lookup else lookup
    return weekly_stats(top_rows_by_continent(wide, table, n), "continent", truncate_mean)


def continent_weekly_case_stats_all_places(wide: DataFrame, lookup: DataFrame) -> DataFrame:
    """The continent weekly statistics over every row (no ranking first)."""
    return weekly_stats(continent_daily_new_cases(wide, lookup), "continent", True)


def approx_continent_weekly_quantiles(wide: DataFrame, lookup: DataFrame,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the per-row daily new cases
    per continent and Sunday week.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    continent holding most rows is summarised map-side like any other.  With
    the default accuracy the rank error is at most n/10 000.
    """
    keyed = increment_series(wide).withColumn("country", strip_commas("country"))
    joined = keyed.join(load_continent_lookup(lookup), "country")
    long = long_series(joined, ["continent"], "cases", day_dates(wide))
    q = F.percentile_approx("cases", [0.5, 0.9], accuracy)
    return (with_week(long).groupBy(*WEEK_KEYS)
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select(*WEEK_KEYS, "n_values", F.col("_q")[0].cast("bigint").alias("median_cases"),
                    F.col("_q")[1].cast("bigint").alias("p90_cases")))


__all__ = ["PLACE_IDS", "continent_daily_new_cases", "continent_trend_slopes",
           "continent_weekly_case_stats", "continent_weekly_case_stats_all_places",
           "approx_continent_weekly_quantiles", "top_rows_by_continent", "weekly_stats"]
