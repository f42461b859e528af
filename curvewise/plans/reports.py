"""Analyses of the daily reports per reporting area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curvewise.functions.calendar import parse_iso_date, with_week
from curvewise.operators.increments import cumulative_to_daily
from curvewise.operators.stats import period_stats
from curvewise.operators.trend import fit_sums
from curvewise.sources.area_reports import load_area_reports, report_day, report_days

WEEK_KEYS = ["area_code", "week_year", "week"]


def _exact_mean(c: str):
    """Mean of an integer column from its exact sum."""
    return F.sum(F.col(c).cast("bigint")).cast("double") / F.count(F.col(c))


def weekly_report_means(raw: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Per area and week, the mean of the cumulative recovered and tests counters.

    The counters are averaged as published (running totals, not differenced)
    over every usable report in the week, repeats and several reports of a day
    each counted.  Weeks run Sunday to Saturday (``week_start='iso'`` for ISO
    weeks).  One partial aggregation; ordered by area and week.
    """
    rows = with_week(report_days(raw), "date", week_start)
    return (rows.groupBy(*WEEK_KEYS)
            .agg(_exact_mean("recovered").alias("avg_recovered"),
                 _exact_mean("tests").alias("avg_tests"))
            .orderBy(*WEEK_KEYS))


def latest_daily_report(rows: DataFrame, tie_columns: list[str]) -> DataFrame:
    """One report per area and day: the greatest (report_time, *tie_columns).

    A max over a struct is an ordinary aggregate, so it combines map-side.
    """
    pick = F.max(F.struct("report_time", *tie_columns)).alias("_pick")
    return (rows.groupBy("area_code", "date").agg(pick)
            .select("area_code", "date", *[F.col(f"_pick.{c}").alias(c)
                                           for c in ["report_time", *tie_columns]]))


def weekly_increment_means(raw: DataFrame) -> DataFrame:
    """Per area and Sunday week, mean daily increase of recovered and tests.

    One report per area and day (latest report time, then greatest counters);
    the running totals become increments per area (first day keeps its value,
    falls clamp at zero), and the increments are averaged per week.
    """
    daily = latest_daily_report(report_days(raw), ["recovered", "tests"])
    inc = cumulative_to_daily(daily, ["area_code"], "date", "recovered", "recovered_new")
    inc = cumulative_to_daily(inc, ["area_code"], "date", "tests", "tests_new")
    return (with_week(inc, "date").groupBy(*WEEK_KEYS)
            .agg(_exact_mean("recovered_new").alias("avg_recovered_new"),
                 _exact_mean("tests_new").alias("avg_tests_new")))


def area_weekly_new_positive_stats(raw: DataFrame) -> DataFrame:
    """Per area and Sunday week: days, least, greatest, mean and deviation of
    the daily new positives (one report per area and day)."""
    typed = (load_area_reports(raw).filter(F.col("new_positive").isNotNull())
             .withColumnRenamed("report_date", "date"))
    daily = latest_daily_report(typed, ["new_positive"])
    stats = period_stats(with_week(daily, "date"), WEEK_KEYS, "new_positive", prefix="new")
    return stats.select(*WEEK_KEYS, "n_days", "min_new", "max_new", "avg_new", "std_new")


REPORT_VIEW = "query1"


def report_view_select(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Register the typed report series as the SQL view ``query1`` and select it.

    Day text (before the first ``T``), recovered and tests as 32-bit integers;
    repeated header rows are dropped, nothing is aggregated.
    """
    typed = (raw.filter(~F.col("report_time").eqNullSafe(F.lit("report_time")))
             .select(F.substring_index("report_time", "T", 1).alias("date"),
                     F.col("recovered").cast("int").alias("cared"),
                     F.col("tests").cast("int").alias("swabds")))
    typed.createOrReplaceTempView(REPORT_VIEW)
    return spark.sql(f"SELECT date, cared, swabds FROM {REPORT_VIEW}")



def area_weekly_testing_report(raw: DataFrame) -> DataFrame:
    """Per area and Sunday week: new cases, new tests, the share of positive tests,
    and the highest hospital and intensive-care load.

    The last report of a day counts, and an area's first day is only the base.
    """
    counters = ["total_cases", "tests", "total_hospitalized", "intensive_care"]
    day = parse_iso_date(F.substring_index(F.col("report_time"), "T", 1))
    valid = raw.withColumn("date", day).where("date is not null and total_cases is not null and tests is not null")
    last = (valid.groupBy("area_code", "date", "report_time").agg(*[F.max(c).alias(c) for c in counters])
            .groupBy("area_code", "date").agg(F.max(F.struct("report_time", *counters)).alias("last"))
            .select("area_code", "date", "last.*"))
    series = Window.partitionBy("area_code").orderBy("date")

    def rise(counter: str):
        before = F.lag(counter).over(series)
        return F.when(before.isNotNull(), F.greatest(F.col(counter) - before, F.lit(0)))

    daily = last.withColumns({"new_cases": rise("total_cases"), "new_tests": rise("tests")}).where("new_cases is not null")
    keys = ["area_code", "week_year", "week"]
    weekly = with_week(daily).groupBy(*keys).agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_tests").alias("new_tests"),
        F.max("total_hospitalized").alias("max_hospitalized"), F.max("intensive_care").alias("max_intensive_care"))
    share = F.when(F.col("new_tests") != 0, F.col("new_cases") / F.col("new_tests"))
    return weekly.select(*keys, "new_cases", "new_tests", share.alias("positive_share"), "max_hospitalized", "max_intensive_care")


COUNTERS = ("total_hospitalized", "intensive_care", "total_positive", "recovered", "deaths", "total_cases", "tests")
DAY = ["area_code", "date"]


def area_day_values(raw: DataFrame, counters: list[str]) -> DataFrame:
    """One row per area and reported day: each counter's value from the latest report of the day that has one.

    Of equally late reports the greatest value counts.  Other counters may be missing in a report.
    """
    dated = raw.withColumn("date", report_day()).where(F.col("date").isNotNull())
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("report_time", c)))[c].cast("bigint").alias(c) for c in counters]
    return dated.groupBy(*DAY).agg(*latest)


def national_daily_report(raw: DataFrame) -> DataFrame:
    """The counters of all areas together per day; an area that missed a day counts with its last value.

    The national total of a day is the sum of all changes up to it, so no area has to be
    filled up day by day.  Only the final running sum sees all days in one window: one row each.
    """
    before = Window.partitionBy("area_code").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = [(F.col(c) - F.coalesce(F.last(c, ignorenulls=True).over(before), F.lit(0))).alias(c) for c in COUNTERS]
    days = (area_day_values(raw, list(COUNTERS)).select("date", *changes).groupBy("date")
            .agg(F.count(F.lit(1)).cast("int").alias("areas_reported"), *[F.sum(c).alias(c) for c in COUNTERS]))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("date", F.col("areas_reported").cast("bigint"), *[F.sum(c).over(so_far).alias(c) for c in COUNTERS])


def area_counter_audit(raw: DataFrame) -> DataFrame:
    """Where an area's counters contradict each other or the day before: one row per area, day and broken rule."""
    counters = ["hospitalized_with_symptoms", "home_isolation", "new_positive", "positive_change", "people_tested", *COUNTERS]
    series = Window.partitionBy("area_code").orderBy("date")
    follows = F.lag("date").over(series) == F.date_sub("date", 1)
    days = area_day_values(raw, counters).select("*", *[F.when(follows, F.lag(c).over(series)).alias(f"{c}_before") for c in counters])
    sums = {"hospital": ("total_hospitalized", F.col("hospitalized_with_symptoms") + F.col("intensive_care")),
            "positive": ("total_positive", F.col("total_hospitalized") + F.col("home_isolation")),
            "cases": ("total_cases", F.col("total_positive") + F.col("recovered") + F.col("deaths")),
            "new": ("new_positive", F.col("total_cases") - F.col("total_cases_before")),
            "change": ("positive_change", F.col("total_positive") - F.col("total_positive_before"))}
    falls = {"recovered_fall": "recovered", "deaths_fall": "deaths", "cases_fall": "total_cases", "tests_fall": "tests",
             "people_fall": "people_tested"}

    def tested(rule: str, counter: str, expected: Column, broken: Column) -> Column:
        return F.when(broken, F.struct(F.lit(rule).alias("rule"), F.col(counter).alias("reported"), expected.alias("expected")))

    rules = [tested(rule, c, expected, F.col(c) != expected) for rule, (c, expected) in sums.items()]
    rules += [tested(rule, c, F.col(f"{c}_before"), F.col(c) < F.col(f"{c}_before")) for rule, c in falls.items()]
    return days.select(*DAY, F.inline(F.array_compact(F.array(*rules))))


def area_intensive_care_lag(raw: DataFrame, longest: int = 28, least_pairs: int = 30) -> DataFrame:
    """Per area, by how many days its intensive-care load follows its new positives.

    That is the lag at which the two correlate best, the smallest of equally good ones.
    Correlations come from exact sums, so they don't depend on the order of the rows.
    A day meets the days before it in a window of its area: nothing is joined or sent to all tasks.
    """
    recent = Window.partitionBy("area_code").orderBy(F.unix_date("date")).rangeBetween(-longest, 0)
    risen = F.when(F.col("new_positive").isNotNull(), F.struct(F.unix_date("date").alias("day"), F.col("new_positive").alias("x")))
    days = (area_day_values(raw, ["new_positive", "intensive_care"])
            .select(*DAY, F.col("intensive_care").alias("y"), F.collect_list(risen).over(recent).alias("before")).where("y is not null"))
    lags = F.transform("before", lambda b: F.struct((F.unix_date("date") - b["day"]).alias("lag_days"), b["x"].alias("x")))
    sums = (days.select("area_code", "y", F.inline(lags)).groupBy("area_code", "lag_days").agg(*fit_sums(F.col("x"), F.col("y"), with_syy=True))
            .where(F.col("n") >= least_pairs))
    n, sx, sy, sxx, sxy, syy = (F.col(c).cast("decimal(38,0)") for c in ("n", "sx", "sy", "sxx", "sxy", "syy"))
    spread = [(n * ss - s * s).cast("double") for ss, s in ((sxx, sx), (syy, sy))]
    correlation = (n * sxy - sx * sy).cast("double") / F.sqrt(spread[0]) / F.sqrt(spread[1])
    found = sums.where((spread[0] > 0) & (spread[1] > 0)).select("area_code", "lag_days", correlation.alias("correlation"))
    per_area = found.groupBy("area_code").agg(F.max("correlation").alias("correlation"), F.collect_list(F.struct("lag_days", "correlation")).alias("all"))
    best = F.filter("all", lambda r: r["correlation"] >= F.col("correlation") - 1e-9)
    return per_area.select("area_code", F.array_min(F.transform(best, lambda r: r["lag_days"])).alias("lag_days"), "correlation")
