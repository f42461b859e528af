"""Jobs over the published feed and its merge into the matrix.

A place is ``(province, country)`` as exact text, a NULL province matching a
NULL province (grouping treats NULLs as one value; joins use NULL-safe
equality).  "Latest" is decided by ``(published_at, record_id)`` with a max
over a struct, an ordinary aggregate that combines map-side, so a place or
country that receives a large share of the records is reduced before the
shuffle like any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curvewise.functions.calendar import saturday_on_or_after, with_week
from curvewise.functions.names import entity_name
from curvewise.operators.increments import cumulative_to_daily, series_increments
from curvewise.operators.joins import null_safe_keys
from curvewise.operators.ranking import top_n
from curvewise.operators.stats import combine_dated_series, combine_series
from curvewise.operators.trend import diagnostics_from_sums, daily_fit_sums, fit_sums, slope_from_sums
from curvewise.plans.clusters import ITERATIONS, K, monthly_trend_clusters_lloyd
from curvewise.plans.continents import weekly_stats
from curvewise.plans.matrix import monthly_slopes
from curvewise.session import new_work_path
from curvewise.sinks.versioned import VersionedTable
from curvewise.sources import replace_table
from curvewise.sources.count_feed import classify_feed, feed_clean_records
from curvewise.sources.lookup import load_continent_lookup
from curvewise.sources.place_matrix import day_columns, day_dates, long_series
from curvewise.sources.place_matrix import place_series as matrix_series

PLACE = ["province", "country"]
# The report days that the feed covers.
FIRST_REPORT_DAY, LAST_REPORT_DAY = dt.date(2020, 6, 1), dt.date(2020, 7, 31)


def feed_latest_values(feed: DataFrame) -> DataFrame:
    """Current value per place and report day: the latest published valid record."""
    latest = F.max(F.struct("published_at", "record_id", "cumulative")).alias("_l")
    return (feed_clean_records(feed).groupBy(*PLACE, "date")
            .agg(latest, F.count(F.lit(1)).cast("int").alias("versions"))
            .select(*PLACE, entity_name().alias("entity"), "date", "_l.cumulative", "_l.published_at", "versions"))


def feed_revision_log(feed: DataFrame) -> DataFrame:
    """Place-days published more than once: first and current value, and
    whether the values differ."""
    rec = F.struct("published_at", "record_id", "cumulative")
    return (feed_clean_records(feed).groupBy(*PLACE, "date")
            .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                 F.min(rec).alias("_first"), F.max(rec).alias("_last"),
                 F.min("cumulative").alias("_lo"), F.max("cumulative").alias("_hi"))
            .filter(F.col("versions") >= 2)
            .select(*PLACE, "date", "versions",
                    F.col("_first.cumulative").alias("first_value"),
                    F.col("_last.cumulative").alias("last_value"),
                    F.col("_first.published_at").alias("first_published"),
                    F.col("_last.published_at").alias("last_published"),
                    (F.col("_lo") != F.col("_hi")).alias("changed")))


def feed_weekly_restatements(feed: DataFrame) -> DataFrame:
    """Place-weeks whose closing total is no longer what it was when the week ended.

    The closing total is the current value on the week's latest reported day, so
    one aggregate finds it for all records and for those published in time.
    """
    last = F.struct("date", "published_at", "record_id", "cumulative")
    in_time = F.to_date("published_at") <= saturday_on_or_after("date")
    keys = [*PLACE, "week_year", "week"]
    totals = (with_week(feed_clean_records(feed)).groupBy(*keys)
              .agg(F.max(F.when(in_time, last)).alias("_close"), F.max(last).alias("_now"))
              .select(*keys, F.col("_close.cumulative").alias("total_at_close"),
                      F.col("_now.cumulative").alias("total_now")))
    return (totals.where(~F.col("total_now").eqNullSafe(F.col("total_at_close")))
            .withColumn("difference", F.col("total_now") - F.col("total_at_close")))


def late_record_summary(feed: DataFrame) -> DataFrame:
    """Per country and report day: records, records published on a later day,
    and the longest delay in whole days."""
    delay = F.datediff(F.to_date("published_at"), F.col("date"))
    return (feed_clean_records(feed).withColumn("_delay", delay)
            .groupBy("country", "date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_delay") >= 1, True)).alias("late_records"),
                 F.max("_delay").cast("int").alias("max_delay_days")))


def approx_reporting_places(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places reporting per country and day (HyperLogLog++,
    relative standard deviation ``rsd``) with the exact record count."""
    place = F.struct(F.col("province"))
    return (feed_clean_records(feed).groupBy("country", "date")
            .agg(F.approx_count_distinct(place, rsd).cast("bigint").alias("places"),
                 F.count(F.lit(1)).alias("records")))


def matrix_place_days(wide: DataFrame, dates: tuple | None = None) -> DataFrame:
    """Greatest matrix value per place and day, optionally only for days in
    ``dates`` = (first, last)."""
    days = [(c, d) for c, d in zip(day_columns(wide), day_dates(wide)) if dates is None or dates[0] <= d <= dates[1]]
    rows = matrix_series(wide, [c for c, _ in days])
    return long_series(combine_series(rows, PLACE, F.max), PLACE, "cumulative", [d for _, d in days], F.col("first"))


PART_SLICES = 16
# One value of a place: of the matrix if it has no record_id.  In this order the value that counts comes last.
ENTRY = "date date, published_at timestamp_ntz, record_id bigint, fresh boolean, cumulative bigint"


def dated_rows(places: DataFrame, ids: list[str], days: str | Column) -> DataFrame:
    """One row for each of ``days``, an array of structs with a ``date``.

    The plain ``inline`` first asks whether an array is empty, for which all the steps
    that lead to it would be worked out once more.
    """
    return places.select(*ids, F.inline_outer(days)).where(F.col("date").isNotNull())


def last_entries(entries: str, same: Callable[[Column, Column], Column]) -> Column:
    """Of neighbours in an array that are the ``same``, the last one."""
    def last(entry: Column, i: Column) -> Column:
        after = F.get(F.col(entries), i + 1)
        return after.isNull() | ~same(entry, after)
    return F.filter(entries, last)


def place_entries(wide: DataFrame, records: DataFrame, stored: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """One row per place: ``entries``, in order of date the matrix's value and the feed's current one.

    A row of the matrix stays one array and a record one narrow row until all of a place
    have met.  So each value is shuffled once, and is never sorted among those of other
    places.  ``stored`` has entries of earlier runs, which newer values of the same kind replace.
    With ``parts`` the rows also have their ``part`` and lie together by it, ready to be stored so.
    """
    none = {"totals": "array<bigint>", "record": f"struct<{ENTRY}>", "kept": f"array<struct<{ENTRY}>>"}
    sides = [matrix_series(wide).select(*PLACE, F.col("series").alias("totals")),
             records.select(*PLACE, F.struct("date", "published_at", "record_id", F.lit(True).alias("fresh"), "cumulative").alias("record"))]
    if stored is not None:
        old = lambda e: F.struct(e["date"], e["published_at"], e["record_id"], F.lit(False).alias("fresh"), e["cumulative"])
        sides.append(stored.select(*PLACE, F.transform("entries", old).alias("kept")))
    sides = [side.select(*PLACE, *[(F.col(c) if c in side.columns else F.lit(None)).cast(kind).alias(c) for c, kind in none.items()])
             for side in sides]
    rows, kept, dealt = reduce(DataFrame.union, sides), PLACE, PLACE
    if parts:
        # A part is dealt in slices, so that no task holds a whole part of a large table.
        rows = rows.withColumns({"part": place_part(parts), "slice": F.pmod(F.hash(*PLACE), F.lit(PART_SLICES))})
        kept, dealt = [*PLACE, "part"], ["part", "slice"]
    places = rows.repartition(*dealt).groupBy(*dict.fromkeys([*kept, *dealt])).agg(*[F.collect_list(c).alias(c) for c in none])
    dates = F.expr("array(" + ", ".join(f"DATE'{d}'" for d in day_dates(wide)) + ")").cast("array<date>")
    of_matrix = lambda day, total: F.struct(day.alias("date"), F.lit(None).cast("timestamp_ntz").alias("published_at"),
                                            F.lit(None).cast("bigint").alias("record_id"), F.lit(True).alias("fresh"), total.alias("cumulative"))
    matrix = F.flatten(F.transform("totals", lambda series: F.zip_with(dates, series, of_matrix)))
    found = places.select(*kept, F.sort_array(F.concat(*[c.cast(none["kept"]) for c in (matrix, F.flatten("kept"), F.col("record"))])).alias("entries"))
    return found.select(*kept, last_entries("entries", lambda a, b: (a["date"] == b["date"]) & (
        a["record_id"].isNull() == b["record_id"].isNull())).alias("entries"))


def current_entries(places: DataFrame) -> DataFrame:
    """One entry per place and date: the feed's where it has one, else the matrix's."""
    return places.withColumn("entries", last_entries("entries", lambda a, b: a["date"] == b["date"]))


def merged_values(places: DataFrame) -> DataFrame:
    """The current entries as one row per place and date; ``source`` says where a value is from."""
    return (dated_rows(current_entries(places).withColumn("entity", entity_name()), [*PLACE, "entity"], "entries")
            .select(*PLACE, "entity", "date", "cumulative", F.when(F.col("record_id").isNull(), "matrix").otherwise("feed").alias("source")))


def merge_feed_into_totals(wide: DataFrame, feed: DataFrame) -> DataFrame:
    """The matrix's values per place and day, replaced by the feed's current ones."""
    return merged_values(place_entries(wide, valid_records(feed)))


def valid_records(feed: DataFrame) -> DataFrame:
    """The usable records, copies included: those change nothing where only the latest counts."""
    return classify_feed(feed).where(F.col("reason").isNull()).select(*PLACE, "date", "published_at", "record_id", "cumulative")


def place_part(parts: int) -> Column:
    """The part that a place belongs to, by hash."""
    return F.pmod(F.xxhash64(*PLACE), F.lit(parts)).cast("int")


def merge_into_stored(table: VersionedTable, wide: DataFrame, feed: DataFrame, parts: int) -> DataFrame:
    """Bring the values of the matrix and a feed into a stored table, by place and day, and return all of it.

    A day keeps the record published last, whether it comes with this feed or came with
    an earlier one.  Matrix values are those of the matrix given, else those stored.
    The table has one row per place, with its values in order of date.
    """
    stored = table.read()
    if not stored.where(F.col("entries").isNull()).isEmpty():
        raise ValueError(f"{table.root} holds a table of another form")
    rows = current_entries(place_entries(wide, valid_records(feed), stored)).withColumn("part", place_part(parts))
    table.merge(replace_table(rows, new_work_path(wide.sparkSession, "merged")), PLACE)
    return merged_values(table.read())


def fill_days(entries: str, end: Column) -> Column:
    """An array of dated totals with every day up to ``end``: missing ones carry the last known total and are ``filled``."""
    def until_next(entry: Column, i: Column) -> Column:
        upto = F.coalesce(F.date_sub(F.get(F.col(entries), i + 1)["date"], 1), end)
        return F.transform(F.sequence(entry["date"], upto), lambda day: F.struct(
            day.alias("date"), entry["cumulative"].alias("cumulative"), (day != entry["date"]).alias("filled"),
            ((day == entry["date"]) & entry["record_id"].isNotNull()).alias("fed")))

    return F.flatten(F.transform(entries, until_next))


def dense_series(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """One row per place: ``days``, its total on every day from its first one to ``end``."""
    known = F.filter("entries", lambda e: e["date"] <= F.lit(end)).alias("known")
    return (current_entries(place_entries(wide, valid_records(feed))).select(*PLACE, known)
            .select(*PLACE, fill_days("known", F.lit(end)).alias("days")))


def feed_dense_cumulative(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Every place's merged series made dense from its first day to ``end``,
    carrying the last known total into missing days."""
    return dated_rows(dense_series(wide, feed, end), PLACE, "days").drop("fed")


def feed_gap_report(wide: DataFrame, feed: DataFrame, first: dt.date = FIRST_REPORT_DAY,
                    last: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Per matrix place: feed report days, days missing from ``first`` to ``last``,
    last day reported and whether it never reported."""
    places = matrix_series(wide).select(*PLACE).distinct()
    reports = (feed_clean_records(feed).select(*PLACE, "date").distinct().groupBy(*PLACE)
               .agg(F.count(F.lit(1)).alias("_days"), F.max("date").alias("last_reported")))
    joined = places.join(reports, null_safe_keys(places, reports, PLACE), "left")
    days = F.coalesce(reports["_days"], F.lit(0)).cast("int")
    return joined.select(places["province"], places["country"],
                         days.alias("days_reported"),
                         (F.lit((last - first).days + 1) - days).cast("int").alias("days_missing"),
                         reports["last_reported"],
                         reports["last_reported"].isNull().alias("silent"))


def matrix_feed_reconciliation(wide: DataFrame, feed: DataFrame, first: dt.date = FIRST_REPORT_DAY,
                               last: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Place-days where both the matrix and the feed give a value and they differ."""
    def beside(entry: Column, i: Column) -> Column:
        before = F.get(F.col("entries"), F.greatest(i - 1, F.lit(0)))
        both = (i > 0) & entry["record_id"].isNotNull() & (before["date"] == entry["date"]) & (before["cumulative"] != entry["cumulative"])
        return F.when(both & entry["date"].between(F.lit(first), F.lit(last)), F.struct(
            entry["date"].alias("date"), before["cumulative"].alias("matrix_value"), entry["cumulative"].alias("feed_value")))

    return (dated_rows(place_entries(wide, valid_records(feed)), PLACE, F.array_compact(F.transform("entries", beside)))
            .withColumn("difference", F.col("feed_value") - F.col("matrix_value")))


def refreshed_daily_increments(wide: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per place: the date ``start`` and, from it on, the daily increments ``series`` of the dense merged series."""
    days = dense_series(wide, feed)
    return days.select(*PLACE, entity_name().alias("entity"), F.get("days", F.lit(0))["date"].alias("start"),
                       series_increments(F.col("days.cumulative")).alias("series"))


def refreshed_monthly_trend_clusters(wide: DataFrame, feed: DataFrame, k: int = K,
                                     iterations: int = ITERATIONS) -> DataFrame:
    """The monthly top-50 Lloyd clustering rerun on the matrix updated with the feed."""
    first_day = day_dates(wide)[0]
    daily = (combine_dated_series(refreshed_daily_increments(wide, feed), ["entity"])
             .where(F.col("date") != F.lit(first_day)).withColumnRenamed("value", "cases"))
    return monthly_trend_clusters_lloyd(monthly_slopes(daily), k, iterations)


def refreshed_continent_weekly_case_stats(wide: DataFrame, feed: DataFrame, lookup: DataFrame,
                                          n: int = 100) -> DataFrame:
    """The top-100 continent weekly statistics rerun on the updated matrix."""
    sums = refreshed_daily_increments(wide, feed).select(
        *PLACE, "entity", "start", "series", *[c.alias(name) for name, c in daily_fit_sums("series").items()])
    slopes = sums.select(*PLACE, "entity", "start", "series", slope_from_sums().alias("slope"))
    order = [F.col("slope").desc_nulls_last(), F.col("start").isNull(), F.col("entity").asc(),
             F.col("province").asc_nulls_first(), F.col("country").asc()]
    # The best places bring their series along, so nothing is worked out twice.
    kept = (top_n(slopes, n, order).select(F.col("entity").alias("country"), "start", F.posexplode("series").alias("day", "increment"))
            .select("country", F.date_add("start", F.col("day")).alias("date"), "increment"))
    joined = kept.join(load_continent_lookup(lookup), "country")
    daily = joined.groupBy("continent", "date").agg(F.sum("increment").cast("bigint").alias("cases"))
    return weekly_stats(daily, "continent", True)


def place_series(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """The dense series with each day's new cases; null on a place's first date,
    which only opens its total."""
    before = F.lag("cumulative").over(Window.partitionBy(*PLACE).orderBy("date"))
    return feed_dense_cumulative(wide, feed, end).withColumn("new_cases", F.greatest(F.col("cumulative") - before, F.when(before.isNotNull(), 0)))


def two_weeks_of_cases(places: DataFrame) -> DataFrame:
    """For each day that the feed reports: a place's new cases of the seven days up to it, and of the seven before.

    A day without a value has that of the latest day before it.  ``previous_7d`` is
    null where nothing is known of the place fourteen days earlier.
    """
    dense = places.select(*PLACE, fill_days("entries", F.element_at("entries", -1)["date"]).alias("days"))

    def grown(i: Column, days_ago: int) -> Column:
        now, before = (F.get(F.col("days"), i - n)["cumulative"] for n in (days_ago, days_ago + 7))
        return F.when(before.isNotNull(), F.greatest(now - before, F.lit(0)))

    weeks = lambda day, i: F.when(day["fed"], F.struct(day["date"].alias("date"), grown(i, 0).alias("new_7d"), grown(i, 7).alias("previous_7d")))
    return dense.select(*PLACE, F.array_compact(F.transform("days", weeks)).alias("days"))


def feed_increments(places: DataFrame) -> DataFrame:
    """For each day that the feed reports: a place's new cases since its last value before."""
    def risen(entry: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(F.col("entries"), F.greatest(i - 1, F.lit(0)))["cumulative"])
        rise = F.when(before.isNull(), entry["cumulative"]).otherwise(F.greatest(entry["cumulative"] - before, F.lit(0)))
        return F.when(entry["record_id"].isNotNull(), F.struct(entry["date"].alias("date"), rise.alias("increment")))

    return places.select(*PLACE, F.array_compact(F.transform("entries", risen)).alias("days"))


def country_doubling_times(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Per country and day: total cases, and the days since the total was at most half as large.

    As in :func:`country_situation_report`, no case is counted in a province and in
    its country.  A country's series is one array, as long as its days.
    """
    whole = F.coalesce("province", F.lit("")) == ""
    days = (feed_dense_cumulative(wide, feed, end).groupBy("country", whole.alias("whole"), "date")
            .agg(F.sum("cumulative").cast("bigint").alias("total")))
    series = (days.groupBy("country", "whole").agg(F.collect_list(F.struct("date", "total")).alias("days"))
              .groupBy("country").agg(F.max_by("days", "whole").alias("days")))

    def since_half(day: Column) -> Column:
        half = F.filter("days", lambda d: (d["date"] < day["date"]) & (d["total"] * 2 <= day["total"]))
        return F.when(day["total"] > 0, F.datediff(day["date"], F.array_max(F.transform(half, lambda d: d["date"]))))

    return series.select("country", F.inline(F.transform("days", lambda d: F.struct(
        d["date"].alias("date"), d["total"].alias("total_cases"), since_half(d).alias("doubling_days")))))


def country_situation_report(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Per country: total cases, new cases of the last seven days and of the seven before.

    A place without a province holds its country's totals, so such a country
    counts those alone and no case twice.
    """
    age = F.datediff(F.lit(end), F.col("date"))
    total = lambda condition, value: F.coalesce(F.sum(F.when(condition, F.col(value))), F.lit(0)).cast("bigint")
    parts = (place_series(wide, feed, end)
             .groupBy("country", (F.coalesce("province", F.lit("")) == "").alias("whole"))
             .agg(total(age == 0, "cumulative").alias("total_cases"), total(age < 7, "new_cases").alias("new_7d"),
                  total((age >= 7) & (age < 14), "new_cases").alias("previous_7d"),
                  F.max(F.when(~F.col("filled"), F.col("date"))).alias("last_reported")))
    values = ["total_cases", "new_7d", "previous_7d", "last_reported"]
    best = parts.groupBy("country").agg(F.max(F.struct("whole", *values)).alias("best")).select("country", "best.*")
    change = F.when(F.col("previous_7d") != 0, F.col("new_7d") / F.col("previous_7d"))
    return best.select("country", *values[:3], change.alias("change"), "last_reported")


def place_outbreak_peaks(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Per place: the seven days with the most new cases, and the latest seven beside them."""
    week = Window.partitionBy(*PLACE).orderBy("date").rowsBetween(-6, 0)
    sums = (place_series(wide, feed, end).where(F.col("new_cases").isNotNull())
            .withColumn("cases", F.sum("new_cases").over(week)))
    peaks = sums.groupBy(*PLACE).agg(
        F.max(F.struct("cases", (-F.unix_date("date")).alias("day"))).alias("peak"),
        F.max(F.when(F.col("date") == F.lit(end), F.col("cases"))).alias("latest_cases"))
    some = F.col("peak.cases") > 0
    return peaks.select(*PLACE, F.when(some, F.date_from_unix_date(-F.col("peak.day"))).alias("peak_date"),
                        F.col("peak.cases").alias("peak_cases"), "latest_cases",
                        F.when(some, F.col("latest_cases") / F.col("peak.cases")).alias("share_of_peak"))


def place_trend_forecast_weekly(wide: DataFrame, feed: DataFrame, end: dt.date = LAST_REPORT_DAY) -> DataFrame:
    """Per matrix place and week after the matrix, up to ``end``: the new cases that its
    fitted line foretold, and those that the feed then reported."""
    first, last = day_dates(wide)[0], day_dates(wide)[-1]
    line = diagnostics_from_sums(syy=F.lit(0))
    fits = (cumulative_to_daily(matrix_place_days(wide), PLACE, out_col="increment").groupBy(*PLACE)
            .agg(*fit_sums(F.datediff("date", F.lit(first)), F.col("increment")))
            .select(*PLACE, line["slope"].alias("slope"), line["intercept"].alias("intercept")))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(end)))
    position = F.datediff("date", F.lit(first))
    foretold = (fits.withColumn("date", ahead)
                .select(*PLACE, "date", (F.col("slope") * position + F.col("intercept")).alias("fitted"),
                        F.lit(None).cast("bigint").alias("increment")))
    reported = (cumulative_to_daily(merge_feed_into_totals(wide, feed), PLACE, out_col="increment")
                .where((F.col("source") == "feed") & (F.col("date") > F.lit(last)) & (F.col("date") <= F.lit(end)))
                .select(*PLACE, "date", F.lit(None).cast("double").alias("fitted"), "increment"))
    return (with_week(foretold.unionByName(reported)).groupBy(*PLACE, "week_year", "week")
            .agg(F.sum("fitted").alias("forecast_cases"), F.count("increment").cast("int").alias("reported_days"),
                 F.sum("increment").alias("actual_cases"))
            .where(F.col("forecast_cases").isNotNull()))
