"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result DataFrame.

Jobs that write (tables, result folders, key-value stores, streams) return what
they wrote.  The caller may name the output folder; without one it lies under the
shared folder named by ``spark.checkpoint.dir``, one for each job and input folder,
and a later run replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.functions.calendar import month_bounds, parse_mdy, with_month, with_week
from curvewise.plans import clusters, continents, exports, feed, matrix, reports
from curvewise.session import apply_job_conf, deal_by_size, ensure_checkpoint_dir, job_folder, new_work_path, shared_dir
from curvewise.sinks.files import clear_results, write_lines
from curvewise.sinks.keyvalue import TableKeyValueStore, last_per_key, send_records
from curvewise.sinks.versioned import VersionedTable
from curvewise.sources import read_table, replace_table, write_with_quarantine
from curvewise.sources import area_reports as area_src
from curvewise.sources import count_feed as feed_src
from curvewise.sources import csv_files
from curvewise.sources import lookup as lookup_src
from curvewise.sources import place_matrix as matrix_src
from curvewise.sources.place_matrix import day_columns
from curvewise.streaming import feed as feed_stream
from curvewise.streaming import reports as report_stream


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, folder, name)


def _areas(spark, folder):
    return _read(spark, folder, "area_reports")


def _matrix(spark, folder):
    return _read(spark, folder, "place_totals")


def _feed(spark, folder):
    feed = _read(spark, folder, "count_feed")
    deal_by_size(spark, feed.count())
    return feed


def _lookup(spark, folder):
    return _read(spark, folder, "country_continents")


# -- area reports -------------------------------------------------------------

def load_area_reports(spark: SparkSession, folder: str) -> DataFrame:
    return area_src.load_area_reports(_areas(spark, folder))


def area_report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return area_src.area_report_rejects(_areas(spark, folder))


def weekly_report_means(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_report_means(_areas(spark, folder))


def weekly_report_means_iso(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_report_means(_areas(spark, folder), week_start="iso")


def weekly_increment_means(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_increment_means(_areas(spark, folder))


def area_weekly_new_positive_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.area_weekly_new_positive_stats(_areas(spark, folder))


def area_weekly_testing_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.area_weekly_testing_report(_areas(spark, folder))


def national_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.national_daily_report(_areas(spark, folder))


def area_counter_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.area_counter_audit(_areas(spark, folder))


def area_intensive_care_lag(spark: SparkSession, folder: str) -> DataFrame:
    return reports.area_intensive_care_lag(_areas(spark, folder))


def report_view_select(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_view_select(spark, _areas(spark, folder))


# -- lookup -------------------------------------------------------------------

def load_continent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_src.load_continent_lookup(_lookup(spark, folder))


def clean_continent_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_src.clean_continent_lookup(_lookup(spark, folder))


def continent_codes(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_src.continent_codes(_lookup(spark, folder))


# -- calendar -----------------------------------------------------------------

def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day label of the matrix columns and of the feed, typed, with its
    Sunday week and calendar month (NULL throughout for unreadable labels)."""
    wide = _matrix(spark, folder)
    dates = matrix_src.day_dates(wide)
    labels = spark.createDataFrame(
        [(c, d) for c, d in zip(day_columns(wide), dates)], "day_label string, date date")
    fed = (_feed(spark, folder).select(F.col("report_date").alias("day_label")).distinct()
           .withColumn("date", parse_mdy("day_label")))
    out = with_month(with_week(labels.unionByName(fed)))
    return out.select("day_label", "date", "week_year", "week", "year", "month").distinct()


def day_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    days = day_calendar(spark, folder).filter(F.col("date").isNotNull()).select("date").distinct()
    return days.select("date", *[c.alias(n) for n, c in month_bounds("date").items()])


# -- matrix -------------------------------------------------------------------

def load_place_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_src.load_place_matrix(_matrix(spark, folder))


def place_matrix_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_src.place_matrix_rejects(_matrix(spark, folder))


def place_daily_increments(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_daily_increments(_matrix(spark, folder))


def entity_daily_increments(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.entity_daily_increments(_matrix(spark, folder))


def place_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_trend_slopes(_matrix(spark, folder))


def place_trend_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_trend_diagnostics(_matrix(spark, folder))


def place_trend_equations(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_trend_equations(_matrix(spark, folder))


def place_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_trend_forecast(_matrix(spark, folder))


def top_trending_places(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.top_trending_places(_matrix(spark, folder))


def entity_monthly_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.entity_monthly_slopes(_matrix(spark, folder))


def monthly_top_trending(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.monthly_top_trending(_matrix(spark, folder))


def country_trend_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.country_trend_ranking(_matrix(spark, folder))


def entity_monthly_case_stats(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.entity_monthly_case_stats(_matrix(spark, folder))


def country_weekly_case_stats(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.country_weekly_case_stats(_matrix(spark, folder))


def place_weekly_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return matrix.place_weekly_new_cases(_matrix(spark, folder))


# -- continents ---------------------------------------------------------------

def continent_daily_new_cases(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_daily_new_cases(_matrix(spark, folder), _lookup(spark, folder))


def continent_trend_slopes(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_trend_slopes(_matrix(spark, folder), _lookup(spark, folder))


def continent_weekly_case_stats(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_weekly_case_stats(_matrix(spark, folder), _lookup(spark, folder))


def continent_weekly_case_stats_exact(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_weekly_case_stats(_matrix(spark, folder), _lookup(spark, folder),
                                                  truncate_mean=False)


def continent_weekly_case_stats_clean_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_weekly_case_stats(_matrix(spark, folder), _lookup(spark, folder),
                                                  clean_lookup=True)


def continent_weekly_case_stats_all_places(spark: SparkSession, folder: str) -> DataFrame:
    return continents.continent_weekly_case_stats_all_places(_matrix(spark, folder),
                                                             _lookup(spark, folder))


def approx_continent_weekly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return continents.approx_continent_weekly_quantiles(_matrix(spark, folder),
                                                        _lookup(spark, folder))


# -- clustering ---------------------------------------------------------------

def _slopes(spark, folder):
    ensure_checkpoint_dir(spark)
    return matrix.entity_monthly_slopes(_matrix(spark, folder))


def monthly_range_init(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_range_init(_slopes(spark, folder))


def monthly_trend_clusters_lloyd(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_trend_clusters_lloyd(_slopes(spark, folder))


def monthly_trend_clusters_library(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_trend_clusters_library(_slopes(spark, folder))


def monthly_lloyd_centres(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_lloyd_centres(_slopes(spark, folder))


def lloyd_iteration_trace(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.lloyd_iteration_trace(_slopes(spark, folder))


def monthly_lloyd_cost(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_lloyd_cost(_slopes(spark, folder))


def monthly_clustering_comparison(spark: SparkSession, folder: str) -> DataFrame:
    # Three methods take the same slopes: worked out once, in the shared folder.
    return clusters.monthly_clustering_comparison(_slopes(spark, folder).checkpoint())


def monthly_clusters_all_places(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.monthly_clusters_all_places(_slopes(spark, folder))


def assign_places_to_monthly_centres(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.assign_places_to_monthly_centres(_slopes(spark, folder))


# -- feed ---------------------------------------------------------------------

def feed_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_src.feed_clean_records(_feed(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return feed_src.feed_rejects(_feed(spark, folder))


def feed_latest_values(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_latest_values(_feed(spark, folder))


def feed_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_revision_log(_feed(spark, folder))


def feed_weekly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_weekly_restatements(_feed(spark, folder))


def late_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_record_summary(_feed(spark, folder))


def approx_reporting_places(spark: SparkSession, folder: str) -> DataFrame:
    return feed.approx_reporting_places(_feed(spark, folder))


def merge_feed_into_totals(spark: SparkSession, folder: str) -> DataFrame:
    return feed.merge_feed_into_totals(_matrix(spark, folder), _feed(spark, folder))


def feed_dense_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_dense_cumulative(_matrix(spark, folder), _feed(spark, folder))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.feed_gap_report(_matrix(spark, folder), _feed(spark, folder))


def matrix_feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return feed.matrix_feed_reconciliation(_matrix(spark, folder), _feed(spark, folder))


def refreshed_monthly_trend_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return feed.refreshed_monthly_trend_clusters(_matrix(spark, folder), _feed(spark, folder))


def refreshed_continent_weekly_case_stats(spark: SparkSession, folder: str) -> DataFrame:
    return feed.refreshed_continent_weekly_case_stats(_matrix(spark, folder), _feed(spark, folder),
                                                      _lookup(spark, folder))


def country_situation_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed.country_situation_report(_matrix(spark, folder), _feed(spark, folder))


def country_doubling_times(spark: SparkSession, folder: str) -> DataFrame:
    return feed.country_doubling_times(_matrix(spark, folder), _feed(spark, folder))


def place_outbreak_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return feed.place_outbreak_peaks(_matrix(spark, folder), _feed(spark, folder))


def place_trend_forecast_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return feed.place_trend_forecast_weekly(_matrix(spark, folder), _feed(spark, folder))


# -- stored tables ------------------------------------------------------------

def store_area_reports(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the typed reports and, beside them, the refused rows; return the stored reports."""
    return write_with_quarantine(load_area_reports(spark, folder), area_report_rejects(spark, folder),
                                 job_folder(spark, "area_reports", folder, output))


def store_place_matrix(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the long matrix and, beside it, the refused rows; return the stored matrix."""
    return write_with_quarantine(load_place_matrix(spark, folder), place_matrix_rejects(spark, folder),
                                 job_folder(spark, "place_matrix", folder, output))


def store_feed_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the clean feed records and, beside them, the refused ones; return the stored records."""
    return write_with_quarantine(feed_clean_records(spark, folder), feed_rejects(spark, folder),
                                 job_folder(spark, "feed_records", folder, output))


TOTALS = f"province string, country string, entries array<struct<{feed.ENTRY}>>"


def store_merged_totals(spark: SparkSession, folder: str, output: str | None = None, parts: int = 64) -> DataFrame:
    """Merge the matrix and the feed into the stored table, by place and day, and return the table.

    What earlier feeds brought stays, unless this one has a later record of the same place
    and day.  Merging a feed again changes nothing, nor does a run that was stopped.
    """
    ensure_checkpoint_dir(spark)
    table = VersionedTable(spark, job_folder(spark, "merged_series", folder, output), TOTALS, ["part"])
    return feed.merge_into_stored(table, _matrix(spark, folder), _feed(spark, folder), parts)


# -- publishing ---------------------------------------------------------------

def kv_store_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/key_value_store"


def _publish(spark: SparkSession, folder: str, output: str | None, client: Callable | None, name: str,
             report: DataFrame, refused: tuple[str, DataFrame] | None = None) -> DataFrame:
    root = job_folder(spark, "results", folder, output)
    if refused:
        replace_table(refused[1], f"{root}/quarantine/{refused[0]}")
    report = report.checkpoint()
    result = exports.Reports(**{name: report})
    write_lines(exports.text_lines(result), root, [name])
    send_records(exports.key_value_records(result), kv_store_path(spark), client)
    return report


def publish_weekly_report_means(spark: SparkSession, folder: str, output: str | None = None,
                                client: Callable | None = None) -> DataFrame:
    """Write the weekly means as text lines, the rows they leave out, and the records of database 1.

    Like the other publishing jobs it replaces only its own folders under ``output``,
    and sends its records to a key-value server where a ``client`` factory is given.
    """
    ensure_checkpoint_dir(spark)
    return _publish(spark, folder, output, client, "query1", weekly_report_means(spark, folder),
                    ("area_reports", area_src.report_day_rejects(_areas(spark, folder))))


def publish_continent_weekly_case_stats(spark: SparkSession, folder: str, output: str | None = None,
                                        client: Callable | None = None) -> DataFrame:
    """Write the continents' weeks as text lines, the refused matrix rows, and the records of database 2."""
    ensure_checkpoint_dir(spark)
    return _publish(spark, folder, output, client, "query2", continent_weekly_case_stats(spark, folder),
                    ("place_totals", place_matrix_rejects(spark, folder)))


def publish_monthly_trend_clusters(spark: SparkSession, folder: str, output: str | None = None,
                                   client: Callable | None = None) -> DataFrame:
    """Write the monthly clusters as text lines, and the records of database 4."""
    return _publish(spark, folder, output, client, "query3_lloyd", monthly_trend_clusters_lloyd(spark, folder))


def published_reports(spark: SparkSession, folder: str, library: bool = False) -> exports.Reports:
    """The published results, each checkpointed once so that rendering and
    writing them does not recompute their plans."""
    # Both clusterings take the same slopes: worked out once.
    slopes = _slopes(spark, folder)
    slopes = slopes.checkpoint() if library else slopes
    return exports.Reports(
        query1=weekly_report_means(spark, folder).checkpoint(),
        query2=continent_weekly_case_stats(spark, folder).checkpoint(),
        query3_library=(clusters.monthly_trend_clusters_library(slopes).checkpoint()
                        if library else None),
        query3_lloyd=clusters.monthly_trend_clusters_lloyd(slopes).checkpoint(),
    )


def results_text_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the three reports as text lines, a folder each, and return the lines."""
    lines = exports.text_lines(published_reports(spark, folder))
    write_lines(lines, job_folder(spark, "results", folder, output), ["query1", "query2", "query3_lloyd"])
    return lines


def results_csv_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the three reports as headerless CSV, a folder each, and return the lines."""
    lines = exports.csv_lines(published_reports(spark, folder))
    write_lines(lines, job_folder(spark, "results_csv", folder, output), ["query1", "query2", "query3_lloyd"])
    return lines


def key_value_records(spark: SparkSession, folder: str) -> DataFrame:
    return exports.key_value_records(published_reports(spark, folder)).select("db", "key", "value")


def upsert_key_value_store(spark: SparkSession, folder: str, client: Callable | None = None) -> DataFrame:
    """Set the serving records in the key-value store and report per database what this run set.

    The store is the server that ``client`` connects to, else a table under the shared folder.
    """
    return send_records(exports.key_value_records(published_reports(spark, folder)), kv_store_path(spark), client)


def republish_corrected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish databases 2 and 4 from the matrix alone, then again as corrected by the feed, and list what changed.

    Each publication replaces both databases as a whole, so a run that was stopped and
    started again leaves the same store.
    """
    ensure_checkpoint_dir(spark)
    store = TableKeyValueStore(spark, kv_store_path(spark))
    first = exports.Reports(query2=continent_weekly_case_stats(spark, folder), query3_lloyd=monthly_trend_clusters_lloyd(spark, folder))
    second = exports.Reports(query2=refreshed_continent_weekly_case_stats(spark, folder),
                             query3_lloyd=refreshed_monthly_trend_clusters(spark, folder))
    published = []
    for publication in (first, second):
        records = exports.key_value_records(publication).checkpoint()
        store.replace(records, [2, 4])
        published.append(last_per_key(records))
    return exports.changed_records(*published)


def run_all_reports(spark: SparkSession, folder: str, results_root: str | None = None,
                    client: Callable | None = None) -> DataFrame:
    """Run the four reports, write one text folder each and upsert the four key-value
    databases; one row per result written.

    The four folders are emptied before the first report, so that a run which stops part
    way leaves no earlier results beside new ones.
    """
    results = ["query1", "query2", "query3_library", "query3_lloyd"]
    root = job_folder(spark, "results", folder, results_root)
    clear_results(spark, root, results)
    rep = published_reports(spark, folder, library=True)
    write_lines(exports.text_lines(rep), root, results)
    send_records(exports.key_value_records(rep), kv_store_path(spark), client)
    rows = [(name, db, getattr(rep, name).count()) for db, name in enumerate(results, start=1)]
    return spark.createDataFrame(rows, "result string, db int, records bigint")


# -- CSV files ----------------------------------------------------------------

def import_place_matrix(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """Write the matrix of a CSV file as a long table, its unusable lines beside it, and return the table."""
    apply_job_conf(spark)
    # Stored first: the file is parsed once, and the plans that check its rows start from plain columns.
    # Over the parsed fields, planning would take time and memory that double with every day.
    wide = replace_table(csv_files.read_place_matrix(spark, csv_path), new_work_path(spark, "wide_matrix"))
    return write_with_quarantine(matrix_src.load_place_matrix(wide), matrix_src.place_matrix_rejects(wide),
                                 job_folder(spark, "place_matrix", csv_path, output))


def run_reports_from_csv(spark: SparkSession, area_reports: str, place_totals: str, country_continents: str,
                         week_offset: int = 0, results_root: str | None = None,
                         client: Callable | None = None) -> DataFrame:
    """Run and publish the weekly, continent and cluster reports of three CSV inputs.

    Under ``results_root`` each run replaces the tables read, the refused lines and
    one folder per report; key-value databases 1, 2 and 4 are updated.  Returns every
    number published, in one long table.
    """
    apply_job_conf(spark)
    root = job_folder(spark, "results", area_reports, results_root)
    tables = f"{root}/tables"
    csv_files.import_tables(spark, area_reports, place_totals, country_continents, tables)
    for name, refused in (("area_reports", area_report_rejects), ("place_totals", place_matrix_rejects)):
        replace_table(refused(spark, tables), f"{root}/quarantine/{name}")
    rep = exports.shift_weeks(published_reports(spark, tables), week_offset)
    write_lines(exports.text_lines(rep), root, ["query1", "query2", "query3_lloyd"])
    send_records(exports.key_value_records(rep), kv_store_path(spark), client)
    return exports.measures(rep)


# -- streaming ----------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, folder: str, progress: str | None) -> feed_stream.StreamPaths:
    base = job_folder(spark, name, folder, progress)
    return feed_stream.StreamPaths(output=f"{base}/out", checkpoint=f"{base}/checkpoint")


def stream_feed_to_table(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Stream the feed into the clean-record table and return the final table.

    Output and progress are kept in the ``progress`` folder, by default one for each
    input folder.  Run again, the job takes up where it stopped and reads only new
    files; so do the other streaming jobs.
    """
    apply_job_conf(spark)
    paths = _stream_paths(spark, "feed_stream", folder, progress)
    feed_stream.start_feed_to_table(spark, feed_stream.stream_source(folder, "count_feed"), paths)
    return feed_stream.fed_table(spark, paths)


def _increments_stream(spark: SparkSession, folder: str, progress: str | None) -> feed_stream.StreamPaths:
    paths = _stream_paths(spark, "increments_by_place", folder, progress)
    feed_stream.start_place_increments(
        spark, feed_stream.stream_source(folder, "count_feed"), _matrix(spark, folder), paths)
    return paths


def stream_place_daily_increments(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    return feed_stream.place_increments_table(spark, _increments_stream(spark, folder, progress))


def stream_continent_daily_new_cases(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    paths = _increments_stream(spark, folder, progress)
    return feed_stream.continent_cases_table(spark, paths, _lookup(spark, folder))


def stream_outbreak_alerts(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Stream the feed and return the places and days whose new cases doubled within a week."""
    apply_job_conf(spark)
    paths = _stream_paths(spark, "alerts_by_place", folder, progress)
    feed_stream.start_outbreak_alerts(
        spark, feed_stream.stream_source(folder, "count_feed"), _matrix(spark, folder), paths)
    return feed_stream.outbreak_alerts_table(spark, paths)


def stream_weekly_report_means(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    apply_job_conf(spark)
    paths = _stream_paths(spark, "weekly_stream", folder, progress)
    report_stream.start_weekly_report_means(
        spark, feed_stream.stream_source(folder, "area_reports"), paths)
    return report_stream.weekly_table(spark, paths)
