"""Structured Streaming over the published feed.

Every sink here is written by ``foreachBatch`` into a folder per micro-batch
id with overwrite mode.  A batch that is replayed after a failure (Spark
replays the last uncommitted batch with the same offsets and the same state)
therefore replaces its own earlier partial output: each record is written
once across restarts.  Progress and state live in the checkpoint location,
so a stopped query resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.functions.names import entity_name, strip_commas
from curvewise.plans.feed import (
    ENTRY, PLACE, current_entries, dated_rows, feed_increments, place_entries, two_weeks_of_cases, valid_records,
)
from curvewise.session import deal_by_size
from curvewise.sources.count_feed import CLEAN_COLUMNS, classify_feed, distinct_records
from curvewise.sources.lookup import load_continent_lookup

FEED_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("report_date", T.StringType()),
    T.StructField("cumulative", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
])


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""
    output: str
    checkpoint: str

    def batch_dir(self, name: str, batch_id: int) -> str:
        return f"{self.output.rstrip('/')}/{name}/batch_id={batch_id}"

    def table(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"


def stream_source(folder: str, table: str) -> str:
    """File-stream source path for ``<folder>/<table>.parquet``.

    The file source reads a directory or a glob; a brace glob lets it read a
    table stored as a single file as well as a directory of arriving files.
    """
    return f"{folder.rstrip('/')}/{{{table}.parquet}}"


def read_feed_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, available_now: bool):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


RECORD_TABLE = ("record_id long, province string, country string, report_date string, cumulative long, "
                "published_at timestamp_ntz, date date, entity string, reason string, "
                "batch_id long, published_day date, status string")


def start_feed_to_table(spark: SparkSession, source: str, paths: StreamPaths,
                        max_files: int | None = None, available_now: bool = True):
    """Ingest the feed into a table of clean records and a quarantine.

    Files may arrive in any order and records with any delay; none is dropped.
    Copies of a record share its id and its time of publication, so the table is
    stored by day of publication, and a batch leaves out the ids that other
    batches have stored for its days.  Nothing is kept in streaming state.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        records = classify_feed(distinct_records(batch)).withColumns({
            "published_day": F.to_date("published_at"),
            "status": F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected"))})
        if batch_id:
            days = [r[0] for r in records.select("published_day").distinct().collect()]
            stored = (spark.read.schema(RECORD_TABLE).parquet(paths.table("records"))
                      .where((F.col("batch_id") != batch_id) & F.col("published_day").isin(days)))
            records = records.join(stored.select("record_id"), "record_id", "left_anti")
        (records.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("published_day", "status").parquet(paths.batch_dir("records", batch_id)))

    writer = (read_feed_stream(spark, source, max_files).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def fed_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Clean records ingested so far: one row per valid record id."""
    rec = spark.read.schema(RECORD_TABLE).parquet(paths.table("records"))
    return rec.filter(F.col("status") == "valid").select(*CLEAN_COLUMNS)


def fed_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    rec = spark.read.schema(RECORD_TABLE).parquet(paths.table("records"))
    return rec.filter(F.col("status") == "rejected").select("record_id", "report_date", "reason")


# -- daily increments per place, revised as records arrive ------------------

VALUE_TABLE = f"province string, country string, entries array<struct<{ENTRY}>>, batch_id long, part int"
# Values are stored by place, so that a batch reads only the parts that hold its places.
VALUE_PARTS = 64
INCREMENT_TABLE = "province string, country string, days array<struct<date date, increment long>>, batch_id long"
WEEKLY_CASE_TABLE = "province string, country string, days array<struct<date date, new_7d long, previous_7d long>>, batch_id long"


def _follow_places(spark: SparkSession, feed_source: str, wide: DataFrame, paths: StreamPaths, name: str,
                   derive: Callable[[DataFrame], DataFrame], max_files: int | None, available_now: bool):
    """Keep ``derive(merged series)`` current in the table ``name`` as feed records stream in.

    A batch stores the latest record of each of its place-days, a row per place, and then
    works out anew the series of the places it touched, from the matrix and all values
    stored for them.  A late record or a revision thus corrects every day that
    depends on it; places without news cost nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deal_by_size(spark, batch.count())
        records = valid_records(batch)
        (current_entries(place_entries(wide.where(F.lit(False)), records, parts=VALUE_PARTS))
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("part")
         .parquet(paths.batch_dir("values", batch_id)))
        stored = spark.read.schema(VALUE_TABLE).parquet(paths.table("values"))
        parts = [r[0] for r in stored.where(F.col("batch_id") == batch_id).select("part").distinct().collect()]
        values = stored.where((F.col("batch_id") <= batch_id) & F.col("part").isin(parts))
        touched = (values.where(F.col("batch_id") == batch_id)
                   .select(F.col("province").alias("_province"), F.col("country").alias("_country")).distinct())
        same = F.col("province").eqNullSafe(F.col("_province")) & F.col("country").eqNullSafe(F.col("_country"))
        earlier = values if batch_id == 0 else values.join(touched, same, "left_semi")
        places = place_entries(wide.join(touched, same, "left_semi"), records.where(F.lit(False)), earlier)
        derive(current_entries(places)).write.mode("overwrite").parquet(paths.batch_dir(name, batch_id))

    writer = (read_feed_stream(spark, feed_source, max_files).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def start_place_increments(spark: SparkSession, feed_source: str, wide: DataFrame, paths: StreamPaths,
                           max_files: int | None = None, available_now: bool = True):
    """Keep each place's daily new cases current as feed records stream in."""
    return _follow_places(spark, feed_source, wide, paths, "increments", feed_increments, max_files, available_now)


def last_of_each_place(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The days of every place, one row each, as the last batch that touched the place left them."""
    found = spark.read.schema(schema).parquet(path)
    deal_by_size(spark, found.agg(F.sum(F.size("days"))).first()[0] or 0)
    last = found.repartition(*PLACE).groupBy(*PLACE).agg(F.max_by("days", "batch_id").alias("days"))
    return dated_rows(last.withColumn("entity", entity_name()), [*PLACE, "entity"], "days")


def place_increments_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current increment per place and feed day: that of the last batch which touched the place."""
    return last_of_each_place(spark, paths.table("increments"), INCREMENT_TABLE)


def continent_cases_table(spark: SparkSession, paths: StreamPaths, lookup: DataFrame) -> DataFrame:
    """Current daily new cases per continent; countries are looked up without commas."""
    daily = (place_increments_table(spark, paths).groupBy(strip_commas("country").alias("country"), "date")
             .agg(F.sum("increment").alias("increment")))
    return (daily.join(load_continent_lookup(lookup), "country").groupBy("continent", "date")
            .agg(F.sum("increment").cast("bigint").alias("cases")))


# -- outbreak alerts ----------------------------------------------------------

def start_outbreak_alerts(spark: SparkSession, feed_source: str, wide: DataFrame, paths: StreamPaths,
                          max_files: int | None = None, available_now: bool = True):
    """Keep the new cases of two successive weeks current for each place and feed day.

    Days without an alert are stored too, so that a revision can withdraw one.
    """
    return _follow_places(spark, feed_source, wide, paths, "weekly_cases", two_weeks_of_cases, max_files, available_now)


def outbreak_alerts_table(spark: SparkSession, paths: StreamPaths, at_least: int = 50, growth: int = 2) -> DataFrame:
    """Places and days with ``at_least`` new cases within seven days, and ``growth`` times those of the week before."""
    return (last_of_each_place(spark, paths.table("weekly_cases"), WEEKLY_CASE_TABLE).drop("entity")
            .where((F.col("new_7d") >= at_least) & (F.col("new_7d") >= growth * F.col("previous_7d"))))
