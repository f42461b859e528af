"""Weekly report means kept current while area reports stream in.

The stream itself is stateless: each micro-batch reduces its usable rows to
partial sums per (area, week) -- sum of recovered, sum of tests, row count
-- and stores them under the batch id.  Means are merged from the partials,
so reports arriving out of date order simply add to their own week and
nothing is dropped for lateness.  After storing its partials, a batch
rewrites only the weeks it touched in the current weekly table (dynamic
partition overwrite), which is the table readers use.  Refused rows go to a
quarantine folder per batch.  Replaying a batch after a failure overwrites
its own folders, so every row counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curvewise.functions.calendar import with_week
from curvewise.sources.area_reports import report_day_rejects, report_days
from curvewise.streaming.feed import StreamPaths, _run

AREA_SCHEMA = T.StructType([
    T.StructField("report_time", T.StringType()),
    T.StructField("area_code", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in [
        "hospitalized_with_symptoms", "intensive_care", "total_hospitalized", "home_isolation",
        "total_positive", "positive_change", "new_positive", "recovered", "deaths",
        "total_cases", "tests", "people_tested"]],
    T.StructField("notes_local", T.StringType()),
    T.StructField("notes_en", T.StringType()),
])

WEEK = ["week_year", "week"]
PARTIAL_TABLE = "area_code string, sum_recovered long, sum_tests long, rows long, week_year int, week int, batch_id long"
WEEKLY_TABLE = "area_code string, avg_recovered double, avg_tests double, week_year int, week int"


def _weekly_from_partials(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("area_code", *WEEK)
            .agg((F.sum("sum_recovered").cast("double") / F.sum("rows")).alias("avg_recovered"),
                 (F.sum("sum_tests").cast("double") / F.sum("rows")).alias("avg_tests")))


def start_weekly_report_means(spark: SparkSession, source: str, paths: StreamPaths,
                              max_files: int | None = None, available_now: bool = True):
    """Start (or resume) the streaming weekly means over area report files."""
    reader = spark.readStream.schema(AREA_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        report_day_rejects(batch).write.mode("overwrite").parquet(paths.batch_dir("rejects", batch_id))
        partial = (with_week(report_days(batch)).groupBy("area_code", *WEEK)
                   .agg(F.sum("recovered").alias("sum_recovered"), F.sum("tests").alias("sum_tests"),
                        F.count(F.lit(1)).alias("rows"))
                   .withColumn("batch_id", F.lit(batch_id)))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*WEEK, "batch_id").parquet(paths.table("partials")))
        # Written by every batch, so that the table is there before any report is valid.
        spark.createDataFrame([], WEEKLY_TABLE).write.mode("append").parquet(paths.table("weekly"))
        touched = [(r[0], r[1]) for r in partial.select(*WEEK).distinct().collect()]
        if not touched:
            return
        cond = None
        for y, w in touched:
            c = (F.col("week_year") == y) & (F.col("week") == w)
            cond = c if cond is None else cond | c
        current = _weekly_from_partials(spark.read.schema(PARTIAL_TABLE).parquet(paths.table("partials")).filter(cond))
        (current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*WEEK).parquet(paths.table("weekly")))

    writer = (stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", paths.checkpoint))
    return _run(writer, available_now)


def weekly_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current weekly means table maintained by the stream."""
    return (spark.read.schema(WEEKLY_TABLE).parquet(paths.table("weekly"))
            .select("area_code", "week_year", "week", "avg_recovered", "avg_tests"))


def weekly_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.parquet(paths.table("rejects")).select("report_time", "area_code", "reason")
