"""The published CSV files as the tables that every job reads.

Files have a heading line, which may come again further down.  A field with a
comma, a quote or a line break is quoted, inner quotes doubled; text is kept as it
is, white space included.  A field that should be a number and is not becomes NULL,
so that the readers of the tables refuse its line with a reason.

A quoted line break keeps Spark from splitting a file between tasks.  So the lines are
looked through first, by many tasks: a file is only read as a whole if some line has an
odd number of quotes, as the first line of such a field has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curvewise.sources import table_path
from curvewise.sources.area_reports import COUNTER_COLUMNS


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may go on in the next line."""
    return not spark.read.text(path).where(F.length(F.regexp_replace("value", '[^"]', "")) % 2 == 1).isEmpty()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, without the lines that repeat the heading."""
    multi_line = has_quoted_breaks(spark, path)
    lines = spark.read.csv(path, header=True, inferSchema=False, quote='"', escape='"', multiLine=multi_line)
    first, second = lines.columns[:2]
    heading = F.col(first).eqNullSafe(F.lit(first)) & F.col(second).eqNullSafe(F.lit(second))
    return lines.where(~heading)


def read_area_reports(spark: SparkSession, path: str) -> DataFrame:
    counters = {c: F.col(c).try_cast("bigint") for c in COUNTER_COLUMNS}
    return read_lines(spark, path).withColumns(counters)


def heading_day(text: str) -> dt.date:
    """The day of a heading such as ``1/22/20``; years are 20yy."""
    month, day, year = (int(part) for part in text.split("/"))
    return dt.date(2000 + year, month, day)


def read_place_matrix(spark: SparkSession, path: str) -> DataFrame:
    """The matrix with its day headings, however many, turned into day columns."""
    lines = read_lines(spark, path)
    days = [f"day_{heading_day(c):%Y_%m_%d}" for c in lines.columns[4:]]
    named = lines.toDF("province", "country", "lat", "lng", *days)
    return named.select(F.when(F.col("province") != "", F.col("province")).alias("province"), "country",
                        *[F.col(c).try_cast("double").alias(c) for c in ("lat", "lng")],
                        *[F.col(c).try_cast("bigint").alias(c) for c in days])


def import_tables(spark: SparkSession, area_reports: str, place_totals: str, country_continents: str,
                  folder: str) -> None:
    """Write the three inputs to ``folder`` as the tables that the jobs read."""
    tables = {"area_reports": read_area_reports(spark, area_reports),
              "place_totals": read_place_matrix(spark, place_totals),
              "country_continents": read_lines(spark, country_continents)}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(folder, name))
