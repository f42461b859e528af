"""Daily reports per reporting area: typed reading with a quarantine.

Each input row is classified once.  A row is usable when its report time is
``yyyy-MM-ddTHH:mm:ss`` text naming a real instant and both ``recovered`` and
``tests`` are present.  Rows that fail carry the first reason that applies;
valid and rejected rows together are exactly the input, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.functions.calendar import parse_iso_date, parse_report_time

COUNTER_COLUMNS = [
    "hospitalized_with_symptoms", "intensive_care", "total_hospitalized",
    "home_isolation", "total_positive", "positive_change", "new_positive",
    "recovered", "deaths", "total_cases", "tests", "people_tested",
]
NOTE_COLUMNS = ["notes_local", "notes_en"]


def refusal(time: Column) -> Column:
    """The first reason why a report with this typed time can't be used; NULL if it can."""
    return (F.when(time.isNull(), F.lit("bad_time"))
            .when(F.col("recovered").isNull(), F.lit("null_recovered"))
            .when(F.col("tests").isNull(), F.lit("null_tests")))


def classify_area_reports(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``ts`` (typed report time) and ``reason`` (NULL if valid)."""
    ts = parse_report_time("report_time")
    return raw.withColumns({"ts": ts, "reason": refusal(ts)})


def load_area_reports(raw: DataFrame) -> DataFrame:
    """Valid reports, typed: report_time TIMESTAMP and its report_date."""
    typed = classify_area_reports(raw).filter(F.col("reason").isNull())
    return typed.select(
        "area_code",
        F.col("ts").alias("report_time"),
        F.to_date("ts").alias("report_date"),
        *[F.col(c).cast("bigint") for c in COUNTER_COLUMNS],
        *NOTE_COLUMNS,
    )


def area_report_rejects(raw: DataFrame) -> DataFrame:
    """Refused rows with the first reason each fails, text unchanged."""
    return (classify_area_reports(raw)
            .filter(F.col("reason").isNotNull())
            .select("report_time", "area_code", "reason"))


def report_day() -> Column:
    return parse_iso_date(F.substring_index(F.col("report_time"), "T", 1))


def report_days(raw: DataFrame) -> DataFrame:
    """Rows usable for the report means: the day (text before ``T``) is a real
    ``yyyy-MM-dd`` date and both counters are present.  Adds ``date``."""
    return (raw.withColumn("date", report_day())
            .filter(F.col("date").isNotNull()
                    & F.col("recovered").isNotNull()
                    & F.col("tests").isNotNull()))


def report_day_rejects(raw: DataFrame) -> DataFrame:
    """The rows that :func:`report_days` leaves out, with the first reason each fails."""
    return (raw.withColumn("reason", refusal(report_day())).where(F.col("reason").isNotNull())
            .select("report_time", "area_code", "reason"))
