"""The wide matrix of cumulative cases: one row per place, one column per day.

Columns from the fifth on are days named ``day_yyyy_MM_dd``.  Right after the scan a
row's days become one array, so that the plan of a job has the same size for weeks and
for years.  Per-row work (increments, trends) needs no shuffle at all; rows become
long ``(series, date, value)`` rows only where a job wants them so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.functions.calendar import day_column_date
from curvewise.functions.names import entity_name

ID_COLUMNS = ["province", "country"]


def day_columns(wide: DataFrame) -> list[str]:
    """Day columns in order (every column from the fifth on)."""
    return wide.columns[4:]


def day_dates(wide: DataFrame) -> list[dt.date]:
    return [day_column_date(c) for c in day_columns(wide)]


def _null_day_count(days: list[str]) -> Column:
    return F.size(F.filter(F.array(*days), lambda v: v.isNull()))


def classify_place_rows(wide: DataFrame) -> DataFrame:
    """Matrix rows plus ``reason`` (NULL when usable) and ``null_days``."""
    days = day_columns(wide)
    header = (F.col("province").eqNullSafe(F.lit("province"))
              & F.col("country").eqNullSafe(F.lit("country")))
    null_days = _null_day_count(days)
    reason = (F.when(header, F.lit("header"))
              .when(F.col("country").isNull(), F.lit("null_country"))
              .when(null_days > 0, F.lit("null_day")))
    return wide.withColumns({"null_days": null_days.cast("int"), "reason": reason})


def place_series(wide: DataFrame, days: list[str] | None = None) -> DataFrame:
    """Usable matrix rows as ``province, country, entity, series``, the totals of ``days`` (default: all) in order.

    A row with a blank day anywhere in the matrix isn't usable, whichever days are asked for.
    """
    every = day_columns(wide)
    header = (F.col("province").eqNullSafe(F.lit("province"))
              & F.col("country").eqNullSafe(F.lit("country")))
    # As SQL text, since thousands of column objects would take seconds to build.
    series = F.expr("array(" + ", ".join(f"`{c}`" for c in every) + ")").cast("array<bigint>")
    rows = wide.filter(~header & F.col("country").isNotNull()).select(
        "province", "country", entity_name().alias("entity"), series.alias("series"))
    rows = rows.filter(~F.exists("series", lambda v: v.isNull()))
    if days is None or days == every:
        return rows
    first = every.index(days[0]) if days else 0
    return rows.withColumn("series", F.slice("series", first + 1, len(days)))


def place_matrix_rejects(wide: DataFrame) -> DataFrame:
    """Refused matrix rows with the first reason and their blank-cell count."""
    return (classify_place_rows(wide).filter(F.col("reason").isNotNull())
            .select("province", "country", "reason", "null_days"))


def long_series(rows: DataFrame, ids: list[str], value_name: str, dates: list[dt.date], first: int | Column = 0) -> DataFrame:
    """One ``(ids..., date, value_name)`` row per entry of ``series``, which starts at position ``first`` of ``dates``."""
    days = F.expr("array(" + ", ".join(f"DATE'{d}'" for d in dates) + ")").cast("array<date>")
    return (rows.select(*ids, (F.lit(first) if isinstance(first, int) else first).alias("_first"), F.posexplode("series").alias("_day", value_name))
            .select(*ids, F.get(days, F.col("_first") + F.col("_day")).alias("date"), value_name))


def load_place_matrix(wide: DataFrame) -> DataFrame:
    """Usable rows as long ``(province, country, entity, date, cumulative)``."""
    return long_series(place_series(wide), ["province", "country", "entity"], "cumulative", day_dates(wide))
