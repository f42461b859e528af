"""Running totals to daily increments.

The first value of a series is its own increment; after that the increment
is ``max(0, value - previous value)``, the previous value taken as read even
when it fell, so 5, 8, 6, 9 gives 5, 3, 0, 3.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_increments(series: str | Column) -> Column:
    """An array of running totals as an array of increments: no window, no shuffle."""
    earlier = F.slice(series, F.lit(1), F.greatest(F.size(series) - 1, F.lit(0)))
    later = F.slice(series, F.lit(2), F.size(series))
    return F.concat(F.slice(series, 1, 1), F.zip_with(later, earlier, lambda now, before: F.greatest(now - before, F.lit(0))))


def cumulative_to_daily(long: DataFrame, keys: list[str], date_col: str = "date",
                        value_col: str = "cumulative", out_col: str = "increment") -> DataFrame:
    """Long-form increments per series ``keys`` ordered by ``date_col``.

    One shuffle by the series keys; each window partition is one series, so
    its size is bounded by the number of days, not by the data volume.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    prev = F.lag(value_col, 1).over(w)
    inc = F.when(prev.isNull(), F.col(value_col)).otherwise(
        F.greatest(F.col(value_col) - prev, F.lit(0)))
    return long.withColumn(out_col, inc.cast("bigint"))
