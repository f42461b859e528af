"""Top-n selections.

* Global top-n: ``orderBy(...).limit(n)`` is planned as TakeOrderedAndProject:
  every map task keeps only its own n best rows, so at most n × tasks rows
  ever meet in one place.
* Top-n per group: ``row_number() <= n`` over a window is planned with a
  partial WindowGroupLimit before the shuffle, with the same effect per group.

Ordering on strings is by code point (Spark compares UTF-8 bytes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, keys: list[str], n: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with their rank."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .filter(F.col(rank_col) <= n))

