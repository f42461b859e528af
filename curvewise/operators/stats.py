"""Per-period statistics of a daily value: count, total, extremes, mean, deviation.

Everything is derived from the integer sums n, Σv, Σv² (plus min and max),
which Spark aggregates partially on each map task, so a hot group costs no
more than any other.  The deviations are formed from exact integers:

* truncated mean m = ⌊Σv / n⌋ (integer):  Σ(v − m)² = Σv² − 2mΣv + n·m²
* plain mean Σv/n:                        Σ(v − mean)² = (n·Σv² − (Σv)²) / n
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def stat_sums(value: str) -> list[Column]:
    v = F.col(value).cast("bigint")
    return [F.count(v).alias("_n"), F.sum(v).alias("_s"),
            F.sum(v.cast(EXACT) * v.cast(EXACT)).alias("_ss"),
            F.min(v).alias("_min"), F.max(v).alias("_max")]


def truncated_mean(total: Column, n: Column) -> Column:
    """⌊total / n⌋ as an exact integer (n > 0): total − (total mod n) divides
    exactly, so integer division gives the floor even for negative totals."""
    return ((total - F.pmod(total, n)).cast(EXACT) / n.cast(EXACT)).cast(EXACT)


def stats_columns(truncate_mean: bool) -> dict[str, Column]:
    """Mean and deviation from the sums produced by :func:`stat_sums`."""
    n, s, ss = F.col("_n"), F.col("_s"), F.col("_ss")
    en, es, ess = n.cast(EXACT), s.cast(EXACT), ss.cast(EXACT)
    if truncate_mean:
        m = truncated_mean(s, n)
        sq = ess - F.lit(2).cast(EXACT) * m * es + en * m * m
        return {"avg": m.cast("double"),
                "std": F.sqrt(sq.cast("double") / n.cast("double"))}
    sq = en * ess - es * es
    return {"avg": s.cast("double") / n.cast("double"),
            "std": F.sqrt(sq.cast("double") / (n.cast("double") * n.cast("double")))}


def period_stats(df: DataFrame, keys: list[str], value: str, truncate_mean: bool = False,
                 prefix: str = "cases") -> DataFrame:
    """One row per group: n_days, total, min, max, mean and population deviation.

    Output columns: ``n_days, min_<prefix>, max_<prefix>, total_<prefix>,
    avg_<prefix>, std_<prefix>``.  With ``truncate_mean`` the mean is
    ⌊total / n⌋ and the deviation is measured around it.
    """
    stats = stats_columns(truncate_mean)
    return (df.groupBy(*keys).agg(*stat_sums(value))
            .select(*keys,
                    F.col("_n").cast("int").alias("n_days"),
                    F.col("_min").alias(f"min_{prefix}"),
                    F.col("_max").alias(f"max_{prefix}"),
                    F.col("_s").alias(f"total_{prefix}"),
                    stats["avg"].alias(f"avg_{prefix}"),
                    stats["std"].alias(f"std_{prefix}")))


# Days added up together: more make wider rows, fewer make more of them.
CHUNK_DAYS = 32


def combine_series(rows: DataFrame, keys: list[str], combine: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Add up the arrays ``series`` of each key day by day, or combine them by another aggregate.

    The result has one row per key and chunk of days: ``keys``, ``first`` (position of
    the chunk's first day), ``series`` and ``n_rows``.  Chunks have a fixed number of days,
    so the aggregate is as wide for years as for weeks, and it combines before the shuffle.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("series") - 1, F.lit(0)), F.lit(CHUNK_DAYS))
    pieces = F.transform(starts, lambda i: F.struct(i.alias("first"), F.slice("series", i + 1, F.lit(CHUNK_DAYS)).alias("piece")))
    days = [f"_{i}" for i in range(CHUNK_DAYS)]
    return (rows.select(*keys, F.inline(pieces)).groupBy(*keys, "first")
            .agg(*[combine(F.get("piece", F.lit(i))).alias(c) for i, c in enumerate(days)], F.count(F.lit(1)).alias("n_rows"))
            .select(*keys, "first", F.filter(F.array(*days), lambda v: v.isNotNull()).alias("series"), "n_rows"))


def combine_dated_series(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add up arrays ``series`` that begin on different dates ``start``: ``keys``, ``date`` and ``value``.

    They are cut at the same days for all, into chunks as in :func:`combine_series`.
    """
    offset = F.pmod(F.unix_date("start"), F.lit(CHUNK_DAYS))
    padded = rows.select(*keys, (F.unix_date("start") - offset).alias("_base"),
                         F.concat(F.array_repeat(F.lit(None).cast("bigint"), offset), "series").alias("_padded"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_padded") - 1, F.lit(0)), F.lit(CHUNK_DAYS))
    pieces = F.transform(starts, lambda i: F.struct((F.col("_base") + i).alias("first"), F.slice("_padded", i + 1, F.lit(CHUNK_DAYS)).alias("piece")))
    days = [f"_{i}" for i in range(CHUNK_DAYS)]
    return (padded.select(*keys, F.inline_outer(pieces)).groupBy(*keys, "first")
            .agg(*[F.sum(F.get("piece", F.lit(i))).alias(c) for i, c in enumerate(days)])
            .select(*keys, "first", F.posexplode(F.array(*days)).alias("day", "value")).where("value is not null")
            .select(*keys, F.date_from_unix_date(F.col("first") + F.col("day")).alias("date"), "value"))
