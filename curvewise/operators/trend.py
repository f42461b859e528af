"""Least-squares straight lines, as grouped aggregates of exact sums.

A fit needs only n, Σx, Σy, Σx², Σxy (and Σy² for the diagnostics).  These
are integer sums, so they aggregate partially on each map task and the slope

    (n·Σxy − Σx·Σy) / (n·Σx² − (Σx)²)

is formed from exact integers before the single final division.  The result
is therefore independent of row order and partitioning, and unchanged when x
is shifted by a constant -- so x can be the day number itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def _exact(c: Column) -> Column:
    return c.cast(EXACT)


def fit_sums(x: Column, y: Column, with_syy: bool = False) -> list[Column]:
    """Aggregate expressions n, sx, sy, sxx, sxy (and syy) over a group."""
    x = x.cast("bigint")
    y = y.cast("bigint")
    aggs = [F.count(y).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
            F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy")]
    if with_syy:
        aggs.append(F.sum(_exact(y) * _exact(y)).alias("syy"))
    return aggs


def slope_from_sums(n="n", sx="sx", sy="sy", sxx="sxx", sxy="sxy") -> Column:
    """Slope from the sums; NULL when fewer than two distinct x values."""
    n, sx, sy, sxx, sxy = (F.col(c) if isinstance(c, str) else c for c in (n, sx, sy, sxx, sxy))
    num = _exact(n) * _exact(sxy) - _exact(sx) * _exact(sy)
    den = _exact(n) * _exact(sxx) - _exact(sx) * _exact(sx)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def trend_slope(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """One row per group with ``n`` and ``slope`` of ``y`` against ``x``."""
    return (df.groupBy(*keys).agg(*fit_sums(F.col(x), F.col(y)))
            .select(*keys, F.col("n").cast("int").alias("n"), slope_from_sums().alias("slope")))


def day_number(date_col: str = "date") -> Column:
    """x for daily series: days since 1970-01-01.  Any constant shift gives
    the same slope, so a group's own start need not be computed."""
    return F.unix_date(F.col(date_col)).cast("bigint")


def diagnostics_from_sums(n="n", sx="sx", sy="sy", sxx="sxx", sxy="sxy", syy="syy") -> dict[str, Column]:
    """Slope, intercept, R², and the two standard errors (n − 2 degrees of freedom).

    With D·· the exact n-scaled centred sums (Dxx = n·Σx² − (Σx)² ...):
    slope = Dxy/Dxx, intercept = (Σy − slope·Σx)/n, R² = Dxy²/(Dxx·Dyy)
    (NULL for a flat series), s² = (Dxx·Dyy − Dxy²)/(Dxx·n·(n − 2)),
    slope error = √(s²·n/Dxx), intercept error = √(s²/n + x̄²·s²·n/Dxx).
    The residual Dxx·Dyy − Dxy² is exact, so s² is never negative.
    """
    n, sx, sy, sxx, sxy, syy = (F.col(c) if isinstance(c, str) else c
                                for c in (n, sx, sy, sxx, sxy, syy))
    en = _exact(n)
    dxx = en * _exact(sxx) - _exact(sx) * _exact(sx)
    dyy = en * _exact(syy) - _exact(sy) * _exact(sy)
    dxy = en * _exact(sxy) - _exact(sx) * _exact(sy)
    ok = dxx != 0
    slope = F.when(ok, dxy.cast("double") / dxx.cast("double"))
    intercept = F.when(ok, (sy.cast("double") - slope * sx.cast("double")) / n.cast("double"))
    r2 = F.when(ok & (dyy != 0), (dxy * dxy).cast("double") / (dxx * dyy).cast("double"))
    resid = dxx * dyy - dxy * dxy
    dof = n - 2
    s2 = F.when(ok & (dof > 0),
                resid.cast("double") / (dxx.cast("double") * n.cast("double") * dof.cast("double")))
    mx = sx.cast("double") / n.cast("double")
    slope_se = F.sqrt(s2 * n.cast("double") / dxx.cast("double"))
    intercept_se = F.sqrt(s2 / n.cast("double") + mx * mx * s2 * n.cast("double") / dxx.cast("double"))
    return {"slope": slope, "intercept": intercept, "r2": r2,
            "slope_se": slope_se, "intercept_se": intercept_se}


def series_fit_sums(series: str | Column, x: str | Column, with_syy: bool = False) -> dict[str, Column]:
    """Sums of a fit of each row's array ``series`` against the array ``x``, row by row with no shuffle."""
    def total(values: str | Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, v: a + v)

    out = {"n": F.size(series).cast("bigint"), "sx": total(x), "sy": total(series),
           "sxx": total(F.transform(x, lambda v: v * v)), "sxy": total(F.zip_with(series, x, lambda v, w: v * w))}
    if with_syy:
        out["syy"] = F.aggregate(series, _exact(F.lit(0)), lambda a, v: _exact(a + _exact(_exact(v) * _exact(v))))
    return out


def daily_fit_sums(series: str) -> dict[str, Column]:
    """As :func:`series_fit_sums` against the positions 0, 1, ..., whose own sums follow from their number."""
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, v: a + v)
    n = F.size(series).cast("bigint")
    return {"n": n, "sx": (n * (n - 1) / 2).cast("bigint"), "sy": total(series),
            "sxx": (n * (n - 1) * (2 * n - 1) / 6).cast("bigint"), "sxy": total(F.transform(series, lambda v, i: v * i))}


def positions(n: int) -> Column:
    """The array 0, 1, ..., n - 1."""
    return F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")) if n else F.array().cast("array<bigint>")
