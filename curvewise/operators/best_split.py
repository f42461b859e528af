"""The least cost that any clustering of a few numbers can reach."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from curvewise.shipping import ship_with_tasks

ship_with_tasks(__name__)


def least_split_cost(values: np.ndarray, k: int) -> float:
    """Least sum of squared distances to the mean over all splits into at most ``k`` groups.

    The best groups of numbers are runs of their sorted order, so each number of
    groups follows from the best cost of one group less before every start.
    """
    x, n = np.sort(values), len(values)
    run = np.full((n + 1, n + 1), np.inf)
    for i in range(n):
        for j in range(i + 1, n + 1):
            run[i, j] = np.square(x[i:j] - x[i:j].mean()).sum() if x[i] != x[j - 1] else 0.0
    best = run[0]
    for _ in range(k - 1):
        best = np.minimum(best, (best[:, None] + run).min(axis=0))
    return float(best[n])


def least_costs(points: DataFrame, keys: list[str], k: int, value: str = "slope") -> DataFrame:
    """``keys`` and ``least_cost`` per group.

    Takes time with the square of a group's size: for top-n points, not for whole tables.
    """
    def cost(group: pd.DataFrame) -> pd.DataFrame:
        return group[keys].head(1).assign(least_cost=least_split_cost(group[value].to_numpy(), k))

    types = ", ".join(f"{c} {points.schema[c].dataType.simpleString()}" for c in keys)
    return points.groupBy(*keys).applyInPandas(cost, f"{types}, least_cost double")
