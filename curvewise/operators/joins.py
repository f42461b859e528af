"""Joins against tables that are small as a rule.

No join is told to broadcast.  Adaptive execution knows the size in bytes of either
side once it is computed: it sends a side to every executor below
``spark.sql.autoBroadcastJoinThreshold``, and shuffles both above it.  So a lookup
that unexpectedly grows never takes down the executors, and nothing is counted first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key, NULL matching NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
