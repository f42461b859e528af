"""Naming rules for series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_name(province: str = "province", country: str = "country") -> Column:
    """Name of a series: its province, else its country, commas removed.

    An empty province counts as missing.  No trimming or case change, so the
    name matches the lookup only when the text is exactly equal.
    """
    prov = F.col(province)
    named = F.when(prov.isNotNull() & (prov != F.lit("")), prov).otherwise(F.col(country))
    return F.regexp_replace(named, ",", "")


def strip_commas(c: str | Column) -> Column:
    """Text with every comma removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, ",", "")
