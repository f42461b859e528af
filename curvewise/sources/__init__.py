"""Readers for the four inputs, each with a quarantine of refused rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("area_reports", "place_totals", "count_feed", "country_continents")


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` in place of what an earlier run left there; return them as stored."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_with_quarantine(usable: DataFrame, refused: DataFrame, root: str) -> DataFrame:
    """Write both parts of an input, to ``<root>/table`` and ``<root>/quarantine``; return the table."""
    replace_table(refused, f"{root}/quarantine")
    return replace_table(usable, f"{root}/table")
