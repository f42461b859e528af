"""Rendering of the published reports as text lines, CSV lines and key-value records.

Four results are published:

* ``query1``          weekly report means per area (database 1)
* ``query2``          continent weekly statistics over the top-100 rows (database 2)
* ``query3_library``  monthly top-50 clusters by MLlib's k-means (database 3)
* ``query3_lloyd``    monthly top-50 clusters by fixed-start Lloyd k-means (database 4)

Numbers print as the JVM prints them (shortest digits, ``1.2345678E7`` for
large and small magnitudes); months print zero-based (January is 0) and
without the year, the published layout.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.functions.render import csv_field, double_text, int_text


@dataclass
class Reports:
    """The four published results as DataFrames (any may be None)."""
    query1: DataFrame | None = None          # weekly_report_means
    query2: DataFrame | None = None          # continent_weekly_case_stats
    query3_library: DataFrame | None = None  # monthly_trend_clusters_library
    query3_lloyd: DataFrame | None = None    # monthly_trend_clusters_lloyd


def shift_weeks(reports: Reports, offset: int) -> Reports:
    """The reports with ``offset`` taken from their week numbers, which may fall below one."""
    week = (F.col("week") - offset).cast("int")
    return replace(reports, query1=reports.query1.withColumn("week", week),
                   query2=reports.query2.withColumn("week", week))


def measures(reports: Reports) -> DataFrame:
    """All results in one long table: a row per result row and measure."""
    parts = []
    for result, name, period in (("query1", "area_code", ["week_year", "week"]), ("query2", "continent", ["week_year", "week"]),
                                 ("query3_library", "entity", ["year", "month"]), ("query3_lloyd", "entity", ["year", "month"])):
        rows = getattr(reports, result)
        if rows is not None:
            values = [c for c in rows.columns if c not in (name, *period)]
            parts.append(rows.select(F.lit(result).alias("result"), F.col(name).alias("name"),
                                     F.col(period[0]).alias("year"), F.col(period[1]).alias("period"),
                                     *[F.col(c).cast("double").alias(c) for c in values])
                         .unpivot(["result", "name", "year", "period"], values, "measure", "value"))
    return _union(parts)


def _cat(*parts) -> Column:
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])


def _month0(c: str = "month") -> Column:
    return int_text(F.col(c) - 1)


def text_lines(reports: Reports) -> DataFrame:
    """(result, line) in the nested-tuple layout of the result folders."""
    parts = []
    if reports.query1 is not None:
        parts.append(reports.query1.select(
            F.lit("query1").alias("result"),
            _cat("((", F.col("area_code"), ",", int_text("week"), "),(",
                 double_text("avg_recovered"), ",", double_text("avg_tests"), "))").alias("line")))
    if reports.query2 is not None:
        parts.append(reports.query2.select(
            F.lit("query2").alias("result"),
            _cat("((", F.col("continent"), ",", int_text("week"), "),(",
                 int_text("min_cases"), ",", int_text("max_cases"), ",",
                 double_text("avg_cases"), ",", double_text("std_cases"), "))").alias("line")))
    for name, df in (("query3_library", reports.query3_library), ("query3_lloyd", reports.query3_lloyd)):
        if df is not None:
            parts.append(df.select(
                F.lit(name).alias("result"),
                _cat("(", _month0(), ",(", F.col("entity"), ",", int_text("cluster"), "))").alias("line")))
    return _union(parts)


def csv_lines(reports: Reports) -> DataFrame:
    """(result, line) as flat comma-separated fields, quoted where needed."""
    def join(*cols):
        out = []
        for i, c in enumerate(cols):
            if i:
                out.append(F.lit(","))
            out.append(csv_field(c))
        return F.concat(*out)

    parts = []
    if reports.query1 is not None:
        parts.append(reports.query1.select(
            F.lit("query1").alias("result"),
            join(F.col("area_code"), int_text("week"), double_text("avg_recovered"),
                 double_text("avg_tests")).alias("line")))
    if reports.query2 is not None:
        parts.append(reports.query2.select(
            F.lit("query2").alias("result"),
            join(F.col("continent"), int_text("week"), int_text("min_cases"), int_text("max_cases"),
                 double_text("avg_cases"), double_text("std_cases")).alias("line")))
    for name, df in (("query3_library", reports.query3_library), ("query3_lloyd", reports.query3_lloyd)):
        if df is not None:
            parts.append(df.select(F.lit(name).alias("result"),
                                   join(_month0(), F.col("entity"), int_text("cluster")).alias("line")))
    return _union(parts)


def key_value_records(reports: Reports) -> DataFrame:
    """(db, key, value, ord) serving records; ``ord`` orders records that
    share a key (a later one replaces an earlier one when stored)."""
    parts = []
    if reports.query1 is not None:
        w = int_text("week")
        parts.append(reports.query1.select(
            F.lit(1).alias("db"),
            _cat("(", F.col("area_code"), ",", w, ")").alias("key"),
            _cat("**Week: ", w, "** AVG Healed: ", double_text("avg_recovered"),
                 ", AVG Swads: ", double_text("avg_tests")).alias("value"),
            (F.col("week_year") * 100 + F.col("week")).cast("bigint").alias("ord")))
    if reports.query2 is not None:
        parts.append(reports.query2.select(
            F.lit(2).alias("db"),
            _cat("(", F.col("continent"), ",", int_text("week"), ")").alias("key"),
            _cat("Min: ", int_text("min_cases"), ", Max: ", int_text("max_cases"),
                 ", AVG: ", double_text("avg_cases"), ", STD: ", double_text("std_cases")).alias("value"),
            (F.col("week_year") * 100 + F.col("week")).cast("bigint").alias("ord")))
    for db, tag, short, df in ((3, "MLib", "MLib", reports.query3_library),
                               (4, "Naive", "Naive", reports.query3_lloyd)):
        if df is not None:
            m, e = _month0(), F.col("entity")
            parts.append(df.select(
                F.lit(db).alias("db"),
                _cat(f"{short} month: ", m, " State: ", e).alias("key"),
                _cat(f"{tag} ** Month: ", m, ", State: ", e, " ** Cluster: ",
                     int_text("cluster")).alias("value"),
                (F.col("year") * 100 + F.col("month")).cast("bigint").alias("ord")))
    return _union(parts)


NUMBER = r"-?\d+(?:\.\d+)?(?:E-?\d+)?"


def changed_records(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per db and key of two publications: 'added', 'removed', 'changed' or 'same'.

    Both have one record per db and key.  Numbers that agree to one part in 10^9 are equal.
    """
    both = (before.select("db", "key", F.col("value").alias("old"))
            .join(after.select("db", "key", F.col("value").alias("new")), ["db", "key"], "full"))
    words = [F.regexp_replace(c, NUMBER, "#") for c in ("old", "new")]
    numbers = [F.transform(F.regexp_extract_all(c, F.lit(f"({NUMBER})")), lambda t: t.cast("double")) for c in ("old", "new")]
    close = F.forall(F.zip_with(*numbers, lambda a, b: F.abs(a - b) <= F.greatest(F.abs(a), F.abs(b)) * 1e-9), lambda same: same)
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when((words[0] == words[1]) & close, "same").otherwise("changed"))
    return both.select("db", "key", change.alias("change"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
