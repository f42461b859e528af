"""Dropping the lines that a site repeats on many of its pages.

For each host, the pages that contain a line are divided by the pages of the
host.  Lines above a ratio are boilerplate and are taken out.  On a small site few
pages say little about that share, so its lower confidence bound has to be above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curvewise.session import new_work_path


def line_hash(line: Column) -> Column:
    return F.xxhash64(line)


def lower_bound(count: Column, total: Column, deviations: float) -> Column:
    """The least share that fits ``count`` of ``total``, within so many standard deviations (Wilson's interval)."""
    share, z = count / total, deviations**2 / total
    return (share + z / 2 - F.sqrt(z * (share * (1 - share) + z / 4))) / (1 + z)


def boilerplate(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                least_pages: int = 3, deviations: float = 1.64) -> DataFrame:
    """Per host, the hashes of lines on ``least_pages`` or more, and surely over ``ratio`` of all its pages.

    Pages of equal text count once, so that many copies of a page don't turn
    its lines into boilerplate.  A host has at most (lines per page / ratio)
    such lines, however many pages it has.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"\S"))
    pages = (docs.where(F.col(text).isNotNull())
             .select(F.col(host).alias("host"), F.xxhash64(text).alias("page"), F.length(text).alias("size"),
                     F.array_distinct(F.transform(lines, line_hash)).alias("lines"))
             .dropDuplicates(["host", "page", "size"]))
    # The count of pages is that of a line which every page has.
    found = (pages.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"))
             .groupBy("host", "line").count())
    totals = found.where(F.col("line").isNull()).select(F.col("host").alias("site"), F.col("count").alias("pages"))
    return (found.where(F.col("line").isNotNull() & (F.col("count") > 1))
            .join(totals, F.col("host").eqNullSafe(F.col("site")))
            .where(lower_bound(F.col("count"), F.col("pages"), deviations) > ratio)
            .groupBy("host").agg(F.collect_list("line").alias("repeated")))


def drop_site_lines(docs: DataFrame, host: str = "source", text: str = "text", ratio: float = 0.1,
                    least_pages: int = 3, deviations: float = 1.64) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``n_dropped`` lines.

    A line is boilerplate if ``least_pages`` or more of its host have it, and if their share of
    the host's pages is above ``ratio`` even at its lower bound, ``deviations`` standard
    deviations down.  So two editions of an article keep what they share.  Three or more
    on a site of a few pages can't be told from pages with a common menu, and lose it.

    A page that has no other lines is a repeated page, not one with boilerplate
    around its text; it stays whole, for removal of duplicates to judge.  Blank lines stay.  Rows with a null host are the
    pages of one host; null and empty texts stay as they are.  Repeated rows
    and further columns stay.
    """
    path = new_work_path(docs.sparkSession, "site-lines")
    boilerplate(docs, host, text, ratio, least_pages, deviations).write.parquet(path)
    # Read from files, the table has a known size, by which Spark picks the join.
    repeated = docs.sparkSession.read.parquet(path).select(
        F.col("host").alias("__site"), F.col("repeated").alias("__repeated"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("__repeated", line_hash(x)))
    joined = (docs.join(repeated, F.col(host).eqNullSafe(F.col("__site")), "left")
              .withColumn("__kept", F.when(F.col("__repeated").isNotNull() & F.col(text).isNotNull(), kept)))
    shorter = F.array_join("__kept", "\n")
    changed = (F.size("__kept") < F.size(lines)) & F.exists("__kept", lambda x: x.rlike(r"\S"))
    return (joined.withColumn("n_dropped", F.when(changed, F.size(lines) - F.size("__kept")).otherwise(0))
            .withColumn(text, F.when(changed, shorter).otherwise(F.col(text)))
            .select(*docs.columns, "n_dropped"))
