"""The published feed of cumulative values per place and report day.

Redelivered records keep their ``record_id`` and are exact copies, so a
record is identified by its id alone.  A record is usable when its report
day reads strictly as month/day/two-digit year (``6/1/20``) and its value is
present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curvewise.functions.calendar import parse_mdy
from curvewise.functions.names import entity_name

FEED_COLUMNS = ["record_id", "province", "country", "report_date", "cumulative", "published_at"]
CLEAN_COLUMNS = ["record_id", "province", "country", "entity", "date", "cumulative", "published_at"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per record_id.

    Rows sharing a record_id are exact copies, so removing repeated rows
    leaves one per id.  A plain ``distinct`` is a hash aggregate on the row
    itself that drops copies map-side; picking one row per id instead would
    need a sort-based aggregate over the string columns.
    """
    return feed.select(*FEED_COLUMNS).distinct()


def classify_feed(records: DataFrame) -> DataFrame:
    """Records plus typed ``date``, ``entity`` and ``reason`` (NULL if valid)."""
    date = parse_mdy("report_date")
    reason = (F.when(date.isNull(), F.lit("bad_date"))
              .when(F.col("cumulative").isNull(), F.lit("null_value")))
    return records.withColumns({"date": date, "entity": entity_name(), "reason": reason})


def feed_clean_records(feed: DataFrame) -> DataFrame:
    """One row per valid record id, typed."""
    return (classify_feed(distinct_records(feed))
            .filter(F.col("reason").isNull())
            .select(*CLEAN_COLUMNS))


def feed_rejects(feed: DataFrame) -> DataFrame:
    """One row per refused record id with the first reason it fails."""
    return (classify_feed(distinct_records(feed))
            .filter(F.col("reason").isNotNull())
            .select("record_id", "report_date", "reason"))
