"""Calendar expressions: strict date parsing, Sunday and ISO weeks, months.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by the strict parsers.
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
REPORT_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MDY_RE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real day as a DATE, else NULL."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_RE),
                  F.try_to_date(text, "yyyy-MM-dd"))


def parse_report_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text naming a real instant as TIMESTAMP_NTZ.

    Anything else, including a second of 60 or the 30th of February, gives
    NULL.
    """
    text = _col(text)

    def num(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ok = (text.rlike(REPORT_TIME_RE)
          & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
          & (num(12, 2) <= 23) & (num(15, 2) <= 59) & (num(18, 2) <= 59))
    return F.when(ok, F.try_make_timestamp_ntz(
        num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), num(18, 2)))


def parse_mdy(text: Column | str) -> Column:
    """Month/day/two-digit-year text (``6/1/20``) of year 20yy as a DATE.

    Leading zeros are optional; any other text, or a day that does not
    exist, gives NULL.  The pattern check is a cheap guard; the parse itself
    (``M/d/yy``, two-digit years in 2000-2099) rejects impossible days.
    """
    text = _col(text)
    return F.when(text.rlike(MDY_RE), F.try_to_date(text, "M/d/yy"))


def saturday_on_or_after(date: Column | str) -> Column:
    """The Saturday that closes the Sunday-to-Saturday week of ``date``."""
    date = _col(date)
    return F.date_add(date, 7 - F.dayofweek(date))


def sunday_week_year(date: Column | str) -> Column:
    """Year of a Sunday-based week: the year of its closing Saturday."""
    return F.year(saturday_on_or_after(date)).cast("int")


def sunday_week(date: Column | str) -> Column:
    """Week number for weeks running Sunday to Saturday.

    Week 1 is the week holding 1 January, so 2020-12-27 is week 1 of 2021
    and 2022-12-31 is week 53 of 2022.
    """
    return F.floor((F.dayofyear(saturday_on_or_after(date)) + 6) / 7).cast("int")


def iso_week(date: Column | str) -> Column:
    """ISO 8601 week number (weeks start on Monday)."""
    return F.weekofyear(_col(date)).cast("int")


def iso_week_year(date: Column | str) -> Column:
    """ISO week-based year: the calendar year of the week's Thursday."""
    date = _col(date)
    iso_dow = ((F.dayofweek(date) + 5) % 7) + 1
    return F.year(F.date_add(date, 4 - iso_dow)).cast("int")


def with_week(df, date_col: str = "date", start: str = "sunday"):
    """Add ``week_year`` and ``week`` for Sunday (default) or ISO weeks."""
    if start == "sunday":
        return df.withColumns({"week_year": sunday_week_year(date_col),
                               "week": sunday_week(date_col)})
    if start == "iso":
        return df.withColumns({"week_year": iso_week_year(date_col),
                               "week": iso_week(date_col)})
    raise ValueError(f"unknown week start {start!r}")


def with_month(df, date_col: str = "date"):
    """Add calendar ``year`` and ``month`` (1 to 12)."""
    return df.withColumns({"year": F.year(date_col).cast("int"),
                           "month": F.month(date_col).cast("int")})


def month_bounds(date: Column | str) -> dict[str, Column]:
    """Real calendar boundaries of the month holding ``date``."""
    date = _col(date)
    return {
        "month_start": F.trunc(date, "month"),
        "month_end": F.last_day(date),
        "next_month_start": F.add_months(F.trunc(date, "month"), 1),
        "plus_one_month": F.add_months(date, 1),
    }


def day_column_date(name: str) -> dt.date:
    """Date named by a matrix column ``day_yyyy_MM_dd``."""
    return dt.datetime.strptime(name[len("day_"):], "%Y_%m_%d").date()
