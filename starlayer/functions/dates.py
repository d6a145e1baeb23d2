"""Date expressions.

Differences count calendar boundaries crossed (31 December to 1 January is
one year and one month), which is not what ``months_between`` or
``timestampdiff`` return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_diff(start: Column, end: Column) -> Column:
    """Calendar years crossed from ``start`` to ``end``: ``year(end) - year(start)``."""
    return F.year(end) - F.year(start)


def month_diff(start: Column, end: Column) -> Column:
    """Calendar months crossed from ``start`` to ``end``."""
    return year_diff(start, end) * 12 + F.month(end) - F.month(start)


def month_start(d: Column) -> Column:
    """First day of the month of ``d``, as a date (not a timestamp)."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """Text label such as ``2021-Jan``: four-digit year and English month abbreviation."""
    return F.date_format(d, "yyyy-MMM")


def parse_yyyymmdd(raw: Column, strict: bool = True) -> Column:
    """Date from an integer written as ``yyyymmdd``.

    NULL when the integer is NULL, 0, or its decimal text (sign included) is
    not eight characters long.  An eight-character value that is not a real
    calendar date raises an error when ``strict``; otherwise it becomes NULL.
    The strict form splits the integer arithmetically and builds the date
    with ``make_date``, which avoids formatting and parsing text per row.
    """
    eight_chars = raw.between(10_000_000, 99_999_999) | raw.between(-9_999_999, -1_000_000)
    if strict:
        year = F.call_function("div", raw, F.lit(10_000)).cast("int")
        month = (F.call_function("div", raw, F.lit(100)) % 100).cast("int")
        day = (raw % 100).cast("int")
        value = F.make_date(year, month, day)
    else:
        value = F.try_to_date(raw.cast("string"), "yyyyMMdd")
    return F.when(eight_chars, value)
