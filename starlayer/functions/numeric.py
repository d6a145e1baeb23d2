"""Integer arithmetic that truncates toward zero, as whole-number reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def int_div(numerator: Column, denominator: Column) -> Column:
    """Integer quotient truncated toward zero (``-7 div 2`` is -3), as a long.

    NULL when either side is NULL or the divisor is 0, so no row fails on a
    zero divisor.
    """
    return F.call_function("div", numerator, F.nullif(denominator, F.lit(0)))


def int_avg(c: Column, window: WindowSpec | None = None) -> Column:
    """Mean of the non-NULL values truncated toward zero, as a whole number.

    ``sum(x) div count(x)``; NULL when every value is NULL.  An aggregate, or
    a window function over ``window`` when one is given.
    """
    total, count = F.sum(c), F.count(c)
    if window is not None:
        total, count = total.over(window), count.over(window)
    return int_div(total, count)


def percent_text(share: Column) -> Column:
    """``share`` rounded half away from zero to two decimals, no trailing zeros, then ``%``.

    A share of 100/3 gives ``33.33%``, 100 gives ``100%``, 12.5 gives
    ``12.5%``; a NULL share gives ``%``.
    """
    rounded = F.round(share, 2)
    text = F.call_function("format_number", rounded, F.lit("0.##"))
    return F.concat(F.coalesce(text, F.lit("")), F.lit("%"))
