"""Column expressions that carry the warehouse's arithmetic, date and text rules.

Spark's namesakes of several SQL functions behave differently from the
semantics this warehouse keeps (integer averages, boundary-counting date
differences, NULL-tolerant concatenation); the helpers here spell those
rules out once so every job uses the same definition.
"""

from starlayer.functions.dates import (
    month_diff,
    month_label,
    month_start,
    parse_yyyymmdd,
    year_diff,
)
from starlayer.functions.numeric import int_avg, int_div, percent_text
from starlayer.functions.text import (
    concat_nullable,
    decode,
    has_edge_spaces,
    rtrim_length,
    trim_spaces,
)

__all__ = [
    "concat_nullable",
    "decode",
    "has_edge_spaces",
    "int_avg",
    "int_div",
    "month_diff",
    "month_label",
    "month_start",
    "parse_yyyymmdd",
    "percent_text",
    "rtrim_length",
    "trim_spaces",
    "year_diff",
]
