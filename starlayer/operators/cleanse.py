"""Column-level cleansing rules used to build the silver layer.

Each rule reads the raw values of the row it cleans: a repair never sees
another repair's output, so every silver table is built by one ``select``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import decode, int_div, parse_yyyymmdd, trim_spaces
from starlayer.operators.keys import surrogate_key

# Labels and the raw codes that map to them (codes compared trimmed and upper-cased).
MARITAL_STATUS_CODES = {"Single": "S", "Married": "M"}
CRM_GENDER_CODES = {"Female": "F", "Male": "M"}
ERP_GENDER_CODES = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
PRODUCT_LINE_CODES = {"Mountain": "M", "Road": "R", "Other Sales": "S", "Touring": "T"}
COUNTRY_CODES = {"Germany": ["DE"], "United States": ["US", "USA"]}


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())


def keep_latest(df: DataFrame, key: str, newest: str, tie_breakers: list[str]) -> DataFrame:
    """One row per ``key``: the latest ``newest`` value wins and NULL loses to any value.

    Ties go to the row smallest by ``tie_breakers`` (NULL lowest, text by code
    point).  Implemented as a ``min`` over a struct whose field order is the
    ranking, so it aggregates map-side before the shuffle: a key holding a
    large share of the rows costs no more than any other.
    """
    rank = F.struct(
        F.col(newest).isNull().alias("_no_date"),
        (-F.unix_date(F.col(newest))).alias("_age"),
        *[F.col(c) for c in tie_breakers],
    )
    payload = [c for c in df.columns if c != key]
    best = F.min(F.struct(rank.alias("_rank"), *[F.col(c) for c in payload])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def split_product_key(raw_key: Column) -> tuple[Column, Column]:
    """Category id (first five characters, ``-`` as ``_``) and product number (from the seventh)."""
    cat_id = F.translate(F.substring(raw_key, 1, 5), "-", "_")
    number = F.substring(raw_key, 7, 2147483647)
    return cat_id, number


def default_cost(cost: Column) -> Column:
    """A missing cost becomes 0; negative costs stay for the quality checks to report."""
    return F.coalesce(cost, F.lit(0))


def truncate_to_date(ts: Column) -> Column:
    """The date part of a timestamp."""
    return F.to_date(ts)


def with_next_start(df: DataFrame, key: str, start: str, version_id: str) -> DataFrame:
    """Add ``_next_start``: the raw start of the next version of the same raw ``key``.

    Versions are ordered by start, then version id, NULL first in both; rows
    with a NULL key form one group, as a window partition would.  Instead
    of a ``lead`` window, which processes each key's versions in one task,
    every row gets a gapless number in (key, start, version id) order and is
    joined to the row numbered one higher.  That join is one-to-one, so a
    key holding a large share of the rows is spread like any other.
    """
    rest = [c for c in df.columns if c not in (key, start, version_id)]
    order = [F.col(c).asc_nulls_first() for c in [key, start, version_id, *rest]]
    ranked = surrogate_key(df, order, "_version_no")
    following = ranked.select(
        (F.col("_version_no") - 1).alias("_version_no"),
        F.col(key).alias("_next_key"),
        F.col(start).alias("_next_start_raw"),
    )
    joined = ranked.join(following, "_version_no", "left")
    same_key = F.col("_next_key").eqNullSafe(F.col(key))
    return joined.withColumn("_next_start", F.when(same_key, F.col("_next_start_raw"))).drop(
        "_version_no", "_next_key", "_next_start_raw"
    )


def validity_end(next_start: Column) -> Column:
    """Day before the next version's start; NULL for the last version or a NULL next start."""
    return F.date_sub(truncate_to_date(next_start), 1)


def repair_sales(sales: Column, quantity: Column, price: Column) -> Column:
    """Rebuild sales as quantity × |price| when it is missing, not positive or inconsistent."""
    expected = quantity * F.abs(price)
    return F.when(sales.isNull() | (sales <= 0) | (sales != expected), expected).otherwise(sales)


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Rebuild price as sales ÷ quantity, truncated, when it is missing or not positive."""
    return F.when(price.isNull() | (price <= 0), int_div(sales, quantity).cast("int")).otherwise(price)


def strip_prefix(c: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any letter case."""
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == prefix.upper(), F.substring(c, n + 1, 2147483647)
    ).otherwise(c)


def null_after(c: Column, as_of: date | Column) -> Column:
    """NULL when the date is later than ``as_of``."""
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(c <= limit, c)


def normalize_country(c: Column) -> Column:
    """Codes become names; blank or NULL becomes ``n/a``; anything else is kept, trimmed."""
    trimmed = trim_spaces(c)
    key = F.upper(trimmed)
    out = F.when(trimmed.isNull() | (trimmed == ""), F.lit("n/a"))
    for label, codes in COUNTRY_CODES.items():
        out = out.when(key.isin(codes), F.lit(label))
    return out.otherwise(trimmed)


def remove_separators(c: Column, separator: str = "-") -> Column:
    return F.translate(c, separator, "")


def int_dates(c: Column, strict: bool = True) -> Column:
    return parse_yyyymmdd(c, strict)


__all__ = [
    "CRM_GENDER_CODES",
    "ERP_GENDER_CODES",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "decode",
    "default_cost",
    "drop_null_keys",
    "int_dates",
    "keep_latest",
    "normalize_country",
    "null_after",
    "remove_separators",
    "repair_price",
    "repair_sales",
    "split_product_key",
    "strip_prefix",
    "trim_spaces",
    "truncate_to_date",
    "validity_end",
    "with_next_start",
]
