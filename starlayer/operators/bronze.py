"""Bronze landing rules: raw rows are kept as delivered unless a text value is
longer than the declared column width, in which case the row is quarantined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starlayer.sources.schemas import MAX_TEXT_LENGTH

REJECT_COLUMNS = "table_name string, column_name string, value string, char_length int"


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def too_long(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> Column:
    """True when any text value of the row is longer than ``max_length`` characters."""
    cols = text_columns(df)
    if not cols:
        return F.lit(False)
    checks = [F.coalesce(F.length(F.col(c)) > max_length, F.lit(False)) for c in cols]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out


def accepted_rows(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Rows stored in bronze: every row whose text values all fit, unchanged."""
    return df.where(~too_long(df, max_length))


def rejected_values(
    feed_name: str, df: DataFrame, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """One row per over-long text value: feed, column, the full value and its length.

    One pass over the feed: each row yields an array of its over-long values,
    which is then flattened.
    """
    cols = text_columns(df)
    empty = df.sparkSession.createDataFrame([], REJECT_COLUMNS)
    if not cols:
        return empty
    cells = F.array(
        *[
            F.when(
                F.length(F.col(c)) > max_length,
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(c).alias("value"),
                    F.length(F.col(c)).alias("char_length"),
                ),
            )
            for c in cols
        ]
    )
    long_cells = F.filter(cells, lambda x: x.isNotNull())
    return (
        df.where(too_long(df, max_length))
        .select(F.inline(long_cells))
        .select(
            F.lit(feed_name).alias("table_name"),
            "column_name",
            "value",
            F.col("char_length").cast("int"),
        )
    )


def bronze_rejects(feeds: dict[str, DataFrame], max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Quarantined values of all feeds, in one table."""
    parts = [rejected_values(name, df, max_length) for name, df in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_layer(feeds: dict[str, DataFrame], max_length: int = MAX_TEXT_LENGTH) -> dict[str, DataFrame]:
    """The bronze rows of every feed."""
    return {name: accepted_rows(df, max_length) for name, df in feeds.items()}
