"""Readers for the six raw feeds.

A feed is found in a directory by its name, in any letter case, as Parquet
(``<name>.parquet``) or comma-separated text (``<name>.csv``).  Columns are
bound by their declared names and cast to their declared types; a missing
feed or column, or a value that cannot take its type, fails the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import DataType, NumericType, StructType

from starlayer.sources.schemas import BRONZE_SCHEMAS

FEED_NAMES: tuple[str, ...] = tuple(BRONZE_SCHEMAS)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Unlike ``DataFrame.to``, a missing column is an error, never a column of
    NULLs.  A value that the declared type can't hold exactly, such as 12.7 for
    a whole number, fails the job.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(
        *[_exact_cast(df, present[f.name.lower()], f.dataType).alias(f.name) for f in schema.fields]
    )


def _exact_cast(df: DataFrame, column: str, to: DataType) -> Column:
    """``column`` as type ``to``; numbers must come back unchanged."""
    value, given = F.col(column), df.schema[column].dataType
    if given == to or not (isinstance(given, NumericType) and isinstance(to, NumericType)):
        return value.cast(to)
    lost = F.raise_error(F.concat(F.lit(f"{column} can't hold "), value.cast("string")))
    return F.when(value.isNull() | (value.try_cast(to).cast(given) == value), value.try_cast(to)).otherwise(lost.cast(to))


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed read of comma-separated text with one header row.

    Fields bind by position; an empty field is NULL, spaces are kept and
    quotes are ordinary characters.  A malformed row fails the read.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        sep=",",
        quote="\u0000",
        escape="\u0000",
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        enforceSchema=True,
    )


def _candidates(directory: str, name: str) -> list[tuple[str, str]]:
    """Paths a feed may have, in the letter cases extracts are delivered in."""
    base = directory.rstrip("/")
    stems = dict.fromkeys([name, name.lower(), name.upper()])
    out = []
    for fmt in ("parquet", "csv"):
        for ext in dict.fromkeys([fmt, fmt.upper()]):
            out += [(f"{base}/{stem}.{ext}", fmt) for stem in stems]
    return out


def read_feed(spark: SparkSession, directory: str, name: str, suffix: str = "") -> DataFrame:
    """One raw feed, with its declared schema; ``suffix`` follows the name of a later delivery's file."""
    schema = BRONZE_SCHEMAS[name]
    for path, fmt in _candidates(directory, name + suffix):
        try:
            if fmt == "csv":
                return csv_scan(spark, path, schema)
            return conform(spark.read.parquet(path), schema)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
    raise FileNotFoundError(f"feed {name}{suffix} not found in {directory}")


def read_feeds(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """All six raw feeds of ``directory``, keyed by feed name."""
    return {name: read_feed(spark, directory, name) for name in FEED_NAMES}
