"""Helpers shared by the corpus operators: table access and stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.keys import ensure_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and return the table read back.

    Cuts the lineage, survives lost executors, and lets later steps read the
    result more than once without computing it again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front while ``df`` has such a column in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a column that tells all its rows apart.

    That is ``doc_id``, unless ids repeat or are null.  Then the rows are
    numbered and stored once, so that a repeated task finds the same numbers.
    """
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs, "doc_id"
    name = unused_name(docs, "row_id")
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents"), name


def by_row(docs: DataFrame, columns: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` returns per ``doc_id``, which it needs to be unique, for documents whose ids may repeat or be null."""
    rows, key = with_row_ids(docs)
    if key == "doc_id":
        return operator(docs)
    found = operator(rows.select(F.col(key).alias("doc_id"), *columns))
    given = rows.select(F.col(key).alias("doc_id"), F.col("doc_id").cast("long").alias("given_id"))
    return found.join(given, "doc_id").select(F.col("given_id").alias("doc_id"), *[c for c in found.columns if c != "doc_id"])


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus
