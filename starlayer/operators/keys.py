"""Gapless surrogate keys at scale.

A global ``row_number`` sends every row to one task.  Instead the rows are
range-partitioned on the sort order (Spark samples the keys to balance the
partitions), sorted within each partition and numbered there; a partition's
first key is one plus the number of rows in all earlier partitions.  The
per-partition counts are one row per partition, so the offsets table has a
known bound and is broadcast.

Both the counts and the numbering must see exactly the same partitions, so
the numbered rows are written once as a Parquet table in the session's
checkpoint folder before the counts are taken: a retried task or a lost
executor cannot reshuffle rows between the two.  Reading the table back
also gives the optimizer its real size, so a small dimension is broadcast
into the joins that follow and a large one is not.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# monotonically_increasing_id() keeps the partition index in the upper 31
# bits and the record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def written_once(df: DataFrame, kind: str) -> DataFrame:
    """``df`` as a Parquet table of its own in the checkpoint folder, for rows that are read several times."""
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/starlayer-{kind}-{uuid.uuid4().hex}"
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.parquet(folder)


def surrogate_key(
    df: DataFrame,
    order: list[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1..N without gaps, following ``order`` (a list of sort columns).

    Rows equal on every sort column get consecutive keys in an unspecified
    order, so ``order`` should end with enough columns to make it total.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = written_once(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_sk_pos", F.monotonically_increasing_id()),
        "keys",
    )
    part = F.shiftright(F.col("_sk_pos"), _RECORD_BITS)
    counts = numbered.groupBy(part.alias("_sk_part")).agg(F.count(F.lit(1)).alias("_sk_rows"))
    before = Window.orderBy("_sk_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_sk_part", F.coalesce(F.sum("_sk_rows").over(before), F.lit(0)).alias("_sk_offset")
    )
    record = F.col("_sk_pos") - F.shiftleft(F.col("_sk_part"), _RECORD_BITS)
    keyed = numbered.withColumn("_sk_part", part).join(
        F.broadcast(offsets), "_sk_part"
    )
    return keyed.select(
        (F.col("_sk_offset") + record + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
