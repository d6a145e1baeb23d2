"""A Spark session configured the way the warehouse jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_session(app_name: str = "starlayer", checkpoint_dir: str | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and skew handling on.

    ``checkpoint_dir`` is used only when the cluster has not set
    ``spark.checkpoint.dir``; it must be a folder every executor can reach.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if configured:
            sc.setCheckpointDir(configured)
    return spark
