"""Cheap estimates of distinct counts with a stated relative error.

Each group keeps a HyperLogLog sketch (``hll_sketch_agg``): partial sketches
are built map-side and merged after a shuffle of sketch-sized rows, instead
of the row-level distinct shuffle an exact count needs.  Sketches are
mergeable, so stored per-month sketches can be combined later without
rereading lines.  ``lg_k`` sets the sketch size; its relative standard
error is about 1.04 / sqrt(2^lg_k), kept several times below the stated
bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import month_start
from starlayer.operators.trends import dated_lines

# Stated bounds (relative error) and the sketch size used for each.
ORDER_COUNT_BOUND = 0.02
ORDER_COUNT_LG_K = 16
MONTHLY_CUSTOMERS_BOUND = 0.05
MONTHLY_CUSTOMERS_LG_K = 14


def approx_distinct(c: Column, lg_k: int) -> Column:
    """Estimated number of distinct non-NULL values of ``c``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_order_count(fact: DataFrame, lg_k: int = ORDER_COUNT_LG_K) -> DataFrame:
    return fact.agg(approx_distinct(F.col("order_number"), lg_k).alias("total_orders"))


def approx_monthly_customers(fact: DataFrame, lg_k: int = MONTHLY_CUSTOMERS_LG_K) -> DataFrame:
    return (
        dated_lines(fact)
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(approx_distinct(F.col("customer_key"), lg_k).alias("total_customers"))
        .orderBy("order_month")
    )
