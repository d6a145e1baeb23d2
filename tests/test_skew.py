"""The fact joins when dimensions are too large to broadcast: same rows, hot keys split."""

import contextlib
import io
from datetime import date

import pytest
from pyspark.sql import functions as F

from starlayer.operators.gold import fact_sales

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def no_broadcast(spark):
    old = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _inputs(spark, n=200_000):
    # a third of the lines on one product, a quarter without a customer
    ids = spark.range(n)
    sales = ids.select(
        F.concat(F.lit("SO"), F.col("id")).alias("sls_ord_num"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
        .otherwise(F.concat(F.lit("P"), (F.col("id") % 5000).cast("string")))
        .alias("sls_prd_key"),
        F.when(F.col("id") % 4 == 0, F.lit(None)).otherwise(F.col("id") % 20000).cast("bigint").alias("sls_cust_id"),
        F.lit(date(2020, 1, 1)).alias("sls_order_dt"),
        F.lit(date(2020, 1, 2)).alias("sls_ship_dt"),
        F.lit(date(2020, 1, 3)).alias("sls_due_dt"),
        F.lit(1).alias("sls_sales"),
        F.lit(1).alias("sls_quantity"),
        F.lit(1).alias("sls_price"),
    )
    products = spark.range(5000).select(
        F.concat(F.lit("P"), F.col("id").cast("string")).alias("product_number"), (F.col("id") + 1).alias("product_key")
    ).union(spark.createDataFrame([("HOT", 9999)], "product_number string, product_key long"))
    customers = spark.range(20000).select(F.col("id").alias("customer_id"), (F.col("id") + 1).alias("customer_key"))
    return sales, products, customers


def _summary(fact):
    return sorted(
        tuple(r)
        for r in fact.groupBy("product_key", F.col("customer_key").isNull().alias("orphan")).count().collect()
    )


def test_sort_merge_path_splits_hot_keys_and_keeps_rows(spark, no_broadcast):
    sales, products, customers = _inputs(spark)
    fact = fact_sales(sales, products, customers)
    agg = fact.groupBy("product_key").count()
    total = sum(r["count"] for r in agg.collect())
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        agg.explain()
    assert total == sales.count()
    assert "SortMergeJoin(skew=true)" in buf.getvalue()


def test_sort_merge_and_broadcast_paths_agree(spark, no_broadcast):
    sales, products, customers = _inputs(spark, 50_000)
    merged = _summary(fact_sales(sales, products, customers))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(64 * 1024 * 1024))
    broadcast = _summary(fact_sales(sales, products, customers))
    assert merged == broadcast


def test_left_lookup_with_skewed_right_side_equals_left_join(spark):
    from starlayer.operators.gold import left_lookup

    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (3, "d"), (3, "d")], "k int, v string")
    # key 1 is hot on the right; key 2 has no match; NULL keys never match
    right = spark.createDataFrame([(1, f"x{i}") for i in range(500)] + [(3, "y"), (None, "z")], "rk int, w string")
    plain = left_lookup(left, right, "k", "rk")
    split = left_lookup(left, right, "k", "rk", skewed_right=True)
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(map(tuple, split.collect()), key=key) == sorted(map(tuple, plain.collect()), key=key)
    assert split.columns == plain.columns
