"""Gapless surrogate keys: exactly 1..N, in the global sort order, at any partitioning."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.operators.keys import surrogate_key


def test_keys_equal_global_row_number(spark):
    # a hot value holding a third of the rows, NULLs and exact duplicates
    rows = [(i % 97 if i % 3 else 7, f"v{i % 13}") for i in range(3000)] + [(None, "n")] * 50 + [(5, "dup")] * 20
    df = spark.createDataFrame(rows, "a int, b string").repartition(13)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    keyed = surrogate_key(df, order, "k", partitions=11)
    got = keyed.collect()
    assert sorted(r.k for r in got) == list(range(1, len(rows) + 1))
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(*order)))
    by_key_got = {r.k: (r.a, r.b) for r in got}
    by_key_exp = {r.k: (r.a, r.b) for r in expected.collect()}
    assert by_key_got == by_key_exp


def test_keys_on_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "a int")
    assert surrogate_key(empty, [F.col("a")], "k").count() == 0
    one = spark.createDataFrame([(42,)], "a int")
    assert [tuple(r) for r in surrogate_key(one, [F.col("a")], "k").collect()] == [(1, 42)]
