"""Customer upserts in any batch split, and distinct-count estimates within their bounds."""

from pyspark.sql import functions as F

from starlayer.operators import approx as A
from starlayer.operators import explore as E
from starlayer.operators import trends as T
from starlayer.operators.bronze import accepted_rows
from starlayer.plans import jobs
from starlayer.plans import queries as Q
from starlayer.sources.feeds import read_feed
from starlayer.sources.warehouse import Warehouse

COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname",
    "cst_marital_status", "cst_gndr", "cst_create_date",
]


def _rows(df):
    return sorted(tuple((v is None, v if v is not None else 0) for v in r) for r in df.select(*COLUMNS).collect())


def test_upsert_batches_in_any_order_equal_full_build(spark, data_dir, scratch):
    feeds = str(data_dir / "odd")
    raw = read_feed(spark, feeds, "crm_cust_info")
    bucket = F.abs(F.xxhash64(*[F.col(c) for c in raw.columns])) % 3
    batches = [raw.where(bucket == i) for i in (2, 0, 1)]
    wh = Warehouse(spark, scratch)
    for b in batches:
        result = jobs.upsert_customer_batch(wh, b)
    expected = Q.silver_customers(spark, feeds)
    assert _rows(result) == _rows(expected)
    # applying a batch again changes nothing
    again = jobs.upsert_customer_batch(wh, batches[1])
    assert _rows(again) == _rows(expected)
    assert again.groupBy("cst_id").count().where("count > 1").count() == 0


def test_estimates_within_stated_bounds(spark, data_dir):
    fact = Q.fact_sales(spark, str(data_dir / "sf0.01"))
    exact = E.order_count(fact).first()[0]
    estimate = A.approx_order_count(fact).first()[0]
    assert abs(estimate - exact) <= A.ORDER_COUNT_BOUND * exact
    exact_months = {r.order_month: r.total_customers for r in T.sales_by_month_start(fact).collect()}
    est_months = {r.order_month: r.total_customers for r in A.approx_monthly_customers(fact).collect()}
    assert set(est_months) == set(exact_months)
    for month, n in exact_months.items():
        assert abs(est_months[month] - n) <= A.MONTHLY_CUSTOMERS_BOUND * n


def test_bronze_keeps_exactly_fifty_characters(spark):
    df = spark.createDataFrame([("x" * 50,), ("y" * 51,), (None,), ("\t" * 51,)], "cid string")
    assert [r[0] for r in accepted_rows(df).collect()] == ["x" * 50, None]
