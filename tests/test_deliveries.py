"""Later deliveries into a published warehouse: nothing stored is lost, nothing over-long vanishes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starlayer.operators import reports
from starlayer.plans import jobs
from starlayer.sources.feeds import conform, read_feed
from starlayer.sources.schemas import BRONZE_SCHEMAS
from starlayer.sources.warehouse import Warehouse

AS_OF = date(2026, 1, 1)


@pytest.fixture(scope="module")
def published(spark, data_dir, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    jobs.refresh(wh, str(data_dir / "sf0.001"), AS_OF)
    return wh


def test_upsert_keeps_the_customers_of_a_refresh(spark, published, data_dir):
    before = {r.cst_id for r in published.read("silver", "crm_cust_info").collect()}
    rejected = published.entry("quarantine", "bronze_rejects").row_count
    batch = read_feed(spark, str(data_dir / "sf0.001"), "crm_cust_info").limit(3).withColumn("cst_id", F.monotonically_increasing_id() + 10**9)
    long_name = batch.limit(1).withColumn("cst_lastname", F.repeat(F.lit("x"), 51))
    after = {r.cst_id for r in jobs.upsert_customer_batch(published, batch.unionByName(long_name)).collect()}
    assert after == before | {10**9, 10**9 + 1, 10**9 + 2}
    assert published.entry("quarantine", "bronze_rejects").row_count == rejected + 1
    jobs.load_silver_from(published, AS_OF)
    assert {r.cst_id for r in published.read("silver", "crm_cust_info").collect()} == after
    assert {r.cst_id for r in jobs.upsert_customer_batch(published, batch).collect()} == after


def test_over_long_sales_lines_are_quarantined(spark, published, data_dir):
    rejected, stored = published.entry("quarantine", "bronze_rejects").row_count, published.entry("bronze", "crm_sales_details").row_count
    lines = read_feed(spark, str(data_dir / "sf0.001"), "crm_sales_details").limit(4).withColumn("sls_prd_key", F.repeat(F.lit("k"), 60))
    jobs.append_sales(published, lines, AS_OF)
    assert published.entry("quarantine", "bronze_rejects").row_count == rejected + 4
    assert published.entry("bronze", "crm_sales_details").row_count == stored


def test_commits_follow_the_order_in_which_they_are_made(spark, scratch):
    wh = Warehouse(spark, scratch)
    df = spark.range(1)
    late = wh.write_table("20200101T000000-a", "gold", "t", df)
    wh.commit("20300101T000000-b", [wh.write_table("20300101T000000-b", "gold", "t", df)])
    wh.commit("20200101T000000-a", [late])
    assert wh.entry("gold", "t").path == late.path
    with pytest.raises(RuntimeError, match="repeat the run"):
        wh.commit_entries("x", [late], base=1)


def test_a_number_that_does_not_fit_its_type_fails(spark):
    raw = spark.createDataFrame([(1, "k", "n", 12.7, "M", None, None)], "prd_id long, prd_key string, prd_nm string, prd_cost double, prd_line string, prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    with pytest.raises(Exception, match="can't hold 12.7"):
        conform(raw, BRONZE_SCHEMAS["crm_prd_info"]).collect()
    assert conform(raw.withColumn("prd_cost", F.lit(12.0)), BRONZE_SCHEMAS["crm_prd_info"]).first().prd_cost == 12


def test_totals_of_customers_without_new_lines_are_kept(spark):
    schema = "customer_key long, product_key long, order_number string, order_date date, sales_amount long, quantity long"
    day = lambda n: date(2020, 1, n)
    old = [(1, 1, "A", day(1), 10, 1), (2, 1, "B", day(2), 20, 2), (None, 1, "C", day(3), 5, 1)]
    new = [(1, 1, "A", day(9), 30, 1), (1, 2, "D", day(4), 1, 1), (None, None, "C", day(1), 7, 1), (3, 1, "E", day(5), 2, 1), (2, 1, "F", None, 99, 1)]
    table = lambda rows: spark.createDataFrame(rows, schema)
    # A mark on customer 2, whose only new line has no date, shows that these totals are not summed anew.
    totals = reports.customer_totals(table(old)).withColumn("total_sales", F.expr("if(customer_key = 2, -1, total_sales)"))
    found = {r.customer_key: tuple(r)[1:] for r in reports.updated_totals(totals, table(old + new), table(new)).collect()}
    assert found == {
        1: (2, 41, 3, 2, day(1), day(9)),
        2: (1, -1, 2, 1, day(2), day(2)),
        3: (1, 2, 1, 1, day(5), day(5)),
        None: (1, 12, 2, 1, day(1), day(3)),
    }
