"""Bronze, silver and gold loads into a warehouse folder; publishing only complete runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starlayer.plans import jobs
from starlayer.plans import queries as Q
from starlayer.sources.feeds import FEED_NAMES, read_feeds
from starlayer.sources.warehouse import Warehouse

AS_OF = date(2026, 1, 1)


def _rows(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_refresh_and_inventory(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    summary = {(r.layer, r.table_name): r.row_count for r in jobs.refresh_warehouse(spark, feeds, AS_OF, scratch).collect()}
    assert len(summary) == 16
    inv = {(r.table_schema, r.table_name): (r.table_type, r.row_count) for r in jobs.inventory(Warehouse(spark, scratch)).collect()}
    assert {k: v[1] for k, v in inv.items()} == summary
    assert {v[0] for k, v in inv.items() if k[0] == "gold"} == {"VIEW"}
    wh = Warehouse(spark, scratch)
    fact = wh.read("gold", "fact_sales")
    assert _rows(fact) == _rows(Q.fact_sales(spark, feeds))
    keys = [r[0] for r in wh.read("gold", "dim_customers").select("customer_key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_tables_are_stored_with_strong_compression(spark, scratch):
    stored = Warehouse(spark, scratch).write_table("20260101T000000-a", "silver", "numbers", spark.range(3))
    assert all(f.endswith(".zstd.parquet") for f in spark.read.parquet(stored.path).inputFiles())


def test_bronze_counts_add_up(spark, data_dir, scratch):
    rows = jobs.load_bronze(spark, str(data_dir / "odd"), scratch).collect()
    assert {r.table_name for r in rows} == set(FEED_NAMES)
    for r in rows:
        assert r.rows_loaded + r.rows_rejected == r.rows_read
    rejected = Q.bronze_rejects(spark, str(data_dir / "odd"))
    assert rejected.where(F.col("char_length") <= 50).count() == 0


def test_failed_silver_load_keeps_previous_tables(spark, data_dir, scratch, tmp_path):
    feeds = str(data_dir / "sf0.001")
    wh = Warehouse(spark, scratch)
    jobs.load_bronze_into(wh, feeds)
    jobs.load_silver_from(wh, AS_OF)
    before = wh.snapshot()
    # made-up feed with an impossible calendar date
    bad_dir = tmp_path / "bad"
    raw = read_feeds(spark, feeds)
    for name, df in raw.items():
        if name == "crm_sales_details":
            df = df.limit(5).withColumn("sls_order_dt", F.lit(20210229))
        df.write.parquet(str(bad_dir / f"{name}.parquet"))
    jobs.load_bronze_into(wh, str(bad_dir))
    with pytest.raises(Exception):
        jobs.load_silver_from(wh, AS_OF)
    after = {(e.layer, e.table_name): e.path for e in wh.snapshot() if e.layer == "silver"}
    assert after == {(e.layer, e.table_name): e.path for e in before if e.layer == "silver"}


def test_resumed_run_reuses_finished_tables(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    wh = Warehouse(spark, scratch)
    run = jobs.begin_run(wh)
    # a run that stopped after its bronze tables
    jobs._bronze_step(run, read_feeds(spark, feeds))
    assert wh.snapshot() == []
    out = jobs.refresh(wh, feeds, AS_OF, run_id=run.run_id).collect()
    assert len(out) == 16
    bronze_paths = {e.path for e in wh.snapshot() if e.layer == "bronze"}
    assert bronze_paths == {e.path for e in run.entries if e.layer == "bronze"}


def test_incremental_append_equals_full_build(spark, data_dir, scratch, tmp_path):
    feeds = str(data_dir / "sf0.001")
    raw = read_feeds(spark, feeds)
    first, second = tmp_path / "first", tmp_path / "second"
    sales = raw["crm_sales_details"]
    split = F.crc32(F.coalesce(F.col("sls_ord_num"), F.lit(""))) % 2 == 0
    for name, df in raw.items():
        df_first = df.where(split) if name == "crm_sales_details" else df
        df_first.write.parquet(str(first / f"{name}.parquet"))
    sales.where(~split).write.parquet(str(second / "crm_sales_details.parquet"))
    wh = Warehouse(spark, scratch)
    jobs.refresh(wh, str(first), AS_OF)
    jobs.append_sales(wh, spark.read.parquet(str(second / "crm_sales_details.parquet")), AS_OF)
    assert _rows(wh.read("gold", "fact_sales")) == _rows(Q.fact_sales(spark, feeds))
    assert _rows(wh.read("gold", "report_customers")) == _rows(Q.report_customers(spark, feeds, AS_OF))


def test_changed_dimensions_rekey_the_stored_sales(spark, data_dir, scratch, tmp_path):
    feeds = str(data_dir / "sf0.001")
    wh = Warehouse(spark, scratch)
    jobs.refresh(wh, feeds, AS_OF)
    silver_sales_path = wh.entry("silver", "crm_sales_details").path
    # the newer delivery: the odd copy of the customer and product feeds
    newer = tmp_path / "newer"
    for name in jobs.DIMENSION_FEEDS:
        read_feeds(spark, str(data_dir / "odd"))[name].write.parquet(str(newer / f"{name}.parquet"))
    jobs.refresh_dimensions(wh, str(newer), AS_OF)
    assert wh.entry("silver", "crm_sales_details").path == silver_sales_path
    # expected: a full build over the new dimension feeds and the original sales
    combined = tmp_path / "combined"
    for name in jobs.DIMENSION_FEEDS:
        spark.read.parquet(str(newer / f"{name}.parquet")).write.parquet(str(combined / f"{name}.parquet"))
    read_feeds(spark, feeds)["crm_sales_details"].write.parquet(str(combined / "crm_sales_details.parquet"))
    assert _rows(wh.read("gold", "fact_sales")) == _rows(Q.fact_sales(spark, str(combined)))
    assert _rows(wh.read("gold", "dim_customers")) == _rows(Q.dim_customers(spark, str(combined), AS_OF))
