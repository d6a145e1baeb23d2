"""Gold relations under lasting names, switched together, and later deliveries into them."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starlayer.operators import summary
from starlayer.plans import jobs
from starlayer.plans import queries as Q
from starlayer.sources.feeds import read_feed, read_feeds
from starlayer.sources.files import SharedFiles
from starlayer.sources.names import named_relations
from starlayer.sources.warehouse import Warehouse

AS_OF = date(2026, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def feeds(data_dir):
    return str(data_dir / "sf0.001")


def test_another_session_opens_all_relations_by_name(spark, feeds, scratch):
    wh = Warehouse(spark, scratch)
    jobs.refresh(wh, feeds, AS_OF)
    other = spark.newSession()
    for name, stored in wh.layer("gold").items():
        assert rows(other.table(f"gold.{name}")) == rows(stored)


def test_a_publication_between_two_reads_never_mixes(spark, feeds, scratch):
    wh = Warehouse(spark, scratch)
    jobs.refresh(wh, feeds, AS_OF)
    before = rows(wh.read("gold", "dim_customers")), wh.read("gold", "fact_sales").count()
    pinned = named_relations(spark.newSession())
    first = rows(pinned["dim_customers"])
    jobs.take_in(wh, jobs.later_delivery(spark, feeds), "second", AS_OF)
    assert (first, pinned["fact_sales"].count()) == before
    assert spark.newSession().table("gold.fact_sales").count() == wh.entry("gold", "fact_sales").row_count != before[1]
    # another warehouse takes the names over as a whole, and gives them back
    elsewhere = Warehouse(spark, f"{scratch}/elsewhere")
    jobs.publish_relation(elsewhere, "dim_products", Q._build(spark, feeds).silver, AS_OF)
    assert set(named_relations(spark)) == {"dim_products"}
    assert not spark.catalog.tableExists("gold.fact_sales")
    wh.restore_names()
    assert set(named_relations(spark)) == set(jobs.GOLD_RELATIONS)
    assert spark.table("gold.fact_sales").count() == wh.entry("gold", "fact_sales").row_count


def test_storing_one_relation_keeps_all_keys_matching(spark, feeds, scratch, tmp_path):
    wh = Warehouse(spark, scratch)
    jobs.refresh(wh, feeds, AS_OF)
    revenue = rows(summary.E.revenue_by_customer(*(wh.read("gold", n) for n in ("fact_sales", "dim_customers"))).drop("customer_key"))
    # one more customer, made up for the test, comes first and moves all keys on
    for name, df in read_feeds(spark, feeds).items():
        if name == "crm_cust_info":
            df = df.unionByName(df.limit(1).withColumn("cst_id", F.lit(-5).cast("bigint")))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    Q.dim_customers(spark, str(tmp_path), AS_OF, scratch)
    gold = wh.layer("gold")
    assert set(gold) == set(jobs.GOLD_RELATIONS)
    assert rows(summary.E.revenue_by_customer(gold["fact_sales"], gold["dim_customers"]).drop("customer_key")) == revenue


def test_later_delivery_equals_a_full_build(spark, data_dir, scratch, tmp_path):
    feeds, wh = str(data_dir / "odd"), Warehouse(spark, scratch)
    jobs.refresh(wh, feeds, AS_OF)
    counts = jobs.take_in(wh, jobs.later_delivery(spark, feeds), "second", AS_OF).collect()
    number = wh.latest_commit()
    assert jobs.take_in(wh, jobs.later_delivery(spark, feeds), "second", AS_OF).collect() == counts
    assert wh.latest_commit() == number
    for name, df in read_feeds(spark, feeds).items():
        if name in jobs.GROWING_FEEDS:
            df = df.unionByName(read_feed(spark, feeds, name, suffix="_2"))
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    full = Warehouse(spark, f"{scratch}/full")
    jobs.refresh(full, str(tmp_path), AS_OF)
    for layer in ("silver", "gold"):
        for name, stored in wh.layer(layer).items():
            expected = full.read(layer, name)
            assert stored.drop("dwh_create_date").exceptAll(expected.drop("dwh_create_date")).isEmpty(), name
            assert stored.count() == expected.count(), name
    assert wh.entry("quarantine", "bronze_rejects").row_count == full.entry("quarantine", "bronze_rejects").row_count
    with pytest.raises(ValueError, match="refresh_dimensions"):
        jobs.take_in(wh, {"erp_loc_a101": None})


def test_an_append_that_comes_again_adds_nothing(spark, feeds, scratch):
    wh, lines = Warehouse(spark, scratch), read_feed(spark, feeds, "crm_sales_details").limit(10)
    jobs.refresh(wh, feeds, AS_OF)
    once = jobs.append_sales(wh, lines, AS_OF, "monday").collect()
    assert jobs.append_sales(wh, lines, AS_OF, "monday").collect() == once


def test_business_overview_and_integrity(spark, feeds):
    answers = {(r.question, r.label): r.value for r in Q.business_overview(spark, feeds, AS_OF).collect()}
    assert answers[("total_sales", None)] == Q.total_sales(spark, feeds).first()[0]
    assert {label: v for (q, label), v in answers.items() if q == "customer_segments"} == dict(map(tuple, Q.customer_segments(spark, feeds).collect()))
    assert len({q for q, _ in answers}) == 15
    assert Q.check_gold_integrity(spark, feeds, AS_OF).count() == 8


def test_files_are_created_once(spark, scratch):
    files = SharedFiles(spark)
    files.create(f"{scratch}/new/a.json", "å")
    with pytest.raises(FileExistsError):
        files.create(f"{scratch}/new/a.json", "b")
    assert files.read(f"{scratch}/new/a.json") == "å"
    assert [n for n in files.names(f"{scratch}/new") if not n.startswith(".")] == ["a.json"]
    assert files.names(f"{scratch}/none") == [] and not files.exists(f"{scratch}/none")
