"""Queries that store their table, queries over a published warehouse, and what a query builds."""

from datetime import date

import pytest

from starlayer.operators import gold
from starlayer.plans import jobs, queries
from starlayer.sources.warehouse import Warehouse

AS_OF = date(2026, 1, 1)


def rows(df):
    return sorted(df.collect(), key=str)


@pytest.fixture(scope="module")
def feeds(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    ("query", "layer", "table"),
    [("silver_locations", "silver", "erp_loc_a101"), ("dim_products", "gold", "dim_products"), ("bronze_rejects", "quarantine", "bronze_rejects")],
)
def test_stored_tables_can_be_read_back(spark, feeds, scratch, query, layer, table):
    returned = getattr(queries, query)(spark, feeds, warehouse_root=scratch)
    queries.silver_categories(spark, feeds, warehouse_root=scratch)  # leaves the other table published
    assert rows(Warehouse(spark, scratch).read(layer, table)) == rows(returned)


def test_queries_agree_over_feeds_and_published_warehouse(spark, feeds, scratch):
    jobs.refresh(Warehouse(spark, scratch), feeds, AS_OF)
    for name in ("order_count", "kpi_summary", "avg_price", "order_line_count", "customers_by_country", "product_count", "customer_count", "revenue_by_category"):
        query = getattr(queries, name)
        assert rows(query(spark, feeds)) == rows(query(spark, scratch)), name


def test_queries_number_only_what_they_need(spark, feeds, monkeypatch):
    numbered = []

    def counting(module):
        original = module.surrogate_key
        monkeypatch.setattr(module, "surrogate_key", lambda df, order, name, partitions=None: numbered.append(name) or original(df, order, name, partitions))

    counting(gold)
    queries.order_count(spark, feeds).collect()
    queries.distinct_countries(spark, feeds).collect()
    queries.total_sales(spark, feeds).collect()
    assert numbered == []
    plan = queries.distinct_countries(spark, feeds)._jdf.queryExecution().toString()
    assert "prd" not in plan
    queries.distinct_customer_count(spark, feeds).collect()
    assert numbered == ["customer_key"]
