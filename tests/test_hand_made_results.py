"""Exploration queries and quality checks on a handful of rows, with every expected row written out."""

from datetime import date

import pytest

from starlayer.operators import explore as E
from starlayer.operators import quality as Q


@pytest.fixture(scope="module")
def star(spark):
    fact = spark.createDataFrame(
        [("SO1", 1, 10, 30, 3, 10), ("SO1", 2, 10, 50, 1, 50), ("SO2", 1, 11, 10, 1, 10), ("SO3", None, None, 5, 2, None), (None, 2, 12, None, None, 7)],
        "order_number string, product_key long, customer_key long, sales_amount int, quantity int, price int",
    )
    customers = spark.createDataFrame([(10, "Germany", "Female"), (11, "France", "Male"), (12, None, "Male"), (13, "Germany", "n/a")], "customer_key long, country string, gender string")
    products = spark.createDataFrame([(1, "Bikes", 101), (2, "Tents", 50), (3, "Tents", 55), (4, None, 7)], "product_key long, category string, cost int")
    return fact, customers, products


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_single_figures(star):
    fact, customers, products = star
    figures = [E.total_sales(fact), E.total_quantity(fact), E.avg_price(fact), E.order_line_count(fact), E.order_count(fact), E.distinct_ordering_customers(fact), E.customer_count(customers), E.product_count(products)]
    assert [rows(f) for f in figures] == [[(95,)], [(7,)], [(19,)], [(4,)], [(3,)], [(3,)], [(4,)], [(4,)]]


def test_groups_keep_null_and_sort_by_size(star):
    fact, customers, products = star
    assert rows(E.customers_by_country(customers)) == [("Germany", 2), (None, 1), ("France", 1)]
    assert rows(E.customers_by_gender(customers)) == [("Male", 2), ("Female", 1), ("n/a", 1)]
    assert rows(E.products_by_category(products)) == [("Tents", 2), (None, 1), ("Bikes", 1)]
    assert rows(E.avg_cost_by_category(products)) == [("Bikes", 101), ("Tents", 52), (None, 7)]
    assert rows(E.revenue_by_category(fact, products)) == [("Tents", 50), ("Bikes", 40), (None, 5)]
    assert set(rows(E.distinct_countries(customers))) == {("Germany",), ("France",), (None,)}


def test_quality_checks(spark):
    ids = spark.createDataFrame([(1,), (1,), (2,), (None,)], "prd_id long")
    assert set(rows(Q.check_primary_key(ids))) == {(1, 2), (None, 1)}
    names = spark.createDataFrame([(" tent",), ("tent",), ("tent ",), (None,)], "prd_nm string")
    assert set(rows(Q.check_name_spaces(names))) == {(" tent",), ("tent ",)}
    costs = spark.createDataFrame([(-1,), (0,), (None,)], "prd_cost int")
    assert set(rows(Q.check_cost(costs))) == {(-1,), (None,)}
    births = spark.createDataFrame([(date(1923, 12, 31),), (date(1924, 1, 1),), (date(2030, 1, 1),), (None,)], "bdate date")
    assert set(rows(Q.check_birthdates(births, date(2026, 1, 1)))) == {(date(1923, 12, 31),), (date(2030, 1, 1),)}
