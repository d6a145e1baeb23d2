"""Edge cases of the analytical queries, on small star schemas built here."""

from datetime import date

import pytest

from starlayer.operators import explore as E
from starlayer.operators import reports as R
from starlayer.operators import trends as T

FACT_DDL = (
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount int, quantity int, price int"
)
PRODUCTS_DDL = (
    "product_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, cost int, "
    "product_line string, start_date date"
)
CUSTOMERS_DDL = (
    "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, birthdate date, "
    "create_date date"
)


def fact(spark, rows):
    """rows: (order, product_key, customer_key, order_date, sales, quantity, price)."""
    return spark.createDataFrame(
        [(o, p, c, d, None, None, s, q, pr) for o, p, c, d, s, q, pr in rows], FACT_DDL
    )


def products(spark, rows):
    """rows: (key, name, category, cost)."""
    return spark.createDataFrame(
        [(k, k, f"P{k}", n, "C", cat, "S", "No", cost, "Road", date(2020, 1, 1)) for k, n, cat, cost in rows],
        PRODUCTS_DDL,
    )


def customers(spark, rows):
    """rows: (key, first, last, country, birthdate)."""
    return spark.createDataFrame(
        [(k, k, f"CU{k}", f, l, c, "n/a", "n/a", b, None) for k, f, l, c, b in rows], CUSTOMERS_DDL
    )


def test_avg_price_truncates_and_ignores_nulls(spark):
    f = fact(spark, [("O1", 1, 1, None, 1, 1, 1), ("O2", 1, 1, None, 2, 1, 2), ("O3", 1, 1, None, 3, 1, None)])
    assert E.avg_price(f).first()[0] == 1
    assert E.avg_price(fact(spark, [("O1", 1, 1, None, 1, 1, None)])).first()[0] is None


def test_ranked_products_keeps_ties(spark):
    revenues = [9, 8, 7, 6, 5, 5, 4]
    p = products(spark, [(i + 1, f"N{i}", "C", 1) for i in range(len(revenues))])
    f = fact(spark, [(f"O{i}", i + 1, 1, None, r, 1, r) for i, r in enumerate(revenues)])
    got = [(r.total_revenue, r.rank_products) for r in E.ranked_products(f, p).collect()]
    assert got == [(9, 1), (8, 2), (7, 3), (6, 4), (5, 5), (5, 5)]
    worst = [(r.total_revenue, r.rank_products) for r in E.ranked_products(f, p, worst=True).collect()]
    assert worst == [(4, 1), (5, 2), (5, 2), (6, 4), (7, 5)]


def test_top_products_groups_by_name_and_null_name(spark):
    p = products(spark, [(1, "Same", "C", 1), (2, "Same", "C", 1), (3, "Other", "C", 1)])
    f = fact(spark, [("O1", 1, 1, None, 5, 1, 5), ("O2", 2, 1, None, 6, 1, 6), ("O3", 3, 1, None, 7, 1, 7), ("O4", None, 1, None, 100, 1, 100)])
    got = [(r.product_name, r.total_revenue) for r in E.top_products(f, p, n=2).collect()]
    assert got == [(None, 100), ("Same", 11)]


@pytest.mark.parametrize(
    "reset, expected", [("month", [10, 20, 30]), ("year", [10, 30, 30]), (None, [10, 30, 60])]
)
def test_running_totals(spark, reset, expected):
    f = fact(
        spark,
        [
            ("O1", 1, 1, date(2020, 11, 5), 10, 1, 10),
            ("O2", 1, 1, date(2020, 12, 5), 20, 1, 20),
            ("O3", 1, 1, date(2021, 1, 5), 30, 1, 31),
            ("O4", 1, 1, None, 99, 1, 99),
        ],
    )
    rows = T.running_sales(f, reset).collect()
    assert [r.running_total_sales for r in rows] == expected
    assert [r.moving_average_price for r in rows] == [10, 15, 20]


def test_yearly_product_performance_compares_with_previous_year_of_sales(spark):
    p = products(spark, [(1, "N", "C", 1)])
    f = fact(spark, [("O1", 1, 1, date(2018, 3, 1), 10, 1, 10), ("O2", 1, 1, date(2020, 3, 1), 11, 1, 11)])
    rows = T.yearly_product_performance(f, p).collect()
    assert [(r.order_year, r.avg_sales, r.avg_change, r.py_sales, r.py_change) for r in rows] == [
        (2018, 10, "Avg", None, "No Change"),
        (2020, 10, "Above Avg", 10, "Increase"),
    ]


def test_category_share_text(spark):
    p = products(spark, [(1, "A", "X", 1), (2, "B", "Y", 1)])
    f = fact(spark, [("O1", 1, 1, None, 1, 1, 1), ("O2", 2, 1, None, 2, 1, 2)])
    got = [(r.category, r.percentage_of_total) for r in T.category_share(f, p).collect()]
    assert got == [("Y", "66.67%"), ("X", "33.33%")]
    single = T.category_share(fact(spark, [("O1", 1, 1, None, 5, 1, 5)]), p).collect()
    assert [r.percentage_of_total for r in single] == ["100%"]


def test_category_share_fails_on_zero_total(spark):
    p = products(spark, [(1, "A", "X", 1)])
    with pytest.raises(Exception):
        T.category_share(fact(spark, [("O1", 1, 1, None, 0, 1, 0)]), p).collect()


def test_cost_bands_boundaries(spark):
    p = products(spark, [(i, f"N{i}", "C", c) for i, c in enumerate([99, 100, 500, 501, 1000, 1001, -5, 0])])
    got = {r.cost_range: r.total_products for r in R.product_cost_bands(p).collect()}
    assert got == {"Below 100": 3, "100-500": 2, "500-1000": 2, "Above 1000": 1}


def test_segments_and_report_disagree_on_undated_lines(spark):
    c = customers(spark, [(1, "A", None, "DE", date(1982, 12, 31)), (2, None, None, None, None)])
    lines = [
        ("O1", 1, 1, date(2020, 1, 31), 2500, 1, 2500),
        ("O2", 1, 1, date(2021, 1, 1), 2500, 1, 2500),
        ("O3", 1, 1, None, 1, 1, 1),
        ("O4", 1, 2, date(2020, 1, 1), 5001, 1, 5001),
        ("O5", 1, 2, date(2021, 1, 1), 0, 1, 0),
        ("O6", 1, None, date(2021, 6, 1), 7, 1, 7),
    ]
    f = fact(spark, lines)
    seg = {r.customer_segment: r.total_customers for r in R.customer_segments(f).collect()}
    assert seg == {"VIP": 2, "New": 0}
    rep = {r.customer_key: r for r in R.report_customers(f, c, date(2002, 1, 1)).collect()}
    assert rep[1].customer_segment == "Regular" and rep[1].lifespan == 12
    assert (rep[1].age, rep[1].age_group, rep[1].customer_name) == (20, "20-29", "A ")
    assert (rep[2].age, rep[2].age_group, rep[2].customer_segment) == (None, "50 and above", "VIP")
    assert rep[None].customer_name == " " and rep[None].customer_number is None
    assert rep[1].avg_monthly_spend == 5000 // 12 and rep[1].avg_order_value == 2500
    by_age = {r.age_group: (r.total_customers, r.total_sales) for r in R.sales_by_age_group(R.report_customers(f, c, date(2002, 1, 1))).collect()}
    assert by_age["50 and above"] == (1, 5008)


def test_fewest_orders_and_kpis(spark):
    c = customers(spark, [(1, "A", "B", "DE", None), (2, "C", "D", "DE", None), (3, "E", "F", "FR", None)])
    f = fact(
        spark,
        [("O1", 1, 1, None, 1, 2, 1), ("O2", 1, 1, None, 1, 2, 1), ("O3", 1, 2, None, 1, 2, 1), ("O3", 1, 2, None, 1, None, 1), (None, 1, None, None, None, 1, 1)],
    )
    got = [(r.customer_key, r.total_orders) for r in E.fewest_order_customers(f, c, n=3).collect()]
    assert got == [(None, 0), (2, 1), (1, 2)]
    kpi = {r.measure_name: r.measure_value for r in E.kpi_summary(f).collect()}
    assert kpi == {"Total Sales": 4, "Total Quantity": 7}
