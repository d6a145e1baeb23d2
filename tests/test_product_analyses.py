"""Margins, joint sales, forecast, sales summary, unlinked keys and soundness on rows written out by hand."""

import contextlib
import io
from datetime import date

from starlayer.operators import products as P
from starlayer.operators import summary as S

SALES = "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int"
VERSIONS = "prd_key string, prd_start_dt date, prd_end_dt date, prd_cost int"
FACT = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_margins_use_the_version_of_the_order_date(spark):
    may, june, july = date(2024, 5, 31), date(2024, 6, 1), date(2025, 7, 1)
    versions = spark.createDataFrame([("A", None, may, 3), ("A", june, None, 5), ("A", june, None, 4), ("A", june, None, 4), ("B", july, None, 1), (None, None, None, 9)], VERSIONS)
    sales = spark.createDataFrame(
        [("A", may, 10, 2), ("A", june, 10, 1), ("A", june, 10, 1), ("A", june, None, 1), ("A", july, 7, None), ("B", june, 8, 1), (None, june, 6, 1), ("A", None, 99, 9)], SALES
    )
    assert rows(P.product_margins(sales, versions)) == [
        (2024, "A", 30, 30, 14, 16, 1), (2024, "B", 8, 0, 0, 0, 1), (2024, None, 6, 0, 0, 0, 1), (2025, "A", 7, 0, 0, 0, 1),
    ]


def test_repeated_lines_change_no_pair(spark):
    products = spark.createDataFrame([(1, "Hats"), (2, "Ropes"), (3, "hats"), (4, None), (5, "Hats")], "product_key long, subcategory string")
    lines = [("1", 1), ("1", 2), ("1", 2), ("1", 5), ("2", 1), ("2", 2), ("2", 3), ("3", 1), ("4", 4), ("5", None), (None, 1), (None, 2)]
    fact = spark.createDataFrame(lines, "order_number string, product_key long")
    assert rows(P.cross_selling(fact, products)) == [
        ("Hats", "Ropes", 3, 2, 2, 2 * 5 / 6), ("Hats", "hats", 3, 1, 1, 5 / 3), ("Ropes", "hats", 2, 1, 1, 2.5),
    ]


def test_forecast_learns_from_earlier_lines_only(spark):
    known = spark.createDataFrame([("A",), ("A",), ("B",)], "prd_key string")
    year = lambda y, n: [("A", date(y, m, 3), 1, n * (2 if m == 6 else 1)) for m in range(1, 13)]
    before = year(2023, 10) + year(2024, 10) + [("unknown", date(2024, 1, 1), 1, 5)]
    later = [("A", date(2025, 6, 9), 1, 7), ("A", None, 1, 7), ("B", date(2025, 1, 1), 1, 1)]
    forecast = lambda lines: {r.order_month.month: r for r in P.demand_forecast(spark.createDataFrame(lines, SALES), known, date(2025, 1, 1)).collect()}
    got = forecast(before + later)
    assert len(got) == 12 and {r.product_number for r in got.values()} == {"A"}
    assert (round(got[6].forecast_units, 6), got[6].actual_units, got[6].last_year_units) == (20, 7, 20)
    assert (round(got[5].forecast_units, 6), got[5].actual_units, got[5].last_year_units) == (10, 0, 10)
    assert [r.forecast_units for r in forecast(before).values()] == [r.forecast_units for r in got.values()]


def test_sales_summary_counts_anew_at_each_level(spark):
    day = date(2024, 2, 9)
    fact = spark.createDataFrame([("1", 1, 1, day, 5, 1), ("1", 2, 1, day, 6, 1), ("1", 2, 1, day, 6, 1), ("2", None, None, None, 7, None)], FACT)
    products = spark.createDataFrame([(1, "Tents"), (2, None)], "product_key long, category string")
    customers = spark.createDataFrame([(1, "France")], "customer_key long, country string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in S.agg_sales(fact, products, customers).collect()}
    assert got[(False, False, False, None, None, None)] == (2, 1, 24, 3)
    assert got[(False, False, True, None, None, None)] == (2, 1, 19, 2)
    assert got[(False, False, True, None, None, "Tents")] == (1, 1, 5, 1)
    assert got[(True, True, False, date(2024, 2, 1), "France", None)] == (1, 1, 17, 3)
    assert got[(True, True, True, None, None, None)] == (1, 0, 7, 0)


def test_sales_summary_does_not_repeat_lines_for_its_levels(spark, capsys):
    fact = spark.createDataFrame([("1", 1, 1, date(2024, 2, 9), 5, 1)], FACT)
    products = spark.createDataFrame([(1, "Tents")], "product_key long, category string")
    summary = S.agg_sales(fact, products, spark.createDataFrame([(1, "France")], "customer_key long, country string"))
    assert summary.count() == 8
    summary.explain()
    assert "Expand" not in capsys.readouterr().out


def test_unlinked_keys_and_their_causes(spark):
    sales = spark.createDataFrame([("AB-1", 1, 5), ("ab-1 ", 1, 6), ("ab-1 ", 2, None), ("Q", 3, 7), ("Z", None, 8), (None, 1, 9)], "sls_prd_key string, sls_cust_id long, sls_sales int")
    products = spark.createDataFrame([("AB-1",), ("Ab-1",), (None,)], "prd_key string")
    customers = spark.createDataFrame([(1,)], "cst_id long")
    got = S.unlinked_sales(sales, products, customers, spark.createDataFrame([("CA-TN-Q",)], "prd_key string"), spark.createDataFrame([(3,)], "cst_id long"))
    assert rows(got) == [
        ("customer", "2", 1, 0, "unknown", None), ("customer", "3", 1, 7, "quarantined", None), ("customer", None, 1, 8, "no key", None),
        ("product", "Q", 1, 7, "quarantined", None), ("product", "Z", 1, 8, "unknown", None), ("product", "ab-1 ", 2, 6, "spelling", "AB-1"), ("product", None, 1, 9, "no key", None),
    ]


def test_integrity_of_a_sound_and_a_damaged_schema(spark):
    day = date(2024, 2, 9)
    customers, products = spark.createDataFrame([(1, 7), (2, 8)], "customer_key long, customer_id long"), spark.createDataFrame([(1, "A")], "product_key long, product_number string")
    fact = spark.createDataFrame([("1", 1, 1, day, 5, 1), ("2", 1, 2, None, 6, 1)], FACT)
    report, silver = spark.createDataFrame([(5,)], "total_sales long"), spark.createDataFrame([(5,), (6,)], "sls_sales int")
    sound = {"dim_customers": customers, "dim_products": products, "fact_sales": fact, "report_customers": report}
    assert {r.difference for r in S.check_gold_integrity(sound, silver).collect()} == {0}
    damaged = {
        "dim_customers": customers.union(spark.createDataFrame([(3, 8), (4, None)], customers.schema)), "dim_products": products.union(products),
        "fact_sales": fact.union(spark.createDataFrame([("3", None, 9, day, 1, 1), ("3", 5, None, day, None, 1), ("3", 5, 9, None, 2, 1)], fact.schema)), "report_customers": report,
    }
    assert dict(rows(S.check_gold_integrity(damaged, silver))) == {
        "repeated_customers": 1, "repeated_products": 1, "lines_without_customer": 1, "lines_without_product": 1, "unknown_keys": 3, "multiplied_lines": 3, "multiplied_revenue": 3, "report_revenue": -1,
    }


def test_product_report(spark):
    fact = spark.createDataFrame([("1", 1, 1, date(2024, 1, 31), 50, 1), ("2", 1, 2, date(2024, 3, 1), 51, 2), ("2", None, 2, date(2024, 3, 1), None, None), ("3", 2, 1, None, 9, 1)], FACT)
    products = spark.createDataFrame([(1, "A", "Tent", "Camping", "Tents", 100), (2, "B", "Rope", None, None, 5)], "product_key long, product_number string, product_name string, category string, subcategory string, cost int")
    march = date(2024, 3, 1)
    assert rows(P.report_products(fact, products, date(2025, 1, 1))) == [
        (1, "A", "Tent", "Camping", "Tents", "100-500", 10, 2, 2, 101, 3, march, 2, 50, 50),
        (None, None, None, None, None, None, 10, 1, 1, None, None, march, 0, None, None),
    ]


def test_restated_months_split_late_from_relinked_sales(spark):
    day = date(2024, 2, 9)
    old, new = spark.createDataFrame([("1", 1, 1, day, 5, 1)], FACT), spark.createDataFrame([("1", 2, 1, day, 5, 1), ("1", 2, 1, day, 3, 1)], FACT)
    named = lambda key, category: spark.createDataFrame([(key, category)], "product_key long, category string")
    got = S.restated_sales({"fact_sales": old, "dim_products": named(1, "Tents")}, {"fact_sales": new, "dim_products": named(2, None)}, new.where("sales_amount = 3"))
    month = date(2024, 2, 1)
    assert rows(got) == [(month, "Tents", 5, 0, 0, -5, 1, 0), (month, None, 0, 8, 3, 5, 0, 1)]


def test_product_report_repeats_no_line_to_count_orders_and_customers(spark):
    day = date(2024, 5, 1)
    lines = [("1", 1, 7, day, 10, 1), ("1", 1, None, day, 10, 1), (None, 1, 8, day, None, 2), (None, 2, None, day, None, None), ("1", None, 7, day, 5, 1), ("2", None, 7, day, 5, 1), ("3", 3, 7, None, 5, 1)]
    products = spark.createDataFrame([(1, "P1", "Hat", "Wear", "Hats", 5), (2, "P2", "Rope", None, None, None)], "product_key long, product_number string, product_name string, category string, subcategory string, cost int")
    report = P.report_products(spark.createDataFrame(lines, FACT), products, day)
    counted = report.select("product_key", "total_orders", "total_customers", "total_sales", "total_quantity", "avg_order_revenue")
    assert rows(counted) == [(1, 1, 2, 20, 4, 20), (2, 0, 0, None, None, 0), (None, 2, 1, 10, 2, 5)]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        report.explain()
    assert "Expand" not in plan.getvalue()
