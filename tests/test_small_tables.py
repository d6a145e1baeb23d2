"""Silver rules, dimensions, trends, profiles and checks on rows written out by hand."""

from datetime import date, datetime

from starlayer.operators import explore as E
from starlayer.operators import gold as G
from starlayer.operators import quality as Q
from starlayer.operators import silver as V
from starlayer.operators import trends as T

STAMP, AS_OF = datetime(2026, 1, 1), date(2026, 1, 1)


def rows(df):
    return [tuple(r) for r in df.drop("dwh_create_date").collect()]


def test_erp_tables_become_joinable(spark):
    born, future = date(1980, 5, 5), date(2050, 1, 1)
    raw = spark.createDataFrame([("NASCR1", born, " female "), ("nasCR2", future, "M"), ("CR3", AS_OF, None)], "cid string, bdate date, gen string")
    assert rows(V.silver_demographics(raw, AS_OF, STAMP)) == [("CR1", born, "Female"), ("CR2", None, "Male"), ("CR3", AS_OF, "n/a")]
    raw = spark.createDataFrame([("CR-1", " DE "), ("C-R-2", "usa"), ("CR3", ""), (None, "Peru ")], "cid string, cntry string")
    assert rows(V.silver_locations(raw, STAMP)) == [("CR1", "Germany"), ("CR2", "United States"), ("CR3", "n/a"), (None, "Peru")]
    raw = spark.createDataFrame([("CA_TN", " Tents", None, "Yes")], "id string, cat string, subcat string, maintenance string")
    assert rows(V.silver_categories(raw, STAMP)) == [("CA_TN", " Tents", None, "Yes")]


def test_dimensions_prefer_the_crm_and_keep_current_versions(spark):
    day = date(2024, 1, 1)
    crm = spark.createDataFrame([(2, "B", "x", "y", "Single", "n/a", day), (1, "A", "x", "y", "Single", "Male", day), (3, "C", "x", "y", "Single", None, None)], "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date")
    erp = spark.createDataFrame([("A", day, "Female"), ("B", None, "Female"), ("B", None, "Female")], "cid string, bdate date, gen string")
    places = spark.createDataFrame([("A", "Peru")], "cid string, cntry string")
    got = G.dim_customers(crm, erp, places).select("customer_key", "customer_id", "gender", "country", "birthdate")
    assert sorted(rows(got)) == [(1, 1, "Male", "Peru", day), (2, 2, "Female", None, None), (3, 2, "Female", None, None), (4, 3, "n/a", None, None)]
    versions = spark.createDataFrame([(1, "CA_TN", "P", "old", 1, "Road", day, day), (2, "CA_TN", "P", "new", 2, "Road", day, None), (3, "XX_YY", "Q", "alone", 3, "Road", None, None)], "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date")
    lookup = spark.createDataFrame([("CA_TN", "Camping", "Tents", "Yes")], "id string, cat string, subcat string, maintenance string")
    got = G.dim_products(versions, lookup).select("product_key", "product_name", "category")
    assert sorted(rows(got)) == [(1, "alone", None), (2, "new", "Camping")]


def test_spans_rankings_and_hierarchy(spark):
    fact = spark.createDataFrame([("1", 1, date(2023, 12, 31), 5, 1), ("2", 2, date(2025, 1, 1), 9, 2), ("3", None, None, 7, 3)], "order_number string, customer_key long, order_date date, sales_amount int, quantity int")
    people = spark.createDataFrame([(1, "Ann", "Lee", "Peru", date(1990, 12, 31)), (2, "Bo", None, "Chile", date(2000, 1, 1))], "customer_key long, first_name string, last_name string, country string, birthdate date")
    assert rows(E.order_date_range(fact)) == [(date(2023, 12, 31), date(2025, 1, 1), 2, 13)]
    assert rows(E.customer_age_range(people, AS_OF)) == [(date(1990, 12, 31), 36, date(2000, 1, 1), 26)]
    ranked = [(2, "Bo", None, 9), (None, None, None, 7), (1, "Ann", "Lee", 5)]
    assert rows(E.revenue_by_customer(fact, people)) == ranked and rows(E.top_customers(fact, people, 2)) == ranked[:2]
    assert rows(E.items_by_country(fact, people)) == [(None, 3), ("Chile", 2), ("Peru", 1)]
    assert rows(E.distinct_customer_count(people)) == [(2,)]
    products = spark.createDataFrame([("B", "b", "x"), ("A", None, "y"), ("B", "b", "x")], "category string, subcategory string, product_name string")
    assert rows(E.product_hierarchy(products)) == [("A", None, "y"), ("B", "b", "x")]
    assert set(rows(E.distinct_categories(products))) == {("A",), ("B",)}


def test_months_by_number_start_and_label(spark):
    fact = spark.createDataFrame([(1, date(2024, 1, 5), 5, 1), (1, date(2024, 1, 9), 5, 1), (2, date(2024, 4, 1), None, 2), (None, date(2024, 4, 1), 3, 2), (3, None, 9, 9)], "customer_key long, order_date date, sales_amount int, quantity int")
    assert rows(T.sales_by_year_month(fact)) == [(2024, 1, 10, 1, 2), (2024, 4, 3, 1, 4)]
    assert rows(T.sales_by_month_start(fact)) == [(date(2024, 1, 1), 10, 1, 2), (date(2024, 4, 1), 3, 1, 4)]
    assert rows(T.sales_by_month_label(fact)) == [("2024-Apr", 3, 1, 4), ("2024-Jan", 10, 1, 2)]


def test_cohorts_and_lead_times(spark):
    fact = spark.createDataFrame([(1, date(2023, 1, 5), 5), (1, date(2024, 1, 9), 6), (2, date(2024, 4, 1), 7)], "customer_key long, order_date date, sales_amount int")
    assert rows(T.customer_cohorts(fact)) == [(2023, 2023, 0, 1, 5), (2023, 2024, 1, 1, 6), (2024, 2024, 0, 1, 7)]
    d = lambda day: date(2024, 3, day)
    lines = spark.createDataFrame([(d(10), d(13), d(20)), (d(10), d(14), d(12)), (d(10), d(1), None), (d(10), None, d(12)), (None, d(1), d(2))], "order_date date, shipping_date date, due_date date")
    assert rows(T.shipping_lead_times(lines)) == [(d(1), 3, 3, 6, 1, 1)]


def test_report_counts_the_rows_of_each_check(spark):
    d = lambda day: date(2024, 3, day)
    silver = {
        "crm_prd_info": spark.createDataFrame([(1, 5, "Road", d(2), d(1)), (1, -5, "Road", d(1), None), (None, None, "n/a", None, d(1))], "prd_id long, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"),
        "crm_sales_details": spark.createDataFrame([(d(5), d(4), d(9), 6, 2, 3), (d(5), d(6), d(1), 7, 2, 3), (d(5), None, None, 7, 2, 3), (None, d(1), d(1), None, 2, 3)], "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"),
        "erp_cust_az12": spark.createDataFrame([("Male",), (None,), ("Male",)], "gen string"),
        "erp_px_cat_g1v2": spark.createDataFrame([("a",), ("a",)], "id string"),
        "erp_loc_a101": spark.createDataFrame([("Peru",), ("Chile",)], "cntry string"),
    }
    bronze = {
        "crm_prd_info": spark.createDataFrame([(" tent",), ("tent",)], "prd_nm string"),
        "crm_sales_details": spark.createDataFrame([(0,), (20240101,), (20990101,), (123,), (None,)], "sls_order_dt int"),
        "erp_cust_az12": spark.createDataFrame([(date(1900, 1, 1),), (date(1900, 1, 1),), (date(2040, 1, 1),), (d(1),)], "bdate date"),
        "erp_px_cat_g1v2": spark.createDataFrame([("a", "x ", "y", None), ("b", "x", "y", "Yes")], "id string, cat string, subcat string, maintenance string"),
        "crm_cust_info": spark.createDataFrame([("S",), ("s",), (None,)], "cst_marital_status string"),
    }
    got = {name: n for name, _, n in rows(Q.quality_report(bronze, silver, AS_OF))}
    s, b = silver, bronze
    single = {
        "check_primary_key": Q.check_primary_key(s["crm_prd_info"]), "check_cost": Q.check_cost(s["crm_prd_info"]), "check_validity_order": Q.check_validity_order(s["crm_prd_info"]),
        "profile_product_line": Q.profile_product_line(s["crm_prd_info"]), "check_name_spaces": Q.check_name_spaces(b["crm_prd_info"]), "check_int_dates": Q.check_int_dates(b["crm_sales_details"]),
        "check_int_dates_fixed": Q.check_int_dates(b["crm_sales_details"], True), "check_order_dates": Q.check_order_dates(s["crm_sales_details"]), "check_sales_consistency": Q.check_sales_consistency(s["crm_sales_details"]),
        "check_birthdates": Q.check_birthdates(b["erp_cust_az12"], AS_OF), "check_category_spaces": Q.check_category_spaces(b["erp_px_cat_g1v2"]), "profile_maintenance": Q.profile_maintenance(b["erp_px_cat_g1v2"]),
        "profile_marital_status": Q.profile_marital_status(b["crm_cust_info"]), "profile_gender": Q.profile_gender(s["erp_cust_az12"]), "profile_categories": Q.profile_categories(s["erp_px_cat_g1v2"]), "profile_country": Q.profile_country(s["erp_loc_a101"]),
    }
    expected = dict(zip(single, (2, 2, 1, 2, 1, 4, 3, 2, 2, 2, 1, 2, 3, 2, 2, 2)))
    assert got == expected == {name: df.count() for name, df in single.items()}


def test_column_profile(spark):
    got = Q.column_profile(spark.createDataFrame([(1, "a"), (1, None)], "n int, t string"))
    assert rows(got) == [("n", 1, "int", 0, 1), ("t", 2, "string", 1, 1)]
