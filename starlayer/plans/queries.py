"""Named queries over a folder of raw feeds or a published warehouse.

Each function takes a Spark session and a folder.  If it holds the six raw
feeds, the layers that the query needs are built from them; if it holds a
published warehouse, the stored layers are read.  ``as_of`` (default today) is the reference date for ages,
recency and future-birthdate checks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starlayer.operators import approx as A
from starlayer.operators import explore as E
from starlayer.operators import products as P
from starlayer.operators import quality as Q
from starlayer.operators import reports as R
from starlayer.operators import summary as S
from starlayer.operators import trends as T
from starlayer.operators.bronze import bronze_rejects as _bronze_rejects
from starlayer.operators.bronze import too_long
from starlayer.plans.build import PublishedWarehouse, WarehouseBuild
from starlayer.plans.jobs import REJECTS_TABLE, later_delivery, open_warehouse, publish_relation, publish_table, refresh, take_in
from starlayer.sources.entries import read_entry
from starlayer.sources.feeds import read_feeds
from starlayer.sources.names import named_relations
from starlayer.sources.warehouse import Warehouse


def _build(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> WarehouseBuild | PublishedWarehouse:
    wh = Warehouse(spark, feeds_dir)
    return PublishedWarehouse(wh, as_of) if wh.latest_commit() else WarehouseBuild.from_folder(spark, feeds_dir, as_of)


# -- stored tables: built from raw feeds, written to a warehouse and read back ---------
def bronze_rejects(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Every over-long raw text value, with its feed and column."""
    return publish_table(open_warehouse(spark, warehouse_root), "quarantine", REJECTS_TABLE, _bronze_rejects(read_feeds(spark, feeds_dir)))


def silver_customers(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The newest revision of each customer."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "crm_cust_info", _build(spark, feeds_dir).silver["crm_cust_info"])


def silver_products(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Product versions with validity ranges."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "crm_prd_info", _build(spark, feeds_dir).silver["crm_prd_info"])


def silver_sales(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Sales lines with typed dates and repaired amounts."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "crm_sales_details", _build(spark, feeds_dir).silver["crm_sales_details"])


def silver_demographics(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """Birthdates and genders by customer number."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "erp_cust_az12", _build(spark, feeds_dir, as_of).silver["erp_cust_az12"])


def silver_locations(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Countries by customer number."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "erp_loc_a101", _build(spark, feeds_dir).silver["erp_loc_a101"])


def silver_categories(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The category lookup."""
    return publish_table(open_warehouse(spark, warehouse_root), "silver", "erp_px_cat_g1v2", _build(spark, feeds_dir).silver["erp_px_cat_g1v2"])


def _gold_relation(name: str, spark: SparkSession, feeds_dir: str, as_of: date | None, warehouse_root: str | None) -> DataFrame:
    b = _build(spark, feeds_dir, as_of)
    return publish_relation(open_warehouse(spark, warehouse_root), name, b.silver, b.as_of)


def dim_customers(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """The customer dimension."""
    return _gold_relation("dim_customers", spark, feeds_dir, as_of, warehouse_root)


def dim_products(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The product dimension."""
    return _gold_relation("dim_products", spark, feeds_dir, None, warehouse_root)


def fact_sales(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The sales fact, stored with the dimensions that its keys belong to."""
    return _gold_relation("fact_sales", spark, feeds_dir, None, warehouse_root)


def report_customers(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """The customer report."""
    return _gold_relation("report_customers", spark, feeds_dir, as_of, warehouse_root)


def report_products(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """The product report."""
    return _gold_relation("report_products", spark, feeds_dir, as_of, warehouse_root)


def agg_sales(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """The sales summary by month, country and category."""
    return _gold_relation("agg_sales", spark, feeds_dir, as_of, warehouse_root)


# -- over a publication ---------------------------------------------------------------
def _publication(spark: SparkSession, folder: str, as_of: date | None, warehouse_root: str | None = None) -> Warehouse:
    """The warehouse published in ``folder``, or one newly published from the feeds there."""
    wh = Warehouse(spark, folder)
    if not wh.latest_commit():
        wh = open_warehouse(spark, warehouse_root)
        refresh(wh, folder, as_of)
    return wh


def business_overview(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    """The standing business questions, answered in a new session from the gold names.

    Feeds are published first.  A warehouse is read as last published; its
    names are made known to this catalog if need be.
    """
    _publication(spark, feeds_dir, as_of).restore_names()
    return S.business_overview(named_relations(spark.newSession()))


def check_gold_integrity(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    """Eight soundness checks of one publication."""
    wh = _publication(spark, feeds_dir, as_of)
    number = wh.latest_commit()
    return S.check_gold_integrity(wh.layer("gold", number), wh.layer("silver", number)["crm_sales_details"])


def restated_sales(spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None) -> DataFrame:
    """What the later delivery in ``feeds_dir`` changes in the months published from the first one."""
    wh = open_warehouse(spark, warehouse_root)
    refresh(wh, feeds_dir, as_of)
    reported = wh.latest_commit()
    take_in(wh, later_delivery(spark, feeds_dir), as_of=as_of)
    late_lines = read_entry(spark, wh.entry("gold", "fact_sales").last_part)
    return S.restated_sales(wh.layer("gold", reported), wh.layer("gold"), late_lines)


def unlinked_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Keys on sales lines that link to no product or customer."""
    b = WarehouseBuild.from_folder(spark, feeds_dir)
    rejected = [b.feeds[n].where(too_long(b.feeds[n])) for n in ("crm_prd_info", "crm_cust_info")]
    return S.unlinked_sales(b.silver["crm_sales_details"], b.silver["crm_prd_info"], b.silver["crm_cust_info"], *rejected)


# -- products ---------------------------------------------------------------------------
def product_margins(spark: SparkSession, feeds_dir: str) -> DataFrame:
    silver = _build(spark, feeds_dir).silver
    return P.product_margins(silver["crm_sales_details"], silver["crm_prd_info"])


def cross_selling(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return P.cross_selling(g.fact_sales, g.dim_products)


def demand_forecast(spark: SparkSession, feeds_dir: str, first_month: date | None = None) -> DataFrame:
    """Units that each product will sell in the year from ``first_month`` (default: this month)."""
    first_month = (first_month or date.today()).replace(day=1)
    silver = _build(spark, feeds_dir).silver
    return P.demand_forecast(silver["crm_sales_details"], silver["crm_prd_info"], first_month)


# -- exploration ------------------------------------------------------------------
def distinct_countries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.distinct_countries(_build(spark, feeds_dir).gold.customer_rows)


def distinct_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.distinct_categories(_build(spark, feeds_dir).gold.product_rows)


def product_hierarchy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.product_hierarchy(_build(spark, feeds_dir).gold.product_rows)


def order_date_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.order_date_range(_build(spark, feeds_dir).gold.order_lines)


def customer_age_range(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    b = _build(spark, feeds_dir, as_of)
    return E.customer_age_range(b.gold.customer_rows, b.as_of)


def total_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.total_sales(_build(spark, feeds_dir).gold.sales_rows)


def total_quantity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.total_quantity(_build(spark, feeds_dir).gold.sales_rows)


def avg_price(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.avg_price(_build(spark, feeds_dir).gold.sales_rows)


def order_line_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.order_line_count(_build(spark, feeds_dir).gold.sales_rows)


def order_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.order_count(_build(spark, feeds_dir).gold.order_lines)


def product_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.product_count(_build(spark, feeds_dir).gold.product_rows)


def customer_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.customer_count(_build(spark, feeds_dir).gold.customer_rows)


def distinct_customer_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.distinct_customer_count(_build(spark, feeds_dir).gold.dim_customers)


def distinct_ordering_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.distinct_ordering_customers(_build(spark, feeds_dir).gold.fact_sales)


def customers_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.customers_by_country(_build(spark, feeds_dir).gold.customer_rows)


def customers_by_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.customers_by_gender(_build(spark, feeds_dir).gold.customer_rows)


def products_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.products_by_category(_build(spark, feeds_dir).gold.product_rows)


def avg_cost_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.avg_cost_by_category(_build(spark, feeds_dir).gold.product_rows)


def revenue_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.revenue_by_category(g.fact_sales, g.dim_products)


def revenue_by_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.revenue_by_customer(g.fact_sales, g.dim_customers)


def items_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.items_by_country(g.fact_sales, g.dim_customers)


def kpi_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return E.kpi_summary(_build(spark, feeds_dir).gold.sales_rows)


# -- rankings ---------------------------------------------------------------------
def top_products(spark: SparkSession, feeds_dir: str, n: int = 5) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.top_products(g.fact_sales, g.dim_products, n)


def ranked_products(spark: SparkSession, feeds_dir: str, n: int = 5) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.ranked_products(g.fact_sales, g.dim_products, n)


def ranked_worst_products(spark: SparkSession, feeds_dir: str, n: int = 5) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.ranked_products(g.fact_sales, g.dim_products, n, worst=True)


def top_customers(spark: SparkSession, feeds_dir: str, n: int = 10) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.top_customers(g.fact_sales, g.dim_customers, n)


def fewest_order_customers(spark: SparkSession, feeds_dir: str, n: int = 3) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return E.fewest_order_customers(g.fact_sales, g.dim_customers, n)


# -- trends -----------------------------------------------------------------------
def sales_by_year_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.sales_by_year_month(_build(spark, feeds_dir).gold.fact_sales)


def sales_by_month_start(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.sales_by_month_start(_build(spark, feeds_dir).gold.fact_sales)


def sales_by_month_label(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.sales_by_month_label(_build(spark, feeds_dir).gold.fact_sales)


def running_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.running_sales(_build(spark, feeds_dir).gold.fact_sales, reset="month")


def running_sales_yearly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.running_sales(_build(spark, feeds_dir).gold.fact_sales, reset="year")


def running_sales_cumulative(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.running_sales(_build(spark, feeds_dir).gold.fact_sales, reset=None)


def yearly_product_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return T.yearly_product_performance(g.fact_sales, g.dim_products)


def category_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    g = _build(spark, feeds_dir).gold
    return T.category_share(g.fact_sales, g.dim_products)


# -- segments and reports -----------------------------------------------------------
def product_cost_bands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return R.product_cost_bands(_build(spark, feeds_dir).gold.product_rows)


def customer_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return R.customer_segments(_build(spark, feeds_dir).gold.fact_sales)


def sales_by_age_group(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    return R.sales_by_age_group(_build(spark, feeds_dir, as_of).report_customers)


# -- data quality -----------------------------------------------------------------
def check_primary_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_primary_key(_build(spark, feeds_dir).silver["crm_prd_info"])


def check_name_spaces(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_name_spaces(_build(spark, feeds_dir).bronze["crm_prd_info"])


def check_cost(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_cost(_build(spark, feeds_dir).silver["crm_prd_info"])


def profile_product_line(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_product_line(_build(spark, feeds_dir).silver["crm_prd_info"])


def profile_marital_status(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_marital_status(_build(spark, feeds_dir).bronze["crm_cust_info"])


def check_validity_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_validity_order(_build(spark, feeds_dir).silver["crm_prd_info"])


def check_int_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_int_dates(_build(spark, feeds_dir).bronze["crm_sales_details"])


def check_int_dates_fixed(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_int_dates(_build(spark, feeds_dir).bronze["crm_sales_details"], fix_lower_bound=True)


def check_order_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_order_dates(_build(spark, feeds_dir).silver["crm_sales_details"])


def check_sales_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_sales_consistency(_build(spark, feeds_dir).silver["crm_sales_details"])


def check_birthdates(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    b = _build(spark, feeds_dir, as_of)
    return Q.check_birthdates(b.bronze["erp_cust_az12"], b.as_of)


def profile_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_gender(_build(spark, feeds_dir).silver["erp_cust_az12"])


def profile_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_categories(_build(spark, feeds_dir).silver["erp_px_cat_g1v2"])


def profile_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_country(_build(spark, feeds_dir).silver["erp_loc_a101"])


def check_category_spaces(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.check_category_spaces(_build(spark, feeds_dir).bronze["erp_px_cat_g1v2"])


def profile_maintenance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Q.profile_maintenance(_build(spark, feeds_dir).bronze["erp_px_cat_g1v2"])


def quality_report(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    b = _build(spark, feeds_dir, as_of)
    return Q.quality_report(b.bronze, b.silver, b.as_of)


def column_profile(spark: SparkSession, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    return Q.column_profile(_build(spark, feeds_dir, as_of).gold.dim_customers)


# -- estimates --------------------------------------------------------------------
def approx_order_count(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.approx_order_count(_build(spark, feeds_dir).gold.order_lines)


def approx_monthly_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return A.approx_monthly_customers(_build(spark, feeds_dir).gold.fact_sales)


# -- added analyses ---------------------------------------------------------------
def customer_cohorts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.customer_cohorts(_build(spark, feeds_dir).gold.fact_sales)


def shipping_lead_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return T.shipping_lead_times(_build(spark, feeds_dir).gold.sales_rows)
