"""Gold star schema: customer and product dimensions and the sales fact.

All joins are left outer equi-joins: every left row survives, a missing
match gives NULLs and a repeated right key multiplies the left row, so
duplicates in the source systems stay visible downstream.  Spark's adaptive
execution picks broadcast or sort-merge joins from runtime sizes and splits
skewed partitions (a hot product or the NULL key of orphan lines).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.operators.keys import surrogate_key


def left_lookup(
    df: DataFrame, dim: DataFrame, left_on: str, right_on: str, skewed_right: bool = False
) -> DataFrame:
    """Keep every row of ``df``; attach the columns of each ``dim`` row whose key matches.

    Adaptive execution can split a skewed partition of the left side of a
    left join, not of the right.  With ``skewed_right`` equal ``dim`` rows of
    one input partition travel as a single row with their number, and multiply
    the left row after the join.
    """
    cond = F.col(left_on) == F.col(right_on)
    if not skewed_right:
        return df.join(dim, cond, "left")
    counted = dim.groupBy(*dim.columns, F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_times"))
    times = F.sequence(F.lit(1).cast("bigint"), F.coalesce(F.col("_times"), F.lit(1)))
    return df.join(counted, cond, "left").withColumn("_time", F.explode(times)).drop("_part", "_times", "_time")


def prefer_source(primary: Column, fallback: Column, unknown: str = "n/a") -> Column:
    """``primary`` unless it is unknown or NULL, then ``fallback``, then ``unknown``."""
    return F.when(primary.isNotNull() & (primary != unknown), primary).otherwise(
        F.coalesce(fallback, F.lit(unknown))
    )


def current_versions(products: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    return products.where(F.col(end).isNull())


_CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers merged with ERP demographics and locations: the customer dimension without its key."""
    c = customers.alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), F.col("bdate").alias("d_bdate"), F.col("gen").alias("d_gen"))
    loc = locations.select(F.col("cid").alias("l_cid"), F.col("cntry").alias("l_cntry"))
    return (
        left_lookup(
            left_lookup(c, d, "c.cst_key", "d_cid", skewed_right=True),
            loc,
            "c.cst_key",
            "l_cid",
            skewed_right=True,
        )
        .select(
            F.col("c.cst_id").alias("customer_id"),
            F.col("c.cst_key").alias("customer_number"),
            F.col("c.cst_firstname").alias("first_name"),
            F.col("c.cst_lastname").alias("last_name"),
            F.col("l_cntry").alias("country"),
            F.col("c.cst_marital_status").alias("marital_status"),
            prefer_source(F.col("c.cst_gndr"), F.col("d_gen")).alias("gender"),
            F.col("d_bdate").alias("birthdate"),
            F.col("c.cst_create_date").alias("create_date"),
        )
    )


def dim_customers(
    customers: DataFrame,
    demographics: DataFrame,
    locations: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """The merged customers, keyed 1..N by customer id."""
    order = [F.col(c).asc_nulls_first() for c in _CUSTOMER_COLUMNS]
    return surrogate_key(customer_rows(customers, demographics, locations), order, "customer_key", partitions)


_PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category: the product dimension without its key."""
    p = current_versions(products).alias("p")
    g = categories.select(
        F.col("id").alias("g_id"),
        F.col("cat").alias("g_cat"),
        F.col("subcat").alias("g_subcat"),
        F.col("maintenance").alias("g_maintenance"),
    )
    return left_lookup(p, g, "p.cat_id", "g_id").select(
        F.col("p.prd_id").alias("product_id"),
        F.col("p.prd_key").alias("product_number"),
        F.col("p.prd_nm").alias("product_name"),
        F.col("p.cat_id").alias("category_id"),
        F.col("g_cat").alias("category"),
        F.col("g_subcat").alias("subcategory"),
        F.col("g_maintenance").alias("maintenance"),
        F.col("p.prd_cost").alias("cost"),
        F.col("p.prd_line").alias("product_line"),
        F.col("p.prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame, partitions: int | None = None) -> DataFrame:
    """The current products, keyed 1..N by (start date, number, id)."""
    lead = ["start_date", "product_number", "product_id"]
    rest = [c for c in _PRODUCT_COLUMNS if c not in lead]
    order = [F.col(c).asc_nulls_first() for c in lead + rest]
    return surrogate_key(product_rows(products, categories), order, "product_key", partitions).select(
        "product_key", *_PRODUCT_COLUMNS
    )


def order_lines(sales: DataFrame, *keys: str) -> DataFrame:
    """Silver sales lines under the fact's column names, with the surrogate ``keys`` that they carry."""
    return sales.select(
        F.col("sls_ord_num").alias("order_number"),
        *keys,
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver sales lines carrying the surrogate keys of the current product and the customer.

    Only the two key columns of each dimension take part in the joins, so the
    shuffled or broadcast side stays narrow.
    """
    pk = products.select(F.col("product_number").alias("_pn"), "product_key")
    ck = customers.select(F.col("customer_id").alias("_cid"), "customer_key")
    keyed = left_lookup(left_lookup(sales, pk, "sls_prd_key", "_pn"), ck, "sls_cust_id", "_cid")
    return order_lines(keyed, "product_key", "customer_key")


class Gold:
    """The star schema over a set of silver tables; each relation is built on first use.

    Numbering a dimension sorts and writes it, so questions that need no keys
    have relations of their own: ``customer_rows`` and ``product_rows`` are
    the dimensions without keys, ``sales_rows`` the fact's rows without keys,
    and ``order_lines`` the sales lines as delivered, for measures that a
    repeated line does not change.
    """

    def __init__(self, silver: Mapping[str, DataFrame]):
        self._silver = silver

    def _customer_tables(self) -> list[DataFrame]:
        return [self._silver[name] for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")]

    def _product_tables(self) -> list[DataFrame]:
        return [self._silver[name] for name in ("crm_prd_info", "erp_px_cat_g1v2")]

    @cached_property
    def customer_rows(self) -> DataFrame:
        return customer_rows(*self._customer_tables())

    @cached_property
    def product_rows(self) -> DataFrame:
        return product_rows(*self._product_tables())

    @cached_property
    def order_lines(self) -> DataFrame:
        return order_lines(self._silver["crm_sales_details"])

    @cached_property
    def sales_rows(self) -> DataFrame:
        no_key = F.lit(None).cast("bigint")
        products = self.product_rows.withColumn("product_key", no_key)
        customers = self.customer_rows.withColumn("customer_key", no_key)
        return fact_sales(self._silver["crm_sales_details"], products, customers).drop("product_key", "customer_key")

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(*self._customer_tables())

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(*self._product_tables())

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact_sales(self._silver["crm_sales_details"], self.dim_products, self.dim_customers)


class StoredGold:
    """The published gold tables, under the same names as in ``Gold``."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.dim_customers = self.customer_rows = tables["dim_customers"]
        self.dim_products = self.product_rows = tables["dim_products"]
        self.fact_sales = self.sales_rows = self.order_lines = tables["fact_sales"]
