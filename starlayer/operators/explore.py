"""Exploration queries over the star schema: distinct values, key measures,
counts and revenue per group, rankings and top-k lists.

Measures that need dimension attributes aggregate the fact by surrogate key
first and join the (unique-keyed) dimension afterwards, so only one row per
key crosses the join instead of every sales line.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.functions import int_avg, month_diff, year_diff


# -- distinct values ----------------------------------------------------------
def distinct_countries(customers: DataFrame) -> DataFrame:
    return customers.select("country").distinct()


def distinct_categories(products: DataFrame) -> DataFrame:
    return products.select("category").distinct()


def product_hierarchy(products: DataFrame) -> DataFrame:
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


# -- date spans ---------------------------------------------------------------
def order_date_range(fact: DataFrame) -> DataFrame:
    span = fact.agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    )
    first, last = F.col("first_order_date"), F.col("last_order_date")
    return span.select(
        first,
        last,
        year_diff(first, last).cast("int").alias("order_range_year"),
        month_diff(first, last).cast("int").alias("order_range_month"),
    )


def customer_age_range(customers: DataFrame, as_of: date) -> DataFrame:
    span = customers.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    )
    ref = F.lit(as_of)
    return span.select(
        "oldest_birthdate",
        year_diff(F.col("oldest_birthdate"), ref).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        year_diff(F.col("youngest_birthdate"), ref).cast("int").alias("youngest_age"),
    )


# -- key measures -------------------------------------------------------------
def total_sales(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))


def total_quantity(fact: DataFrame) -> DataFrame:
    return fact.agg(F.sum("quantity").cast("bigint").alias("total_quantity"))


def avg_price(fact: DataFrame) -> DataFrame:
    return fact.agg(int_avg(F.col("price")).cast("bigint").alias("avg_price"))


def order_line_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count("order_number").alias("total_orders"))


def order_count(fact: DataFrame) -> DataFrame:
    return fact.agg(F.countDistinct("order_number").alias("total_orders"))


def product_count(products: DataFrame) -> DataFrame:
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def customer_count(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


def distinct_customer_count(customers: DataFrame) -> DataFrame:
    """Distinct customer keys of the dimension; ``distinct_ordering_customers`` counts buyers."""
    return customers.agg(F.countDistinct("customer_key").alias("total_customer"))


def distinct_ordering_customers(fact: DataFrame) -> DataFrame:
    """Distinct customers with at least one sales line, undated lines included."""
    return fact.agg(F.countDistinct("customer_key").alias("total_customer"))


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Total sales and total quantity as (measure_name, measure_value) rows, in one scan."""
    totals = fact.agg(
        F.sum("sales_amount").cast("bigint").alias("Total Sales"),
        F.sum("quantity").cast("bigint").alias("Total Quantity"),
    )
    return totals.unpivot([], ["Total Sales", "Total Quantity"], "measure_name", "measure_value")


# -- counts per group ---------------------------------------------------------
def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(key).asc_nulls_first())
    )


def customers_by_country(customers: DataFrame) -> DataFrame:
    return _count_by(customers, "country", "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    return _count_by(customers, "gender", "total_customer")


def products_by_category(products: DataFrame) -> DataFrame:
    return _count_by(products, "category", "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    return (
        products.groupBy("category")
        .agg(int_avg(F.col("cost")).cast("bigint").alias("avg_costs"))
        .orderBy(F.col("avg_costs").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


# -- measures per dimension attribute ------------------------------------------
def _sum_by_key(fact: DataFrame, key: str, measure: str, name: str) -> DataFrame:
    return fact.groupBy(key).agg(F.sum(measure).cast("bigint").alias(name))


def _attach(per_key: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Join one row per surrogate key to the dimension's attributes (keys are unique there)."""
    return per_key.join(dim.select(key, *attrs), key, "left")


def revenue_by_product_key(fact: DataFrame) -> DataFrame:
    return _sum_by_key(fact, "product_key", "sales_amount", "total_revenue")


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    per_product = _attach(revenue_by_product_key(fact), products, "product_key", ["category"])
    return (
        per_product.groupBy("category")
        .agg(F.sum("total_revenue").cast("bigint").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _sum_by_key(fact, "customer_key", "sales_amount", "total_revenue")
    return (
        _attach(per_customer, customers, "customer_key", ["first_name", "last_name"])
        .select("customer_key", "first_name", "last_name", "total_revenue")
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first())
    )


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    per_customer = _sum_by_key(fact, "customer_key", "quantity", "total_sold_items")
    return (
        _attach(per_customer, customers, "customer_key", ["country"])
        .groupBy("country")
        .agg(F.sum("total_sold_items").cast("bigint").alias("total_sold_items"))
        .orderBy(F.col("total_sold_items").desc_nulls_last(), F.col("country").asc_nulls_first())
    )


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue grouped by product name: equal names merge; lines without a product form a NULL name."""
    per_product = _attach(revenue_by_product_key(fact), products, "product_key", ["product_name"])
    return per_product.groupBy("product_name").agg(
        F.sum("total_revenue").cast("bigint").alias("total_revenue")
    )


# -- rankings and top-k -------------------------------------------------------
def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    return (
        revenue_by_product_name(fact, products)
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc_nulls_first())
        .limit(n)
    )


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5, worst: bool = False) -> DataFrame:
    """Names whose revenue rank is at most ``n``, ties kept (so more than ``n`` rows can return).

    Ranked from the top by default (the long-standing 'ranked products'
    report); ``worst=True`` ranks from the bottom with NULL lowest.
    A filter on ``rank`` lets Spark cut each partition to its own top ranks
    before the single-partition window.
    """
    revenue = F.col("total_revenue")
    order = revenue.asc_nulls_first() if worst else revenue.desc_nulls_last()
    w = Window.orderBy(order)
    ranked = revenue_by_product_name(fact, products).withColumn(
        "rank_products", F.rank().over(w).cast("bigint")
    )
    return ranked.where(F.col("rank_products") <= n).orderBy(
        "rank_products", F.col("product_name").asc_nulls_first()
    )


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()]
    best = _sum_by_key(fact, "customer_key", "sales_amount", "total_revenue").orderBy(*order).limit(n)
    return _attach(best, customers, "customer_key", ["first_name", "last_name"]).select("customer_key", "first_name", "last_name", "total_revenue").orderBy(*order)


def fewest_order_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    orders = fact.groupBy("customer_key").agg(F.countDistinct("order_number").alias("total_orders"))
    return (
        orders.orderBy("total_orders", F.col("customer_key").asc_nulls_first())
        .limit(n)
        .join(customers.select("customer_key", "first_name", "last_name"), "customer_key", "left")
        .select("customer_key", "first_name", "last_name", "total_orders")
        .orderBy("total_orders", F.col("customer_key").asc_nulls_first())
    )
