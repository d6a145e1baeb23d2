"""Segmentation and the customer report.

Per-customer measures are aggregated from the fact by customer key before
the customer dimension is joined, so the join sees one row per customer.
Orphan lines (no customer) form one group with a NULL key, whose partial
aggregation happens map-side like any other key.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import concat_nullable, int_div, month_diff, year_diff
from starlayer.operators.trends import dated_lines

# Spending segment thresholds: lifespan in months and total spend.
VIP_MIN_LIFESPAN_MONTHS = 12
VIP_MIN_SPEND_EXCLUSIVE = 5000


def cost_band(cost: Column) -> Column:
    """First match wins: below 100, up to 500, up to 1000, else above 1000 (NULL too)."""
    return (
        F.when(cost < 100, "Below 100")
        .when(cost.between(100, 500), "100-500")
        .when(cost.between(500, 1000), "500-1000")
        .otherwise("Above 1000")
    )


def product_cost_bands(products: DataFrame) -> DataFrame:
    return (
        products.groupBy(cost_band(F.col("cost")).alias("cost_range"))
        .agg(F.count(F.lit(1)).alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_range")
    )


def segment(lifespan: Column, spend: Column) -> Column:
    """VIP: long-standing and high spend; Regular: long-standing; otherwise (NULLs too) New."""
    long_standing = lifespan >= VIP_MIN_LIFESPAN_MONTHS
    return (
        F.when(long_standing & (spend > VIP_MIN_SPEND_EXCLUSIVE), "VIP")
        .when(long_standing & (spend <= VIP_MIN_SPEND_EXCLUSIVE), "Regular")
        .otherwise("New")
    )


def customer_segments(fact: DataFrame) -> DataFrame:
    """Customers per segment over all their lines, dated or not; the NULL customer adds 0."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_spend"),
        month_diff(F.min("order_date"), F.max("order_date")).alias("_lifespan"),
    )
    return (
        per_customer.groupBy(segment(F.col("_lifespan"), F.col("_spend")).alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "customer_segment")
    )


def age_group(age: Column) -> Column:
    return (
        F.when(age < 20, "Under 20")
        .when(age.between(20, 29), "20-29")
        .when(age.between(30, 39), "30-39")
        .when(age.between(40, 49), "40-49")
        .otherwise("50 and above")
    )


def customer_totals(fact: DataFrame) -> DataFrame:
    """What the report sums per customer key over dated lines; lines without a customer share the NULL key."""
    return dated_lines(fact).groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.countDistinct("product_key").alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def updated_totals(totals: DataFrame, fact: DataFrame, new_lines: DataFrame) -> DataFrame:
    """``totals`` after ``new_lines`` have joined ``fact``: only customers on these lines are summed anew.

    Distinct orders and products don't add up across deliveries, so a changed
    customer's earlier lines are read again; all other lines stay unshuffled
    where the changed keys are few enough to broadcast.
    """
    changed = dated_lines(new_lines).select(F.col("customer_key").alias("_changed")).distinct()
    same = F.col("customer_key").eqNullSafe(F.col("_changed"))
    return totals.join(changed, same, "left_anti").unionByName(customer_totals(fact.join(changed, same, "left_semi")))


def report_customers(fact: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """One row per buying customer (dated lines only), plus one row for lines without a customer."""
    return report_from_totals(customer_totals(fact), customers, as_of)


def report_from_totals(totals: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """The customer report from its ``customer_totals``; ages and recency follow ``as_of``."""
    attrs = customers.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = totals.join(attrs, "customer_key", "left")
    ref = F.lit(as_of)
    age = year_diff(F.col("birthdate"), ref).cast("int")
    lifespan = month_diff(F.col("first_order_date"), F.col("last_order_date")).cast("int")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return joined.select(
        "customer_key",
        "customer_number",
        concat_nullable(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("customer_name"),
        age.alias("age"),
        age_group(age).alias("age_group"),
        segment(lifespan, sales).alias("customer_segment"),
        month_diff(F.col("last_order_date"), ref).cast("int").alias("recency"),
        orders,
        sales,
        "total_quantity",
        "total_products",
        "last_order_date",
        lifespan.alias("lifespan"),
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(int_div(sales, orders)).alias("avg_order_value"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).cast("bigint").alias("avg_monthly_spend"),
    )


def sales_by_age_group(report: DataFrame) -> DataFrame:
    return (
        report.groupBy("age_group")
        .agg(
            F.count("customer_number").alias("total_customers"),
            F.sum("total_sales").cast("bigint").alias("total_sales"),
        )
        .orderBy("age_group")
    )
