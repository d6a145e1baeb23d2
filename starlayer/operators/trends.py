"""Time-series queries: monthly measures, running totals, year-over-year
product performance and revenue shares.

Windows here always run over aggregated rows (one per month, category or
product-name-year), so an unpartitioned window holds at most a few thousand
rows however large the fact grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.functions import int_avg, int_div, month_label, month_start, percent_text
from starlayer.operators.explore import revenue_by_product_key


def dated_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def _monthly(fact: DataFrame, *keys: Column) -> DataFrame:
    return dated_lines(fact).groupBy(*keys).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.countDistinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    d = F.col("order_date")
    return _monthly(
        fact, F.year(d).alias("order_year"), F.month(d).alias("order_month")
    ).orderBy("order_year", "order_month")


def sales_by_month_start(fact: DataFrame) -> DataFrame:
    return _monthly(fact, month_start(F.col("order_date")).alias("order_month")).orderBy("order_month")


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """Months keyed by text such as ``2021-Jan`` and sorted as text (April first in a year)."""
    return _monthly(fact, month_label(F.col("order_date")).alias("order_month")).orderBy("order_month")


RESETS = ("month", "year", None)


def running_sales(fact: DataFrame, reset: str | None = "month") -> DataFrame:
    """Monthly revenue with a running total and a cumulative mean of monthly mean prices.

    ``reset`` says when the running total restarts: ``"month"`` (every month,
    so it equals the month's total; the default, kept for reports that
    already rely on it), ``"year"`` (each calendar year) or ``None`` (never).  The mean of monthly
    mean prices never restarts; both means truncate toward zero.
    """
    if reset not in RESETS:
        raise ValueError(f"reset must be one of {RESETS}")
    monthly = dated_lines(fact).groupBy(month_start(F.col("order_date")).alias("order_date")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        int_avg(F.col("price")).alias("_month_price"),
    )
    so_far = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if reset == "month":
        running = F.col("total_sales")
    elif reset == "year":
        running = F.sum("total_sales").over(
            Window.partitionBy(F.year("order_date"))
            .orderBy("order_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        running = F.sum("total_sales").over(so_far)
    moving = int_div(F.sum("_month_price").over(so_far), F.count("_month_price").over(so_far))
    return monthly.select(
        "order_date",
        "total_sales",
        running.cast("bigint").alias("running_total_sales"),
        moving.cast("bigint").alias("moving_average_price"),
    ).orderBy("order_date")


def yearly_product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product name against the name's average year and its previous year of sales."""
    per_key = dated_lines(fact).groupBy(
        F.year("order_date").alias("order_year"), "product_key"
    ).agg(F.sum("sales_amount").alias("_sales"))
    yearly = (
        per_key.join(products.select("product_key", "product_name"), "product_key", "left")
        .groupBy("order_year", "product_name")
        .agg(F.sum("_sales").cast("bigint").alias("current_sales"))
    )
    by_name = Window.partitionBy("product_name")
    by_year = by_name.orderBy("order_year")
    cur = F.col("current_sales")
    avg_sales = int_avg(cur, by_name)
    py_sales = F.lag(cur).over(by_year)
    scored = yearly.select(
        F.col("order_year").cast("int"),
        "product_name",
        cur,
        avg_sales.cast("bigint").alias("avg_sales"),
        py_sales.alias("py_sales"),
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return scored.select(
        "order_year",
        "product_name",
        "current_sales",
        "avg_sales",
        diff_avg.alias("diff_avg"),
        F.when(diff_avg > 0, "Above Avg").when(diff_avg < 0, "Below Avg").otherwise("Avg").alias("avg_change"),
        "py_sales",
        diff_py.alias("diff_py"),
        F.when(diff_py > 0, "Increase").when(diff_py < 0, "Decrease").otherwise("No Change").alias("py_change"),
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue as text such as ``33.33%``.

    A zero overall total fails the job (division by zero), as it should: a
    share of nothing is not defined.
    """
    per_product = revenue_by_product_key(fact).join(
        products.select("product_key", "category"), "product_key", "left"
    )
    per_category = per_product.groupBy("category").agg(
        F.sum("total_revenue").cast("bigint").alias("total_sales")
    )
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("bigint")
    with_total = per_category.withColumn("overall_sales", overall)
    share = F.col("total_sales").cast("double") / F.col("overall_sales").cast("double") * 100
    return with_total.select(
        "category", "total_sales", "overall_sales", percent_text(share).alias("percentage_of_total")
    ).orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the year of their first dated order, followed through later years.

    One row per (cohort_year, order_year) with the customers active that year
    and their revenue.  Lines without a customer or an order date are left
    out.  The fact is first reduced to one row per customer and year, so the
    window that finds each customer's first year holds only a few rows per
    customer.
    """
    per_year = (
        dated_lines(fact)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(F.sum("sales_amount").alias("_sales"))
    )
    cohort = F.min("order_year").over(Window.partitionBy("customer_key"))
    return (
        per_year.withColumn("cohort_year", cohort)
        .groupBy("cohort_year", "order_year")
        .agg(
            F.count("customer_key").alias("active_customers"),
            F.sum("_sales").cast("bigint").alias("total_sales"),
        )
        .select(
            F.col("cohort_year").cast("int"),
            F.col("order_year").cast("int"),
            (F.col("order_year") - F.col("cohort_year")).cast("int").alias("years_since_first"),
            "active_customers",
            "total_sales",
        )
        .orderBy("cohort_year", "order_year")
    )


def shipping_lead_times(fact: DataFrame) -> DataFrame:
    """Per order month: shipped lines, mean days to ship and to due date, and lines shipped late.

    Only dated lines with a shipping date count.  Means are whole days,
    truncated.  ``late_lines`` shipped after their due date;
    ``shipped_before_order`` carry a shipping date before the order date and
    leave the mean days to ship alone.
    """
    shipped = dated_lines(fact).where(F.col("shipping_date").isNotNull())
    to_ship = F.when(F.col("shipping_date") >= F.col("order_date"), F.datediff("shipping_date", "order_date"))
    to_due = F.datediff("due_date", "order_date")
    return (
        shipped.groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("shipped_lines"),
            int_avg(to_ship).alias("avg_days_to_ship"),
            int_avg(to_due).alias("avg_days_to_due"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
            F.count_if(F.col("shipping_date") < F.col("order_date")).alias("shipped_before_order"),
        )
        .orderBy("order_month")
    )
