"""Product analyses: the product report, gross margins, joint sales and a demand forecast.

Sales lines are added up per product and day, month or order before anything
is joined to them, so a best-selling product costs no more than any other.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starlayer.functions import int_div, month_diff, month_start
from starlayer.operators.reports import cost_band
from starlayer.operators.trends import dated_lines


def _distinct_members(lines: DataFrame, member: str, name: str) -> DataFrame:
    """Distinct non-null values of ``member`` per product key."""
    return lines.where(F.col(member).isNotNull()).select("product_key", member).distinct().groupBy("product_key").agg(F.count(F.lit(1)).alias(name))


def _product_totals(lines: DataFrame) -> DataFrame:
    """Sums, dates and distinct orders and customers per product key.

    Orders and customers are counted apart from each other and from the sums:
    together, each line would be held twice with room for every measure.
    """
    measures = lines.groupBy("product_key").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("order_date").alias("_first_order"),
        F.max("order_date").alias("last_order_date"),
    )
    members = {"total_orders": "order_number", "total_customers": "customer_key"}
    parts = measures
    for name, member in members.items():
        parts = parts.unionByName(_distinct_members(lines, member, name), allowMissingColumns=True)
    # Each measure of a product stands in one part alone.
    return parts.groupBy("product_key").agg(
        *[F.max(c).alias(c) for c in measures.columns if c != "product_key"],
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in members],
    )


def report_products(fact: DataFrame, products: DataFrame, as_of: date) -> DataFrame:
    """One row per product with dated lines, plus one row for lines without a product."""
    sold = _product_totals(dated_lines(fact))
    attributes = products.select("product_key", "product_number", "product_name", "category", "subcategory", "cost")
    lifespan = month_diff(F.col("_first_order"), F.col("last_order_date")).cast("int")
    sales, orders = F.col("total_sales"), F.col("total_orders")
    return sold.join(attributes, "product_key", "left").select(
        "product_key",
        "product_number",
        "product_name",
        "category",
        "subcategory",
        F.when(F.col("product_key").isNotNull(), cost_band(F.col("cost"))).alias("cost_range"),
        month_diff(F.col("last_order_date"), F.lit(as_of)).cast("int").alias("recency"),
        orders,
        "total_customers",
        sales,
        "total_quantity",
        "last_order_date",
        lifespan.alias("lifespan"),
        F.when(orders == 0, F.lit(0).cast("bigint")).otherwise(int_div(sales, orders)).cast("bigint").alias("avg_order_revenue"),
        F.when(lifespan == 0, sales).otherwise(int_div(sales, lifespan)).cast("bigint").alias("avg_monthly_revenue"),
    )


def _whole(total: Column, name: str) -> Column:
    return F.coalesce(total, F.lit(0)).cast("bigint").alias(name)


def product_margins(silver_sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Gross margin per order year and product number, at the cost that was valid on each order date.

    Of several versions valid on a day, the latest start counts, then the
    lowest cost.  Lines without such a version, an amount or a quantity are
    uncosted; they count in ``total_sales`` and ``uncosted_lines`` alone.
    """
    amount, quantity = F.col("sls_sales").cast("bigint"), F.col("sls_quantity").cast("bigint")
    complete = amount.isNotNull() & quantity.isNotNull()
    days = silver_sales.where("sls_order_dt is not null").groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(amount).alias("sales"),
        F.sum(F.when(complete, amount)).alias("complete_sales"),
        F.sum(F.when(complete, quantity)).alias("complete_units"),
        F.count_if(complete).alias("complete_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    day, start, end = F.col("sls_order_dt"), F.col("prd_start_dt"), F.col("prd_end_dt")
    versions = silver_products.select("prd_key", "prd_start_dt", "prd_end_dt", "prd_cost").distinct()
    valid = (F.col("sls_prd_key") == F.col("prd_key")) & (start.isNull() | (start <= day)) & (end.isNull() | (day <= end))
    age = F.coalesce(F.datediff(day, start), F.lit(2**31 - 1))  # a version without start is the oldest
    costs = days.select("sls_prd_key", "sls_order_dt").join(versions, valid).groupBy("sls_prd_key", "sls_order_dt").agg(F.min(F.struct(age.alias("age"), "prd_cost"))["prd_cost"].alias("cost"))
    cost = F.col("cost")
    return (
        days.join(costs, ["sls_prd_key", "sls_order_dt"], "left")
        .groupBy(F.year("sls_order_dt").alias("order_year"), F.col("sls_prd_key").alias("product_number"))
        .agg(
            _whole(F.sum("sales"), "total_sales"),
            _whole(F.sum(F.when(cost.isNotNull(), F.col("complete_sales"))), "costed_sales"),
            _whole(F.sum(cost * F.col("complete_units")), "total_cost"),
            _whole(F.sum(F.col("lines") - F.when(cost.isNotNull(), F.col("complete_lines")).otherwise(0)), "uncosted_lines"),
        )
        .select("order_year", "product_number", "total_sales", "costed_sales", "total_cost", (F.col("costed_sales") - F.col("total_cost")).alias("gross_margin"), "uncosted_lines")
    )


def cross_selling(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of subcategories in one order, and how much more often than by chance they meet (``lift``).

    An order is reduced to its set of subcategories, so repeated lines and
    further products of a subcategory change nothing.
    """
    lines = fact.where("order_number is not null").select("order_number", "product_key").distinct()
    orders = lines.join(products.select("product_key", "subcategory"), "product_key", "left").groupBy("order_number").agg(F.collect_set("subcategory").alias("held"))
    pairs = F.flatten(F.transform("held", lambda a: F.transform(F.filter("held", lambda b: a <= b), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    # A pair of one subcategory with itself counts its orders; the empty pair counts all orders.
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = orders.select(F.inline(F.concat(everyone, pairs))).groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    counts = counts.withColumn("n", F.max(F.when(F.col("a").isNull(), F.col("orders"))).over(Window.partitionBy()))
    held = lambda name: counts.where("a = b").select(F.col("a").alias(f"subcategory_{name}"), F.col("orders").alias(f"orders_{name}"))
    both = counts.where("a < b").select(F.col("a").alias("subcategory_a"), F.col("b").alias("subcategory_b"), F.col("orders").alias("orders_both"), "n")
    lift = F.col("orders_both").cast("double") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return both.join(held("a"), "subcategory_a").join(held("b"), "subcategory_b").select("subcategory_a", "subcategory_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))


# The forecast learns a product's level from so many months, and the shape of a year from so many years.
LEVEL_MONTHS = 24
SEASON_YEARS = 3


def demand_forecast(silver_sales: DataFrame, silver_products: DataFrame, first_month: date) -> DataFrame:
    """Units that each known product will sell in the twelve months from ``first_month``.

    A forecast is the product's mean month, scaled by how the calendar month
    compares with a mean month over all products and by the growth of all
    sales.  Only lines dated before ``first_month`` are learned from.
    """
    start = F.lit(first_month).cast("date")
    ago = month_diff(F.col("month"), start)  # months before the forecast, 1 for the last known one
    units = silver_sales.where("sls_order_dt is not null").groupBy(F.col("sls_prd_key").alias("product_number"), month_start(F.col("sls_order_dt")).alias("month")).agg(F.sum("sls_quantity").cast("bigint").alias("units"))
    units = units.join(silver_products.select(F.col("prd_key").alias("product_number")).distinct(), "product_number", "left_semi").withColumn("ago", ago)
    known = units.where("ago > 0")
    products = known.groupBy("product_number").agg(
        F.coalesce(F.sum(F.when(F.col("ago") <= LEVEL_MONTHS, F.col("units"))), F.lit(0)).alias("recent"),
        F.least(F.max("ago"), F.lit(LEVEL_MONTHS)).alias("months"),
    )
    everything = known.groupBy("ago").agg(F.sum("units").alias("units"))
    total = lambda first, last: F.sum(F.when(F.col("ago").between(first, last), F.col("units")))
    growth = everything.agg(F.least(F.greatest(F.coalesce(F.try_divide(total(1, 12), total(13, 24)), F.lit(1.0)), F.lit(0.5)), F.lit(2.0)).alias("growth"))
    season = everything.where(F.col("ago") <= 12 * SEASON_YEARS).groupBy(F.pmod(-F.col("ago"), F.lit(12)).cast("int").alias("ahead")).agg(F.sum("units").alias("units"))
    season = season.select("ahead", F.coalesce(F.try_divide(F.col("units").cast("double"), F.avg("units").over(Window.partitionBy())), F.lit(1.0)).alias("season"))
    months = products.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead")).join(F.broadcast(season), "ahead", "left").join(F.broadcast(growth))
    expected = F.greatest(F.col("recent") / F.col("months") * F.coalesce("season", F.lit(1.0)) * F.col("growth"), F.lit(0.0))
    actual = units.where("ago between -11 and 0").select("product_number", (-F.col("ago")).cast("int").alias("ahead"), F.col("units").alias("actual"))
    before = units.where("ago between 1 and 12").select("product_number", (12 - F.col("ago")).cast("int").alias("ahead"), F.col("units").alias("before"))
    return months.join(actual, ["product_number", "ahead"], "left").join(before, ["product_number", "ahead"], "left").select(
        "product_number", F.add_months(start, F.col("ahead")).alias("order_month"), expected.cast("double").alias("forecast_units"), _whole(F.col("actual"), "actual_units"), _whole(F.col("before"), "last_year_units")
    )
