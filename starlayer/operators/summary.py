"""Summaries over the whole star schema: the standing questions, a stored sales summary,
soundness of a publication, restated months and lines that link to nothing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.functions import int_avg, month_start
from starlayer.operators import explore as E
from starlayer.operators.keys import surrogate_key, written_once
from starlayer.operators.reports import customer_segments, product_cost_bands
from starlayer.operators.trends import dated_lines


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _whole(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast("bigint")


def business_overview(gold: Mapping[str, DataFrame]) -> DataFrame:
    """The standing business questions, answered from the relations of one publication.

    ``question`` names the query, ``label`` its group (null for single figures
    and for the group without a value), ``value`` its measure.
    """
    fact, customers, products = (gold[n] for n in ("fact_sales", "dim_customers", "dim_products"))
    figures = [
        fact.agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            int_avg(F.col("price")).cast("bigint").alias("avg_price"),
            F.countDistinct("order_number").alias("order_count"),
            F.countDistinct("customer_key").alias("distinct_ordering_customers"),
        ),
        products.agg(F.count(F.lit(1)).alias("product_count")),
        customers.agg(F.count(F.lit(1)).alias("customer_count")),
    ]
    groups = {
        "customers_by_country": E.customers_by_country(customers),
        "customers_by_gender": E.customers_by_gender(customers),
        "products_by_category": E.products_by_category(products),
        "avg_cost_by_category": E.avg_cost_by_category(products),
        "revenue_by_category": E.revenue_by_category(fact, products),
        "items_by_country": E.items_by_country(fact, customers),
        "product_cost_bands": product_cost_bands(products),
        "customer_segments": customer_segments(fact),
    }
    single = [f.unpivot([], f.columns, "question", "value").select("question", F.lit(None).cast("string").alias("label"), "value") for f in figures]
    grouped = [df.select(F.lit(name).alias("question"), F.col(df.columns[0]).alias("label"), F.col(df.columns[1]).cast("bigint").alias("value")) for name, df in groups.items()]
    return _union(single + grouped)


def agg_sales(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales by every choice from month, country and category, orders and customers counted anew at each level.

    ``by_month``, ``by_country`` and ``by_category`` tell a total from the
    group of lines without a value.  The groups are few and get numbers.  An
    order or customer is reduced to the set of groups that it occurs in, so no
    sales line is repeated for the levels.
    """
    levels, flags = ["order_month", "country", "category"], ["by_month", "by_country", "by_category"]
    measures = ["total_orders", "total_customers", "total_sales", "total_quantity"]
    keyed = fact.select(month_start(F.col("order_date")).alias("order_month"), "order_number", "customer_key", "product_key", "sales_amount", "quantity")
    described = keyed.join(products.select("product_key", "category"), "product_key", "left").join(customers.select("customer_key", "country"), "customer_key", "left")
    lines = written_once(described.drop("product_key"), "lines")

    choices = F.inline(F.array(*[F.struct(*[F.lit(by).alias(f) for f, by in zip(flags, choice)]) for choice in product([False, True], repeat=len(levels))]))
    finest = lines.select(*[F.col(c).alias(f"_{c}") for c in levels]).distinct()
    belongs = finest.select("*", choices).select("*", *[F.when(F.col(f), F.col(f"_{c}")).alias(c) for f, c in zip(flags, levels)])
    groups = surrogate_key(belongs.select(*flags, *levels).distinct(), [F.col(c).asc_nulls_first() for c in flags + levels], "group")
    alike = reduce(Column.__and__, [F.col(f"b.{c}").eqNullSafe(F.col(f"g.{c}")) for c in flags + levels])
    # Written, so that Spark knows how small it is and leaves the lines where they are.
    within = written_once(belongs.alias("b").join(groups.alias("g"), alike).groupBy(*finest.columns).agg(F.sort_array(F.collect_list("group")).alias("groups")), "groups")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels])
    placed = lines.join(within, same, "left")

    def part(rows: DataFrame, **sums: Column) -> DataFrame:
        return rows.groupBy("group").agg(*[_whole(sums.get(m, F.lit(None).cast("bigint"))).alias(m) for m in measures])

    def members(key: str) -> DataFrame:
        held = placed.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("groups").alias("held"))
        return held.select(F.explode(F.array_distinct(F.flatten("held"))).alias("group"))

    amounts = lines.groupBy(*levels).agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")).join(within, same, "left")
    counted = _union([
        part(members("order_number"), total_orders=F.count(F.lit(1))),
        part(members("customer_key"), total_customers=F.count(F.lit(1))),
        part(amounts.select("sales", "units", F.explode("groups").alias("group")), total_sales=F.sum("sales"), total_quantity=F.sum("units")),
    ])
    totals = counted.groupBy("group").agg(*[F.sum(m).alias(m) for m in measures])
    return groups.join(totals, "group").select(*flags, *levels, *measures)


def check_gold_integrity(gold: Mapping[str, DataFrame], silver_sales: DataFrame) -> DataFrame:
    """Eight differences that are 0 in a sound star schema; all relations must be of one publication.

    Each table adds its part to the differences, so each is read once.
    """
    customers, products, fact, report = (gold[n] for n in ("dim_customers", "dim_products", "fact_sales", "report_customers"))
    repeats = lambda column: F.count(F.lit(1)) - F.countDistinct(F.struct(column))  # in a struct, null counts as a value
    members = lambda dim, key: dim.select(F.col(key).alias(f"_{key}")).distinct()
    linked = fact
    for dim, key in ((customers, "customer_key"), (products, "product_key")):
        linked = linked.join(members(dim, key), F.col(key) == F.col(f"_{key}"), "left")
    unknown = lambda key: F.col(key).isNotNull() & F.col(f"_{key}").isNull()
    amount = F.col("sales_amount")
    parts = [
        customers.agg(repeats("customer_id").alias("repeated_customers")),
        products.agg(repeats("product_number").alias("repeated_products")),
        linked.agg(
            F.count_if(F.col("customer_key").isNull()).alias("lines_without_customer"),
            F.count_if(F.col("product_key").isNull()).alias("lines_without_product"),
            F.count_if(unknown("customer_key") | unknown("product_key")).alias("unknown_keys"),
            F.count(F.lit(1)).alias("multiplied_lines"),
            _whole(F.sum(amount)).alias("multiplied_revenue"),
            (-_whole(F.sum(F.when(F.col("order_date").isNotNull(), amount)))).alias("report_revenue"),
        ),
        silver_sales.agg((-F.count(F.lit(1))).alias("multiplied_lines"), (-_whole(F.sum("sls_sales"))).alias("multiplied_revenue")),
        report.agg(_whole(F.sum("total_sales")).alias("report_revenue")),
    ]
    shares = _union([p.unpivot([], p.columns, "check_name", "difference") for p in parts])
    return shares.groupBy("check_name").agg(F.sum("difference").cast("bigint").alias("difference"))


def restated_sales(reported: Mapping[str, DataFrame], current: Mapping[str, DataFrame], late_lines: DataFrame) -> DataFrame:
    """How a later publication changes the months and categories of an earlier one, and why.

    ``late_lines`` are the fact rows that the later delivery added.  What they
    don't explain, earlier lines gained or lost as products or customers changed.
    """
    measures = ["reported_sales", "current_sales", "late_sales", "reported_orders", "current_orders"]

    def monthly(fact: DataFrame, products: DataFrame, sales: str, orders: str | None) -> DataFrame:
        lines = dated_lines(fact).groupBy(month_start(F.col("order_date")).alias("order_month"), "product_key", "order_number").agg(F.sum("sales_amount").alias("sales"))
        found = lines.join(products.select("product_key", "category"), "product_key", "left").groupBy("order_month", "category").agg(F.sum("sales").alias(sales), F.countDistinct("order_number").alias(orders or "_orders"))
        return found.select("order_month", "category", *[_whole(F.col(m) if m in (sales, orders) else F.lit(0)).alias(m) for m in measures])

    rows = _union([
        monthly(reported["fact_sales"], reported["dim_products"], "reported_sales", "reported_orders"),
        monthly(current["fact_sales"], current["dim_products"], "current_sales", "current_orders"),
        monthly(late_lines, current["dim_products"], "late_sales", None),
    ])
    totals = rows.groupBy("order_month", "category").agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    relinked = (F.col("current_sales") - F.col("reported_sales") - F.col("late_sales")).alias("relinked_sales")
    return totals.select("order_month", "category", *measures[:3], relinked, *measures[3:])


def unlinked_sales(sales: DataFrame, products: DataFrame, customers: DataFrame, rejected_products: DataFrame, rejected_customers: DataFrame) -> DataFrame:
    """Product numbers and customer ids on silver ``sales`` that no silver product or customer has.

    ``reason`` is ``no key``, ``quarantined`` (a rejected raw row has the key),
    ``spelling`` (a product number differs in case or outer spaces only, and is
    suggested) or ``unknown``.
    """
    spelt = lambda key: F.upper(F.trim(key))
    number = F.col("prd_key")
    likely = products.groupBy(spelt(number).alias("_spelt")).agg(F.min(number).alias("_likely"))
    held_back = {
        "product": rejected_products.select(F.substring(number, 7, F.length(number)).alias("_held")),
        "customer": rejected_customers.select(F.col("cst_id").cast("string").alias("_held")),
    }
    known = {"product": products.select(number.alias("_known")), "customer": customers.select(F.col("cst_id").cast("string").alias("_known"))}
    parts = []
    for kind, column in (("product", "sls_prd_key"), ("customer", "sls_cust_id")):
        lines = sales.groupBy(F.col(column).cast("string").alias("missing_key")).agg(F.count(F.lit(1)).alias("sales_lines"), _whole(F.sum("sls_sales")).alias("total_sales"))
        missing = lines.join(known[kind], F.col("missing_key") == F.col("_known"), "left_anti")
        parts.append(missing.join(held_back[kind].distinct(), F.col("missing_key") == F.col("_held"), "left").withColumn("kind", F.lit(kind)))
    found = _union(parts).join(likely, (F.col("kind") == "product") & (spelt(F.col("missing_key")) == F.col("_spelt")), "left")
    reason = F.when(F.col("missing_key").isNull(), "no key").when(F.col("_held").isNotNull(), "quarantined").when(F.col("_likely").isNotNull(), "spelling").otherwise("unknown")
    return found.withColumn("reason", reason).select("kind", "missing_key", "sales_lines", "total_sales", "reason", F.when(F.col("reason") == "spelling", F.col("_likely")).alias("suggested_key"))
