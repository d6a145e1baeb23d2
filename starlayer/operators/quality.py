"""Data-quality checks and profiles over bronze and silver, plus table and
column profiling.

A *check* returns the offending rows (empty when the data is clean); a
*profile* lists values for a person to review.  Every query is a lazy
DataFrame; ``quality_report`` counts all of them, reading each table once.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starlayer.functions import has_edge_spaces

# Plausible range of raw yyyymmdd order dates.
INT_DATE_LOWER = 19000101
INT_DATE_UPPER = 20500101
# Birthdates before this day are implausible.
EARLIEST_BIRTHDATE = date(1924, 1, 1)


def check_primary_key(df: DataFrame, key: str = "prd_id") -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col(key).isNull())
    )


def check_name_spaces(bronze_products: DataFrame) -> DataFrame:
    return bronze_products.where(has_edge_spaces(F.col("prd_nm"))).select("prd_nm")


def check_cost(silver_products: DataFrame) -> DataFrame:
    cost = F.col("prd_cost")
    return silver_products.where((cost < 0) | cost.isNull()).select("prd_cost")


def profile_product_line(silver_products: DataFrame) -> DataFrame:
    return silver_products.select("prd_line").distinct()


def profile_marital_status(bronze_customers: DataFrame) -> DataFrame:
    return bronze_customers.select("cst_marital_status").distinct()


def check_validity_order(silver_products: DataFrame) -> DataFrame:
    return silver_products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def bad_int_date(raw: Column, fix_lower_bound: bool = False) -> Column:
    """The raw-date validity test.

    By default the last clause flags values above the lower bound, which is
    nearly every real date (the plain form of this check, kept so
    its counts stay comparable); ``fix_lower_bound`` flags values below it,
    the intended plausibility test.
    """
    lower = (raw < INT_DATE_LOWER) if fix_lower_bound else (raw > INT_DATE_LOWER)
    return (raw <= 0) | (F.length(raw.cast("string")) != 8) | (raw > INT_DATE_UPPER) | lower


def check_int_dates(bronze_sales: DataFrame, fix_lower_bound: bool = False) -> DataFrame:
    raw = F.col("sls_order_dt")
    return bronze_sales.where(bad_int_date(raw, fix_lower_bound)).select(
        F.nullif(raw, F.lit(0)).alias("sls_order_dt")
    )


def ordered_late() -> Column:
    """True for silver sales lines ordered after they were shipped or due."""
    order = F.col("sls_order_dt")
    return (order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))


def check_order_dates(silver_sales: DataFrame) -> DataFrame:
    return silver_sales.where(ordered_late())


AMOUNTS = ["sls_sales", "sls_quantity", "sls_price"]


def inconsistent_amounts() -> Column:
    """True where sales = quantity x price fails, or one of the three is missing or not positive."""
    s, q, p = (F.col(c) for c in AMOUNTS)
    missing = s.isNull() | q.isNull() | p.isNull()
    return missing | (s <= 0) | (q <= 0) | (p <= 0) | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))


def check_sales_consistency(silver_sales: DataFrame) -> DataFrame:
    found = silver_sales.where(inconsistent_amounts()).select(*AMOUNTS).distinct()
    return found.orderBy(*[F.col(c).asc_nulls_first() for c in AMOUNTS])


def implausible_birthdate(as_of: date) -> Column:
    return (F.col("bdate") < F.lit(EARLIEST_BIRTHDATE)) | (F.col("bdate") > F.lit(as_of))


def check_birthdates(bronze_demographics: DataFrame, as_of: date) -> DataFrame:
    return bronze_demographics.where(implausible_birthdate(as_of)).select("bdate").distinct()


def profile_gender(silver_demographics: DataFrame) -> DataFrame:
    return silver_demographics.select("gen").distinct()


def profile_categories(silver_categories: DataFrame) -> DataFrame:
    return silver_categories


def profile_country(silver_locations: DataFrame) -> DataFrame:
    return silver_locations.select("cntry").distinct().orderBy("cntry")


def stray_category_spaces() -> Column:
    return has_edge_spaces(F.col("cat")) | has_edge_spaces(F.col("subcat")) | has_edge_spaces(F.col("maintenance"))


def check_category_spaces(bronze_categories: DataFrame) -> DataFrame:
    return bronze_categories.where(stray_category_spaces()).select("id", "cat", "subcat", "maintenance")


def profile_maintenance(bronze_categories: DataFrame) -> DataFrame:
    return bronze_categories.select("maintenance").distinct()


def quality_report(bronze: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """How many rows each check and profile returns, counted in one pass over each table.

    A check counts its rows; one that lists distinct values counts those, as
    profiles do.  Null counts as a value.
    """
    rows = lambda condition: F.count_if(condition)
    values = lambda *columns: F.countDistinct(F.struct(*columns))
    values_where = lambda condition, *columns: F.countDistinct(F.when(condition, F.struct(*columns)))
    raw_date, cost = F.col("sls_order_dt"), F.col("prd_cost")
    counts = [
        (check_primary_key(silver["crm_prd_info"]), {"check_primary_key": F.count(F.lit(1))}),
        (silver["crm_prd_info"], {
            "check_cost": rows((cost < 0) | cost.isNull()),
            "check_validity_order": rows(F.col("prd_end_dt") < F.col("prd_start_dt")),
            "profile_product_line": values("prd_line"),
        }),
        (bronze["crm_prd_info"], {"check_name_spaces": rows(has_edge_spaces(F.col("prd_nm")))}),
        (bronze["crm_sales_details"], {
            "check_int_dates": rows(bad_int_date(raw_date)),
            "check_int_dates_fixed": rows(bad_int_date(raw_date, fix_lower_bound=True)),
        }),
        (silver["crm_sales_details"], {"check_order_dates": rows(ordered_late()), "check_sales_consistency": values_where(inconsistent_amounts(), *AMOUNTS)}),
        (bronze["erp_cust_az12"], {"check_birthdates": values_where(implausible_birthdate(as_of), "bdate")}),
        (bronze["erp_px_cat_g1v2"], {"check_category_spaces": rows(stray_category_spaces()), "profile_maintenance": values("maintenance")}),
        (bronze["crm_cust_info"], {"profile_marital_status": values("cst_marital_status")}),
        (silver["erp_cust_az12"], {"profile_gender": values("gen")}),
        (silver["erp_px_cat_g1v2"], {"profile_categories": F.count(F.lit(1))}),
        (silver["erp_loc_a101"], {"profile_country": values("cntry")}),
    ]
    tables = [df.agg(*[count.alias(name) for name, count in of.items()]).unpivot([], list(of), "check_name", "row_count") for df, of in counts]
    kind = F.substring_index("check_name", "_", 1).alias("kind")
    return reduce(DataFrame.unionByName, tables).select("check_name", kind, "row_count")


def column_profile(df: DataFrame) -> DataFrame:
    """Position, type, NULL count and distinct non-NULL values of every column of ``df``.

    The table is turned into (column, value-as-text) pairs in one pass and
    counted with two aggregations, each partially aggregated before its
    shuffle, instead of one distinct aggregate per column.  Text forms keep
    values distinct exactly for the string, number and date columns profiled.
    """
    spark = df.sparkSession
    fields: list[StructField] = list(df.schema.fields)
    cells = F.array(
        *[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("value"))
            for f in fields
        ]
    )
    pairs = df.select(F.inline(cells))
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_column = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    meta = spark.createDataFrame(
        [(f.name, i + 1, f.dataType.simpleString().lower()) for i, f in enumerate(fields)],
        "column_name string, ordinal_position int, data_type string",
    )
    return (
        meta.join(per_column, "column_name", "left")
        .select(
            "column_name",
            "ordinal_position",
            "data_type",
            F.coalesce("null_count", F.lit(0)).cast("bigint").alias("null_count"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        )
        .orderBy("ordinal_position")
    )
