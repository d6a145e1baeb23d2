"""Silver tables: each bronze feed cleaned into the table of the same name.

Only the customer table changes the row count (one row per customer id);
every other table keeps one output row per bronze row, repeats included.
Every row carries ``dwh_create_date``, the load time of the run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import decode, trim_spaces
from starlayer.operators import cleanse as C

CUSTOMER_TIE_BREAKERS = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def _stamp(load_ts: datetime):
    return F.lit(load_ts).cast("timestamp_ntz").alias("dwh_create_date")


def clean_customer_columns(df: DataFrame, load_ts: datetime) -> DataFrame:
    """Trim names and decode codes of already deduplicated customer rows."""
    return df.select(
        F.col("cst_id").cast("bigint"),
        "cst_key",
        trim_spaces(F.col("cst_firstname")).alias("cst_firstname"),
        trim_spaces(F.col("cst_lastname")).alias("cst_lastname"),
        decode(F.col("cst_marital_status"), C.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode(F.col("cst_gndr"), C.CRM_GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        _stamp(load_ts),
    )


def silver_customers(crm_cust_info: DataFrame, load_ts: datetime) -> DataFrame:
    """One clean row per customer id: the newest revision, names trimmed, codes decoded."""
    latest = C.keep_latest(
        C.drop_null_keys(crm_cust_info, "cst_id"), "cst_id", "cst_create_date", CUSTOMER_TIE_BREAKERS
    )
    return clean_customer_columns(latest, load_ts)


def silver_products(crm_prd_info: DataFrame, load_ts: datetime) -> DataFrame:
    """Every product version with split key, decoded line, defaulted cost and validity range."""
    raw_key = F.col("prd_key")
    cat_id, number = C.split_product_key(raw_key)
    versions = C.with_next_start(crm_prd_info, "prd_key", "prd_start_dt", "prd_id")
    return versions.select(
        F.col("prd_id").cast("bigint"),
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        C.default_cost(F.col("prd_cost")).cast("int").alias("prd_cost"),
        decode(F.col("prd_line"), C.PRODUCT_LINE_CODES).alias("prd_line"),
        C.truncate_to_date(F.col("prd_start_dt")).alias("prd_start_dt"),
        C.validity_end(F.col("_next_start")).alias("prd_end_dt"),
        _stamp(load_ts),
    )


def clean_sales_columns(df: DataFrame, dwh_create_date) -> DataFrame:
    """Typed dates and repaired amounts; ``dwh_create_date`` is a column expression."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    return df.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint"),
        C.int_dates(F.col("sls_order_dt")).alias("sls_order_dt"),
        C.int_dates(F.col("sls_ship_dt")).alias("sls_ship_dt"),
        C.int_dates(F.col("sls_due_dt")).alias("sls_due_dt"),
        C.repair_sales(s, q, p).cast("int").alias("sls_sales"),
        q.cast("int").alias("sls_quantity"),
        C.repair_price(s, q, p).cast("int").alias("sls_price"),
        dwh_create_date.cast("timestamp_ntz").alias("dwh_create_date"),
    )


def silver_sales(crm_sales_details: DataFrame, load_ts: datetime) -> DataFrame:
    """Sales lines with real dates and repaired amounts, one row per bronze line."""
    return clean_sales_columns(crm_sales_details, F.lit(load_ts))


def silver_demographics(erp_cust_az12: DataFrame, as_of: date, load_ts: datetime) -> DataFrame:
    """Joinable customer numbers, future birthdates removed, genders decoded."""
    return erp_cust_az12.select(
        C.strip_prefix(F.col("cid"), "NAS").alias("cid"),
        C.null_after(F.col("bdate"), as_of).alias("bdate"),
        decode(F.col("gen"), C.ERP_GENDER_CODES).alias("gen"),
        _stamp(load_ts),
    )


def silver_locations(erp_loc_a101: DataFrame, load_ts: datetime) -> DataFrame:
    """Joinable customer numbers and normalised country names."""
    return erp_loc_a101.select(
        C.remove_separators(F.col("cid")).alias("cid"),
        C.normalize_country(F.col("cntry")).alias("cntry"),
        _stamp(load_ts),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, load_ts: datetime) -> DataFrame:
    """The category lookup, unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", _stamp(load_ts))


def silver_table(name: str, bronze: DataFrame, as_of: date, load_ts: datetime) -> DataFrame:
    """The silver table built from the bronze rows of feed ``name``."""
    if name == "crm_cust_info":
        return silver_customers(bronze, load_ts)
    if name == "crm_prd_info":
        return silver_products(bronze, load_ts)
    if name == "crm_sales_details":
        return silver_sales(bronze, load_ts)
    if name == "erp_cust_az12":
        return silver_demographics(bronze, as_of, load_ts)
    if name == "erp_loc_a101":
        return silver_locations(bronze, load_ts)
    if name == "erp_px_cat_g1v2":
        return silver_categories(bronze, load_ts)
    raise KeyError(name)


class SilverLayer(Mapping):
    """The silver tables of the given bronze feeds, keyed by feed name; each is built on first use."""

    def __init__(self, bronze: Mapping[str, DataFrame], as_of: date, load_ts: datetime):
        self._bronze, self._as_of, self._load_ts = bronze, as_of, load_ts
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = silver_table(name, self._bronze[name], self._as_of, self._load_ts)
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._bronze)

    def __len__(self) -> int:
        return len(self._bronze)
