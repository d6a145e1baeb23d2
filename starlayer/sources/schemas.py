"""Declared schemas of the six raw feeds and of the tables built from them.

Every column is nullable: the source systems declare no constraints, so
keys are checked by queries, never assumed.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The column types the warehouse uses, by their SQL names.
_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` using the types above."""
    fields = []
    for column in columns.split(","):
        name, type_name = column.split()
        fields.append(StructField(name, _TYPES[type_name], nullable=True))
    return StructType(fields)

# The six feeds as the bronze layer declares them, in column order.
BRONZE_SCHEMAS: dict[str, StructType] = {
    "crm_cust_info": _schema(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": _schema(
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": _schema(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": _schema("cid string, bdate date, gen string"),
    "erp_loc_a101": _schema("cid string, cntry string"),
    "erp_px_cat_g1v2": _schema(
        "id string, cat string, subcat string, maintenance string"
    ),
}

# Longest text, in characters, that a bronze column accepts.
MAX_TEXT_LENGTH = 50
