"""Hand-built edge cases for the cleansing rules and column helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starlayer.functions import month_diff, percent_text, year_diff
from starlayer.operators import cleanse as C
from starlayer.operators import silver as S

LOAD_TS = datetime(2026, 1, 1, 12, 0, 0)

SALES_DDL = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)


def _sales(spark, rows):
    full = [("SO1", "P", 1, 20200101, 20200102, 20200103, s, q, p) for s, q, p in rows]
    return S.silver_sales(spark.createDataFrame(full, SALES_DDL), LOAD_TS)


@pytest.mark.parametrize(
    "raw, clean",
    [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((0, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((20, 2, -10), (20, 10)),
        ((25, 2, -10), (20, 12)),
        ((21, 2, None), (21, 10)),
        ((20, 2, 0), (0, 10)),
        ((-21, 2, None), (None, -10)),
        ((20, 0, None), (20, None)),
        ((None, 2, None), (None, None)),
    ],
)
def test_sales_and_price_repairs_read_raw_values(spark, raw, clean):
    row = _sales(spark, [raw]).select("sls_sales", "sls_price").first()
    assert (row.sls_sales, row.sls_price) == clean


def test_int_dates(spark):
    df = spark.createDataFrame([(20200229,), (0,), (5489,), (None,), (201901011,), (-1234567,)], "d int")
    got = [r[0] for r in df.select(C.int_dates(F.col("d"), strict=False)).collect()]
    assert got == [date(2020, 2, 29), None, None, None, None, None]


def test_impossible_date_fails_strict_parse(spark):
    df = spark.createDataFrame([(20210229,)], "d int")
    with pytest.raises(Exception):
        df.select(C.int_dates(F.col("d"))).collect()
    assert df.select(C.int_dates(F.col("d"), strict=False)).first()[0] is None


def test_keep_latest_prefers_dates_then_smallest_raw_values(spark):
    rows = [
        (1, "K1", "b", date(2020, 1, 1)),
        (1, "K1", "a", date(2020, 2, 1)),
        (1, "K1", "c", None),
        (2, "K2", "z", None),
        (2, "K2", None, None),
        (3, None, "x", date(2021, 5, 5)),
        (3, "K3", "x", date(2021, 5, 5)),
    ]
    df = spark.createDataFrame(rows, "id int, k string, name string, d date")
    got = {r.id: (r.k, r.name, r.d) for r in C.keep_latest(df, "id", "d", ["k", "name"]).collect()}
    assert got == {
        1: ("K1", "a", date(2020, 2, 1)),
        2: ("K2", None, None),
        3: (None, "x", date(2021, 5, 5)),
    }


def test_silver_customers_trims_only_spaces_and_decodes(spark):
    rows = [
        (5, "CR5", "  Ann\t", " Lee ", " s", " f ", date(2020, 1, 1)),
        (6, "CR6", None, None, "Single", "Female", None),
        (None, "CRX", "x", "y", "S", "F", date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows,
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    got = {r.cst_id: r for r in S.silver_customers(df, LOAD_TS).collect()}
    assert set(got) == {5, 6}
    assert (got[5].cst_firstname, got[5].cst_lastname) == ("Ann\t", "Lee")
    assert (got[5].cst_marital_status, got[5].cst_gndr) == ("Single", "Female")
    assert (got[6].cst_marital_status, got[6].cst_gndr) == ("n/a", "n/a")
    assert got[5].dwh_create_date == LOAD_TS


def test_erp_gender_accepts_words_crm_gender_does_not(spark):
    df = spark.createDataFrame([(" female ",), ("M",), ("x",), (None,)], "g string")
    crm = [r[0] for r in df.select(C.decode(F.col("g"), C.CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(C.decode(F.col("g"), C.ERP_GENDER_CODES)).collect()]
    assert crm == ["n/a", "Male", "n/a", "n/a"]
    assert erp == ["Female", "Male", "n/a", "n/a"]


def test_product_key_split_and_validity_end(spark):
    rows = [
        (1, "AB-CD-XY-123", "n", 5, "M ", datetime(2019, 7, 1, 10, 30), None),
        (2, "AB-CD-XY-123", "n", None, "r", datetime(2020, 3, 1), None),
        (3, "AB-CD", "m", -1, None, None, None),
        (4, "QQ-RR-Z", "m", 1, "T", datetime(2021, 1, 1), None),
        (4, "QQ-RR-Z", "m", 1, "T", datetime(2021, 1, 1), None),
    ]
    df = spark.createDataFrame(
        rows,
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    got = sorted(S.silver_products(df, LOAD_TS).collect(), key=lambda r: (r.prd_id, str(r.prd_end_dt)))
    assert [(r.cat_id, r.prd_key) for r in got[:3]] == [("AB_CD", "XY-123"), ("AB_CD", "XY-123"), ("AB_CD", "")]
    assert got[0].prd_end_dt == date(2020, 2, 29) and got[1].prd_end_dt is None
    assert (got[0].prd_line, got[1].prd_line, got[2].prd_line) == ("Mountain", "Road", "n/a")
    assert (got[1].prd_cost, got[2].prd_cost) == (0, -1)
    # two versions with the same start: one ends the day before it starts
    assert sorted(str(r.prd_end_dt) for r in got[3:]) == ["2020-12-31", "None"]


def test_prefix_and_country_rules(spark):
    df = spark.createDataFrame([("NASCU1",), ("CUNAS1",), ("NASNAS1",), ("nasX",)], "c string")
    assert [r[0] for r in df.select(C.strip_prefix(F.col("c"), "NAS")).collect()] == ["CU1", "CUNAS1", "NAS1", "X"]
    df = spark.createDataFrame([(" DE ",), ("USA",), ("us",), (" ",), (None,), (" Peru ",), ("FR",)], "c string")
    got = [r[0] for r in df.select(C.normalize_country(F.col("c"))).collect()]
    assert got == ["Germany", "United States", "United States", "n/a", "n/a", "Peru", "FR"]


def test_boundary_counting_differences(spark):
    df = spark.createDataFrame([(date(2020, 12, 31), date(2021, 1, 1)), (date(2020, 1, 31), date(2021, 1, 1))], "a date, b date")
    got = df.select(year_diff(F.col("a"), F.col("b")), month_diff(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in got] == [(1, 1), (1, 12)]


def test_percent_text(spark):
    df = spark.createDataFrame([(100 / 3,), (200 / 3,), (100.0,), (12.5,), (None,)], "x double")
    got = [r[0] for r in df.select(percent_text(F.col("x"))).collect()]
    assert got == ["33.33%", "66.67%", "100%", "12.5%", "%"]
