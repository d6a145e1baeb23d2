"""Feed readers: Parquet or CSV, names in any case, declared types enforced."""

import pytest

from starlayer.sources.feeds import read_feed
from starlayer.sources.schemas import BRONZE_SCHEMAS


def _write_csv(path, header, rows):
    lines = [",".join(header)] + [",".join("" if v is None else str(v) for v in r) for r in rows]
    path.write_text("\r\n".join(lines), encoding="utf-8")


def test_csv_feed_keeps_spaces_and_reads_empty_as_null(spark, tmp_path):
    rows = [("CR-1", " DE "), ("CR-2", None), ("CR-3", "Australia "), ("CR-4", '"USA"')]
    # upper-case file name, CRLF line ends, no final newline
    _write_csv(tmp_path / "ERP_LOC_A101.csv", ["cid", "cntry"], rows)
    got = [tuple(r) for r in read_feed(spark, str(tmp_path), "erp_loc_a101").collect()]
    assert got == rows


def test_csv_feed_types_and_bad_values(spark, tmp_path):
    header = [f.name for f in BRONZE_SCHEMAS["erp_cust_az12"].fields]
    _write_csv(tmp_path / "erp_cust_az12.csv", header, [("NASCU1", "1980-02-29", "F")])
    row = read_feed(spark, str(tmp_path), "erp_cust_az12").first()
    assert str(row.bdate) == "1980-02-29"
    bad = tmp_path / "bad"
    bad.mkdir()
    _write_csv(bad / "erp_cust_az12.csv", header, [("NASCU1", "not a date", "F")])
    with pytest.raises(Exception):
        read_feed(spark, str(bad), "erp_cust_az12").collect()


def test_missing_feed_or_column_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, str(tmp_path), "crm_cust_info")
    spark.createDataFrame([("CR1",)], "cid string").write.parquet(str(tmp_path / "erp_loc_a101.parquet"))
    with pytest.raises(ValueError):
        read_feed(spark, str(tmp_path), "erp_loc_a101")


def test_parquet_feed_is_cast_to_declared_types(spark, tmp_path):
    spark.createDataFrame([(1, "CR1", "DE")], "cid int, extra string, cntry string").selectExpr(
        "cast(cid as string) as cid", "cntry"
    ).write.parquet(str(tmp_path / "erp_loc_a101.parquet"))
    df = read_feed(spark, str(tmp_path), "erp_loc_a101")
    assert df.schema == BRONZE_SCHEMAS["erp_loc_a101"]
