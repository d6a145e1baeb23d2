"""The command line runs jobs and queries against a feed folder and a warehouse."""

from datetime import date

from starlayer.__main__ import main
from starlayer.plans import queries as Q
from starlayer.sources.warehouse import Warehouse


def test_query_command_writes_its_result(spark, data_dir, scratch):
    feeds = str(data_dir / "sf0.001")
    out = f"{scratch}/total_sales"
    main(["query", "total_sales", "--feeds", feeds, "--output", out])
    assert spark.read.parquet(out).first()[0] == Q.total_sales(spark, feeds).first()[0]


def test_refresh_then_inventory_and_quality(spark, data_dir, scratch, capsys):
    feeds = str(data_dir / "sf0.001")
    main(["refresh", "--feeds", feeds, "--warehouse", scratch, "--as-of", "2026-01-01"])
    assert len([e for e in Warehouse(spark, scratch).snapshot() if e.layer == "gold"]) == 4
    main(["inventory", "--warehouse", scratch])
    main(["quality", "--warehouse", scratch, "--as-of", str(date(2026, 1, 1))])
    printed = capsys.readouterr().out
    assert "fact_sales" in printed and "check_primary_key" in printed
