"""Command line: run warehouse jobs and queries.

    python -m starlayer refresh  --feeds DIR --warehouse DIR [--as-of YYYY-MM-DD] [--run-id ID]
    python -m starlayer bronze   --feeds DIR --warehouse DIR
    python -m starlayer silver   --warehouse DIR [--as-of ...]
    python -m starlayer gold     --warehouse DIR [--as-of ...]
    python -m starlayer append-sales --feeds DIR --warehouse DIR [--as-of ...]
    python -m starlayer refresh-dimensions --feeds DIR --warehouse DIR [--as-of ...]
    python -m starlayer inventory --warehouse DIR
    python -m starlayer quality  --warehouse DIR [--as-of ...]
    python -m starlayer query NAME --feeds DIR [--as-of ...] [--output DIR]

Each command prints its result table; ``query --output`` writes it as Parquet instead.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import date

from starlayer.operators.quality import quality_report
from starlayer.plans import jobs, queries
from starlayer.session import warehouse_session
from starlayer.sources.feeds import read_feed
from starlayer.sources.warehouse import Warehouse


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="starlayer", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("command", choices=[
            "refresh",
            "bronze",
            "silver",
            "gold",
            "append-sales",
            "refresh-dimensions",
            "inventory",
            "quality",
            "query",
        ],)
    p.add_argument("name", nargs="?", help="query name for the 'query' command")
    p.add_argument("--feeds", help="folder holding the raw feeds")
    p.add_argument("--warehouse", help="warehouse folder (shared storage on a cluster)")
    p.add_argument("--as-of", type=date.fromisoformat, default=None, help="reference date, default today")
    p.add_argument("--run-id", default=None, help="resume this stopped refresh run")
    p.add_argument("--output", default=None, help="write the query result here as Parquet")
    p.add_argument("--checkpoint-dir", default=None, help="used when spark.checkpoint.dir is unset")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = warehouse_session(checkpoint_dir=args.checkpoint_dir)
    wh = Warehouse(spark, args.warehouse) if args.warehouse else None
    if args.command == "refresh":
        result = jobs.refresh(wh, args.feeds, args.as_of, args.run_id)
    elif args.command == "bronze":
        result = jobs.load_bronze_into(wh, args.feeds)
    elif args.command == "silver":
        result = jobs.load_silver_from(wh, args.as_of)
    elif args.command == "gold":
        result = jobs.publish_gold_from(wh, args.as_of)
    elif args.command == "append-sales":
        result = jobs.append_sales(wh, read_feed(spark, args.feeds, "crm_sales_details"), args.as_of)
    elif args.command == "refresh-dimensions":
        result = jobs.refresh_dimensions(wh, args.feeds, args.as_of)
    elif args.command == "inventory":
        result = jobs.inventory(wh)
    elif args.command == "quality":
        result = quality_report(wh.layer("bronze"), wh.layer("silver"), args.as_of or date.today())
    else:
        fn = getattr(queries, args.name or "", None)
        if fn is None or args.name.startswith("_"):
            raise SystemExit(f"unknown query {args.name!r}")
        kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters else {}
        result = fn(spark, args.feeds, **kwargs)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
            return
    result.show(200, truncate=False)


if __name__ == "__main__":
    main()
