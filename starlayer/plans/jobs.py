"""Warehouse jobs that write: bronze, silver and gold loads, the full refresh,
later deliveries, incremental sales appends and customer upserts.

Every job writes into a ``Warehouse`` (a folder all executors reach).  Tables
of a run are written under the run's own id and published together by one
commit, so readers see the previous complete warehouse until the new one is
whole.  Passing the ``run_id`` of a stopped refresh resumes it: tables it
finished are reused, the rest are written, nothing is doubled.

When ``warehouse_root`` is omitted, a fresh warehouse is created under the
session's checkpoint folder (``spark.checkpoint.dir``), which a cluster
points at shared storage.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.bronze import accepted_rows, bronze_rejects
from starlayer.operators.gold import dim_customers, dim_products, fact_sales
from starlayer.operators.products import report_products
from starlayer.operators.summary import agg_sales
from starlayer.operators.merge import RAW_CUSTOMER_COLUMNS, customers_from_revisions, merge_customer_revisions
from starlayer.operators.reports import customer_totals, report_from_totals, updated_totals
from starlayer.operators.silver import SilverLayer, clean_sales_columns, silver_table
from starlayer.operators.keys import ensure_checkpoint_dir
from starlayer.plans.build import resolve_as_of
from starlayer.sources.feeds import FEED_NAMES, read_feed, read_feeds
from starlayer.sources.entries import TableEntry, read_entry
from starlayer.sources.warehouse import WAREHOUSE_LAYERS, Warehouse, new_run_id, run_started

# The gold relations, and those that each of them is built from.
GOLD_SOURCES = {
    "dim_customers": (),
    "dim_products": (),
    "fact_sales": ("dim_products", "dim_customers"),
    "report_customers": ("fact_sales", "dim_customers"),
    "report_products": ("fact_sales", "dim_products"),
    "agg_sales": ("fact_sales", "dim_products", "dim_customers"),
}
GOLD_RELATIONS = ("dim_customers", "dim_products", "fact_sales", "report_customers")
REJECTS_TABLE = "bronze_rejects"
REVISIONS = ("customer_revisions", "crm_cust_info")
TOTALS = ("customer_totals", "report_customers")  # what the stored report sums per customer


def open_warehouse(spark: SparkSession, warehouse_root: str | None = None) -> Warehouse:
    """The warehouse at ``warehouse_root``, or a new one under the checkpoint folder."""
    if warehouse_root is None:
        base = ensure_checkpoint_dir(spark).rstrip("/")
        warehouse_root = f"{base}/starlayer-warehouse-{new_run_id()}"
    return Warehouse(spark, warehouse_root)


class Run:
    """Tables of one run, reusing those a stopped attempt already finished."""

    def __init__(self, wh: Warehouse, run_id: str | None):
        self.wh = wh
        self.run_id = run_id or new_run_id()
        self.load_ts: datetime = run_started(self.run_id)
        self.resuming = run_id is not None
        self.entries: list[TableEntry] = []

    def write(self, layer: str, name: str, build, table_type: str = "BASE TABLE", part: str = "") -> TableEntry:
        """Write a table, or with ``part`` one more part of a table that this run has written."""
        run_id = f"{self.run_id}-{part}" if part else self.run_id
        entry = self.wh.finished_table(run_id, layer, name, table_type) if self.resuming else None
        if entry is None:
            entry = self.wh.write_table(run_id, layer, name, build(), table_type)
        written = [e for e in self.entries if (e.layer, e.table_name) == (layer, name)]
        self.entries = [e for e in self.entries if e not in written] + [written[0].with_part(entry) if written else entry]
        return entry

    def read(self, layer: str, name: str) -> DataFrame:
        for e in self.entries:
            if e.layer == layer and e.table_name == name:
                return read_entry(self.wh.spark, e)
        raise KeyError(f"{layer}.{name} not written in run {self.run_id}")

    def tables(self, layer: str) -> dict[str, DataFrame]:
        return {e.table_name: read_entry(self.wh.spark, e) for e in self.entries if e.layer == layer}


def _extended(table: TableEntry | None, part: TableEntry) -> TableEntry:
    return table.with_part(part) if table else part


def _quarantine(run: Run, current: dict, feeds: dict[str, DataFrame]) -> TableEntry:
    """Add the over-long values of newly delivered ``feeds`` to the reject table."""
    part = run.wh.write_table(run.run_id, "quarantine", REJECTS_TABLE, bronze_rejects(feeds))
    return _extended(current.get(("quarantine", REJECTS_TABLE)), part)


def begin_run(wh: Warehouse) -> Run:
    """A new run that writes into ``wh``."""
    return Run(wh, None)


# -- layer steps --------------------------------------------------------------------
def _bronze_step(run: Run, feeds: dict[str, DataFrame]) -> list[tuple[str, int, int, int]]:
    counts = []
    for name in FEED_NAMES:
        raw = feeds[name]
        loaded = run.write("bronze", name, lambda raw=raw: accepted_rows(raw))
        rows_read = raw.count()
        counts.append((name, rows_read, loaded.row_count, rows_read - loaded.row_count))
    run.write("quarantine", REJECTS_TABLE, lambda: bronze_rejects(feeds))
    return counts


def _silver_step(run: Run, bronze: dict[str, DataFrame], as_of: date) -> list[tuple[str, int, int]]:
    silver = SilverLayer(bronze, as_of, run.load_ts)
    counts = []
    for name in FEED_NAMES:
        out = run.write("silver", name, lambda name=name: silver[name])
        counts.append((name, bronze[name].count(), out.row_count))
    return counts


def _with_sources(names) -> set[str]:
    """``names`` and all relations that they are built from."""
    return {n for name in names for n in (name, *_with_sources(GOLD_SOURCES[name]))}


def _gold_step(run: Run, silver: Mapping[str, DataFrame], as_of: date, relations=GOLD_RELATIONS, late_lines: DataFrame | None = None) -> list[tuple[str, int]]:
    """Write ``relations`` and what they are built from, all keyed by the dimensions as stored by this run.

    Relations that the published gold layer holds are always part of it, as
    keys are numbered anew.  ``late_lines`` become a part of the fact of their own.
    """
    asked = set(relations) | {e.table_name for e in run.wh.snapshot() if e.layer == "gold" and e.table_name in GOLD_SOURCES}
    gold = lambda name: run.read("gold", name)
    builders = {
        "dim_customers": lambda: dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": lambda: fact_sales(silver["crm_sales_details"], gold("dim_products"), gold("dim_customers")),
        "report_customers": lambda: report_from_totals(run.read(*TOTALS), gold("dim_customers"), as_of),
        "report_products": lambda: report_products(gold("fact_sales"), gold("dim_products"), as_of),
        "agg_sales": lambda: agg_sales(gold("fact_sales"), gold("dim_products"), gold("dim_customers")),
    }
    needed = _with_sources(asked)
    for name, build in builders.items():
        if name == "report_customers" and name in needed:
            run.write(*TOTALS, lambda: customer_totals(gold("fact_sales")))
        if name in needed:
            run.write("gold", name, build, "VIEW")
        if name == "fact_sales" and late_lines is not None:
            run.write("gold", name, lambda: fact_sales(late_lines, gold("dim_products"), gold("dim_customers")), "VIEW", part="late")
    return [(e.table_name, e.row_count) for e in run.entries if e.layer == "gold" and e.table_name in relations]


def _require(wh: Warehouse, layer: str) -> dict[str, DataFrame]:
    tables = wh.layer(layer)
    if not tables:
        raise ValueError(f"the warehouse at {wh.root} has no published {layer} layer")
    return tables


# -- jobs -------------------------------------------------------------------------
def load_bronze_into(wh: Warehouse, feeds_dir: str, run_id: str | None = None) -> DataFrame:
    """Land the six feeds in bronze, quarantining rows with over-long text; publish bronze."""
    run = Run(wh, run_id)
    counts = _bronze_step(run, read_feeds(wh.spark, feeds_dir))
    wh.commit(run.run_id, run.entries)
    return wh.spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint"
    )


def load_silver_from(wh: Warehouse, as_of: date | None = None, run_id: str | None = None) -> DataFrame:
    """Rebuild the six silver tables from the published bronze layer; publish them together."""
    run = Run(wh, run_id)
    counts = _silver_step(run, _require(wh, "bronze"), resolve_as_of(as_of))
    wh.commit(run.run_id, run.entries)
    return wh.spark.createDataFrame(counts, "table_name string, rows_in bigint, rows_out bigint")


def publish_gold_from(wh: Warehouse, as_of: date | None = None, run_id: str | None = None) -> DataFrame:
    """Build the star schema and customer report from published silver; switch all four in together."""
    run = Run(wh, run_id)
    counts = _gold_step(run, _require(wh, "silver"), resolve_as_of(as_of))
    wh.commit(run.run_id, run.entries)
    return wh.spark.createDataFrame(counts, "relation_name string, row_count bigint")


def refresh(wh: Warehouse, feeds_dir: str, as_of: date | None = None, run_id: str | None = None) -> DataFrame:
    """Raw feeds to bronze, silver and gold under one run id, published by a single commit."""
    as_of = resolve_as_of(as_of)
    run = Run(wh, run_id)
    _bronze_step(run, read_feeds(wh.spark, feeds_dir))
    _silver_step(run, run.tables("bronze"), as_of)
    _gold_step(run, run.tables("silver"), as_of)
    snapshot = wh.commit(run.run_id, run.entries)
    rows = [(e.layer, e.table_name, e.row_count) for e in snapshot if e.layer in WAREHOUSE_LAYERS]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def publish_table(wh: Warehouse, layer: str, name: str, table: DataFrame) -> DataFrame:
    """Store one bronze, silver or quarantine table, publish it beside all others, and return the stored rows."""
    base, run_id = wh.latest_commit(), new_run_id()
    entry = wh.write_table(run_id, layer, name, table)
    replaced = {(layer, name)}
    if replaced == {("silver", "crm_cust_info")}:
        replaced.add(REVISIONS)  # they belong to the customers they were merged into
    wh.commit_entries(run_id, [e for e in wh.snapshot(base) if (e.layer, e.table_name) not in replaced] + [entry], base)
    return read_entry(wh.spark, entry)


def publish_relation(wh: Warehouse, name: str, silver: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Store the gold relation ``name`` with all it is built from, and return the stored rows.

    Relations share keys, which are numbered anew, so those that the warehouse
    has published before are replaced in the same commit.
    """
    run = Run(wh, None)
    _gold_step(run, silver, as_of, (name,))
    wh.commit(run.run_id, run.entries)
    return run.read("gold", name)


def inventory(wh: Warehouse) -> DataFrame:
    """Every published table and view with its row count, counted from the stored data."""
    parts = [
        read_entry(wh.spark, e)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit(e.layer).alias("table_schema"),
            F.lit(e.table_name).alias("table_name"),
            F.lit(e.table_type).alias("table_type"),
            "row_count",
        )
        for e in wh.snapshot()
        if e.layer in WAREHOUSE_LAYERS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _published(wh: Warehouse) -> tuple[int, dict[tuple[str, str], TableEntry]]:
    """Number and tables of the newest commit, which must hold all three layers."""
    base = wh.latest_commit()
    current = {(e.layer, e.table_name): e for e in wh.snapshot(base)}
    for layer in WAREHOUSE_LAYERS:
        if not any(k[0] == layer for k in current):
            raise ValueError(f"the warehouse at {wh.root} has no published {layer} layer")
    return base, current


def _relation_counts(wh: Warehouse) -> DataFrame:
    counts = {e.table_name: e.row_count for e in wh.snapshot() if e.layer == "gold"}
    return wh.spark.createDataFrame([(n, counts[n]) for n in GOLD_RELATIONS], "relation_name string, row_count bigint")


def land_sales(run: Run, current: dict[tuple[str, str], TableEntry], lines: DataFrame) -> tuple[dict[tuple[str, str], TableEntry], TableEntry]:
    """Add raw sales ``lines`` to bronze, silver and quarantine as new parts; also returns the silver part.

    Earlier parts are left as they are.
    """
    bronze = run.write("bronze", "crm_sales_details", lambda: accepted_rows(lines))
    silver = run.write("silver", "crm_sales_details", lambda: clean_sales_columns(read_entry(run.wh.spark, bronze), F.lit(run.load_ts)))
    tables = {(e.layer, e.table_name): _extended(current.get((e.layer, e.table_name)), e) for e in (bronze, silver)}
    return tables | {("quarantine", REJECTS_TABLE): _quarantine(run, current, {"crm_sales_details": lines})}, silver


def append_sales(wh: Warehouse, new_lines: DataFrame, as_of: date | None = None, delivery: str | None = None) -> DataFrame:
    """Add newly arrived raw sales lines to the published warehouse without rebuilding it.

    The new lines pass the bronze rule, are cleaned as silver sales and keyed
    by the published dimensions; bronze, silver and fact each gain one new
    part, earlier parts are left as they are.  The customer report sums only
    customers with new lines anew; the other reports are recomputed.
    Dimensions are unchanged, so the surrogate keys of earlier lines stay
    valid.  A named ``delivery`` is taken in once.
    """
    run = Run(wh, None)
    base, current = _published(wh)
    if delivery and delivery in wh.deliveries(base):
        return _relation_counts(wh)
    tables, silver_part = land_sales(run, current, new_lines)
    gold = {n: read_entry(wh.spark, e) for (layer, n), e in current.items() if layer == "gold"}
    part = run.write("gold", "fact_sales", lambda: fact_sales(read_entry(wh.spark, silver_part), gold["dim_products"], gold["dim_customers"]), "VIEW")
    merged = current | tables | {("gold", "fact_sales"): current[("gold", "fact_sales")].with_part(part)}
    gold["fact_sales"] = read_entry(wh.spark, merged[("gold", "fact_sales")])
    as_of = resolve_as_of(as_of)
    if "report_customers" in gold:
        totals, lines = current.get(TOTALS), read_entry(wh.spark, part)
        merged[TOTALS] = run.write(*TOTALS, lambda: updated_totals(read_entry(wh.spark, totals), gold["fact_sales"], lines) if totals else customer_totals(gold["fact_sales"]))
    reports = {
        "report_customers": lambda: report_from_totals(run.read(*TOTALS), gold["dim_customers"], as_of),
        "report_products": lambda: report_products(gold["fact_sales"], gold["dim_products"], as_of),
        "agg_sales": lambda: agg_sales(gold["fact_sales"], gold["dim_products"], gold["dim_customers"]),
    }
    for name in reports.keys() & gold.keys():
        merged[("gold", name)] = run.write("gold", name, reports[name], "VIEW")
    wh.commit_entries(run.run_id, list(merged.values()), base, delivery)
    return _relation_counts(wh)


# Feeds whose deliveries add rows to what is stored.
GROWING_FEEDS = ("crm_cust_info", "crm_prd_info", "crm_sales_details")


def take_in(wh: Warehouse, feeds: Mapping[str, DataFrame], delivery: str | None = None, as_of: date | None = None) -> DataFrame:
    """Bring the published warehouse up to date with a later delivery of some ``GROWING_FEEDS``.

    Stored sales lines are neither read from the raw feed nor cleaned again.
    New customer revisions are merged into the stored winners; product
    versions, few beside the lines, are put in order again.  New members
    renumber the ordered, gapless keys, so the fact is keyed anew from silver,
    the delivered lines as a part of their own.  The result equals a full
    build over all deliveries.  A named ``delivery`` is taken in once.
    """
    unknown = set(feeds) - set(GROWING_FEEDS)
    if unknown:
        raise ValueError(f"{sorted(unknown)} replace what is stored; use refresh_dimensions")
    run, as_of = Run(wh, None), resolve_as_of(as_of)
    base, current = _published(wh)
    if delivery and delivery in wh.deliveries(base):
        return _relation_counts(wh)
    tables, late_lines = dict(current), None
    if "crm_sales_details" in feeds:
        landed, part = land_sales(run, tables, feeds["crm_sales_details"])
        tables |= landed
        late_lines = read_entry(wh.spark, part)
    others = {n: df for n, df in feeds.items() if n != "crm_sales_details"}
    for name, raw in others.items():
        landed = run.write("bronze", name, lambda: accepted_rows(raw))
        if name == "crm_cust_info":
            stored = current.get(REVISIONS) or current[("bronze", name)]
            tables[REVISIONS] = run.write(*REVISIONS, lambda: merge_customer_revisions(read_entry(wh.spark, stored), read_entry(wh.spark, landed)))
            build = lambda: customers_from_revisions(read_entry(wh.spark, tables[REVISIONS]), run.load_ts)
        else:
            build = lambda: silver_table(name, read_entry(wh.spark, current[("bronze", name)].with_part(landed)), as_of, run.load_ts)
        tables[("bronze", name)] = current[("bronze", name)].with_part(landed)
        tables[("silver", name)] = run.write("silver", name, build)
    if others:
        part = wh.write_table(f"{run.run_id}-others", "quarantine", REJECTS_TABLE, bronze_rejects(others))
        tables[("quarantine", REJECTS_TABLE)] = _extended(tables.get(("quarantine", REJECTS_TABLE)), part)
    silver = {n: read_entry(wh.spark, e) for (layer, n), e in tables.items() if layer == "silver"}
    silver["crm_sales_details"] = read_entry(wh.spark, current[("silver", "crm_sales_details")])
    _gold_step(run, silver, as_of, late_lines=late_lines)
    tables |= {(e.layer, e.table_name): e for e in run.entries if e.layer in ("gold", TOTALS[0])}
    wh.commit_entries(run.run_id, list(tables.values()), base, delivery)
    return _relation_counts(wh)


DIMENSION_FEEDS = ("crm_cust_info", "crm_prd_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")


def refresh_dimensions(wh: Warehouse, feeds_dir: str, as_of: date | None = None) -> DataFrame:
    """Take in changed customer and product feeds without touching the sales lines.

    The five customer and product feeds of ``feeds_dir`` replace their
    bronze and silver tables; both dimensions are rebuilt (their ordered,
    gapless keys renumber) and the fact is re-keyed from the stored silver
    sales, which are neither re-read from the raw feed nor cleaned again.
    The report follows the new fact.  All of it is published by one commit.
    """
    as_of = resolve_as_of(as_of)
    run, base = Run(wh, None), wh.latest_commit()
    current = {(e.layer, e.table_name): e for e in wh.snapshot(base)}
    if ("silver", "crm_sales_details") not in current:
        raise ValueError(f"the warehouse at {wh.root} has no published silver sales")
    feeds = {name: read_feed(wh.spark, feeds_dir, name) for name in DIMENSION_FEEDS}
    for name in DIMENSION_FEEDS:
        run.write("bronze", name, lambda raw=feeds[name]: accepted_rows(raw))
    silver_new = SilverLayer(run.tables("bronze"), as_of, run.load_ts)
    for name in DIMENSION_FEEDS:
        run.write("silver", name, lambda name=name: silver_new[name])
    silver = run.tables("silver")
    silver["crm_sales_details"] = read_entry(wh.spark, current[("silver", "crm_sales_details")])
    counts = _gold_step(run, silver, as_of)
    entries = [*run.entries, _quarantine(run, current, feeds)]
    replaced = {(e.layer, e.table_name) for e in entries} | {REVISIONS}
    wh.commit_entries(run.run_id, [e for k, e in current.items() if k not in replaced] + entries, base)
    return wh.spark.createDataFrame(counts, "relation_name string, row_count bigint")


def upsert_customer_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Merge one batch of raw customer revisions into the stored customer table.

    The winning raw revisions are stored beside the silver table derived from
    them.  On a warehouse without stored revisions, as after a refresh, the
    published bronze customers are what the batch is merged into.  The batch
    joins bronze too, so a later silver load keeps it.  Returns the silver
    customer table after the merge.
    """
    run, base = Run(wh, None), wh.latest_commit()
    current = {(e.layer, e.table_name): e for e in wh.snapshot(base)}
    bronze, silver = ("bronze", "crm_cust_info"), ("silver", "crm_cust_info")
    stored = current.get(REVISIONS) or current.get(bronze)
    stored_df = read_entry(wh.spark, stored) if stored else None
    winners = run.write(*REVISIONS, lambda: merge_customer_revisions(stored_df, accepted_rows(batch)))
    customers = run.write(*silver, lambda: customers_from_revisions(read_entry(wh.spark, winners), run.load_ts))
    landed = run.write(*bronze, lambda: accepted_rows(batch.select(*RAW_CUSTOMER_COLUMNS)))
    changed = {
        REVISIONS: winners, silver: customers, bronze: _extended(current.get(bronze), landed),
        ("quarantine", REJECTS_TABLE): _quarantine(run, current, {"crm_cust_info": batch.select(*RAW_CUSTOMER_COLUMNS)}),
    }
    wh.commit_entries(run.run_id, list((current | changed).values()), base)
    return read_entry(wh.spark, customers)


# -- (spark, feeds_dir) forms -------------------------------------------------------------
def load_bronze(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return load_bronze_into(open_warehouse(spark, warehouse_root), feeds_dir)


def load_silver(
    spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Silver load; bronze is landed first when the warehouse has none."""
    wh = open_warehouse(spark, warehouse_root)
    if not wh.layer("bronze"):
        load_bronze_into(wh, feeds_dir)
    return load_silver_from(wh, as_of)


def publish_gold(
    spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Gold publish; bronze and silver are loaded first when the warehouse has none."""
    wh = open_warehouse(spark, warehouse_root)
    if not wh.layer("silver"):
        if not wh.layer("bronze"):
            load_bronze_into(wh, feeds_dir)
        load_silver_from(wh, as_of)
    return publish_gold_from(wh, as_of)


def refresh_warehouse(
    spark: SparkSession,
    feeds_dir: str,
    as_of: date | None = None,
    warehouse_root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    return refresh(open_warehouse(spark, warehouse_root), feeds_dir, as_of, run_id)


def table_inventory(
    spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Inventory of the warehouse; a new warehouse is refreshed from ``feeds_dir`` first."""
    wh = open_warehouse(spark, warehouse_root)
    if not wh.snapshot():
        refresh(wh, feeds_dir, as_of)
    return inventory(wh)


def upsert_customers(spark: SparkSession, feeds_dir: str, warehouse_root: str | None = None, batches: int = 2) -> DataFrame:
    """Merge the customer feed of ``feeds_dir``, in ``batches`` parts, into the stored customer table."""
    wh = open_warehouse(spark, warehouse_root)
    feed = read_feed(spark, feeds_dir, "crm_cust_info")
    for i in range(batches):
        stored = upsert_customer_batch(wh, feed.where(F.pmod(F.hash(*feed.columns), F.lit(batches)) == i))
    return stored


def later_delivery(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    """The later deliveries in ``feeds_dir``: feeds named as the first ones, with ``_2`` behind the name."""
    return {name: read_feed(spark, feeds_dir, name, suffix="_2") for name in GROWING_FEEDS}


def incremental_gold_refresh(
    spark: SparkSession, feeds_dir: str, as_of: date | None = None, warehouse_root: str | None = None
) -> DataFrame:
    """Take the later delivery in ``feeds_dir`` into a published warehouse without rebuilding it.

    A new warehouse is first published from the first delivery there.  Returns
    the row count of each gold relation.
    """
    wh = open_warehouse(spark, warehouse_root)
    if not wh.snapshot():
        refresh(wh, feeds_dir, as_of)
    return take_in(wh, later_delivery(spark, feeds_dir), f"{feeds_dir}#2", as_of)
