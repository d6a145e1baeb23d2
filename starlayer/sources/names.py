"""Lasting names of the gold relations: ``gold.dim_customers``, ``gold.fact_sales`` and so on.

Names live in the session catalog, so any session that shares it can open
them.  For every relation the catalog holds a table of all stored runs and a
view of the runs that are current.  All views look up the current runs in one
more view, the publication.  Replacing that single view switches all relations
at once: a query sees the relations of one publication, never a mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.sources.entries import TableEntry, read_entry

GOLD_NAMES = "gold"
PUBLICATION = "publication"
_RUNS = "_runs"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_names(spark: SparkSession, root: str, number: int, entries: list[TableEntry], schema: str = GOLD_NAMES) -> None:
    """Switch the names in ``schema`` to ``entries``, which form publication ``number`` of the warehouse at ``root``.

    Relations that the publication lacks lose their name.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION {_text(f'{root}/_names')}")
    known = {t.name for t in spark.catalog.listTables(schema)}
    current = {}
    for e in entries:
        runs = f"`{schema}`.`{e.table_name}{_RUNS}`"
        if f"{e.table_name}{_RUNS}" not in known:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_entry(spark, e).schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {runs} ({columns}, run string) USING parquet PARTITIONED BY (run) LOCATION {_text(f'{root}/_names/{e.table_name}')}")
        current[e.table_name] = [path.rsplit("/run=", 1)[1] for path in e.paths]
        parts = " ".join(f"PARTITION (run={_text(run)}) LOCATION {_text(path)}" for run, path in zip(current[e.table_name], e.paths))
        spark.sql(f"ALTER TABLE {runs} ADD IF NOT EXISTS {parts}")
    views = {name[: -len(_RUNS)] for name in known if name.endswith(_RUNS)} & known
    for name in views - current.keys():
        spark.sql(f"DROP VIEW IF EXISTS `{schema}`.`{name}`")
    runs_by_name = ", ".join(f"{_text(name)}, array({', '.join(map(_text, runs))})" for name, runs in current.items())
    spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{PUBLICATION}` AS SELECT {number} AS number, {_text(root)} AS warehouse, map({runs_by_name}) AS runs")
    for name in current.keys() - views:
        columns = ", ".join(f"`{c}`" for c in spark.table(f"`{schema}`.`{name}{_RUNS}`").columns if c != "run")
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{schema}`.`{name}` AS SELECT {columns} FROM `{schema}`.`{name}{_RUNS}` "
            f"WHERE array_contains((SELECT runs[{_text(name)}] FROM `{schema}`.`{PUBLICATION}`), run)"
        )


def named_relations(spark: SparkSession, schema: str = GOLD_NAMES) -> dict[str, DataFrame]:
    """All relations of the current publication, for several queries that must agree.

    The publication is looked up once; another one that follows changes nothing here.
    """
    runs = spark.table(f"`{schema}`.`{PUBLICATION}`").first()["runs"]
    return {name: spark.table(f"`{schema}`.`{name}{_RUNS}`").where(F.col("run").isin(parts)).drop("run") for name, parts in runs.items()}
