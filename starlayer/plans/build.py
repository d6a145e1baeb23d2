"""Build the warehouse layers from raw feeds, in memory, as one lineage.

``WarehouseBuild`` reads the six feeds, keeps the bronze rows, cleans them
into silver and, on first use, builds the gold star schema.  Queries run on
top of it, so each query's work grows with the feeds it reads.  Silver and
gold tables are built on first use, because numbering rows writes them once.
``PublishedWarehouse`` offers the stored layers of a warehouse instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starlayer.operators.bronze import bronze_layer
from starlayer.operators.gold import Gold, StoredGold
from starlayer.operators.reports import report_customers
from starlayer.operators.silver import SilverLayer
from starlayer.sources.feeds import read_feeds
from starlayer.sources.entries import read_entry
from starlayer.sources.warehouse import Warehouse


def resolve_as_of(as_of: date | None) -> date:
    """The as-of date of a run: the given date, or today."""
    return as_of or date.today()


def load_timestamp() -> datetime:
    """One load timestamp for a whole run (local wall-clock time, no zone)."""
    return datetime.now().replace(microsecond=0)


class WarehouseBuild:
    """Bronze, silver and gold of one set of feeds, with one as-of date and load time."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: dict[str, DataFrame],
        as_of: date | None = None,
        load_ts: datetime | None = None,
    ):
        self.spark = spark
        self.feeds = feeds
        self.as_of = resolve_as_of(as_of)
        self.load_ts = load_ts or load_timestamp()

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        feeds_dir: str,
        as_of: date | None = None,
        load_ts: datetime | None = None,
    ) -> "WarehouseBuild":
        return cls(spark, read_feeds(spark, feeds_dir), as_of, load_ts)

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return bronze_layer(self.feeds)

    @cached_property
    def silver(self) -> Mapping[str, DataFrame]:
        return SilverLayer(self.bronze, self.as_of, self.load_ts)

    @cached_property
    def gold(self) -> Gold:
        return Gold(self.silver)

    @property
    def report_customers(self) -> DataFrame:
        return report_customers(self.gold.fact_sales, self.gold.dim_customers, self.as_of)


class PublishedWarehouse:
    """The stored layers of a warehouse, all from the snapshot that is newest at the start."""

    def __init__(self, wh: Warehouse, as_of: date | None = None):
        self.as_of = resolve_as_of(as_of)
        self._entries = wh.snapshot()
        self._spark = wh.spark

    def _layer(self, layer: str) -> dict[str, DataFrame]:
        return {e.table_name: read_entry(self._spark, e) for e in self._entries if e.layer == layer}

    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return self._layer("bronze")

    @cached_property
    def silver(self) -> dict[str, DataFrame]:
        return self._layer("silver")

    @cached_property
    def gold(self) -> StoredGold:
        return StoredGold(self._layer("gold"))

    @property
    def report_customers(self) -> DataFrame:
        return report_customers(self.gold.fact_sales, self.gold.dim_customers, self.as_of)
