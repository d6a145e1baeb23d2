"""Where the tables of a warehouse are stored."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableEntry:
    """A stored table; ``path`` lists its parts, one folder per run that added rows, separated by commas."""

    layer: str
    table_name: str
    table_type: str
    path: str
    row_count: int

    @property
    def paths(self) -> list[str]:
        return self.path.split(",")

    @property
    def last_part(self) -> "TableEntry":
        """The rows that were added last, as a table of their own (its row count is unknown: 0)."""
        return TableEntry(self.layer, self.table_name, self.table_type, self.paths[-1], 0)

    def with_part(self, part: "TableEntry") -> "TableEntry":
        """This table and one more part."""
        return TableEntry(self.layer, self.table_name, self.table_type, f"{self.path},{part.path}", self.row_count + part.row_count)


def read_entry(spark: SparkSession, entry: TableEntry) -> DataFrame:
    return spark.read.parquet(*entry.paths)
