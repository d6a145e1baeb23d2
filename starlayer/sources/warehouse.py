"""Versioned Parquet store for the bronze, silver and gold layers.

Every run writes its tables under its own run id and never touches another
run's files.  A run becomes visible only through a commit record: a small
file that lists, for every layer and table, the path readers must use and
its row count.  Readers take the newest commit, so they see either the
previous complete warehouse or the new one, never a mix, and a stopped run
leaves the last complete warehouse readable.  Commits are numbered when they
are made; a record is created whole and only if its number is free, so two
writers that start from the same commit can't both follow it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.entries import TableEntry, read_entry
from starlayer.sources.files import SharedFiles
from starlayer.sources.names import publish_names

LAYERS = ("bronze", "silver", "gold", "quarantine")
# Layers that hold the warehouse proper; quarantined rows sit beside them.
WAREHOUSE_LAYERS = ("bronze", "silver", "gold")
_STAMP_FORMAT = "%Y%m%dT%H%M%S"


def new_run_id() -> str:
    """Time-ordered, unique run id; it starts with the run's start time (local wall clock)."""
    stamp = datetime.now().strftime(_STAMP_FORMAT)
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def run_started(run_id: str) -> datetime:
    """Start time encoded in a run id: the load timestamp of every row the run writes."""
    return datetime.strptime(run_id.split("-", 1)[0], _STAMP_FORMAT)


class Warehouse:
    """A warehouse rooted at ``root``, a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = SharedFiles(spark)

    # -- paths -------------------------------------------------------------
    def table_path(self, run_id: str, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}/run={run_id}"

    def _commit_path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:012d}.json"

    # -- writing -----------------------------------------------------------
    def write_table(self, run_id: str, layer: str, name: str, df: DataFrame, table_type: str = "BASE TABLE") -> TableEntry:
        """Write one table of a run.

        The path belongs to this run alone; rewriting it after a stop
        replaces only this run's partial output.  The write commits with a
        ``_SUCCESS`` marker, which is how a resumed run knows the table is
        complete.
        """
        path = self.table_path(run_id, layer, name)
        df.write.mode("overwrite").parquet(path, compression="zstd")
        return TableEntry(layer, name, table_type, path, self.spark.read.parquet(path).count())

    def finished_table(self, run_id: str, layer: str, name: str, table_type: str = "BASE TABLE") -> TableEntry | None:
        """The table of ``run_id`` if it was written completely (its write committed), else None."""
        path = self.table_path(run_id, layer, name)
        if not self._files.exists(f"{path}/_SUCCESS"):
            return None
        return TableEntry(layer, name, table_type, path, self.spark.read.parquet(path).count())

    def commit_entries(self, run_id: str, entries: list[TableEntry], base: int | None = None, delivery: str | None = None) -> list[TableEntry]:
        """Publish exactly ``entries`` as the new snapshot.

        ``base`` is the number of the commit that ``entries`` build on; if
        another has followed it, nothing is published and the run must be
        repeated on the new snapshot.  ``delivery`` is remembered as taken in.
        """
        latest = self.latest_commit() if base is None else base
        snapshot = sorted(entries, key=lambda e: (_layer_rank(e.layer), e.layer, e.table_name))
        deliveries = self.deliveries(latest)
        if delivery:
            # Of a stream only the last batch can come again, so it stands for the earlier ones.
            stream = delivery.rpartition("@")[0]
            deliveries = [d for d in deliveries if not stream or d.rpartition("@")[0] != stream] + [delivery]
        record = {"run": run_id, "deliveries": deliveries, "tables": [asdict(e) for e in snapshot]}
        try:
            self._files.create(self._commit_path(latest + 1), json.dumps(record))
        except FileExistsError:
            raise RuntimeError(f"commit {latest + 1} was made after commit {latest}, on which run {run_id} builds; repeat the run") from None
        self.restore_names()
        return snapshot

    def restore_names(self) -> None:
        """Let the gold names of the session catalog mean the newest commit of this warehouse."""
        number = self.latest_commit()
        gold = [e for e in self.snapshot(number) if e.layer == "gold"]
        if gold:
            publish_names(self.spark, self.root, number, gold)

    def commit(self, run_id: str, entries: list[TableEntry]) -> list[TableEntry]:
        """Publish ``entries``; layers they do not mention keep their current tables.

        Stored customer revisions belong to the bronze and silver tables they
        were merged into, and customer totals to the gold relations; they go
        when these are replaced.
        """
        replaced = {e.layer for e in entries}
        if replaced & {"bronze", "silver"}:
            replaced.add("customer_revisions")
        if "gold" in replaced:
            replaced.add("customer_totals")
        keep = [e for e in self.snapshot() if e.layer not in replaced]
        return self.commit_entries(run_id, keep + list(entries))

    # -- reading -----------------------------------------------------------
    def latest_commit(self) -> int:
        """Number of the newest commit, 0 for a new warehouse."""
        records = [n for n in self._files.names(f"{self.root}/_commits") if n.endswith(".json")]
        return int(max(records).split(".")[0]) if records else 0

    def _record(self, number: int) -> dict:
        return json.loads(self._files.read(self._commit_path(number))) if number else {"deliveries": [], "tables": []}

    def deliveries(self, number: int | None = None) -> list[str]:
        """Deliveries that the newest commit, or commit ``number``, has taken in."""
        return self._record(self.latest_commit() if number is None else number)["deliveries"]

    def snapshot(self, number: int | None = None) -> list[TableEntry]:
        """Entries of the newest commit, or of commit ``number`` (an empty list for a new warehouse)."""
        return [TableEntry(**t) for t in self._record(self.latest_commit() if number is None else number)["tables"]]

    def entry(self, layer: str, name: str) -> TableEntry:
        for e in self.snapshot():
            if e.layer == layer and e.table_name == name:
                return e
        raise KeyError(f"{layer}.{name} has not been published in {self.root}")

    def read(self, layer: str, name: str) -> DataFrame:
        return read_entry(self.spark, self.entry(layer, name))

    def layer(self, layer: str, number: int | None = None) -> dict[str, DataFrame]:
        """The tables of ``layer`` in the newest commit, or in commit ``number``."""
        return {e.table_name: read_entry(self.spark, e) for e in self.snapshot(number) if e.layer == layer}


def _layer_rank(layer: str) -> int:
    return LAYERS.index(layer) if layer in LAYERS else len(LAYERS)
