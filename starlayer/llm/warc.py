"""A deterministic, sharded writer and a reader of WARC archives.

Records are put in order of their page id and dealt to shards by ranges of
ids.  Each task streams its shards to compressed files, one gzip member per
record, and starts a new file when the current one reaches a size.  Headers
and digests are made anew from the payloads, so the same pages give the same
files.  Pages with equal payloads are stored once; the others become revisit
records.

Files are written under temporary names that no other attempt uses.  A
manifest, written by Spark, lists only the files of attempts that succeeded;
a last step gives these their final names and can be repeated safely.
Readers open what the manifest lists.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import read_table, scratch_path, stored

SHARD_BYTES, MOST_SHARDS, FILE_BYTES = 32 << 20, 10_000, 256 << 20
REVISIT_FROM = 1000
WRITTEN_AT = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def _record(kind: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written_at: str, level: int) -> bytes:
    """One record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    sha1 = lambda data: base64.b32encode(hashlib.sha1(data, usedforsecurity=False).digest()).decode()
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": written_at,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]|<>\"{}^`\\") if url else None,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}", "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if kind == "revisit" else None,
        "WARC-Profile": PROFILE if kind == "revisit" else None,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class _Archive:
    """The file being written, under a temporary name."""

    def __init__(self, store: fs.FileSystem, root: str, name: str):
        self.name, self.temporary = name, f"_temporary/{name}.{uuid.uuid4().hex}"
        self.stream, self.digest, self.records, self.bytes = store.open_output_stream(f"{root}/{self.temporary}"), hashlib.sha256(), 0, 0

    def write(self, record: bytes) -> None:
        self.stream.write(record)
        self.digest.update(record)
        self.records, self.bytes = self.records + 1, self.bytes + len(record)

    def close(self) -> dict:
        self.stream.close()
        return {"name": self.name, "temporary": self.temporary, "records": self.records, "bytes": self.bytes, "sha256": self.digest.hexdigest()}


def find_revisits(digests: DataFrame, revisit_from: int = REVISIT_FROM) -> DataFrame:
    """``page_id, other_hash, refers_to`` of the pages whose payload, of at least ``revisit_from`` bytes, a larger page id has too."""
    payload = ["sha1", "size", "other_hash"]
    large = digests.where((F.col("size") >= revisit_from) & F.col("page_id").isNotNull())
    groups = large.groupBy(*payload).agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return large.join(groups, payload).where("page_id < refers_to").select("page_id", "other_hash", "refers_to")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, shard_bytes: int = SHARD_BYTES, written_at: str = WRITTEN_AT, level: int = 4) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the manifest.

    A null page counts as empty.  ``folder`` must be new or empty and within
    reach of every executor.  Rows given twice give two records, and pages
    that share an id keep a payload each.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("other_hash", F.xxhash64("html"))
    digests = stored(rows.select("page_id", F.sha1("html").alias("sha1"), F.octet_length("html").cast("long").alias("size"), "other_hash"), "page-digests")
    count, total = digests.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    shards = int(min(MOST_SHARDS, max(1, total // shard_bytes)))
    # Ids chosen by their hash, some hundred for each shard, give the same ranges on every run.
    some = digests.where(F.pmod(F.xxhash64("page_id"), F.lit(max(1, count // (200 * shards)))) == 0).select("page_id")
    ids = np.sort(some.dropna().toPandas()["page_id"].to_numpy(np.int64))
    bounds = ids[np.arange(1, shards) * len(ids) // shards] if len(ids) else ids

    @F.pandas_udf("int")
    def shard_of(page_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, page_id.fillna(-(2**63)).to_numpy(np.int64), side="right").astype(np.int32))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        file, shard, part, marked, refers_to, done = None, None, 0, None, None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = {k: batch.column(k)[at].as_py() for k in batch.schema.names}
                page = row["page_id"], row["other_hash"]
                if not row["is_page"]:
                    marked, refers_to = page, row["refers_to"]
                    continue
                if file and (row["shard"] != shard or file.bytes >= file_bytes):
                    done.append(file.close())
                    file, part = None, part + 1 if row["shard"] == shard else 0
                if not file:
                    shard, file = row["shard"], _Archive(store, root, f"pages-{row['shard']:05d}-{part:05d}.warc.gz")
                revisit = page == marked
                file.write(_record("revisit" if revisit else "response", row["page_id"], row["url"], row["html"], refers_to if revisit else None, written_at, level))
        done += [file.close()] if file else []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    def committed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        for batch in batches:
            for file in batch.to_pylist():
                if store.get_file_info(f"{root}/{file['name']}").type == fs.FileType.NotFound:
                    store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
            yield batch

    # A revisit mark sorts just before the page with its id and payload, so the payloads move once and are joined with nothing.
    marks = find_revisits(digests).select("page_id", "other_hash", "refers_to", F.lit(False).alias("is_page"))
    dealt = rows.withColumn("is_page", F.lit(True)).unionByName(marks, allowMissingColumns=True).withColumn("shard", shard_of("page_id"))
    store, root = _open_store(folder)
    store.create_dir(f"{root}/_temporary", recursive=True)
    ordered = dealt.repartition(shards, "shard").sortWithinPartitions("shard", "page_id", "other_hash", "is_page", "url", "html")
    ordered.mapInArrow(archives, MANIFEST).write.parquet(f"{folder}/_written")
    written = spark.read.schema(MANIFEST).parquet(f"{folder}/_written")
    written.repartition(min(written.count(), 1000) or 1).mapInArrow(committed, MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest")


def parse_records(stream) -> Iterator[dict]:
    """The records of one archive, read one at a time; raises where a digest does not fit."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while plain.readline():  # the version line
            fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(plain.readline, b"\r\n"))
            block = plain.read(int(fields["Content-Length"]))
            plain.read(4)
            http, _, payload = block.partition(b"\r\n\r\n")
            page = lambda name: int(x) if (x := fields.get(name, "None>").rpartition(":")[2][:-1]) != "None" else None
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if fields["WARC-Type"] == "response" and hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest:
                raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
            yield {
                "page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload": payload if fields["WARC-Type"] == "response" else None,
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
                "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            }


def read_archives(spark: SparkSession, folder: str, columns: tuple[str, ...] = ("page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to")) -> DataFrame:
    """The chosen ``columns`` of every record in the files that the folder's manifest lists."""
    types = dict(field.split(" ") for field in RECORD.split(", "))
    arrow = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(c, arrow[types[c]]) for c in columns])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_store(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for record in parse_records(stream):
                        rows.append({c: record[c] for c in columns})
                        size += record["payload_bytes"] if "payload" in columns else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/_manifest").select("name")
    return files.repartition(min(files.count(), 10_000) or 1).mapInArrow(records, ", ".join(f"{c} {types[c]}" for c in columns))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and return, read back from the archives, what each record holds."""
    archives = scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    return read_archives(spark, archives, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
