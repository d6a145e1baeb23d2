"""Removal of long repeated strings, found with suffix arrays.

A string of ``LENGTH`` bytes that starts in two places of the corpus marks
both.  Comparing every position with every other is split into small groups
first: each such string gets the smallest hash of the 64-byte strings inside
it as its key.  Equal strings have equal keys, and neighbouring positions
mostly share one, so a text falls into stretches of about 200 positions.

Stretches whose key occurs once are done.  Stretches that are equal as a
whole repeat everywhere.  The others meet by key: their texts are joined, the
suffixes are sorted over ``LENGTH`` bytes, and a position has an earlier match
where the previous smaller position in suffix order agrees over that length
(its longest-previous-factor entry reaches ``LENGTH``), and a later one where
the next does.  A group too large for one suffix array, such as that of a
passage in a third of all documents, has its strings counted by hash instead,
spread over all tasks.

Null texts count as empty; texts shorter than ``LENGTH`` bytes have no such
strings.  Matches never cross documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import by_row, read_table, stored
from starlayer.llm.hashing import prefix_sums, span_hashes

LENGTH, GRAM = 400, 64
BLOCK = 1 << 20
GROUP_BYTES = 4 << 20
STRETCH = "doc_id long, start long, count long, key long, content long, inner long"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    low, reach = values, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    n = len(values) - width + 1
    return np.minimum(low[:n], low[width - reach : width - reach + n])


def stretches(raw: bytes, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Rows of (start, count, key, content hash, inner): runs of positions whose strings share a key.

    ``inner`` is 1 where the key's own place occurs again within the run, as in
    a phrase said over and over, so that the run may repeat inside itself.
    """
    found, width = [np.zeros((0, 5), np.int64)], length - gram + 1
    for at in range(0, len(raw) - length + 1, BLOCK):
        data = np.frombuffer(raw, np.uint8)[at : at + BLOCK + length - 1]
        sums, grams = prefix_sums(data), np.arange(len(data) - gram + 1)
        hashes = span_hashes(sums, grams, grams + gram)
        keys = _sliding_minimum(hashes, width)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        last = np.append(first[1:], len(keys))
        content = span_hashes(sums, first, last + length - 1)
        # The first place that opens a string of the run with its key, and the last that closes one.
        places, none = np.arange(len(keys)), len(data)
        opens = np.minimum.reduceat(np.where(hashes[: len(keys)] == keys, places, none), first)
        closes = np.maximum.reduceat(np.where(hashes[width - 1 :] == keys, places + width - 1, -1), first)
        found.append(np.column_stack([first + at, last - first, keys[first].view(np.int64), content.view(np.int64), closes > opens]))
    return np.concatenate(found)


def suffix_matches(text: np.ndarray, length: int, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``text`` followed by ``length`` bytes: has it an earlier, has it a later match of that length?

    Only ``places`` (ascending; all by default) take part.  Suffixes are
    ranked by prefix doubling.  Sorted by rank and position, the previous
    smaller position with a match is the neighbour before, the next one the
    neighbour after.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank = np.zeros(n, np.uint64)
    for k in range(min(8, length)):
        rank = rank << np.uint64(8) | padded[k : k + n]
    rank, reach = np.unique(rank, return_inverse=True)[1].astype(np.uint64), min(8, length)
    while reach < length:
        step = min(reach, length - reach)
        after = np.zeros(n, np.uint64)
        after[: n - step] = rank[step:] + np.uint64(1)
        rank, reach = np.unique(rank << np.uint64(32) | after, return_inverse=True)[1].astype(np.uint64), reach + step
    whole = max(n - length + 1, 0)
    places = np.arange(whole) if places is None else places
    order = places[np.argsort(rank[places], kind="stable")]
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(whole, bool), np.zeros(whole, bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _runs(mask: np.ndarray) -> np.ndarray:
    """Starts and ends (exclusive) of the runs of true values."""
    edge = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]])))
    return edge.reshape(-1, 2)


def _by_suffix_array(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``key, content, low, high``: repeated positions inside the distinct stretches of each key."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def matches() -> pa.RecordBatch:
            text = np.frombuffer(b"".join(r["piece"] for r in held), np.uint8)
            starts = np.cumsum([0, *(len(r["piece"]) for r in held)])
            # A string across two stretches is none of the corpus.
            places = np.concatenate([np.arange(s, s + len(r["piece"]) - length + 1) for s, r in zip(starts, held, strict=False)])
            earlier, later = suffix_matches(text, length, places)
            out = []
            for s, r in zip(starts, held, strict=False):
                e = s + len(r["piece"]) - length + 1
                marked = earlier[s:e] if keep_first else earlier[s:e] | later[s:e]
                out += [(r["key"], r["content"], int(a), int(b)) for a, b in _runs(marked)]
            return pa.record_batch([pa.array([o[k] for o in out], pa.int64()) for k in range(4)], ["key", "content", "low", "high"])

        key = None
        for batch in batches:
            for r in batch.to_pylist():
                if r["key"] != key and size > GROUP_BYTES // 4:
                    yield matches()
                    held, size = [], 0
                key = r["key"]
                held.append(r)
                size += len(r["piece"])
        if held:
            yield matches()

    return texts.repartition("key").sortWithinPartitions("key", "doc_id", "start").mapInArrow(matched, "key long, content long, low long, high long")


def _by_hash(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for groups too large for one task: every string is counted by its hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                data = np.frombuffer(r["piece"], np.uint8)
                at = np.arange(len(data) - length + 1)
                n = len(at)
                cols = [pa.array(np.full(n, r[c], np.int64)) for c in ("key", "content", "doc_id", "start")]
                yield pa.record_batch([*cols, pa.array(at), pa.array(span_hashes(prefix_sums(data), at, at + length).view(np.int64))], ["key", "content", "doc_id", "start", "at", "string"])

    strings = texts.mapInArrow(hashed, "key long, content long, doc_id long, start long, at long, string long")
    place = F.struct("doc_id", (F.col("start") + F.col("at")).alias("at"))
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("times"), F.min(place).alias("first")).where("times > 1")
    hits = strings.join(often, "string")
    hits = hits.where(place != F.col("first")) if keep_first else hits
    return hits.select("key", "content", F.col("at").alias("low"), (F.col("at") + 1).alias("high"))


def repeated_ranges(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, keep_first: bool = False) -> DataFrame:
    """``doc_id, ranges``: the byte ranges of each document covered by strings of ``length`` bytes that occur elsewhere too.

    With ``keep_first`` the first of equal strings, by document id and
    position, stays.  Documents without such ranges are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "start", "count", "key", "content", "inner"]
        for batch in batches:
            rows = [(doc_id, stretches(raw.as_py(), length, gram)) for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("raw"), strict=True)]
            owner = np.repeat(np.array([r[0] for r in rows], np.int64), [len(r[1]) for r in rows])
            found = np.concatenate([r[1] for r in rows])
            yield pa.record_batch([pa.array(owner), *[pa.array(np.ascontiguousarray(found[:, k])) for k in range(5)]], names)

    rows = texts.where(F.octet_length("raw") >= length).mapInArrow(cut, STRETCH)
    keys = rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("stretches"), (F.min("content") != F.max("content")).alias("varied"), (F.max("inner") > 0).alias("inner_too")
    ).where("stretches > 1 or inner_too")
    shared = stored(rows.join(keys.select("key", (F.col("varied") | F.col("inner_too")).alias("varied")), "key"), "shared-stretches")

    # Equal stretches are looked at once, through the first of them.
    place = F.struct("doc_id", "start", "count")
    contents = shared.groupBy("key", "content", "varied").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first"))
    contents = stored(contents.select("key", "content", "varied", "copies", "first.*"), "stretch-contents")
    sizes = contents.where("varied").groupBy("key").agg((F.sum(F.col("count") + length) > GROUP_BYTES).alias("large"))
    wanted = contents.where("varied").join(sizes, "key").select("doc_id", "key", "content", "start", "count", "large")
    piece = F.substring("raw", (F.col("start") + 1).cast("int"), (F.col("count") + length - 1).cast("int")).alias("piece")
    pieces = stored(wanted.join(texts, "doc_id").select("key", "content", "doc_id", "start", "large", piece), "stretch-texts")
    compared = _by_suffix_array(pieces.where("not large"), length, keep_first).unionByName(_by_hash(pieces.where("large"), length, keep_first))

    first = (F.col("s.doc_id") == F.col("c.doc_id")) & (F.col("s.start") == F.col("c.start"))
    copied = shared.alias("s").join(contents.where("copies > 1").alias("c"), ["key", "content"]).where(~first if keep_first else F.lit(True))
    whole = copied.select("s.doc_id", F.col("s.start").alias("low"), (F.col("s.start") + F.col("s.count") + length - 1).alias("high"))
    inside = compared.join(contents.select("key", "content", "doc_id", "start"), ["key", "content"]).select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high") + length - 1).alias("high")
    )
    if not keep_first:  # copies of a stretch are covered as a whole already
        inside = inside.distinct()
    return whole.unionByName(inside).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("ranges"))


def remove_repeated_text(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (bytes) of every document after removing repeated strings.

    With ``keep_first`` the first of equal strings stays: the one with the
    smallest document id, or in the first row where ids repeat or are null.
    """
    return by_row(docs, ["text"], lambda rows: _without_repeats(rows, length, keep_first))


def _without_repeats(docs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for documents with unique ids."""
    ranges = repeated_ranges(docs, length, keep_first=keep_first)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("raw"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, raw, found in zip(batch.column("doc_id").to_pylist(), batch.column("raw"), batch.column("ranges").to_pylist(), strict=True):
                raw, kept, end, spans = raw.as_py(), [], 0, 0
                for r in found or ():
                    if r["low"] > end or not spans:
                        kept.append(raw[end : r["low"]])
                        spans += 1
                    end = max(end, r["high"])
                kept = b"".join([*kept, raw[end:]])
                out.append({"doc_id": doc_id, "n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    return texts.join(ranges, "doc_id", "left").mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without any string of 400 bytes that occurs in two places: counts, a digest and the text.

    Strings are cut at bytes, so a character may lose some of its own; what is
    left of it shows as the replacement character in ``kept_text``.
    """
    left = remove_repeated_text(read_table(spark, folder, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"))
