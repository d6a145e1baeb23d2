"""Near duplicates by word shingles: an exact Jaccard join with several prefix filters.

Two sets can only reach the wanted similarity if they share one of the first
few tokens under *any* fixed order of all tokens.  The join uses several
orders, each putting rare tokens first and breaking ties in its own way, and
a pair of documents is compared in full only if it passes under all of them.

The steps:

1. Documents with equal sets become one node.  Only nodes send tokens from here
   on, so copies cost nothing, and what only copies have in common links nothing.
2. Two similar sets have many of their first tokens in common under a plain
   hash order, which needs no counts.  Each document sends its first two
   fifths; one that finds too few of them elsewhere has no partner.  Most leave.
3. Token frequencies are counted exactly and sent back to the documents they
   came from, in packed arrays.  A token of one document alone links nothing,
   so documents with too many such tokens leave here.
4. Each remaining document lists its first shared tokens under every order,
   a few seeds, the smallest hashes of its shared tokens, and a bit sketch of
   them, which bounds how similar two sets can be.  Where documents have a
   seed in common, each is paired with one of them, not with all: linked
   documents form one component either way.
5. Pairs that meet under every order are compared in full.  What two sets
   have in common is among their shared tokens, so these travel, not texts.
6. Documents that meet under the first order but are still in different
   components are paired in full, so no link is lost.

A document's set holds its distinct runs of five words, A-Z in lower case.
With fewer words the whole text is one run; without words the set is empty
and linked with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import read_table, stored, with_row_ids
from starlayer.llm.components import connected_components
from starlayer.llm.hashing import mixed, shingle_hashes

WIDTH, PERCENT, ORDERS, SEEDS = 5, 80, 3, 4
PACKED_TOKENS = 400_000  # tokens whose frequencies travel together
SLICE_BYTES = 8 << 20  # text per slice of the token space
PAIRS_PER_TASK = 5_000
SKETCH_BITS = 1024
ID_BITS = 1 << 27  # of a bit set that tells which documents to look at
BLOCK_NODES = 4_096  # nodes of one token that are compared in one task


def _set_of(text: str | None, width: int) -> np.ndarray:
    return shingle_hashes((text or "").encode("utf-8", "replace"), width)


def _sketch(tokens: np.ndarray) -> bytes:
    """``SKETCH_BITS`` bits, each telling whether an odd number of the tokens falls on it."""
    counts = np.bincount((mixed(tokens.view(np.uint64), 89) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch one at a time, so that large binary values aren't all copied at once."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]


def shingle_nodes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``doc_id, n_shingles, node``: documents with equal sets share the smallest of their ids as node."""

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_set_of(t.as_py(), width) for t in batch.column("text")]
            keys = np.array([mixed(s, 97).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys)], ["doc_id", "n_shingles", "key"])

    sized_docs = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sized, "doc_id long, n_shingles long, key long"), "shingle-sets")
    first = sized_docs.where("n_shingles > 0").groupBy("key", "n_shingles").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return sized_docs.join(first, ["key", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))


def _slices(docs: DataFrame) -> int:
    """Number of slices of the token space, which are counted one at a time."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    return int(max(16, size // SLICE_BYTES))


def _packed_tokens(docs: DataFrame, slices: int, tokens_of: Callable[[int, str | None], tuple[int, np.ndarray]]) -> DataFrame:
    """``slice, pack, head, tokens, owners``: the tokens of many documents at a time, by slice.

    ``tokens_of`` gives the size of a document's set and the tokens to send.
    The head, with the first slice of a pack, lists its documents and sizes.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, sets, held = [], [], [], 0

        def rows() -> Iterator[pa.RecordBatch]:
            tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(ids), dtype=np.uint32), [len(s) for s in sets])
            part = (tokens >> np.uint64(32)) % np.uint64(slices)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(slices + 1))
            head = np.array([ids, sizes], np.int64).T.tobytes()
            for k in np.unique(np.append(part, np.uint64(0))).tolist():
                at = order[ends[k] : ends[k + 1]]
                yield pa.record_batch(
                    [pa.array([k], pa.int32()), pa.array([ids[0]], pa.int64()), pa.array([head if not k else b""], pa.binary()), pa.array([tokens[at].astype("<u4").tobytes()], pa.binary()), pa.array([_steps(owner[at])], pa.binary())],
                    ["slice", "pack", "head", "tokens", "owners"],
                )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                size, found = (0, ()) if doc_id is None else tokens_of(doc_id, text.as_py())
                if len(found):
                    ids.append(doc_id)
                    sizes.append(size)
                    sets.append(found)
                    held += len(found)
                if held > PACKED_TOKENS:
                    yield from rows()
                    ids, sizes, sets, held = [], [], [], 0
        if ids:
            yield from rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, "slice int, pack long, head binary, tokens binary, owners binary")


def _steps(rising: np.ndarray) -> bytes:
    """Differences of rising numbers, mostly 0 and 1, which compress to little."""
    return np.diff(rising, prepend=np.uint32(0)).astype("<u4").tobytes()


def _from_steps(steps: bytes, n: int = -1) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, "<u4", n), dtype=np.int64)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[list[dict]]:
    """Rows with equal ``key``, which follow one another."""
    rows: list[dict] = []
    for batch in batches:
        for r in _records(batch):
            if rows and r[key] != rows[0][key]:
                yield rows
                rows = []
            rows.append(r)
    if rows:
        yield rows


def _answered(tokens: DataFrame, slices: int, answer: Callable[[np.ndarray, np.ndarray, np.ndarray], bytes]) -> DataFrame:
    """``slice, pack, head, found``, one pack after another: what ``answer`` says to the owners, tokens and frequencies of each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "slice"):
            tokens = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in rows])
            _, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
            times, at = times[place], 0
            for r in rows:
                end = at + len(r["tokens"]) // 4
                found = answer(_from_steps(r["owners"]), tokens[at:end], times[at:end])
                at = end
                yield pa.record_batch([pa.array([r["slice"]], pa.int32()), pa.array([r["pack"]], pa.int64()), pa.array([r["head"]], pa.binary()), pa.array([found], pa.binary())], ["slice", "pack", "head", "found"])

    few = max(int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    found = tokens.repartition(min(slices, 10 * few), "slice").sortWithinPartitions("slice").mapInArrow(counted, "slice int, pack long, head binary, found binary")
    return found.repartition(few, "pack").sortWithinPartitions("pack")


def _least_common(n: int, percent: int) -> int:
    """Fewest tokens that a set of ``n`` has in common with a similar one."""
    return -(-percent * n // 100)


def _places(doc_ids: np.ndarray) -> np.ndarray:
    return (mixed(doc_ids.astype(np.uint64), 61) % np.uint64(ID_BITS)).astype(np.int64)


def _bit_set(ids: DataFrame) -> np.ndarray:
    """A bit set of the ``doc_id`` column, by ``_places``.  Ids share bits, so ``_among`` may say yes to a few others."""

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(_places(batch.column("doc_id").to_numpy()))], ["place"])

    # Each bucket holds 32768 bits, so at most ID_BITS reach the driver.
    place = F.col("place") + 1  # Spark's bitmaps count from one
    places = ids.select("doc_id").mapInArrow(placed, "place long")
    maps = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(ID_BITS // 8, np.uint8)
    for bucket, part in maps:
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    return bits


def _among(doc_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = _places(doc_ids)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _rows_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``doc_id`` isn't among ``ids``, so that a join needn't move those."""
    wanted = rows.sparkSession.sparkContext.broadcast(_bit_set(ids))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_among(batch.column("doc_id").to_numpy(), wanted.value)))

    return rows.mapInArrow(chosen, rows.schema)


def with_possible_partners(docs: DataFrame, nodes: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> np.ndarray:
    """A bit set of those ``nodes`` (doc_id) that may have a partner among the others.

    Of two similar sets, the first tokens under any order overlap: if each
    sends as many as it may lack, and n / 5 more, at least the smaller n / 5
    meet.  Documents share bits, so some may stay that could leave; a copy
    that stays is linked like any other similar text.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_set(nodes))

    def first_tokens(doc_id: int, text: str | None) -> tuple[int, np.ndarray]:
        if not _among(np.array([doc_id], np.int64), wanted.value)[0]:
            return 0, np.zeros(0, np.uint64)
        found = _set_of(text, width)
        n = len(found)
        length = n - _least_common(n, percent) + max(n // 5, 1)
        return n, found[np.argpartition(mixed(found, 59), length - 1)[:length]] if length < n else found

    def shared_by_owner(owners: np.ndarray, tokens: np.ndarray, times: np.ndarray) -> bytes:
        return np.stack(np.unique(owners[times > 1], return_counts=True), axis=1).astype(np.int64).tobytes()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "pack"):
            ids, sizes = np.frombuffer(b"".join(r["head"] for r in rows), np.int64).reshape(-1, 2).T
            owner, shared = np.frombuffer(b"".join(r["found"] for r in rows), np.int64).reshape(-1, 2).T
            met = np.bincount(owner, weights=shared, minlength=len(ids))
            least = np.maximum(-(-percent * sizes // 100) // 5, 1)
            yield pa.record_batch([pa.array(ids[met >= least])], ["doc_id"])

    slices = _slices(docs)
    return _bit_set(_answered(_packed_tokens(docs, slices, first_tokens), slices, shared_by_owner).mapInArrow(kept, "doc_id long"))


def _told_apart(tokens: np.ndarray) -> np.ndarray:
    """Sorted ``tokens`` of one document, with a running number on top where shortened hashes are equal."""
    place = np.arange(len(tokens))
    first = np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)]
    return tokens + (place - np.maximum.accumulate(np.where(first, place, 0)) << 56)


def shared_prefixes(docs: DataFrame, nodes: DataFrame, width: int = WIDTH, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """``doc_id, n, alone, sketch, seeds, prefix, tokens, marks`` of those ``nodes`` (doc_id) that may have a partner.

    ``tokens`` packs the document's shared tokens in rising order, and
    ``marks`` a byte for each: bit k tells whether it is among the document's
    first tokens under order k.  ``prefix`` lists those of the first order.
    Tokens of one document alone, counted in ``alone``, come first in every order.
    """
    partners = docs.sparkSession.sparkContext.broadcast(with_possible_partners(docs, nodes, width, percent))
    slices = _slices(docs)

    def all_tokens(doc_id: int, text: str | None) -> tuple[int, np.ndarray]:
        found = _set_of(text, width) if _among(np.array([doc_id], np.int64), partners.value)[0] else np.zeros(0, np.uint64)
        return len(found), found

    def shared_tokens(owners: np.ndarray, tokens: np.ndarray, times: np.ndarray) -> bytes:
        shared = times > 1
        return _steps(owners[shared]) + tokens[shared].tobytes() + np.minimum(times[shared], 65_535).astype("<u2").tobytes()

    def read(row: dict) -> np.ndarray:
        found, n = row["found"], len(row["found"]) // 10
        tokens = np.frombuffer(found, "<u4", n, 4 * n).astype(np.int64) * slices + row["slice"]
        return np.stack([_from_steps(found, n), tokens, np.frombuffer(found, "<u2", n, 8 * n)])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _groups(batches, "pack"):
            ids, sizes = np.frombuffer(b"".join(r["head"] for r in rows), np.int64).reshape(-1, 2).T
            owner, token, times = np.concatenate([read(r) for r in rows], axis=1)
            order = np.lexsort((token, owner))
            owner, token, times = owner[order], token[order], times[order]
            ends = np.searchsorted(owner, np.arange(len(ids) + 1))
            out = {c: [] for c in ("doc_id", "n", "alone", "sketch", "seeds", "prefix", "tokens", "marks")}
            for k, (doc_id, n) in enumerate(zip(ids.tolist(), sizes.tolist(), strict=True)):
                own, often = _told_apart(token[ends[k] : ends[k + 1]]), times[ends[k] : ends[k + 1]]
                rising = np.argsort(own, kind="stable")
                own, often = own[rising], often[rising]
                # A partner shares at least percent of the set; the prefix is one longer than what may be missing.
                length = n - _least_common(n, percent) + 1 - (n - len(own))
                if length < 1:
                    continue
                out["doc_id"].append(doc_id)
                out["n"].append(n)
                out["alone"].append(n - len(own))
                out["sketch"].append(_sketch(own))
                out["seeds"].append([int(mixed(own.view(np.uint64), 101 + j).min().view(np.int64)) for j in range(SEEDS)])
                marks = np.zeros(len(own), np.uint8)
                for j in range(orders):
                    marks[np.lexsort((mixed(own.view(np.uint64), j + 1), often))[:length]] |= 1 << j
                out["prefix"].append(own[marks & 1 > 0])
                out["tokens"].append(own.tobytes())
                out["marks"].append(marks.tobytes())
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], list(out))

    found = _answered(_packed_tokens(docs, slices, all_tokens), slices, shared_tokens)
    return found.mapInArrow(listed, "doc_id long, n long, alone long, sketch binary, seeds array<long>, prefix array<long>, tokens binary, marks binary")


def _meeting_pairs(rows: DataFrame, percent: int, everyone: bool) -> DataFrame:
    """Pairs ``a, b`` of nodes that meet on a token, differ in ``component`` and may be similar enough.

    ``rows`` has token, node, n, alone, sketch and component.  Two sketches
    differ in at most as many bits as their sets differ in shared tokens, so
    no similar pair is passed over.  With ``everyone``, all nodes are paired
    that may be similar; else one that has a possible partner already isn't
    offered to later ones, and each gets one partner per component.  The
    nodes of a frequent token are split into blocks, and each two blocks meet
    in a task of their own; without ``everyone``, blocks stay by themselves.
    """
    blocks = rows.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("blocks")).where("blocks > 1")
    rows = rows.join(blocks, "token", "left").withColumn("own", F.coalesce(F.pmod(F.xxhash64("node"), "blocks"), F.lit(0)).cast("int"))
    if everyone:
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
    else:
        rows = rows.withColumn("other", F.col("own"))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other")

    def meetings(group: list[dict]) -> Iterator[tuple[int, int]]:
        node, n, alone, component, own = (np.array([r[c] for r in group], np.int64) for c in ("node", "n", "alone", "component", "own"))
        sketch = np.frombuffer(b"".join(r["sketch"] for r in group), np.uint64).reshape(len(group), -1)
        across = group[0]["low"] != group[0]["high"]
        first = np.zeros(len(group), bool)  # nodes that later ones are compared with
        for k in range(len(group)):
            before = np.flatnonzero(first[:k])
            apart = alone[before] + alone[k] + np.bitwise_count(sketch[before] ^ sketch[k]).sum(axis=1, dtype=np.int64)
            both = n[before] + n[k]
            near = before[100 * (both - apart) >= percent * (both + apart)]
            first[k] = everyone or not len(near)
            near = near[component[near] != component[k]]
            near = near if everyone else near[np.unique(component[near], return_index=True)[1]]
            for j in near[own[near] != own[k]] if across else near:
                yield min(int(node[j]), int(node[k])), max(int(node[j]), int(node[k]))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, group, seen = None, [], set()

        def new_pairs() -> pa.RecordBatch:
            found = set(meetings(group)) - seen
            seen.update(found)
            return pa.record_batch([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for r in batch.to_pylist():
                key = (r["token"], r["low"], r["high"])
                if key != now:
                    if len(group) > 1:
                        yield new_pairs()
                    now, group = key, []
                    if len(seen) > 1_000_000:
                        seen.clear()
                group.append(r)
        if len(group) > 1:
            yield new_pairs()

    cell = ["token", "low", "high"]
    return rows.repartition(*cell).sortWithinPartitions(*cell, "n", "node").mapInArrow(paired, "a long, b long").distinct()


def verified_links(pairs: DataFrame, prefixes: DataFrame, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """The ``pairs`` (a, b) that meet under every order and whose sets are similar enough.

    Shared tokens travel to their pair's first document; one with many
    partners is sent to several tasks, each with a part of them.
    """
    pairs = stored(pairs, "candidate-pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PAIRS_PER_TASK).cast("int").alias("parts"))
    heads = parts.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    members = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"))
    wanted = stored(heads.unionByName(members), "pair-members")
    sides = _rows_among(prefixes.select("doc_id", "n", "tokens", "marks"), wanted.select(F.col("b").alias("doc_id"))).withColumnRenamed("doc_id", "b").join(wanted, "b")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, size, first, first_marks = None, 0, np.zeros(0, np.int64), np.zeros(0, np.uint8)
        for batch in batches:
            out = []
            for r in _records(batch):
                tokens, marks = np.frombuffer(r["tokens"], np.int64), np.frombuffer(r["marks"], np.uint8)
                if r["a"] == r["b"]:
                    now, size, first, first_marks = r["a"], r["n"], tokens, marks
                    continue
                if now != r["a"]:
                    continue
                _, here, there = np.intersect1d(first, tokens, assume_unique=True, return_indices=True)
                if np.bitwise_or.reduce(first_marks[here] & marks[there], initial=0) != (1 << orders) - 1:
                    continue  # no prefix token in common under one of the orders
                if 100 * len(here) >= percent * (size + r["n"] - len(here)):
                    out.append((r["a"], r["b"]))
            yield pa.record_batch([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    ordered = sides.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return ordered.mapInArrow(compared, "a long, b long")


def _contracted(found: DataFrame, links: DataFrame) -> DataFrame:
    """Links between the components that ``links`` join, and from every known node to its component."""
    of = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
    ends = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    joined = ends.select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")).distinct()
    return found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(joined)


def near_duplicate_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the smallest id reachable over links, the document's own included.

    Rows whose ids repeat or are null are compared as documents of their own;
    a group in which all ids are null has none.
    """
    rows, key = with_row_ids(docs)
    if key == "doc_id":
        return _components(docs, width, percent, orders)
    found = _components(rows.select(F.col(key).alias("doc_id"), "text"), width, percent, orders).withColumnRenamed("doc_id", "row")
    named = found.join(rows.select(F.col(key).alias("row"), F.col("doc_id").cast("long")), "row")
    least = named.groupBy("component_id").agg(F.min("doc_id").alias("least"))
    return named.join(least, "component_id").select("doc_id", "n_shingles", F.col("least").alias("component_id"))


def _components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """The components of documents with unique ids."""
    nodes = stored(shingle_nodes(docs, width), "shingle-nodes")
    prefixes = stored(shared_prefixes(docs, nodes.where("doc_id = node"), width, percent, orders), "prefixes")
    nodes_by = lambda tokens: prefixes.select(F.explode(tokens).alias("token"), F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))
    sized = prefixes.select(F.col("doc_id").alias("node"), "n", "alone", "sketch")
    links = stored(verified_links(_meeting_pairs(nodes_by("seeds").join(sized, "node"), percent, everyone=False), prefixes, percent, orders), "near-links")
    found = stored(connected_components(links), "components")
    # What meets under the first order but is still apart: first with one partner each, which joins
    # most groups, then pair by pair.
    for everyone in (False, True):
        labelled = nodes_by("prefix").drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        apart = labelled.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
        pairs = _meeting_pairs(labelled.join(apart, "token", "left_semi").join(sized, "node"), percent, everyone)
        more = stored(verified_links(pairs, prefixes, percent, orders), "near-links")
        if not more.isEmpty():
            found = stored(connected_components(_contracted(found, more)), "components")
    return (
        nodes.join(found, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )


def keep_first_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller id; all columns stay.

    Where ids repeat or are null, the first row of each group stays instead.
    """
    rows, key = with_row_ids(docs)
    copies = _components(rows.select(F.col(key).alias("doc_id"), "text")).where("component_id < doc_id").select(F.col("doc_id").alias("copy"))
    return rows.join(copies, rows[key].cast("long") == copies["copy"], "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, folder, "documents"))
