"""Hard negatives: for an anchor, rows of another label that score just below its positives.

A row's score is the integer inner product of its quantised vector with the
anchor's.  Every vector stores its angles to a few reference directions.  By
the triangle inequality the angle between two vectors lies between the
difference and the sum of their angles to a reference; its cosine, multiplied
by both lengths and widened for rounding, bounds the score.  Rows are taken in
blocks of similar angles, and only blocks whose bounds overlap what an anchor
still looks for are scored.

Anchors and rows meet in cells of bounded size: all anchors of a cell against
all of its rows.  The best of every cell are ranked together afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.common import stored

SCALE = 256  # a component x becomes floor(SCALE * x)
REFERENCES = 8  # stored angles per vector
SAMPLE = 512  # vectors from which the reference directions are chosen; they affect speed alone
CELL = 1 << 22  # components of the rows, and of the anchors, that meet in one cell
BLOCK = 1024  # rows that are scored or skipped together
_LONGEST = 2.0**31  # longer vectors take no part, so that every score fits 64 bits
_SLACK = 1e-6  # radians and relative length, far above all rounding
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def quantised(embeddings: pa.Array, size: int) -> np.ndarray:
    """Whole-number components, kept as doubles, one row per vector of ``size`` components."""
    values = np.asarray(embeddings.flatten(), dtype=np.float64)
    with np.errstate(over="ignore"):
        return np.floor(SCALE * values).reshape(len(embeddings), size)


def reference_directions(vectors: np.ndarray) -> np.ndarray:
    """Up to ``REFERENCES`` unit vectors from ``vectors``, each as far from the earlier ones as possible."""
    norms = np.linalg.norm(vectors, axis=1)
    units = vectors[norms > 0] / norms[norms > 0, None]
    chosen = units[:1]
    while len(chosen) and len(chosen) < min(REFERENCES, len(units)):
        nearest = (units @ chosen.T).max(axis=1)
        chosen = np.vstack([chosen, units[[nearest.argmin()]]])
    return chosen


def angles_to(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1.0)
    return np.arccos(np.clip(vectors @ directions.T / norms[:, None], -1, 1))


def score_bounds(angles: np.ndarray, norms: np.ndarray, block_angles: np.ndarray, block_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of each anchor with any vector of a block."""
    low, high = block_angles.min(axis=0), block_angles.max(axis=0)
    closest = np.maximum(np.maximum(angles - high, low - angles), 0).max(axis=1, initial=0) - _SLACK
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(axis=1, initial=np.pi) + _SLACK
    products = norms[:, None] * np.array([block_norms.min() * (1 - _SLACK), block_norms.max() * (1 + _SLACK)])
    at_most = products * np.cos(np.clip(closest, 0, np.pi))[:, None]
    at_least = products * np.cos(np.clip(farthest, 0, np.pi))[:, None]
    return at_least.min(axis=1) - 1, at_most.max(axis=1) + 1


def share_floor(score: np.ndarray, percent: int) -> np.ndarray:
    """floor(score * percent / 100) without leaving 64 bits."""
    return score // 100 * percent + score % 100 * percent // 100


@dataclass
class Vectors:
    """Some rows of one cell."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    angles: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, size: int) -> "Vectors":
        column = lambda name: table.column(name).combine_chunks()
        angles = np.asarray(column("angles").flatten())
        angles = angles.reshape(table.num_rows, len(angles) // max(table.num_rows, 1))
        return cls(np.asarray(column("vec_id")), np.asarray(column("label")), quantised(column("embedding"), size), angles)

    def take(self, index) -> "Vectors":
        return Vectors(self.ids[index], self.labels[index], self.values[index], self.angles[index])

    @property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.values, axis=1)


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; doubles hold them while the lengths' product is below 2**53."""
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2.0**52:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return (whole(a) @ whole(b).T).astype(np.int64)


def best_of(window: np.ndarray, score: np.ndarray, vec_id: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the first ``most`` entries of each window, higher scores first, then smaller ids."""
    order = np.lexsort((vec_id, ~score, window))
    starts = np.flatnonzero(np.diff(window[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return order[rank < most]


def best_in_windows(anchors: Vectors, rows: Vectors, low: np.ndarray, high: np.ndarray, same_label: bool, most: int) -> tuple[np.ndarray, ...]:
    """The best rows for each anchor and score window: (window number, score, vec_id).

    ``low`` and ``high`` (anchors x windows) bound the scores, both included;
    window j of anchor i has number i * windows + j.  Rows are of the anchor's
    label or of others; the anchor itself never counts.
    """
    n_windows = low.shape[1]
    found = tuple(np.empty(0, np.int64) for _ in range(3))
    if not len(anchors.ids) or not len(rows.ids) or not n_windows:
        return found
    if rows.angles.shape[1]:
        nearest = rows.angles.argmin(axis=1)
        rows = rows.take(np.lexsort((rows.angles.min(axis=1), nearest)))
    norms, row_norms, wanted = anchors.norms, rows.norms, low.copy()
    for at in range(0, len(rows.ids), BLOCK):
        block = rows.take(slice(at, at + BLOCK))
        lowest, highest = score_bounds(anchors.angles, norms, block.angles, row_norms[at : at + BLOCK])
        near = np.flatnonzero(((wanted <= highest[:, None]) & (high >= lowest[:, None])).any(axis=1))
        if not len(near):
            continue
        scores = integer_scores(anchors.values[near], block.values)
        allowed = (anchors.labels[near, None] == block.labels) == same_label
        allowed &= anchors.ids[near, None] != block.ids
        new = [found]
        for j in range(n_windows):
            i, row = np.nonzero(allowed & (scores >= wanted[near, j, None]) & (scores <= high[near, j, None]))
            new.append((near[i] * n_windows + j, scores[i, row], block.ids[row]))
        found = tuple(np.concatenate(parts) for parts in zip(*new))
        keep = best_of(*found, most)
        found = tuple(part[keep] for part in found)
        # A full window looks only for scores that can still enter it.
        full = np.bincount(found[0], minlength=wanted.size) == most
        last = np.full(wanted.size, _LOWEST)
        last[found[0]] = found[1]
        wanted = np.where(full, last, low.ravel()).reshape(low.shape)
    return found


def _with_angles(vectors: DataFrame) -> DataFrame:
    """Add each vector's angles to the reference directions of vectors of its size."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").collect()
    by_size: dict[int, list] = {}
    for (embedding,) in sample:
        by_size.setdefault(len(embedding), []).append(embedding)
    directions = {size: reference_directions(quantised(pa.array(rows, pa.list_(pa.float64())), size)) for size, rows in by_size.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                values = quantised(part.column("embedding"), size)
                short = np.linalg.norm(values, axis=1) < _LONGEST
                part, values = part.filter(pa.array(short)), values[short]
                angles = angles_to(values, directions.get(size, np.empty((0, size))))
                offsets = np.arange(len(values) + 1, dtype=np.int32) * angles.shape[1]
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(angles.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "angles"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(measure, f"{schema}, angles array<double>")


def usable_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """``vec_id, label, embedding, anchor, size``: complete rows, one per id.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows that share an id, the one with the smallest
    label (then vector) stands for all.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.struct(F.col("label").cast("bigint").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("anchor")).alias("row"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.embedding").isNotNull())
    rows = rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min("row").alias("row")).select("vec_id", "row.*")
    return rows.where(finite).withColumn("size", F.size("embedding"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and positive.

    ``vectors`` has vec_id, embedding and label.  An anchor's positives are its
    first ``positives`` other rows of the same label; a negative scores between
    ``low`` and ``high`` percent of the positive.  Higher scores come first,
    ties by smaller id.  Vectors of different sizes are never compared, and
    quantised vectors longer than 2**31 take no part.  An anchor without
    positives, or a positive without negatives, has no rows.
    """
    vectors = stored(_with_angles(usable_vectors(vectors, is_anchor)), "vectors")
    n_rows, n_anchors, size = vectors.agg(F.count(F.lit(1)), F.count_if("anchor"), F.coalesce(F.max("size"), F.lit(1))).first()
    row_cells, anchor_cells = (max(math.ceil(n * size / CELL), 1) for n in (n_rows, n_anchors))
    cell = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    renamed = vectors.select(*[F.col(c).alias(c) for c in vectors.columns if c != "anchor"])  # columns of their own, for the self-join
    rows = renamed.withColumn("row_cell", cell(row_cells)).withColumn("anchor_cell", every(anchor_cells))
    keys = ["size", "anchor_cell", "row_cell"]

    def search(anchors: DataFrame, same_label: bool, most: int, windows) -> DataFrame:
        def meet(left: pa.Table, right: pa.Table) -> pa.Table:
            n = (left if left.num_rows else right).column("size")[0].as_py()
            these = Vectors.read(left, n)
            bottom, top, positive = windows(left)
            window, score, vec_id = best_in_windows(these, Vectors.read(right, n), bottom, top, same_label, most)
            anchor, j = np.divmod(window, max(bottom.shape[1], 1))
            columns = [these.ids[anchor], positive[anchor, j], vec_id, score]
            return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive", "found_id", "score"])

        placed = anchors.withColumn("anchor_cell", cell(anchor_cells)).withColumn("row_cell", every(row_cells))
        met = placed.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(meet, "anchor_id long, positive long, found_id long, score long")
        order = Window.partitionBy("anchor_id", "positive").orderBy(F.desc("score"), "found_id")
        return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    def anywhere(anchors: pa.Table) -> tuple[np.ndarray, ...]:
        shape = (anchors.num_rows, 1)
        return np.full(shape, _LOWEST), np.full(shape, _HIGHEST), np.zeros(shape, np.int64)

    def below_positives(anchors: pa.Table) -> tuple[np.ndarray, ...]:
        bottom, top = np.full((2, anchors.num_rows, positives), _HIGHEST)
        top[:] = _LOWEST
        for i, scores in enumerate(anchors.column("positive_scores").to_pylist()):
            score = np.array(scores, np.int64)
            bottom[i, : len(score)], top[i, : len(score)] = -share_floor(-score, low), share_floor(score, high)
        return bottom, top, np.tile(np.arange(1, positives + 1), (anchors.num_rows, 1))

    anchors = vectors.where("anchor").drop("anchor")
    best = stored(search(anchors, True, positives, anywhere).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").cast("long").alias("positive")), "positives")
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.transform(F.array_sort(F.collect_list(F.struct("positive", "positive_score"))), lambda p: p["positive_score"]).alias("positive_scores"))
    worst = search(anchors.join(scores, "vec_id"), False, negatives, below_positives)
    return worst.join(best, ["anchor_id", "positive"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
