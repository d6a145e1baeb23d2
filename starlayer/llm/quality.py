"""Document quality: a generalised additive model with pairwise interactions.

The model adds one lookup table per text feature and a few tables for pairs
of features.  The tables are learnt by cyclic boosting: round after round,
each feature in turn gets a shallow tree fitted to the current gradient, and
the tree's leaves are added to that feature's table.  Scoring is therefore a
sum of table entries, done for a whole batch of documents at once.

Fitting uses a bounded sample of labelled documents (``max_rows``); scoring
runs on Spark over every document and reads each text whole.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import id_remainder, read_table

FEATURES = (
    "log_bytes", "log_words", "upper", "digits", "non_ascii", "exclamations", "pipes", "symbols",
    "commas_stops", "new_lines", "word_length", "distinct_words", "top_word", "repeated_neighbours",
    "repeated_lines", "odd_endings",
)
MAX_TRAINING_ROWS = 20_000
HELD_OUT_FOLDS = 5
ACCEPT_FROM = 0.3


def text_features(texts: list[str | None]) -> np.ndarray:
    """One row of ``FEATURES`` per text.  A null text counts as empty."""
    out = np.zeros((len(texts), len(FEATURES)), np.float32)
    for row, text in zip(out, texts, strict=True):
        raw = (text or "").encode("utf-8", "replace")
        if not raw:
            continue
        n = len(raw)
        count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        of = lambda chars: sum(int(count[c]) for c in chars)
        upper, lower = int(count[65:91].sum()), int(count[97:123].sum())
        words = raw.lower().split()
        m = len(words) or 1
        often = Counter(words)
        lines = raw.split(b"\n")
        row[:] = (
            np.log1p(n), np.log1p(len(words)), upper / (upper + lower + 1), count[48:58].sum() / n,
            count[128:].sum() / n, count[33] / n, count[124] / n, of(b"*#$%&@^~<>{}[]\\") / n,
            of(b",.") / n, count[10] / n, sum(map(len, words)) / m, len(often) / m,
            max(often.values(), default=0) / m, sum(map(bytes.__eq__, words[1:], words)) / m,
            1 - len(set(lines)) / len(lines), of(b"!?;:") / m,
        )
    return out


@dataclass
class AdditiveModel:
    """Cut points, one table per feature, and one table per chosen pair of features."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_cuts: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], x[:, j], side="right")]
        if self.pairs:
            bins = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.pair_cuts)]
            for a, b, table in self.pairs:
                total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _shallow_tree(grad: np.ndarray, hess: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Leaf value per bin of a tree with up to ``leaves`` leaves over ordered bins, grown by gain."""
    g, h = np.concatenate([[0], grad.cumsum()]), np.concatenate([[0], hess.cumsum()])
    gain_of = lambda s, e: (g[e] - g[s]) ** 2 / (h[e] - h[s] + ridge)
    ends = [0, len(grad)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for s, e in zip(ends, ends[1:], strict=False):
            if e - s > 1:
                at = np.arange(s + 1, e)
                gain = gain_of(s, at) + gain_of(at, e) - gain_of(s, e)
                k = int(gain.argmax())
                best = max(best, (float(gain[k]), int(at[k])), key=lambda b: b[0])
        if best[1] is None:
            break
        ends = sorted([*ends, best[1]])
    out = np.empty(len(grad))
    for s, e in zip(ends, ends[1:], strict=False):
        out[s:e] = (g[e] - g[s]) / (h[e] - h[s] + ridge)
    return out


def _quadrants(grad: np.ndarray, hess: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best tree that cuts both features of a pair once: its gain and its four leaf values as a table."""
    g, h = (np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for t in (grad, hess))
    rows, cols = np.meshgrid(np.arange(1, grad.shape[0]), np.arange(1, grad.shape[1]), indexing="ij")
    if not rows.size:
        return 0.0, np.zeros_like(grad)
    parts = lambda t: (t[rows, cols], t[rows, -1] - t[rows, cols], t[-1, cols] - t[rows, cols], t[-1, -1] - t[rows, -1] - t[-1, cols] + t[rows, cols])
    gains = sum(a**2 / (b + ridge) for a, b in zip(parts(g), parts(h), strict=True))
    i, j = np.unravel_index(int(gains.argmax()), gains.shape)
    table, values = np.zeros_like(grad), [a[i, j] / (b[i, j] + ridge) for a, b in zip(parts(g), parts(h), strict=True)]
    table[: i + 1, : j + 1], table[: i + 1, j + 1 :], table[i + 1 :, : j + 1], table[i + 1 :, j + 1 :] = values
    return float(gains[i, j]), table


def fit_additive_model(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, pair_rounds: int = 60, pairs: int = 6,
    bins: int = 48, pair_bins: int = 10, leaves: int = 4, rate: float = 0.15, ridge: float = 5.0,
) -> AdditiveModel:
    """Learn the tables by cyclic boosting on the logistic loss.

    Without rows the model scores 0.5 everywhere; with one class only, it
    stays near that class's smoothed share.
    """
    positive = float(y.sum())
    model = AdditiveModel(base=float(np.log((positive + 1) / (len(y) - positive + 1))))
    if not len(y) or positive in (0, len(y)):
        return model
    model.cuts = [_cut_points(x[:, j], bins) for j in range(x.shape[1])]
    binned = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(model.cuts)]
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    total = np.full(len(y), model.base)
    for _ in range(rounds):
        for b, table in zip(binned, model.tables, strict=True):
            p = 1 / (1 + np.exp(-total))
            step = rate * _shallow_tree(np.bincount(b, y - p, len(table)), np.bincount(b, p * (1 - p), len(table)), leaves, ridge)
            table += step
            total += step[b]

    model.pair_cuts = [_cut_points(x[:, j], pair_bins) for j in range(x.shape[1])]
    coarse = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(model.pair_cuts)]

    def sums(a: int, b: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1
        return np.bincount(coarse[a] * shape[1] + coarse[b], values, shape[0] * shape[1]).reshape(shape)

    p = 1 / (1 + np.exp(-total))
    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda ab: -_quadrants(sums(*ab, y - p), sums(*ab, p * (1 - p)), ridge)[0])
    model.pairs = [(a, b, np.zeros((len(model.pair_cuts[a]) + 1, len(model.pair_cuts[b]) + 1))) for a, b in ranked[:pairs]]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            p = 1 / (1 + np.exp(-total))
            step = rate * _quadrants(sums(a, b, y - p), sums(a, b, p * (1 - p)), ridge)[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model to at most ``max_rows`` labelled documents outside the held-out fold.

    Documents whose crc32(doc_id) is divisible by five are never learnt from.
    Rows are chosen by a hash of their id.  Null labels and labels without a
    document are passed over.
    """
    usable = labels.where(F.col("quality").isNotNull() & (id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) != 0))
    share = max_rows / max(usable.count(), 1)  # thins the labels where they are read; the limit settles the rest
    chosen = (
        usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_features(batch.column("text").to_pylist())
            values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), len(FEATURES)).cast(pa.list_(pa.float32()))
            yield pa.record_batch([batch.column("quality"), values], ["quality", "x"])

    rows = texts.mapInArrow(features, "quality double, x array<float>").toPandas()
    if rows.empty:
        return fit_additive_model(np.zeros((0, len(FEATURES))), np.zeros(0))
    x, y = np.stack(rows["x"].to_numpy()), (rows["quality"].to_numpy() > 0).astype(float)
    order = np.lexsort((y, *x.T))  # the same rows in any order give the same model
    return fit_additive_model(x[order], y[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and its ``score`` in 0 to 1; null and empty texts are scored as empty ones."""

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_features(batch.column("text").to_pylist()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scores, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: AdditiveModel, accept_from: float = ACCEPT_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``accept_from``, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(text_features(batch.column("text").to_pylist()))
            yield batch.filter(pa.array(score >= accept_from))

    return docs.mapInArrow(kept, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )
