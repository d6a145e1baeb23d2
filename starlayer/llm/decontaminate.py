"""Benchmark decontamination by latent semantic retrieval.

Benchmark items may turn up in documents word for word or reworded.  The
search works in a latent space of TF-IDF passages:

1. All documents are cut into passages over the benchmark's own terms.  One
   distributed pass counts in how many passages each term occurs and
   multiplies the passages' Gram matrix with a random matrix; from these
   small sums the driver gets the leading singular directions.
2. Windows about as long as an item slide over every document.  Step 3 only
   accepts an item that has most of its words in place, so some of its rarest
   words must be there.  Where enough words around a window are benchmark
   terms, and enough of them rare ones, its latent vector is compared with the
   items of that length by cosine.
3. A candidate counts as a leak if its longest common subsequence with the
   item holds most of the item's words.  With fewer words in common, as in a
   paraphrase, the item's answer, its closing words, must be there too.

The benchmark is a reference set that fits in memory (``MOST_ITEMS``);
documents are read whole, whatever their number and length.  Null and empty
texts and items match nothing; equal items are all reported.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import read_table

MOST_ITEMS = 200_000
DIMENSIONS, SPARE, PASSAGE = 64, 16, 64
COSINE = 0.2  # at 0.5, one reworded item in a hundred was missed
COPIED, REWORDED, ANSWER_WORDS = 0.8, 0.6, 5
RAREST = 3  # of an item's rarest words, so many must be in place
BUCKETS = 1024  # of terms, in the bit sets that bound what two texts share
GROUP_WORDS = 16_384  # texts are searched together up to so many words
_MARKS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_MARKS).split()


@dataclass
class LatentItems:
    """The benchmark in latent space: term numbers, term vectors, and items by window length.

    The last vector is zero and stands for all other words, numbered -1.
    """

    terms: dict[bytes, int]
    vectors: np.ndarray
    by_length: dict[int, tuple[list[int], np.ndarray, _Bounds]]
    items: list[tuple[int, list[int]]]


def _window_length(words: int) -> int:
    """Items share window lengths in steps of a third, so that few lengths serve all; each is a multiple of four."""
    return 4 * max(1, round(1.34 ** round(np.log(max(words, 1)) / np.log(1.34)) / 4))


def _numbered(texts: pa.Array, terms: dict[bytes, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts with words: their places in ``texts``, their lengths, and the term numbers of all their words."""
    places, parts, held = [], [], 0
    for k, text in enumerate(texts):
        words = words_of(text.as_py())
        if words:
            places.append(k)
            parts.append(np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words)))
            held += len(words)
        if held >= GROUP_WORDS:
            yield np.array(places), np.array([len(p) for p in parts]), np.concatenate(parts)
            places, parts, held = [], [], 0
    if places:
        yield np.array(places), np.array([len(p) for p in parts]), np.concatenate(parts)


def _add_passages(gram: np.ndarray, often: np.ndarray, lengths: np.ndarray, at: np.ndarray, seed: np.ndarray) -> int:
    """Add a group's passages to the term counts and to the Gram matrix times ``seed``; returns their number."""
    passages = -(-lengths // PASSAGE)
    word = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(np.cumsum(passages) - passages, lengths) + word // PASSAGE
    known = at >= 0
    # Equal (term, passage) keys are neighbours once sorted: their number is the term's frequency.
    count = int(passages.sum())
    keys = np.sort(at[known].astype(np.int64) * count + passage[known])
    if not len(keys):
        return count
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    times = np.sqrt(np.diff(np.append(edge, len(keys)))).astype(np.float32)[:, None]
    term, passage = np.divmod(keys[edge], count)
    heads = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]))
    often[term[heads]] += np.diff(np.append(heads, len(term)))
    by_passage = np.argsort(passage, kind="stable")
    rows = seed.take(term[by_passage], axis=0)
    rows *= times[by_passage]
    starts = np.flatnonzero(np.concatenate([[True], np.diff(passage[by_passage]) != 0]))
    seen = np.zeros((count, seed.shape[1]), np.float32)
    seen[passage[by_passage][starts]] = np.add.reduceat(rows, starts)
    seen.take(passage, axis=0, out=rows)
    rows *= times
    gram[term[heads]] += np.add.reduceat(rows, heads)
    return count


def _sketch_passages(docs: DataFrame, terms: dict[bytes, int], seed: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of passages, passages per term, and the passages' Gram matrix times ``seed``."""
    shared = docs.sparkSession.sparkContext.broadcast((terms, seed))

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, seed = shared.value
        count, often, gram = 0, np.zeros(len(terms)), np.zeros(seed.shape)
        for batch in batches:
            for _, lengths, at in _numbered(batch.column("text"), terms):
                count += _add_passages(gram, often, lengths, at, seed)
        some = np.flatnonzero(often)
        rows = pa.FixedSizeListArray.from_arrays(pa.array(gram[some].ravel()), seed.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.record_batch([pa.array([*some, -1], pa.int64()), pa.array([*often[some], count], pa.float64()), pa.concat_arrays([rows, pa.array([None], rows.type)])], ["term", "often", "gram"])

    sums = [F.sum(F.col("gram")[k]).alias(f"g{k}") for k in range(seed.shape[1])]
    table = docs.select("text").mapInArrow(sketched, "term long, often double, gram array<double>").groupBy("term").agg(F.sum("often").alias("often"), *sums).toPandas()
    count = int(table.loc[table["term"] < 0, "often"].sum())
    table = table[table["term"] >= 0]
    often, gram = np.zeros(len(terms)), np.zeros(seed.shape)
    often[table["term"]] = table["often"]
    gram[table["term"]] = table.iloc[:, 2:].to_numpy(float)
    return count, often, gram


def latent_items(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> LatentItems:
    """Learn the latent space from all ``docs`` and place the ``benchmark`` items (item_id, text) in it."""
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null").orderBy("item_id", "text").limit(MOST_ITEMS + 1).collect()
    if len(rows) > MOST_ITEMS:
        raise ValueError(f"more than {MOST_ITEMS} benchmark items: search them in parts")
    worded = [(r["item_id"], w) for r in rows if (w := words_of(r["text"]))]
    terms = {w: k for k, w in enumerate(dict.fromkeys(w for _, ws in worded for w in ws))}
    items = [(item_id, [terms[w] for w in ws]) for item_id, ws in worded]
    if not terms:
        return LatentItems({}, np.zeros((0, 1)), {}, [])
    size = min(dimensions + SPARE, len(terms))
    seed = np.random.default_rng(7).standard_normal((len(terms), size)).astype(np.float32)
    count, often, gram = _sketch_passages(docs, terms, seed)
    idf = np.log((count + 1) / (often + 1)) + 0.1
    # Weighting rows and columns of the Gram matrix by idf turns counts into TF-IDF after the fact.
    image, probe = gram * idf[:, None], seed / idf[:, None]
    shift = 1e-6 * np.linalg.norm(image) + 1e-9
    core = probe.T @ image + shift * probe.T @ probe
    values, basis = np.linalg.eigh((core + core.T) / 2)
    half = (image + shift * probe) @ (basis / np.sqrt(np.maximum(values, values.max() * 1e-10)))
    directions = np.linalg.svd(half, full_matrices=False)[0][:, :dimensions]
    vectors = np.vstack([directions * idf[:, None], np.zeros((1, directions.shape[1]))]).astype(np.float32)

    by_length: dict[int, list[int]] = {}
    for k, (_, words) in enumerate(items):
        by_length.setdefault(_window_length(len(words)), []).append(k)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)
    placed = {n: (ks, unit(np.stack([vectors[items[k][1]].sum(0) for k in ks])), _Bounds([items[k][1] for k in ks], often)) for n, ks in by_length.items()}
    return LatentItems(terms, vectors, placed, items)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    where: dict[int, int] = {}
    for k, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << k
    full = row = (1 << len(a)) - 1
    for word in b:
        hit = row & where.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _holds(words: list[int], run: list[int]) -> bool:
    return any(words[k : k + len(run)] == run for k in range(len(words) - len(run) + 1))


def _least(share: float, words: np.ndarray) -> np.ndarray:
    """The fewest words that are ``share`` of so many."""
    return np.ceil(share * words - 1e-9).astype(np.int64)


def _packed(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A bit set of ``BUCKETS`` per run of term numbers, the runs lying one after another up to ``ends``."""
    bits = np.zeros((len(ends), BUCKETS), bool)
    run = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    known = words >= 0
    bits[run[known], words[known] % BUCKETS] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _runs(words: np.ndarray) -> np.ndarray:
    """A hash of every ``ANSWER_WORDS`` words in a row."""
    n = max(len(words) - ANSWER_WORDS + 1, 0)
    words = words.astype(np.uint64)
    return sum((words[k : k + n] * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % 2**64) for k in range(ANSWER_WORDS)), np.zeros(n, np.uint64))


class _Bounds:
    """Upper bounds of what a place can have in common with the items of one window length.

    Terms share buckets, so a bound may be too high but never too low: nothing
    is dropped that the comparison in order would accept.
    """

    def __init__(self, items: list[list[int]], often: np.ndarray):
        self.lengths = np.array([len(w) for w in items])
        self.used = np.zeros(len(often) + 1, bool)  # the last stands for other words, numbered -1
        self.used[np.concatenate(items)] = True
        self.words = _packed(np.concatenate(items), np.cumsum(self.lengths))
        self.alike = self.lengths - np.bitwise_count(self.words).sum(1)  # words beyond the first of their bucket
        self.copied, self.reworded = _least(COPIED, self.lengths), _least(REWORDED, self.lengths)
        self.rare_copied, self.rare_reworded = self._rare(items, self.copied, often), self._rare(items, self.reworded, often)
        self.answers = np.unique(np.concatenate([_runs(np.array(w[-ANSWER_WORDS:])) for w in items]))

    def _rare(self, items: list[list[int]], least: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, int]:
        """Terms, and how many of them a place must hold if ``least`` words of any item are there.

        An item may lack ``len - least`` words.  Of its rarest words, so many
        and ``RAREST`` more, at least ``RAREST`` are in place.
        """
        rare = np.zeros(len(often) + 1, bool)
        for words, wanted in zip(map(np.array, items), least.tolist(), strict=True):
            rare[words[np.lexsort((words, often[words]))][: len(words) - wanted + min(RAREST, wanted)]] = True
        return rare, min(RAREST, int(least.min()))

    def open_places(self, at: np.ndarray, runs: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether any item may be in each place, and whether the answer of any may."""

        def holds(marked: np.ndarray, least: int) -> np.ndarray:
            seen = np.concatenate([[0], np.cumsum(marked[at], dtype=np.int32)])
            return seen[high] - seen[low] >= least

        answered = np.ones(len(low), bool)
        if self.lengths.min() >= ANSWER_WORDS:
            seen = np.zeros(len(at) + 1, np.int32)
            seen[1 : len(runs) + 1] = np.isin(runs, self.answers)
            seen = np.cumsum(seen)
            answered = seen[np.maximum(high - ANSWER_WORDS + 1, low)] > seen[low]
        possible = holds(self.rare_copied[0], self.rare_copied[1]) & holds(self.used, int(self.copied.min()))
        if answered.any():
            possible |= answered & holds(*self.rare_reworded) & holds(self.used, int(self.reworded.min()))
        return possible, answered

    def possible(self, places: np.ndarray, answered: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Whether the item may be in the place, pair by pair."""
        common = np.bitwise_count(places & self.words[item]).sum(1) + self.alike[item]
        return common >= np.where(answered, self.reworded[item], self.copied[item])


def _near_windows(at: np.ndarray, runs: np.ndarray, lengths: np.ndarray, window: int, items: np.ndarray, bounds: _Bounds, vectors: np.ndarray) -> Iterator[tuple[int, int, int, int, int, float]]:
    """(text, first word, begin and end of the place to compare, item, cosine) where a window of a group's texts is close to an item.

    Texts are cut into blocks of a quarter window, whose vectors are summed
    once; each four neighbouring blocks are a window.  An item is compared
    with a window and half a window on both sides of it.
    """
    step = window // 4
    blocks = np.maximum(-(-lengths // step), 4)
    first = np.cumsum(blocks) - blocks
    text = np.repeat(np.arange(len(lengths)), blocks)
    word = (np.arange(len(text)) - first[text]) * step
    begin, margin = (np.cumsum(lengths) - lengths)[text], window // 2 + 2
    low, high = begin + np.clip(word - margin, 0, lengths[text]), begin + np.minimum(word + window + margin, lengths[text])
    possible, answered = bounds.open_places(at, runs, low, high)
    for back in (1, 2, 3):  # a window that starts here would run into the next text
        possible[first + blocks - back] = False
    starts = np.flatnonzero(possible)
    if not len(starts):
        return
    grid = np.full(len(text) * step, -1, np.int32)
    grid[np.arange(len(at)) + np.repeat(first * step - (np.cumsum(lengths) - lengths), lengths)] = at
    grid = grid.reshape(-1, step)
    reach = -(-margin // step)  # blocks on each side of a window that its place runs into
    size = max(min(4_000_000 // len(items), 16_384), 1)
    for some in np.array_split(starts, -(-len(starts) // size)):
        used, place = np.unique(some[:, None] + np.arange(4), return_inverse=True)
        view = vectors[grid[used]].sum(1)[place.reshape(-1, 4)].sum(1)
        view /= np.maximum(np.sqrt(np.einsum("ij,ij->i", view, view)), 1e-9)[:, None]
        near = view @ items.T
        i, j = np.nonzero(near >= COSINE)
        if not len(i):
            continue
        close, i_close = np.unique(i, return_inverse=True)
        used, place = np.unique(np.clip(some[close][:, None] + np.arange(-reach, 4 + reach), 0, len(grid) - 1), return_inverse=True)
        packed = _packed(grid[used].ravel(), np.arange(1, len(used) + 1) * step)
        around = np.bitwise_or.reduce(packed[place.reshape(len(close), -1)], axis=1)
        for part in np.array_split(np.arange(len(i)), len(i) // 20_000 + 1):
            part = part[bounds.possible(around[i_close[part]], answered[some[i[part]]], j[part])]
            k = some[i[part]]
            yield from zip(text[k].tolist(), word[k].tolist(), low[k].tolist(), high[k].tolist(), j[part].tolist(), near[i[part], j[part]].tolist(), strict=True)


def leaks_in(texts: pa.Array, latent: LatentItems) -> list[list[tuple[int, int, float, float]]]:
    """Per text, (item_id, first word, cosine, share of the item's words in order) of every item found in it."""
    found: list[list[tuple[int, int, float, float]]] = [[] for _ in texts]
    if not latent.items:
        return found
    for places, lengths, at in _numbered(texts, latent.terms):
        best: dict[tuple[int, int], tuple[int, int, float, float]] = {}
        runs = _runs(at)
        for window, (numbers, vectors, bounds) in latent.by_length.items():
            for text, start, low, high, item, cosine in _near_windows(at, runs, lengths, window, vectors, bounds, latent.vectors):
                item_id, wanted = latent.items[numbers[item]]
                place = at[low:high].tolist()
                share = common_subsequence(wanted, place) / len(wanted)
                if share < REWORDED or share <= best.get((text, numbers[item]), (0, 0, 0, 0.0))[3]:
                    continue
                if share >= COPIED or _holds(place, wanted[-ANSWER_WORDS:]):
                    best[text, numbers[item]] = (item_id, start, cosine, share)
        for (text, _), leak in best.items():
            found[places[text]].append(leak)
    return [sorted(leaks) for leaks in found]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, first_word, cosine, common_share``."""
    shared = docs.sparkSession.sparkContext.broadcast(latent_items(docs, benchmark))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        for batch in batches:
            rows = [(doc_id, *leak) for doc_id, leaks in zip(batch.column("doc_id").to_pylist(), leaks_in(batch.column("text"), shared.value), strict=True) for leak in leaks]
            yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["doc_id", "item_id", "first_word", "cosine", "common_share"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, item_id long, first_word long, cosine double, common_share double")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(latent_items(docs, benchmark))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([not leaks for leaks in leaks_in(batch.column("text"), shared.value)], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
