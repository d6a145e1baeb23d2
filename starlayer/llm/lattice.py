"""Language-model scores from a subword lattice.

A word can be built from the pieces of an existing subword vocabulary in many
ways.  The lattice of a word has one arc per piece and place; a forward
recursion in log space sums over all paths, which gives the word's marginal
probability instead of that of its best segmentation.  One more arc spans the
whole word and weighs as much as the corpus has seen it.  With ``c`` the
word's count, ``N`` all tokens and ``V`` distinct tokens of the training
documents, and ``L`` the marginal over pieces, a word has probability

    P = (c + V * L) / (N + V)

so frequent words go by their counts and new ones by their parts.  Texts of
one language share their words, so each group of documents (``lang``) has
its own counts on top of the common ones, ``(c_g + V_g * P) / (N_g + V_g)``,
and a text's probability sums over the groups it may belong to.  Groups are
learnt from; the group of a text that is scored is never looked at.  The
vocabulary is given; the weights of its pieces are fitted by expectation
maximisation to the distinct words of all training documents.

Words are the runs of bytes other than ASCII white space with A-Z in lower
case; every document closes with an end token.  Null and empty texts consist
of that token alone.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import by_row, id_remainder, read_table, stored

VOCABULARY_FILE = "piece_bpe_32k.model"
HELD_OUT, FOLDS = 2, 7
COMMON_WORDS, LONGEST_COMMON = 100_000, 40
HELD_WORDS = 300_000
GROUPS = 7
PASSES = 2
_OTHER = "￿"  # stands for each character that no piece covers
_CHARACTERS = 0x110000


def read_pieces(path: str | None = None) -> dict[str, float]:
    """Lower-case pieces of a vocabulary file with starting weights from its scores, which rank them."""
    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {p: model.get_score(i) for i in usable if (p := model.id_to_piece(i)) == p.lower() and "▁" not in p[1:]}
    ranked = sorted(pieces, key=pieces.get, reverse=True)
    weights = {p: 1 / (rank + 100) for rank, p in enumerate(ranked)} | {_OTHER: 1e-3, "▁": 1e-2}
    total = sum(weights.values())
    return {p: w / total for p, w in weights.items()}


class Lattice:
    """All segmentations of words into weighted pieces."""

    def __init__(self, weights: dict[str, float]):
        self.arcs = ahocorasick.Automaton()
        for k, (piece, weight) in enumerate(weights.items()):
            self.arcs.add_word(piece, (len(piece), math.log(weight) - (math.log(_CHARACTERS) if piece == _OTHER else 0), k))
        self.arcs.make_automaton()
        self.letters = {p for p in weights if len(p) == 1}

    def _text(self, word: str) -> str:
        return "▁" + (word if self.letters.issuperset(word) else "".join(c if c in self.letters else _OTHER for c in word))

    def log_marginal(self, word: str) -> float:
        """Natural logarithm of the word's probability over all its segmentations."""
        text, log1p, exp = self._text(word), math.log1p, math.exp
        forward = [0.0] + [-math.inf] * len(text)
        for end, (n, weight, _) in self.arcs.iter(text):
            new, old = forward[end + 1 - n] + weight, forward[end + 1]
            if new > old:
                new, old = old, new
            forward[end + 1] = old + log1p(exp(new - old)) if new > -745 else old
        return forward[-1]

    def add_expected(self, word: str, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each piece occurs in the word, on average over its segmentations."""
        text, log1p, exp = self._text(word), math.log1p, math.exp
        forward, arcs = [0.0] + [-math.inf] * len(text), []
        for end, (n, weight, k) in self.arcs.iter(text):
            start = end + 1 - n
            new, old = forward[start] + weight, forward[end + 1]
            if new == -math.inf:
                continue
            arcs.append((start, end + 1, weight, k))
            if new > old:
                new, old = old, new
            forward[end + 1] = old + (log1p(exp(new - old)) if new > -math.inf else 0.0)
        share = [0.0] * len(text) + [1.0]  # of the paths, that pass through each place
        for start, end, weight, k in reversed(arcs):
            if part := share[end] * exp(forward[start] + weight - forward[end]):
                share[start] += part
                counts[k] += part


@dataclass
class LatticeModel:
    """Table of all words (word, trained, and log10_p in each group), and the totals behind it.

    The arrays have one entry per group: share of documents, and log10 of the end token's probability.
    """

    words: DataFrame
    tokens: int
    distinct: int
    documents: int
    shares: np.ndarray
    log_end: np.ndarray


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def count_words(docs: DataFrame, in_training: str, groups: list[str]) -> DataFrame:
    """``word, trained, by_group``: every distinct word with its counts in the documents where ``in_training`` holds.

    Documents whose ``lang`` is not among ``groups`` count as one more group.
    """
    n = len(groups) + 1

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, other = [Counter() for _ in range(n)], set()

        def rows() -> Iterator[pa.RecordBatch]:
            for k, words in [*enumerate(seen), (n, dict.fromkeys(other, 0))]:
                yield pa.record_batch([pa.array(list(words), pa.binary()), pa.array([k] * len(words), pa.int32()), pa.array(list(words.values()), pa.int64())], ["word", "part", "times"])
                words.clear()
            other.clear()

        for batch in batches:
            for text, group in zip(batch.column("text"), batch.column("part").to_pylist(), strict=True):
                (other if group is None else seen[group]).update(_words(text.as_py()))
                if sum(map(len, seen)) + len(other) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    part = F.coalesce(F.array_position(F.lit(groups), F.col("lang")) - 1, F.lit(-1)) if groups else F.lit(-1)
    rows = docs.select(F.when(F.expr(in_training), F.when(part < 0, n - 1).otherwise(part)).cast("int").alias("part"), "text")
    sums = [F.coalesce(F.sum(F.when(F.col("part") == k, F.col("times"))), F.lit(0)) for k in range(n)]
    return rows.mapInArrow(counted, "word binary, part int, times long").groupBy("word").agg(F.sum("times").alias("trained"), F.array(*sums).alias("by_group"))


def fit_pieces(words: DataFrame, weights: dict[str, float], passes: int = PASSES) -> dict[str, float]:
    """Weights after ``passes`` rounds of expectation maximisation over all distinct training words."""
    names = list(weights)
    for _ in range(passes):
        shared = words.sparkSession.sparkContext.broadcast(weights)

        def expected(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice, counts = Lattice(shared.value), np.zeros(len(shared.value))
            for batch in batches:
                for word in batch.column("word").to_pylist():
                    lattice.add_expected(word.decode(), counts)
            some = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(some), pa.array(counts[some])], ["piece", "expected"])

        rows = words.where("trained > 0").select("word").mapInArrow(expected, "piece long, expected double").groupBy("piece").agg(F.sum("expected")).collect()
        counts = np.full(len(names), 0.01)  # keeps every piece possible
        for piece, value in rows:
            counts[piece] += value
        weights = dict(zip(names, (counts / counts.sum()).tolist(), strict=True))
    return weights


def train_lattice(docs: DataFrame, in_training: str, vocabulary: str | None = None) -> LatticeModel:
    """Count the words of all documents, fit the pieces, and score every distinct word once."""
    docs = docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string"))
    learnt = docs.where(in_training)
    sizes = {r["lang"]: r["count"] for r in learnt.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(GROUPS + 1).collect()}
    groups, documents = [g for g in sizes if g is not None][:GROUPS], learnt.count()
    ends = np.array([*(sizes[g] for g in groups), documents - sum(sizes[g] for g in groups)], float)
    counts = stored(count_words(docs, in_training, groups), "word-counts")
    each = [f(F.col("by_group")[k]) for k in range(len(ends)) for f in (lambda c: F.coalesce(F.sum(c), F.lit(0)), lambda c: F.count_if(c > 0))]
    tokens, distinct, *by_group = counts.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0), *each).first()
    tokens, distinct = tokens + documents, distinct + (documents > 0)
    all_new, group_tokens, group_new = max(distinct, 1), np.array(by_group[::2]) + ends, np.array(by_group[1::2], float) + 1
    shared = docs.sparkSession.sparkContext.broadcast(fit_pieces(counts, read_pieces(vocabulary)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for batch in batches:
            parts = np.array([lattice.log_marginal(w.decode()) for w in batch.column("word").to_pylist()])
            with np.errstate(divide="ignore"):
                common = np.logaddexp(np.log(batch.column("trained").to_numpy().astype(float)), math.log(all_new) + parts) - math.log(tokens + all_new)
                own = np.log(batch.column("by_group").flatten().to_numpy().astype(float).reshape(-1, len(ends)))
            log_p = np.logaddexp(own, np.log(group_new) + common[:, None]) - np.log(group_tokens + group_new)
            values = pa.ListArray.from_arrays(np.arange(0, log_p.size + 1, len(ends), dtype=np.int32), pa.array((log_p / math.log(10)).ravel().astype(np.float32)))
            yield pa.record_batch([batch.column("word"), batch.column("trained"), values], ["word", "trained", "log10_p"])

    words = stored(counts.mapInArrow(scored, "word binary, trained long, log10_p array<float>"), "word-scores")
    end = (ends + group_new * max(documents, 0.5) / (tokens + all_new)) / (group_tokens + group_new)
    return LatticeModel(words, tokens, distinct, documents, (ends + 0.5) / (ends + 0.5).sum(), np.log10(end))


def _common_words(words: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The words seen most often, ``most`` at the most: all above a count that a histogram of counts gives."""
    short = words.where((F.octet_length("word") <= LONGEST_COMMON) & (F.col("trained") > 0))
    size = F.floor(8 * F.log2("trained"))
    total, least = 0, 0
    for row in sorted(short.groupBy(size.alias("size")).count().collect(), reverse=True):
        total, least = total + row["count"], row["size"]
        if total > most:
            least += 1
            break
    return short.where(size >= least)


def score_documents(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every text.

    ``base_score`` is the add-one unigram score for comparison.  The most
    common words, a fixed number, are broadcast and summed where the text is
    read; only the rest meets the word table in a join, so no word is hot.
    Rows whose ids repeat or are null are scored one by one.
    """
    return by_row(docs, ["text"], lambda rows: _score_rows(rows, model))


def _score_rows(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """The scores of texts with unique ids."""
    spread, n = model.tokens + model.distinct + 1, len(model.shares)
    common = _common_words(model.words).toPandas()
    table = np.array([*common["log10_p"], np.zeros(n)], np.float32).reshape(-1, n)
    shared = docs.sparkSession.sparkContext.broadcast((common["word"].map(bytes).tolist(), common["trained"].to_numpy(float), table))
    sums = ["n_tokens", "n_known", "base", *(f"score_{k}" for k in range(n))]
    kinds = {"doc_id": pa.int64(), "word": pa.binary(), "times": pa.int64()} | {c: pa.float64() for c in sums}

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, trained, log_p = shared.value
        place, rest = {w: i for i, w in enumerate(names)}, len(names)
        known, base = np.append(trained > 0, False), np.append(np.log10(trained + 1) - math.log10(spread), 0.0)
        for batch in batches:
            out = {c: [] for c in kinds}
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                words = _words(text.as_py())
                at = np.array([place.get(w, rest) for w in words], np.int64)
                rare = Counter([words[i] for i in np.flatnonzero(at == rest)])
                # A document without rare words carries a key that no word equals, one of its own.
                keys = list(rare) or [b" %d" % (doc_id or 0)]
                out["doc_id"] += [doc_id] * len(keys)
                out["word"] += keys
                out["times"] += rare.values() or [0]
                zeros = [0.0] * (len(keys) - 1)
                for c, value in zip(sums, (len(words), known[at].sum(), base[at].sum(), *log_p[at].sum(0, dtype=float)), strict=True):
                    out[c] += [float(value), *zeros]
            yield pa.record_batch([pa.array(out[c], t) for c, t in kinds.items()], list(kinds))

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(summed, "doc_id long, word binary, times long, " + ", ".join(f"{c} double" for c in sums))
    trained, times = F.coalesce("trained", F.lit(0)), F.col("times")
    in_group = [F.sum(F.col(f"score_{k}") + times * F.coalesce(F.col("log10_p")[k], F.lit(0.0))) + float(model.log_end[k] + math.log10(model.shares[k])) for k in range(n)]
    best = F.greatest(*[F.col(f"score_{k}") for k in range(n)], F.lit(-math.inf))
    return (
        rows.join(model.words, "word", "left")
        .groupBy("doc_id")
        .agg(
            (F.sum("n_tokens") + 1).cast("long").alias("n_tokens"),
            (F.sum(F.col("n_known") + F.when(trained > 0, times).otherwise(0)) + int(model.documents > 0)).cast("long").alias("n_known"),
            (F.sum(F.col("base") + times * (F.log10(trained + 1) - math.log10(spread))) + math.log10((model.documents + 1) / spread)).alias("base_score"),
            *[total.alias(f"score_{k}") for k, total in enumerate(in_group)],
        )
        .select("doc_id", "n_tokens", "n_known", "base_score", (best + F.log10(sum(F.pow(F.lit(10.0), F.col(f"score_{k}") - best) for k in range(n)))).alias("score"))
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Lattice and unigram scores of every document, learnt from all but the held-out ones."""
    docs = read_table(spark, folder, "documents")
    model = train_lattice(docs, f"crc32(cast(cast(doc_id as string) as binary)) % {FOLDS} <> {HELD_OUT}")
    return score_documents(docs, model).select(
        "doc_id", (id_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
