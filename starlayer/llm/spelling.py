"""Spelling variants: words one edit apart, grouped under their most frequent form.

Near words are found by walking a trie of all words, relationally.  Two words
one edit apart agree either up to the middle or from the middle on, so the
trie holds the second halves of all words, and, read from the end, the first
halves.  Each word starts a state at every node on its own path from the
middle; there it takes one edit (another letter, or one letter less) and then
follows the edges that its remaining letters name.  A level of the walk is one
join of all states with the edge table; states that reach the end of a word
are near words.  An edge row holds all letters that lead from a node to the
same two letters, so a level covers three letters and most wrong edits end in
the first one.

Words over ``TRIE_WORD`` letters would take very many levels.  They are joined
by hashes of what is left without one letter, and compared afterwards.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.common import stored
from starlayer.llm.hashing import mixed

TRIE_WORD = 48  # letters
_LOWER = bytes(range(256)).lower()  # A-Z alone; bytes beyond ASCII stay
_END = "\0"  # follows the last letter of a word
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: runs of Latin letters in the texts of ``docs``, A-Z taken as a-z.

    Words have at least ``min_length`` letters and ``min_count`` occurrences.
    Null texts have none; repeated rows count each time.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter[str] = Counter()
            for text in batch.column(0).cast(pa.binary()):
                words.update(runs.findall((text.as_py() or b"").translate(_LOWER).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letters(word: Column, start: Column, n: int) -> Column:
    """``n`` letters of ``word`` after the first ``start``, with end marks behind the last."""
    return F.rpad(F.substring(word, start + 1, F.lit(n)), n, _END)


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word as read from its start and from its end; ``half``: letters before the part that the trie holds."""
    size = F.length("word")
    ways = F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("path"), F.floor(size / 2).cast("int").alias("half")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("path"), F.ceil(size / 2).cast("int").alias("half")),
    )
    return words.select("n", F.inline(ways)).withColumn("size", F.length("path"))


def trie_edges(words: DataFrame) -> DataFrame:
    """``backward, node, ahead, letters``: the letters that lead from ``node`` to the two letters ``ahead``."""
    steps = _both_ways(words).select("backward", "path", F.explode(F.sequence("half", "size")).alias("at"))
    rows = steps.select("backward", F.left("path", F.col("at")).alias("node"), _letters(F.col("path"), F.col("at") + 1, 2).alias("ahead"), _letters(F.col("path"), F.col("at"), 1).alias("letter"))
    return rows.groupBy("backward", "node", "ahead").agg(F.collect_set("letter").alias("letters"))


def first_states(words: DataFrame) -> DataFrame:
    """Every word at every node of its own path, about to take an edit there.

    A state wants ``letter`` next, or with ``swap`` any later letter of the
    alphabet instead of it.  Of a run of equal letters only the last one is left out.
    """
    path, at, size = F.col("path"), F.col("at"), F.col("size")
    here, after = _letters(path, at, 1), _letters(path, at + 1, 1)
    # Without one letter, a word of even size is compared from one letter earlier, or later from the end.
    backward, shorter_half = F.col("backward"), F.floor((size - 1) / 2).cast("int")
    before = F.when(at > 0, F.substring(path, at, F.lit(1))).otherwise(_END)
    dropped = F.when(backward, (at >= size - shorter_half) & (before != here)).otherwise((at >= shorter_half) & (after != here))
    edits = F.array(
        F.when(at >= F.col("half"), F.struct(F.lit(True).alias("swap"), here.alias("letter"), _letters(path, at + 1, 2).alias("ahead"))),
        F.when(dropped, F.struct(F.lit(False).alias("swap"), after.alias("letter"), _letters(path, at + 2, 2).alias("ahead"))),
    )
    nodes = _both_ways(words).select("*", F.explode(F.sequence(F.least("half", shorter_half), size - 1)).alias("at"))
    return nodes.select("backward", "path", "n", "at", F.left(path, at).alias("node"), F.inline(F.array_compact(edits)))


def _walked(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow one edge row with states that have taken their edit; ``edited`` is the word they spell, ``at`` how far it is confirmed."""
    edited, at = F.col("edited"), F.col("at")
    ready = states.select("*", F.left(edited, at).alias("node"), _letters(edited, at, 1).alias("letter"), _letters(edited, at + 1, 2).alias("ahead"))
    met = ready.join(edges, ["backward", "node", "ahead"]).where(F.array_contains("letters", F.col("letter")))
    return met.select(*[c for c in states.columns if c != "at"], (at + 3).alias("at"))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """``word, n, other``: each pair of ``words`` (word, n) one edit apart, once."""
    edges = stored(trie_edges(words), "edges")
    path, at, letter = F.col("path"), F.col("at"), F.col("letter")
    choices = F.when(F.col("swap"), F.filter("letters", lambda c: (c > letter) & (c != _END))).otherwise(F.filter("letters", lambda c: c == letter))
    begun = first_states(words).join(edges, ["backward", "node", "ahead"]).select("backward", "path", "n", "at", "swap", F.explode(choices).alias("letter"))
    rest = F.when(F.col("swap"), F.concat(letter, F.substring(path, at + 2, F.length(path)))).otherwise(F.substring(path, at + 2, F.length(path)))
    states = begun.select("backward", "path", "n", F.concat(F.left(path, at), rest).alias("edited"), (at + 3).alias("at"))
    ended = None
    while True:
        states = stored(states, "states")
        # An edge that ends in an end mark has confirmed the whole word.
        done = states.where(at > F.length("edited"))
        ended = done if ended is None else ended.unionByName(done)
        going = states.where(at <= F.length("edited"))
        if going.isEmpty():
            break
        states = _walked(going, edges)
    forward = lambda c: F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c))
    return ended.select(forward("path").alias("word"), "n", forward("edited").alias("other"))


def _without_each_letter(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash of ``word``, then of what is left without letter 0, 1, ...; and the letter left out (-1 for none)."""
    letters = mixed(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    powers = np.full(len(letters), _MULTIPLIER, np.uint64)
    powers[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.multiply.accumulate(powers))])
    shorter = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
    return np.append(sums[-1], shorter).view(np.int64), np.arange(-1, len(letters))


def long_neighbours(words: DataFrame) -> DataFrame:
    """``word, n, other``, as ``trie_neighbours``, by joining hashes; for few, long words."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word, word_id in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys, left_out = _without_each_letter(word)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), word_id.as_py())), pa.array(np.full(len(keys), len(word))), pa.array(left_out), pa.array(keys)], ["id", "size", "left_out", "key"])

    named = words.withColumn("id", F.xxhash64("word"))
    keys = stored(named.select("word", "id").mapInArrow(hashes, "id long, size long, left_out long, key long"), "keys")
    whole, less = keys.where("left_out < 0").select(F.col("id").alias("b"), "key"), keys.where("left_out >= 0")
    swapped = less.select(F.col("id").alias("a"), "size", "left_out", "key").join(less.select(F.col("id").alias("b"), "size", "left_out", "key"), ["size", "left_out", "key"]).where("a < b")
    pairs = swapped.select("a", "b").unionByName(less.select(F.col("id").alias("a"), "key").join(whole, "key").select("a", "b")).distinct()
    found = pairs.join(named.withColumnRenamed("id", "a"), "a").join(named.select(F.col("id").alias("b"), F.col("word").alias("other")), "b")
    return found.select("word", "n", "other")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of ``words`` (word, n) one edit apart, in both directions."""
    size = F.length("word")
    longer = F.greatest(size, F.length("other")) > TRIE_WORD
    pairs = trie_neighbours(words.where(size <= TRIE_WORD)).unionByName(long_neighbours(words.where(size >= TRIE_WORD)).where(longer))
    pairs = stored(pairs.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"), "near").select("word", "n", "other", "other_n")
    return pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (word, n; one row per word).

    Words are near if one inserted, deleted or replaced letter sets them apart.
    A word's form is its most frequent near word (ties: the smallest) if that
    occurs at least ``ratio`` times as often, else null; its root is where the
    forms lead in the end, or the word itself.
    """
    words = stored(words.select("word", "n").where("word is not null"), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    fits = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.form")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n")), "forms")
    # Each round doubles the way to the root; counts grow by the ratio at each step, so few rounds do.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
