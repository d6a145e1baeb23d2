"""Licences in texts: template wordings by token automata, and licence names.

A template is licence wording with regions that may be left out or replaced.
It is compiled into an automaton over words, which accepts a passage only if
the mandatory wording stands there word for word.  The automaton starts at
every word, and all runs advance together, so a text is read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import read_table
from starlayer.llm.license_templates import PHRASES, TEMPLATES

MATCHES = "array<struct<kind: string, label: string, first_word: bigint, n_words: bigint>>"
_MATCHES_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
_MARKS = re.compile(r"<<(/?optional|any \d+)>>")
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORDS_ONLY = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, A-Z taken as a-z."""
    return text.translate(_WORDS_ONLY).split()


@dataclass(frozen=True)
class Automaton:
    """``steps[s]``: the next states by word from state s, and those after any word; ``key``: wording that no match lacks."""

    label: str
    steps: list[tuple[dict[bytes, set[int]], set[int]]]
    final: set[int]
    key: bytes


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of ``template``; optional regions may be nested."""
    tokens: list[bytes | None] = []  # None: any word
    skips: dict[int, set[int]] = {}  # states reachable without a word
    opened, runs = [], [[]]
    for i, part in enumerate(_MARKS.split(template)):
        if i % 2 == 0:
            words = words_of(part.encode())
            tokens += words
            if not opened:
                runs[-1] += words
            continue
        runs.append([])
        if part == "optional":
            opened.append(len(tokens))
        elif part == "/optional":
            skips.setdefault(opened.pop(), set()).add(len(tokens))
        else:
            for _ in range(int(part.split()[1])):
                skips.setdefault(len(tokens), set()).add(len(tokens) + 1)
                tokens.append(None)
    if opened or not any(runs):
        raise ValueError(f"template {label}: an optional region isn't closed, or no word is mandatory")

    def reachable(state: int) -> set[int]:
        found, todo = {state}, [state]
        while todo:
            new = skips.get(todo.pop(), set()) - found
            found |= new
            todo += new
        return found

    closures = [reachable(s) for s in range(len(tokens) + 1)]
    steps = []
    for closure in closures:
        by_word, after_any = {}, set()
        for s in closure - {len(tokens)}:
            if tokens[s] is None:
                after_any.add(s + 1)
            else:
                by_word.setdefault(tokens[s], set()).add(s + 1)
        steps.append((by_word, after_any))
    final = {s for s, closure in enumerate(closures) if len(tokens) in closure}
    return Automaton(label, steps, final, b" " + b" ".join(max(runs, key=len)) + b" ")


def automaton_matches(words: list[bytes], automaton: Automaton) -> list[tuple[int, int]]:
    """(first word, number of words) of each accepted passage; the longest from each start, none inside an earlier one."""
    steps, final = automaton.steps, automaton.final
    first_words, any_first = steps[0]
    active: dict[int, int] = {}  # state: earliest start of a run that is there
    accepted: dict[int, int] = {}
    for i, word in enumerate(words):
        if not active and not any_first and word not in first_words:
            continue
        following: dict[int, int] = {}
        for state, start in [*active.items(), (0, i)]:
            by_word, after_any = steps[state]
            for s in by_word.get(word, ()) if not after_any else after_any | by_word.get(word, set()):
                following[s] = min(start, following.get(s, start))
        active = following
        for s in active.keys() & final:
            accepted[active[s]] = i + 1
    out, end = [], 0
    for start in sorted(accepted):
        if start >= end:
            end = accepted[start]
            out.append((start, end - start))
    return out


def phrase_places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word positions of ``phrase`` in ``joined``, words with one space around each."""
    sought, word, seen, at = b" " + phrase + b" ", 0, 0, -1
    while (at := joined.find(sought, at + 1)) >= 0:
        word += joined.count(b" ", seen, at)
        seen = at
        yield word


def license_matches(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """``doc_id, n_words, matches`` per row of ``docs`` (doc_id, text; other columns are ignored).

    ``matches`` lists kind (``wording`` of a template or ``name``), label, first
    word and number of words.  Null and empty texts have no words and no
    matches; repeated rows and null ids are answered row by row.
    """
    automata = [compile_template(label, text) for label, text in templates]
    names = [(b" ".join(words_of(phrase.encode())), label) for phrase, label in phrases]

    def scan(text: bytes | None) -> tuple[int, list[dict]]:
        words = words_of(text or b"")
        joined = b" " + b" ".join(words) + b" "
        found = [("name", label, at, phrase.count(b" ") + 1) for phrase, label in names for at in phrase_places(joined, phrase)]
        for a in automata:
            if a.key in joined:
                found += [("wording", a.label, at, n) for at, n in automaton_matches(words, a)]
        return len(words), [dict(zip(("kind", "label", "first_word", "n_words"), m)) for m in found]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1).cast(pa.binary()):
                n, found = scan(text.as_py())
                counts.append(n)
                matches.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, _MATCHES_TYPE)], ["doc_id", "n_words", "matches"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan_batches, f"doc_id {id_type}, n_words bigint, matches {MATCHES}")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document: names found, labels, and how sure they are.

    ``score`` is 1 where the mandatory wording of a template stands in the
    text, a half where only a licence's name does, else 0.
    """
    names = F.filter("matches", lambda m: m["kind"] == "name")
    labels = lambda matches: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))))
    starts = F.transform(names, lambda m: m["first_word"])
    return license_matches(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.exists("matches", lambda m: m["kind"] == "wording"), 1.0).when(F.size("matches") > 0, 0.5).otherwise(0.0).alias("score"),
        "matches",
    )
