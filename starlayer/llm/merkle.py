"""Document fingerprints from a Merkle tree over sections and paragraphs.

A paragraph is a line, a section a run of lines between empty ones.  A
paragraph's digest covers its bytes, a section's digest those of its
paragraphs, the root those of the sections: equal roots mean equal texts,
and walking down where digests differ leads to the edited paragraphs.

A fingerprint is the root followed by a sketch of the leaves below the
paragraphs, which are short runs of words cut where a word's own hash says
so.  An edit changes only the leaves it touches, so the share of common
leaves tells how alike two texts are, from their fingerprints alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.hashing import prefix_sums, span_hashes, word_spans

SKETCH = 64
ROOT = 32  # hexadecimal digits
SECTIONS = "array<struct<digest: binary, paragraphs: array<binary>>>"
_SECTIONS_TYPE = pa.list_(pa.struct([("digest", pa.binary()), ("paragraphs", pa.list_(pa.binary()))]))
_SECTIONS = re.compile(rb"\n[ \t\r]*\n")


def _digest(parts: list[bytes], level: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16, person=level).digest()


def merkle_tree(text: str | None) -> tuple[bytes, list[tuple[bytes, list[bytes]]]]:
    """The root digest, and each section's digest with those of its paragraphs.

    Sections are cut at empty lines; each keeps the line end that closes it,
    so no two texts share a tree.  A null text counts as empty.
    """
    raw, at, sections = (text or "").encode("utf-8", "surrogatepass"), 0, []
    for cut in [*(m.end() for m in _SECTIONS.finditer(raw)), len(raw)]:
        leaves = [_digest([line], b"paragraph") for line in raw[at:cut].split(b"\n")]
        sections.append((_digest(leaves, b"section"), leaves))
        at = cut
    return _digest([s for s, _ in sections], b"root"), sections


def differing_paragraphs(old: str | None, new: str | None) -> list[tuple[int, int]]:
    """(section, paragraph) of ``new`` whose branch has no equal in ``old``."""
    (old_root, old_sections), (new_root, new_sections) = merkle_tree(old), merkle_tree(new)
    if old_root == new_root:
        return []
    known, leaves = {s for s, _ in old_sections}, {leaf for _, ls in old_sections for leaf in ls}
    return [(i, j) for i, (s, ls) in enumerate(new_sections) if s not in known for j, leaf in enumerate(ls) if leaf not in leaves]


def edited_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """``doc_id, section, paragraph`` of every branch of ``new`` without an equal in the same document of ``old``.

    Both tables have doc_id and ``sections``, as ``add_fingerprints`` returns
    them; no text is needed.  Swapped tables give the removed paragraphs.
    """
    branches = lambda prints: prints.select("doc_id", F.posexplode("sections").alias("section", "branch")).select("doc_id", "section", "branch.*")
    leaves = lambda sections: sections.select("doc_id", "section", F.posexplode("paragraphs").alias("paragraph", "leaf"))
    changed = branches(new).join(branches(old).select("doc_id", "digest"), ["doc_id", "digest"], "left_anti")
    return leaves(changed).join(leaves(branches(old)).select("doc_id", "leaf"), ["doc_id", "leaf"], "left_anti").select("doc_id", "section", "paragraph")


def fingerprint(text: str | None) -> str:
    """Root and sketch: the ``SKETCH`` smallest 32-bit hashes of the leaves, all in hexadecimal."""
    return _fingerprint(text, merkle_tree(text)[0])


def _fingerprint(text: str | None, root: bytes) -> str:
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    starts, ends = word_spans(data)
    leaves = np.zeros(0, np.uint32)
    if len(starts):
        sums = prefix_sums(data)
        cut = span_hashes(sums, starts, ends) % np.uint64(3) == 0
        cut[-1] = True
        last = np.flatnonzero(cut)
        first = np.concatenate([[0], last[:-1] + 1])
        leaves = np.unique((span_hashes(sums, starts[first], ends[last]) >> np.uint64(32)).astype(">u4"))[:SKETCH]
    return root.hex() + leaves.astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of text that two fingerprints have in common, 0 to 1: 1 for equal roots only, else estimated from the sketches."""
    if a[:ROOT] == b[:ROOT]:
        return 1.0
    one, two = ({f[i : i + 8] for i in range(ROOT, len(f), 8)} for f in (a, b))
    # The smallest hashes of the union are a fair sample of all leaves of both texts.
    full = [max(s) for s in (one, two) if len(s) == SKETCH]
    union = {x for x in one | two if not full or x <= min(full)}
    common = len(one & two & union)
    # Unequal roots differ somewhere, even where the samples are equal.
    return 2 * common / (len(union) + common + (common == len(union))) if union else 0.0


def add_fingerprints(docs: DataFrame, columns: dict[str, str], alike: dict[str, tuple[str, str]] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with a fingerprint per text column, the digests below its root, and the likeness of chosen pairs.

    ``columns`` maps new columns to text columns, ``alike`` new columns to
    pairs of fingerprints; columns in ``drop`` are left out of the result.
    The digests of ``x`` are in ``x_sections``, for ``edited_paragraphs``.
    """
    alike, keep = alike or {}, [f for f in docs.schema.fields if f.name not in {*drop, *columns, *(alike or {})}]

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, trees = {}, {}
            for new, old in columns.items():
                texts = batch.column(old).to_pylist()
                grown = [merkle_tree(t) for t in texts]
                prints[new] = [_fingerprint(t, root) for t, (root, _) in zip(texts, grown, strict=True)]
                if new not in drop:
                    trees[f"{new}_sections"] = pa.array([[{"digest": d, "paragraphs": ls} for d, ls in sections] for _, sections in grown], _SECTIONS_TYPE)
            near = {new: pa.array([likeness(*ab) for ab in zip(prints[a], prints[b], strict=True)], pa.float64()) for new, (a, b) in alike.items()}
            out = {f.name: batch.column(f.name) for f in keep} | {k: pa.array(v, pa.string()) for k, v in prints.items() if k not in drop} | trees | near
            yield pa.record_batch(list(out.values()), list(out))

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"`{c}` string" for c in columns if c not in drop] + [f"`{c}_sections` {SECTIONS}" for c in columns if c not in drop] + [f"`{c}` double" for c in alike]
    return docs.mapInArrow(marked, ", ".join(schema))
