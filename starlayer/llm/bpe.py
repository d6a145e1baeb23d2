"""Byte-pair encoding and decoding with the vocabulary of a public tokenizer file.

A word starts as a doubly linked list of byte symbols.  A priority queue
holds the merge rank of each neighbouring pair; the lowest rank (leftmost on
a tie) is merged, its new neighbours are queued, and entries whose pair has
changed since are skipped when they surface.  Words are independent of each
other, so each Python worker keeps the ids of words it has seen, up to a
fixed number, and documents are encoded whole on every executor.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.common import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 150_000
# Control characters that str.split() takes for white space but \s in the file's patterns does not.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_SPACES = regex.compile(r"\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class BytePairCodec:
    """Encoder and decoder for a tokenizer file of the word-end kind.

    Texts are put in composed form and lower case, cut by the file's own
    pattern, and each piece's last symbol carries the word-end suffix.  The
    strings of special tokens found in a text become those tokens.  Null and
    empty texts have no tokens.
    """

    def __init__(self, spec: dict):
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("not a byte-pair vocabulary with word ends and plain decoding")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for token, i in [*vocab.items(), *special.items()]:
            self.strings[i] = token.encode()
        symbols = byte_symbols()
        self.first = [vocab[s] for s in symbols]
        self.last = [vocab[s + suffix] for s in symbols]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.words, self.parts = _Remembered(self._word), _Remembered(self._piece)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to one piece's symbols, lowest rank first, leftmost first."""
        n = len(ids)
        if n < 2:
            return ids
        merges, after, before = self.merges, [*range(1, n), -1], [*range(-1, n - 1)]
        ranks = [merges.get(pair, (-1,))[0] for pair in zip(ids, ids[1:], strict=False)] + [-1]
        queue = [rank << 32 | at for at, rank in enumerate(ranks) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at = entry & 0xFFFFFFFF
            if ranks[at] != entry >> 32:
                continue  # the pair has changed since it was queued
            gone = after[at]
            ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = ranks[gone] = -1
            after[at] = right = after[gone]
            if right >= 0:
                before[right] = at
            for left, to in ((before[at], at), (at, right)):
                if left >= 0:
                    ranks[left] = rank = merges.get((ids[left], ids[to]), (-1,))[0] if to >= 0 else -1
                    if rank >= 0:
                        heappush(queue, rank << 32 | left)
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        ids = [self.first[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        return np.array(self.merge(ids), "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        word = unicodedata.normalize("NFC", word)
        # lower case letter by letter, so that a final capital sigma becomes the ordinary small one
        word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
        return b"".join([self.parts[p] for p in self.pieces.findall(word)])

    def encode_bytes(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        if self.special_pattern and self.special_pattern.search(text):
            return b"".join(self.special.get(part) or self._plain(part) for part in self.special_pattern.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        words = _SPACES.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode_bytes(self, ids: list[int]) -> bytes:
        """The vocabulary strings of ``ids``, one space apart, in UTF-8."""
        return b" ".join(map(self.strings.__getitem__, ids))


class _Remembered(dict):
    """Results of a function by argument; forgets all of them when it holds too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self.function(key)
        if len(key) <= 64:
            self[key] = value
        return value


_CODECS: dict[str, BytePairCodec] = {}  # of this Python worker, by the digest of the file


def _codec(spec: str) -> BytePairCodec:
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = BytePairCodec(json.loads(spec))
    return _CODECS[key]


def _vocabulary(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers, packed) of every text.

    ``vocabulary`` is the path of a tokenizer file on the driver; executors
    get its contents.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            ids = [codec.encode_bytes(t.as_py()) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 text of its packed ``ids``."""
    spec = encoded.sparkSession.sparkContext.broadcast(_vocabulary(vocabulary))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                decoded = [codec.decode_bytes(np.frombuffer(i.as_py() or b"", "<u4").tolist()) for i in part.column("ids")]
                yield pa.record_batch([*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(texts, f"{names}, decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return decode_documents(encode_documents(read_table(spark, folder, "documents"))).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
