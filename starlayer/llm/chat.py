r"""Chat formatting: conversations cut into windows within a token budget.

Turns are never cut.  Prefix sums of the turns' tokens decide how many new
turns fit into a window after the system turn, which every window repeats,
and a limited stretch of history.  Loss is taken on the texts of assistant
turns, once each: where they are repeated as history, they are masked.

A turn reads ``<|turn|>role\ntext<|end|>\n``.  Inside roles and texts a
backslash is doubled and ``<|`` becomes ``<\|``, so no text can look like a
mark and reading back restores every character.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm import bpe

BUDGET, HISTORY = 1024, 256
WINDOW_SCHEMA = "conv_id long, window long, text string, repeated int, n_tokens long, loss array<struct<start: int, end: int>>"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


def render(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text starts."""
    head = f"<|turn|>{escape(role).replace(chr(10), chr(92) + 'n')}\n"
    return f"{head}{escape(text)}<|end|>\n", len(head)


class _Windows:
    """Cuts one conversation, turn by turn, holding no more than a window and a turn."""

    def __init__(self, conv_id: int, budget: int, history: int):
        self.conv_id, self.budget, self.history, self.number = conv_id, budget, history, 0
        self.system: list[tuple] = []
        self.opens_with_system = False
        self.old: list[tuple] = []
        self.new: list[tuple] = []
        self.sums = [0]  # of the tokens of the new turns

    def add(self, role: str, text: str, tokens: int) -> Iterator[dict]:
        if not self.number and not self.new:
            self.opens_with_system = role == "system" and tokens <= self.budget
        turn = (*render(role, text), role == "assistant", tokens)
        self.new.append(turn)
        self.sums.append(self.sums[-1] + tokens)
        room = self._room()
        if self.sums[-1] > room and len(self.new) > 1:
            yield self._cut(max(bisect_right(self.sums, room) - 1, 1))

    def _room(self) -> int:
        """Tokens left for new turns; the oldest history goes where the next turn needs its room."""
        room = self.budget - sum(t[3] for t in self.system + self.old)
        while self.old and self.new[0][3] > room:
            room += self.old.pop(0)[3]
        return room

    def _cut(self, count: int) -> dict:
        repeated, taken = [] if not self.number else self.system + self.old, self.new[:count]
        text, at, loss = [], 0, []
        for k, (shown, head, learnt, _) in enumerate(repeated + taken):
            if learnt and k >= len(repeated):
                loss.append({"start": at + head, "end": at + len(shown) - len("<|end|>\n")})
            text.append(shown)
            at += len(shown)
        out = {
            "conv_id": self.conv_id, "window": self.number, "text": "".join(text), "repeated": len(repeated),
            "n_tokens": sum(t[3] for t in repeated + taken), "loss": loss,
        }
        if not self.number and self.opens_with_system:
            self.system, taken = taken[:1], taken[1:]
        self.number += 1
        past, self.old, left = self.old + taken, [], self.history
        while past and past[-1][3] <= left:
            left -= past[-1][3]
            self.old.insert(0, past.pop())
        self.new = self.new[count:]
        self.sums = [s - self.sums[count] for s in self.sums[count:]]
        return out

    def rest(self) -> Iterator[dict]:
        while self.new:
            yield self._cut(max(bisect_right(self.sums, self._room()) - 1, 1))


def format_conversations(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, vocabulary: str | None = None) -> DataFrame:
    """Windows of every conversation: text, repeated leading turns, tokens and loss spans.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    empty, turns with equal numbers go by role and text, and rows given twice
    stay twice.  Every window repeats the system turn that opens a conversation,
    unless that is larger than the budget.  History is repeated only where it
    leaves room for the next turn; a turn that does not fit beside the system
    turn gets a window with that alone, over the budget.
    Rows of one conversation come out together and in order.  Conversations
    stream through their task in sorted order, so a very long one needs no
    more memory than a short one.  Tokens are counted before that, in parallel.
    """
    spec = turns.sparkSession.sparkContext.broadcast(bpe._vocabulary(vocabulary))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = bpe._codec(spec.value)
        for batch in batches:
            tokens = [len(codec.encode_bytes(text.as_py())) // 4 + 4 for text in batch.column("text")]
            yield pa.record_batch([*batch.columns, pa.array(tokens, pa.int64())], [*batch.schema.names, "tokens"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now.conv_id != row["conv_id"]:
                    out += now.rest() if now else []
                    now = _Windows(row["conv_id"], budget, history)
                out += now.add(row["role"], row["text"], row["tokens"])
                if len(out) >= 1000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
        out += now.rest() if now else []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([
        ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
        ("n_tokens", pa.int64()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ])
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.mapInArrow(counted, "conv_id long, turn long, role string, text string, tokens long")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(windows, WINDOW_SCHEMA)


def read_turns(text: str, repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted window after the ``repeated`` ones."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(text)][repeated:]


def summarise_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns and learnt text, as counts and digests.

    Needs the rows of a conversation together and in order, as
    ``format_conversations`` returns them.
    """

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, out = None, []
        close = lambda s: s | {"turns_sha256": s["turns_sha256"].hexdigest(), "loss_sha256": s["loss_sha256"].hexdigest()}
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or now["conv_id"] != row["conv_id"]:
                    out += [close(now)] if now else []
                    now = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0, "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                turns = read_turns(row["text"], row["repeated"])
                now["n_turns"] += len(turns)
                now["turns_sha256"].update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
                learnt = "".join(unescape(row["text"][s["start"] : s["end"]]) for s in row["loss"])
                now["loss_chars"] += len(learnt)
                now["loss_sha256"].update(learnt.encode())
                now["formatted_chars"] += len(row["text"])
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if now:
            yield pa.RecordBatch.from_pylist([close(now)], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return windows.mapInArrow(summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
