"""Conversations as token ids with a loss mask, assembled segment by segment."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: How the rank files' vocabularies split text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
FORMATTED = "conv_id long, turn long, ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    r"""``text`` in which no control string is left: ``<|`` becomes ``<\|``, ``<\|`` gets one more, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def chat_encoding(ranks: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file and, after its last id, the two reserved ids."""
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    after = max(known.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=known, special_tokens={START: after, END: after + 1})


#: The library fails on runs of white space of several hundred thousand characters.
LONG_BLANKS = re.compile(r"\s{20000}")


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; very long runs of white space are encoded in parts."""
    if len(text) <= 20_000:
        return encoding.encode_ordinary(text)
    parts, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        parts += [text[start:run.start()], run[0]]
        start = run.end()
    return [token for part in [*parts, text[start:]] for token in encoding.encode_ordinary(part)]


def assemble(encoding: tiktoken.Encoding, role: str | None, text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one turn: start id, role, line break, text, end id, line break.

    Segments are encoded on their own, so no token spans two of them. The mask covers an
    assistant's text: a 1 where it begins and a -1 after it, summed up from the left.
    """
    start, end = (encoding.encode_single_token(x) for x in (START, END))
    segments = [[start], encode_text(encoding, escape(role or "") + "\n"), encode_text(encoding, escape(text or "")),
                [end], encoding.encode_ordinary("\n")]
    bounds = np.cumsum([0, *map(len, segments)])
    edges = np.zeros(bounds[-1] + 1, np.int32)
    if role == "assistant":
        edges[bounds[2]] += 1
        edges[bounds[3]] -= 1
    return np.concatenate(segments).astype(np.int32), np.cumsum(edges[:-1]) > 0


def format_conversations(turns: DataFrame, ranks: str) -> DataFrame:
    """Every row of ``turns`` (conv_id, turn, role, text) as ids with a loss mask.

    A conversation is its rows in order of turn, then role and text, NULLs first; one of any
    length stays in rows, so none has to fit in memory at once. Reserved ids mark where a turn
    starts and ends. Control strings that occur in a text or role are escaped, reversibly,
    and never become reserved ids.

    ``ranks`` is a byte-level rank file, whose ids give back every text exactly. NULL roles
    and texts are empty, repeated rows are turns of their own, an empty table gives none, and
    other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(ranks)
        for batch in batches:
            rows = [assemble(encoding, r, t) for r, t in zip(batch[2].to_pylist(), batch[3].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch[0], batch[1], pa.array([ids for ids, _ in rows], pa.list_(pa.int32())),
                 pa.array([mask for _, mask in rows], pa.list_(pa.bool_()))], names=["conv_id", "turn", "ids", "loss_mask"])

    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(encode, FORMATTED)


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.turns, self.loss, self.n_turns, self.loss_chars, self.chars = sha256(), sha256(), 0, 0, 0

    def add(self, encoding: tiktoken.Encoding, ids: np.ndarray, mask: np.ndarray) -> None:
        start, end = (encoding.encode_single_token(x) for x in (START, END))
        opens, closes = np.flatnonzero(ids == start), np.flatnonzero(ids == end)
        for a, b in zip(opens.tolist(), closes.tolist()):
            role, _, text = encoding.decode(ids[a + 1:b].tolist()).partition("\n")
            self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.n_turns += len(opens)
        runs = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]).astype(np.int8)))
        for a, b in zip(runs[::2].tolist(), runs[1::2].tolist()):
            text = unescape(encoding.decode(ids[a:b].tolist()))
            self.loss.update(text.encode())
            self.loss_chars += len(text)
        self.chars += len(encoding.decode(ids.tolist()))


def digest_conversations(formatted: DataFrame, ranks: str) -> DataFrame:
    """Digests of formatted conversations, read from their ids and masks alone.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line break of every turn),
    loss_chars and loss_sha256 (the text under the mask) and formatted_chars. The rows of a
    conversation must follow one another, as ``format_conversations`` leaves them; they are
    digested as they stream by.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(ranks)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for k, conv_id in enumerate(batch["conv_id"].to_pylist()):
                    yield conv_id, batch["ids"][k].values.to_numpy(), batch["loss_mask"][k].values.to_numpy(zero_copy_only=False)

        for conv_id, turns in groupby(rows(), key=lambda row: row[0]):
            done = _Digest()
            for _, ids, mask in turns:
                done.add(encoding, ids, mask)
            values = (conv_id, done.n_turns, done.turns.hexdigest(), done.loss_chars, done.loss.hexdigest(), done.chars)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                             names=[c.split()[0] for c in DIGEST.split(", ")])

    return formatted.mapInArrow(digest, DIGEST)
