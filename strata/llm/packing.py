"""Packing tokenized documents into training sequences of several lengths.

Documents are routed to context tiers by length. Each tier's documents open
windows of that tier's size, the gap left in a window is filled from shorter
tiers, longest fitting document first, and a document is cut only to close a
window exactly. Sequences of one tier are dealt into step groups that hold the
same number of tokens.

Every task packs the documents that it reads: nothing is shuffled, memory is
bounded by ``BUFFER_TOKENS``, and a task that is run again makes the same
sequences.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Context sizes, powers of two; a sequence filled to one of them needs no padding.
TIERS = (256, 512, 1024, 2048)
#: Tokens that a task holds back before it closes windows.
BUFFER_TOKENS = 1 << 20
#: Tokens of a step group.
STEP_TOKENS = 1 << 17
#: How byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is too long for the faster splitter.
LONG_SPACE = re.compile(r"\s{1000}")

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


def _byte_ranks(path: str) -> dict[bytes, int] | None:
    """The vocabulary in ``path`` by bytes, if it is byte-level with ids in the order of merges; else none.

    Such files write printable Latin-1 bytes as themselves, the others as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    model, split = rules["model"], rules["pre_tokenizer"] or {}
    if (model["type"], split.get("type"), split.get("add_prefix_space"), rules["normalizer"]) != ("BPE", "ByteLevel", False, None):
        return None
    shown = [b for b in range(256) if 33 <= b < 127 or b > 160 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in rules["added_tokens"]}
    vocab = {token: i for token, i in model["vocab"].items() if token not in special}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [vocab.get(token) for token in merged] != list(range(256, len(vocab))):
        return None
    return {bytes(map(to_byte.__getitem__, token)): i for token, i in vocab.items()}


@lru_cache(maxsize=1)
def load_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder of texts to little-endian 32-bit ids with the tokenizer in ``path``.

    Strings of special tokens inside a text are ordinary text. Byte-level
    vocabularies are applied by a faster library that gives the same ids; texts
    with very long white space, which it can't split, and other vocabularies go
    through the tokenizer itself.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ranks = _byte_ranks(path)
    fast = ranks and tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(text: str) -> list[int]:
        if fast and not LONG_SPACE.search(text):
            return fast.encode_ordinary(text)
        return tokenizer.encode(text, add_special_tokens=False).ids

    return lambda texts: [np.array(ids(text), dtype="<u4").tobytes() for text in texts]


class Packer:
    """Packs pieces, tuples of (length, order, document, start), into windows."""

    def __init__(self, tiers: Iterable[int], emit: Callable[[int, list[tuple]], None]):
        self.tiers = sorted(tiers)
        self.emit = emit
        self.waiting: list[list[tuple]] = [[] for _ in self.tiers]  # each sorted by length
        self.tokens = 0

    def add(self, order: int, doc: object, length: int) -> None:
        """Take a document; its full windows of the longest context are emitted at once."""
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self.emit(longest, [(longest, order, doc, start)])
            start += longest
        if length > start:
            self._wait((length - start, order, doc, start))

    def _wait(self, piece: tuple) -> None:
        tier = next(i for i, size in enumerate(self.tiers) if piece[0] <= size)
        insort(self.waiting[tier], piece, key=lambda p: p[:2])
        self.tokens += piece[0]

    def _take(self, tier: int, room: int) -> tuple | None:
        """The longest waiting piece of at most ``room`` in this tier or a shorter one."""
        for pieces in reversed(self.waiting[: tier + 1]):
            if at := bisect_right(pieces, room, key=lambda p: p[0]):
                piece = pieces.pop(at - 1)
                self.tokens -= piece[0]
                return piece
        return None

    def _shortest(self, tier: int) -> tuple | None:
        """The shortest waiting piece of this tier or a shorter one, to be cut."""
        for pieces in self.waiting[: tier + 1]:
            if pieces:
                piece = pieces.pop(0)
                self.tokens -= piece[0]
                return piece
        return None

    def flush(self, last: bool = False) -> None:
        """Close windows of every tier, longest first; a part of a window waits unless it is the last."""
        for tier in reversed(range(len(self.tiers))):
            size = self.tiers[tier]
            while self.waiting[tier]:
                window, room = [], size
                while room:
                    if piece := self._take(tier, room):
                        window.append(piece)
                        room -= piece[0]
                    elif piece := self._shortest(tier):
                        length, order, doc, start = piece
                        window.append((room, order, doc, start))
                        self._wait((length - room, order, doc, start + room))
                        room = 0
                    else:
                        break
                if not room:
                    self.emit(size, window)
                elif not last:
                    for piece in window:
                        self._wait(piece)
                    return
                else:
                    self._close(window, size - room)

    def _close(self, window: list[tuple], length: int) -> None:
        """Emit what is left at the end: full shorter contexts, then one sequence to be padded."""
        for size in reversed(self.tiers):
            while window and (length >= size or size == self.tiers[0]):
                full, room = [], size
                while window and room:
                    have, order, doc, start = window.pop(0)
                    used = min(have, room)
                    full.append((used, order, doc, start))
                    if have > used:
                        window.insert(0, (have - used, order, doc, start + used))
                    room -= used
                length -= size - room
                self.emit(self.tiers[-1] if room else size, full)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    tiers: tuple[int, ...] = TIERS,
) -> DataFrame:
    """Pack every document, one row for each piece of a document in a sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers, and
    every document ends with ``end_id``. A null or empty text is that one token.
    ``start`` counts the document's tokens before the piece, ``offset`` those
    before it in its sequence, and ``context`` is the length to pad to. Repeated
    rows are packed like others; other columns are ignored. Each task leaves at
    most one sequence that is not full.
    """
    step = max(STEP_TOKENS, tiers[-1])

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(tokenizer_path)
        first_id = TaskContext.get().partitionId() << 36
        out: list[tuple] = []
        made = dict.fromkeys(tiers, 0)
        sequences = 0

        def emit(context: int, window: list[tuple]) -> None:
            nonlocal sequences
            group = first_id + (made[context] * context // step) * len(tiers) + tiers.index(context)
            offset = 0
            for length, _, (doc_id, ids), start in window:
                piece = ids[4 * start : 4 * (start + length)]
                out.append((doc_id, start, length, piece, len(ids) // 4, first_id + sequences, offset, context, group))
                offset += length
            made[context] += 1
            sequences += 1

        def rows() -> pd.DataFrame:
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")])
            out.clear()
            return frame

        packer, order, end = Packer(tiers, emit), 0, np.array([end_id], dtype="<u4").tobytes()
        for frame in frames:
            for at in range(0, len(frame), 256):
                part = frame.iloc[at : at + 256]
                for doc_id, ids in zip(part.iloc[:, 0], encode([t or "" for t in part.iloc[:, 1]])):
                    packer.add(order, (doc_id, ids + end), len(ids) // 4 + 1)
                    order += 1
                if packer.tokens > BUFFER_TOKENS:
                    packer.flush()
                if len(out) > 2_000:
                    yield rows()
        packer.flush(last=True)
        yield rows()

    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text")).mapInPandas(pack, SCHEMA)
