"""Packing examples into training sequences under several limits at once.

A sequence has limits on tokens, on segments (pieces of examples) and on tokens that bear loss. Examples wait in a pool;
the next one placed is the one whose needs point most in the direction of what the sequence has left, by the dot product
of the two vectors. When nothing fits whole, an example is cut. A sequence that cannot be filled is cut back to a power
of two, a length that needs no padding, and the rest waits for the next one. Each task packs its own rows as they
stream by, so nothing is shuffled and memory holds one pool.

Defined results for odd input: a null or empty document is its end id alone; repeated rows are packed each time; an empty
table gives no sequence; on equal dot products the example that came first is placed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from obslake.llm.tokens import END_ID, encoder, tokenizer_path


@dataclass(frozen=True)
class Limits:
    tokens: int = 4096
    segments: int = 64
    loss_tokens: int = 4096


#: Examples that wait in a pool at most.
POOL = 256


@dataclass(frozen=True)
class Piece:
    """Tokens `start` to `start + length` of an example, standing at `offset` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


class Packer:
    """Packs examples given one after another; an example's first `prompt` tokens bear no loss."""

    def __init__(self, limits: Limits = Limits()):
        self.limits = limits
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self.example = np.zeros(0, dtype=np.int64)
        self.start = np.zeros(0, dtype=np.int64)
        self.left = np.zeros(0, dtype=np.int64)
        self.prompt = np.zeros(0, dtype=np.int64)  # tokens left that bear no loss
        self.sequences = 0

    def add(self, examples: list[int], lengths: list[int], prompts: list[int]) -> None:
        self.example = np.append(self.example, examples).astype(np.int64)
        self.start = np.append(self.start, np.zeros(len(examples), dtype=np.int64))
        self.left = np.append(self.left, lengths).astype(np.int64)
        self.prompt = np.append(self.prompt, np.minimum(prompts, lengths)).astype(np.int64)

    def _take(self, i: int, n: int) -> tuple[int, int, int, int]:
        taken = (int(self.example[i]), int(self.start[i]), n, min(n, int(self.prompt[i])))
        self.start[i] += n
        self.left[i] -= n
        self.prompt[i] -= taken[3]
        return taken

    def _give_back(self, example: int, start: int, length: int, prompt: int) -> None:
        """Return the end of a piece to the pool, in front of what is left of its example."""
        same = np.flatnonzero((self.example == example) & (self.start == start + length) & (self.left > 0))
        if len(same):
            i = same[0]
            self.start[i], self.left[i] = start, self.left[i] + length
            self.prompt[i] += prompt
        else:
            self.example, self.start = np.append(self.example, example), np.append(self.start, start)
            self.left, self.prompt = np.append(self.left, length), np.append(self.prompt, prompt)

    def next_sequence(self) -> list[Piece]:
        """Fill one sequence from the pool, which must not be empty."""
        rest = self.capacity.copy()
        taken: list[tuple[int, int, int, int]] = []
        while (rest > 0).all() and (self.left > 0).any():
            loss = self.left - self.prompt
            needs = self.left * (rest[0] / self.capacity[0] ** 2) + loss * (rest[2] / self.capacity[2] ** 2)
            open_ = self.left > 0
            fits = open_ & (self.left <= rest[0]) & (loss <= rest[2])
            i = int(np.where(fits if fits.any() else open_, needs, -1.0).argmax())
            n = int(min(self.left[i], rest[0], self.prompt[i] + rest[2]))
            taken.append(self._take(i, n))
            rest -= (n, 1, n - taken[-1][3])
        total = sum(t[2] for t in taken)
        surplus = 0 if total == self.limits.tokens else total - (1 << (total.bit_length() - 1))
        while surplus:
            example, start, length, prompt = taken.pop()
            kept = max(length - surplus, 0)
            surplus -= length - kept
            if kept:
                taken.append((example, start, kept, min(kept, prompt)))
            self._give_back(example, start + kept, length - kept, prompt - min(kept, prompt))
        keep = self.left > 0
        self.example, self.start, self.left, self.prompt = self.example[keep], self.start[keep], self.left[keep], self.prompt[keep]
        pieces, offset = [], 0
        for example, start, length, _ in taken:
            pieces.append(Piece(example, start, length, self.sequences, offset))
            offset += length
        self.sequences += 1
        return pieces

    def full(self) -> Iterator[Piece]:
        """Sequences, as long as the pool holds more than it should."""
        while len(self.left) >= POOL or self.left.sum() >= POOL * self.limits.tokens:
            yield from self.next_sequence()

    def rest(self) -> Iterator[Piece]:
        """Sequences of everything that still waits."""
        while len(self.left):
            yield from self.next_sequence()


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed(rows: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None) -> DataFrame:
    """One row per piece of `doc_id`, `ids` (unsigned 32-bit) and, optionally, `prompt_tokens`.

    With a tokenizer file, `text` is encoded and closed by the end id in place of `ids`.

    `sequence_id` is unique over all tasks; the pieces of a sequence lie without gaps from `offset` 0.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        packer, waiting, number = Packer(limits), {}, 0

        def described(pieces: Iterator[Piece]) -> pd.DataFrame:
            out = []
            for p in pieces:
                doc_id, ids = waiting[p.example]
                crc = zlib.crc32(ids[4 * p.start : 4 * (p.start + p.length)])
                out.append((doc_id, p.start, p.length, crc, len(ids) // 4, first + p.sequence, p.offset))
            for gone in waiting.keys() - set(packer.example.tolist()):
                del waiting[gone]
            return pd.DataFrame(out, columns=[field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            prompts = batch["prompt_tokens"] if "prompt_tokens" in batch else np.zeros(len(batch), dtype=int)
            for at in range(0, len(batch), POOL):
                part = slice(at, at + POOL)
                if tokenizer:
                    ids = [np.append(x, END_ID).astype("<u4").tobytes() for x in encoder(tokenizer).encode(batch["text"].iloc[part])]
                else:
                    ids = batch["ids"].iloc[part].tolist()
                numbers = list(range(number, number + len(ids)))
                number += len(ids)
                waiting |= dict(zip(numbers, zip(batch["doc_id"].iloc[part].tolist(), map(bytes, ids), strict=True), strict=True))
                packer.add(numbers, [len(x) // 4 for x in ids], list(prompts[part]))
                yield described(packer.full())
        yield described(packer.rest())

    columns = ["doc_id", "text"] if tokenizer else [c for c in ("doc_id", "ids", "prompt_tokens") if c in rows.columns]
    return rows.select(columns).mapInPandas(pack, SCHEMA)


def packed_documents(documents: DataFrame, limits: Limits = Limits(), tokenizer: str | None = None) -> DataFrame:
    """Pack whole texts, each followed by the end id; every token bears loss."""
    return packed(documents, limits, tokenizer or tokenizer_path())
