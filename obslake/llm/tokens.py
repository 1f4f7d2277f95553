"""Token ids of whole texts, with each distinct word sent to the tokenizer once per worker.

The tokenizer family this serves (split pattern never crossing white space) gives a text the ids of its
blank-separated chunks in a row, so ids of a chunk can be kept. Ids travel as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

#: Characters cut from a text at a time, so that a very long text never has all its chunks in memory at once.
SLICE_CHARS = 1_000_000
#: Chunks whose ids a worker keeps, and the longest chunk worth keeping.
KEPT_CHUNKS = 200_000
#: Lower-case words whose ids a worker keeps.
KEPT_WORDS = 600_000
KEPT_CHARS = 48


def tokenizer_path(folder: str | None = None) -> str:
    """Path of the tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a text at blanks into parts of about `size` characters; a longer run without a blank stays whole."""
    at = 0
    while len(text) - at > size:
        cut = text.rfind(" ", at, at + size)
        cut = cut if cut > at else text.find(" ", at + size)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut + 1
    yield text[at:] if at else text


class Encoder:
    """A tokenizer that remembers the ids of words it has seen, with and without their case and closing mark."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: self._ids(mark) for mark in ",."}
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Encode lower-case words of letters alone in one call; the ids that end a word tell where each one stops."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(words):
            self.words |= {w: self._ids(w) for w in words}
            return
        raw, ends = ids.tobytes(), (stops * 4).tolist()
        self.words |= {w: raw[a:b] for w, a, b in zip(words, [0, *ends], ends, strict=False)}

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Ids of chunks not seen before. A word of letters has the ids of its lower-case form, and a comma or full
        stop after it adds its own; the tokenizer itself encodes every other chunk whole."""
        found, plain, other = {}, [], []
        for chunk in new:
            word = chunk[:-1] if chunk[-1:] in self.marks else chunk
            lower = word.lower()
            # Composed letters that the tokenizer takes apart would no longer be letters alone.
            plain_word = word.isalpha() and len(lower) == len(word) and "\u03a3" not in word
            if plain_word and (word.isascii() or is_normalized("NFC", word)):
                plain.append(lower)
                found[chunk] = lower
            else:
                other.append(chunk)
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if unseen := list(set(plain).difference(self.words)):
            self._learn_words(unseen)
        for chunk, lower in found.items():
            found[chunk] = self.words[lower] if len(lower) == len(chunk) else self.words[lower] + self.marks[chunk[-1]]
        for chunk, encoded in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            found[chunk] = np.array(encoded.ids, dtype="<u4").tobytes()
        return found

    def _encode_part(self, part: str) -> bytes:
        """Of two generations of known chunks the older goes when the newer is full, so words in steady use stay."""
        chunks = part.replace("\n", " ").split(" ")
        got = list(map(self.chunks.get, chunks))
        if None in got:
            found = {c: self.older.get(c) for c, ids in zip(chunks, got, strict=True) if ids is None}
            found |= self._learn([c for c, ids in found.items() if ids is None])
            got = [found[c] if ids is None else ids for c, ids in zip(chunks, got, strict=True)]
            if len(self.chunks) > KEPT_CHUNKS:
                self.older, self.chunks = self.chunks, {}
            self.chunks |= {c: ids for c, ids in found.items() if len(c) <= KEPT_CHARS}
        return b"".join(got)

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without an end id; null gives none."""
        for text in texts:
            yield np.frombuffer(b"".join(map(self._encode_part, slices(text or ""))), dtype="<u4")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)
