"""Token files and packing, compared with the tokenizer's own ids."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from obslake.llm import idfiles, packing
from obslake.llm.tokens import END_ID, Encoder, slices, tokenizer_path
from tests.llm.conftest import ODD_TEXTS, prose

TEXTS = [*ODD_TEXTS, "It's the MIT's, or: 'll we've?! don't..", "İstanbul ΣΑΣ, ﬁne é J̌", "a.b.c 12,5. <|endoftext|> x", "Word Word, word. WORD", *(prose(i, 90) for i in range(40))]


@pytest.fixture(scope="module")
def ids():
    own = Tokenizer.from_file(tokenizer_path())
    return [np.array([*own.encode(t or "", add_special_tokens=False).ids, END_ID], dtype="<u4") for t in TEXTS]


def test_encoder_equals_the_tokenizer(ids):
    encoder = Encoder(tokenizer_path())
    for _ in range(2):
        for found, expected in zip(encoder.encode(TEXTS), ids, strict=True):
            assert found.tolist() == expected[:-1].tolist()
    assert " ".join(slices("ab cd " * 50, 10)) == "ab cd " * 50


def test_words_of_any_letters_equal_the_tokenizer():
    """Every letter of Unicode in made-up words, with and without a mark after them."""
    own, encoder, rng = Tokenizer.from_file(tokenizer_path()), Encoder(tokenizer_path()), random.Random(5)
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha() and not 0x3500 < ord(c) < 0xD7A0 and ord(c) < 0x20000]
    words = [f"{rng.choice(letters)}{c}{rng.choice(['', rng.choice(letters)])}{mark}" for c in letters for mark in ("", ",", ".")]
    words += ["\u09ac\u09dc,", "\u095c\u0915.", "\u09ac\u09dc"]
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    for text, found in zip(texts, encoder.encode(texts), strict=True):
        assert found.tolist() == own.encode(text, add_special_tokens=False).ids, text


def test_id_files_round_trip(documents, ids):
    docs = documents(TEXTS).repartition(5)
    rows = sorted(idfiles.stored(docs).collect(), key=lambda r: r.start)
    start = 0
    for i, (row, expected) in enumerate(zip(rows, ids, strict=True)):
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (i, start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    assert idfiles.stored(docs.limit(0)).count() == 0


def test_length_limited_codes():
    counts = np.array([0, *(2**i for i in range(30)), 0, 5])
    free, limited = idfiles.code_lengths(counts, 40), idfiles.code_lengths(counts, 8)
    assert free.max() > 20 and limited.max() <= 8
    for lengths in (free, limited):
        assert sum(2.0 ** -int(n) for n in lengths if n) == 1.0 and not lengths[0]
    assert idfiles.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def _check(rows, ids, limits):
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault(r.doc_id, []).append(r)
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert len(piece) == r.length > 0 and r.ids_crc32 == zlib.crc32(piece.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert len(pieces) <= limits.segments and at <= limits.tokens and (at & (at - 1) == 0 or at == limits.tokens)
    for i, expected in enumerate(ids):
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at
            at += p.length
        assert at == len(expected)


def test_packing_places_every_token_once(documents, ids):
    for limits in (packing.Limits(), packing.Limits(tokens=1000, segments=3)):
        _check(packing.packed_documents(documents(TEXTS).repartition(3), limits).collect(), ids, limits)
    assert packing.packed_documents(documents([])).count() == 0


def test_packing_keeps_the_limit_on_loss_bearing_tokens():
    packer = packing.Packer(packing.Limits(tokens=100, segments=8, loss_tokens=40))
    lengths, prompts = [90, 30, 55, 20, 70, 1], [60, 0, 50, 20, 10, 1]
    packer.add(list(range(6)), lengths, prompts)
    loss, placed = {}, 0
    for p in packer.rest():
        loss[p.sequence] = loss.get(p.sequence, 0) + max(0, p.start + p.length - max(p.start, prompts[p.example]))
        placed += p.length
    assert placed == sum(lengths) and max(loss.values()) <= 40
