"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from obslake.llm import collocations as C
from tests.llm.conftest import ODD_TEXTS


def plain(rows: list[tuple[str | None, str | None]], least: int, listed: int) -> set[tuple]:
    f = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                f["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = set()
    for lang, counts in f.items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            inside = [b for q, b in often.items() if len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a]
            if not inside:
                score, _, l, r = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:listed], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return found


def sample(seed: int) -> list[tuple[str | None, str | None]]:
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "a", "naïve", "Ünter", "漢字", "x\x1cy", "\x85", "to", "be"] + [f"w{i}" for i in range(40)]
    texts = []
    for _ in range(600):
        parts = []
        for _ in range(rng.randint(0, 40)):
            parts.append(rng.choice(["new York city", "to be", rng.choice(words), rng.choice(words)]))
            parts.append(rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\r\n", "; "]))
        texts.append(("".join(parts), rng.choice(["en", "en", "de", None, ""])))
    return texts + texts[:50] + [(t, "en") for t in ODD_TEXTS]


@pytest.mark.parametrize("phrases", [2_000_000, 150])
def test_equals_a_plain_count(spark, documents, monkeypatch, phrases):
    monkeypatch.setattr(C, "PHRASES", phrases)
    rows = sample(7)
    docs = documents([t for t, _ in rows], [lang for _, lang in rows]).repartition(5)
    for least, listed in ((10, 2000), (3, 40)):
        got = [tuple(r) for r in C.collocations(docs, least, listed).collect()]
        assert len(got) == len(set(got)) and set(got) == plain(rows, least, listed)


def test_texts_are_read_as_often_for_many_tries_as_for_one(documents, monkeypatch):
    docs = documents([t for t, _ in sample(5)])
    passes, read = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, *args: passes.append(1) or read(self, *args))
    found = []
    for phrases in (2_000_000, 20):
        monkeypatch.setattr(C, "PHRASES", phrases)
        passes.clear()
        found.append(({tuple(r) for r in C.phrase_counts(docs).collect()}, len(passes)))
    assert found[0] == found[1] and len(found[0][0]) > 300


def test_phrases_that_share_a_hash_are_all_counted(documents):
    rows = sample(9)
    docs = documents([t for t, _ in rows], ["en"] * len(rows)).repartition(4)
    exact = {tuple(r) for r in C.phrase_counts(docs).collect()}
    few = [tuple(r) for r in C.phrase_counts(docs, bits=9).collect()]
    assert len(exact) > 300 and len(few) == len(exact) and set(few) == exact


def test_trie_knows_its_phrases_and_no_others():
    rng = random.Random(8)
    phrases = {" ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randint(2, 3))) for _ in range(30_000)}
    table = pa.table({"id": list(range(len(phrases))), "lang": ["en"] * len(phrases), "phrase": sorted(phrases)})
    trie = C.Trie(table)
    assert len(set(trie.ends.tolist())) == len(phrases) and len(trie.check) < 30 * len(phrases)
    trie = pickle.loads(pickle.dumps(trie))
    ends = {table["phrase"][i].as_py(): state for i, state in zip(trie.phrases.tolist(), trie.ends.tolist())}
    text = [f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(50_000)]
    expected = Counter(ends[p] for n in (2, 3) for i in range(len(text)) if (p := " ".join(text[i : i + n])) in ends and i + n <= len(text))
    known = set(trie.ends.tolist())
    got = Counter(s for states in trie.accepted("en", [w.encode() for w in text]) for s in states.tolist() if s in known)
    assert got == expected


def test_no_documents(documents):
    assert C.collocations(documents([])).count() == 0
