"""Personal data against plain regular expressions. All addresses, numbers and secrets are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from obslake.llm import personaldata
from tests.llm.conftest import ODD_TEXTS, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text or "") if passes(k, m.group())]


def check(rows, texts):
    assert len(rows) == len(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        text = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), (texts[row.doc_id], text, row.spans)
        assert [row[f"n_{k}"] for k in PLAIN] == [sum(s[0] == k for s in spans) for k in PLAIN]
        assert set(filter(None, text.split(","))) <= set(row.spans.split(","))


def test_places_equal_plain_regular_expressions(spark, documents):
    rng = random.Random(3)
    pieces = [
        "a.b@c.example", "a@b", "x@y.z_d@e.f", "@", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "00.0255.1.1", "4012 8888 8888 1881",
        "4012888888881881", "4012888888881882", "+1 (555) 010-9999", "+49 30 1", "+", "-", ".", " ", "\n", "ü", "\U0001f600", "7", "é@ö.com", "_",
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(1500)] + ODD_TEXTS
    texts += ["1" * 30_000, "a" * 100_000, "a.b@" + "c." * 20_000 + "d", "12 " * 20_000, "x@y.zz " * 3_000]
    docs = documents(texts)
    check(personaldata.personal_data(docs, personaldata.fit(docs)).collect(), texts)


def test_labelers_find_secrets_and_spare_harmless_numbers(spark, documents):
    rng = random.Random(4)
    texts, secrets = [], {}
    for i in range(400):
        words = prose(i, 30)
        if i % 4 == 0:
            secret = "".join(rng.choice("0123456789abcdef") for _ in range(40))
            texts.append(f'{words} token = "{secret}" {words}')
            secrets[i] = f"secret:{len(words) + 10}:{len(words) + 50}"
        elif i % 4 == 1:
            texts.append(f"{words} page {rng.randint(1_000_000, 99_999_999)} {words}")
        elif i % 4 == 2:
            texts.append(f"{words} someone{i} (at) mail.example (dot) com, {words}")
        else:
            texts.append(words)
    docs = documents(texts)
    classifier = personaldata.fit(docs)
    assert classifier.trust["telling"] > 0.9 and classifier.trust["harmless"] > 0.9
    rows = {r.doc_id: r.spans for r in personaldata.personal_data(docs, classifier).collect()}
    assert all(rows[i] == span for i, span in secrets.items())
    assert all(rows[i] == "" for i in rows if i % 4 in (1, 3))
    assert all(rows[i].startswith("handle:") for i in rows if i % 4 == 2)


def test_learned_spans_touch_no_ruled_ones(spark, documents):
    text = 'card 4012888888881881, card 4012888888881882 and key = "0123456789abcdef0123456789abcdef"'
    docs = documents([text] * 5)
    spans = {r.spans for r in personaldata.personal_data(docs, personaldata.fit(docs)).collect()}
    assert spans == {"card:5:21,number:28:44,secret:56:88"}


def test_no_documents(documents):
    docs = documents([])
    assert personaldata.personal_data(docs, personaldata.fit(docs)).count() == 0
