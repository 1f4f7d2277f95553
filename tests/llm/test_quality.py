import re

import pytest

from obslake.llm import quality
from tests.llm.conftest import ODD_TEXTS, prose


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            covered |= set(range(i, i + 5))
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


@pytest.mark.parametrize(
    "text", [*(t for t in ODD_TEXTS if len(t or "") < 1000), "a b c d e a b c d e f", "a a a a a a a", "l\nl\n\n\n l\nl", f"{prose(1, 9)} #|$ {prose(1, 9)}\n{prose(1, 9)}"]
)
def test_statistics_equal_direct_counts(text):
    assert quality.text_statistics(text)[:5] == brute(text)


def test_rules_reject_what_labels_call_bad(spark, documents):
    good = [prose(i, 60) for i in range(150)]
    bad = [" ".join(f"{w}$$$" for w in prose(i, 60).split()) for i in range(150)]  # made-up junk
    docs = documents([x for pair in zip(good, bad, strict=True) for x in pair] + ODD_TEXTS)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(999_999, None)], "doc_id long, quality int")
    rules = quality.fit(docs, labels)
    rows = {r.doc_id: r for r in quality.judged(docs, rules).collect()}
    assert rules and len(rows) == 300 + len(ODD_TEXTS)
    assert all(rows[i].kept == (i % 2 == 0) for i in range(200, 300))
    assert rows[300].base_failed and not rows[300].kept
    kept = quality.keep_good(docs, rules)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in rows.items() if r.kept}
    assert quality.fit(docs, labels.limit(0)) == [] and quality.judged(docs.limit(0), []).count() == 0
