"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases and `SPDX-License-Identifier` tags over the words of a text. The
expression behind a tag is read by a shunting-yard parser: `with` binds tighter than `and`, that tighter than `or`.

Defined results for odd input: null and empty texts have no words, no labels and score 0; repeated rows give repeated
results; an expression that breaks off keeps what was read up to there.
"""

from __future__ import annotations

import functools
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Notice phrases and the label each stands for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "all rights reserved": "all-rights-reserved",
    "gnu affero general public license": "agpl",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0-1.0",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the apache license": "apache-2",
    "eclipse public license": "epl",
    "boost software license": "bsl-1.0",
    "european union public licence": "eupl",
    "artistic license": "artistic",
}
TAG = "spdx license identifier"
#: Identifiers that a tag may name, by family; anything else behind a tag is prose.
KNOWN = re.compile(
    r"0bsd|afl-[123]\.[0-2]|apache-[12]\.[01]|artistic-[12]\.0(-perl|-cl8)?|blueoak-1\.0\.0|bsd-[1-4]-clause(-[a-z-]+)?|bsl-1\.0"
    r"|cc0-1\.0|cc-by(-nc)?(-sa|-nd)?-[1-4]\.[05]|cddl-1\.[01]|ecl-[12]\.0|epl-[12]\.0|eupl-1\.[0-2]|[al]?gpl-[123]\.[01](\+|-only|-or-later)?"
    r"|gfdl-1\.[1-3](-only|-or-later)?|isc|mit(-0|-[a-z]+)?|mpl-[12]\.[01](-no-copyleft-exception)?|ms-[pr]l|ncsa|odbl-1\.0|ofl-1\.[01]"
    r"|openssl|osl-[1-3]\.[01]|postgresql|psf-2\.0|python-2\.0|ruby|unicode-(3\.0|dfs-201[56])|unlicense|upl-1\.0|vim|w3c|wtfpl|x11|zlib|zpl-[12]\.[01]"
    r"|(documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+"
)
#: Identifiers of tags whose notice has a label above.
SAME_AS = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "cc-by-nc-3.0": "cc-by-nc"}
#: Licences that let a text be used and changed without further duties than naming its source.
PERMISSIVE = {"mit", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "isc", "cc0-1.0", "cc-by", "cc-by-4.0", "unlicense", "zlib"}

SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "expressions array<string>, permissive boolean"
)

#: Bytes of a text as words: A-Z in lower case, every ASCII byte but letters and digits a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def postfix(expression: str) -> list[str]:
    """Shunting-yard: the expression's identifiers and operators in postfix order.

    Reading stops at the first token that does not fit, so a comment's end behind an expression does no harm; an
    operator without a right side and parentheses left open are dropped.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|[^\s]", expression):
        low = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif re.match(r"[a-z0-9]", low) and low not in PRECEDENCE:
                out.append(low)
                operand_next = False
            else:
                break
        elif low in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[low]:
                out.append(waiting.pop())
            waiting.append(low)
            operand_next = True
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
        else:
            break
    while operand_next and waiting:
        if waiting.pop() != "(":
            break
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(parsed: list[str]) -> tuple[set[str], bool]:
    """Labels named in a postfix expression, and whether it can be met by permissive licences alone."""
    labels: set[str] = set()
    stack: list[bool] = []
    for i, token in enumerate(parsed):
        if token in PRECEDENCE and len(stack) > 1:
            right, left = stack.pop(), stack.pop()
            stack.append(left if token == "with" else left and right if token == "and" else left or right)
        elif token not in PRECEDENCE:
            label = SAME_AS.get(token, token)
            stack.append(label in PERMISSIVE)
            if parsed[i + 1 : i + 2] != ["with"] and KNOWN.fullmatch(token):  # else it is the exception, not a licence
                labels.add(label)
    return labels, bool(stack) and all(stack)


@functools.cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """Notices of one text, in the order of `SCHEMA`."""
    raw = (text or "").encode("utf-8", "replace")
    spaced = raw.translate(WORD_BYTES)
    words = spaced.split()
    if not words:
        return 0, 0, None, None, "", "", 0.0, [], None
    places: list[tuple[int, str]] = []
    joined = f" {b' '.join(words).decode('latin-1')} "
    seen = blanks = 0
    for end, phrase in _automaton().iter(joined):
        start = end - len(phrase) - 1
        if start >= seen:
            blanks += joined.count(" ", seen, start)
            seen = start
            word = blanks
        else:
            word = blanks - joined.count(" ", start, seen)
        places.append((word, phrase))
    base = [(word, BASE_PHRASES[p]) for word, p in places if p in BASE_PHRASES]
    labels = {label for _, label in base} | {MORE_PHRASES[p] for _, p in places if p in MORE_PHRASES}
    verdicts = [label in PERMISSIVE for label in labels]
    expressions = []
    if tags := [word for word, p in places if p == TAG]:
        ends = [m.end() for m in re.finditer(rb"[^ ]+", spaced)]
        for word in tags:
            line = raw[ends[word + 2] :].partition(b"\n")[0].decode("utf-8", "replace")
            written = re.match(r"[ \t]*:[ \t]*(.*)", line)
            parsed = postfix(written[1]) if written else []
            if any(KNOWN.fullmatch(token) for token in parsed):
                named, permissive = evaluate(parsed)
                labels |= named
                verdicts.append(permissive)
                expressions.append(" ".join(parsed))
    starts = [word for word, _ in base]
    return (
        len(words),
        len(base),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted({label for _, label in base})),
        ",".join(sorted(labels)),
        1.0 if base or expressions else 0.5 if labels else 0.0,
        expressions,
        all(verdicts) if verdicts else None,
    )


def _scan(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([scan(t) for t in texts], columns=[c.split()[0] for c in SCHEMA.split(", ")], dtype=object)


def notices(text: Column) -> Column:
    """Struct of a text's licence notices.

    `n_base`, `first_word`, `last_word`, `base_labels` tell of the phrases in `BASE_PHRASES` (all places; word starts
    from 0); `labels` adds the other phrases and tags. `score` is 1 for a base notice or a tag, 0.5 for another notice
    alone. `permissive` is null without any notice, else whether all of them allow free use.
    """
    return F.pandas_udf(_scan, SCHEMA)(text)


def license_scan(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence notices."""
    return documents.select(F.col(key), notices(F.col(text)).alias("found")).select(key, "found.*")
