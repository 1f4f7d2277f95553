"""Small tables that the tests build themselves. All texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, shard string, words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds `documents` from texts, with further columns whose names operators use themselves."""

    def build(texts, langs=None, first=0):
        rows = [(first + i, t, (langs or ["en"] * len(texts))[i], None, None, 0.5, "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return build


def prose(seed: int, n: int, vocabulary: str = "abcdefghij") -> str:
    """Made-up words in a row."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(vocabulary) for _ in range(rng.randint(2, 7))) for _ in range(n))


ODD_TEXTS = [None, "", " \n\t ", "x", "x", "ÄÖ ß 漢字 \U0001f600", prose(5, 60_000), "\x00 \x1c odd\x85controls"]
