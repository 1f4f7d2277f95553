import re

import pytest

from obslake.llm import licenses
from tests.llm.conftest import ODD_TEXTS, prose


def brute(text):
    """Places of base phrases by comparing words directly."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = []
    for phrase, label in licenses.BASE_PHRASES.items():
        p = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


@pytest.mark.parametrize(
    "text",
    [
        *ODD_TEXTS,
        "Released under the MIT License.",
        "under the mit license under the MIT-license, Apache License, Version 2.0",
        "CC BY-NC 4.0 cc by nc cc by nc",
        "summit license under themit license",
        prose(1, 50) + " under the\nMIT\tlicense " + prose(2, 50),
    ],
)
def test_base_notices_equal_a_word_by_word_search(text):
    assert licenses.scan(text)[:5] == brute(text)


@pytest.mark.parametrize(
    ("expression", "labels", "permissive"),
    [
        ("MIT OR GPL-3.0-only", {"mit", "gpl-3.0-only"}, True),
        ("MIT AND GPL-3.0-only", {"mit", "gpl-3.0-only"}, False),
        ("GPL-2.0-only OR MIT AND ISC", {"gpl-2.0-only", "mit", "isc"}, True),
        ("(GPL-2.0-only OR MIT) AND GPL-3.0-only", {"gpl-2.0-only", "mit", "gpl-3.0-only"}, False),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR Apache-2.0 */", {"gpl-2.0-only", "apache-2"}, True),
        ("(MIT OR", {"mit"}, True),
        ("", set(), False),
    ],
)
def test_expressions(expression, labels, permissive):
    found, free = licenses.evaluate(licenses.postfix(expression))
    assert (found - {"classpath-exception-2.0"}, free) == (labels, permissive)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("the SPDX license identifier for this project is below", ""),
        ("SPDX-License-Identifier: see below", ""),
        ("# SPDX-License-Identifier:MIT", "mit"),
        ("<!-- SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 -->", "gpl-2.0-or-later"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this", "mit"),
        ("SPDX-License-Identifier: LicenseRef-Own AND CC-BY-SA-4.0", "cc-by-sa-4.0,licenseref-own"),
    ],
)
def test_only_written_tags_and_known_identifiers_count(text, labels):
    assert licenses.scan(text)[5] == labels


def test_tags_add_labels(documents):
    row = licenses.license_scan(documents(["// SPDX-License-Identifier: MPL-2.0 OR MIT\nunder the MIT license"])).first()
    assert row["labels"] == "mit,mpl-2.0" and row["base_labels"] == "mit" and row["score"] == 1.0 and row["permissive"]
    assert licenses.license_scan(documents([])).count() == 0
