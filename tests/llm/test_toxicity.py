import random
import zlib

import numpy as np

from obslake.llm import toxicity
from tests.llm.conftest import ODD_TEXTS, prose

INSULTS = ["zorgwit", "plonkhead", "mudwozzle"]  # made up


def test_held_out_texts_with_altered_insults(spark, documents):
    rng, texts, toxic = random.Random(1), [], []
    for i in range(500):
        words = prose(i, 60).split()
        if i % 3 == 0:
            for _ in range(3):
                insult = rng.choice(INSULTS)
                if zlib.crc32(str(i).encode()) % 3 == 1:  # held out: a character put in
                    at = rng.randrange(3, len(insult))
                    insult = f"{insult[:at]}-{insult[at:]}"
                words[rng.randrange(60)] = insult
        texts.append(" ".join(words))
        toxic.append(int(i % 3 == 0))
    docs = documents(texts + ODD_TEXTS)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()}
    tested = [(rows[i].predicted, t) for i, t in enumerate(toxic) if rows[i].held_out]
    assert sum(p for p, t in tested if t) >= 0.85 * sum(t for _, t in tested)
    assert sum(p for p, t in tested if not t) <= 0.03 * len(tested)
    assert len(rows) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows.values())
    assert not rows[500].predicted


def test_an_insult_quoted_in_a_clean_text_still_counts():
    rng, texts, vocabulary = random.Random(2), [], prose(0, 2000).split()
    for i in range(400):
        words = rng.choices(vocabulary, k=60)
        if i % 2:
            words[rng.randrange(60)] = INSULTS[i // 2 % 3]
        texts.append(" ".join(words))
    texts[0] += f" {INSULTS[0]}"
    model = toxicity.train(texts, np.arange(400) % 2 == 1)
    unseen = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(30)]
    for insult in INSULTS:
        assert sum(model.score(f"{t} {insult}") >= toxicity.PREDICT_FROM for t in unseen) >= 27
    assert sum(model.score(t) >= toxicity.PREDICT_FROM for t in unseen) <= 1


def test_without_labels(spark, documents):
    docs = documents(["some words", None])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.scored(docs, toxicity.fit(docs, labels)).collect()] == [0.0, 0.0]
