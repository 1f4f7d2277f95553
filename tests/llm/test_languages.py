from obslake.llm import languages
from tests.llm.conftest import ODD_TEXTS, prose


def test_held_out_texts_are_recognised(documents):
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "mnopqrßü"}
    texts = [(prose(i, 40, letters[k]), k) for i, k in enumerate([*letters] * 60)]
    docs = documents([t for t, _ in texts] + ODD_TEXTS, [k for _, k in texts] + [None] * len(ODD_TEXTS))
    rows = {r.doc_id: r for r in languages.identified(docs).collect()}
    tested = [(rows[i].lang_pred, k) for i, (_, k) in enumerate(texts) if rows[i].held_out]
    assert len(tested) > 20 and sum(a == b for a, b in tested) >= 0.97 * len(tested)
    odd = [rows[len(texts) + i] for i in range(len(ODD_TEXTS))]
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, False, False, False]
    assert all(0 <= r.score <= 1 for r in rows.values())
    kept = languages.accepted(docs)
    assert kept.columns == docs.columns and kept.where(f"doc_id < {len(texts)}").count() == len(texts)


def test_without_training_rows(documents):
    assert languages.accepted(documents(["some text", None], [None, None])).count() == 2
    assert {r.lang_pred for r in languages.identified(documents(["some text"], [None])).collect()} == {"und"}
    assert languages.identified(documents([])).count() == 0
