from obslake.llm import decontamination as D
from tests.llm.conftest import ODD_TEXTS, prose


def test_finds_items_and_leaves_others(spark, documents):
    items = [(i, prose(100 + i, 30)) for i in range(40)] + [(90, None), (91, "")]
    table = D.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    held = f"{prose(1, 300)} {items[7][1].upper()} {prose(2, 300)}"
    half = f"{prose(3, 100)} {' '.join(items[8][1].split()[:12])} {prose(4, 100)}"
    docs = documents([held, half, prose(5, 500), held, *ODD_TEXTS])
    assert sorted((r.doc_id, r.item_id) for r in D.leaks(docs, table).collect()) == [(0, 7), (3, 7)]
    kept = D.without_leaks(docs, table)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(12)) - {0, 3}
    assert D.leaks(docs, table.limit(0)).count() == 0 and D.leaks(docs.limit(0), table).count() == 0


def test_finds_items_with_changed_or_missing_ends(spark, documents):
    items = [(i, prose(100 + i, n)) for i, n in enumerate([16, 24, 38, 40] * 5)]
    changed = {0: [-2], 1: [-3], 2: [-3, -6]}  # words replaced near the end
    texts = []
    for i, at in changed.items():
        words = items[i][1].split()
        for n in at:
            words[n] = "replaced"
        texts.append(f"{prose(1, 100)} {' '.join(words)} {prose(2, 100)}")
    texts.append(f"{prose(3, 100)} {' '.join(items[3][1].split()[:32])} {prose(4, 100)}")  # the first 80 %
    table = D.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in D.leaks(documents(texts), table).collect()) == [(i, i) for i in range(4)]


def test_search_equals_scoring_every_item():
    import pandas as pd

    texts = [prose(i, 25, "abc") for i in range(300)]  # few letters: many shared words, postings of several blocks
    index = D.Index(pd.DataFrame({"item_id": range(300), "question": texts, "answer": ""}))
    for seed in range(25):
        words = set(D.words_of(prose(seed, 40, "abc")))
        scores = [0.0] * 300
        for w in words & index.best.keys():
            for n, share in zip(index.items_of[w], index.shares_of[w], strict=True):
                scores[n] += share
        for least in (0.15, 0.3):
            found = dict(index.search(words, least))
            assert sorted(found) == [n for n, s in enumerate(scores) if s >= least]


def test_matches_do_not_depend_on_the_number_of_indexes(spark, documents, monkeypatch):
    items = [(i, prose(100 + i, 15 + i)) for i in range(60)]
    table = D.question_and_answer(spark.createDataFrame(items, "item_id long, text string"))
    docs = documents([f"{prose(i, 200)} {items[i][1]} {prose(i + 1, 90)}" for i in range(0, 60, 3)])

    def found():
        return sorted((r.doc_id, r.item_id, round(r.score, 9), r.first_word, r.last_word) for r in D.leaks(docs, table).collect())

    whole, split = found(), D.indexes
    monkeypatch.setattr(D, "indexes", lambda items: split(items, 7))
    assert len(D.indexes(table)) > 5 and len(whole) == 20 and found() == whole
