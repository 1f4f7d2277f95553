from collections import Counter

import pytest

from obslake.llm import placement


def test_shares_are_even_and_placement_is_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = placement.lookup_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = placement.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.15 * 1009
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "id long, shard string")
    placed = placement.placed(rows, "id", names, 1009).collect()
    assert len(placed) == 4 and len({r.shard for r in placed if r.id == 1}) == 1 and len({r.shard for r in placed if r.id is None}) == 1
    assert all(r.shard == names[table[r.slot]] for r in placed)
    assert placement.placed(rows.limit(0), "id", names, 1009).count() == 0


def test_bad_tables_are_refused():
    with pytest.raises(ValueError):
        placement.lookup_table(["a"], 100)
    with pytest.raises(ValueError):
        placement.lookup_table(["a", "a"], 7)


def test_slots_equal_a_plain_lookup(documents):
    """Whole rows go to the shard that the table names for their key, whatever else they hold."""
    docs = documents([f"text {i}" for i in range(500)] + [None, ""])
    names = [f"s{i}" for i in range(7)]
    table = placement.lookup_table(names, 101)
    slots = {r[0]: r[1] for r in docs.select("doc_id", placement.slot(docs.doc_id, 101)).collect()}
    rows = placement.placed(docs, "doc_id", names, 101)
    assert set(docs.columns) <= set(rows.columns) and rows.count() == docs.count()
    assert all(r.shard == names[table[slots[r.doc_id]]] for r in rows.collect())
    assert rows.drop("shard", "slot").exceptAll(docs.drop("shard")).count() == 0
