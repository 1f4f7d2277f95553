"""Near-duplicate documents by an inverted join on the coordinates of their MinHash signatures.

A document's set holds its distinct word shingles. A coordinate of its signature combines a few minima of the set, so
unrelated texts that share common phrases rarely agree on one. Documents with equal sets form a class, and each class is
posted once under every coordinate-value pair. Values with a single posting are skipped. In each longer list the class
with the most company elsewhere is the pivot, and the others are counted against it alone, so a list costs as much as it
is long and no group is expanded into pairs. These pairs are confirmed on the full sets. Classes that this leaves outside
their pivot's group are then compared with the other classes of the pivot, and connected classes form a group.

Defined results for odd input: null texts and texts without a word have an empty set and no links; a text shorter than a
shingle is one shingle; repeated rows fall into one class; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.staging import staged

COORDINATES = 32
#: Minima in a coordinate. Two sets of similarity s agree on one with probability s ** WIDTH; two of similarity 0.8 agree
#: on none, and are missed, less than once in ten million pairs.
WIDTH = 4
SHINGLE_WORDS = 5
#: Sets gathered in a row, to be compared with those of another row at once.
BLOCK = 64
SIMILAR_PERCENT = 80
#: Size of the bitmap that tells which texts to read again: 8 MB, which tens of millions of documents do not fill.
MARK_BITS = 2**26

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SEEDS = np.random.default_rng(20_240_601).integers(1, 2**32, size=(2, COORDINATES * WIDTH), dtype=np.uint32)
_XOR, _ODD = _SEEDS[0][:, None], _SEEDS[1][:, None] | np.uint32(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles."""
    import xxhash

    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    if not found:
        return hashes
    size = min(words, len(found))
    out = np.full(len(found) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = _mixed(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(found) - size + 1 + i])
    return np.unique(out)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The values of a set's coordinates, each under its own coordinate's number."""
    h = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(COORDINATES * WIDTH, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(h), 2048):
        minima = np.minimum(minima, ((h[at : at + 2048] ^ _XOR) * _ODD).min(axis=1))
    value = np.arange(1, COORDINATES + 1, dtype=np.uint64)
    for part in minima.reshape(COORDINATES, WIDTH).T:
        value = _mixed(value * np.uint64(0x9E3779B97F4A7C15) + part)
    return value.view(np.int64)


def _sketch(text: Column, words: int) -> Column:
    def sketch(texts: pd.Series) -> pd.DataFrame:
        import xxhash

        rows = []
        for text in texts:
            s = shingle_set(text, words)
            rows.append((len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s)) if len(s) else (0, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "signature"])

    return F.pandas_udf(sketch, "n_shingles long, set_key binary, signature array<long>")(text)


def _shingles(text: Column, words: int) -> Column:
    def shingles(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(t, words).view(np.int64) for t in texts], dtype=object)

    return F.pandas_udf(shingles, "array<long>")(text)


def candidate_pairs(classes: DataFrame) -> DataFrame:
    """Every class `a` with the pivot `b` of each list it is in; `classes` has `id` and `signature`."""
    posts = classes.select("id", F.explode("signature").alias("value"))
    lists = posts.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    posts = staged(posts.join(lists, "value"), "postings")
    company = posts.groupBy("id").agg(F.sum("n").alias("company"))
    pivots = posts.join(company, "id").groupBy("value").agg(F.max(F.struct("company", (-F.col("id")).alias("negated"))).alias("top"))
    against = posts.join(pivots.select("value", (-F.col("top.negated")).alias("b")), "value").where("id != b")
    return against.select(F.col("id").alias("a"), "b").distinct()


def _shared(a: Column, b: Column) -> Column:
    """Percentage of the union of two sets that both hold."""
    common = F.size(F.array_intersect(a, b))
    return common * 100 / (F.size(a) + F.size(b) - common)


def _marked(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The documents whose `doc_id` is among `ids`, and a few others whose hash is.

    A bitmap of `MARK_BITS` bits, whatever the number of ids, goes to every task, so no text is shuffled to find them.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(MARK_BITS))
    marks = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    rows = documents.select(F.col("doc_id").alias("id"), "text").withColumns(
        {"part": F.bitmap_bucket_number(slot), "at": F.bitmap_bit_position(slot)}
    )
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("at") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.floor(byte / F.pow(F.lit(2), F.col("at") % 8)) % 2 == 1
    return rows.join(F.broadcast(marks), "part").where(held).select("id", "text")


def full_sets(pairs: DataFrame, documents: DataFrame, words: int) -> DataFrame:
    """`id` and `shingles` of every document in `pairs`, and of a few others."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    return _marked(ids, documents).select("id", _shingles(F.col("text"), words).alias("shingles"))


def measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """`pairs` with the percentage that their full sets share."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", _shared(F.col("of_a"), F.col("of_b")).alias("percent"))


def links_beside_pivots(tested: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (`a`, `b`) between classes of which at least one is not linked with the pivot both were measured against.

    Classes that no link has joined to the pivot's group yet are gathered in blocks, however little they share with the
    pivot, and so are all classes of the pivot. Distances on sets obey the triangle inequality, so linked classes lie in
    the same ring around the pivot or in neighbouring ones, when rings are as wide as the allowed distance. Every two
    blocks of such rings meet, and nothing but links comes out.
    """
    ringed = tested.withColumn("ring", F.floor(F.col("percent") / max(100 - percent, 1)))
    label = groups.select(F.col("id").alias("a"), F.col("component").alias("of_a"))
    pivot = groups.select(F.col("id").alias("b"), F.col("component").alias("of_b"))
    apart = ringed.where(F.col("percent") < percent).join(label, "a", "left").join(pivot, "b", "left")
    apart = apart.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b", "ring")
    loose = _blocks(apart, sets).select("b", F.col("ring").alias("ring_i"), F.col("block").alias("i"), F.struct("ids", "sizes", "shingles").alias("loose"))
    loose = staged(loose, "loose-blocks")
    reached = loose.select("b", F.explode(F.array(*(F.col("ring_i") + n for n in (-1, 0, 1)))).alias("ring")).distinct()
    beside = _blocks(ringed.join(reached, ["b", "ring"], "left_semi").select("a", "b", "ring"), sets)
    beside = staged(beside.select("b", F.col("ring").alias("ring_j"), F.col("block").alias("j"), F.struct("ids", "sizes", "shingles").alias("near")), "near-blocks")
    met = loose.select("b", "ring_i", "i").join(beside.select("b", "ring_j", "j"), "b").where(F.abs(F.col("ring_i") - F.col("ring_j")) <= 1)
    met = met.join(loose, ["b", "ring_i", "i"]).join(beside, ["b", "ring_j", "j"])
    return met.select(F.explode(_links_between(F.col("loose"), F.col("near"), percent)).alias("link")).select("link.*")


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets of the members `a` in each `ring` of each pivot `b`, about `BLOCK` to a row."""
    blocks = members.groupBy("b", "ring").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = members.join(blocks, ["b", "ring"]).select("a", "b", "ring", F.pmod(F.xxhash64("a"), F.col("blocks")).alias("block"))
    rows = dealt.join(sets.withColumnRenamed("id", "a"), "a").groupBy("b", "ring", "block").agg(F.collect_list(F.struct("a", "shingles")).alias("all"))
    return rows.select("b", "ring", "block", F.col("all.a").alias("ids"), F.transform("all", lambda x: F.size(x["shingles"])).alias("sizes"), F.flatten("all.shingles").alias("shingles"))


def _links_between(loose: Column, near: Column, percent: int) -> Column:
    """Links between the sets of two blocks, each held as its ids, the sizes of its sets, and all their shingles in a row."""

    def links(left: pd.DataFrame, right: pd.DataFrame) -> pd.Series:
        found = []
        for (ids, sizes, shingles), (others, other_sizes, other_shingles) in zip(left.itertuples(index=False), right.itertuples(index=False), strict=True):
            _, code = np.unique(np.concatenate([shingles, other_shingles]), return_inverse=True)
            own, other = np.split(code, [len(shingles)])
            starts = np.cumsum(other_sizes) - other_sizes
            row = []
            for a, size, part in zip(ids, sizes, np.split(own, np.cumsum(sizes)[:-1]), strict=True):
                held = np.zeros(len(code), dtype=np.int64)
                held[part] = 1
                common = np.add.reduceat(held[other], starts)
                row += [{"a": a, "b": b} for b in others[common * 100 >= (size + other_sizes - common) * percent] if a != b]
            found.append(row)
        return pd.Series(found, dtype=object)

    return F.pandas_udf(links, "array<struct<a: long, b: long>>")(loose, near)


def components(links: DataFrame) -> DataFrame:
    """`id` and `component` (the smallest id reachable) of every id in `links` (`a`, `b`).

    Each round takes the smallest label among neighbours and then that label's own label, until none changes.
    """
    both = staged(links.union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        moved = labels.join(onward, "component", "left").join(near, "id")
        new = staged(moved.select("id", F.least("component", "onward", "near").alias("component"), F.col("component").alias("old")), "labels")
        labels = new.select("id", "component")
        if new.where("component != old").isEmpty():
            return labels


def grouped(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` of its group) and `kept`."""
    sketches = staged(documents.select("doc_id", _sketch(F.col("text"), words).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.min_by("signature", "doc_id").alias("signature"))
    classes = staged(classes, "classes")
    pairs = staged(candidate_pairs(classes), "pairs")
    sets = staged(full_sets(pairs, documents, words), "shingle-sets")
    tested = staged(measured(pairs, sets), "measured-pairs")
    links = tested.where(F.col("percent") >= percent).select("a", "b")
    beside = staged(links_beside_pivots(tested, sets, components(links), percent), "links-beside-pivots")
    groups = components(links.union(beside))
    by_key = classes.select("set_key", "id").join(groups, "id", "left").select("set_key", F.coalesce("component", "id").alias("component"))
    # documents without a set get a key of their own, so that they do not meet in one task
    key = F.coalesce("set_key", F.col("doc_id").cast("string").cast("binary"))
    rows = sketches.select("doc_id", "n_shingles", key.alias("set_key")).join(by_key, "set_key", "left")
    rows = rows.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return rows.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def one_of_each(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents that stay when each group keeps the one with the smallest id, with their own columns; a repeated row stays once."""
    groups = grouped(documents, words, percent)
    rows = documents.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    repeated = staged(groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return rows
    once = rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(documents.columns)
    return rows.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(once)
