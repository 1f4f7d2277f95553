"""Benchmark decontamination: training passages that hold a test item.

Test items form a BM25 inverted index. Every passage of every document queries it; block-max WAND skips items whose
best possible score stays below the threshold. Scores are relative to what an item scores against its own text, so one
threshold fits short and long items. Each retrieved item is then checked: enough of its question and enough of its
answer, if it has one, must stand in the passage.

Defined results for odd input: null and empty texts and items match nothing; repeated items each match; without items
the result is empty; equal scores report the passage that comes first.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K1, B = 1.2, 0.75
BLOCK = 64
#: Share of an item's own score from which it is retrieved, and shares of its question and answer that must be found.
LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.6
#: Items whose common bound tells whether a passage is worth a search: at least so many, in at most so many runs.
LEAST_RUN, MOST_RUNS = 2, 128
#: Items of one broadcast index; a larger test set gets several.
ITEMS_PER_INDEX = 10_000

SCHEMA = "item_id long, score double, question_overlap double, answer_overlap double, first_word long, last_word long"

#: ASCII punctuation and control characters separate words.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    """Neighbouring word pairs; a lone word stands for itself."""
    return set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} - {()}


@dataclass
class Item:
    item_id: int
    question: set[tuple[bytes, ...]]
    answer: set[tuple[bytes, ...]]


@dataclass
class Statistics:
    """Number of test items, of their words, length of the longest item, and in how many items each word occurs."""

    items: int
    words: int
    longest: int
    items_with: dict[bytes, int]


class Index:
    """Postings of (item, share of the item's own score), with the highest share of each block of postings."""

    def __init__(self, items: pd.DataFrame, whole_set: Statistics | None = None):
        """`items` has `item_id`, `question` and `answer`; `whole_set` is needed when they are only a part of the test items."""
        texts = [(int(i), words_of(q), words_of(a)) for i, q, a in items[["item_id", "question", "answer"]].itertuples(index=False)]
        texts = [t for t in texts if t[1] or t[2]]
        self.items = [Item(i, shingles(q), shingles(a)) for i, q, a in texts]
        counts = [Counter(q + a) for _, q, a in texts]
        lengths = [c.total() for c in counts]
        if whole_set is None:
            whole_set = Statistics(len(counts), sum(lengths), max(lengths, default=0), Counter(w for c in counts for w in c))
        items_in_all, documents, mean = whole_set.items, whole_set.items_with, whole_set.words / max(whole_set.items, 1)
        postings: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for n, (count, length) in enumerate(zip(counts, lengths, strict=True)):
            score = {
                w: math.log(1 + (items_in_all - documents[w] + 0.5) / (documents[w] + 0.5)) * f * (K1 + 1) / (f + K1 * (1 - B + B * length / mean))
                for w, f in count.items()
            }
            whole = sum(score.values())
            for w, s in score.items():
                postings[w].append((n, s / whole))
        self.items_of = {w: [n for n, _ in p] for w, p in postings.items()}
        self.shares_of = {w: [s for _, s in p] for w, p in postings.items()}
        self.block_best = {w: [max(s[i : i + BLOCK]) for i in range(0, len(s), BLOCK)] for w, s in self.shares_of.items()}
        self.best = {w: max(s) for w, s in self.shares_of.items()}
        # Highest share of each word within each run of neighbouring items: adding these up bounds a passage's score.
        run = max(LEAST_RUN, math.ceil(len(counts) / MOST_RUNS))
        self.number = {w: n for n, w in enumerate(postings, 1)}
        self.run_best = np.zeros((len(postings) + 1, math.ceil(len(counts) / run)), dtype=np.float32)
        for w, n in self.number.items():
            np.maximum.at(self.run_best[n], np.array(self.items_of[w]) // run, self.shares_of[w])
        #: Twice the longest item, so that half-overlapping passages hold every item whole.
        self.passage = 2 * whole_set.longest

    def search(self, words: set[bytes], least: float) -> list[tuple[int, float]]:
        """Items whose score against these words reaches `least`: block-max WAND over the words' postings."""
        lists = [[self.items_of[w], self.shares_of[w], self.block_best[w], self.best[w], 0] for w in sorted(words) if w in self.best]
        found = []
        while True:
            lists = sorted((x for x in lists if x[4] < len(x[0])), key=lambda x: x[0][x[4]])
            bound, pivot = 0.0, None
            for n, x in enumerate(lists):
                bound += x[3]
                if bound >= least:
                    pivot = n
                    break
            if pivot is None:
                return found
            item = lists[pivot][0][lists[pivot][4]]
            while pivot + 1 < len(lists) and lists[pivot + 1][0][lists[pivot + 1][4]] == item:
                pivot += 1
            ahead = lists[: pivot + 1]
            for x in ahead:
                x[4] = bisect_left(x[0], item, x[4])
            here = [x for x in ahead if x[4] < len(x[0])]
            if sum(x[2][x[4] // BLOCK] for x in here) >= least:
                score = sum(x[1][x[4]] for x in here if x[0][x[4]] == item)
                if score >= least:
                    found.append((item, score))
                after = item + 1
            else:  # no item up to the nearest end of a block can reach the threshold
                ends = [x[0][min((x[4] // BLOCK + 1) * BLOCK, len(x[0])) - 1] for x in here]
                others = [x[0][x[4]] for x in lists[pivot + 1 : pivot + 2]]
                after = max(item + 1, min([e + 1 for e in ends] + others))
            for x in ahead:
                x[4] = bisect_left(x[0], after, x[4])

    def passages(self, words: list[bytes], least: float) -> Iterator[tuple[int, int]]:
        """Starts and ends of half-overlapping passages whose words could reach `least` together."""
        step = max(self.passage // 2, 1)
        numbers = np.array(list(map(self.number.get, words, repeat(0))), dtype=np.int32)
        at = np.flatnonzero(numbers)  # words of the index
        numbers = numbers[at]
        order = np.argsort(numbers, kind="stable")
        before = np.full(len(at), -1)  # where the same word stood last
        same = numbers[order[1:]] == numbers[order[:-1]]
        before[order[1:][same]] = at[order[:-1][same]]
        starts = np.arange(0, max(len(words) - step, 1), step)
        for start, a, b in zip(starts.tolist(), np.searchsorted(at, starts), np.searchsorted(at, starts + self.passage), strict=True):
            bound = self.run_best[numbers[a:b][before[a:b] < start]].sum(axis=0)
            if bound.max(initial=0.0) >= least:
                yield start, min(start + self.passage, len(words))

    def matches(self, text: str | None) -> list[tuple]:
        """Test items found in a whole text, in the order of `SCHEMA`; the best passage of each."""
        words = words_of(text)
        best: dict[int, tuple] = {}
        for start, end in self.passages(words, LEAST_SCORE):
            passage = words[start:end]
            for n, score in self.search(set(passage), LEAST_SCORE):
                item, there = self.items[n], shingles(passage)
                question = len(item.question & there) / len(item.question) if item.question else 1.0
                answer = len(item.answer & there) / len(item.answer) if item.answer else 1.0
                if question >= LEAST_OVERLAP and answer >= LEAST_OVERLAP and (n not in best or score > best[n][1]):
                    best[n] = (item.item_id, score, question, answer, start, end - 1)
        return [best[n] for n in sorted(best)]


def question_and_answer(items: DataFrame) -> DataFrame:
    """`item_id`, `question` and `answer` of items that come as one `text`: all of it is the question, so that the overlap is measured over the whole item."""
    return items.select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _item_words(question: pd.Series, answer: pd.Series) -> pd.Series:
    return pd.Series([words_of(q) + words_of(a) for q, a in zip(question, answer, strict=True)], dtype=object)


def indexes(items: DataFrame, size: int = ITEMS_PER_INDEX) -> list[Index]:
    """Indexes over all items (`item_id`, `question`, `answer`), each of about `size` of them.

    Word rarity, mean length and passage length are those of all items, so the matches do not depend on the split.
    """
    rows = items.where("item_id is not null").select("item_id", "question", "answer", _item_words("question", "answer").alias("words"))
    n = F.size("words")
    total = rows.where(n > 0).agg(F.count("*").alias("items"), F.sum(n).alias("words"), F.max(n).alias("longest")).first()
    blocks = max(1, math.ceil(total["items"] / size))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    held = rows.select("block", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
    held = held.agg(F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
    found = []
    for block in range(blocks):
        with_word = {bytes(r["word"]): r["n"] for r in held.where(F.array_contains("blocks", F.lit(block).cast("bigint"))).select("word", "n").collect()}
        statistics = Statistics(total["items"], total["words"] or 0, total["longest"] or 0, with_word)
        part = rows.where(F.col("block") == block).select("item_id", "question", "answer").toPandas()
        found.append(Index(part.sort_values(["item_id", "question"]), statistics))
    return found


def _matches(documents: DataFrame, index: Index):
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.matches(t) for t in texts], dtype=object)

    fields = SCHEMA.replace(" ", ": ").replace(",: ", ", ")
    return F.pandas_udf(search, f"array<struct<{fields}>>")(F.col("text"))


def _all_matches(documents: DataFrame, items: DataFrame):
    """The matches of all indexes in one pass over the texts."""
    return F.concat(*[_matches(documents, index) for index in indexes(items)])


def leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item found in it: `doc_id` and the columns of `SCHEMA`."""
    return documents.select("doc_id", F.explode(_all_matches(documents, items)).alias("m")).select("doc_id", "m.*")


def without_leaks(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no test item, with their own columns alone."""
    return documents.where(F.size(_all_matches(documents, items)) == 0)
