"""Toxicity by a support vector machine over a subsequence string kernel.

The kernel compares words by the character triples they share in order, with gaps allowed at a discount, so an insult
with a letter put in or left out stays close to the plain one; marks inside words are skipped. A word starts with a blank, which marks prefixes.
Nyström landmarks make the kernel machine linear, and its weights fold into one table with a value per triple: scoring
is a sum of look-ups along the text. A document's score rests on its three most suspicious words.

Labels belong to documents, so training looks for the word in each toxic text that explains its label, learns, and
looks again.

Defined results for odd input: null and empty texts score as texts without any suspicious word; equal texts score the
same; without labelled texts of both kinds all scores are 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.tokens import slices

CODES = 64
GAP_DISCOUNT = 0.5
#: Steps to the second and from there to the third character of a triple.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
LANDMARKS = 300
ROUNDS = 4
TOP_WORDS = 3
#: Training documents of each label, the first in the order of a hash of their key.
SAMPLE_PER_LABEL = 2_500
PREDICT_FROM = 0.7
#: A word that clean texts hold too still speaks for toxicity if at least so many toxic texts hold it and its share of them is so many times its share of the clean ones.
LEAST_TOXIC, FAR_COMMONER = 5, 10

#: Characters to codes: white space 0, a-z 1 to 26, digits that stand for letters as those letters, other ASCII
#: `MARK`, further characters spread over the rest.
MARK = 27
_LOOKS_LIKE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}


def _code(point: int) -> int:
    char = _LOOKS_LIKE.get(chr(point), chr(point))
    if char.isspace():
        return 0
    if "a" <= char <= "z":
        return ord(char) - 96
    return MARK if point < 128 else 28 + point % 36


_CODE_OF = np.array([_code(p) for p in range(0x3000)], dtype=np.int32)


def codes(text: str) -> np.ndarray:
    points = np.frombuffer(f" {text.lower()}".encode("utf-32-le", "replace"), dtype="<u4")
    return np.where(points < len(_CODE_OF), _CODE_OF[np.minimum(points, len(_CODE_OF) - 1)], (28 + points % 36).astype(np.int32))


@dataclass
class Triples:
    """Triples of the words of a text: each one's index in the table, its discount and its word."""

    index: np.ndarray
    weight: np.ndarray
    word: np.ndarray
    n_words: int


def triples(text: str) -> Triples:
    c = codes(text)
    c = c[c != MARK]
    c = c[(c != 0) | np.append(c[1:] != 0, False)]  # of blanks in a row only the last starts a word
    word = np.cumsum(c == 0) - 1
    index, weight, owner = [], [], []
    for a, b in STEPS:
        if len(c) > a + b:
            inside = word[: -a - b] == word[a + b :]
            index.append(((c[: -a - b] * CODES + c[a : len(c) - b]) * CODES + c[a + b :])[inside])
            weight.append(np.full(len(index[-1]), GAP_DISCOUNT ** (a + b - 2), dtype=np.float32))
            owner.append(word[: -a - b][inside])
    if not index:
        return Triples(np.zeros(0, np.int64), np.zeros(0, np.float32), np.zeros(0, np.int64), int(word[-1]) + 1 if len(c) else 0)
    return Triples(np.concatenate(index), np.concatenate(weight), np.concatenate(owner), int(word[-1]) + 1)


def word_scores(text: str, table: np.ndarray) -> np.ndarray:
    """Kernel machine's value for every word, each of length 1 in the kernel's space."""
    t = triples(text)
    total = np.bincount(t.word, weights=t.weight * table[t.index], minlength=t.n_words)
    length = np.bincount(t.word, weights=t.weight * t.weight, minlength=t.n_words)
    return total / np.sqrt(np.maximum(length, 1.0))


def top_scores(text: str | None, table: np.ndarray) -> np.ndarray:
    """The highest values of words in a whole text, largest first; missing ones are -1."""
    best = np.full(TOP_WORDS, -1.0)
    for part in slices(text or ""):
        best = np.sort(np.concatenate([best, np.maximum(word_scores(part, table), -1.0)]))[-TOP_WORDS:]
    return best[::-1]


@dataclass
class Model:
    table: np.ndarray
    weights: np.ndarray  # bias first, then one for each top word

    def score(self, text: str | None) -> float:
        if not len(self.weights):
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.weights[0] + top_scores(text, self.table) @ self.weights[1:], -30, 30))))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Dense kernel-space vectors, of length about 1, over the triples that occur in these words."""
    t = [triples(w) for w in words]
    used, column = np.unique(np.concatenate([x.index for x in t]), return_inverse=True)
    row = np.repeat(np.arange(len(t)), [len(x.index) for x in t])
    weight = np.concatenate([x.weight for x in t])
    length = np.sqrt(np.maximum(np.bincount(row, weights=weight * weight, minlength=len(t)), 1.0))
    dense = np.zeros((len(t), len(used)), dtype=np.float32)
    np.add.at(dense, (row, column), weight / length[row])
    return used, dense


def _machine(witnesses: Counter[str], negative: list[str], seed: int) -> np.ndarray:
    """Train a linear machine with squared hinge loss on Nyström features; returns the table of triples' values.

    A witness weighs as much as the toxic texts that it explains.
    """
    rng = np.random.default_rng(seed)
    half = LANDMARKS // 2
    positive = sorted(witnesses)
    landmarks = [*(w for w, _ in witnesses.most_common(half)), *rng.permutation(negative)[:half]]
    used, marks = _features(landmarks)
    place = np.full(CODES**3, -1)
    place[used] = np.arange(len(used))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-4 * values[-1]
    project = vectors[:, keep] / np.sqrt(values[keep])

    def mapped(words: list[str]) -> np.ndarray:
        rows = np.zeros((len(words), len(used)), dtype=np.float32)
        for i, word in enumerate(words):
            t = triples(word)
            at = place[t.index]
            np.add.at(rows[i], at[at >= 0], (t.weight / np.sqrt(max((t.weight**2).sum(), 1.0)))[at >= 0])
        return rows @ marks.T @ project

    x = np.vstack([mapped(positive), mapped(negative)])
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    cost = np.r_[[witnesses[w] / (2 * witnesses.total()) for w in positive], np.full(len(negative), 0.5 / len(negative))]
    w, bias = np.zeros(x.shape[1]), 0.0
    for _ in range(25):  # Newton steps over the rows inside the margin
        slack = 1 - y * (x @ w + bias)
        inside = slack > 0
        xi = np.c_[x[inside], np.ones(inside.sum())] * np.sqrt(cost[inside])[:, None]
        ridge = np.diag(np.r_[np.full(x.shape[1], 1e-4), 1e-8])
        new = np.linalg.solve(xi.T @ xi + ridge, xi.T @ (y[inside] * np.sqrt(cost[inside])))
        done = np.abs(new[:-1] - w).max() < 1e-6
        w, bias = new[:-1], new[-1]
        if done:
            break
    table = np.zeros(CODES**3, dtype=np.float32)
    table[used] = marks.T @ (project @ w)
    return table


def _first_witnesses(toxic: list[set[str]], clean: list[set[str]]) -> Counter[str]:
    """For each toxic text, the word whose opening characters speak most for its label."""

    def openings(words: set[str]) -> set[str]:
        return {w[:n] for w in words for n in (4, 5, 6) if len(w) >= n}

    seen = [{}, {}]
    for kind, texts in enumerate((clean, toxic)):
        for words in texts:
            for o in openings(words):
                seen[kind][o] = seen[kind].get(o, 0) + 1
    odds = {o: n / (n + 5 + 20 * seen[0].get(o, 0) * len(toxic) / len(clean)) * np.log1p(n) for o, n in seen[1].items()}
    best = [max(((max(odds[w[:n]] for n in (4, 5, 6) if len(w) >= n), w) for w in words if len(w) > 3), default=None) for words in toxic]
    least = np.log1p(5) / 2
    return Counter(b[1] for b in best if b and b[0] > least)


def words_of(text: str) -> set[str]:
    return {w for w in re.findall(r"[^\W\d_]{3,40}", text.lower())}


def _harmless(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Words of clean texts, without those that are far commoner in toxic ones: a quotation or a wrong label clears no insult."""
    bad, good = (Counter(w for words in texts for w in words) for texts in (toxic, clean))
    return {w for w, n in good.items() if bad[w] < LEAST_TOXIC or bad[w] * len(clean) < FAR_COMMONER * n * len(toxic)}


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit on whole texts and their labels."""
    bags = [words_of(t) for t in texts]
    bad, good = [b for b, t in zip(bags, toxic, strict=True) if t], [b for b, t in zip(bags, toxic, strict=True) if not t]
    empty = Model(np.zeros(CODES**3, np.float32), np.zeros(0))
    if not bad or not good or not any(good):
        return empty
    positive = _first_witnesses(bad, good)
    if not positive:
        return empty
    harmless = _harmless(bad, good)
    negative = sorted(harmless - set(positive))
    if not negative:
        return empty
    rng = np.random.default_rng(0)
    hard: list[str] = []
    everything = sorted(harmless)
    for turn in range(ROUNDS):
        sampled = sorted({*rng.choice(negative, min(len(negative), 4000), replace=False), *hard})
        table = _machine(positive, sampled, turn)
        flat = word_scores(" ".join(everything), table)
        hard = sorted({*hard, *(everything[i] for i in np.argsort(-flat)[:1500] if flat[i] > -0.5)})[:6000]
        found: Counter[str] = Counter()
        for bag in bad:
            if words := sorted(bag - harmless):
                values = word_scores(" ".join(words), table)
                found.update(words[i] for i in np.argsort(-values)[:TOP_WORDS] if values[i] > 0)
        positive = found or positive
    x = np.c_[np.ones(len(texts)), [top_scores(t, table) for t in texts]]
    y = np.asarray(toxic, dtype=float)
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        ridge = np.diag(np.r_[1e-6, np.full(TOP_WORDS, 0.1)])
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    return Model(table, weights)


def held_out(key: Column) -> Column:
    """Rows that training never sees: one in three by a checksum of their key."""
    return F.crc32(key.cast("string")) % 3 == 1


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from documents that `labels.toxic` marks and that are not held out."""
    marked = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = marked.where("toxic = 1").orderBy(*order).limit(SAMPLE_PER_LABEL).union(marked.where("toxic = 0").orderBy(*order).limit(SAMPLE_PER_LABEL))
    rows = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas().sort_values("doc_id")
    return train(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """One row per document: `doc_id`, `held_out`, `score` from 0 to 1 and `predicted`."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= PREDICT_FROM).cast("int"))
