"""Language identification by the nearest of several centroids per language.

A text is a vector of byte 3-gram counts (roots, weighted by rarity, of length 1). Spherical k-means gives every
language a few centroids, because one language holds unlike kinds of text. The language of the centroid with the
highest cosine wins; a text that lies far outside that centroid's own members is rejected.

Defined results for odd input: null texts and texts without a letter get `und`, score 0, and are rejected; on equal
cosines the language that sorts first wins; without training rows every text gets `und`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.tokens import slices

DIMENSIONS = 4096
CENTROIDS = 3
#: Smaller clusters, in shares of a language's texts, are wrong labels rather than a kind of text.
LEAST_MEMBERS = 0.05
#: Training texts per language, the first in the order of a hash of their key.
SAMPLE_PER_LANGUAGE = 400
#: A text is rejected below this share of the fit that 99 in 100 members of its centroid reach.
REJECT_BELOW = 0.35
UNKNOWN = "und"

#: ASCII letters stay, other ASCII bytes become blanks, and so do not tell languages apart.
LETTER_BYTES = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of a text's byte 3-grams, blanks in a row counting as one."""
    counts = np.zeros(DIMENSIONS, dtype=np.int64)
    for part in slices(text):
        raw = b" ".join(part.lower().encode("utf-8", "replace").translate(LETTER_BYTES).split())
        b = np.frombuffer(b" " + raw + b" ", dtype=np.uint8).astype(np.uint32)
        if len(b) > 2:
            mixed = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA6B)) ^ (b[2:] * np.uint32(0xC2B2AE35))
            counts += np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class Model:
    languages: list[str]
    rarity: np.ndarray
    centroids: np.ndarray  # one row per centroid
    language_of: np.ndarray
    least_fit: np.ndarray  # lowest accepted cosine over the root of a text's distinct 3-grams, so that short texts count alike

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.sqrt(counts).astype(np.float32) * self.rarity
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """`lang_pred`, `score` and `rejected` of each text."""
        known = np.array([has_letter(t) for t in texts], dtype=bool) & bool(self.languages)
        out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        which = np.flatnonzero(known)
        for start in range(0, len(which), 512):
            at = which[start : start + 512]
            counts = np.array([gram_counts(texts.iloc[i]) for i in at])
            cosines = self.vectors(counts) @ self.centroids.T
            best = cosines.argmax(axis=1)
            top = cosines[np.arange(len(at)), best]
            fit = top / np.sqrt(np.maximum((counts > 0).sum(axis=1), 1))
            out.loc[at, "lang_pred"] = [self.languages[self.language_of[c]] for c in best]
            out.loc[at, "score"] = np.clip(top, 0, 1).astype(float)
            out.loc[at, "rejected"] = fit < self.least_fit[best]
        return out


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids of length 1; the first is the mean, each further start is the vector least like those before."""
    centroids = vectors.mean(axis=0, keepdims=True)
    while len(centroids) < min(k, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(15):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        large = np.bincount(nearest, minlength=len(centroids)) >= LEAST_MEMBERS * len(vectors)
        centroids = np.array([vectors[nearest == c].mean(axis=0) for c in np.flatnonzero(large)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def train(counts: np.ndarray, languages: np.ndarray) -> Model:
    """Fit rarity weights and centroids; `counts` has one row of 3-gram counts per text."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, int), np.zeros(0))
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    model = Model(names, rarity, np.zeros((0, DIMENSIONS), np.float32), np.zeros(0, int), np.zeros(0))
    vectors = model.vectors(counts)
    groups = [_clusters(vectors[languages == name], CENTROIDS) for name in names]
    model.centroids = np.vstack(groups).astype(np.float32)
    model.language_of = np.repeat(np.arange(len(names)), [len(g) for g in groups])
    cosines = vectors @ model.centroids.T
    nearest = cosines.argmax(axis=1)
    fits = cosines.max(axis=1) / np.sqrt(np.maximum((counts > 0).sum(axis=1), 1))
    own = [fits[nearest == c] for c in range(len(model.centroids))]
    model.least_fit = np.array([REJECT_BELOW * np.quantile(x, 0.01) if len(x) else 0.0 for x in own])
    return model


def held_out(key: Column) -> Column:
    """Rows that training never sees: one in five by a checksum of their key."""
    return F.crc32(key.cast("string")) % 5 == 0


def fit(documents: DataFrame) -> Model:
    """Learn from `text` and `lang` of documents that are not held out and have both."""
    chosen = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    # A language may hold most documents: the first of each of its shares, then the first of those.
    chosen = chosen.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit("share")), F.lit(64)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= SAMPLE_PER_LANGUAGE)
    chosen = chosen.select("doc_id", F.col("lang").alias("language"))

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(gram_counts(t), 65535).astype("<u2").tobytes() if has_letter(t) else None for t in texts], dtype=object)

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "language", counted("text").alias("counts"))
    sample = rows.toPandas().dropna().sort_values(["doc_id", "language"])
    counts = np.array([np.frombuffer(c, "<u2") for c in sample["counts"]]).reshape(-1, DIMENSIONS)
    return train(counts, sample["language"].to_numpy())


def language(text: Column, model: Model) -> Column:
    """Struct of `lang_pred`, `score` (cosine with the nearest centroid) and `rejected`."""

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)

    return predicted(text)


def identified(documents: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `held_out` and the fields of `language`."""
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), fit(documents)).alias("p"))
    return rows.select("doc_id", "held_out", "p.*")


def accepted(documents: DataFrame) -> DataFrame:
    """The documents that lie near a learned language, with their own columns alone; all of them when no document has a
    language to learn from."""
    model = fit(documents)
    return documents.where(~language(F.col("text"), model)["rejected"]) if model.languages else documents
