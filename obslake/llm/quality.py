"""Quality rules: text statistics and a learned decision list over them.

Sequential covering learns the list from labelled statistics: a rule grows one threshold condition at a time on two
thirds of the rows, is pruned on the rest, and the rows it covers are set aside before the next rule. The list becomes
one conditional Spark expression, which a reader can check.

Defined results for odd input: null and empty texts have all statistics 0 and fail the base rule; equal rows get equal
verdicts; without labelled rows of both kinds the list is empty and only the base rule decides.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.staging import staged

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_letters")
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"
WINDOW = 5

#: Rows a list is learned from, taken in the order of a hash of their key.
SAMPLE_ROWS = 20_000
#: Rejecting rules must be right this often on the rows kept for pruning, and cover this many of them.
LEAST_PRECISION = 0.9
LEAST_COVER = 5
MOST_RULES = 12


def _only(kept: bytes) -> bytes:
    return bytes(b for b in range(256) if b not in kept)


_NOT_SYMBOL, _NOT_WHITE = _only(SYMBOLS), _only(WHITE)
_NOT_UPPER, _NOT_MARK = _only(bytes(range(65, 91))), _only(b"!?=_~^{}[]\\/+")
_NOT_LETTER = _only(bytes([*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    repeated = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated += i + WINDOW - max(i, end)
            end = i + WINDOW
    return repeated


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The values of `STATISTICS` of a whole text."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def count(dropped: bytes) -> int:
        return len(raw.translate(None, dropped))

    return (
        len(words),
        len(text or "") - count(_NOT_WHITE),
        count(_NOT_SYMBOL),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        count(_NOT_UPPER),
        count(_NOT_MARK),
        count(_NOT_LETTER),
    )


def _batch_statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(np.array([text_statistics(t) for t in texts], dtype=np.int64).reshape(-1, len(STATISTICS)), columns=STATISTICS)


def statistics(text: Column) -> Column:
    """Struct of the values of `STATISTICS` of a text."""
    return F.pandas_udf(_batch_statistics, ", ".join(f"{name} long" for name in STATISTICS))(text)


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))




def features() -> dict[str, Column]:
    """Name and expression of each value that conditions test."""
    return {
        "n_words": F.col("n_words").cast("double"),
        "word_length": _share("word_chars", "n_words"),
        "symbol_share": _share("n_symbols", "word_chars"),
        "mark_share": _share("n_marks", "word_chars"),
        "upper_share": _share("n_upper", "n_letters"),
        "letter_share": _share("n_letters", "word_chars"),
        "duplicate_line_share": _share("n_dup_lines", "n_lines"),
        "repeat_share": _share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    at_least: bool
    threshold: float

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] >= self.threshold if self.at_least else table[self.feature] < self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= F.lit(self.threshold) if self.at_least else value < F.lit(self.threshold)


Rule = tuple[Condition, ...]


def _mask(rule: Rule, table: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (c.mask(table) for c in rule), np.ones(n, dtype=bool))


def _grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while len(rule) < 4 and (covered & ~bad).any():
        p0, n0 = (covered & bad).sum(), covered.sum()
        best, gain = None, 1e-9
        for name, values in table.items():
            for threshold in np.unique(np.quantile(values[covered], np.linspace(0.02, 0.98, 49))):
                for at_least in (True, False):
                    hit = covered & (values >= threshold if at_least else values < threshold)
                    if p := (hit & bad).sum():
                        now = p * (np.log2(p / hit.sum()) - np.log2(p0 / n0))
                        if now > gain:
                            best, gain = Condition(name, at_least, float(threshold)), now
        if best is None:
            break
        rule, covered = (*rule, best), covered & best.mask(table)
    return rule


def _prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> tuple[Rule, float, int]:
    """Drop last conditions while that does not hurt on rows the rule was not grown on."""
    best: tuple[Rule, float, int] = ((), 0.0, 0)
    for end in range(len(rule), 0, -1):
        hit = _mask(rule[:end], table, len(bad))
        precision = (hit & bad).sum() / max(hit.sum(), 1)
        if precision >= best[1] and hit.any():
            best = (rule[:end], precision, int(hit.sum()))
    return best


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules that reject rows like the bad ones."""
    rules: list[Rule] = []
    turn = np.arange(len(bad)) % 3
    grow, prune = turn != 0, turn == 0
    while len(rules) < MOST_RULES and bad[grow].any() and bad[prune].any():
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow])
        rule, precision, cover = _prune(rule, {k: v[prune] for k, v in table.items()}, bad[prune])
        if precision < LEAST_PRECISION or cover < LEAST_COVER:
            break
        rules.append(rule)
        left = ~_mask(rule, table, len(bad))
        grow, prune = grow & left, prune & left
    return rules


def accepted(rules: list[Rule]) -> Column:
    """The list as one conditional expression over the statistics: false from the first rule that holds."""
    verdict = None
    for rule in rules:
        holds = reduce(lambda a, b: a & b, (c.column() for c in rule))
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Feature values and `quality` of at most `SAMPLE_ROWS` labelled documents."""
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(SAMPLE_ROWS)
    )
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = staged(rows.select("doc_id", "quality", statistics(F.col("text")).alias("s")).select("doc_id", "quality", "s.*"), "quality-sample")
    return rows.select("doc_id", "quality", *(c.alias(f"f_{k}") for k, c in features().items())).toPandas().sort_values(["doc_id", "quality"])


def fit(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn the decision list from documents that `labels.quality` marks 0 (bad) or 1."""
    rows = labelled_statistics(documents, labels)
    return learn_rules({k: rows[f"f_{k}"].to_numpy(float) for k in features()}, rows["quality"].to_numpy() == 0)


def judged(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per document: `doc_id`, its statistics, `base_failed` and `kept`."""
    rows = documents.select("doc_id", statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    return rows.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & accepted(rules))


def keep_good(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """The documents that pass, with their own columns alone."""
    inner = documents.select(F.struct("*").alias("document"), statistics(F.col("text")).alias("s")).select("document", "s.*")
    return inner.where(~base_failed() & accepted(rules)).select("document.*")
