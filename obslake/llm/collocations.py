"""Phrases whose words belong together, per language.

A phrase counts when it occurs often enough, and scores high when it occurs about as often as its parts. Most phrases of a
corpus occur once or twice, so counting all of them by name would move more data than the texts hold. Instead:

1. Words are counted by name.
2. A sieve counts phrases by a hash of `KEY_BITS`. Different phrases may share a hash, so its counts are never too low:
   whatever falls below the threshold can be left out. Of the frequent hashes only a bitmap goes to the tasks, whose size does
   not depend on the texts.
3. One more pass takes the places where a phrase may be frequent, with the words that follow there. These windows are dealt by
   their first two words to double-array tries of about `PHRASES` phrases each. A trie has all windows with its phrases, and
   walking them through it counts the phrases of every length by name. The counts are exact: what the bitmap lets through
   without need is dropped here.

Phrases do not cross punctuation or line ends. Only ASCII letters are lower-cased. The texts are read three times, however many
tries there are; nothing is ever left out.

Defined results for odd input: a null text is empty; a null language is `und`; repeated rows count again; equal scores are
ordered by count, then by the phrase's bytes; an empty table gives no phrase; columns other than `text` and `lang` are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obslake.llm.staging import staged

#: Least occurrences of a phrase, most words in one, and phrases listed per language.
LEAST, LONGEST, LISTED = 10, 3, 2000
#: Share of a phrase's occurrences, in percent, that must lie in a longer phrase for the shorter one to go.
INSIDE = 50
#: Phrases in a trie, about; there are as many tries as that takes, each a group of its own.
PHRASES = 100_000
#: Steps that a trie takes for a word: more of them leave each state fewer successors, which packs the trie closer.
DIGITS = 3
#: Parts of the sieve that are summed apart. A part must fit a task; give more parts for more than some terabytes of text.
PARTS_BITS = 10
#: Bits of a phrase's hash, and of its place in the bitmap of frequent hashes (32 MB).
KEY_BITS, MAP_BITS = PARTS_BITS + 32, 28

MARK = b"."
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + MARK * 9)
#: Bytes of text, words of all vocabularies and phrases that a task works on at a time.
CHUNK, WORDS, KEYS = 1_000_000, 200_000, 2_000_000


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Languages, each with words in order and `MARK` wherever a piece of text ends."""
    for batch in batches:
        by_lang = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            by_lang[lang].append(text)
        for lang, texts in by_lang.items():
            data, at = MARK.join(texts).translate(FOLD), 0
            while at < len(data):
                end = data.find(MARK, at + CHUNK)
                end = len(data) if end < 0 else end
                yield lang, data[at:end].replace(MARK, b" . ").split()
                at = end


class _Vocabulary:
    """Numbers for the words of one language in the order in which a task meets them; `MARK` is 0."""

    def __init__(self, lang: str):
        self.lang, self.ids, self.hashes = lang, defaultdict(count().__next__), np.zeros(0, np.uint64)
        self.ids[MARK]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))

    def hashed(self) -> np.ndarray:
        """A hash for each number, which depends on language and word alone."""
        new = np.array([self.lang.encode() + b" " + w for w in islice(self.ids, len(self.hashes), None)], dtype=object)
        if len(new):
            self.hashes = np.concatenate([self.hashes, pd.util.hash_array(new, categorize=False)])
        return self.hashes


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[_Vocabulary, np.ndarray | None]]:
    """Texts as numbers of their words. A vocabulary that will not be used again comes once more, without numbers."""
    known: dict[str, _Vocabulary] = {}
    for lang, words in _texts(batches):
        if lang not in known:
            known[lang] = _Vocabulary(lang)
        yield known[lang], np.pad(known[lang].numbers(words), 1)
        if sum(len(v.ids) for v in known.values()) > WORDS:
            yield from zip(known.values(), repeat(None))
            known = {}
    yield from zip(known.values(), repeat(None))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words of a language under a null word, as far as a task holds them."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    seen: dict[str, np.ndarray] = {}
    for vocabulary, numbers in _numbered(batches):
        before = seen.pop(vocabulary.lang, np.zeros(0, np.int64))
        if numbers is not None:
            seen[vocabulary.lang] = n = np.bincount(numbers, minlength=len(vocabulary.ids))
            n[: len(before)] += before
        else:
            words = pa.array([None, *(w.decode() for w in islice(vocabulary.ids, 1, None))], pa.string())
            before[0] = before[1:].sum()
            yield pa.RecordBatch.from_arrays([pa.array([vocabulary.lang] * len(words), pa.string()), words, pa.array(before)], schema=schema)


def _phrases(numbers: np.ndarray, hashes: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each phrase length the places where a phrase starts and the hashes of the phrases. `numbers` starts and ends with a
    mark; `bits` of the hash are used."""
    unused = np.uint64(KEY_BITS - bits)
    one, two = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
    places = np.flatnonzero(numbers)
    keys = hashes[numbers[places]]
    for length in range(2, LONGEST + 1):
        last = numbers[places + length - 1]
        places, keys, last = places[last > 0], keys[last > 0], last[last > 0]
        keys = (keys ^ (keys >> np.uint64(31))) * one + hashes[last]
        yield places, (keys ^ (keys >> np.uint64(32))) * two >> np.uint64(64 - KEY_BITS) >> unused << unused


def _sieve_counts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """A task's phrases by parts of the sieve: the lower bits of their hashes and their counts."""
    schema = pa.schema([("part", pa.int32()), ("low", pa.binary()), ("counts", pa.binary())])
    held: list[np.ndarray] = []

    def summed() -> pa.RecordBatch:
        keys = np.concatenate(held)
        held.clear()
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        n, keys = np.diff(first, append=len(keys)), keys[first]
        # A count takes one byte, so a high one becomes several entries of 255 and the rest.
        entries = (n + 254) // 255
        keys, counts = np.repeat(keys, entries), np.full(entries.sum(), 255, np.uint8)
        counts[np.cumsum(entries) - 1] = n - 255 * (entries - 1)
        parts = (keys >> np.uint64(KEY_BITS - PARTS_BITS)).astype(np.int32)
        edges = np.flatnonzero(np.diff(parts, prepend=-1, append=-1))
        columns = keys.astype(np.uint32), counts
        rows = [(parts[a], *(c[a:b].tobytes() for c in columns)) for a, b in zip(edges[:-1], edges[1:])]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for vocabulary, numbers in _numbered(batches):
        if numbers is not None:
            held += [keys for _, keys in _phrases(numbers, vocabulary.hashed(), bits) if len(keys)]
        if sum(map(len, held)) > KEYS:
            yield summed()
    if held:
        yield summed()


def _frequent_keys(least: int):
    """One part of the bitmap: the hashes that occur `least` times, and how many they are."""

    def summed(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("low", np.uint32), ("counts", np.uint8)))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        frequent = keys[first[np.add.reduceat(n[order], first, dtype=np.int64) >= least]]
        bits = np.zeros(1 << MAP_BITS - PARTS_BITS, bool)
        bits[frequent >> np.uint32(KEY_BITS - MAP_BITS)] = True
        return pa.table({"part": rows["part"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()], "n": [len(frequent)]})

    return summed


def _windows(frequent: np.ndarray, bits: int, tries: int):
    """The places of a task's texts where a phrase may be frequent: the words there, as many as may be a frequent phrase, and how
    often they stand so. Each row has those of one language for one trie, a line each."""
    schema = pa.schema([("trie", pa.int32()), ("lang", pa.string()), ("windows", pa.string()), ("counts", pa.binary())])

    def summed(vocabulary: _Vocabulary, held: list[np.ndarray]) -> pa.RecordBatch:
        # Equal windows get one number, a word at a time.
        words = np.concatenate(held, axis=1)
        held.clear()
        which, first = np.zeros(words.shape[1], np.int64), np.zeros(0, np.int64)
        for column in words:
            _, first, which = np.unique(which << 32 | column, return_index=True, return_inverse=True)
        n, words = np.bincount(which).astype(np.uint32), words[:, first]
        hashes = vocabulary.hashed()
        trie = (hashes[words[0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[words[1]] >> np.uint64(20)) % np.uint64(tries)
        order = np.argsort(trie)
        trie, n, words = trie[order].astype(np.int32), n[order], words[:, order]
        names = pa.array([None, *islice(vocabulary.ids, 1, None)], pa.binary()).cast(pa.string())
        lines = pc.binary_join_element_wise(*(names.take(pa.array(column)) for column in words), " ", null_handling="skip")
        edges = np.flatnonzero(np.diff(trie, prepend=-1, append=-1))
        windows = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), lines), "\n")
        counts = pa.array([n[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(trie[edges[:-1]]), pa.array([vocabulary.lang] * len(counts), pa.string()), windows, counts], schema=schema)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        for vocabulary, numbers in _numbered(batches):
            own = held[vocabulary.lang]
            if numbers is not None:
                words = np.zeros((LONGEST, len(numbers)), np.int32)
                for length, (places, keys) in enumerate(_phrases(numbers, vocabulary.hashed(), bits), 2):
                    at = keys >> np.uint64(KEY_BITS - MAP_BITS)
                    places = places[frequent[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0]
                    # A frequent phrase starts with frequent phrases, so a place that failed before fails for good.
                    places = places[words[length - 2, places] > 0] if length > 2 else places
                    for word in range(length):
                        words[word, places] = numbers[places + word]
                own.append(words[:, words[0] > 0])
            if own and (numbers is None or sum(w.shape[1] for w in own) > KEYS // 2):
                if any(w.shape[1] for w in own):
                    yield summed(vocabulary, own)
                own.clear()

    return found


class Trie:
    """A double-array trie over the words of phrases.

    A word is a number of `DIGITS` digits, and a step takes one: from state `s` digit `d` leads to slot `base[s] + d` if
    `check` there names `s`. `ends` holds the states in which a phrase is complete, ascending, and `phrases` the ids of those phrases.
    """

    def __init__(self, phrases: pa.Table):
        """`phrases` has an `id`, a `lang` and a `phrase` of words joined by blanks."""
        self.phrases = phrases["id"].to_numpy()
        parts = pc.split_pattern(phrases["phrase"].combine_chunks(), " ")
        lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
        words, langs = parts.flatten().dictionary_encode(), phrases["lang"].combine_chunks().dictionary_encode()
        pairs = np.repeat(langs.indices.to_numpy(), lengths).astype(np.int64) * len(words.dictionary) + words.indices.to_numpy()
        known, numbers = np.unique(pairs, return_inverse=True)
        names, of_lang = words.dictionary.cast(pa.binary()).to_pylist(), langs.dictionary.to_pylist()
        self.words: dict[str, dict[bytes, int]] = {lang: {} for lang in of_lang}
        for number, pair in enumerate(known.tolist(), 1):
            lang, word = divmod(pair, len(names))
            self.words[of_lang[lang]][names[word]] = number
        self.digits = int((len(known) + 1) ** (1 / DIGITS)) + 1

        table = np.zeros((len(lengths), LONGEST), np.int64)
        table[np.arange(LONGEST) < lengths[:, None]] = numbers + 1
        self.base = np.zeros(4 * self.digits, np.int32)
        self.check = np.full(4 * self.digits, -1, np.int32)
        self.check[0] = -2
        self._random = np.random.default_rng(0)
        states = np.zeros(len(lengths), np.int64)
        for word in range(LONGEST):
            going = np.flatnonzero(table[:, word])
            for step in range(DIGITS):
                digit = self._digit(table[going, word], step)
                edges, which = np.unique(states[going] * self.digits + digit, return_inverse=True)
                states[going] = self._place(edges // self.digits, edges % self.digits)[which]
        order = np.argsort(states)
        self.ends, self.phrases = states[order].astype(np.int32), self.phrases[order]

    def _digit(self, words: np.ndarray, step: int) -> np.ndarray:
        return words // self.digits ** (DIGITS - 1 - step) % self.digits

    def _extend(self, more: int) -> int:
        """Add free slots; returns where they start."""
        end = len(self.check)
        self.base = np.pad(self.base, (0, more))
        self.check = np.pad(self.check, (0, more), constant_values=-1)
        return end

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Slots for new states under `parents` (ascending).

        Parents with many successors get new slots of their own. The others fill what is left between them: all that wait try
        a random base at once, those with more successors first, and the array grows when few fit.
        """
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        family = np.repeat(np.arange(len(first)), sizes)
        bases = np.zeros(len(first), np.int64)
        many = np.flatnonzero(sizes * 4 >= self.digits)
        bases[many] = self._extend(len(many) * self.digits) + np.arange(len(many)) * self.digits
        tiers = np.where(sizes * 4 >= self.digits, -1, np.log2(sizes).astype(int))
        self.check[(bases[family] + digits)[tiers[family] < 0]] = parents[tiers[family] < 0]
        claims = np.empty(len(self.check), np.int32)
        for tier in range(tiers.max(initial=-1), -1, -1):
            waiting = np.flatnonzero(tiers[family] == tier)
            while len(waiting):
                base, own = self._random.integers(1, len(self.check) - self.digits, len(first)), family[waiting]
                tried = base[own] + digits[waiting]
                claims[tried] = own  # the last one to claim a slot has it
                failed = np.zeros(len(first), bool)
                failed[own[(self.check[tried] != -1) | (claims[tried] != own)]] = True
                fits = ~failed[own]
                bases[own[fits]] = base[own[fits]]
                self.check[tried[fits]] = parents[waiting[fits]]
                waiting = waiting[~fits]
                if fits.mean() < 0.05:
                    self._extend(len(self.check) // 16)
                    claims = np.empty(len(self.check), np.int32)
        self.base[parents] = bases[family]
        return bases[family] + digits

    def accepted(self, lang: str, words: list[bytes]) -> Iterator[np.ndarray]:
        """States of all phrases of two or more words in a text, by advancing every position at once."""
        for _, states in self.walked(lang, words, np.arange(len(words))):
            yield states

    def walked(self, lang: str, words: list[bytes], places: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For two words and more: which of `places` start so many words that the trie knows, and the states they lead to."""
        numbers = np.fromiter(map(self.words.get(lang, {}).get, words, repeat(0)), np.int64, len(words))
        which, states = np.arange(len(places)), np.zeros(len(places), np.int64)
        for length in range(LONGEST):
            inside = places[which] + length < len(numbers)
            which, states = which[inside], states[inside]
            word = numbers[places[which] + length]
            for step in range(DIGITS):
                following = self.base[states] + self._digit(word, step)
                fits = (self.check[following] == states) & (word > 0)
                which, states, word = which[fits], following[fits], word[fits]
            if length:
                yield which, states


def _phrase_counts(least: int):
    """The phrases that the windows of one trie start with, if they occur `least` times."""

    def counted(rows: pa.Table) -> pa.Table:
        found = []
        for lang in pc.unique(rows["lang"]).to_pylist():
            own = rows.filter(pc.equal(rows["lang"], lang))
            windows = pc.split_pattern(own["windows"].combine_chunks(), "\n").flatten()
            n = np.frombuffer(b"".join(own["counts"].to_pylist()), np.uint32)
            parts = pc.split_pattern(pc.unique(windows), " ")
            starts = [pc.binary_join(pc.list_slice(parts, 0, length), " ") for length in range(2, LONGEST + 1)]
            phrases = pc.unique(pa.chunked_array(starts))
            trie = Trie(pa.table({"id": np.arange(len(phrases)), "lang": pa.array([lang] * len(phrases), pa.string()), "phrase": phrases}))
            total = np.zeros(len(phrases), np.int64)
            for at in range(0, len(windows), KEYS // 8):
                words = pc.split_pattern(windows[at : at + KEYS // 8], " ")
                ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False) + 1)
                text = b" . ".join(windows[at : at + KEYS // 8].cast(pa.binary()).to_pylist()).split()
                for which, states in trie.walked(lang, text, np.concatenate([[0], ends[:-1]])):
                    np.add.at(total, trie.phrases[np.searchsorted(trie.ends, states)], n[at + which])
            often = np.flatnonzero(total >= least)
            found.append(pa.table({"lang": pa.array([lang] * len(often), pa.string()), "phrase": phrases.take(pa.array(often)), "n": total[often]}))
        return pa.concat_tables(found)

    return counted


def _texts_of(documents: DataFrame) -> DataFrame:
    return documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))


def word_counts(documents: DataFrame) -> DataFrame:
    """`lang`, `word`, `n`; the row without a word counts all words of the language."""
    rows = _texts_of(documents).mapInArrow(_word_counts, "lang string, word string, n bigint")
    return rows.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def phrase_counts(documents: DataFrame, least: int = LEAST, bits: int = KEY_BITS) -> DataFrame:
    """`lang`, `phrase`, `n` of all phrases of 2 to `LONGEST` words that occur at least `least` times.

    `bits` is the length of the sieve's hashes; it changes the work, never the result.
    """
    documents = _texts_of(documents)
    sieve = documents.mapInArrow(lambda batches: _sieve_counts(batches, bits), "part int, low binary, counts binary")
    parts = sieve.groupBy("part").applyInArrow(_frequent_keys(least), "part int, bits binary, n bigint").toArrow()
    frequent = np.zeros((1 << PARTS_BITS, 1 << MAP_BITS - PARTS_BITS - 3), np.uint8)
    for part, row in zip(parts["part"].to_pylist(), parts["bits"]):
        frequent[part] = np.frombuffer(row.as_buffer(), np.uint8)
    tries = max(1, -(-(pc.sum(parts["n"]).as_py() or 0) // PHRASES))
    windows = documents.mapInArrow(_windows(frequent.ravel(), bits, tries), "trie int, lang string, windows string, counts binary")
    return windows.groupBy("trie").applyInArrow(_phrase_counts(least), "lang string, phrase string, n bigint")


def collocations(documents: DataFrame, least: int = LEAST, listed: int = LISTED) -> DataFrame:
    """The best `listed` phrases of each language.

    `a` counts a phrase, `l` and `r` the parts before and after its weakest cut, `n` all words of the language. The score is
    `1000000 * a * a / (l * r)`, rounded down, at the cut where it is lowest. A phrase that mostly occurs in a longer one is
    left out.
    """
    words = staged(word_counts(documents).where((F.col("n") >= least) | F.col("word").isNull()), "words")
    counted = staged(phrase_counts(documents, least), "phrase-counts")

    parts = words.where("word IS NOT NULL").select("lang", F.col("word").alias("part"), F.col("n"))
    parts = parts.unionByName(counted.select("lang", F.col("phrase").alias("part"), "n"))
    split = F.split("phrase", " ")
    size = F.size(split)
    spans = counted.select("lang", "phrase", F.col("n").alias("a"), split.alias("words"), size.alias("size"))
    cuts = spans.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"),
    )
    for column, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(column), F.col("n").alias(name)), ["lang", column])
    # Up to 14 digits a count, so the products below stay within Spark's 38.
    a, left, right = (F.col(c).cast("decimal(14,0)") for c in "alr")
    scored = cuts.select("lang", "phrase", "a", "k", "l", "r", (a * a * F.lit(1_000_000).cast("decimal(7,0)")).alias("top"), (left * right).alias("low"))
    scored = scored.withColumn("score", F.expr("top div low"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    shorter = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")),
        )
    )
    around = spans.where("size > 2").select("lang", F.explode(F.array_distinct(shorter)).alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < INSIDE * F.col("a"), F.lit(True)))

    # A language may hold most phrases: the best of each of its shares first, then the best of those.
    best = kept.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for group in (["lang", "share"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= listed)
    totals = words.where("word IS NULL").select("lang", "n")
    rank = F.col("rank").cast("bigint").alias("rank")
    return best.join(totals, "lang").select("lang", rank, "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
