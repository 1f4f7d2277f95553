"""Personal data in texts: addresses, numbers and secrets, with their places.

Four kinds have exact rules: e-mail addresses, IPv4 addresses, card numbers that pass the Luhn test and international phone
numbers. Whatever else looks like an identifier is a candidate, and no labelled text exists to say which of them matter. So
several weak labelers vote on every candidate: regular expressions for formats, gazetteers of telling words before it and of
known endings and number ranges, and its context. Expectation-maximisation over the counts of all vote patterns estimates how
far each labeler can be trusted and how likely each pattern is personal data. With those likelihoods as labels, a naive Bayes
classifier of the span's own features is trained, which also judges candidates on which few labelers have an opinion.

Everything that touches texts is built from Spark's own functions. What is brought together for the estimation is one row per
vote pattern and feature value; their number depends on the number of labelers and features, never on the texts.

Defined results for odd input: null and empty texts hold nothing; repeated rows are each judged; other columns are ignored by
`found`, which returns the columns it names; without any candidate the classifier keeps none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds with exact rules, in the order in which spans are listed, then those that only the classifier finds.
RULED = ("email", "ip", "card", "phone")
LEARNED = ("handle", "number", "secret")

# Quantifiers are possessive where nothing that follows could match less, and a match starts only where one could begin. So
# no text costs more than a few passes, whatever its words look like.
LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = (
    r"(?<![A-Za-z0-9])(?:"
    r"[A-Za-z0-9._%+-]{1,64}+(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
    r"|\+?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])"
    r"|(?=[A-Za-z_-]{0,40}[0-9])[A-Za-z0-9_-]{16,}+)"
)

# Gazetteers. Words that announce personal data, and words that announce other numbers, in the languages of the texts.
TELLING = (
    "token", "secret", "password", "passwort", "contraseña", "passwd", "pwd", "apikey", "api_key", "key", "clave", "bearer",
    "card", "karte", "carte", "tarjeta", "visa", "mastercard", "iban", "account", "konto", "compte", "cuenta", "ssn",
    "passport", "phone", "telefon", "téléphone", "teléfono", "tel", "mobile", "fax", "mail", "email", "e-mail", "contact",
)
HARMLESS = (
    "isbn", "issn", "doi", "page", "pages", "seite", "página", "version", "chapter", "figure", "table", "year", "jahr",
    "année", "año", "order", "article", "item", "total", "population", "sum", "commit", "build",
)
ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu", "info", "ch", "at", "it", "nl", "us")

#: Characters before a candidate that labelers and features see.
BEFORE = 24
LABELERS = ("format", "length", "telling", "harmless", "gazetteer", "context")
ROUNDS = 50
#: Share of right votes that a labeler starts with, and the number of votes that this expectation is worth.
EXPECTED, CAUTION = 0.8, 10
#: Least likelihood for a candidate to count as personal data.
LEAST = 0.5

SPAN = "struct<kind:int,start:int,end:int>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn test."""

    def part(digit: Column, i: Column) -> Column:
        number = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(number > 9, number - 9).otherwise(number)

    parts = F.transform(F.split(F.reverse(digits), ""), part)
    return F.aggregate(parts, F.lit(0), lambda total, p: total + p) % 10 == 0


def _in_range(part: Column) -> Column:
    number = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(number) <= 3) & (number.try_cast("int") <= 255)


def _passes(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), _in_range)
    if kind == "card":
        return F.when(n.between(13, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, pattern: str, keep, item, kind: str) -> Column:
    """`item(value, before, start, end)` for each match of `pattern` in `text` that `keep(value)` takes, in order.

    Splitting the text at the same pattern gives the gaps between matches, and their lengths give the places.
    """
    parts = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(BEFORE)).alias("before")),
    )
    nothing = F.array().cast(f"array<{kind}>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["value"])
        kept = F.array_append(state["found"], item(part["value"], part["before"], start, end))
        taken = part["value"].isNotNull() & keep(part["value"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), F.when(taken, kept).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def ruled_spans(text: Column, kind: str) -> Column:
    """Places of one kind that has exact rules: leftmost matches that do not overlap, less those that fail the rule."""

    def span(value: Column, before: Column, start: Column, end: Column) -> Column:
        return F.struct(F.lit(RULED.index(kind)).alias("kind"), start.alias("start"), end.alias("end"))

    return _matches(text, PATTERNS[kind], lambda value: _passes(kind, value), span, SPAN)


def _shape(value: Column) -> Column:
    """Index in `LEARNED`: an address in words, a number, or a string of letters and digits."""
    return F.when(value.rlike(r"@|[(\[]at[)\]]"), 0).when(value.rlike("[A-Za-z]"), 2).otherwise(1)


def _votes(value: Column, before: Column) -> list[Column]:
    """One vote per labeler: `1` personal, `0` not, `-` no opinion."""
    shape, n = _shape(value), F.length(_digits(value))
    last_words = F.lower(before)
    formats = (
        r"^([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
        r"|(AKIA|ghp_|sk-|xox[bp]-)\S+|\S+@\S+|[0-9]{1,3}(\.[0-9]{1,3}){3})$"
    )
    dates = r"^(19|20)[0-9]{2}[-. ]?(0[1-9]|1[0-2])[-. ]?([0-2][0-9]|3[01])$"
    ending = F.regexp_extract(value, r"([A-Za-z]+)$", 1)
    opinions = [
        [(value.rlike(formats), "1"), (value.rlike(dates), "0")],
        [
            ((shape == 1) & ((n.between(13, 19)) | (value.startswith("+") & n.between(9, 15))), "1"),
            ((shape == 1) & (n < 9), "0"),
            ((shape == 2) & (F.length(value) >= 32), "1"),
            ((shape == 2) & (F.length(value) < 20), "0"),
        ],
        [(last_words.rlike(rf"(?<!\pL)({'|'.join(TELLING)})(?!\pL)"), "1")],
        [(last_words.rlike(rf"(?<!\pL)({'|'.join(HARMLESS)})(?!\pL)"), "0")],
        [
            ((shape == 0) & F.lower(ending).isin(*ENDINGS), "1"),
            ((shape == 0), "0"),
            ((shape == 1) & n.between(13, 19) & value.rlike("^(4|5[1-5]|3[47]|6011|2[2-7])"), "1"),
        ],
        [(before.rlike(r"[=:\"']\s*[\"']?$"), "1"), (before.rlike(r"[€$£%/*#§]\s*$"), "0")],
    ]
    votes = []
    for opinion in opinions:
        (condition, vote), *others = opinion
        chosen = F.when(condition, vote)
        for condition, vote in others:
            chosen = chosen.when(condition, vote)
        votes.append(chosen.otherwise("-"))
    return votes


def _features(value: Column, before: Column) -> list[Column]:
    """What the classifier sees of a span; each has a handful of values."""
    joints = F.regexp_replace(value, "[A-Za-z0-9]", "")
    letters = F.when(~value.rlike("[A-Za-z]"), "none").when(~value.rlike("[A-Z]"), "small").when(~value.rlike("[a-z]"), "large")
    neighbour = (
        F.when(F.trim(before) == "", "nothing").when(before.rlike(r"[\"'=:]\s*$"), "assigned").when(before.rlike(r"\pL\s*$"), "word")
    )
    return [
        F.concat(F.lit("shape "), _shape(value).cast("string")),
        F.concat(F.lit("length "), F.least(F.floor(F.length(value) / 4), F.lit(12)).cast("string")),
        F.concat(F.lit("letters "), letters.otherwise("both")),
        F.concat(F.lit("joints "), F.when(joints == "", "none").when(joints.rlike(r"^([\s\S])\1*$"), F.left(joints, F.lit(1))).otherwise("several")),
        F.concat(F.lit("before "), neighbour.otherwise("other")),
    ]


def candidates(text: Column, item, kind: str) -> Column:
    return _matches(text, CANDIDATE, lambda value: F.lit(True), item, kind)


@dataclass(frozen=True)
class Classifier:
    """Log odds of personal data: a start value and one weight per feature value; `trust` is each labeler's accuracy."""

    start: float
    weights: dict[str, float]
    trust: dict[str, float]

    def likely(self, value: Column, before: Column) -> Column:
        """Whether a span counts as personal data."""
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        score = F.lit(self.start)
        for feature in _features(value, before):
            score = score + F.coalesce(F.try_element_at(table, feature), F.lit(0.0))
        return score >= math.log(LEAST / (1 - LEAST))


def estimated(patterns: dict[tuple[str, str], int]) -> tuple[dict[tuple[str, str], float], dict[str, float]]:
    """Likelihood of each (shape, votes) pattern and accuracy of each labeler, by expectation-maximisation.

    A labeler errs equally often in both directions and independently of the others; having no opinion tells nothing. It
    starts as right in `EXPECTED` of its votes, which also counts as much as `CAUTION` votes in every later estimate. Each
    shape has its own share of personal data.
    """
    right, voted = EXPECTED * CAUTION, CAUTION
    trust = dict.fromkeys(LABELERS, EXPECTED)
    shares = dict.fromkeys((shape for shape, _ in patterns), 0.5)
    likely: dict[tuple[str, str], float] = {}
    for _ in range(ROUNDS):
        for shape, votes in patterns:
            odds = math.log(shares[shape] / (1 - shares[shape]))
            for labeler, vote in zip(LABELERS, votes):
                weight = math.log(trust[labeler] / (1 - trust[labeler]))
                odds += weight if vote == "1" else -weight if vote == "0" else 0.0
            likely[shape, votes] = 1 / (1 + math.exp(-odds))
        for shape in shares:
            of_shape = [(n, likely[p]) for p, n in patterns.items() if p[0] == shape]
            shares[shape] = (1 + sum(n * p for n, p in of_shape)) / (2 + sum(n for n, _ in of_shape))
        for i, labeler in enumerate(LABELERS):
            opinions = [(n, likely[p] if p[1][i] == "1" else 1 - likely[p]) for p, n in patterns.items() if p[1][i] != "-"]
            trust[labeler] = (right + sum(n * p for n, p in opinions)) / (voted + sum(n for n, _ in opinions))
    return likely, trust


def fit(documents: DataFrame) -> Classifier:
    """Estimate the labelers and train the classifier on the candidates of all `text`s."""

    def labelled(value: Column, before: Column, start: Column, end: Column) -> Column:
        votes = F.concat(*_votes(value, before))
        return F.struct(_shape(value).cast("string").alias("shape"), votes.alias("votes"), F.array(*_features(value, before)).alias("features"))

    spans = documents.select(F.inline(candidates(F.col("text"), labelled, "struct<shape:string,votes:string,features:array<string>>")))
    counted = spans.select("shape", "votes", F.explode("features").alias("feature")).groupBy("shape", "votes", "feature").count().collect()
    patterns: dict[tuple[str, str], int] = defaultdict(int)
    for row in counted:
        if row["feature"].startswith("shape "):
            patterns[row["shape"], row["votes"]] += row["count"]
    if not patterns:
        return Classifier(0.0, {}, {})
    likely, trust = estimated(patterns)
    totals, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for (shape, votes), n in patterns.items():
        totals[1] += n * likely[shape, votes]
        totals[0] += n * (1 - likely[shape, votes])
    for row in counted:
        p = likely[row["shape"], row["votes"]]
        seen[row["feature"]][1] += row["count"] * p
        seen[row["feature"]][0] += row["count"] * (1 - p)
    weights = {f: math.log(c[1] / totals[1]) - math.log(c[0] / totals[0]) for f, c in sorted(seen.items())}
    return Classifier(math.log(totals[1] / totals[0]), weights, trust)


def _apart(ruled: Column, learned: Column) -> Column:
    """The spans of `learned` that touch none of `ruled`, in one pass over both in order."""

    def tagged(spans: Column, own: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s["kind"].alias("kind")))

    ordered = F.array_sort(F.concat(tagged(ruled, 0), tagged(learned, 1)))
    following = F.slice(ordered, F.lit(2), F.greatest(F.size(ordered), F.lit(1)))
    pairs = F.zip_with(ordered, following, lambda s, after: F.struct(s.alias("s"), F.when(after["own"] == 0, after["start"]).alias("next")))

    def step(state: Column, pair: Column) -> Column:
        s = pair["s"]
        free = (s["own"] == 1) & (s["start"] >= state["reach"]) & F.coalesce(pair["next"] >= s["end"], F.lit(True))
        span = F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
        return F.struct(
            F.when(s["own"] == 0, F.greatest(state["reach"], s["end"])).otherwise(state["reach"]).alias("reach"),
            F.when(free, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).alias("reach"), F.array().cast(f"array<{SPAN}>").alias("found"))
    return F.when(F.size(learned) > 0, F.aggregate(pairs, start, step, lambda state: state["found"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def listed(spans: Column) -> Column:
    """Spans as text: `kind:start:end`, by kind and place, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*RULED, *LEARNED)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def found(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """`doc_id` and, as arrays of (kind, start, end) in code points, the `ruled` spans and those `learned` besides."""
    text = F.coalesce("text", F.lit(""))
    ruled = F.concat(*[ruled_spans(text, kind) for kind in RULED])

    def judged(value: Column, before: Column, start: Column, end: Column) -> Column:
        kind = F.when(classifier.likely(value, before), _shape(value) + len(RULED)).otherwise(-1)
        return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))

    learned = F.filter(candidates(text, judged, SPAN), lambda s: s["kind"] >= 0)
    both = documents.select("doc_id", ruled.alias("ruled"), learned.alias("candidates"))
    return both.select("doc_id", "ruled", _apart(F.col("ruled"), F.col("candidates")).alias("learned"))


def personal_data(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """Per document the number of spans of each ruled kind, a digest of their places, and all spans as text."""
    spans = found(documents, classifier)

    def number(kind: int) -> Column:
        return F.size(F.filter("ruled", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{RULED[kind]}")

    counts = [number(kind) for kind in range(len(RULED))]
    return spans.select(
        "doc_id", *counts, F.sha2(listed(F.col("ruled")), 256).alias("base_sha256"), listed(F.concat("ruled", "learned")).alias("spans")
    )
