"""Personal data in texts: strict patterns, and further spans found by weak supervision.

Strict patterns give e-mail addresses, IP addresses, payment cards and phone numbers. Looser
candidates (addresses in any alphabet, and long numbers) are judged by labelers that look at the
form (regular expressions), at listed cue words (a gazetteer) and at the neighbouring text.
Expectation-maximisation over the vote combinations of the whole corpus estimates how reliable
the labelers are, and a logistic classifier on the votes and the shape of the candidate is trained
on the resulting probabilities. It decides which candidates are added to the strict matches.

Defined cases: a null text counts as empty and has no spans; texts are searched whole, with
patterns that take linear time on long runs; repeated rows get equal spans; an empty table gives
an empty result and a classifier that adds nothing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.llm.spans import apart_from, find_spans, labelled, masked
from lockstep.llm.weak import ABSTAIN, NO, YES, fit_votes, sigmoid

KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
# A match can begin only where a run begins or where the match before it ended, so that long runs
# are scanned once; possessive quantifiers keep the matcher from backing up.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Any address with an at sign, or a number of nine digits and more with common separators.
CANDIDATES = {
    "address": r"(?<![^\s@])[^\s@]++@[^\s@.]++(?:\.[^\s@.]++)++",
    "number": r"(?<![0-9A-Za-z])(?<![0-9][ .()-])\(?[0-9](?:[ .()-]{0,2}[0-9]){8,18}+(?![ .()-]{0,2}[0-9]|[A-Za-z])",
}
NEEDS = {"email": "@", "phone": "+", "address": "@"}
# Cue words that announce personal data, in the languages of common web text.
CUES = "mail|phone|call|tel|fax|mobile|contact|card|visa|account|iban|ssn|kontakt|anruf|konto|karte|correo|tarjeta|cuenta|courriel|carte|compte"
LABELERS = ("form", "gazetteer", "context", "variety")
SHAPES = ("address", "digits_9_11", "digits_12_13", "digits_14_19")
MIN_PROBABILITY = 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The Luhn check of a string of digits: every second digit from the right is doubled."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def _strict(kind: str, value: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, "\\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(9)).cast("int") <= 255))
    if kind == "card":
        return passes_luhn(digits(value))
    return F.length(digits(value)).between(10, 15)


def _valid(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: _strict(kind, s["value"]))


def _votes(span: Column) -> dict[str, Column]:
    value, number = span["value"], digits(span["value"])
    address = F.contains(value, F.lit("@"))
    varied = F.size(F.array_distinct(F.split(number, "")))
    return {
        "form": F.when(address, F.when(F.rlike(value, F.lit("\\.[A-Za-z]{2,12}[.,;:!?)]*$")), YES).otherwise(NO))
        .when(F.rlike(value, F.lit("^(\\(?[0-9]{3}\\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}|[0-9]{4}([ -]?[0-9]{4}){3})$")), YES)
        .when(F.rlike(value, F.lit("[ .-][0-9]{1,2}([ .-]|$)")), NO)
        .otherwise(ABSTAIN),
        "gazetteer": F.when(
            F.rlike(F.concat(span["before"], F.lit(" "), value), F.lit(f"(?i)(^|[^a-z])({CUES})[a-z]{{0,2}}[^a-z]")), YES
        ).otherwise(ABSTAIN),
        "context": F.when(F.rlike(span["before"], F.lit("[0-9][^\\p{L}]{0,4}$")) | F.rlike(span["after"], F.lit("^[^\\p{L}]{0,4}[0-9]")), NO)
        .when(F.rlike(span["before"], F.lit("(\\p{L}[^\\p{L}0-9]{0,6}|^)$")), YES)
        .otherwise(ABSTAIN),
        "variety": F.when(address, ABSTAIN).when(varied <= 3, NO).when(varied >= 5, YES).otherwise(ABSTAIN),
    }


def _shape(span: Column) -> Column:
    n = F.length(digits(span["value"]))
    return F.when(F.contains(span["value"], F.lit("@")), 0).when(n <= 11, 1).when(n <= 13, 2).otherwise(3)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights per shape and per labeler vote."""

    shapes: tuple[float, ...]
    votes: dict[str, dict[int, float]]

    def probability(self, span: Column) -> Column:
        total = F.get(F.array(*[F.lit(w) for w in self.shapes]), _shape(span))
        for name, vote in _votes(span).items():
            weights = self.votes[name]
            total = total + F.when(vote == YES, weights[YES]).when(vote == NO, weights[NO]).otherwise(weights[ABSTAIN])
        return 1 / (1 + F.exp(-total))


def find(docs: DataFrame, into: str = "personal") -> DataFrame:
    """Add to ``docs(text, ...)`` a column of the strict spans per kind and the ``candidates`` beside them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.withColumn(into, F.struct(*[s.alias(k) for k, s in find_spans(text, PATTERNS | CANDIDATES, NEEDS).items()]))
    strict = {k: _valid(F.col(into)[k], k) for k in KINDS}
    loose = F.concat(*[F.col(into)[c] for c in CANDIDATES]).alias("candidates")
    rows = rows.withColumn(into, F.struct(*[s.alias(k) for k, s in strict.items()], loose))
    free = apart_from(F.col(into)["candidates"], F.concat(*[F.col(into)[k] for k in KINDS]))
    return rows.withColumn(into, F.col(into).withField("candidates", free))


def train(found: DataFrame, steps: int = 400) -> SpanClassifier:
    """Fit the span classifier to the candidates of the whole corpus.

    Only counts per shape and vote combination reach the driver: at most 4 times 81 rows.
    """
    spans = found.select(F.explode("personal.candidates").alias("span"))
    votes = spans.select(_shape(F.col("span")).alias("shape"), *[v.alias(n) for n, v in _votes(F.col("span")).items()])
    rows = votes.groupBy("shape", *LABELERS).agg(F.count(F.lit(1)).alias("spans")).collect()
    counts = sorted(((r["shape"], tuple(r[n] for n in LABELERS)), r["spans"]) for r in rows)
    model = fit_votes([(v, n) for (_, v), n in counts], LABELERS)
    start = math.log(model.prior / (1 - model.prior))
    targets = [sigmoid(start + sum(model.weights[n][x] for n, x in zip(LABELERS, v))) for (_, v), _ in counts]
    shapes = [0.0] * len(SHAPES)
    weights = {n: {YES: 0.0, NO: 0.0, ABSTAIN: 0.0} for n in LABELERS}
    total = sum(n for _, n in counts) or 1
    for _ in range(steps):
        for ((shape, vote), n), target in zip(counts, targets):
            miss = target - sigmoid(shapes[shape] + sum(weights[k][x] for k, x in zip(LABELERS, vote)))
            move = 2 * miss * math.sqrt(n / total)
            shapes[shape] += move
            for k, x in zip(LABELERS, vote):
                weights[k][x] += move
    return SpanClassifier(tuple(shapes), weights)


def personal_data(docs: DataFrame, classifier: SpanClassifier | None = None, min_probability: float = MIN_PROBABILITY,
                  into: str = "personal") -> DataFrame:
    """Add a column of spans: the strict ones (``email``, ``ip``, ``card``, ``phone``) and the ``added`` ones.

    Without a classifier one is trained on these documents first. ``into`` names the new column.
    """
    model = classifier or train(find(docs.select("text")))
    found = find(docs, into)
    added = F.filter(F.col(into)["candidates"], lambda s: model.probability(s) >= min_probability)
    return found.withColumn(into, F.struct(*[F.col(into)[k].alias(k) for k in KINDS], added.alias("added")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, and ``n_chars`` counted anew.

    Null texts stay null. Other columns pass through unchanged.
    """
    found = personal_data(docs.select(F.struct("*").alias("row"), F.col("text").alias("text")))
    spans = labelled({k: F.col("personal")[k] for k in (*KINDS, "added")})
    clean = found.select("row", "text", spans.alias("spans")).select("row", masked(F.col("text"), F.col("spans")).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length(F.coalesce("clean", F.lit(""))).cast("long")}
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
