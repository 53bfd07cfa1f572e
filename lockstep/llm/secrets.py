"""Secrets in texts: strict patterns, and random-looking strings found with Markov models.

Two first-order Markov models of characters are compared by their log-likelihood ratio: one of
random strings and one of ordinary identifiers. The labelled samples are digests in hexadecimal
and Base64 form, and plain words of the corpus. Spark counts the character pairs; the table of log
ratios (one number per pair of characters) goes back into the query as a constant.

Defined cases: a null text counts as empty and has no spans; long runs are scanned in linear time;
repeated rows get equal spans; on a corpus without words the identifier model is uniform; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.arrays import let
from lockstep.llm.spans import apart_from, find_spans

KINDS = ("assign", "access", "hex")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
PATTERNS = {
    "assign": ASSIGN,
    "access": "AKIA[A-Z0-9]++",
    "hex": "(?<![0-9a-f])[0-9a-f]{32,}+",
}
MIN_VALUE, MIN_ACCESS = 8, 16
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_-"
WORD = "(?<![A-Za-z0-9_-])[A-Za-z_-]{3,}+[0-9]{0,3}(?![A-Za-z0-9])"
# A string counts as random if it is this much likelier under that model: odds of one in 10,000
# that a long string is a secret, to be outweighed.
MIN_LOG_RATIO = math.log(10_000)


def _pairs(strings: DataFrame, random: bool) -> DataFrame:
    """``pair, random, n`` for each pair of neighbouring characters in strings that occur ``n`` times."""
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("at")
    pair = F.substring(F.col("string"), F.col("at"), F.lit(2))
    return strings.where(F.length("string") > 1).select("string", "n", at).select(pair.alias("pair"), F.lit(random).alias("random"), "n")


def train(docs: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, row by row in the order of ``ALPHABET``.

    All documents count. Equal words are added up first, so that each is taken apart only once.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    random = docs.select(F.explode(F.array(digest, F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))).alias("string"), F.lit(1).cast("long").alias("n"))
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("string"))
    words = words.groupBy("string").agg(F.count(F.lit(1)).alias("n"))
    counted = _pairs(random, True).union(_pairs(words, False)).groupBy("pair", "random").agg(F.sum("n").alias("n"))
    counts = {(r["pair"], r["random"]): r["n"] for r in counted.collect()}
    ratios = []
    for first in ALPHABET:
        total = {r: sum(counts.get((first + second, r), 0) for second in ALPHABET) + len(ALPHABET) for r in (True, False)}
        for second in ALPHABET:
            share = {r: (counts.get((first + second, r), 0) + 1) / total[r] for r in (True, False)}
            ratios.append(math.log(share[True] / share[False]))
    return ratios


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """How much likelier the string is as a random one than as an identifier."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")

    def total(places: Column) -> Column:
        def add(sum_: Column, i: Column) -> Column:
            return sum_ + F.get(table, F.get(places, i) * len(ALPHABET) + F.get(places, i + 1))

        return F.aggregate(F.sequence(F.lit(0), F.size(places) - 2), F.lit(0.0), add)

    return let(F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1), total)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, into: str = "secrets") -> DataFrame:
    """Add a column of spans: the strict ones (``assign``, ``access``, ``hex``) and the ``random`` ones.

    Without a table of ratios one is trained on these documents first. ``into`` names the new column.
    """
    table = ratios or train(docs)
    spans = find_spans(F.coalesce(F.col("text"), F.lit("")), PATTERNS | {"random": TOKEN}, {"access": "AKIA"})
    rows = docs.withColumn(into, F.struct(*[s.alias(k) for k, s in spans.items()]))
    strict = {
        "assign": F.filter(F.col(into)["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_VALUE),
        "access": F.filter(F.col(into)["access"], lambda s: F.length(s["value"]) >= MIN_ACCESS),
        "hex": F.col(into)["hex"],
    }
    rows = rows.withColumn(into, F.struct(*[s.alias(k) for k, s in strict.items()], F.col(into)["random"].alias("random")))
    free = apart_from(F.col(into)["random"], F.concat(*[F.col(into)[k] for k in KINDS]))
    return rows.withColumn(into, F.col(into).withField("random", F.filter(free, lambda s: log_ratio(s["value"], table) >= MIN_LOG_RATIO)))
