"""Document quality by weak supervision: rules vote, and a posterior probability decides.

A filter that demands that every rule passes drops good documents for one odd trait. Here each
rule approves, objects or abstains; expectation-maximisation over the vote combinations of the
whole corpus estimates how far each rule can be trusted, and a document stays when its posterior
probability of being good is high enough. Everything runs as DataFrame expressions.

Defined cases: a null or blank text has no words and fails the base rules; a text of one very
long line or word is measured whole; repeated rows get equal verdicts; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.arrays import let
from lockstep.llm.weak import ABSTAIN, NO, YES, VoteModel, fit_votes, vote_counts
from lockstep.workspace import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_shouts")
RULES = ("symbols", "marked_words", "repeated_words", "repeated_lines", "capitals", "shouting", "word_length")
MIN_WORDS = 50
MIN_PROBABILITY = 0.5


def _count_of(text: Column, characters: str, runs: bool = False) -> Column:
    return F.regexp_count(text, F.lit(f"[{characters}]" + "+" * runs)).cast("long")


def measure(texts: DataFrame) -> DataFrame:
    """Add the measures of each text in column ``text``; other columns stay.

    ``n_repeat_words`` counts the words inside three-word windows that occur twice or more in
    the text. Windows are compared by hash, after sorting them with their positions.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.trim(text, F.lit(BLANKS))
    words = F.when(F.length(bare) == 0, F.array().cast("array<string>")).otherwise(
        F.split(bare, "[\\x20\\x09-\\x0D]+")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.trim(line, F.lit(BLANKS))) > 0)
    with_words = texts.withColumns({"words": words, "lines": lines})
    return with_words.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.length(F.array_join("words", "")).cast("long"),
            "n_symbols": _count_of(text, SYMBOLS),
            "n_marks": _count_of(text, SYMBOLS, runs=True),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": let(let(F.col("words"), _windows), _repeated).cast("long"),
            "n_capitals": _count_of(text, "A-Z"),
            "n_shouts": _count_of(text, "!"),
        }
    ).drop("words", "lines")


def _windows(words: Column) -> Column:
    """Hashes of all windows of three words."""
    return F.transform(
        F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )


def _repeated(windows: Column) -> Column:
    """Words covered by windows that occur more than once."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(places: Column) -> Column:
        def same(w: Column, i: Column) -> Column:
            return F.coalesce(F.get(places, i)["hash"] == w["hash"], F.lit(False))

        repeated = F.filter(places, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, covered))


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vote(value: Column, good_below: float, bad_from: float) -> Column:
    return F.when(value >= bad_from, NO).when(value < good_below, YES).otherwise(ABSTAIN)


def rule_votes() -> dict[str, Column]:
    """Each rule's vote from the measures; shares are per word or per character.

    Every fault is looked at by two rules, so that they can confirm each other.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    mean = F.col("word_chars") / words
    return {
        "symbols": _vote(F.col("n_symbols") / words, 0.05, 0.2),
        "marked_words": _vote(F.col("n_marks") / words, 0.05, 0.2),
        "repeated_words": _vote(F.col("n_repeat_words") / words, 0.1, 0.3),
        "repeated_lines": _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.1, 0.3),
        "capitals": _vote(F.col("n_capitals") / chars, 0.1, 0.3),
        "shouting": _vote(F.col("n_shouts") / words, 0.05, 0.2),
        "word_length": F.when((mean < 2) | (mean > 20), NO).when((mean > 3) & (mean < 14), YES).otherwise(ABSTAIN),
    }


def fit_rules(measured: DataFrame) -> VoteModel:
    """Rule reliabilities from all documents that pass the base rules."""
    votes = measured.where(~base_failed()).select(*[v.alias(name) for name, v in rule_votes().items()])
    return fit_votes(vote_counts(votes, RULES), RULES)


def assess(measured: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured rows."""
    model = fit_rules(measured)
    voted = measured.withColumns({"base_failed": base_failed()} | rule_votes())
    scored = voted.withColumn("quality", model.probability())
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)).drop(*RULES)


def document_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measures and the verdict. The text is read once."""
    measured = measure(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))).drop("text")
    return assess(materialize(measured))


def text_key() -> Column:
    """A 128-bit hash of ``text``; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    The verdict depends on the text alone, so rejected texts are recognised by their hashes:
    rows without an id or with a repeated id each get the verdict of their own text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    keyed = rows.select("row", text_key().alias("text_key"))
    measured = measure(rows.select("text", text_key().alias("text_key"))).drop("text")
    rejected = assess(materialize(measured)).where(~F.col("kept")).select("text_key")
    return keyed.join(rejected, "text_key", "left_anti").select("row.*")
