"""How a chain of filters behaves in every order in which the filters could run.

A document fails some set of the filters, its mask, and the first filter of the chain that is in the
mask removes it. Orders are numbered lexicographically (their Lehmer ranks). All orders that begin
with the same filters are then one interval of ranks. So the orders in which a mask is removed at a
given step are a few intervals: beginnings of filters outside the mask, followed by one inside it.
Each mask adds its number of documents where an interval begins and takes it away where the interval
ends; one running sum over the ranks gives the removals of all orders at once.

Only counts per mask enter this, so the work after the scan does not depend on the corpus.

Defined cases: a null text counts as empty and a null part as the empty string; rows without a
``doc_id`` are neither copies nor originals; rows that share a ``doc_id`` and a text are no copies of
each other; repeated labels of a document count once; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.workspace import materialize

BLANKS = "\\x20\\x09-\\x0D"
# The filters, in the order of their letters. The last one needs the whole table.
SHORT, MONOTONOUS, SHOUTING, SYMBOLS, COPIED = FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 3
COUNTS = ("rows", "good", "toxic")


def failures(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter that looks at one text alone."""
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    return {
        SHORT: F.size(words) < MIN_WORDS,
        MONOTONOUS: 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT * F.size(words),
        SHOUTING: 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITALS * F.length(text),
        SYMBOLS: F.rlike(text, F.lit("[#$%&*|]")),
    }


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def mask_counts(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, mask, rows, good, toxic``: documents per part and set of failed filters.

    Copies are found without bringing equal texts together: they are added up per text first, and
    the count of the smallest ``doc_id`` is kept apart from that of the others.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    own = sum((F.when(failed, _bit(letter)).otherwise(0) for letter, failed in failures(text).items()), F.lit(0))
    name = F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")
    judged = docs.select("doc_id", name, F.sha2(text, 256).alias("text_key"), own.alias("mask"))
    marks = [F.max(F.when(F.col(column) == 1, 1).otherwise(0)).alias(n) for column, n in (("quality", "good"), ("toxic", "toxic"))]
    known = labels.groupBy("doc_id").agg(*marks)
    marked = judged.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"]).withColumn("rows", F.lit(1))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    single = marked.groupBy("doc_id", "part", "text_key", "mask").agg(*sums)
    numbered = F.col("doc_id").isNotNull()
    first = F.min(F.when(numbered, F.struct("doc_id", *COUNTS))).alias("first")
    per_text = single.groupBy("part", "text_key", "mask", numbered.alias("numbered")).agg(*sums, first)
    earliest = F.min("first.doc_id").over(Window.partitionBy("text_key", "numbered"))
    original = F.col("first.doc_id") == F.col("earliest")
    kept = {c: F.when(~F.col("numbered"), F.col(c)).when(original, F.col(f"first.{c}")).otherwise(0) for c in COUNTS}
    split = per_text.withColumn("earliest", earliest).select(
        "part",
        F.inline(
            F.array(
                F.struct(F.col("mask"), *[kept[c].alias(c) for c in COUNTS]),
                F.struct((F.col("mask") + _bit(COPIED)).alias("mask"), *[(F.col(c) - kept[c]).alias(c) for c in COUNTS]),
            )
        ),
    )
    return split.where("rows > 0").groupBy("part", "mask").agg(*sums)


def removal_intervals(filters: str = FILTERS) -> list[tuple[int, int, int, int]]:
    """``mask, step, begin, end``: ranks of the orders in which the step removes what fails the mask."""
    found: list[tuple[int, int, int, int]] = []

    def follow(mask: int, left: str, begin: int) -> None:
        step, width = len(filters) - len(left) + 1, factorial(len(left) - 1)
        for i, letter in enumerate(left):
            start = begin + i * width
            if not mask >> filters.index(letter) & 1:
                follow(mask, left[:i] + left[i + 1 :], start)
            elif found and found[-1][:2] == (mask, step) and found[-1][3] == start:
                found[-1] = (*found[-1][:3], start + width)
            else:
                found.append((mask, step, start, start + width))

    for mask in range(1, 1 << len(filters)):
        follow(mask, filters, 0)
    return found


def order_effects(masks: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from ``masks(part, mask, rows, good, toxic)``.

    ``kept`` counts what is left after the step and ``removed`` what it removes (``good_lost`` and
    ``toxic_lost`` of them labelled so). ``redundant`` fails its filter but was removed before,
    ``unique_fails`` fails no other filter, and ``shapley`` adds up its removals over all orders.
    """
    steps, masks = len(filters), materialize(masks)
    intervals = masks.sparkSession.createDataFrame(removal_intervals(filters), "mask int, step int, begin int, end int")
    ends = [
        F.struct(F.col(at).alias("rank"), *[(sign * F.col(c)).alias(c) for c in COUNTS]) for at, sign in (("begin", 1), ("end", -1))
    ]
    changes = masks.join(F.broadcast(intervals), "mask").select("part", "step", F.inline(F.array(*ends)))
    changes = changes.groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) != 0, F.col("rows")).otherwise(0)) for i in range(steps)]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("rows")).otherwise(0)) for i in range(steps)]
    parts = masks.groupBy("part").agg(F.sum("rows").alias("all"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    cells = parts.select("*", F.posexplode(orders).alias("rank", "filter_order"))
    cells = cells.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))

    up_to_here = Window.partitionBy("part", "step").orderBy("rank")
    removed = {c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(up_to_here) for c in COUNTS}
    summed = cells.join(changes, ["part", "step", "rank"], "left").withColumns(removed)
    letter = F.substring(F.col("filter_order"), F.col("step"), F.lit(1))
    at = F.instr(F.lit(filters), letter) - 1
    before = Window.partitionBy("part", "rank").orderBy("step")
    return summed.withColumn("letter", letter).select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("rows").over(before)).alias("kept"),
        F.col("rows").alias("removed"),
        (F.get("fails", at) - F.col("rows")).alias("redundant"),
        F.get("alone", at).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("rows").over(Window.partitionBy("part", "letter")).alias("shapley"),
    )
