"""Places of pattern matches inside texts, as DataFrame expressions.

Positions are code points from zero, ends exclusive. Patterns must match at least one character.
Running sums and maxima over the matches take one pass for each doubling of their number, so a text
that is full of matches costs little more per match than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.arrays import let

CONTEXT = 24
SPAN = "struct<start:int,end:int,value:string,before:string,after:string>"
# Texts are cut in pieces of this many characters before parts of them are copied.
PIECE = 256


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each integer of an array combined with all before it, for sums and maxima.

    After each pass an element covers twice as many before it.
    """

    def widen(current: Column, distance: Column) -> Column:
        def add(value: Column, i: Column) -> Column:
            return F.when(i >= distance, combine(value, F.get(current, i - distance))).otherwise(value)

        return F.when(F.size(current) > distance, F.transform(current, add)).otherwise(current)

    distances = F.array(*[F.lit(1 << doubling) for doubling in range(31)])
    return F.aggregate(distances, values.cast("array<int>"), widen)


def find_spans(text: Column, patterns: dict[str, str], needs: dict[str, str] | None = None) -> dict[str, Column]:
    """One array of spans per pattern: leftmost matches that do not overlap.

    ``needs`` names a character without which a pattern cannot match; texts that lack it skip
    the pattern. The text around the matches is split off only where there are matches.
    """
    needs = needs or {}
    none = F.array().cast(f"array<{SPAN}>")

    def found(name: str, pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        spans = let(matches, lambda m: F.when(F.size(m) > 0, _placed(m, F.split(text, pattern, -1))).otherwise(none))
        return F.when(F.contains(text, F.lit(needs[name])), spans).otherwise(none) if name in needs else spans

    return {name: found(name, pattern) for name, pattern in patterns.items()}


def _placed(matches: Column, pieces: Column) -> Column:
    """Spans of the matches, by adding up their lengths and those of the pieces between them."""

    def measure(parts: Column) -> Column:
        steps = F.transform(parts["matches"], lambda m, i: F.length(m) + F.length(F.get(parts["pieces"], i)))
        return F.struct(parts["matches"].alias("matches"), parts["pieces"].alias("pieces"), running(steps, lambda a, b: a + b).alias("ends"))

    def spans(parts: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            end = F.get(parts["ends"], i)
            return F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
                F.right(F.get(parts["pieces"], i), F.lit(CONTEXT)).alias("before"),
                F.left(F.get(parts["pieces"], i + 1), F.lit(CONTEXT)).alias("after"),
            )

        return F.transform(parts["matches"], span)

    return let(let(F.struct(matches.alias("matches"), pieces.alias("pieces")), measure), spans)


def labelled(spans: dict[str, Column]) -> Column:
    """All spans as one array of ``start, rank, kind, end``, by start and then in the given order."""

    def named(rank: int, kind: str, column: Column) -> Column:
        return F.transform(
            column,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")
            ),
        )

    parts = [named(rank, kind, column) for rank, (kind, column) in enumerate(spans.items())]
    return F.sort_array(F.concat(*parts))


def written(spans: Column) -> Column:
    """Labelled spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, by their ends.

    Both are sorted into one sequence, the spans by their ends and the others by their starts. The
    others before a span begin before it ends; it is free if the farthest of them ends before it begins.
    """
    own = F.transform(spans, lambda s: F.struct(s["end"].alias("at"), F.lit(0).alias("other"), F.lit(0).alias("reach"), s.alias("span")))
    fixed = F.transform(
        others, lambda o: F.struct(o["start"].alias("at"), F.lit(1).alias("other"), o["end"].alias("reach"), F.lit(None).cast(SPAN).alias("span"))
    )

    def free(row: Column) -> Column:
        def kept(entry: Column, i: Column) -> Column:
            return F.when((entry["other"] == 0) & (F.get(row["reached"], i) <= entry["span"]["start"]), entry["span"])

        return F.filter(F.transform(row["entries"], kept), lambda s: s.isNotNull())

    def reach(entries: Column) -> Column:
        reached = running(F.transform(entries, lambda e: e["reach"]), F.greatest)
        return F.struct(entries.alias("entries"), reached.alias("reached"))

    none = F.array().cast(f"array<{SPAN}>")
    return let(spans, lambda s: F.when(F.size(s) > 0, let(let(F.sort_array(F.concat(own, fixed)), reach), free)).otherwise(none))


def masked(text: Column, spans: Column) -> Column:
    """The text with each labelled span replaced by its kind in angle brackets.

    Spans are sorted by start; one that begins inside an earlier span only lengthens it.
    """

    def part(pieces: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end``, without counting characters from the beginning."""
        first, last = F.floor(start / PIECE).cast("int"), F.floor(end / PIECE).cast("int")
        head, rest = F.get(pieces, first), start % PIECE + 1
        whole = F.slice(pieces, first + 2, F.greatest(last - first - 1, F.lit(0)))
        tail = F.coalesce(F.left(F.get(pieces, last), end % PIECE), F.lit(""))
        apart = F.concat(F.substring(head, rest, F.lit(PIECE)), F.array_join(whole, ""), tail)
        return F.coalesce(F.when(first == last, F.substring(head, rest, end - start)).otherwise(apart), F.lit(""))

    def replace(row: Column) -> Column:
        def mark(s: Column, i: Column) -> Column:
            done = F.when(i > 0, F.get(row["reached"], i - 1)).otherwise(0)
            return F.when(s["start"] >= done, F.concat(part(row["pieces"], done, s["start"]), F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        end = F.get(row["reached"], F.size(row["spans"]) - 1)
        return F.concat(F.array_join(F.transform(row["spans"], mark), ""), part(row["pieces"], end, row["length"]))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    row = F.struct(pieces.alias("pieces"), F.length(text).alias("length"), spans.alias("spans"), reached.alias("reached"))
    return F.when(F.size(spans) > 0, let(row, replace)).otherwise(text)
