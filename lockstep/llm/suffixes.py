"""Remove every byte that lies in a string of 400 bytes that occurs more than once.

Equal strings are found by bucket-pointer refinement over a sparse set of suffixes:

1. The suffixes are those at anchors, which depend only on the bytes around them. So equal strings have
   anchors at equal places. Each suffix starts in the bucket of its first ``Q`` bytes.
2. A suffix alone in its bucket is unique and drops out, and so do those that need its identifier.
   The other buckets are refined by the bucket identifier of the next anchor, and again by the refined
   identifiers, so every step looks further ahead.
3. The strings whose first anchor is the same are one stretch. Stretches that occur again are done
   as a whole. Only where a bucket holds different stretches are single strings compared, with one
   copy of each stretch.

The marks are joined with the documents, and the covered bytes go. Strings are compared by hashes
of 64 bits for buckets and stretches, and of 48 bits within a bucket for single strings.

Defined cases: a null text has no bytes; shorter texts stay whole; rows that share a ``doc_id`` and
text are the same document, and an equal string at the same place in it is no repetition; documents
that share a ``doc_id`` but not the text keep all their bytes, as do those without an id; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm.windows import RUNS, Sequence, copies, covered, mix, occurring_again, of_single_texts, packed
from lockstep.workspace import materialize

LENGTH = 400
# The anchors at the offsets must depend on bytes of the string alone: 4 * SPACING + GRAM - 1 <= LENGTH.
GRAM = 16
SPACING = 96
OFFSETS = (1, 1)
# The longest prefix that every string holds after its first anchor and those at the offsets.
Q = LENGTH - SPACING * (1 + sum(OFFSETS))
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _sequence(text: str | None) -> Sequence:
    return Sequence(BYTE_VALUES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)])


def anchors(sequence: Sequence) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``anchor place, first string, last string`` of each run of strings that share their first anchor.

    It is less than ``SPACING`` bytes into the string: where the gram with the smallest hash among the
    first ``2 * SPACING`` is, or ``SPACING`` bytes before that. This takes a quarter fewer anchors than
    the smallest among ``SPACING`` grams.
    """
    _, least, first, last = sequence.anchored(2 * SPACING + GRAM - 1, GRAM)
    before = least - SPACING
    place = np.column_stack([before, least]).ravel()
    first = np.column_stack([first, np.maximum(first, before + 1)]).ravel()
    last = np.column_stack([np.minimum(last, before), last]).ravel()
    some = first <= last
    return place[some], first[some], last[some]


def suffixes(docs: DataFrame) -> DataFrame:
    """``bucket, stretch, doc_id, number, first, last, done``: the suffixes at anchors, numbered in order.

    ``first`` to ``last`` are the starts of the strings that have this anchor first; at the end of a
    text there are none, and the stretch is what later buckets can tell. Of equal stretches in one batch
    those between the first and the last are done, since both occur elsewhere. The numbers begin at a
    hash of the text, so rows that share an id but not the text are kept apart.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("doc_id")
            found: list[list[np.ndarray]] = []
            for row, text in enumerate(batch.column(1)):
                sequence = _sequence(text.as_py())
                if sequence.size < LENGTH:
                    continue
                place, first, last = anchors(sequence)
                full = place + Q <= sequence.size
                place, first, last = place[full], first[full], np.minimum(last[full], sequence.size - LENGTH)
                end = np.where(first <= last, last + LENGTH, np.append(place[1:], place[-1:]) + Q)
                stretch = mix(sequence.spans(np.minimum(first, place), end) ^ (place - first).astype(np.uint64))
                number = (int(mix(sequence.sums[-1:])[0]) >> 34 << 32) + np.arange(len(first))
                found.append([sequence.spans(place, place + Q), stretch, np.full(len(first), row), number, first, last])
            if not found:
                continue
            bucket, stretch, row, number, first, last = map(np.concatenate, zip(*found))
            doc = batch.column(0).to_numpy()[row]
            done = copies(stretch, doc, first, keep_last=True)
            columns = [pa.array(bucket.view(np.int64)), pa.array(stretch.view(np.int64)), pa.array(doc)]
            columns += [pa.array(number), pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(done)]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "stretch", "doc_id", "number", "first", "last", "done"])

    return docs.mapInArrow(find, "bucket bigint, stretch bigint, doc_id bigint, number bigint, first int, last int, done boolean")


def _bucket() -> Column:
    """The bucket of a suffix; those that are done are known to share theirs and are spread out."""
    return F.when(F.col("done"), F.xxhash64("doc_id", "number")).otherwise(F.col("bucket"))


def refined(rows: DataFrame) -> DataFrame:
    """The suffixes that share their first bucket, in the buckets that later identifiers leave them in.

    All steps sort by document and place, so only the first of them shuffles.
    """
    bucket, place = Window.partitionBy(_bucket()), F.xxhash64("doc_id", "number")
    several = F.min(place).over(bucket) != F.max(place).over(bucket)
    rows = rows.withColumn("several", several).where("done OR several").drop("several")
    for offset in OFFSETS:
        ahead = Window.partitionBy("doc_id").orderBy("number").rangeBetween(offset, offset)
        rows = rows.withColumn("later", F.first("bucket").over(ahead)).where("later IS NOT NULL")
        rows = rows.withColumn("bucket", F.xxhash64("bucket", "later")).drop("later")
    return rows


def _spans(runs: DataFrame, *more: str) -> DataFrame:
    return runs.groupBy(F.col("doc_id").alias("span_id")).agg(F.collect_list(F.struct("first", "last", *more)).alias("spans"))


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single strings of the stretches to refine, as hashes in order."""
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [], [])
        for doc, text, found in zip(*(batch.column(i).to_pylist() for i in range(3))):
            sequence = _sequence(text)
            for span in found:
                if span["last"] + LENGTH > sequence.size:
                    continue  # The span belongs to another row with this id.
                hashes = packed(sequence.windows(LENGTH, span["first"], span["last"]))
                for column, value in zip(out, (span["bucket"], doc, span["first"], span["last"], hashes)):
                    column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["anchor", "doc_id", "first", "last", "hashes"])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, first, last``: runs of starts of strings that occur more than once."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    bucket, same = Window.partitionBy("group"), Window.partitionBy("group", "stretch")
    place = F.struct("doc_id", "first")
    judged = refined(suffixes(texts)).where("first <= last").withColumn("group", _bucket()).select(
        "*",
        (F.min("stretch").over(bucket) != F.max("stretch").over(bucket)).alias("mixed"),
        F.min(place).over(same).alias("earliest"),
        F.max(place).over(same).alias("latest"),
    )
    done = F.col("done") | (F.col("earliest") != F.col("latest"))
    refine = ~F.col("done") & F.col("mixed") & (place == F.col("earliest"))
    marks = judged.select("bucket", "doc_id", "first", "last", done.alias("done"), refine.alias("refine")).where("done OR refine")
    marks = materialize(marks, drop_shuffles=True)
    open_spans = _spans(marks.where("refine"), "bucket")
    strings = texts.join(open_spans, texts["doc_id"] == open_spans["span_id"]).select("doc_id", "text", "spans")
    hashed = strings.mapInArrow(_refine, "anchor bigint, doc_id bigint, first int, last int, hashes binary")
    met = hashed.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "first")
    found = met.mapInArrow(occurring_again, RUNS)
    return found.union(marks.where("done").select("doc_id", "first", "last"))


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``: what is left, as bytes."""
    spans = of_single_texts(_spans(repeated_strings(docs)), docs)
    # Rows without an id stay out of the join, so it reads the same shuffle of texts as the one before.
    texts, has_id = docs.select("doc_id", "text"), F.col("doc_id").isNotNull()
    known = texts.where(has_id)
    marked = known.join(spans, known["doc_id"] == spans["span_id"], "left").select("doc_id", "text", "spans")
    marked = marked.unionByName(texts.where(~has_id), allowMissingColumns=True)
    fields = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()), ("kept_sha256", pa.string())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)
                gone = covered(len(data), found.as_py(), LENGTH)
                kept = data[~gone].tobytes()
                starts = int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())
                rows.append((len(data), int(gone.sum()), starts, kept, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(fields)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(name for name, _ in fields)])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string")
