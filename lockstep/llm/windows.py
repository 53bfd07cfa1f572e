"""Fixed-length windows of token sequences: hashes, anchors, and which windows occur again.

Hashes of all windows of a sequence come from one running sum, so they cost the same for any
window length. Every window has an anchor, the short gram with the smallest hash inside it. Equal
windows have equal anchors, so windows need only be compared with those that share their anchor,
and neighbouring windows mostly share one, so they travel together as one row.

A line that many documents hold would be the anchor of many different windows, which would then all
meet in one task. So grams that are common in a sample of the corpus are anchors only of windows
that have no other gram. The sample decides how rows are spread, never which windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_BYTES = 6
SAMPLE_DOCUMENTS = 3000
COMMON_FROM = 10
BASE = 0x9E3779B97F4A7C15
_up, _down = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo two to the 64th."""
    global _up, _down
    if len(_up) < count:
        size = max(count, 2 * len(_up))
        _up, _down = (np.full(size, b, np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64)))
        _up[0] = _down[0] = 1
        _up, _down = np.multiply.accumulate(_up), np.multiply.accumulate(_down)
    return _up, _down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Common:
    """Fast membership in a sorted array of gram hashes: a table of leading bits, then a search."""

    BITS = np.uint64(64 - 22)

    def __init__(self, grams: np.ndarray) -> None:
        self.grams = grams
        self.leading = np.zeros(1 << 22, bool)
        self.leading[grams >> self.BITS] = True

    def holds(self, grams: np.ndarray) -> np.ndarray:
        found = self.leading[grams >> self.BITS]
        maybe = np.flatnonzero(found)
        at = np.searchsorted(self.grams, grams[maybe])
        found[maybe] = self.grams[np.minimum(at, len(self.grams) - 1)] == grams[maybe] if len(maybe) else False
        return found


class Sequence:
    """Running sums over the token values of one document."""

    def __init__(self, values: np.ndarray) -> None:
        up, self.down = _powers(len(values) + 1)
        self.size = len(values)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(values * up[: self.size], out=self.sums[1:])

    def windows(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Hashes of the windows that start at ``first`` to ``last``, the end included."""
        end = self.size - length + 1 if last is None else last + 1
        return mix((self.sums[first + length : end + length] - self.sums[first:end]) * self.down[first:end])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the stretches from ``starts`` up to ``ends``."""
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def anchored(self, length: int, gram: int, common: Common | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``anchor hash, anchor place, first window, last window`` of each run of windows of
        ``length`` tokens that share an anchor of ``gram`` tokens. Common grams come last, and ties
        go to the leftmost gram."""
        grams = self.windows(gram)
        order = grams >> np.uint64(1)
        if common is not None:
            order |= common.holds(grams).astype(np.uint64) << np.uint64(63)
        least = (order & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width, covered = length - gram + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        last = np.append(first[1:], len(places)) - 1
        return grams[places[first]], places[first], first, last


def common_grams(docs: DataFrame, read: Callable[[str | None], Sequence], gram: int) -> np.ndarray:
    """Sorted hashes of the grams that occur in ``COMMON_FROM`` or more of at most
    ``SAMPLE_DOCUMENTS`` documents, those whose ids have the smallest hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (read(text.as_py()) for batch in batches for text in batch.column(0))
        grams = [np.unique(s.windows(gram)) for s in sequences if s.size >= gram]
        hashes, documents = np.unique(np.concatenate([*grams, np.zeros(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[documents >= COMMON_FROM].view(np.int64))], ["gram"])

    ids = docs.select("doc_id").where(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids.distinct()), "doc_id").select("text")
    found = texts.limit(SAMPLE_DOCUMENTS).mapInArrow(count, "gram bigint").toPandas()["gram"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def of_single_texts(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``spans(span_id, ...)`` whose document id stands for one text only."""
    text = F.xxhash64("text")
    texts = docs.groupBy(F.col("doc_id").alias("span_id")).agg(F.min(text).alias("least"), F.max(text).alias("most"))
    return spans.join(texts.where("least != most").select("span_id"), "span_id", "left_anti")


def packed(hashes: np.ndarray, width: int = HASH_BYTES) -> bytes:
    """Hashes cut to ``width`` bytes; they only have to differ among windows with one anchor."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: np.ndarray, width: int = HASH_BYTES) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = data.reshape(-1, width)
    return wide.view("<u8").ravel()


def runs(docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring window starts of a document into ``doc, first, last``."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    begins = np.ones(len(docs), bool)
    begins[1:] = (docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1)
    first = np.flatnonzero(begins)
    return docs[first], starts[first], starts[np.append(first[1:], len(docs)) - 1] if len(first) else starts[first]


def copies(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, keep_last: bool = False) -> np.ndarray:
    """Which rows repeat an earlier row of the same batch at another place.

    They are settled before the shuffle, so that a very common passage sends a few rows per batch
    and not one per occurrence. Rows must be in source order; ``keep_last`` spares the last copy.
    """
    _, earliest, group = np.unique(keys, return_index=True, return_inverse=True)
    origin = earliest[group]
    again = (docs != docs[origin]) | (starts != starts[origin])
    if keep_last and len(keys):
        _, latest = np.unique(keys[::-1], return_index=True)
        again[len(keys) - 1 - latest] = False
    return again


RUNS = "doc_id bigint, first int, last int"


def as_batch(docs: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(docs, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "last"])


def occurring_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that occur more than once.

    Takes rows ``anchor, doc_id, first, last, hashes`` sorted in this order. Only the distinct windows
    of the anchor at the end of a batch are remembered for the next.
    """
    kept_anchor, kept = None, [np.zeros(0, t) for t in (np.uint64, np.int64, np.int64)]
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors, docs, firsts = (batch.column(i).to_numpy() for i in range(3))
        blobs = batch.column(4)
        offsets = np.frombuffer(blobs.buffers()[1], np.int32)[blobs.offset : blobs.offset + len(blobs) + 1]
        flat = unpacked(np.frombuffer(blobs.buffers()[2], np.uint8)[offsets[0] : offsets[-1]])
        counts = np.diff(offsets) // HASH_BYTES
        row = np.repeat(np.arange(len(counts)), counts)
        start = firsts[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = mix(flat ^ mix(anchors.view(np.uint64))[row])
        if kept_anchor != anchors[0]:
            kept = [k[:0] for k in kept]
        keys, doc, start = (np.concatenate(p) for p in zip(kept, (keys, docs[row], start)))
        _, earliest, group = np.unique(keys, return_index=True, return_inverse=True)
        origin = earliest[group]
        again = (doc != doc[origin]) | (start != start[origin])
        found = np.concatenate([np.flatnonzero(again), np.unique(origin[again])])
        if len(found):
            yield as_batch(*runs(doc[found], start[found]))
        kept_anchor = anchors[-1]
        tail = np.concatenate([np.full(len(kept[0]), anchors[0]), anchors[row]]) == kept_anchor
        keep = np.flatnonzero(tail & (origin == np.arange(len(origin))))
        kept = [keys[keep], doc[keep], start[keep]]


def covered(size: int, spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``size`` tokens lie in windows of ``length`` tokens that start within the spans.

    A span without ``last`` reaches to the end.
    """
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[min(size, span["first"])] += 1
        change[size if span["last"] is None else min(size, span["last"] + length)] -= 1
    return np.cumsum(change[:-1]) > 0
