"""Remove passages of 20 words and more that also occur earlier in the corpus.

The corpus is read as a de Bruijn graph: every 20 consecutive words are an edge between two nodes of
19 words. A node is a junction if its occurrences have different neighbours, or if a document that
shares it begins or ends there. Between two junctions a path doesn't branch, so all its edges occur
in the same documents, in the same order. So a path is compacted to its first edge: if that also
occurs earlier, by its source coordinates (document, then start), the whole path goes.

To find the junctions, nodes are grouped by their anchor, the gram in them with the smallest hash
among those that are not common. Neighbouring nodes with the same anchor travel as one row, with one
node more at each end. A node wrongly taken for a junction only cuts a path in two. So if an anchor
has more rows than a task may hold, all its nodes become junctions, and a join by edge finds the
earliest place of each. Junctions are then joined to paths by their coordinates, and paths with texts.

Words are compared by hashes: 64 bits per edge, and 40 for the neighbours of a node.
Defined cases: a null text has no words; texts shorter than a window stay whole; rows that share a
``doc_id`` and text are the same document, and an equal window at the same place in it is no
repetition; documents that share a ``doc_id`` but not the text keep all their words;
documents without an id are returned as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm.windows import Common, Sequence, common_grams, copies, covered, mix, of_single_texts, packed, unpacked
from lockstep.workspace import run_folder

WINDOW_WORDS = 20
GRAM_WORDS = 6
NODE_BYTES = 5
# Rows of one anchor that a task holds at a time.
HELD_ROWS = 1 << 17


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _sequence(text: str | None) -> Sequence:
    words = split_words(text)
    return Sequence(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)))


def paths(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """``anchor, doc_id, first, nodes``: neighbouring nodes that share an anchor.

    Rows that repeat an earlier one of the same batch need no comparison. Only the first of several in
    succession is sent, without nodes and with a spread-out anchor.
    """
    rows = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(common_grams(rows, _sequence, gram))
    node = window - 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = Common(shared.value)
        for batch in batches:
            batch = batch.sort_by("doc_id")
            found: list[list[np.ndarray]] = []
            blobs: list[bytes] = []
            for row, text in enumerate(batch.column(1)):
                sequence = _sequence(text.as_py())
                if sequence.size < window:
                    continue
                anchor, _, first, last = sequence.anchored(node, gram, common)
                begin, end = np.maximum(first - 1, 0), np.minimum(last + window, sequence.size)
                at_end = (first == 0) + 2 * (last + node == sequence.size)
                content = mix(anchor ^ sequence.spans(begin, end)) + at_end.astype(np.uint64)
                found.append([anchor, content, np.full(len(first), row), first])
                data = packed(np.pad(sequence.windows(node), 1), NODE_BYTES)
                blobs += [data[a * NODE_BYTES : b * NODE_BYTES] for a, b in zip(first.tolist(), (last + 3).tolist())]
            if not found:
                continue
            anchor, content, row, first = map(np.concatenate, zip(*found))
            doc = batch.column(0).to_numpy()[row]
            known = copies(content, doc, first)
            anchor = np.where(known, mix(content + np.arange(len(content), dtype=np.uint64)), anchor)
            columns = [pa.array(anchor.view(np.int64)), pa.array(doc), pa.array(first, pa.int32()), pa.array(blobs, pa.binary(), mask=known)]
            continued = known & np.append(False, known[:-1]) & (np.diff(row, prepend=-1) == 0)
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc_id", "first", "nodes"]).filter(pa.array(~continued))

    return rows.mapInArrow(read, "anchor bigint, doc_id bigint, first int, nodes binary")


def _by_anchor(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by anchor as tables of whole anchors, or of parts of one with over ``held`` rows (False)."""
    rest, crowded = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*rest, batch])
        anchors, rest = rows["anchor"].to_numpy(), []
        more = 0 if crowded is None else int(np.searchsorted(anchors, crowded, "right"))
        if more:
            yield rows.slice(0, more), False
        if more == len(rows):
            continue
        begin = int(np.searchsorted(anchors, anchors[-1]))
        if begin > more:
            yield rows.slice(more, begin - more), True
        crowded = anchors[-1] if len(rows) - begin > held else None
        if crowded is None:
            rest = rows.slice(begin).to_batches()
        else:
            yield rows.slice(begin), False
    if rest:
        yield pa.Table.from_batches(rest), True


def _junctions(rows: pa.Table, whole: bool) -> pa.Table:
    """``doc_id, start, repeats, edge`` of the junctions among the nodes of some anchors.

    ``repeats`` tells whether the edge that leaves the node also occurs earlier. If the rows are not
    ``whole`` anchors, that is open and ``edge`` is set. Junctions that change nothing are left out.
    """
    data = rows["nodes"].to_pylist()
    counts = np.fromiter((len(d or b"") // NODE_BYTES for d in data), np.int64, len(data))
    nodes = unpacked(np.frombuffer(b"".join(filter(None, data)), np.uint8), NODE_BYTES)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.flatnonzero((place > 0) & (place < counts[row] - 1))
    row, before, after = row[at], nodes[at - 1], nodes[at + 1]
    docs, firsts = rows["doc_id"].to_numpy(), rows["first"].to_numpy()
    doc, start = docs[row], firsts[row] + place[at] - 1
    node = mix(nodes[at] ^ mix(rows["anchor"].to_numpy().view(np.uint64))[row])
    edge = mix(node ^ mix(after))
    if whole:
        _, earliest, group = np.unique(node, return_index=True, return_inverse=True)
        origin = earliest[group]
        differs = (before != before[origin]) | (after != after[origin]) | (before == 0) | (after == 0)
        found = np.flatnonzero(((np.bincount(group) > 1) & (np.bincount(group, differs) > 0))[group])
        row, doc, start, edge, after = (values[found] for values in (row, doc, start, edge, after))
        order = np.lexsort((start, doc))
        _, earliest, group = np.unique(edge[order], return_index=True, return_inverse=True)
        source = np.empty(len(order), np.int64)
        source[order] = order[earliest[group]]
        repeats = ((doc != doc[source]) | (start != start[source])) & (after != 0)
        changes = (np.diff(row, prepend=-1) != 0) | (repeats != np.append(False, repeats[:-1]))
        row, doc, start, edge, repeats = (values[changes] for values in (row, doc, start, edge, repeats))
        is_open = np.zeros(len(row), bool)
    else:
        repeats, is_open = np.zeros(len(row), bool), after != 0
    known = np.flatnonzero(counts == 0)
    more = len(known)
    columns = [
        pa.array(np.append(doc, docs[known]), pa.int64()),
        pa.array(np.append(start, firsts[known]), pa.int32()),
        pa.array(np.append(repeats, np.ones(more, bool))),
        pa.array(np.append(edge.view(np.int64), np.zeros(more, np.int64)), mask=np.append(~is_open, np.ones(more, bool))),
    ]
    return pa.Table.from_arrays(columns, ["doc_id", "start", "repeats", "edge"])


def junctions(docs: DataFrame, held: int = HELD_ROWS) -> DataFrame:
    """``doc_id, start, repeats``: places from where on words do, or don't, also occur earlier."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, whole in _by_anchor(batches, held):
            yield from _junctions(rows, whole).to_batches()

    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "junctions")
    met = paths(docs).repartition("anchor").sortWithinPartitions("anchor")
    met.mapInArrow(find, "doc_id bigint, start int, repeats boolean, edge bigint").write.parquet(folder)
    found = spark.read.parquet(folder)
    place, crowded = F.struct("doc_id", "start"), found.where("edge IS NOT NULL")
    sources = crowded.groupBy("edge").agg(F.min(place).alias("source"))
    judged = crowded.join(sources, "edge").select("doc_id", "start", (place != F.col("source")).alias("repeats"))
    return found.where("edge IS NULL").drop("edge").unionByName(judged)


def earlier_passages(docs: DataFrame, held: int = HELD_ROWS) -> DataFrame:
    """``doc_id, first, last``: runs of window starts whose words also occur earlier.

    ``last`` is null where a run lasts to the end of its document.
    """
    following = F.lead("start").over(Window.partitionBy("doc_id").orderBy("start"))
    runs = junctions(docs, held).select("doc_id", F.col("start").alias("first"), (following - 1).alias("last"), "repeats")
    return runs.where("repeats AND (last IS NULL OR last >= first)").drop("repeats")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: the words that stay, joined by single spaces."""
    spans = earlier_passages(docs).groupBy(F.col("doc_id").alias("span_id")).agg(
        F.collect_list(F.struct("first", "last")).alias("spans")
    )
    texts, spans = docs.select("doc_id", "text"), of_single_texts(spans, docs)
    marked = texts.join(spans, texts["doc_id"] == spans["span_id"], "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = split_words(text.as_py())
                gone = covered(len(words), found.as_py(), WINDOW_WORDS)
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(compress(words, ~gone)).decode("utf-8", "surrogatepass"))
            columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_removed", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")
