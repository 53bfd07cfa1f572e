"""Pack documents into training sequences of a fixed length, with few sequences and few cuts.

Documents are turned into token ids with an end mark. Only those longer than a sequence are cut:
into full sequences, after a shorter first piece. Pieces are placed online by best fit with a
fixed number of open sequences. A bit set has a bit for every amount of free space that some open
sequence has, so the tightest fit is one shift and one lowest-bit lookup away. If nothing fits
while all places are taken, the fullest open sequence closes first.

Every task packs the documents it reads, so nothing is shuffled and memory holds one batch and
the open sequences; each task leaves at most a few sequences part empty. Within a batch the long
pieces go first, which lets short ones fill the gaps. Sequence numbers hold the number of the
task, so a task that runs again after a lost executor gives the same ones.

Defined cases: the end-of-text mark of the vocabulary, where a text holds it, is one token and parts
the text around it; a null or empty text is one piece that holds the end mark; repeated rows are packed
like any others; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

SEQUENCE_LENGTH = 1024
END_TOKEN = 2
OPEN_SEQUENCES = 1 << 15
CACHED_CHUNKS = 1_000_000
RANKS_FILE = "byte_bpe_50k.tiktoken"
# The one token that is not built from byte pairs; its id follows the last rank.
ADDED_TOKEN = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Python counts four control characters as white space that the split pattern does not.
SOLID, SPACE = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
CHUNKS = re.compile(f" ?{SOLID}+|{SPACE}+(?!{SOLID})|{SPACE}+")


class Encoder(dict):
    """Token ids of a text as little-endian 32-bit numbers.

    The split pattern always cuts where white space begins or ends, so a text is encoded as its
    chunks between white space, and the ids of chunks seen before come from this dictionary.
    It is emptied when it is full.
    """

    def __init__(self, ranks: str) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        merges = {base64.b64decode(t): int(r) for t, r in pairs}
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})
        self.added = np.array([max(merges.values()) + 1], "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = np.array(self.bpe.encode_ordinary(chunk), "<u4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        parts = text.split(ADDED_TOKEN)
        return self.added.join(b"".join(map(self.__getitem__, CHUNKS.findall(part))) for part in parts)


class OpenSequences:
    """Open sequences by free space, with a bit set of the amounts that occur."""

    def __init__(self, length: int, places: int, first: int) -> None:
        self.length, self.places, self.next, self.open = length, places, first, 0
        self.free: list[list[int]] = [[] for _ in range(length + 1)]
        self.amounts = 0

    def _take(self, amount: int) -> int:
        sequence = self.free[amount].pop()
        if not self.free[amount]:
            self.amounts &= ~(1 << amount)
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and offset for a piece."""
        fitting = self.amounts >> size
        if fitting:
            amount = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(amount)
        else:
            if self.open == self.places:
                self._take((self.amounts & -self.amounts).bit_length() - 1)
            amount, sequence = self.length, self.next
            self.next += 1
        if amount > size:
            self.free[amount - size].append(sequence)
            self.amounts |= 1 << (amount - size)
            self.open += 1
        return sequence, self.length - amount


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    ranks_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    open_sequences: int = OPEN_SEQUENCES,
    keep_tokens: bool = True,
) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset, tokens``.

    ``ranks_file`` holds the tokenizer's byte-pair ranks; by default it is looked up in the folder
    that ``TOKENIZER_DIR`` names. The driver reads it and sends it along. ``tokens`` (32-bit
    little-endian ids) is left out if ``keep_tokens`` is false.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)) as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_TOKEN], "<u4").tobytes()
    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"] + ["tokens"] * keep_tokens

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            pieces = []
            for row, value in enumerate(batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                count = len(ids) // 4
                cuts = [0, *range(count % length or length, count, length), count]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a : 4 * b]
                    pieces.append((b - a, row, n, a, zlib.crc32(part), part if keep_tokens else None))
            pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
            placed = [sequences.place(p[0]) for p in pieces]
            size, row, piece, start, crc, tokens = zip(*pieces) if pieces else ((),) * 6
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32())]
            columns += [pa.array(c, pa.int64()) for c in (start, size, crc, [p[0] for p in placed], [p[1] for p in placed])]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(tokens, pa.binary())] * keep_tokens, names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return rows.mapInArrow(place, schema + ", tokens binary" * keep_tokens)
