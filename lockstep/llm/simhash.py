"""Near-duplicate documents by SimHash, found with meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2r`` bits share a value that lies within ``r`` bits of
both. So every distinct fingerprint emits all values within ``r`` bits; equal values meet in a
shuffle, and the fingerprints that met are linked to the smallest of them. At most ``65`` distinct
fingerprints can meet in one value for ``r = 1``, whatever the data, so no group is ever large,
and exact copies are one fingerprint from the start.

Defined cases: a null or blank text has fingerprint zero and links like any other; a text with
fewer words than a shingle counts as one shingle; repeated rows share their component; a null key
is left out of the smallest key of a component unless the component has no other; an empty table
gives an empty result. Python computes the fingerprints, since a bitwise majority over all
shingles is one array sum there; everything else is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.llm.graph import components
from lockstep.llm.quality import text_key
from lockstep.workspace import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones, left = np.zeros(64, np.int64), count
    while left:
        block = np.fromiter(hashes, np.uint64, min(left, BLOCK))
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        left -= len(block)
    return int(np.packbits(2 * ones > count).view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the 64 bits) for every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def linked(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` (an even number)."""
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of it")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    ball = prints.select("fingerprint").distinct().select(
        "fingerprint", F.explode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("mask")
    )
    met = ball.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("value"))
    first = met.selectExpr("fingerprint AS b", "min(fingerprint) OVER (PARTITION BY value) AS a")
    return first.where(F.expr("a != b") & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; the id is the smallest key reachable by links."""
    prints = materialize(fingerprints(docs, key, text, shingle_words))
    roots = components(linked(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    placed = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = placed.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = placed.select("fingerprint", "root").join(ids, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with its own columns.

    The row with the smallest ``doc_id`` stays, and one without an id only if no row of its group
    has one. Rows are told apart by id and text; of those equal in both, one stays.
    """
    no_id = F.col("doc_id").isNull().alias("no_id")
    row_key = F.struct(no_id, F.col("doc_id").alias("id"), text_key().alias("text"))
    keyed = docs.select(F.struct("*").alias("row"), row_key.alias("row_key"))
    found = near_duplicates(docs.select(row_key.alias("row_key"), "text"), key="row_key")
    rows = found.groupBy(F.col("doc_id").alias("row_key"), "component_id").agg(F.count(F.lit(1)).alias("n"))
    first = F.col("row_key") == F.col("component_id")
    dropped = materialize(rows.where(~first | (F.col("n") > 1)).select("row_key", first.alias("repeated")))
    repeated = keyed.join(dropped.where("repeated"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return keyed.join(dropped, "row_key", "left_anti").union(repeated).select("row.*")
