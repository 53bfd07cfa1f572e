"""Benchmark items that occur inside training documents.

A short test item in a long document has a tiny resemblance to the whole of it, so what is
searched is containment: the share of the item's five-word shingles that the document holds.
Items are partitioned by their number of shingles. Each partition fixes a sketch size: with a
wanted containment ``t`` at most ``n - ceil(t * n)`` of an item's ``n`` shingles are missing, so
of its MinHash sketch, the ``n - ceil(t * n) + 1`` smallest shingle hashes, at least one is in
every document that qualifies. Documents that hold a sketch hash are candidates, and none are
missed. Their containment is then counted exactly on the shingles themselves.

Words are runs of letters and digits, lower-cased. Defined cases: items and documents with fewer
than five words have no shingles and never match; null texts count as empty; repeated item or
document ids with different texts are judged by text, and the best containment per pair of ids is
returned; empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lockstep.functions.arrays import let
from lockstep.llm.quality import text_key
from lockstep.workspace import materialize, run_folder

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BROADCAST_HASHES = 1_000_000


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+", " ")), " ")


def _shingles(words: Column, join: bool) -> Column:
    """The shingles of an array of words, as text or as hashes."""

    def all_of(words: Column) -> Column:
        def at(i: Column) -> Column:
            parts = [F.get(words, i + k) for k in range(SHINGLE_WORDS)]
            return F.concat_ws(" ", *parts) if join else F.xxhash64(*parts)

        starts = F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS)
        return F.transform(F.when(F.size(words) >= SHINGLE_WORDS, starts).otherwise(F.array().cast("array<int>")), at)

    return let(words, all_of)


def sketches(items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``item_id, shingles, size_class, sketch`` per item: its distinct shingles, and the smallest
    of their hashes, as many as its size class needs."""
    words = items.select("item_id", _words(F.col("text")).alias("words"))
    hashed = words.select(
        "item_id",
        F.array_distinct(_shingles(F.col("words"), True)).alias("shingles"),
        F.sort_array(F.array_distinct(_shingles(F.col("words"), False))).alias("hashes"),
    ).where(F.size("shingles") > 0)
    sized = hashed.withColumn("size_class", F.ceil(F.log2(F.size("shingles"))).cast("int"))
    largest = F.pow(F.lit(2.0), F.col("size_class"))
    needed = (F.floor(largest * (1 - min_containment) + 1e-9) + 1).cast("int")
    return sized.select("item_id", "shingles", "size_class", F.slice("hashes", 1, needed).alias("sketch"))


def contaminated(docs: DataFrame, items: DataFrame, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` for every pair that qualifies."""
    items = materialize(sketches(items, min_containment))
    lookup = items.select("item_id", F.explode("sketch").alias("hash"))
    # The test items are a stated query set; only a set of a size that was checked is broadcast.
    if lookup.count() <= BROADCAST_HASHES:
        lookup = F.broadcast(lookup)
    texts = docs.select("doc_id", "text")
    hashes = texts.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.explode(_shingles(F.col("words"), False)).alias("hash")
    )
    candidates = hashes.join(lookup, "hash").select("doc_id", "item_id").distinct()
    folder = run_folder(docs.sparkSession, "contamination-candidates")
    candidates.write.parquet(folder)
    pairs = docs.sparkSession.read.parquet(folder)
    held = texts.join(pairs, "doc_id").select("doc_id", "item_id", _words(F.col("text")).alias("words"))
    held = held.select("doc_id", "item_id", F.array_distinct(_shingles(F.col("words"), True)).alias("held"))
    counted = held.join(items, "item_id").select(
        "doc_id",
        "item_id",
        F.size("shingles").alias("n_shingles"),
        F.size(F.array_intersect("shingles", "held")).alias("n_found"),
    )
    scored = counted.withColumn("containment", F.col("n_found") / F.col("n_shingles"))
    best = scored.groupBy("doc_id", "item_id").agg(F.max_by(F.struct("n_shingles", "n_found", "containment"), "containment").alias("best"))
    return best.select("doc_id", "item_id", "best.*").where(F.col("containment") >= min_containment)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns.

    The verdict depends on the text alone, so leaking texts are recognised by their hashes: rows
    without an id or with a repeated id each get the verdict of their own text.
    """
    keyed = docs.select(F.struct("*").alias("row"), text_key().alias("text_key"))
    found = contaminated(docs.select(text_key().alias("doc_id"), "text"), items)
    leaking = found.select(F.col("doc_id").alias("text_key")).distinct()
    return keyed.join(leaking, "text_key", "left_anti").select("row.*")
