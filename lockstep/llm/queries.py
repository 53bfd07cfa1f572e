"""The operators of this package applied to the corpus tables of a folder.

Each function takes a session and the folder of tables (``documents``, ``labels``, ``benchmark``,
``pages``) and returns one compact row per document, piece, pair or page: counts, digests and verdicts. The
operators' modules return the texts, spans and files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lockstep.llm import (
    contamination,
    interactions,
    licenses,
    merkle,
    packing,
    pages,
    pii,
    quality,
    secrets,
    simhash,
    substrings,
    suffixes,
    toxicity,
)
from lockstep.llm.spans import labelled, written


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the strict matches, and all spans."""
    found = pii.personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    base = {k: F.col("personal")[k] for k in pii.KINDS}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("long").alias(f"n_{k}") for k, spans in base.items()],
        F.sha2(written(labelled(base)), 256).alias("base_sha256"),
        written(labelled(base | {"personal": F.col("personal.added")})).alias("spans"),
    )


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict per document: base rules first, then the weakly supervised posterior."""
    judged = quality.document_quality(_table(spark, root, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component per document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in the packed training sequences."""
    return packing.pack(_table(spark, root, "documents"), keep_tokens=False)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score per document, learned from labels outside a held-out third."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def find_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and labels per document."""
    found = licenses.find_licenses(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def find_secret_strings(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts and a digest of the strict matches, and all spans."""
    found = secrets.find_secrets(_table(spark, root, "documents").select("doc_id", "text"))
    base = {k: F.col("secrets")[k] for k in secrets.KINDS}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("long").alias(f"n_{k}") for k, spans in base.items()],
        F.sha2(written(labelled(base)), 256).alias("base_sha256"),
        written(labelled(base | {"random": F.col("secrets.random")})).alias("spans"),
    )


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as part of earlier passages, and a digest of the rest."""
    cut = substrings.drop_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes removed as part of repeated strings, and a digest of the rest."""
    return suffixes.drop_repeated_strings(_table(spark, root, "documents")).drop("kept")


def prove_documents(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against copies of which every seventh is forged.

    A forged document claims one character more than it has; its proof then leads to another root.
    """
    docs = _table(spark, root, "documents")
    forged = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    before, claimed = ("doc_id", "source", "lang"), F.col("n_chars") + forged.cast("long")
    leaves = docs.select(
        "doc_id",
        "lang",
        merkle.leaf_digest(*map(F.col, before), F.col("n_chars"), F.col("text")).alias("leaf"),
        merkle.leaf_digest(*map(F.col, before), claimed, F.col("text")).alias("presented"),
    )
    proved = merkle.manifest(leaves).withColumn("folded_root", merkle.folded_root(F.col("presented"), F.col("proof")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(merkle.siblings(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def audit_filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each step removes in all 120 orders of five text filters, per language."""
    masks = interactions.mask_counts(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return interactions.order_effects(masks)


def extract_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return pages.extract(_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
