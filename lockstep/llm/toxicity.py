"""Toxicity scores from a sparse logistic regression, trained online with FTRL-proximal.

Features are hashes of words, of neighbouring word pairs and of pairs with one word between them;
each counts once per document. FTRL-proximal keeps a learning rate for every coordinate, and its
L1 term sets the weights of uninformative features to exactly zero. What is left is small enough to
send to every task, where scoring is an array lookup.

The model is fitted to a sample of labelled rows of at most ``TRAINING_ROWS``, chosen by a hash of
the document id, in one task. Every document is scored, over its whole text.

Defined cases: a null or blank text has no features and gets the score of the intercept; repeated
labels of one document each count; without labelled rows every score is one half.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 8000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 40.0, 0.1
TOXIC_FROM = 0.7
# Lower-cases letters and turns every other ASCII character into a space.
PLAIN = bytes.maketrans(
    bytes(range(128)),
    bytes(c + 32 if 65 <= c <= 90 else c if chr(c) in string.ascii_lowercase + string.digits else 32 for c in range(128)),
)
PAIR, SKIP = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77)


def features(text: str | None) -> np.ndarray:
    """Hashes of the words, pairs and skip-pairs of a text, repeats included."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()
    one = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    return np.concatenate([one, (one[:-1] * PAIR) ^ one[1:], (one[:-2] * SKIP) ^ (one[2:] * PAIR)])


def fit(texts: list[str | None], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature hashes with non-zero weights (sorted), their weights, and the intercept.

    Toxic rows are the rarer class; they are weighted so that both classes count the same.
    """
    rows = [np.unique(features(t)) for t in texts]
    hashes, index = np.unique(np.concatenate([*rows, np.zeros(0, np.uint32)]), return_inverse=True)
    ends = np.cumsum([0, *map(len, rows)])
    z, n, w = (np.zeros(len(hashes) + 1) for _ in range(3))
    bias = len(hashes)
    order = np.random.default_rng(0)
    weight = np.where(labels > 0, max(1.0, (len(labels) - labels.sum()) / max(1.0, labels.sum())), 1.0)
    for _ in range(EPOCHS):
        for row in order.permutation(len(rows)):
            at = np.append(index[ends[row] : ends[row + 1]], bias)
            penalty = np.where(at == bias, 0.0, L1)
            shrunk = np.maximum(np.abs(z[at]) - penalty, 0) * np.sign(z[at])
            w[at] = -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
            miss = weight[row] * (1 / (1 + np.exp(-np.clip(w[at].sum(), -30, 30))) - labels[row])
            z[at] += miss - (np.sqrt(n[at] + miss * miss) - np.sqrt(n[at])) / ALPHA * w[at]
            n[at] += miss * miss
    penalty = np.append(np.full(len(hashes), L1), 0.0)
    w = -np.maximum(np.abs(z) - penalty, 0) * np.sign(z) / ((BETA + np.sqrt(n)) / ALPHA + L2)
    kept = np.flatnonzero(w[:-1])
    return hashes[kept], w[kept], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a model to the texts of at most ``rows`` rows of ``labels(doc_id, label)``.

    The rows are chosen before their texts are read, so only the sample's texts are moved.
    """

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["chosen", "label"], kind="stable")
        hashes, weights, bias = fit(part["text"].tolist(), part["label"].to_numpy(float))
        return pd.DataFrame({"feature": [*hashes.astype("int64"), -1], "weight": [*weights, bias]})

    known = labels.where(F.col("label").isNotNull()).select("doc_id", "label", F.xxhash64("doc_id").alias("chosen"))
    sample = F.broadcast(known.orderBy("chosen", "label").limit(rows))
    model = docs.select("doc_id", "text").join(sample, "doc_id").groupBy(F.lit(0).alias("all")).applyInPandas(learn, "feature bigint, weight double").toPandas()
    model = model.sort_values("feature")
    found = model[model["feature"] >= 0]
    return found["feature"].to_numpy("uint32"), found["weight"].to_numpy(float), float(model["weight"][model["feature"] < 0].sum())


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, weights, bias = shared.value
        known = np.zeros(1 << 20, bool)
        known[hashes >> np.uint32(12)] = True
        for batch in batches:
            scores = []
            for text in batch.column(1):
                found = features(text.as_py())
                found = np.unique(found[known[found >> np.uint32(12)]])
                at = np.searchsorted(hashes, found)
                hit = at < len(hashes)
                hit[hit] = hashes[at[hit]] == found[hit]
                scores.append(1 / (1 + np.exp(-np.clip(bias + weights[at[hit]].sum(), -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
