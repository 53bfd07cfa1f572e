"""Passages that repeat in a branching graph of words, against a set of all earlier windows."""

from __future__ import annotations

import random

import pytest

from lockstep.llm import substrings


def tangled(seed: int) -> list[tuple[int, str]]:
    """Made-up documents of few phrases, so that paths branch, meet again, run in circles and end early."""
    rng = random.Random(seed)
    phrases = [" ".join(str(rng.randint(0, 99)) for _ in range(rng.choice((1, 7, 19, 20, 33)))) for _ in range(12)]
    texts = [" ".join(rng.choices(phrases, k=rng.randint(1, 9))) for _ in range(60)]
    texts += texts[:25] + ["x " * 70, "x " * 45, "x " * 20, "x " * 19, ""]
    rng.shuffle(texts)
    return list(enumerate(texts))


def removed(rows: list[tuple[int, str]]) -> dict[int, int]:
    seen, counts = set(), {}
    for doc, text in rows:
        words, gone = text.split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        counts[doc] = len(gone)
    return counts


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("held", [0, substrings.HELD_ROWS])
def test_tangled_paths(spark, seed, held):
    rows = tangled(seed)
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    spans = {doc: set() for doc, _ in rows}
    for r in substrings.earlier_passages(table, held).collect():
        size = len(dict(rows)[r["doc_id"]].split())
        spans[r["doc_id"]].update(range(r["first"], size if r["last"] is None else r["last"] + 20))
    assert {doc: len(words) for doc, words in spans.items()} == removed(rows)


def test_a_copied_document_is_one_path(spark):
    text = " ".join(map(str, range(5000)))
    table = spark.createDataFrame([(i, text) for i in range(40)], "doc_id bigint, text string").repartition(4)
    found = substrings.earlier_passages(table).collect()
    assert {(r["doc_id"], r["first"]) for r in found if r["last"] in (None, 4980)} >= {(i, 0) for i in range(1, 40)}
    assert {r["doc_id"] for r in found} == set(range(1, 40))
