"""Common grams are avoided as anchors, and results stay those of brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lockstep.llm import substrings, windows
from lockstep.llm.windows import Common, Sequence

RNG = random.Random(8)


def words(count: int) -> str:
    return " ".join(str(RNG.randint(0, 10**6)) for _ in range(count))


@pytest.fixture(scope="module")
def with_common_line(spark):
    """Unlike documents that all hold one line, and a passage that two of them share."""
    line, passage = words(9), words(30)
    rows = [(i, f"{words(40)} {line} {words(40)}" + f" {passage}" * (i in (3, 90))) for i in range(120)]
    return spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)


def test_membership():
    grams = np.sort(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64) * np.uint64(2))
    common = Common(grams[::2])
    assert common.holds(grams).tolist() == [i % 2 == 0 for i in range(len(grams))]
    assert not Common(grams[:0]).holds(grams).any()


def test_anchors_depend_on_the_window_alone():
    values = windows.mix(np.arange(200, dtype=np.uint64))
    common = Common(np.sort(Sequence(values).windows(6)[50:70]))
    whole, part = Sequence(values).anchored(20, 6, common), Sequence(values[37:120]).anchored(20, 6, common)

    def by_window(found, shift):
        return {w + shift: (a, p + shift) for a, p, first, last in zip(*found) for w in range(first, last + 1)}

    assert by_window(part, 37).items() <= by_window(whole, 0).items()


def test_a_common_line_does_not_gather_its_contexts(with_common_line):
    largest = max(r["count"] for r in substrings.paths(with_common_line).groupBy("anchor").count().collect())
    assert largest <= 2
    removed = {r["doc_id"]: r["n_removed"] for r in substrings.drop_repeated_passages(with_common_line).collect()}
    assert removed == {i: 30 * (i == 90) for i in range(120)}
