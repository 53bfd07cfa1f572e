"""Repeated strings on made-up texts with edits, runs of one character and texts that just fit."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from lockstep.llm.suffixes import LENGTH, OFFSETS, SPACING, anchors, drop_repeated_strings
from lockstep.llm.windows import Sequence, mix


def made_up_texts(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)

    def noise(size: int, letters: str = "abcdefgh ") -> str:
        return "".join(rng.choice(letters) for _ in range(size))

    passage, line = noise(1500), noise(260)
    texts = [passage, passage, "x" * 900, "x" * LENGTH, "ab" * 350, noise(LENGTH), noise(LENGTH - 1), passage[:LENGTH], passage[-LENGTH:]]
    for size in (LENGTH - 1, LENGTH, LENGTH + 1, 700):
        start = rng.randrange(1500 - size)
        texts.append(noise(rng.randrange(300)) + passage[start : start + size] + noise(rng.randrange(300)))
    for _ in range(6):
        edited = list(passage)
        for at in rng.sample(range(1500), 3):
            edited[at] = "#"
        texts.append("".join(edited))
    texts += [noise(200) + line + noise(200) for _ in range(5)]
    texts.append(passage[200:800] + noise(50) + passage[200:800])
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return rows + rows[:3]


def removed_by_brute_force(rows: list[tuple[int, str]]) -> dict[int, int]:
    places = defaultdict(set)
    for doc, text in rows:
        for start in range(len(text) - LENGTH + 1):
            places[text[start : start + LENGTH]].add((doc, start))
    gone = defaultdict(set)
    for found in places.values():
        if len(found) > 1:
            for doc, start in found:
                gone[doc].update(range(start, start + LENGTH))
    return {doc: len(gone[doc]) for doc, _ in rows}


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_strings_with_edits_equal_brute_force(spark, batch_rows):
    rows = made_up_texts(batch_rows)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        got = drop_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["n_removed"] for r in got} == removed_by_brute_force(rows)


def test_a_text_with_a_shared_id_still_counts_as_another_place(spark):
    passage = "".join(random.Random(2).choice("abcdefgh ") for _ in range(900))
    rows = [(1, passage), (2, passage), (2, "other words " * 60)]
    got = drop_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in got) == [(1, 900), (2, 0), (2, 0)]


def test_texts_are_shuffled_once(spark, scratch):
    spark.createDataFrame(made_up_texts(4), "doc_id bigint, text string").write.parquet(f"{scratch}/documents")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, -1)
    try:
        found = drop_repeated_strings(spark.read.parquet(f"{scratch}/documents"))
        found.collect()
    finally:
        spark.conf.set(setting, before)
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_texts_have_few_anchors_and_equal_strings_the_same():
    data = np.random.default_rng(3).integers(0, 256, 200_000).astype(np.uint64)
    place, first, last = anchors(Sequence(mix(data)))
    assert len(place) < 1.6 * len(data) / SPACING
    assert (np.diff(place) > 0).all() and (first[1:] == last[:-1] + 1).all()
    assert ((place >= last) & (place < first + SPACING)).all()
    for start in range(0, 190_000, 9_973):
        own = anchors(Sequence(mix(data[start : start + LENGTH])))[0][: 1 + sum(OFFSETS)] + start
        at = np.searchsorted(last, start)
        assert own.tolist() == place[at : at + len(own)].tolist() and len(own) == 1 + sum(OFFSETS)
