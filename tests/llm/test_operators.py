"""Corpus operators on small made-up texts, against brute force, round trips and held-out labels.

All personal data, secrets and insults in these rows are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from lockstep.llm import contamination, licenses, packing, pii, quality, queries, secrets, simhash, substrings, suffixes, toxicity
from lockstep.llm.spans import labelled, written
from lockstep.llm.weak import NO, YES, fit_votes, sigmoid

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, spans string, words string, score string"
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefghijklmnoprstu") for _ in range(RNG.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(words))


def texts() -> list[str | None]:
    """Ordinary, odd, empty, long, repeated and nearly repeated texts."""
    shared, long = prose(90), prose(6000)
    return [
        None, "", " \n\t ", "one", "one two", "a a a a a a", "Zwölf Ähren über Straße \U0001f600 ok", shared, shared,
        prose(30) + " " + shared + "\n" + prose(30), shared + "\n" + shared, long, long[:9000] + " x " + long[9000:],
        "the same line here\n" * 40, "x" * 5000, prose(200).replace(" ", "### "), "\x1c\x1d odd \x0b\x0c blanks\r\n",
    ] + [prose(60) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "s", None, "taken", "taken", "taken") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, docs):
    """Rows without an id, with a repeated id, and an empty table."""
    extra = [(None, "no id " * 30, None, None, None, None, None, None), (7, texts()[3], None, None, None, None, None, None)]
    return docs.union(spark.createDataFrame(extra * 2, COLUMNS)), docs.limit(0)


def blank_split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_brute_force(docs):
    got = {r["doc_id"]: r for r in quality.document_quality(docs).collect()}
    for row in docs.collect():
        words, lines = blank_split(row["text"]), [x for x in (row["text"] or "").split("\n") if blank_split(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        expected = (
            len(words), sum(map(len, words)), sum((row["text"] or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated),
        )
        r = got[row["doc_id"]]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_votes_are_weighed_by_agreement():
    names = ("a", "b", "c")
    counts = [((YES, YES, YES), 900), ((NO, NO, YES), 80), ((YES, YES, NO), 5), ((NO, YES, YES), 5)]
    model = fit_votes(counts, names)

    def probability(votes):
        return sigmoid(sum(model.weights[n][v] for n, v in zip(names, votes)))

    assert probability((NO, NO, YES)) < 0.5 < probability((YES, YES, YES))
    assert fit_votes([], names).prior == 0.5


def naive_fingerprint(text: str | None) -> int:
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in blank_split(text)]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_components_equal_brute_force(docs):
    prints = {r["doc_id"]: naive_fingerprint(r["text"]) for r in docs.collect()}
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[a], changed = component[b], True
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (prints[d], component[d]) for d in prints}


def test_fingerprints_link_through_others(spark):
    prints = spark.createDataFrame([(0b0,), (0b11,), (0b1111,), (0b111111,), (1 << 40,), (0b11111 << 20,)], "fingerprint bigint")
    from lockstep.llm.graph import components

    roots = {r["node"]: r["root"] for r in components(simhash.linked(prints)).collect()}
    assert roots == {0b0: 0, 0b11: 0, 0b1111: 0, 0b111111: 0, 1 << 40: 0}


def test_repeated_passages_equal_brute_force(docs):
    seen, expected = set(), {}
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        words = blank_split(row["text"])
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        expected[row["doc_id"]] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    got = substrings.drop_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got} == expected


def test_repeated_strings_equal_brute_force(docs):
    raw = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    counts = Counter(t[i : i + 400] for t in raw.values() for i in range(len(t) - 399))
    expected = {}
    for doc, t in raw.items():
        gone = bytearray(len(t))
        for i in range(len(t) - 399):
            if counts[t[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        expected[doc] = (len(t), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), bytes(b for b, g in zip(t, gone) if not g))
    got = suffixes.drop_repeated_strings(docs).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == expected


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs).collect():
        pieces[r["doc_id"]][r["piece"]] = struct.unpack(f"<{r['length']}I", r["tokens"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in docs.collect():
        ids = [i for _, p in sorted(pieces[row["doc_id"]].items()) for i in p]
        assert ids == [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, packing.END_TOKEN]
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.SEQUENCE_LENGTH


def test_end_of_text_marks_are_one_token(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    mark = "<|endoftext|>"  # Made-up texts that hold the mark itself.
    marked = [f"one {mark} two", f"x  {mark}{mark}\n\n y", f"{mark}'s end", "<|endoftext|", mark]
    packed = packing.pack(spark.createDataFrame(list(enumerate(marked)), "doc_id int, text string")).collect()
    got = {r["doc_id"]: list(struct.unpack(f"<{r['length']}I", r["tokens"])) for r in packed}
    assert got == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_TOKEN] for i, t in enumerate(marked)}


def test_full_open_sequences_close_the_fullest():
    sequences = packing.OpenSequences(length=10, places=2, first=0)
    assert [sequences.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_personal_data_spans(spark):
    text = (
        "Ünal wrote to ann.b+c@mail.example.com, host 10.2.3.40 and 999.1.1.1; card 4111 1111 1111 1111 "
        "or 4111111111111112, call +1 (555) 010-9999. a@b.c_d@e.f " + "9" * 3000
    )
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here"), (3, "nothing here")], "doc_id int, text string")
    rows = pii.personal_data(docs).select("doc_id", "personal.*", written(labelled({k: F.col("personal")[k] for k in pii.KINDS})).alias("all"))
    got = {r["doc_id"]: r for r in rows.collect()}
    values = {k: [s["value"] for s in got[1][k]] for k in pii.KINDS}
    assert values == {
        "email": ["ann.b+c@mail.example.com", "a@b.c", "_d@e.f"], "ip": ["10.2.3.40"],
        "card": ["4111 1111 1111 1111"], "phone": ["+1 (555) 010-9999"],
    }
    assert all(text[s["start"] : s["end"]] == s["value"] for k in pii.KINDS for s in got[1][k])
    assert got[2]["all"] == got[3]["all"] == ""
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs.withColumn("n_chars", F.lit(0))).collect()}
    assert masked[2] is None and masked[3] == "nothing here"
    assert "<email>, host <ip> and" in masked[1] and "call <phone>." in masked[1]


def test_secret_spans(spark, docs):
    digest = hashlib.sha256(b"made up").hexdigest()
    key = "AKIA" + "B3" * 8
    text = f'Token = "{digest}" and {key}, password: short, api_key:=x, Zq8+fT1xVb93LmKp0RwYs7Hd/4uN nothing'
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(900, text)], "doc_id bigint, text string"))
    got = {r["doc_id"]: r for r in secrets.find_secrets(rows).select("doc_id", "secrets.*").collect()}
    found = {k: [s["value"] for s in got[900][k]] for k in (*secrets.KINDS, "random")}
    assert found == {"assign": [f'Token = "{digest}'], "access": [key], "hex": [digest], "random": ["Zq8+fT1xVb93LmKp0RwYs7Hd/4uN"]}
    assert not any(got[r][k] for r in range(7, 13) for k in (*secrets.KINDS, "random"))


def test_identifiers_of_a_rare_source_are_counted(spark):
    # Made-up identifiers: one document in 3,000, the last by the hash of its id, has pairs of letters that no other has.
    rare = spark.range(3000).orderBy(F.xxhash64("id").desc()).first()["id"]
    ordinary = "xqzj" * 6
    text = F.when(F.col("id") == rare, F.lit(f"{ordinary} " * 2000)).otherwise(F.lit("xaxaxa qaqaqa zazaza jajaja"))
    ratios = secrets.train(spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert spark.range(1).select(secrets.log_ratio(F.lit(ordinary), ratios)).first()[0] < 0


def test_license_notices():
    machine = licenses.automaton()
    found = licenses.scan("The MIT License. See the Apache\nLicense; SPDX-License-Identifier: (GPL-2.0-only OR MIT) AND BSD-3-Clause", machine)
    assert found["starts"] == [1, 5] and found["base_labels"] == ["apache", "mit"]
    assert found["labels"] == ["apache", "bsd", "gpl", "mit"] and found["score"] == 0.9
    assert licenses.evaluate("GPL-3.0-only WITH Classpath-exception-2.0")[0] == pytest.approx(0.4)
    assert licenses.evaluate("MIT AND (GPL-2.0-only OR")[1] == {"mit", "gpl"}
    assert licenses.scan(None, machine)["n_words"] == 0


def test_benchmark_items_are_found_inside_long_documents(spark, docs):
    item, other, short = prose(30), prose(25), "too short"
    words = item.split()
    close = " ".join(words[:28] + ["changed", "end"])
    planted = [(500, prose(3000) + " " + item.upper() + ". " + prose(2000)), (501, prose(50) + " " + close), (502, " ".join(words[:15]))]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(planted, "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, item), (2, other), (3, short), (4, None)], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contamination.contaminated(rows, items).collect()}
    assert got == {(500, 1): 1.0, (501, 1): pytest.approx(24 / 26)}


def test_toxicity_on_held_out_rows(spark):
    bad = ["blorgh", "snarfle"]
    rows = [(i, prose(40) + (f" {bad[i % 4 // 2]} " * 2 if i % 4 in (1, 3) else " ") + prose(40), i % 2) for i in range(1200)]
    table = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], "doc_id bigint, text string, label int")
    model = toxicity.train(table, table.where("doc_id % 3 != 1").select("doc_id", "label"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, model).collect()}
    held = [(scores[i], label) for i, _, label in rows if i % 3 == 1]
    assert sum((s >= 0.5) == (label == 1) for s, label in held) > 0.95 * len(held)
    assert len(model[0]) < 200 and 0 <= scores[5000] == scores[5001] < 0.7


OPERATORS = {
    "quality": quality.document_quality, "near duplicates": simhash.near_duplicates, "packing": packing.pack,
    "licences": licenses.find_licenses, "passages": substrings.drop_repeated_passages, "strings": suffixes.drop_repeated_strings,
    "personal data": pii.mask_personal_data, "one of each": simhash.keep_one, "good": quality.keep_good,
    "secrets": secrets.find_secrets,
    "leaks": lambda d: contamination.drop_contaminated(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(3)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd, name):
    rows, empty = odd
    assert OPERATORS[name](rows).count() > 0
    assert OPERATORS[name](empty).count() == 0


def test_repeated_rows_do_not_remove_each_other(odd):
    rows, _ = odd
    twice = rows.where("doc_id = 9").union(rows.where("doc_id = 9"))
    assert {r["n_removed"] for r in substrings.drop_repeated_passages(twice).collect()} == {0}
    assert {r["n_removed"] for r in suffixes.drop_repeated_strings(twice).collect()} == {0}


def test_texts_that_share_an_id_are_not_cut(spark):
    long = prose(200)
    table = spark.createDataFrame([(1, long), (2, long), (2, prose(200)), (3, long)], "doc_id bigint, text string")
    removed = Counter((r["doc_id"], r["n_removed"]) for r in substrings.drop_repeated_passages(table).collect())
    assert removed == Counter({(1, 0): 1, (2, 0): 2, (3, 200): 1})
    assert {r["n_removed"] for r in suffixes.drop_repeated_strings(table).where("doc_id = 2").collect()} == {0}


def test_toxicity_features_and_scores_equal_brute_force(spark, docs):
    def hashes(text):
        plain = "".join(c.lower() if c.isascii() and c.isalnum() or not c.isascii() else " " for c in text or "")
        one = [zlib.crc32(w) for w in plain.encode().split()]
        pairs = [(a * 0x9E3779B1 ^ b) % 2**32 for a, b in zip(one, one[1:])]
        return one + pairs + [(a * 0x85EBCA77 ^ b * 0x9E3779B1) % 2**32 for a, b in zip(one, one[2:])]

    texts = {r["doc_id"]: (r["text"] or "").replace("Ä", "ä").replace("Z", "z") for r in docs.collect()}
    assert all(sorted(toxicity.features(t)) == sorted(hashes(t)) for t in texts.values())
    known = sorted({h for d in (7, 9, 11) for h in hashes(texts[d])})[::3]
    weights = {h: (h % 7 - 3) / 10 for h in known}
    model = np.array(known, np.uint32), np.array(list(weights.values())), -0.5
    lowered = docs.withColumn("text", F.replace(F.replace("text", F.lit("Ä"), F.lit("ä")), F.lit("Z"), F.lit("z")))
    for row in toxicity.score(lowered, model).collect():
        total = -0.5 + sum(weights.get(h, 0) for h in set(hashes(texts[row["doc_id"]])))
        assert row["score"] == pytest.approx(sigmoid(total))


def test_toxicity_of_an_empty_table(spark, docs):
    none = docs.limit(0)
    model = toxicity.train(none, none.select("doc_id", F.lit(1).alias("label")))
    assert toxicity.score(none, model).isEmpty()
    assert {r["score"] for r in toxicity.score(docs, model).collect()} == {0.5}


def test_license_phrases_equal_brute_force(spark):
    parts = ["MIT", "license", "License,", "GNU", "general", "public", "apache", "cc", "by", "CC-BY", "cc by-nc", "Ärger", "v2.0", "the", "\n", "-", "gnu general public license"]
    texts = [" ".join(RNG.choice(parts) for _ in range(RNG.randint(0, 60))) for _ in range(150)] + [None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in licenses.find_licenses(table).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").translate({c: c + 32 for c in range(65, 91)}))
        found = [(i, label) for i in range(len(words)) for phrase, label in licenses.BASE.items() if words[i : i + phrase.count(" ") + 1] == phrase.split()]
        assert (row["n_words"], sorted(row["starts"]), row["base_labels"]) == (len(words), [i for i, _ in found], sorted({label for _, label in found}))
        assert set(row["base_labels"]) <= set(row["labels"]) and 0 <= row["score"] <= 1


def test_contained_items_equal_brute_force(spark):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    items = {i: prose(RNG.choice([3, 5, 8, 20, 60])) for i in range(40)}
    held = {}
    for i in range(120):
        words = RNG.choice(list(items.values())).split()
        for _ in range(RNG.randint(0, 3)):
            words[RNG.randrange(len(words))] = "changed"
        held[i] = f"{prose(RNG.randint(0, 50))} {' '.join(words).upper()}, {prose(RNG.randint(0, 50))}"
    expected = {}
    for (doc, text), (item, wanted) in product(held.items(), items.items()):
        need = shingles(wanted)
        if need and len(need & shingles(text)) >= 0.8 * len(need):
            expected[doc, item] = len(need & shingles(text))
    tables = [spark.createDataFrame(list(rows.items()), f"{key} int, text string") for rows, key in ((held, "doc_id"), (items, "item_id"))]
    assert {(r["doc_id"], r["item_id"]): r["n_found"] for r in contamination.contaminated(*tables).collect()} == expected


def test_pipeline_keeps_clean_documents(spark, docs, scratch):
    clean = [(1000 + i, prose(80), "en", "s", 0) for i in range(30)]
    leak = prose(30)
    extra = [(2000, clean[0][1], "en", "s", 0), (2001, prose(60) + " " + leak, "en", "s", 0), (2002, "short", None, None, None)]
    spark.createDataFrame(clean + extra, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(
        f"{scratch}/documents.parquet"
    )
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {c[0] for c in clean}
    assert queries.find_benchmark_leaks(spark, scratch).select("doc_id", "item_id").collect() == [(2001, 1)]


def test_rows_without_an_own_id_are_removed_too(spark):
    one, two, three, leak = prose(80), prose(80), prose(80), prose(30)
    rows = [(None, one), (None, one), (5, one), (7, two), (7, two), (7, three), (None, leak), (None, leak), (7, f"{three} {leak}")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = Counter(map(tuple, simhash.keep_one(table).collect()))
    assert kept == Counter([(5, one), (7, two), (7, three), (None, leak), (7, f"{three} {leak}")])
    items = spark.createDataFrame([(1, leak)], "item_id int, text string")
    clean = Counter(map(tuple, contamination.drop_contaminated(table, items).collect()))
    assert clean == Counter(rows[:6])
