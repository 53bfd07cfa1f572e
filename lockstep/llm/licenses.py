"""Licence notices in texts: phrases and identifier tags, and the terms they add up to.

An Aho-Corasick automaton finds all phrases in one pass over the words of a text. Where it meets
the identifier tag of the SPDX standard, the expression after the tag is read from the original
text and evaluated with a shunting-yard parser: ``OR`` lets the reader choose the freest terms,
``AND`` binds to the strictest, and ``WITH`` adds an exception that relaxes a licence.

Words are lower-cased runs of letters and digits; all characters beyond ASCII count as letters.
Defined cases: a null text counts as empty; an expression that cannot be parsed still names its
licences; repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Phrases that always count, with their labels.
BASE = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Further notices and the licence families they stand for.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "reserved",
}
NONCOMMERCIAL = {"cc by nc": "cc-by-nc", "noncommercial": "noncommercial"}
TAG = "spdx license identifier"
# How freely a text may be reused under each family, from 0 (not at all) to 1 (no conditions).
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache": 0.9, "cc-by": 0.8, "mpl": 0.6, "epl": 0.6,
    "lgpl": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "noncommercial": 0.1, "reserved": 0.0,
}
UNKNOWN = 0.4
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
TOKENS = re.compile(r"[()]|[A-Za-z0-9.+-]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``Apache-2.0`` or ``GPL-3.0-or-later``."""
    name = identifier.lower()
    return next((f for f in sorted(FREEDOM, key=len, reverse=True) if name == f or name.startswith(f + "-")), name)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """Freedom of a licence expression and the families it names."""
    values: list[float] = []
    waiting: list[str] = []
    families: set[str] = set()

    def apply() -> None:
        operator = waiting.pop()
        if operator in PRECEDENCE and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": min(1.0, left + 0.1)}[operator])

    operand = False
    for token in TOKENS.findall(expression):
        word = token.lower()
        if word in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[word]:
                apply()
            waiting.append(word)
            operand = False
        elif word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if waiting:
                waiting.pop()
        elif operand:
            break
        else:
            operand = True
            if not (waiting and waiting[-1] == "with"):
                families.add(family(token))
            values.append(FREEDOM.get(family(token), UNKNOWN))
    while waiting:
        apply()
    return (min(values) if values else UNKNOWN), families


def automaton() -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase in {**BASE, **NOTICES, **NONCOMMERCIAL, TAG: ""}:
        machine.add_word(f" {phrase} ", phrase)
    machine.make_automaton()
    return machine


def scan(text: str | None, machine: ahocorasick.Automaton) -> dict:
    """Word count, places of the base phrases, labels, and the freest terms that all notices allow."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    words = raw.split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, terms, tagged = [], set(), set(), [], False
    word = at = 0
    for start, phrase in sorted((end + 1 - len(phrase) - 2, phrase) for end, phrase in machine.iter(plain)):
        word, at = word + plain.count(" ", at, start), start
        if phrase in BASE:
            starts.append(word)
            base.add(BASE[phrase])
        elif phrase == TAG:
            tagged = True
        else:
            labels.add({**NOTICES, **NONCOMMERCIAL}[phrase])
    for expression in EXPRESSION.findall(text) if tagged else ():
        freedom, named = evaluate(expression)
        terms.append(freedom)
        labels |= named
    labels |= base
    terms += [FREEDOM.get(label, UNKNOWN) for label in labels] if not terms else []
    return {
        "n_words": len(words),
        "starts": starts,
        "base_labels": sorted(base),
        "labels": sorted(labels),
        "score": min(terms, default=0.0),
    }


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, starts, base_labels, labels, score`` per row; starts count words from 0."""
    fields = [("n_words", pa.int64()), ("starts", pa.list_(pa.int64())), ("base_labels", pa.list_(pa.string()))]
    fields += [("labels", pa.list_(pa.string())), ("score", pa.float64())]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = automaton()
        for batch in batches:
            rows = [scan(t.as_py(), machine) for t in batch.column(1)]
            columns = [pa.array([r[name] for r in rows], kind) for name, kind in fields]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *(name for name, _ in fields)])

    rows = docs.select(docs[key].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        compute,
        f"doc_id {kind}, n_words bigint, starts array<bigint>, base_labels array<string>, labels array<string>, score double",
    )
