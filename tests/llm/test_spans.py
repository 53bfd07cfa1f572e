"""Span search against brute force, its growth, and callers' columns.

All personal data and secrets in these rows are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from lockstep.llm import pii, queries, secrets
from lockstep.llm.spans import apart_from, find_spans, labelled, masked

RNG = random.Random(3)
PARTS = [
    "ann@mail.example.com", "a.b@c", "x@y.z.", "10.2.3.40", "1.2.3", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999",
    "+12 34", "token=abcd1234", "Password: 'q/w+e=r.t-y'", 'api_key:"short"', "AKIA" + "Q7" * 9, "AKIA12", "0123456789abcdef" * 2, "deadbeef", "é", "\U0001f600",
    "word", "\n", " ", " ", "  ", "-", "9" * 20, "4222222222222", "secret  :  0000000000",
]


def odd_text(parts: int) -> str:
    return "".join(RNG.choice(PARTS) + RNG.choice(["", " ", " "]) for _ in range(parts))


@pytest.fixture(scope="module")
def rows(spark):
    texts = [None, "", *PARTS, *(odd_text(RNG.randint(2, 60)) for _ in range(150))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4).cache()


def luhn(number: str) -> bool:
    digits = [int(d) for d in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 8),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


@pytest.mark.parametrize(("find", "kinds", "column"), [(pii.personal_data, PERSONAL, "personal"), (secrets.find_secrets, SECRET, "secrets")])
def test_strict_spans_equal_brute_force(rows, find, kinds, column):
    for row in find(rows).collect():
        text = row["text"] or ""
        for kind, (pattern, accepted) in kinds.items():
            expected = [m.span() for m in re.finditer(pattern, text) if accepted(m)]
            assert [(s["start"], s["end"]) for s in row[column][kind]] == expected, (kind, text)


def test_candidates_apart_from_fixed_spans(spark):
    def spans(count):
        starts = sorted(RNG.sample(range(100), count))
        return [(s, s + RNG.randint(1, 9), "v", "", "") for s in starts]

    table = [(i, spans(RNG.randint(0, 9)), spans(RNG.randint(0, 9))) for i in range(200)]
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    found = spark.createDataFrame(table, f"id int, a {kind}, b {kind}").select("id", apart_from(F.col("a"), F.col("b")).alias("free")).collect()
    for (_, own, fixed), row in zip(table, sorted(found, key=lambda r: r["id"])):
        assert sorted((s["start"], s["end"]) for s in row["free"]) == sorted((s, e) for s, e, *_ in own if not any(s < f and o < e for o, f, *_ in fixed))


def test_masked_texts_equal_brute_force(spark):
    texts = [odd_text(200) for _ in range(20)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").withColumns(find_spans(F.col("text"), {"n": "[0-9]+", "w": "[a-z0-9]{3,}"}))
    for row in found.withColumn("masked", masked(F.col("text"), labelled({"n": F.col("n"), "w": F.col("w")}))).collect():
        done, out = 0, []
        for start, _, kind, end in sorted([(s["start"], r, k, s["end"]) for r, k in enumerate("nw") for s in row[k]]):
            out += [row["text"][done:start], f"<{kind}>"] if start >= done else []
            done = max(done, end)
        assert row["masked"] == "".join(out) + row["text"][done:]


def test_time_grows_with_the_text(spark):
    model = pii.train(pii.find(spark.createDataFrame([("call 555 010 9999",)], "text string")))

    def seconds(matches):
        text = " ".join(f"a{i}@mail.example.com 555 010 {i:04}" for i in range(matches))
        table = spark.createDataFrame([(text,)], "text string")
        begin = time.monotonic()
        found = pii.personal_data(table, model).select(masked(F.col("text"), labelled({k: F.col("personal")[k] for k in pii.KINDS})).alias("m"))
        assert found.select(F.length("m")).first()[0] < len(text)
        return time.monotonic() - begin

    seconds(2000)
    short, long = seconds(16_000), seconds(64_000)
    assert long < 8 * short + 2


def test_callers_columns_stay(spark):
    table = spark.createDataFrame([("mail a@b.example", 1, "x", "y", 2.5)], "text string, number int, email string, hex string, random double")
    for find, column in ((pii.personal_data, "personal"), (secrets.find_secrets, "secrets")):
        found = find(table)
        assert found.columns == [*table.columns, column] and found.drop(column).collect() == table.collect()
    assert [s["value"] for s in pii.personal_data(table, into="found").first()["found"]["email"]] == ["a@b.example"]


def test_queries_return_digests(spark, rows, scratch):
    rows.write.parquet(f"{scratch}/documents.parquet")
    for query, counts in ((queries.find_personal_data, ["n_email", "n_ip", "n_card", "n_phone"]), (queries.find_secret_strings, ["n_assign", "n_access", "n_hex"])):
        found = query(spark, scratch)
        assert found.columns == ["doc_id", *counts, "base_sha256", "spans"] and found.count() == rows.count()
