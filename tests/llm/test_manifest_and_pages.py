"""The manifest and the filter audit against brute force, and main texts of made-up pages."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lockstep.llm import interactions, merkle, pages

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghijklmnoprstu") for _ in range(RNG.randint(2, 9))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(words))


def combined(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree, and the siblings of each leaf from the bottom up."""
    proofs, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for leaf, place in enumerate(places):
            proofs[leaf] += digests[place ^ 1 : (place ^ 1) + 1]
            places[leaf] = place // 2
        digests = [combined(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], proofs


def leaves_of(spark, rows: int, kinds: tuple):
    lang = F.get(F.array(*map(F.lit, kinds)), (F.pmod(F.xxhash64("id"), F.lit(len(kinds) + 3)) % len(kinds)).cast("int"))
    table = spark.range(rows).select(F.col("id").alias("doc_id"), lang.alias("lang"), F.lit("taken").alias("proof"))
    return table.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.lit("Ä"))).repartition(3)


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_brute_force(spark, levels):
    leaves = leaves_of(spark, 150, (None, "", "en", "de")).union(spark.createDataFrame([(7000, "solo", "", "0" * 64)], "a long, b string, c string, d string"))
    groups = defaultdict(list)
    for row in sorted(leaves.collect(), key=lambda r: r["doc_id"]):
        groups[row["lang"]].append(row)
    names = sorted(groups, key=lambda n: (n is not None, n))
    subroots = {n: tree([r["leaf"] for r in groups[n]]) for n in names}
    root, above = tree([subroots[n][0] for n in names])
    expected = {}
    for name, rest in zip(names, above):
        for row, proof in zip(groups[name], subroots[name][1]):
            expected[row["doc_id"]] = (row["leaf"], subroots[name][0], root, "".join(proof + rest), root)
    found = merkle.manifest(leaves, levels=levels).select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")), merkle.folded_root(F.col("leaf"), F.col("proof")))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_leaf_digests_tell_values_apart(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("ab", None), ("ab", "-"), ("é", "")], "a string, b string")
    found = [r[0] for r in rows.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [combined(t) for t in ("1:a2:bc", "2:ab1:c", "2:ab-", "2:ab1:-", "2:é0:")]


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = leaves_of(spark, 5, ("en",))
    twice = merkle.manifest(rows.union(rows))
    assert twice.count() == 10 and twice.where(merkle.folded_root(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert merkle.manifest(rows.limit(0)).isEmpty()


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    found = merkle.manifest(leaves_of(spark, 20, ("en", "de"))).withColumn("forged", F.sha2("leaf", 256))
    assert found.where(merkle.folded_root(F.col("forged"), F.col("proof")) == F.col("root")).isEmpty()


def test_intervals_cover_each_order_once():
    orders = list(permutations("ABCDE"))
    covered = defaultdict(list)
    for mask, step, begin, end in interactions.removal_intervals():
        for rank in range(begin, end):
            covered[mask, rank].append(step)
    for (mask, rank), steps in covered.items():
        assert steps == [next(s for s, f in enumerate(orders[rank], 1) if mask >> "ABCDE".index(f) & 1)]
    assert len(covered) == 31 * 120


def test_filter_orders_equal_brute_force(spark):
    copied, few = prose(300), "one two two " * 90
    made = [prose(250), copied, prose(20), few, prose(220) + " # $", prose(210).upper(), "", None, copied, few, copied + "\n", "A" * 4000, copied]
    rows = [(i * 3, text, ("en", None, "de")[i % 3], "taken") for i, text in enumerate(made * 2)] + [(3, copied, None, ""), (None, copied, "en", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, part string").repartition(3)
    labels = [(3, 1, 0), (3, 1, 0), (6, 0, 1), (24, 1, 1), (27, None, 1), (900, 1, 1)]
    marks = {d: (q == 1, t == 1) for d, q, t in labels}
    judged = []
    for doc, text, lang, _ in rows:
        text = text or ""
        words = text.split()
        failed = "A" * (len(words) < 200) + "B" * (100 * len(set(words)) < 50 * len(words))
        failed += "C" * (100 * sum(c.isupper() for c in text) > 3 * len(text)) + "D" * bool(set(text) & set("#$%&*|"))
        failed += "E" * (doc is not None and any(d is not None and d < doc and (t or "") == text for d, t, *_ in rows))
        judged.append((lang or "", failed, *marks.get(doc, (False, False))))
    expected, shapley = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [j for j in judged if j[0] == part]
            for step, f in enumerate(order, 1):
                out, every = [j for j in left if f in j[1]], [j for j in judged if j[0] == part and f in j[1]]
                left = [j for j in left if f not in j[1]]
                shapley[part, f] += len(out)
                expected[part, order, step] = (len(left), len(out), len(every) - len(out), sum(j[1] == f for j in every), sum(j[2] for j in out), sum(j[3] for j in out))
    expected = {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    masks = interactions.mask_counts(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert {tuple(r[:3]): tuple(r[3:]) for r in interactions.order_effects(masks).collect()} == expected
    nothing = interactions.mask_counts(docs.limit(0), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert interactions.order_effects(nothing).isEmpty()


def training_page(i: int) -> str:
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in RNG.sample(WORDS, 6))
    body = "".join(f"<p>{prose(RNG.randint(1, 60)).capitalize()}.</p>" for _ in range(RNG.randint(0, 8)))
    return f'<html><body><nav><ul>{menu}</ul></nav><div class="ad">{prose(7)}.</div><article><h1>{prose(5)}</h1><p><b>{prose(9)}.<br>{body}</article><footer>&copy; {prose(8)}.</footer>'


@pytest.fixture(scope="module")
def model():
    return pages.learn([training_page(i) for i in range(150)])


def test_blocks_of_odd_markup():
    page = (
        "<!DOCTYPE html><head><title>no</title><style>p{}</style><script>var t='<p>no</p>';</script><body><!-- no --><div class='adBox'>A&amp;B &lt;x&gt;"
        "<p>one <b>two<br>three\n\n four<p>&nbsp;five&eacute;</div></span>six <select><option>no</select><a href=x>seven</a><noscript><p>no</p></noscript><p>x < y &am"
    )
    found = pages.read_blocks(page)
    assert [b.text for b in found] == ["A&B <x>", "one two three four", "fiveé", "six seven", "x < y &am"]
    assert ".ad" in found[1].around and "p" in found[2].around and found[3].around == {"body"}
    assert [pages.read_blocks(t) for t in (None, "", " \n", "<div><p></p>")] == [[]] * 4


def test_held_out_articles_are_found(model):
    for i in range(60):
        page = training_page(i)
        article = [b.text for b in pages.read_blocks(page[page.index("<article>") : page.index("</article>")])]
        assert pages.main_text(page, model) == "\n".join(article)


def test_articles_in_other_markup_are_found(model):
    text = [prose(40).capitalize() + "." for _ in range(5)]
    comment, paragraphs = prose(35).capitalize() + ".", "".join(f"<p>{t}</p>" for t in text)
    others = f"<form><p>{prose(4)}</p></form><div class='cookie-notice'>{prose(12)}.</div>"
    for begin, end in (("<main>", "</main>"), ("<div id='content'>", "</div>"), ("<div class='post-body'>", "</div>")):
        page = f"<header>{prose(4)}</header>{others}{begin}{paragraphs}{end}<section id='comments'><p>{comment}</p></section><aside>{prose(30)}.</aside>"
        assert pages.main_text(page, model) == "\n".join(text)


def test_pages_with_unclosed_elements_take_linear_time(model):
    deep = "<div class='a b c'><b><i>" * 60_000 + "x"
    assert pages.read_blocks(deep)[-1].text == "x"
    assert len(pages.read_blocks("<p>a</div></section>" * 60_000)) == 60_000


def test_extraction_of_a_table(spark):
    rows = [(i, None, training_page(i), "taken") for i in range(60)] + [(60, "u", None, ""), (60, "u", None, ""), (61, "u", "", "")]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string").repartition(3)
    found = pages.extract(table)
    assert found.columns == ["page_id", "url", "text"] and found.count() == 63
    assert {r["text"] for r in found.where("page_id >= 60").collect()} == {""}
    assert found.where("text = ''").count() == 3 and pages.extract(table.limit(0)).isEmpty()
