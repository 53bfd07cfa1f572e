"""The main text of web pages, found by a linear-chain conditional random field.

A page is a sequence of leaf blocks: stretches of text between the tags that start a new line. Each
block is the article's or not. The field scores a block by the elements that it lies in, the words in
their class names, and its text, and it scores each pair of neighbours, since articles are seldom
interrupted. Viterbi's algorithm picks the best labels for the page as a whole.

It is trained on pages whose authors marked up the article. Those all look alike, so each of them is
also laid out in other common ways: the blocks keep their labels and texts and get other elements and
class names around them. Training takes at most ``TRAINING_PAGES`` pages; every page is decoded.

Defined cases: a null or blank page has an empty text; elements that are never closed end with the
one around them; scripts, styles, form controls and comments in the markup are no text; without
marked-up pages the field still learns from made-up layouts, if there is any text; an empty table
gives an empty result.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 400
EPOCHS, RATE, DECAY = 12, 0.5, 1e-4
# Elements that begin and end a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead "
    "tr ul".split()
)
EMPTY = frozenset("hr".split())
# Elements whose contents are never text of the page.
UNREAD = frozenset(
    "button canvas datalist iframe math noscript object script select style svg template textarea title".split()
)
# Words in class names and ids that tell what a part of the page is for.
NAMES = frozenset(
    "ad ads advert advertisement article author banner body breadcrumb breadcrumbs comment comments consent content cookie cookies "
    "copyright disqus entry footer gdpr header hidden main masthead menu meta modal nav navbar navigation newsletter notice notices "
    "pagination popup post promo recommended related reply replies search share sharing sidebar social sponsor sponsored story "
    "subscribe tags text toolbar widget".split()
)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What the parts of a page are called where the article isn't marked up as such.
ARTICLE_PLACES = (
    ("article",), ("main",), ("main", "article"), ("div", ".content"), ("div", ".article", ".body"), ("div", ".post"), ("div", ".entry", ".content"),
    ("section", ".story"), ("div", ".main"), ("div", ".text"), ("div",), ("section",), (),
)
OTHER_PLACES = (
    ("nav",), ("header",), ("footer",), ("aside",), ("form",), ("div", ".ad"), ("div", ".advertisement"), ("div", ".ads"), ("div", ".sponsored"),
    ("div", ".cookie", ".notice"), ("div", ".cookies", ".consent"), ("div", ".gdpr"), ("div", ".notice"), ("div", ".sidebar"), ("div", ".menu"),
    ("div", ".navbar"), ("div", ".navigation"), ("div", ".footer"), ("div", ".header"), ("div", ".breadcrumb"), ("div", ".breadcrumbs"),
    ("div", ".related"), ("div", ".share"), ("div", ".social"), ("div", ".newsletter"), ("div", ".subscribe"), ("div", ".promo"), ("div", ".banner"),
    ("div", ".popup"), ("div", ".modal"), ("div", ".widget"), ("div", ".copyright"), ("div", ".pagination"), ("div", ".search"), ("div", ".tags"),
    ("div", ".hidden"), ("div", ".toolbar"), ("div", ".recommended"), ("div", ".masthead"), ("div", ".advert"),
)
COMMENT_PLACES = (
    ("section", ".comments"), ("div", ".comments"), ("div", ".comment"), ("ol", ".comment", ".comments"), ("div", ".replies"), ("div", ".reply"),
    ("div", ".disqus"), ("article", ".comment"), ("section", ".comments", "article", ".comment"),
)


@dataclass
class Block:
    """A stretch of text, the features of the elements around it, and how much of it is links."""

    text: str
    around: frozenset[str]
    linked: float


@dataclass
class _Open:
    tag: str
    around: frozenset[str] = field(default_factory=frozenset)


class Blocks(HTMLParser):
    """Splits a page into its leaf blocks. Takes time in proportion to the page, also if tags are never closed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.stack, self.open = [_Open("")], defaultdict(int)
        self.unread, self.depth = "", 0
        self.parts: list[str] = []
        self.links, self.in_link = 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unread:
            self.depth += tag == self.unread
        elif tag in UNREAD:
            self.unread, self.depth = tag, 1
        elif tag == "body" and self.open["body"]:
            return
        elif tag in BLOCKS:
            self.end_block()
            if self.open["p"]:
                self.close_element("p")
            if tag not in EMPTY:
                words = {w.lower() for name, value in attrs if name in ("class", "id", "role") for w in WORD.findall(value or "")}
                words |= {"hidden"} & {name for name, _ in attrs}
                around = self.stack[-1].around
                new = {tag, *("." + w for w in words & NAMES)} - around
                self.stack.append(_Open(tag, around | new if new else around))
                self.open[tag] += 1
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = True

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash doesn't close an element in HTML, except in drawings and formulas.
        if not (tag in UNREAD and tag in ("svg", "math")):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unread:
            self.depth -= tag == self.unread
            if not self.depth:
                self.unread = ""
        elif tag in BLOCKS:
            self.end_block()
            if self.open[tag]:
                self.close_element(tag)
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data: str) -> None:
        if not self.unread:
            self.parts.append(data)
            if self.in_link:
                self.links += len(data)

    def close_element(self, tag: str) -> None:
        while True:
            ended = self.stack.pop().tag
            self.open[ended] -= 1
            if ended == tag:
                return

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append(Block(text, self.stack[-1].around, min(1.0, self.links / len(text))))
        self.parts, self.links, self.in_link = [], 0, False


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page, in page order."""
    parser = Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


def features(block: Block) -> list[str]:
    """What the field knows of a block: its surroundings and the look of its text."""
    words = block.text.count(" ") + 1
    look = [f"words {min(words.bit_length(), 6)}", f"links {round(2 * block.linked)}", f"ends {block.text[-1] in '.!?:\"”»…'}"]
    if any(mark in block.text for mark in ("©", "|", "·")):
        look.append("marks")
    return ["any", *look, *block.around]


@dataclass(frozen=True)
class PageField:
    """Weights of the features for the article, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    pairs: tuple[float, float, float, float]

    def score(self, block: list[str]) -> float:
        return sum(self.weights.get(f, 0.0) for f in block)

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels (Viterbi); on a tie a block is not the article's."""
        best, back = (0.0, 0.0), []
        for i, block in enumerate(blocks):
            score = self.score(features(block))
            if i:
                oo, oa, ao, aa = self.pairs
                back.append((best[1] + ao > best[0] + oo, best[1] + aa > best[0] + oa))
                best = max(best[0] + oo, best[1] + ao), max(best[0] + oa, best[1] + aa) + score
            else:
                best = 0.0, score
        labels = [best[1] > best[0]] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _add(a: float, b: float) -> float:
    """Logarithm of the sum of two numbers given by their logarithms."""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def fit(pages: list[tuple[list[list[str]], list[bool]]]) -> PageField:
    """Maximise the likelihood of the labels, page by page, with a step size per weight."""
    weights: dict[str, float] = defaultdict(float)
    seen: dict[str, float] = defaultdict(lambda: 1e-6)
    names = ("0 0", "0 1", "1 0", "1 1")
    order = random.Random(0)
    for _ in range(EPOCHS):
        order.shuffle(pages)
        for blocks, labels in pages:
            pair = [[weights["0 0"], weights["0 1"]], [weights["1 0"], weights["1 1"]]]
            scores = [(0.0, sum(weights[f] for f in block)) for block in blocks]
            ahead = [scores[0]]
            for own in scores[1:]:
                last = ahead[-1]
                ahead.append(tuple(_add(last[0] + pair[0][y], last[1] + pair[1][y]) + own[y] for y in (0, 1)))
            behind = [(0.0, 0.0)]
            for own in reversed(scores[1:]):
                last = behind[-1]
                behind.append(tuple(_add(pair[x][0] + own[0] + last[0], pair[x][1] + own[1] + last[1]) for x in (0, 1)))
            behind.reverse()
            total = _add(*ahead[-1])
            change: dict[str, float] = defaultdict(float)
            for i, (block, label) in enumerate(zip(blocks, labels)):
                miss = label - math.exp(ahead[i][1] + behind[i][1] - total)
                for f in block:
                    change[f] += miss
                if i:
                    change[names[2 * labels[i - 1] + label]] += 1
                    for x in (0, 1):
                        for y in (0, 1):
                            change[names[2 * x + y]] -= math.exp(ahead[i - 1][x] + pair[x][y] + scores[i][y] + behind[i][y] - total)
            for f, step in change.items():
                step -= DECAY * weights[f]
                seen[f] += step * step
                weights[f] += RATE * step / math.sqrt(seen[f])
    return PageField({f: w for f, w in weights.items() if f not in names}, tuple(weights[n] for n in names))


def labelled(blocks: list[Block]) -> list[bool] | None:
    """The labels of a page whose author marked up one stretch as the article, else nothing."""
    inside = ["article" in b.around for b in blocks]
    stretches = sum(now and not before for now, before in zip(inside, [False, *inside]))
    return [i and not b.around & {"nav", "aside", "form", "footer", ".comments", ".comment"} for i, b in zip(inside, blocks)] if stretches == 1 else None


def laid_out(blocks: list[Block], labels: list[bool], chance: random.Random) -> tuple[list[Block], list[bool]]:
    """The same page in another layout, with some readers' comments made up of its own sentences."""
    article, own = frozenset(chance.choice(ARTICLE_PLACES)), {"p", "h1", "h2", "h3", "li", "ul", "ol", "blockquote"}
    page, truth, place = [], [], frozenset()
    for i, (block, label) in enumerate(zip(blocks, labels)):
        if not label and (not i or labels[i - 1] or chance.random() < 0.2):
            place = frozenset(chance.choice(OTHER_PLACES))
            place |= article if i and labels[i - 1] and chance.random() < 0.5 else frozenset()
        page.append(Block(block.text, (block.around & own) | (article if label else place) | {"body", "html"}, block.linked))
        truth.append(label)
        if label and chance.random() < 0.1:  # A notice, a form or an advertisement inside the article.
            page.append(Block(chance.choice(blocks).text, article | set(chance.choice(OTHER_PLACES)) | {"body", "html"}, chance.random()))
            truth.append(False)
    place = frozenset(chance.choice(COMMENT_PLACES)) | (article if chance.random() < 0.3 else frozenset())
    comments = [Block(b.text, place | {"p", "body", "html"}, 0.0) for b, label in zip(blocks, labels) if label and chance.random() < 0.5]
    return page + comments, truth + [False] * len(comments)


def learn(pages: list[str | None], layouts: int = 3) -> PageField:
    """Fit the field to those pages that mark up their article, and to other layouts of them."""
    chance, rows = random.Random(0), []
    for html in pages:
        blocks = read_blocks(html)
        labels = labelled(blocks)
        if labels:
            versions = [(blocks, labels), *(laid_out(blocks, labels, chance) for _ in range(layouts))]
            rows += [([features(b) for b in page], truth) for page, truth in versions]
    return fit(rows)


def train(pages: DataFrame, rows: int = TRAINING_PAGES) -> PageField:
    """Fit the field to at most ``rows`` of the pages, those whose texts have the smallest hashes."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        model = learn(part.sort_values("html")["html"].tolist())
        return pd.DataFrame([*model.weights.items(), *zip("0123", model.pairs)], columns=["feature", "weight"])

    chosen = pages.where(F.contains("html", F.lit("<article"))).select("html").orderBy(F.xxhash64("html")).limit(rows)
    found = chosen.groupBy(F.lit(0).alias("all")).applyInPandas(run, "feature string, weight double").collect()
    weights = {r["feature"]: r["weight"] for r in found}
    pairs = tuple(weights.pop(str(i), 0.0) for i in range(4))
    return PageField(weights, pairs)


def main_text(html: str | None, model: PageField) -> str:
    """The article of one page: its blocks in page order, one per line."""
    blocks = read_blocks(html)
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract(pages: DataFrame, model: PageField | None = None) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Without a field one is trained on these pages first.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), shared.value) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return rows.mapInArrow(run, f"{kinds}, text string")
