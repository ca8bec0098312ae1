"""Extract the main text of web pages.

A page becomes a flat list of text blocks.  Each block is described by its
word count and link density, those of its neighbours, and the kind of
container it stands in; a decision tree trained on a few labelled pages tells
main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleweed.llm import decision_tree

SCHEMA = "page_id long, url string, text string, n_chars long"

# The rest of a tag after its name; a quoted value may hold ">".
REST = r"""(?>=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""
# Comments, elements whose content is no text of the page, and tags; the last
# of each may be cut off by the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|head|select|button|textarea|object)\b"
    rf"{REST}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)({REST})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

# Elements within a line; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold blocks and must be closed.
CONTAINERS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figure footer form header "
    "main menu nav ol section table ul".split())
MAIN = frozenset(["article", "main"])
# Containers without main text, and words in class, id or role that say the same.
ASIDE = frozenset("aside dialog footer form menu nav".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disclaimer disqus feedback footer form "
    "header masthead menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup privacy promo promoted related reply replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe tags toolbar widget".split())


@dataclass
class Block:
    """A run of text between block tags; ``place`` is 1 in an article or main
    element, -1 in a container without main text, else 0."""

    text: str
    words: int
    link_words: int
    place: int
    list_item: bool


def place_of(name: str, attributes: str, outer: int) -> int:
    """Where the content of an element stands, given where the element does."""
    if outer < 0:
        return -1
    if name in ASIDE or name == "header" and outer == 0:
        return -1
    if name not in MAIN:
        for _, value in ATTRIBUTE.findall(attributes):
            if ASIDE_WORDS.intersection(re.split(r"[^a-z]+", value.lower())):
                return -1
    return 1 if name in MAIN else outer


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = []
    own = place = 0
    item = False
    links = 0
    parts: list[tuple[str, bool]] = []

    def close() -> None:
        text = " ".join("".join(t for t, _ in parts).split())
        if text:
            linked = sum(len(t.split()) for t, link in parts if link)
            found.append(Block(text, len(text.split()), linked, own, item))
        parts.clear()

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            parts.append((html.unescape(page[at:m.start()]), links > 0))
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            if m[1]:
                close()
            continue
        closing = m[2] == "/"
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        close()
        links = 0
        if name in CONTAINERS:
            if not closing:
                place = place_of(name, m[4], place)
                stack.append((name, place))
            elif any(name == n for n, _ in stack):
                while stack.pop()[0] != name:
                    pass
                place = stack[-1][1] if stack else 0
        own = place if closing else place_of(name, m[4], place)
        item = name == "li" and not closing
    parts.append((html.unescape(page[at:]), links > 0))
    close()
    return found


def features(found: list[Block]) -> list[tuple[float, ...]]:
    """Each block's place, word count and link density, and its neighbours'.

    Where a page has an article, what stands outside it counts as aside.
    """
    shape = [(float(b.words), b.link_words / b.words) for b in found]
    shape = [(0.0, 0.0), *shape, (0.0, 0.0)]
    in_page = any(b.place > 0 for b in found)
    return [(b.place or -in_page, *shape[i + 1], *shape[i], *shape[i + 2], b.list_item)
            for i, b in enumerate(found)]


# Labelled pages, made up for training: one line per block, "+" marks main text.
# w<n> stands for n words, and l<n> for n words within links.
LABELLED = (
    # An article element: all of its own blocks count, however short.
    "nav:- l1|- l1|- l2;div ad:- w9;article:+ w6|+ w80|+ w1|+ w2|+ w35|+ l3|+ w4 l8|+ w120;footer:- w7",
    "div:- w3|- l4;article:+ w5|+ w1|+ w3|+ l2;aside:- w40|- w90;div:- w12|- w60",
    "header:- w8|- l3;main:+ w9|+ w50|+ w2|+ l5;form:- w5;div comments:- w30|- w75;footer:- l6|- w20",
    "div:- w70|- w2;article:+ w300|+ w1|+ w12;div cookie:- w45;div:- l1|- w1",
    # Pages without one: long blocks with few links, and short ones among them.
    "div:- l1|- l2|- l1|- w2;div:+ w60|+ w45|+ w90|+ w7|+ w38;div:- l4|- l3|- w3",
    "nav:- l2|- l3;div:+ w25|+ w40 l2|+ w33;div sidebar:- w50|- l7;div:- w4 l3|- l2|- w5",
    "div:- l3|- w1 l5;div:+ w110|+ w18|+ w64 l3|+ w22;div comments:- w42|- w28;div:- l2|- l2|- w4",
    "div:- w2|- l1;div:+ w30|+ w5|+ w48|+ w21;footer:- w16|- w30;div:- w3|- l5",
    "div:- l1;div:+ w42|+ w39;footer:- w1",
    "div:- w3;div:+ w20;div:- l2",
    "div:+ w70|+ w28|+ w150|+ w33",
    "div:- l2|- l3|- l2;div:+ w55|+ w61|+ w24|+ w80|+ w36;div:- w2",
    "div:- l12|- l25|- l30;div:+ w90|+ w44|+ w27;div:- l14|- l22",
)


def labelled_table(pages: tuple[str, ...] = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the blocks of labelled pages."""
    rows, labels = [], []
    for page in pages:
        markup = []
        for part in page.split(";"):
            head, content = part.split(":")
            name, _, kind = head.partition(" ")
            markup.append(f'<{name} class="{kind}">')
            for block in content.split("|"):
                label, *pieces = block.split()
                labels.append(label == "+")
                markup.append("<p>")
                for piece in pieces:
                    text = "word " * int(piece[1:])
                    markup.append(f"<a>{text}</a>" if piece[0] == "l" else text)
            markup.append(f"</{name}>")
        rows += features(blocks("".join(markup)))
    return np.array(rows, float), np.array(labels)


def main_text(page: str, tree: decision_tree.Node) -> str:
    """The page's main text, its blocks joined by one space."""
    found = blocks(page)
    return " ".join(b.text for b, row in zip(found, features(found))
                    if decision_tree.predict(tree, row))


def extract(pages: DataFrame) -> DataFrame:
    """The main text of each whole page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns play no part.
    Returns one row per row of ``pages``: ``page_id``, ``url``, ``text`` (empty
    where there is none, as for null or empty html) and ``n_chars``, its code
    points.  Null ids and addresses stay null; repeated rows give a row each.
    """
    tree = decision_tree.fit(*labelled_table())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py() or "", tree) for p in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        F.col("html").cast("string"))
    return rows.mapInArrow(run, SCHEMA)
