"""Main text of web pages, by two passes of rules over text blocks.

A page is cut into blocks at its block-level tags.  Blocks in navigation, footers, forms,
adverts, comments and the like are left out by their markup.  The first pass then decides the
clear cases by length, link density and share of stop words; the second gives each open block
the class of the nearest decided one.  Inside an ``article`` or ``main`` element a block is
only dropped for its links, as unusual prose there is still the page's own text.  Markup never
hides an element that holds the page's main element or, without one, its longest article.  Pages in
languages without stop words here are judged by length and links alone.

A null or empty page gives an empty text.  Unclosed and misplaced tags are tolerated.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they
this to was we were which will with you
als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war
wie wir zu zum zur
au aux avec ce ces dans du elle en est et il je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son
sur un une vous
al como con de del el esta este ha las lo los más no o para pero por porque se sin su sus también una y ya
""".split())

_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr
ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_LEFT_OUT = frozenset("aside button dialog footer form head menu nav select".split())
#: Whole names in class, id or role that mark a part of the page as not its main text.
_LEFT_OUT_NAMES = frozenset("""ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related respond share
sidebar signup social sponsor sponsored subscribe""".split())
_TOP_NAMES = frozenset("header masthead".split())
_OWN = frozenset(("article", "main"))

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|svg|iframe|textarea|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+)>"
    r"|</?[a-z][^<>]*>?|<[!?][^<>]*>", re.DOTALL | re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class Block:
    """Text between two block-level tags; own: the number of the article or main element it lies in, or 0."""

    text: str
    linked: int
    own: int


@dataclass
class Rules:
    """Thresholds of the first pass: characters, and shares of linked characters and of stop words."""

    short: int = 70
    long: int = 200
    links: float = 0.5
    few_stop_words: float = 0.15
    many_stop_words: float = 0.3


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, without those that its markup marks as left out."""
    found: list[Block] = []
    open_tags: list[tuple[str, int, int, int]] = []  # name, innermost hidden element, article, where it starts
    pieces: list[tuple[str, int, int]] = []  # text, in a link, innermost hidden element
    waiting: list[tuple[list[tuple[str, int, int]], int]] = []
    around = [0]  # for each hidden element the next one around it
    best = (False, 0, 0)  # whether it is a main element, its length, innermost hidden element
    in_link, own, articles, at, left_out = 0, 0, 0, 0, 0

    def end_block() -> None:
        nonlocal pieces
        if pieces:
            waiting.append((pieces, own))
        pieces = []

    def add(raw: str) -> None:
        if raw:
            pieces.append((raw, in_link, left_out))

    def closed(tag: tuple[str, int, int, int], end: int) -> None:
        nonlocal best
        if tag[0] in _OWN:
            best = max(best, (tag[0] == "main", end - tag[3], tag[1]))

    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not (tag := (m["tag"] or "").lower()):
            continue
        if tag in ("br", "td", "th"):
            pieces.append((" ", 0, left_out))
        elif tag == "a":
            in_link = 0 if m["close"] else 1
        if tag in _BLOCKS:
            end_block()
            if open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
        elif tag not in ("button", "select"):
            continue
        if m["close"]:
            if any(x[0] == tag for x in open_tags):
                while True:
                    closed(last := open_tags.pop(), m.start())
                    if last[0] == tag:
                        break
        elif tag not in _VOID:
            names = {w for value in _NAMED.findall(m["attrs"]) for w in value.strip("\"'").lower().split()}
            inside = open_tags[-1][2] if open_tags else 0
            if tag in _OWN:
                articles += 1
                inside = articles
            hidden = tag in _LEFT_OUT or tag == "header" and not inside \
                or tag not in ("html", "body", "main") and bool(names & _LEFT_OUT_NAMES or not inside and names & _TOP_NAMES)
            if tag == "body":
                open_tags.clear()
            hider = open_tags[-1][1] if open_tags else 0
            if hidden:
                around.append(hider)
                hider = len(around) - 1
            open_tags.append((tag, hider, inside, m.end()))
        left_out, own = open_tags[-1][1:3] if open_tags else (0, 0)
    add(page[at:])
    end_block()
    for tag in open_tags:
        closed(tag, len(page))
    shown, holder = {0}, best[2]
    while holder:
        shown.add(holder)
        holder = around[holder]
    for parts, article in waiting:
        seen = [(html.unescape(raw), link) for raw, link, hider in parts if hider in shown]
        if text := " ".join("".join(x for x, _ in seen).split()):
            found.append(Block(text, sum(len(x.strip()) for x, link in seen if link), article))
    return found


def stop_word_share(text: str) -> float:
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def decided(block: Block, rules: Rules, listed: bool = True) -> bool | None:
    """First pass: True for main text, False for other text, None where the rules leave it open.

    listed: whether the page's language has stop words here.
    """
    size = len(block.text)
    if block.linked > rules.links * size:
        return False
    if size < rules.short:
        return None
    if not listed:
        return True if size >= rules.long else None
    share = stop_word_share(block.text)
    if share >= rules.many_stop_words and size >= rules.long or block.own and share >= rules.few_stop_words:
        return True
    return False if share < rules.few_stop_words and not block.own else None


def main_text(page: str, rules: Rules | None = None) -> str:
    """The main text's blocks in page order, one on each line."""
    parts, rules = blocks(page), rules or Rules()
    prose = [b.text for b in parts if len(b.text) >= rules.short and b.linked <= rules.links * len(b.text)]
    listed = stop_word_share(" ".join(prose)) >= rules.few_stop_words
    first = [decided(b, rules, listed) for b in parts]
    if not listed and True not in first:  # only short paragraphs
        first = [True if f is None and len(b.text) >= rules.short else f for f, b in zip(first, parts, strict=True)]
    linked = [False, *(b.linked > rules.links * len(b.text) for b in parts), False]
    for i, block in enumerate(parts):  # a title or list item of an article may be a link; several in a row are a menu
        if block.own and linked[i + 1] and not linked[i] and not linked[i + 2]:
            first[i] = None
    kept, n = [], len(parts)
    before: list[int | None] = [None] * n
    after: list[int | None] = [None] * n
    for order, near in ((range(n), before), (range(n - 1, -1, -1), after)):
        last = None
        for i in order:
            if last is not None and parts[last].own != parts[i].own:
                last = None
            near[i] = last
            last = i if first[i] is not None else last
    for i, block in enumerate(parts):
        verdict = first[i]
        if verdict is None:
            near = sorted((abs(i - j), not first[j]) for j in (before[i], after[i]) if j is not None)
            verdict = not near[0][1] if near else bool(block.own) or len(block.text) >= rules.short
            if block.own and any(first[j] for j in (before[i], after[i]) if j is not None):
                verdict = True
        if verdict:
            kept.append(block.text)
    return "\n".join(kept)


def extract(pages: DataFrame, page: str = "html", text: str = "text") -> DataFrame:
    """Replace the column with the page source by one with its main text; other columns stay."""
    kept = [c for c in pages.columns if c not in (page, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [main_text(x.as_py() or "") for x in part.column(page)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())],
                                                 [*kept, text])

    return pages.mapInArrow(run, T.StructType([*(pages.schema[c] for c in kept), T.StructField(text, T.StringType())]))
