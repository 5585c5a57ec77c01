"""The main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text becomes a line; links, forms and
parts named as page furniture count as empty. Where the text length in a window
of lines surges, content begins; where it dives to nothing, content ends. Tags
are further evidence: with a surge inside an article element, only its lines
count, and headings and short paragraphs at the edge of a surge belong to it.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_batches

WINDOW = 3
#: Characters in a window of lines that make a surge, unless the whole page has less.
SURGE = 80

_TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)(?:((?:[^>"']++|"[^"]*"|'[^']*')*+)(?:>|$)|[^>]*(?:>|$))""", re.S)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Words in class names, ids and roles of parts that are not the page's own text.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu modal nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that stand beside these in names without adding a meaning of their own.
NEUTRAL_NAMES = frozenset(
    "area article bar block body bottom box buttons col column container content desktop fixed form global group inline inner item items left link links list main mobile outer page panel placeholder post posts primary right row secondary section site slot stories sticky text title top unit wrap wrapper".split()
)
RAW = frozenset("script style noscript template textarea title iframe svg object".split())
FURNITURE = frozenset("nav header footer aside form button select dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag is often left out; they hold blocks apart and are only tracked if they are furniture.
OPEN = frozenset("p li dt dd tr td th thead tbody tfoot option h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text, unlike the items and boxes that menus are made of.
PROSE = HEADINGS | {"p", "blockquote", "pre"}
#: How sure it is that a short line before a surge belongs to it: running text may, headings and sentences do.
MAYBE, SURELY = 1, 2
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its tag, class, id or role. A header inside an article belongs to it."""
    own = {"header"} if in_article else set()
    if name in FURNITURE - own:
        return True
    if name in ("html", "body", "main"):
        return False
    tokens = " ".join(next(filter(None, m.groups()), "") for m in _NAME.finditer(attributes)).lower().split()
    for parts in (set(re.split(r"[-_]+|\d+", t)) - {""} for t in tokens):
        found = parts & (FURNITURE_NAMES - own)
        if found and parts <= FURNITURE_NAMES | NEUTRAL_NAMES:
            return True
    return False


def _closes(opened: str, name: str) -> bool:
    """Whether the start of a block element ends an open element without an end tag."""
    return opened in PROSE and opened in OPEN or opened in OPEN and name in OPEN and name not in PROSE


def text_blocks(page: str) -> list[tuple[str, int, bool, bool, int]]:
    """The page's blocks in order: text, characters outside links, whether it is in an article and furniture, and how surely it is running text."""
    blocks: list[tuple[str, int, bool, bool, int]] = []
    buffer: list[str] = []
    stack: list[tuple[str, bool]] = []
    hidden = article = linked = at = 0
    link, block = False, ""

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if text:
            sentence = block in PROSE and text[-1] in ".!?:;…”\"'"
            blocks.append((text, max(0, len(text) - linked), article > 0, hidden > 0, SURELY if sentence or block in HEADINGS else MAYBE * (block in PROSE)))
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        buffer.append(text)
        linked += len(text) * link
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if name in INLINE:
            if name == "br":
                buffer.append(" ")
            elif name == "a":
                link = not tag[1]
        elif name:
            close_block()
            block, attributes = "" if tag[1] else name, tag[3] or ""
            if tag[1]:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == name), len(stack))
                for left, furniture in stack[depth:]:
                    hidden -= furniture
                    article -= left in ("article", "main")
                del stack[depth:]
            elif name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            elif name not in VOID and not attributes.endswith("/"):
                if stack and _closes(stack[-1][0], name):
                    hidden -= stack.pop()[1]
                furniture = _is_furniture(name, attributes, article > 0)
                if furniture or name not in OPEN:
                    stack.append((name, furniture))
                    hidden += furniture
                    article += name in ("article", "main")
    close_block()
    return blocks


def content_lines(lengths: list[int], prose: list[int], enough: int) -> list[tuple[int, int]]:
    """First and last line of each stretch of content, by the text length in windows of lines.

    A stretch begins with the line that makes a window reach ``enough``, or
    before it where running text begins with a heading or sentence, and ends
    before a window without text.
    Behind an empty line, short lines go on with it only if they are running text.
    """
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))[: len(lengths)]
    found, at = [], 0
    while at < len(lengths):
        if sums[at] < enough or not lengths[at]:
            at += 1
            continue
        start = end = first = at
        floor = found[-1][1] + 1 if found else 0
        while (before := next((i for i in range(start - 1, max(floor, start - WINDOW) - 1, -1) if lengths[i]), None)) is not None and prose[before]:
            start = before
            first = start if prose[start] == SURELY else first
        while (after := next((i for i in range(end + 1, min(len(lengths), end + 1 + WINDOW)) if lengths[i]), None)) is not None:
            if after > end + 1 and not prose[after] and lengths[after] < enough:
                break
            end = after
        found.append((first, end))
        at = end + 1
    return found


def main_text(page: str | None) -> str:
    """The page's main text, one block to a line.

    Neighbouring blocks of furniture are one empty line, so an advert does not
    end the text around it. If the text surges inside an article, only the
    article's lines count, all as running text.
    """
    lines: list[tuple[str, int, bool, int]] = []
    for text, length, article, furniture, prose in text_blocks(page or ""):
        if not furniture:
            lines.append((text, length, article, prose))
        elif lines and lines[-1][0]:
            lines.append(("", 0, article, 0))
    if not lines:
        return ""

    def surge(lengths: list[int]) -> int:
        return int(np.convolve(lengths, np.ones(WINDOW, np.int64)).max())

    lengths = [length for _, length, _, _ in lines]
    enough = min(SURGE, surge(lengths))
    inside = [(text, length, True, SURELY) for text, length, article, _ in lines if article]
    if inside and surge([length for _, length, *_ in inside]) >= enough:
        lines, lengths = inside, [length for _, length, *_ in inside]
    spans = content_lines(lengths, [prose for *_, prose in lines], enough) if enough else [(0, len(lines) - 1)]
    return "\n".join(text for a, b in spans for text, *_ in lines[a : b + 1] if text)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id_col`` and the main ``text`` of every page, empty where the page is null or has none.

    Character references are decoded and white space within a block becomes one
    space. Every input row gives one row; other columns are left behind.
    """

    def extract(batch: pa.RecordBatch) -> dict:
        return {id_col: batch.column(0), "text": [main_text(page) for page in batch.column(1).to_pylist()]}

    return map_batches(pages.select(id_col, F.col(html_col).cast("string")), extract, f"`{id_col}` {dict(pages.dtypes)[id_col]}, text string")
