"""Main text of web pages: blocks are judged by stop words, length and links, doubtful ones by their neighbours."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have in is it not of on or that the this to was were which with you "
    "als auch auf das dem den der des die ein eine für im ist mit nicht sich sie und von war zu "
    "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con del el es esta las lo los no para por se su una y".split()
)
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+>|[^>]*(?:>|\Z))""", re.S
)
UNSEEN = frozenset("script style head title template noscript iframe object svg math textarea select datalist button canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SPACES = frozenset("br td th img wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("nav aside footer menu dialog".split())
MAIN = frozenset("article main".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ANCHOR = re.compile(r"<(/?)a(?=[\s>/])", re.I)
# Words that name furniture: tools have no long text of their own, the others may. A name counts if all its words
# are such words or say nothing about the content, so "search-box" does but "search-and-replace" doesn't.
TOOL_WORDS = re.compile(r"breadcrumbs?|captcha|login|menu|nav[a-z]*|pagination|search|share|sharing|social|toolbar")
TEXT_WORDS = re.compile(
    r"ads?|advert[a-z]*|banner|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer|masthead|modal|newsletter|"
    r"notice|popup|promo(?:s|tions?|ted)?|related|replies|sidebar|sponsor[a-z]*|subscribe|widgets?"
)
# One of these is enough, whatever else a name says.
TELLING_WORDS = re.compile(r"ads?|advert[a-z]*|comments?|comment(?:list|section|thread|box|area|s?wrap)|consent|disqus|gdpr|notice|promo|sponsor[a-z]*")
PLAIN_WORDS = re.compile(
    r"[0-9x]*|area|articles|bar|block|body|bottom|box|buttons?|container|form|global|icons|inner|items?|left|links|list|main|outer|"
    r"overlay|page|panel|posts|primary|right|secondary|section|site|slot|stories|top|unit|wrap|wrapper"
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

LONG, MOST_LINKS, FEW_STOP_WORDS = 70, 0.35, 0.15


@dataclass
class Block:
    text: str
    linked: int  # characters in links
    main: bool  # inside an article or main element
    furniture: bool  # inside a menu, sidebar, notice, form or the like
    wrappers: int = 0  # those around it that may be furniture


@dataclass
class Wrapper:
    """An element that looks like furniture by its name, or a form; its text may say otherwise."""

    kind: str  # tool, text or form
    first: int  # its blocks
    end: int
    titled: bool  # holds a heading of the first level


def _named(attributes: str) -> str | None:
    """``text`` or ``tool`` if a class, id or role names furniture of that kind."""
    kinds = set()
    for name in {name for m in NAMES.finditer(attributes) for name in m[1].strip("\"'").lower().split()}:
        words = [w for w in re.split(r"[-_:]+", name) if not PLAIN_WORDS.fullmatch(w)]
        if any(TELLING_WORDS.fullmatch(w) for w in words):
            kinds.add("text")
        elif words and all(TOOL_WORDS.fullmatch(w) or TEXT_WORDS.fullmatch(w) for w in words):
            kinds.add("tool" if all(TOOL_WORDS.fullmatch(w) for w in words) else "text")
    return max(kinds, default=None)


def _kind(name: str, attributes: str, inside: bool) -> str | None:
    """``main``, ``furniture`` or the kind of a wrapper if an element looks like one; ``inside``: within a main element."""
    if name in FURNITURE or (name == "header" and not inside):
        return "furniture"
    if name in MAIN:
        return "main"
    named = "=" in attributes and name not in HEADINGS and name not in ("html", "body")
    if named and any(m[1].lower() == '"main"' for m in NAMES.finditer(attributes)):
        return "main"
    return "form" if name == "form" else _named(attributes) if named else None


def _covering(spans: list[tuple[int, int]], size: int) -> list[int]:
    """How many of the spans each of ``size`` places lies in."""
    change = [0] * (size + 1)
    for first, stop in spans:
        change[first] += 1
        change[stop] -= 1
    return list(accumulate(change[:size]))


def blocks_of(html: str) -> tuple[list[Block], list[Wrapper]]:
    """The page's blocks of text in order, character references decoded and white space made single, and its wrappers."""
    blocks: list[Block] = []
    wrappers: list[Wrapper] = []
    titles: list[int] = []  # the blocks that headings of the first level begin
    parts: list[str] = []
    linked: list[str] = []
    # Open elements that matter, by name, each with the number of nested elements of that name, its first block and kind.
    open_: dict[str, list[list]] = {}
    mains = 0  # open article and main elements
    furniture: list[tuple[int, int]] = []
    unclosed: set[str] = set()  # unseen elements that no end tag follows any more
    link, at, end = "", 0, len(html)  # a link is open until it is closed, or else until its block ends

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            links = len(" ".join(unescape("".join(linked)).split()))
            blocks.append(Block(text, links, mains > 0, False))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            linked.append(text)

    def wrap(kind: str, first: int, stop: int) -> None:
        if first < stop:
            title = bisect_left(titles, first)
            wrappers.append(Wrapper(kind, first, stop, title < len(titles) and titles[title] < stop))

    def end_element(name: str, first: int, kind: str, stop: int) -> None:
        nonlocal mains
        open_[name].pop()
        if not open_[name]:
            del open_[name]
        mains -= kind == "main"
        if kind == "furniture":
            furniture.append((first, stop))
        elif kind != "main":
            wrap(kind, first, stop)

    while at < end:
        tag = MARKUP.search(html, at)
        if tag is None:
            add(html[at:])
            break
        if tag.start() > at:
            add(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in UNSEEN:
            if not closing and not tag[0].endswith("/>") and name not in unclosed:
                stop = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
                at = stop.end() if stop else end if name in ("script", "style") else at
                if not stop:
                    unclosed.add(name)
            continue
        if name == "option":  # holds text only, and its end tag may be left out
            following = at if closing else html.find("<", at)
            at = following if following >= 0 else end
        elif name == "a":
            following = None if closing else ANCHOR.search(html, at)
            link = "" if closing else "closed" if following and following[1] else "open"
        elif name in SPACES:
            add(" ")
        elif name in BLOCKS:
            close_block()
            link = "" if link == "open" else link
            if name == "h1" and not closing:
                titles.append(len(blocks))
        kind = None if closing or name in VOID else _kind(name, tag[3], mains > 0)
        if kind:
            close_block()
            open_.setdefault(name, []).append([1, len(blocks), kind])
            mains += kind == "main"
        elif name in open_ and name not in VOID:
            same = open_[name][-1]
            same[0] += -1 if closing else 1
            if same[0] == 0:
                close_block()
                end_element(name, *same[1:], len(blocks))
    close_block()
    for name, others in list(open_.items()):  # never closed: it says something about its first block only
        for _, first, kind in list(others):
            end_element(name, first, kind, min(first + 1, len(blocks)))
    for i, n in enumerate(_covering(furniture, len(blocks))):
        blocks[i].furniture = n > 0
    for i, n in enumerate(_covering([(w.first, w.end) for w in wrappers], len(blocks))):
        blocks[i].wrappers = n
    return blocks, wrappers


def judged(blocks: list[Block]) -> list[bool | None]:
    """Whether each block is main text by its own looks; None if it is too short or too odd to tell.

    Where the page's long texts have too few stop words as a whole, its language is none of
    the known ones, and length and links alone decide.
    """
    labels: list[bool | None] = [False if b.furniture or b.linked > MOST_LINKS * len(b.text) else None for b in blocks]
    counts = {}  # stop words and words of long blocks
    for i, block in enumerate(blocks):
        if labels[i] is None and len(block.text) >= LONG:
            words = re.findall(r"[^\W\d_]+", block.text.lower())
            counts[i] = sum(w in STOP_WORDS for w in words), len(words)
    # Comments and notices may be in another language than the story.
    telling = [n for i, n in counts.items() if not blocks[i].wrappers] or list(counts.values())
    known = sum(stops for stops, _ in telling) >= FEW_STOP_WORDS * sum(words for _, words in telling)
    for i, (stops, words) in counts.items():
        labels[i] = True if not known or stops >= FEW_STOP_WORDS * words else None
    return labels


def unwrap(blocks: list[Block], wrappers: list[Wrapper], labels: list[bool | None]) -> None:
    """Mark the blocks of wrappers as furniture, except where the text shows that a wrapper isn't any.

    A tool isn't if it holds main text. A form isn't if it holds more main text than the page has
    beside it. The same goes for others if they also hold the page's title, or all of its main text.
    Beside forms and others, short texts in an article count too: an ad can be longer than a short article.
    """
    sizes = np.array([len(b.text) if label or (b.main and label is None) else 0 for b, label in zip(blocks, labels)], np.int64)
    around = np.array([b.wrappers for b in blocks], np.int64)
    before, mains = [0, *accumulate(sizes.tolist())], [0, *accumulate(label is True for label in labels)]
    free = int(sizes[around == 0].sum())
    # Large ones first, so that a small notice is measured against the story.
    for w in sorted(wrappers, key=lambda w: (w.kind != "tool", before[w.first] - before[w.end], w.first - w.end)):
        held = before[w.end] - before[w.first]
        if w.kind == "tool":
            text = mains[w.end] > mains[w.first]
        else:
            text = held > free and (w.kind == "form" or w.titled or not free)
        if text:
            inside = around[w.first : w.end]
            inside -= 1
            free += int(sizes[w.first : w.end][inside == 0].sum())
    for i in np.flatnonzero(around).tolist():
        blocks[i].furniture, labels[i] = True, False


def main_text(html: str | None) -> str:
    """The article of a page: blocks that are main text, joined by an empty line.

    If article and main elements hold most of the text judged to be main, only they count.
    Blocks that can't be judged alone take the label of the nearest judged block of their
    part of the page, the earlier of two equally near; if none is main text, text in an article stays.
    """
    blocks, wrappers = blocks_of(html or "")
    labels = judged(blocks)
    unwrap(blocks, wrappers, labels)
    inside = sum(len(b.text) for b, label in zip(blocks, labels) if label and b.main)
    outside = sum(len(b.text) for b, label in zip(blocks, labels) if label and not b.main)
    in_main = inside > outside or (not outside and any(b.main and not b.furniture for b in blocks))
    if in_main:
        labels = [label for label, b in zip(labels, blocks) if b.main]
        blocks = [b for b in blocks if b.main]
    # Furniture says nothing about what stands beside it, and links alone nothing against a whole page.
    decided = [i for i, label in enumerate(labels) if label is not None and not blocks[i].furniture] if True in labels else []
    kept, k = [], 0
    for i, block in enumerate(blocks):
        while k + 1 < len(decided) and abs(decided[k + 1] - i) < abs(decided[k] - i):
            k += 1
        label = labels[i] if labels[i] is not None else labels[decided[k]] if decided else in_main
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each row's whole html, and ``n_chars``, its code points.

    Null, empty and textless pages have an empty text. Columns of these names are replaced.
    """

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_ in batches:
            yield pd.Series([main_text(p) for p in pages_], dtype=object)

    found = pages.withColumn("text", text_of(F.col(html_col).cast("string")))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
