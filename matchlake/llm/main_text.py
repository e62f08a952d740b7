"""The main text of web pages by two-pass block rules.

A page is cut into text blocks. The first pass decides blocks by the parts of
the page they lie in, their length, the share of their characters in links and
the share of stop words. Where hardly any long text has stop words, the page is
in another language and length and links decide alone. In the second pass, blocks that are too short or too
unusual to tell take the label of the nearest decided block beside them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from matchlake.llm.words import pieces

#: Frequent words of English, French, German and Spanish prose.
STOP_WORDS = frozenset("""
a an and are as at be but by for from has have he in is it its not of on or she that the their they this to was were
which will with you
au aux avec ce ces dans de des du elle en est et il la le les leur mais ne nous ou par pas pour qui que sa se ses son
sur un une vous
aber als am auch auf aus bei das dem den der des die durch ein eine einen er es für hat ich im ist mit nach nicht sich
sie sind und von war wie zu zum zur
al como con cuando del el ella es esta este ha las lo los más muy no para pero por se sin sobre su sus también y ya
""".split())
SHORT_CHARS = 70
STOP_SHARE = 0.15
LINK_SHARE = 0.4
#: The least share of a page's long texts with enough stop words, for stop
#: words to say anything about the page.
KNOWN_SHARE = 0.25

_SKIPPED = ("head|script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|button")
_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<skip>{_SKIPPED})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</(?P=skip)\s*>|(?=<body\b)|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*(?:>|\Z)|<[a-z][^<>]*\Z", re.I | re.S)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr img".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_AROUND = frozenset("nav footer aside form menu dialog".split())
_MAIN = frozenset(["article", "main"])
#: A start of one of these ends an open paragraph.
_ENDS_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary "
                    "table ul".split())
#: An open paragraph or list item outside of these goes on.
_HOLDS_P = _ENDS_P - {"p"} | {"td", "th", "caption"}
_HOLDS_LI = _HOLDS_P - {"address", "div", "li"}
_NAMES = (r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|respond|sidebar|menu|"
          r"nav\w*|breadcrumbs?|footer|masthead|social|share|related|newsletter|subscribe|popup|modal|complementary|"
          r"contentinfo|search)(?![a-z])")
_HINTS = re.compile(rf"\b(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?{_NAMES}"
                    r"|(?<![\w-])(?:visually-)?hidden(?![\w-])(?!\s*=\s*[\"']?false)", re.I)
_ALL_NAMES = re.compile(rf"{_NAMES}|(?<![\w-])(?:visually-)?hidden(?![\w-])", re.I)
#: Hints that sections of an article are also named after ("social-science").
_ORDINARY = frozenset(["menu", "related", "search", "share", "social"])
#: Parts of a layout, after which the element around the whole page is often named too.
_LAYOUT = re.compile(r"(?<![a-z])(?:sidebar|menu|nav\w*|banner|masthead|footer|search|social|share)(?![a-z])", re.I)


@dataclass
class Part:
    """An element named like a menu, an advert or comments. It may be that, or
    a wrapper around the article named after something else that it holds."""
    outer: Part | None
    layout: bool
    section: bool  # within an article, and named by a word that may mean its subject
    core: bool = False  # holds the page's title, main element or first article
    prose: int = 0  # characters of content in it, going by density and length
    around: bool = True


@dataclass
class Block:
    text: str
    linked: int
    main: int  # the article that holds the block, or 0
    around: bool  # in a menu, footer, advert or the like
    part: Part | None
    reads: bool | None  # content or not by its own text, or None if that does not tell


def blocks(page: str) -> list[Block]:
    """The page's text in order, cut at every tag that is not inline."""
    out: list[Block] = []
    parts: list[str] = []
    links: list[str] = []
    open_tags: list[tuple[str, int, bool, Part | None]] = []  # tag, and what holds outside of it
    named_parts: list[Part] = []
    part: Part | None = None
    main, around, articles, in_link, at, apart = 0, False, 0, 0, 0, False

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                linked = len(" ".join(unescape("".join(links)).split()))
                out.append(Block(text, linked, main, around, part, reads(text, linked)))
            parts.clear()
            links.clear()

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if in_link:
                links.append(text)

    def end(name: str, holders: frozenset[str] = frozenset()) -> None:
        nonlocal main, around, part
        for k in range(len(open_tags) - 1, -1, -1):
            if open_tags[k][0] == name:
                _, main, around, part = open_tags[k]
                del open_tags[k:]
                return
            if open_tags[k][0] in holders:
                return

    for m in _TOKENS.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["close"]
        if not tag or tag in _INLINE:
            continue
        flush()
        if m["close"]:
            end(tag)
            continue
        if tag == "li":
            end("li", _HOLDS_LI)
        if tag in _ENDS_P:
            end("p", _HOLDS_P)
        if tag in _VOID:
            continue
        open_tags.append((tag, main, around, part))
        if tag in _MAIN and not main:
            articles += 1
            main = articles
        around |= tag in _AROUND or tag == "header" and not main
        named = _HINTS.search(m["rest"]) if m["rest"] and tag not in ("body", "html") else None
        if named:
            part = Part(part, bool(_LAYOUT.search(named[0])),
                        main > 0 and _ORDINARY.issuperset(map(str.lower, _ALL_NAMES.findall(m["rest"]))))
            named_parts.append(part)
        if tag in ("main", "h1") or tag == "article" and not named and not apart:
            apart |= tag != "h1" and not part
            own = part
            while own and not own.core:
                own.core, own = True, own.outer
    add(page[at:])
    flush()
    _read_by_length(out)
    _tell_wrappers(out, named_parts, apart)
    return out


def _read_by_length(found: list[Block]) -> None:
    """Let all long texts without many links read as content if hardly any of
    them has stop words."""
    long = [b for b in found if b.reads is not False and len(b.text) >= SHORT_CHARS]
    size = lambda some: sum(len(b.text) for b in some)
    if size(b for b in long if b.reads) < KNOWN_SHARE * size(long):
        for block in long:
            block.reads = True


def _tell_wrappers(found: list[Block], parts: list[Part], apart: bool) -> None:
    """A named part with most of the page's content is a wrapper if it holds the
    title or article too, or if it is named after the layout and no article
    lies ``apart`` from all parts. A section of an article stays if it holds
    content. Blocks in other parts are around the text."""
    prose = [b for b in found if b.reads and not b.around]
    for block in prose:
        if block.part:
            block.part.prose += len(block.text)
    for part in reversed(parts):
        if part.outer:
            part.outer.prose += part.prose
    total = sum(len(b.text) for b in prose)
    for part in parts:
        wrapper = 2 * part.prose > total and (part.core or part.layout and not apart)
        part.around = not (wrapper or part.section and part.prose) or bool(part.outer and part.outer.around)
    for block in found:
        block.around |= bool(block.part and block.part.around)


def reads(text: str, linked: int) -> bool | None:
    """Whether a text reads like content, or None if it does not tell."""
    if linked > LINK_SHARE * len(text):
        return False
    if len(text) < SHORT_CHARS:
        return None
    words = [w.strip(".,;:!?\"'()*#$%&|<>").lower() for w in text.split()]
    return True if sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words) else None


def first_label(block: Block) -> bool | None:
    """Content or not, or None if the block does not tell."""
    return False if block.around else block.reads


def labels(found: list[Block]) -> list[bool]:
    """Second pass: undecided blocks take the label of the nearest decided
    block; content wins if two are as near. If most of the content lies in
    articles, nothing outside is content, and undecided blocks inside are."""
    first = [first_label(b) for b in found]
    inside, outside = (sum(len(b.text) for b, label in zip(found, first) if label and (b.main > 0) == held)
                       for held in (True, False))
    articles = {b.main for b, label in zip(found, first) if b.main and (label or not inside and label is None)}
    if articles and inside >= outside:
        return [b.main in articles and label is not False for b, label in zip(found, first)]
    near: list[tuple[int, bool] | None] = [None] * len(found)  # distance, not content
    for order in (range(len(found)), reversed(range(len(found)))):
        last = None
        for k in order:
            if first[k] is not None:
                last = k
            if last is not None:
                own = (abs(last - k), not first[last])
                near[k] = min(near[k] or own, own)
    return [n is not None and not n[1] for n in near]


def main_text(page: str | None) -> str:
    found = blocks(page or "")
    return " ".join(b.text for b, keep in zip(found, labels(found)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of all ``pages`` (page_id, url, html): the article
    without menus, headers, footers, notices, adverts, forms and comments, its
    blocks joined by one space. A null or empty page, or one without an
    article's text, gives an empty text. Other columns are ignored."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            text = pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    kinds = pages.select("page_id", "url").schema
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {kinds[0].dataType.simpleString()}, url {kinds[1].dataType.simpleString()}, text string")
