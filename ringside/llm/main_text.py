"""The main text of web pages, by scoring the tree of each page.

Every block of text gives points for its length and commas to the elements it
lies in, the further out the fewer.  Links lower an element's score by their part
of its text.  The best element is kept with those siblings that look like text
too.  Navigation, adverts, forms, comments and the like are left out first, by
their tags, or by a class, id or role of a container that is the name of such a part.

Pages are independent of each other: each task parses its own, one at a time.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg\b(?:[^<>"']|"[^"]*"|'[^']*')*/>|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

#: Elements that are never part of the main text, and whole names that say so.
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
LEFT_OUT_NAMES = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments comment-list comments-area
    comments-section comment-section consent cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice
    disqus disqus_thread footer login menu modal nav navbar navigation newsletter newsletter-signup notice overlay
    pager pagination popup promo promotion related related-articles related-posts replies search search-form
    share share-buttons sharing sidebar signup site-footer site-nav social social-links social-share
    sponsor sponsored subscribe toolbar widget widget-area ad-banner ad-container ad-slot
    page-footer page-nav main-menu main-nav primary-nav nav-menu nav-bar side-bar left-sidebar right-sidebar""".split()
)
#: Lists and items of reader comments have many names, which start or end with the word.
COMMENT_NAME = re.compile(r"comments?[-_]|.*[-_]comments?$")
HEADER_NAMES = {"header", "site-header", "page-header", "masthead"}
#: Only these are left out for their names; a heading's or paragraph's id says what it is about.
CONTAINERS = {"div", "section", "ul", "ol", "li", "dl", "table", "tr", "td", "details", "center"}
#: Elements that start a new block of text.
BLOCKS = set(
    """address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
TEXT_LIKE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "ul", "ol", "dl", "table", "figure"}
CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th", "h1", "h2", "h3", "h4", "h5", "h6"}


class Element:
    __slots__ = ("tag", "parent", "left_out", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.points, self.chars, self.linked = 0.0, 0, 0

    def score(self) -> float:
        return self.points * (1 - self.linked / self.chars) if self.chars else 0.0

    def within(self, other: Element) -> bool:
        element: Element | None = self
        while element is not None and element is not other:
            element = element.parent
        return element is other


def _left_out(tag: str, attributes: str, parent: Element) -> bool:
    if parent.left_out or tag in LEFT_OUT:
        return True
    in_article = tag in ("html", "body", "article", "main")
    above: Element | None = parent
    while above is not None and not in_article:
        in_article, above = above.tag in ("article", "main"), above.parent
    if tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = {name.lower() for found in NAMES.findall(attributes) for name in "".join(found).split()}
    named = names & LEFT_OUT_NAMES or any(map(COMMENT_NAME.match, names))
    return tag in CONTAINERS and bool(named or names & HEADER_NAMES and not in_article)


def blocks_of(page: str) -> list[tuple[Element, str]]:
    """The page's blocks of text in order, with the elements they lie in."""
    current = Element("", None, False)
    found: list[tuple[Element, str]] = []
    texts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            found.append((current, text))
            points, distance, element = 1 + text.count(",") + len(text) / 100, 1, current
            if element.tag in TEXT_LIKE | CLOSED_BY_NEXT and element.parent is not None:
                element.chars, element.linked = element.chars + len(text), element.linked + min(linked, len(text))
                element = element.parent
            while element is not None:
                element.points += points / distance
                element.chars += len(text)
                element.linked += min(linked, len(text))
                distance, element = distance + 1, element.parent
        texts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not current.left_out:
            texts.append(text)
            linked += len(text) if in_link else 0

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        closing, tag = token[2], (token[3] or "").lower()
        if tag == "br":
            add(" ")
        elif tag == "a":
            in_link = not closing
        elif tag in BLOCKS:
            end_block()
            element = current
            if closing:
                while element.parent is not None and element.tag != tag:
                    element = element.parent
                if element.parent is not None:
                    current = element.parent
            elif tag != "hr":
                if tag in CLOSED_BY_NEXT and current.tag == tag or current.tag == "p":
                    current = current.parent
                current = Element(tag, current, _left_out(tag, token[4], current))
    add(page[at:])
    end_block()
    return found


def main_text(page: str | None) -> str:
    """The main text, one line for each block; empty if the page has none.

    White space inside a block becomes one space, and character references are
    decoded.  Unclosed elements end where their parent does.
    """
    blocks = blocks_of(page or "")
    candidates: dict[int, Element] = {}
    for element, _ in blocks:
        above: Element | None = element
        while above is not None and id(above) not in candidates:
            candidates[id(above)] = above
            above = above.parent
    if not candidates:
        return ""
    best = max(candidates.values(), key=lambda e: e.score() * (2 if e.tag in ("article", "main") else 1))
    kept = [best]
    for element in candidates.values():
        if element.parent is best.parent and element is not best and best.parent is not None:
            # However short: what isn't mostly links belongs to the text beside it.
            if element.linked * 2 < element.chars:
                kept.append(element)
    return "\n".join(text for element, text in blocks if any(element.within(part) for part in kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text`` beside their own, made from ``html``.
    NULL and empty pages have an empty text."""

    @F.pandas_udf("string")
    def extracted(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text)

    return pages.withColumn("text", extracted("html"))
