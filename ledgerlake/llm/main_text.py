"""Main text of web pages, found by scoring the tree of elements.

Every paragraph gives points, for its length and its commas, to the elements
around it: all to its parent, half to the next, less further out. An element
loses points in proportion to the share of its text that is links. The best
element is the article; its neighbours are kept if they read like text rather
than like navigation.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')|=)*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
"""Comments, declarations and tags. A quote delimits a value only after the equals sign."""
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s/=]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.I)

# Elements whose content is never text of the article.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "option", "dialog", "menu", "template", "svg", "math", "canvas", "object", "audio", "video", "map"}
# Words in class, id and role that mark such parts, on elements that make a block.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner", "popup", "modal", "overlay",
    "cookie", "cookies", "consent", "gdpr", "notice", "alert", "newsletter", "subscribe", "subscription", "signup", "login", "paywall",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "search", "header", "masthead", "footer", "sidebar", "aside", "complementary", "contentinfo", "widget",
    "comment", "comments", "commentlist", "disqus", "respond", "replies", "reply", "share", "sharing", "social", "related", "recommended", "tags",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6",
    "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
} | ASIDE
# Elements that an opening tag of the same group closes, and where the search for them stops.
CLOSED_BY = {"li": ({"li"}, {"ul", "ol"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
PARAGRAPHS = {"p", "pre", "td", "blockquote", "li", "dd"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
WRAPPER_LOSS = 25.0
START = {"article": 25.0, "main": 20.0, "section": 3.0, "div": 3.0, "body": -5.0, "html": -50.0, "ul": -5.0, "ol": -5.0, "li": -5.0}


class Element:
    """An element of the page; ``parts`` holds texts and elements in page order."""

    __slots__ = ("tag", "parent", "depth", "parts", "aside", "doubtful", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, aside: bool) -> None:
        self.tag, self.parent, self.aside = tag, parent, aside
        self.depth = parent.depth + 1 if parent else 0
        self.doubtful = False
        self.parts: list[str | Element] = []
        self.score = START.get(tag, 0.0)
        self.chars = self.linked = 0


def parse(html: str) -> tuple[Element, list[Element]]:
    """Tree of the page, and its elements in the order in which they open."""
    root = here = Element("html", None, False)
    elements, place, size = [root], 0, len(html)
    opened: defaultdict[str, list[Element]] = defaultdict(list)  # open elements by tag; all blocks also under ""
    while place < size:
        found = _TAG.search(html, place)
        if found is None:
            here.parts.append(html[place:])
            break
        if found.start() > place:
            here.parts.append(html[place : found.start()])
        place = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        if found[1] or found[4]:
            if opened[tag]:
                here = _leave(here, opened[tag][-1], opened)
            continue
        if tag in BLOCKS and opened[""] and opened[""][-1].tag == "p":
            here = _leave(here, opened[""][-1], opened)
        if tag in CLOSED_BY:
            closed, limit = (_innermost(tags, opened) for tags in CLOSED_BY[tag])
            if closed and (limit is None or limit.depth < closed.depth):
                here = _leave(here, closed, opened)
        attributes = found[3] or found[6] or ""
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>?", re.I).search(html, place)
            place = end.end() if end else size
            continue
        named = bool(attributes) and _is_aside(attributes, tag)
        element = Element(tag, here, tag in ASIDE or named)
        element.doubtful = (tag == "form" or named and tag not in ASIDE) and not _HIDDEN.search(attributes)
        here.parts.append(element)
        elements.append(element)
        if tag not in VOID and not attributes.endswith("/"):
            for kind in (tag, "") if tag in BLOCKS else (tag,):
                opened[kind].append(element)
            here = element
    _settle_asides(elements)
    return root, elements


def _settle_asides(elements: list[Element]) -> None:
    """Mark what stands inside asides, but let no name or form around the article make it one.

    Such a wrapper holds the page's main element or first article or, where
    there is neither, most of the text in paragraphs. It only loses points.
    """
    if any(e.doubtful for e in elements):
        sure = set()
        for e in elements:
            if e.aside and not e.doubtful or e.parent in sure:
                sure.add(e)
        shown = [e for e in elements if e not in sure]
        inner = next((e for tag in ("main", "article") for e in shown if e.tag == tag), None)
        if inner is None:
            held = Counter()
            for e in reversed(shown):
                held[e] += sum(len(part) for part in e.parts if isinstance(part, str)) if e.tag == "p" else 0
                held[e.parent] += held[e]
            wrappers = [e for e in shown if e.doubtful and 2 * held[e] > held[elements[0]]]
        else:
            wrappers = []
            while (inner := inner.parent) is not None:
                wrappers += [inner] if inner.doubtful else []
        for e in wrappers:
            e.aside = False
            e.score -= WRAPPER_LOSS
    for e in elements[1:]:
        e.aside = e.aside or e.parent.aside


def _innermost(tags: set[str], opened: dict[str, list[Element]]) -> Element | None:
    return max((opened[tag][-1] for tag in tags if opened[tag]), key=lambda e: e.depth, default=None)


def _leave(here: Element, element: Element, opened: dict[str, list[Element]]) -> Element:
    """Close an open element and all inside it; returns the one around it."""
    while here is not element.parent:
        for kind in (here.tag, "") if here.tag in BLOCKS else (here.tag,):
            opened[kind].pop()
        here = here.parent
    return here


def _is_aside(attributes: str, tag: str) -> bool:
    if tag in ("body", "html", "article", "main"):
        return False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()
    return bool(tag in BLOCKS and names and ASIDE_NAMES.intersection(re.split(r"[^a-z]+", names))) or bool(_HIDDEN.search(attributes))


def score(elements: list[Element]) -> Element | None:
    """Pass points from paragraphs to the elements around them; returns the best element."""
    for element in reversed(elements):  # inner elements before those around them
        if element.aside:
            continue
        own = sum(len(part) for part in element.parts if isinstance(part, str) and not part.isspace())
        element.chars += own
        element.linked = element.chars if element.tag == "a" else element.linked
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
        if element.chars and (element.tag in PARAGRAPHS or own and element.tag in ("div", "section", "article", "main", "body", "html")):
            points = 1 + min(element.chars / 100, 3) + sum(part.count(",") for part in element.parts if isinstance(part, str))
            points *= 1 - element.linked / element.chars
            around, share = (element.parent if element.tag in PARAGRAPHS and element.parent else element), 1.0
            for _ in range(4):
                if around is None:
                    break
                around.score += points * share
                around, share = around.parent, share / 2 if share == 1 else share / 3
    scored = [e for e in elements if not e.aside and e.chars and e.tag not in ("p", "a", "span", "b", "i", "em", "strong") and e.tag not in HEADINGS]
    return max(scored, key=lambda e: e.score * (1 - e.linked / e.chars), default=None)


def _kept(best: Element) -> list[Element | str]:
    """The best element and what stands beside it and reads like text."""
    if best.parent is None or best.tag in ("article", "main", "body"):
        return [best]
    return [part for part in best.parent.parts if part is best or isinstance(part, str) or not part.aside and (not part.chars or part.linked <= part.chars / 3)]


def extract_main_text(html: str | None) -> str:
    """Blocks of the article joined by line breaks; white space inside a block is one space.

    A page without markup is one block. Null, empty and text-free pages give
    an empty text.
    """
    if not html:
        return ""
    _, elements = parse(html)
    best = score(elements)
    if best is None:
        return ""
    blocks: list[str] = []
    held: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append(text)

    waiting: list[Element | str | None] = _kept(best)[::-1]  # None ends a block
    while waiting:
        part = waiting.pop()
        if part is None:
            end_block()
        elif isinstance(part, str):
            held.append(part)
        elif part.tag == "br":
            held.append(" ")
        elif not part.aside:
            if part.tag in BLOCKS:
                end_block()
                waiting.append(None)
            waiting.extend(reversed(part.parts))
    end_block()
    return "\n".join(blocks)


def add_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Replace the ``html`` column by its main text; other columns pass through unless named ``into``."""
    kept = [f for f in pages.schema.fields if f.name not in (html, into)]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), f"`{into}` string"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract_main_text(value.as_py()) for value in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*(f.name for f in kept), into])

    return pages.select(*(f"`{f.name}`" for f in kept), f"`{html}`").mapInArrow(extract, schema)
