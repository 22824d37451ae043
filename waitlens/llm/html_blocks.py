"""Main text of web pages from flat text blocks.

A page is cut at block-level tags into runs of text. Each block has its number
of words and its link density (the share of its words inside links), the same
of the blocks before and after it, and what its open elements say about it. A
decision tree, grown from the small labelled table below, keeps the blocks of
the article. An element whose tag looks like surroundings (a menu, a sidebar, a
form) doesn't count as such where it holds the article.

Null, empty and tag-only pages give an empty text, repeated pages the same one, and an empty table no rows. Character references are
decoded, white space within a block becomes one space, and kept blocks are
joined by an empty line. Nothing is cut off.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitlens.llm.tables import read

#: Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "textarea", "select", "title", "iframe", "object", "canvas", "annotation", "annotation-xml"}
#: Elements that stay within a block. All others end it.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mfrac", "msqrt", "mroot", "mstyle", "mpadded", "mphantom", "merror",
    "msub", "msup", "msubsup", "munder", "mover", "munderover", "mmultiscripts", "mprescripts", "mtable", "mtr", "mtd",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements and words of class, id and role that mark what surrounds an article.
ASIDE_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "fieldset"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "copyright", "disclaimer", "disqus", "footer", "gdpr", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notification", "pager", "pagination", "popup", "privacy", "promo", "promotion", "recommended", "related", "replies", "reply", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget", "widgets", "complementary", "contentinfo", "search",
}
#: Those of them that name parts of a layout, so they often stand on an element around everything.
LAYOUT_WORDS = {"banner", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "search", "sidebar", "toolbar", "widget", "widgets"}
#: Words that tell what a page has or lacks elsewhere, as in "has-sidebar", and words for an article, whose header is its heading.
STATE_WORDS = {"has", "no", "with", "without"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
#: An id in an article is often made from a heading ("related-work", "privacy"). It marks surroundings if it has
#: only words of ASIDE_WORDS and these, and not just words that are subjects of texts too.
PLAIN_WORDS = {
    "area", "article", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "inner", "left", "link", "links", "list", "main",
    "page", "post", "posts", "primary", "respond", "right", "secondary", "section", "site", "slot", "stories", "thread", "top", "wrap", "wrapper",
}
SUBJECT_WORDS = {
    "advertising", "consent", "cookies", "copyright", "disclaimer", "menu", "navigation", "notice", "notification", "pagination", "privacy", "promotion", "search", "sharing", "social",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_ELEMENTS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption", "dd", "dt"}
MAIN_ELEMENTS = {"article", "main"}

#: A comment, a tag with its name and attributes, a declaration, or a broken tag. Nothing is tried twice, so no page takes long.
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?a-zA-Z/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = re.compile(r"[a-z]+")
ATTRIBUTE = re.compile(r"([^\s\"'=/]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"']++))?")
MAY_HIDE = re.compile(r"hidden|display", re.IGNORECASE)
NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)

FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "aside", "main", "text_element")

#: Labelled blocks, written for this table: the features above, then 1 for text of an article.
LABELLED = (
    (6, 1.0, 0, 0.0, 5, 1.0, 1, 0, 0, 0),  # menu items
    (1, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0, 0),
    (2, 1.0, 3, 1.0, 14, 0.0, 1, 0, 0, 0),
    (3, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0),
    (14, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0, 0),  # advert
    (40, 0.1, 1, 1.0, 9, 0.0, 1, 0, 0, 0),
    (9, 0.0, 14, 0.0, 60, 0.0, 0, 1, 1, 1),  # heading
    (5, 0.0, 1, 1.0, 45, 0.0, 0, 0, 1, 1),
    (4, 0.0, 1, 1.0, 17, 0.0, 0, 0, 1, 1),
    (3, 0.0, 2, 1.0, 8, 0.0, 0, 0, 1, 1),
    (60, 0.0, 9, 0.0, 80, 0.0, 0, 1, 1, 1),  # paragraphs
    (1, 0.0, 70, 0.0, 1, 0.0, 0, 1, 1, 1),
    (1, 0.0, 1, 0.0, 12, 0.0, 0, 1, 1, 1),
    (35, 0.2, 80, 0.0, 20, 0.0, 0, 1, 1, 1),
    (4, 0.0, 5, 0.0, 6, 0.0, 0, 1, 1, 1),  # short articles
    (4, 0.0, 1, 1.0, 4, 0.0, 0, 1, 1, 1),
    (3, 0.0, 3, 0.0, 2, 1.0, 0, 1, 1, 1),
    (2, 0.0, 2, 0.0, 0, 0.0, 0, 1, 1, 1),
    (2, 0.0, 0, 0.0, 2, 0.0, 0, 1, 1, 1),
    (5, 0.0, 0, 0.0, 50, 0.0, 0, 1, 1, 1),
    (6, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1, 1),
    (4, 1.0, 50, 0.0, 60, 0.0, 0, 1, 1, 1),  # a paragraph that is one link
    (120, 0.0, 30, 0.0, 25, 0.0, 0, 0, 1, 1),
    (90, 0.02, 40, 0.0, 70, 0.1, 0, 0, 0, 1),
    (30, 0.0, 60, 0.0, 0, 0.0, 0, 0, 1, 1),  # last paragraphs of pages without an article element
    (12, 0.0, 40, 0.0, 10, 0.0, 0, 0, 1, 1),
    (8, 0.0, 25, 0.0, 3, 1.0, 0, 0, 1, 1),
    (15, 0.1, 12, 0.0, 14, 0.0, 0, 0, 1, 1),
    (5, 1.0, 4, 1.0, 6, 1.0, 0, 1, 1, 1),  # several of them, and what follows
    (4, 1.0, 5, 1.0, 3, 1.0, 0, 1, 0, 1),
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 1, 0, 1),  # single words
    (1, 0.3, 0, 0.0, 3, 0.0, 0, 1, 0, 1),
    (1, 0.0, 0, 0.0, 50, 0.0, 0, 1, 1, 1),
    (3, 0.0, 3, 1.0, 2, 1.0, 0, 1, 0, 1),
    (9, 0.0, 4, 1.0, 0, 0.0, 0, 1, 1, 1),
    (25, 0.0, 60, 0.0, 30, 0.0, 0, 1, 0, 1),  # list items and cells of an article
    (7, 0.0, 8, 0.0, 6, 0.0, 0, 1, 0, 1),
    (12, 0.0, 90, 0.0, 0, 0.0, 1, 0, 0, 0),  # footer
    (30, 0.0, 4, 0.0, 0, 0.0, 1, 0, 1, 0),
    (25, 0.0, 60, 0.0, 12, 0.0, 1, 1, 1, 0),  # comment or notice inside an article
    (70, 0.0, 60, 0.0, 50, 0.0, 1, 1, 1, 0),
    (3, 1.0, 40, 0.0, 4, 1.0, 1, 1, 0, 0),  # share links inside an article
    (4, 1.0, 4, 1.0, 5, 1.0, 0, 0, 1, 0),  # rows of links in plain paragraphs
    (5, 0.8, 3, 1.0, 3, 1.0, 0, 0, 1, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 0, 0, 0),  # separators and labels in plain containers
    (4, 0.0, 0, 0.0, 3, 0.0, 0, 0, 0, 0),
)


@dataclass
class Node:
    """A test ``features[at] <= cut`` with its branches, or a leaf with its share of kept blocks."""

    share: float
    at: int = -1
    cut: float = 0.0
    low: Node | None = None
    high: Node | None = None

    def keeps(self, block: tuple) -> bool:
        node = self
        while node.low and node.high:
            node = node.low if block[node.at] <= node.cut else node.high
        return node.share > 0.5


def grow(rows: list[tuple], depth: int = 6) -> Node:
    """A decision tree that splits labelled rows where Gini impurity falls most."""
    share = sum(r[-1] for r in rows) / len(rows)
    node, best = Node(share), len(rows) * share * (1 - share) - 1e-9
    if depth and 0 < share < 1:
        for at in range(len(rows[0]) - 1):
            values = sorted({r[at] for r in rows})
            for cut in [(a + b) / 2 for a, b in zip(values, values[1:])]:
                parts = [r for r in rows if r[at] <= cut], [r for r in rows if r[at] > cut]
                cost = sum((k := sum(r[-1] for r in part)) * (1 - k / len(part)) for part in parts)
                if cost < best:
                    best, node.at, node.cut, split = cost, at, cut, parts
        if node.at >= 0:
            node.low, node.high = grow(split[0], depth - 1), grow(split[1], depth - 1)
    return node


@lru_cache(maxsize=1)
def block_tree() -> Node:
    return grow(list(LABELLED))


#: What the tag of an element says of its text: nothing, part of a layout, other texts than the article, surely surroundings, never shown.
PLAIN, LAYOUT, OTHER, SURE, UNSHOWN = range(5)
#: Share of the unlinked words, of the article around it or else of the page, above which an element holds the article.
HOLDS = {LAYOUT: 0.5, OTHER: 0.95}


def hides(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that doesn't show it."""
    if not MAY_HIDE.search(attributes):
        return False
    return any(name.lower() == "hidden" or name.lower() == "style" and NO_DISPLAY.search(value) for name, value in ATTRIBUTE.findall(attributes))


def tag_mark(name: str, attributes: str, in_main: bool) -> int:
    """What a tag says by its name, class, id and role."""
    if attributes and hides(attributes):
        return UNSHOWN
    if name == "header" and in_main or name in MAIN_ELEMENTS or name == "body" or name == "html":
        return PLAIN  # an article's own header holds its heading
    mark = PLAIN
    if name in ASIDE_ELEMENTS:
        mark = LAYOUT if name in ("form", "fieldset") else SURE
    for kind, *values in NAMES.findall(attributes) if attributes else ():
        for value in "".join(values).lower().split():
            words = set(WORD.findall(value))
            found = words & ASIDE_WORDS
            if found and (in_main or name in HEADINGS or words & ARTICLE_WORDS):
                found.discard("header")
            if not found or words & STATE_WORDS:
                continue
            if kind.lower() == "id" and (name in HEADINGS or (in_main or name == "section") and (words - ASIDE_WORDS - PLAIN_WORDS or found <= SUBJECT_WORDS)):
                continue
            mark = max(mark, LAYOUT if found <= LAYOUT_WORDS else OTHER)
    return mark


@dataclass(slots=True)
class Element:
    """An open block-level element, with the unlinked words in it and those of the largest article in it."""

    name: str
    mark: int = PLAIN
    parent: Element | None = None
    main: Element | None = None  # the innermost article or main element that it is or lies in
    words: int = 0
    article: int = 0
    aside: int = PLAIN


@dataclass
class Block:
    text: str
    words: int
    links: float
    element: Element
    context: tuple[int, int, int] = field(default=(0, 0, 0))


def mark_surroundings(elements: list[Element]) -> None:
    """Decide for each element, the page first and parents before children, whether it lies in surroundings."""
    page = elements[0]
    for e in elements[1:]:
        e.aside = e.parent.aside
        largest = 0 < e.article == page.article
        if e.name in MAIN_ELEMENTS and largest and e.aside != UNSHOWN:
            e.aside = PLAIN
        mark = e.mark
        if mark in HOLDS:
            around = e.parent.main or (None if page.article else page)
            if largest or mark == LAYOUT and 0 < page.article <= 4 * e.article or around and e.words > HOLDS[mark] * around.words:
                mark = PLAIN
        e.aside = max(e.aside, mark)


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order, without elements that are never shown."""
    found: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    elements = [Element("")]
    stack = elements[:]  # the page and its open block-level elements
    n_open = Counter()  # how many of them have each name
    in_link = False

    def close() -> None:
        words = html.unescape("".join(parts)).split()
        if words:
            n_linked = min(len(html.unescape(" ".join(linked)).split()), len(words))
            found.append(Block(" ".join(words), len(words), n_linked / len(words), stack[-1]))
            stack[-1].words += len(words) - n_linked
        parts.clear()
        linked.clear()

    def leave(depth: int) -> None:
        while len(stack) > depth:
            e = stack.pop()
            n_open[e.name] -= 1
            if e.name == "article" or e.name == "main" and not e.article:
                e.article = max(e.article, e.words)
            if e.mark != UNSHOWN:
                stack[-1].words += e.words
                stack[-1].article = max(stack[-1].article, e.article)

    def text(data: str) -> None:
        parts.append(data)
        if in_link:
            linked.append(data)

    at = 0
    while tag := TAG.search(page, at):
        if tag.start() > at:
            text(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, ends = tag[2].lower(), bool(tag[1])
        if name in UNSEEN and not ends:
            if not tag[3].endswith("/"):
                end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            parts.append(" ")
        elif name in INLINE:
            if name == "a":
                in_link = not ends
            elif name == "br":
                parts.append(" ")
        elif name in VOID:
            close()
        else:
            close()
            in_link = False
            if ends:
                if n_open[name]:
                    leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].name == name))
            else:
                if stack[-1].name == "p":  # a block-level element ends an open paragraph
                    leave(len(stack) - 1)
                if name == "li" and stack[-1].name == "li":
                    leave(len(stack) - 1)
                parent = stack[-1]
                e = Element(name, tag_mark(name, tag[3], parent.main is not None), parent, parent.main)
                if name in MAIN_ELEMENTS:
                    e.main = e
                stack.append(e)
                n_open[name] += 1
                elements.append(e)
    if at < len(page):
        text(page[at:])
    close()
    leave(1)
    mark_surroundings(elements)
    for b in found:
        b.context = int(b.element.aside > PLAIN), int(b.element.main is not None), int(b.element.name in TEXT_ELEMENTS)
    return found


def main_text(page: str | None) -> str:
    """The article of one page."""
    found = blocks(page) if page else []
    sizes = [(0, 0.0), *((b.words, b.links) for b in found), (0, 0.0)]
    tree = block_tree()
    return "\n\n".join(b.text for i, b in enumerate(found) if tree.keeps((*sizes[i + 1], *sizes[i], *sizes[i + 2], *b.context)))


def extract(page: Column | str) -> Column:
    """Main text of a column of pages."""

    @F.arrow_udf("string")
    def page_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(x.as_py()) for x in batch], pa.string())

    return page_text(page)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: its address, its main text and the number of characters."""
    pages = read(spark, source_dir, "pages").select("page_id", "url", extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
