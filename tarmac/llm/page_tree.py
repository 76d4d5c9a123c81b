"""A tolerant reader of HTML: blocks of text and the elements around them, in one linear pass."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<!--(?:.*?-->|.*)
    |<(?P<raw>script|style|template|textarea|iframe|noembed|noframes|xmp|title)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=raw)(?=[\s/>])[^>]*+(?:>|\Z)|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.I)
_HIDDEN = re.compile(r"""\s(?:hidden(?=[\s/=]|$)|aria-hidden\s*+=\s*+["']?true|style\s*+=\s*+["'][^"']*?display\s*+:\s*+none)""", re.I)

#: Elements that hold one block of text each.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr summary address".split())
_CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form ul ol dl menu table thead tbody tfoot figure details fieldset dialog search hgroup center".split()
)
_BLOCKS = TEXT_BLOCKS | _CONTAINERS
#: White space between words, and elements without content.
_GAPS = frozenset("br hr td th".split())
_VOID = _GAPS | frozenset("img input link meta source wbr embed area col track base param".split())
#: An open element of the first kind ends where the tag begins, unless one of the second kind lies between.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"})}

#: Elements that are never part of an article; those in the second row may lie within a line of text.
_ASIDES = frozenset("head nav aside footer form dialog menu search".split())
_INLINE_ASIDES = frozenset("button select noscript svg object video audio canvas".split())
#: Words in a ``class``, ``id`` or ``role`` that name parts of a page beside the article.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored sponsors promo promotion promoted banner cookie cookies consent gdpr "
    "notice notification alert popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager sidebar complementary footer contentinfo masthead comment comments disqus respond replies share sharing social related "
    "recommended recommendations widget widgets toolbar search dialog".split()
)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT = frozenset("has with without no".split())  # "has-sidebar" is about the page


def named_aside(attributes: str) -> bool:
    """Whether an element's names say that it lies beside the article, or it isn't shown."""
    for m in _NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = [w.lower() for w in _WORD.findall(name)]
            if not ASIDE_NAMES.isdisjoint(words) and words[0] not in _LAYOUT:
                return True
    return bool(_HIDDEN.search(attributes))


@dataclass(slots=True)
class Element:
    """``holds_main`` tells whether it is or holds the main element or an article with a first heading."""

    tag: str
    parent: int
    named_aside: bool
    content: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)
    has_text: bool = False
    has_heading: bool = False
    holds_main: bool = False
    digest: int = 0

    @property
    def aside(self) -> bool:
        return self.tag in _ASIDES or (self.named_aside and not self.holds_main)


@dataclass
class Page:
    """``blocks`` are texts in page order, each with the number of the element that holds it."""

    elements: list[Element]
    blocks: list[tuple[str, int]]


class _Reader:
    def __init__(self) -> None:
        self.page = Page([Element("", -1, False)], [])
        self.stack = [0]
        self.open = dict.fromkeys(("", *_BLOCKS), 0)
        self.pieces: list[str] = []
        self.muted: Counter[str] | None = None  # what is open in an aside within a line

    def end_block(self) -> None:
        words = " ".join("".join(self.pieces).split()) if self.pieces else ""
        self.pieces.clear()
        if words:
            self.page.blocks.append((words, self.stack[-1]))
            here = self.page.elements[self.stack[-1]]
            here.content.update(b"\0" + words.encode("utf-8", "replace"))
            here.has_text = True

    def close(self) -> None:
        done = self.page.elements[self.stack.pop()]
        self.open[done.tag] -= 1
        done.digest = done.content.intdigest() - (1 << 63)
        done.holds_main = done.holds_main or done.tag == "main" or (done.tag == "article" and done.has_heading and not done.named_aside)
        if done.parent >= 0 and done.has_text:
            above = self.page.elements[done.parent]
            above.has_text = True
            above.has_heading = above.has_heading or done.has_heading or done.tag == "h1"
            above.holds_main = above.holds_main or done.holds_main
            above.content.update(f"\1{done.tag} {done.digest}".encode())

    def close_through(self, tags: set[str], within: set[str] = frozenset()) -> None:
        """Close up to the innermost open element of ``tags``, unless one of ``within`` lies inside it."""
        for k in range(len(self.stack) - 1, 0, -1):
            tag = self.page.elements[self.stack[k]].tag
            if tag in tags:
                while len(self.stack) > k:
                    self.close()
            if tag in tags or tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID:
            self.pieces.append(" " if tag in _GAPS else "")
        elif self.muted is not None:
            self.muted[tag] += 1
        elif tag in _BLOCKS:
            self.end_block()
            if self.open["p"]:
                self.close_through({"p"}, {"table"})
            if tag in _ENDS and any(self.open[t] for t in _ENDS[tag][0]):
                self.close_through(*_ENDS[tag])
            named = tag not in ("html", "body") and len(attributes) > 4 and named_aside(attributes)
            self.page.elements.append(Element(tag, self.stack[-1], named))
            self.stack.append(len(self.page.elements) - 1)
            self.open[tag] += 1
        elif (tag in _INLINE_ASIDES or (len(attributes) > 4 and named_aside(attributes))) and not attributes.endswith("/"):
            self.muted = Counter([tag])

    def end(self, tag: str) -> None:
        if self.muted is not None:
            if self.muted[tag]:
                self.muted[tag] -= 1
                if not self.muted.total():
                    self.muted = None
                return
            if not self.open.get(tag):
                return
            self.muted = None  # left open: it ends with the element around it
        if tag in _BLOCKS:
            self.end_block()
            if self.open[tag]:
                self.close_through({tag})


def read(html: str) -> Page:
    """The page's elements, each after its parent, with a hash of the tags and texts in it.

    Tags that only format text are passed over.  An element left open ends with the one
    around it, a paragraph also where the next block begins.
    """
    reader, at = _Reader(), 0
    for m in _TOKEN.finditer(html):
        if m.start() > at and reader.muted is None:
            reader.pieces.append(unescape(html[at : m.start()]))
        at = m.end()
        if m["tag"]:
            if m["end"]:
                reader.end(m["tag"].lower())
            else:
                reader.start(m["tag"].lower(), m["attributes"])
    if reader.muted is None:
        reader.pieces.append(unescape(html[at:]))
    reader.end_block()
    while reader.stack:
        reader.close()
    return reader.page
