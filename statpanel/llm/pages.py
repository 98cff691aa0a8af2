"""Text blocks of HTML pages, and labelled pages to learn from.

A block is the text between two block-level tags, with the elements it lies in.
Scripts, styles and other elements that never show text are left out.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter output q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    # Parts of formulas.
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle mpadded "
    "annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg annotation annotation-xml iframe object canvas audio video select textarea datalist".split())
# What may stand in a head; anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("base link meta noframes noscript script style template title".split())
# Elements that end when a sibling of the same kind starts.
SIBLINGS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)
SCOPES = frozenset("article aside body div fieldset footer form header html main nav ol section table ul dl td th".split())
CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*\Z")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass
class Block:
    text: str
    inside: tuple[str, ...]  # names of the elements around it, and words of their class, id and role
    linked: int  # characters of its text that belong to links


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = self.links = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = tuple(dict.fromkeys(n for _, found in self.open for n in found))
            self.blocks.append(Block(text, names, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def pop_to(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[depth:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.pop_to(len(self.open) - 1)

    def close_open(self, tags: tuple[str, ...]) -> None:
        """End the innermost open element of these kinds, unless another container lies between."""
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in tags:
                return self.pop_to(depth)
            if tag in SCOPES:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag != "br":
            self.end_block()
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ("br", "wbr"):
            self.parts.append(" " if tag == "br" else "")
        if tag in ENDS_PARAGRAPH:
            self.close_open(("p",))
        if tag in SIBLINGS:
            self.close_open(SIBLINGS[tag])
        if tag in VOID:
            return
        words = {w.lower() for k, v in attrs if v and k in ("class", "id", "role") for w in NAME.findall(v)}
        self.open.append((tag, (tag, *("." + w for w in sorted(words)))))
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "a", "b", "i", "span"):  # HTML ignores the slash on these
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                return self.pop_to(depth)
            if tag in INLINE and self.open[depth][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in page order; none for null. A tag cut off by the page's end is no text."""
    reader = _Reader()
    reader.feed(CUT_TAG.sub("", html or ""))
    reader.close()
    reader.end_block()
    return reader.blocks


# How pages mark what is not their main text: element, and words of class or id.
AROUND = [
    ("nav", ""), ("nav", "main-menu"), ("header", ""), ("header", "site-header"), ("footer", ""), ("footer", "site-footer"),
    ("aside", ""), ("aside", "sidebar"), ("form", ""), ("form", "search newsletter"), ("menu", ""), ("dialog", "modal"),
    *(("div", c) for c in (
        "ad", "ads", "advert", "advertisement", "ad-banner", "sponsored", "promo", "banner", "sidebar", "side", "widget", "menu",
        "navbar", "navigation", "breadcrumb", "breadcrumbs", "header", "top-bar", "footer", "copyright", "cookie-notice", "cookies",
        "consent", "notice", "alert", "popup", "modal", "subscribe", "newsletter", "signup", "login", "share", "social", "related",
        "recommended", "more-stories", "tags", "pagination", "pager", "comments", "comment", "comment-list", "disqus", "replies",
        "reply", "reviews", "respond", "legal", "disclaimer", "toolbar", "search")),
    ("section", "comments"), ("section", "related"), ("section", "newsletter"), ("ul", "menu"), ("ul", "breadcrumb"),
    ("ol", "comment-list"), ("ul", "comments"), ("ul", "pagination"), ("p", "advert"), ("p", "copyright"), ("p", "notice"),
]
MAIN = [
    ("article", ""), ("article", "post"), ("main", ""), ("main", "content"),
    *(("div", c) for c in ("content", "main", "article", "article-body", "post", "entry-content", "story", "text", "body", "page", "")),
    ("section", "article"), ("section", ""), ("td", "content"),
]


def labelled_pages(n: int = 1500, seed: int = 0) -> Iterator[list[tuple[Block, int]]]:
    """Made-up pages whose blocks are labelled 1 for main text and 0 for the rest.

    Pages combine the ways of marking in ``AROUND`` and ``MAIN``, also with parts
    of the first kind inside the main element, and with pages of loose
    paragraphs, so that the text's own look counts where markup says nothing.
    """
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def element(tag: str, name: str, inner: str) -> str:
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    def other() -> str:
        tag, name = rng.choice(AROUND)
        if tag in ("ul", "ol") or rng.random() < 0.3:
            linked = rng.random() < 0.8 and "comment" not in name
            items = [words(1, 4) if linked else words(3, 40) for _ in range(rng.randint(2, 8))]
            inner = "".join(f'<li><a href="#">{i}</a></li>' if linked else f"<li>{i}</li>" for i in items)
            return element(tag, name, inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>")
        inner = words(2, 60) + rng.choice((".", "", "!"))
        if tag == "p" or rng.random() < 0.5:
            return element(tag, name, inner)
        heading = f"<h{rng.randint(1, 4)}>{words(1, 6)}</h4>" if rng.random() < 0.5 else ""
        return element(tag, name, heading + f"<p>{inner}</p>" * rng.randint(0 if heading else 1, 3))

    def own() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p>{words(1, 9) if rng.random() < 0.3 else words(10, 120)}.</p>"
        if kind < 0.85:
            return f"<h{rng.randint(2, 4)}>{words(1, 9)}</h2>"
        if kind < 0.92:
            return "<ul>" + "".join(f"<li>{words(2, 20)}</li>" for _ in range(3)) + "</ul>"
        return element(rng.choice(("blockquote", "pre", "figcaption", "td", "div")), "", words(3, 50))

    for _ in range(n):
        tag, name = rng.choice(MAIN)
        title = f"<h1>{words(1, 12)}</h1>"
        inside = [title if rng.random() < 0.8 else "", *(own() for _ in range(rng.randint(1, 12)))]
        marks = [1] * len(inside)
        for _ in range(rng.choice((0, 0, 1, 2))):
            at = rng.randint(1, len(inside))
            inside.insert(at, other())
            marks.insert(at, 0)
        before, after = ([other() for _ in range(rng.randint(0, 4))] for _ in range(2))
        # Each part is read on its own within its surroundings, which gives its blocks their label.
        page = []
        for part in before:
            page += [(b, 0) for b in read_blocks(f"<html><body>{part}")]
        for part, mark in zip(inside, marks, strict=True):
            page += [(b, mark) for b in read_blocks("<html><body>" + element(tag, name, part))]
        for part in after:
            page += [(b, 0) for b in read_blocks(f"<html><body>{part}")]
        yield page
