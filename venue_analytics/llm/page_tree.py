"""Web pages as trees of blocks, read leniently."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|"
                    r"[^'\">])*)>", re.S)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
             "math mfrac mi mn mo mrow ms msqrt mstyle msub msubsup msup mtext semantics".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg",
       "annotation", "annotation-xml"}
#: What an opening tag closes if it is still open, unless one of the fences stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
FENCES = {"ul", "ol", "dl", "table"}


@dataclass
class Block:
    """An element with its blocks in order, or (label ``#text``) a run of text.

    ``names`` are its classes and role, each as its words joined by hyphens; ``ids`` is its id.
    """

    label: str
    names: frozenset[str] = frozenset()
    ids: frozenset[str] = frozenset()
    text: str = ""
    linked: int = 0
    blocks: list[Block] = field(default_factory=list)


class _Builder:
    def __init__(self) -> None:
        self.root = Block("#page")
        self.open = [self.root]
        self.labels: Counter[str] = Counter()  # of the open elements
        self.text: list[str] = []
        self.linked = self.links = 0

    def end_text(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.open[-1].blocks.append(Block("#text", text=text, linked=self.linked))
        self.text, self.linked = [], 0

    def add_text(self, raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            self.text.append(text)
            if self.links:
                self.linked += len(text)

    def close(self, tags: set[str], fences: set[str] = FENCES) -> None:
        """End the last open element with one of the tags, unless a fence stands after it."""
        if not any(self.labels[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            label = self.open[depth].label
            if label in tags:
                self.labels.subtract(block.label for block in self.open[depth:])
                del self.open[depth:]
                return
            if label in fences:
                return

    def start(self, tag: str, attributes: str) -> None:
        self.end_text()
        self.links = 0
        self.close({"p"})
        if tag in CLOSES:
            self.close(CLOSES[tag])
        if tag in VOID:
            return
        names, ids = set(), set()
        for kind, *value in _NAMES.findall(attributes):
            (ids if kind.lower() == "id" else names).update(
                name for word in "".join(value).lower().split()
                if (name := re.sub(r"[^a-z]+", "-", word).strip("-")))
        if attributes and _HIDDEN.search(re.sub(r"=\s*\"[^\"]*\"", lambda m: m[0] if "none" in m[0]
                                                else "", attributes)):
            names.add("hidden")
        self.open.append(Block(tag, frozenset(names), frozenset(ids)))
        self.open[-2].blocks.append(self.open[-1])
        self.labels[tag] += 1

    def end(self, tag: str) -> None:
        self.end_text()
        self.links = 0
        self.close({tag}, set())


def read_page(source: str | None) -> Block:
    """The blocks of a page; character references are decoded and white space collapsed.

    Inline elements are part of the text around them. Tags that are never closed end with
    the next block of their kind, or with the page.
    """
    source = source or ""
    page, at = _Builder(), 0
    while match := _TOKEN.search(source, at):
        page.add_text(source[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if tag == "a":
                page.links = max(0, page.links - 1)
            elif tag not in INLINE:
                page.end(tag)
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag == "br":
            page.text.append(" ")
        elif tag == "a":
            page.links += 1
        elif tag not in INLINE:
            page.start(tag, match[3])
    page.add_text(source[at:])
    page.end_text()
    return page.root
