"""The main text of web pages, without the templates of their hosts.

A text's place is the chain of elements around it, with their names. Texts are counted by
place over all pages of a host: one that stands in the same place on nearly all pages that
have the place is the host's template. The main text of a page is all the rest, but for
blocks that by their element or name hold navigation, adverts, forms, comments and the like.
Text within an article element is never taken for template, since pages that repeat each
other's articles would lose them. A place on too few pages proves nothing, and its texts stay.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venue_analytics.llm.page_tree import Block, read_page
from venue_analytics.llm.tables import ready_for_texts, written

#: Share of the pages with a place that must repeat a text there for it to be template.
CONSTANT = 0.8
#: Different pages that must have a text in the same place for it to be template.
FEWEST = 3

ARTICLE = {"article", "main"}
#: Left out wherever they stand, by element and by name: menus, forms, adverts, comments,
#: footers, sidebars and notices.
LEFT_OUT = set("nav form button select menu footer aside dialog".split())
LEFT_OUT_NAMES = set("""
ad ads advert adverts advertisement advertisements advertising adsbygoogle banner sponsor sponsored
promo promotion comment comments reply replies disqus respond
form newsletter subscribe signup login search
nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar
cookie cookies consent notice notices popup modal overlay sidebar aside footer copyright
""".split())
#: Left out only outside an article, where they are the site's and not the text's.
OUTSIDE_ONLY = set("head header".split())
OUTSIDE_ONLY_NAMES = set("""
header masthead topbar hidden share sharing social related recommended widget
""".split())
#: Words that a name can have besides and still name the same thing, as in comment-list.
FILLING = set("""
area bar block body bottom box container inner item left links list main outer post primary right
secondary section site slot top unit wrap wrapper
""".split())
#: Their names tell what the text is about, not what part of the page they are.
NAMED_BY_TOPIC = ARTICLE | {"html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Links can be most of these, too; elsewhere a text of links is a menu.
PROSE = HEADINGS | {"p", "blockquote", "figcaption", "dd", "td"}
#: Their ids are targets of links, made from the words of a heading.
LINK_TARGETS = HEADINGS | {"section"}


@lru_cache(maxsize=10_000)
def _tells(name: str, inside: bool) -> bool:
    """Whether a whole name, not just a word in it, says that a block is to be left out."""
    if name == "post-header":  # holds the title
        return False
    words = {w for w in name.split("-") if len(w) > 1} - FILLING
    return bool(words) and words <= (LEFT_OUT_NAMES if inside
                                     else LEFT_OUT_NAMES | OUTSIDE_ONLY_NAMES)


def _left_out(block: Block, inside: bool) -> bool:
    if block.label in LEFT_OUT or not inside and block.label in OUTSIDE_ONLY:
        return True
    if block.label in NAMED_BY_TOPIC:
        return False
    ids = frozenset() if inside or block.label in LINK_TARGETS else block.ids
    # A section of an article can be about a menu; it isn't one.
    topics = {"menu"} if inside and block.label == "section" else set()
    return any(_tells(name, inside) for name in (block.names | ids) - topics)


def _key(*parts: object) -> int:
    """A number that is the same in every process."""
    digest = blake2b("\0".join(map(str, parts)).encode("utf-8", "surrogatepass"), digest_size=8)
    return int.from_bytes(digest.digest(), "little", signed=True)


def slots(page: Block) -> Iterator[tuple[str, int | None, bool]]:
    """The runs of text of a page that are not left out, in order: text, place, is a heading.

    Text inside an article has no place. Outside, runs made mostly of links are menus, unless
    they stand in an element for prose.
    """
    waiting = [(page, "", 0, False)]
    while waiting:
        block, around, place, inside = waiting.pop()
        if block.label == "#text":
            if inside or around in PROSE or 2 * block.linked <= len(block.text):
                yield block.text, None if inside else place, around in HEADINGS
        elif not _left_out(block, inside):
            inside = inside or block.label in ARTICLE
            place = place if inside else _key(place, block.label, *sorted(block.names))
            waiting += [(b, block.label, place, inside) for b in reversed(block.blocks)]


def places(source: str | None) -> set[tuple[int, int]]:
    """The places of a page that can hold template, each with the key of a text there."""
    return {(place, _key(place, text)) for text, place, _ in slots(read_page(source))
            if place is not None}


def induce(pages: list[str]) -> set[int]:
    """The template of one host's pages: the keys of its texts."""
    found = [places(p) for p in set(pages)]
    having = Counter(place for page in found for place in {place for place, _ in page})
    texts = Counter(text for page in found for text in page)
    return {key for (place, key), n in texts.items()
            if n >= max(FEWEST, CONSTANT * having[place])}


def main_text(source: str | None, template: Container[int] = ()) -> str:
    """All text of a page that is neither template nor left out, joined by a space.

    A heading that all pages have is kept if text of this page follows it.
    """
    kept, headings = [], []
    for text, place, heading in slots(read_page(source)):
        if place is None or _key(place, text) not in template:
            kept += [*headings, text]
            headings = []
        else:
            headings = [*headings, text] if heading else []
    return " ".join(kept)


def _template_texts(pages: DataFrame) -> DataFrame:
    """``page, template``: the keys of the template's texts on each page that has any.

    Counts as ``induce`` does, for all hosts at once. ``page`` is a hash of host and source,
    so copies of a page count once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(page, host, *found) for page, host, source in
                    zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html")))
                    for found in places(source)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)],
                ["page", "host", "place", "key"])

    found = written(pages.where("html IS NOT NULL")
                    .select("page", F.xxhash64("host").alias("host"), "html")
                    .mapInArrow(find, "page bigint, host bigint, place bigint, key bigint")
                    .distinct())
    having = (found.select("page", "host", "place").distinct()
              .groupBy("host", "place").agg(F.count(F.lit(1)).alias("having")))
    template = (found.groupBy("host", "place", "key").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= FEWEST).join(having, ["host", "place"])
                .where(F.col("n") >= CONSTANT * F.col("having")))
    return (found.join(template, ["host", "place", "key"], "left_semi")
            .groupBy("page").agg(F.collect_list("key").alias("template")))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every page; a NULL or empty page has an empty text.

    Pages whose URL names no host count as one host's.
    """
    ready_for_texts(pages.sparkSession)
    host = F.coalesce(F.lower(F.try_parse_url("url", F.lit("HOST"))), F.lit(""))
    pages = (pages.select("page_id", "url", "html", host.alias("host"))
             .withColumn("page", F.xxhash64("host", "html")))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), frozenset(t.as_py() or ()))
                     for h, t in zip(batch.column("html"), batch.column("template"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.join(_template_texts(pages), "page", "left")
            .select("page_id", "url", "html", "template")
            .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars bigint"))
