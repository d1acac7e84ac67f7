"""Main text of web pages, by a consensus of each host's pages.

Pages of a host share a layout. Every page proposes the container that holds its
text, as a path of tags and classes with numbers left out. The path that most
pages of the host propose is then used for all of them, so a short article or a
long notice on one page doesn't mislead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlayer.llm.tables import saved

#: Up to this many hosts (some 100 bytes each) are sent to every executor; the pages of more are joined by a shuffle.
BROADCAST_HOSTS = 500_000

#: The last steps of a path that tell containers apart.
PATH_STEPS = 12
#: Tags that may hold an article, and those that say so.
BOXES = set("html body main article section div center td".split())
ARTICLES = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")

#: A comment, an element whose content is no text, another declaration, or a tag; the page's end may cut off any of them.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMED = re.compile(r"""\b(class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.IGNORECASE)
#: Tags within a line of text, tags without content, and tags whose text is never part of an article.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = set("head nav header footer aside menu button select dialog iframe object".split())
#: Names in a class, id or role that mark what stands around an article. The first never hold one, however long they are.
FOREIGN = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus replies respond "
    "cookie cookies consent newsletter subscribe subscription share sharing related recommended".split()
)
AROUND = FOREIGN | set(
    "banner nav navbar navigation menu menubar breadcrumb breadcrumbs header masthead footer sidebar aside widget widgets notice notices alert popup modal "
    "overlay signup login social search toolbar pagination pager form".split()
)
#: Words that may stand beside these in a longer name, such as site-header; has-sidebar or entry-header mark nothing.
NEUTRAL = set("site global top bottom left right main primary secondary box bar block area slot container wrapper wrap inner list section item items link links icons buttons posts articles stories".split())
#: Open tags that end with the next one of the same kind, and what they stay within.
SIBLINGS = {"p": (), "li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}


@lru_cache(maxsize=1 << 16)
def mark(name: str) -> frozenset[str]:
    """The words of a class, id or role that mark it as standing around an article; none if it also has others."""
    words = frozenset(re.findall(r"[^\W\d_]+", name))
    return words & AROUND if words <= AROUND | NEUTRAL else frozenset()


class Node:
    """An element and what the search for the article notes on it."""

    __slots__ = ("tag", "parent", "path", "around", "marked", "foreign", "frame", "box", "chars", "direct", "titles", "articles", "inner", "inside")

    def __init__(self, tag: str, parent: Node | None, attributes: str = ""):
        named = {k.lower(): unescape(v.strip("\"'")).lower() for k, v in reversed(NAMED.findall(attributes))} if attributes else {}
        marks = set().union(*map(mark, " ".join(named.values()).split())) if named and tag not in ("html", "body", *ARTICLES) else set()
        classes = ".".join(sorted(re.sub(r"\d+", "0", named.get("class", "")).split()))
        self.tag, self.parent, self.inner, self.inside = tag, parent, None, False
        self.chars, self.direct, self.titles, self.articles = 0, 0, 0, int(tag in ARTICLES)
        self.around = bool(parent and parent.around) or tag in OUTSIDE
        self.marked, self.foreign, self.frame = bool(marks) or tag == "form", bool(marks & FOREIGN), False
        steps = f"{parent.path}/{tag}" + (f".{classes}" if classes else "") if parent else ""
        self.path = steps if steps.count("/") <= PATH_STEPS else steps[steps.index("/", 1) :]
        self.box = self if parent is None or tag in BOXES else parent.box


def letters(text: str) -> int:
    return sum(map(str.isalnum, text))


def blocks(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """All elements, and every block of text with the element it stands in, both in page order.

    Text that stands around articles is left out. ``direct`` of an element counts
    the characters of its blocks, without those that are nothing but links.
    """
    at, found, text, links, linked, end = Node("", None), [], [], [], False, 0
    nodes = [at]

    def finish() -> None:
        if text:
            if not at.around and (line := " ".join(unescape("".join(text)).split())):
                found.append((at, line))
                if not links or at.tag in HEADINGS or letters(line) > letters(unescape("".join(links))):
                    at.direct += len(line)
            text.clear()
        links.clear()

    for tag in MARKUP.finditer(html):
        if tag.start() > end:
            text.append(html[end : tag.start()])
            if linked:
                links.append(text[-1])
        end = tag.end()
        if not (name := (tag[3] or "").lower()):
            continue
        linked = not tag[2] if name == "a" else linked and name in INLINE
        if name in EMPTY:
            if name in ("br", "hr"):
                text.append("\n")
        elif tag[2]:
            node = at
            while node is not None and node.tag != name:
                node = node.parent
            if node is not None and node.parent is not None:
                finish()
                at = node.parent
        elif name not in INLINE:
            finish()
            if name in SIBLINGS or at.tag == "p":
                node, kind = at, name if name in SIBLINGS else "p"
                while node.parent is not None and node.tag != kind and node.tag not in SIBLINGS[kind] and (kind != "p" or node.tag in INLINE):
                    node = node.parent
                at = node.parent if node.tag == kind else at
            at = Node(name, at, tag[4])
            nodes.append(at)
        elif tag[4] and (node := Node(name, at, tag[4])).marked and not at.around:
            finish()
            at = node
            nodes.append(at)
    text.append(html[end:])
    finish()
    return nodes, within_frames(nodes, found)


def within_frames(nodes: list[Node], found: list[tuple[Node, str]]) -> list[tuple[Node, str]]:
    """The blocks that are in no marked element, other than one around the article.

    That is one with the main element, with the longest article element of a page
    that has no main element, or with most of the page's text.
    """
    if not any(node.marked for node in nodes):
        return found
    sizes = dict.fromkeys(nodes, 0)
    for node, line in found:
        sizes[node] += len(line)
    for node in reversed(nodes[1:]):
        if not node.foreign:
            sizes[node.parent] += sizes[node]
    beyond = set()  # in comments, adverts and the like
    for node in nodes[1:]:
        if node.foreign or node.parent in beyond:
            beyond.add(node)
    articles = [node for node in nodes if node.tag == "article" and node not in beyond and not node.around]
    mains = [node for node in nodes if node.tag == "main" and not node.around]
    for node in mains or sorted(articles, key=sizes.get)[-1:]:
        while node is not None and not node.frame:
            node.frame, node = True, node.parent
    for node in nodes[1:]:
        most = not node.foreign and 2 * sizes[node] > sizes[nodes[0]]
        node.around = node.around or node.parent.around or (node.marked and not node.frame and not most)
        if node.around:
            node.direct = 0
    return [(node, line) for node, line in found if not node.around]


def best_container(nodes: list[Node], found: list[tuple[Node, str]]) -> str | None:
    """The path of the narrowest container that holds the whole article; null if there is no text.

    The search goes inward from the page and ends at an article or main element.
    On its way it leaves behind only blocks of links, and boxes beside the one with
    all article and main elements, unless they hold a title.
    """
    for node in reversed(nodes[1:]):  # from the inside out
        node.titles += node.tag == "h1" and node.direct > 0
        outer = node.parent
        outer.titles += node.titles
        outer.articles += node.articles
        if node.box is not node:
            outer.direct += node.direct
            outer.chars += node.chars
            inner = node.inner
        else:
            node.chars += node.direct
            outer.chars += node.chars
            inner = node
        if inner is not None and (outer.inner is None or inner.chars >= outer.inner.chars):
            outer.inner = inner
    best = nodes[0]
    best.chars += best.direct
    while best.tag not in ARTICLES and (inner := best.inner) is not None and inner.chars:
        beside = not best.direct and inner.articles and (inner.articles, inner.titles) == (best.articles, best.titles)
        if inner.chars < best.chars and not beside:
            break
        best = inner
    return best.path if found else None


def main_text(html: str | None, path: str | None) -> str:
    """The text within containers of this ``path``, or within the page's own best one if it has none."""
    nodes, found = blocks(html or "")

    def within(path: str | None) -> list[str]:
        for node in nodes:
            node.inside = node.path == path or (node.parent is not None and node.parent.inside)
        return [line for node, line in found if node.inside]

    return "\n\n".join((within(path) if path is not None else []) or within(best_container(nodes, found)))


def host(url: Column) -> Column:
    """The host of a URL in lower case, or an empty string."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """Per ``host`` the ``path`` that most of its pages propose; of equal ones the first by name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(*blocks(html.as_py() or "")) for html in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    proposed = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(run, "host string, path string")
    votes = proposed.where("path is not null").groupBy("host", "path").count()
    return votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), "path")).alias("path"))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space within a block becomes one space, and blocks are joined by an
    empty line. A page without text, also a null one, gives an empty text. Pages
    without a host are one host. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py(), path.as_py()) for html, path in zip(batch.column(2), batch.column(3), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", host(F.col("url")).alias("host"))
    paths = saved(host_paths(pages), "html")
    # so that the pages of a large host stay spread over the tasks
    paths = F.broadcast(paths) if paths.count() <= BROADCAST_HOSTS else paths
    placed = rows.join(paths, "host", "left").select("page_id", "url", "html", "path")
    return placed.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
