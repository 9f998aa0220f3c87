"""Main text of web pages by wrapper induction: the pages of one host show what is template and what is content.

Pages of a host share a template. Their element trees are aligned by simple tree matching, which pairs elements of one
name below paired parents. Siblings of one name are merged beforehand, so the largest matching of any number of
trees pairs exactly the elements with equal paths, and grouping by path aligns all pages of a host at once, however
many they are. Text that is the same on nearly all pages is template; the rest varies. The host's wrapper
is its template text and its content slot, the element that holds the varying running text, and it is applied to every page.

Menus, comments and adverts vary too; they are known by their tags and class names and never count.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupanel.llm.staging import staged

FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea",
                  "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas", "head", "title"}
# Whole class names, ids and roles of furniture.
FURNITURE_NAMES = {
    "nav", "navbar", "navigation", "menu", "main-menu", "breadcrumb", "breadcrumbs", "pagination", "header", "site-header", "masthead",
    "banner", "footer", "site-footer", "contentinfo", "sidebar", "aside", "complementary", "widget", "related", "related-posts",
    "notice", "cookie", "cookies", "cookie-banner", "cookie-notice", "consent", "popup", "modal", "newsletter", "subscribe",
    "ad", "ads", "advert", "adverts", "advertisement", "ad-slot", "sponsor", "sponsored", "promo", "share", "share-buttons", "social",
    "comment", "comments", "comment-list", "comments-area", "disqus", "disqus_thread", "replies", "respond", "search"}
# Elements that hold the page's text whatever they are called.
NEVER_FURNITURE = {"html", "body", "main", "article"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
               "i", "img", "input", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span",
               "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that a new block of the same kind closes where the page leaves out the end tag.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = {"article", "main", "section", "div", "td", "th", "li", "body", "blockquote", "ul", "ol", "table", "dl"}
# Elements that may hold the content slot; lists may be menus, and all other blocks are running text.
SLOT_TAGS = {"page", "html", "body", "main", "article", "section", "div", "center", "table", "tbody", "tr", "td", "th"}
LIST_TAGS = {"ul", "ol", "dl"}
# Text is template if at least this share of a host's pages has it. That an element is the same as a whole says more than
# that one of its blocks is, so it takes fewer pages.
TEMPLATE_SHARE = 0.9
ELEMENT_PAGES, BLOCK_PAGES = 2, 5
# The slot is not narrowed further if so much of its text would be lost, or if another element has nearly as much.
TEXT_SHARE, LEAD = 0.1, 1.5
# Elements on fewer of a host's pages have no part in its slot, which bounds the size of a wrapper.
USUAL_SHARE = 0.05
# A large host's pages are dealt over so many parts.
PARTS = 16


class Node:
    """An element; ``items`` are its child nodes and its texts in page order."""

    __slots__ = ("tag", "name", "furniture", "items")

    def __init__(self, tag: str, classes: str = "", others: Iterable[str] = ()):
        """``others`` are ids and roles: they can mark furniture but number elements, so they are no part of the name."""
        found = classes.split()
        self.tag, self.items = tag, []
        self.name = ".".join([tag, *sorted({c for c in found if not any(map(str.isdigit, c))})])
        self.furniture = tag in FURNITURE_TAGS or tag not in NEVER_FURNITURE and not FURNITURE_NAMES.isdisjoint([*found, *others])


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page; copes with missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("page")
        self.open = [self.root]

    def _close(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags`` unless a container lies in between."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in CONTAINERS:
                return

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE_TAGS:
            self._close({"p"})
            self._close(CLOSED_BY_NEXT.get(tag, set()))
        values = {k: v.lower() for k, v in attrs if v}
        node = Node(tag, values.get("class", ""), (values.get("id"), values.get("role")))
        self.open[-1].items.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE_TAGS and self.open[i].tag not in INLINE_TAGS:
                return

    def handle_data(self, data):
        self.open[-1].items.append(data)


def parse(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def page_blocks(html: str | None) -> tuple[list[tuple[str, str]], Counter[str]]:
    """The path and text of every block of a page in page order, without furniture, and how many elements each
    path has. A path names the elements from the root down, separated by spaces."""
    blocks: list[tuple[str, str]] = []
    run: list[str] = []
    paths = ["page"]
    elements = Counter(paths)

    def end_block():
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            blocks.append((paths[-1], text))

    # An explicit stack: pages may nest deeper than Python's calls.
    stack, inline = [iter(parse(html).items)], [False]
    while stack:
        item = next(stack[-1], None)
        if item is None:
            stack.pop()
            if not inline.pop():
                end_block()
                paths.pop()
        elif isinstance(item, str):
            run.append(item)
        elif item.tag == "br":
            run.append(" ")
        elif item.furniture:
            if item.tag not in INLINE_TAGS:
                end_block()
        else:
            inline.append(item.tag in INLINE_TAGS)
            if not inline[-1]:
                end_block()
                paths.append(f"{paths[-1]} {item.name}" if len(paths) < 100 else paths[-1])
                elements[paths[-1]] += 1
            stack.append(iter(item.items))
    return blocks, elements


def digest(texts: Iterable[str]) -> int:
    return zlib.crc32("\n".join(texts).encode("utf-8", "surrogatepass"))


def content_slot(sizes: dict[str, int], elements: dict[str, int]) -> str:
    """The path of the element that holds the running text, given the size of the varying text and the number of elements
    at each path.

    Starts at the root and steps into the element with the most text, until that would lose running text or a heading
    beside it. An article is never narrowed; several articles on a page are teasers if a single element is longer.
    """
    inside: Counter[str] = Counter()
    children: dict[str, set[str]] = {}
    for path, size in sizes.items():
        names = path.split(" ")
        for i in range(1, len(names) + 1):
            inside[" ".join(names[:i])] += size
            if i > 1:
                children.setdefault(" ".join(names[:i - 1]), set()).add(" ".join(names[:i]))
    tag = lambda path: path.rsplit(" ", 1)[-1].split(".")[0]
    each = lambda path: inside[path] / max(1, elements.get(path, 1))
    slot = "page"
    while tag(slot) != "article":
        below = children.get(slot, set())
        options = sorted((p for p in below if tag(p) in SLOT_TAGS), key=lambda p: (-each(p), p))
        text = [p for p in below if tag(p) not in SLOT_TAGS | LIST_TAGS]
        beside = sizes.get(slot, 0) + sum(inside[p] for p in text)
        if not options or beside > TEXT_SHARE * inside[slot] or any(tag(p) == "h1" for p in text):
            break
        best, *others = options
        repeated = lambda p: tag(p) == "article" and elements.get(p, 1) > 1.5 * elements.get(best, 1)
        if any(LEAD * each(p) > each(best) and not repeated(p) for p in others):
            break
        slot = best
    return slot


def main_text(html: str | None, slot: str | None, template: set[tuple[str, int]]) -> str:
    """The text of a page in its host's ``slot``, without the host's ``template`` (path and digest of blocks and of whole
    elements). A page that lacks the slot is read by its own. Blocks are separated by a line feed."""
    blocks, elements = page_blocks(html)
    texts: dict[str, list[str]] = {}
    for path, text in blocks:
        texts.setdefault(path, []).append(text)
    constant = {path for path, found in texts.items() if (path, digest(found)) in template}
    blocks = [(path, text) for path, text in blocks if path not in constant and (path, digest([text])) not in template]
    within = lambda slot: [text for path, text in blocks if f"{path} ".startswith(f"{slot} ")]
    found = within(slot) if slot else []
    if not found and blocks:
        sizes: Counter[str] = Counter()
        for path, text in blocks:
            sizes[path] += len(text)
        found = within(content_slot(sizes, elements))
    return "\n".join(found)


def dealt_join(rows: DataFrame, hosts: DataFrame, *by: str) -> DataFrame:
    """``rows`` with their host's row of ``hosts``; each host's rows are dealt over PARTS parts by a hash of ``by``."""
    parts = F.explode(F.array(*[F.lit(i).cast("long") for i in range(PARTS)])).alias("part")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*by), F.lit(PARTS)))
    return dealt.join(hosts.select("*", parts), ["host", "part"], "left").drop("part")


def host_wrappers(rows: DataFrame) -> DataFrame:
    """host, slot and template (array of path and digest) of the pages ``rows`` (host, html)."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                blocks, elements = page_blocks(html.as_py())
                page = digest(text for _, text in blocks)
                texts: dict[str, list[str]] = {}
                for path, text in blocks:
                    texts.setdefault(path, []).append(text)
                for path, found in texts.items():
                    out.append((host, page, path, digest(found), True, sum(map(len, found)), 0))
                    out += [(host, page, path, digest([text]), False, len(text), 0) for text in set(found) if len(found) > 1]
                out += [(host, page, path, None, True, 0, n) for path, n in elements.items()]
            columns = list(zip(*out)) or [()] * 7
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["host", "page", "path", "digest", "whole", "size", "elements"])

    found = rows.mapInArrow(outline, "host string, page long, path string, digest long, whole boolean, size long, elements long")
    keys = ["host", "path", "digest", "whole"]
    # Copies of a page count once; then every text of a host shrinks to one row.
    texts = found.groupBy(*keys, "page").agg(F.max("size").alias("size"), F.max("elements").alias("elements")) \
        .groupBy(*keys).agg(F.count("*").alias("pages"), F.sum("size").alias("size"), F.sum("elements").alias("elements"))
    texts = staged(texts, "page-texts")
    # Every page has the root element, so its row counts the host's pages.
    hosts = texts.where("path = 'page' AND digest IS NULL").select("host", F.col("pages").alias("all_pages"))
    texts = dealt_join(texts, hosts, "path", "digest")
    enough = F.when(F.col("whole"), ELEMENT_PAGES).otherwise(BLOCK_PAGES)
    constant = F.col("digest").isNotNull() & (F.col("pages") >= F.greatest(enough, TEMPLATE_SHARE * F.col("all_pages")))
    texts = texts.withColumn("constant", constant)
    template = texts.where("constant").groupBy("host").agg(F.collect_list(F.struct("path", "digest")).alias("template"))
    paths = texts.where("whole").groupBy("host", "path").agg(
        F.sum(F.when(F.col("constant"), 0).otherwise(F.col("size"))).alias("size"), F.sum("elements").alias("elements"),
        F.max(F.when(F.col("digest").isNull(), F.col("pages") / F.col("all_pages"))).alias("share"))

    @F.udf("string")
    def slot(paths):  # once per host, over its usual elements
        return content_slot({p.path: p.size for p in paths if p.size}, {p.path: p.elements for p in paths})

    slots = paths.where(F.col("share") >= USUAL_SHARE).groupBy("host").agg(F.collect_list(F.struct("path", "size", "elements")).alias("paths"))
    return staged(slots.select("host", slot("paths").alias("slot")).join(template, "host", "left"), "page-wrappers")


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """page_id, url and text of every page; text is empty where a page has none.

    A null page counts as empty, and pages without a host form one group. A host with a single page, or with copies of
    one page only, has nothing to compare; its pages are read by their slot alone. Repeated rows are each returned;
    pages of any length are read whole; an empty table gives no rows; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"), host.alias("host"),
                        F.col(html_column).alias("html"))
    wrappers = host_wrappers(rows.select("host", "html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, set[tuple[str, int]]] = {}
        for batch in batches:
            texts = []
            for host, html, slot, template in zip(*(batch.column(c) for c in ("host", "html", "slot", "template"))):
                host = host.as_py()
                if host not in known:
                    known.clear()  # pages mostly come host by host
                    known[host] = {(t["path"], t["digest"]) for t in template.as_py() or []}
                texts.append(main_text(html.as_py(), slot.as_py(), known[host]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    id_type = rows.schema["page_id"].dataType.simpleString()
    return dealt_join(rows, wrappers, "page_id", "url").select("page_id", "url", "host", "html", "slot", "template") \
        .mapInArrow(extract, f"page_id {id_type}, url string, text string")
