"""The main text of web pages, by wrappers learned from pages of one host.

Every page is parsed once, into blocks of text and the elements around them.
Pages of one host with the same parts below ``<body>`` share a layout. For each
layout, some of its pages are aligned by simple tree matching: text that aligned
nodes share belongs to the template, text that differs fills its slots. The
smallest element that holds all varying text, and most of the text, is the
layout's content slot. Blocks inside it that nearly all pages of the layout
repeat are template as well and are left out one by one.

Menus, adverts, comments and the like are never content, wherever they stand, but
an element that is only named like one and holds the page's article is. A page
without its layout's slot gives its article or, failing that, its body.

All work on a page grows in step with its length, however deep, wide or
badly closed its elements are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilmart.llm.url_rules import host
from perilmart.session import written

#: Different pages of a layout that are aligned to find its slot.
ALIGNED_PAGES = 6
#: A block is template if so many different pages of its layout, and this share of them, have it.
TEMPLATE_PAGES, TEMPLATE_SHARE = 5, 0.8
#: Up to so many layouts (some 100 bytes each) go to every executor; more are joined by a shuffle.
MAX_BROADCAST_LAYOUTS = 200_000
#: Elements that can be the content slot.
SLOTS = frozenset("body article main section div td".split())

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NEVER = frozenset("head script style template noscript nav footer aside button select textarea iframe svg dialog".split())
BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre section table "
    "tbody td tfoot th thead tr ul".split()
)
_NAME = (
    "(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|cookies?|footer|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|"
    "related|share|sharing|sidebar|sponsor[a-z]*|subscribe|widget)"
)
#: Whole classes and ids of elements that are no content: ``cookie-notice`` and ``ad-2``, but not ``has-sidebar``.
NAMES = re.compile(f"{_NAME}(?:[-_]+(?:{_NAME}|[0-9]+))*")
#: Headers belong to the site unless an article holds them.
HEADERS = re.compile("(?:site|page|top)?[-_]?header|masthead")
ROLES = frozenset("navigation banner contentinfo complementary search alert dialog".split())


class Page(NamedTuple):
    """A page's elements (the first is the root; parents come before their
    children) and its blocks of text with the element of each."""

    names: list[str]
    parents: list[int]
    texts: list[str]
    places: list[int]


class PageReader(HTMLParser):
    """Collects the blocks of text outside ``NEVER`` elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.names, self.tags, self.parents = [""], [""], [0]
        self.out, self.named = [False], [False]  # left out; named like no content
        self.open, self.opened = [0], Counter()
        self.left_out = 0
        self.buffer: list[str] = []
        self.texts: list[str] = []
        self.places: list[int] = []
        self.articles: list[int] = []

    def flush(self) -> None:
        text = " ".join("".join(self.buffer).split())
        self.buffer.clear()
        if text:
            self.texts.append(text)
            self.places.append(self.open[-1])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if any(self.tags[x] == "p" for x in self.open[-4:]):
                self._close("p")
        elif tag == "br":
            self.buffer.append(" ")
        if tag in VOID:
            return
        known = dict(attrs)
        labels = " ".join(filter(None, (known.get("class"), known.get("id")))).lower().split()
        out = tag in NEVER or "hidden" in known
        header = not self.opened["article"] and (tag == "header" or any(map(HEADERS.fullmatch, labels)))
        named = tag not in ("html", "body") and (tag == "form" or header or known.get("role") in ROLES or any(map(NAMES.fullmatch, labels)))
        if out or named:
            self.flush()
        self.names.append(f"{tag}.{known['class']}" if known.get("class") else tag)
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.out.append(out)
        self.named.append(named)
        self.open.append(len(self.names) - 1)
        self.opened[tag] += 1
        self.left_out += out
        if tag in ("article", "main") and not self.left_out:
            self.articles.append(self.open[-1])

    def _close(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        at = len(self.open) - 1
        while self.tags[self.open[at]] != tag:
            at -= 1
        closed = self.open[at:]
        if any(self.named[x] for x in closed):
            self.flush()
        self.left_out -= sum(self.out[x] for x in closed)
        self.opened.subtract(self.tags[x] for x in closed)
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in NEVER:
            self.flush()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.buffer.append(data)

    def _content(self) -> set[int]:
        """Elements named like no content that hold the page's only article or, if all text is in such elements, most of it."""
        if len(self.articles) == 1:
            around, x = set(), self.articles[0]
            while x:
                around.add(x)
                x = self.parents[x]
            return around
        inside = [False] * len(self.names)
        for x in range(1, len(inside)):
            inside[x] = self.named[x] or inside[self.parents[x]]
        if not all(inside[x] for x in self.places):
            return set()
        held = _summed(self.parents, self.places, map(len, self.texts))
        return {x for x, size in enumerate(held) if 2 * size > held[0]}

    def page(self) -> Page:
        """The page without text that is no content and elements that hold none."""
        content = self._content()
        kept = [True] * len(self.names)
        for x in range(1, len(kept)):
            kept[x] = kept[self.parents[x]] and (not self.named[x] or x in content)
        blocks = [(text, x) for text, x in zip(self.texts, self.places) if kept[x]]
        held = _summed(self.parents, [x for _, x in blocks], (1 for _ in blocks))
        elements = [x for x, n in enumerate(held) if n or not x]
        number = {x: i for i, x in enumerate(elements)}
        return Page(
            [self.names[x] for x in elements], [number[self.parents[x]] for x in elements], [text for text, _ in blocks], [number[x] for _, x in blocks]
        )


def _summed(parents: list[int], places: list[int], amounts: Iterator[int]) -> list[int]:
    """For each element, the amounts at it and at all elements within."""
    held = [0] * len(parents)
    for x, amount in zip(places, amounts):
        held[x] += amount
    for x in range(len(parents) - 1, 0, -1):
        held[parents[x]] += held[x]
    return held


def parse(html: str | None) -> Page:
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.flush()
    return reader.page()


class Node:
    """An element of a page's tree, in which siblings of one name are one node.

    ``key`` is the same for nodes of several trees that have the same path."""

    __slots__ = ("key", "children", "text")

    def __init__(self, key: int):
        self.key, self.children, self.text = key, {}, []


def _tree(page: Page, keys: dict[tuple[int, str], int]) -> list[Node]:
    """The nodes of a page, parents first."""
    nodes = [Node(0)]
    order = nodes[:]
    for name, parent in zip(page.names[1:], page.parents[1:]):
        above = nodes[parent]
        if name not in above.children:
            above.children[name] = Node(keys.setdefault((above.key, name), len(keys) + 1))
            order.append(above.children[name])
        nodes.append(above.children[name])
    for text, x in zip(page.texts, page.places):
        nodes[x].text.append(text)
    return order


def _heaviest_in_order(weights: list[int], places: list[int]) -> list[int]:
    """Indices of the heaviest selection whose ``places`` (all different) rise."""
    rank = {place: i for i, place in enumerate(sorted(places), 1)}
    best, before = [(0, -1)] * (len(places) + 1), []
    for i, (weight, place) in enumerate(zip(weights, places)):
        at, most = rank[place] - 1, (0, -1)
        while at:
            most, at = max(most, best[at]), at & (at - 1)
        before.append(most[1])
        at, found = rank[place], (most[0] + weight, i)
        while at < len(best):
            best[at], at = max(best[at], found), at + (at & -at)
    at, most = len(places), (0, -1)
    while at:
        most, at = max(most, best[at]), at & (at - 1)
    chosen, i = [], most[1]
    while i >= 0:
        chosen.append(i)
        i = before[i]
    return chosen[::-1]


def aligned(x: Node, y: Node) -> list[tuple[Node, Node]]:
    """Simple tree matching: the most nodes that pair up with names, order and parents kept."""
    common = [(x, y)]
    for a, b in common:
        common.extend((child, b.children[name]) for name, child in a.children.items() if name in b.children)
    size, chosen = {}, {}
    for a, b in reversed(common):
        names = [name for name in a.children if name in b.children]
        place = {name: i for i, name in enumerate(b.children)}
        picked = _heaviest_in_order([size[a.children[name].key] for name in names], [place[name] for name in names])
        chosen[a.key] = [names[i] for i in picked]
        size[a.key] = 1 + sum(size[a.children[name].key] for name in chosen[a.key])
    pairs = [(x, y)]
    for a, b in pairs:
        pairs.extend((a.children[name], b.children[name]) for name in chosen[a.key])
    return pairs


def slot_of(pages: list[Page]) -> str:
    """Path of the content slot of pages with one layout; empty if they do not show one."""
    keys: dict[tuple[int, str], int] = {}
    trees = [_tree(page, keys) for page in pages]
    paths = {key: path for path, key in keys.items()}
    parents = [0, *(paths[key][0] for key in range(1, len(keys) + 1))]
    varying, places = [], []
    for one, two in zip(trees, trees[1:]):
        pairs = aligned(one[0], two[0])
        for tree, other in ((one, {a.key: set(b.text) for a, b in pairs}), (two, {a.key: set(a.text) for a, _ in pairs})):
            for node in tree:
                places.append(node.key)
                varying.append(sum(len(text) for text in node.text if text not in other.get(node.key, ())))
    held = _summed(parents, places, iter(varying))
    whole = _summed(parents, [n.key for tree in trees for n in tree], (sum(map(len, n.text)) for tree in trees for n in tree))
    tag = lambda key: paths[key][1].split(".")[0]
    slot = max((x for x in paths if held[x] == held[0] > 0 and 2 * whole[x] >= whole[0] and tag(x) in SLOTS), default=0)
    names: list[str] = []
    while slot:
        if tag(slot) == "article":
            names.clear()  # Copies that differ in one part of their articles still have all of them as content.
        names.append(paths[slot][1])
        slot = paths[slot][0]
    return "/".join(reversed(names))


def learn_wrapper(pages: list[str]) -> str:
    """Path of the content slot of html pages with one layout."""
    return slot_of([parse(html) for html in pages])


def content(page: Page, slot: str | None = "", constant: list[bool] | None = None) -> str:
    """The blocks in the page's slot, else in its article, else all; those that
    ``constant`` marks are left out, unless they are most of the text, as in
    a layout whose pages are copies of each other."""
    wanted = slot.split("/") if slot else []
    depth, in_slot, in_article = [0] * len(page.names), [False] * len(page.names), [False] * len(page.names)
    matched = [True] + [False] * (len(page.names) - 1)
    for x in range(1, len(page.names)):
        above = page.parents[x]
        depth[x] = depth[above] + 1
        matched[x] = matched[above] and depth[x] <= len(wanted) and page.names[x] == wanted[depth[x] - 1]
        in_slot[x] = in_slot[above] or (matched[x] and depth[x] == len(wanted))
        in_article[x] = in_article[above] or page.names[x].split(".")[0] in ("article", "main")
    blocks = list(zip(page.texts, page.places, constant or [False] * len(page.texts)))
    found = next(filter(None, ([b for b in blocks if inside[b[1]]] for inside in (in_slot, in_article))), blocks)
    own = [text for text, _, repeated in found if not repeated]
    if 2 * sum(map(len, own)) < sum(len(text) for text, _, _ in found):
        own = [text for text, _, _ in found]
    return "\n".join(own)


def main_text(html: str | None, slot: str | None = "") -> str:
    return content(parse(html), slot)


def _layout(page: Page) -> int:
    """A hash of the names of the parts below ``<body>`` that hold text, numbers in names aside."""
    top = {x for x, name in enumerate(page.names) if name.split(".")[0] in ("html", "body") or not x}
    parts = {re.sub("[0-9]+", "0", page.names[x]) for x in range(1, len(page.names)) if page.parents[x] in top and x not in top}
    return int.from_bytes(blake2b("\n".join(sorted(parts)).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


_PAGE = "names array<string>, parents array<int>, texts array<string>, places array<int>"
_PAGE_TYPES = [pa.list_(pa.string()), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.int32())]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [parse(html) for html in batch.column(3).to_pylist()]
        columns = [pa.array([page[i] for page in pages], kind) for i, kind in enumerate(_PAGE_TYPES)]
        layouts = pa.array(map(_layout, pages), pa.int64())
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], layouts, *columns], ["page_id", "url", "host", "layout", *Page._fields])


def _slots(table: pa.Table) -> pa.Table:
    pages = {row["content"]: Page(*(row[name] for name in Page._fields)) for row in table.to_pylist()}
    slot = slot_of([pages[x] for x in sorted(pages)])
    return pa.table({"host": table["host"][:1], "layout": table["layout"][:1], "slot": pa.array([slot])})


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(i).to_pylist() for i in range(2, 9)))
        texts = [content(Page(*row[:4]), row[4], row[6] and list(map(set(row[6]).__contains__, row[5]))) for row in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def _small(layouts: DataFrame, name: str) -> DataFrame:
    layouts = written(layouts, name)
    return F.broadcast(layouts) if layouts.count() <= MAX_BROADCAST_LAYOUTS else layouts


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for every row of ``pages``: blocks of the
    main text in page order, one a line.

    Null or empty pages have an empty text. Repeated rows each give one; in
    learning, equal pages of a layout count once. Long pages are treated like
    others. Other columns of ``pages`` are left out.
    """
    placed = pages.select(F.col("page_id").cast("long"), "url", host(F.col("url")).alias("host"), "html")
    parsed = written(placed.mapInArrow(_parsed, f"page_id long, url string, host string, layout long, {_PAGE}"), "page-blocks")
    parsed = parsed.withColumn("keys", F.transform("texts", lambda text: F.xxhash64(text)))
    hashed = parsed.filter(F.size("texts") > 0).withColumn("content", F.xxhash64("keys"))
    layout = ["host", "layout"]
    different = written(hashed.groupBy(*layout, "content").agg(F.min("page_id").alias("page_id"), F.first("keys").alias("keys")), "different-pages")

    counts = different.groupBy(*layout).agg(F.count("*").alias("n")).filter(F.col("n") >= TEMPLATE_PAGES)
    blocks = different.select(*layout, F.explode(F.array_distinct("keys")).alias("key")).groupBy(*layout, "key").agg(F.count("*").alias("having"))
    repeated = blocks.filter(F.col("having") >= TEMPLATE_PAGES).join(counts, layout).filter(F.col("having") >= TEMPLATE_SHARE * F.col("n"))
    template = repeated.groupBy(*layout).agg(F.collect_list("key").alias("template"))

    draws = [F.min(F.struct(F.xxhash64("content", F.lit(i)).alias("draw"), "page_id", "content")) for i in range(ALIGNED_PAGES)]
    drawn = different.groupBy(*layout).agg(F.array(*draws).alias("drawn")).select(F.explode("drawn").alias("one")).select("one.page_id", "one.content").distinct()
    sample = hashed.join(_small(drawn, "drawn-pages"), ["page_id", "content"]).select(*layout, "content", *Page._fields)
    slots = sample.groupBy(*layout).applyInArrow(_slots, "host string, layout long, slot string")

    wrappers = _small(slots.join(template, layout, "full"), "wrappers")
    found = parsed.join(wrappers, layout, "left")
    columns = ["page_id", "url", *Page._fields, "slot", "keys", F.array_intersect("keys", "template").alias("constant")]
    return found.select(*columns).mapInArrow(_texts, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a corpus folder."""
    return extracted(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
