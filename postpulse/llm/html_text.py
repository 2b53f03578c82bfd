"""Extract a page's main text with wrappers learned from all pages of its host.

Pages are read as trees of elements with text blocks as leaves, without the regions that
never hold content (menus, adverts, forms and the like).  Every page's tree is aligned with
reference trees of its host by simple tree matching: elements match if their tags are equal
and their parents match, children keep their order, and the alignment with most matches
wins.  Leaves that say the same on nearly all pages of the host are template; the slots that
vary are content.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple
from urllib.parse import urlsplit

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.storage import discard, stored

TEMPLATE_SHARE = 0.8      # a template block stands on this share of a host's different pages
REFERENCES = 3            # reference pages a host; a template block must stand on one of them
DEEPEST = 100             # elements nested deeper count as part of the one at this depth
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
NO_TEXT = set("script style noscript template head title svg math canvas iframe object select textarea button".split())
NO_CONTENT = set("nav footer aside menu dialog".split())
NO_CONTENT_NAMES = set("ad ads advert adverts advertisement sponsored promo banner sidebar nav navbar navigation menu breadcrumb "
                       "breadcrumbs footer cookie cookies consent notice gdpr newsletter subscribe popup modal share sharing social "
                       "comment comments respond replies disqus related".split())
CLOSES_ON_OPEN = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
                  "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
OPEN_TAG_AT_END = re.compile(r"<[A-Za-z/!?][^<>]*$")
SHOWN, IN_FORM, HIDDEN = range(3)


class _Element(NamedTuple):
    tag: str
    children: list  # the tag, then elements as such lists and blocks as numbers
    state: int


class _Page(HTMLParser):
    """Collects the text blocks of a page and the tree of elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.tree = ["#page"]
        self.open = [_Element("#page", self.tree, SHOWN)]
        self.text, self.home = [], self.open[0]

    def flush(self):
        if words := " ".join("".join(self.text).split()):
            self.home.children.append(len(self.blocks))
            self.blocks.append((words, self.home.state))
        self.text = []

    def handle_starttag(self, tag, attributes):
        if tag not in INLINE:
            self.flush()
            self._close_implied(tag)
        elif tag == "br" and self.text:
            self.text.append(" ")
        if tag in VOID:
            return
        state = max(self.open[-1].state, self._state(tag, attributes))
        if state == IN_FORM and tag in ("article", "main"):
            state = SHOWN
        if tag in INLINE and state != HIDDEN:
            return
        children = self.open[-1].children
        if state != HIDDEN and len(self.open) < DEEPEST:
            children.append([tag])
            children = children[-1]
        self.open.append(_Element(tag, children, state))

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        elif self.open[-1].state != HIDDEN:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                break

    def handle_data(self, data):
        if self.open[-1].state != HIDDEN:
            if not self.text:
                self.home = self.open[-1]
            self.text.append(data)

    def _close_implied(self, tag):
        """End the open paragraph, list item or cell that ``tag`` ends, with the inline elements left open in it."""
        ended = CLOSES_ON_OPEN.get(tag, ())
        depth = len(self.open) - 1
        while depth:
            if (name := self.open[depth].tag) == "p" or name in ended:
                del self.open[depth:]
            elif name not in INLINE:
                break
            depth -= 1

    def _state(self, tag, attributes) -> int:
        if tag == "form":
            return IN_FORM
        if tag in NO_TEXT or tag in NO_CONTENT or tag == "header" and not any(e.tag in ("article", "main") for e in self.open):
            return HIDDEN
        if tag in ("html", "body", "article", "main"):
            return SHOWN
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower().split()
        listed = any(NO_CONTENT_NAMES.issuperset(parts) for name in names if (parts := re.findall(r"[^\W\d_]+", name)))  # not "no-sidebar"
        return HIDDEN if listed else SHOWN


def read_page(html: str | None) -> tuple[list[str], list]:
    """A page's text blocks in order, and its tree: lists of a tag and children, with a hash of the text for each block.

    Text in forms counts only if it is in an article, or if the page has no other text.
    """
    page = _Page()
    page.feed(OPEN_TAG_AT_END.sub("", html or ""))
    page.close()
    page.flush()
    wanted = min((state for _, state in page.blocks), default=SHOWN)

    def cleaned(element: list) -> list:
        children = [cleaned(c) if isinstance(c, list) else xxhash.xxh64_intdigest(page.blocks[c][0])
                    for c in element[1:] if isinstance(c, list) or page.blocks[c][1] == wanted]
        return [element[0], *(c for c in children if c != [] and not (isinstance(c, list) and len(c) == 1))]

    return [text for text, state in page.blocks if state == wanted], cleaned(page.tree)


class _Node(NamedTuple):
    signature: int  # equal for equal subtrees
    label: str | int
    children: tuple
    blocks: list[int]
    size: int


def hashes(tree: list | int) -> Iterator[int]:
    if isinstance(tree, int):
        yield tree
    else:
        for child in tree[1:]:
            yield from hashes(child)


def _shared_part(tree: list | int, shared: set[int], numbers: Iterator[int]) -> _Node | None:
    """The part of a tree around the blocks in ``shared``; all others are slots whatever they are aligned with."""
    if isinstance(tree, int):
        number = next(numbers)
        return _Node(tree, tree, (), [number], 1) if tree in shared else None
    children = tuple(c for child in tree[1:] if (c := _shared_part(child, shared, numbers)))
    signature = hash((tree[0], *(c.signature for c in children)))
    blocks = [n for c in children for n in c.blocks]
    return _Node(signature, tree[0], children, blocks, 1 + sum(c.size for c in children)) if children else None


def _match(a: _Node, b: _Node) -> tuple[int, tuple | None]:
    """Simple tree matching: number of matched nodes, and the matched blocks as a chain (chain before, pairs or chain)."""
    if a.label != b.label:
        return 0, None
    if not a.children:
        return 1, (None, [(a.blocks[0], b.blocks[0])])
    start, size, chain = 0, 1, None
    ends = [len(a.children), len(b.children)]

    def equal(x: _Node, y: _Node) -> bool:  # equal first or last children always match in a best alignment
        nonlocal size, chain
        if x.signature != y.signature:
            return False
        size, chain = size + x.size, (chain, list(zip(x.blocks, y.blocks)))
        return True

    while start < min(ends) and equal(a.children[start], b.children[start]):
        start += 1
    while start < min(ends) and equal(a.children[ends[0] - 1], b.children[ends[1] - 1]):
        ends = [ends[0] - 1, ends[1] - 1]
    others = b.children[start:ends[1]]
    above = [(0, None)] * (len(others) + 1)
    for x in a.children[start:ends[0]]:
        row = [(0, None)]
        for k, y in enumerate(others):
            best = max(above[k + 1], row[k], key=lambda cell: cell[0])
            matched, pairs = _match(x, y)
            if matched and above[k][0] + matched > best[0]:
                best = above[k][0] + matched, (above[k][1], pairs)
            row.append(best)
        above = row
    return size + above[-1][0], (chain, above[-1][1])


def constant_blocks(page: list, reference: list) -> list[tuple[int, int]]:
    """(block of the page, block of the reference) that are aligned and say the same."""
    shared = set(hashes(page)) & set(hashes(reference))
    a, b = _shared_part(page, shared, count()), _shared_part(reference, shared, count())
    found, links = [], [_match(a, b)[1]] if a and b else []
    while links:
        link = links.pop()
        if isinstance(link, list):
            found += link
        elif link:
            links += link
    return sorted(found)


def host_of(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").removeprefix("www.")
    except ValueError:
        return ""


def references(pages: DataFrame) -> DataFrame:
    """(host, trees): the trees of up to ``REFERENCES`` different pages of typical length of each host, as JSON.

    A typical length keeps the alignment with a very long page linear in that page's length.
    """
    @F.pandas_udf("string")
    def tree(html: pd.Series) -> pd.Series:
        return html.map(lambda h: json.dumps(read_page(h)[1], separators=(",", ":")))

    sizes = stored(pages.where("html <> ''").select("host", F.xxhash64("html").alias("page"), F.log(F.length("html")).alias("size")), "page-sizes")
    typical = sizes.groupBy("host").agg(F.avg("size").alias("typical"))
    chosen = (sizes.join(typical, "host").groupBy("host", F.pmod("page", F.lit(REFERENCES)).alias("part"))
              .agg(F.min(F.struct(F.abs(F.col("size") - F.col("typical")), "page")).page.alias("page")).drop("part"))
    chosen = stored(chosen, "reference-pages")
    found = pages.withColumn("page", F.xxhash64("html")).join(chosen, ["host", "page"]).groupBy("host", "page").agg(F.min("html").alias("html"))
    trees = stored(found.select("host", tree("html").alias("tree")).groupBy("host").agg(F.sort_array(F.collect_list("tree")).alias("trees")), "references")
    discard(sizes, chosen)
    return trees


def templates(aligned: DataFrame) -> DataFrame:
    """(host, template): the reference blocks that are constant over nearly all of a host's different pages.

    Pages with the same blocks count once, so copies of one page are never taken for
    template.  Nor are blocks that make up more than 1 - 1/n of the text of n pages: two
    pages that share more than half of their text are an edited copy.
    """
    length = F.aggregate("texts", F.lit(0), lambda total, text: total + F.length(text))
    sizes = F.transform("places", lambda k: F.length(F.get("texts", k)))
    seen = aligned.where("size(texts) > 0").select(
        "host", F.xxhash64("texts").alias("page"), length.alias("length"), "nodes", sizes.alias("sizes")).distinct()
    hosts = seen.groupBy("host").agg(F.count("*").alias("pages"), F.avg("length").alias("length"))
    constant = (seen.select("host", F.inline(F.arrays_zip("nodes", "sizes")).alias("node", "size"))
                .groupBy("host", "node").agg(F.count("*").alias("holders"), F.max("size").alias("size")).where("holders > 1"))
    return (constant.join(hosts, "host").where(F.col("holders") >= TEMPLATE_SHARE * F.col("pages"))
            .groupBy("host", "pages", "length", (F.col("node") % REFERENCES).alias("reference"))
            .agg(F.collect_list("node").alias("template"), F.sum("size").alias("size"))
            .where(F.col("size") <= (1 - 1 / F.col("pages")) * F.col("length"))
            .groupBy("host").agg(F.flatten(F.collect_list("template")).alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page.

    White space inside a block becomes one space, character references are decoded.  NULL
    and empty pages, and pages that are all template, give an empty text; cut-off pages
    give what they have.  Pages without a readable host share the host "".
    """
    @F.pandas_udf("string")
    def hosts(urls: pd.Series) -> pd.Series:
        return urls.map(host_of)

    @F.pandas_udf("texts array<string>, places array<int>, nodes array<int>")
    def aligned(html: pd.Series, trees: pd.Series) -> pd.DataFrame:
        load, rows = lru_cache(1000)(json.loads), []
        for page, known in zip(html, trees):
            texts, tree = read_page(page)
            pairs = [(k, n * REFERENCES + r) for r, other in enumerate(known if known is not None else ())
                     for k, n in constant_blocks(tree, load(other))]
            rows.append((texts, [k for k, _ in pairs], [n for _, n in pairs]))
        return pd.DataFrame(rows, columns=["texts", "places", "nodes"])

    pages = pages.select("page_id", "url", "html", hosts("url").alias("host"))
    known = references(pages)
    found = stored(pages.join(known, "host", "left").select("page_id", "url", "host", aligned.asNondeterministic()("html", "trees").alias("found"))
                   .select("page_id", "url", "host", "found.*"), "aligned-pages")
    wrappers = stored(templates(found), "wrappers")
    discard(known)
    constant = F.filter(F.arrays_zip("places", "nodes"), lambda pair: F.array_contains("template", pair.nodes)).places
    kept = F.filter("texts", lambda _, k: ~F.array_contains("constant", k))
    text = F.array_join(F.when(F.col("template").isNull(), F.col("texts")).otherwise(kept), "\n")
    return (found.join(wrappers, "host", "left").withColumn("constant", constant).select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
