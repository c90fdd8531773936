"""Main text of web pages by removal of each site's template.

Every element subtree is hashed and counted over the different pages of its host in
Spark; pages with the same text count once, so that copies of an article do not turn
it into template.  Subtrees that recur on many pages of a host are its template and are deleted.
Markup that names its purpose needs no counting: menus, forms, adverts, reader
comments and the like go wherever they stand, unless they wrap the article or most
of the text.  A name counts only as a whole, so a section named for its subject
stays.  If a page marks its article, the rest of the page goes too.  Inside a marked
article only containers can be template; its headings, paragraphs and lists are text
even if other pages repeat them.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.llm.common import read_table, stored
from supplyscope.sources.catalog import broadcast_if_small

MIN_PAGES = 5
MIN_SHARE = 0.1

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|template|noscript|iframe|svg|select|object)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head nav footer aside form button menu dialog audio video canvas".split())
SIDE_MATTER = DROPPED - {"form"} | {"header"}
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption tr address summary".split())
CONTAINERS = frozenset(
    "html body div section article main header footer nav aside form ul ol dl table thead tbody tfoot figure details fieldset hr menu".split()
)
BLOCKS = TEXT_BLOCKS | CONTAINERS
NOT_NAMED_BY_ID = frozenset("p h1 h2 h3 h4 h5 h6".split())  # their ids are made from their text, to link to
COMMENTS = frozenset("comment comments respond replies".split())
PURPOSES = COMMENTS | frozenset(
    """ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion promotions
    banner banners cookie cookies consent notice notices sidebar sidebars menu menus nav navbar navigation breadcrumb breadcrumbs
    footer footers share sharing social related newsletter subscribe popup modal contentinfo complementary""".split()
)
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons card container content entry form global header holder icons inline inner
    item items left link links list main media mobile page panel post posts primary right secondary section signup site slot stories text
    title top unit widget wrap wrapper""".split()
)
ATTRIBUTE = re.compile(r"""(?<![^\s/"'])([^\s=/"'>]++)\s*+=\s*+("[^"]*"|'[^']*'|[^\s"'>]+)""")


@lru_cache(maxsize=100_000)
def _purposes_in(name: str) -> frozenset[str]:
    """The purposes that a class name, id or role states, if it consists of purposes and layout words alone.

    So ``share-box`` is a place for sharing, while ``market-share`` is a subject.
    """
    words = frozenset(w.lower() for w in re.findall(r"[^\W\d_]?[^\W\d_A-Z]+|[A-Z]+", name))
    return words & PURPOSES if words <= PURPOSES | LAYOUT_WORDS else frozenset()


def _purposes(element: str, attributes: str) -> frozenset[str]:
    """The purposes that the attributes of an element state."""
    found: frozenset[str] = frozenset()
    for name, value in ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or (name == "id" and element in BLOCKS and element not in NOT_NAMED_BY_ID):
            found = found.union(*map(_purposes_in, value.strip("\"'").split()))
    return found


class Element:
    __slots__ = ("name", "start", "end", "marked", "dropped", "in_article")

    def __init__(self, name: str, start: int, parent: Element | None, marked: bool):
        self.name, self.start, self.end, self.marked = name, start, -1, marked
        self.in_article = parent is not None and (parent.in_article or parent.marked)
        # A header is part of the article if it stands in it, where it holds the title.
        self.dropped = name in DROPPED or (name == "header" and not self.in_article)


def _keep_wrappers(html: str, elements: list[Element], tags: list[tuple[int, int, str]]) -> None:
    """Keep elements that would be dropped but wrap most of the marked articles, or most of the text.

    Whole-page forms and layout names such as ``has-sidebar`` are such wrappers.
    What is to be dropped inside them still is.
    """
    dropped = [e for e in elements if e.dropped]
    if not dropped:
        return
    articles = [e for e in elements if e.marked and not e.in_article]
    marked = sum(a.end - a.start for a in articles)
    for e in dropped:
        if 2 * sum(a.end - a.start for a in articles if e.start <= a.start and a.end <= e.end) > marked:
            e.dropped = False
    # Text up to the end of each tag, without that of menus, footers and other side matter.
    side = [e for e in dropped if e.dropped and e.name in SIDE_MATTER]
    ends, amounts = [0], [0]
    at = until = n = 0
    for start, end, _ in [*tags, (len(html), len(html) + 1, "")]:
        while n < len(side) and side[n].start < start:
            until = max(until, side[n].end)
            n += 1
        ends.append(end)
        amounts.append(amounts[-1] + (len(html[at:start].strip()) if at >= until else 0))
        at = end
    held = lambda e: amounts[bisect_left(ends, e.end)] - amounts[bisect_right(ends, e.start)]
    total = sum(map(held, articles)) if articles else amounts[-1]
    for e in dropped:
        if e.dropped and e.name not in SIDE_MATTER and (e.in_article or not articles) and 2 * held(e) > total:
            e.dropped = False


def parse(html: str) -> tuple[list[Element], list[tuple[int, int, str]]]:
    """The elements of a page in document order, and its tags as ``(start, end, name)``."""
    elements: list[Element] = []
    open_: list[Element] = []
    tags: list[tuple[int, int, str]] = []

    def close(count: int, at: int) -> None:
        for element in open_[count:]:
            element.end = at
        del open_[count:]

    for m in TOKEN.finditer(html):
        name = (m["name"] or "").lower()
        tags.append((m.start(), m.end(), name))
        if not name or name in EMPTY:
            continue
        if m["end"]:
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].name == name:
                    close(i, m.end())
                    break
                if open_[i].name in CONTAINERS and name not in CONTAINERS:
                    break
            continue
        if name in BLOCKS:
            # A new block ends an open paragraph, and a list item or row ends the one before it.
            for i in range(len(open_) - 1, -1, -1):
                if open_[i].name in CONTAINERS:
                    break
                if open_[i].name == "p" or (open_[i].name == name and name in TEXT_BLOCKS):
                    close(i, m.start())
                    break
        if name == "body" and open_ and open_[-1].name == "head":
            close(len(open_) - 1, m.start())
        element = Element(name, m.start(), open_[-1] if open_ else None, name in ("article", "main"))
        purposes = _purposes(name, m["attributes"]) if m["attributes"] else frozenset()
        if name == "article" and purposes & COMMENTS:
            element.dropped, element.marked = True, False
        elif purposes and name not in ("html", "body", "article", "main"):
            element.dropped = True
        open_.append(element)
        elements.append(element)
    close(0, len(html))
    _keep_wrappers(html, elements, tags)
    return elements, tags


def subtrees(html: str, elements: list[Element]) -> list[tuple[int, Element]]:
    """The subtrees of a page that a template could hold, each with its hash; equal ones are all listed."""
    return [
        (xxhash.xxh64_intdigest(html[e.start : e.end]) - 2**63, e)
        for e in elements
        if not e.marked and e.name not in ("html", "body", "head") and (not e.in_article or e.name in CONTAINERS)
    ]


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The blocks of a page's main text, joined by an empty line, without the subtrees of ``template``."""
    return _text(html, *parse(html), template)


def _text(html: str, elements: list[Element], tags: list[tuple[int, int, str]], template: frozenset[int] = frozenset()) -> str:
    dropped = [(e.start, e.end) for e in elements if e.dropped]
    if template:
        dropped += [(e.start, e.end) for h, e in subtrees(html, elements) if h in template]
        dropped.sort()
    articles = [(e.start, e.end) for e in elements if e.marked and not e.in_article] or [(0, len(html))]
    blocks, block = [], []
    drop = article = 0
    skip_to, at = 0, 0
    for start, end, name in [*tags, (len(html), len(html), "html")]:
        if start > at:
            while drop < len(dropped) and dropped[drop][0] <= at:
                skip_to = max(skip_to, dropped[drop][1])
                drop += 1
            while article < len(articles) - 1 and articles[article][1] <= at:
                article += 1
            if at >= skip_to and articles[article][0] <= at < articles[article][1]:
                block.append(html[at:start])
        if name in BLOCKS:
            if block:
                blocks.append("".join(block))
                block = []
        elif name in ("br", "td", "th", "img"):
            block.append(" ")
        at = end
    cleaned = (" ".join(references.unescape(b).split()) for b in blocks)
    return "\n\n".join(b for b in cleaned if b)


def host_of(url: str) -> Column:
    """The host of a URL column in lower case, or null."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def _page_subtrees(html: str) -> tuple[int, list[int]]:
    """What tells a page from others, its main text or else its markup, and its distinct subtrees with 0 added."""
    elements, tags = parse(html)
    page = xxhash.xxh64_intdigest(_text(html, elements, tags) or html) - 2**63
    return page, sorted({0, *(h for h, _ in subtrees(html, elements))})


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per ``host``, the hashes of subtrees on at least ``min_pages`` of its different pages and ``min_share`` of them."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(host, *_page_subtrees(html)) for host, html in zip(batch["host"], batch["html"])]
            yield pd.DataFrame(found, columns=["host", "page", "subtrees"])

    rows = pages.where(F.col("host").isNotNull()).select("host", "html")
    different = rows.mapInPandas(hashed, "host string, page long, subtrees array<long>").groupBy("host", "page").agg(F.min("subtrees").alias("subtrees"))
    counts = different.select("host", F.explode("subtrees").alias("subtree")).groupBy("host", "subtree").agg(F.count("*").alias("pages"))
    # Subtree 0 stands on every page, so its count is the number of pages.
    sizes = counts.where("subtree = 0").select("host", F.col("pages").alias("all_pages"))
    recurring = counts.where((F.col("subtree") != 0) & (F.col("pages") >= min_pages)).join(sizes, "host")
    recurring = recurring.where(F.col("pages") >= min_share * F.col("all_pages"))
    return recurring.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``page_id, url, text`` of pages (``page_id, url, html``), one row per row.

    A null page counts as empty; a page without text gives the empty text.  Pages
    without a readable host have no template but are cleaned by their markup.
    Repeated rows are repeated in the result but count as one page of their host.
    """
    rows = pages.select("page_id", "url", host_of("url").alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    # Pages stay where they are read as long as the templates are small enough to broadcast.
    templates = stored(site_templates(rows, min_pages, min_share), "site-templates")
    joined = rows.join(broadcast_if_small(templates), "host", "left")

    def texts(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(html, template)], dtype=object)

    return joined.select("page_id", "url", F.pandas_udf(texts, "string")("html", "template").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages``, with its length in code points."""
    found = extract(read_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
