"""Main text of web pages, by their markup and by what neighbouring pages of the same host share.

Two different pages with the nearest URLs on the same host show what belongs to the site's template: a page's text lines
are aligned with theirs by longest common subsequences, and lines in all three are the template's. Menus, notices,
adverts, forms and comments never count. Where a page has an article or main element, that decides in the end: its lines
stay though neighbours share them, such as a quote or a standing headline, and lines outside it go.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never part of an article.
ASIDE_TAGS = set("script style noscript template head title nav footer aside form button select textarea iframe object svg canvas menu dialog".split())
# Class names, ids and roles that mark such a part, by themselves or as a word of the name of a larger block.
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header masthead menu modal"
    " nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Before such a word, a name tells what a block has, not what it is, as in "has-sidebar".
HAVING_WORDS = set("has have is no not with without".split())
_TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


_BY_TAG, _BY_NAME = 2, 1  # why an element counts as an aside


def _named_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's class, id or role marks it as an aside.

    A paragraph, heading or cell needs one of the words as the whole name: "share-price" is text like any other.
    """
    names = {n for name, value in attrs if name in ("class", "id", "role") for n in (value or "").lower().split()}
    if tag not in _TEXT_TAGS and tag not in INLINE_TAGS:
        parts = [re.split(r"[^a-z]+", n) for n in names]
        names |= {w for words in parts if HAVING_WORDS.isdisjoint(words) for w in words}
    return not ASIDE_WORDS.isdisjoint(names)


class _Page(HTMLParser):
    """Collects the lines of a page, and whether each is inside an article or main element."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, int, bool]] = []  # open elements: name, in an aside and why, in the main element
        self.open: Counter[str] = Counter()
        self.aside, self.main, self.found = 0, False, False
        self.text: list[str] = []
        self.lines: list[str] = []
        self.in_main = bytearray()

    def end_line(self) -> None:
        if self.text:
            if line := " ".join("".join(self.text).split()):
                self.lines.append(line)
                self.in_main.append(self.main)
            self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE_TAGS:
            if tag == "br":
                self.handle_data(" ")
        else:
            self.end_line()
        if tag in VOID_TAGS:
            return
        while self.stack and self.stack[-1][0] in _SELF_CLOSING.get(tag, ()):
            self._pop()
        if tag in ASIDE_TAGS or tag == "header" and not self.main:
            hidden = _BY_TAG
        else:
            hidden = _BY_NAME if tag not in ("html", "body") and _named_aside(tag, attrs) else 0
        self.stack.append((tag, self.aside, self.main))
        self.open[tag] += 1
        if hidden or tag in ("article", "main"):
            self.end_line()
        if tag in ("article", "main") and not self.found and self.aside <= _BY_NAME:
            self.aside = hidden = 0  # the page's first article counts, whatever the blocks around it are called
            self.found = True
        self.aside = max(self.aside, hidden)
        self.main |= tag in ("article", "main")

    def _pop(self) -> None:
        tag, aside, main = self.stack.pop()
        self.open[tag] -= 1
        if (aside, main) != (self.aside, self.main):
            self.end_line()
            self.aside, self.main = aside, main

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_line()
        if self.open[tag]:
            while self.stack[-1][0] != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.text.append(data)


def page_lines(html: str) -> tuple[list[str], bytes]:
    """A page's lines that nothing marks as an aside, and for each a 1 if it is inside an article or main element, else 0."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    return page.lines, bytes(page.in_main)


def shared_lines(page: list[str], other: list[str]) -> set[int]:
    """Numbers of the lines of `page` in a longest common subsequence with `other`.

    Each line may match any equal line of the other page; the longest chain that rises in both is found with a
    sorted list of chain ends, so the cost follows the number of equal pairs.
    """
    places = defaultdict(list)
    for number, line in enumerate(other):
        places[line].append(number)
    ends: list[int] = []  # the smallest place where a chain of each length can end
    nodes: list[tuple] = []  # the last link of those chains: line number, and the link before
    for number, line in enumerate(page):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            node = (number, nodes[length - 1] if length else None)
            ends[length : length + 1] = [place]
            nodes[length : length + 1] = [node]
    found, node = set(), nodes[-1] if nodes else None
    while node:
        found.add(node[0])
        node = node[1]
    return found


def _with_neighbours(pages: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, list[str], bytes, list[list[str]]]]:
    """Parse pages that come in URL order, and give each the lines of the two nearest pages of its site that differ.

    Pages with equal lines count as one. Where a site has only two different pages, each has one neighbour.
    """
    site, recent, waiting = None, [], []  # up to three different pages' lines, and pages that came before the third
    for part in pages:
        for values in zip(*part.columns, strict=True):
            page_id, url, host, marked, html = (v.as_py() for v in values)
            if (host, marked) != site:
                yield from ((*w, [r for r in recent if r != w[2]]) for w in waiting)
                site, recent, waiting = (host, marked), [], []
            lines, in_main = page_lines(html or "")
            known = next((r for r in recent if r == lines), None)
            if known is None:
                recent = [*recent[-2:], lines]
            else:
                lines = known  # copies that wait share one list
            waiting.append((page_id, url, lines, in_main))
            if len(recent) == 3:
                yield from ((*w, [r for r in recent if r != w[2]]) for w in waiting)
                waiting = []
    yield from ((*w, [r for r in recent if r != w[2]]) for w in waiting)


_RESULT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("shared_blocks", pa.int64())])


def _texts(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the template's lines out of each page, unless its article or main element holds them."""
    done: list[dict] = []
    for page_id, url, lines, in_main, near in _with_neighbours(pages):
        template = set.intersection(*(shared_lines(lines, other) for other in near)) if near else set()
        kept = [n for n, inside in enumerate(in_main) if inside] or [n for n in range(len(lines)) if n not in template]
        done.append({"page_id": page_id, "url": url, "text": "\n".join(lines[n] for n in kept), "shared_blocks": len(template.intersection(kept))})
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done, _RESULT)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done, _RESULT)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text (its blocks joined by line breaks) and shared_blocks.

    `pages` has page_id, url and html. Character references are decoded, and white space inside a block becomes one
    space. Null or empty pages give an empty text. Pages are sorted by host and path over all partitions, so a
    host with very many pages is spread; the first pages of a partition are compared with the next ones instead. Pages
    without a readable URL form a host of their own. Pages with an article or main element are compared with each other,
    and so are those without. A main element without text counts for nothing: the page's other lines are its text, less
    the template's. shared_blocks says how many blocks of the text both neighbours have too, such as a standing notice
    inside the article.
    """
    marked = F.coalesce(F.col("html").rlike(r"(?i)<(article|main)\b"), F.lit(False))
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract("url", r"^\w+://[^/?#]*([^?#]*)", 1), F.lit(""))
    sites = pages.select("page_id", "url", host.alias("host"), marked.alias("marked"), path.alias("path"), "html")
    order = ["host", "marked", "path", "page_id"]
    ordered = sites.repartitionByRange(*order).sortWithinPartitions(*order).drop("path")
    return ordered.mapInArrow(_texts, "page_id long, url string, text string, shared_blocks long")
