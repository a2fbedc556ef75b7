"""Main text of web pages by the ratio of text to tags.

The standard library's parser streams a page's events.  They become lines, one a block
element, outside of elements that their name, role or class marks as page furniture.  Each
line's ratio of text to tags is smoothed by a Gaussian over its neighbours, two clusters
of ratios give a threshold, and the regions that hold a line above it show which element contains
the content.  All of that element is kept, short paragraphs and sections too, but for menus.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.corpus import map_columns
from rookery.tables import read_table

BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption"
                   " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol optgroup option p pre"
                   " section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
FURNITURE = frozenset("aside audio button canvas dialog footer form header iframe menu nav noscript object script select"
                      " style svg template textarea title video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words in a class or id that mark menus, adverts, notices, sidebars and reader comments.
MARKS = frozenset("ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent"
                  " cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter"
                  " notice notices notification pagination pager popup promo promotion related replies respond"
                  " search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
#: Beside one of these, "header" and the like name a part of the article.
OWN = frozenset("article body content entry main post story text".split())
REGIONS = frozenset(["article", "main", "section", "div", "td", "body"])
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Lines to each side that smoothing reaches, and its width.
REACH, WIDTH = 3, 1.0
_KERNEL = np.exp(-np.arange(-REACH, REACH + 1) ** 2 / (2 * WIDTH ** 2))


#: Class words of reader comments, which can be longer than the article.
READERS = frozenset("comment comments disqus replies respond".split())
#: What a start tag ends if it is still open, and the elements beyond which it ends nothing.
_CELLS = frozenset(["td", "th", "caption", "table"])
_LISTS = frozenset(["ul", "ol", "menu"]) | _CELLS
_GROUPS = ("tbody", "thead", "tfoot")
ENDS = {t: (("p",), _CELLS) for t in BLOCKS - _CELLS - {"body", "html", "tr", "legend", "option", "optgroup", *_GROUPS} | {"table"}}
SIBLINGS = ({"li": (("li",), _LISTS), "a": (("a",), BLOCKS), "tr": (("tr",), {"table"})}
            | dict.fromkeys(("dt", "dd"), (("dt", "dd"), {"dl"} | _CELLS))
            | dict.fromkeys(("td", "th"), (("td", "th"), {"tr", "table"}))
            | dict.fromkeys(_GROUPS, (("tr", *_GROUPS), {"table"})))


def is_furniture(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether an element is part of the page around the article by its name, role or style, or holds reader comments."""
    if tag in FURNITURE:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attributes:
        if name == "hidden" or name == "role" and value in ROLES:
            return True
        if name == "style" and value and "display:none" in value.replace(" ", ""):
            return True
        if name in ("class", "id") and value and not READERS.isdisjoint(value.lower().split()):
            return True
    return False


def is_marked(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether a word in an element's class or id names a part of the page around the article."""
    if not attributes or tag in ("html", "body", "main"):
        return False
    marks = {w.lower() for name, value in attributes if name in ("class", "id") and value for w in _WORD.findall(value)}
    found = marks & MARKS
    return bool(found) and not (marks & OWN and found <= {"header", "footer"})


class _Lines(HTMLParser):
    """Collects a page's lines: their text, how many tags they hold, their region, and their links if they hold nothing else.

    ``wrappers`` are places of elements that are shown whatever their class says.
    """

    def __init__(self, wrappers: set[tuple[int, int]]):
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.lines: list[tuple[str, int, int, int]] = []
        self.parts: list[str] = []
        self.tags = self.links = 0
        self.plain = False
        #: Of each region, the element that it is and the region around it.
        self.regions: list[tuple[str, int]] = [("", 0)]
        #: Open elements: name, region, and where the furniture around them begins; no place if nothing can show it.
        self.open: list[tuple[str, int, tuple | None]] = [("", 0, None)]
        self.count: Counter[str] = Counter()
        #: Characters in elements that only their class marks.
        self.held: Counter[tuple] = Counter()

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.open[-1][1], 0 if self.plain else self.links))
            self.tags = self.links = 0
            self.plain = False
        self.parts.clear()

    def find(self, tags, stops) -> int:
        """Place of the innermost open element of these names, 0 if there is none before one of ``stops``."""
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i][0] in tags:
                    return i
                if self.open[i][0] in stops:
                    break
        return 0

    def close_to(self, at: int) -> None:
        self.count.subtract(e[0] for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and not self.open[-1][2]:
            self.end_line()
        for tags, stops in filter(None, (ENDS.get(tag), SIBLINGS.get(tag))):
            while at := self.find(tags, stops):
                if tag in BLOCKS and self.open[at - 1][2] is None:
                    self.end_line()
                self.close_to(at)
        _, region, hidden = self.open[-1]
        if hidden is None:
            if tag == "br":
                self.parts.append(" ")
            self.tags += 1
        if tag in VOID:
            return
        kind = self.regions[region][0]
        if hidden != () and is_furniture(tag, attrs):
            hidden = ()
        elif hidden is None and is_marked(tag, attrs) and self.getpos() not in self.wrappers:
            # What lies in an article doesn't hold the article.
            hidden = () if kind in ("article", "main") else self.getpos()
        # An article is one region, with all that it holds.
        if hidden is None and tag in REGIONS and (kind not in ("article", "main") or tag == "article"):
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        self.links += tag == "a" and hidden is None
        self.open.append((tag, region, hidden))
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif self.open[-1][2] is None:  # browsers ignore the slash of other elements, but an empty one is meant
            self.tags += 1

    def handle_endtag(self, tag):
        stops = BLOCKS if tag not in BLOCKS else {"table"} if tag in _CELLS or tag in ("tr", *_GROUPS) else _CELLS
        at = 0 if tag in ("html", "body") else self.find((tag,), stops)
        if (self.open[at] if at else self.open[-1])[2] is None:
            self.tags += 1
            if tag in BLOCKS:
                self.end_line()
        if at:
            self.close_to(at)

    def handle_data(self, data):
        hidden = self.open[-1][2]
        if hidden is None:
            self.parts.append(data)
            self.plain = self.plain or not self.count["a"] and any(map(str.isalnum, data))
        elif hidden:
            self.held[hidden] += len(data.strip())


def high_regions(lines: list[tuple[str, int, int, int]]) -> set[int]:
    """Regions with a line in the upper of two clusters of smoothed text-to-tag ratios."""
    ratio = np.array([len(line[0]) / max(1, line[1]) for line in lines])
    weight = np.convolve(np.ones(len(ratio)), _KERNEL)[REACH:-REACH]
    smooth = np.convolve(ratio, _KERNEL)[REACH:-REACH] / weight
    cut = (smooth.min() + smooth.max()) / 2
    for _ in range(20):  # two means in one dimension
        upper = smooth >= cut
        if upper.all():
            break
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if moved == cut:
            break
        cut = moved
    return {line[2] for line, high in zip(lines, smooth >= cut) if high}


def content_regions(lines: list[tuple[str, int, int, int]], regions: list[tuple[str, int]]) -> set[int]:
    """Regions in the element around all high ones, without those that are only a list of links."""
    high = high_regions(lines)
    single = sum(kind == "article" for kind, _ in regions) == 1

    def above(region: int) -> list[int]:
        """The regions from the page down to the one around ``region``; a single article needs none around it."""
        kind, around = regions[region]
        at = region if kind in ("", "body", "main") or kind == "article" and single else around
        path = [at]
        while at:
            at = regions[at][1]
            path.append(at)
        return path[::-1]

    shared = [same[0] for same in zip(*map(above, high)) if len(set(same)) == 1][-1]
    inside = [region == shared for region in range(len(regions))]
    for region in range(1, len(regions)):  # a region comes after the one around it
        inside[region] |= inside[regions[region][1]]
    links: dict[int, list[int]] = {}
    for _, _, region, n in lines:
        links.setdefault(region, []).append(n)
    return {region for region, n in links.items() if inside[region] and (region in high or not all(n) or sum(n) < 2)}


def main_text(html: str | None) -> str:
    """A page's article as blocks in page order, joined by empty lines; empty when there is none."""
    wrappers: set[tuple[int, int]] = set()
    while True:
        parser = _Lines(wrappers)
        parser.feed(html or "")
        parser.close()
        parser.end_line()
        # Where no article shows, an element with most of the page's text holds it, whatever a word of its class says.
        most = max(parser.held, key=parser.held.get, default=None)
        if most is None or any(parser.regions[line[2]][0] in ("article", "main") for line in parser.lines) or 2 * parser.held[most] <= parser.held.total() + sum(len(line[0]) for line in parser.lines):
            break
        wrappers.add(most)
    if not parser.lines:
        return ""
    regions = {line[2] for line in parser.lines}
    chosen = content_regions(parser.lines, parser.regions) if len(regions) > 1 else regions
    return "\n\n".join(line[0] for line in parser.lines if line[2] in chosen)


def extract(pages: DataFrame) -> DataFrame:
    """Extract (id, html) rows: (id, text).  Null pages have empty text, and all rows are kept."""
    def run(parts):
        for keys, pages in parts:
            yield keys, [main_text(p) for p in pages]

    return map_columns(pages.select(*pages.columns[:2]), run, f"id {pages.schema[0].dataType.simpleString()}, text string")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_table(spark, folder, "pages")
    texts = extract(pages.select(F.struct("page_id", "url").alias("page"), "html"))
    return texts.select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars"))
