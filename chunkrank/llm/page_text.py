"""Main text of web pages by text-to-tag ratios.

The standard library's parser reports a page as events.  They become lines, one
for each block of text, with the number of tags met on the way.  Menus and other
furniture have many tags for little text; articles have long lines with few.
Ratios are smoothed along the page with a Gaussian, so that a short paragraph
profits from its neighbours, and two clusters of them decide which regions of the
page are text.  Names of classes only weigh a region down: an advert loses against
the article, but an article in a badly named wrapper still wins.  Lists, tables and
other weak regions stay where they are part of an article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkrank.llm.columns import map_batches

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var".split())
#: Elements inside a line whose content is no text of it.
EMBEDDED = set("script style noscript template button select textarea iframe object svg canvas audio video".split())
#: Blocks that never are part of an article.
FURNITURE = set("head title nav footer aside dialog menu".split())
#: Open elements that end where the one before the colon begins, as their end tags may be left out; every block ends a paragraph.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
            "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"}}
#: Words in class, id and role that mark what is not part of an article, if they stand alone or with words of layout.
MARKS = set("ad ads adsbygoogle advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments "
            "complementary consent contentinfo cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation "
            "newsletter notice popup promo promos promotion related respond search share sharing sidebar social sponsor sponsored "
            "sponsors subscribe subscription toolbar widget widgets".split())
LAYOUT = set("area article articles bar block body bottom box button buttons card center col column container content entry form global "
             "group header icon icons inline inner item items left link links list main media mobile module outer overlay page panel "
             "post posts primary right row secondary section signup site slot stories sticky text thread title top unit wrap wrapper x".split())
MARKED = 0.02
SIGMA = 1.5
#: Characters a tag from which a line is plain text; longer paragraphs are no better, and do not outshine short ones.
PLAIN = 40


@lru_cache(10_000)
def is_marked(names: str) -> bool:
    """Whether a name such as ``cookie-notice`` or ``related_posts`` is among them; ``related-work`` is not one."""
    words = [set(re.findall(r"[^\W\d_]+", name)) for name in names.lower().split()]
    return any(found & MARKS and found <= MARKS | LAYOUT for found in words)


class Region(NamedTuple):
    """A part of the page that is kept or dropped as a whole; ``parent`` is the position of the one around it."""

    tag: str
    parent: int
    weight: float


class Open(NamedTuple):
    """An open element; ``block`` is the nearest one, itself included, that is no inline element."""

    tag: str
    block: str
    region: int
    content: str
    weight: float


class PageLines(HTMLParser):
    """Collects ``(region, text, tags, linked characters)`` for each block of text outside of page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.regions, self.lines = [Region("body", 0, 1.0)], []
        self.open, self.names = [Open("", "", 0, "", 1.0)], Counter()
        self.text, self.tags, self.link, self.linked = [], 0, False, 0

    def end_line(self) -> None:
        if not self.open[-1].weight:
            return
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((self.open[-1].region, text, self.tags, min(self.linked, len(text))))
            self.tags = 0
        self.text, self.linked = [], 0

    def push(self, element: Open) -> None:
        self.open.append(element)
        self.names[element.tag] += 1

    def pop(self) -> str:
        tag = self.open.pop().tag
        self.names[tag] -= 1
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            elif tag == "br":
                self.text.append(" ")
            return
        marked = is_marked(" ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        if tag in INLINE or tag in EMBEDDED:
            self.link = self.link or tag == "a"
            top = self.open[-1]
            if marked or tag in EMBEDDED or top.tag in INLINE:  # others change nothing
                self.push(top._replace(tag=tag, block=tag if tag in EMBEDDED else top.block,
                                       weight=0.0 if marked or tag in EMBEDDED else top.weight))
            return
        self.end_line()
        while (ended := self.open[-1].block) == "p" or ended in ENDED_BY.get(tag, ()):
            while self.pop() != ended:
                pass
        self.open_block(tag, marked and tag not in ("html", "body", "main", "article"))

    def open_block(self, tag: str, marked: bool) -> None:
        _, _, region, content, weight = self.open[-1]
        if tag in FURNITURE or tag == "header" and not content:
            weight = 0.0
        elif tag == "main":
            weight = 1.0
        elif marked or tag == "form":
            weight *= MARKED
        if weight and (marked or tag in ("main", "article", "form") or content != "article" and (
                tag in ("div", "section") or tag == "td" and self.regions[region].tag in ("body", "td"))):
            self.regions.append(Region(tag, region, weight))
            region = len(self.regions) - 1
        self.push(Open(tag, tag, region, tag if tag in ("main", "article") else content, weight))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in INLINE:
            self.link = self.link and tag != "a"
            while self.names[tag] and self.open[-1].tag in INLINE and self.pop() != tag:
                pass  # closes nothing beyond its own block
            return
        if tag not in EMBEDDED:
            self.end_line()
        while self.names[tag] and self.pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if self.open[-1].weight:
            self.text.append(data)
            self.linked += len(data) if self.link else 0


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """The ratios averaged along the page with Gaussian weights."""
    reach = int(3 * SIGMA)
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * SIGMA ** 2))
    total = np.convolve(ratios, weights)[reach:len(ratios) + reach]
    return total / np.convolve(np.ones(len(ratios)), weights)[reach:len(ratios) + reach]


def threshold(ratios: np.ndarray) -> float:
    """Half the mean of the high cluster of ratios, so that nothing is below where the clusters are not clearly apart."""
    cut = (ratios.min() + ratios.max()) / 2
    for _ in range(20):
        low, high = ratios[ratios < cut], ratios[ratios >= cut]
        if not len(low) or not len(high) or cut == (new := (low.mean() + high.mean()) / 2):
            break
        cut = new
    return ratios[ratios >= cut].mean() / 2


def text_regions(regions: list[Region], lines: np.ndarray) -> np.ndarray:
    """Which regions are text, from the region, characters, tags and linked characters of each line.

    The region with most text is, and so are all with a high ratio.  A weak one
    joins them if most of it is no links and it lies between them, in one of them or in the main element.
    """
    at, chars, tags, linked = lines
    ratios = smoothed(np.minimum(chars / (1 + tags), PLAIN))
    size, links = (np.bincount(at, v, len(regions)) for v in (chars, linked))
    weights = np.array([r.weight for r in regions])
    score = np.bincount(at, ratios * chars, len(regions)) / np.maximum(size, 1) * weights
    kept = (size > 0) & (score >= threshold(score[size > 0]))
    kept[np.argmax(weights * (size - links))] = True
    inside = np.flatnonzero(kept[at])
    between = np.zeros(len(regions), bool)
    between[at[inside[0]:inside[-1]]] = True
    for k, (tag, parent, weight) in enumerate(regions):
        if not kept[k] and tag != "article" and weight == regions[parent].weight and 2 * links[k] <= size[k]:
            kept[k] = between[k] or regions[parent].tag == "main" or parent > 0 and kept[parent]
    return kept


def main_text(html: str | None) -> str:
    """The article of a page, one line for each of its blocks; empty where there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if not page.lines:
        return ""
    kept = text_regions(page.regions, np.array([(region, len(text), *counts) for region, text, *counts in page.lines]).T)
    return "\n".join(text for region, text, *_ in page.lines if kept[region])


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages``: ``page_id``, ``url``, ``text`` and ``n_chars`` of its main text.

    Null and empty pages, and pages without an article, have an empty text.
    Broken markup is read as far as it goes.  Repeated rows are kept; further
    columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return map_batches(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html"), run, "page_id long, url string, text string, n_chars long")
