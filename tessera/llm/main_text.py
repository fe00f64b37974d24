"""The main text of web pages, found by the density of text among tags.

The standard library's parser streams a page's events. Block tags end a line;
each line knows its text, the tags met in it and how much of it is links. The
ratio of text to tags, smoothed over neighbouring lines by a Gaussian, separates
into two clusters, and the dense one shows where the content lies. The region is
then taken whole: the article around it, or else everything from its first to
its last dense line, short paragraphs and headings included. Menus, page headers
and footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments are left out by their tags, roles and class names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.columns import map_batches

#: Elements whose text is never read.
SILENT = frozenset("script style noscript template svg math iframe object canvas select textarea button title head".split())

#: Elements that leave an open head open; any other ends it, as its end tag may be left out.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template".split())

#: Elements in which, and for which, a slash closes a tag.
FOREIGN = frozenset(("svg", "math"))

#: Elements that are no part of an article.
APART = frozenset("nav header footer aside form dialog menu".split())

#: Elements that hold others; only these are tracked until they close.
HOLDERS = frozenset("html body main article section div ul ol dl table figure details fieldset".split()) | SILENT | APART

#: Elements that begin and end a line, besides the holders.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre address hr figcaption caption summary option legend".split())

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Words in a class, id or role that set an element apart. One that is also named as
#: content, or is an article, stays if it holds most of the page's text.
APART_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr"
    " popup modal overlay newsletter subscribe signup login comment comments disqus replies respond"
    " navigation navbar breadcrumb breadcrumbs pagination pager contentinfo complementary".split()
)

#: Words that do so only in a name that holds no others than these, the ones above and ``AROUND``:
#: share-buttons, but not share-price.
MAYBE_APART = frozenset("share sharing social copyright search alert".split())
AROUND = frozenset(
    "bar box button buttons icon icons link links list media form field block section area post page site top"
    " bottom left right js".split()
)

#: Words that do so unless the element is also named as content.
WEAK_WORDS = frozenset("sidebar menu nav header footer masthead related recommended widget notice notices toolbar tags".split())
CONTENT_WORDS = frozenset("content article main post entry story body text page wrapper container layout with has no".split())

#: Blog software names an article's categories and tags in its class; they are topics.
TOPICS = ("category-", "cat-", "tag-")

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


@dataclass
class _Line:
    text: str
    tags: int
    linked: int
    heading: bool
    paragraph: bool
    article: int  # number of the enclosing article, 0 outside
    apart: int  # 0 content, 1 set apart by name, 2 by element


def _named_apart(tag: str, attrs: list[tuple[str, str | None]]) -> bool | None:
    """Whether an element's names set it apart; None if they also call it content."""
    if tag in ("html", "body", "main"):
        return False
    named = dict(attrs)
    if "hidden" in named or named.get("aria-hidden") == "true":
        return True
    names = " ".join(named.get(k) or "" for k in ("class", "id", "role")).split()
    if not names:
        return False
    by_name = {name: {w.lower() for w in _WORD.findall(name)} for name in names}
    # A name such as post-comments holds a content word but doesn't mean content.
    content = tag == "article" or any(words and words <= CONTENT_WORDS for words in by_name.values())
    if content:
        by_name = {name: words for name, words in by_name.items() if not name.lower().startswith(TOPICS)}
    words = set().union(*by_name.values())
    plain = APART_WORDS | WEAK_WORDS | MAYBE_APART | AROUND
    if words & APART_WORDS or any(w & MAYBE_APART and w <= plain for w in by_name.values()):
        return None if content else True
    return bool(words & WEAK_WORDS) and not words & CONTENT_WORDS


class _Lines(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.open: list[tuple[str, int, int]] = []  # tag, how far apart, article
        self.unsure: list[tuple[int, int]] = []  # place in open, first line
        self.spans: list[tuple[int, int]] = []  # lines of the closed ones
        self.silent = 0
        self.articles = 0
        self.parts: list[str] = []
        self.tags = self.linked = self.links = 0
        self.heading = self.paragraph = False

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, apart, article = self.open[-1] if self.open else ("", 0, 0)
            if apart == 3:  # the header of an article: only its headings count
                apart = 0 if self.heading else 2
            self.lines.append(_Line(text, self.tags, self.linked, self.heading, self.paragraph, article, apart))
            self.tags = 0
        self.parts, self.linked = [], 0

    def close_from(self, at: int) -> None:
        del self.open[at:]
        while self.unsure and self.unsure[-1][0] >= at:
            self.spans.append((self.unsure.pop()[1], len(self.lines)))

    def finish(self) -> list[_Line]:
        """All lines, once those of unsure elements with less than half of the text are set apart."""
        self.close()
        self.end_line()
        self.close_from(0)
        upto = [0, *accumulate(len(x.text) for x in self.lines)]
        turns = [0] * len(upto)
        for first, end in self.spans:
            if 2 * (upto[end] - upto[first]) <= upto[-1]:
                turns[first] += 1
                turns[end] -= 1
        for line, within in zip(self.lines, accumulate(turns)):
            if within and not line.apart:
                line.apart = 1
        return self.lines

    def leave_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.handle_endtag("head")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self.leave_head()
        if tag in HOLDERS:
            self.end_line()
            _, apart, article = self.open[-1] if self.open else ("", 0, 0)
            if tag == "header" and article and not apart:
                apart = 3
            elif tag in APART or tag in SILENT:
                apart = 2
            elif apart != 2 and (named := _named_apart(tag, attrs)) is not False:
                if named:
                    apart = 1
                else:
                    self.unsure.append((len(self.open), len(self.lines)))
            if tag in ("article", "main") and not article:
                self.articles += 1
                article = self.articles
            self.open.append((tag, apart, article))
            self.silent += tag in SILENT
        elif tag in LINES:
            self.end_line()
            self.heading = tag in ("h1", "h2", "h3", "h4", "h5", "h6")
            self.paragraph = tag in ("p", "blockquote", "pre")
        elif tag in ("br", "td", "th"):
            self.parts.append(" ")
        elif tag == "a":
            self.links = 1
        self.tags += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # As browsers do, a slash only closes elements that hold nothing, and those of drawings and formulas.
        self.handle_starttag(tag, attrs)
        if tag in FOREIGN or tag in HOLDERS and any(t in FOREIGN for t, _, _ in self.open):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in HOLDERS:
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
            if at is not None:
                self.end_line()
                self.silent -= sum(t in SILENT for t, _, _ in self.open[at:])
                self.close_from(at)
        elif tag in LINES:
            self.end_line()
            self.heading = self.paragraph = False
        elif tag == "a":
            self.links = 0
        self.tags += 1

    def handle_data(self, data: str) -> None:
        if self.silent and data.strip():
            self.leave_head()
        if not self.silent:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Every value as the mean of its neighbours, weighted by a Gaussian."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(ratios))
    total = np.convolve(ratios, weights)[middle]
    return total / np.convolve(np.ones(len(ratios)), weights)[middle]


def dense(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the denser of two clusters of text-to-tag ratios."""
    values = np.log1p(smoothed(ratios))
    low, high = values.min(), values.max()
    if high - low < 0.5:
        return np.ones(len(values), dtype=bool)
    for _ in range(20):
        upper = values >= (low + high) / 2
        means = values[~upper].mean(), values[upper].mean()
        if means == (low, high):
            break
        low, high = means
    return values >= (low + high) / 2


def main_text(html: str | None) -> str:
    """The content of a page, a blank line between blocks; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    found = parser.finish()
    lines = [x for x in found if not x.apart] or [x for x in found if x.apart == 1]
    if not lines:
        return ""
    plain = np.array([len(x.text) - min(x.linked, len(x.text)) for x in lines])
    chosen = dense(plain / np.array([max(x.tags, 1) for x in lines]))
    weight = np.where(chosen, plain, 0)
    article = np.array([x.article for x in lines])
    inside = int(weight[article > 0].sum())
    if inside and 2 * inside >= int(weight.sum()):
        kept = article > 0
    elif weight.any():
        first, last = np.flatnonzero(weight)[[0, -1]]
        # Smoothing pulls down the paragraphs at a region's edges. One that is a link is text too,
        # unlike the items of a menu.
        text = np.array([len(x.text) if x.paragraph else n for x, n in zip(lines, plain, strict=True)])
        alike = 2 * text >= np.median(plain[weight > 0])
        while first and (lines[first - 1].heading or alike[first - 1]):
            first -= 1
        while last + 1 < len(lines) and alike[last + 1]:
            last += 1
        place = np.arange(len(lines))
        mostly_links = np.array([2 * x.linked > len(x.text) and not x.paragraph for x in lines])
        kept = (place >= first) & (place <= last) & ~mostly_links
    else:
        kept = chosen
    return "\n\n".join(x.text for x, k in zip(lines, kept, strict=True) if k)


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the ``html`` column.

    A null page counts as empty, and a page without content gets an empty text.
    A column already called ``into`` is replaced; all others stay.
    """
    others = [c for c in pages.columns if c not in (html, into)]
    fields = [pages.schema[c] for c in others]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(texts, pa.string())],
                names=[*others, into],
            )

    schema = pages.select(*(f"`{f.name}`" for f in fields)).schema.add(into, "string")
    return map_batches(pages, run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "cast(char_length(text) as bigint) as n_chars"
    )
