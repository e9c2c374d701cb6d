"""Main text of web pages by text-to-tag ratios.

The standard library's parser streams its events into blocks, the lines of a page: a block ends wherever a
block-level element starts or ends. Each block has a ratio of text characters to tags; text of links doesn't count. The
ratios are smoothed with a Gaussian kernel along the page, and blocks whose own and smoothed ratio are above a share of
the highest one are content. An ``article`` or ``main`` element is a hint that raises the ratios inside it. The regions
(such an element or the nearest division) that hold content are kept whole, so short paragraphs inside them stay.
Elements that never hold content, by tag or by class name, are left out beforehand.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrules.llm.texts import per_text

#: Elements that hold no article text.
SKIPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe svg menu "
    "dialog object canvas".split()
)
#: Elements that run on within a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
REGIONS = frozenset("article main section div td body".split())
#: Words of class and id names that mark adverts, notices, menus and reader comments.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|sidebar|footer|header|masthead|share|social|related|comments?|disqus|replies)"
    r"(?=$|[\s_-])",
    re.IGNORECASE,
)
#: A tag that a cut-off page ends in.
UNFINISHED = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
KERNEL = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)
#: How much more a block counts inside an article or main element.
LANDMARK = 5.0
#: Share of the highest ratio from which on a block is content.
CONTENT = 0.1


class Blocks(HTMLParser):
    """Collects (text, ratio, region) for each block outside the skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []  # tag, whether it is skipped, its region
        self.blocks: list[tuple[str, float, int]] = []
        self.regions = ["page"]
        self.text: list[str] = []
        self.tags = self.linked = 0

    def here(self) -> tuple[bool, int]:
        return self.open[-1][1:] if self.open else (False, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, max(1, len(text) - self.linked) / max(1, self.tags), self.here()[1]))
            self.tags = self.linked = 0
        self.text.clear()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        skipped, region = self.here()
        if tag not in INLINE:
            self.end_block()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        inner = skipped or tag in SKIPPED or (tag not in ("html", "body", "article", "main") and bool(ASIDE_NAMES.search(names)))
        if tag in REGIONS and not inner and self.regions[region] not in ("article", "main"):
            self.regions.append(tag)
            region = len(self.regions) - 1
        self.open.append((tag, inner, region))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
        if self.open and self.open[-1][0] == tag:
            self.open.pop()
            return
        # an element left open ends with the one around it
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if depth is None:
            return
        inner = [t for t, _, _ in self.open[depth + 1 :]]
        if tag not in INLINE:
            del self.open[depth:]
        elif all(t in INLINE for t in inner):  # those left open inside go on behind the end, as part of what is around
            del self.open[depth:]
            self.open += [(t, *self.here()) for t in inner]

    def handle_data(self, data):
        if not self.here()[0]:
            self.text.append(data)
            if "a" in [element[0] for element in self.open[-2:]]:
                self.linked += len(data)


def main_text(html: str) -> str:
    parser = Blocks()
    parser.feed(UNFINISHED.sub("", html))
    parser.close()
    parser.end_block()
    if not parser.blocks:
        return ""
    ratios = np.array([ratio for _, ratio, _ in parser.blocks])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), KERNEL / KERNEL.sum(), mode="valid")
    score = np.minimum(smooth, ratios)  # a block beside the text isn't part of it
    score *= [LANDMARK if parser.regions[region] in ("article", "main") else 1.0 for _, _, region in parser.blocks]
    content = {parser.blocks[i][2] for i in np.flatnonzero(score >= CONTENT * score.max())}
    return " ".join(text for text, _, region in parser.blocks if region in content)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article's text, and ``n_chars``, its code points.

    Character references are decoded and white space within a block becomes one space; blocks are joined by one space
    in page order. NULL and empty pages, and pages without text outside menus and the like, give the empty string.
    Pages are read whole. Repeated rows give equal texts; existing columns with these names are replaced.
    """
    text = per_text("text string", lambda: lambda page: (main_text(page),))
    out = pages.withColumn("_page", text(F.col(html)))
    return out.withColumn("text", F.col("_page.text")).drop("_page").withColumn("n_chars", F.length("text").cast("long"))
