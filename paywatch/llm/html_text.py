"""Main text of web pages.

The standard library's parser streams each page's events into lines, one for each block of text. Elements that
never hold the article (menus, page headers and footers, sidebars, notices, adverts, forms, scripts, styles, reader
comments) are passed over by element, role or class name. The remaining lines get the ratio of their text to their
tags; the ratios are smoothed with a Gaussian and split in two clusters. A region of the page (an article element,
or else the nearest section or division) is content if it holds a line of the upper cluster, and all its lines are
kept, short ones included. A division with a single line that is no link counts as part of what surrounds it.

Within an article, names are judged with more care: those of inline elements say nothing (a comment in a listing), and a
block whose name merely contains an ambiguous word goes only if most of its text is links.

Defined results: a NULL or empty page, and one without text, give an empty string; a page that breaks off is read
as far as it goes; repeated rows give repeated results. Only page_id, url and html are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Elements that never hold the article's text.
PASSED_OVER = frozenset(
    "aside button datalist dialog footer form head iframe nav noscript object script select style svg template textarea".split()
)
ROLES_PASSED_OVER = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Words of class names and ids that mark parts beside the article.
NAMES_PASSED_OVER = re.compile(
    r"(?:^|[_-])(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|"
    r"masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|promoted|related|replies|"
    r"respond|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[_-])"
)
#: Those of them that an article's own parts may carry too, as "related-work" or "market-share" do.
AMBIGUOUS_NAMES = re.compile(r"banner|menu|navigation|notices?|related|respond|share|sharing|signup|social|widget")
#: Elements whose text runs on in the surrounding line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
WITHOUT_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset({"article", "main"})
REGIONS = ARTICLES | {"body", "div", "section", "td"}
#: Width of the smoothing, in lines.
SMOOTHING = 1.0


@dataclass
class _Line:
    region: int
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    doubt: int = 0
    linked: int = 0


class _LineReader(HTMLParser):
    """Collects lines of text with their number of tags and the region they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.regions: list[tuple[str, int]] = [("body", 0)]
        self.count = 0
        self.skipped = ""
        self.depth = 0
        self.outer = {0: 0}
        self.in_link = False
        self.doubt, self.doubts, self.doubtful, self.doubt_depth = 0, 0, "", 0
        self._break()

    def _break(self) -> None:
        self.lines.append(_Line(self.regions[-1][1], doubt=self.doubt))

    def _in_article(self) -> bool:
        return any(name in ARTICLES for name, _ in self.regions)

    def _is_beside(self, tag: str, attributes: list[tuple[str, str | None]]) -> bool:
        if tag in PASSED_OVER:
            return True
        if tag == "header":
            return not self._in_article()
        if tag in ("html", "body", "article", "main"):
            return False
        if any(key == "role" and value and value.lower() in ROLES_PASSED_OVER for key, value in attributes):
            return True
        names = [name for key, value in attributes if key in ("class", "id") and value for name in value.lower().split()]
        marks = [(name, mark[1]) for name in names for mark in NAMES_PASSED_OVER.finditer(name)]
        if not marks or not self._in_article():
            return bool(marks)
        if tag in INLINE:
            return False
        if any(name == word or not AMBIGUOUS_NAMES.fullmatch(word) for name, word in marks):
            return True
        if not self.doubt:
            self.doubts += 1
            self.doubt, self.doubtful, self.doubt_depth = self.doubts, tag, 0
        return False

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.skipped:
            if tag not in ARTICLES and not (self.skipped == "head" and tag == "body"):
                self.depth += tag == self.skipped
                return
            self.skipped = ""  # the skipped element was never closed
        if tag not in WITHOUT_END and self._is_beside(tag, attributes):
            self.skipped, self.depth = tag, 1
            self._break()
            return
        if tag == "a":
            self.in_link = True
        self.doubt_depth += tag == self.doubtful
        if tag in REGIONS:
            self.count += 1
            inside = next((at for name, at in reversed(self.regions) if name in ARTICLES), self.count)
            self.outer.setdefault(inside, self.regions[-1][1] if tag == "div" else inside)
            self.regions.append((tag, inside))
        if tag not in INLINE:
            self._break()
        self.lines[-1].tags += 1

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if self.depth == 0:
                self.skipped = ""
            return
        if tag == "a":
            self.in_link = False
        self.doubt_depth -= tag == self.doubtful
        if self.doubt and (self.doubt_depth == 0 or tag in ARTICLES):
            self.doubt, self.doubtful = 0, ""
        if tag in REGIONS:
            at = next((i for i in range(len(self.regions) - 1, 0, -1) if self.regions[i][0] == tag), 0)
            if at:
                del self.regions[at:]
        if tag not in INLINE:
            self._break()

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += self.in_link and len(data.strip())

    def found(self) -> list[tuple[int, str, int]]:
        """Region, text and number of tags of each line that has text and is not a doubtful block's of links."""
        lines = [(line, text) for line in self.lines if (text := " ".join("".join(line.parts).split()))]
        links: Counter[int] = Counter()
        for line, text in lines:
            links[line.doubt] += 2 * line.linked - len(text)
        lines = [(line, text) for line, text in lines if not line.doubt or links[line.doubt] <= 0]
        size = Counter(line.region for line, _ in lines)
        return [
            (self.outer[line.region] if size[line.region] == 1 and 2 * line.linked <= len(text) else line.region, text, line.tags)
            for line, text in lines
        ]


def _upper_cluster(values: np.ndarray) -> np.ndarray:
    """Mark the upper of two clusters of smoothed values; all of them, if they do not part."""
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    smooth = np.convolve(values, kernel, mode="full")[3:-3] / np.convolve(np.ones_like(values), kernel, mode="full")[3:-3]
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        if upper.all():
            return upper
        centres = smooth[~upper].mean(), smooth[upper].mean()
        if centres == (low, high):
            break
        low, high = centres
    return upper


def main_text(html: str | None) -> str:
    """The article's text: blocks in page order, joined by one space."""
    reader = _LineReader()
    reader.feed(html or "")
    reader.close()
    lines = reader.found()
    if not lines:
        return ""
    upper = _upper_cluster(np.array([len(text) / tags for _, text, tags in lines]))
    content = {region for (region, _, _), is_upper in zip(lines, upper, strict=True) if is_upper}
    return " ".join(text for region, text, _ in lines if region in content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
