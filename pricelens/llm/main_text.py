"""The main text of web pages.

A page is read as a stream of parser events into text blocks. Each block gets
its text-to-tag ratio; the ratios are smoothed with a Gaussian along the page
and cut by a threshold into content and boilerplate, and a container whose
text is mostly content is kept whole, so that its short paragraphs stay. Of
other containers only the blocks with a high ratio of their own are kept.
Elements that never hold article text are skipped with all they contain. An
<article> gets no preference: teaser cards are often marked up as articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without article text.
SKIPPED = frozenset("""head nav header footer aside menu dialog form fieldset button input select textarea script style
    noscript template iframe object embed canvas svg audio video map""".split())
#: Words in an element's class, id or role that mark page furniture.
FURNITURE = frozenset("""ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar sidebar aside widget related recommended
    footer masthead topbar cookie cookies consent gdpr notice notices alert popup modal overlay
    comment comments respond replies disqus share sharing social newsletter subscribe subscription signup login
    search complementary contentinfo hidden""".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6
    hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTAINERS = frozenset("article main section div body td html".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag on the left ends an open element on the right.
IMPLIED_END = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
WORD = re.compile(r"[a-z]+")


class BlockReader(HTMLParser):
    """Collects (container, text, tags) for every text block outside skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # name, skipped, container
        self.text: list[str] = []
        self.tags = self.containers = 0
        self.articles: set[int] = set()

    def _container(self) -> int:
        return self.open[-1][2] if self.open else 0

    def _skipping(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append((self._container(), text, self.tags))
            self.tags = 0
        self.text.clear()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in SKIPPED:
            self.end_block()
            if self.open and (self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_END.get(tag, ())):
                self.open.pop()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in EMPTY:
            return
        container, skipped = self._container(), self._skipping()
        in_article = container in self.articles
        if not skipped:
            about = {k: v or "" for k, v in attrs}
            marks = " ".join(about.get(k, "") for k in ("class", "id", "role")).lower()
            # An article's own heading group is text; a page's header is not.
            skipped = (tag in SKIPPED and not (tag == "header" and in_article) or "hidden" in about
                       or about.get("aria-hidden") == "true" or tag not in ("html", "body", "article", "main")
                       and not FURNITURE.isdisjoint(WORD.findall(marks)))
            if tag in CONTAINERS:
                self.containers += 1
                container = self.containers
                if in_article or tag in ("article", "main"):
                    self.articles.add(container)
        self.open.append((tag, skipped, container))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        depth = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if depth is not None:
            if tag in BLOCKS or tag in SKIPPED:
                self.end_block()
            del self.open[depth:]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A malformed declaration is a comment up to its first ``>``, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        if not self._skipping():
            self.text.append(data)


def smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Gaussian-weighted mean of each value's neighbours."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratios, weights)[reach:reach + len(ratios)] / np.convolve(np.ones(len(ratios)), weights)[reach:reach + len(ratios)]


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 1.0) -> str:
    """The page's article, one line per block; empty when the page has no text.

    ``threshold`` is in standard deviations of the smoothed ratios.
    """
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    blocks = reader.blocks
    if not blocks:
        return ""
    lengths = np.array([len(text) for _, text, _ in blocks], float)
    ratios = lengths / np.maximum(1, [tags for _, _, tags in blocks])
    # One huge block must not raise the threshold above ordinary text: half of the text lies in blocks of at least the typical ratio.
    order = np.argsort(ratios)
    typical = ratios[order][np.searchsorted(np.cumsum(lengths[order]), lengths.sum() / 2)]
    ratios = np.minimum(ratios, 2 * typical)
    smooth = smoothed(ratios, sigma)
    cut = min(threshold * smooth.std(), smooth.max())
    content = smooth >= cut
    own = np.array([c for c, _, _ in blocks])
    whole = [c for c in set(own.tolist()) if lengths[(own == c) & content].sum() * 2 >= lengths[own == c].sum()]
    kept = np.isin(own, whole) | content & (ratios >= cut)
    return "\n".join(text for (_, text, _), keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    Null or empty html, and pages without article text, give an empty text;
    malformed declarations are passed over.
    Repeated rows stay; other columns are not read.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
