"""Main text of web pages, found by scoring the page's tree.

Each paragraph passes points for its length and commas to the elements around it, fewer with
distance. An element's points are cut by the share of its text that lies in links. The best element
and those beside it that also read like text make up the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.storage import read

_BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
#: Elements whose text is never part of an article.
_LEFT_OUT = frozenset(
    """aside button dialog footer head iframe menu nav noscript object script select style svg template
    textarea title""".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same group ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_MAIN = frozenset(("article", "main"))
#: Words in a class, id or role that mark what stands around an article.
_AROUND = re.compile(
    r"""(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|
    masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promo\w*|recommended|related|
    replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""",
    re.I | re.X,
)


class _Element:
    __slots__ = ("tag", "parent", "left_out", "doubtful", "inside", "holds", "prose", "points", "chars", "linked", "kept")

    def __init__(self, tag: str, parent: _Element | None, left_out: bool, doubtful: bool = False) -> None:
        self.tag, self.parent, self.left_out, self.doubtful = tag, parent, left_out, doubtful
        self.inside = tag in _MAIN or parent is not None and parent.inside
        self.holds, self.kept = False, False
        self.prose, self.points, self.chars, self.linked = 0, 0.0, 0, 0

    def around(self) -> Iterator[_Element]:
        above = self
        while above is not None:
            yield above
            above = above.parent

    def surrounds(self, prose: int) -> bool:
        """Whether a doubtful element stands beside the article, and is not a wrapper around it.

        A wrapper holds the page's main or outermost article element, an inner article with half of the ``prose`` in the
        page's paragraphs, or nearly all of that prose.
        """
        if not self.doubtful or self.holds and not self.inside:
            return False
        return self.prose <= prose * (0.5 if self.holds else 0.9)

    def score(self) -> float:
        return self.points * (1 - self.linked / max(self.chars, 1))


class _Page(HTMLParser):
    """The page's blocks of text in order, each with the element it stands in, and all elements, outer ones first."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = self.root = _Element("", None, False)
        self.elements = [self.root]
        self.open: Counter[str] = Counter()
        self.blocks: list[tuple[_Element, str, int]] = []
        self.text: list[str] = []
        self.in_link, self.linked = False, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text and not self.at.left_out:
            self.blocks.append((self.at, text, min(self.linked, len(text))))
        self.text, self.linked, self.in_link = [], 0, False

    def close_to(self, element: _Element) -> None:
        while self.at is not element:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def leave(self, tags: frozenset[str] | set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the nearest open element among ``tags``, unless one of ``within`` comes first."""
        if not any(self.open[tag] for tag in tags):
            return
        for element in self.at.around():
            if element.tag in within:
                return
            if element.tag in tags:
                self.close_to(element.parent)
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")
        if tag in _VOID or (tag not in _BLOCKS and tag not in _LEFT_OUT):
            if tag == "hr":
                self.end_block()
            return
        self.end_block()
        if tag in _MAIN:  # no menu or page header holds the article: its end tag is missing
            while self.at.tag and (self.at.tag in ("nav", "header", "head") or self.at.parent.left_out and self.at.tag in ("ul", "li")):
                self.close_to(self.at.parent)
        elif tag in _BLOCKS:
            if self.at.tag == "p":
                self.close_to(self.at.parent)
            if tag in _ENDS:
                self.leave(_ENDS[tag], frozenset(("ul", "ol", "dl", "table")))
        given = dict(attrs)
        named = " ".join(given.get(k) or "" for k in ("class", "id", "role"))
        hidden = "hidden" in given or given.get("aria-hidden") == "true"
        out = tag in _LEFT_OUT or tag == "header" and not self.at.inside or hidden
        doubtful = tag == "form" or tag not in ("body", "html", "main") and bool(_AROUND.search(named))
        self.at = _Element(tag, self.at, self.at.left_out or out, doubtful)
        self.elements.append(self.at)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in _BLOCKS or tag in _LEFT_OUT:
            self.end_block()
            self.leave({tag})

    def handle_data(self, data: str) -> None:
        if not self.at.left_out:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data)


def main_text(html: str) -> str:
    """The article in ``html``: its blocks in page order with an empty line between them."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    for element, text, linked in page.blocks:
        element.chars += len(text)
        element.linked += linked
        if element.tag == "p":
            element.prose += len(text) - linked
    for element in page.elements[:0:-1]:
        element.parent.prose += element.prose
        element.parent.holds |= element.holds or element.tag in _MAIN
    for element in page.elements[1:]:
        element.left_out |= element.parent.left_out or element.surrounds(page.root.prose)
    for element in page.elements[:0:-1]:
        if not element.left_out:
            element.parent.chars += element.chars
            element.parent.linked += element.linked
    blocks = [block for block in page.blocks if not block[0].left_out]
    scored: dict[int, _Element] = {}
    for element, text, _ in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = element.parent if element.tag == "p" or element.tag in _ENDS else element
        for distance, above in enumerate(islice((holder or element).around(), 3)):
            above.points += points / (distance + 1)
            scored[id(above)] = above
    if not scored:
        return ""
    best = max(scored.values(), key=_Element.score)
    best = next((x for x in best.around() if x.tag in _MAIN), best)
    least = max(best.score() / 5, 3)
    best.kept = True
    for beside in scored.values():
        if best.parent and beside.parent is best.parent and (best.tag not in _MAIN or beside.tag == best.tag):
            beside.kept |= beside.score() >= least
    for element in page.elements[1:]:
        element.kept |= element.parent.kept
    return "\n\n".join(text for element, text, _ in blocks if element.kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every whole page: ``page_id, url, text, n_chars``, one row for each row of ``pages``.

    A null or empty page, and one that holds nothing but menus and the like, has an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(html.as_py() or "") for html in batch[2]), pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], texts], ["page_id", "url", "text"])

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    found = columns.mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main texts of the whole ``pages`` table, one row for each page."""
    return extract_text(read(spark, source_dir, "pages", "page_id", "url", "html"))
