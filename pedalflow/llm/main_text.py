"""Main text of web pages, found by a minimum cut.

A page is a sequence of text blocks. What its markup, links and words say about
a block is the cost of labelling it article or boilerplate: the capacity of an
edge to either terminal. Blocks that are neighbours or stand in the same
element are tied to each other. The cheapest cut leaves the article on one side.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.words import pieces
from pedalflow.session import read_table

#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style noscript template title textarea select button iframe object svg math canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an element of the same kind ends, up to the container named.
CLOSES = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "p": ()}

#: Evidence for the article (above 0) or for boilerplate (below).
ELEMENTS = {"article": 3.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0, "dialog": -12.0}
BOILERPLATE = -12.0
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar toolbar".split())
#: Names in class and id attributes of parts that aren't the article.
PARTS = re.compile(
    r"(?:ad|ads|adv|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|header|masthead|footer|sidebar|aside|widget|notice|cookies?|consent|gdpr|alert"
    r"|popup|modal|overlay|newsletter|subscri\w+|signup|login|share|sharing|social|related|recommended|comments?|commentlist|respond|replies|disqus|toolbar|copyright|skip-link)(?:[-_].*)?",
    re.IGNORECASE,
)
CONTENT = re.compile(r"(?:article|post|entry|story|content|main)(?:[-_](?:body|content|text))?", re.IGNORECASE)

#: The beginning of markup. Behind the last ``>`` of a page it is never closed and shows nothing.
MARKUP = re.compile("<[A-Za-z/!?]")

#: Strength of the tie between neighbours, and between blocks of one element.
NEIGHBOURS = 0.3
SAME_ELEMENT = 1.0


class _Blocks(HTMLParser):
    """Collects a page's blocks: text, evidence, the element each stands in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, float, int]] = []
        # Open elements: name, evidence so far, number, whether it is inside an article.
        self.open: list[tuple[str, float, int, bool]] = [("", 0.0, 0, False)]
        self.counts: dict[str, int] = {}
        self.made = self.hidden = self.links = self.linked = 0
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden += 1
            self._push(tag, self.open[-1][1], self.open[-1][3])
            return
        if tag == "br":
            self.text.append(" ")
        self.links += tag == "a"
        held = dict(attrs)
        own = self._evidence(tag, held)
        if tag in VOID or (tag in INLINE and own > BOILERPLATE):
            return
        self.end_block()
        if tag in CLOSES and self.counts.get(tag):
            self._close(tag, CLOSES[tag])
        elif self.open[-1][0] == "p":
            self._close("p", ())
        self._push(tag, self.open[-1][1] + own, self.open[-1][3] or tag in ("article", "main"))

    def _evidence(self, tag: str, held: dict[str, str | None]) -> float:
        own = ELEMENTS.get(tag, 0.0)
        if tag == "header" and not self.open[-1][3]:
            own = BOILERPLATE
        if not held or tag in ("html", "body"):
            return own
        style = (held.get("style") or "").replace(" ", "").lower()
        if "hidden" in held or held.get("aria-hidden") == "true" or "display:none" in style or (held.get("role") or "").lower() in ROLES:
            return BOILERPLATE
        names = f"{held.get('class') or ''} {held.get('id') or ''}".split()
        if any(map(PARTS.fullmatch, names)) and not (tag == "header" and self.open[-1][3]):
            return BOILERPLATE
        return max(own, 2.0) if any(map(CONTENT.fullmatch, names)) else own

    def _push(self, tag: str, evidence: float, inside: bool) -> None:
        self.made += 1
        self.open.append((tag, evidence, self.made, inside))
        self.counts[tag] = self.counts.get(tag, 0) + 1

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        """Close the innermost open ``tag``, unless one of ``within`` stands before it."""
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in within:
                return
            at -= 1
        for name, *_ in self.open[at:]:
            self.counts[name] -= 1
            self.hidden -= name in HIDDEN
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        if self.counts.get(tag):
            if tag not in HIDDEN:
                self.end_block()
            self._close(tag, ())

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, evidence, number, _ = self.open[-1]
            words = min(text.count(" ") + 1, 40)
            # Few words speak against a block only where links do too. Without links it outweighs the ties to both neighbours.
            own = words / 10 + (-0.8 - 4 * min(1.0, self.linked / len(text)) if self.linked else 2 * NEIGHBOURS) + (0.5 if tag in ("p", "h1", "blockquote", "pre") else 0.0)
            parent = self.open[-2][2] if len(self.open) > 1 and tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") else number
            self.blocks.append((text, evidence + own, parent))
        self.text, self.linked = [], 0


def minimum_cut(evidence: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: which blocks stay on the source's side.

    Keeping a block costs what speaks against it, dropping it what speaks for
    it, and a tie costs its strength if its ends differ. Shortest paths that
    still have room are filled, from blocks with evidence for the article to
    blocks with evidence against it, until none is left.
    """
    left = list(evidence)
    kept = [False] * len(left)
    room: list[dict[int, float]] = [{} for _ in left]
    for a, b, strength in ties:
        room[a][b] = room[a].get(b, 0.0) + strength
        room[b][a] = room[b].get(a, 0.0) + strength
    for source in [i for i, x in enumerate(left) if x > 0]:
        while left[source] > 1e-9 and not kept[source]:
            before, queue, end = {source: source}, deque([source]), -1
            while queue and end < 0:
                at = queue.popleft()
                for to, free in room[at].items():
                    if free > 1e-9 and to not in before and not kept[to]:
                        before[to] = at
                        if left[to] < -1e-9:
                            end = to
                            break
                        queue.append(to)
            if end < 0:  # no way out of here is left, so all of it is on this side of the cut
                for at in before:
                    kept[at] = True
                break
            path, at = [], end
            while at != source:
                path.append((before[at], at))
                at = before[at]
            flow = min(left[source], -left[end], *(room[a][b] for a, b in path))
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
            left[source] -= flow
            left[end] += flow
    return kept


def main_text(html: str | None) -> str:
    """The article of one page: its blocks joined by line ends; empty if it has none."""
    if not html:
        return ""
    page = _Blocks()
    unclosed = MARKUP.search(html, html.rfind(">") + 1)
    page.feed(html[: unclosed.start()] if unclosed else html)
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    ties, last = [], {}
    for i, (_, _, parent) in enumerate(page.blocks):
        if i:
            ties.append((i - 1, i, NEIGHBOURS))
        if parent in last:
            ties.append((last[parent], i, SAME_ELEMENT))
        last[parent] = i
    kept = minimum_cut([evidence for _, evidence, _ in page.blocks], ties)
    return "\n".join(text for (text, _, _), keep in zip(page.blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html_column: str = "html", output_column: str = "text") -> DataFrame:
    """The main text of every page.

    Returns ``page`` (a struct of all input columns but the html, whatever
    their names) and the text, for every row. A page that is null, empty or
    without an article has an empty text. Repeated rows give repeated results.
    """
    others = [F.col(f"`{name}`") for name in pages.columns if name != html_column]
    rows = pages.select(F.struct(*others).alias("page"), F.col(html_column).cast("string").alias("html"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "html"):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(main_text, part.column(1).to_pylist()), pa.string())], ["page", output_column])

    return rows.mapInArrow(apply, T.StructType([rows.schema["page"], T.StructField(output_column, T.StringType())]))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
