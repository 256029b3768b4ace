"""The main text of web pages as their maximum-scoring contiguous region.

Every word and tag of a page has a score: words score by the element that they stand in, tags cost. The
scores are log odds, learnt from pages whose mark-up itself names the article. One scan finds the
contiguous region with the largest sum. Parts that are never article text are left out before, so that
neither their words nor their tags part what stands around them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lateflow.llm.samples import bounded_sample

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<name>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
RAW_END = {name: re.compile(rf"</{name}\s*>|\Z", re.I) for name in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}

#: Elements that never hold article text.
OUTSIDE = frozenset("nav header footer aside form menu dialog button select head".split())

#: Class names, ids and roles of parts that are no article text. Names joined from these, such as
#: ``cookie-banner``, count too; ``has-comments`` tells something else about its element.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo"
    " cookie cookies consent disclaimer footer header menu nav navbar navigation newsletter notice notices popup promo"
    " promotion related reply replies search share sharing sidebar social sponsored subscribe toolbar widget".split()
)

#: Elements and names among these that may also stand around a whole page. An article inside them counts.
AROUND = frozenset("form dialog banner newsletter notice notices popup promo promotion search share sharing social subscribe toolbar widget".split())

#: Elements that hold the article whatever their class says.
CONTENT = frozenset("body main article".split())

#: The value of a class, id or role attribute, quoted or not.
MARKS = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)

#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote br body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)

#: Elements whose open and close tags frame a part of the page.
PARTS = frozenset("article aside body details dialog div figure footer form head header main menu nav section table ul ol dl".split()) | OUTSIDE

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


@dataclass(frozen=True)
class Piece:
    """Text between two tags: the part it stands in, whether that is ruled out, and how many tags precede it."""

    text: str
    part: str
    ruled_out: bool
    in_article: bool
    tags: int
    new_block: bool


def pieces_of(page: str, around: frozenset[str] = frozenset()) -> Iterator[Piece]:
    """The page's texts in order. Unclosed elements end with the part around them.

    An ``article`` or ``main`` counts even inside a part that only `AROUND` rules out; with ``around``
    given, those names rule nothing out.
    """
    parts: list[tuple[str, str, str, bool]] = [("", "", "", False)]  # third: ruled out "never", "around" or not at all
    at, tags, new_block = 0, 0, True
    while at < len(page):
        tag = TOKEN.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text:
            _, label, out, article = parts[-1]
            yield Piece(text, label, bool(out), article, tags, new_block)
            tags, new_block = 0, False
        if not tag:
            return
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        tags += 1
        new_block |= name in BLOCKS
        if name == "svg" and tag["rest"].endswith("/"):
            continue
        if name in RAW_END and not tag["close"]:
            at = RAW_END[name].search(page, at).end()
        elif name in PARTS and tag["close"]:
            depth = next((k for k in range(len(parts) - 1, 0, -1) if parts[k][0] == name), 0)
            if depth:
                del parts[depth:]
        elif name in PARTS and name not in VOID and not tag["rest"].endswith("/"):
            names = " ".join("".join(found) for found in MARKS.findall(tag["rest"].lower())).split()
            marks = set(re.findall(r"[a-z]+", " ".join(names)))
            reasons = {name} & OUTSIDE - ({"header"} if parts[-1][3] else set())
            if name not in CONTENT:
                framing = [re.split("[-_]+", own.strip("-_")) for own in names]
                reasons |= {word for own in framing if BOILERPLATE.issuperset(own) for word in own}
            reasons -= around
            out = "never" if parts[-1][2] == "never" or reasons - AROUND else "around" if reasons or parts[-1][2] else ""
            if out == "around" and name in ("article", "main"):
                out = ""
            label = name if name not in ("div", "section", "ul", "ol", "dl", "table") else f"{name} {' '.join(sorted(marks))}".strip()
            parts.append((name, label if marks or name not in ("div", "section", "ul", "ol", "dl", "table") else parts[-1][1], out, parts[-1][3] or name == "article"))


@dataclass(frozen=True)
class RegionScores:
    """What a word scores in each kind of part, in any other part, and what a tag costs."""

    parts: dict[str, float]
    other: float
    tag: float

    def best_region(self, pieces: list[Piece]) -> tuple[int, int]:
        """First and last bound of the contiguous pieces with the largest sum; the first of equal ones."""
        best, region, total, first = 0.0, (0, 0), 0.0, 0
        for k, piece in enumerate(pieces):
            words = len(piece.text.split())
            value = self.parts.get(piece.part, self.other)
            total += self.tag * piece.tags
            if total <= 0:
                total, first = 0.0, k
            total += words * value
            if total > best:
                best, region = total, (first, k + 1)
        return region

    def text_of(self, page: str) -> str:
        pieces = [p for p in pieces_of(page) if not p.ruled_out]
        if not any(p.text.strip() for p in pieces):  # all of the page stands inside a form or the like
            pieces = [p for p in pieces_of(page, AROUND) if not p.ruled_out]
        first, last = self.best_region(pieces)
        together = lambda a, b: a.part == b.part or a.in_article and b.in_article
        while 0 < first < last and together(pieces[first - 1], pieces[first]):  # short blocks at either end
            first -= 1
        while first < last < len(pieces) and together(pieces[last], pieces[last - 1]):
            last += 1
        joined = "".join((" " if p.new_block else "") + html.unescape(p.text) for p in pieces[first:last])
        return " ".join(joined.split())


def fit_scores(pages: DataFrame, sample: int = 500) -> RegionScores:
    """Scores from at most ``sample`` pages that have an article element, taken by hash of the page.

    A kind of part scores the log odds of its words lying in the article; a tag costs the log odds that
    the share of tags outside suggests. Without such pages, words score 1 and tags cost 1.
    """
    marked = bounded_sample(pages.where(F.col("html").rlike("(?i)<article[ >]")).select("html"), sample, "html")
    inside, outside, tags = Counter(), Counter(), [1, 1]
    for row in marked.toLocalIterator():
        for piece in pieces_of(row["html"]):
            (inside if piece.in_article and not piece.ruled_out else outside)[piece.part] += len(piece.text.split())
            tags[piece.in_article] += piece.tags
    if not inside:
        return RegionScores({}, 1.0, -1.0)
    clip = lambda x: max(-3.0, min(3.0, x))
    parts = {p: clip(math.log((inside[p] + 1) / (outside[p] + 1))) for p in inside | outside}
    density = [tags[1] / (inside.total() + 1), tags[0] / (outside.total() + 1)]
    return RegionScores(parts, 1.0, -abs(clip(math.log(density[1] / density[0]))))


def main_text(pages: DataFrame, scores: RegionScores) -> DataFrame:
    """page_id, url and text of every page.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space. Navigation, headers, footers, side bars, notices, adverts, forms, comments,
    scripts and styles are left out. Null or empty html gives an empty text; html without tags is text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = [scores.text_of(x.as_py() or "") for x in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kinds = pages.schema
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id'].dataType.simpleString()}, url string, text string")
