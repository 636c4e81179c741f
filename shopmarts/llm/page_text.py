"""Main text of web pages by tag-path ratios.

Text and punctuation are added up per root-to-leaf tag path. Both are divided by the
number of blocks on the path, smoothed along the page and multiplied; blocks on paths above
a threshold are content. The element that holds them gives the article, with its headline
and its short paragraphs, but without link lists, whose paths have low ratios. Names that
mark menus, notices, adverts, comments and the like are one more signal: a marked part
doesn't count unless it holds the headline or all that reads like an article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split())
# Elements that an opening tag of the same kind ends, if they were left open.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
ASIDE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent"
    " disclaimer disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
    " subscribe toolbar widget".split())
# A marked part with one of these names too may be the article after all.
CONTENT_NAMES = frozenset("article body container content entry layout main page post story text wrap wrapper".split())
HOLDERS = frozenset("body article main section div td".split())
THRESHOLD = 0.1
# From this share of link text on, blocks on a path under the threshold are a list of links.
MOSTLY_LINKS = 0.8
# Elements whose text is prose even where all of it is a link.
PROSE = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "figcaption", "blockquote")
STOPS = ".,;:!?。，、"


@dataclass
class Block:
    """A piece of text: the elements that may be the article's, its tag path, and the marked elements around it.

    Of a marked element, ``marks`` has the number and whether the mark is in doubt; ``linked``
    counts the characters inside links.
    """

    holders: tuple[int, ...]
    path: str
    marks: tuple[tuple[int, bool], ...]
    text: str
    linked: int


def _names(tag: str, attributes: str, inside_article: bool) -> set[str]:
    """The words of an element's class, id and role if one of them marks it as no part of an article."""
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return set()
    names = set(re.split(r"[^a-z]+", " ".join(x for found in _NAMES.findall(attributes) for x in found).lower()))
    return set() if ASIDE_NAMES.isdisjoint(names - {"header"} if inside_article else names) else names


def blocks(page: str) -> list[Block]:
    """Each block of text outside of menus, forms and other elements that never hold an article."""
    out: list[Block] = []
    # Per open element: tag, number, whether it or one above is no article by its tag, and the marked ones so far.
    stack: list[tuple[str, int, bool, tuple[tuple[int, bool], ...]]] = []
    held: list[str] = []
    elements = at = linked = 0
    links = False
    skipped: list[str] = []  # open inline elements from a marked one on

    def close() -> None:
        nonlocal linked, links
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        skipped.clear()
        if text and not (stack and stack[-1][2]):
            around = [x for x in stack if x[0] not in INLINE]
            article = [x[1] for x in around if x[0] in ("article", "main")]
            # Within an article nothing smaller than the article is chosen.
            holders = article[:1] or [x[1] for x in around if x[0] in HOLDERS]
            path = "/".join(x[0] for x in around)
            if linked >= MOSTLY_LINKS * len(text) and not path.endswith(PROSE):
                path += "/a"
            out.append(Block(tuple(holders), path, stack[-1][3] if stack else (), text, linked))
        linked, links = 0, False

    def hold(text: str) -> None:
        nonlocal linked
        if not skipped:
            held.append(text)
            linked += len(text.strip()) if links else 0

    for token in _TOKENS.finditer(page):
        hold(page[at:token.start()])
        at = token.end()
        tag, closing = (token[3] or "").lower(), bool(token[2])
        if not tag:
            continue
        article = any(x[0] in ("article", "main") for x in stack)
        if tag == "br":
            hold(" ")
        elif tag in INLINE:
            if tag == "a":
                links = not closing
            if closing and tag in skipped:
                del skipped[len(skipped) - 1 - skipped[::-1].index(tag):]
            elif not closing and tag not in VOID and (skipped or _names(tag, token[4], article)):
                skipped.append(tag)
        elif closing:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None or tag == "p":
                close()
                del stack[depth if depth is not None else len(stack):]
        else:
            close()
            ends = SIBLINGS.get(tag, set() if tag in VOID else {"p"})
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in ends:
                    del stack[k:]
                    break
                if stack[k][0] in ("ul", "ol", "dl", "table", "div", "article", "section", "main", "body"):
                    break
            if tag not in VOID:
                elements += 1
                aside, marks = stack[-1][2:] if stack else (False, ())
                names = _names(tag, token[4], article)
                if names:
                    marks += ((elements, not CONTENT_NAMES.isdisjoint(names)),)
                stack.append((tag, elements, aside or tag in ASIDE_TAGS or (tag == "header" and not article), marks))
    hold(page[at:])
    close()
    return out


def _unmarked(found: list[Block]) -> list[Block]:
    """The blocks outside of marked elements; marks of elements that hold the article are wrong."""
    wrong = {mark for b in found if "h1" in b.path.split("/") for mark in b.marks}
    while True:
        kept = [b for b in found if wrong.issuperset(b.marks)]
        plain = [b for b in kept if b.linked < MOSTLY_LINKS * len(b.text)]
        sizes: dict[tuple[int, bool], int] = defaultdict(int)
        for b in found:
            for mark in b.marks:
                if mark[1] and mark not in wrong:
                    sizes[mark] += len(b.text)
        largest = max(sizes, key=lambda mark: (sizes[mark], -mark[0]), default=None)
        reads_well = any(any(map(b.text.count, STOPS)) for b in plain)
        if reads_well or largest is None or sizes[largest] <= sum(len(b.text) for b in plain):
            return kept
        wrong.add(largest)


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article of a page, its blocks joined by empty lines; an empty string if there is none."""
    found = _unmarked(blocks(page or ""))
    if not found:
        return ""
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(4))
    for b in found:
        totals[b.path] += (len(b.text), sum(map(b.text.count, STOPS)), 1, b.linked)
    ratios = np.array([[totals[b.path][0] / totals[b.path][2], 1 + totals[b.path][1] / totals[b.path][2]] for b in found])
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4
    fused = smooth[:, 0] * smooth[:, 1]
    content = fused >= threshold * fused.max()
    # The deepest element that holds nearly all the content, or a larger one that adds little more, such as a headline.
    held: dict[int, int] = defaultdict(int)
    total = sum(len(b.text) for b, chosen in zip(found, content) if chosen)
    for b, chosen in zip(found, content):
        for element in b.holders if chosen else ():
            held[element] += len(b.text)
    holder = max((x for x, n in held.items() if n >= 0.9 * total), default=0)
    own = ratios[:, 0] * ratios[:, 1] >= threshold * (ratios[:, 0] * ratios[:, 1]).max()
    return "\n\n".join(b.text for b, high in zip(found, own) if (not holder or holder in b.holders) and (
        high or totals[b.path][3] < MOSTLY_LINKS * totals[b.path][0]))


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """The rows of ``pages`` as ``page`` (a struct of the other columns) with the ``text`` of the article.

    Null and empty pages have an empty text, as have pages without any text outside of menus,
    notices and the like. Each page stands for itself, so repeated rows give equal texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["page", "text"])

    others = [x for x in pages.columns if x != html_column]
    rows = pages.select(F.struct(*others).alias("page"), F.col(html_column).cast("string").alias("html"))
    return rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, text string")
