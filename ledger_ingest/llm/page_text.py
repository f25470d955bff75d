"""Main text of web pages, by differencing against the nearest pages and by page structure.

A page is read as a list of text lines, one per block element.  Lines inside menus,
headers, adverts, forms, comments and the like go at once.  Pages of a host are sorted
by URL path; each is aligned with its neighbours by the longest common subsequence of
lines, and shared lines are template and are deleted.  Neighbours with the same lines
are copies of one page, so they are aligned with the nearest pages that differ.  A check
against the page's structure follows: text that either page marks as its article is no
template, so it stays even where the other quotes it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[(?P<data>.*?)\]\]>|<[!?][^>]*>|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|/|$)", re.I)
_NOT_SHOWN = re.compile(r"(?:^|\s)style\s*=\s*(?:\"[^\"]*|'[^']*|)display\s*:\s*none", re.I)
# Elements whose content is not text of the page; it is skipped up to the end tag.
RAW = {"script", "style", "noscript", "template", "svg", "textarea", "title", "iframe", "object", "math"}
# Elements that hold page furniture.
FURNITURE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset"}
# Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer",
    "gdpr", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "pagination", "popup", "promo", "promotion", "recommended", "related", "replies", "reply", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])
# Two pages are aligned in one table up to this size (64 MB).
_MATRIX_BITS = 1 << 29
_MAIN = {"article", "main"}
# On an article only these marks count; a <main> is never furniture.
_NOT_ARTICLE = {"ad", "ads", "advert", "advertisement", "comment", "comments", "promo", "related", "reply", "replies", "sponsored"}
# Elements whose end tag may be left out, and the tags that end them besides their own.
_OPEN_ENDED = {"p", "li", "dt", "dd", "td", "th", "tr", "option"}
_LISTS = {"ul", "ol", "dl", "table", "tbody", "tr", "select"}


def page_lines(page: str) -> tuple[list[str], list[bool]]:
    """The text lines of a page outside its furniture, and which of them stand in its article."""
    lines: list[str] = []
    marked: list[bool] = []
    pieces: list[str] = []
    article, skipped, depth, at = 0, "", 0, 0

    def close_line() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            lines.append(text)
            marked.append(article > 0)

    while tag := _TAG.search(page, at):
        if not depth:
            pieces.append(page[at : tag.start()])
            if tag["data"]:
                pieces.append(html.escape(tag["data"]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        opens = not tag["close"]
        if opens and name in RAW and not tag["attributes"].endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if depth and skipped in _OPEN_ENDED and name not in INLINE:
            # An unclosed paragraph or item ends where the next one, or its list, does.
            if skipped == "p" or (opens and name == skipped) or (not opens and name in _LISTS):
                depth = 0
                if not opens and name == skipped:
                    continue
        if depth:
            if name == skipped and name not in VOID:
                depth += 1 if opens else -1
        elif name in INLINE:
            if name == "br":
                pieces.append(" ")
            elif opens and name not in VOID and _is_furniture(name, tag["attributes"], article > 0):
                skipped, depth = name, 1
        else:
            close_line()
            if name in _MAIN:
                article = max(0, article + (1 if opens else -1))
            if opens and name not in VOID and name not in ("body", "html") and _is_furniture(name, tag["attributes"], article > 0):
                skipped, depth = name, 1
    if not depth:
        pieces.append(page[at:])
    close_line()
    return lines, marked


def _is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is page furniture.  Inside an article only whole class names tell, such
    as "share", as "market-share" may be its own; elsewhere their parts do, as in "site-menu"."""
    if name in FURNITURE:
        return True
    if not attributes:
        return False
    if name == "main":
        return False
    marks = " ".join(_ATTRIBUTE.findall(attributes)).lower()
    telling = _NOT_ARTICLE if name == "article" else FURNITURE_WORDS
    names = re.split(r"[\s\"']+" if in_article and name not in _MAIN else r"[^a-z]+", marks)
    return bool(telling.intersection(names)) or bool(_HIDDEN.search(_VALUE.sub(" ", attributes))) or bool(_NOT_SHOWN.search(attributes))


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions in `lines` that a longest common subsequence with `other` aligns."""
    known, theirs = set(lines), set(other)
    mine = [i for i, line in enumerate(lines) if line in theirs]
    return {mine[i] for i in _aligned([lines[i] for i in mine], [line for line in other if line in known])}


def _aligned(lines: list[str], other: list[str]) -> list[int]:
    """Positions in `lines` of one longest common subsequence.

    Pages of very many lines are halved where the subsequences of both halves are longest together.
    """
    if len(lines) * len(other) > _MATRIX_BITS and len(lines) > 1:
        half = len(lines) // 2
        head = _lengths(_steps(lines[:half], other)[-1], len(other))
        tail = _lengths(_steps(lines[:half - 1:-1], other[::-1])[-1], len(other))[::-1]
        cut = int(np.argmax(head + tail))
        return _aligned(lines[:half], other[:cut]) + [half + i for i in _aligned(lines[half:], other[cut:])]
    rows = _steps(lines, other, keep=True)
    found, i, j = [], len(lines), len(other)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            i, j = i - 1, j - 1
            found.append(i)
    return found[::-1]


def _steps(lines: list[str], other: list[str], keep: bool = False) -> list[int]:
    """After each of `lines` (or only after all), the positions of `other` at which the longest
    common subsequence grows, as the zero bits of an integer."""
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    rows = [full]
    for line in lines:
        last = rows[-1]
        same = last & places.get(line, 0)
        grown = (last + same | last - same) & full
        if keep:
            rows.append(grown)
        else:
            rows[-1] = grown
    return rows


def _lengths(steps: int, size: int) -> np.ndarray:
    """Length of the longest common subsequence with the first 0, 1, ... size lines."""
    bits = np.unpackbits(np.frombuffer(steps.to_bytes(size // 8 + 1, "little"), np.uint8), bitorder="little")[:size]
    return np.concatenate(([0], np.cumsum(1 - bits.astype(np.int64))))


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    pages has page_id, url and html (null: empty).  White space inside a line becomes one
    space; lines are joined by an empty line, in page order.  Where a page marks an
    article, all of that stays; of the other lines those that its neighbours by URL share
    are deleted.  A page without neighbours keeps its article, or all lines if it marks
    none.  Neighbours with the same lines count as one page and get the same text.
    Returns page_id, url, text, per row.
    """
    address = F.lower(F.coalesce("url", F.lit("")))
    host = F.regexp_replace(F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1), r"^www\.", "")
    path = F.regexp_extract(address, r"^(?:[a-z][a-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = here = None
        copies: list[tuple[int, str]] = []
        for batch in batches:
            done = []
            for page in batch.to_pylist():
                lines, article = page_lines(page["html"] or "")
                after = {"host": page["host"], "lines": lines, "article": article}
                if here and after != here:
                    done += _results(copies, before, here, after)
                    before, copies = here, []
                here = after
                copies.append((page["page_id"], page["url"]))
            yield pa.RecordBatch.from_pylist(done, schema=_SCHEMA)
        if here:
            yield pa.RecordBatch.from_pylist(_results(copies, before, here, None), schema=_SCHEMA)

    keyed = pages.select(host.alias("host"), path.alias("path"), F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    neighbours = keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return neighbours.mapInArrow(extracted, "page_id long, url string, text string")


def _results(copies: list[tuple[int, str]], before: dict | None, here: dict, after: dict | None) -> list[dict]:
    text = _unshared(before, here, after)
    return [{"page_id": page_id, "url": url, "text": text} for page_id, url in copies]


def _unshared(before: dict | None, here: dict, after: dict | None) -> str:
    """The page's lines without those it shares with its neighbours, but with its whole article."""
    lines, article = here["lines"], here["article"]
    neighbours = [other for other in (before, after) if other and other["host"] == here["host"]]
    template: set[int] = set()
    for other in neighbours:
        quoted = {line for line, inside in zip(other["lines"], other["article"], strict=True) if inside}
        template |= {i for i in shared_lines(lines, other["lines"]) if not article[i] and lines[i] not in quoted}
    if not neighbours and any(article):
        template = {i for i, inside in enumerate(article) if not inside}
    return "\n\n".join(line for i, line in enumerate(lines) if i not in template)
