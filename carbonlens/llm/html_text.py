"""Main-text extraction from web pages by line-block distribution.

Markup is stripped so that every block element gives one line.  Text lengths
are summed over sliding windows of lines; the text starts where the sum
surges and ends where it dives to nothing.  Lines that the markup itself
marks as menus, notices, comments and the like count as empty.  Lines inside
article and main elements weigh more and have windows of their own.  Short
lines at the edge of a text outside such elements are text only if they are
headings above it or sentences below it.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlens.sources.tables import read_table

WINDOW_LINES = 3
SURGE_CHARS = 80
ARTICLE_WEIGHT = 4

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|([^<]+|<)", re.S)

# Elements whose content is not markup and not text either.
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title", "select", "object"}
_BOILERPLATE = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu"} | _RAW
_BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|comments?|replies|"
    r"respond|disqus|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|contentinfo|complementary|"
    r"search|share|sharing|social|related|recommended|newsletter|subscribe|login|pagination|pager|skip)(?:$|[\s_-])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_BLOCKS = set("address article blockquote body caption center dd details dir div dl dt fieldset figcaption figure h1 h2 "
              "h3 h4 h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SENTENCE = re.compile(r"""[.!?\u2026:]["'\u00bb\u201d\u2019)]*\Z""")
_RIGHTS = re.compile(r"\u00a9|\(c\)|copyright|all rights reserved", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    names = " ".join(m.strip("\"'") for m in _NAMED.findall(attributes)) if attributes else ""
    return bool(names and _BOILERPLATE_NAMES.search(names) or attributes and _HIDDEN.search(attributes))


def page_lines(page: str) -> list[tuple[str, bool, float, bool]]:
    """The page's lines outside boilerplate: text, whether in an article, the share of link text, whether a heading."""
    lines, parts, linked = [], [], 0
    stack: list[tuple[str, bool, bool]] = []  # open elements: tag, in boilerplate, in an article

    def end_line() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            lines.append((text, bool(stack) and stack[-1][2], linked / len(text), any(t in _HEADINGS for t, *_ in stack[-4:])))
        parts.clear()
        linked = 0

    at = 0
    while m := _TOKEN.match(page, at):
        at = m.end()
        close, tag, attributes, text = m.groups()
        dropped, in_article = stack[-1][1:] if stack else (False, False)
        if text is not None:
            if not dropped:
                parts.append(text := html.unescape(text))
                linked += len(text.strip()) if any(t == "a" for t, *_ in stack[-4:]) else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag in _BLOCKS or tag in _BOILERPLATE:
            end_line()
        if close:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in _VOID and not attributes.endswith("/"):
            if tag in _BLOCKS:  # a block ends an open paragraph
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == "p":
                        del stack[i:]
                    elif stack[i][0] in _BLOCKS:
                        break
                dropped, in_article = stack[-1][1:] if stack else (False, False)
            if tag in _RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            stack.append((tag, dropped or _is_boilerplate(tag, attributes, in_article),
                          in_article or tag in ("article", "main")))
    end_line()
    return lines


def _text_lines(sizes: list[int]) -> list[tuple[int, int]]:
    """Stretches of lines, as (first, end), from each surge of the window sums to the dive after it."""
    found, surge = [], None
    for i in range(len(sizes) + 1):
        around = sum(sizes[i:i + WINDOW_LINES])
        if surge is None and around >= SURGE_CHARS:
            surge = i
        elif surge is not None and not around:
            found.append((surge, i))
            surge = None
    return found


def _without_edges(lines: list[tuple[str, bool, float, bool]], first: int, end: int) -> range:
    """A stretch without the short lines around its text, such as the last item of a menu or a note on rights."""
    long = [i for i in range(first, end) if len(lines[i][0]) >= SURGE_CHARS // 2 and not _RIGHTS.search(lines[i][0][:SURGE_CHARS])]
    if not long:
        return range(first, end)
    start, stop = long[0], long[-1] + 1
    while start > 0 and lines[start - 1][3]:
        start -= 1
    while stop < end and _SENTENCE.search(lines[stop][0]) and not _RIGHTS.search(lines[stop][0]):
        stop += 1
    return range(start, stop)


def main_text(page: str | None) -> str:
    """The main text of a page, one line per block; empty for a null or empty page.

    Where articles surge at all, each of their lines belongs to the text,
    linked ones too.  Elsewhere lines of links count as empty.
    """
    lines, kept = page_lines(page or ""), []
    inside = [line for line in lines if line[1]]
    if _text_lines([len(text) * ARTICLE_WEIGHT for text, *_ in inside]):
        kept += [i for i, line in enumerate(lines) if line[1]]
    around = [i for i, line in enumerate(lines) if not line[1]]
    outside = [lines[i] for i in around]
    for first, end in _text_lines([len(text) if links < 0.5 else 0 for text, _, links, _ in outside]):
        kept += [around[i] for i in _without_edges(outside, first, end) if outside[i][2] < 0.5]
    if not kept:  # nothing stands out on a page this short
        kept = [i for i, (_, _, links, _) in enumerate(lines) if links < 0.5]
    return "\n".join(lines[i][0] for i in sorted(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the column text to pages: the main text of html.  All rows and other columns pass through."""
    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    return pages.withColumn("text", extract(F.coalesce("html", F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
