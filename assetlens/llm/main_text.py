"""Main text of web pages, with the template found by comparing neighbouring pages.

Pages are sorted by host and URL path, so each one stands between the pages
whose addresses are nearest to its own; they usually come from one template.
The page's text lines are aligned with those of either neighbour by a longest
common subsequence, and lines shared with both are template text and go. A
copy of an article rarely has copies on both sides, so the second neighbour
tells its text from the template. Paragraphs, headings and other text elements
inside the page's own ``article`` or ``main`` element are kept even when
shared, as articles quote each other; other blocks in there are not. Elements
that never hold main text (menus, footers, forms, adverts, comments, ...) are
left out before that.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType

from assetlens.functions.work import materialize
from assetlens.llm.columns import read_table

#: Comments, elements whose content is no text, tags and declarations. Each ends with the page at the latest, so no part of a page is read again.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|noscript|template|svg|textarea)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z) | =\s*'[^']*(?:'|\Z) | [^>])*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""", re.I | re.S | re.X)
#: Elements without main text, by name, and by whole names in their class, id or role.
SKIPPED = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "iframe", "menu", "dialog"}
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SKIPPED_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo|comments?|cookies?|consent|notices?|menu|nav\w*|sidebar|footer|header|breadcrumbs?|share|social|"
    r"newsletter|subscribe|related|popup|modal|complementary|contentinfo|search)", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp",
          "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
MAIN = {"article", "main"}
#: Elements that hold text of the article they stand in.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "caption", "figcaption"}
#: Where a line stands: outside the main elements, in one of their other blocks, or in their prose.
OUTSIDE, BLOCK, TEXT = range(3)
#: Lines of a page, or their hashes, each with where it stands.
Lines = list[tuple[str, int]] | list[tuple[int, int]]
LISTS = {"ul", "ol", "menu"}
#: Elements that may stand in a paragraph, besides INLINE; any other tag ends it.
IN_PARAGRAPH = {"audio", "br", "button", "canvas", "embed", "iframe", "img", "input", "map", "area", "meter", "object", "output", "picture", "progress",
                "select", "option", "optgroup", "datalist", "source", "track", "param", "video", "link", "meta", "ruby", "rb", "rp", "rt", "rtc"}


def skipped_by_name(attributes: str) -> bool:
    """Whether a whole name in the class, id or role tells that the element has no main text."""
    return any(SKIPPED_NAMES.fullmatch(name) for found in NAMED.findall(attributes) for name in "".join(found).split())


def ends_unclosed(skipped: str, depth: int, name: str, closing: bool) -> bool:
    """Whether a tag ends an open ``p`` or ``li`` that has no end tag of its own.

    ``depth`` is one more than the number of lists open inside the ``li``.
    """
    if skipped == "p":
        return name not in INLINE and name not in IN_PARAGRAPH and not (closing and name == "p")
    return skipped == "li" and depth == 1 and (name in LISTS if closing else name == "li")


def text_lines(html: str | None) -> Lines:
    """The page's blocks of text, each with where it stands."""
    html = html or ""
    lines: Lines = []
    parts: list[str] = []
    inside = 0  # open article and main elements
    skipped, depth = "", 0  # the element being left out, and how many of its name (for li: of its lists) are open
    found_main = prose = False

    def close_line() -> None:
        line = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if line:
            lines.append((line, OUTSIDE if not inside else TEXT if prose else BLOCK))

    at = 0
    for token in _TOKEN.finditer(html):
        if not skipped:
            parts.append(html[at : token.start()])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if not name:
            continue
        # a wrapper of the page's main text is not left out, whatever its name
        wraps = name in MAIN and not closing and not inside and (name == "main" or not found_main)
        if skipped and (wraps or ends_unclosed(skipped, depth, name, bool(closing))):
            skipped = ""
        if skipped:
            if skipped == "li" and name in LISTS:
                depth += -1 if closing else 1
            elif name == skipped and not attributes.endswith("/") and (skipped != "li" or depth == 1):
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
            continue
        if name not in INLINE:
            close_line()
            if name not in VOID:
                prose = not closing and name in PROSE
        if name in MAIN:
            inside = max(0, inside + (-1 if closing else 1))
            found_main = True
        elif not closing and name not in VOID and name not in ("html", "body") and (
            (name in SKIPPED and not (inside and name == "header")) or (attributes and skipped_by_name(attributes))
        ):
            close_line()
            skipped, depth = name, 1
    if not skipped:
        parts.append(html[at:])
    close_line()
    return lines


def shared_lines(ours: list[str] | list[int], theirs: list[str] | list[int]) -> set[int]:
    """Places in ``ours`` of a longest common subsequence with ``theirs``.

    The n-th copy of a repeated line can only meet the n-th copy on the other
    page, so every line has one possible partner and the common subsequence is
    a longest increasing run of partners.
    """
    def numbered(lines: list) -> list[tuple]:
        seen: dict = {}
        out = []
        for line in lines:
            seen[line] = seen.get(line, 0) + 1
            out.append((line, seen[line]))
        return out

    partner = {line: place for place, line in enumerate(numbered(theirs))}
    ends: list[int] = []  # smallest last partner of a run of each length
    last: list[int] = []  # our place at the end of that run
    before: dict[int, int] = {}
    for place, line in enumerate(numbered(ours)):
        if line in partner:
            length = bisect_left(ends, partner[line])
            ends[length:length + 1], last[length:length + 1] = [partner[line]], [place]
            before[place] = last[length - 1] if length else -1
    found, place = set(), last[-1] if last else -1
    while place >= 0:
        found.add(place)
        place = before[place]
    return found


def template_lines(lines: Lines, *neighbours: Lines | None) -> list[int]:
    """Numbers of the lines that a page shares with all its neighbours and that are no text of its article.

    Neighbours without text, or with the very same lines, tell nothing and are passed over.
    """
    others = [other for other in neighbours if other and other != lines]
    wanted = BLOCK if any(place != OUTSIDE for _, place in lines) else OUTSIDE
    if not others or all(place != wanted for _, place in lines):
        return []
    ours = [line for line, _ in lines]
    shared = set.intersection(*(shared_lines(ours, [line for line, _ in other]) for other in others))
    return sorted(i for i in shared if lines[i][1] == wanted)


def main_text(lines: Lines, template: list[int]) -> str:
    """The page's text without its template lines, joined by spaces; only the main elements count where there are any."""
    has_main = any(place != OUTSIDE for _, place in lines)
    without = set(template)
    return " ".join(line for i, (line, place) in enumerate(lines) if i not in without and (place != OUTSIDE or not has_main))


def _packed(lines: Lines) -> bytes:
    """A hash of each line, with where it stands in the two lowest bits."""
    import xxhash

    return np.array([xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass")) & ~3 | place for line, place in lines], np.uint64).tobytes()


def _unpacked(lines: bytes | None) -> Lines:
    return [(line & ~3, line & 3) for line in np.frombuffer(lines or b"", np.uint64).tolist()]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Template lines of sorted pages that have any. The first and the last page of a task are passed on with their lines instead."""
    task = TaskContext.get().partitionId()
    columns = ["one", "two", "template", "host", "task", "first", "last", "lines", "inner"]
    previous, current, first, done = None, None, True, []  # the page before the current one, which waits for the next

    def finish(following: tuple | None) -> None:
        nonlocal first
        row, lines = current
        near = [other if other and row.host and other[0].host == row.host else (None, None) for other in (previous, following)]
        if first or following is None:
            inner = near[1 if first else 0][0]
            done.append((row.one, row.two, None, row.host, task, first, following is None, row.lines, inner and inner.lines))
        elif template := template_lines(lines, near[0][1], near[1][1]):
            done.append((row.one, row.two, template, None, task, False, False, None, None))
        first = False

    for batch in batches:
        for row in batch.itertuples(index=False):
            following = (row, _unpacked(row.lines))
            if current:
                finish(following)
            previous, current = current, following
        yield pd.DataFrame(done, columns=columns)
        done = []
    if current:
        finish(None)
        yield pd.DataFrame(done, columns=columns)


@F.pandas_udf(BinaryType())
def _packed_lines(html: pd.Series) -> pd.Series:
    return pd.Series([_packed(text_lines(page)) for page in html], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _template_between(lines: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([template_lines(*map(_unpacked, pages)) for pages in zip(lines, before, after, strict=True)], dtype=object)


@F.pandas_udf(StringType())
def _text_without(html: pd.Series, template: pd.Series) -> pd.Series:
    return pd.Series([main_text(text_lines(page), [] if gone is None else list(gone)) for page, gone in zip(html, template, strict=True)], dtype=object)


def find_templates(pages: DataFrame) -> DataFrame:
    """(page, template): the template lines of each page that has any, for ``pages`` (page, page_id, url, html).

    Only hashes of the lines are sorted, by host and path, so neighbours stand
    together and a large host is split over many tasks. The pages at the edges
    of a task meet their neighbours in a join afterwards, so the result does
    not depend on where tasks begin.
    """
    address = F.regexp_replace(F.lower("url"), "^[a-z]*:?//", "")
    host = F.regexp_extract(address, "^[^/?#]*", 0)
    path = F.regexp_replace(address, "^[^/?#]*|[?#].*$", "")
    order = ["host", "path", "page_id", "one", "two"]
    keyed = pages.select("page.*", "page_id", host.alias("host"), path.alias("path"), _packed_lines("html").alias("lines"))
    # the lines are written first: sorting by range reads its input twice
    found = materialize(materialize(keyed, "page-lines").repartitionByRange(*order).sortWithinPartitions(*order).drop("page_id").mapInPandas(
        _compare, "one bigint, two bigint, template array<int>, host string, task int, first boolean, last boolean, lines binary, inner binary"
    ), "page-templates")

    edges = found.filter("first OR last")
    # one small row for each task; tasks without pages leave gaps
    numbers = edges.select("task").distinct().withColumn("number", F.row_number().over(Window.orderBy("task")))
    edges = edges.join(numbers, "task")

    def beside(edge: str, step: int, name: str) -> DataFrame:
        return edges.filter(edge).select((F.col("number") + step).alias("number"), F.struct("host", "lines").alias(name))

    def neighbour(edge: str, name: str) -> Column:
        return F.when(~F.col(edge), F.col("inner")).when((F.col("host") != "") & (F.col("host") == F.col(name)["host"]), F.col(name)["lines"])

    met = edges.join(beside("last", 1, "before"), "number", "left").join(beside("first", -1, "after"), "number", "left")
    met = met.withColumn("template", _template_between("lines", neighbour("first", "before"), neighbour("last", "after")))
    both = found.filter("NOT (first OR last)").select("one", "two", "template").unionByName(met.select("one", "two", "template"))
    # rows that repeat are one page
    return both.filter(F.size("template") > 0).groupBy(F.struct("one", "two").alias("page")).agg(F.min("template").alias("template"))


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    A page without a URL, or alone on its host, has no neighbour to compare
    with. A missing page has an empty text.
    """
    # ids can be missing or repeat, so two hashes of the row name a page
    hashes = F.struct(F.xxhash64("page_id", "url", "html").alias("one"), F.xxhash64("html", "url", "page_id").alias("two"))
    keyed = pages.select(hashes.alias("page"), "page_id", "url", "html")
    # as a table its size is known, so pages are not shuffled for a few templates
    templates = materialize(find_templates(keyed), "templates")
    return keyed.join(templates, "page", "left").select("page_id", "url", _text_without("html", "template").alias("text"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with its main text and the number of characters in it."""
    return extract_pages(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
