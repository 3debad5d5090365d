"""The main text of web pages, found by comparing neighbouring pages of a site.

Pages of a host are ordered by path, so that each stands next to the page it most
likely shares a template with. Near copies say nothing about a template, so each page is
compared with the next one that is no near copy. Their text lines are aligned by a longest common
subsequence, and the lines both pages hold are taken for template text and deleted.
The markup adds what a comparison can't see: elements that are never part of a text
(menus, adverts, forms and so on), which go even if unique unless they hold an article,
and the article element, whose lines stay even if another page repeats them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from os.path import commonprefix

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sequence import grouped_ordinal, prefix_offsets
from .text import limit_batches, read_corpus

NEAR_COPY = 0.8  # share of a page's characters on lines of another page from which it is a near copy of that page
# Elements whose content is code or can't be seen; they end at their first end tag.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|math"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
                   re.IGNORECASE | re.DOTALL)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form button select dialog menu".split())
# Names in a class, id or role that mark an element beside the text. A name counts as a whole: "site-footer" marks a
# footer, but "has-sidebar" marks what stands next to a sidebar.
ASIDE_WORD = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
ASIDE_NAME = re.compile(
    rf"(?:(?:site|page|global|main|top|bottom|primary|secondary)[_-]+)?{ASIDE_WORD}(?:[_-]+(?:{ASIDE_WORD}|\d+|bar|box|buttons|form|links|list|slot))*",
    re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
UNSEEN = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _beside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element stands beside the text. A header inside an article belongs to it."""
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or (name == "style" and UNSEEN.search(value)):
            return True
        if name in ("class", "id", "role") and tag not in ("html", "body") and any(map(ASIDE_NAME.fullmatch, value.split())):
            return True
    return False


def _holding_content(tokens: list[re.Match[str]]) -> set[int]:
    """The start tags, by their place in `tokens`, of elements around an article or main element."""
    opened: dict[str, list[tuple[int, int]]] = {}
    found, contents = set(), 0
    for i, token in enumerate(tokens):
        tag = (token[3] or "").lower()
        if not tag or tag in VOID:
            continue
        if not token[2]:
            opened.setdefault(tag, []).append((i, contents))
            contents += tag in CONTENT
        elif opened.get(tag):
            start, before = opened[tag].pop()
            if contents > before:
                found.add(start)
    return found | {start for places in opened.values() for start, before in places if contents > before}


def text_lines(page: str | None) -> tuple[list[str], list[bool]]:
    """The blocks of a page that may be its text, white space turned into single spaces, and which lie in an article."""
    lines, in_article, words = [], [], []
    article, skipped, depth, at = 0, "", 0, 0

    def close() -> None:
        if line := " ".join(html.unescape("".join(words)).split()):
            lines.append(line)
            in_article.append(article > 0)
        words.clear()

    page = page or ""
    tokens = list(TOKEN.finditer(page))
    holding_content = _holding_content(tokens)
    for i, token in enumerate(tokens):
        if not skipped:
            words.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if skipped:
            depth += (tag == skipped) * (-1 if token[2] else 1)
            skipped = skipped if depth else ""
            continue
        if tag not in INLINE:
            close()
        if tag in CONTENT:
            article = max(0, article + (-1 if token[2] else 1))
        elif not token[2] and tag not in VOID and i not in holding_content and _beside(tag, token[4], article > 0):
            skipped, depth = tag, 1
    if not skipped:
        words.append(page[at:])
    close()
    return lines, in_article


def _numbered(hashes: np.ndarray) -> list[tuple[int, int]]:
    """Each line with how often it came before, so that repeated lines align in order."""
    seen: Counter[int] = Counter()
    out = []
    for value in hashes.tolist():
        out.append((value, seen[value]))
        seen[value] += 1
    return out


def aligned(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Flags the lines of `own` in a longest common subsequence of two pages' numbered lines."""
    place = {line: i for i, line in enumerate(_numbered(other))}
    common = [(i, place[line]) for i, line in enumerate(_numbered(own)) if line in place]
    ends, last, before = [], [], {}  # for each length, the smallest end in `other` and the line of `own` there
    for i, j in common:
        k = bisect_left(ends, j)
        before[i] = last[k - 1] if k else None
        ends[k:k + 1], last[k:k + 1] = [j], [i]
    found = np.zeros(len(own), bool)
    at = last[-1] if last else None
    while at is not None:
        found[at] = True
        at = before[at]
    return found


def _line_hashes(lines: list[str]) -> bytes:
    """32 bits a line: enough, as only the lines of two neighbouring pages are ever compared."""
    return np.fromiter(map(xxhash.xxh32_intdigest, lines), np.uint32, len(lines)).tobytes()


def _line_sizes(lines: list[str]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.uint32, len(lines))


def _hashed(pages: pd.Series) -> pd.DataFrame:
    found = [text_lines(page)[0] for page in pages]
    return pd.DataFrame({"hashes": [_line_hashes(lines) for lines in found], "sizes": [_line_sizes(lines).tobytes() for lines in found]})


def _near_copy(shared: np.ndarray, sizes: np.ndarray) -> bool:
    """Whether the lines that a page shares with another, flagged in `shared`, make up nearly all of it."""
    return bool(sizes[shared].sum() >= NEAR_COPY * sizes.sum())


def _starts_run(hashes: pd.Series, sizes: pd.Series, hashes_before: pd.Series) -> pd.Series:
    """1 for a page that is no near copy of the page before it, or has none before it, else 0."""
    return pd.Series([int(before is None or not _near_copy(aligned(np.frombuffer(own, np.uint32), np.frombuffer(before, np.uint32)), np.frombuffer(size, np.uint32)))
                      for own, size, before in zip(hashes, sizes, hashes_before)], dtype="int64")


def _own_text(pages: pd.Series, path: pd.Series, path_before: pd.Series, hashes_before: pd.Series,
              path_after: pd.Series, hashes_after: pd.Series) -> pd.Series:
    out = []
    for page, at, *beside in zip(pages, path, path_before, hashes_before, path_after, hashes_after):
        lines, in_article = text_lines(page)
        own, sizes = np.frombuffer(_line_hashes(lines), np.uint32), _line_sizes(lines)
        neighbours = [(len(commonprefix((at, near))), other) for near, other in zip(beside[::2], beside[1::2]) if other is not None]
        template = np.zeros(len(lines), bool)
        for _, other in sorted(neighbours, key=lambda n: -n[0]):
            shared = aligned(own, np.frombuffer(other, np.uint32))
            if not _near_copy(shared, sizes):
                template = shared
                break
        out.append(" ".join(line for line, kept, gone in zip(lines, in_article, template) if kept or not gone))
    return pd.Series(out, dtype=object)


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of `pages` (page_id, url, html).

    Each page is compared with the nearest pages before and after it in path order, on its host, that are no near
    copies, and of these with the one whose path begins most like its own. If there is none, no line is template text.
    Only hashes of lines are ordered and exchanged between neighbours; the pages themselves move once.

    Null or empty pages have an empty text. Pages without a readable host count as one host; a page alone on its
    host loses only what its markup marks. Repeated rows come back as often as they came.
    """
    limit_batches(pages.sparkSession)
    site = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    host, path = F.lower(F.regexp_extract(url, site, 1)), F.regexp_extract(url, site, 2)
    hashed = pages.select("page_id", "url", F.pandas_udf(_hashed, "hashes binary, sizes binary")("html").alias("lines"))
    once = hashed.groupBy("page_id", "url").agg(F.max("lines").alias("lines")) \
        .select("page_id", "url", "lines.*", host.alias("host"), path.alias("path"))
    ranked = grouped_ordinal(once, ["host"], ["path", "url", "page_id"], "place")

    # Neighbours that are near copies form runs. The pages to compare with stand before and after a page's run.
    before = ranked.select("host", (F.col("place") + 1).alias("place"), F.col("hashes").alias("hashes_before"))
    starts = ranked.select("host", "place", "hashes", "sizes").join(before, ["host", "place"], "left") \
        .select("host", "place", F.pandas_udf(_starts_run, "long")("hashes", "sizes", "hashes_before").alias("starts"))
    runs = prefix_offsets(starts, ["host", "place"], "starts", "run").select("host", "place", (F.col("run") + F.col("starts")).alias("run"))
    edges = runs.groupBy("run").agg((F.min("place") - 1).alias("place_before"), (F.max("place") + 1).alias("place_after"))

    def neighbour(name: str) -> DataFrame:
        return ranked.select("host", F.col("place").alias(f"place_{name}"), F.col("path").alias(f"path_{name}"), F.col("hashes").alias(f"hashes_{name}"))

    beside = ranked.select("host", "place", "page_id", "url").join(runs.join(edges, "run"), ["host", "place"]) \
        .join(neighbour("before"), ["host", "place_before"], "left").join(neighbour("after"), ["host", "place_after"], "left") \
        .select(F.col("page_id").alias("own_id"), F.col("url").alias("own_url"), "path_before", "hashes_before", "path_after", "hashes_after")
    same = F.col("page_id").eqNullSafe(F.col("own_id")) & F.col("url").eqNullSafe(F.col("own_url"))
    text = F.pandas_udf(_own_text, "string")("html", path, "path_before", "hashes_before", "path_after", "hashes_after")
    return pages.select("page_id", "url", "html").join(beside, same, "left").select("page_id", "url", text.alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = main_texts(read_corpus(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
