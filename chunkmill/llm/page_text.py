"""Main text of web pages by containers that the pages of a host agree on.

Each page scores its containers and names the one that holds its article, as a path of tags
and classes with numbers generalised. Spark counts these votes per host, and every page is
read again for its host's winning paths, so one odd page can't mislead its own extraction.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chunkmill.llm.rowwise import with_computed
from chunkmill.session import materialize

PATHS_PER_HOST = 3
MOST_BROADCAST_HOSTS = 50_000
MAIN_SHARE = 0.7

#: Comments, elements whose content is raw text (up to the end of the page if not closed), tags, and declarations.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>|</?[a-z][^>]*(?:>|\Z)", re.S | re.I)
#: Tags of other elements whose content isn't part of an article.
_SKIPPED = re.compile(r"<(/?)(noscript|template|svg|math|select|button|object)\b[^>]*?(/?)>", re.I)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that hold blocks; they form the paths.
_CONTAINERS = frozenset("html body main article section div nav aside header footer form ul ol dl table figure "
                        "blockquote details dialog menu fieldset center".split())
#: Containers that only lay out a page; the search for the article goes down into these alone.
_FRAMES = frozenset("html body main article section div center".split())
#: Elements that start a new block of text but aren't part of a path.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption summary legend "
                    "thead tbody tfoot head".split())
#: Elements, and words in classes, ids and roles, that mark what isn't the article.
_ASIDE_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo promotion banner nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe signup login search comment comments disqus respond reply replies "
    "share sharing social related recommended widget pagination pager toolbar complementary contentinfo "
    "logo branding copyright".split())
#: Words that say where or in what form an element stands. A name marks what isn't the article only if all
#: its other words do ("related-posts", but not "notice-period").
_NEUTRAL_WORDS = frozenset(
    "left right top bottom primary secondary global site page inner outer wrap wrapper container box block area section "
    "region column col slot unit list item items group bar button buttons link links icon icons post posts article articles "
    "form field input text content body title main mobile desktop sticky fixed js".split())
#: Containers nested more deeply than this count as part of the last one above them.
_MOST_NESTED = 256


def _path_part(tag: str, attributes: str) -> tuple[str, bool]:
    """The tag with its generalised classes, and whether it marks something beside the article."""
    names: list[str] = []
    beside = tag in _ASIDE_TAGS
    for match in _CLASS.finditer(attributes):
        values = (match[1] or match[2] or match[3] or "").lower().split()
        for value in values:
            words = {word for word in re.split(r"[_-]+", value) if word and not word.isdigit()} - _NEUTRAL_WORDS
            beside |= tag not in ("html", "body", "main") and bool(words) and words <= _ASIDE_WORDS
        if match[0][:5].lower() == "class":
            names += values
    classes = "".join("." + re.sub(r"\d+", "#", name).replace(">", "") for name in sorted(names))
    if len(classes) > 60:
        classes = "." + hashlib.md5(classes.encode("utf-8", "surrogatepass")).hexdigest()
    return tag + classes, beside


def _skipped_elements(page: str) -> dict[int, int]:
    """Start and end of every element to skip. One that is never closed isn't among them, so
    that it can't take the rest of the page with it; a self-closed drawing or formula is empty."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = defaultdict(list)
    for tag in _SKIPPED.finditer(page):
        name = tag[2].lower()
        if not tag[1]:
            if not (tag[3] and name in ("svg", "math")):
                opened[name].append(tag.start())
        elif opened[name]:
            ends[opened[name].pop()] = tag.end()
    return ends


def page_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """The page's text blocks outside menus, adverts and the like, in page order.

    Each is (container path, text, characters of it in links, whether it's a headline). Character references are
    decoded and white space runs become one space. Broken or cut-off markup is read as far
    as it goes.
    """
    blocks: list[tuple[str, str, int, bool]] = []
    stack: list[tuple[str, str, bool]] = []  # tag, path down to it, beside the article
    buffer: list[str] = []
    linked, in_link, headline, at = 0, False, False, 0
    skipped = _skipped_elements(page)
    opened: Counter[str] = Counter()

    def close_block() -> None:
        nonlocal linked
        if buffer:
            text = " ".join(html.unescape("".join(buffer)).split())
            if text and not (stack and stack[-1][2]):
                blocks.append((stack[-1][1] if stack else "", text, min(linked, len(text)), headline))
            buffer.clear()
        linked = 0

    while token := _TOKEN.search(page, at):
        if token.start() > at:
            buffer.append(page[at:token.start()])
            linked += (token.start() - at) * in_link
        at = skipped.get(token.start(), token.end())
        tag = (token[3] or "").lower()
        closing = token[2] == "/"
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            buffer.append(" ")
        elif tag in _CONTAINERS:
            close_block()
            headline = False
            if not closing:
                part, beside = _path_part(tag, token[4])
                parent, outer = (stack[-1][1], stack[-1][2]) if stack else ("", False)
                inside = opened["article"] or opened["main"]
                path = f"{parent}>{part}" if len(stack) < _MOST_NESTED else parent
                stack.append((tag, path, outer or beside or tag == "header" and not inside))
                opened[tag] += 1
            elif opened[tag]:
                last = ""
                while last != tag:
                    last = stack.pop()[0]
                    opened[last] -= 1
        elif tag in _BLOCKS:
            close_block()
            headline = tag == "h1" and not closing
    buffer.append(page[at:])
    close_block()
    return blocks


def main_container(blocks: list[tuple[str, str, int, bool]]) -> str:
    """Path of the container that holds the article.

    From the outermost one, go down while one child holds most of the text that isn't links,
    but never below an ``article`` element, into a list or table, or away from the headline.
    """
    scores: dict[str, int] = defaultdict(int)
    headlines: dict[str, int] = defaultdict(int)
    children: dict[str, set[str]] = defaultdict(set)
    for path, text, linked, headline in blocks:
        parts, parent = path.split(">")[1:], ""
        scores[parent] += len(text) - linked
        headlines[parent] += headline
        for part in parts:
            child = f"{parent}>{part}"
            children[parent].add(child)
            scores[child] += len(text) - linked
            headlines[child] += headline
            parent = child
    best, tag = "", ""
    while children[best] and tag != "article":
        largest = max(sorted(children[best]), key=scores.__getitem__)
        tag = largest.rpartition(">")[2].partition(".")[0]
        if (tag not in _FRAMES or scores[largest] < MAIN_SHARE * scores[best] or not scores[largest]
                or headlines[best] and not headlines[largest]):
            break
        best = largest
    return best


def text_under(blocks: list[tuple[str, str, int, bool]], paths: list[str]) -> str:
    """Blocks under the first of ``paths`` that the page has, or under its own main container."""
    for path in [*paths, main_container(blocks)]:
        inside = [text for own, text, _, _ in blocks if own == path or own.startswith(path + ">")]
        if inside:
            return "\n".join(inside)
    return ""


def host_of(url: F.Column) -> F.Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per host the container paths with the most votes, best first: host, paths."""

    def vote(column: pa.Array) -> list[list[str | None]]:
        votes = []
        for page in column:
            blocks = page_blocks(page.as_py() or "")
            votes.append(main_container(blocks) if blocks else None)
        return [votes]

    voted = with_computed(pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html")),
                          "html", [("path", StringType(), pa.string())], vote, ("host",))
    counts = voted.where(F.col("path").isNotNull()).groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    order = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= PATHS_PER_HOST)
            .groupBy("host").agg(F.array_sort(F.collect_list(F.struct("place", "path"))).alias("ranked"))
            .select("host", F.col("ranked.path").alias("paths")))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html",
            keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` plus ``text``: the article of every page, its blocks joined by line feeds.

    A page without any text, or a null one, gives an empty text. Pages without a host vote
    together. The table of winning paths is broadcast if its hosts were counted to be few.
    """
    kept = [c for c in dict.fromkeys(keep) if c != "text"]
    paths = materialize(host_paths(pages, url_col, html_col))
    small = paths.count() <= MOST_BROADCAST_HOSTS
    rows = pages.select(F.struct(*[F.col(c) for c in kept]).alias("_row"), host_of(F.col(url_col)).alias("host"),
                        F.col(html_col).alias("_html"))
    joined = rows.join(F.broadcast(paths) if small else paths, "host", "left").select(
        "_row", F.struct(F.col("_html").alias("html"), "paths").alias("page"))

    def read(column: pa.StructArray) -> list[list[str]]:
        return [[text_under(page_blocks(page["html"].as_py() or ""), page["paths"].as_py() or []) for page in column]]

    return with_computed(joined, "page", [("text", StringType(), pa.string())], read, ("_row",)).select(
        "_row.*", "text")
