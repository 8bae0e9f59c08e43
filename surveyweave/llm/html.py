"""Main text of web pages: markup tells articles from furniture, host-wide suffix arrays find repeated boilerplate."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scratch import Scratch
from .text import WordHasher, mix

LONG = 8
PAGES = 3
FREQUENT = 1 << 17
STREAM = 1 << 20
BREAK = "<>"

# Elements that stand inside a line of text, and those whose content is never text of the page.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLES = frozenset("article main".split())
FURNITURE = frozenset("aside button canvas dialog footer head menu nav noscript object select svg template".split())
TELLING = ARTICLES | FURNITURE | {"form", "header"}
# Words in class names, ids and roles that mark furniture.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr menu modal nav navbar"
    " navigation newsletter notice notices pagination popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

VALUE = r"""=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?"""
TAG = re.compile(rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|{VALUE})*+)(?:>|\Z))", re.S)
NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
OPEN, MAIN, APART, FORM = range(4)


def place(name: str, attributes: str, around: int) -> int:
    """Where the text of an element belongs, by its name, its marks and the place around it."""
    if around == APART or name in ("html", "body") or name not in TELLING and "=" not in attributes:
        return around
    told = {key.lower(): value.strip("\"'").lower() for key, value in NAMED.findall(attributes)} 
    if name in FURNITURE or name == "header" and around != MAIN or name != "main" and MARKS.intersection(re.split("[^a-z]+", " ".join(told.values()))):
        return APART
    if name in ARTICLES or told.get("role") == "main":
        return MAIN
    # a form may enclose a whole page; one inside an article is no part of it
    return around if name != "form" else APART if around == MAIN else FORM


def read_page(page: str) -> tuple[str, list[tuple[bool, str]]]:
    """Text inside article elements, and the blocks outside: whether marked as furniture, and text."""
    article: list[str] = []
    line: list[str] = []
    blocks: list[tuple[bool, str]] = []
    # elements that changed the place (never more than one per place), each with the elements open inside
    open_places: list[tuple[str, int, dict[str, int]]] = [("", OPEN, {})]
    at = 0

    def end_block() -> None:
        if line:
            if words := " ".join("".join(line).split()):
                blocks.append((open_places[-1][1] != OPEN, words))
            line.clear()

    def add(text: str) -> None:
        if text:
            (article if open_places[-1][1] == MAIN else line).append(unescape(text) if "&" in text else text)

    while found := TAG.search(page, at):
        add(page[at : found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            continue
        around, inside = open_places[-1][1:]
        if name == "br":
            add(" ")
        elif name not in INLINE:
            article.append(" ")
            end_block()
        if found[1]:
            local = name in INLINE or name == "p"
            for level in range(len(open_places) - 1, -1, -1):
                own, _, inside = open_places[level]
                within = inside.get(name, 0)
                if within or own == name:
                    ended = level + 1 if within else level
                    if ended < len(open_places):
                        end_block()
                        del open_places[ended:]
                    if within:
                        inside[name] = within - 1
                if within or own == name or local:
                    break
        elif name in RAW:
            close = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID:
            if open_places[-1][0] == "p" and name not in INLINE:
                open_places.pop()
                around, inside = open_places[-1][1:]
            now = place(name, found[3], around)
            if now == around:
                inside[name] = inside.get(name, 0) + 1
            else:
                end_block()
                open_places.append((name, now, {}))
    add(page[at:])
    end_block()
    return " ".join("".join(article).split()), blocks


def page_reader(columns: int, articles: bool):
    """Arrow function (columns..., html) -> columns, article, rest (the other blocks) and marked (x for furniture, by block).

    Without ``articles``, only the first letter of an article is returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                pages = [read_page(page or "") for page in part.column(columns).to_pylist()]
                rest = [f" {BREAK} ".join(text for _, text in blocks) for _, blocks in pages]
                marked = ["".join("x" if apart else " " for apart, _ in blocks) for _, blocks in pages]
                texts = [[article if articles else article[:1] for article, _ in pages], rest, marked]
                yield pa.RecordBatch.from_arrays([*part.columns[:columns], *(pa.array(t, pa.string()) for t in texts)], [*part.schema.names[:columns], "article", "rest", "marked"])

    return run


def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(id, host, rest) -> words of many pages in a row, the page of each, and the pages' ids.

    A word's hash includes the host, so that words of different hosts never match.
    """
    hasher, held, size = WordHasher(), [], 0

    def joined() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, counts, ids = map(np.concatenate, zip(*held))
        return words, np.repeat(np.arange(len(counts)), counts), ids

    for batch in batches:
        ids, hosts = (batch.column(k).to_numpy() for k in (0, 1))
        for row, counts, words in hasher(batch.column(2)):
            here = slice(row, row + len(counts))
            held.append((mix(words ^ np.repeat(hosts[here].view(np.uint64), counts)), counts, ids[here]))
            size += len(words)
            if size >= STREAM:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def run_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the LONG words that begin at each place."""
    total = np.zeros(max(len(words) - LONG + 1, 0), np.uint64)
    for k in range(LONG):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + len(total)]
    return mix(total).view(np.int64)


def suffix_ranks(words: np.ndarray, page: np.ndarray) -> np.ndarray:
    """Rank of the suffix at each place by its first LONG words within the page, by prefix doubling; equal ones share it."""
    rank, width, n = np.unique(words, return_inverse=True)[1], 1, len(words)
    while width < LONG:
        after = np.zeros(n, np.int64)
        after[:-width] = np.where(page[width:] == page[:-width], rank[width:] + 1, 0)
        rank, width = np.unique(rank * (n + 1) + after, return_inverse=True)[1], 2 * width
    return rank


def suffix_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pages, host, rest) -> each run of LONG words and the number of pages that have it, from suffix arrays."""
    for words, page, times in streams(batches):
        if len(words) < LONG:
            continue
        order = np.argsort(suffix_ranks(words, page), kind="stable")
        order = order[order <= len(words) - LONG]
        order = order[page[order] == page[order + LONG - 1]]
        if len(order):
            run, owner = run_hashes(words)[order], page[order]
            first = np.append(True, run[1:] != run[:-1])
            pages = np.add.reduceat(np.where(first | np.append(True, owner[1:] != owner[:-1]), times[owner], 0), np.flatnonzero(first))
            yield pa.RecordBatch.from_arrays([pa.array(run[first]), pa.array(pages)], ["run", "pages"])


def run_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, host, rest) -> id, place and hash of every run of LONG words."""
    for words, page, ids in streams(batches):
        if len(words) >= LONG:
            at = np.flatnonzero(page[LONG - 1 :] == page[: len(page) - LONG + 1])
            place = at - np.searchsorted(page, page[at])
            yield pa.RecordBatch.from_arrays([pa.array(ids[page[at]]), pa.array(place.astype(np.int32)), pa.array(run_hashes(words)[at])], ["id", "place", "run"])


def unique_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(columns..., article, rest, marked, places) -> columns, text and the number of words in repeated runs."""
    for batch in batches:
        *columns, article, rest, marked, places = batch.columns
        texts, repeated = article.to_pylist(), []
        for k, (other, marks, at) in enumerate(zip(rest.to_pylist(), marked.to_pylist(), places)):
            words = other.split(" ") if at.is_valid or not texts[k] else []
            covered = np.zeros(len(words) + LONG, np.int64)
            if at.is_valid:
                at = at.values.to_numpy()
                np.add.at(covered, at, 1)
                np.add.at(covered, at + LONG, -1)
            covered = np.cumsum(covered) > 0
            breaks = np.array([word == BREAK for word in words], bool)
            repeated.append(int((covered[: len(words)] & ~breaks).sum()))
            if not texts[k] and words:
                block = np.cumsum(breaks)
                texts[k] = " ".join(word for word, own, gone, gap in zip(words, block, covered, breaks) if not gone and not gap and marks[own : own + 1] == " ")
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string()), pa.array(repeated, pa.int64())], [*batch.schema.names[:-4], "text", "n_repeated"])


def by_frequency(rows: DataFrame, table: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join ``rows`` with ``table``, whose column ``often`` marks its frequent keys.

    Those are few by their definition and go to every task; only rows with other
    keys travel, so that no frequent key gathers in one task.
    """
    often, rare = (table.where(c).drop("often") for c in ("often", "NOT often"))
    return rows.join(F.broadcast(often), keys).unionByName(rows.join(F.broadcast(often.select(keys)), keys, "left_anti").join(rare, keys, how), allowMissingColumns=True)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: articles without menus, notices, adverts, forms and other furniture.

    Needs page_id, url and html; other columns are ignored.  Returns page_id, url,
    text and n_repeated, one row per input row.  A null or empty page has an empty
    text.  Character references are decoded, white space within a block becomes one
    space, and blocks follow in page order with one space between them.

    All text outside article elements goes through suffix arrays of its host (part
    of the URL up to the first / ? or #; none counts as one host): runs of ``LONG``
    words that stand on ``PAGES`` or more different pages are boilerplate, counted in
    n_repeated.  A page without an article element keeps its unique runs that no
    markup names furniture.  What stands in an article element stays even if other
    pages quote it; copies of a page without an article element count as one.
    """
    scratch = Scratch(pages.sparkSession, "main-text")
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), "://([^/?#]*)", 1)))
    keys = {"key": F.xxhash64("host", "rest"), "check": F.xxhash64("rest", "host")}
    parts = "article string, rest string, marked string"
    read = pages.select(host.alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(page_reader(1, False), f"host bigint, {parts}")
    known = read.where("rest <> ''").groupBy("host", "rest").agg(
        F.count(F.lit(1)).alias("times"), (F.count_if(F.col("article") != "") + F.max((F.col("article") == "").cast("bigint"))).alias("pages"))
    known = scratch.keep(known.withColumns(keys).withColumn("id", F.monotonically_increasing_id()), "outside")
    runs = known.select("pages", "host", "rest").mapInArrow(suffix_runs, "run bigint, pages bigint").groupBy("run").agg(F.sum("pages").alias("pages"))
    runs = scratch.keep(runs.where(F.col("pages") >= PAGES), "runs")
    total = runs.agg(F.sum("pages")).first()[0] or 0
    runs = runs.select("run", (F.col("pages") * FREQUENT > total).alias("often"))
    found = by_frequency(known.select("id", "host", "rest").mapInArrow(run_places, "id bigint, place int, run bigint"), runs, ["run"], "inner")
    found = found.groupBy("id").agg(F.collect_list("place").alias("places"))
    every = known.agg(F.sum("times")).first()[0] or 0
    covers = scratch.keep(known.join(found, "id").select(*keys, "places", (F.col("times") * FREQUENT > F.lit(every)).alias("often")), "covers")

    columns = T.StructType([pages.schema["page_id"], pages.schema["url"]])
    read = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string").alias("html"))
    read = read.mapInArrow(page_reader(3, True), T.StructType([*columns, *T.StructType.fromDDL(f"host bigint, {parts}")]))
    whole = by_frequency(read.withColumns(keys), covers, [*keys], "left").select("page_id", "url", "article", "rest", "marked", "places")
    return whole.mapInArrow(unique_text, T.StructType([*columns, *T.StructType.fromDDL("text string, n_repeated bigint")]))
